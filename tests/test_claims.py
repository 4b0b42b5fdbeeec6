"""Staged uploads against taking them one after another (invented uploads)."""

import datetime as dt
import random

from ledgerline.operators.claims import stage_in_order, upload_outcomes

START = dt.datetime(2023, 1, 1)


def one_by_one(uploads):
    """{run: rows} and {run: error}; an upload is (account, seq, run, needs_balance, rows), a row (row_no, txn, is_balance)."""
    staged, errors, taken = {}, {}, {}
    for account, _, run, needs_balance, rows in sorted(uploads, key=lambda u: u[:3]):
        last = {txn: (row_no, is_balance) for row_no, txn, is_balance in sorted(rows)}
        new = {txn: row for txn, row in last.items() if txn not in taken.setdefault(account, set())}
        balances = sum(b for _, b in new.values())
        if not new or needs_balance and balances in (0, len(new)):
            errors[run] = True
            continue
        taken[account] |= set(new)
        staged[run] = sorted(row_no for row_no, _ in new.values())
    return staged, errors


def test_each_transaction_is_staged_by_the_first_upload_that_succeeds(spark):
    for seed in (1,):
        pick, uploads = random.Random(seed), []
        for i in range(60):
            account, start = pick.choice("aab"), pick.randrange(40)
            # transactions divisible by 5 are balance rows; short uploads often lack them or repeat others whole
            txns = [pick.randrange(start, start + 8) for _ in range(pick.randrange(1, 12))]
            uploads.append((account, i // 2, f"run{pick.randrange(10**6)}", account == "a" or i % 9 == 0, [(k, t, t % 5 == 0) for k, t in enumerate(txns)]))
        rows = [
            ("P", account, run, seq, f"{run}-t", row_no, START + dt.timedelta(days=txn), None if txn % 3 else "ref", is_balance, needs)
            for account, seq, run, needs, found in uploads for row_no, txn, is_balance in found
        ]
        offers = spark.createDataFrame(rows, (
            "acc_prvdr_code string, acc_number string, run_id string, run_seq long, stmt_id string, row_no long, "
            "txn_date timestamp_ntz, txn_ref_id string, is_balance boolean, needs_balance boolean"
        )).selectExpr("*", "cast(null as decimal(20,4)) as amount", "cast(null as decimal(20,4)) as balance")
        staged, failed = stage_in_order(offers.repartition(4))
        wanted, errors = one_by_one(uploads)
        found = {}
        for r in staged.collect():
            found.setdefault(r["run_id"], []).append(r["row_no"])
        assert {run: sorted(r) for run, r in found.items()} == wanted
        runs = offers.select("run_id").distinct()
        outcomes = upload_outcomes(runs, staged, failed, failed.selectExpr("run_id", "error as reason").limit(0)).collect()
        assert {r["run_id"] for r in outcomes if r["error"]} == set(errors) and len(outcomes) == len(uploads)
        assert all((r["staged"] == 0) == bool(r["error"]) for r in outcomes)
