"""Overlapping uploads against a comparison of every two runs (invented entries)."""

import datetime as dt
import random
from decimal import Decimal

from ledgerline.operators.overlaps import compare_overlapping_uploads

START = dt.datetime(2023, 1, 1)


def test_every_pair_of_a_busy_account(spark):
    pick, runs, entries = random.Random(8), [], {}
    for i in range(40):
        account = "busy" if i % 3 else f"acc{i % 5}"
        run, first = f"r{pick.randrange(10**6)}", pick.randrange(0, 120_000)
        runs.append(("P", account, run, i // 2))  # some runs share a number
        # some uploads are one minute long, some nested in others, some altered
        length = pick.choice([0, 500, 40_000, 90_000])
        entries[run] = [(first + m - first % 50, pick.choice([1, 1, 1, 2])) for m in range(0, length + 1, 50) for _ in range(pick.choice([0, 1, 2]))]
    rows = [(r, START + dt.timedelta(minutes=m), Decimal(a), Decimal(m % 7)) for r, found in entries.items() for m, a in found]
    got = compare_overlapping_uploads(
        spark.createDataFrame(rows, "run_id string, minute timestamp_ntz, amount decimal(20,4), balance decimal(20,4)").repartition(6),
        spark.createDataFrame(runs, "acc_prvdr_code string, acc_number string, run_id string, run_seq long"),
    )
    wanted = []
    for _, account, one, seq in runs:
        for _, other_account, other, other_seq in runs:
            a, b = set(entries[one]), set(entries[other])
            if account == other_account and (seq, one) < (other_seq, other) and a and b:
                low, high = max(min(a), min(b))[0], min(max(a), max(b))[0]
                if low <= high:
                    a, b = ({x for x in s if low <= x[0] <= high} for s in (a, b))
                    wanted.append((account, one, other, START + dt.timedelta(minutes=low), START + dt.timedelta(minutes=high), len(a & b), len(a - b), len(b - a)))
    assert len(wanted) > 100
    assert sorted(tuple(r)[1:] for r in got.collect()) == sorted(wanted)
