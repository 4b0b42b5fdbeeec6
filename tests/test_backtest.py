"""Past scores and forecasts against the ledger cut off at each date."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.backtest import backtest_score_bands
from ledgerline.operators.demand import forecast_float_demand
from ledgerline.operators.scorecard import account_scorecard
from ledgerline.sources.tables import ledger, read_table


def months_between(first, last):
    month = (first.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    while month <= last:
        yield month
        month = (month + dt.timedelta(days=32)).replace(day=1)


def test_backtest_equals_scorecards_of_the_ledger_cut_off_at_each_month(spark, sf0001):
    # a few accounts, so that one scorecard for every month stays quick; some rows are moved to midnight
    tables = [read_table(spark, sf0001, name) for name in ("score_assignments", "score_factors", "score_bands")]
    rows = ledger(spark, sf0001).where(F.col("txn_date") < "2023-09-10")
    moved = F.when(F.crc32("ref_id") % 4 == 0, F.to_date("txn_date").cast("timestamp_ntz")).otherwise(F.col("txn_date"))
    rows = rows.withColumn("txn_date", moved).cache()
    span = rows.agg(F.to_date(F.min("txn_date")), F.to_date(F.max("txn_date"))).first()
    stored = [r for r in rows.dropDuplicates(["ref_id"]).collect()]
    found = defaultdict(list)
    for month in months_between(*span):
        start, before = dt.datetime.combine(month, dt.time()), dt.datetime.combine((month - dt.timedelta(days=1)).replace(day=1), dt.time())
        after = (start + dt.timedelta(days=32)).replace(day=1)
        key = lambda r: (r["acc_prvdr_code"], r["acc_number"])
        active = {key(r) for r in stored if before <= r["txn_date"] < start}
        following = defaultdict(list)
        for r in stored:
            if start <= r["txn_date"] < after:
                following[key(r)].append(float(r["comms"] or 0))
        for r in account_scorecard(rows.where(F.col("txn_date") < F.lit(start)), *tables)[0].collect():
            if key(r) in active:
                found[r["cs_model_code"], r["csf_type"], r["n_val"]].append(following.get(key(r)))
    wanted = {k: (len(v), sum(x is not None for x in v), pytest.approx(sum(sum(x or []) for x in v) / len(v))) for k, v in found.items()}
    got = backtest_score_bands(rows, *tables).collect()
    assert len(wanted) > 3
    assert {(r["cs_model_code"], r["csf_type"], r["n_val"]): (r["scored"], r["active"], r["next_comms"]) for r in got} == wanted


def test_backtest_rolls_the_ledger_up_once(spark, sf0001):
    tables = [read_table(spark, sf0001, name) for name in ("score_assignments", "score_factors", "score_bands")]
    read = backtest_score_bands(ledger(spark, sf0001), *tables).inputFiles()
    assert read and not [f for f in read if "ledger_history" in f]


def test_backtest_does_not_sort_days_repeated_for_months_and_factors(spark, sf0001, capsys):
    tables = [read_table(spark, sf0001, name) for name in ("score_assignments", "score_factors", "score_bands")]
    found = backtest_score_bands(ledger(spark, sf0001), *tables)
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan or "HashJoin" in plan
    assert "Window [" not in plan


def test_backtest_ignores_copies_and_rows_without_account_or_date(spark, sf0001):
    tables = [read_table(spark, sf0001, name) for name in ("score_assignments", "score_factors", "score_bands")]
    rows = ledger(spark, sf0001)
    some = rows.where(F.crc32("ref_id") % 5 == 0)
    # Made up for the test: rows that came twice, and rows that lack what a score needs.
    odd = rows.unionByName(some).unionByName(some.withColumn("acc_number", F.lit(None).cast("string")))
    odd = odd.unionByName(some.withColumn("txn_date", F.lit(None).cast("timestamp_ntz")))
    of = lambda ledger_rows: {tuple(r)[:5]: pytest.approx(r["next_comms"]) for r in backtest_score_bands(ledger_rows, *tables).collect()}
    assert of(odd) == of(rows) != {}


def test_forecasts_beat_last_month_and_ignore_later_rows(spark, sf001):
    rows = ledger(spark, sf001)
    found = {(r["acc_prvdr_code"], r["acc_number"], r["month"]): r for r in forecast_float_demand(rows).collect()}
    months = sorted({k[2] for k in found})
    assert len(months) == 4 and all(r["forecast"] >= 0 for r in found.values())
    stored = [r for r in rows.dropDuplicates(["ref_id"]).collect()]
    demand, first = defaultdict(float), {}
    for r in stored:
        account, month = (r["acc_prvdr_code"], r["acc_number"]), r["txn_date"].date().replace(day=1)
        demand[*account, month] += float(r["cr_amt"]) if r["is_float"] else 0.0
        first[account] = min(month, first.get(account, month))
    assert set(found) == {(*a, m) for a, start in first.items() for m in months if start < m}
    held_out = [k for k in found if k[2] != months[-1]]
    assert all(float(found[k]["actual"]) == pytest.approx(demand[k]) for k in held_out)
    assert all(found[k]["actual"] is None for k in found if k not in set(held_out))
    earlier = lambda m: (m - dt.timedelta(days=1)).replace(day=1)
    error = sum((found[k]["forecast"] - demand[k]) ** 2 for k in held_out)
    assert error <= sum((demand[k[0], k[1], earlier(k[2])] - demand[k]) ** 2 for k in held_out)

    cut = rows.where(F.col("txn_date") < F.lit(dt.datetime.combine(months[1], dt.time())))
    again = {(r["acc_prvdr_code"], r["acc_number"], r["month"]): r["forecast"] for r in forecast_float_demand(cut).collect()}
    assert all(again[k] == pytest.approx(found[k]["forecast"]) for k in found if k[2] <= months[1])


def test_a_ledger_of_one_month_repeats_it(spark, sf0001):
    rows = ledger(spark, sf0001)
    row = rows.where("is_float AND cr_amt > 0").limit(1)
    (found,) = forecast_float_demand(row).collect()
    assert found["forecast"] == float(row.first()["cr_amt"]) and found["actual"] is None
    assert forecast_float_demand(rows.limit(0)).count() == 0
