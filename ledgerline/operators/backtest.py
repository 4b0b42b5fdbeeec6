"""Scores as they stood at past month starts, and what the accounts did next.

A month start sees an account's rows of the trailing window before it. These
come from one rollup by account and day over the whole history: each day's row
serves the few months whose window holds it, so the ledger is read once
however many dates are scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import bands as B
from ledgerline.operators import factors as FX
from ledgerline.operators.scorecard import account_specs, banded_values
from ledgerline.operators.window import at_midnight, distinct_refs
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import ACCOUNT


def days_at_month_starts(daily: DataFrame, rows: DataFrame, days: int = 90) -> DataFrame:
    """The ``rows`` that a score at a month start (``scored_at``) may use.

    ``daily`` is a daily rollup, with rows at midnight kept apart
    (``at_midnight``): a window opens just after the midnight of its first
    day. An account is scored at the start of every month that follows one
    with rows, over ``days`` days up to its last day before. ``rows`` are the
    daily rows joined to what each account needs; they also get the first
    days of their window (``first_days``).
    """
    month = F.trunc("day", "month")
    last = daily.groupBy(*ACCOUNT, month.alias("month")).agg(F.max("day").alias("last_day"))
    day, at_midnight = F.col("day"), F.col("at_midnight")

    def inside(m: Column) -> Column:
        opens = F.date_sub(m["last_day"], days - 1)
        return (day <= m["last_day"]) & ((day > opens) | ((day == opens) & ~at_midnight))

    def served(rows: DataFrame, windows: DataFrame) -> DataFrame:
        # A row meets its account's windows as one array and is repeated after all joins, so that none of them sorts the repeated rows.
        entry = F.struct(*[c for c in windows.columns if c not in ACCOUNT])
        listed = windows.groupBy(*ACCOUNT).agg(F.collect_list(entry).alias("windows"))
        return rows.join(listed, ACCOUNT).withColumn("window", F.explode(F.filter("windows", inside))).select(*rows.columns, "window.*")

    windows = served(daily, last).groupBy(*ACCOUNT, "month", "last_day").agg(*FX.first_days())
    return served(rows, windows).withColumn("scored_at", F.add_months("month", 1)).drop("month", "last_day")


def past_scores(daily: DataFrame, assignments: DataFrame, factors: DataFrame, bands: DataFrame, days: int = 90) -> DataFrame:
    """``scored_at``, the account, its model, ``csf_type`` and ``n_val``, as the scorecard would have given them then."""
    specs, _ = account_specs(assignments, factors, bands)
    wanted = specs.groupBy(*ACCOUNT).agg(F.collect_list(F.struct(*B.MODEL, "csf_type", "kind", "n")).alias("factors"))
    per_day = days_at_month_starts(daily, daily.join(wanted, ACCOUNT), days)
    per_factor = per_day.withColumn("factor", F.explode("factors")).select("*", "factor.*").drop("factors", "factor")
    values = banded_values(per_factor, ["scored_at", *ACCOUNT, *B.MODEL, "csf_type"], bands, FX.first_day_used(F.col("kind")))
    return values.select("scored_at", *ACCOUNT, "cs_model_code", "csf_type", "n_val")


def backtest_score_bands(ledger: DataFrame, assignments: DataFrame, factors: DataFrame, bands: DataFrame, days: int = 90) -> DataFrame:
    """For every band score that occurred: how many accounts had it at a month
    start (``scored``), how many of them had rows in the month that followed
    (``active``), and their mean commissions in it (``next_comms``).

    Month starts count from the ledger's second month to its last. Rows from
    a month start on never change a score of that date.
    """
    rows = distinct_refs(ledger.select("ref_id", "txn_date", "dr_amt", "cr_amt", "comms", "is_float", "balance", *ACCOUNT))
    rollup = f"{new_work_dir(ledger.sparkSession, 'backtest')}/daily"  # scores, windows and outcomes all read it
    FX.daily_rollup(rows.withColumn("at_midnight", at_midnight()), [*ACCOUNT, "at_midnight"]).write.parquet(rollup)
    daily = ledger.sparkSession.read.parquet(rollup)
    latest = ledger.agg(F.to_date(F.max("txn_date"))).first()[0]
    scores = past_scores(daily, assignments, factors, bands, days).where(F.col("scored_at") <= F.lit(latest))
    outcome = daily.groupBy(*ACCOUNT, F.trunc("day", "month").alias("scored_at")).agg(F.sum("comms_sum").alias("next"))
    return (
        scores.join(outcome, [*ACCOUNT, "scored_at"], "left").groupBy("cs_model_code", "csf_type", "n_val")
        .agg(F.count("*").alias("scored"), F.count("next").alias("active"), F.avg(F.coalesce(F.col("next"), F.lit(0)).cast("double")).alias("next_comms"))
    )
