"""Checks and summaries over the stored ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.sequence import previous_value
from ledgerline.sources.tables import ACCOUNT, LEDGER_KEY

ORDER = ["txn_date", "ref_id"]


def _total(c) -> Column:
    return F.sum(c).cast("decimal(30,4)")


def balance_breaks(ledger: DataFrame) -> DataFrame:
    """Rows whose balance differs from previous balance + credit - debit."""
    rows = ledger.select(*ACCOUNT, "ref_id", "txn_date", "balance", "cr_amt", "dr_amt")
    rows = previous_value(rows, ACCOUNT, "txn_date", "ref_id", "balance", "prev_balance")
    expected = (F.col("prev_balance") + F.col("cr_amt") - F.col("dr_amt")).alias("expected_balance")
    return (
        rows.where(F.col("prev_balance").isNotNull())
        .select(*ACCOUNT, "ref_id", expected, "balance")
        .where(~F.col("expected_balance").eqNullSafe(F.col("balance")))
    )


def duplicate_keys(ledger: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Ledger keys held by two or more rows, with row and ref_id counts."""
    keys = keys or LEDGER_KEY
    return (
        ledger.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ref_id").alias("n_refs"))
        .where(F.col("n_rows") >= 2)
    )


def latest_rows(ledger: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per account, the row with the greatest (txn_date, ref_id)."""
    keys = keys or ACCOUNT
    latest = F.max_by(F.struct("txn_date", "balance", "ref_id"), F.struct("txn_date", "ref_id"))
    return ledger.groupBy(*keys).agg(latest.alias("_r")).select(
        *keys, "_r.txn_date", "_r.balance", "_r.ref_id"
    )


def monthly_summary(ledger: DataFrame) -> DataFrame:
    """Per account and month: counts, totals and month-end balance."""
    month = F.trunc(F.col("txn_date"), "month").cast("date").alias("month")
    return ledger.groupBy(*ACCOUNT, month).agg(
        F.count(F.lit(1)).alias("n_txns"),
        _total("cr_amt").alias("cr_total"),
        _total("dr_amt").alias("dr_total"),
        _total(F.coalesce(F.col("comms"), F.lit(0))).alias("comms_total"),
        F.coalesce(_total(F.when(F.col("is_float"), F.col("cr_amt"))), F.lit(0).cast("decimal(30,4)")).alias("float_total"),
        F.max_by("balance", F.struct("txn_date", "ref_id")).alias("end_balance"),
    )


def daily_series(ledger: DataFrame) -> DataFrame:
    """Gap-filled daily totals and closing balance per account.

    Rows are first summed per account and day (a partial aggregate), so the
    calendar expansion and the forward fill run on at most one row per day.
    """
    daily = ledger.groupBy(*ACCOUNT, F.to_date("txn_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_txns"),
        _total("cr_amt").alias("cr_total"),
        _total("dr_amt").alias("dr_total"),
        _total(F.coalesce(F.col("comms"), F.lit(0))).alias("comms_total"),
        F.max_by("balance", F.struct("txn_date", "ref_id")).alias("day_close"),
    )
    span = daily.groupBy(*ACCOUNT).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select(*ACCOUNT, F.explode(F.sequence("first", "last")).alias("day"))
    zero = F.lit(0).cast("decimal(30,4)")
    filled = calendar.join(daily, ACCOUNT + ["day"], "left")
    fill = Window.partitionBy(*ACCOUNT).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        *ACCOUNT, "day",
        F.coalesce("n_txns", F.lit(0)).cast("bigint").alias("n_txns"),
        F.coalesce("cr_total", zero).alias("cr_total"),
        F.coalesce("dr_total", zero).alias("dr_total"),
        F.coalesce("comms_total", zero).alias("comms_total"),
        F.last("day_close", ignorenulls=True).over(fill).alias("close_balance"),
    )


# Constraint checks on ledger rows, in the order they are reported: the
# check's name and the SQL condition under which a row violates it.
QUARANTINE_CHECKS: list[tuple[str, str]] = [
    ("null txn_date", "txn_date IS NULL"),
    ("null acc_number", "acc_number IS NULL"),
    ("null acc_prvdr_code", "acc_prvdr_code IS NULL"),
    ("null balance", "balance IS NULL"),
    ("bad dr_amt", "dr_amt IS NULL OR dr_amt < 0"),
    ("bad cr_amt", "cr_amt IS NULL OR cr_amt < 0"),
    ("two sides", "dr_amt <> 0 AND cr_amt <> 0"),
]


def violation_reason(checks: list[tuple[str, str]] | None = None) -> Column:
    """The first failed check's name, or null when all pass."""
    checks = checks or QUARANTINE_CHECKS
    expr = None
    for name, failed in checks:
        cond = F.coalesce(F.expr(failed), F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def quarantine(rows: DataFrame, checks: list[tuple[str, str]] | None = None) -> DataFrame:
    """Add ``reason`` (first violated check) and ``ok`` to each row."""
    return rows.withColumn("reason", violation_reason(checks)).withColumn("ok", F.col("reason").isNull())
