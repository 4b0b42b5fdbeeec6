"""Per-account time windows over the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import ACCOUNT


def distinct_refs(ledger: DataFrame) -> DataFrame:
    """One row per ``ref_id``: stored copies of a staging row count once.

    Copies are identical whole rows, so a plain distinct over the projected
    columns removes them. Unlike keeping the first row per ``ref_id`` (a
    sort-based aggregate over every row), distinct is a hash aggregate with
    a map-side combine, and its shuffle is hashed on all columns, which
    spreads evenly even when one account is hot.
    """
    return ledger.distinct()


def window_cutoff(last_txn: Column, days: int) -> Column:
    """Midnight ``days - 1`` days before the date of ``last_txn``."""
    return F.date_sub(F.to_date(last_txn), days - 1).cast("timestamp_ntz")


def trailing_window(ledger: DataFrame, days: int = 90, keys: list[str] | None = None) -> DataFrame:
    """Keep each account's rows strictly after the cutoff of its own last day.

    The last transaction per account is a partial (map-side) aggregate, so a
    hot account costs no more than any other; the join back is planned by
    adaptive execution (a broadcast when the per-account table is small, a
    skew-split sort-merge join otherwise). ``days <= 0`` keeps every row.
    """
    if days <= 0:
        return ledger
    keys = keys or ACCOUNT
    last = ledger.groupBy(*keys).agg(F.max("txn_date").alias("_last_txn"))
    return (
        ledger.join(last, keys)
        .where(F.col("txn_date") > window_cutoff(F.col("_last_txn"), days))
        .drop("_last_txn")
    )


def at_midnight(ts: str = "txn_date") -> Column:
    """Whether a time is midnight, which the first day of a window leaves out."""
    return F.col(ts) == F.to_date(ts).cast("timestamp_ntz")


def trailing_days(daily: DataFrame, days: int = 90, keys: list[str] | None = None) -> DataFrame:
    """``trailing_window`` on a daily rollup that keeps rows at midnight apart (``at_midnight``)."""
    keys = keys or ACCOUNT
    last = daily.groupBy(*keys).agg(F.date_sub(F.max("day"), days - 1).alias("_opens"))
    inside = (F.col("day") > F.col("_opens")) | ((F.col("day") == F.col("_opens")) & ~F.col("at_midnight"))
    return daily.join(last, keys).where(inside).drop("_opens")
