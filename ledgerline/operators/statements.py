"""Operators shared by the statement ingestion jobs.

Decisions that the single-statement tools made over a whole frame (which
date format a file uses, whether a run reports statuses, which account
dominates it) are made here per file or per run with aggregates. Aggregates
pre-combine on the map side, so the per-file and per-run decision tables are
small however large one run is; they are joined back to the rows, and
adaptive execution turns those joins into broadcasts when the tables are
small or splits hot partitions when they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import is_blank, parse_timestamp


def elect_date_format(
    rows: DataFrame,
    patterns: list[tuple[str, str]],
    text: str = "txn_date",
    file_key: str = "stmt_id",
    out: str = "txn_ts",
) -> DataFrame:
    """Parse ``text`` with the first pattern that fits every non-blank value
    of the file; adds ``pattern`` (null when none fits) and ``out``."""
    present = ~is_blank(text)
    misses = [
        F.count_if(present & parse_timestamp(text, p).isNull()).alias(f"_miss{i}")
        for i, p in enumerate(patterns)
    ]
    choice = None
    for i, _ in enumerate(patterns):
        cond = F.col(f"_miss{i}") == 0
        choice = F.when(cond, F.lit(i)) if choice is None else choice.when(cond, F.lit(i))
    per_file = rows.groupBy(file_key).agg(*misses).select(file_key, choice.alias("_pattern_no"))
    joined = rows.join(per_file, file_key, "left")
    parsed = None
    name = None
    for i, p in enumerate(patterns):
        cond = F.col("_pattern_no") == i
        parsed = F.when(cond, parse_timestamp(text, p)) if parsed is None else parsed.when(cond, parse_timestamp(text, p))
        name = F.when(cond, F.lit(p[0])) if name is None else name.when(cond, F.lit(p[0]))
    return joined.withColumn("pattern", name).withColumn(out, parsed).drop("_pattern_no")


def keep_last(rows: DataFrame, group_keys: list[str], order: list[str | Column]) -> DataFrame:
    """Within each group of equal ``group_keys`` (null equals null) keep the
    row that sorts last by ``order``.

    One aggregation carries the winning row whole, so no join back is needed
    and map-side combining collapses repeats before the shuffle.
    """
    others = [c for c in rows.columns if c not in group_keys]
    rank = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    winner = F.max_by(F.struct(*others), rank).alias("_w")
    return rows.groupBy(*group_keys).agg(winner).select(*group_keys, "_w.*").select(*rows.columns)


def run_has(rows: DataFrame, cond: Column, name: str, run_key: str = "run_id") -> DataFrame:
    """Per run: whether any row satisfies ``cond``."""
    return rows.groupBy(run_key).agg(F.max(F.coalesce(cond, F.lit(False))).alias(name))


def keep_successful(rows: DataFrame, status: str = "status", run_key: str = "run_id") -> DataFrame:
    """In runs where some row reports a status, keep rows whose status
    contains 'Successful' (case-sensitive); other runs keep every row."""
    reports = run_has(rows, F.col(status).isNotNull(), "_reports", run_key)
    return (
        rows.join(reports, run_key)
        .where(~F.col("_reports") | F.coalesce(F.col(status).contains("Successful"), F.lit(False)))
        .drop("_reports")
    )


def month_of(ts: str | Column) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(col, "month").cast("date")
