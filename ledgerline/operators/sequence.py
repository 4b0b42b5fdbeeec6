"""Ordered per-account operations that stay balanced when one account is hot.

A window partitioned by account alone sends all of an account's rows to one
task; an account holding a large share of the ledger would then be sorted by
a single core. These helpers partition by account *and day* instead and
stitch days together through a small per-day table (at most one row per
account and calendar day), so the heavy work spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day(ts: str):
    return F.to_date(F.col(ts))


def sequence_numbers(rows: DataFrame, keys: list[str], ts: str, tiebreak: str, out: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... per ``keys`` in ``(ts, tiebreak)`` order."""
    day_keys = keys + ["_day"]
    rows = rows.withColumn("_day", _day(ts))
    within = F.row_number().over(Window.partitionBy(*day_keys).orderBy(ts, tiebreak))
    per_day = rows.groupBy(*day_keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(*day_keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        rows.withColumn("_within", within)
        .join(offsets, day_keys)
        .withColumn(out, F.col("_offset") + F.col("_within"))
        .drop("_day", "_within", "_offset")
    )


def previous_values(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    block: Column,
    values: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` = value of ``v`` on the previous row per ``keys`` in
    ``order`` (null on each group's first row), for every ``v`` in ``values``.

    ``block`` must be monotone in ``order`` (for example the day of a time
    column, or ``row_no div 10000``); windows run per (keys, block) and the
    first row of a block takes the last row of the nearest earlier block.
    """
    block_keys = keys + ["_blk"]
    rows = rows.withColumn("_blk", block)
    w = Window.partitionBy(*block_keys).orderBy(*order)
    for v in values:
        rows = rows.withColumn(f"_in_{v}", F.lag(v).over(w))
    rows = rows.withColumn("_rn", F.row_number().over(w))
    last_of_block = rows.groupBy(*block_keys).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_last")
    )
    prev_block = last_of_block.select(
        *block_keys, F.lag("_last").over(Window.partitionBy(*keys).orderBy("_blk")).alias("_prev_last")
    )
    out = rows.join(prev_block, block_keys)
    for v in values:
        first = F.col("_rn") == 1
        out = out.withColumn(prefix + v, F.when(first, F.col("_prev_last")[v]).otherwise(F.col(f"_in_{v}")))
    return out.drop("_blk", "_rn", "_prev_last", *[f"_in_{v}" for v in values])


def previous_value(rows: DataFrame, keys: list[str], ts: str, tiebreak: str, value: str, out: str) -> DataFrame:
    """Previous row's ``value`` per ``keys`` in ``(ts, tiebreak)`` order, with
    rows split into per-day blocks."""
    with_prev = previous_values(rows, keys, [ts, tiebreak], F.to_date(F.col(ts)), [value], "_prev_")
    return with_prev.withColumnRenamed("_prev_" + value, out)


def running_total_before(
    rows: DataFrame,
    keys: list[str],
    order: list[Column],
    block: Column,
    block_order: str,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows that precede the row per
    ``keys`` in ``order`` (0 for the first row).

    ``block`` must be monotone in ``order``, with ``block_order`` ("asc" or
    "desc") saying which way; each block is summed on its own and earlier
    blocks contribute through a small per-block table.
    """
    block_keys = keys + ["_blk"]
    rows = rows.withColumn("_blk", block)
    within = Window.partitionBy(*block_keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*block_keys).agg(F.sum(value).alias("_blk_total"))
    blk = F.col("_blk").desc_nulls_last() if block_order == "desc" else F.col("_blk").asc_nulls_last()
    earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_o{i}") for i, k in enumerate(block_keys)],
        F.sum("_blk_total").over(earlier).alias("_blk_offset"),
    )
    zero = F.lit(0)
    cond = [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(block_keys)]
    keep = [c for c in rows.columns if c != "_blk"]
    return (
        rows.withColumn("_within", F.sum(value).over(within))
        .join(offsets, cond)
        .select(
            *keep,
            (F.coalesce(F.col("_blk_offset"), zero) + F.coalesce(F.col("_within"), zero)).alias(out),
        )
    )


def fill_from_neighbours(
    rows: DataFrame, keys: list[str], order: str, block: Column, value: str, out: str
) -> DataFrame:
    """``out`` = ``value`` if present, else the nearest earlier non-null value
    per ``keys`` in ``order``, else the nearest later one.

    Windows run per (keys, block); values carried across blocks come from a
    small table with each block's first and last non-null value.
    """
    block_keys = keys + ["_blk"]
    rows = rows.withColumn("_blk", block)
    w = Window.partitionBy(*block_keys).orderBy(order)
    before = F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(value, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("_before", before).withColumn("_after", after)
    present = F.col(value).isNotNull()
    ends = rows.groupBy(*block_keys).agg(
        F.max_by(F.when(present, F.col(value)), F.when(present, F.col(order))).alias("_blk_last"),
        F.min_by(F.when(present, F.col(value)), F.when(present, F.col(order))).alias("_blk_first"),
    )
    bw = Window.partitionBy(*keys).orderBy("_blk")
    carry = ends.select(
        *[F.col(k).alias(f"_o{i}") for i, k in enumerate(block_keys)],
        F.last("_blk_last", ignorenulls=True).over(bw.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_prev"),
        F.first("_blk_first", ignorenulls=True).over(bw.rowsBetween(1, Window.unboundedFollowing)).alias("_carry_next"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(block_keys)]
    keep = [c for c in rows.columns if c not in ("_blk", "_before", "_after")]
    return rows.join(carry, cond).select(
        *keep,
        F.coalesce(F.col(value), F.col("_before"), F.col("_carry_prev"), F.col("_after"), F.col("_carry_next")).alias(out),
    )


def first_k_per_group(rows: DataFrame, keys: list[str], order: str, k: int) -> DataFrame:
    """The ``k`` smallest distinct ``order`` values per group, with their rank
    (1-based). Built from ``k`` min-aggregates, so no group is ever gathered
    into one task."""
    remaining = rows.select(*keys, order).distinct()
    picked = None
    for rank in range(1, k + 1):
        smallest = remaining.groupBy(*keys).agg(F.min(order).alias(order)).withColumn("rank", F.lit(rank))
        picked = smallest if picked is None else picked.unionByName(smallest)
        if rank < k:
            cut = smallest.select(*[F.col(c).alias(f"_m{i}") for i, c in enumerate(keys)], F.col(order).alias("_mo"))
            cond = [F.col(c) == F.col(f"_m{i}") for i, c in enumerate(keys)] + [F.col(order) > F.col("_mo")]
            remaining = remaining.join(cut, cond).select(*keys, order)
    return picked
