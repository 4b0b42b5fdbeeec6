"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir, save_stage

# Largest dimension table (in rows) that is ever shipped to every executor.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, *sources: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    Meant for model and rule tables that do not grow with the data. When
    ``sources`` are given, ``df`` is derived from them and has at most as many
    rows as their largest, so the (cheap, metadata-backed) counts of the
    stored source tables are checked instead of running ``df`` itself.
    Beyond the limit the join falls back to a shuffle join chosen by the
    planner.
    """
    checked = sources or (df,)
    if all(s.limit(max_rows + 1).count() <= max_rows for s in checked):
        return F.broadcast(df)
    return df


def keys_outside(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``key`` in ``rows`` that ``listed`` lacks, stored.

    Where a list covers nearly all rows, few values are outside it. The planner
    sees how small the stored table is, so the rows meet it without a shuffle,
    however long the list is.
    """
    outside = rows.select(key).distinct().join(listed.select(key), key, "left_anti")
    return save_stage(outside, new_work_dir(rows.sparkSession, "keys-outside"))


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equality on every key where null equals null."""
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return cond


def rows_not_in(history: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key (null equal to null) occurs in no ``history`` row.

    Null-safe equality is still an equi-join key for Spark, so this plans as a
    hash or sort-merge anti join (never a nested loop); only the distinct keys
    of ``history`` are shuffled.
    """
    stored = history.select(*keys).distinct()
    return batch.join(stored, null_safe_condition(batch, stored, keys), "left_anti")
