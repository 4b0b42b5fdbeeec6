"""Writers for ledger, staging, rejects and run-status tables.

Parquet has no UPDATE or DELETE, so every table is append-only and
partitioned by a batch id; a retried batch overwrites only its own partition
(dynamic partition overwrite), and readers join to the run log to see only
finished runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REJECT_COLUMNS = ["run_id", "stmt_id", "ref_id", "stage", "reason", "row_json"]


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (safe to retry a batch)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def as_rejects(df: DataFrame, stage: str, reason, run_id="run_id", stmt_id=None, ref_id=None) -> DataFrame:
    """Shape rows into the shared rejects layout, keeping the row as JSON."""
    def col_or_null(c):
        if c is None:
            return F.lit(None).cast("string")
        return F.col(c).cast("string") if isinstance(c, str) else c

    reason_col = F.lit(reason) if isinstance(reason, str) else reason
    return df.select(
        col_or_null(run_id).alias("run_id"),
        col_or_null(stmt_id).alias("stmt_id"),
        col_or_null(ref_id).alias("ref_id"),
        F.lit(stage).alias("stage"),
        reason_col.cast("string").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
    )
