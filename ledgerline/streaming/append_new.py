"""Append ledger rows arriving as a stream, keeping only keys not stored yet.

The target table is partitioned by the month of the transaction. A
micro-batch looks its keys up in the months that it holds, however late they
are, and appends only rows whose key is in none of them; nothing is kept in
the stream's own state. A stored key may still turn up with a greater ref_id.
Such rows go to a small table beside the target, and readers put them in the
place of the stored ones.

Micro-batch ``e`` writes to ``epoch=e`` folders with overwrite and looks at
earlier ones only, so a replayed one replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.operators.joins import bounded_broadcast, null_safe_condition
from ledgerline.operators.statements import keep_last
from ledgerline.sources.tables import LEDGER_COLUMNS, LEDGER_KEY
from ledgerline.streaming.common import epoch_path, read_epochs

NO_DATE = "none"  # month of rows without a date


def _write(df: DataFrame, root: str, epoch_id: int) -> None:
    df.write.mode("overwrite").partitionBy("month").parquet(epoch_path(root, epoch_id))


def _stored(spark: SparkSession, root: str, like: DataFrame, before: int | None = None) -> DataFrame:
    return read_epochs(spark, root, like, before).withColumn("month", F.col("month").cast("string"))


def unseen_or_newer(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """The newest arrived row (``_row``) of each key that is not stored, or stored (``_known``) with a smaller ref_id."""
    # Arrived rows and stored keys meet in one grouping, which takes null as equal to null.
    others = [c for c in batch.columns if c not in keys]
    both = batch.select(*keys, F.struct(*others).alias("_row"), F.lit(False).alias("_stored")).unionByName(
        stored.select(*keys, F.struct("ref_id").alias("_row"), F.lit(True).alias("_stored")), allowMissingColumns=True)
    version = F.struct("_row.ref_id")
    # Few keys repeat, so rows are dealt out first: grouping them before that as well would sort whole files to no use.
    met = both.repartition(*keys).groupBy(*keys).agg(
        F.max_by("_row", F.when(~F.col("_stored"), version)).alias("_row"), F.max(F.when(F.col("_stored"), version)).alias("_known"))
    return met.where(F.col("_row").isNotNull() & (F.col("_known").isNull() | (F.col("_row.ref_id") > F.col("_known.ref_id"))))


def start_append_new(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    target_dir: str,
    checkpoint_dir: str,
    keys: list[str] | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the job: new files under ``source_dir`` → rows with unseen keys
    appended to ``target_dir/rows``, newer versions of stored rows to
    ``target_dir/newer``. Read both with ``current_rows``."""
    keys = keys or LEDGER_KEY

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.withColumn("month", F.coalesce(F.date_format("txn_date", "yyyy-MM"), F.lit(NO_DATE)))
        months = [r["month"] for r in batch.select("month").distinct().collect()]  # one row a month
        stored = _stored(batch.sparkSession, f"{target_dir}/rows", batch, epoch_id).where(F.col("month").isin(months))
        kept = unseen_or_newer(batch, stored, keys).persist()
        unseen = F.col("_known").isNull()
        _write(kept.where(unseen).select(*keys, "_row.*").select(*batch.columns), f"{target_dir}/rows", epoch_id)
        _write(kept.where(~unseen).select(*keys, "_row.*").select(*batch.columns), f"{target_dir}/newer", epoch_id)
        kept.unpersist()

    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_rows(spark: SparkSession, target_dir: str, keys: list[str] | None = None) -> DataFrame:
    """The appended rows, one per key: the one with the greatest ref_id."""
    keys = keys or LEDGER_KEY
    rows = spark.read.parquet(f"{target_dir}/rows").select(*LEDGER_COLUMNS)
    written = read_epochs(spark, f"{target_dir}/newer", rows).select(*LEDGER_COLUMNS)
    newer = keep_last(written, keys, ["ref_id"])
    # Newer versions are few as a rule; then the stored rows need no shuffle to meet them.
    replaced = bounded_broadcast(newer.select(*keys), written)
    return rows.join(replaced, null_safe_condition(rows, replaced, keys), "left_anti").unionByName(newer)
