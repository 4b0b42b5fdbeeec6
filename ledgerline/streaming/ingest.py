"""Ingest wallet statements as they land.

The files of an upload may land in any order and far apart, and its manifest
may list files that never come. So each micro-batch keeps the rows that
arrived and judges every run it touched anew, over all rows of that run so
far, by exactly the batch wallet job. Only what changed since the run was last
judged is written: rows that are new or different, and the places of rows that
no longer hold. A run's latest reject counts.

Micro-batch ``e`` writes to ``epoch=e`` folders with overwrite, so a replayed
one replaces its own output. The list of judged runs is written last; until
then readers see none of the micro-batch's output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.operators import wallet as WL
from ledgerline.streaming.common import epoch_path, read_epochs, write_epoch

# Columns of the wallet ledger rows this job appends.
LEDGER_OUT = [
    "run_id", "stmt_id", "row_no", "acc_prvdr_code", "acc_number", "txn_id", "txn_date", "txn_type",
    "dr_amt", "cr_amt", "comms", "is_float", "balance",
]
PLACE = ["run_id", "stmt_id", "row_no"]
# Arrived rows and ledger rows are kept by a hash of their run, so a late file reads only its runs' share.
RUN_BUCKETS = 64


def _bucket() -> Column:
    return F.pmod(F.xxhash64("run_id"), F.lit(RUN_BUCKETS)).cast("int")


def _write(df: DataFrame, root: str, epoch_id: int) -> None:
    df.withColumn("run_bucket", _bucket()).write.mode("overwrite").partitionBy("run_bucket").parquet(epoch_path(root, epoch_id))


def start_wallet_ingest(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    requests: DataFrame,
    history: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the job; read its results with ``ingested_ledger`` and ``ingested_rejects``."""
    arrived_dir = f"{out_dir}/arrived"
    stored = StructType([*schema.fields]).add("epoch", "long").add("run_bucket", "integer")

    def process(batch: DataFrame, epoch_id: int) -> None:
        _write(batch, arrived_dir, epoch_id)
        arrived = spark.read.schema(stored).parquet(arrived_dir).where(F.col("epoch") <= epoch_id)
        touched = arrived.where(F.col("epoch") == epoch_id).select("run_bucket", "run_id").distinct().persist()
        buckets = [r["run_bucket"] for r in touched.select("run_bucket").distinct().collect()]
        touched = touched.select("run_id")
        rows = arrived.where(F.col("run_bucket").isin(buckets)).join(touched, "run_id", "left_semi").select(*schema.names)
        judged = requests.join(touched, "run_id", "left_semi")
        accounts = judged.select("acc_prvdr_code", F.trim("acc_number").alias("acc_number")).distinct()
        relevant = history.join(accounts, ["acc_prvdr_code", "acc_number"], "left_semi")
        ledger, rejects = WL.wallet_ledger(rows, judged, relevant)
        ledger = ledger.select(*LEDGER_OUT).persist()
        before = _valid_rows(spark, out_dir, ledger, epoch_id, buckets).join(touched, "run_id", "left_semi").persist()
        _write(before.exceptAll(ledger).select(*PLACE), f"{out_dir}/withdrawn", epoch_id)
        _write(ledger.exceptAll(before), f"{out_dir}/ledger", epoch_id)
        write_epoch(rejects, f"{out_dir}/rejects", epoch_id)
        write_epoch(touched, f"{out_dir}/judged", epoch_id)
        for df in (before, ledger, touched):
            df.unpersist()

    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _valid_rows(spark: SparkSession, out_dir: str, like: DataFrame, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """Ledger rows of finished micro-batches (``before`` one, or all) that none has withdrawn since."""
    finished = read_epochs(spark, f"{out_dir}/judged", like.select("run_id"), before).select("epoch").distinct()

    def written(name: str, shape: DataFrame) -> DataFrame:
        rows = read_epochs(spark, f"{out_dir}/{name}", shape.withColumn("run_bucket", _bucket()), before)
        rows = rows.where(F.col("run_bucket").isin(buckets)) if buckets else rows
        return rows.join(finished, "epoch", "left_semi")

    gone = written("withdrawn", like.select(*PLACE)).groupBy(*PLACE).agg(F.max("epoch").alias("gone"))
    rows = written("ledger", like).join(gone, PLACE, "left")
    return rows.where(F.col("gone").isNull() | (F.col("gone") <= F.col("epoch"))).select(*LEDGER_OUT)


def ingested_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ledger rows of every run judged so far."""
    money = "decimal(20,4)"
    like = spark.createDataFrame([], (
        "run_id string, stmt_id string, row_no long, acc_prvdr_code string, acc_number string, txn_id string, txn_date timestamp_ntz, "
        f"txn_type string, dr_amt {money}, cr_amt {money}, comms {money}, is_float boolean, balance {money}"
    ))
    return _valid_rows(spark, out_dir, like)


def ingested_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The runs whose latest verdict is a rejection: ``run_id`` and ``reason``."""
    latest = spark.read.parquet(f"{out_dir}/judged").groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    return spark.read.parquet(f"{out_dir}/rejects").join(latest, ["run_id", "epoch"], "left_semi").select("run_id", "reason")
