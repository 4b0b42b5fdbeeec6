"""Spark session settings shared by the command line, tests and benchmarks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on: UTC session clock (ledger times are naive
# local wall-clock values), adaptive execution so joins against per-account
# aggregates become broadcasts only when their measured size is small and hot
# accounts are split by the skew-join rule, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Python steps see whole files (zipped uploads) as rows: keep Arrow
    # batches small so one batch of files fits a Python worker's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerline",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in settings.items():
        if not key.startswith("spark.ui") and not key.startswith("spark.driver"):
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
    return spark


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and lineage-cutting tables.

    A cluster names it in ``spark.checkpoint.dir`` (shared storage); that
    setting always wins. Only when it is absent is a folder chosen here:
    ``fallback`` if given, else (in local mode only, where the machine's
    disk is the whole cluster) a fresh temporary folder. It becomes the Spark
    context's checkpoint folder, which later calls find there. A cluster session without the setting
    is an error: a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if fallback is None and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for checkpoints and stage tables")
    chosen = fallback or tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(chosen)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's streaming checkpoints and outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def save_stage(df: DataFrame, path: str, mode: str = "errorifexists", codec: str | None = None) -> DataFrame:
    """Write a stage's rows as Parquet and read them back.

    The plan behind them is cut and the planner sees their real size. Spark
    removes the shuffle files of this write as soon as it ends; otherwise those
    of all stages would stay on disk until the driver collects garbage.
    """
    conf, cleanup = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup, "false")
    conf.set(cleanup, "true")
    try:
        df.write.mode(mode).parquet(path, compression=codec)
    finally:
        conf.set(cleanup, before)
    return df.sparkSession.read.parquet(path)


def env_int(name: str, default: int) -> int:
    value = os.environ.get(name)
    return int(value) if value else default
