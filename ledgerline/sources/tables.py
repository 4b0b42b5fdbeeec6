"""Readers for the stored tables a job works on.

Every table lives as Parquet under one folder (``<folder>/<name>.parquet``);
jobs take that folder as an argument. Parquet keeps column types, so readers
only prune columns; Catalyst pushes the projection and any later filter into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Canonical ledger column order.
LEDGER_COLUMNS = [
    "txn_id", "txn_date", "txn_type", "dr_amt", "cr_amt", "comms", "is_float",
    "balance", "acc_number", "acc_prvdr_code", "run_id", "ref_id",
]

# Columns that identify a ledger entry when deduplicating against stored rows.
LEDGER_KEY = ["acc_prvdr_code", "acc_number", "txn_date", "balance", "dr_amt", "cr_amt", "txn_id"]

ACCOUNT = ["acc_prvdr_code", "acc_number"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def ledger(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "ledger_history", columns)
