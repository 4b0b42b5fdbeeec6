"""Staging overlapping wallet and agent uploads in the order they came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import agent as AG
from ledgerline.operators import claims as CL
from ledgerline.operators import wallet as WL
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import ACCOUNT, read_table


def offered_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """What every wallet and agent upload offers for staging, and the uploads rejected as a whole."""
    requests = read_table(spark, base_dir, "upload_requests")
    runs = requests.select("run_id", "run_seq", "acc_prvdr_code", F.trim("acc_number").alias("acc_number"))
    wallet, rejected = WL.valid_rows(read_table(spark, base_dir, "wallet_rows"), requests)
    wallet = wallet.select(
        "run_id", "stmt_id", "row_no", F.col("txn_ts").alias("txn_date"), F.col("amount_c").alias("amount"), F.col("balance_c").alias("balance"),
        F.lit(None).cast("string").alias("txn_ref_id"), F.lit(False).alias("is_balance"), F.lit(False).alias("needs_balance"),
    )
    money = F.lit(None).cast("decimal(20,4)")
    agent = AG.prepared(read_table(spark, base_dir, "agent_rows")).where(~F.col("bad_amount") & F.col("txn_ts").isNotNull()).select(
        "run_id", "stmt_id", "row_no", F.col("txn_ts").alias("txn_date"), money.alias("amount"), money.alias("balance"),
        "txn_ref_id", F.col("is_marker").alias("is_balance"), F.lit(True).alias("needs_balance"),
    )
    agent = agent.join(runs.where(F.col("acc_prvdr_code") == AG.PROVIDER).select("run_id"), "run_id", "left_semi")
    return wallet.unionByName(agent).join(runs, "run_id"), rejected


def stage_uploads(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the staged rows to ``out_dir/staged`` and each upload's outcome, with the error if it failed, to ``out_dir/outcomes``."""
    offers, rejected = offered_rows(spark, base_dir)
    staged, failed = CL.stage_in_order(offers)
    staged.write.mode("overwrite").parquet(f"{out_dir}/staged")
    runs = read_table(spark, base_dir, "upload_requests").where(F.col("acc_prvdr_code").isin(WL.PROVIDER, AG.PROVIDER))
    outcomes = CL.upload_outcomes(runs, spark.read.parquet(f"{out_dir}/staged"), failed, rejected)
    outcomes.write.mode("overwrite").parquet(f"{out_dir}/outcomes")


def stage_uploads_in_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows that each upload stages: every transaction once, by the first upload that doesn't fail."""
    out = new_work_dir(spark, "staged-uploads")
    stage_uploads(spark, base_dir, out)
    return spark.read.parquet(f"{out}/staged").select(*ACCOUNT, "run_id", "stmt_id", "row_no")
