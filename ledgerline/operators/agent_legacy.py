"""Legacy agent statements: zipped CSV files with epoch-second times.

Each statement is a headed CSV (transaction id, account number, amount,
description, time, service). Header lines repeated inside the table and
per-transaction commission notices are dropped; times are epoch seconds
shown as Kampala wall time; balances are rebuilt from the newest balance
line as for current agent statements; classes come from case-sensitive
description keywords, and commission rows carry their amount as commission.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import amounts as A
from ledgerline.functions.dates import epoch_to_wall_time
from ledgerline.functions.text import first_match
from ledgerline.operators.agent import PROVIDER, rebuild_balances
from ledgerline.operators.statements import keep_last
from ledgerline.sources.files import headed_rows

ZONE = "Africa/Kampala"

# CSV header names and the field each one feeds.
HEADERS = {
    "Transaction ID": "transaction_id",
    "Account Number": "merchant_num",
    "Amount": "amount",
    "Description": "description",
    "Time": "time",
    "Service": "service",
}

# Description text of per-transaction commission notices, which are dropped
# (case-sensitive; the last one has two spaces before the colon).
DROPPED_NOTICES = ["deposit commission for transacting", "withdraw commission for transacting", "cashback  :"]

# Classes by case-sensitive description keywords, in order; else Retail Txn.
LEGACY_CLASSES: list[tuple[list[str], str]] = [
    (["agent commission"], "Commission"),
    (["Stock purchase", "Stock sent from", "Merchant bank deposit"], "Float Purchase"),
    (["Stock sent to"], "Float Transfer"),
]

# A description containing this word marks an opening or closing balance line.
BALANCE_MARKER = "balance"

# Staging key of a legacy statement row, within its run.
STAGING_KEY = ["run_id", "merchant_num", "time", "amount", "transaction_id"]


def csv_rows(lines: DataFrame) -> DataFrame:
    """Legacy statement lines to one row per data line with named fields."""
    return headed_rows(lines, HEADERS)


def kept_rows(rows: DataFrame) -> DataFrame:
    """Rows without repeated header lines and commission notices."""
    desc = F.col("description")
    header_again = F.coalesce(desc.contains("Description"), F.lit(False))
    notice = None
    for text in DROPPED_NOTICES:
        hit = F.coalesce(desc.contains(text), F.lit(False))
        notice = hit if notice is None else notice | hit
    return rows.where(~header_again & ~notice)


def legacy_class(description: Column) -> Column:
    return first_match(description, LEGACY_CLASSES, default=F.lit("Retail Txn"))


def legacy_agent_ledger(lines: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows of every legacy agent run, and rejects (rows and runs)."""
    runs = requests.where(F.upper(F.trim("acc_prvdr_code")) == PROVIDER).select(
        "run_id", F.trim("acc_number").alias("acc_number"))
    rows = kept_rows(csv_rows(lines.join(runs.select("run_id"), "run_id", "left_semi")))
    rows = keep_last(rows, STAGING_KEY, ["row_no"])
    prep = (
        rows.join(runs, "run_id")
        .withColumn("amount_c", A.clean_amount("amount"))
        .withColumn("bad_amount", A.is_bad_amount("amount"))
        .withColumn("txn_ts", epoch_to_wall_time(F.trim("time"), ZONE))
        .withColumn("is_marker", F.coalesce(F.col("description").contains(BALANCE_MARKER), F.lit(False)))
    )
    bad = prep.where(F.col("bad_amount") | F.col("txn_ts").isNull())
    row_rejects = bad.select(
        "run_id", F.col("path").alias("stmt_id"), "row_no",
        F.when(F.col("bad_amount"), F.lit("amount is not a number")).otherwise(F.lit("time is not epoch seconds")).alias("reason"))
    good = prep.where(~F.col("bad_amount") & F.col("txn_ts").isNotNull()).select(
        "run_id", "row_no", "acc_number", "transaction_id", "description", "txn_ts", "amount_c", "is_marker")
    balanced, run_rejects = rebuild_balances(good)
    klass = legacy_class(F.col("description"))
    debit, credit = A.split_signed("amount_c")
    zero = F.lit(0).cast(A.MONEY)
    ledger = balanced.withColumn("_class", klass).select(
        "run_id", "acc_number",
        F.trim("transaction_id").alias("txn_id"),
        F.col("txn_ts").alias("txn_date"),
        F.col("_class").alias("txn_type"),
        debit.alias("dr_amt"), credit.alias("cr_amt"),
        F.when(F.col("_class") == "Commission", F.col("amount_c")).otherwise(zero).cast(A.MONEY).alias("comms"),
        (F.col("_class") == "Float Purchase").alias("is_float"),
        F.col("balance_r").alias("balance"),
    )
    rejects = row_rejects.unionByName(run_rejects.select(
        "run_id", F.lit(None).cast("string").alias("stmt_id"), F.lit(None).cast("bigint").alias("row_no"), "reason"))
    return ledger, rejects
