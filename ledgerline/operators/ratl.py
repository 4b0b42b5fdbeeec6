"""Second wallet operator's workbooks (RATL): rows with a CR/DR entry code,
day-only dates, and commissions paid as COMDISB transfers.

A file must carry every expected column (a column with no value in the file
counts as missing), use one of the day-only date formats for its whole date
column, and have one account cover at least 90% of its rows, equal to the
requested account. Credits and debits follow the entry code with the amount
as written; a COMDISB transfer's amount is its commission (negative on a
debit); rows are never float.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import amounts as A
from ledgerline.operators.statements import elect_date_format, keep_last
from ledgerline.operators.wallet import dominant_from_counts

PROVIDER = "RATL"

# Columns every statement file must carry.
REQUIRED_COLUMNS = [
    "transfer_id", "entry_type", "service_type", "transfer_subtype", "account_id", "second_party_account_id",
    "transfer_value", "previous_balance", "post_balance", "transaction_type", "requested_value",
    "transfer_status", "attr_1_value",
]

# Day-only date formats, tried in order for a file's whole date column.
DATE_PATTERNS: list[tuple[str, str]] = [
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
]

COMMISSION_TYPE = "COMDISB"
STAGING_KEY = ["run_id", "transfer_date", "transfer_id", "account_id", "post_balance"]


def missing_columns(rows: DataFrame, file_key: str = "stmt_id") -> DataFrame:
    """Per file: the expected columns holding no value (one aggregate)."""
    counts = rows.groupBy("run_id", file_key).agg(*[F.count(c).alias(c) for c in REQUIRED_COLUMNS])
    missing = F.filter(F.array(*[F.when(F.col(c) == 0, F.lit(c)) for c in REQUIRED_COLUMNS]), lambda x: x.isNotNull())
    return counts.select("run_id", file_key, missing.alias("missing"))


def ratl_ledger(rows: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows of every RATL run, and rejected runs with their reasons."""
    runs = requests.where(F.upper(F.trim("acc_prvdr_code")) == PROVIDER).select(
        "run_id", F.trim("acc_number").alias("requested"))
    rows = rows.join(runs.select("run_id"), "run_id", "left_semi")
    rows = rows.select("run_id", "stmt_id", "row_no", *[F.trim(c).alias(c) for c in REQUIRED_COLUMNS + ["transfer_date"]])
    files = missing_columns(rows)
    dated = elect_date_format(rows, DATE_PATTERNS, text="transfer_date", out="txn_day")
    counts = dated.where(F.col("account_id").isNotNull()).groupBy("run_id", F.col("account_id").alias("own_account")).agg(
        F.count(F.lit(1)).alias("n"))
    dominant = dominant_from_counts(counts, runs)
    per_run = (
        files.groupBy("run_id").agg(F.flatten(F.collect_list("missing")).alias("missing"))
        .join(dated.groupBy("run_id").agg(F.max(F.col("pattern").isNull()).alias("no_pattern"),
                                          F.max(A.is_bad_amount("transfer_value") | A.is_bad_amount("post_balance"))
                                          .alias("bad_amount")), "run_id", "left")
        .join(dominant.select("run_id", "pass"), "run_id", "right")
    )
    reason = (
        F.when(F.size(F.coalesce("missing", F.array())) > 0,
               F.concat(F.lit("missing columns: "), F.array_join(F.array_sort(F.array_distinct("missing")), ", ")))
        .when(F.coalesce("no_pattern", F.lit(False)), F.lit("no date format fits a file"))
        .when(F.coalesce("bad_amount", F.lit(False)), F.lit("amount is not a number"))
        .when(~F.col("pass"), F.lit("dominant account check failed"))
    )
    verdict = per_run.select("run_id", reason.alias("reason"))
    rejects = verdict.where(F.col("reason").isNotNull())
    good = dated.join(verdict.where(F.col("reason").isNull()).select("run_id"), "run_id", "left_semi")
    good = keep_last(good, STAGING_KEY, ["row_no"]).join(runs, "run_id")
    amount = A.clean_amount("transfer_value")
    entry = F.upper(F.col("entry_type"))
    zero = F.lit(0).cast(A.MONEY)
    is_comm = F.coalesce(F.col("service_type") == COMMISSION_TYPE, F.lit(False))
    ledger = good.select(
        "run_id",
        F.col("requested").alias("acc_number"),
        F.col("transfer_id").alias("txn_id"),
        F.col("txn_day").cast("timestamp_ntz").alias("txn_date"),
        F.col("service_type").alias("txn_type"),
        F.when(entry == "DR", amount).otherwise(zero).cast(A.MONEY).alias("dr_amt"),
        F.when(entry == "CR", amount).otherwise(zero).cast(A.MONEY).alias("cr_amt"),
        F.when(is_comm & (entry == "CR"), amount).when(is_comm & (entry == "DR"), -amount)
        .otherwise(zero).cast(A.MONEY).alias("comms"),
        F.lit(False).alias("is_float"),
        A.clean_amount("post_balance").alias("balance"),
    )
    return ledger, rejects
