"""Payment-terminal (UISG) statements: CSV exports whose free-text cells may
hold unquoted commas inside parentheses.

Before splitting, every shortest ``(...)`` span on a line is deleted (the
commas it may hide would shift the columns). Rows are classified by
lower-cased biller keywords; float adjustments are dropped; commission rows
carry their credit as commission and float purchases are flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import amounts as A
from ledgerline.functions.dates import parse_timestamp
from ledgerline.functions.text import first_match
from ledgerline.operators.statements import keep_last
from ledgerline.sources.files import headed_rows

PROVIDER = "UISG"

# CSV header names and the field each one feeds ("Surchage" is spelled as
# the terminal writes it).
HEADERS = {
    "Time": "time",
    "Terminal": "terminal",
    "Request Ref": "req_ref",
    "TranType": "tran_type",
    "Biller": "biller",
    "Customer": "customer",
    "Narration": "narration",
    "Resp Code": "resp_code",
    "Surchage": "surcharge",
    "Debit Amt": "debit_amt",
    "Credit Amt": "credit_amt",
    "Balance": "balance",
}

# Classes by lower-cased biller keywords, in order; else Retail Txn.
TERMINAL_CLASSES: list[tuple[list[str], str]] = [
    (["isw float distribution", "isw paypoint agent", "quickteller float purchase", "wallet fund"], "Float Purchase"),
    (["agent commission", "wallet refund"], "Commission"),
    (["opening credit sum", "opening debit sum"], "Float Adjustment"),
    (["wallet deposit"], "Float Transfer"),
    (["wallet debit"], "Recovery"),
    (["paypoint cards"], "POS Float Load"),
]
DROPPED_CLASS = "Float Adjustment"

TIME_PATTERN = ("yyyy-M-d H:m", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}$")

# Staging key of a terminal row within its run.
STAGING_KEY = ["run_id", "balance", "req_ref", "time"]


def without_parentheses(text: Column) -> Column:
    """Delete every shortest parenthesised span of a line."""
    return F.regexp_replace(text, r"\([^\r\n]*?\)", "")


def read_repaired_csv(lines: DataFrame) -> DataFrame:
    """Terminal CSV lines, repaired, to one row per data line with the named
    fields, values trimmed."""
    repaired = lines.withColumn("text", without_parentheses(F.col("text")))
    rows = headed_rows(repaired, HEADERS)
    return rows.select("run_id", "path", "row_no", *[F.trim(F.col(f)).alias(f) for f in HEADERS.values()])


def terminal_class(biller: Column) -> Column:
    return first_match(F.lower(F.trim(biller)), TERMINAL_CLASSES, default=F.lit("Retail Txn"))


def terminal_ledger(rows: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows of every terminal run and rejected rows."""
    runs = requests.where(F.upper(F.trim("acc_prvdr_code")) == PROVIDER).select(
        "run_id", F.trim("acc_number").alias("acc_number"))
    rows = keep_last(rows.join(runs.select("run_id"), "run_id", "left_semi"), STAGING_KEY, ["row_no"])
    prep = rows.join(runs, "run_id").select(
        "*",
        parse_timestamp("time", TIME_PATTERN).alias("txn_ts"),
        A.clean_amount("debit_amt", signed=False).alias("dr"),
        A.clean_amount("credit_amt", signed=False).alias("cr"),
        A.clean_amount("balance").alias("bal"),
        terminal_class(F.col("biller")).alias("klass"),
    )
    reason = (
        F.when(F.col("txn_ts").isNull(), F.lit("date does not parse"))
        .when(F.col("dr").isNull() | F.col("cr").isNull() | F.col("bal").isNull(), F.lit("amount is not a number"))
    )
    checked = prep.withColumn("reason", reason)
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "run_id", F.col("path").alias("stmt_id"), "row_no", "reason")
    kept = checked.where(F.col("reason").isNull() & (F.col("klass") != DROPPED_CLASS))
    zero = F.lit(0).cast(A.MONEY)
    ledger = kept.select(
        "run_id", "acc_number",
        F.col("req_ref").alias("txn_id"),
        F.col("txn_ts").alias("txn_date"),
        F.col("klass").alias("txn_type"),
        F.col("dr").alias("dr_amt"),
        F.col("cr").alias("cr_amt"),
        F.when(F.col("klass") == "Commission", F.col("cr")).otherwise(zero).alias("comms"),
        (F.col("klass") == "Float Purchase").alias("is_float"),
        F.col("bal").alias("balance"),
    )
    return ledger, rejects
