"""Second-operator statements: PDF tables (as cells) turned into ledger rows.

Tables are extracted per page with the header on page one; cells may hold
line breaks. Dates carry no time, amounts are signed (positive credits), the
commission is the operator's own deposit and withdrawal tariff with no tax,
and rows are never float. The ledger files these accounts under the wallet
workbook provider code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import amounts as A
from ledgerline.functions.dates import first_date
from ledgerline.functions.tariffs import airtel_fee
from ledgerline.operators.scans import account_from_path, stitch_pages

PROVIDER = "UMTN"

# Statement column headers and the ledger field each one feeds.
HEADERS = {
    "Transaction ID": "txn_id",
    "Transaction Date": "txn_date",
    "Transaction Type": "txn_type",
    "Amount": "amount",
    "Balance": "balance",
}

# Day-only date shapes of these statements, tried in order.
DATE_PATTERNS: list[tuple[str, str]] = [
    ("d-M-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
]


def one_line(text: Column) -> Column:
    """Line breaks (real or escaped) and tabs become one space; trimmed."""
    return F.trim(F.regexp_replace(text, r"(\\[nrt]|[\n\r\t])+", " "))


def table_rows(cells: DataFrame) -> DataFrame:
    """One row per statement line with the headed fields as columns."""
    stitched = stitch_pages(cells).withColumn("text", one_line(F.col("text")))
    header = one_line(F.col("header"))
    return stitched.groupBy("stmt_id", "seq").agg(
        *[F.max(F.when(header == h, F.col("text"))).alias(name) for h, name in HEADERS.items()]
    )


def airtel_ledger(cells: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows of every second-operator statement, and rejected rows
    (unparseable dates or amounts)."""
    rows = table_rows(cells).withColumn("run_id", F.substring_index(F.col("stmt_id"), "/", 1))
    runs = requests.select("run_id").distinct()
    rows = rows.join(runs, "run_id", "left_semi")
    day = first_date(F.col("txn_date"), DATE_PATTERNS)
    amount = A.clean_amount(F.col("amount"))
    checked = rows.select(
        "*", day.alias("_day"), amount.alias("_amount"), A.clean_amount(F.col("balance")).alias("_balance"),
    )
    reason = (
        F.when(F.col("_day").isNull(), F.lit("date does not parse"))
        .when(F.col("_amount").isNull() | F.col("_balance").isNull(), F.lit("amount is not a number"))
    )
    checked = checked.withColumn("reason", reason)
    rejects = checked.where(F.col("reason").isNotNull()).select("run_id", "stmt_id", F.col("seq").alias("row_no"), "reason")
    good = checked.where(F.col("reason").isNull())
    debit, credit = A.split_signed(F.col("_amount"))
    zero = F.lit(0).cast(A.MONEY)
    ledger = good.select(
        "run_id",
        account_from_path(F.col("stmt_id")).alias("acc_number"),
        "txn_id",
        F.col("_day").cast("timestamp_ntz").alias("txn_date"),
        "txn_type",
        debit.alias("dr_amt"),
        credit.alias("cr_amt"),
        F.coalesce(airtel_fee(F.abs(F.col("_amount")), F.col("txn_type")), zero).alias("comms"),
        F.lit(False).alias("is_float"),
        F.col("_balance").alias("balance"),
    )
    return ledger, rejects
