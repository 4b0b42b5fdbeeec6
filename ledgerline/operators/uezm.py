"""UEZM wallet statements: zipped workbooks that are often HTML tables.

Cells written as spreadsheet formulas (``="..."``) are unwrapped, blank
amounts count as 0, one account id must cover at least 90% of a run's rows
and equal the requested account. Debits are made absolute, the type is left
empty, commission comes from batch payout rows and the float flag from the
credit and the description.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import amounts as A
from ledgerline.operators.statements import elect_date_format, keep_last
from ledgerline.operators.wallet import dominant_from_counts
from ledgerline.sources.files import pick_headed

PROVIDER = "UEZM"

# Statement column headers and the field each one feeds.
HEADERS = {
    "Transaction Date": "transaction_date",
    "ID": "id1",
    "Transaction ID": "transaction_id",
    "Product ID": "product_id",
    "Description": "description",
    "Dr. Amount": "dr_amt",
    "Cr. Amount": "cr_amt",
    "Balance": "balance",
}

# Times such as 31/12/2024 08:15:00 PM.
DATE_PATTERNS: list[tuple[str, str]] = [
    ("d/M/yyyy h:m:s a", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} (AM|PM)$"),
]

# Right-trimmed description of commission payout rows.
PAYOUT = "NT Comm Batch Payout"
STAGING_KEY = ["run_id", "dr_amt", "cr_amt", "transaction_date", "transaction_id", "id1"]


def unwrap_formula(text: Column) -> Column:
    """A cell starting with ``="`` loses every ``=`` and ``"``."""
    return F.when(text.startswith('="'), F.translate(text, '="', "")).otherwise(text)


def is_float(description: Column, credit: Column) -> Column:
    """Float when the credit is not 0, unless the description names the
    airtime operator without a withdrawal or commission."""
    d = F.coalesce(F.rtrim(description), F.lit(""))
    airtime_only = d.contains("Airtel") & ~d.contains("Withdrawal") & ~d.contains("Comm")
    return (credit != 0) & ~airtime_only


def uezm_ledger(table_rows: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows of every UEZM run from its statement table rows
    (``run_id, path, line_no, row_no, cells``), and rejected runs."""
    runs = requests.where(F.upper(F.trim("acc_prvdr_code")) == PROVIDER).select(
        "run_id", F.trim("acc_number").alias("requested"))
    rows = pick_headed(table_rows.join(runs.select("run_id"), "run_id", "left_semi"), HEADERS, "cells")
    rows = rows.select("run_id", "path", "row_no", *[F.trim(unwrap_formula(F.col(f))).alias(f) for f in HEADERS.values()])
    dated = elect_date_format(rows, DATE_PATTERNS, text="transaction_date", file_key="path")
    counts = dated.where(F.col("id1").isNotNull()).groupBy("run_id", F.col("id1").alias("own_account")).agg(
        F.count(F.lit(1)).alias("n"))
    dominant = dominant_from_counts(counts, runs)
    bad = dated.groupBy("run_id").agg(
        F.max(F.col("pattern").isNull()).alias("no_pattern"),
        F.max(A.is_bad_amount("dr_amt") | A.is_bad_amount("cr_amt") | A.is_bad_amount("balance")).alias("bad_amount"))
    verdict = dominant.join(bad, "run_id", "left").select(
        "run_id",
        F.when(F.coalesce("no_pattern", F.lit(False)), F.lit("no date format fits a file"))
        .when(F.coalesce("bad_amount", F.lit(False)), F.lit("amount is not a number"))
        .when(~F.col("pass"), F.lit("dominant account check failed")).alias("reason"))
    rejects = verdict.where(F.col("reason").isNotNull())
    good = dated.join(verdict.where(F.col("reason").isNull()).select("run_id"), "run_id", "left_semi")
    good = keep_last(good, STAGING_KEY, ["row_no"])
    debit = F.abs(A.clean_amount("dr_amt")).cast(A.MONEY)
    credit = A.clean_amount("cr_amt")
    payout = F.coalesce(F.rtrim("description") == PAYOUT, F.lit(False))
    comms = (
        F.when(payout & (credit != 0), credit)
        .when(payout & (debit != 0), debit)
        .when(payout, F.lit(None))
        .otherwise(F.lit(0))
    ).cast(A.MONEY)
    ledger = good.select(
        "run_id",
        F.col("id1").alias("acc_number"),
        F.col("transaction_id").alias("txn_id"),
        F.col("txn_ts").alias("txn_date"),
        F.lit(None).cast("string").alias("txn_type"),
        debit.alias("dr_amt"),
        credit.alias("cr_amt"),
        comms.alias("comms"),
        is_float(F.col("description"), credit).alias("is_float"),
        A.clean_amount("balance").alias("balance"),
    )
    return ledger, rejects
