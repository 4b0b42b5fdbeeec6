"""Second scanned wallet layout: commission and withholding-tax rows of
their own, sharing the transaction id of the row they belong to.

The balance column interleaves two sub-ledgers: commission, tax and
transfer rows move the commission wallet, cash-in, cash-out and payment
rows the main one. Each candidate column is scored for balance continuity
within each sub-ledger apart, and the first column whose total reaches 10
is the balance column. Labels lose digits, accents and spaces. Each cash
row gets the last commissioning amount of its id, gross of the tax rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import amounts as A
from ledgerline.functions.labels import ACCENTED, UNACCENTED
from ledgerline.operators.scans import (
    ROW, _money, account_from_path, column_roles, continuity_hits, data_rows, first_page_cells, repaired_dates,
)
from ledgerline.operators.sequence import previous_values
from ledgerline.operators.workbook import pair_commissions, sides_by_type

COMMISSION_SIDE_PARTS = ["COMMISSIONING", "CUSTOM_WITHHOLDING_TAX", "TRANSFER"]
CASH_SIDE_PARTS = ["CASH_IN", "CASH_OUT", "PAYMENT"]
MIN_DUAL_SCORE = 10
ID_PATTERN = r"^[0-9]{11}$"


def paired_label(text: Column) -> Column:
    """Digits and accents dropped, spaces removed."""
    no_digits = F.regexp_replace(text, r"[0-9]", "")
    return F.regexp_replace(F.translate(no_digits, ACCENTED, UNACCENTED), r"\s", "")


def _any(label: Column, parts: list[str]) -> Column:
    hit = None
    for p in parts:
        h = F.coalesce(label.contains(p), F.lit(False))
        hit = h if hit is None else hit | h
    return hit


def sub_ledger(label: Column) -> Column:
    return F.when(_any(label, COMMISSION_SIDE_PARTS), F.lit("commission")).when(
        _any(label, CASH_SIDE_PARTS), F.lit("cash"))


def id_columns(cells: DataFrame, roles: DataFrame) -> DataFrame:
    """Per statement: the column (holding no other role) with the most
    11-digit ids, leftmost on ties."""
    taken = roles.where(F.col("col_no").isNotNull()).select("stmt_id", "col_no")
    counts = data_rows(cells).join(taken, ["stmt_id", "col_no"], "left_anti").groupBy("stmt_id", "col_no").agg(
        F.count_if(F.coalesce(F.trim("text").rlike(ID_PATTERN), F.lit(False))).alias("hits"))
    return counts.where(F.col("hits") > 0).groupBy("stmt_id").agg(
        F.max_by("col_no", F.struct(F.col("hits"), -F.col("col_no"))).alias("col_no"))


def _role_cells(body: DataFrame, roles: DataFrame, role: str, name: str) -> DataFrame:
    col = roles.where(F.col("role") == role).select("stmt_id", F.col("col_no").alias("_c"))
    return body.join(col, "stmt_id").where(F.col("col_no") == F.col("_c")).select(*ROW, F.col("text").alias(name))


def dual_balance_columns(cells: DataFrame, roles: DataFrame, min_score: int = MIN_DUAL_SCORE,
                         block_rows: int = 10_000) -> DataFrame:
    """Per statement: the leftmost free column whose continuity score, summed
    over both sub-ledgers (adjacent rows of the same sub-ledger), reaches
    ``min_score``. ``roles`` may include an ``id`` role."""
    body = data_rows(cells)
    amounts = _role_cells(body, roles, "amount", "_a").select(*ROW, _money(F.col("_a")).alias("a"))
    types = _role_cells(body, roles, "txn_type", "_t").select(*ROW, sub_ledger(paired_label(F.col("_t"))).alias("sub"))
    taken = roles.where(F.col("col_no").isNotNull()).select("stmt_id", "col_no")
    candidates = body.join(taken, ["stmt_id", "col_no"], "left_anti").select(
        "stmt_id", "row_no", "col_no", _money(F.col("text")).alias("b"))
    pairs = candidates.join(amounts, ROW).join(types.where(F.col("sub").isNotNull()), ROW)
    paired = previous_values(pairs, ["stmt_id", "col_no", "sub"], ["row_no"], F.floor(F.col("row_no") / block_rows),
                             ["a", "b"], "p")
    complete = F.col("pa").isNotNull() & F.col("pb").isNotNull() & F.col("a").isNotNull() & F.col("b").isNotNull()
    scored = paired.groupBy("stmt_id", "col_no").agg(
        F.sum(F.when(complete, continuity_hits(F.col("a"), F.col("b"), F.col("pa"), F.col("pb"))).otherwise(0)).alias("score"))
    return scored.where(F.col("score") >= min_score).groupBy("stmt_id").agg(F.min("col_no").alias("col_no"))


def paired_scan_ledger(cells: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows of second-layout scanned statements, and rejected
    statements (a missing role, id or balance column)."""
    from ledgerline.session import checkpoint_root

    # Roles, ids, balance scores, dates and rows all read the first-page
    # cells: materialize them once (reliable checkpoint in the shared folder).
    checkpoint_root(cells.sparkSession)
    page = first_page_cells(cells).checkpoint(eager=True)
    roles, role_rejects = column_roles(page)
    roles = roles.checkpoint(eager=True)
    ids = id_columns(page, roles).withColumn("role", F.lit("id"))
    with_ids = roles.select("stmt_id", "role", "col_no").unionByName(ids.select("stmt_id", "role", "col_no"))
    balance = dual_balance_columns(page, with_ids).withColumn("role", F.lit("balance"))
    wide = with_ids.where(F.col("col_no").isNotNull()).unionByName(balance.select("stmt_id", "role", "col_no"))
    body = data_rows(page).join(wide, ["stmt_id", "col_no"])
    per_row = body.groupBy(*ROW).agg(
        *[F.max(F.when(F.col("role") == r, F.col("text"))).alias(r) for r in ["id", "txn_type", "amount", "balance"]])
    complete = roles.groupBy("stmt_id").agg(F.count("col_no").alias("_n")).where("_n = 3").select("stmt_id")
    usable = complete.join(ids.select("stmt_id"), "stmt_id", "left_semi").join(balance.select("stmt_id"), "stmt_id", "left_semi")
    dates = repaired_dates(page, roles)
    rows = per_row.join(usable, "stmt_id", "left_semi").join(dates, ROW, "left")
    label = paired_label(F.col("txn_type"))
    amount = _money(F.col("amount"))
    staged = rows.select(
        *ROW, F.substring_index(F.col("stmt_id"), "/", 1).alias("run_id"), F.trim("id").alias("txn_id"),
        label.alias("txn_type"), amount.alias("amount_s"), F.abs(amount).cast(A.MONEY).alias("amount_u"),
        _money(F.col("balance")).alias("balance_c"), "txn_date")
    paired = pair_commissions(staged)
    debit, credit = sides_by_type(F.col("amount_s"), F.col("txn_type"))
    reqs = requests.select("run_id", "acc_prvdr_code")
    ledger = paired.join(reqs, "run_id", "left").select(
        "run_id", "stmt_id", "row_no",
        F.coalesce(F.col("acc_prvdr_code"), F.lit("UMTN")).alias("acc_prvdr_code"),
        account_from_path(F.col("stmt_id")).alias("acc_number"),
        "txn_id",
        F.col("txn_date").cast("timestamp_ntz").alias("txn_date"),
        "txn_type", debit.alias("dr_amt"), credit.alias("cr_amt"),
        F.col("comms_p").alias("comms"), F.lit(False).alias("is_float"),
        F.col("balance_c").alias("balance"),
    )
    statements = roles.select("stmt_id").distinct()
    no_id = statements.join(ids.select("stmt_id"), "stmt_id", "left_anti").withColumn("reason", F.lit("no id column"))
    no_balance = statements.join(balance.select("stmt_id"), "stmt_id", "left_anti").withColumn(
        "reason", F.lit("no balance column"))
    rejects = role_rejects.unionByName(no_id).unionByName(no_balance)
    return ledger, rejects
