"""Table rows of bank statements, in either of the bank's two table layouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERNET, BRANCH = "internet_bnk_fmt_1", "bnk_fmt_1"
# The columns of each layout's tables.
INTERNET_COLUMNS = ["Date", "Narration", "Ref Number", "Money In", "Money Out", "Balance"]
BRANCH_COLUMNS = ["Book Date", "Reference", "Description", "Narration", "Value Date", "Debit", "Credit", "Closing Balance"]
BALANCE_MARKERS = ["Balance at Period Start", "Balance at Period End"]


def _cleaned(cells: DataFrame, columns: list[str]) -> DataFrame:
    """Cells without tabs and line breaks, blank ones null; repeated header rows are dropped."""
    text = {c: F.regexp_replace(F.col(f"`{c}`"), r"[\t\r\n]", "") for c in columns}
    rows = cells.select(*[F.when(F.trim(t) != "", t).alias(c) for c, t in text.items()])
    header = reduce(Column.__and__, [F.col(f"`{c}`").eqNullSafe(F.lit(c)) for c in columns])
    return rows.where(~header)


def _size(column: str) -> Column:
    return F.abs(F.regexp_replace(F.col(f"`{column}`"), ",", "").try_cast("decimal(20,4)"))


def _short_date(column: str) -> Column:
    """Date of text as ``05 Mar 24``; two-digit years mean 1969 to 2068."""
    text = F.trim(F.col(f"`{column}`"))
    year = F.substring(text, -2, 2)
    century = F.when(year >= "69", "19").otherwise("20")
    return F.try_to_date(F.concat(F.substring_index(text, " ", 2), F.lit(" "), century, year), "d MMM yyyy")


def stage_bank_rows(internet: DataFrame, branch: DataFrame, most_blanks: int = 2) -> DataFrame:
    """Transactions of both layouts in one shape, a row for each table row.

    ``internet`` has ``INTERNET_COLUMNS`` and ``branch`` ``BRANCH_COLUMNS``, all
    text. Header rows may recur anywhere. Of ``branch``, rows that only state
    a period's balance are dropped, and those with more than ``most_blanks``
    blank cells, which belong to the table's frame. Amounts lose their sign,
    as their column tells the direction.
    """
    internet = _cleaned(internet, INTERNET_COLUMNS).select(
        F.lit(INTERNET).alias("layout"), F.try_to_date(F.trim("Date"), "yyyy-M-d").alias("txn_date"), F.col("Ref Number").alias("txn_id"),
        F.nullif(F.trim(F.substring_index("Narration", "/", 1)), F.lit("")).alias("txn_type"), F.col("Narration").alias("descr"),
        _size("Money Out").alias("dr_amt"), _size("Money In").alias("cr_amt"), _size("Balance").alias("balance"),
    )
    blanks = reduce(Column.__add__, [F.col(f"`{c}`").isNull().cast("int") for c in BRANCH_COLUMNS])
    marker = F.coalesce(F.trim("Reference").isin(*BALANCE_MARKERS), F.lit(False))
    branch = _cleaned(branch, BRANCH_COLUMNS).where(~marker & (blanks <= most_blanks)).select(
        F.lit(BRANCH).alias("layout"), _short_date("Book Date").alias("txn_date"), F.col("Reference").alias("txn_id"),
        F.col("Description").alias("txn_type"), F.col("Narration").alias("descr"),
        _size("Debit").alias("dr_amt"), _size("Credit").alias("cr_amt"), _size("Closing Balance").alias("balance"),
    )
    return internet.unionByName(branch)


def outlet_names(names: DataFrame, outlets: DataFrame) -> DataFrame:
    """``holder_name`` of each commission report: its table's topmost outlet, else the name printed on page one.

    ``names`` has ``stmt_id`` and ``holder_name``; ``outlets`` has ``stmt_id``,
    ``row_no`` and ``outlet`` for every table row of reports with an outlet
    column. A table without any outlet gives null.
    """
    named = F.col("outlet").isNotNull()
    topmost = outlets.groupBy("stmt_id").agg(F.min_by("outlet", F.when(named, F.col("row_no"))).alias("outlet"), F.lit(True).alias("listed"))
    name = F.when(F.col("listed"), F.lower("outlet")).otherwise(F.col("holder_name"))
    return names.join(topmost, "stmt_id", "left").select("stmt_id", name.alias("holder_name"))
