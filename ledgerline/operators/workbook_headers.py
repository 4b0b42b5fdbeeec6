"""Columns of wallet workbooks, recognised by their headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.bank import name_similarity, token_sorted

# Header names and the field that each column holds.
HEADER_FIELDS = {
    "Transaction ID": "txn_id", "Transaction Type": "txn_type", "Amount": "amount", "Commision Amount": "comms",
    "TAX": "tax", "Float Balance": "balance", "To Account": "description",
}
DATE_HEADER = "Date / Time"  # its spelling varies
FIELDS = ["txn_id", "txn_date", "txn_type", "amount", "comms", "tax", "balance", "description"]


def match_workbook_headers(sheets: DataFrame) -> DataFrame:
    """Rows of workbook sheets with every value under its own field.

    ``sheets`` has ``stmt_id``, ``row_no`` and ``cells`` (text by column); a
    sheet's header is row 0 and its data rows count from 1 there, from 0 in
    the result. Columns may come in any order. The date is in the column, among
    those with no known name, whose header is closest to "Date / Time".
    Missing commissions and taxes are '0'; other empty texts are null.
    """
    known = F.element_at(F.create_map(*[F.lit(x) for pair in HEADER_FIELDS.items() for x in pair]), F.col("header"))
    headers = sheets.where("row_no = 0").select("stmt_id", F.posexplode("cells").alias("at", "header")).withColumn("header", F.trim("header"))
    headers = headers.withColumn("field", known)
    unknown = headers.where("field IS NULL AND header != ''")
    closeness = unknown.select("header").distinct().select("header", name_similarity(token_sorted(F.col("header")), token_sorted(F.lit(DATE_HEADER))).alias("score"))
    dates = unknown.join(closeness, "header").groupBy("stmt_id").agg(F.max_by("at", F.struct(F.col("score"), -F.col("at"))).alias("at"))
    places = headers.where("field IS NOT NULL").select("stmt_id", "field", "at").unionByName(dates.select("stmt_id", F.lit("txn_date").alias("field"), "at"))
    places = places.groupBy("stmt_id").agg(*[F.min(F.when(F.col("field") == f, F.col("at"))).alias(f"_{f}") for f in FIELDS])

    def value(field: str):
        text = F.get("cells", F.col(f"_{field}"))
        if field in ("comms", "tax"):
            return F.when(F.trim(text) != "", text).otherwise("0").alias(field)
        return F.nullif(text, F.lit("")).alias(field)

    return sheets.where("row_no > 0").join(places, "stmt_id").select("stmt_id", (F.col("row_no") - 1).alias("row_no"), *[value(f) for f in FIELDS])
