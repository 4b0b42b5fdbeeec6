"""Merged scan rows and counterparty text on hand-built cells."""

from pyspark.sql import functions as F

from ledgerline.functions.text import party_identifier
from ledgerline.operators.scans import drop_merged_rows


def test_merged_rows_are_told_by_their_words(spark):
    cells = [
        ("s", 1, 0, 0, 3, " balance "), ("s", 1, 0, 0, 5, "BALANCE"),
        ("s", 2, 1, 0, 3, "1,000 2,000"), ("s", 2, 1, 0, 1, "a b c d e f"),
        ("s", 2, 2, 0, 3, "1\u00a02\u20033"),  # three numbers between spaces of other kinds
        ("s", 2, 3, 0, 1, "a b c d e f g"), ("s", 2, 3, 1, 1, "read again"),  # the later table counts
        ("s", 2, 4, 0, 1, "a b c d e f g"), ("s", 2, 5, 0, 5, "1 2 3"), ("s", 2, 6, 0, 3, None), ("s", 2, 7, 0, 3, "1 2 3"), ("s", 2, 7, 1, 3, None),
        ("t", 1, 0, 0, 3, "AMOUNT"), ("t", 1, 1, 0, 3, "1 2 3"),
    ]
    rows = spark.createDataFrame(cells, "stmt_id string, page_no int, row_no long, table_no int, col_no int, text string")
    kept = {(r["stmt_id"], r["row_no"]) for r in drop_merged_rows(rows).collect()}
    assert kept == {("s", n) for n in (0, 1, 3, 5, 6, 7)} | {("t", 0), ("t", 1)}


def test_party_identifiers(spark):
    texts = {"x. FRI:256 793134868/MSISDN": "FRI:256793134868", "é!": "", "abc": "abc", None: None, "aFbF": "FbF", "": ""}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", party_identifier(F.col("text")).alias("party"))
    assert {r["text"]: r["party"] for r in rows.collect()} == texts
