"""Bank statement jobs against SQL, and name-matching worked cases."""

import pytest

from ledgerline.operators import bank as BK


def test_holder_names(spark):
    # Made-up page-one lines of two statements and one commission report.
    lines = spark.createDataFrame(
        [
            ("r1-t", 1, 0, "Opening balance 10,000"),
            ("r1-t", 1, 1, "Amani   Shop FLOAT"),
            ("r1-t", 1, 2, "Closing balance 12,500"),
            ("r2-t", 1, 0, "Account Number : 4000"),
            ("r2-t", 1, 1, "Account Name : KATO SHOP FLOAT"),
            ("r2-t", 1, 2, "Date Narration"),
            ("r1-c", 1, 0, "Monthly agent report of May 2023 for SHOP"),
            ("r1-c", 1, 1, "amani commission acc"),
        ],
        "stmt_id string, page_no int, line_no int, text string",
    )
    got = {r.stmt_id: r.holder_name for r in BK.holder_names(lines).collect()}
    assert got == {"r1-t": "amani shop", "r2-t": "kato shop", "r1-c": "shop amani"}
    matched = {r.run_id: (r.score, r.matched) for r in BK.match_names(BK.holder_names(lines)).collect()}
    assert matched == {"r1": (100, True)}


def test_similarity_cases(spark):
    df = spark.createDataFrame([("amani shop", "amani stop"), ("amani shop", "amani kiosk")], "a string, b string")
    got = [r.s for r in df.select(BK.name_similarity(BK.token_sorted(df.a), BK.token_sorted(df.b)).alias("s")).collect()]
    assert got == [90, 67]


def test_report_commission_total(spark):
    # Made-up commission report: two TOTAL rows on page one.
    lines = spark.createDataFrame(
        [
            ("r9-c", 1, 0, "Monthly agent report of April 2024"),
            ("r9-c", 1, 1, "Cash In 10 1,000 10"),
            ("r9-c", 1, 2, "TOTAL 10 1,000 1,010"),
            ("r9-c", 1, 3, "TOTAL 5 500 5"),
            ("r9-c", 2, 0, "TOTAL 5 500 999"),
        ],
        "stmt_id string, page_no int, line_no int, text string",
    )
    row = BK.report_commissions(lines).first()
    assert str(row.txn_date) == "2024-04-30 00:00:00"
    assert float(row.amount) == 1015.0 and float(row.balance) == 0.0
