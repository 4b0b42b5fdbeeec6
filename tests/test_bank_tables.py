"""Bank statement tables, outlet names and workbook headers on hand-built rows (invented)."""

import datetime as dt
from decimal import Decimal as D

from ledgerline.operators.bank_tables import BRANCH_COLUMNS, INTERNET_COLUMNS, outlet_names, stage_bank_rows
from ledgerline.operators.workbook_headers import match_workbook_headers


def test_both_layouts_become_transactions(spark):
    frame = lambda rows, columns: spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))
    internet = frame([
        tuple(INTERNET_COLUMNS), ("2024-03-05", " Cash in /a/b", "T1", "1,250.50", None, "-7,000"), ("2024-03-06", "/ref", "T\n2", "", "-3", "  "), tuple(INTERNET_COLUMNS),
    ], INTERNET_COLUMNS)
    branch = frame([
        ("05 Mar 24", "T3", "Cash out", "n\t1", "05 Mar 24", "-10", None, "5"), ("1 Jan 69", "T4", None, "x", "", "1", "2", "3"),
        ("05 Mar 24", "T5", None, None, "05 Mar 24", "", "2", "3"), tuple(BRANCH_COLUMNS), ("05 Mar 24", "Balance at Period End", "d", "n", "v", "0", "0", "9"),
    ], BRANCH_COLUMNS)
    assert sorted(tuple(r)[1:] for r in stage_bank_rows(internet, branch).collect()) == [
        (dt.date(1969, 1, 1), "T4", None, "x", D(1), D(2), D(3)),
        (dt.date(2024, 3, 5), "T1", "Cash in", " Cash in /a/b", None, D("1250.5"), D(7000)),
        (dt.date(2024, 3, 5), "T3", "Cash out", "n1", D(10), None, D(5)),
        (dt.date(2024, 3, 6), "T2", None, "/ref", D(3), None, None),
    ]


def test_topmost_outlet_wins(spark):
    names = spark.createDataFrame([("a", "printed"), ("b", "printed"), ("c", None), ("d", "printed")], "stmt_id string, holder_name string")
    outlets = spark.createDataFrame([("a", 2, "Later"), ("a", 1, "SHOP One"), ("a", 0, None), ("d", 0, None)], "stmt_id string, row_no int, outlet string")
    assert {tuple(r) for r in outlet_names(names, outlets).collect()} == {("a", "shop one"), ("b", "printed"), ("c", None), ("d", None)}


def test_columns_are_found_by_header(spark):
    sheets = [
        ("s", 0, [" TAX", "Remarks", "DATE TIME", "Amount ", "Transaction ID"]), ("s", 1, [" ", "r", "2024-01-01", "5 ", ""]),
        ("t", 0, ["Float Balance", "Date & Time"]), ("t", 3, ["1", ""]), ("u", 0, ["Amount"]), ("u", 1, ["7"]),
    ]
    got = match_workbook_headers(spark.createDataFrame(sheets, "stmt_id string, row_no long, cells array<string>"))
    found = {(r["stmt_id"], r["row_no"]): (r["txn_id"], r["txn_date"], r["amount"], r["comms"], r["tax"], r["balance"]) for r in got.collect()}
    assert found == {("s", 0): (None, "2024-01-01", "5 ", "0", "0", None), ("t", 2): (None, None, None, "0", "0", "1"), ("u", 0): (None, None, "7", "0", "0", None)}
