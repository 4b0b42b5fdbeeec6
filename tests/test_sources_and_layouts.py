"""File sources, archives, workbook cells, table recovery and header rules
on small hand-built inputs (all made up for these tests)."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F
from ledgerline.operators import headers as HD
from ledgerline.operators import layouts as LY
from ledgerline.operators import terminal as TM
from ledgerline.sources import workbooks as WK


def _zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, body in members:
            archive.writestr(name, body)
    return buffer.getvalue()


def _files(spark):
    # Made-up archives: one member, two members, an empty archive, and bytes
    # that are not a zip at all.
    return spark.createDataFrame([
        ("r1", "/in/r1/a.zip", _zip([("a.csv", b"x\n1\n")])),
        ("r2", "/in/r2/b.zip", _zip([("b1.csv", b"x\n2\n"), ("b2.csv", b"x\n3\n")])),
        ("r3", "/in/r3/c.zip", _zip([])),
        ("r4", "/in/r4/d.zip", b"not a zip"),
    ], "run_id string, path string, content binary")


def test_repair_deletes_shortest_spans(spark):
    lines = spark.createDataFrame([
        ("r", "/in/r/a.csv", 0, 0, "Time,Biller,Balance"),
        ("r", "/in/r/a.csv", 1, 1, "2024-01-02 10:11,Wallet Fund (north, east) x (a,b),1200"),
        ("r", "/in/r/a.csv", 2, 2, "2024-01-02 10:12,No note,1300"),
    ], "run_id string, path string, line_no int, row_no bigint, text string")
    got = sorted((r.biller, r.balance) for r in TM.read_repaired_csv(lines).collect())
    assert got == [("No note", "1300"), ("Wallet Fund  x", "1200")]


WORD = "stmt_id string, page_no int, word_no bigint, text string, x0 double, x1 double, top double, bottom double"


def test_header_bounds_and_rows_by_hand(spark):
    # Made-up page: header with a skipped currency column, two dated rows,
    # a continuation line and a footer below the last date word.
    words = spark.createDataFrame([
        ("s", 1, 0, "No.", 10.0, 20.0, 40.0, 50.0),
        ("s", 1, 1, "Date", 60.0, 84.0, 40.0, 50.0),
        ("s", 1, 2, "Currency", 100.0, 148.0, 40.0, 50.0),
        ("s", 1, 3, "Amount", 150.0, 186.0, 40.0, 50.0),
        ("s", 1, 4, "Balance", 250.0, 292.0, 40.0, 50.0),
        ("s", 1, 5, "Status", 320.0, 356.0, 40.0, 50.0),
        ("s", 1, 10, "2024-01-02", 60.0, 120.0, 80.0, 90.0),
        ("s", 1, 11, "500", 160.0, 178.0, 80.0, 90.0),
        ("s", 1, 12, "1500", 250.0, 274.0, 80.0, 90.0),
        ("s", 1, 13, "note", 160.0, 184.0, 92.0, 100.0),
        ("s", 1, 20, "3/1/2024", 60.0, 108.0, 110.0, 120.0),
        ("s", 1, 21, "-20", 160.0, 178.0, 110.0, 120.0),
        ("s", 1, 22, "1480", 250.0, 274.0, 110.0, 120.0),
        ("s", 1, 30, "footer", 60.0, 96.0, 200.0, 210.0),
    ], WORD)
    bounds = LY.header_column_bounds(words).collect()
    assert [(b.headers, b.edges) for b in bounds] == [(["Date", "Amount", "Balance"], [60.0, 150.0, 250.0, 302.0])]
    cells = {(r.row_no, r.header): r.text for r in LY.words_to_table(words, LY.header_column_bounds(words)).collect()}
    assert cells == {
        (1_000_000, "Date"): "2024-01-02", (1_000_000, "Amount"): "500 note", (1_000_000, "Balance"): "1500",
        (1_000_001, "Date"): "3/1/2024", (1_000_001, "Amount"): "-20", (1_000_001, "Balance"): "1480",
    }


def test_words_are_shuffled_once_for_their_table(spark, capsys):
    words = spark.createDataFrame([("s", 1, 0, "Date", 60.0, 84.0, 40.0, 50.0)], WORD)
    bounds = spark.createDataFrame([("s", ["Date"], [60.0, 90.0])], "stmt_id string, headers array<string>, edges array<double>")
    LY.words_to_table(words, bounds.hint("merge")).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2  # words and edges, by statement


def test_fixed_grid_rules_by_hand(spark):
    # Made-up grid page: a cropped title, a balance marker line, a dated row
    # with a wrapped reference, a line with only the description column
    # (a row of its own), and a cropped footer.
    rows = [
        ("b", 1, 0, "Title", 40.0, 70.0, 100.0, 110.0),
        ("b", 1, 1, "Balance at period start", 95.0, 160.0, 240.0, 250.0),
        ("b", 1, 2, "05", 40.0, 52.0, 260.0, 270.0),
        ("b", 1, 3, "Jan", 55.0, 73.0, 260.0, 270.0),
        ("b", 1, 4, "24", 75.0, 87.0, 260.0, 270.0),
        ("b", 1, 5, "REF1", 95.0, 119.0, 260.0, 270.0),
        ("b", 1, 6, "500", 422.0, 440.0, 260.0, 270.0),
        ("b", 1, 7, "A", 95.0, 101.0, 274.0, 284.0),
        ("b", 1, 8, "wrapped", 170.0, 212.0, 288.0, 298.0),
        ("b", 1, 9, "Page 1", 40.0, 76.0, 800.0, 810.0),
    ]
    words = spark.createDataFrame(rows, WORD).withColumn("page_height", F.lit(842.0))
    got = sorted((r.row_no, r.header, r.text) for r in LY.fixed_grid_to_table(words).collect())
    assert got == [
        (1_000_001, "Reference", "Balance at period start"),
        (1_000_002, "Book Date", "05 Jan 24"),
        (1_000_002, "Credit", "500"),
        (1_000_002, "Reference", "REF1 A"),
        (1_000_003, "Description", "wrapped"),
    ]


def test_predicted_names_by_hand(spark):
    # Made-up first rows of headerless files.
    df = spark.createDataFrame([
        (["2024-01-02 10:11:12", "Successful", "Cash in", "250788", "Ann", "250799", "Bob", "1,000", "10", "5000"],),
        (["2/1/2024 10:11:12", "Transfer", "250 7", "A", "250 8", "B", "n/a", "300", "900"],),
        (["x", "Float T", "7"],),
    ], "v array<string>")
    got = [r[0] for r in df.select(HD.predicted_names(F.col("v"))).collect()]
    assert got[0] == ["Date", "Status", "Type", "From", "From Name", "To", "To Name", "Amount", "Fee", "Balance"]
    assert got[1] == ["Date", "Type", "From", "From Name", "To", "To Name", "n/a", "Amount", "Balance"]
    assert got[2] == ["x", "Float T", "7"]


def test_column_numbers(spark):
    df = spark.createDataFrame([("A",), ("Z",), ("AA",), ("AB",), ("BA",)], "c string")
    assert [r[0] for r in df.select(WK.column_number(F.col("c"))).collect()] == [0, 25, 26, 27, 52]


def test_sheets_follow_the_workbook_order(spark):
    # Made-up workbook whose first sheet is stored as the second part.
    sheet = lambda text: f'<worksheet><row r="1"><c r="A1" t="inlineStr"><is><t>{text}</t></is></c></row></worksheet>'.encode()
    parts = [("xl/worksheets/sheet1.xml", sheet("later")), ("xl/worksheets/sheet2.xml", sheet("earlier"))]
    book = b'<workbook><sheets><sheet name="One" sheetId="2" r:id="rId7"/><sheet r:id="rId3" name="Two" sheetId="1"/></sheets></workbook>'
    links = b'<Relationships><Relationship Id="rId3" Target="worksheets/sheet1.xml"/><Relationship Target="/xl/worksheets/sheet2.xml" Id="rId7"/></Relationships>'
    files = spark.createDataFrame([
        ("r1", "/a.xlsx", _zip([*parts, ("xl/workbook.xml", book), ("xl/_rels/workbook.xml.rels", links)])), ("r2", "/b.xlsx", _zip(parts)),
    ], "run_id string, path string, content binary")
    found = {(r["run_id"], r["sheet_no"], r["sheet"], r["text"]) for r in WK.workbook_cells(files).collect()}
    assert found == {("r1", 1, "One", "earlier"), ("r1", 2, "Two", "later"), ("r2", 1, None, "later"), ("r2", 2, None, "earlier")}
    assert {r["text"] for r in WK.workbook_cells(files, first_sheet_only=True).collect()} == {"earlier", "later"}


def test_currency_balance_stands_in_for_balance(spark):
    # Made-up files; the second has both columns.
    headers = ["Date", "Type", "From", "To", "Amount", "CurrencyBalance"]
    values = ["2024-01-01 10:00:00", "Deposit", "1", "2", "5", "900"]
    cells = [("r", stmt, "txn_stmt", row, i, text) for stmt, more in (("a", []), ("b", ["Balance"])) for row, line in ((0, headers + more), (1, values + ["7"] * len(more))) for i, text in enumerate(line)]
    rows, rejects = HD.discover_headers(spark.createDataFrame(cells, "run_id string, stmt_id string, file_of string, row_no long, col_no int, text string"))
    assert {(r["stmt_id"], r["balance"]) for r in rows.collect()} == {("a", "900"), ("b", "7")}
    assert rejects.count() == 0


def test_cells_are_put_together_to_lines_once(spark, capsys):
    # A made-up file of one header and one line.
    headers = ["Date", "Type", "From", "To", "Amount", "Balance"]
    values = ["2024-01-01 10:00:00", "Deposit", "1", "2", "5", "900"]
    cells = [("r", "a", "txn_stmt", row, i, text) for row, line in ((0, headers), (1, values)) for i, text in enumerate(line)]
    rows, _ = HD.discover_headers(spark.createDataFrame(cells, "run_id string, stmt_id string, file_of string, row_no long, col_no int, text string"))
    assert [(r["row_no"], r["txn_date"], r["balance"], r["fee"]) for r in rows.collect()] == [(1, values[0], "900", None)]
    capsys.readouterr()
    rows.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("row_no" in line for line in shuffles)
