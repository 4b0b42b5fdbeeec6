"""Column roles and the balance column recovered from a made-up scanned grid."""

from ledgerline.operators import scans as SC


def test_roles_and_balance(spark):
    # Made-up OCR grid: header row, 14 data rows, columns in an odd order.
    header = ["BAL", "ID", "TYPE", "AMOUNT", "DATE", "NOTE"]
    rows = [[str(1000 + 0), "1", "x", "0", "01/01/2023 10:00", "a"]]
    balance = 1000
    for i in range(1, 15):
        amount = -50 * i if i % 2 else 30 * i
        balance += amount
        rows.append([f"{balance:,}", str(100 + i), "CASH_OUT" if amount > 0 else "CASH_IN",
                     str(amount), f"{i + 1:02d}/01/2023 10:00", "n"])
    cells = []
    for c, text in enumerate(header):
        cells.append(("s/1_x.pdf", 1, 0, 0, c, text))
    for r, values in enumerate(rows, start=1):
        for c, text in enumerate(values):
            cells.append(("s/1_x.pdf", 1, 0, r, c, text))
    df = spark.createDataFrame(cells, "stmt_id string, page_no int, table_no int, row_no long, col_no int, text string")
    page = SC.first_page_cells(df)
    roles, rejects = SC.column_roles(page)
    got = {r.role: r.col_no for r in roles.collect()}
    assert got == {"txn_date": 4, "txn_type": 2, "amount": 3}
    assert rejects.count() == 0
    assert [r.col_no for r in SC.balance_columns(page, roles).collect()] == [0]


def test_scan_ledger_reads_its_cells_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    # Made-up cells: a heading and three rows.
    table = [["Date", "Type", "Amount", "Balance"], *[[f"0{i}/01/2024", "CASH_IN", "-5", str(100 + 5 * i)] for i in (1, 2, 3)]]
    cells = [("r1/250_a.pdf", 1, 0, i, k, text) for i, row in enumerate(table) for k, text in enumerate(row)]
    schema = "stmt_id string, page_no int, table_no int, row_no int, col_no int, text string"
    requests = spark.createDataFrame([("r1", "UMTN")], "run_id string, acc_prvdr_code string")
    ledger, rejects = SC.scan_ledger(spark.createDataFrame(cells, schema).mapInPandas(counted, schema), requests)
    ledger.count(), rejects.count()
    assert seen.value == len(cells)
