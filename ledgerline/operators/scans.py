"""Scanned statements: OCR cells to table rows.

The cells table holds one row per recognised cell (statement, page, table,
row, column, text). Column order differs per file, so the roles of columns
are discovered from their contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import SCAN_DATE_PATTERNS, first_date
from ledgerline.functions.labels import type_label
from ledgerline.operators.sequence import fill_from_neighbours, first_k_per_group
from ledgerline.operators.statements import keep_last

GRID_WIDTH = 13
HEADER_WORDS = ["ID", "TYPE", "SUBSCRIBER"]
TYPE_WORDS = ["CASH_IN", "CASH_OUT", "TRANSFER", "EXTERNAL", "WITHDRAW_MONEY", "DEPOSIT_MONEY"]
ROLES = ["txn_date", "txn_type", "amount"]
ROW = ["stmt_id", "row_no"]


def first_page_cells(cells: DataFrame) -> DataFrame:
    """Cells of page 1, the highest table_no winning each position."""
    page = cells.where(F.col("page_no") == 1).select("stmt_id", "row_no", "col_no", "table_no", "text")
    return keep_last(page, ["stmt_id", "row_no", "col_no"], ["table_no"])


def pivot_grid(cells: DataFrame, width: int = GRID_WIDTH) -> DataFrame:
    """Page-1 cells as positional rows ``c0`` .. ``c{width-1}``."""
    page = cells.where(F.col("page_no") == 1)
    cols = []
    for i in range(width):
        here = F.col("col_no") == i
        cols.append(F.max_by(F.when(here, F.col("text")), F.when(here, F.col("table_no"))).alias(f"c{i}"))
    return page.groupBy(*ROW).agg(*cols)


def account_from_path(stmt_id: Column) -> Column:
    """Account number from a statement path: URL-decoded file name up to '_'."""
    name = F.substring_index(stmt_id, "/", -1)
    decoded = F.coalesce(F.try_url_decode(name), name)
    return F.trim(F.substring_index(decoded, "_", 1))


def header_rows(cells: DataFrame) -> DataFrame:
    """Per page-1 row: whether it looks like a repeated header."""
    upper = F.upper(F.col("text"))
    hit = None
    for w in HEADER_WORDS:
        h = upper.contains(w)
        hit = h if hit is None else hit | h
    return cells.groupBy(*ROW).agg(F.max(F.coalesce(hit, F.lit(False))).alias("is_header"))


def leading_headers(cells: DataFrame, max_rows: int = 3) -> DataFrame:
    """(stmt_id, row_no) of the leading header rows to drop: the run of header
    rows among each statement's first ``max_rows`` rows, from the first."""
    flags = header_rows(cells)
    first = first_k_per_group(flags, ["stmt_id"], "row_no", max_rows).join(flags, ROW)
    per_stmt = first.groupBy("stmt_id").agg(
        *[F.max(F.when(F.col("rank") == r, F.col("is_header"))).alias(f"h{r}") for r in range(1, max_rows + 1)]
    )
    # The longest leading run: check the longest prefix first.
    longest = None
    for r in range(max_rows, 0, -1):
        cond = None
        for q in range(1, r + 1):
            c = F.coalesce(F.col(f"h{q}"), F.lit(False))
            cond = c if cond is None else cond & c
        longest = F.when(cond, F.lit(r)) if longest is None else longest.when(cond, F.lit(r))
    per_stmt = per_stmt.select("stmt_id", F.coalesce(longest.otherwise(F.lit(0)), F.lit(0)).alias("n_drop"))
    return first.join(per_stmt, "stmt_id").where(F.col("rank") <= F.col("n_drop")).select(*ROW)


def data_rows(cells: DataFrame) -> DataFrame:
    """Page-1 cells minus the leading header rows."""
    return cells.join(leading_headers(cells), ROW, "left_anti")


def is_scan_date(text: Column) -> Column:
    head = F.substring(text, 1, 10)
    strict = F.coalesce(
        F.when(head.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(head, "dd/MM/yyyy")),
        F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd")),
    )
    return (F.length(text) >= 10) & strict.isNotNull()


def is_scan_type(text: Column) -> Column:
    label = type_label(text, strip_accents=False)
    hit = None
    for w in TYPE_WORDS:
        h = label.contains(w)
        hit = h if hit is None else hit | h
    return hit


def is_negative_number(text: Column) -> Column:
    number = F.trim(text)
    return number.rlike(r"^-(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$") & (number.try_cast("double") < 0)


def column_roles(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per statement and role, the column holding it and its hit count, and
    the statements missing a role (rejects).

    ``cells`` are page-1 cells with one cell per position.
    """
    last = cells.groupBy("stmt_id").agg(F.max("row_no").alias("_last"))
    body = cells.join(last, "stmt_id").where(F.col("row_no") < F.col("_last"))
    text = F.col("text")
    counts = body.groupBy("stmt_id", "col_no").agg(
        F.count_if(F.coalesce(is_scan_date(text), F.lit(False))).alias("n_date"),
        F.count_if(F.coalesce(is_scan_type(text), F.lit(False))).alias("n_type"),
        F.count_if(F.coalesce(is_negative_number(text), F.lit(False))).alias("n_amount"),
    )
    best = F.greatest("n_date", "n_type", "n_amount")
    role = (
        F.when(best < 1, F.lit(None))
        .when(F.col("n_date") == best, F.lit("txn_date"))
        .when(F.col("n_type") == best, F.lit("txn_type"))
        .otherwise(F.lit("amount"))
    )
    assigned = counts.select("stmt_id", "col_no", role.alias("role"), best.alias("hits")).where(F.col("role").isNotNull())
    winners = assigned.groupBy("stmt_id", "role").agg(
        F.max_by(F.struct("col_no", "hits"), F.struct(F.col("hits"), -F.col("col_no"))).alias("_w")
    ).select("stmt_id", "role", "_w.col_no", "_w.hits")
    statements = cells.select("stmt_id").distinct().withColumn("role", F.explode(F.array(*[F.lit(r) for r in ROLES])))
    roles = statements.join(winners, ["stmt_id", "role"], "left")
    rejects = roles.where(F.col("col_no").isNull()).select("stmt_id", F.concat(F.lit("no column for "), F.col("role")).alias("reason"))
    return roles.select("stmt_id", "role", F.col("col_no").cast("int"), F.col("hits").cast("bigint")), rejects


def repaired_dates(cells: DataFrame, roles: DataFrame, block_rows: int = 10_000) -> DataFrame:
    """Date of every data row of each statement's date column; invalid or
    blank dates take the previous valid date, else the next one."""
    return _repaired_dates(data_rows(cells), roles, block_rows)


def _repaired_dates(body: DataFrame, roles: DataFrame, block_rows: int = 10_000) -> DataFrame:
    date_cols = roles.where((F.col("role") == "txn_date") & F.col("col_no").isNotNull()).select("stmt_id", "col_no")
    cells = body.join(date_cols, ["stmt_id", "col_no"])
    cleaned = F.substring(F.regexp_replace(F.col("text"), r"[^0-9/\-]", ""), 1, 10)
    rows = cells.select(*ROW, first_date(cleaned, SCAN_DATE_PATTERNS).alias("own_date"))
    filled = fill_from_neighbours(rows, ["stmt_id"], "row_no", F.floor(F.col("row_no") / block_rows), "own_date", "txn_date")
    return filled.select(*ROW, "txn_date", F.col("own_date").isNull().alias("repaired"))


def stitch_pages(cells: DataFrame) -> DataFrame:
    """Cells of all pages under the header of the first page, with rows
    renumbered across pages from 0."""
    cells = keep_last(cells.select("stmt_id", "page_no", "row_no", "col_no", "table_no", "text"),
                      ["stmt_id", "page_no", "row_no", "col_no"], ["table_no"])
    first_page = cells.groupBy("stmt_id").agg(F.min("page_no").alias("_first"))
    cells = cells.join(first_page, "stmt_id")
    is_header = (F.col("page_no") == F.col("_first")) & (F.col("row_no") == 0)
    header = cells.where(is_header).select("stmt_id", "col_no", F.trim("text").alias("header"))
    body = cells.where(~is_header)
    per_page = body.groupBy("stmt_id", "page_no").agg(F.count_distinct("row_no").alias("_n"))
    earlier = F.sum("_n").over(
        Window.partitionBy("stmt_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_page.select("stmt_id", "page_no", F.coalesce(earlier, F.lit(0)).alias("_offset"))
    within = F.dense_rank().over(Window.partitionBy("stmt_id", "page_no").orderBy("row_no")) - 1
    return (
        body.withColumn("_within", within)
        .join(offsets, ["stmt_id", "page_no"])
        .join(header, ["stmt_id", "col_no"], "left")
        .select("stmt_id", (F.col("_offset") + F.col("_within")).cast("bigint").alias("seq"), "col_no", "header", "text")
    )


def _money(text: Column) -> Column:
    from ledgerline.functions.amounts import clean_amount

    return clean_amount(text)


def continuity_hits(a: Column, b: Column, pa: Column, pb: Column) -> Column:
    """How many of the four balance identities hold for a pair of adjacent
    rows (previous amount/balance ``pa``/``pb``), each value rounded half-even
    to a whole number."""
    a, b, pa, pb = (F.bround(x, 0) for x in (a, b, pa, pb))
    conds = (pb - pa == b, pb + a == b, b - a == pb, pb + pa == b)
    return sum(F.when(F.coalesce(c, F.lit(False)), 1).otherwise(0) for c in conds)


def balance_columns(cells: DataFrame, roles: DataFrame, min_margin: int = 12, block_rows: int = 10_000) -> DataFrame:
    """Per statement: the leftmost column holding no other role whose
    balance-continuity score with the amount column, over all pairs but the
    one ending on the last row, exceeds ``n - min_margin`` (and is positive),
    ``n`` being the number of data rows."""
    return _balance_columns(data_rows(cells), roles, min_margin, block_rows)


def _balance_columns(body: DataFrame, roles: DataFrame, min_margin: int = 12, block_rows: int = 10_000) -> DataFrame:
    from ledgerline.operators.sequence import previous_values

    amount_col = roles.where(F.col("role") == "amount").select("stmt_id", F.col("col_no").alias("_acol"))
    taken = roles.where(F.col("col_no").isNotNull()).select("stmt_id", "col_no")
    amounts = body.join(amount_col, "stmt_id").where(F.col("col_no") == F.col("_acol")).select(
        *ROW, _money(F.col("text")).alias("a"))
    candidates = body.join(taken, ["stmt_id", "col_no"], "left_anti").select(
        "stmt_id", "row_no", "col_no", _money(F.col("text")).alias("b"))
    pairs = candidates.join(amounts, ROW)
    paired = previous_values(pairs, ["stmt_id", "col_no"], ["row_no"], F.floor(F.col("row_no") / block_rows),
                             ["a", "b"], "p")
    stats = body.groupBy("stmt_id").agg(F.count_distinct("row_no").alias("n"), F.max("row_no").alias("_last"))
    scored = paired.join(stats, "stmt_id").where(F.col("row_no") < F.col("_last")).groupBy("stmt_id", "col_no", "n").agg(
        F.sum(F.when(F.col("pa").isNotNull() & F.col("pb").isNotNull() & F.col("a").isNotNull() & F.col("b").isNotNull(),
                     continuity_hits(F.col("a"), F.col("b"), F.col("pa"), F.col("pb"))).otherwise(0)).alias("score")
    )
    passing = scored.where((F.col("score") > F.col("n") - min_margin) & (F.col("score") > 0))
    return passing.groupBy("stmt_id").agg(F.min("col_no").alias("col_no"))


def scan_ledger(cells: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows of scanned wallet statements, and rejected statements.

    Column roles and the balance column are discovered per statement; dates
    are repaired from neighbouring rows; amounts are cleaned (repeated minus
    signs collapse); sides follow the type (listed types) or the sign; the
    commission is the operator tariff for the type, net of a 10% withholding
    tax because scans report no tax. Cells of page 1, data rows and the columns
    found are stored once, as rows and rejects read them several times.
    """
    from ledgerline.functions.amounts import MONEY
    from ledgerline.functions.tariffs import umtn_fee
    from ledgerline.operators.workbook import WITHHOLDING_RATE, sides_by_type
    from ledgerline.session import new_work_dir, save_stage

    work = new_work_dir(cells.sparkSession, "scans")
    page = save_stage(first_page_cells(cells), f"{work}/page")
    data = save_stage(data_rows(page), f"{work}/data")
    roles, role_rejects = column_roles(page)
    roles = save_stage(roles, f"{work}/roles")
    balance = save_stage(_balance_columns(data, roles).withColumn("role", F.lit("balance")), f"{work}/balance")
    wide_roles = roles.where(F.col("col_no").isNotNull()).select("stmt_id", "role", "col_no").unionByName(balance)
    dates = _repaired_dates(data, roles)
    body = data.join(wide_roles, ["stmt_id", "col_no"])
    per_row = body.groupBy(*ROW).agg(
        *[F.max(F.when(F.col("role") == r, F.col("text"))).alias(r) for r in ["txn_type", "amount", "balance"]]
    )
    complete = roles.groupBy("stmt_id").agg(F.count("col_no").alias("_found")).where("_found = 3").select("stmt_id")
    has_balance = balance.select("stmt_id")
    rows = per_row.join(complete, "stmt_id", "left_semi").join(has_balance, "stmt_id", "left_semi").join(dates, ROW, "left")
    run_id = F.substring_index(F.col("stmt_id"), "/", 1)
    zero = F.lit(0).cast(MONEY)
    # Label, amount and tariff fee each get their own projection and are
    # referenced by name below, so the long tariff expression is generated
    # once instead of once per use.
    rows = rows.withColumn("_label", type_label(F.col("txn_type"))).withColumn("_amount", _money(F.col("amount")))
    rows = rows.withColumn("_fee", F.coalesce(umtn_fee(F.abs(F.col("_amount")), F.col("_label"), F.lit("")), zero))
    label, amount, fee = F.col("_label"), F.col("_amount"), F.col("_fee")
    rate = F.lit(WITHHOLDING_RATE).cast("decimal(2,1)")
    debit, credit = sides_by_type(amount, label)
    reqs = requests.select("run_id", "acc_prvdr_code")
    out = rows.withColumn("run_id", run_id).join(reqs, "run_id", "left").select(
        "run_id", "stmt_id", "row_no",
        F.coalesce(F.col("acc_prvdr_code"), F.lit("UMTN")).alias("acc_prvdr_code"),
        account_from_path(F.col("stmt_id")).alias("acc_number"),
        F.col("txn_date").cast("timestamp_ntz").alias("txn_date"),
        label.alias("txn_type"),
        debit.alias("dr_amt"), credit.alias("cr_amt"),
        (fee - fee * rate).cast(MONEY).alias("comms"),
        F.lit(False).alias("is_float"),
        _money(F.col("balance")).alias("balance"),
    )
    no_balance = roles.select("stmt_id").distinct().join(has_balance, "stmt_id", "left_anti").withColumn(
        "reason", F.lit("no balance column"))
    return out, role_rejects.unionByName(no_balance)


MERGED_CELL_WORDS, MERGED_BALANCE_WORDS = 7, 3
_SCAN_WORD = r"(?U)[^\s\x1C-\x1F]+"


def drop_merged_rows(cells: DataFrame) -> DataFrame:
    """Rows (``stmt_id``, ``page_no``, ``row_no``) that hold one transaction.

    Text recognition sometimes runs several rows into one. Then a cell has
    ``MERGED_CELL_WORDS`` words or more, or the balance, a single number
    otherwise, has ``MERGED_BALANCE_WORDS``. The balance column is the first
    one headed BALANCE on any page; without one only the first test applies.
    Where tables of a page overlap, the later table's cell counts.
    """
    row = ["stmt_id", "page_no", "row_no"]
    top = cells.groupBy(*row, "col_no").agg(F.max_by(F.struct("text"), "table_no").alias("cell")).select(*row, "col_no", "cell.text")
    heading = (F.col("row_no") == 0) & (F.upper(F.trim("text")) == "BALANCE")
    balance = top.where(heading).groupBy("stmt_id").agg(F.min("col_no").alias("balance_col"))
    words = F.coalesce(F.regexp_count("text", F.lit(_SCAN_WORD)), F.lit(0))
    most = F.when(F.col("col_no") == F.col("balance_col"), MERGED_BALANCE_WORDS).otherwise(MERGED_CELL_WORDS)
    return top.join(balance, "stmt_id", "left").groupBy(*row).agg(F.max(words >= most).alias("merged")).where("NOT merged").select(*row)
