"""Statement tables rebuilt from PDF word boxes.

Input is a corpus-wide ``words`` table: ``stmt_id, page_no, word_no`` (reading
order on the page), ``text`` and the box ``x0, x1, top, bottom`` (points from
the page's top-left), plus ``page_height`` where pages are cropped. Output is
long-form cells ``stmt_id, page_no, row_no, col_no, header, text`` that the
cell-based statement jobs read.

Every window here is partitioned by statement page (or by statement over
one page's header words), so no task holds more than a page in memory; column
edges are a short array per statement that its words are joined to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import first_date

PAGE = ["stmt_id", "page_no"]
# Row numbers are page_no * ROW_SPAN + the row's rank on its page: ordered
# across the statement (with gaps) without a window over a whole statement.
ROW_SPAN = 1_000_000

# Day parts of the wallet statement date formats; a word whose first 10
# characters fit one of them starts a statement row.
PDF_DAY_PATTERNS: list[tuple[str, str]] = [
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
]

# Header phrases that open the header run, the phrase that closes it, one
# that is skipped, and the margin after the closing phrase's right edge.
HEADER_OPENERS = ["date", "id"]
HEADER_CLOSER = "balance"
HEADER_SKIPPED = "currency"
LAST_EDGE_MARGIN = 10.0

# Bank statements with a fixed grid: kept vertical band of the page (as
# shares of its height; the first page has a taller letterhead), the
# column edges in points, and the column names.
GRID_TOP_FIRST_PAGE = 0.265
GRID_TOP_LATER_PAGES = 0.11
GRID_BOTTOM = 0.932
GRID_EDGES = [35.8, 90.5, 165.5, 228.8, 297.76, 355.78, 418.78, 478.8, 558.8]
GRID_HEADERS = ["Book Date", "Reference", "Description", "Narration", "Value Date", "Debit", "Credit",
                "Closing Balance"]
GRID_DATE_PATTERN = "d MMM yy"
GRID_BALANCE_MARKER = "balance at"


def header_column_bounds(words: DataFrame) -> DataFrame:
    """Per statement: header names and column x-edges from the first page.

    The header runs from the first word that is ``date`` or ``id`` to the
    first word containing ``balance``; ``currency`` is skipped. Edges are
    each header word's ``x0``, plus the closing word's ``x1`` + 10.
    """
    low = F.lower(F.trim("text"))
    # One short row a page, then one a statement: all that words have to meet.
    pages = words.where(F.col("page_no").isNotNull()).groupBy(*PAGE).agg(
        F.min(F.when(low.isin(*HEADER_OPENERS), F.col("word_no"))).alias("_start"))
    first = pages.groupBy("stmt_id").agg(F.min(F.struct("page_no", "_start")).alias("_first")).select("stmt_id", "_first.*")
    page = words.select(*PAGE, "word_no", "text", "x0", "x1").join(first.where(F.col("_start").isNotNull()), PAGE).where(
        F.col("word_no") >= F.col("_start"))
    closer = F.min(F.when(low.contains(HEADER_CLOSER), F.col("word_no"))).over(Window.partitionBy("stmt_id"))
    run = page.withColumn("_end", closer).where(F.col("_end").isNull() | (F.col("word_no") <= F.col("_end")))
    named = run.where(low != HEADER_SKIPPED)
    entry = F.struct("word_no", F.trim("text").alias("name"), "x0")
    closing = F.when(F.col("word_no") == F.col("_end"), F.col("x1") + F.lit(LAST_EDGE_MARGIN))
    per_stmt = named.groupBy("stmt_id").agg(
        F.array_sort(F.collect_list(entry)).alias("_cols"),
        F.max(closing).alias("_last_edge"),
    )
    edges = F.transform("_cols", lambda c: c["x0"])
    return per_stmt.select(
        "stmt_id",
        F.transform("_cols", lambda c: c["name"]).alias("headers"),
        F.when(F.col("_last_edge").isNotNull(), F.concat(edges, F.array("_last_edge"))).otherwise(edges).alias("edges"),
    )


def column_of(center: Column, edges: Column) -> Column:
    """Index of the band between consecutive edges holding ``center``;
    null left of the first edge or right of the last."""
    n = F.size(F.filter(edges, lambda e: e <= center)) - 1
    return F.when((n >= 0) & (n < F.size(edges) - 1), n)


def is_row_date(text: Column) -> Column:
    return first_date(F.substring(F.trim(text), 1, 10), PDF_DAY_PATTERNS).isNotNull()


def _cells(words: DataFrame, headers: Column) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct("top", "x0", "text")))
    return words.groupBy(*PAGE, "row_no", "col_no").agg(
        F.array_join(F.transform(ordered, lambda w: w["text"]), " ").alias("text"),
        F.first(headers).alias("_headers"),
    ).select(*PAGE, "row_no", "col_no", F.element_at("_headers", F.col("col_no") + 1).alias("header"), "text")


def words_to_table(words: DataFrame, bounds: DataFrame) -> DataFrame:
    """Rows of statements without ruling lines, rebuilt from word boxes.

    On each page a word whose first 10 characters are a date starts a row
    at its top; the page's last row ends at the bottom of the page's last
    date word. Words fall into rows by their top and into columns by their
    horizontal centre between the statement's edges. Rows are numbered in
    page order, then by top.
    """
    # All words meet their statement's edges once; dealt out by statement, they
    # need no further shuffle for the steps on pages, rows and cells.
    page = Window.partitionBy(*PAGE)
    boxes = words.select(*PAGE, "word_no", "text", "x0", "x1", "top", "bottom").join(bounds, "stmt_id").where(F.col("page_no").isNotNull())
    dated = boxes.withColumn("_dated", is_row_date(F.col("text")))
    row_top = F.max(F.when(F.col("_dated"), F.col("top"))).over(page.orderBy("top").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    last_line = F.max_by(F.when(F.col("_dated"), F.col("bottom")), F.when(F.col("_dated"), F.col("word_no"))).over(page)
    located = dated.withColumn("_row_top", row_top).withColumn("_last_line", last_line).where(
        F.col("_row_top").isNotNull() & (F.col("bottom") <= F.col("_last_line"))
    ).withColumn("col_no", column_of((F.col("x0") + F.col("x1")) / 2, F.col("edges"))).where(F.col("col_no").isNotNull())
    rank = F.dense_rank().over(page.orderBy("_row_top")) - 1
    numbered = located.withColumn("row_no", (F.col("page_no") * F.lit(ROW_SPAN) + rank).cast("bigint"))
    return _cells(numbered, F.col("headers"))


def fixed_grid_to_table(words: DataFrame) -> DataFrame:
    """Rows of fixed-grid bank statements, rebuilt from word boxes.

    Pages are cropped to the table band; words fall into the fixed columns
    by their horizontal centre and into text lines by their top. A line
    starts a new row when its first column is a ``d MMM yy`` date, when its
    second column contains ``balance at``, or when only its third column
    holds text (such a line is a row of its own, so the next line starts a
    row too). Lines before the first start form the page's first row.
    """
    top_share = F.when(F.col("page_no") == F.min("page_no").over(Window.partitionBy("stmt_id")),
                       F.lit(GRID_TOP_FIRST_PAGE)).otherwise(F.lit(GRID_TOP_LATER_PAGES))
    pages = words.select(*PAGE, "page_height").distinct().withColumn("_top_share", top_share)
    edges = F.array(*[F.lit(e) for e in GRID_EDGES])
    cropped = words.join(pages.drop("page_height"), PAGE).where(
        (F.col("top") >= F.col("_top_share") * F.col("page_height"))
        & (F.col("bottom") <= F.lit(GRID_BOTTOM) * F.col("page_height")))
    located = cropped.withColumn("col_no", column_of((F.col("x0") + F.col("x1")) / 2, edges)).where(
        F.col("col_no").isNotNull())
    lines = located.groupBy(*PAGE, "top").agg(
        *[F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("col_no") == i, F.struct("x0", "text")))),
                                   lambda w: w["text"]), " ").alias(f"c{i}") for i in range(len(GRID_HEADERS))]
    )
    filled = [F.col(f"c{i}") != "" for i in range(len(GRID_HEADERS))]
    only_third = filled[2]
    for i, f in enumerate(filled):
        if i != 2:
            only_third = only_third & ~f
    starts = (
        F.try_to_date(F.col("c0"), GRID_DATE_PATTERN).isNotNull()
        | F.lower(F.col("c1")).contains(GRID_BALANCE_MARKER)
        | only_third
    )
    by_top = Window.partitionBy(*PAGE).orderBy("top")
    flagged = lines.withColumn("_only_third", only_third).withColumn(
        "_start", starts | F.coalesce(F.lag(only_third).over(by_top), F.lit(False)))
    band = F.sum(F.col("_start").cast("int")).over(by_top.rowsBetween(Window.unboundedPreceding, 0))
    banded = flagged.withColumn("row_no", (F.col("page_no") * F.lit(ROW_SPAN) + band).cast("bigint"))
    cells = banded.select(
        *PAGE, "row_no", "top",
        F.posexplode(F.array(*[F.col(f"c{i}") for i in range(len(GRID_HEADERS))])).alias("col_no", "text"))
    joined = cells.where(F.col("text") != "").groupBy(*PAGE, "row_no", "col_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("top", "text"))), lambda w: w["text"]), " ")
        .alias("text"))
    names = F.array(*[F.lit(h) for h in GRID_HEADERS])
    return joined.select(*PAGE, "row_no", "col_no", F.element_at(names, F.col("col_no") + 1).alias("header"), "text")
