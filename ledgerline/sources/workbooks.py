"""XLSX workbooks as cells: ``run_id, path, sheet_no, sheet, row_no, col_no,
text``.

An XLSX file is a zip of XML parts, so workbooks go through the archive
expansion (every member) and their sheet and shared-string parts are parsed
on the JVM with regular expressions; shared strings are joined in by their
position. Sheets are numbered and named in the workbook's own order, which
its relationships part ties to the sheet parts; without one, parts count in
order of their number. Rows and columns are zero-based; numeric cells can be cut to
their integer text, as some providers' exports need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.files import ALL, expand_archives

SHEET_PART = r"^xl/worksheets/sheet([0-9]+)\.xml$"
STRINGS_PART = "xl/sharedStrings.xml"
WORKBOOK_PART = "xl/workbook.xml"
RELATIONS_PART = "xl/_rels/workbook.xml.rels"
CELL = r'(?s)<c\s[^>]*?r="([A-Z]+)([0-9]+)"[^>]*?(?:/>|>(.*?)</c>)'
CELL_TYPE = r'(?s)<c\s[^>]*?r="[A-Z]+[0-9]+"[^>]*?\bt="([a-zA-Z]+)"'


def _xml_text(xml: Column) -> Column:
    """Text of an XML fragment: tags removed, the five entities decoded."""
    text = F.regexp_replace(xml, r"<[^>]*>", "")
    for entity, char in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")]:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def column_number(letters: Column) -> Column:
    """Zero-based column of a cell reference's letters (A is 0, AA is 26)."""
    return F.aggregate(F.split(letters, ""), F.lit(0), lambda acc, ch: acc * 26 + (F.ascii(ch) - 64)) - 1


def workbook_cells(files: DataFrame, first_sheet_only: bool = False, integer_numbers: bool = False) -> DataFrame:
    """Cells of every workbook in ``files`` (``run_id, path, content``)."""
    members = expand_archives(files, ALL).where(F.col("error").isNull())
    text = F.decode(F.col("content"), "UTF-8")
    parts = members.select("run_id", "path", "member_name", text.alias("xml"))

    strings = parts.where(F.col("member_name") == STRINGS_PART).select(
        "run_id", "path", F.posexplode(F.regexp_extract_all("xml", F.lit(r"(?s)<si>(.*?)</si>"), 1)).alias("idx", "si"))
    strings = strings.select("run_id", "path", "idx", _xml_text(F.col("si")).alias("shared"))

    tags = lambda part, tag: parts.where(F.col("member_name") == part).select(
        "run_id", "path", F.posexplode(F.regexp_extract_all("xml", F.lit(rf"<{tag}\s[^>]*>"), 0)).alias("pos", "tag"))
    attribute = lambda name: F.regexp_extract("tag", rf'\s{name}="([^"]*)"', 1)
    targets = tags(RELATIONS_PART, "Relationship").select(
        "run_id", "path", attribute("Id").alias("rel"), F.regexp_extract(attribute("Target"), r"sheet([0-9]+)\.xml$", 1).try_cast("int").alias("target"))
    names = tags(WORKBOOK_PART, "sheet").select(
        "run_id", "path", (F.col("pos") + 1).alias("sheet_no"), _xml_text(attribute("name")).alias("sheet"), attribute("r:id").alias("rel"))
    names = names.join(targets, ["run_id", "path", "rel"], "left").select(
        "run_id", "path", "sheet_no", "sheet", F.coalesce("target", "sheet_no").alias("part_no"))

    sheets = parts.where(F.col("member_name").rlike(SHEET_PART)).select(
        "run_id", "path", F.regexp_extract("member_name", SHEET_PART, 1).cast("int").alias("part_no"), "xml")
    sheets = sheets.join(names, ["run_id", "path", "part_no"], "left").withColumn("sheet_no", F.coalesce("sheet_no", "part_no"))
    if first_sheet_only:
        sheets = sheets.where(F.col("sheet_no") == 1)
    raw = sheets.select("run_id", "path", "sheet_no", "sheet",
                        F.explode(F.regexp_extract_all("xml", F.lit(r'(?s)(<c\s[^>]*?(?:/>|>.*?</c>))'), 1)).alias("c"))
    cells = raw.select(
        "run_id", "path", "sheet_no", "sheet",
        (F.regexp_extract("c", CELL, 2).cast("bigint") - 1).alias("row_no"),
        column_number(F.regexp_extract("c", CELL, 1)).alias("col_no"),
        F.regexp_extract("c", CELL_TYPE, 1).alias("kind"),
        F.regexp_extract("c", r"(?s)<v>(.*?)</v>", 1).alias("v"),
        F.regexp_extract("c", r"(?s)<is>(.*?)</is>", 1).alias("inline"),
    )
    with_strings = cells.join(strings, (cells["run_id"] == strings["run_id"]) & (cells["path"] == strings["path"])
                              & (cells["kind"] == "s") & (cells["v"].try_cast("int") == strings["idx"]), "left")
    value = (
        F.when(F.col("kind") == "s", F.col("shared"))
        .when(F.col("kind") == "inlineStr", _xml_text(F.col("inline")))
        .when(F.col("kind").isin("str", "b", "e"), _xml_text(F.col("v")))
        .otherwise(F.col("v"))
    )
    numeric = (F.col("kind") == "") | (F.col("kind") == "n")
    if integer_numbers:
        whole = F.col("v").try_cast("double").cast("long").cast("string")
        value = F.when(numeric & whole.isNotNull(), whole).otherwise(value)
    return with_strings.select(cells["run_id"], cells["path"], "sheet_no", "sheet", "row_no", "col_no",
                               F.when(value == "", F.lit(None)).otherwise(value).alias("text"))
