"""Header discovery for wallet statement files read as cells.

Input cells are ``run_id, stmt_id, file_of, row_no, col_no, text``. Rows with
fewer than two values are dropped; when the first remaining row holds a
``Date`` cell it is the header. Otherwise the columns are named from that
first row's values (which stay data): a full date is Date, a value with
``success`` is Status, digits starting with 250 name that column and the
next three From, From Name, To, To Name, other digits name the last three
(or two) columns Amount, Fee, Balance (or Amount, Balance), and a known
type is Type. Known names map to fields exactly; the handler-name fields go
to the header most similar to their target when no exact name gave them.
Files lacking a required field are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import WALLET_DATE_PATTERNS, parse_timestamp
from ledgerline.operators.bank import name_similarity, token_sorted
from ledgerline.session import checkpoint_root, new_work_dir, save_stage

FILE = ["run_id", "stmt_id", "file_of"]

# Exact header names and the wallet row field each one feeds.
HEADER_FIELDS = {
    "Id": "txn_id", "Date": "txn_date", "Status": "status", "Type": "txn_type", "From": "from_party",
    "From Name": "from_name", "To": "to_party", "To Name": "to_name", "Amount": "amount", "Fee": "fee",
    "Balance": "balance",
}
# Names that give a field only where the usual name is missing.
OTHER_NAMES = {"CurrencyBalance": "Balance"}
# Fields found by the closest header when no exact name gives them.
FUZZY_TARGETS = {"From Handler Name": "from_name", "To Handler Name": "to_name"}
REQUIRED_FIELDS = ["txn_date", "txn_type", "from_party", "to_party", "amount", "balance"]
WALLET_FIELDS = ["txn_date", "txn_type", "from_party", "from_name", "to_party", "to_name", "amount", "fee",
                 "balance", "txn_id", "status"]
# Lower-cased type labels that name the Type column of a headerless file.
KNOWN_TYPES = ["float transfer", "cash out", "cash in", "batch transfer", "deposit", "debit", "transfer",
               "reversal", "external payment", "payment", "external transfer"]
MIN_VALUES = 2


def _full_date(v: Column) -> Column:
    return F.coalesce(*[parse_timestamp(v, p) for p in WALLET_DATE_PATTERNS]).isNotNull()


def predicted_names(values: Column) -> Column:
    """Column names for a headerless file from its first row's values.

    Left to right over the current names (values at first): a rule that
    names several columns writes ahead, and the names it writes never start
    a rule of their own, so later steps leave them as they are.
    """
    n = F.size(values)

    def put(names: Column, i: Column, labels: list[str]) -> Column:
        def pick(x, j):
            expr = None
            for k, label in enumerate(labels):
                cond = j == i + k
                expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
            return expr.otherwise(x)
        return F.transform(names, pick)

    def step(names: Column, i: Column) -> Column:
        v = F.coalesce(F.element_at(names, i + 1), F.lit(""))
        digits = F.regexp_replace(v, r"[^0-9]+", "")
        remaining = n - i
        return (
            F.when(_full_date(v), put(names, i, ["Date"]))
            .when(digits.startswith("250"), put(names, i, ["From", "From Name", "To", "To Name"]))
            .when((digits != "") & (remaining == 3), put(names, i, ["Amount", "Fee", "Balance"]))
            .when((digits != "") & (remaining == 2), put(names, i, ["Amount", "Balance"]))
            .when(F.lower(v).contains("success"), put(names, i, ["Status"]))
            .when(F.lower(v).isin(*KNOWN_TYPES), put(names, i, ["Type"]))
            .otherwise(names)
        )

    return F.aggregate(F.sequence(F.lit(0), n - 1), values, step)


def discover_headers(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)``: wallet rows with named fields (one row per data
    line, ``row_no`` kept), and files missing a required field."""
    # Cells are put together to lines once. Stored, these serve both passes:
    # naming the columns, and reading the fields.
    line = [*FILE, "row_no"]
    text = F.trim("text")
    lines = cells.dropna(subset=line).groupBy(*line).agg(
        F.collect_list(F.struct("col_no", text.alias("text"))).alias("_cells"), F.count_if(text != "").alias("_n"))
    lines = save_stage(lines.where(F.col("_n") >= MIN_VALUES).drop("_n"), new_work_dir(cells.sparkSession, "statement-lines"))
    firsts = lines.groupBy(*FILE).agg(
        F.min("row_no").alias("_first"), F.min_by("_cells", "row_no").alias("_top"),
        F.max(F.array_max(F.transform("_cells", lambda c: c["col_no"]))).alias("_width"))
    firsts = firsts.withColumn("_m", F.map_from_entries("_top"))
    values = F.transform(F.sequence(F.lit(0), F.col("_width")), lambda c: F.coalesce(F.element_at("_m", c), F.lit("")))
    firsts = firsts.select(*FILE, "_first", values.alias("_vals"), F.array_contains(F.map_values("_m"), "Date").alias("has_header"))
    names = firsts.select(*FILE, "_first", "has_header",
                          F.when(F.col("has_header"), F.col("_vals")).otherwise(predicted_names(F.col("_vals"))).alias("_names"))
    # One row per file, read by every later step: materialize it once
    # (reliable checkpoint in the shared folder) so later plans read it
    # instead of re-deriving the column names.
    checkpoint_root(cells.sparkSession)
    names = names.checkpoint(eager=True)
    usual = F.col("_names")
    for other, name in OTHER_NAMES.items():
        usual = F.when(F.array_contains("_names", name), usual).otherwise(F.transform(usual, lambda n: F.when(n == other, F.lit(name)).otherwise(n)))
    named = names.select(*FILE, F.posexplode(usual).alias("col_no", "header"))
    exact = F.element_at(F.create_map(*[F.lit(x) for kv in HEADER_FIELDS.items() for x in kv]), F.col("header"))
    named = named.withColumn("field", exact)

    # Handler-name fields: the most similar header, where no exact name gave them.
    targets = F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.lit(f).alias("target_field"))
                                  for t, f in FUZZY_TARGETS.items()]))
    pairs = named.select(*FILE, "col_no", "header").select("*", targets.alias("_t")).select(
        *FILE, "col_no", "header", "_t.target", "_t.target_field")
    distinct_pairs = pairs.select("header", "target").distinct().withColumn(
        "score", name_similarity(token_sorted(F.col("header")), token_sorted(F.col("target"))))
    present = named.where(F.col("field").isNotNull()).select(*FILE, F.col("field").alias("target_field"))
    best = pairs.join(distinct_pairs, ["header", "target"]).join(present, [*FILE, "target_field"], "left_anti").groupBy(
        *FILE, "target_field").agg(F.max_by("col_no", F.struct(F.col("score"), -F.col("col_no"))).alias("col_no"))
    fuzzy = best.select(*FILE, "col_no", F.col("target_field").alias("fuzzy_field"))
    fields = named.join(fuzzy, [*FILE, "col_no"], "left").select(
        *FILE, "col_no", F.coalesce("field", "fuzzy_field").alias("field"))

    # One row per file: the columns that hold each field.
    found = fields.where(F.col("field").isNotNull()).groupBy(*FILE).agg(
        F.collect_set("col_no").alias("_known"),
        *[F.collect_set(F.when(F.col("field") == f, F.col("col_no"))).alias(f) for f in WALLET_FIELDS])
    missing = F.filter(F.array(*[F.when(F.coalesce(F.size(f), F.lit(0)) <= 0, F.lit(f)) for f in REQUIRED_FIELDS]), lambda f: f.isNotNull())
    verdict = names.drop("_names").join(found, FILE, "left").withColumn("missing", F.array_sort(missing))
    rejects = verdict.where(F.size("missing") > 0).select(
        *FILE, F.concat(F.lit("missing columns: "), F.array_join("missing", ", ")).alias("reason"))
    good = verdict.where(F.size("missing") == 0).drop("missing")

    data = lines.join(good, FILE).where(~F.col("has_header") | (F.col("row_no") > F.col("_first")))
    data = data.where(F.exists("_cells", lambda c: F.array_contains("_known", c["col_no"])))

    def texts(columns: str) -> Column:
        return F.transform(F.filter("_cells", lambda c: F.array_contains(columns, c["col_no"])), lambda c: c["text"])

    return data.select(*line, *[F.array_max(texts(f)).alias(f) for f in WALLET_FIELDS]), rejects
