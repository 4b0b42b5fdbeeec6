"""Bank (RBOK) PDF statements and commission reports, as text lines.

Layouts are told apart by the words of their table header line; the account
number and the holder's name are read from neighbouring lines of page one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import checkpoint_root

STATEMENT_SUFFIX = "-t"
REPORT_SUFFIX = "-c"

# Header words of each layout, in declared order, and which files they apply to.
LAYOUTS: list[tuple[str, list[str], str]] = [
    ("internet_bnk_fmt_1", ["narration", "ref", "number", "in", "money", "out", "balance"], STATEMENT_SUFFIX),
    ("bnk_fmt_1", ["book", "reference", "description", "narration", "value", "debit", "credit", "closing", "balance"], STATEMENT_SUFFIX),
    ("email_fmt_1", ["transaction", "type", "number", "value", "commission"], REPORT_SUFFIX),
]

# Words after which a statement's or a report's holder name ends.
STATEMENT_NAME_ENDS = ["float", "foat"]
REPORT_NAME_ENDS = ["commision", "commission", "commisio", "cion acc"]

NAME_MATCH_CUTOFF = 90


def normalised(text: Column) -> Column:
    """Lower-cased, blank runs collapsed to one blank, trimmed."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def page_one(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("page_no") == 1).withColumn("norm", normalised(F.col("text")))


def detect_layouts(lines: DataFrame) -> DataFrame:
    """Per file: the first page-one line holding all header words of an
    allowed layout, and that layout (declared order breaks ties)."""
    p1 = page_one(lines)
    words = F.split(F.col("norm"), " ")
    layout = None
    for rank, (name, needed, suffix) in enumerate(LAYOUTS):
        holds = (F.size(F.array_except(F.array(*[F.lit(w) for w in needed]), words)) == 0) & F.col("stmt_id").endswith(suffix)
        layout = F.when(holds, F.lit(name)) if layout is None else layout.when(holds, F.lit(name))
    hits = p1.select("stmt_id", "line_no", layout.alias("layout")).where(F.col("layout").isNotNull())
    first = hits.groupBy("stmt_id").agg(F.min_by(F.struct("layout", "line_no"), F.col("line_no")).alias("_f"))
    files = lines.select("stmt_id").distinct()
    return files.join(first, "stmt_id", "left").select(
        "stmt_id", F.col("_f.layout").alias("layout"), F.col("_f.line_no").cast("int").alias("line_no")
    )


def run_of(stmt_id: Column) -> Column:
    return F.regexp_replace(stmt_id, r"-[tc]$", "")


def statement_account_numbers(lines: DataFrame) -> DataFrame:
    """Per statement: the account number printed on page one (or null)."""
    p1 = page_one(lines).where(F.col("stmt_id").endswith(STATEMENT_SUFFIX))
    after = F.trim(F.expr("substr(norm, instr(norm, ':') + 1)"))
    tokens = F.split(after, " ")
    has_colon = F.instr(F.col("norm"), ":") > 0
    number_line = F.col("norm").contains("account number") | F.col("norm").contains("accountnumber")
    no_line = F.col("norm").contains("account no")
    word = F.when(number_line, F.try_element_at(tokens, F.lit(1))).when(no_line, F.try_element_at(tokens, F.lit(3)))
    cand = p1.where((number_line | no_line)).select(
        "stmt_id", "line_no",
        F.when(number_line, F.lit(0)).otherwise(F.lit(1)).alias("_prio"),
        F.when(has_colon, F.nullif(word, F.lit(""))).alias("word"),
    )
    best = cand.groupBy("stmt_id").agg(F.min_by("word", F.struct("_prio", "line_no")).alias("found"))
    files = lines.where(F.col("stmt_id").endswith(STATEMENT_SUFFIX)).select("stmt_id").distinct()
    return files.join(best, "stmt_id", "left")


def _cut_before_first(text: Column, ends: list[str]) -> Column:
    """Text before the first listed word that occurs (list order), else all."""
    pos = None
    for w in ends:
        p = F.when(F.instr(text, w) > 0, F.instr(text, w))
        pos = p if pos is None else F.coalesce(pos, p)
    return F.when(pos.isNotNull(), F.substring(text, F.lit(1), pos - 1)).otherwise(text)


def _clean_name(text: Column) -> Column:
    return F.nullif(F.trim(F.regexp_replace(text, r"\s+", " ")), F.lit(""))


def holder_names(lines: DataFrame) -> DataFrame:
    """Per file: the holder's name found from neighbouring page-one lines."""
    p1 = page_one(lines)
    w = Window.partitionBy("stmt_id", "page_no").orderBy("line_no")
    p1 = p1.select(
        "stmt_id", "line_no", "norm",
        F.lag("norm").over(w).alias("prev"),
        F.lead("norm").over(w).alias("next"),
        F.lead("norm", 2).over(w).alias("next2"),
    )
    is_stmt = F.col("stmt_id").endswith(STATEMENT_SUFFIX)
    is_report = F.col("stmt_id").endswith(REPORT_SUFFIX)
    between = (
        F.col("norm").contains("opening balance") & F.coalesce(F.col("next2").contains("closing balance"), F.lit(False))
    )
    labelled = F.col("norm").contains("account name :") & F.coalesce(F.col("prev").contains("account number :"), F.lit(False))
    joined = F.concat(F.col("norm"), F.coalesce(F.col("next"), F.lit("")))
    from_labelled = F.split(_cut_before_first(joined, STATEMENT_NAME_ENDS), ":", 2).getItem(1)
    report = F.concat_ws(" ", F.col("norm"), F.coalesce(F.col("next"), F.lit("")))
    after_for = F.expr("substr(__r__, instr(__r__, 'for') + 3)".replace("__r__", "concat_ws(' ', norm, coalesce(next, ''))"))
    name = (
        F.when(is_stmt & between, _cut_before_first(F.col("next"), STATEMENT_NAME_ENDS))
        .when(is_stmt & labelled, from_labelled)
        .when(is_report & F.col("norm").contains("agent report") & (F.instr(report, "for") > 0),
              _cut_before_first(after_for, REPORT_NAME_ENDS))
    )
    hits = p1.select("stmt_id", "line_no", name.alias("raw")).where(F.col("raw").isNotNull())
    first = hits.groupBy("stmt_id").agg(F.min_by("raw", "line_no").alias("raw"))
    files = lines.select("stmt_id").distinct()
    return files.join(first, "stmt_id", "left").select("stmt_id", _clean_name(F.col("raw")).alias("holder_name"))


def token_sorted(name: Column) -> Column:
    """Lower-cased alphanumeric tokens, sorted and joined by one blank."""
    tokens = F.split(F.trim(F.regexp_replace(F.lower(name), r"[^a-z0-9]+", " ")), " ")
    return F.array_join(F.array_sort(F.filter(tokens, lambda t: t != "")), " ")


@F.pandas_udf(T.IntegerType())
def name_similarity(left, right):
    """Insert/delete similarity of two strings, 0-100:
    round(200 * LCS / (len(a) + len(b)))."""
    import pandas as pd

    def score(a, b):
        if a is None or b is None:
            return None
        if not a and not b:
            return 100
        prev = [0] * (len(b) + 1)
        for ca in a:
            cur = [0]
            for j, cb in enumerate(b):
                cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
            prev = cur
        return int(round(200 * prev[-1] / (len(a) + len(b))))

    return pd.Series([score(a, b) for a, b in zip(left, right)], dtype="Int32")


def match_names(names: DataFrame) -> DataFrame:
    """Per run: statement name against commission report name, token-sorted
    similarity, and whether it reaches the cutoff. Only distinct, unequal
    pairs reach the Python similarity."""
    with_run = names.withColumn("run_id", run_of(F.col("stmt_id")))
    stmt = with_run.where(F.col("stmt_id").endswith(STATEMENT_SUFFIX)).select(
        "run_id", F.col("holder_name").alias("statement_name"))
    report = with_run.where(F.col("stmt_id").endswith(REPORT_SUFFIX)).select(
        "run_id", F.col("holder_name").alias("report_name"))
    pairs = stmt.join(report, "run_id")
    a, b = token_sorted(F.col("statement_name")), token_sorted(F.col("report_name"))
    distinct_pairs = pairs.select(a.alias("a"), b.alias("b")).distinct().where(F.col("a") != F.col("b"))
    scored = distinct_pairs.withColumn("_score", name_similarity("a", "b"))
    out = pairs.withColumn("a", a).withColumn("b", b).join(scored, ["a", "b"], "left")
    score = F.when(F.col("a") == F.col("b"), F.lit(100)).otherwise(F.col("_score"))
    return out.select(
        "run_id", "statement_name", "report_name", score.alias("score"),
        F.coalesce(score >= NAME_MATCH_CUTOFF, F.lit(False)).alias("matched"),
    )


# Statement rows as rendered in the text lines: date, narration, reference,
# signed amount and balance.
ROW_PATTERN = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}) (.*) (\S+) (-?[0-9,]+(?:\.[0-9]+)?) (-?[0-9,]+(?:\.[0-9]+)?)$"

# Statement rows that are commission payments rather than transactions
# (lower-cased type, substring match).
INLINE_COMMISSION_TYPES = ["agent commission payment", "aa loan payoff", "cash advance commission"]

PROVIDER = "RBOK"
MIN_MONTH_NUMBERS = 3


def statement_rows(lines: DataFrame) -> DataFrame:
    """Transaction rows of every statement, parsed from its text lines."""
    stmt = lines.where(F.col("stmt_id").endswith(STATEMENT_SUFFIX))
    text = F.trim(F.regexp_replace(F.col("text"), r"\s+", " "))
    rows = stmt.where(text.rlike(ROW_PATTERN)).select(
        "stmt_id", "page_no", "line_no",
        F.to_date(F.regexp_extract(text, ROW_PATTERN, 1), "yyyy-M-d").alias("txn_day"),
        F.regexp_extract(text, ROW_PATTERN, 2).alias("narration"),
        F.regexp_extract(text, ROW_PATTERN, 3).alias("txn_id"),
        F.regexp_replace(F.regexp_extract(text, ROW_PATTERN, 4), ",", "").try_cast("decimal(20,4)").alias("amount"),
        F.regexp_replace(F.regexp_extract(text, ROW_PATTERN, 5), ",", "").try_cast("decimal(20,4)").alias("balance"),
    )
    txn_type = F.nullif(F.trim(F.substring_index(F.col("narration"), "/", 1)), F.lit(""))
    return rows.withColumn("run_id", run_of(F.col("stmt_id"))).withColumn("txn_type", txn_type)


def report_month(norm: Column) -> Column:
    """Month a commission report covers, from its title line."""
    monthly = F.regexp_extract(norm, r"monthly agent report of ([a-z]+ [0-9]{4})", 1)
    aggregated = F.regexp_extract(norm, r"aggregated agent report.*-\s*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})", 1)
    return F.coalesce(
        F.when(monthly != "", F.try_to_date(F.concat(F.lit("1 "), F.initcap(monthly)), "d MMMM yyyy")),
        F.when(aggregated != "", F.trunc(F.try_to_date(aggregated, "d/M/yyyy"), "month")),
    )


def report_commissions(lines: DataFrame) -> DataFrame:
    """One commission credit per report: the sum of its page-one TOTAL rows'
    commission column, dated at the end of the report's month."""
    p1 = page_one(lines).where(F.col("stmt_id").endswith(REPORT_SUFFIX))
    last_token = F.element_at(F.split(F.col("norm"), " "), -1)
    per_report = p1.groupBy("stmt_id").agg(
        F.max(report_month(F.col("norm"))).alias("month"),
        F.sum(F.when(F.col("norm").startswith("total "),
                     F.regexp_replace(last_token, ",", "").try_cast("decimal(20,4)"))).alias("total"),
    )
    return per_report.select(
        run_of(F.col("stmt_id")).alias("run_id"), "stmt_id",
        F.last_day("month").cast("timestamp_ntz").alias("txn_date"),
        F.lit("Commission").alias("txn_type"),
        F.coalesce("total", F.lit(0).cast("decimal(20,4)")).alias("amount"),
        F.lit(0).cast("decimal(20,4)").alias("balance"),
    )


def is_inline_commission(txn_type: Column) -> Column:
    low = F.lower(txn_type)
    hit = None
    for w in INLINE_COMMISSION_TYPES:
        h = low.contains(w)
        hit = h if hit is None else hit | h
    return F.coalesce(hit, F.lit(False))


def choose_commission_source(inline: DataFrame, separate: DataFrame) -> DataFrame:
    """Commission rows of each run: those of its separate reports, or, only
    when the reports yield none, the commission rows inside its statement."""
    from_reports = separate.select("run_id").distinct()
    return separate.unionByName(inline.join(from_reports, "run_id", "left_anti"), allowMissingColumns=True)


def align_same_month(txns: DataFrame, comms: DataFrame, min_numbers: int = MIN_MONTH_NUMBERS):
    """Cut both sides of each run to the year-months present on both; a run
    whose shared months cover fewer than ``min_numbers`` distinct month
    numbers (the year is ignored) is rejected. Runs without commission rows
    keep all their transactions.

    Returns ``(txns, comms, rejects)``.
    """
    month = F.trunc("txn_date", "month")
    t = txns.select("run_id", month.alias("m")).distinct()
    c = comms.select("run_id", month.alias("m")).distinct()
    shared = t.intersect(c)
    per_run = shared.groupBy("run_id").agg(F.count_distinct(F.month("m")).alias("n_numbers"))
    with_comms = comms.select("run_id").distinct()
    verdict = with_comms.join(per_run, "run_id", "left").select(
        "run_id", (F.coalesce("n_numbers", F.lit(0)) >= min_numbers).alias("ok")
    )
    rejects = verdict.where(~F.col("ok")).select("run_id", F.lit("fewer than three shared month numbers").alias("reason"))
    keep = shared.join(verdict.where("ok").select("run_id"), "run_id")
    txns_out = txns.join(with_comms, "run_id", "left_anti").unionByName(
        txns.withColumn("m", month).join(keep, ["run_id", "m"], "left_semi").drop("m")
    )
    comms_out = comms.withColumn("m", month).join(keep, ["run_id", "m"], "left_semi").drop("m")
    return txns_out, comms_out, rejects


def bank_ledger(lines: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows of every bank run and its rejected runs.

    A run is rejected when its statement shows no known layout, shows another
    account than the requested one (not checked for ``bnk_fmt_1``), shows no
    holder name, has a commission report whose holder does not match, or has
    commission rows sharing fewer than three month numbers with its
    transactions. Commission rows come from the reports (balance 0), or from
    the statement itself when the run has no report rows. Amounts and
    balances lose their sign.
    """
    runs = requests.where(F.col("acc_prvdr_code") == PROVIDER).select(
        "run_id", F.trim("acc_number").alias("acc_number")
    )
    lines = lines.join(runs.select("run_id"), run_of(F.col("stmt_id")) == F.col("run_id"), "left_semi")
    layouts = detect_layouts(lines).withColumn("run_id", run_of(F.col("stmt_id")))
    stmt_layout = layouts.where(F.col("stmt_id").endswith(STATEMENT_SUFFIX)).select("run_id", "layout")
    numbers = statement_account_numbers(lines).withColumn("run_id", run_of(F.col("stmt_id"))).select("run_id", "found")
    # Per-file and per-run facts are small: materialize them once (reliable
    # checkpoint in the shared folder) so the row pipeline below reads them
    # instead of re-deriving them, and the Python name similarity runs once.
    checkpoint_root(lines.sparkSession)
    names = match_names_or_missing(holder_names(lines).checkpoint(eager=True))
    checks = (
        runs.join(stmt_layout, "run_id", "left").join(numbers, "run_id", "left").join(names, "run_id", "left")
    )
    reason = (
        F.when(F.col("layout").isNull(), F.lit("no known statement layout"))
        .when((F.col("layout") != "bnk_fmt_1") & ~F.coalesce(F.col("found") == F.col("acc_number"), F.lit(False)),
              F.lit("account number does not match"))
        .when(F.col("statement_name").isNull(), F.lit("no holder name"))
        .when(F.col("has_report") & ~F.coalesce(F.col("matched"), F.lit(False)), F.lit("holder names do not match"))
    )
    verdict = checks.select("run_id", "acc_number", reason.alias("reason")).checkpoint(eager=True)
    first_rejects = verdict.where(F.col("reason").isNotNull()).select("run_id", "reason")
    good_runs = verdict.where(F.col("reason").isNull()).select("run_id", "acc_number")

    rows = statement_rows(lines).join(good_runs, "run_id").withColumn("txn_date", F.col("txn_day").cast("timestamp_ntz"))
    inline = rows.where(is_inline_commission(F.col("txn_type")))
    txns = rows.where(~is_inline_commission(F.col("txn_type")))
    reports = report_commissions(lines).join(good_runs, "run_id").withColumn("txn_id", F.lit(None).cast("string"))
    comms = choose_commission_source(inline, reports)
    txns, comms, month_rejects = align_same_month(txns, comms)
    both = txns.unionByName(comms, allowMissingColumns=True)
    low = F.lower(F.col("txn_type"))
    amount = F.abs("amount").cast("decimal(20,4)")
    synthetic = F.concat(F.lit("dummy_"), F.date_format("txn_date", "yyyyMMddHHmmss"),
                         F.col("amount").cast("decimal(20,0)").cast("string"), F.col("acc_number"))
    zero = F.lit(0).cast("decimal(20,4)")
    ledger = both.select(
        "run_id", "acc_number",
        F.coalesce(F.col("txn_id"), synthetic).alias("txn_id"),
        "txn_date", "txn_type",
        F.when(F.col("amount") < 0, amount).otherwise(zero).alias("dr_amt"),
        F.when(F.col("amount") >= 0, amount).otherwise(zero).alias("cr_amt"),
        F.when(F.coalesce(low.contains("commission") | low.contains("aa loan payoff"), F.lit(False)), amount)
        .otherwise(zero).alias("comms"),
        F.coalesce(low == "float purchase", F.lit(False)).alias("is_float"),
        F.abs("balance").cast("decimal(20,4)").alias("balance"),
    )
    return ledger, first_rejects.unionByName(month_rejects)


def match_names_or_missing(names: DataFrame) -> DataFrame:
    """Per run: the statement's holder name, whether a report exists, and
    whether the report's holder matches."""
    with_run = names.withColumn("run_id", run_of(F.col("stmt_id")))
    stmt = with_run.where(F.col("stmt_id").endswith(STATEMENT_SUFFIX)).select(
        "run_id", F.col("holder_name").alias("statement_name"))
    has_report = with_run.where(F.col("stmt_id").endswith(REPORT_SUFFIX)).select("run_id").distinct().withColumn(
        "has_report", F.lit(True))
    matched = match_names(names).select("run_id", "matched")
    return (
        stmt.join(has_report, "run_id", "left").join(matched, "run_id", "left")
        .withColumn("has_report", F.coalesce("has_report", F.lit(False)))
    )
