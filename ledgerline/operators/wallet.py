"""Wallet (RMTN) statement rules: cleaning, month alignment, dominant account
and the ledger rows they produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import amounts as A
from ledgerline.functions import text as T
from ledgerline.functions.dates import WALLET_DATE_PATTERNS, is_blank, parse_timestamp
from ledgerline.sources.tables import LEDGER_KEY
from ledgerline.operators.joins import rows_not_in
from ledgerline.session import new_work_dir, save_stage
from ledgerline.operators.statements import elect_date_format, keep_last, month_of

TXN_FILE = "txn_stmt"
COMMS_FILE = "comms_stmt"
BATCH_TRANSFER = "Batch transfer"
MIN_SHARED_MONTHS = 3
DOMINANT_SHARE = 0.9
PROVIDER = "RMTN"
# Raw columns that no step reads once the rows are cleaned and dated.
REPLACED = ["txn_date", "txn_type", "amount", "balance", "fee", "from_party", "from_name", "to_party", "to_name"]


def cleaned(rows: DataFrame) -> DataFrame:
    """Add cleaned amount, balance, bad flag, full label and own account."""
    return (
        rows.withColumn("amount_c", A.clean_amount("amount"))
        .withColumn("balance_c", A.clean_amount("balance"))
        .withColumn("bad", A.is_bad_amount("amount") | A.is_bad_amount("balance"))
        .withColumn("label", T.full_wallet_label("txn_type"))
        .withColumn("own_account", T.own_account("amount_c", "to_party", "from_party"))
    )


def dated(rows: DataFrame) -> DataFrame:
    """Elect each file's date pattern and add ``txn_ts`` and ``month``."""
    out = elect_date_format(rows, WALLET_DATE_PATTERNS)
    return out.withColumn("month", month_of("txn_ts"))


def month_alignment(rows: DataFrame, lag_months: int = -1, min_months: int = MIN_SHARED_MONTHS) -> DataFrame:
    """Per run: whether it has commission rows, the shared months (commission
    months shifted by ``lag_months``, only the key is shifted) and rejection."""
    is_txn = F.col("file_of") == TXN_FILE
    is_comms = F.col("file_of") == COMMS_FILE
    per_run = rows.groupBy("run_id").agg(
        F.count_if(is_comms).alias("n_comms"),
        F.collect_set(F.when(is_txn, F.col("month"))).alias("_txn_months"),
        F.collect_set(F.when(is_comms, F.add_months("month", lag_months))).alias("_comms_months"),
    )
    shared = F.array_intersect("_txn_months", "_comms_months")
    return per_run.select(
        "run_id",
        (F.col("n_comms") > 0).alias("has_comms"),
        shared.alias("shared_months"),
        ((F.col("n_comms") > 0) & (F.size(shared) < min_months)).alias("months_rejected"),
    )


def align_commissions(rows: DataFrame, alignment: DataFrame) -> DataFrame:
    """Rows kept by the month alignment: in runs with commission rows, the
    transaction rows of shared months and the batch-transfer commission rows;
    other runs keep every row. Rejected runs keep nothing."""
    j = rows.join(alignment, "run_id")
    keep = ~F.col("months_rejected") & (
        ~F.col("has_comms")
        | ((F.col("file_of") == TXN_FILE) & F.coalesce(F.array_contains("shared_months", F.col("month")), F.lit(False)))
        | ((F.col("file_of") == COMMS_FILE) & F.coalesce(F.col("label") == BATCH_TRANSFER, F.lit(False)))
    )
    return j.where(keep).drop("has_comms", "shared_months", "months_rejected")


def dominant_accounts(kept: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run of ``runs`` (run_id, requested): the most frequent own account
    of its kept rows (ties: smallest), its share, and whether it passes."""
    counts = kept.where(F.col("own_account").isNotNull()).groupBy("run_id", "own_account").agg(
        F.count(F.lit(1)).alias("n")
    )
    return dominant_from_counts(counts, runs)


def dedup_key_columns() -> list[str]:
    return ["run_id", "balance_c", "amount_c", "txn_ts", "acc_number"]


def dedup_keep_last(rows: DataFrame) -> DataFrame:
    """Last row per run and staging key, files ordered txn before comms."""
    file_rank = F.when(F.col("file_of") == TXN_FILE, F.lit(0)).otherwise(F.lit(1))
    return keep_last(rows, dedup_key_columns(), [file_rank, F.col("row_no")])


def synthetic_txn_id(ts: str, amount: str, account: str) -> F.Column:
    """dummy_ + time as yyyyMMddHHmmss + whole absolute amount + account."""
    whole = F.abs(A.truncate_whole(amount)).cast("decimal(20,0)").cast("string")
    return F.concat(F.lit("dummy_"), F.date_format(ts, "yyyyMMddHHmmss"), whole, F.col(account))


def files_without_ids(rows: DataFrame) -> DataFrame:
    """stmt_ids whose rows carry no provider txn_id at all."""
    return rows.groupBy("stmt_id").agg(F.count("txn_id").alias("_ids")).where("_ids = 0").select("stmt_id")


def requests_for(requests: DataFrame, provider: str) -> DataFrame:
    """Runs of one provider with the trimmed requested account."""
    return requests.where(F.col("acc_prvdr_code") == provider).select(
        "run_id", F.trim("acc_number").alias("acc_number")
    )


def file_decisions(raw: DataFrame) -> DataFrame:
    """Per statement file: the elected date pattern number (null when none
    fits) and whether the file carries any provider txn_id. One aggregate."""
    present = ~is_blank("txn_date")
    misses = [
        F.count_if(present & parse_timestamp("txn_date", p).isNull()).alias(f"_miss{i}")
        for i, p in enumerate(WALLET_DATE_PATTERNS)
    ]
    choice = None
    for i, _ in enumerate(WALLET_DATE_PATTERNS):
        cond = F.col(f"_miss{i}") == 0
        choice = F.when(cond, F.lit(i)) if choice is None else choice.when(cond, F.lit(i))
    per_file = raw.groupBy("stmt_id").agg(*misses, F.count("txn_id").alias("_ids"))
    return per_file.select("stmt_id", choice.alias("pattern_no"), (F.col("_ids") > 0).alias("has_ids"))


def with_elected_dates(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Parse each row's time with its file's elected pattern; add ``month``."""
    j = rows.join(files, "stmt_id", "left")
    parsed = None
    for i, p in enumerate(WALLET_DATE_PATTERNS):
        cond = F.col("pattern_no") == i
        parsed = F.when(cond, parse_timestamp("txn_date", p)) if parsed is None else parsed.when(cond, parse_timestamp("txn_date", p))
    return j.withColumn("txn_ts", parsed).withColumn("month", month_of("txn_ts"))


def run_checks(aligned: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, from one small aggregate of the aligned rows: whether it
    reports statuses, whether it passes the dominant-account check and
    whether a row kept by the status rule has a bad amount.

    The grid (run, own account, status flags, bad) has a handful of rows per
    run, so the window over it and the two aggregates after it are cheap."""
    grid = aligned.groupBy(
        "run_id", "own_account",
        F.col("status").isNotNull().alias("has_status"),
        F.coalesce(F.col("status").contains("Successful"), F.lit(False)).alias("successful"),
        "bad",
    ).agg(F.count(F.lit(1)).alias("n"))
    grid = grid.withColumn("reports", F.max("has_status").over(Window.partitionBy("run_id")))
    per_account = grid.groupBy("run_id", "own_account", "reports").agg(
        F.sum("n").alias("n"),
        F.max(F.col("bad") & (~F.col("reports") | F.col("successful"))).alias("bad_kept"),
    )
    named = F.col("own_account").isNotNull()
    per_run = per_account.groupBy("run_id").agg(
        F.max("reports").alias("reports"),
        F.max("bad_kept").alias("bad_kept"),
        F.min_by(F.when(named, F.col("own_account")), F.when(named, F.struct(-F.col("n"), F.col("own_account")))).alias("top"),
        (F.max(F.when(named, F.col("n"))) / F.sum(F.when(named, F.col("n")))).alias("share"),
    )
    out = runs.join(per_run, "run_id", "left")
    passed = F.coalesce((F.col("share") >= DOMINANT_SHARE) & (F.col("top") == F.col("requested")), F.lit(False))
    return out.select(
        "run_id",
        F.coalesce("reports", F.lit(False)).alias("reports"),
        F.coalesce("bad_kept", F.lit(False)).alias("bad_kept"),
        passed.alias("dominant_pass"),
    )


def dominant_from_counts(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Top own account (ties: smallest), its share and the pass flag, from
    (run_id, own_account, n) counts; one row per run of ``runs``."""
    per_run = counts.groupBy("run_id").agg(
        F.min_by("own_account", F.struct(-F.col("n"), F.col("own_account"))).alias("top"),
        (F.max("n") / F.sum("n")).alias("share"),
    )
    out = runs.join(per_run, "run_id", "left")
    passed = F.coalesce((F.col("share") >= DOMINANT_SHARE) & (F.col("top") == F.col("requested")), F.lit(False))
    return out.select("run_id", "top", "share", "requested", passed.alias("pass"))


def valid_rows(rows: DataFrame, requests: DataFrame, materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """Cleaned, dated and deduplicated rows of every wallet run that passes all checks.

    Returns ``(rows, rejects)``; ``rejects`` holds one row per failed run
    with its reason.

    Every decision is an aggregate into a small per-file or per-run table:
    the date pattern and id presence per file, the month alignment per run,
    then statuses, dominant account and bad amounts per run from one grid
    aggregate of the aligned rows. The rows themselves flow through one chain
    of joins against those tables, then the keep-last aggregate.
    """
    runs = requests_for(requests, PROVIDER)
    raw = rows.join(runs, "run_id")
    files = file_decisions(raw)
    work = new_work_dir(rows.sparkSession, "wallet") if materialize else None
    if materialize:
        # The planner sees that this table is small, so the rows need no shuffle to meet it.
        files = save_stage(files, f"{work}/files")
    base = with_elected_dates(cleaned(raw.where(~is_blank("txn_date"))), files).drop(*REPLACED)
    if materialize:
        # Cut the lineage once: every later step reads these cleaned, dated
        # rows, and only the columns it needs, instead of re-deriving them.
        base = save_stage(base, f"{work}/rows")

    is_txn = F.col("file_of") == TXN_FILE
    is_comms = F.col("file_of") == COMMS_FILE
    per_run = base.groupBy("run_id").agg(
        F.count_if(is_comms).alias("n_comms"),
        F.collect_set(F.when(is_txn, F.col("month"))).alias("_txn_months"),
        F.collect_set(F.when(is_comms, F.add_months("month", -1))).alias("_comms_months"),
        F.max(F.col("pattern_no").isNull()).alias("unparsed"),
    )
    shared = F.array_intersect("_txn_months", "_comms_months")
    alignment = per_run.select(
        "run_id", "unparsed",
        (F.col("n_comms") > 0).alias("has_comms"),
        shared.alias("shared_months"),
        ((F.col("n_comms") > 0) & (F.size(shared) < MIN_SHARED_MONTHS)).alias("months_rejected"),
    )
    aligned = align_commissions(base, alignment.drop("unparsed"))
    checks = run_checks(aligned, runs.withColumnRenamed("acc_number", "requested"))

    verdict = alignment.join(checks, "run_id", "right")
    reason = (
        F.when(F.coalesce(F.col("unparsed"), F.lit(False)), F.lit("no date pattern fits a file"))
        .when(F.coalesce(F.col("months_rejected"), F.lit(False)), F.lit("fewer than three shared months"))
        .when(~F.col("dominant_pass"), F.lit("dominant account check failed"))
        .when(F.col("bad_kept"), F.lit("amount is not a number"))
    )
    verdict = verdict.select("run_id", "reports", reason.alias("reason"))
    rejects = verdict.where(F.col("reason").isNotNull()).select("run_id", "reason")

    passed = verdict.where(F.col("reason").isNull()).select("run_id", "reports")
    good = aligned.join(passed, "run_id")
    good = good.where(~F.col("reports") | F.coalesce(F.col("status").contains("Successful"), F.lit(False)))
    return dedup_keep_last(good.drop("reports", "status", "own_account", "bad", "month", "pattern_no")), rejects


def wallet_ledger(rows: DataFrame, requests: DataFrame, history: DataFrame | None = None, materialize: bool = True):
    """Validated, deduplicated ledger rows of every wallet run, and its rejects.

    ``history`` (the stored ledger) removes rows stored before, by an anti join.
    """
    kept, rejects = valid_rows(rows, requests, materialize)
    ledger_rows = to_ledger_rows(kept)
    if history is not None:
        ledger_rows = rows_not_in(history, ledger_rows, LEDGER_KEY)
    return ledger_rows, rejects


def to_ledger_rows(rows: DataFrame) -> DataFrame:
    """Ledger columns for kept wallet rows (``has_ids`` says whether the
    row's file carries provider ids; otherwise ids are synthesized)."""
    whole = A.truncate_whole("amount_c")
    debit, credit = A.split_signed(whole)
    txn_id = F.when(~F.col("has_ids"), synthetic_txn_id("txn_ts", "amount_c", "acc_number")).otherwise(F.col("txn_id"))
    return rows.select(
        "run_id", "stmt_id", "row_no",
        F.lit(PROVIDER).alias("acc_prvdr_code"),
        "acc_number",
        txn_id.alias("txn_id"),
        F.col("txn_ts").alias("txn_date"),
        F.col("label").alias("txn_type"),
        debit.alias("dr_amt"),
        credit.alias("cr_amt"),
        F.when(F.col("label") == BATCH_TRANSFER, whole).otherwise(F.lit(0).cast(A.MONEY)).cast(A.MONEY).alias("comms"),
        F.lit(False).alias("is_float"),
        F.col("balance_c").alias("balance"),
    )
