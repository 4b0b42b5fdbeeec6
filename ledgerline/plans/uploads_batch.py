"""A mixed batch of uploads routed by provider through export, transform and
score; only runs passing a stage enter the next.

The stages hand over through tables, as a deployed pipeline would: routing
picks each run's statement file, every provider's export writes its rows and
rejects into the batch folder, staged rows get a ``ref_id`` and the NOT_DONE
status, the transform checks staged rows and keeps those not stored yet,
and the score stage rescores the accounts the batch touched. Reading each
stage's output back from storage keeps every plan small, lets a retried task
re-read finished stages instead of recomputing them, and lets the planner
see real sizes at every stage boundary.

``process_batch`` returns every product of the batch; the functions after it
return one product each and take a Spark session and the table folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import agent as AG
from ledgerline.operators import bank as BK
from ledgerline.operators import json_statements as JS
from ledgerline.operators import ledger_checks as LC
from ledgerline.operators import scans as SC
from ledgerline.operators import scorecard as SCO
from ledgerline.operators import staging as ST
from ledgerline.operators import uploads as UP
from ledgerline.operators import wallet as WL
from ledgerline.operators import workbook as WB
from ledgerline.operators.joins import keys_outside, rows_not_in
from ledgerline.session import new_work_dir, save_stage
from ledgerline.sources import store
from ledgerline.sources.tables import ACCOUNT, LEDGER_COLUMNS, LEDGER_KEY, read_table

STAGED_COLUMNS = ["run_id", "acc_prvdr_code", "acc_number", "txn_id", "txn_date", "txn_type",
                  "dr_amt", "cr_amt", "comms", "is_float", "balance"]
# Columns hashed into a staged row's ref_id (with its run id).
REF_COLUMNS = ["txn_id", "txn_date", "dr_amt", "cr_amt", "balance", "txn_type"]


@dataclass
class BatchResult:
    staging: DataFrame
    ledger: DataFrame
    rejects: DataFrame
    run_log: DataFrame
    scorecard: DataFrame
    work_dir: str


def _staged_shape(df: DataFrame, provider: str) -> DataFrame:
    if "acc_prvdr_code" not in df.columns:
        df = df.withColumn("acc_prvdr_code", F.lit(provider))
    if "txn_id" not in df.columns:
        # Scans carry no provider id: dummy_ + time + whole absolute amount + account.
        whole = F.greatest("dr_amt", "cr_amt").cast("decimal(20,0)").cast("string")
        df = df.withColumn("txn_id", F.concat(F.lit("dummy_"), F.date_format("txn_date", "yyyyMMddHHmmss"),
                                              whole, F.col("acc_number")))
    return df.select(*STAGED_COLUMNS)


def _rejects_shape(df: DataFrame, stage: str) -> DataFrame:
    if "run_id" not in df.columns:
        df = df.withColumn("run_id", F.substring_index(F.col("stmt_id"), "/", 1))
    return df.select("run_id", F.lit(stage).alias("stage"), F.col("reason").cast("string").alias("reason"))


def _saved(df: DataFrame, path: str) -> DataFrame:
    return save_stage(df, path, "overwrite", "zstd")


def export_stage(spark: SparkSession, base_dir: str, requests: DataFrame, ok_runs: DataFrame,
                 work: str) -> tuple[DataFrame, DataFrame]:
    """Every provider's export for the runs that passed routing.

    Each provider writes its rows and rejects into the batch folder (one
    partition per provider), so one provider's plan never carries another's.
    """
    def rows_of(name: str) -> DataFrame:
        return read_table(spark, base_dir, name).join(ok_runs, "run_id", "left_semi")

    def cells_of_ok_runs() -> DataFrame:
        cells = read_table(spark, base_dir, "scan_cells")
        return cells.join(ok_runs, F.substring_index(cells["stmt_id"], "/", 1) == ok_runs["run_id"], "left_semi")

    def lines_of_ok_runs() -> DataFrame:
        lines = read_table(spark, base_dir, "bank_lines")
        return lines.join(ok_runs, BK.run_of(lines["stmt_id"]) == ok_runs["run_id"], "left_semi")

    exports: list[tuple[str, str, Callable[[], tuple[DataFrame, DataFrame]]]] = [
        ("wallet", WL.PROVIDER, lambda: WL.wallet_ledger(rows_of("wallet_rows"), requests)),
        ("agent", AG.PROVIDER, lambda: AG.agent_ledger(rows_of("agent_rows"), requests)),
        ("json", JS.PROVIDER, lambda: JS.json_ledger(rows_of("wallet_json"), requests)),
        ("workbook", WB.PROVIDER, lambda: WB.workbook_ledger(rows_of("umtn_rows"), requests)),
        ("scan", WB.PROVIDER, lambda: SC.scan_ledger(cells_of_ok_runs(), requests)),
        ("bank", BK.PROVIDER, lambda: BK.bank_ledger(lines_of_ok_runs(), requests)),
    ]
    for source, provider, build in exports:
        rows, rejects = build()
        _saved(_staged_shape(rows, provider), f"{work}/export/source={source}")
        _saved(_rejects_shape(rejects, "export"), f"{work}/export_rejects/source={source}")
    exported = spark.read.parquet(f"{work}/export").drop("source")
    rejects = spark.read.parquet(f"{work}/export_rejects").drop("source")
    return exported, rejects


def process_batch(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> BatchResult:
    """Run a batch of uploads end to end; stage outputs go to ``work_dir``
    (by default a fresh folder under the session's checkpoint folder)."""
    work = (work_dir or new_work_dir(spark, "upload-batch")).rstrip("/")
    requests = read_table(spark, base_dir, "upload_requests")

    # Route: the statement file must exist and be readable.
    routed = UP.route(requests)
    route_rejects = routed.where((F.col("role") == UP.TXN_FILE) & ~F.col("ok")).select(
        "run_id", F.lit("export").alias("stage"), F.concat(F.lit("statement file "), F.col("reason")).alias("reason"))
    ok_requests = _saved(requests.join(route_rejects, "run_id", "left_anti").drop("files"), f"{work}/routed")
    ok_runs = ok_requests.select("run_id")

    # Export, then require rows: a run that exported nothing fails here.
    # Rejected rows alone don't fail a run; they stay listed in the folder's export_rejects.
    exported, provider_rejects = export_stage(spark, base_dir, ok_requests, ok_runs, work)
    provider_rejects = provider_rejects.join(exported.select("run_id"), "run_id", "left_anti")
    empty = ok_runs.join(exported.select("run_id"), "run_id", "left_anti").join(
        provider_rejects.select("run_id"), "run_id", "left_anti").select(
        "run_id", F.lit("export").alias("stage"), F.lit("no statement rows").alias("reason"))
    export_rejects = _saved(route_rejects.unionByName(provider_rejects).unionByName(empty), f"{work}/rejects_export")
    staged = _saved(ST.stage_rows(exported.join(export_rejects, "run_id", "left_anti"), REF_COLUMNS),
                    f"{work}/staging_export")

    # Transform: staged rows still pending, row checks, then only rows not
    # stored yet. The stored ledger is first cut to the batch's accounts.
    # Lists of runs, accounts and failed rows are stored on their own: the
    # planner sees how small they are, and staged rows need no shuffle to meet them.
    pending = ST.scan_pending(staged, ok_runs)
    checked = LC.quarantine(pending)
    bad_rows = _saved(checked.where(~F.col("ok")), f"{work}/failed_rows")
    processed = _saved(pending.select("run_id").distinct(), f"{work}/processed_runs")
    failed_rows = bad_rows.select("run_id").distinct()
    candidates = pending.join(failed_rows, "run_id", "left_anti")
    touched = _saved(candidates.select(*ACCOUNT).distinct(), f"{work}/touched_accounts")
    history = read_table(spark, base_dir, "ledger_history").join(touched, ACCOUNT, "left_semi")
    unseen = rows_not_in(history, candidates.select(*[c for c in LEDGER_COLUMNS if c != "ref_id"]), LEDGER_KEY)
    # A ref_id hardly compresses and follows from the row, so it is made after the shuffle.
    new_ledger = _saved(unseen.withColumn("ref_id", ST.ref_id(REF_COLUMNS)).select(*LEDGER_COLUMNS), f"{work}/ledger")
    nothing_new = candidates.select("run_id").distinct().join(new_ledger.select("run_id").distinct(), "run_id", "left_anti")
    transform_rejects = _saved(
        bad_rows.select("run_id", F.lit("transform").alias("stage"), "reason").unionByName(
            nothing_new.select("run_id", F.lit("transform").alias("stage"), F.lit("no new transactions").alias("reason"))),
        f"{work}/rejects_transform")
    staging = _saved(ST.mark_transform_status(staged, processed, bad_rows.select("ref_id")), f"{work}/staging")

    # Score: the accounts of runs that passed, over stored plus new rows.
    passed_runs = _saved(processed.join(transform_rejects.select("run_id"), "run_id", "left_anti"), f"{work}/passed_runs")
    passed = new_ledger.join(keys_outside(new_ledger, passed_runs, "run_id"), "run_id", "left_anti")
    scored = _saved(passed.select(*ACCOUNT).distinct(), f"{work}/scored_accounts")
    combined = history.join(scored, ACCOUNT, "left_semi").unionByName(passed.select(*history.columns))
    scorecard, score_rejects = SCO.account_scorecard(
        combined,
        read_table(spark, base_dir, "score_assignments").join(scored, ACCOUNT, "left_semi"),
        read_table(spark, base_dir, "score_factors"),
        read_table(spark, base_dir, "score_bands"),
    )
    scorecard = _saved(scorecard, f"{work}/scorecard")
    run_accounts = passed.select("run_id", *ACCOUNT).distinct()
    score_run_rejects = run_accounts.join(score_rejects, ACCOUNT).select(
        "run_id", F.lit("score").alias("stage"), F.col("reason").cast("string").alias("reason"))

    rejects = export_rejects.unionByName(transform_rejects).unionByName(score_run_rejects)
    reached = (
        requests.select("run_id", F.lit("export").alias("stage"))
        .unionByName(processed.withColumn("stage", F.lit("transform")))
        .unionByName(passed_runs.withColumn("stage", F.lit("score")))
    )
    run_log = ST.run_status_log(requests, rejects, reached)
    failed_json = bad_rows.select(
        "run_id", "reason", F.lit("transform").alias("stage"),
        F.to_json(F.struct(*[F.col(c) for c in STAGED_COLUMNS + ["ref_id"]])).alias("row_json"))
    without_row = rejects.join(failed_json, ["run_id", "stage", "reason"], "left_anti").withColumn("row_json", F.lit(None).cast("string"))
    rejects_out = without_row.unionByName(failed_json)  # one entry for each failed row
    return BatchResult(staging, new_ledger, rejects_out, run_log, scorecard, work)


def process_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecards of the accounts the batch's successful runs touched,
    over their stored ledger plus the batch's new rows."""
    return process_batch(spark, base_dir).scorecard


def run_status_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and stage reached: success or failed, with the error text."""
    return process_batch(spark, base_dir).run_log


def reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per failed run: failed rows as JSON, all messages, the first message."""
    return ST.reject_report(process_batch(spark, base_dir).rejects)


def scan_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows of the batch's runs that were still not transformed when
    the transform stage started (the export stage's output)."""
    result = process_batch(spark, base_dir)
    exported = spark.read.parquet(f"{result.work_dir}/staging_export")
    return ST.scan_pending(exported, result.staging.select("run_id").distinct())


def mark_transform_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows with their transform status after the batch."""
    return process_batch(spark, base_dir).staging


def rollback_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows left after removing runs whose transform failed."""
    result = process_batch(spark, base_dir)
    failed = spark.read.parquet(f"{result.work_dir}/rejects_transform").select("run_id")
    return ST.rollback_runs(result.staging, failed)


def write_batch(result: BatchResult, out_dir: str, batch_id: str) -> None:
    """Write the batch's products; each table is partitioned by batch id and
    a retried batch overwrites only its own partition. The run log is
    written last so readers joining to it only see finished batches."""
    for name in ("staging", "ledger", "rejects", "scorecard"):
        df = getattr(result, name).withColumn("batch_id", F.lit(batch_id))
        store.overwrite_partitions(df, f"{out_dir}/{name}", ["batch_id"])
    store.overwrite_partitions(result.run_log.withColumn("batch_id", F.lit(batch_id)), f"{out_dir}/run_log", ["batch_id"])
