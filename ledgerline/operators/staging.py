"""Staging rows between the export and transform stages, run status and
reject reports.

Stored tables are append-only, so statuses are derived by joins rather than
updated in place: a staged row's status is DONE, FAILED or NOT_DONE
depending on whether its run was transformed and whether the row failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import keys_outside

NOT_DONE, DONE, FAILED = "NOT_DONE", "DONE", "FAILED"
STAGES = ["export", "transform", "score"]


def stage_rows(rows: DataFrame, id_cols: list[str]) -> DataFrame:
    """Give export output rows a stable ``ref_id`` and the NOT_DONE status."""
    return rows.withColumn("ref_id", ref_id(id_cols)).withColumn("transform_status", F.lit(NOT_DONE))


def ref_id(id_cols: list[str]) -> Column:
    """A staged row's id: its run id plus a hash of ``id_cols``."""
    digest = F.substring(F.sha2(F.concat_ws("|", *[F.col(c).cast("string") for c in id_cols]), 256), 1, 20)
    return F.concat(F.col("run_id"), F.lit(":"), digest)


def scan_pending(staging: DataFrame, runs: DataFrame) -> DataFrame:
    """Staged rows of the given runs that are still not transformed."""
    waiting = staging.where((F.col("transform_status") == NOT_DONE) & F.col("run_id").isNotNull())
    return waiting.join(keys_outside(waiting, runs, "run_id"), "run_id", "left_anti")


def mark_transform_status(staging: DataFrame, processed_runs: DataFrame, failed_refs: DataFrame) -> DataFrame:
    """FAILED for staged rows whose ref_id failed, DONE for every other row of
    a processed run (also rows the transform filtered out); other runs keep
    their status."""
    failed = failed_refs.select("ref_id").distinct().withColumn("_failed", F.lit(True))
    untouched = keys_outside(staging, processed_runs, "run_id").withColumn("_untouched", F.lit(True))
    j = staging.join(failed, "ref_id", "left").join(untouched, "run_id", "left")
    status = (
        F.when(F.coalesce(F.col("_failed"), F.lit(False)), F.lit(FAILED))
        .when(F.col("run_id").isNotNull() & F.col("_untouched").isNull(), F.lit(DONE))
        .otherwise(F.col("transform_status"))
    )
    return j.withColumn("transform_status", status).drop("_failed", "_untouched")


def rollback_runs(staging: DataFrame, failed_runs: DataFrame) -> DataFrame:
    """Staging without the rows of runs whose transform failed, so the same
    statement can be uploaded again."""
    return staging.join(failed_runs.select("run_id").distinct(), "run_id", "left_anti")


def run_status_log(requests: DataFrame, rejects: DataFrame, reached: DataFrame) -> DataFrame:
    """Per run and stage the run reached: country, success or failed, the
    stage status and the error text.

    ``rejects`` has (run_id, stage, reason); ``reached`` has (run_id, stage)
    for every stage a run entered.
    """
    errors = rejects.groupBy("run_id", "stage").agg(
        F.concat_ws("; ", F.array_sort(F.collect_set("reason"))).alias("error_message"))
    j = reached.join(errors, ["run_id", "stage"], "left").join(
        requests.select("run_id", F.upper("country_code").alias("country_code")), "run_id", "left")
    status = F.when(F.col("error_message").isNull(), F.lit("success")).otherwise(F.lit("failed"))
    return j.select("run_id", "country_code", "stage", status.alias("status"),
                    F.concat(F.col("stage"), F.lit("_"), status).alias("stage_status"), "error_message")


def reject_report(rejects: DataFrame) -> DataFrame:
    """Per run: the failed rows as JSON, all messages, and the first message
    (for the failure mail)."""
    row = F.struct(F.col("stage"), F.col("reason"), F.col("row_json"))
    return rejects.groupBy("run_id").agg(
        F.to_json(F.array_sort(F.collect_list(F.when(F.col("row_json").isNotNull(), row)))).alias("failed_rows"),
        F.array_sort(F.collect_set("reason")).alias("messages"),
        F.min_by("reason", F.struct(F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage")), F.col("reason"))).alias("first_message"),
    )
