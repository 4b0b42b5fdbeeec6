"""The staging operators on small hand-built rows, and the whole upload batch
checked against independent facts about its input."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.operators import staging as ST
from ledgerline.operators.workbook import workbook_ledger
from ledgerline.plans import uploads_batch as UB
from ledgerline.sources.tables import LEDGER_KEY, read_table
from tests.compare import duck

STAGING_COLS = "run_id string, ref_id string, txn_id string, transform_status string"


def _staging(spark):
    # Run r1 has two rows, one of them failed; r2 is not processed yet; r3
    # holds a repeated row and a row without txn_id.
    return spark.createDataFrame([
        ("r1", "r1:a", "t1", ST.NOT_DONE),
        ("r1", "r1:b", "t2", ST.NOT_DONE),
        ("r2", "r2:a", "t3", ST.NOT_DONE),
        ("r3", "r3:a", "t4", ST.NOT_DONE),
        ("r3", "r3:a", "t4", ST.NOT_DONE),
        ("r3", "r3:c", None, ST.NOT_DONE),
    ], STAGING_COLS)


def test_mark_transform_status(spark):
    staging = _staging(spark)
    processed = spark.createDataFrame([("r1",), ("r3",), ("r3",)], "run_id string")
    failed = spark.createDataFrame([("r1:b",), ("r1:b",), ("zz:q",)], "ref_id string")
    got = sorted(tuple(r) for r in ST.mark_transform_status(staging, processed, failed)
                 .select("run_id", "ref_id", "transform_status").collect())
    assert got == [
        ("r1", "r1:a", ST.DONE), ("r1", "r1:b", ST.FAILED), ("r2", "r2:a", ST.NOT_DONE),
        ("r3", "r3:a", ST.DONE), ("r3", "r3:a", ST.DONE), ("r3", "r3:c", ST.DONE),
    ]


def test_scan_pending_and_rollback(spark):
    staging = ST.mark_transform_status(
        _staging(spark), spark.createDataFrame([("r1",)], "run_id string"),
        spark.createDataFrame([("r1:b",)], "ref_id string"))
    runs = spark.createDataFrame([("r1",), ("r2",)], "run_id string")
    assert [r.ref_id for r in ST.scan_pending(staging, runs).collect()] == ["r2:a"]
    left = ST.rollback_runs(staging, spark.createDataFrame([("r1",), ("r1",)], "run_id string"))
    assert sorted(r.run_id for r in left.collect()) == ["r2", "r3", "r3", "r3"]


def test_long_lists_of_runs_move_no_staged_rows(spark):
    runs = spark.createDataFrame([("r1",), ("r2",), ("r3",), ("r4",)], "run_id string")  # of unknown size to the planner
    pending = ST.scan_pending(_staging(spark), runs)
    assert "hashpartitioning" not in pending._jdf.queryExecution().toString()
    assert pending.count() == 6


def test_run_status_log_and_reject_report(spark):
    requests = spark.createDataFrame([("r1", "rwa"), ("r2", "UGA")], "run_id string, country_code string")
    rejects = spark.createDataFrame([
        ("r1", "transform", "null balance", '{"x":1}'),
        ("r1", "transform", "bad dr_amt", '{"x":2}'),
        ("r1", "export", "statement file missing", None),
    ], "run_id string, stage string, reason string, row_json string")
    reached = spark.createDataFrame([("r1", "export"), ("r1", "transform"), ("r2", "export"), ("r2", "transform")],
                                    "run_id string, stage string")
    log = {(r.run_id, r.stage): r for r in ST.run_status_log(requests, rejects.drop("row_json"), reached).collect()}
    assert log[("r1", "transform")].status == "failed"
    assert log[("r1", "transform")].error_message == "bad dr_amt; null balance"
    assert log[("r1", "transform")].country_code == "RWA"
    assert log[("r2", "export")].stage_status == "export_success"
    assert log[("r2", "export")].error_message is None
    report = ST.reject_report(rejects).collect()
    assert len(report) == 1
    row = report[0]
    assert row.first_message == "statement file missing"
    assert row.messages == ["bad dr_amt", "null balance", "statement file missing"]
    assert row.failed_rows.count('"row_json"') == 2


def test_batch_on_odd_tables(spark, odd_dir, scratch):
    result = UB.process_batch(spark, odd_dir, os.path.join(scratch, "batch"))
    con = duck(odd_dir)
    n_requests = con.execute("SELECT count(*) FROM upload_requests").fetchone()[0]

    log = result.run_log
    export = log.where(F.col("stage") == "export")
    assert export.count() == n_requests
    assert export.select("run_id").distinct().count() == n_requests
    failed_export = export.where(F.col("status") == "failed").select("run_id")
    later = log.where(F.col("stage") != "export").select("run_id")
    assert later.join(failed_export, "run_id").count() == 0

    staging = result.staging
    assert staging.where(~F.col("transform_status").isin(ST.DONE, ST.FAILED)).count() == 0
    assert staging.join(failed_export, "run_id").count() == 0

    # New ledger rows: staged rows of passing runs whose key is not stored,
    # computed independently by DuckDB from the written stage tables.
    staged_path = os.path.join(result.work_dir, "staging_export")
    ledger_path = os.path.join(result.work_dir, "ledger")
    key_eq = " AND ".join(f"s.{k} IS NOT DISTINCT FROM h.{k}" for k in LEDGER_KEY)
    expected = con.execute(f"""
        SELECT count(*) FROM read_parquet('{staged_path}/*.parquet') s
        WHERE NOT EXISTS (SELECT 1 FROM ledger_history h WHERE {key_eq})""").fetchone()[0]
    assert result.ledger.count() == expected
    stored = con.execute(f"""
        SELECT count(*) FROM read_parquet('{ledger_path}/*.parquet') s
        WHERE EXISTS (SELECT 1 FROM ledger_history h WHERE {key_eq})""").fetchone()[0]
    assert stored == 0

    assert result.ledger.join(staging, ["run_id", "ref_id"], "left_anti").count() == 0

    scored = result.scorecard.select("acc_prvdr_code", "acc_number").distinct()
    touched = result.ledger.select("acc_prvdr_code", "acc_number").distinct()
    assert scored.join(touched, ["acc_prvdr_code", "acc_number"], "left_anti").count() == 0

    report = ST.reject_report(result.rejects).collect()
    assert {r.run_id for r in report} == {r.run_id for r in failed_export.collect()} | {
        r.run_id for r in log.where(F.col("status") == "failed").collect()}
    for r in report:
        assert r.first_message in r.messages

    # Rejected rows don't take the rest of their run along.
    row_rejects = spark.read.parquet(os.path.join(result.work_dir, "export_rejects")).where("reason = 'date does not parse'")
    workbook = workbook_ledger(read_table(spark, odd_dir, "umtn_rows"), read_table(spark, odd_dir, "upload_requests"))[0]
    routed = spark.read.parquet(os.path.join(result.work_dir, "routed"))
    kept = workbook.join(row_rejects, "run_id", "left_semi").join(routed, "run_id", "left_semi")
    assert kept.count() > 0
    assert staging.join(kept, "run_id", "left_semi").count() == kept.count()


def test_staged_txn_id_for_scans(spark):
    rows = spark.createDataFrame(
        [("r", "123456789", dt.datetime(2024, 1, 2, 3, 4, 5), "CASH_IN", 0, 2500, 0, False, 100)],
        "run_id string, acc_number string, txn_date timestamp_ntz, txn_type string, dr_amt int, cr_amt int, "
        "comms int, is_float boolean, balance int")
    got = UB._staged_shape(rows, "UMTN").collect()[0]
    assert got.txn_id == "dummy_202401020304052500123456789"
    assert got.acc_prvdr_code == "UMTN"
