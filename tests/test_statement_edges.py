"""Edge rules of tariffs, workbooks, JSON bodies and checkpoint folders (invented rows)."""

import datetime as dt
import subprocess
import sys

from pyspark.sql import functions as F

from ledgerline.functions.tariffs import umtn_fee
from ledgerline.operators.json_statements import explode_records
from ledgerline.operators.workbook import workbook_ledger


def test_no_schedule_has_a_fee_above_the_last_band(spark):
    kinds = [("BILL PAYMENT", "MTN airtime"), ("BILL PAYMENT", "easyload mtn"), ("BILL PAYMENT", "UMEME"), ("CASH_IN", None), ("CASH_OUT", None)]
    rows = spark.createDataFrame([(a, *k) for k in kinds for a in (7_000_000, 7_000_001)], "amount long, kind string, descr string")
    fees = rows.select("amount", umtn_fee(F.col("amount").cast("decimal(20,4)"), F.col("kind"), F.col("descr")).alias("fee")).collect()
    assert all((r["fee"] is None) == (r["amount"] > 7_000_000) for r in fees)


def test_all_rows_say_whether_a_workbook_reports_commissions(spark):
    rows = spark.createDataFrame([
        ("r", "s", 1, "t1", "2024-01-02 10:00", "CASH_IN", "5000", "0", "0", "1", None),
        ("r", "s", 2, "t2", "no date", "CASH_IN", "5000", "70", "7", "1", None),
    ], "run_id string, stmt_id string, row_no long, txn_id string, txn_date string, txn_type string, amount string, comms string, tax string, balance string, description string")
    requests = spark.createDataFrame([("r", "UMTN", "1")], "run_id string, acc_prvdr_code string, acc_number string")
    (row,) = workbook_ledger(rows, requests)[0].collect()
    assert (row["txn_date"], row["comms"]) == (dt.datetime(2024, 1, 2, 10), 0)


def test_a_body_is_one_array_of_objects(spark):
    good = ['[{"amount": 1}]', ' [ {"amount": 1} ] \n']
    bad = ['[{"amount": 1}] junk []', '[{"amount": 1}][{"amount": 2}]', '[{"amount": 1}],[]', '[{"amount": 1}], "a": [1]', '[{"amount": 1}', '{"amount": 1}', "[1]", "", "junk"]
    rows, rejects = explode_records(spark.createDataFrame([(b,) for b in good + bad], "body string"), ["body"])
    assert sorted(r["body"] for r in rows.collect()) == sorted(good)
    assert sorted(r["body"] for r in rejects.collect()) == sorted(bad)


def test_a_plain_local_session_finds_its_own_checkpoint_folder():
    code = (
        "from pyspark.sql import SparkSession; from ledgerline.session import checkpoint_root, new_work_dir\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "root = checkpoint_root(spark); assert root == checkpoint_root(spark) and new_work_dir(spark, 'x').startswith(root)\n"
        "assert spark.range(3).checkpoint().count() == 3"
    )
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120)
