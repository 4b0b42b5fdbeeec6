"""Good rows reach the table, bad ones the rejects, and a retry adds nothing."""

import json
from datetime import datetime
from decimal import Decimal

from ledgerline.plans.ledger_reports import write_with_quarantine
from ledgerline.session import new_work_dir

SCHEMA = (
    "ref_id string, run_id string, acc_prvdr_code string, acc_number string, txn_date timestamp_ntz, "
    "balance decimal(20,4), dr_amt decimal(20,4), cr_amt decimal(20,4)"
)


def test_write_with_quarantine(spark):
    def row(ref, account="7", dr=1, cr=0):  # made-up ledger rows
        return (ref, "r", "P", account, datetime(2024, 1, 2), Decimal(5), Decimal(dr), Decimal(cr))

    rows = spark.createDataFrame([row("a"), row("b", account=None), row("c", dr=-1), row("d", cr=2), row("e")], SCHEMA)
    work = new_work_dir(spark, "quarantine-test")
    for _ in range(2):
        write_with_quarantine(rows, f"{work}/ledger", f"{work}/rejects", "first")
    write_with_quarantine(rows.where("ref_id = 'a'"), f"{work}/ledger", f"{work}/rejects", "second")

    stored = spark.read.parquet(f"{work}/ledger")
    assert sorted((r["batch_id"], r["ref_id"]) for r in stored.collect()) == [("first", "a"), ("first", "e"), ("second", "a")]
    rejects = spark.read.parquet(f"{work}/rejects").collect()
    assert sorted((r["ref_id"], r["reason"]) for r in rejects) == [("b", "null acc_number"), ("c", "bad dr_amt"), ("d", "two sides")]
    assert {json.loads(r["row_json"])["ref_id"] for r in rejects} == {"b", "c", "d"}
