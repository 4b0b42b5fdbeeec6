"""Wallet ingest equals the batch job when an upload's files land apart."""

import os

from ledgerline.operators.wallet import wallet_ledger


def _rows(df):
    return sorted(df.collect(), key=str)


def test_raw_text_stays_out_of_shuffles(spark, capsys):
    texts = ["run_id", "stmt_id", "file_of", "txn_id", "txn_date", "txn_type", "status", "amount", "fee", "balance", "from_party", "from_name", "to_party", "to_name"]
    # An invented statement of one transfer.
    row = ("r", "r/1", "txn_stmt", "t", "2024-01-02 03:04:05", "Transfer", None, "-500", "0", "1500", "250700000001", "A", "250700000002", "B", 0)
    rows = spark.createDataFrame([row], ", ".join(f"{c} string" for c in texts) + ", row_no long")
    requests = spark.createDataFrame([("r", "RMTN", "700000001")], "run_id string, acc_prvdr_code string, acc_number string")
    kept, _ = wallet_ledger(rows, requests)
    assert [(r["run_id"], r["balance"]) for r in kept.collect()] == [("r", 1500)]
    capsys.readouterr()
    kept.explain()
    plan = capsys.readouterr().out
    assert "balance_c" in plan and "from_party" not in plan
