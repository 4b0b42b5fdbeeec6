"""JSON wallet (RRTN) statement jobs.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame; ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.dates import offset_to_wall_time
from ledgerline.operators import json_statements as JS
from ledgerline.sources.tables import read_table


def _records(spark: SparkSession, base_dir: str):
    return JS.explode_records(read_table(spark, base_dir, "wallet_json"), ["run_id", "stmt_id"])


def read_json_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per record of every valid statement body."""
    return _records(spark, base_dir)[0]


def classify_by_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of every record from its flags."""
    return _records(spark, base_dir)[0].select("stmt_id", "rec_no", JS.record_class().alias("txn_class"))


def localize_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kigali wall-clock time of every record, whole seconds."""
    return _records(spark, base_dir)[0].select("stmt_id", "rec_no", offset_to_wall_time("date").alias("local_time"))


def rrtn_ledger_with_rejects(spark: SparkSession, base_dir: str):
    return JS.json_ledger(read_table(spark, base_dir, "wallet_json"), read_table(spark, base_dir, "upload_requests"))


def rrtn_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows of every JSON statement run."""
    return rrtn_ledger_with_rejects(spark, base_dir)[0]


# ---------------------------------------------------------------------------
# The same results stated in SQL over the stored tables.

_RECORDS_CTE = """
WITH b AS (
  SELECT run_id, stmt_id, body FROM wallet_json
  WHERE coalesce(json_valid(body), FALSE) AND json_type(body) = 'ARRAY'
),
e AS (SELECT run_id, stmt_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM b),
j AS (SELECT run_id, stmt_id, CAST(i AS INTEGER) AS rec_no, json_extract(body, '$[' || i || ']') AS r FROM e),
recs AS (
  SELECT run_id, stmt_id, rec_no,
         r->>'date' AS date, r->>'description' AS description,
         CAST(r->>'amount' AS DECIMAL(20, 4)) AS amount,
         CAST(r->>'closingBalance' AS DECIMAL(20, 4)) AS closing_balance,
         CAST(r->>'isBusinessTransaction' AS BOOLEAN) AS is_business_transaction,
         CAST(r->>'isFloatPurchase' AS BOOLEAN) AS is_float_purchase,
         CAST(r->>'isFloatTransfer' AS BOOLEAN) AS is_float_transfer,
         CAST(r->>'isCommission' AS BOOLEAN) AS is_commission,
         CAST(r->>'isCredit' AS BOOLEAN) AS is_credit,
         CAST(r->>'isDebit' AS BOOLEAN) AS is_debit
  FROM j
),
cls AS (
  SELECT *, CASE WHEN coalesce(is_commission, FALSE) THEN 'Commission'
                 WHEN coalesce(is_float_transfer, FALSE) THEN 'Float Transfer'
                 WHEN coalesce(is_float_purchase, FALSE) THEN 'Float Purchase'
                 WHEN coalesce(is_business_transaction, FALSE) THEN 'Retail Txn' END AS txn_class,
         CAST(date_trunc('second', timezone('Africa/Kigali', CAST(date AS TIMESTAMPTZ))) AS TIMESTAMP) AS local_time
  FROM recs
)
"""

READ_JSON_STATEMENTS_SQL = _RECORDS_CTE + """
SELECT run_id, stmt_id, rec_no, date, description, amount, closing_balance, is_business_transaction,
       is_float_purchase, is_float_transfer, is_commission, is_credit, is_debit
FROM recs
"""

CLASSIFY_BY_FLAGS_SQL = _RECORDS_CTE + """
SELECT stmt_id, rec_no, txn_class FROM cls
"""

LOCALIZE_TIMESTAMPS_SQL = _RECORDS_CTE + """
SELECT stmt_id, rec_no, local_time FROM cls
"""

RRTN_LEDGER_SQL = _RECORDS_CTE + """,
q AS (
  SELECT cls.*, trim(u.acc_number) AS acc_number FROM cls JOIN upload_requests u USING (run_id)
  WHERE u.acc_prvdr_code = 'RRTN'
),
k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, local_time, amount, closing_balance, acc_number
                                 ORDER BY rec_no DESC) AS rn
    FROM q
  ) WHERE rn = 1
)
SELECT run_id, acc_number,
       'dummy_' || strftime(local_time, '%Y%m%d%H%M%S') || CAST(CAST(trunc(abs(amount)) AS DECIMAL(20, 0)) AS VARCHAR)
         || acc_number AS txn_id,
       local_time AS txn_date, txn_class AS txn_type,
       CAST(CASE WHEN is_debit THEN abs(amount) ELSE 0 END AS DECIMAL(20, 4)) AS dr_amt,
       CAST(CASE WHEN is_credit THEN amount ELSE 0 END AS DECIMAL(20, 4)) AS cr_amt,
       CAST(CASE WHEN txn_class = 'Commission' THEN amount ELSE 0 END AS DECIMAL(20, 4)) AS comms,
       FALSE AS is_float, closing_balance AS balance
FROM k
"""
