"""Agent (CCA) statement jobs.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame; ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import text as T
from ledgerline.operators import agent as AG
from ledgerline.sources.tables import read_table


def classify_by_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of every agent row from ordered keyword rules."""
    rows = read_table(spark, base_dir, "agent_rows")
    return rows.select("stmt_id", "row_no", T.agent_class("txn_type").alias("txn_class"))


def rebuild_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuilt running balances of agent statements."""
    rows = AG.prepared(read_table(spark, base_dir, "agent_rows"))
    balanced, _ = AG.rebuild_balances(rows)
    return balanced.select("run_id", "stmt_id", "row_no", F.col("amount_c").alias("amount"),
                           F.col("balance_r").alias("balance"))


def cca_ledger_with_rejects(spark: SparkSession, base_dir: str):
    return AG.agent_ledger(read_table(spark, base_dir, "agent_rows"), read_table(spark, base_dir, "upload_requests"))


def cca_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows of every agent statement."""
    return cca_ledger_with_rejects(spark, base_dir)[0]


# ---------------------------------------------------------------------------
# The same results stated in SQL over the stored tables.

def _agent_amount_sql(t: str) -> str:
    last = f"strpos(reverse({t}), '-')"
    collapsed = f"(CASE WHEN {last} = 0 THEN {t} ELSE replace(left({t}, length({t}) - {last}), '-', '') || right({t}, {last}) END)"
    return collapsed


_AGENT_CTE = f"""
WITH a0 AS (SELECT a.*, regexp_replace(txn_amount, '[^0-9.\\-]', '', 'g') AS t1 FROM agent_rows a),
a1 AS (SELECT *, {_agent_amount_sql('t1')} AS t2 FROM a0),
a2 AS (
  SELECT *,
    CASE WHEN t2 IS NULL OR t2 = '' THEN CAST(0 AS DECIMAL(20, 4))
         WHEN regexp_full_match(t2, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(t2 AS DECIMAL(20, 4)) END AS amount_c,
    coalesce(t2 <> '' AND NOT regexp_full_match(t2, '-?[0-9]+(\\.[0-9]+)?'), FALSE) AS bad_amount,
    CASE WHEN regexp_full_match(txn_date, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
         THEN try_strptime(txn_date, '%Y/%m/%d %H:%M:%S') END AS ts,
    coalesce(contains(lower(trim(txn_type)), 'balance'), FALSE) AS is_marker,
    CASE WHEN contains(lower(trim(txn_type)), 'agent commission') THEN 'Commission'
         WHEN contains(lower(trim(txn_type)), 'float received') OR contains(lower(trim(txn_type)), 'manual bank top up') THEN 'Float Purchase'
         WHEN contains(lower(trim(txn_type)), 'float sent') THEN 'Float Transfer'
         WHEN contains(lower(trim(txn_type)), 'reversal') THEN 'Reversal'
         ELSE 'Retail Txn' END AS txn_class
  FROM a1
)
"""


def _rebuild_sql(source: str) -> str:
    return f""",
anc AS (
  SELECT run_id, arg_max(amount_c, (ts, -row_no)) AS anchor FROM {source} WHERE is_marker GROUP BY 1
),
tx AS (
  SELECT s.*, anc.anchor,
         coalesce(sum(amount_c) OVER (PARTITION BY run_id ORDER BY ts DESC NULLS LAST, row_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
  FROM {source} s JOIN anc USING (run_id) WHERE NOT s.is_marker
),
rb AS (SELECT *, anchor - newer AS b0 FROM tx),
lb AS (SELECT *, CAST(b0 - least(min(b0) OVER (PARTITION BY run_id), 0) AS DECIMAL(20, 4)) AS balance_r FROM rb)
"""


CLASSIFY_BY_KEYWORDS_SQL = _AGENT_CTE + """
SELECT stmt_id, row_no, txn_class FROM a2
"""

REBUILD_BALANCE_SQL = _AGENT_CTE + _rebuild_sql("a2") + """
SELECT run_id, stmt_id, row_no, amount_c AS amount, balance_r AS balance FROM lb
"""

CCA_LEDGER_SQL = _AGENT_CTE + """,
g AS (
  SELECT a2.*, trim(u.acc_number) AS acc_number FROM a2 JOIN upload_requests u USING (run_id)
  WHERE u.acc_prvdr_code = 'CCA' AND NOT a2.bad_amount AND a2.ts IS NOT NULL
)""" + _rebuild_sql("g") + """
SELECT run_id, acc_number, txn_ref_id AS txn_id, ts AS txn_date, txn_class AS txn_type,
       CAST(CASE WHEN amount_c < 0 THEN -amount_c ELSE 0 END AS DECIMAL(20, 4)) AS dr_amt,
       CAST(CASE WHEN amount_c > 0 THEN amount_c ELSE 0 END AS DECIMAL(20, 4)) AS cr_amt,
       CAST(CASE WHEN txn_class = 'Commission' THEN amount_c ELSE 0 END AS DECIMAL(20, 4)) AS comms,
       txn_class = 'Float Purchase' AS is_float,
       balance_r AS balance
FROM lb
"""
