"""Upload request jobs: file routing and daily run counts.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame; ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import uploads as UP
from ledgerline.sources.tables import read_table


def route_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statement and commission files chosen from each run's manifest."""
    return UP.route(read_table(spark, base_dir, "upload_requests"))


def runs_per_provider_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upload runs per provider and day, with unusable ones and accounts."""
    requests = read_table(spark, base_dir, "upload_requests")
    txn = UP.route(requests).where(F.col("role") == UP.TXN_FILE).select("run_id", "ok")
    rows = requests.join(txn, "run_id", "left")
    return rows.groupBy("acc_prvdr_code", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(~F.coalesce(F.col("ok"), F.lit(False))).alias("unusable"),
        F.count_distinct(F.trim("acc_number")).alias("accounts"),
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL over the stored tables.

_ROUTE_CTE = """
WITH e AS (
  SELECT run_id, unnest(range(CAST(len(files) AS BIGINT))) AS i, files FROM upload_requests
),
f AS (
  SELECT run_id, CAST(i AS INTEGER) AS file_no, files[i + 1].file_of AS file_of, files[i + 1].file_name AS file_name,
         lower(trim(regexp_extract(files[i + 1].file_type, '[^/]*$'))) AS format, files[i + 1].file_err AS file_err
  FROM e
),
g AS (
  SELECT *, coalesce(format IN ('csv', 'json', 'pdf', 'zip', 'vnd.openxmlformats-officedocument.spreadsheetml.sheet')
                     AND file_err IS NULL, FALSE) AS ok
  FROM f
),
t AS (SELECT run_id, arg_min(struct_pack(file_no, file_name, format, ok), file_no) AS s FROM g WHERE file_of = 'txn_stmt' GROUP BY 1),
txn AS (
  SELECT u.run_id, 'txn_stmt' AS role, t.s.file_no AS file_no, CASE WHEN t.s.ok THEN t.s.file_name END AS file_name,
         t.s.format AS format, coalesce(t.s.ok, FALSE) AS ok,
         CASE WHEN t.s IS NULL THEN 'missing' WHEN NOT t.s.ok THEN 'unsupported' END AS reason
  FROM upload_requests u LEFT JOIN t USING (run_id)
),
routed AS (
  SELECT * FROM txn
  UNION ALL
  SELECT run_id, 'comms_stmt' AS role, file_no, file_name, format, ok, CAST(NULL AS VARCHAR) AS reason
  FROM g WHERE file_of = 'comms_stmt'
)
"""

ROUTE_MANIFEST_SQL = _ROUTE_CTE + """
SELECT run_id, role, file_no, file_name, format, ok, reason FROM routed
"""

RUNS_PER_PROVIDER_DAY_SQL = _ROUTE_CTE + """
SELECT u.acc_prvdr_code, CAST(u.requested_at AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE NOT coalesce(x.ok, FALSE)) AS unusable,
       count(DISTINCT trim(u.acc_number)) AS accounts
FROM upload_requests u LEFT JOIN (SELECT run_id, ok FROM routed WHERE role = 'txn_stmt') x USING (run_id)
GROUP BY 1, 2
"""
