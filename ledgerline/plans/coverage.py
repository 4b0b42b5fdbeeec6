"""Which days the uploaded statements of an account cover."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import AGENT_DATE_PATTERN, WALLET_DATE_PATTERNS, WORKBOOK_DATE_PATTERN, offset_to_wall_time, parse_date, parse_timestamp
from ledgerline.operators.coverage import uncovered_days
from ledgerline.operators.json_statements import explode_records
from ledgerline.operators.statements import elect_date_format
from ledgerline.operators.wallet import TXN_FILE
from ledgerline.plans import json_wallet, scans, wallet
from ledgerline.sources.tables import ACCOUNT, read_table

LINE_DATE = ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def statement_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """``run_id``, ``first_day`` and ``last_day`` of every uploaded statement with valid dates."""
    wallet_rows = read_table(spark, base_dir, "wallet_rows", ["run_id", "stmt_id", "file_of", "txn_date"]).where(F.col("file_of") == TXN_FILE)
    lines = read_table(spark, base_dir, "bank_lines", ["stmt_id", "text"]).where(F.col("stmt_id").endswith("-t"))
    json_rows, _ = explode_records(read_table(spark, base_dir, "wallet_json"), ["run_id"])
    dated = [
        elect_date_format(wallet_rows, WALLET_DATE_PATTERNS).select("run_id", F.to_date("txn_ts").alias("day")),
        read_table(spark, base_dir, "agent_rows").select("run_id", F.to_date(parse_timestamp("txn_date", AGENT_DATE_PATTERN)).alias("day")),
        json_rows.select("run_id", F.to_date(offset_to_wall_time("date")).alias("day")),
        read_table(spark, base_dir, "umtn_rows").select("run_id", F.to_date(parse_timestamp("txn_date", WORKBOOK_DATE_PATTERN)).alias("day")),
        scans.repair_dates(spark, base_dir).select(F.substring_index("stmt_id", "/", 1).alias("run_id"), F.col("txn_date").alias("day")),
        lines.select(F.regexp_replace("stmt_id", "-t$", "").alias("run_id"), parse_date(F.substring("text", 1, 10), LINE_DATE).alias("day")),
    ]
    days = reduce(DataFrame.unionByName, dated).where(F.col("day").isNotNull())
    return days.groupBy("run_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def find_statement_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between an account's first and last covered day that no upload covers."""
    runs = read_table(spark, base_dir, "upload_requests").select("run_id", "acc_prvdr_code", F.trim("acc_number").alias("acc_number"))
    return uncovered_days(statement_periods(spark, base_dir).join(runs, "run_id").select(*ACCOUNT, "first_day", "last_day"))


FIND_STATEMENT_GAPS_SQL = f"""
WITH dated AS (
  SELECT run_id, e.txn_date::date AS day FROM ({wallet.ELECT_DATE_FORMAT_SQL}) e JOIN (SELECT DISTINCT stmt_id, run_id FROM wallet_rows WHERE file_of = 'txn_stmt') USING (stmt_id)
  UNION ALL SELECT run_id, try_strptime(txn_date, '%Y/%m/%d %H:%M:%S')::date FROM agent_rows
  UNION ALL SELECT run_id, local_time::date FROM ({json_wallet.LOCALIZE_TIMESTAMPS_SQL}) j JOIN (SELECT DISTINCT stmt_id, run_id FROM wallet_json) USING (stmt_id)
  UNION ALL SELECT run_id, try_strptime(txn_date, '%Y-%m-%d %H:%M')::date FROM umtn_rows
  UNION ALL SELECT split_part(stmt_id, '/', 1), txn_date FROM ({scans.REPAIR_DATES_SQL}) s
  UNION ALL SELECT left(stmt_id, -2), try_cast(left(text, 10) AS date) FROM bank_lines WHERE stmt_id LIKE '%-t' AND regexp_matches(text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
),
runs AS (SELECT acc_prvdr_code, trim(acc_number) AS acc_number, min(day) AS a, max(day) AS b FROM dated JOIN upload_requests USING (run_id) WHERE day IS NOT NULL GROUP BY run_id, 1, 2),
ends AS (SELECT acc_prvdr_code, acc_number, min(a) AS a, max(b) AS b FROM runs GROUP BY 1, 2),
missing AS (
  SELECT acc_prvdr_code, acc_number, b, unnest(generate_series(a, b, INTERVAL 1 DAY))::date AS day FROM ends
  EXCEPT SELECT acc_prvdr_code, acc_number, ends.b, unnest(generate_series(runs.a, runs.b, INTERVAL 1 DAY))::date FROM runs JOIN ends USING (acc_prvdr_code, acc_number)
),
stretches AS (SELECT *, day - row_number() OVER (PARTITION BY acc_prvdr_code, acc_number ORDER BY day)::int AS stretch FROM missing)
SELECT acc_prvdr_code, acc_number, min(day) AS gap_from, max(day) AS gap_to, max(day) > any_value(b) - 90 AS in_score FROM stretches GROUP BY 1, 2, stretch
"""
