"""Reports and checks over the stored ledger.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame; ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import ledger_checks as LC
from ledgerline.operators.joins import rows_not_in
from ledgerline.operators.sequence import sequence_numbers
from ledgerline.operators.window import distinct_refs
from ledgerline.session import new_work_dir
from ledgerline.sources import store
from ledgerline.sources.tables import ACCOUNT, LEDGER_COLUMNS, LEDGER_KEY, ledger


# What a report reads of the ledger; ref_id tells stored copies of a row apart.
BALANCE_COLUMNS = [*ACCOUNT, "ref_id", "txn_date", "cr_amt", "dr_amt", "balance"]


def ledger_balance_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose balance does not follow from the account's previous row."""
    return LC.balance_breaks(distinct_refs(ledger(spark, base_dir, BALANCE_COLUMNS)))


def duplicate_ledger_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger keys stored more than once."""
    return LC.duplicate_keys(ledger(spark, base_dir))


def approx_monthly_active_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct active accounts per provider and month (HyperLogLog++)."""
    rows = ledger(spark, base_dir, ["acc_prvdr_code", "acc_number", "txn_date"])
    return rows.groupBy("acc_prvdr_code", F.trunc("txn_date", "month").cast("date").alias("month")).agg(
        F.approx_count_distinct("acc_number", 0.01).alias("active")
    )


def approx_balance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of closing balances per provider."""
    closing = LC.latest_rows(ledger(spark, base_dir, ["acc_prvdr_code", "acc_number", "txn_date", "balance", "ref_id"]))
    q = F.percentile_approx(F.col("balance").cast("double"), [0.5, 0.9], 10000)
    return closing.groupBy("acc_prvdr_code").agg(F.count(F.lit(1)).alias("n_accounts"), q.alias("_q")).select(
        "acc_prvdr_code", "n_accounts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def latest_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's latest row: time, balance and ref_id."""
    return LC.latest_rows(ledger(spark, base_dir, ["acc_prvdr_code", "acc_number", "txn_date", "balance", "ref_id"]))


def monthly_account_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and month: counts, totals, float purchases, month-end balance."""
    return LC.monthly_summary(distinct_refs(ledger(spark, base_dir, [*BALANCE_COLUMNS, "comms", "is_float"])))


def order_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chronological position of each row within its account."""
    rows = distinct_refs(ledger(spark, base_dir, ["ref_id", "acc_prvdr_code", "acc_number", "txn_date"]))
    return sequence_numbers(rows, ACCOUNT, "txn_date", "ref_id").select("ref_id", *ACCOUNT, "seq")


def resample_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-filled daily series per account over its whole history."""
    return LC.daily_series(distinct_refs(ledger(spark, base_dir, [*BALANCE_COLUMNS, "comms"])))


def new_ledger_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows not yet stored, with the even-numbered ref_ids as history."""
    everything = ledger(spark, base_dir, LEDGER_COLUMNS)
    history = everything.where(F.substring("ref_id", -1, 1).isin("0", "2", "4", "6", "8"))
    return rows_not_in(history, everything, LEDGER_KEY)


def append_with_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the ledger's rows into a table and a rejects table; return where each
    row went, with its first violated constraint (null when it passes)."""
    work = new_work_dir(spark, "quarantine")
    write_with_quarantine(ledger(spark, base_dir), f"{work}/ledger", f"{work}/rejects", "all")
    columns = "batch_id string, ref_id string, run_id string"
    passed = spark.read.schema(columns).parquet(f"{work}/ledger")
    failed = spark.read.schema(f"{columns}, reason string").parquet(f"{work}/rejects")
    return passed.select("ref_id", "run_id", F.lit(True).alias("ok"), F.lit(None).cast("string").alias("reason")).unionByName(
        failed.select("ref_id", "run_id", F.lit(False).alias("ok"), "reason")
    )


def write_with_quarantine(rows: DataFrame, target: str, rejects: str, batch_id: str) -> None:
    """Add rows passing every check to ``target`` and the rest, with the reason, to ``rejects``.

    Both tables are partitioned by ``batch_id``: a retried batch replaces its
    own rows and adds nothing.
    """
    checked, batch = LC.quarantine(rows), F.lit(batch_id).alias("batch_id")
    bad = store.as_rejects(checked.where(~F.col("ok")).drop("ok"), "load", F.col("reason"), ref_id="ref_id")
    store.overwrite_partitions(bad.select("*", batch), rejects, ["batch_id"])
    store.overwrite_partitions(checked.where("ok").drop("ok", "reason").select("*", batch), target, ["batch_id"])


# ---------------------------------------------------------------------------
# The same results stated in SQL over the stored tables.

_DISTINCT_LEDGER = "WITH l AS (SELECT DISTINCT * FROM ledger_history)"

LEDGER_BALANCE_BREAKS_SQL = _DISTINCT_LEDGER + """,
o AS (
  SELECT *, lag(balance) OVER (PARTITION BY acc_prvdr_code, acc_number ORDER BY txn_date, ref_id) AS prev,
         row_number() OVER (PARTITION BY acc_prvdr_code, acc_number ORDER BY txn_date, ref_id) AS rn
  FROM l
)
SELECT acc_prvdr_code, acc_number, ref_id,
       CAST(prev + cr_amt - dr_amt AS DECIMAL(22, 4)) AS expected_balance, balance
FROM o WHERE rn > 1 AND (prev + cr_amt - dr_amt) IS DISTINCT FROM balance
"""

DUPLICATE_LEDGER_KEYS_SQL = """
SELECT acc_prvdr_code, acc_number, txn_date, balance, dr_amt, cr_amt, txn_id,
       count(*) AS n_rows, count(DISTINCT ref_id) AS n_refs
FROM ledger_history
GROUP BY acc_prvdr_code, acc_number, txn_date, balance, dr_amt, cr_amt, txn_id
HAVING count(*) >= 2
"""

MONTHLY_ACTIVE_ACCOUNTS_SQL = """
SELECT acc_prvdr_code, CAST(date_trunc('month', txn_date) AS DATE) AS month, count(DISTINCT acc_number) AS active
FROM ledger_history GROUP BY 1, 2
"""

LATEST_BALANCE_SQL = """
SELECT acc_prvdr_code, acc_number, txn_date, balance, ref_id FROM (
  SELECT *, row_number() OVER (PARTITION BY acc_prvdr_code, acc_number ORDER BY txn_date DESC, ref_id DESC) AS rn
  FROM ledger_history
) WHERE rn = 1
"""

BALANCE_QUANTILES_EXACT_SQL = """
WITH c AS (
  SELECT acc_prvdr_code, balance FROM (
    SELECT *, row_number() OVER (PARTITION BY acc_prvdr_code, acc_number ORDER BY txn_date DESC, ref_id DESC) AS rn
    FROM ledger_history
  ) WHERE rn = 1
)
SELECT acc_prvdr_code, count(*) AS n_accounts,
       quantile_disc(CAST(balance AS DOUBLE), 0.5) AS p50, quantile_disc(CAST(balance AS DOUBLE), 0.9) AS p90
FROM c GROUP BY 1
"""

MONTHLY_ACCOUNT_SUMMARY_SQL = _DISTINCT_LEDGER + """
SELECT acc_prvdr_code, acc_number, CAST(date_trunc('month', txn_date) AS DATE) AS month,
       count(*) AS n_txns,
       CAST(sum(cr_amt) AS DECIMAL(30, 4)) AS cr_total,
       CAST(sum(dr_amt) AS DECIMAL(30, 4)) AS dr_total,
       CAST(sum(coalesce(comms, 0)) AS DECIMAL(30, 4)) AS comms_total,
       CAST(coalesce(sum(cr_amt) FILTER (WHERE is_float), 0) AS DECIMAL(30, 4)) AS float_total,
       arg_max(balance, (txn_date, ref_id)) AS end_balance
FROM l GROUP BY 1, 2, 3
"""

ORDER_STATEMENT_SQL = _DISTINCT_LEDGER + """
SELECT ref_id, acc_prvdr_code, acc_number,
       row_number() OVER (PARTITION BY acc_prvdr_code, acc_number ORDER BY txn_date, ref_id) AS seq
FROM l
"""

RESAMPLE_LEDGER_SQL = _DISTINCT_LEDGER + """,
d AS (
  SELECT acc_prvdr_code, acc_number, CAST(txn_date AS DATE) AS day, count(*) AS n_txns,
         CAST(sum(cr_amt) AS DECIMAL(30, 4)) AS cr_total, CAST(sum(dr_amt) AS DECIMAL(30, 4)) AS dr_total,
         CAST(sum(coalesce(comms, 0)) AS DECIMAL(30, 4)) AS comms_total,
         arg_max(balance, (txn_date, ref_id)) AS day_close
  FROM l GROUP BY 1, 2, 3
),
span AS (SELECT acc_prvdr_code, acc_number, min(day) AS first_day, max(day) AS last_day FROM d GROUP BY 1, 2),
cal AS (
  SELECT acc_prvdr_code, acc_number, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM span
)
SELECT c.acc_prvdr_code, c.acc_number, c.day,
       coalesce(d.n_txns, 0) AS n_txns,
       coalesce(d.cr_total, 0)::DECIMAL(30, 4) AS cr_total,
       coalesce(d.dr_total, 0)::DECIMAL(30, 4) AS dr_total,
       coalesce(d.comms_total, 0)::DECIMAL(30, 4) AS comms_total,
       last_value(d.day_close IGNORE NULLS) OVER (PARTITION BY c.acc_prvdr_code, c.acc_number ORDER BY c.day
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_balance
FROM cal c LEFT JOIN d USING (acc_prvdr_code, acc_number, day)
"""

NEW_ROWS_SQL = """
WITH h AS (SELECT * FROM ledger_history WHERE right(ref_id, 1) IN ('0', '2', '4', '6', '8'))
SELECT b.txn_id, b.txn_date, b.txn_type, b.dr_amt, b.cr_amt, b.comms, b.is_float, b.balance,
       b.acc_number, b.acc_prvdr_code, b.run_id, b.ref_id
FROM ledger_history b
WHERE NOT EXISTS (
  SELECT 1 FROM h
  WHERE h.acc_prvdr_code IS NOT DISTINCT FROM b.acc_prvdr_code AND h.acc_number IS NOT DISTINCT FROM b.acc_number
    AND h.txn_date IS NOT DISTINCT FROM b.txn_date AND h.balance IS NOT DISTINCT FROM b.balance
    AND h.dr_amt IS NOT DISTINCT FROM b.dr_amt AND h.cr_amt IS NOT DISTINCT FROM b.cr_amt
    AND h.txn_id IS NOT DISTINCT FROM b.txn_id
)
"""

APPEND_WITH_QUARANTINE_SQL = """
SELECT ref_id, run_id, reason IS NULL AS ok, reason FROM (
  SELECT ref_id, run_id,
         CASE WHEN txn_date IS NULL THEN 'null txn_date'
              WHEN acc_number IS NULL THEN 'null acc_number'
              WHEN acc_prvdr_code IS NULL THEN 'null acc_prvdr_code'
              WHEN balance IS NULL THEN 'null balance'
              WHEN dr_amt IS NULL OR dr_amt < 0 THEN 'bad dr_amt'
              WHEN cr_amt IS NULL OR cr_amt < 0 THEN 'bad cr_amt'
              WHEN dr_amt <> 0 AND cr_amt <> 0 THEN 'two sides'
         END AS reason
  FROM ledger_history
)
"""
