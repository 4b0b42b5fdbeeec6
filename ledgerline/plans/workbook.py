"""Wallet workbook (UMTN) jobs: sides, tariff commissions, withholding tax and
the ledger they produce.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame; ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import amounts as A
from ledgerline.functions.tariffs import UMTN_SCHEDULES, UMTN_TARIFF, band_fee_sql
from ledgerline.operators import workbook as WB
from ledgerline.sources.tables import read_table

ROW_ID = ["stmt_id", "row_no"]


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return WB.cleaned(read_table(spark, base_dir, "umtn_rows"))


def apply_tariff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tariff commission of every workbook row."""
    return WB.with_tariff_fee(_rows(spark, base_dir)).select(*ROW_ID, "fee")


def deduct_withholding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Withholding tax and net commission of every workbook row."""
    out = WB.deduct_withholding(_rows(spark, base_dir), "comms_u")
    return out.select(*ROW_ID, F.col("tax_n").alias("tax"), "net_comms")


def impute_commissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported commissions, or tariff ones where a run reports none."""
    out = WB.impute_commissions(_rows(spark, base_dir))
    return out.select(*ROW_ID, F.col("comms_i").alias("comms"), "source")


def split_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit and credit sides of every workbook row."""
    rows = read_table(spark, base_dir, "umtn_rows").withColumn("amount_s", A.clean_amount("amount"))
    debit, credit = WB.sides_by_type(F.col("amount_s"), F.col("txn_type"))
    return rows.select(*ROW_ID, debit.alias("dr_amt"), credit.alias("cr_amt"))


def umtn_workbook_ledger_with_rejects(spark: SparkSession, base_dir: str):
    return WB.workbook_ledger(read_table(spark, base_dir, "umtn_rows"), read_table(spark, base_dir, "upload_requests"))


def umtn_workbook_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows of every wallet workbook run."""
    return umtn_workbook_ledger_with_rejects(spark, base_dir)[0]


def audit_commissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported commissions against the operator's tariff, per account and month."""
    return WB.audit_commissions(_rows(spark, base_dir), read_table(spark, base_dir, "upload_requests"))


# ---------------------------------------------------------------------------
# The same results stated in SQL over the stored tables.

def _unsigned_sql(c: str) -> str:
    t = f"regexp_replace({c}, '[^0-9.]', '', 'g')"
    return (f"(CASE WHEN {t} IS NULL OR {t} = '' THEN CAST(0 AS DECIMAL(20, 4)) "
            f"WHEN regexp_full_match({t}, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(20, 4)) END)")


def _signed_sql(c: str) -> str:
    t1 = f"regexp_replace({c}, '[^0-9.\\-]', '', 'g')"
    last = f"strpos(reverse({t1}), '-')"
    t = f"(CASE WHEN {last} = 0 THEN {t1} ELSE replace(left({t1}, length({t1}) - {last}), '-', '') || right({t1}, {last}) END)"
    return (f"(CASE WHEN {t} IS NULL OR {t} = '' THEN CAST(0 AS DECIMAL(20, 4)) "
            f"WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(20, 4)) END)")


_FEE_SQL = f"""CASE
  WHEN amount_u > 7000000 THEN NULL
  WHEN txn_type IN ('CASH_OUT', 'WITHDRAW_MONEY') THEN {band_fee_sql('amount_u', UMTN_TARIFF, UMTN_SCHEDULES['cash_out'])}
  WHEN txn_type IN ('CASH_IN', 'DEPOSIT_MONEY') THEN {band_fee_sql('amount_u', UMTN_TARIFF, UMTN_SCHEDULES['cash_in'])}
  WHEN txn_type = 'BILL PAYMENT' AND coalesce(contains(lower(description), 'mtn') OR contains(lower(description), 'africell'), FALSE)
    THEN CASE WHEN coalesce(contains(lower(description), 'easyload'), FALSE) THEN CAST(0 AS DECIMAL(20, 4))
              ELSE CAST(round(amount_u * 4.44 / 100, 2) AS DECIMAL(20, 4)) END
  WHEN txn_type = 'BILL PAYMENT' AND coalesce(contains(lower(description), 'umeme') OR contains(lower(description), 'nwsc'), FALSE)
    THEN {band_fee_sql('amount_u', UMTN_TARIFF, UMTN_SCHEDULES['utility'])}
END"""

_WORKBOOK_CTE = f"""
WITH u0 AS (
  SELECT r.*, {_unsigned_sql('amount')} AS amount_u, {_unsigned_sql('comms')} AS comms_u,
         {_unsigned_sql('tax')} AS tax_u, {_signed_sql('balance')} AS balance_c, {_signed_sql('amount')} AS amount_s,
         CASE WHEN regexp_full_match(txn_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}')
              THEN try_strptime(txn_date, '%Y-%m-%d %H:%M') END AS ts
  FROM umtn_rows r
),
u1 AS (SELECT *, {_FEE_SQL} AS fee FROM u0)
"""

APPLY_TARIFF_SQL = _WORKBOOK_CTE + """
SELECT stmt_id, row_no, fee FROM u1
"""

DEDUCT_WITHHOLDING_SQL = _WORKBOOK_CTE + """,
z AS (SELECT run_id, bool_and(coalesce(tax_u = 0, FALSE)) AS no_tax FROM u1 GROUP BY 1),
t AS (SELECT u1.*, CAST(CASE WHEN z.no_tax THEN comms_u * 0.1 ELSE tax_u END AS DECIMAL(20, 4)) AS tax_n
      FROM u1 JOIN z USING (run_id))
SELECT stmt_id, row_no, tax_n AS tax, CAST(comms_u - tax_n AS DECIMAL(20, 4)) AS net_comms FROM t
"""

IMPUTE_COMMISSIONS_SQL = _WORKBOOK_CTE + """,
z AS (SELECT run_id, bool_and(coalesce(comms_u = 0, FALSE)) AS all_zero FROM u1 GROUP BY 1)
SELECT stmt_id, row_no,
       CASE WHEN z.all_zero THEN coalesce(fee, CAST(0 AS DECIMAL(20, 4))) ELSE comms_u END AS comms,
       CASE WHEN z.all_zero THEN 'tariff' ELSE 'reported' END AS source
FROM u1 JOIN z USING (run_id)
"""

SPLIT_BY_TYPE_SQL = _WORKBOOK_CTE + """
SELECT stmt_id, row_no,
  CAST(CASE WHEN txn_type IN ('CASH_IN', 'BILL_PAYMENT', 'ADJUSTMENT', 'DEBIT') THEN abs(amount_s)
            WHEN txn_type IN ('CASH_OUT', 'DEPOSIT', 'REVERSAL', 'TRANSFER_FROM_VOUCHER', 'EXTERNAL_TRANSFER', 'BATCH_TRANSFER') THEN 0
            WHEN amount_s < 0 THEN abs(amount_s) ELSE 0 END AS DECIMAL(20, 4)) AS dr_amt,
  CAST(CASE WHEN txn_type IN ('CASH_OUT', 'DEPOSIT', 'REVERSAL', 'TRANSFER_FROM_VOUCHER', 'EXTERNAL_TRANSFER', 'BATCH_TRANSFER') THEN abs(amount_s)
            WHEN txn_type IN ('CASH_IN', 'BILL_PAYMENT', 'ADJUSTMENT', 'DEBIT') THEN 0
            WHEN amount_s > 0 THEN abs(amount_s) ELSE 0 END AS DECIMAL(20, 4)) AS cr_amt
FROM u1
"""

UMTN_WORKBOOK_LEDGER_SQL = _WORKBOOK_CTE + """,
g AS (
  SELECT u1.*, trim(q.acc_number) AS acc_number FROM u1 JOIN upload_requests q USING (run_id)
  WHERE q.acc_prvdr_code = 'UMTN'
),
z AS (
  SELECT run_id, bool_and(coalesce(comms_u = 0, FALSE)) AS all_zero, bool_and(coalesce(tax_u = 0, FALSE)) AS no_tax
  FROM g GROUP BY 1
),
c AS (
  SELECT g.*, z.no_tax,
         CASE WHEN z.all_zero THEN coalesce(fee, CAST(0 AS DECIMAL(20, 4))) ELSE comms_u END AS comms_i
  FROM g JOIN z USING (run_id)
),
t AS (SELECT *, CAST(CASE WHEN no_tax THEN comms_i * 0.1 ELSE tax_u END AS DECIMAL(20, 4)) AS tax_n FROM c)
SELECT run_id, acc_number, txn_id, ts AS txn_date, txn_type,
       CAST(CASE WHEN txn_type IN ('CASH_IN', 'BILL_PAYMENT', 'ADJUSTMENT', 'DEBIT') THEN amount_u ELSE 0 END AS DECIMAL(20, 4)) AS dr_amt,
       CAST(CASE WHEN txn_type IN ('CASH_IN', 'BILL_PAYMENT', 'ADJUSTMENT', 'DEBIT') THEN 0 ELSE amount_u END AS DECIMAL(20, 4)) AS cr_amt,
       CAST(comms_i - tax_n AS DECIMAL(20, 4)) AS comms,
       FALSE AS is_float, balance_c AS balance
FROM t WHERE ts IS NOT NULL
"""

AUDIT_COMMISSIONS_SQL = _WORKBOOK_CTE + """,
s AS (SELECT run_id FROM u1 GROUP BY 1 HAVING bool_and(coalesce(comms_u = 0, FALSE))),
o AS (
  SELECT trim(q.acc_number) AS acc_number, u1.*, row_number() OVER (
           PARTITION BY trim(q.acc_number), ts, amount_u, txn_id ORDER BY q.run_seq, run_id, row_no DESC, stmt_id) AS nth
  FROM u1 JOIN upload_requests q USING (run_id) WHERE ts IS NOT NULL AND run_id NOT IN (SELECT run_id FROM s)
)
SELECT acc_number, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n_txns,
       CAST(sum(comms_u) AS DECIMAL(30, 4)) AS reported, CAST(sum(coalesce(fee, 0)) AS DECIMAL(30, 4)) AS expected
FROM o WHERE nth = 1 GROUP BY 1, 2
"""
