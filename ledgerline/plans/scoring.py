"""Scoring jobs over the stored ledger and the score model tables.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results as
plain SQL over the same tables (used by the test-suite as an independent
check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import bands as B
from ledgerline.operators import backtest, demand, redraw, turnover
from ledgerline.operators import factors as FX
from ledgerline.operators import scorecard as SC
from ledgerline.operators.window import distinct_refs
from ledgerline.operators.window import trailing_window as _trailing_window
from ledgerline.sources.tables import ACCOUNT, ledger, read_table

WINDOW_DAYS = 90


def _daily(spark: SparkSession, base_dir: str, days: int = WINDOW_DAYS) -> DataFrame:
    return SC.windowed_daily(ledger(spark, base_dir), days)


def _model_tables(spark: SparkSession, base_dir: str):
    return (
        read_table(spark, base_dir, "score_assignments"),
        read_table(spark, base_dir, "score_factors"),
        read_table(spark, base_dir, "score_bands"),
    )


def trailing_window(spark: SparkSession, base_dir: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Each account's ledger rows of its last ``days`` days, one per ref_id."""
    rows = ledger(spark, base_dir, ["ref_id", "acc_prvdr_code", "acc_number", "txn_date"])
    return distinct_refs(_trailing_window(rows, days)).select("ref_id", *ACCOUNT, "txn_date")


def account_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """First/last transaction dates, active days and calendar days per account."""
    return FX.activity(_daily(spark, base_dir))


def avg_roi(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """Mean over N-day buckets of commission over average balance."""
    return FX.single_factor(_daily(spark, base_dir), "roi", n)


def avg_comms(spark: SparkSession, base_dir: str, n: int = 7) -> DataFrame:
    """Mean commission per N-day bucket of commission-earning rows."""
    return FX.single_factor(_daily(spark, base_dir), "comms", n)


def monthly_comms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean commission per calendar month from first to last commission month."""
    return FX.single_factor(_daily(spark, base_dir), "monthly_comms")


def avg_txns(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """Mean number of non-float transactions per N-day bucket."""
    return FX.single_factor(_daily(spark, base_dir), "txns", n)


def _rounded(df: DataFrame) -> DataFrame:
    return df.withColumn("value", F.round("value", 2))


def avg_balance(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """Mean of N-day bucket mean balances, 2 places."""
    return _rounded(FX.single_factor(_daily(spark, base_dir), "balance", n))


def avg_max_balance(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """Mean of N-day bucket maximum balances, 2 places."""
    return _rounded(FX.single_factor(_daily(spark, base_dir), "max_balance", n))


def avg_debit(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """Mean debit total per N-day bucket, empty buckets as 0, 2 places."""
    return _rounded(FX.single_factor(_daily(spark, base_dir), "debit", n))


def float_profile(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """Mean bucket maximum balance and mean bucket mean float purchase."""
    daily = _daily(spark, base_dir)
    kinds = F.explode(F.array(F.lit("max_balance"), F.lit("purchase")))
    specs = daily.withColumn("kind", kinds).withColumn("n", F.lit(n)).withColumn("factor", F.col("kind"))
    values = FX.bucket_factors(specs, ACCOUNT + ["factor"])
    wide = values.groupBy(*ACCOUNT).agg(
        F.max(F.when(F.col("kind") == "max_balance", F.col("value"))).alias("max_balance"),
        F.max(F.when(F.col("kind") == "purchase", F.col("value"))).alias("avg_purchase"),
    )
    return daily.select(*ACCOUNT).distinct().join(wide, ACCOUNT, "left")


def float_purchase_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average number of days between float purchases."""
    return FX.float_factors(_daily(spark, base_dir)).select(*ACCOUNT, F.col("interval").alias("value"))


def float_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Float purchased per day between the first and last float purchase days."""
    return FX.float_factors(_daily(spark, base_dir)).select(*ACCOUNT, F.col("per_day").alias("value"))


def max_daily_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest daily excess of debits over credits, idle days counting as 0."""
    return FX.day_factors(_daily(spark, base_dir)).select(*ACCOUNT, "factor1")


def peak_debit_less_avg_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest daily debit total minus the mean daily credit."""
    return FX.day_factors(_daily(spark, base_dir)).select(*ACCOUNT, "factor2")


def avg_daily_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily debit minus mean daily credit."""
    return FX.day_factors(_daily(spark, base_dir)).select(*ACCOUNT, "factor3")


def required_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Factors each assigned account's model asks for."""
    assignments, factors, bands = _model_tables(spark, base_dir)
    return B.required_factors(assignments, factors, bands)


def backtest_score_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """How accounts fared in the month after each band score they once had."""
    return backtest.backtest_score_bands(ledger(spark, base_dir), *_model_tables(spark, base_dir))


def forecast_float_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Float that each account will buy next month, with the ledger's last months forecast as well."""
    return demand.forecast_float_demand(ledger(spark, base_dir))


def float_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each float purchase had been paid out again."""
    return turnover.float_turnover(ledger(spark, base_dir))


def redraw_score_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model's score bands, redrawn from the factor values of today's scorecard."""
    assignments, factors, bands = _model_tables(spark, base_dir)
    values = SC.factor_values(_daily(spark, base_dir), assignments, factors, bands)
    return redraw.redraw_bands(values.withColumn("value", F.round("value", 6)), bands)


# Probe values used to exercise every band of every model factor.
BAND_PROBE_VALUES = [-1.0, 0.0, 0.02, 2.0, 4.999, 5.0, 10.0, 1000.0, 5000.0, 1e7, None]


def band_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band score of probe values for every model factor that has bands."""
    bands = read_table(spark, base_dir, "score_bands")
    probes = F.array(*[F.lit(v).cast("double") for v in BAND_PROBE_VALUES])
    values = bands.select(*B.FACTOR).distinct().withColumn("value", F.explode(probes))
    scored = B.attach_bands(values, bands)
    return scored.select(
        "cs_model_code", "country_code", "csf_type", "value",
        B.band_score(F.col("value"), F.col("bands")).alias("n_val"),
    )


def band_coverage_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps and overlaps between consecutive bands."""
    return B.band_coverage_issues(read_table(spark, base_dir, "score_bands"))


def scorecard_with_rejects(spark: SparkSession, base_dir: str, days: int = WINDOW_DAYS):
    assignments, factors, bands = _model_tables(spark, base_dir)
    return SC.account_scorecard(ledger(spark, base_dir), assignments, factors, bands, days)


def account_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Banded factors and activity for every assigned account."""
    return scorecard_with_rejects(spark, base_dir)[0]


def factor_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecard pivoted to one row per account."""
    _, factors, bands = _model_tables(spark, base_dir)
    return SC.factor_table(account_scorecard(spark, base_dir), SC.factor_names(factors, bands))


def factor_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecard as one sorted record list per account."""
    return SC.factor_records(account_scorecard(spark, base_dir))


# ---------------------------------------------------------------------------
# The same results stated in SQL over the stored tables.

LEDGER_WINDOW_CTE = """
WITH l AS (SELECT DISTINCT * FROM ledger_history),
last AS (SELECT acc_prvdr_code, acc_number, max(txn_date) AS last_txn FROM l GROUP BY 1, 2),
w AS (
  SELECT l.*, CAST(l.txn_date AS DATE) AS day
  FROM l JOIN last USING (acc_prvdr_code, acc_number)
  WHERE l.txn_date > CAST(CAST(last.last_txn AS DATE) - 89 AS TIMESTAMP)
),
accts AS (SELECT DISTINCT acc_prvdr_code, acc_number FROM w)
"""

TRAILING_WINDOW_SQL = LEDGER_WINDOW_CTE + """
SELECT ref_id, acc_prvdr_code, acc_number, txn_date FROM w
"""

ACCOUNT_ACTIVITY_SQL = LEDGER_WINDOW_CTE + """
SELECT acc_prvdr_code, acc_number,
       min(day) AS meta_txn_start_date, max(day) AS meta_txn_end_date,
       CAST(count(DISTINCT day) AS INTEGER) AS meta_txn_days,
       CAST(datediff('day', min(day), max(day)) + 1 AS INTEGER) AS meta_cal_days
FROM w GROUP BY 1, 2
"""

AVG_ROI_SQL = LEDGER_WINDOW_CTE + """,
o AS (SELECT *, min(day) OVER (PARTITION BY acc_prvdr_code, acc_number) AS origin FROM w),
b AS (
  SELECT acc_prvdr_code, acc_number, floor(datediff('day', origin, day) / 30) AS bucket,
         CAST(sum(coalesce(comms, 0)) AS DOUBLE) AS s, avg(CAST(balance AS DOUBLE)) AS a
  FROM o GROUP BY 1, 2, 3
)
SELECT acc_prvdr_code, acc_number,
       avg(CASE WHEN a = 0 AND s = 0 THEN NULL WHEN a = 0 THEN 0 ELSE s / a END) AS value
FROM b GROUP BY 1, 2
"""

AVG_COMMS_SQL = LEDGER_WINDOW_CTE + """,
c AS (SELECT *, min(day) OVER (PARTITION BY acc_prvdr_code, acc_number) AS origin FROM w WHERE comms > 0),
v AS (
  SELECT acc_prvdr_code, acc_number,
         CAST(sum(comms) AS DOUBLE) / (max(floor(datediff('day', origin, day) / 7)) + 1) AS value
  FROM c GROUP BY 1, 2
)
SELECT a.acc_prvdr_code, a.acc_number, coalesce(v.value, 0) AS value
FROM accts a LEFT JOIN v USING (acc_prvdr_code, acc_number)
"""

MONTHLY_COMMS_SQL = LEDGER_WINDOW_CTE + """,
v AS (
  SELECT acc_prvdr_code, acc_number,
         CAST(sum(comms) AS DOUBLE)
           / (datediff('month', date_trunc('month', min(day)), date_trunc('month', max(day))) + 1) AS value
  FROM w WHERE comms > 0 GROUP BY 1, 2
)
SELECT a.acc_prvdr_code, a.acc_number, coalesce(v.value, 0) AS value
FROM accts a LEFT JOIN v USING (acc_prvdr_code, acc_number)
"""

AVG_TXNS_SQL = LEDGER_WINDOW_CTE + """,
c AS (SELECT *, min(day) OVER (PARTITION BY acc_prvdr_code, acc_number) AS origin FROM w WHERE NOT is_float),
v AS (
  SELECT acc_prvdr_code, acc_number,
         count(*) / (max(floor(datediff('day', origin, day) / 30)) + 1) AS value
  FROM c GROUP BY 1, 2
)
SELECT a.acc_prvdr_code, a.acc_number, v.value
FROM accts a LEFT JOIN v USING (acc_prvdr_code, acc_number)
"""

_BUCKETS_30_CTE = LEDGER_WINDOW_CTE + """,
o AS (SELECT *, min(day) OVER (PARTITION BY acc_prvdr_code, acc_number) AS origin FROM w),
b AS (
  SELECT acc_prvdr_code, acc_number, floor(datediff('day', origin, day) / 30) AS bucket,
         avg(CAST(balance AS DOUBLE)) AS mean_bal, CAST(max(balance) AS DOUBLE) AS max_bal,
         CAST(sum(dr_amt) AS DOUBLE) AS dr
  FROM o GROUP BY 1, 2, 3
)
"""

AVG_BALANCE_SQL = _BUCKETS_30_CTE + """
SELECT acc_prvdr_code, acc_number, round(avg(mean_bal), 2) AS value FROM b GROUP BY 1, 2
"""

AVG_MAX_BALANCE_SQL = _BUCKETS_30_CTE + """
SELECT acc_prvdr_code, acc_number, round(avg(max_bal), 2) AS value FROM b GROUP BY 1, 2
"""

AVG_DEBIT_SQL = _BUCKETS_30_CTE + """
SELECT acc_prvdr_code, acc_number, round(sum(dr) / (max(bucket) + 1), 2) AS value FROM b GROUP BY 1, 2
"""

FLOAT_PROFILE_SQL = _BUCKETS_30_CTE + """,
mb AS (SELECT acc_prvdr_code, acc_number, avg(max_bal) AS max_balance FROM b GROUP BY 1, 2),
f AS (SELECT *, min(day) OVER (PARTITION BY acc_prvdr_code, acc_number) AS origin FROM w WHERE is_float),
fb AS (
  SELECT acc_prvdr_code, acc_number, floor(datediff('day', origin, day) / 30) AS bucket,
         avg(CAST(cr_amt AS DOUBLE)) AS mean_cr
  FROM f GROUP BY 1, 2, 3
),
fp AS (SELECT acc_prvdr_code, acc_number, avg(mean_cr) AS avg_purchase FROM fb GROUP BY 1, 2)
SELECT a.acc_prvdr_code, a.acc_number, mb.max_balance, fp.avg_purchase
FROM accts a LEFT JOIN mb USING (acc_prvdr_code, acc_number) LEFT JOIN fp USING (acc_prvdr_code, acc_number)
"""

_FLOAT_SPAN_CTE = LEDGER_WINDOW_CTE + """,
f AS (SELECT * FROM w WHERE is_float),
s AS (
  SELECT acc_prvdr_code, acc_number, datediff('day', min(day), max(day)) AS span, max(day) AS last_day
  FROM f GROUP BY 1, 2
),
v AS (
  SELECT f.acc_prvdr_code, f.acc_number, any_value(s.span) AS span,
         count(*) FILTER (WHERE f.day < s.last_day) AS nb,
         coalesce(CAST(sum(f.cr_amt) FILTER (WHERE f.day < s.last_day) AS DOUBLE), 0) AS crb
  FROM f JOIN s USING (acc_prvdr_code, acc_number) GROUP BY 1, 2
)
"""

FLOAT_PURCHASE_INTERVAL_SQL = _FLOAT_SPAN_CTE + """
SELECT a.acc_prvdr_code, a.acc_number,
       CASE WHEN v.span = 0 THEN NULL WHEN v.nb = 0 THEN 0 ELSE v.span / v.nb END AS value
FROM accts a LEFT JOIN v USING (acc_prvdr_code, acc_number)
"""

FLOAT_PER_DAY_SQL = _FLOAT_SPAN_CTE + """
SELECT a.acc_prvdr_code, a.acc_number,
       CASE WHEN v.span = 0 THEN NULL ELSE v.crb / v.span END AS value
FROM accts a LEFT JOIN v USING (acc_prvdr_code, acc_number)
"""

_DAILY_TOTALS_CTE = LEDGER_WINDOW_CTE + """,
d AS (
  SELECT acc_prvdr_code, acc_number, day,
         CAST(sum(dr_amt) AS DOUBLE) AS dr, CAST(sum(cr_amt) AS DOUBLE) AS cr
  FROM w GROUP BY 1, 2, 3
),
g AS (
  SELECT acc_prvdr_code, acc_number, max(dr - cr) AS net_max, count(*) AS n_days,
         datediff('day', min(day), max(day)) + 1 AS cal, max(dr) AS max_dr, sum(dr) AS sum_dr, sum(cr) AS sum_cr
  FROM d GROUP BY 1, 2
)
"""

MAX_DAILY_RETURN_SQL = _DAILY_TOTALS_CTE + """
SELECT acc_prvdr_code, acc_number,
       CASE WHEN n_days < cal THEN greatest(net_max, 0) ELSE net_max END AS factor1
FROM g
"""

PEAK_DEBIT_LESS_AVG_CREDIT_SQL = _DAILY_TOTALS_CTE + """
SELECT acc_prvdr_code, acc_number, max_dr - sum_cr / cal AS factor2 FROM g
"""

AVG_DAILY_RETURN_SQL = _DAILY_TOTALS_CTE + """
SELECT acc_prvdr_code, acc_number, (sum_dr - sum_cr) / cal AS factor3 FROM g
"""

_MODEL_FACTORS_CTE = """
pp AS (
  SELECT DISTINCT cs_model_code, country_code, csf_type FROM score_bands WHERE csf_group = 'past_performance'
),
mf AS (
  SELECT DISTINCT f.cs_model_code, f.country_code, f.csf_type FROM score_factors f
  WHERE NOT EXISTS (SELECT 1 FROM pp WHERE pp.cs_model_code = f.cs_model_code
                    AND pp.country_code = f.country_code AND pp.csf_type = f.csf_type)
    AND EXISTS (SELECT 1 FROM score_bands b WHERE b.cs_model_code = f.cs_model_code
                AND b.country_code = f.country_code)
)
"""

REQUIRED_FACTORS_SQL = "WITH" + _MODEL_FACTORS_CTE + """,
acc AS (SELECT DISTINCT acc_prvdr_code, acc_number, country_code, cs_model_code FROM score_assignments)
SELECT a.acc_prvdr_code, a.acc_number, a.cs_model_code, mf.csf_type, mf.csf_type IS NOT NULL AS ok
FROM acc a LEFT JOIN mf ON a.cs_model_code = mf.cs_model_code AND a.country_code = mf.country_code
"""

BAND_FACTORS_SQL = """
WITH fac AS (SELECT DISTINCT cs_model_code, country_code, csf_type FROM score_bands),
probe AS (SELECT unnest([-1, 0, 0.02, 2, 4.999, 5, 10, 1000, 5000, 1e7, NULL]::DOUBLE[]) AS value),
x AS (SELECT * FROM fac, probe)
SELECT x.cs_model_code, x.country_code, x.csf_type, x.value,
       coalesce((SELECT b.normal_value FROM score_bands b
                 WHERE b.cs_model_code = x.cs_model_code AND b.country_code = x.country_code
                   AND b.csf_type = x.csf_type AND b.value_from <= x.value AND x.value < b.value_to
                 ORDER BY b.band_no LIMIT 1), 0) AS n_val
FROM x
"""

BAND_COVERAGE_CHECK_SQL = """
WITH o AS (
  SELECT *,
         lag(value_to) OVER (PARTITION BY country_code, cs_model_code, csf_type ORDER BY value_from, band_no) AS prev_to,
         lag(band_no) OVER (PARTITION BY country_code, cs_model_code, csf_type ORDER BY value_from, band_no) AS prev_band_no
  FROM score_bands
)
SELECT country_code, cs_model_code, csf_type, band_no, prev_band_no,
       CASE WHEN value_from > prev_to THEN 'gap' ELSE 'overlap' END AS issue
FROM o WHERE value_from <> prev_to
"""

ACCOUNT_SCORECARD_SQL = LEDGER_WINDOW_CTE + "," + _MODEL_FACTORS_CTE + """,
acc AS (
  SELECT acc_prvdr_code, acc_number, min(cs_model_code) AS cs_model_code, min(country_code) AS country_code
  FROM score_assignments GROUP BY 1, 2 HAVING count(DISTINCT cs_model_code) = 1
),
sp AS (
  SELECT *, regexp_extract(csf_type, '^([0-9]+)_day_avg_(roi|comms|txns)$', 1) AS ndays,
            regexp_extract(csf_type, '^([0-9]+)_day_avg_(roi|comms|txns)$', 2) AS suffix
  FROM mf
),
spec AS (
  SELECT cs_model_code, country_code, csf_type,
         CASE WHEN csf_type = 'monthly_comms' THEN 'monthly_comms'
              WHEN suffix = '' OR coalesce(TRY_CAST(ndays AS INTEGER), 0) <= 0 THEN NULL
              WHEN suffix = 'comms' AND TRY_CAST(ndays AS INTEGER) = 30 THEN 'monthly_comms'
              ELSE suffix END AS kind,
         coalesce(TRY_CAST(ndays AS INTEGER), 30) AS n
  FROM sp
),
bad AS (SELECT DISTINCT cs_model_code, country_code FROM spec WHERE kind IS NULL),
act AS (
  SELECT acc_prvdr_code, acc_number, min(day) AS meta_txn_start_date, max(day) AS meta_txn_end_date,
         CAST(count(DISTINCT day) AS INTEGER) AS meta_txn_days,
         CAST(datediff('day', min(day), max(day)) + 1 AS INTEGER) AS meta_cal_days
  FROM w GROUP BY 1, 2
),
sc AS (
  SELECT a.acc_prvdr_code, a.acc_number, a.cs_model_code, a.country_code, s.csf_type, s.kind, s.n
  FROM acc a JOIN spec s ON a.cs_model_code = s.cs_model_code AND a.country_code = s.country_code
  WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.cs_model_code = a.cs_model_code AND bad.country_code = a.country_code)
),
wr AS (
  SELECT sc.acc_prvdr_code, sc.acc_number, sc.csf_type, sc.kind, sc.n, w.day, w.comms, w.balance
  FROM sc JOIN w ON sc.acc_prvdr_code = w.acc_prvdr_code AND sc.acc_number = w.acc_number
  WHERE CASE WHEN sc.kind IN ('comms', 'monthly_comms') THEN coalesce(w.comms > 0, FALSE)
             WHEN sc.kind = 'txns' THEN NOT w.is_float ELSE TRUE END
),
wo AS (SELECT *, min(day) OVER (PARTITION BY acc_prvdr_code, acc_number, csf_type) AS origin FROM wr),
wb AS (
  SELECT *, CASE WHEN kind = 'monthly_comms'
                 THEN datediff('month', date_trunc('month', origin), date_trunc('month', day))
                 ELSE floor(datediff('day', origin, day) / n) END AS bucket
  FROM wo
),
bk AS (
  SELECT acc_prvdr_code, acc_number, csf_type, any_value(kind) AS kind, bucket,
         CAST(sum(coalesce(comms, 0)) AS DOUBLE) AS s, avg(CAST(balance AS DOUBLE)) AS a, count(*) AS c
  FROM wb GROUP BY acc_prvdr_code, acc_number, csf_type, bucket
),
fv AS (
  SELECT acc_prvdr_code, acc_number, csf_type,
         CASE WHEN any_value(kind) = 'roi'
                THEN avg(CASE WHEN a = 0 AND s = 0 THEN NULL WHEN a = 0 THEN 0 ELSE s / a END)
              WHEN any_value(kind) = 'txns' THEN sum(c) / (max(bucket) + 1)
              ELSE sum(s) / (max(bucket) + 1) END AS value
  FROM bk GROUP BY 1, 2, 3
),
res AS (
  SELECT sc.*, CASE WHEN fv.value IS NOT NULL THEN fv.value
                    WHEN sc.kind IN ('comms', 'monthly_comms') THEN 0 END AS value
  FROM sc LEFT JOIN fv USING (acc_prvdr_code, acc_number, csf_type)
)
SELECT res.acc_prvdr_code, res.acc_number, res.cs_model_code, res.csf_type,
       round(res.value, 2) AS g_val,
       CAST(trunc(coalesce((SELECT b.normal_value FROM score_bands b
                            WHERE b.cs_model_code = res.cs_model_code AND b.country_code = res.country_code
                              AND b.csf_type = res.csf_type AND b.value_from <= res.value AND res.value < b.value_to
                            ORDER BY b.band_no LIMIT 1), 0)) AS INTEGER) AS n_val,
       act.meta_txn_start_date, act.meta_txn_end_date, act.meta_txn_days, act.meta_cal_days
FROM res JOIN act USING (acc_prvdr_code, acc_number)
"""

FLOAT_TURNOVER_SQL = """
WITH r AS (SELECT DISTINCT ref_id, acc_prvdr_code, acc_number, txn_date, cr_amt, dr_amt, is_float FROM ledger_history),
m AS (SELECT acc_prvdr_code, acc_number, txn_date, sum(greatest(dr_amt, 0)) AS paid FROM r GROUP BY ALL),
t AS (SELECT *, sum(paid) OVER (PARTITION BY acc_prvdr_code, acc_number ORDER BY txn_date) AS total FROM m),
b AS (SELECT r.*, t.total AS before FROM r JOIN t USING (acc_prvdr_code, acc_number, txn_date) WHERE is_float AND cr_amt > 0)
SELECT b.ref_id, b.acc_prvdr_code, b.acc_number, b.txn_date AS bought_at, b.cr_amt AS amount, min(t.txn_date) AS paid_out_at
FROM b LEFT JOIN t ON b.acc_prvdr_code = t.acc_prvdr_code AND b.acc_number = t.acc_number AND t.txn_date > b.txn_date AND t.total - b.before >= b.cr_amt
GROUP BY ALL
"""
