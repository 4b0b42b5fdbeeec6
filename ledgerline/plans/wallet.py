"""Wallet (RMTN) statement jobs: cleaning steps and the ledger they produce.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame; ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import text as T
from ledgerline.operators import wallet as WL
from ledgerline.operators.overlaps import compare_overlapping_uploads as _compare_overlaps
from ledgerline.operators.sequence import previous_values
from ledgerline.operators.statements import keep_successful as _keep_successful
from ledgerline.sources.tables import read_table

ROW_ID = ["stmt_id", "row_no"]


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wallet_rows")


def _with_request_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wallet rows with their run's trimmed requested account."""
    requests = read_table(spark, base_dir, "upload_requests").select(
        "run_id", F.trim("acc_number").alias("acc_number")
    )
    return _rows(spark, base_dir).join(requests, "run_id", "left")


def clean_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed decimal amount and balance of every wallet row, and a bad flag."""
    out = WL.cleaned(_rows(spark, base_dir))
    return out.select(*ROW_ID, F.col("amount_c").alias("amount"), F.col("balance_c").alias("balance"), "bad")


def elect_date_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file's date pattern and every row's time parsed with it."""
    out = WL.dated(_rows(spark, base_dir))
    return out.select(*ROW_ID, "pattern", F.col("txn_ts").alias("txn_date"))


def normalize_msisdn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party phone numbers in canonical operator form."""
    return _rows(spark, base_dir).select(
        *ROW_ID, T.msisdn("from_party").alias("from_msisdn"), T.msisdn("to_party").alias("to_msisdn")
    )


def derive_own_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """The statement holder's account implied by each row."""
    return WL.cleaned(_rows(spark, base_dir)).select(*ROW_ID, "own_account")


def map_cut_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full names of cut-off type labels."""
    return _rows(spark, base_dir).select(*ROW_ID, T.full_wallet_label("txn_type").alias("txn_type"))


def keep_successful(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows kept by the status rule."""
    return _keep_successful(_rows(spark, base_dir)).select(*ROW_ID)


def dedup_keep_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows kept as the last of their run's staging key."""
    rows = WL.dated(WL.cleaned(_with_request_account(spark, base_dir)))
    return WL.dedup_keep_last(rows).select(*ROW_ID)


def synthesize_txn_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Synthetic ids for rows of files that carry no provider id."""
    rows = _with_request_account(spark, base_dir)
    no_ids = WL.files_without_ids(rows)
    rows = WL.dated(WL.cleaned(rows.join(no_ids, "stmt_id", "left_semi")))
    return rows.select(*ROW_ID, WL.synthetic_txn_id("txn_ts", "amount_c", "acc_number").alias("txn_id"))


def common_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-months present on both the transaction and commission side of a run."""
    rows = WL.dated(_rows(spark, base_dir)).where(F.col("month").isNotNull())
    txn = rows.where(F.col("file_of") == WL.TXN_FILE).select("run_id", "month")
    comms = rows.where(F.col("file_of") == WL.COMMS_FILE).select("run_id", "month")
    return txn.intersect(comms)


def _aligned(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = WL.dated(WL.cleaned(_rows(spark, base_dir)))
    return WL.align_commissions(rows, WL.month_alignment(rows))


def align_lagged_commissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows kept when commission months, shifted one month back, are matched
    to transaction months (runs with fewer than three shared months drop out)."""
    return _aligned(spark, base_dir).select("run_id", *ROW_ID)


def dominant_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether one own account covers 90% of a run's rows and is the requested one."""
    requests = read_table(spark, base_dir, "upload_requests").select(
        "run_id", F.trim("acc_number").alias("requested")
    )
    runs = _rows(spark, base_dir).select("run_id").distinct().join(requests, "run_id", "left")
    return WL.dominant_accounts(_aligned(spark, base_dir), runs)


def balance_continuity(spark: SparkSession, base_dir: str, block_rows: int = 10_000) -> DataFrame:
    """Per file: adjacent-row pairs and how many balance identities they satisfy.

    Rows are windowed in blocks of ``block_rows`` consecutive row numbers so a
    very long file still spreads over many tasks.
    """
    rows = WL.cleaned(_rows(spark, base_dir)).select(
        "stmt_id", "row_no", "bad",
        F.bround("amount_c", 0).alias("a"), F.bround("balance_c", 0).alias("b"),
    )
    block = F.floor(F.col("row_no") / block_rows)
    paired = previous_values(rows, ["stmt_id"], ["row_no"], block, ["a", "b", "bad"], "p")
    valid = F.col("pbad").isNotNull() & ~F.col("bad") & ~F.col("pbad")
    a, b, pa, pb = F.col("a"), F.col("b"), F.col("pa"), F.col("pb")
    hits = sum(
        F.when(cond, 1).otherwise(0)
        for cond in (pb - pa == b, pb + a == b, b - a == pb, pb + pa == b)
    )
    return paired.groupBy("stmt_id").agg(
        F.count_if(valid).alias("pairs"),
        F.coalesce(F.sum(F.when(valid, hits)), F.lit(0)).cast("bigint").alias("score"),
    )


def compare_overlapping_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where two uploads of an account cover the same time, how far their transactions agree."""
    rows = _rows(spark, base_dir).where(F.col("file_of") == WL.TXN_FILE)
    dated = WL.with_elected_dates(WL.cleaned(rows), WL.file_decisions(rows)).where(F.col("txn_ts").isNotNull() & ~F.col("bad"))
    entries = dated.select(
        "run_id", F.date_trunc("minute", "txn_ts").cast("timestamp_ntz").alias("minute"),
        F.col("amount_c").alias("amount"), F.col("balance_c").alias("balance"),
    )
    runs = read_table(spark, base_dir, "upload_requests").select("acc_prvdr_code", F.trim("acc_number").alias("acc_number"), "run_id", "run_seq")
    return _compare_overlaps(entries, runs)


def rmtn_ledger_with_rejects(spark: SparkSession, base_dir: str):
    return WL.wallet_ledger(
        _rows(spark, base_dir),
        read_table(spark, base_dir, "upload_requests"),
        read_table(spark, base_dir, "ledger_history"),
    )


def rmtn_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated, deduplicated ledger rows of every wallet run."""
    return rmtn_ledger_with_rejects(spark, base_dir)[0]


# ---------------------------------------------------------------------------
# The same results stated in SQL over the stored tables.


def _collapse_minus_sql(t: str) -> str:
    """SQL keeping only the last '-' of text ``t``."""
    last = f"strpos(reverse({t}), '-')"
    return f"(CASE WHEN {last} = 0 THEN {t} ELSE replace(left({t}, length({t}) - {last}), '-', '') || right({t}, {last}) END)"


def _money_sql(t: str) -> str:
    return (f"(CASE WHEN {t} IS NULL OR {t} = '' THEN CAST(0 AS DECIMAL(20, 4)) "
            f"WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(20, 4)) END)")


def _bad_sql(t: str) -> str:
    return f"coalesce({t} <> '' AND NOT regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?'), FALSE)"


_WALLET_DATE_SQL = [
    ("yyyy-M-d H:m:s", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", "%Y-%m-%d %H:%M:%S"),
    ("d/M/yyyy H:m:s", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", "%d/%m/%Y %H:%M:%S"),
    ("M/d/yyyy H:m", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}", "%m/%d/%Y %H:%M"),
    ("d/M/yyyy H:m", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}", "%d/%m/%Y %H:%M"),
]


def _wallet_cte(source: str = "wallet_rows") -> str:
    parses = ",\n    ".join(
        f"CASE WHEN regexp_full_match(txn_date, '{shape}') THEN try_strptime(txn_date, '{fmt}') END AS t{i}"
        for i, (_, shape, fmt) in enumerate(_WALLET_DATE_SQL)
    )
    misses = "\n      ".join(
        f"WHEN count(*) FILTER (WHERE present AND t{i} IS NULL) = 0 THEN {i}"
        for i in range(len(_WALLET_DATE_SQL))
    )
    pattern = " ".join(f"WHEN {i} THEN '{p}'" for i, (p, _, _) in enumerate(_WALLET_DATE_SQL))
    ts = " ".join(f"WHEN {i} THEN t{i}" for i in range(len(_WALLET_DATE_SQL)))
    return f"""
WITH r0 AS (
  SELECT w.*, regexp_replace(amount, '[^0-9.\\-]', '', 'g') AS a1, regexp_replace(balance, '[^0-9.\\-]', '', 'g') AS b1
  FROM {source} w
),
r1 AS (SELECT *, {_collapse_minus_sql('a1')} AS atx, {_collapse_minus_sql('b1')} AS btx FROM r0),
r2 AS (
  SELECT *, {_money_sql('atx')} AS amount_c, {_money_sql('btx')} AS balance_c,
         {_bad_sql('atx')} OR {_bad_sql('btx')} AS bad,
         CASE WHEN contains(txn_type, 'Float T') THEN 'Float Transfer'
              WHEN contains(txn_type, 'Batch t') THEN 'Batch transfer'
              WHEN contains(txn_type, 'External p') THEN 'External payment'
              WHEN contains(txn_type, 'External t') THEN 'External transfer'
              ELSE txn_type END AS label,
         txn_date IS NOT NULL AND trim(txn_date) <> '' AS present,
    {parses}
  FROM r1
),
r3 AS (
  SELECT *, CASE WHEN amount_c >= 0 THEN to_party WHEN amount_c < 0 THEN from_party END AS party FROM r2
),
r4 AS (
  SELECT *, CASE WHEN length(substr(regexp_replace(party, '[^0-9]', '', 'g'), 4)) = 9
                 THEN substr(regexp_replace(party, '[^0-9]', '', 'g'), 4) END AS own_account
  FROM r3
),
pf AS (
  SELECT stmt_id, CASE
      {misses}
    END AS pno
  FROM r4 GROUP BY 1
),
d AS (
  SELECT r4.*, CASE pf.pno {pattern} END AS pattern, CASE pf.pno {ts} END AS ts,
         CAST(date_trunc('month', CASE pf.pno {ts} END) AS DATE) AS month
  FROM r4 JOIN pf USING (stmt_id)
),
al AS (
  SELECT run_id, count(*) FILTER (WHERE file_of = 'comms_stmt') > 0 AS has_comms,
         list_intersect(list_distinct(list(month) FILTER (WHERE file_of = 'txn_stmt' AND month IS NOT NULL)),
                        list_distinct(list(CAST(month - INTERVAL 1 MONTH AS DATE)) FILTER (WHERE file_of = 'comms_stmt' AND month IS NOT NULL))) AS shared
  FROM d GROUP BY 1
),
kept AS (
  SELECT d.* FROM d JOIN al USING (run_id)
  WHERE NOT (al.has_comms AND len(al.shared) < 3)
    AND (NOT al.has_comms
         OR (d.file_of = 'txn_stmt' AND coalesce(list_contains(al.shared, d.month), FALSE))
         OR (d.file_of = 'comms_stmt' AND coalesce(d.label = 'Batch transfer', FALSE)))
)
"""


WALLET_CTE = _wallet_cte()

CLEAN_AMOUNTS_SQL = WALLET_CTE + """
SELECT stmt_id, row_no, amount_c AS amount, balance_c AS balance, bad FROM d
"""

ELECT_DATE_FORMAT_SQL = WALLET_CTE + """
SELECT stmt_id, row_no, pattern, ts AS txn_date FROM d
"""

NORMALIZE_MSISDN_SQL = """
SELECT stmt_id, row_no,
       CASE WHEN regexp_replace(from_party, '[^0-9]', '', 'g') <> ''
            THEN 'FRI:' || regexp_replace(from_party, '[^0-9]', '', 'g') || '/MSISDN' END AS from_msisdn,
       CASE WHEN regexp_replace(to_party, '[^0-9]', '', 'g') <> ''
            THEN 'FRI:' || regexp_replace(to_party, '[^0-9]', '', 'g') || '/MSISDN' END AS to_msisdn
FROM wallet_rows
"""

DERIVE_OWN_ACCOUNT_SQL = WALLET_CTE + """
SELECT stmt_id, row_no, own_account FROM d
"""

MAP_CUT_LABELS_SQL = WALLET_CTE + """
SELECT stmt_id, row_no, label AS txn_type FROM d
"""

KEEP_SUCCESSFUL_SQL = """
WITH s AS (SELECT run_id, count(status) > 0 AS reports FROM wallet_rows GROUP BY 1)
SELECT stmt_id, row_no FROM wallet_rows JOIN s USING (run_id)
WHERE NOT s.reports OR coalesce(contains(status, 'Successful'), FALSE)
"""

DEDUP_KEEP_LAST_SQL = WALLET_CTE + """,
q AS (SELECT d.*, trim(u.acc_number) AS req FROM d LEFT JOIN upload_requests u USING (run_id))
SELECT stmt_id, row_no FROM (
  SELECT *, row_number() OVER (
    PARTITION BY run_id, balance_c, amount_c, ts, req
    ORDER BY CASE WHEN file_of = 'txn_stmt' THEN 0 ELSE 1 END DESC, row_no DESC) AS rn
  FROM q
) WHERE rn = 1
"""

SYNTHESIZE_TXN_ID_SQL = WALLET_CTE + """,
f AS (SELECT stmt_id FROM wallet_rows GROUP BY 1 HAVING count(txn_id) = 0),
q AS (SELECT d.*, trim(u.acc_number) AS req FROM d LEFT JOIN upload_requests u USING (run_id))
SELECT stmt_id, row_no,
       'dummy_' || strftime(ts, '%Y%m%d%H%M%S') || CAST(CAST(trunc(abs(amount_c)) AS DECIMAL(20, 0)) AS VARCHAR) || req AS txn_id
FROM q WHERE stmt_id IN (SELECT stmt_id FROM f)
"""

COMMON_MONTHS_SQL = WALLET_CTE + """
SELECT DISTINCT run_id, month FROM d WHERE file_of = 'txn_stmt' AND month IS NOT NULL
INTERSECT
SELECT DISTINCT run_id, month FROM d WHERE file_of = 'comms_stmt' AND month IS NOT NULL
"""

ALIGN_LAGGED_COMMISSIONS_SQL = WALLET_CTE + """
SELECT run_id, stmt_id, row_no FROM kept
"""

DOMINANT_ACCOUNT_SQL = WALLET_CTE + """,
runs AS (SELECT DISTINCT w.run_id, trim(u.acc_number) AS requested
         FROM wallet_rows w LEFT JOIN upload_requests u USING (run_id)),
c AS (SELECT run_id, own_account, count(*) AS n FROM kept WHERE own_account IS NOT NULL GROUP BY 1, 2),
t AS (
  SELECT run_id, arg_min(own_account, (-n, own_account)) AS top, max(n) / sum(n) AS share FROM c GROUP BY 1
)
SELECT runs.run_id, t.top, t.share, runs.requested,
       coalesce(t.share >= 0.9 AND t.top = runs.requested, FALSE) AS pass
FROM runs LEFT JOIN t USING (run_id)
"""

BALANCE_CONTINUITY_SQL = WALLET_CTE + """,
v AS (
  SELECT stmt_id, row_no, bad, round_even(amount_c, 0) AS a, round_even(balance_c, 0) AS b,
         lag(bad) OVER (PARTITION BY stmt_id ORDER BY row_no) AS pbad,
         lag(round_even(amount_c, 0)) OVER (PARTITION BY stmt_id ORDER BY row_no) AS pa,
         lag(round_even(balance_c, 0)) OVER (PARTITION BY stmt_id ORDER BY row_no) AS pb
  FROM d
)
SELECT stmt_id,
       count(*) FILTER (WHERE pbad IS NOT NULL AND NOT bad AND NOT pbad) AS pairs,
       CAST(coalesce(sum(CASE WHEN pbad IS NOT NULL AND NOT bad AND NOT pbad THEN
         CAST(pb - pa = b AS INT) + CAST(pb + a = b AS INT) + CAST(b - a = pb AS INT) + CAST(pb + pa = b AS INT)
       END), 0) AS BIGINT) AS score
FROM v GROUP BY 1
"""

_RMTN_SOURCE = """(
  SELECT w.*, trim(u.acc_number) AS req FROM wallet_rows w JOIN upload_requests u USING (run_id)
  WHERE u.acc_prvdr_code = 'RMTN' AND w.txn_date IS NOT NULL AND trim(w.txn_date) <> ''
)"""

RMTN_LEDGER_SQL = _wallet_cte(_RMTN_SOURCE) + """,
runs AS (SELECT run_id, trim(acc_number) AS requested FROM upload_requests WHERE acc_prvdr_code = 'RMTN'),
rej_pat AS (SELECT DISTINCT run_id FROM d WHERE pattern IS NULL),
rej_mon AS (SELECT run_id FROM al WHERE has_comms AND len(shared) < 3),
c AS (SELECT run_id, own_account, count(*) AS n FROM kept WHERE own_account IS NOT NULL GROUP BY 1, 2),
t AS (SELECT run_id, arg_min(own_account, (-n, own_account)) AS top, max(n) / sum(n) AS share FROM c GROUP BY 1),
rej_dom AS (
  SELECT runs.run_id FROM runs LEFT JOIN t USING (run_id)
  WHERE NOT coalesce(t.share >= 0.9 AND t.top = runs.requested, FALSE)
    AND runs.run_id NOT IN (SELECT run_id FROM rej_mon)
),
ks AS (
  SELECT kept.* FROM kept JOIN (SELECT run_id, count(status) > 0 AS rep FROM kept GROUP BY 1) s USING (run_id)
  WHERE NOT s.rep OR coalesce(contains(kept.status, 'Successful'), FALSE)
),
dd AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, balance_c, amount_c, ts, req
      ORDER BY CASE WHEN file_of = 'txn_stmt' THEN 0 ELSE 1 END DESC, row_no DESC) AS rn
    FROM ks
  ) WHERE rn = 1
),
rej_bad AS (SELECT DISTINCT run_id FROM dd WHERE bad),
failed AS (
  SELECT run_id FROM rej_pat UNION SELECT run_id FROM rej_mon
  UNION SELECT run_id FROM rej_dom UNION SELECT run_id FROM rej_bad
),
noid AS (
  SELECT w.stmt_id FROM wallet_rows w JOIN upload_requests u USING (run_id)
  WHERE u.acc_prvdr_code = 'RMTN' GROUP BY 1 HAVING count(w.txn_id) = 0
),
lg AS (
  SELECT run_id, stmt_id, row_no, 'RMTN' AS acc_prvdr_code, req AS acc_number,
         CASE WHEN stmt_id IN (SELECT stmt_id FROM noid)
              THEN 'dummy_' || strftime(ts, '%Y%m%d%H%M%S')
                   || CAST(CAST(trunc(abs(amount_c)) AS DECIMAL(20, 0)) AS VARCHAR) || req
              ELSE txn_id END AS txn_id,
         ts AS txn_date, label AS txn_type,
         CAST(CASE WHEN trunc(amount_c) < 0 THEN -trunc(amount_c) ELSE 0 END AS DECIMAL(20, 4)) AS dr_amt,
         CAST(CASE WHEN trunc(amount_c) > 0 THEN trunc(amount_c) ELSE 0 END AS DECIMAL(20, 4)) AS cr_amt,
         CAST(CASE WHEN label = 'Batch transfer' THEN trunc(amount_c) ELSE 0 END AS DECIMAL(20, 4)) AS comms,
         FALSE AS is_float, balance_c AS balance
  FROM dd WHERE run_id NOT IN (SELECT run_id FROM failed)
)
SELECT * FROM lg WHERE NOT EXISTS (
  SELECT 1 FROM ledger_history h
  WHERE h.acc_prvdr_code IS NOT DISTINCT FROM lg.acc_prvdr_code AND h.acc_number IS NOT DISTINCT FROM lg.acc_number
    AND h.txn_date IS NOT DISTINCT FROM lg.txn_date AND h.balance IS NOT DISTINCT FROM lg.balance
    AND h.dr_amt IS NOT DISTINCT FROM lg.dr_amt AND h.cr_amt IS NOT DISTINCT FROM lg.cr_amt
    AND h.txn_id IS NOT DISTINCT FROM lg.txn_id
)
"""

COMPARE_OVERLAPPING_UPLOADS_SQL = WALLET_CTE + """,
e AS (SELECT DISTINCT run_id, date_trunc('minute', ts) AS minute, amount_c, balance_c FROM d
      WHERE file_of = 'txn_stmt' AND ts IS NOT NULL AND NOT bad),
r AS (SELECT u.acc_prvdr_code, trim(u.acc_number) AS acc_number, run_id, u.run_seq, min(minute) AS a, max(minute) AS b
      FROM e JOIN upload_requests u USING (run_id) GROUP BY ALL),
p AS (SELECT x.acc_prvdr_code, x.acc_number, x.run_id AS first_run, y.run_id AS second_run,
             greatest(x.a, y.a) AS overlap_from, least(x.b, y.b) AS overlap_to
      FROM r x JOIN r y ON x.acc_prvdr_code = y.acc_prvdr_code AND x.acc_number = y.acc_number
       AND (x.run_seq, x.run_id) < (y.run_seq, y.run_id) AND x.a <= y.b AND y.a <= x.b),
c AS (SELECT first_run, second_run, minute, amount_c, balance_c,
             bool_or(e.run_id = first_run) AS f, bool_or(e.run_id = second_run) AS s
      FROM p JOIN e ON e.run_id IN (first_run, second_run) AND minute BETWEEN overlap_from AND overlap_to GROUP BY ALL)
SELECT p.acc_prvdr_code, p.acc_number, first_run, second_run, p.overlap_from, p.overlap_to,
       count_if(f AND s) AS in_both, count_if(f AND NOT s) AS only_first, count_if(s AND NOT f) AS only_second
FROM p LEFT JOIN c USING (first_run, second_run) GROUP BY ALL
"""
