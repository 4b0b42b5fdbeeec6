"""Ledger reports against SQL, plus checks of the approximate reports."""

import pytest

from ledgerline.plans import ledger_reports as R
from tests.compare import assert_same, duck

CASES = [
    ("ledger_balance_breaks", R.LEDGER_BALANCE_BREAKS_SQL),
    ("duplicate_ledger_keys", R.DUPLICATE_LEDGER_KEYS_SQL),
    ("latest_balance", R.LATEST_BALANCE_SQL),
    ("monthly_account_summary", R.MONTHLY_ACCOUNT_SUMMARY_SQL),
    ("order_statement", R.ORDER_STATEMENT_SQL),
    ("resample_ledger", R.RESAMPLE_LEDGER_SQL),
    ("new_ledger_rows", R.NEW_ROWS_SQL),
    ("append_with_quarantine", R.APPEND_WITH_QUARANTINE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(R, name)(spark, base), duck(base), sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_active_accounts_within_error(spark, request, which):
    base = request.getfixturevalue(which)
    got = {(r.acc_prvdr_code, r.month): r.active for r in R.approx_monthly_active_accounts(spark, base).collect()}
    exact = {(p, m.date() if hasattr(m, "date") else m): n
             for p, m, n in duck(base).execute(R.MONTHLY_ACTIVE_ACCOUNTS_SQL).fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_balance_quantiles_rank_error(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    con.execute("""CREATE TABLE closing AS SELECT acc_prvdr_code, CAST(balance AS DOUBLE) AS b FROM (
        SELECT *, row_number() OVER (PARTITION BY acc_prvdr_code, acc_number ORDER BY txn_date DESC, ref_id DESC) rn
        FROM ledger_history) WHERE rn = 1""")
    for r in R.approx_balance_quantiles(spark, base).collect():
        values = sorted(v for (v,) in con.execute("SELECT b FROM closing WHERE acc_prvdr_code = ?", [r.acc_prvdr_code]).fetchall())
        n = len(values)
        assert r.n_accounts == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_quarantine_reasons(spark):
    rows = spark.createDataFrame(
        [
            ("a", "r", None, "1", "P", 1, 0, 0),
            ("b", "r", "2024-01-01", None, "P", 1, 0, 0),
            ("c", "r", "2024-01-01", "1", "P", 1, -1, 0),
            ("d", "r", "2024-01-01", "1", "P", 1, 5, 5),
            ("e", "r", "2024-01-01", "1", "P", 1, 5, 0),
        ],
        "ref_id string, run_id string, txn_date string, acc_number string, acc_prvdr_code string, balance int, dr_amt int, cr_amt int",
    )
    from ledgerline.operators.ledger_checks import quarantine

    got = {r.ref_id: r.reason for r in quarantine(rows).collect()}
    assert got == {"a": "null txn_date", "b": "null acc_number", "c": "bad dr_amt", "d": "two sides", "e": None}
