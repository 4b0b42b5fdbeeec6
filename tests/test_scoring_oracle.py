"""Scoring jobs against the same results stated in SQL, on two data sets."""

import pytest

from ledgerline.plans import scoring as S
from tests.compare import assert_same, duck

CASES = [
    ("trailing_window", S.TRAILING_WINDOW_SQL, None),
    ("account_activity", S.ACCOUNT_ACTIVITY_SQL, None),
    ("avg_roi", S.AVG_ROI_SQL, None),
    ("avg_comms", S.AVG_COMMS_SQL, None),
    ("monthly_comms", S.MONTHLY_COMMS_SQL, None),
    ("avg_txns", S.AVG_TXNS_SQL, None),
    ("avg_balance", S.AVG_BALANCE_SQL, {"value": 0.0101}),
    ("avg_max_balance", S.AVG_MAX_BALANCE_SQL, {"value": 0.0101}),
    ("avg_debit", S.AVG_DEBIT_SQL, {"value": 0.0101}),
    ("float_profile", S.FLOAT_PROFILE_SQL, None),
    ("float_purchase_interval", S.FLOAT_PURCHASE_INTERVAL_SQL, None),
    ("float_per_day", S.FLOAT_PER_DAY_SQL, None),
    ("max_daily_return", S.MAX_DAILY_RETURN_SQL, None),
    ("peak_debit_less_avg_credit", S.PEAK_DEBIT_LESS_AVG_CREDIT_SQL, None),
    ("avg_daily_return", S.AVG_DAILY_RETURN_SQL, None),
    ("required_factors", S.REQUIRED_FACTORS_SQL, None),
    ("band_factors", S.BAND_FACTORS_SQL, None),
    ("band_coverage_check", S.BAND_COVERAGE_CHECK_SQL, None),
    ("account_scorecard", S.ACCOUNT_SCORECARD_SQL, {"g_val": 0.0101}),
]


@pytest.mark.parametrize("name,sql,loose", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql, loose):
    base = request.getfixturevalue(which)
    assert_same(getattr(S, name)(spark, base), duck(base), sql, loose=loose)
