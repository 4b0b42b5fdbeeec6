"""Wallet statement jobs against the same results stated in SQL."""

import pytest

from ledgerline.plans import wallet as W
from tests.compare import assert_same, duck

CASES = [
    ("clean_amounts", W.CLEAN_AMOUNTS_SQL),
    ("elect_date_format", W.ELECT_DATE_FORMAT_SQL),
    ("normalize_msisdn", W.NORMALIZE_MSISDN_SQL),
    ("derive_own_account", W.DERIVE_OWN_ACCOUNT_SQL),
    ("map_cut_labels", W.MAP_CUT_LABELS_SQL),
    ("keep_successful", W.KEEP_SUCCESSFUL_SQL),
    ("dedup_keep_last", W.DEDUP_KEEP_LAST_SQL),
    ("synthesize_txn_id", W.SYNTHESIZE_TXN_ID_SQL),
    ("common_months", W.COMMON_MONTHS_SQL),
    ("align_lagged_commissions", W.ALIGN_LAGGED_COMMISSIONS_SQL),
    ("dominant_account", W.DOMINANT_ACCOUNT_SQL),
    ("balance_continuity", W.BALANCE_CONTINUITY_SQL),
    ("compare_overlapping_uploads", W.COMPARE_OVERLAPPING_UPLOADS_SQL),
    ("rmtn_ledger", W.RMTN_LEDGER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(W, name)(spark, sf001), duck(sf001), sql)
