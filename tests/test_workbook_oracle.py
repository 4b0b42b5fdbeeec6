"""Wallet workbook jobs against SQL, and the tariff worked cases."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.tariffs import umtn_fee
from ledgerline.plans import workbook as WP
from tests.compare import assert_same, duck

CASES = [
    ("apply_tariff", WP.APPLY_TARIFF_SQL),
    ("deduct_withholding", WP.DEDUCT_WITHHOLDING_SQL),
    ("impute_commissions", WP.IMPUTE_COMMISSIONS_SQL),
    ("split_by_type", WP.SPLIT_BY_TYPE_SQL),
    ("umtn_workbook_ledger", WP.UMTN_WORKBOOK_LEDGER_SQL),
    ("audit_commissions", WP.AUDIT_COMMISSIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(WP, name)(spark, sf001), duck(sf001), sql)


def test_cash_in_bands(spark):
    df = spark.createDataFrame([(v,) for v in ["499", "500", "2500", "2501", "7000001"]], "a string")
    fee = umtn_fee(F.col("a").cast("decimal(20,4)"), F.lit("CASH_IN"), F.lit("x"))
    got = [r.f for r in df.select(fee.alias("f")).collect()]
    assert got == [Decimal("0"), Decimal("20"), Decimal("100"), Decimal("110"), None]
