"""Agent statement jobs against SQL, and the worked balance case."""

from decimal import Decimal

import pytest

from ledgerline.operators import agent as AG
from ledgerline.plans import agent as AP
from tests.compare import assert_same, duck

CASES = [
    ("classify_by_keywords", AP.CLASSIFY_BY_KEYWORDS_SQL),
    ("rebuild_balance", AP.REBUILD_BALANCE_SQL),
    ("cca_ledger", AP.CCA_LEDGER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(AP, name)(spark, sf001), duck(sf001), sql)


def test_worked_rebuild(spark):
    # Made-up statement, newest row first, with an opening and a closing marker.
    raw = [
        ("r", "s", 0, "400", "Closing balance", "2022/1/6 10:0:0"),
        ("r", "s", 1, "500", "Manual bank top up", "2022/1/5 10:0:0"),
        ("r", "s", 2, "20", "Agent commission", "2022/1/4 10:0:0"),
        ("r", "s", 3, "-300", "Airtime", "2022/1/3 10:0:0"),
        ("r", "s", 4, "1000", "Float received", "2022/1/2 10:0:0"),
        ("r", "s", 5, "50", "Opening balance", "2022/1/1 10:0:0"),
    ]
    rows = spark.createDataFrame(raw, "run_id string, stmt_id string, row_no long, txn_amount string, txn_type string, txn_date string")
    out, rejects = AG.rebuild_balances(AG.prepared(rows))
    got = {r.row_no: r.balance_r for r in out.collect()}
    assert got == {1: Decimal("520"), 2: Decimal("20"), 3: Decimal("0"), 4: Decimal("300")}
    assert rejects.count() == 0


def test_balances_read_their_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    # Made-up statement rows.
    raw = [("r", 0, "400", "Closing balance", "2022/1/6 10:0:0"), ("r", 1, "500", "Manual bank top up", "2022/1/5 10:0:0")]
    schema = "run_id string, row_no long, txn_amount string, txn_type string, txn_date string"
    out, rejects = AG.rebuild_balances(AG.prepared(spark.createDataFrame(raw, schema).mapInPandas(counted, schema)))
    assert (out.count(), rejects.count(), seen.value) == (1, 0, 2)
