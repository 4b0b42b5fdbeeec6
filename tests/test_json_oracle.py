"""JSON statement jobs against SQL, plus invalid-body handling."""

import datetime as dt

import pytest

from ledgerline.functions.dates import offset_to_wall_time
from ledgerline.operators import json_statements as JS
from ledgerline.plans import json_wallet as JW
from tests.compare import assert_same, duck

CASES = [
    ("read_json_statements", JW.READ_JSON_STATEMENTS_SQL),
    ("classify_by_flags", JW.CLASSIFY_BY_FLAGS_SQL),
    ("localize_timestamps", JW.LOCALIZE_TIMESTAMPS_SQL),
    ("rrtn_ledger", JW.RRTN_LEDGER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "sf0001"])
def test_matches_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(JW, name)(spark, base), duck(base), sql)


def test_invalid_bodies_rejected(spark):
    bodies = spark.createDataFrame(
        [("r1", "s1", '[{"date":"2022-01-31T22:30:00.123+00:00","amount":1.5,"isCredit":true}]'),
         ("r2", "s2", '[{"date":"2022-01-31T22:30:00.123+00:00","amount":1.5'),
         ("r3", "s3", "not json")],
        "run_id string, stmt_id string, body string",
    )
    rows, rejects = JS.explode_records(bodies, ["run_id", "stmt_id"])
    assert [r.run_id for r in rows.collect()] == ["r1"]
    assert sorted(r.run_id for r in rejects.collect()) == ["r2", "r3"]
    local = rows.select(offset_to_wall_time("date").alias("t")).first().t
    assert local == dt.datetime(2022, 2, 1, 0, 30, 0)
