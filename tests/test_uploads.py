"""Upload routing against SQL."""

import pytest

from ledgerline.plans import uploads as UP
from tests.compare import assert_same, duck

CASES = [
    ("route_manifest", UP.ROUTE_MANIFEST_SQL),
    ("runs_per_provider_day", UP.RUNS_PER_PROVIDER_DAY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(UP, name)(spark, base), duck(base), sql)
