"""Statement gaps, float turnover, linked numbers and redrawn bands (invented rows)."""

import datetime as dt
import random
from decimal import Decimal

from ledgerline.operators.coverage import uncovered_days
from ledgerline.operators.linked import group_linked_agents
from ledgerline.operators.redraw import redraw_bands
from ledgerline.operators.turnover import float_turnover
from ledgerline.plans import coverage, scoring
from tests.compare import assert_same, duck

DAY = dt.date(2024, 3, 1)


def test_jobs_match_sql(spark, sf001):
    assert_same(scoring.float_turnover(spark, sf001), duck(sf001), scoring.FLOAT_TURNOVER_SQL)
    assert_same(coverage.find_statement_gaps(spark, sf001), duck(sf001), coverage.FIND_STATEMENT_GAPS_SQL)


def test_gaps_between_statements(spark):
    day = lambda n: DAY + dt.timedelta(n - 1)
    periods = [("A", 1, 10), ("A", 12, 20), ("A", 13, 14), ("A", 12, 20), ("A", 21, 22), ("A", 200, 200), ("B", 5, 5), ("C", 1, 30), ("C", 2, 3), ("C", 121, 121)]
    rows = [("P", a, day(i), day(j)) for a, i, j in periods]
    got = uncovered_days(spark.createDataFrame(rows, "acc_prvdr_code string, acc_number string, first_day date, last_day date"))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [("A", day(11), day(11), False), ("A", day(23), day(199), True), ("C", day(31), day(120), True)]


def test_purchases_are_paid_out_one_by_one(spark):
    pick, start = random.Random(4), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        bought = pick.random() < 0.3
        amount = Decimal(pick.choice([0, 5, 20, 100, 400] if bought else [-50, 0, 10, 30, 70]))
        at = start + dt.timedelta(hours=6 * pick.randrange(300))  # many at equal times
        rows.append((f"r{i}", "P", pick.choice(["busy", "busy", "other"]), at, amount if bought else Decimal(0), Decimal(0) if bought else amount, bought))
    schema = "ref_id string, acc_prvdr_code string, acc_number string, txn_date timestamp_ntz, cr_amt decimal(20,4), dr_amt decimal(20,4), is_float boolean"
    wanted = {}
    for ref, _, account, at, amount, _, bought in rows:
        if bought and amount > 0:
            later, paid = sorted((t, max(dr, 0)) for _, _, a, t, _, dr, _ in rows if a == account and t > at), 0
            wanted[ref] = next((t for t, dr in later if (paid := paid + dr) >= amount), None)
    got = float_turnover(spark.createDataFrame(rows + rows[:20], schema).repartition(5)).collect()
    assert len(got) == len(wanted) and {r["ref_id"]: r["paid_out_at"] for r in got} == wanted
    assert None in wanted.values()


def test_transfers_connect_numbers(spark):
    pick = random.Random(6)
    names = [f"256{pick.randrange(10**6):06d}" for _ in range(150)]
    pairs = [tuple(pick.sample(names, 2)) for _ in range(70)] + [("alone", "alone")]
    chain = [f"250{n}" for n in pick.sample(range(100, 999), 60)]
    pairs += list(zip(chain, chain[1:]))
    group = {n: {n} for pair in pairs for n in pair}
    for a, b in pairs:
        merged = group[a] | group[b]
        for n in merged:
            group[n] = merged
    accounts = {n[3:] for n in pick.sample(names, 60)}
    agents = spark.createDataFrame([(f" {a}",) for a in accounts] * 2, "acc_number string")
    got = group_linked_agents(spark.createDataFrame(pairs * 2, "sender string, receiver string"), agents)
    assert sorted(map(tuple, got.collect())) == sorted((n, min(g), len(g), sum(m[3:] in accounts for m in g)) for n, g in group.items())


def test_redrawn_bands_hold_every_value_once(spark):
    pick, values, bands, wanted = random.Random(2), [], [], []
    for factor, k, found in [("spread", 4, [round(pick.gauss(0, 50), 6) for _ in range(101)]), ("tied", 5, [1.0] * 9 + [2.0, 3.0]), ("few", 4, [7.5, -1.0]), ("one", 1, [3.0]), ("none", 3, [])]:
        values += [("m", "UGA", factor, v) for v in [*found, None]]
        scores = [(float(10 * i), i + 1, pick.random()) for i in range(k)]
        bands += [("m", "UGA", factor, no, low, low + 10, score) for low, no, score in scores]
        if not found:
            continue
        limits = [None, *[sorted(found)[i * len(found) // k] for i in range(1, k)], None]
        for i, (low, high) in enumerate(zip(limits, limits[1:])):
            if low is None or high is None or low != high:
                inside = [v for v in found if (low is None or v >= low) and (high is None or v < high)]
                wanted.append(("UGA", "m", factor, i + 1, low, high, scores[i][2], len(inside)))
    got = redraw_bands(
        spark.createDataFrame(values, "cs_model_code string, country_code string, csf_type string, value double"),
        spark.createDataFrame(bands + bands[:2], "cs_model_code string, country_code string, csf_type string, band_no int, value_from double, value_to double, normal_value double"),
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(wanted, key=str)
