"""Ledger streams over a restart, with late, repeated and superseded rows."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.scorecard import account_scorecard
from ledgerline.sources.tables import LEDGER_COLUMNS, LEDGER_KEY, ledger
from ledgerline.streaming.append_new import  unseen_or_newer


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture()
def landing(spark, sf0001, scratch):
    """Lands the ledger in two parts, the second with some rows of the first again and some under a greater ref_id."""
    rows = ledger(spark, sf0001)
    part = F.crc32("ref_id") % 3
    greater = rows.where(F.crc32("ref_id") % 7 == 0).withColumn("ref_id", F.concat(F.lit("~"), "ref_id"))
    moved = F.when(F.crc32("ref_id") % 5 == 0, F.to_date("txn_date").cast("timestamp_ntz")).otherwise(F.col("txn_date"))
    every = rows.unionByName(greater).withColumn("txn_date", moved).select(*LEDGER_COLUMNS)

    def land(first):
        chosen = every.where(part == 0) if first else every.where((part != 0) | (F.crc32("ref_id") % 4 == 0))
        chosen.orderBy(F.crc32("ref_id")).repartition(2).write.parquet(f"{scratch}/landing/{'a' if first else 'b'}")

    return every, land


@pytest.fixture()
def planned_for_large_tables(spark):
    """The planner neither joins partitions nor broadcasts by itself, as with large tables."""
    wanted = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_arrived_rows_are_sorted_only_after_their_shuffle(spark, sf0001, capsys):
    rows = ledger(spark, sf0001)
    capsys.readouterr()
    unseen_or_newer(rows, rows, LEDGER_KEY).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Sort" not in plan.split("Exchange hashpartitioning")[1]


def test_repeated_and_null_keys_are_kept_once_in_their_newest_version(spark, sf0001):
    # Made up for the test: one key without values in three versions, one of them stored, and a copy of a stored row.
    some = ledger(spark, sf0001).limit(1).cache()
    empty = some.withColumns({c: F.lit(None).cast(some.schema[c].dataType) for c in LEDGER_KEY})
    versions = {v: empty.withColumn("ref_id", F.lit(v)) for v in "abc"}
    arrived = versions["a"].unionByName(versions["c"]).unionByName(versions["c"]).unionByName(some)
    found = unseen_or_newer(arrived, versions["b"].unionByName(some), LEDGER_KEY).collect()
    assert [(r["txn_id"], r["_row"]["ref_id"], r["_known"]["ref_id"]) for r in found] == [(None, "c", "b")]
    assert unseen_or_newer(versions["a"], versions["b"], LEDGER_KEY).count() == 0
