"""Uploads of one account that cover the same time, compared entry by entry.

Agents upload the same weeks again and again, so most transactions stand in
several uploads. An upload that lacks some of them, or has others, was
altered. Periods are paired over buckets of time and not run by run; entries
that stand in the same uploads are counted together; and how many entries of
an upload lie in an overlap follows from running counts. None of these gathers
an account's entries in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.sequence import running_total_before
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import ACCOUNT

BUCKET_DAYS = 32  # about as long as a usual statement, so that a run lies in few buckets


def overlapping_periods(periods: DataFrame) -> DataFrame:
    """Pairs of runs of one account whose periods share a minute.

    ``periods`` has the account, ``run_id``, ``run_seq``, ``start`` and
    ``end``. Returns the account, ``first_run`` (lower ``run_seq``, then
    ``run_id``), ``second_run``, ``overlap_from`` and ``overlap_to``.
    """
    bucket = lambda ts: F.floor(F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) / BUCKET_DAYS)
    runs = periods.select(*ACCOUNT, F.struct("run_seq", "run_id").alias("run"), "start", "end", bucket("start").alias("opens"))
    spread = runs.withColumn("bucket", F.explode(F.sequence("opens", bucket("end"))))
    a, b = spread.alias("a"), spread.alias("b")
    shared = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in [*ACCOUNT, "bucket"]]
    once = F.col("a.bucket") == F.greatest("a.opens", "b.opens")  # of the buckets that both lie in, the first
    meet = (F.col("a.start") <= F.col("b.end")) & (F.col("b.start") <= F.col("a.end"))
    return a.join(b, [*shared, once, F.col("a.run") < F.col("b.run"), meet]).select(
        *[F.col(f"a.{c}") for c in ACCOUNT], F.col("a.run.run_id").alias("first_run"), F.col("b.run.run_id").alias("second_run"),
        F.greatest("a.start", "b.start").alias("overlap_from"), F.least("a.end", "b.end").alias("overlap_to"),
    )


def _shared_entries(entries: DataFrame) -> DataFrame:
    """``in_both`` for every two runs that share entries."""
    holders = entries.groupBy(*ACCOUNT, "minute", "amount", "balance").agg(F.array_sort(F.collect_set("run_id")).alias("runs"))
    alike = holders.where(F.size("runs") > 1).groupBy("runs").agg(F.count("*").alias("n"))  # neighbours mostly stand in the same runs
    one = alike.select("runs", "n", F.posexplode("runs").alias("at", "one"))
    pairs = one.select("n", "one", F.explode(F.slice("runs", F.col("at") + 2, F.size("runs"))).alias("other"))
    return pairs.groupBy("one", "other").agg(F.sum("n").alias("in_both"))


def _entries_inside(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """How many entries of a run lie before a point in time, for both ends of every overlap the run has.
    ``place`` 0 leaves the minute itself out, 2 includes it."""
    counts = entries.groupBy("run_id", "minute").agg(F.count("*").alias("n")).select("run_id", "minute", F.lit(1).alias("place"), "n")
    ends = F.explode(F.array(F.struct(F.col("overlap_from").alias("minute"), F.lit(0).alias("place")), F.struct(F.col("overlap_to").alias("minute"), F.lit(2).alias("place"))))
    sides = pairs.select("overlap_from", "overlap_to", F.explode(F.array("first_run", "second_run")).alias("run_id"))
    points = sides.select("run_id", ends.alias("point")).select("run_id", "point.*").distinct().withColumn("n", F.lit(0).cast("long"))
    summed = running_total_before(
        counts.unionByName(points), ["run_id"], [F.col("minute"), F.col("place")], F.to_date("minute"), "asc", "n", "before"
    )
    return summed.where("place != 1").select("run_id", "minute", "place", "before")


def compare_overlapping_uploads(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare every two uploads of an account over the time that both cover.

    ``entries`` has ``run_id``, ``minute``, ``amount`` and ``balance``; an
    entry that a run repeats counts once. ``runs`` has the account,
    ``run_id`` and ``run_seq``. Returns the account, both runs, the overlap
    (both ends included), and how many entries inside it stand in both runs,
    only in the first and only in the second. Runs without entries have no
    period and no row.
    """
    work, spark = new_work_dir(entries.sparkSession, "overlaps"), entries.sparkSession
    entries.join(runs.select("run_id", *ACCOUNT), "run_id").select("run_id", *ACCOUNT, "minute", "amount", "balance").distinct().write.parquet(f"{work}/entries")
    entries = spark.read.parquet(f"{work}/entries")
    periods = entries.groupBy("run_id").agg(F.min("minute").alias("start"), F.max("minute").alias("end")).join(runs, "run_id")
    overlapping_periods(periods).write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")

    inside = _entries_inside(entries, pairs)
    counted = pairs
    for run in ("first_run", "second_run"):
        for place, end, name in ((0, "overlap_from", "before"), (2, "overlap_to", "until")):
            found = inside.where(F.col("place") == place).select(F.col("run_id").alias(run), F.col("minute").alias(end), F.col("before").alias(f"{run}_{name}"))
            counted = counted.join(found, [run, end])
    both = _shared_entries(entries)
    in_order = [F.least("first_run", "second_run") == F.col("one"), F.greatest("first_run", "second_run") == F.col("other")]
    in_both = F.coalesce("in_both", F.lit(0))
    only = lambda run: (F.col(f"{run}_until") - F.col(f"{run}_before") - in_both).cast("long")
    return counted.join(both, in_order, "left").select(
        *ACCOUNT, "first_run", "second_run", "overlap_from", "overlap_to", in_both.cast("long").alias("in_both"),
        only("first_run").alias("only_first"), only("second_run").alias("only_second"),
    )
