"""Credit factors over the trailing ledger window.

All factors start from a daily rollup: one row per account and calendar day
with the sums, counts and maxima every factor needs. Bucket sums, counts,
means and maxima are all recoverable from daily partials because buckets are
whole days, so after the rollup an account holds at most one row per day of
its window (90 by default) however many transactions it has. Everything after
the rollup runs on that small table.

Buckets follow time-grouping semantics: the origin is midnight of the
earliest row that the factor uses (so it differs per account and factor),
``bucket = floor(days_since_origin / N)``, every bucket between the first and
the last exists, and an empty bucket adds 0 to sums and counts but is skipped
by means and maxima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import ACCOUNT

# Factor kinds computed per (account, factor). "Mean" kinds average a
# per-bucket statistic over non-empty buckets; "rate" kinds divide a total by
# the number of buckets from the first to the last (empty ones included).
MEAN_KINDS = ("roi", "balance", "max_balance", "purchase")
RATE_KINDS = ("comms", "monthly_comms", "txns", "debit")


DAILY_SUMS = [
    "n_rows", "bal_sum", "bal_max", "comms_sum", "pos_n", "pos_sum", "nonfloat_n", "float_n", "float_cr_sum", "dr_sum", "cr_sum",
]


def daily_rollup(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per account and day with the partial sums every factor uses."""
    keys = keys or ACCOUNT
    comms = F.col("comms")
    is_float = F.col("is_float")
    return rows.groupBy(*keys, F.to_date("txn_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("balance").alias("bal_sum"),
        F.max("balance").alias("bal_max"),
        F.sum(F.coalesce(comms, F.lit(0))).alias("comms_sum"),
        F.count_if(comms > 0).alias("pos_n"),
        F.sum(F.when(comms > 0, comms)).alias("pos_sum"),
        F.count_if(~is_float).alias("nonfloat_n"),
        F.count_if(is_float).alias("float_n"),
        F.sum(F.when(is_float, F.col("cr_amt"))).alias("float_cr_sum"),
        F.sum("dr_amt").alias("dr_sum"),
        F.sum("cr_amt").alias("cr_sum"),
    )


def merge_daily(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Daily rollups of different rows brought together, one row for each of ``keys`` and day."""
    keys = [*(keys or ACCOUNT), "day"]
    total = lambda c: F.max(c) if c == "bal_max" else F.sum(c)
    sums = [total(f.name).cast(f.dataType).alias(f.name) for f in daily.schema if f.name in DAILY_SUMS]
    return daily.groupBy(*keys).agg(*sums)


def _member(kind: Column) -> Column:
    """Whether a daily row holds rows that the factor kind uses."""
    return (
        F.when(kind.isin("comms", "monthly_comms"), F.col("pos_n") > 0)
        .when(kind == "txns", F.col("nonfloat_n") > 0)
        .when(kind == "purchase", F.col("float_n") > 0)
        .otherwise(F.lit(True))
    )


def first_days() -> list[Column]:
    """Aggregates over daily rows: the first day of all, and the first with rows of each sort that some factors use."""
    used = [F.min(F.when(F.col(c) > 0, F.col("day"))).alias(f"first_{c}") for c in ("pos_n", "nonfloat_n", "float_n")]
    return [F.min("day").alias("first_day"), *used]


def first_day_used(kind: Column) -> Column:
    """The first day that the factor kind uses, from the columns of ``first_days``."""
    return (
        F.when(kind.isin("comms", "monthly_comms"), F.col("first_pos_n"))
        .when(kind == "txns", F.col("first_nonfloat_n"))
        .when(kind == "purchase", F.col("first_float_n"))
        .otherwise(F.col("first_day"))
    )


def _d(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double")


def bucket_factors(daily_specs: DataFrame, spec_keys: list[str], origin: Column | None = None) -> DataFrame:
    """Compute bucketed factors for daily rollup rows joined to factor specs.

    ``daily_specs`` holds daily rollup columns plus ``kind`` (string) and
    ``n`` (bucket width in days) for each factor; ``spec_keys`` identifies one
    factor of one account (for example account columns plus ``csf_type``, and
    any columns that depend only on those). Returns ``spec_keys + [kind,
    value]`` for every factor; ``value`` is null when the factor has no
    member rows (see ``default_value``).

    Windows and groups are per account and factor over daily rows, so a
    group holds at most one row per day of the window. ``origin`` is the first
    day that the factor uses, where the rows know it (``first_day_used``);
    otherwise a window finds it, which sorts all rows.
    """
    kind = F.col("kind")
    member = _member(kind)
    if origin is None:
        origin = F.min(F.when(member, F.col("day"))).over(Window.partitionBy(*spec_keys))
    bucket = F.when(
        kind == "monthly_comms",
        F.months_between(F.trunc("day", "month"), F.trunc(origin, "month")).cast("int"),
    ).otherwise(F.floor(F.datediff(F.col("day"), origin) / F.col("n")).cast("int"))
    rows = daily_specs.withColumn("bucket", F.when(member, bucket))

    per_bucket = rows.groupBy(*spec_keys, "kind", "bucket").agg(
        F.sum("comms_sum").alias("b_comms"),
        F.sum("bal_sum").alias("b_bal"),
        F.sum("n_rows").alias("b_rows"),
        F.max("bal_max").alias("b_bal_max"),
        F.sum("pos_sum").alias("b_pos"),
        F.sum("nonfloat_n").alias("b_nonfloat"),
        F.sum("dr_sum").alias("b_dr"),
        F.sum("float_cr_sum").alias("b_float_cr"),
        F.sum("float_n").alias("b_float_n"),
    )
    avg_bal = _d("b_bal") / F.col("b_rows")
    roi = (
        F.when((avg_bal == 0) & (F.col("b_comms") == 0), F.lit(None).cast("double"))
        .when(avg_bal == 0, F.lit(0.0))
        .otherwise(_d("b_comms") / avg_bal)
    )
    metric = (
        F.when(kind == "roi", roi)
        .when(kind == "balance", avg_bal)
        .when(kind == "max_balance", _d("b_bal_max"))
        .when(kind == "purchase", _d("b_float_cr") / F.col("b_float_n"))
    )
    summand = (
        F.when(kind.isin("comms", "monthly_comms"), F.col("b_pos"))
        .when(kind == "txns", F.col("b_nonfloat").cast("decimal(20,0)"))
        .when(kind == "debit", F.col("b_dr"))
    )
    in_bucket = F.col("bucket").isNotNull()
    per_factor = per_bucket.groupBy(*spec_keys, "kind").agg(
        F.avg(F.when(in_bucket, metric)).alias("mean_metric"),
        F.sum(F.when(in_bucket, summand)).alias("total"),
        F.max("bucket").alias("last_bucket"),
    )
    value = F.when(kind.isin(*MEAN_KINDS), F.col("mean_metric")).otherwise(
        _d("total") / (F.col("last_bucket") + 1)
    )
    return per_factor.select(*spec_keys, "kind", value.alias("value"))


def default_value(kind: Column) -> Column:
    """Value of a factor whose kind has no member rows for the account."""
    return F.when(kind.isin("comms", "monthly_comms"), F.lit(0.0)).otherwise(F.lit(None).cast("double"))


def single_factor(daily: DataFrame, kind: str, n: int = 30, keys: list[str] | None = None) -> DataFrame:
    """One factor with a fixed bucket width for every account of ``daily``."""
    keys = keys or ACCOUNT
    specs = daily.withColumn("kind", F.lit(kind)).withColumn("n", F.lit(n))
    values = bucket_factors(specs, keys)
    return values.select(*keys, F.coalesce(F.col("value"), default_value(F.col("kind"))).alias("value"))


def with_activity(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add the account's activity columns to each daily row (a window over at
    most one row per day of the account)."""
    keys = keys or ACCOUNT
    w = Window.partitionBy(*keys)
    first, last = F.min("day").over(w), F.max("day").over(w)
    return daily.select(
        "*",
        first.alias("meta_txn_start_date"),
        last.alias("meta_txn_end_date"),
        F.count(F.lit(1)).over(w).cast("int").alias("meta_txn_days"),
        (F.datediff(last, first) + 1).alias("meta_cal_days"),
    )


def activity(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """First and last dates, active days and inclusive calendar days."""
    keys = keys or ACCOUNT
    return daily.groupBy(*keys).agg(
        F.min("day").alias("meta_txn_start_date"),
        F.max("day").alias("meta_txn_end_date"),
        F.count(F.lit(1)).cast("int").alias("meta_txn_days"),
        (F.datediff(F.max("day"), F.min("day")) + 1).alias("meta_cal_days"),
    )


def day_factors(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Factors defined on whole days rather than N-day buckets.

    ``factor1`` is the largest daily excess of debits over credits (floored at
    0 when an idle day exists between the first and last day), ``factor2`` the
    largest daily debit total less the mean daily credit, ``factor3`` the mean
    daily debit less the mean daily credit, over inclusive calendar days.
    """
    keys = keys or ACCOUNT
    cal_days = F.datediff(F.max("day"), F.min("day")) + 1
    net_max = F.max(_d(F.col("dr_sum") - F.col("cr_sum")))
    return daily.groupBy(*keys).agg(
        F.when(F.count(F.lit(1)) < cal_days, F.greatest(net_max, F.lit(0.0)))
        .otherwise(net_max)
        .alias("factor1"),
        (F.max(_d("dr_sum")) - _d(F.sum("cr_sum")) / cal_days).alias("factor2"),
        (_d(F.sum("dr_sum") - F.sum("cr_sum")) / cal_days).alias("factor3"),
    )


def float_factors(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Float purchase interval and float purchased per day.

    Over days holding float rows: span = last day - first day. ``interval`` is
    span / number of float rows before the last day (0 when none and span > 0);
    ``per_day`` is the float credit before the last day / span. Both are null
    when all float rows share one day; accounts without float rows get nulls.
    """
    keys = keys or ACCOUNT
    floats = daily.where(F.col("float_n") > 0)
    span = F.datediff(F.max("day"), F.min("day"))
    before_n = F.sum("float_n") - F.max_by("float_n", "day")
    before_cr = F.sum("float_cr_sum") - F.max_by("float_cr_sum", "day")
    agg = floats.groupBy(*keys).agg(
        F.when(span == 0, F.lit(None).cast("double"))
        .when(before_n == 0, F.lit(0.0))
        .otherwise(span / before_n)
        .alias("interval"),
        F.when(span == 0, F.lit(None).cast("double"))
        .otherwise(_d(before_cr) / span)
        .alias("per_day"),
    )
    return daily.select(*keys).distinct().join(agg, keys, "left")
