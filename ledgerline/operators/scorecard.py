"""Account scorecards: every account's model factors, banded, with activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import bands as B
from ledgerline.operators import factors as FX
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.operators.window import distinct_refs, trailing_window
from ledgerline.sources.tables import ACCOUNT

# Factor names a model may use; N is a whole number of days. A 30-day
# commission factor is computed per calendar month.
FACTOR_NAME_PATTERN = r"^([0-9]+)_day_avg_(roi|comms|txns)$"
MONTHLY_COMMS = "monthly_comms"

SCORECARD_COLUMNS = [
    "acc_prvdr_code", "acc_number", "cs_model_code", "csf_type", "g_val", "n_val",
    "meta_txn_start_date", "meta_txn_end_date", "meta_txn_days", "meta_cal_days",
]
REJECT_COLUMNS = ["acc_prvdr_code", "acc_number", "cs_model_code", "reason"]


def factor_kind(name: Column) -> tuple[Column, Column]:
    """Parse a factor name into (kind, bucket width); unknown names give null kind."""
    days = F.expr(f"try_cast(regexp_extract(csf_type, '{FACTOR_NAME_PATTERN}', 1) AS INT)")
    suffix = F.regexp_extract(name, FACTOR_NAME_PATTERN, 2)
    known = F.regexp_like(name, F.lit(FACTOR_NAME_PATTERN)) & (days > 0)
    kind = (
        F.when(name == MONTHLY_COMMS, F.lit("monthly_comms"))
        .when(known & (suffix == "comms") & (days == 30), F.lit("monthly_comms"))
        .when(known, suffix)
    )
    return kind, F.when(kind.isNotNull(), F.coalesce(days, F.lit(30)))


def windowed_daily(ledger: DataFrame, days: int = 90) -> DataFrame:
    """Daily rollup of each account's trailing window, copies counted once."""
    cols = ["ref_id", "txn_date", "dr_amt", "cr_amt", "comms", "is_float", "balance", *ACCOUNT]
    rows = distinct_refs(trailing_window(ledger.select(*cols), days))
    return FX.daily_rollup(rows)


def model_specs(factors: DataFrame, bands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per model: the factors to compute, and the models that cannot score.

    Returns ``(specs, bad_models)``; ``specs`` has one row per model factor with
    its kind and bucket width, ``bad_models`` one row per model with a reason.
    """
    listed = B.model_factor_list(factors, bands)
    kind, n = factor_kind(F.col("csf_type"))
    specs = listed.select(*B.FACTOR, kind.alias("kind"), n.alias("n"))
    unknown = specs.where(F.col("kind").isNull()).select(*B.MODEL).distinct().withColumn(
        "reason", F.lit("unknown factor")
    )
    return specs.where(F.col("kind").isNotNull()), unknown


def account_models(assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts with exactly one model, and rejects for those with several."""
    per_account = assignments.groupBy(*ACCOUNT).agg(
        F.count_distinct("cs_model_code").alias("n_models"),
        F.min("cs_model_code").alias("cs_model_code"),
        F.min("country_code").alias("country_code"),
    )
    good = per_account.where(F.col("n_models") == 1).drop("n_models")
    bad = per_account.where(F.col("n_models") != 1).select(
        *ACCOUNT, F.lit(None).cast("string").alias("cs_model_code"), F.lit("several models").alias("reason")
    )
    return good, bad


def account_specs(assignments: DataFrame, factors: DataFrame, bands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every factor to compute for every account with one scorable model,
    and the rejected accounts with their reasons."""
    accounts, several = account_models(assignments)
    specs, unknown = model_specs(factors, bands)
    bad_models = unknown.unionByName(
        factors.select(*B.MODEL).distinct().unionByName(assignments.select(*B.MODEL).distinct())
        .distinct().join(specs.select(*B.MODEL).distinct(), B.MODEL, "left_anti")
        .withColumn("reason", F.lit("no factors or bands"))
    ).groupBy(*B.MODEL).agg(F.max("reason").alias("reason"))
    bad_small = bounded_broadcast(bad_models, factors, assignments)
    rejected = accounts.join(bad_small, B.MODEL).select(*ACCOUNT, "cs_model_code", "reason")
    good = accounts.join(bad_small.select(*B.MODEL), B.MODEL, "left_anti")
    per_account = good.join(bounded_broadcast(specs, factors), B.MODEL)
    return per_account, several.unionByName(rejected)


def banded_values(per_day: DataFrame, keys: list[str], bands: DataFrame, origin: Column | None = None) -> DataFrame:
    """``keys``, unrounded ``value`` and band score ``n_val`` of each factor, from daily rows joined to factor specs."""
    values = FX.bucket_factors(per_day, keys, origin).withColumn(
        "value", F.coalesce(F.col("value"), FX.default_value(F.col("kind")))
    )
    score = B.band_score(F.col("value"), F.col("bands")).cast("int")
    return B.attach_bands(values, bands).select(*keys, "value", score.alias("n_val"))


def factor_values(daily: DataFrame, assignments: DataFrame, factors: DataFrame, bands: DataFrame) -> DataFrame:
    """The model, ``csf_type`` and unrounded ``value`` of every account that the scorecard keeps."""
    specs, _ = account_specs(assignments, factors, bands)
    per_day = daily.join(specs.select(*ACCOUNT, *B.MODEL, "csf_type", "kind", "n"), ACCOUNT)
    return banded_values(per_day, [*ACCOUNT, *B.MODEL, "csf_type"], bands).select(*B.FACTOR, "value")


def account_scorecard(
    ledger: DataFrame,
    assignments: DataFrame,
    factors: DataFrame,
    bands: DataFrame,
    days: int = 90,
) -> tuple[DataFrame, DataFrame]:
    """Banded factors and activity for every assigned account.

    Returns ``(scorecard, rejects)``. Accounts are rejected when they have
    several models, no ledger rows, a model with no factors or no bands, or a
    model naming a factor this library does not compute.

    The plan is one pass: ledger -> trailing window -> daily rollup (at most
    one row per account and day) -> activity window -> join to the account's
    factor specs -> bucketed aggregates -> band lookup against a broadcast
    band table.
    """
    return scorecard_of_days(windowed_daily(ledger, days), assignments, factors, bands)


def scorecard_of_days(
    daily: DataFrame, assignments: DataFrame, factors: DataFrame, bands: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """``account_scorecard`` from the daily rollup of each account's trailing window."""
    specs, spec_rejects = account_specs(assignments, factors, bands)
    daily = FX.with_activity(daily)
    meta = ["meta_txn_start_date", "meta_txn_end_date", "meta_txn_days", "meta_cal_days"]
    per_day = daily.join(specs.select(*ACCOUNT, *B.MODEL, "csf_type", "kind", "n"), ACCOUNT)
    spec_keys = ACCOUNT + B.MODEL + ["csf_type"] + meta
    scorecard = banded_values(per_day, spec_keys, bands).select(
        *ACCOUNT, "cs_model_code", "csf_type", F.round(F.col("value"), 2).alias("g_val"), "n_val", *meta
    )
    active = daily.select(*ACCOUNT).distinct()
    no_rows = specs.select(*ACCOUNT, "cs_model_code").distinct().join(active, ACCOUNT, "left_anti").withColumn(
        "reason", F.lit("no ledger rows")
    )
    return scorecard, spec_rejects.unionByName(no_rows)


def factor_names(factors: DataFrame, bands: DataFrame) -> list[str]:
    """Names of the factors that the models ask for, from the small model tables."""
    return sorted(r["csf_type"] for r in model_specs(factors, bands)[0].select("csf_type").distinct().collect())


def factor_table(scorecard: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One row per scored account: each factor's gross value as a column named
    after the factor, and its band score as ``<factor>_band``, plus activity.

    ``names`` lists the factors; without it the scorecard is computed once more
    to find them.
    """
    meta = ["meta_txn_start_date", "meta_txn_end_date", "meta_txn_days", "meta_cal_days"]
    return (
        scorecard.groupBy(*ACCOUNT, "cs_model_code", *meta)
        .pivot("csf_type", names)
        .agg(F.first("g_val").alias("g"), F.first("n_val").alias("band"))
    )


def factor_records(scorecard: DataFrame) -> DataFrame:
    """Per account, its factor records as a sorted array of
    ``{csf_type, n_val, g_val}``, as sent to the final scoring step."""
    rec = F.struct("csf_type", "n_val", "g_val")
    return scorecard.groupBy(*ACCOUNT, "cs_model_code").agg(
        F.array_sort(F.collect_list(rec)).alias("factors")
    )
