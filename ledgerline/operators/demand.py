"""Float demand of the next month, forecast for every account.

An account's past months are summed up in a few figures: last month, and the
means of the last three, the last six and all months. How much each says
about the following month is learnt from all accounts together by least
squares. The sums for that are taken month by month on the cluster, so only a
small table of sums reaches the driver, and a forecast for a month uses the
sums of earlier months alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.window import distinct_refs
from ledgerline.sources.tables import ACCOUNT

HELD_OUT = 3  # last months of the ledger that are forecast as well, to show the error
INPUTS = ["one", "last_month", "three_months", "six_months", "all_months"]


def monthly_demand(ledger: DataFrame) -> DataFrame:
    """Float bought by each account in every month from its first row to the month after the ledger's last.

    ``demand`` is 0 in months without purchases and null in the month after the ledger.
    """
    rows = distinct_refs(ledger.select("ref_id", "txn_date", "cr_amt", "is_float", *ACCOUNT))
    bought = rows.groupBy(*ACCOUNT, F.trunc("txn_date", "month").alias("month")).agg(F.sum(F.when(F.col("is_float"), F.col("cr_amt"))).alias("bought"))
    latest = ledger.agg(F.trunc(F.max("txn_date"), "month")).first()[0]
    spans = bought.groupBy(*ACCOUNT).agg(F.min("month").alias("first")).withColumn("latest", F.lit(latest).cast("date"))
    months = spans.select(*ACCOUNT, "latest", F.explode(F.expr("sequence(first, add_months(latest, 1), interval 1 month)")).alias("month"))
    known = F.when(F.col("month") <= F.col("latest"), F.coalesce("bought", F.lit(0)))
    return months.join(bought, [*ACCOUNT, "month"], "left").select(*ACCOUNT, "month", "latest", known.cast("decimal(30,4)").alias("demand"))


def with_history(months: DataFrame) -> DataFrame:
    """Add ``INPUTS`` for every month that has an earlier one. A window holds the months of one account."""
    before = Window.partitionBy(*ACCOUNT).orderBy("month")
    past = lambda n: F.avg(F.col("demand").cast("double")).over(before.rowsBetween(-n if n else Window.unboundedPreceding, -1))
    return months.select("*", F.lit(1.0).alias("one"), past(1).alias("last_month"), past(3).alias("three_months"), past(6).alias("six_months"), past(0).alias("all_months")).where("last_month IS NOT NULL")


def fit(history: DataFrame) -> dict:
    """For each month the weights of ``INPUTS`` learnt from all months before it.

    Without earlier months to learn from, last month's demand is the forecast.
    """
    pairs = [(i, j) for i in range(len(INPUTS)) for j in range(i, len(INPUTS))]
    target = F.col("demand").cast("double")
    sums = [F.sum(F.col(INPUTS[i]) * F.col(INPUTS[j])).alias(f"x{i}{j}") for i, j in pairs]
    per_month = history.groupBy("month").agg(*sums, *[F.sum(F.col(x) * target).alias(f"y{i}") for i, x in enumerate(INPUTS)]).orderBy("month").collect()
    squares, products, weights = np.zeros((len(INPUTS),) * 2), np.zeros(len(INPUTS)), {}
    for row in per_month:  # one row a month
        if squares[0, 0]:
            scale = np.sqrt(np.maximum(np.diag(squares), 1e-300))
            damped = squares / np.outer(scale, scale) + 1e-4 * np.eye(len(INPUTS))  # the inputs are much alike
            weights[row["month"]] = (np.linalg.solve(damped, products / scale) / scale).tolist()
        else:
            weights[row["month"]] = [float(x == "last_month") for x in INPUTS]
        for i, j in pairs:
            squares[i, j] = squares[j, i] = squares[i, j] + row[f"x{i}{j}"]
        products += [row[f"y{i}"] or 0.0 for i in range(len(INPUTS))]
    return weights


def forecast_float_demand(ledger: DataFrame, held_out: int = HELD_OUT) -> DataFrame:
    """A row for every account known before the month, for the last ``held_out`` months of the ledger and the one after.

    Returns the account, ``month``, ``forecast`` (never negative) and
    ``actual`` (null for the month after the ledger). Later rows never change
    a forecast.
    """
    history = with_history(monthly_demand(ledger))
    wanted = history.where(F.col("month") > F.add_months("latest", -held_out))
    weights = fit(history)
    if not weights:
        return wanted.select(*ACCOUNT, "month", F.lit(0.0).alias("forecast"), F.col("demand").alias("actual"))
    table = ledger.sparkSession.createDataFrame(list(weights.items()), "month date, weights array<double>")
    forecast = sum((F.col(x) * F.get("weights", F.lit(i)) for i, x in enumerate(INPUTS)), F.lit(0.0))
    return wanted.join(F.broadcast(table), "month").select(*ACCOUNT, "month", F.greatest(forecast, F.lit(0.0)).alias("forecast"), F.col("demand").alias("actual"))
