"""Days that none of an account's statements covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import ACCOUNT


def uncovered_days(periods: DataFrame, days: int = 90) -> DataFrame:
    """Each unbroken stretch of days that no period of an account covers.

    ``periods`` has the account, ``first_day`` and ``last_day``. Returns the
    account, ``gap_from``, ``gap_to`` and ``in_score``: whether the gap's last
    day is among the ``days`` days that end with the account's last covered
    one. Periods may repeat, overlap or lie inside others.
    """
    longest = periods.groupBy(*ACCOUNT, "first_day").agg(F.max("last_day").alias("last_day"))  # a row a calendar day at most
    earlier = Window.partitionBy(*ACCOUNT).orderBy("first_day").rowsBetween(Window.unboundedPreceding, -1)
    known = longest.select(
        *ACCOUNT, "first_day", F.max("last_day").over(earlier).alias("covered_to"), F.max("last_day").over(Window.partitionBy(*ACCOUNT)).alias("end")
    )
    gap_to = F.date_sub("first_day", 1)
    return known.where(gap_to > F.col("covered_to")).select(
        *ACCOUNT, F.date_add("covered_to", 1).alias("gap_from"), gap_to.alias("gap_to"), (F.datediff("end", gap_to) < days).alias("in_score")
    )
