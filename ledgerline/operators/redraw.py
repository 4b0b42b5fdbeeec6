"""Score bands redrawn from how accounts are spread today."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.bands import FACTOR
from ledgerline.operators.sequence import running_total_before


def redraw_bands(values: DataFrame, bands: DataFrame) -> DataFrame:
    """As many bands as each model factor has, each holding about as many of ``values``.

    ``values`` has the model, ``csf_type`` and an account's ``value``; nulls
    are left out. Bands are half-open, the first and last without an outer
    limit, so every value lies in exactly one. A band whose limits would be
    equal is left out; the rest keep their ``band_no`` (from 1). Scores
    (``normal_value``) are those of the old bands in order of value. Limits
    are exact: equal values are counted first, and counts then summed over
    stretches of the value range.
    """
    counts = values.where(F.col("value").isNotNull()).groupBy(*FACTOR, "value").agg(F.count("*").alias("n"))
    stretch = F.floor(F.signum("value") * F.log2(F.abs("value") * 1000 + 1) * 64)  # about 1 % wide each
    counts = running_total_before(counts, FACTOR, [F.col("value")], stretch, "asc", "n", "below")
    old = bands.select(*FACTOR, "value_from", "band_no", "normal_value").distinct().groupBy(*FACTOR).agg(
        F.sort_array(F.collect_list(F.struct("value_from", "band_no", "normal_value"))).alias("old")
    )
    sizes = counts.groupBy(*FACTOR).agg(F.sum("n").alias("total")).join(old, FACTOR).withColumn("bands", F.size("old"))

    place = lambda i: F.floor(i * F.col("total") / F.col("bands"))  # values below limit i, but for ties
    here = lambda i: (i < F.col("bands")) & (place(i) >= F.col("below")) & (place(i) < F.col("below") + F.col("n"))
    limits = counts.join(sizes, FACTOR).select(*FACTOR, "value", "below", F.explode(F.filter(F.sequence(F.lit(1), "bands"), here)).alias("i"))
    limits = limits.groupBy(*FACTOR).agg(F.sort_array(F.collect_list(F.struct("i", "value", "below"))).alias("limits"))

    i = F.col("band_no")
    low, high = F.get("limits", i - 2), F.get("limits", i - 1)
    drawn = sizes.join(limits, FACTOR, "left").withColumn("band_no", F.explode(F.sequence(F.lit(1), "bands")))
    accounts = F.coalesce(high["below"], F.col("total")) - F.coalesce(low["below"], F.lit(0))
    return drawn.select(
        "country_code", "cs_model_code", "csf_type", "band_no", low["value"].alias("value_from"), high["value"].alias("value_to"),
        F.get("old", i - 1)["normal_value"].alias("normal_value"), accounts.cast("long").alias("accounts"),
    ).where("value_from IS NULL OR value_to IS NULL OR value_from < value_to")
