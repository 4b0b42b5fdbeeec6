"""How long agents take to pay out as much as a float purchase brought in.

Each account's payments form a running total over time. A purchase is paid
out once the total has grown by its amount, so the search is for the first
moment at which the total reaches a target. Day ends narrow it to one day;
only that day's moments are then put in order, so a busy account's purchases
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.sequence import running_total_before
from ledgerline.operators.window import distinct_refs
from ledgerline.sources.tables import ACCOUNT


def float_turnover(ledger: DataFrame) -> DataFrame:
    """A row for each float purchase: ``ref_id``, the account, ``bought_at``,
    ``amount`` and ``paid_out_at``, the first time by which payments after the
    purchase add up to its amount (null if they never do).

    Payments at the very time of the purchase don't count, negative ones count
    as 0, and one payment may count for several purchases.
    """
    rows = distinct_refs(ledger.select("ref_id", *ACCOUNT, "txn_date", "cr_amt", "dr_amt", "is_float"))
    day = F.to_date("txn_date").alias("day")
    moments = rows.groupBy(*ACCOUNT, "txn_date").agg(F.sum(F.greatest("dr_amt", F.lit(0))).alias("paid"))
    totals = running_total_before(moments, ACCOUNT, [F.col("txn_date")], F.to_date("txn_date"), "asc", "paid", "before").select(
        *ACCOUNT, "txn_date", "paid", (F.col("before") + F.col("paid")).cast("decimal(38,4)").alias("total")
    )
    bought = rows.where(F.col("is_float") & (F.col("cr_amt") > 0)).select("ref_id", *ACCOUNT, "txn_date", F.col("cr_amt").alias("amount"))
    bought = bought.join(totals, [*ACCOUNT, "txn_date"]).select(
        "ref_id", *ACCOUNT, F.col("txn_date").alias("bought_at"), "amount", (F.col("total") + F.col("amount")).cast("decimal(38,4)").alias("total")
    )
    day_ends = totals.groupBy(*ACCOUNT, day).agg(F.max("total").alias("total"))
    ends = day_ends.groupBy(*ACCOUNT).agg(F.sort_array(F.collect_list(F.struct("total", "day"))).alias("ends"))  # an entry a calendar day at most
    reached = F.get(F.filter("ends", lambda end: end["total"] >= F.col("total")), F.lit(0))["day"]
    targets = bought.join(ends, ACCOUNT).select(*bought.columns, reached.alias("day"))

    payments = totals.where("paid > 0").select(*ACCOUNT, day, "total", F.col("txn_date").alias("paid_at"))
    never = F.when(F.col("day").isNull(), F.col("ref_id"))  # such purchases need no company
    later_first = Window.partitionBy(*ACCOUNT, "day", never).orderBy(F.desc("total"), F.col("paid_at").isNull())
    found = targets.unionByName(payments, allowMissingColumns=True).withColumn("paid_out_at", F.last("paid_at", ignorenulls=True).over(later_first.rowsBetween(Window.unboundedPreceding, 0)))
    return found.where(F.col("ref_id").isNotNull()).select("ref_id", *ACCOUNT, "bought_at", "amount", "paid_out_at")
