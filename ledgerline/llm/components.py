"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir, save_stage


def components(edges: DataFrame) -> DataFrame:
    """``node`` and its component's smallest node (``root``), for every node of ``edges`` (``a``, ``b``).

    Each round takes the smallest root among a node's neighbours and then that
    root's own root, so paths shorten fast; rounds end when nothing changes.
    All joins are on tables of nodes and edges; nothing gathers on the driver.
    """
    work, step = new_work_dir(edges.sparkSession, "components"), 0
    both = save_stage(edges.select("a", "b").union(edges.select("b", "a")).distinct(), f"{work}/edges")
    roots = save_stage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("root")), f"{work}/roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.col("root").alias("was"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        after = save_stage(lower.join(above, "root", "left").select("node", "was", F.least("root", "next").alias("root")), f"{work}/roots-{step}")
        step += 1
        roots = after.select("node", "root")
        if after.where("root != was").isEmpty():
            return roots
