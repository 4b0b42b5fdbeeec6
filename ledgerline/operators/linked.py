"""Groups of numbers that transfers connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``links`` (``a``, ``b``).

    Links are rewritten until each node hangs on its root alone: first every
    node's larger neighbours, then every node with its smaller neighbours,
    move to the smallest one around. Their number never grows, and long
    chains shrink by half or more each time. Nodes linked with no other are
    their own root.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").distinct().checkpoint()
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    state = None
    while True:
        both = edges.union(edges.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("lowest"))
        larger = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.least("node", "lowest").alias("low")).distinct()
        lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
        smaller = larger.join(lowest, "node").where("low != lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        edges = smaller.union(lowest.select("node", F.col("lowest").alias("low"))).distinct().checkpoint()
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(edges, "node", "left").select("node", F.coalesce("low", "node").alias("root"))


def group_linked_agents(transfers: DataFrame, agents: DataFrame) -> DataFrame:
    """Groups of numbers that ``transfers`` (``sender``, ``receiver``) connect, whatever their direction.

    One row for each ``number``: ``group_id`` (the group's smallest number, as
    text), ``numbers`` (how many the group has) and ``agents`` (how many of
    them, without the country's three digits, are an ``acc_number`` of
    ``agents``).
    """
    known = agents.select(F.trim("acc_number").alias("account")).distinct().withColumn("agent", F.lit(1))
    groups = connected_groups(transfers.select(F.col("sender").alias("a"), F.col("receiver").alias("b")))
    groups = groups.withColumn("account", F.substring("node", 4, 1 << 20)).join(known, "account", "left")
    sizes = groups.groupBy("root").agg(F.count("*").alias("numbers"), F.count("agent").alias("agents"))
    return groups.join(sizes, "root").select(F.col("node").alias("number"), F.col("root").alias("group_id"), "numbers", "agents")
