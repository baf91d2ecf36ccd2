"""Classes of linked nodes, and which nodes of a group to compare, without pairing all with all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import written


def central_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of each member of a group with the group's most central one.

    ``members`` has one row (key, node) for each node of a group.  A node is the more central the more others its groups
    hold in all: among edited copies of one text, that text or the least edited copy.  Since most copies are closer to it
    than to each other, linking them to it joins them, with one pair a member.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = members.join(sizes, "key")
    reach = members.groupBy("node").agg(F.sum("size").alias("reach"))
    members = members.join(reach, "node")
    hubs = members.groupBy("key").agg(F.max(F.struct("reach", "node")).alias("hub")).select("key", F.col("hub.node").alias("hub"))
    pairs = members.select("key", "node").join(hubs, "key").where("node <> hub")
    return pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def mixed_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(node, root) of the nodes in groups of (key, node) that hold several classes and pairs not yet compared.

    A node without a root is a class by itself.  The two nodes of a pair have been compared by ``central_pairs``.
    """
    rooted = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rooted.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("size"))
    mixed = mixed.where("least < most and size > 2").select("key")
    return rooted.join(mixed, "key", "left_semi").select("node", "root").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link (a, b): all nodes that links connect share the smallest node as root.

    Each step points nodes to the smallest root among their neighbours and then to that root's own root, so the
    number of steps grows with the logarithm of the longest chain.  Every step is a written table.
    """
    both = written(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    roots = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")), "roots")
    while True:
        lowest = both.join(roots, both["b"] == roots["node"]).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near_root"))
        moved = roots.join(lowest, "node").select("node", F.col("root").alias("old"), F.least("root", "near_root").alias("next"))
        jumps = roots.select(F.col("node").alias("next"), F.col("root").alias("next_root"))
        step = written(moved.join(jumps, "next", "left").select("node", "old", F.least("next", "next_root").alias("root")), "roots")
        roots = step.select("node", "root")
        if step.where("old <> root").isEmpty():
            return roots
