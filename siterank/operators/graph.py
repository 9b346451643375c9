"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _ends(parents: DataFrame) -> DataFrame:
    """``parents`` (node, parent) with each parent replaced by the last one that its parents lead to."""
    while True:
        higher = parents.select(F.col("node").alias("parent"), F.col("parent").alias("higher"))
        stepped = materialize(parents.join(higher, "parent", "left").select(
            "node", F.coalesce("higher", "parent").alias("parent"), F.col("higher").isNotNull().alias("moved")))
        parents = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, for every node of ``links`` (u, v).

    In each round every group joins its smallest neighbour if that is smaller
    than itself, and the links between joined groups disappear.  Every group
    with a link either joins or is joined, so few rounds are needed even for
    long chains.  Links without a partner (u = v) name single nodes.
    """
    pairs = links.select("u", "v")
    roots = materialize(pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct().withColumn("root", F.col("node")))
    between = materialize(pairs.where("u <> v").distinct())
    while not between.isEmpty():
        both = between.union(between.select("v", "u"))
        parents = _ends(both.groupBy("u").agg(F.min("v").alias("parent")).where("parent < u").select(F.col("u").alias("node"), "parent"))
        moved = parents.select(F.col("node").alias("root"), "parent")
        roots = materialize(roots.join(moved, "root", "left").select("node", F.coalesce("parent", "root").alias("root")))
        for end in ("u", "v"):
            between = between.join(parents.withColumnRenamed("node", end), end, "left").withColumn(
                end, F.coalesce("parent", end)).drop("parent")
        between = materialize(between.where("u <> v").select("u", "v").distinct())
    return roots
