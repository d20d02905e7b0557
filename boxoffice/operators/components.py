"""Connected components of a link table, in few rounds even on long chains.

The links are rewritten until every node points straight at the least node of
its group. Each round makes two moves, both a grouped minimum joined back to
the links: a node hands its larger neighbours the least node it knows, then
points itself and its smaller neighbours at the least of them. Long chains halve
with every round, so the number of rounds grows with the logarithm of their
length, and the links never outgrow the table that came in by more than its nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import enable_checkpoints


def _hand_down(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours point at the least node it can see."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) \
        .toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.join(least, "node").where(F.col("other") > F.col("node")) \
        .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _gather(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours point at the least of those neighbours."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where(F.col("low") != F.col("least")) \
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the group's least node) for every node with a link.

    ``links`` holds undirected links between columns ``a`` and ``b`` of one type;
    repeats, self-links and links with a null end add nothing. Nodes whose only
    links are self-links are absent. Each round is checkpointed, so losing an
    executor costs one round. Rounds go on until the links stay the same.
    """
    enable_checkpoints(links.sparkSession)
    links = links.where(F.col(a) != F.col(b)) \
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    mark = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == mark or now[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")) \
                .union(links.select("low", "low").distinct())
        mark = now
        links = _gather(_hand_down(links)).checkpoint()


def forest_roots(pointers: DataFrame, node: str, parent: str) -> DataFrame:
    """``node`` and its ``root`` for a table with one parent per node and no cycles.

    Every node looks up where its current target points, so the distance covered
    doubles each round; nodes that have reached their root take no further part.
    """
    enable_checkpoints(pointers.sparkSession)
    moving, done = pointers.select(F.col(node).alias("node"), F.col(parent).alias("root")).checkpoint(), None
    while True:
        known = moving if done is None else moving.union(done)
        step = moving.join(known.toDF("root", "further"), "root", "left") \
            .select("node", F.coalesce("further", "root").alias("root"), F.col("further").isNull().alias("there")).checkpoint()
        there = step.where("there").drop("there")
        done = there if done is None else done.union(there)
        moving = step.where("not there").drop("there")
        if moving.isEmpty():
            return done
