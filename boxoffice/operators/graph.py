"""Attraction line-ups: which acts share bills, and clusters of connected acts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import enable_checkpoints
from .components import connected_components
from .joins import event_attraction_pairs
from .latest import EVENTS_CURRENT_SQL


def lineup_pairs(current_events: DataFrame) -> DataFrame:
    """For every two attractions listed together: the number of distinct events listing both.

    Each event's distinct, sorted ids yield their pairs with ``a < b``; the output
    is that co-occurrence count, so its size is the number of pairs that occur.
    """
    ids = F.array_sort(F.array_distinct(F.filter("event_attraction_ids", lambda x: x.isNotNull())))
    ev = current_events.select("event_id", ids.alias("ids"))
    pairs = F.flatten(F.transform(
        "ids", lambda a, i: F.transform(F.slice("ids", i + 2, F.greatest(F.size("ids") - i - 1, F.lit(0))),
                                        lambda b: F.struct(a.alias("attraction_a"), b.alias("attraction_b")))))
    return ev.where(F.size("ids") >= 2).select("event_id", F.explode(pairs).alias("p")) \
        .groupBy(F.col("p.attraction_a").alias("attraction_a"), F.col("p.attraction_b").alias("attraction_b")) \
        .agg(F.count(F.lit(1)).alias("shared_events"))


def lineup_components(current_events: DataFrame) -> DataFrame:
    """Connected groups of attractions linked through events that list them together.

    Each event links its attractions to the least of them, one link per attraction
    rather than one per pair. ``component`` is the least id of the group; an
    attraction that shares no event forms a group of its own.
    """
    enable_checkpoints(current_events.sparkSession)
    listed = event_attraction_pairs(current_events).select("event_id", F.col("attraction_id").alias("node"))
    least = listed.groupBy("event_id").agg(F.min("node").alias("least"))
    groups = connected_components(listed.join(least, "event_id"), "node", "least")
    labels = listed.select("node").distinct().join(groups, "node", "left") \
        .select(F.col("node").alias("attraction_id"), F.coalesce("component", "node").alias("component")) \
        .checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("attraction_id", "component", "component_size")


# Reference SQL (DuckDB).
LINEUP_PAIRS_SQL = f"""
WITH p AS (SELECT DISTINCT event_id, unnest(event_attraction_ids) AS a FROM ({EVENTS_CURRENT_SQL}))
SELECT x.a AS attraction_a, y.a AS attraction_b, count(*) AS shared_events
FROM p x JOIN p y ON x.event_id = y.event_id AND x.a < y.a
WHERE x.a IS NOT NULL AND y.a IS NOT NULL GROUP BY x.a, y.a
"""
