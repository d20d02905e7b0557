"""Joins between events, availability and attractions, and key-hygiene checks.

Join strategy is left to Catalyst and adaptive execution: a side that turns out
small at run time is broadcast from its measured size, and a skewed key on the
streamed side is split by the skew-join rule. Ids are compared exactly; letter
case is never folded on a join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from .latest import ATTRACTIONS_CURRENT_SQL, EVENTS_CURRENT_SQL
from .records import FLAT_ATTRACTIONS_SQL, FLAT_EVENTS_SQL

INVENTORY_COLUMNS = ["status", "resaleStatus"]


def join_event_inventory(flat_events: DataFrame, availability: DataFrame,
                         columns: list[str] | None = None) -> DataFrame:
    """Event records joined to the availability rows of their own run.

    Inner join on ``event_id = eventId`` and equal ``run_id``; NULL keys never
    match and repeated keys on either side multiply. ``columns`` picks the event
    columns kept (all by default); ``status`` and ``resaleStatus`` are appended.
    """
    cols = columns or flat_events.columns
    inv = availability.select(F.col("eventId").alias("event_id"), "run_id", *INVENTORY_COLUMNS)
    return flat_events.join(inv, ["event_id", "run_id"], "inner").select(*cols, *INVENTORY_COLUMNS)


def semi_join_inventory(availability: DataFrame, flat_events: DataFrame) -> DataFrame:
    """Availability rows whose event appears among the saved records of the same run.

    Each kept row appears as often as in the input, however many records match.
    """
    keys = flat_events.select(F.col("event_id").alias("eventId"), "run_id")
    return availability.join(keys, ["eventId", "run_id"], "left_semi").select(*availability.columns)


def event_attraction_pairs(current_events: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct ``(event_id, attraction_id)`` pairs of the given events; NULL ids dropped."""
    return current_events.select(
        "event_id", *(extra or []), F.explode(F.array_distinct("event_attraction_ids")).alias("attraction_id")
    ).where(F.col("attraction_id").isNotNull())


def join_event_attractions(current_events: DataFrame, current_attractions: DataFrame) -> DataFrame:
    """One row per event and attraction it lists that an attraction record describes."""
    pairs = event_attraction_pairs(current_events, ["event_name"])
    names = current_attractions.select("attraction_id", "attraction_name")
    return pairs.join(names, "attraction_id", "inner") \
        .select("event_id", "event_name", "attraction_id", "attraction_name")


def dangling_attraction_ids(flat_events: DataFrame, flat_attractions: DataFrame) -> DataFrame:
    """Attraction ids events name that no attraction record has, with a case-only flag."""
    named = flat_events.select("event_id", F.explode("event_attraction_ids").alias("attraction_id")) \
        .where(F.col("attraction_id").isNotNull())
    counts = named.groupBy("attraction_id").agg(F.countDistinct("event_id").alias("events"))
    known = flat_attractions.select("attraction_id").where(F.col("attraction_id").isNotNull()).distinct()
    folded = known.select(F.lower("attraction_id").alias("_folded")).distinct() \
        .withColumn("_hit", F.lit(True))
    return counts.join(known, "attraction_id", "left_anti") \
        .join(folded, F.lower(F.col("attraction_id")) == F.col("_folded"), "left") \
        .select("attraction_id", "events", F.coalesce("_hit", F.lit(False)).alias("case_match"))


def events_missing_availability(flat_events: DataFrame, availability: DataFrame) -> DataFrame:
    """Saved events that no availability lookup, in any run, returned."""
    per_event = flat_events.where(F.col("event_id").isNotNull()).groupBy("event_id") \
        .agg(F.count(F.lit(1)).alias("records"), F.max("run_id").alias("last_run"))
    seen = availability.select(F.col("eventId").alias("event_id")).distinct()
    return per_event.join(seen, "event_id", "left_anti")


def lookup_coverage(flat_events: DataFrame, availability: DataFrame) -> DataFrame:
    """Per run, how many searched events the availability lookup answered.

    ``searched``: distinct event ids of the run's records; ``answered``: those with
    at least one availability row of the same run; ``missing``: the rest;
    ``orphans``: distinct availability ids of the run that match no searched
    event; ``coverage``: answered / searched (NULL without searched events). Both
    sides are reduced to distinct (run, id) before they meet.
    """
    searched = flat_events.where(F.col("event_id").isNotNull()) \
        .select("run_id", "event_id").distinct().withColumn("_s", F.lit(True))
    answered = availability.where(F.col("eventId").isNotNull()) \
        .select("run_id", F.col("eventId").alias("event_id")).distinct().withColumn("_a", F.lit(True))
    both = searched.join(answered, ["run_id", "event_id"], "full_outer")
    s, a = F.col("_s").isNotNull(), F.col("_a").isNotNull()
    counts = both.groupBy("run_id").agg(
        F.count(F.when(s, 1)).alias("searched"), F.count(F.when(s & a, 1)).alias("answered"),
        F.count(F.when(s & ~a, 1)).alias("missing"), F.count(F.when(~s & a, 1)).alias("orphans"))
    return counts.withColumn("coverage", F.when(F.col("searched") > 0, F.col("answered") / F.col("searched")))


def orphan_availability(availability: DataFrame, flat_events: DataFrame) -> DataFrame:
    """Availability ids that match no saved event, flagging case-only matches."""
    per_id = availability.groupBy("eventId").agg(F.count(F.lit(1)).alias("n_rows"))
    known = flat_events.select(F.col("event_id").alias("eventId")).where(F.col("eventId").isNotNull()).distinct()
    folded = known.select(F.lower("eventId").alias("_folded")).distinct().withColumn("_hit", F.lit(True))
    return per_id.join(known, "eventId", "left_anti") \
        .join(folded, F.lower(F.col("eventId")) == F.col("_folded"), "left") \
        .select("eventId", "n_rows", F.coalesce("_hit", F.lit(False)).alias("case_only_match"))


def case_collisions(ids: DataFrame, kind: str) -> DataFrame:
    """Distinct ids (column ``id``) that share a lower-cased form with another id."""
    distinct_ids = ids.where(F.col("id").isNotNull()).distinct().withColumn("folded", F.lower("id"))
    groups = distinct_ids.groupBy("folded").agg(F.count(F.lit(1)).alias("group_size")) \
        .where(F.col("group_size") >= 2)
    return distinct_ids.join(groups, "folded").select(F.lit(kind).alias("kind"), "id", "folded", "group_size")


def case_collision_ids(flat_events: DataFrame, availability: DataFrame,
                       flat_attractions: DataFrame) -> DataFrame:
    """Event and attraction ids that collide once letter case is ignored."""
    event_ids = flat_events.select(F.col("event_id").alias("id")) \
        .unionByName(availability.select(F.col("eventId").alias("id")))
    attraction_ids = flat_attractions.select(F.col("attraction_id").alias("id")) \
        .unionByName(flat_events.select(F.explode("event_attraction_ids").alias("id")))
    return case_collisions(event_ids, "event").unionByName(case_collisions(attraction_ids, "attraction"))


# Reference SQL (DuckDB).
LOOKUP_COVERAGE_SQL = f"""
WITH s AS (SELECT DISTINCT run_id, event_id FROM ({FLAT_EVENTS_SQL}) WHERE event_id IS NOT NULL),
  a AS (SELECT DISTINCT run_id, eventId AS event_id FROM availability WHERE eventId IS NOT NULL),
  b AS (SELECT coalesce(s.run_id, a.run_id) AS run_id, s.event_id IS NOT NULL AS _s, a.event_id IS NOT NULL AS _a
        FROM s FULL OUTER JOIN a ON s.run_id = a.run_id AND s.event_id = a.event_id)
SELECT run_id, count(*) FILTER (WHERE _s) AS searched, count(*) FILTER (WHERE _s AND _a) AS answered,
  count(*) FILTER (WHERE _s AND NOT _a) AS missing, count(*) FILTER (WHERE _a AND NOT _s) AS orphans,
  CASE WHEN count(*) FILTER (WHERE _s) > 0
       THEN (count(*) FILTER (WHERE _s AND _a)) / (count(*) FILTER (WHERE _s)) END AS coverage
FROM b GROUP BY run_id
"""

JOIN_EVENT_INVENTORY_SQL = f"""
SELECT f.page_id, f.pos, f.run_id, f.event_id, f.event_name, f.trans_min, f.trans_max, f.event_date,
  a.status, a.resaleStatus
FROM ({FLAT_EVENTS_SQL}) f JOIN availability a ON f.event_id = a.eventId AND f.run_id = a.run_id
"""

SEMI_JOIN_INVENTORY_SQL = f"""
SELECT a.* FROM availability a
WHERE EXISTS (SELECT 1 FROM ({FLAT_EVENTS_SQL}) f WHERE f.event_id = a.eventId AND f.run_id = a.run_id)
"""

JOIN_EVENT_ATTRACTIONS_SQL = f"""
WITH p AS (SELECT DISTINCT event_id, event_name, unnest(event_attraction_ids) AS attraction_id
           FROM ({EVENTS_CURRENT_SQL}))
SELECT p.event_id, p.event_name, p.attraction_id, c.attraction_name
FROM p JOIN ({ATTRACTIONS_CURRENT_SQL}) c ON p.attraction_id = c.attraction_id
"""

DANGLING_ATTRACTION_IDS_SQL = f"""
WITH named AS (SELECT event_id, unnest(event_attraction_ids) AS attraction_id FROM ({FLAT_EVENTS_SQL})),
  known AS (SELECT DISTINCT attraction_id FROM ({FLAT_ATTRACTIONS_SQL}) WHERE attraction_id IS NOT NULL)
SELECT attraction_id, count(DISTINCT event_id) AS events,
  EXISTS (SELECT 1 FROM known k WHERE lower(k.attraction_id) = lower(n.attraction_id)) AS case_match
FROM named n WHERE attraction_id IS NOT NULL AND attraction_id NOT IN (SELECT attraction_id FROM known)
GROUP BY attraction_id
"""

EVENTS_MISSING_AVAILABILITY_SQL = f"""
SELECT event_id, count(*) AS records, max(run_id) AS last_run FROM ({FLAT_EVENTS_SQL})
WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT eventId FROM availability)
GROUP BY event_id
"""

ORPHAN_AVAILABILITY_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id FROM ({FLAT_EVENTS_SQL}) WHERE event_id IS NOT NULL)
SELECT eventId, count(*) AS n_rows,
  EXISTS (SELECT 1 FROM ev WHERE lower(ev.event_id) = lower(a.eventId)) AS case_only_match
FROM availability a WHERE eventId NOT IN (SELECT event_id FROM ev)
GROUP BY eventId
"""

CASE_COLLISION_IDS_SQL = f"""
WITH f AS ({FLAT_EVENTS_SQL}),
  ids AS (
    SELECT DISTINCT 'event' AS kind, event_id AS id FROM f
    UNION SELECT 'event', eventId FROM availability
    UNION SELECT 'attraction', attraction_id FROM ({FLAT_ATTRACTIONS_SQL})
    UNION SELECT 'attraction', unnest(event_attraction_ids) FROM f),
  g AS (SELECT kind, id, lower(id) AS folded, count(*) OVER (PARTITION BY kind, lower(id)) AS group_size
        FROM ids WHERE id IS NOT NULL)
SELECT kind, id, folded, group_size FROM g WHERE group_size >= 2
"""
