"""Reports that bring events, attractions and availability together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import stored
from .phrases import find_phrases
from .latest import ATTRACTIONS_CURRENT_SQL, EVENTS_CURRENT_SQL
from .availability import LATEST_AVAILABILITY_SQL
from .ordering import with_last_known
from .records import FLAT_EVENTS_SQL

# Ticket status and the report column that counts its events; all else counts as unknown.
TICKET_COLUMNS = {"TICKETS_AVAILABLE": "available", "FEW_TICKETS_LEFT": "scarce", "TICKETS_NOT_AVAILABLE": "gone"}


def attraction_report(attractions: DataFrame, events: DataFrame, availability: DataFrame) -> DataFrame:
    """One row per attraction with its shows, their dates and prices, and how many still have tickets.

    Takes current attractions and events and the latest availability. An event counts
    once for an attraction however often it lists it; attractions without events stay.
    Shows are summed per attraction before the names are joined, so an attraction on
    very many bills is no hot key.
    """
    shows = events.select("event_id", "event_date", "trans_min", "trans_max",
                          F.explode(F.array_distinct("event_attraction_ids")).alias("attraction_id"))
    status = availability.select(F.col("eventId").alias("event_id"), "status")
    counts = [F.count(F.when(F.col("status") == s, F.lit(1))).alias(c) for s, c in TICKET_COLUMNS.items()]
    known = F.coalesce(F.col("status").isin(list(TICKET_COLUMNS)), F.lit(False))
    sums = shows.join(status, "event_id", "left").groupBy("attraction_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"),
        F.min("trans_min").alias("lowest_price"), F.max("trans_max").alias("highest_price"),
        *counts, F.count(F.when(~known, F.lit(1))).alias("unknown"))
    numbers = ["events", *TICKET_COLUMNS.values(), "unknown"]
    return attractions.select("attraction_id", "attraction_name", "attraction_genre") \
        .join(sums, "attraction_id", "left").fillna(0, numbers) \
        .select("attraction_id", "attraction_name", "attraction_genre", *sums.columns[1:])


def price_when_checked(availability: DataFrame, flat_events: DataFrame) -> DataFrame:
    """Every availability row with the event's prices in force when it was checked.

    The prices are those of the newest event record fetched by then, NULL where it has
    none; ``priced_at`` is when it was fetched. Both tables are laid on one time line
    per event, so an event with a large share of the rows is split over many tasks.
    """
    prices = flat_events.where(F.col("event_id").isNotNull()).select(
        F.col("event_id").alias("eventId"), F.col("fetched_at").alias("_at"), F.lit(0).alias("_check"), "page_id",
        (-F.col("pos")).alias("_place"), F.struct("trans_min", "trans_max", F.col("fetched_at").alias("priced_at")).alias("_price"))
    checks = availability.withColumn("_at", F.col("checked_at")).withColumn("_check", F.lit(1))
    line = checks.unionByName(prices, allowMissingColumns=True)
    found = with_last_known(line, ["eventId"], ["_at", "_check", "page_id", "_place"], "_price", "_known")
    return found.where(F.col("_check") == 1).select(*availability.columns, "_known.*")


def plain_name(name: Column) -> Column:
    """A name in lower case, with single spaces and none around it."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def attraction_mentions(current_events: DataFrame, current_attractions: DataFrame) -> DataFrame:
    """Attraction names that event names hold as whole words: ``event_id, mention, attractions, linked``.

    ``attractions`` counts those that bear the name, and ``linked`` tells whether the
    event's own list has one of them. Letter case and extra white space do not matter.
    """
    events = stored(current_events.select("event_id", plain_name(F.col("event_name")).alias("text"), "event_attraction_ids"), "event-names")
    names = stored(current_attractions.select("attraction_id", plain_name(F.col("attraction_name")).alias("phrase"))
                   .where(F.col("phrase").rlike(r"[\p{L}\p{N}]")), "attraction-names")
    # Many attractions may bear one name, so events meet names, not every bearer of them.
    said = events.join(find_phrases(events, names, whole=True), "text").select("event_id", "phrase", F.lit(False).alias("listed"))
    listed = events.select("event_id", F.explode("event_attraction_ids").alias("attraction_id")).join(names, "attraction_id") \
        .select("event_id", "phrase", F.lit(True).alias("listed"))
    mentions = said.union(listed).groupBy("event_id", "phrase") \
        .agg(F.bool_or("listed").alias("linked"), F.bool_or(~F.col("listed")).alias("said")).where("said")
    bearers = names.groupBy("phrase").agg(F.count_distinct("attraction_id").alias("attractions"))
    return mentions.join(bearers, "phrase").select("event_id", F.col("phrase").alias("mention"), "attractions", "linked")


def search_alerts(event_pages: DataFrame, flat_events: DataFrame) -> DataFrame:
    """Per saved search keyword and event that it matches, the first matching record: ``keyword, event_id, first_seen, event_name``.

    A keyword counts for all runs, whatever its letter case and outer white space; a
    blank one matches every record, as it does in a search.
    """
    keywords = event_pages.select(F.lower(F.regexp_replace("keyword", r"(?U)^\s+|\s+$", "")).alias("phrase"))
    first = flat_events.where("event_id is not null").groupBy("event_id", "event_name") \
        .agg(F.min(F.struct("fetched_at", "page_id", "pos")).alias("at")) \
        .withColumn("text", F.lower(F.coalesce("event_name", F.lit(""))))
    return first.join(find_phrases(first, keywords), "text").groupBy(F.col("phrase").alias("keyword"), "event_id") \
        .agg(F.min_by(F.struct(F.col("at.fetched_at").alias("first_seen"), "event_name"), "at").alias("first")) \
        .select("keyword", "event_id", "first.first_seen", "first.event_name")


# Reference SQL (DuckDB).
ATTRACTION_REPORT_SQL = f"""
WITH shows AS (SELECT DISTINCT event_id, event_date, trans_min, trans_max, unnest(event_attraction_ids) AS attraction_id
               FROM ({EVENTS_CURRENT_SQL})),
s AS (SELECT shows.*, coalesce(l.status, '') AS status
      FROM shows LEFT JOIN ({LATEST_AVAILABILITY_SQL}) l ON l.eventId = shows.event_id)
SELECT a.attraction_id, any_value(attraction_name) AS attraction_name, any_value(attraction_genre) AS attraction_genre,
  count(event_id) AS events, min(event_date) AS first_date, max(event_date) AS last_date,
  min(trans_min) AS lowest_price, max(trans_max) AS highest_price,
  count(*) FILTER (status = 'TICKETS_AVAILABLE') AS available, count(*) FILTER (status = 'FEW_TICKETS_LEFT') AS scarce,
  count(*) FILTER (status = 'TICKETS_NOT_AVAILABLE') AS gone,
  count(event_id) FILTER (status NOT IN ('TICKETS_AVAILABLE', 'FEW_TICKETS_LEFT', 'TICKETS_NOT_AVAILABLE')) AS unknown
FROM ({ATTRACTIONS_CURRENT_SQL}) a LEFT JOIN s ON s.attraction_id = a.attraction_id GROUP BY a.attraction_id
"""

PRICE_WHEN_CHECKED_SQL = f"""
WITH a AS (SELECT *, row_number() OVER () AS _n FROM availability)
SELECT eventId, status, resaleStatus, a.run_id, checked_at, trans_min, trans_max, fetched_at AS priced_at
FROM a LEFT JOIN ({FLAT_EVENTS_SQL}) f ON f.event_id = a.eventId AND f.fetched_at <= a.checked_at
QUALIFY row_number() OVER (PARTITION BY _n ORDER BY fetched_at DESC NULLS LAST, page_id DESC, pos) = 1
"""
