"""Availability history: latest state, changes, first sell-out and status mixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .latest import latest_per_key
from .ordering import with_previous
from .records import FLAT_EVENTS_SQL

AVAILABILITY_COLUMNS = ["eventId", "status", "resaleStatus", "run_id", "checked_at"]
SOLD_OUT = "TICKETS_NOT_AVAILABLE"
SCARCE = "FEW_TICKETS_LEFT"


def availability_recency():
    """Newest record first: greatest ``checked_at`` and ``run_id``, least ``status`` and ``resaleStatus``."""
    return [F.col("checked_at").desc(), F.col("run_id").desc(), F.col("status").asc(), F.col("resaleStatus").asc()]


def latest_availability(availability: DataFrame) -> DataFrame:
    """The newest record of every event: greatest ``checked_at``, then ``run_id``,
    then least ``status`` and ``resaleStatus``. Repeated rows collapse to one."""
    return latest_per_key(availability.select(*AVAILABILITY_COLUMNS), ["eventId"], availability_recency())


def copy_differences(stored: DataFrame, returned: DataFrame) -> DataFrame:
    """Events of a run whose availability records differ between two copies: ``run_id, eventId, stored, returned``.

    Each list holds that copy's distinct records as ``status|resaleStatus``, in order.
    NULL equals NULL, and repeated records count once.
    """
    record = ["run_id", "eventId", "status", "resaleStatus"]
    both = stored.select(*record, F.lit(True).alias("here"), F.lit(False).alias("there")) \
        .union(returned.select(*record, F.lit(False), F.lit(True)))
    text = F.concat(F.coalesce("status", F.lit("")), F.lit("|"), F.coalesce("resaleStatus", F.lit("")))
    listed = lambda side: F.array_sort(F.collect_set(F.when(F.col(side), text)))
    return both.groupBy(record).agg(F.bool_or("here").alias("here"), F.bool_or("there").alias("there")) \
        .groupBy("run_id", "eventId").agg(listed("here").alias("stored"), listed("there").alias("returned"),
                                          F.bool_or(F.col("here") != F.col("there")).alias("differs")) \
        .where("differs").drop("differs")


def availability_transitions(availability: DataFrame) -> DataFrame:
    """One row for each event's first record and for every change of its two states.

    Identical rows count once; records are ordered by ``checked_at``, ``run_id``,
    ``status``, ``resaleStatus``.
    """
    rows = availability.select(*AVAILABILITY_COLUMNS).distinct()
    marked = with_previous(rows, ["eventId"], ["checked_at", "run_id", "status", "resaleStatus"],
                           ["status", "resaleStatus"])
    changed = F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.struct("status", "resaleStatus"))
    return marked.where(changed).select("eventId", "checked_at", "run_id",
                                        F.col("_prev.status").alias("prev_status"),
                                        F.col("_prev.resaleStatus").alias("prev_resale"),
                                        "status", "resaleStatus")

def sellout_first_seen(availability: DataFrame) -> DataFrame:
    """When each event was first seen sold out, in which run, and how many runs came before."""
    sold = availability.where(F.col("status") == F.lit(SOLD_OUT)).groupBy("eventId").agg(
        # Least checked_at, and among rows sharing it the greatest run_id.
        F.max(F.struct((-F.unix_micros("checked_at")).alias("t"), F.col("run_id").alias("r"))).alias("_first"))
    sold = sold.select("eventId", F.timestamp_micros(-F.col("_first.t")).alias("first_sold_out"),
                       F.col("_first.r").alias("first_run"))
    runs = availability.groupBy("eventId", "run_id").agg(F.max("checked_at").alias("_last_check"))
    before = runs.join(sold.select("eventId", "first_sold_out"), "eventId") \
        .where(F.col("_last_check") < F.col("first_sold_out")) \
        .groupBy("eventId").agg(F.count(F.lit(1)).alias("runs_before"))
    return sold.join(before, "eventId", "left").select(
        "eventId", "first_sold_out", "first_run", F.coalesce("runs_before", F.lit(0)).alias("runs_before"))


def availability_status_pairs(availability: DataFrame) -> DataFrame:
    """Rows and distinct events per run and (status, resaleStatus) combination."""
    return availability.groupBy("run_id", "status", "resaleStatus").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("eventId").alias("events"))


def genre_availability_share(flat_events: DataFrame, availability: DataFrame) -> DataFrame:
    """Per run and genre, the share of joined records whose tickets were scarce or gone.

    The counts equal those of ``join_event_inventory`` followed by a group-by, but
    both sides are first counted per (run, event), so the join sees one row per
    event and run on each side and an event with many records and lookups never
    multiplies into a product of rows.
    """
    records = flat_events.groupBy("run_id", "event_id", "event_type").agg(F.count(F.lit(1)).alias("_e"))
    looked = availability.groupBy(F.col("eventId").alias("event_id"), "run_id").agg(
        F.count(F.lit(1)).alias("_a"),
        F.count(F.when(F.col("status") == F.lit(SCARCE), 1)).alias("_s"),
        F.count(F.when(F.col("status") == F.lit(SOLD_OUT), 1)).alias("_g"))
    joined = records.join(looked, ["event_id", "run_id"], "inner")
    return joined.groupBy("run_id", "event_type").agg(
        F.sum(F.col("_e") * F.col("_a")).alias("n_rows"),
        F.sum(F.col("_e") * F.col("_s")).alias("scarce"),
        F.sum(F.col("_e") * F.col("_g")).alias("gone"),
    ).withColumn("low_share", (F.col("scarce") + F.col("gone")) / F.col("n_rows"))


# Reference SQL (DuckDB).
LATEST_AVAILABILITY_SQL = """
SELECT eventId, status, resaleStatus, run_id, checked_at FROM (
  SELECT *, row_number() OVER (PARTITION BY eventId ORDER BY checked_at DESC, run_id DESC, status, resaleStatus)
    AS _r FROM availability) WHERE _r = 1
"""

AVAILABILITY_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT eventId, status, resaleStatus, run_id, checked_at FROM availability),
  l AS (SELECT *, lag(status) OVER w AS prev_status, lag(resaleStatus) OVER w AS prev_resale,
          row_number() OVER w AS n
        FROM d WINDOW w AS (PARTITION BY eventId ORDER BY checked_at, run_id, status, resaleStatus))
SELECT eventId, checked_at, run_id, prev_status, prev_resale, status, resaleStatus FROM l
WHERE n = 1 OR prev_status IS DISTINCT FROM status OR prev_resale IS DISTINCT FROM resaleStatus
"""

SELLOUT_FIRST_SEEN_SQL = """
WITH s AS (SELECT eventId, min(checked_at) AS first_sold_out FROM availability
           WHERE status = 'TICKETS_NOT_AVAILABLE' GROUP BY eventId),
  fr AS (SELECT a.eventId, max(a.run_id) AS first_run FROM availability a JOIN s
           ON a.eventId = s.eventId AND a.checked_at = s.first_sold_out
         WHERE a.status = 'TICKETS_NOT_AVAILABLE' GROUP BY a.eventId),
  rb AS (SELECT r.eventId, count(*) AS runs_before FROM (
           SELECT eventId, run_id, max(checked_at) AS last_check FROM availability GROUP BY eventId, run_id) r
         JOIN s ON r.eventId = s.eventId WHERE r.last_check < s.first_sold_out GROUP BY r.eventId)
SELECT s.eventId, s.first_sold_out, fr.first_run, coalesce(rb.runs_before, 0) AS runs_before
FROM s JOIN fr USING (eventId) LEFT JOIN rb USING (eventId)
"""

AVAILABILITY_STATUS_PAIRS_SQL = """
SELECT run_id, status, resaleStatus, count(*) AS n_rows, count(DISTINCT eventId) AS events
FROM availability GROUP BY run_id, status, resaleStatus
"""

GENRE_AVAILABILITY_SHARE_SQL = f"""
SELECT f.run_id, f.event_type, count(*) AS n_rows,
  count(*) FILTER (WHERE a.status = 'FEW_TICKETS_LEFT') AS scarce,
  count(*) FILTER (WHERE a.status = 'TICKETS_NOT_AVAILABLE') AS gone,
  (count(*) FILTER (WHERE a.status IN ('FEW_TICKETS_LEFT', 'TICKETS_NOT_AVAILABLE'))) / count(*) AS low_share
FROM ({FLAT_EVENTS_SQL}) f JOIN availability a ON f.event_id = a.eventId AND f.run_id = a.run_id
GROUP BY f.run_id, f.event_type
"""
