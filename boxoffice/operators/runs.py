"""Run bookkeeping: the run calendar, lookup batches and replayable requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import RUN_STAMP_ALT, event_search_request, run_instant, run_stamp

LOOKUP_BATCH = 200
# Distinct ids per hash bucket; one bucket is numbered by one task.
IDS_PER_BUCKET = 1_000_000


def run_calendar(event_pages: DataFrame, attraction_pages: DataFrame, availability: DataFrame) -> DataFrame:
    """Every run stamp with its instant, alternate layout and rows per table."""
    def per_run(df, name):
        return df.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))

    counts = per_run(event_pages, "event_pages") \
        .join(per_run(attraction_pages, "attraction_pages"), "run_id", "full_outer") \
        .join(per_run(availability, "availability_rows"), "run_id", "full_outer")
    at = run_instant(F.col("run_id"))
    return counts.select(
        "run_id", at.alias("run_at"), run_stamp(at, RUN_STAMP_ALT).alias("stamp_alt"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("event_pages", "attraction_pages", "availability_rows")])


def batch_event_ids(flat_events: DataFrame, batch_size: int = LOOKUP_BATCH) -> DataFrame:
    """Cut each run's distinct event ids into lookup batches of at most ``batch_size``.

    Ids are hashed into buckets sized from the run's id count, and each bucket is
    numbered on its own, so no task numbers more than ``IDS_PER_BUCKET`` ids
    however large a run is. ``ids`` is the batch's ids sorted by code point and
    joined by ``,``.
    """
    ids = flat_events.select("run_id", "event_id").where(F.col("event_id").isNotNull()).distinct()
    buckets = ids.groupBy("run_id").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(IDS_PER_BUCKET))).alias("_buckets"))
    tagged = ids.join(buckets, "run_id") \
        .withColumn("_bucket", F.pmod(F.xxhash64("event_id"), F.col("_buckets")))
    w = Window.partitionBy("run_id", "_bucket").orderBy("event_id")
    chunked = tagged.withColumn("_chunk", F.floor((F.row_number().over(w) - 1) / F.lit(batch_size)))
    batches = chunked.groupBy("run_id", "_bucket", "_chunk").agg(
        F.count(F.lit(1)).cast("int").alias("n_ids"),
        F.array_join(F.array_sort(F.collect_list("event_id")), ",").alias("ids"))
    number = Window.partitionBy("run_id").orderBy("_bucket", "_chunk")
    return batches.select("run_id", (F.row_number().over(number) - 1).cast("bigint").alias("batch_no"),
                          "n_ids", "ids")


def request_plan(event_pages: DataFrame) -> DataFrame:
    """The relative request every saved event page came from; no key appears."""
    return event_pages.select("page_id", event_search_request(
        F.col("page_size"), F.col("page_no"), F.col("keyword"), F.col("country")).alias("request"))


# Reference SQL (DuckDB).
REQUEST_PLAN_SQL = """
SELECT page_id, 'discovery/v2/events.json?' || concat_ws('&', 'size=' || page_size, 'page=' || page_no,
  CASE WHEN keyword IS NOT NULL THEN 'keyword=' || url_encode(keyword) END,
  CASE WHEN country IS NOT NULL THEN 'countryCode=' || country END) AS request
FROM event_pages
"""

RUN_CALENDAR_SQL = """
WITH e AS (SELECT run_id, count(*) AS n FROM event_pages GROUP BY run_id),
     a AS (SELECT run_id, count(*) AS n FROM attraction_pages GROUP BY run_id),
     v AS (SELECT run_id, count(*) AS n FROM availability GROUP BY run_id),
     ids AS (SELECT run_id FROM e UNION SELECT run_id FROM a UNION SELECT run_id FROM v)
SELECT ids.run_id, CAST(strptime(ids.run_id, '%Y%m%d_%H%M%S') AS TIMESTAMP) AT TIME ZONE 'UTC' AS run_at,
  strftime(strptime(ids.run_id, '%Y%m%d_%H%M%S'), '%Y_%m_%d_%H%M%S') AS stamp_alt,
  coalesce(e.n, 0) AS event_pages, coalesce(a.n, 0) AS attraction_pages, coalesce(v.n, 0) AS availability_rows
FROM ids LEFT JOIN e USING (run_id) LEFT JOIN a USING (run_id) LEFT JOIN v USING (run_id)
"""
