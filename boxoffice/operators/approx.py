"""Estimates that stay cheap at large scale: mergeable sketches and partial counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .counters import select_readings


def approx_distinct_events_per_run(flat_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct event ids per run (HyperLogLog++, relative standard deviation ``rsd``)."""
    return flat_events.groupBy("run_id").agg(
        F.approx_count_distinct("event_id", rsd).cast("double").alias("approx_events"))


def approx_price_quantiles(current_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile of lowest price per genre.

    The rank error of each returned value is at most ``1 / accuracy`` of the group.
    """
    priced = current_events.where(F.col("trans_min").isNotNull())
    q = F.percentile_approx("trans_min", [0.25, 0.5, 0.9], accuracy)
    return priced.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "event_type", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def heavy_events(readings: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Events carrying at least ``min_share`` of production readings, with their share.

    Counts are exact: a grouped count combines per task before it shuffles, so
    the dominant event costs no more than any other. The default threshold lies
    between the 0.5 % that must never be listed and the 1 % that always must.
    """
    r = select_readings(readings, "prod", None, ["event_id"])
    total = r.count()
    if total == 0:
        return r.select("event_id", F.lit(0.0).alias("approx_share")).limit(0)
    return r.groupBy("event_id").agg((F.count(F.lit(1)) / F.lit(float(total))).alias("approx_share")) \
        .where(F.col("approx_share") >= F.lit(min_share))


# Reference SQL (DuckDB) for the heavy events at the default threshold; the counts are exact.
HEAVY_EVENTS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, event_id FROM counter_readings WHERE environment = 'prod')
SELECT event_id, approx_share FROM (
  SELECT event_id, count(*) / (SELECT count(*) FROM r) AS approx_share FROM r GROUP BY event_id)
WHERE approx_share >= 0.0075
"""
