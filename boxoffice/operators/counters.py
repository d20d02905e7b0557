"""Ticket-counter analytics: de-duplication, hourly series, rollups and lateness.

A re-sent reading repeats its whole row, so de-duplication is a ``distinct`` on
the columns a report needs; it shuffles on the reading, which spreads evenly
whatever the event. Every report then aggregates with partial (map-side)
combining, so the one event that dominates the readings is summed per task
before it moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from .latest import EVENTS_CURRENT_SQL

READING_COLUMNS = ["reading_id", "counter_id", "event_id", "environment", "metric", "reading_at",
                   "received_at", "value"]
LATE_AFTER_MICROS = 3_600_000_000


def dedup_readings(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each reading once. ``columns`` (always with ``reading_id``) narrows what is kept."""
    cols = columns or READING_COLUMNS
    if "reading_id" not in cols:
        cols = ["reading_id", *cols]
    # Copies of a reading are equal in every column, so a whole-row distinct keeps
    # one per reading_id; it plans as a hash aggregate with map-side combining.
    return readings.select(*cols).distinct()


def select_readings(readings: DataFrame, environment: str | None = "prod",
                    metric: str | None = "throughput", columns: list[str] | None = None) -> DataFrame:
    """Distinct readings of one environment and metric (``None`` keeps all)."""
    r = readings
    if environment is not None:
        r = r.where(F.col("environment") == F.lit(environment))
    if metric is not None:
        r = r.where(F.col("metric") == F.lit(metric))
    return dedup_readings(r, columns)


def hour_of(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def total_of(value: Column) -> Column:
    """Sum of non-null values, 0 when there is none."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def hour_spine(spark, start, end) -> DataFrame:
    """Every hour from ``start`` floored to the hour through ``end`` floored, as ``bucket``."""
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    return spark.range(1).select(
        F.explode(F.sequence(hour_of(s), hour_of(e), F.expr("INTERVAL 1 HOUR"))).alias("bucket"))


def span_spine(readings: DataFrame) -> DataFrame:
    """Every hour from the earliest to the latest ``reading_at`` of ``readings``."""
    bounds = readings.agg(F.min("reading_at").alias("s"), F.max("reading_at").alias("e"))
    return bounds.where(F.col("s").isNotNull()).select(
        F.explode(F.sequence(hour_of(F.col("s")), hour_of(F.col("e")), F.expr("INTERVAL 1 HOUR")))
        .alias("bucket"))


def hourly_series(readings: DataFrame, spine: DataFrame, measure: str = "sum") -> DataFrame:
    """``bucket, value`` for every spine hour: sum of values or number of readings, 0 when empty."""
    if measure not in ("sum", "count"):
        raise ValueError("measure must be 'sum' or 'count'")
    agg = total_of(F.col("value")) if measure == "sum" else F.count(F.lit(1)).cast("double")
    per_hour = readings.groupBy(hour_of(F.col("reading_at")).alias("bucket")).agg(agg.alias("value"))
    return spine.join(per_hour, "bucket", "left") \
        .select("bucket", F.coalesce("value", F.lit(0.0)).alias("value"))


def hourly_throughput(readings: DataFrame, start: dt.datetime | str | None = None,
                      end: dt.datetime | str | None = None, environment: str = "prod",
                      metric: str = "throughput", measure: str = "sum") -> DataFrame:
    """Dense hourly series of one environment and metric, empty hours shown as zero.

    Buckets run from ``start`` floored to the hour through ``end`` floored, both
    included; without bounds the span of the selected readings is used.
    """
    if start is None or end is None:
        chosen = select_readings(readings, environment, metric, ["reading_at", "value"])
        return hourly_series(chosen, span_spine(chosen), measure)
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    # The range filter runs before de-duplication so that it reaches the scan.
    in_range = readings.where((F.col("reading_at") >= hour_of(s))
                              & (F.col("reading_at") < hour_of(e) + F.expr("INTERVAL 1 HOUR")))
    chosen = select_readings(in_range, environment, metric, ["reading_at", "value"])
    return hourly_series(chosen, hour_spine(readings.sparkSession, start, end), measure)


def hourly_throughput_by_event(readings: DataFrame) -> DataFrame:
    """Readings and total per (event_id, hour) of production throughput."""
    r = select_readings(readings, "prod", "throughput", ["event_id", "reading_at", "value"])
    return r.groupBy("event_id", hour_of(F.col("reading_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), total_of(F.col("value")).alias("total"))


def genre_hourly_throughput(readings: DataFrame, current_events: DataFrame) -> DataFrame:
    """Hourly production throughput per genre of the event each reading served.

    Readings are summed per (hour, event) before the genre lookup, so the join
    sees one row per event and hour instead of one per reading.
    """
    r = select_readings(readings, "prod", "throughput", ["event_id", "reading_at", "value"])
    per_event = r.groupBy(hour_of(F.col("reading_at")).alias("hour"), "event_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_s"))
    genres = current_events.select("event_id", F.col("event_type").alias("genre"))
    return per_event.join(genres, "event_id", "left").groupBy("hour", "genre").agg(
        F.sum("_n").alias("readings"), total_of(F.col("_s")).alias("total"))


def daily_throughput_rollup(readings: DataFrame) -> DataFrame:
    """Daily throughput per environment, with per-environment and grand subtotals."""
    r = select_readings(readings, None, "throughput", ["environment", "reading_at", "value"])
    daily = r.groupBy("environment", F.to_date("reading_at").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_s"))
    levels = daily.rollup("environment", "day").agg(
        F.sum("_n").alias("readings"), total_of(F.col("_s")).alias("total"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, F.lit("day")).when(F.col("_g") == 1, F.lit("environment")) \
        .otherwise(F.lit("all"))
    return levels.select(level.alias("level"), "environment", "day", "readings", "total")


def peak_hours_top_k(readings: DataFrame, k: int = 5) -> DataFrame:
    """Each environment's ``k`` hours of greatest throughput; ties go to the earlier hour."""
    r = select_readings(readings, None, "throughput", ["environment", "reading_at", "value"])
    hourly = r.groupBy("environment", hour_of(F.col("reading_at")).alias("hour")) \
        .agg(total_of(F.col("value")).alias("total"))
    w = Window.partitionBy("environment").orderBy(F.col("total").desc(), F.col("hour").asc())
    return hourly.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("environment", "rank", "hour", "total")


def production_series(readings: DataFrame) -> DataFrame:
    """Zero-filled hourly production throughput over the span of its readings: ``hour, value``."""
    return hourly_throughput(readings).withColumnRenamed("bucket", "hour")


def throughput_moving_average(readings: DataFrame) -> DataFrame:
    """The production series with a trailing three-hour mean.

    The series has one row per hour of its span, so its size is set by the time
    range, not by the number of readings.
    """
    w = Window.orderBy("hour").rowsBetween(-2, 0)
    return production_series(readings).withColumn("avg_3h", F.avg("value").over(w))


def throughput_anomaly_hours(readings: DataFrame, hours: int = 24, sigmas: float = 3.0) -> DataFrame:
    """Hours whose throughput exceeds the mean of the previous ``hours`` by ``sigmas`` deviations."""
    w = Window.orderBy("hour").rowsBetween(-hours, -1)
    s = production_series(readings).select(
        "hour", "value", F.count(F.lit(1)).over(w).alias("_n"), F.avg("value").over(w).alias("baseline_mean"),
        F.stddev_pop("value").over(w).alias("baseline_sd"))
    return s.where((F.col("_n") == hours) & (F.col("baseline_sd") > 0)
                   & (F.col("value") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_sd"))) \
        .select("hour", "value", "baseline_mean", "baseline_sd")


def counter_activity_summary(readings: DataFrame) -> DataFrame:
    """Per counter: readings, active span, throughput total, missing values, environments."""
    r = dedup_readings(readings, ["counter_id", "environment", "metric", "reading_at", "value"])
    return r.groupBy("counter_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("reading_at").alias("first_reading"),
        F.max("reading_at").alias("last_reading"),
        total_of(F.when(F.col("metric") == F.lit("throughput"), F.col("value"))).alias("total_throughput"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.sort_array(F.collect_set("environment")).alias("environments"))


def _is_late(received: Column, reading: Column) -> Column:
    return F.unix_micros(received) - F.unix_micros(reading) > F.lit(LATE_AFTER_MICROS)


def late_readings_report(readings: DataFrame) -> DataFrame:
    """Per environment and UTC day: readings, late and early arrivals, largest delay in seconds."""
    r = dedup_readings(readings, ["environment", "reading_at", "received_at"])
    delay = F.unix_micros("received_at") - F.unix_micros("reading_at")
    return r.groupBy("environment", F.to_date("reading_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(_is_late(F.col("received_at"), F.col("reading_at")), 1)).alias("late"),
        F.count(F.when(F.col("received_at") < F.col("reading_at"), 1)).alias("early"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"))


def late_arrival_share_by_hour(readings: DataFrame) -> DataFrame:
    """Per reading hour of production: readings, late arrivals and their share."""
    r = select_readings(readings, "prod", None, ["reading_at", "received_at"])
    return r.groupBy(hour_of(F.col("reading_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(_is_late(F.col("received_at"), F.col("reading_at")), 1)).alias("late"),
    ).withColumn("late_share", F.col("late") / F.col("readings"))


def event_reading_totals(readings: DataFrame, current_events: DataFrame) -> DataFrame:
    """Per event: throughput readings, total and active span, named from its latest record."""
    r = select_readings(readings, None, "throughput", ["event_id", "reading_at", "value"]) \
        .where(F.col("event_id").isNotNull())
    per_event = r.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("readings"), total_of(F.col("value")).alias("total"),
        F.min("reading_at").alias("first_reading"), F.max("reading_at").alias("last_reading"))
    names = current_events.select("event_id", "event_name", "event_date")
    return per_event.join(names, "event_id", "left")


# Reference SQL (DuckDB). Readings are de-duplicated on reading_id first.
_DISTINCT_READINGS_SQL = "(SELECT DISTINCT * FROM counter_readings)"
_PROD_THROUGHPUT_SQL = f"""(SELECT * FROM {_DISTINCT_READINGS_SQL}
  WHERE environment = 'prod' AND metric = 'throughput')"""

DEDUP_COUNTER_READINGS_SQL = f"SELECT * FROM {_DISTINCT_READINGS_SQL}"

_SERIES_SQL = f"""(WITH r AS {_PROD_THROUGHPUT_SQL},
  hours AS (SELECT unnest(generate_series(date_trunc('hour', min(reading_at)), date_trunc('hour', max(reading_at)),
                                          INTERVAL 1 HOUR)) AS bucket FROM r),
  v AS (SELECT date_trunc('hour', reading_at) AS bucket, coalesce(sum(value), 0.0) AS value FROM r GROUP BY 1)
  SELECT bucket, coalesce(v.value, 0.0) AS value FROM hours LEFT JOIN v USING (bucket))"""

HOURLY_THROUGHPUT_SQL = f"SELECT bucket, value FROM {_SERIES_SQL}"

HOURLY_THROUGHPUT_BY_EVENT_SQL = f"""
SELECT event_id, date_trunc('hour', reading_at) AS hour, count(*) AS readings, coalesce(sum(value), 0.0) AS total
FROM {_PROD_THROUGHPUT_SQL} GROUP BY event_id, date_trunc('hour', reading_at)
"""

GENRE_HOURLY_THROUGHPUT_SQL = f"""
SELECT date_trunc('hour', r.reading_at) AS hour, c.event_type AS genre, count(*) AS readings,
  coalesce(sum(r.value), 0.0) AS total
FROM {_PROD_THROUGHPUT_SQL} r LEFT JOIN ({EVENTS_CURRENT_SQL}) c ON r.event_id = c.event_id
GROUP BY 1, 2
"""

DAILY_THROUGHPUT_ROLLUP_SQL = f"""
WITH r AS (SELECT environment, CAST(timezone('UTC', reading_at) AS DATE) AS day, value
           FROM {_DISTINCT_READINGS_SQL} WHERE metric = 'throughput')
SELECT 'day' AS level, environment, day, count(*) AS readings, coalesce(sum(value), 0.0) AS total
  FROM r GROUP BY environment, day
UNION ALL SELECT 'environment', environment, NULL, count(*), coalesce(sum(value), 0.0) FROM r GROUP BY environment
UNION ALL SELECT 'all', NULL, NULL, count(*), coalesce(sum(value), 0.0) FROM r
"""

PEAK_HOURS_TOP_K_SQL = f"""
WITH h AS (SELECT environment, date_trunc('hour', reading_at) AS hour, coalesce(sum(value), 0.0) AS total
           FROM {_DISTINCT_READINGS_SQL} WHERE metric = 'throughput' GROUP BY 1, 2),
  r AS (SELECT *, row_number() OVER (PARTITION BY environment ORDER BY total DESC, hour) AS rank FROM h)
SELECT environment, CAST(rank AS INTEGER) AS rank, hour, total FROM r WHERE rank <= 5
"""

THROUGHPUT_MOVING_AVERAGE_SQL = f"""
SELECT bucket AS hour, value, avg(value) OVER (ORDER BY bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3h
FROM {_SERIES_SQL}
"""

THROUGHPUT_ANOMALY_HOURS_SQL = f"""
WITH s AS (SELECT bucket AS hour, value,
  count(*) OVER w AS n, avg(value) OVER w AS baseline_mean, stddev_pop(value) OVER w AS baseline_sd
  FROM {_SERIES_SQL} WINDOW w AS (ORDER BY bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT hour, value, baseline_mean, baseline_sd FROM s
WHERE n = 24 AND baseline_sd > 0 AND value > baseline_mean + 3 * baseline_sd
"""

COUNTER_ACTIVITY_SUMMARY_SQL = f"""
SELECT counter_id, count(*) AS readings, min(reading_at) AS first_reading, max(reading_at) AS last_reading,
  coalesce(sum(value) FILTER (WHERE metric = 'throughput'), 0.0) AS total_throughput,
  count(*) FILTER (WHERE value IS NULL) AS null_values, list_sort(list_distinct(list(environment))) AS environments
FROM {_DISTINCT_READINGS_SQL} GROUP BY counter_id
"""

LATE_READINGS_REPORT_SQL = f"""
SELECT environment, CAST(timezone('UTC', reading_at) AS DATE) AS day, count(*) AS readings,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(reading_at) > 3600000000) AS late,
  count(*) FILTER (WHERE received_at < reading_at) AS early,
  CAST(floor(max(epoch_us(received_at) - epoch_us(reading_at)) / 1000000.0) AS BIGINT) AS max_delay_s
FROM {_DISTINCT_READINGS_SQL} GROUP BY 1, 2
"""

LATE_ARRIVAL_SHARE_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', reading_at) AS hour, count(*) AS readings,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(reading_at) > 3600000000) AS late,
  (count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(reading_at) > 3600000000)) / count(*) AS late_share
FROM {_DISTINCT_READINGS_SQL} WHERE environment = 'prod' GROUP BY 1
"""

EVENT_READING_TOTALS_SQL = f"""
WITH r AS (SELECT event_id, count(*) AS readings, coalesce(sum(value), 0.0) AS total,
             min(reading_at) AS first_reading, max(reading_at) AS last_reading
           FROM {_DISTINCT_READINGS_SQL} WHERE metric = 'throughput' AND event_id IS NOT NULL GROUP BY event_id)
SELECT r.*, c.event_name, c.event_date FROM r LEFT JOIN ({EVENTS_CURRENT_SQL}) c USING (event_id)
"""
