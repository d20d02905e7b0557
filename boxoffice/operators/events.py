"""Reports over the current events table and the saved event records.

Every report aggregates with ``groupBy``; Spark combines partial aggregates on
the map side, so a genre, promoter or attraction holding a large share of the
events never moves as raw rows to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import event_attraction_pairs
from .latest import ATTRACTIONS_CURRENT_SQL, EVENTS_CURRENT_SQL
from .records import FLAT_EVENTS_SQL

MICROS_PER_HOUR = 3_600_000_000


def attraction_price_extremes(current_events: DataFrame, current_attractions: DataFrame) -> DataFrame:
    """Per attraction: lowest and highest price among its events and the event carrying each.

    Ties go to the smallest ``event_id``; events without a price never win, and an
    attraction with no priced event keeps NULLs.
    """
    pairs = event_attraction_pairs(current_events, ["trans_min", "trans_max"])
    low = F.min(F.when(F.col("trans_min").isNotNull(), F.struct(F.col("trans_min").alias("p"),
                                                                  F.col("event_id").alias("e"))))
    # The greatest price with the smallest id is the least (-price, id).
    high = F.min(F.when(F.col("trans_max").isNotNull(), F.struct((-F.col("trans_max")).alias("p"),
                                                                   F.col("event_id").alias("e"))))
    ext = pairs.groupBy("attraction_id").agg(low.alias("lo"), high.alias("hi"))
    return current_attractions.select("attraction_id", "attraction_name") \
        .join(ext, "attraction_id", "left") \
        .select("attraction_id", "attraction_name",
                F.col("lo.p").alias("lowest_price"), F.col("lo.e").alias("lowest_event_id"),
                (-F.col("hi.p")).alias("highest_price"), F.col("hi.e").alias("highest_event_id"))


def genre_price_summary(current_events: DataFrame) -> DataFrame:
    """Per genre: events, priced events, price range and mean lowest price."""
    return current_events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count("trans_min").alias("priced"),
        F.min("trans_min").alias("min_price"), F.max("trans_max").alias("max_price"),
        F.avg("trans_min").alias("avg_min_price"))


def promoter_summary(current_events: DataFrame) -> DataFrame:
    """Per promoter: events, first and last show date, price range."""
    return current_events.groupBy("event_promoter").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"), F.min("trans_min").alias("min_price"),
        F.max("trans_max").alias("max_price"))


def _hours_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def sale_window_metrics(current_events: DataFrame) -> DataFrame:
    """Per event: public sale length and presale lead in hours, days on sale before the show."""
    return current_events.select(
        "event_id",
        _hours_between(F.col("pub_sale_end"), F.col("pub_sale_start")).alias("public_sale_hours"),
        _hours_between(F.col("pub_sale_start"), F.col("presale_start")).alias("presale_lead_hours"),
        F.date_diff(F.col("event_date"), F.to_date("pub_sale_start")).cast("int").alias("days_on_sale"))


def events_on_sale_at(current_events: DataFrame, instant: dt.datetime | str) -> DataFrame:
    """Events whose public sale is open at ``instant``: start <= instant < end."""
    t = F.lit(instant).cast("timestamp")
    return current_events.where((F.col("pub_sale_start") <= t) & (t < F.col("pub_sale_end"))) \
        .select("event_id", "event_name", "pub_sale_start", "pub_sale_end")


def day_spine(spark, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Every date from ``first`` through ``last`` as column ``day``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
                                 .alias("day"))


def events_per_day_calendar(current_events: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Events and priced events per show date from ``first`` through ``last``, zero-filled."""
    spine = day_spine(current_events.sparkSession, first, last)
    counts = current_events.groupBy(F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count("trans_min").alias("priced"))
    return spine.join(counts, "day", "left").select(
        "day", F.coalesce("events", F.lit(0)).alias("events"), F.coalesce("priced", F.lit(0)).alias("priced"))


def attraction_event_counts(current_events: DataFrame) -> DataFrame:
    """Per attraction id: the number of distinct events listing it."""
    return event_attraction_pairs(current_events).groupBy("attraction_id") \
        .agg(F.count(F.lit(1)).alias("events"))


def top_attractions_by_events(current_events: DataFrame, current_attractions: DataFrame,
                              k: int = 10) -> DataFrame:
    """The ``k`` attraction ids listed by most events; ties go to the smaller id."""
    top = attraction_event_counts(current_events) \
        .orderBy(F.col("events").desc(), F.col("attraction_id").asc()).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("events").desc(), F.col("attraction_id").asc())).cast("int"))
    names = current_attractions.select("attraction_id", "attraction_name")
    return ranked.join(names, "attraction_id", "left").select("rank", "attraction_id", "attraction_name", "events")


def upcoming_count_reconciliation(current_attractions: DataFrame, current_events: DataFrame) -> DataFrame:
    """Declared upcoming-event counts of each attraction against the events found."""
    found = attraction_event_counts(current_events).withColumnRenamed("events", "found")
    return current_attractions.join(found, "attraction_id", "left").select(
        "attraction_id", F.col("total_upcoming_attraction_events").alias("declared_total"),
        F.col("upcoming_attraction_ticketmaster_events").alias("declared_ticketmaster"),
        F.coalesce("found", F.lit(0)).alias("found"),
        (F.col("total_upcoming_attraction_events") - F.coalesce("found", F.lit(0))).alias("gap"))


# Bands of lowest ticket price: label and lower bound, in ascending order.
PRICE_BANDS = [("<25", None), ("25-50", 25.0), ("50-100", 50.0), ("100-250", 100.0), (">=250", 250.0)]


def price_band(price):
    """The band label of a price; ``none`` for NULL."""
    expr = F.when(price.isNull(), F.lit("none"))
    for (label, _), (_, upper) in zip(PRICE_BANDS, PRICE_BANDS[1:]):
        expr = expr.when(price < F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(PRICE_BANDS[-1][0]))


def price_band_histogram(current_events: DataFrame) -> DataFrame:
    """Events per band of lowest ticket price."""
    return current_events.groupBy(price_band(F.col("trans_min")).alias("band")) \
        .agg(F.count(F.lit(1)).alias("events"))


def duplicate_event_records(flat_events: DataFrame) -> DataFrame:
    """Events seen in more than one record, with pages, runs and price versions carrying them."""
    recs = flat_events.where(F.col("event_id").isNotNull())
    return recs.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("page_id").alias("pages"),
        F.countDistinct("run_id").alias("runs"),
        F.countDistinct(F.struct("trans_min", "trans_max")).alias("price_versions"),
    ).where(F.col("records") > 1) \
        .withColumn("same_page_repeat", F.col("records") > F.col("pages"))


# Reference SQL (DuckDB).
_PAIRS_SQL = f"""(SELECT DISTINCT event_id, trans_min, trans_max, event_name, unnest(event_attraction_ids) AS attraction_id
  FROM ({EVENTS_CURRENT_SQL}))"""

ATTRACTION_PRICE_EXTREMES_SQL = f"""
WITH p AS (SELECT * FROM {_PAIRS_SQL} WHERE attraction_id IS NOT NULL),
  lo AS (SELECT attraction_id, trans_min AS lowest_price, event_id AS lowest_event_id FROM (
           SELECT *, row_number() OVER (PARTITION BY attraction_id ORDER BY trans_min, event_id) AS r
           FROM p WHERE trans_min IS NOT NULL) WHERE r = 1),
  hi AS (SELECT attraction_id, trans_max AS highest_price, event_id AS highest_event_id FROM (
           SELECT *, row_number() OVER (PARTITION BY attraction_id ORDER BY trans_max DESC, event_id) AS r
           FROM p WHERE trans_max IS NOT NULL) WHERE r = 1)
SELECT c.attraction_id, c.attraction_name, lo.lowest_price, lo.lowest_event_id, hi.highest_price,
  hi.highest_event_id
FROM ({ATTRACTIONS_CURRENT_SQL}) c LEFT JOIN lo USING (attraction_id) LEFT JOIN hi USING (attraction_id)
"""

GENRE_PRICE_SUMMARY_SQL = f"""
SELECT event_type, count(*) AS events, count(trans_min) AS priced, min(trans_min) AS min_price,
  max(trans_max) AS max_price, avg(trans_min) AS avg_min_price
FROM ({EVENTS_CURRENT_SQL}) GROUP BY event_type
"""

PROMOTER_SUMMARY_SQL = f"""
SELECT event_promoter, count(*) AS events, min(event_date) AS first_date, max(event_date) AS last_date,
  min(trans_min) AS min_price, max(trans_max) AS max_price
FROM ({EVENTS_CURRENT_SQL}) GROUP BY event_promoter
"""

SALE_WINDOW_METRICS_SQL = f"""
SELECT event_id,
  (epoch_us(pub_sale_end) - epoch_us(pub_sale_start)) / 3600000000.0 AS public_sale_hours,
  (epoch_us(pub_sale_start) - epoch_us(presale_start)) / 3600000000.0 AS presale_lead_hours,
  CAST(event_date - CAST(timezone('UTC', pub_sale_start) AS DATE) AS INTEGER) AS days_on_sale
FROM ({EVENTS_CURRENT_SQL})
"""

EVENTS_ON_SALE_AT_SQL = f"""
SELECT event_id, event_name, pub_sale_start, pub_sale_end FROM ({EVENTS_CURRENT_SQL})
WHERE pub_sale_start <= (SELECT max(fetched_at) FROM event_pages)
  AND (SELECT max(fetched_at) FROM event_pages) < pub_sale_end
"""

EVENTS_PER_DAY_CALENDAR_SQL = f"""
WITH c AS ({EVENTS_CURRENT_SQL}),
  days AS (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS day
           FROM c),
  n AS (SELECT event_date AS day, count(*) AS events, count(trans_min) AS priced FROM c GROUP BY event_date)
SELECT day, coalesce(events, 0) AS events, coalesce(priced, 0) AS priced FROM days LEFT JOIN n USING (day)
"""

_ATTRACTION_EVENTS_SQL = f"""(SELECT attraction_id, count(DISTINCT event_id) AS events FROM (
  SELECT event_id, unnest(event_attraction_ids) AS attraction_id FROM ({EVENTS_CURRENT_SQL}))
  WHERE attraction_id IS NOT NULL GROUP BY attraction_id)"""

TOP_ATTRACTIONS_BY_EVENTS_SQL = f"""
WITH t AS (SELECT attraction_id, events FROM {_ATTRACTION_EVENTS_SQL} ORDER BY events DESC, attraction_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY events DESC, attraction_id) AS INTEGER) AS rank, t.attraction_id,
  c.attraction_name, t.events
FROM t LEFT JOIN ({ATTRACTIONS_CURRENT_SQL}) c USING (attraction_id)
"""

UPCOMING_COUNT_RECONCILIATION_SQL = f"""
SELECT c.attraction_id, c.total_upcoming_attraction_events AS declared_total,
  c.upcoming_attraction_ticketmaster_events AS declared_ticketmaster, coalesce(n.events, 0) AS found,
  c.total_upcoming_attraction_events - coalesce(n.events, 0) AS gap
FROM ({ATTRACTIONS_CURRENT_SQL}) c LEFT JOIN {_ATTRACTION_EVENTS_SQL} n USING (attraction_id)
"""

PRICE_BAND_HISTOGRAM_SQL = f"""
SELECT CASE WHEN trans_min IS NULL THEN 'none' WHEN trans_min < 25 THEN '<25' WHEN trans_min < 50 THEN '25-50'
            WHEN trans_min < 100 THEN '50-100' WHEN trans_min < 250 THEN '100-250' ELSE '>=250' END AS band,
  count(*) AS events
FROM ({EVENTS_CURRENT_SQL}) GROUP BY band
"""

DUPLICATE_EVENT_RECORDS_SQL = f"""
SELECT event_id, count(*) AS records, count(DISTINCT page_id) AS pages, count(DISTINCT run_id) AS runs,
  count(DISTINCT {{'a': trans_min, 'b': trans_max}}) AS price_versions,
  count(*) > count(DISTINCT page_id) AS same_page_repeat
FROM (SELECT * FROM ({FLAT_EVENTS_SQL}) WHERE event_id IS NOT NULL) GROUP BY event_id HAVING count(*) > 1
"""
