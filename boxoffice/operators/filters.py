"""Request-side options of the event search, applied to saved pages.

The search API takes a keyword, a country and a page size; on saved pages the
same selections are filters and a bounded top-n. Filters on page columns are
pushed to the Parquet scan, before any body is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import nested as N
from .records import FLAT_EVENTS_SQL, event_records

MAX_PAGE_SIZE = 200


def keyword_filter(flat_events: DataFrame, keyword: str | None) -> DataFrame:
    """Records whose name contains ``keyword`` when both are lower-cased.

    Surrounding white space of the keyword is dropped and a blank keyword selects
    every record, as the search does without one. A NULL name never matches a
    non-blank keyword.
    """
    kw = (keyword or "").strip()
    cols = ["page_id", "pos", "event_id", "event_name"]
    if not kw:
        return flat_events.select(*cols)
    return flat_events.where(F.contains(F.lower("event_name"), F.lower(F.lit(kw)))).select(*cols)


def country_filter(pages: DataFrame, country: str) -> DataFrame:
    """Event records of pages requested for ``country`` (exact code; NULL never matches)."""
    chosen = pages.where(F.col("country") == F.lit(country))
    return event_records(chosen, keep=["country"]) \
        .select("page_id", "pos", N.get(F.col("rec"), "$.id").alias("event_id"), "country")


def limit_batch(pages: DataFrame, run_id: str, n: int) -> DataFrame:
    """The first ``n`` event records of run ``run_id`` in server order.

    Server order is ``page_no``, then ``page_id``, then place in the page. ``n`` is
    a page size from 1 to 200; anything else raises ``ValueError``. Each task keeps
    its own best ``n`` before the final pick, so no more than ``n`` rows per task move.
    """
    if isinstance(n, bool) or not isinstance(n, int) or not 1 <= n <= MAX_PAGE_SIZE:
        raise ValueError(f"batch size must be an integer from 1 to {MAX_PAGE_SIZE}, got {n!r}")
    recs = event_records(pages.where(F.col("run_id") == F.lit(run_id)), keep=["page_no"])
    return recs.select("page_id", "pos", "page_no", N.get(F.col("rec"), "$.id").alias("event_id"),
                       N.get(F.col("rec"), "$.name").alias("event_name")) \
        .orderBy("page_no", "page_id", "pos").limit(n).select("page_id", "pos", "event_id", "event_name")




# Reference SQL (DuckDB) for the registered defaults: the keyword and country
# most often requested (ties to the smaller text), and the latest run with n = 200.

_MOST_FREQUENT_SQL = """(SELECT {col} FROM event_pages WHERE {col} IS NOT NULL
  GROUP BY {col} ORDER BY count(*) DESC, {col} LIMIT 1)"""

KEYWORD_FILTER_EVENTS_SQL = f"""
WITH kw AS (SELECT trim(coalesce({_MOST_FREQUENT_SQL.format(col='keyword')}, '')) AS k)
SELECT page_id, pos, event_id, event_name FROM ({FLAT_EVENTS_SQL}) f, kw
WHERE kw.k = '' OR contains(lower(event_name), lower(kw.k))
"""

COUNTRY_FILTER_EVENTS_SQL = f"""
SELECT f.page_id, f.pos, f.event_id, p.country FROM ({FLAT_EVENTS_SQL}) f JOIN event_pages p USING (page_id)
WHERE p.country = {_MOST_FREQUENT_SQL.format(col='country')}
"""

LIMIT_BATCH_SQL = f"""
SELECT f.page_id, f.pos, f.event_id, f.event_name FROM ({FLAT_EVENTS_SQL}) f JOIN event_pages p USING (page_id)
WHERE f.run_id = (SELECT max(run_id) FROM event_pages)
ORDER BY p.page_no, f.page_id, f.pos LIMIT 200
"""
