"""The parse job: saved pages in, flat tables, quarantine, CSV copies and raw archive out.

Output layout under ``out_root``::

    raw/resource=<r>/run_id=<R>/country=<c>/   every body, one per line
    quarantine/                                pages that yield no record, with reason
    events/                                    flat event table (Parquet)
    attractions/                               flat attraction table (Parquet)
    csv/events/, csv/attractions/              CSV files with a 0-based row number over all of them first

Every output is replaced on each run, so running the job again on the same input
leaves the same files. The flat tables are read back from their Parquet copies
for the CSV copies, so bodies are parsed once per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import records
from ..sinks.files import archive_bodies, write_indexed_csv

# Order of the CSV row number: fetch time, then page, then place within the page.
CSV_ORDER = ["fetched_at", "page_id", "pos"]


def raw_pages(event_pages: DataFrame, attraction_pages: DataFrame) -> DataFrame:
    """Both page tables as ``resource, run_id, country, body``; attraction requests carry no country."""
    return event_pages.select(F.lit("events").alias("resource"), "run_id", "country", "body").unionByName(
        attraction_pages.select(F.lit("attractions").alias("resource"), "run_id",
                                F.lit(None).cast("string").alias("country"), "body"))


def archive_summary(pages: DataFrame) -> DataFrame:
    """Bodies and UTF-8 bytes per archive folder: ``resource, run_id, country, bodies, bytes``."""
    return pages.groupBy("resource", "run_id", "country").agg(
        F.count(F.lit(1)).alias("bodies"), F.sum(F.octet_length("body")).cast("bigint").alias("bytes"))


def fetch_flatten_job(spark: SparkSession, event_pages: DataFrame, attraction_pages: DataFrame,
                      out_root: str) -> DataFrame:
    """Run the parse job and return the flat event table as written."""
    root = out_root.rstrip("/")
    archive_bodies(raw_pages(event_pages, attraction_pages), f"{root}/raw")
    records.page_quarantine(event_pages, "events") \
        .unionByName(records.page_quarantine(attraction_pages, "attractions")) \
        .write.mode("overwrite").parquet(f"{root}/quarantine")
    records.flatten_events(event_pages).write.mode("overwrite").parquet(f"{root}/events")
    records.flatten_attractions(attraction_pages).write.mode("overwrite").parquet(f"{root}/attractions")
    events = spark.read.parquet(f"{root}/events")
    attractions = spark.read.parquet(f"{root}/attractions")
    write_indexed_csv(events, f"{root}/csv/events", CSV_ORDER)
    write_indexed_csv(attractions, f"{root}/csv/attractions", CSV_ORDER)
    return events


# Reference SQL (DuckDB): bodies and bytes per archive folder, straight from the page tables.
RAW_PAGE_ARCHIVE_SQL = """
SELECT resource, run_id, country, count(*) AS bodies, CAST(sum(octet_length(encode(body))) AS BIGINT) AS bytes
FROM (SELECT 'events' AS resource, run_id, country, body FROM event_pages
      UNION ALL SELECT 'attractions', run_id, CAST(NULL AS VARCHAR), body FROM attraction_pages)
GROUP BY ALL
"""
