"""Bring the old event CSV files of all runs into one typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import nested as N
from ..operators.legacy import LEGACY_EVENT_COLUMNS, NA
from ..sinks.files import CSV_OPTIONS
from ..sinks.store import FileStore

_TIMES = ["presale_start", "presale_end", "pub_sale_start", "pub_sale_end"]


def read_legacy_files(spark, path: str) -> DataFrame:
    """Every record of the files under ``path/run_id=<stamp>/`` as text: ``run_id``, ``idx`` and the event columns.

    Names may hold quotes and line breaks, so a file is read by one task, its records
    one after the other.
    """
    columns = ", ".join(f"{c} string" for c in ["idx", *LEGACY_EVENT_COLUMNS, "run_id"])
    return spark.read.schema(columns).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def typed_events(rows: DataFrame) -> DataFrame:
    """Legacy text records as typed rows.

    Empty fields are NULL, and so is ``NA`` as a time, date or promoter; names and ids
    keep it. Two prices of zero stand for a missing price. An event without
    attractions has an empty list.
    """
    def text(name: str) -> Column:
        return F.nullif(F.col(name), F.lit(""))

    low, high = (F.col(c).try_cast("double") for c in ("trans_min", "trans_max"))
    priced = ~F.coalesce((low == 0) & (high == 0), F.lit(False))
    return rows.select(
        "run_id", F.col("idx").cast("bigint").alias("idx"),
        text("event_name").alias("event_name"), text("event_id").alias("event_id"), text("event_type").alias("event_type"),
        F.when(priced, low).alias("trans_min"), F.when(priced, high).alias("trans_max"),
        *[N.instant(F.col(c)).alias(c) for c in _TIMES], N.local_date(F.col("event_date")).alias("event_date"),
        F.nullif(text("event_promoter"), F.lit(NA)).alias("event_promoter"),
        F.coalesce(F.split(text("event_attraction_ids"), ", "), F.array().cast("array<string>")).alias("event_attraction_ids"))


def import_legacy_events(store: FileStore, path: str) -> DataFrame:
    """Store the events of every run with a file under ``path``; a run imported again is replaced."""
    rows = read_legacy_files(store.spark, path)
    events = typed_events(rows)
    store.publish_runs("legacy_events", events, rows.select("run_id").distinct())
    return store.read("legacy_events").select(events.columns)
