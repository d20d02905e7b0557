"""Saved event pages as a stream: flattened rows, quarantined pages and the per-run joined table.

Each micro-batch writes into folders named after its batch id with dynamic
partition overwrite, so a batch replayed after a stop replaces its own earlier
output and every page counts exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import joins, records
from ..schemas import EVENT_PAGES, FLAT_EVENTS
from .runner import run_to_end, table_stream

QUARANTINE_SCHEMA = "resource string, page_id bigint, run_id string, reason string, batch_id bigint"


def _write(df: DataFrame, path: str, batch_id: int, partition_by: list[str]) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch_id").parquet(path)


def run_flatten_events(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Flat event rows to ``out/events``, pages without records to ``out/quarantine`` with reason."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _write(records.flatten_events(batch), f"{out}/events", batch_id, [])
        _write(records.page_quarantine(batch, "events"), f"{out}/quarantine", batch_id, [])

    stream = table_stream(spark, source, EVENT_PAGES, max_files_per_trigger)
    return run_to_end(stream.writeStream.foreachBatch(write), checkpoint)


def flat_event_schema(extra: str = "") -> str:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FLAT_EVENTS.fields)
    return cols + (f", {extra}" if extra else "") + ", batch_id bigint"


def read_flat_events(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(flat_event_schema()).parquet(f"{out}/events").drop("batch_id")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out}/quarantine").drop("batch_id")


def run_incremental_refresh(spark: SparkSession, source: str, availability: DataFrame, out: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Flatten newly saved pages, join each record to its own run's availability, write under ``out``.

    ``availability`` is a static table; each batch joins only the runs its pages
    belong to. Output is partitioned by ``run_id`` and batch id. There is no
    watermark: a page that arrives late still joins its run's records.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        flat = records.flatten_events(batch)
        runs = batch.select("run_id").distinct()
        joined = joins.join_event_inventory(flat, availability.join(runs, "run_id", "left_semi"))
        _write(joined, out, batch_id, ["run_id"])

    stream = table_stream(spark, source, EVENT_PAGES, max_files_per_trigger)
    return run_to_end(stream.writeStream.foreachBatch(write), checkpoint)


def read_refreshed(spark: SparkSession, out: str) -> DataFrame:
    """The joined rows written so far, in ``warehouse`` column order."""
    schema = flat_event_schema("status string, resaleStatus string")
    cols = [f.name for f in FLAT_EVENTS.fields] + ["status", "resaleStatus"]
    return spark.read.schema(schema).parquet(out).select(*cols)


def incremental_refresh_sql(flat_events_sql: str) -> str:
    """Reference SQL (DuckDB) for everything the refresh has written once all pages streamed."""
    return f"""
SELECT f.*, a.status, a.resaleStatus
FROM ({flat_events_sql}) f JOIN availability a ON f.event_id = a.eventId AND f.run_id = a.run_id
"""
