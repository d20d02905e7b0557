"""The current availability table, kept up to date from a stream of lookup records.

A micro-batch adds only the newest record of each of its events; the newest over all
additions is the current state, so records may arrive in any order and a repeated
batch changes nothing. Now and then the additions are merged into one table, so that
reading it costs no more than its events do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.availability import latest_availability
from ..schemas import AVAILABILITY
from ..sinks.kept import KeptTable
from .runner import run_to_end, table_stream

# Batches added before the table is merged into one again.
MERGE_EVERY = 32


def merge_latest(batch: DataFrame, path: str, merge_every: int = MERGE_EVERY) -> None:
    """Upsert the newest record per event of ``batch`` into the table at ``path``."""
    table = KeptTable(batch.sparkSession, path)
    stored = table.add(latest_availability(batch))
    if table.additions() >= merge_every:
        table.replace(latest_availability(stored))


def current_availability(spark: SparkSession, path: str) -> DataFrame:
    """The newest record of every event that the stream has delivered."""
    stored = KeptTable(spark, path).read()
    return latest_availability(spark.createDataFrame([], AVAILABILITY) if stored is None else stored)


def run_latest_availability(spark: SparkSession, source: str, table: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep ``table`` equal to ``latest_availability`` of everything ``source`` has delivered."""
    stream = table_stream(spark, source, AVAILABILITY, max_files_per_trigger)
    return run_to_end(stream.writeStream.foreachBatch(lambda b, _i: merge_latest(b, table, merge_every)), checkpoint)
