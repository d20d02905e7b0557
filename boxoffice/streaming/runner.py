"""Stream sources and the loop that drives a streaming job to the end of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ..settings import prepare_session

def table_stream(spark: SparkSession, source: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files at ``source`` with ``schema``.

    ``source`` is a folder where new files land, or a glob such as
    ``<dir>/counter_readings.parquet*`` for a table kept as one file or folder.
    Files are taken oldest first; ``max_files_per_trigger`` bounds how many files
    one micro-batch reads.
    """
    prepare_session(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def table_source(data_dir: str, name: str) -> str:
    """Stream source path of table ``name`` kept as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def run_to_end(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source allows, then stop.

    Progress is kept in ``checkpoint``; starting again with the same folder resumes
    after the last committed batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    q = query.start(path) if path else query.start()
    q.awaitTermination()
    return q
