"""Read the saved raw tables with their declared schemas.

Every reader takes the folder that holds the tables and returns a lazy DataFrame;
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..settings import prepare_session


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    prepare_session(spark)
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def spread_pages(df: DataFrame) -> DataFrame:
    """Spread page rows over all task slots when the scan yields fewer splits.

    Page bodies are large and parsing them is the costliest step, so a table
    stored as one or two row groups would otherwise be parsed by one or two tasks.
    A scan that already has enough splits, as any large table does, is left as it is.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def event_pages(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    """Saved event-search responses, one page per row."""
    df = _read(spark, data_dir, "event_pages", schemas.EVENT_PAGES)
    return spread_pages(df) if spread else df


def attraction_pages(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    """Saved attraction responses, one page per row."""
    df = _read(spark, data_dir, "attraction_pages", schemas.ATTRACTION_PAGES)
    return spread_pages(df) if spread else df


def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability records as the lookup returned them."""
    return _read(spark, data_dir, "availability", schemas.AVAILABILITY)


def counter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket-counter readings, re-sent copies included."""
    return _read(spark, data_dir, "counter_readings", schemas.COUNTER_READINGS)


def api_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attempt to send an API request, with its answer where one came."""
    return _read(spark, data_dir, "api_exchanges", schemas.API_EXCHANGES)
