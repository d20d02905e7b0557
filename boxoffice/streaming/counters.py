"""Live counter readings: each reading written once, and hourly totals with a lateness allowance.

Re-sent copies of a reading are whole copies, ``received_at`` included. Readings
are therefore stored by day of arrival, and a batch looks for earlier copies only
in the days that it holds itself, however far apart copies arrive and in whatever
order. Each batch writes folders of its own and ignores what an earlier try of the
same batch left there, so a stop at any moment neither loses nor repeats a reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ..operators.counters import hour_of, total_of
from ..schemas import COUNTER_READINGS
from .runner import run_to_end, table_stream

# A reading counts towards its hour while it arrives within this long after the hour ends.
LATENESS = "2 hours"

_STORED = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in COUNTER_READINGS.fields]
                    + ["arrival_day string", "batch_id bigint"])


def stored_readings(spark: SparkSession, path: str) -> DataFrame:
    """The readings written so far, with ``arrival_day`` and ``batch_id``; none before the first batch."""
    try:
        return spark.read.schema(_STORED).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _STORED)


def store_new_readings(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Add the readings of ``batch`` that no earlier batch wrote to ``path``; returns them as stored."""
    spark = batch.sparkSession
    first = batch.dropDuplicates(["reading_id"]).withColumn("arrival_day", F.date_format("received_at", "yyyyMMdd")) \
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    days = [r[0] for r in batch.select(F.date_format("received_at", "yyyyMMdd")).distinct().collect()]
    earlier = stored_readings(spark, path).where(F.col("arrival_day").isin(days) & (F.col("batch_id") < batch_id))
    first.join(earlier.select("reading_id"), "reading_id", "left_anti").hint("rebalance", "arrival_day") \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("arrival_day", "batch_id").parquet(path)
    return stored_readings(spark, path).where(F.col("arrival_day").isin(days) & (F.col("batch_id") == batch_id))


def run_counter_dedup(spark: SparkSession, source: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every reading of ``source`` once to the table that ``stored_readings`` reads from ``out``."""
    stream = table_stream(spark, source, COUNTER_READINGS, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        store_new_readings(batch, batch_id, out)

    return run_to_end(stream.writeStream.foreachBatch(write), checkpoint)


def _closes_at(hour):
    """End of the lateness allowance of an hour: its end plus ``LATENESS``."""
    return hour + F.expr(f"INTERVAL 1 HOUR + INTERVAL {LATENESS}")


def batch_partials(batch: DataFrame) -> DataFrame:
    """Per environment, metric and hour of one batch: counted readings, their total, late readings.

    A reading is late when it arrives after its hour's allowance; late readings are
    counted but add nothing to the totals. ``last_received`` is the latest arrival.
    """
    hour = hour_of(F.col("reading_at"))
    r = batch.select("environment", "metric", hour.alias("hour"), "value", "received_at",
                     (F.col("received_at") > _closes_at(hour)).alias("late"))
    return r.groupBy("environment", "metric", "hour").agg(
        F.count(F.when(~F.col("late"), F.lit(1))).alias("readings"),
        F.sum(F.when(~F.col("late"), F.col("value"))).alias("total"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late_readings"),
        F.max("received_at").alias("last_received"))


def hourly_totals(partials: DataFrame) -> DataFrame:
    """``environment, metric, hour, readings, total`` over all batches; hours with no counted reading are left out."""
    return partials.groupBy("environment", "metric", "hour").agg(
        F.sum("readings").cast("bigint").alias("readings"), total_of(F.col("total")).alias("total")) \
        .where(F.col("readings") > 0)


def late_counts(partials: DataFrame) -> DataFrame:
    """Readings dropped as too late, per environment, metric and hour."""
    return partials.groupBy("environment", "metric", "hour").agg(
        F.sum("late_readings").cast("bigint").alias("late_readings")).where(F.col("late_readings") > 0)


def run_hourly_throughput(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly totals of ``source`` under ``out``.

    ``out/readings`` holds each reading once and ``out/partials`` a folder of sums per
    batch (``batch_partials``), the input of ``hourly_totals`` and ``late_counts``.
    ``out/closed`` receives each hour once, when arrivals have passed its allowance.
    ``out/open`` holds, per batch, the sums of the hours still open after it, and the
    latest arrival in a row without an hour. A batch reads only the open hours that
    the batch before it left, and a repeated batch writes its own folders anew. A
    reading that arrives out of order after its hour closed still counts in
    ``hourly_totals``; the closed hour is not emitted again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        own = f"batch_id={batch_id}"
        batch_partials(store_new_readings(batch, batch_id, f"{out}/readings")).coalesce(1) \
            .write.mode("overwrite").parquet(f"{out}/partials/{own}")
        sums = session.read.parquet(f"{out}/partials/{own}")
        reached = latest = sums.agg(F.max("last_received")).first()[0]
        columns = ["environment", "metric", "hour", "readings", "total", "last_received"]
        if batch_id:
            before = session.read.parquet(f"{out}/open/batch_id={batch_id - 1}")
            passed = before.where(F.col("hour").isNull()).agg(F.max("last_received")).first()[0]
            reached = max((t for t in (passed, latest) if t is not None), default=None)
            if passed is not None:
                sums = sums.where(_closes_at(F.col("hour")) >= F.lit(passed))
            sums = sums.select(columns).union(before.where(F.col("hour").isNotNull()).select(columns))
        sums = sums.groupBy("environment", "metric", "hour").agg(
            F.sum("readings").alias("readings"), F.sum("total").alias("total"), F.max("last_received").alias("last_received"))
        over = F.coalesce(_closes_at(F.col("hour")) < F.lit(reached), F.lit(False))
        hourly_totals(sums.where(over)).coalesce(1).write.mode("overwrite").parquet(f"{out}/closed/{own}")
        frontier = session.range(1).select(*(F.lit(None).cast(t).alias(c) for c, t in sums.dtypes[:-1]),
                                           F.lit(reached).cast("timestamp").alias("last_received"))
        sums.where(~over).union(frontier).coalesce(1).write.mode("overwrite").parquet(f"{out}/open/{own}")

    stream = table_stream(spark, source, COUNTER_READINGS, max_files_per_trigger)
    return run_to_end(stream.writeStream.foreachBatch(write), checkpoint)


# Reference SQL (DuckDB): the final hourly table once the whole stream has been read.
STREAMING_HOURLY_THROUGHPUT_SQL = """
WITH r AS (SELECT DISTINCT *, date_trunc('hour', reading_at) AS hour FROM counter_readings)
SELECT environment, metric, hour, count(*) AS readings, coalesce(sum(value), 0.0) AS total
FROM r WHERE received_at <= hour + INTERVAL 3 HOUR
GROUP BY ALL
"""
