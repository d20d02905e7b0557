"""Streaming jobs equal their batch queries, for any split into batches and across restarts.

Each table is cut into files in arrival order and delivered in two parts: the job
runs on the first part, stops, and is started again on the same checkpoint after
the rest has landed, reading one file per micro-batch.
"""

import glob
import os
import shutil
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boxoffice import queries as q
from boxoffice.schemas import COUNTER_READINGS
from boxoffice.sources import tables
from boxoffice.streaming import counters as stream_counters
from boxoffice.streaming import pages as stream_pages

from .helpers import norm


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.toPandas().itertuples(index=False, name=None))


def split_files(df, order, parts, folder):
    """Write ``df`` as ``parts`` files in ``order``; returns their paths, first part first."""
    df.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.parquet(folder)
    return sorted(glob.glob(f"{folder}/part-*.parquet"))


def land(files, landing, first_mtime):
    """Copy ``files`` into ``landing`` with increasing modification times, as if they arrived in turn."""
    for i, f in enumerate(files):
        target = f"{landing}/{os.path.basename(f)}"
        shutil.copy(f, target)
        os.utime(target, (first_mtime + i, first_mtime + i))


def stream_twice(job, df, order, parts=4):
    """Run ``job(source, out_root)`` on the first half of the files, then again after the rest land."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = split_files(df, order, parts, f"{work}/split")
    landing = f"{work}/landing"
    os.makedirs(landing)
    start = int(time.time()) - 3600
    half = len(files) // 2
    land(files[:half], landing, start)
    job(landing, f"{work}/out")
    land(files[half:], landing, start + half)
    return job(landing, f"{work}/out"), work


@pytest.fixture(params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_counter_dedup_equals_batch(spark, data_dir):
    readings = tables.counter_readings(spark, data_dir)
    got, _ = stream_twice(
        lambda src, out: q.streaming_counter_dedup(spark, data_dir, src, out, max_files_per_trigger=1),
        readings, ["received_at"])
    want = q.dedup_counter_readings(spark, data_dir)
    assert rows(got.select(*want.columns)) == rows(want)


def test_counter_dedup_keeps_copies_out_after_watermark(spark, scratch):
    # Made-up readings: reading 1 arrives, time moves on by a day, then a copy of reading 1 lands.
    schema = COUNTER_READINGS
    first = [(1, "c1", "e1", "prod", "throughput", "2026-01-01 00:10:00", "2026-01-01 00:11:00", 2.0)]
    later = [(2, "c1", "e1", "prod", "throughput", "2026-01-02 00:10:00", "2026-01-02 00:11:00", 3.0)]

    def df(data):
        return spark.createDataFrame(data, "reading_id long, counter_id string, event_id string, "
                                           "environment string, metric string, reading_at string, "
                                           "received_at string, value double") \
            .select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, data in enumerate([first, later, first]):
        df(data).coalesce(1).write.parquet(f"{scratch}/f{i}")
        land(glob.glob(f"{scratch}/f{i}/part-*.parquet"), landing, int(time.time()) - 100 + i)
        got = q.streaming_counter_dedup(spark, "/nonexistent", landing, f"{scratch}/out", max_files_per_trigger=1)
    assert sorted(r.reading_id for r in got.collect()) == [1, 2]


def test_hourly_throughput_equals_batch_rule(spark, data_dir):
    readings = tables.counter_readings(spark, data_dir)
    work_out = {}

    def job(src, out):
        work_out["out"] = out
        return q.streaming_hourly_throughput(spark, data_dir, src, out, max_files_per_trigger=1)

    got, _ = stream_twice(job, readings, ["received_at"])
    hour = F.date_trunc("hour", "reading_at")
    counted = readings.distinct().where(F.col("received_at") <= hour + F.expr("INTERVAL 3 HOURS"))
    want = counted.groupBy("environment", "metric", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"))
    assert rows(got) == rows(want.select(*got.columns))
    # Hours emitted as closed carry their final totals, each exactly once.
    closed = spark.read.parquet(f"{work_out['out']}/out/closed").drop("batch_id")
    closed_rows = rows(closed.select(*got.columns))
    assert all(n == 1 for n in closed_rows.values())
    assert not (closed_rows - rows(got))
    late = stream_counters.late_counts(spark.read.parquet(f"{work_out['out']}/out/partials"))
    want_late = readings.distinct().count() - counted.count()
    assert (late.agg(F.sum("late_readings")).first()[0] or 0) == want_late


def test_counters_take_readings_in_any_order(spark, data_dir):
    # Stored order mixes days, so each batch holds readings older than those of the batch before.
    readings = tables.counter_readings(spark, data_dir).withColumn("_o", F.xxhash64("reading_id", "counter_id"))
    got, _ = stream_twice(lambda src, out: q.streaming_counter_dedup(spark, data_dir, src, out, max_files_per_trigger=1),
                          readings, ["_o"])
    want = q.dedup_counter_readings(spark, data_dir)
    assert rows(got.select(*want.columns)) == rows(want)
    got, _ = stream_twice(lambda src, out: q.streaming_hourly_throughput(spark, data_dir, src, out, max_files_per_trigger=1),
                          readings, ["_o"])
    hour = F.date_trunc("hour", "reading_at")
    counted = want.where(F.col("received_at") <= hour + F.expr("INTERVAL 3 HOURS"))
    assert got.agg(F.sum("readings")).first()[0] == counted.count()


def test_latest_availability_out_of_order(spark, data_dir):
    avail = tables.availability(spark, data_dir)
    # Newest records first, so older records keep arriving after newer ones.
    got, _ = stream_twice(
        lambda src, out: q.streaming_latest_availability(spark, data_dir, src, out, max_files_per_trigger=1),
        avail.withColumn("_o", -F.unix_micros("checked_at")), ["_o"])
    want = q.latest_availability(spark, data_dir)
    assert rows(got.select(*want.columns)) == rows(want)


def test_flatten_events_stream(spark, data_dir):
    pages = tables.event_pages(spark, data_dir, spread=False)
    got, work = stream_twice(
        lambda src, out: q.streaming_flatten_events(spark, data_dir, src, out, max_files_per_trigger=1),
        pages, ["fetched_at"])
    want = q.flatten_events(spark, data_dir)
    assert rows(got.select(*want.columns)) == rows(want)
    quarantined = stream_pages.read_quarantine(spark, f"{work}/out/out")
    want_q = q.page_quarantine(spark, data_dir).where(F.col("resource") == "events")
    assert rows(quarantined.select(*want_q.columns)) == rows(want_q)


def test_incremental_refresh_stream(spark, data_dir):
    pages = tables.event_pages(spark, data_dir, spread=False)
    got, _ = stream_twice(
        lambda src, out: q.incremental_refresh(spark, data_dir, src, out, max_files_per_trigger=1),
        pages, ["fetched_at"])
    want = q.join_event_inventory(spark, data_dir)
    assert rows(got.select(*want.columns)) == rows(want)
