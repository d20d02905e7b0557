import json
from threading import Timer

import pytest
from pyspark.sql import functions as F

from boxoffice import queries as q
from boxoffice.operators.records import FLAT_EVENTS_SQL
from boxoffice.schemas import EVENT_PAGES
from boxoffice.sources import tables
from boxoffice.streaming.deadlines import LOOKUP_DEADLINES_SQL, overdue_events

from .helpers import diff


def add_files(df, order, folder, parts, total):
    """Write those ``parts`` of ``total`` equal stretches of ``df``, in ``order``, as files of their own, oldest first."""
    times = [r[0] for r in df.select(F.unix_micros(order)).collect()]
    cuts = sorted(times)[::max(1, len(times) // total)][:total] + [max(times) + 1]
    for i in parts:
        df.where((F.unix_micros(order) >= cuts[i]) & (F.unix_micros(order) < cuts[i + 1])).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("ahead", ["pages", "availability"])
def test_answers_do_not_depend_on_which_stream_runs_ahead(spark, odd_dir, scratch, ahead):
    pages, availability = tables.event_pages(spark, odd_dir, spread=False), tables.availability(spark, odd_dir)
    first, second = ([0, 1], [0]) if ahead == "pages" else ([0], [0, 1])
    run = lambda: q.streaming_lookup_deadlines(spark, odd_dir, f"{scratch}/pages", f"{scratch}/availability", f"{scratch}/out", 1)
    for chosen in ((first, second), ([i for i in range(3) if i not in first], [i for i in range(3) if i not in second])):
        add_files(pages, "fetched_at", f"{scratch}/pages", chosen[0], 3)
        add_files(availability, "checked_at", f"{scratch}/availability", chosen[1], 3)
        got = run()
    extra, missing, n = diff(got, LOOKUP_DEADLINES_SQL.format(flat_events=FLAT_EVENTS_SQL), odd_dir)
    assert (extra, missing) == ([], []) and n > 100
    late = {(r.run_id, r.event_id) for r in overdue_events(spark, f"{scratch}/out/out").collect()}
    unanswered = {(r.run_id, r.event_id) for r in got.where("checked_at is null").collect()}
    assert late and late <= unanswered
    end = min(pages.agg(F.max("fetched_at")).first()[0], availability.agg(F.max("checked_at")).first()[0])
    due = got.where("checked_at is null").where(F.col("first_seen") + F.expr("INTERVAL 12 HOURS 2 MINUTES") < F.lit(end))
    assert {(r.run_id, r.event_id) for r in due.collect()} <= late


def test_hundreds_of_thousands_of_answers_take_seconds(spark, scratch):
    at = F.timestamp_seconds(F.lit(1_767_600_000))
    body = json.dumps({"_embedded": {"events": [{"id": f"E{i}", "name": f"Made-up night {i}"} for i in range(200)]}})
    spark.range(1).select("id", F.lit("r1"), at, F.lit("US"), F.lit("x"), F.lit(0), F.lit(200), F.lit(body)) \
        .toDF(*EVENT_PAGES.names).write.parquet(f"{scratch}/pages")
    spark.range(500_000).select(F.concat(F.lit("E"), F.col("id") + 1).alias("eventId"), F.lit("TICKETS_AVAILABLE").alias("status"),
                                F.lit("none").alias("resaleStatus"), F.lit("r1").alias("run_id"), at.alias("checked_at")) \
        .write.parquet(f"{scratch}/availability")
    limit = Timer(60, lambda: [query.stop() for query in spark.streams.active])
    limit.start()
    try:
        got = q.streaming_lookup_deadlines(spark, scratch, f"{scratch}/pages", f"{scratch}/availability", f"{scratch}/out")
    finally:
        limit.cancel()
    assert got.count() == 200 and [r.event_id for r in got.where("status is null").collect()] == ["E0"]
