"""Made-up bodies, times and prices with results written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxoffice.functions import nested
from boxoffice.operators.records import event_records


def test_only_one_whole_json_document_is_a_body(spark):
    bodies = ['{"a":1}', ' {"a":1}\n', '{"a":1} junk', '{"a":1},{"a":2}', '{"a":1}]', '{"a":', "", None, "[]", '{"a":1}{"a":2}']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string") \
        .select("i", nested.parse_body(F.col("body")).cast("string").alias("v")).orderBy("i").collect()
    assert [r.v for r in rows] == ['{"a":1}', '{"a":1}', None, None, None, None, None, None, "[]", None]


def test_instants_need_date_and_time(spark):
    texts = ["2026-01-05T10:15:00Z", "2026-01-05T10:15:00.000Z", "2026", "10:15", "2026-01-05", "2026-13-05T10:15:00Z", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string") \
        .select("i", nested.instant(F.col("t")).cast("long").alias("at")).orderBy("i").collect()
    at = int(dt.datetime(2026, 1, 5, 10, 15, tzinfo=dt.timezone.utc).timestamp())
    assert [r["at"] for r in rows] == [at, at, None, None, None, None, None]


def test_page_records_parse_each_body_once(spark):
    bodies = ['{"_embedded":{"events":[{"id":"a"},{"id":"b"}]}}', '{"_embedded":{"events":[{"id":"c"}]}} junk', '{"_embedded":{}}', None]
    pages = spark.createDataFrame([(i, "r", None, b) for i, b in enumerate(bodies)], "page_id int, run_id string, fetched_at timestamp, body string")
    found = event_records(pages).select("page_id", nested.get(F.col("rec"), "$.id").alias("id"))
    assert [tuple(r) for r in found.orderBy("id").collect()] == [(0, "a"), (0, "b")]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
