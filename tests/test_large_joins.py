"""Joins stay fit for tables that outgrow what their files or names suggest."""

import json
from threading import Timer

from pyspark.sql import functions as F

from boxoffice import queries as q
from boxoffice.operators import reports


def test_records_of_compressed_pages_are_not_broadcast(spark, tmp_path, capsys):
    events = [{"id": f"E{i}", "name": f"Made-up night {i}"} for i in range(200)]
    body = json.dumps({"_embedded": {"events": [e | {"info": "See the venue's page. " * 50} for e in events]}})
    pages = spark.range(100).select(F.col("id").alias("page_id"), F.lit("r1").alias("run_id"), F.current_timestamp().alias("fetched_at"),
                                    F.lit(None).cast("string").alias("country"), F.lit(None).cast("string").alias("keyword"),
                                    F.lit(0).alias("page_no"), F.lit(200).alias("page_size"), F.lit(body).alias("body"))
    pages.coalesce(1).write.parquet(f"{tmp_path}/event_pages.parquet")
    spark.range(20_000).select(F.concat(F.lit("E"), "id").alias("eventId"), F.sha2(F.col("id").cast("string"), 256).alias("status"),
                               F.lit("none").alias("resaleStatus"), F.lit("r1").alias("run_id"), F.current_timestamp().alias("checked_at")) \
        .coalesce(1).write.parquet(f"{tmp_path}/availability.parquet")
    size = sum(f.stat().st_size for f in (tmp_path / "event_pages.parquet").glob("*.parquet"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(size // 10))
    try:
        for query in (q.join_event_inventory, q.semi_join_inventory):
            query(spark, str(tmp_path)).explain()
            assert "Broadcast" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_mentions_of_a_name_that_many_attractions_bear(spark):
    n = 60_000
    events = spark.range(n).select(F.concat(F.lit("e"), "id").alias("event_id"), F.lit("The Made-up Band live").alias("event_name"),
                                   F.array(F.concat(F.lit("a"), F.col("id") * 2)).alias("event_attraction_ids"))
    attractions = spark.range(n).select(F.concat(F.lit("a"), "id").alias("attraction_id"), F.lit("the made-up  band").alias("attraction_name"))
    # Every event beside every bearer of the name would be billions of rows.
    spark.addTag("mentions")
    limit = Timer(90, spark.interruptTag, ["mentions"])
    limit.start()
    try:
        got = reports.attraction_mentions(events, attractions).groupBy("mention", "attractions", "linked").count().collect()
    finally:
        limit.cancel()
        spark.removeTag("mentions")
    assert sorted(map(tuple, got)) == [("the made-up band", n, False, n // 2), ("the made-up band", n, True, n // 2)]
