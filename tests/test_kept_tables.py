"""Jobs that keep a table: run by run, with one run repeated, they end as if built at once."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from boxoffice import queries as q
from boxoffice.operators import ledger
from boxoffice.schemas import AVAILABILITY
from boxoffice.settings import stored
from boxoffice.sinks.kept import KeptTable
from boxoffice.sources import tables
from boxoffice.streaming.availability import current_availability, merge_latest

SOURCES = {"event_pages": tables.event_pages, "attraction_pages": tables.attraction_pages,
           "availability": tables.availability}


def rows(df, cols):
    return Counter(tuple(map(str, r)) for r in df.select(*cols).collect())


@pytest.mark.parametrize("job, source", [
    (q.events_current_merge, "event_pages"), (q.attractions_current_merge, "attraction_pages"),
    (q.event_price_history, "event_pages"), (q.ledger_chain, "availability")])
def test_run_by_run_equals_all_at_once(spark, sf001, scratch, job, source):
    table = SOURCES[source](spark, sf001)
    runs = [r[0] for r in table.groupBy("run_id").agg(F.min("fetched_at" if "pages" in source else "checked_at").alias("t"))
            .orderBy("t").collect()]
    half = len(runs) // 2
    for i, part in enumerate([runs[:half], runs[half:], runs[half:]]):
        folder = f"{scratch}/in-{i}"
        table.where(F.col("run_id").isin(part)).write.parquet(f"{folder}/{source}.parquet")
        got = job(spark, folder, out_root=f"{scratch}/kept")
    want = job(spark, sf001)
    assert rows(got, want.columns) == rows(want, want.columns)


def test_price_history_takes_runs_in_any_order(spark, sf001, scratch):
    pages = tables.event_pages(spark, sf001)
    runs = sorted(r[0] for r in pages.select("run_id").distinct().collect())
    part = lambda i: (F.col("run_id").isin(runs[i::3])) | (F.col("page_id") % 7 == i)
    for i in (1, 2, 0):
        pages.where(part(i)).write.parquet(f"{scratch}/in-{i}/event_pages.parquet")
        got = q.event_price_history(spark, f"{scratch}/in-{i}", out_root=f"{scratch}/kept")
    want = q.event_price_history(spark, sf001)
    assert rows(got, want.columns) == rows(want, want.columns)
    assert want.where("version > 1").count() > 100


def test_repeats_of_a_chained_row_get_their_own_blocks(spark, sf001, scratch):
    avail = tables.availability(spark, sf001).where("eventId IS NOT NULL")
    last = avail.groupBy("eventId").agg(F.max_by(F.struct("*"), F.struct("checked_at", "run_id", "status", "resaleStatus")).alias("r")) \
        .select("r.*").select(avail.columns)
    last.write.parquet(f"{scratch}/one/availability.parquet")
    last.unionAll(last).unionAll(last).write.parquet(f"{scratch}/three/availability.parquet")
    q.ledger_chain(spark, f"{scratch}/one", out_root=f"{scratch}/kept")
    got = q.ledger_chain(spark, f"{scratch}/three", out_root=f"{scratch}/kept")
    want = q.ledger_chain(spark, f"{scratch}/three")
    assert rows(got, want.columns) == rows(want, want.columns)


def test_a_write_that_was_not_listed_changes_nothing(spark, scratch):
    table = KeptTable(spark, scratch + "/t")
    assert table.read() is None and table.through() is None
    table.replace(spark.range(3))
    spark.range(9).write.parquet(scratch + "/t/data-stopped")
    assert table.read().count() == 3
    table.add(spark.range(2))
    assert table.read().count() == 5 and table.additions() == 1
    assert table.replace(table.read().where("id = 1")).count() == 2 and table.additions() == 0


def test_latest_availability_over_many_merges(spark, sf001, scratch):
    rows_ = tables.availability(spark, sf001).limit(0)
    assert current_availability(spark, scratch + "/none").collect() == []
    # Made-up records: event a turns from sold out to available, in the wrong order, one of them twice.
    for at, status in [(3, "new"), (1, "old"), (3, "new"), (2, "mid"), (None, None)]:
        made = spark.sql(f"SELECT 'a' eventId, '{status}' status, 'x' resaleStatus, 'r' run_id, timestamp_seconds({at}) checked_at") \
            if at else rows_
        merge_latest(spark.createDataFrame(made.collect(), AVAILABILITY), scratch + "/t", merge_every=2)
    assert [r.status for r in current_availability(spark, scratch + "/t").collect()] == ["new"]


def test_verify_sees_repeated_blocks_and_changed_times(spark, sf001):
    avail = tables.availability(spark, sf001).where("eventId IS NOT NULL")
    ids = [r[0] for r in avail.groupBy("eventId").count().where("count > 1").orderBy("eventId").limit(2).collect()]
    avail = avail.where(F.col("eventId").isin(ids))
    chain = ledger.ledger_chain(avail)
    # Made-up damage: one chain holds its second block twice, the other a wrong time.
    twice = chain.where((F.col("eventId") == ids[0]) & (F.col("index") == 2))
    moved = F.when((F.col("eventId") == ids[1]) & (F.col("index") == 1), F.lit("1970-01-01 00:00:00.000000"))
    stored = chain.withColumn("timestamp", F.coalesce(moved, "timestamp")).unionByName(twice)
    assert {tuple(r) for r in ledger.ledger_verify(stored, avail).collect()} == {(ids[0], 2, "extra"), (ids[1], 1, "link")}


def test_verify_keeps_its_verdicts_on_odd_blocks(spark):
    # Made-up records of two blocks each, and made-up damage to the second one.
    cases = {"whole": ("payload", "payload", None), "upper": ("payload", "upper(payload)", "payload"),
             "line": ("payload", "payload || '\\n'", "payload"), "empty": ("payload", "NULL", "payload"),
             "hash": ("block_hash", "NULL", "link"), "before": ("previous_hash", "NULL", "link"),
             "untimed": ("timestamp", "timestamp", "link"), "named": ("timestamp", "'None'", "link")}
    untimed = ("untimed", "named")
    rows = [(i, "s", "r", run, None if i in untimed and run == "2" else at) for i in (*cases, None)
            for run, at in (("1", datetime(2026, 1, 1)), ("2", datetime(2026, 1, 2)))]
    # Rows without a time come first in their chain.
    at = {i: 1 if i in untimed else 2 for i in cases}
    avail = spark.createDataFrame(rows, AVAILABILITY)
    stored = ledger.ledger_chain(avail)
    for i, (column, value, _) in cases.items():
        stored = stored.withColumn(column, F.expr(f"CASE WHEN eventId = '{i}' AND index = {at[i]} THEN {value} ELSE {column} END"))
    want = {(i, at[i], reason) for i, (_, _, reason) in cases.items() if reason} | {(None, 1, "extra")}
    assert {tuple(r) for r in ledger.ledger_verify(stored, avail).collect()} == want


def test_verify_shuffles_two_hashes_a_block_and_only_once(spark, sf001):
    avail = tables.availability(spark, sf001)
    chain = stored(ledger.ledger_chain(avail), "chain")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = ledger.ledger_verify(chain, avail)._jdf.queryExecution().executedPlan()
        moved, plans = [], [plan]
        while plans:
            node = plans.pop()
            plans += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName() == "AdaptiveSparkPlan":
                plans.append(node.executedPlan())
            if node.nodeName() == "Exchange":
                moved.append([node.output().apply(i).name() for i in range(node.output().size())])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Rows to link, both sides of the comparison, and the first bad block of each event.
    assert len(moved) == 4
    compared = [c for c in moved if "index" in c]
    assert sorted(compared) == [["eventId", "index", "e_payload", "e_block_hash"], ["eventId", "index", "payload", "block_hash"]]
