"""Reports over a few made-up pages, lookups and readings, compared with rows worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F

from boxoffice import queries as q
from boxoffice.schemas import ATTRACTION_PAGES, AVAILABILITY, COUNTER_READINGS, EVENT_PAGES

MORNING, EVENING = "20260105_060000", "20260105_180000"
OPEN, GONE, FEW, UNKNOWN = "TICKETS_AVAILABLE", "TICKETS_NOT_AVAILABLE", "FEW_TICKETS_LEFT", "UNKNOWN"


def event(event_id, name, prices=None, genre=None, acts=(), **more):
    record = {"id": event_id, "name": name, "_embedded": {"attractions": [{"id": a} for a in acts]}, **more}
    if prices:
        record["priceRanges"] = [{"min": prices[0], "max": prices[1]}]
    if genre:
        record["classifications"] = [{"genre": {"name": genre}}]
    return record


SALES = {"public": {"startDateTime": "2026-01-10T10:00:00Z", "endDateTime": "2026-01-11T16:00:00Z"},
         "presales": [{"startDateTime": "2026-01-09T22:00:00Z", "endDateTime": "2026-01-10T09:00:00Z"}]}

# All made up for the test. E2 and e2 are different events; E1 stands twice in the later page.
EVENT_BODIES = [
    [event("E1", "Opera", (10, 50), "Arts", ["A1", "A1", "A2"]), event("E2", "Game", (20, 20), "Sport", ["A2"]),
     event("E3", "Free run", None, "Sport", ["A9"])],
    [event("E1", "Opera Gala", (12, 60), "Arts", ["A1", "A3", "A1"], sales=SALES, dates={"start": {"localDate": "2026-03-01"}}),
     event("e2", " game ", (20, 30), None, ["A2"]), event("E1", "Opera again", (12, 60), "Arts")],
]
ATTRACTION_BODIES = [
    [{"id": "A1", "name": "Ann", "upcomingEvents": {"_total": 5, "ticketmaster": 3}},
     {"id": "A2", "name": "Bob", "upcomingEvents": {"_total": 1}}],
    [{"id": "A1", "name": "Ann B", "upcomingEvents": {"_total": 2}}],
]
LOOKUPS = [("E1", OPEN, UNKNOWN, MORNING, "2026-01-05 06:10:00"), ("E1", OPEN, UNKNOWN, MORNING, "2026-01-05 06:10:00"),
           ("ZZ", UNKNOWN, UNKNOWN, MORNING, "2026-01-05 06:10:00"), ("E1", GONE, UNKNOWN, EVENING, "2026-01-05 18:10:00"),
           ("e1", OPEN, OPEN, EVENING, "2026-01-05 18:10:00"), ("E2", FEW, UNKNOWN, EVENING, "2026-01-05 18:11:00")]
READINGS = [(1, "c1", "E1", "prod", "throughput", "2026-01-05 10:05:00", "2026-01-05 10:06:00", 5.0),
            (1, "c1", "E1", "prod", "throughput", "2026-01-05 10:05:00", "2026-01-05 10:06:00", 5.0),
            (2, "c1", "E1", "prod", "throughput", "2026-01-05 10:59:59", "2026-01-05 12:30:00", None),
            (3, "c1", None, "prod", "throughput", "2026-01-05 12:00:00", "2026-01-05 11:59:58", 2.5),
            (4, "c2", "E1", "staging", "throughput", "2026-01-06 00:00:00", "2026-01-06 00:01:00", 5.0),
            (5, "c2", "E1", "prod", "queue_length", "2026-01-05 10:10:00", "2026-01-05 13:00:01", 7.0)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, schema):
        texts = ", ".join(f"{f.name} {'string' if f.dataType.typeName() == 'timestamp' else f.dataType.simpleString()}" for f in schema)
        df = spark.createDataFrame(rows, texts)
        df.select(*(F.col(f.name).cast(f.dataType) for f in schema)).write.parquet(f"{folder}/{name}.parquet")

    runs = [(1, MORNING, "2026-01-05 06:01:00"), (2, EVENING, "2026-01-05 18:01:00")]
    body = lambda kind, records: json.dumps({"_embedded": {kind: records}})
    write("event_pages", [(*r, "US", None, 0, 200, body("events", b)) for r, b in zip(runs, EVENT_BODIES)], EVENT_PAGES)
    write("attraction_pages", [(*r, 0, 200, body("attractions", b)) for r, b in zip(runs, ATTRACTION_BODIES)], ATTRACTION_PAGES)
    write("availability", LOOKUPS, AVAILABILITY)
    write("counter_readings", READINGS, COUNTER_READINGS)
    return folder


EXPECTED = {
    "events_current_merge": ("event_id event_name page_id pos", [
        ("E1", "Opera Gala", 2, 0), ("E2", "Game", 1, 1), ("E3", "Free run", 1, 2), ("e2", " game ", 2, 1)]),
    "event_price_history": ("event_id version trans_min trans_max valid_from valid_to is_current", [
        ("E1", 1, 10.0, 50.0, "2026-01-05 06:01:00", "2026-01-05 18:01:00", False),
        ("E1", 2, 12.0, 60.0, "2026-01-05 18:01:00", None, True),
        ("E2", 1, 20.0, 20.0, "2026-01-05 06:01:00", None, True),
        ("E3", 1, None, None, "2026-01-05 06:01:00", None, True),
        ("e2", 1, 20.0, 30.0, "2026-01-05 18:01:00", None, True)]),
    "join_event_inventory": ("page_id pos event_id status", [
        (1, 0, "E1", OPEN), (1, 0, "E1", OPEN), (2, 0, "E1", GONE), (2, 2, "E1", GONE)]),
    "semi_join_inventory": ("eventId run_id status", [
        ("E1", MORNING, OPEN), ("E1", MORNING, OPEN), ("E1", EVENING, GONE)]),
    "orphan_availability": ("eventId n_rows case_only_match", [("ZZ", 1, False), ("e1", 1, True)]),
    "join_event_attractions": ("event_id event_name attraction_id attraction_name", [
        ("E1", "Opera Gala", "A1", "Ann B"), ("E2", "Game", "A2", "Bob"), ("e2", " game ", "A2", "Bob")]),
    "attraction_price_extremes": ("attraction_id lowest_price lowest_event_id highest_price highest_event_id", [
        ("A1", 12.0, "E1", 60.0, "E1"), ("A2", 20.0, "E2", 30.0, "e2")]),
    "upcoming_count_reconciliation": ("attraction_id declared_total declared_ticketmaster found gap", [
        ("A1", 2, None, 1, 1), ("A2", 1, None, 2, -1)]),
    "top_attractions_by_events": ("rank attraction_id attraction_name events", [
        (1, "A2", "Bob", 2), (2, "A1", "Ann B", 1), (3, "A3", None, 1), (4, "A9", None, 1)]),
    "genre_price_summary": ("event_type events priced min_price max_price avg_min_price", [
        ("Arts", 1, 1, 12.0, 60.0, 12.0), ("Sport", 2, 1, 20.0, 20.0, 20.0), (None, 1, 1, 20.0, 30.0, 20.0)]),
    "sale_window_metrics": ("event_id public_sale_hours presale_lead_hours days_on_sale", [
        ("E1", 30.0, 12.0, 50), ("E2", None, None, None), ("E3", None, None, None), ("e2", None, None, None)]),
    "availability_transitions": ("eventId checked_at prev_status status", [
        ("E1", "2026-01-05 06:10:00", None, OPEN), ("E1", "2026-01-05 18:10:00", OPEN, GONE),
        ("E2", "2026-01-05 18:11:00", None, FEW), ("ZZ", "2026-01-05 06:10:00", None, UNKNOWN),
        ("e1", "2026-01-05 18:10:00", None, OPEN)]),
    "sellout_first_seen": ("eventId first_sold_out first_run runs_before", [("E1", "2026-01-05 18:10:00", EVENING, 1)]),
    "dedup_counter_readings": ("reading_id value", [(1, 5.0), (2, None), (3, 2.5), (4, 5.0), (5, 7.0)]),
    "streaming_counter_dedup": ("reading_id value", [(1, 5.0), (2, None), (3, 2.5), (4, 5.0), (5, 7.0)]),
    "streaming_hourly_throughput": ("environment metric hour readings total", [
        ("prod", "throughput", "2026-01-05 10:00:00", 2, 5.0), ("prod", "throughput", "2026-01-05 12:00:00", 1, 2.5),
        ("staging", "throughput", "2026-01-06 00:00:00", 1, 5.0)]),
    "hourly_throughput_by_event": ("event_id hour readings total", [
        ("E1", "2026-01-05 10:00:00", 2, 5.0), (None, "2026-01-05 12:00:00", 1, 2.5)]),
    "throughput_moving_average": ("hour value avg_3h", [
        ("2026-01-05 10:00:00", 5.0, 5.0), ("2026-01-05 11:00:00", 0.0, 2.5), ("2026-01-05 12:00:00", 2.5, 2.5)]),
    "daily_throughput_rollup": ("level environment day readings total", [
        ("day", "prod", "2026-01-05", 3, 7.5), ("day", "staging", "2026-01-06", 1, 5.0), ("environment", "prod", None, 3, 7.5),
        ("environment", "staging", None, 1, 5.0), ("all", None, None, 4, 12.5)]),
    "peak_hours_top_k": ("environment rank hour total", [
        ("prod", 1, "2026-01-05 10:00:00", 5.0), ("prod", 2, "2026-01-05 12:00:00", 2.5), ("staging", 1, "2026-01-06 00:00:00", 5.0)]),
    "late_readings_report": ("environment day readings late early max_delay_s", [
        ("prod", "2026-01-05", 4, 2, 1, 10201), ("staging", "2026-01-06", 1, 0, 0, 60)]),
    "counter_activity_summary": ("counter_id readings first_reading last_reading total_throughput null_values environments", [
        ("c1", 3, "2026-01-05 10:05:00", "2026-01-05 12:00:00", 7.5, 1, ["prod"]),
        ("c2", 2, "2026-01-05 10:10:00", "2026-01-06 00:00:00", 5.0, 0, ["prod", "staging"])]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_gives_the_rows_worked_out_by_hand(spark, tables, name):
    columns, want = EXPECTED[name]
    df = getattr(q, name)(spark, tables)
    kinds = {f.name: f.dataType.typeName() for f in df.schema}
    got = df.select(*(F.col(c).cast("string") if kinds[c] in ("timestamp", "date") else F.col(c) for c in columns.split())).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
