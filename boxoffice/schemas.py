"""Declared schemas of the raw tables and of the flat tables built from them."""

from pyspark.sql import types as T

EVENT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("country", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

ATTRACTION_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

AVAILABILITY = T.StructType([
    T.StructField("eventId", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("resaleStatus", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("checked_at", T.TimestampType()),
])

COUNTER_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("counter_id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("environment", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("reading_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

# One attempt to send one API request, with what came back.
API_EXCHANGES = T.StructType([
    T.StructField("exchange_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("request_no", T.IntegerType()),
    T.StructField("event_ids", T.ArrayType(T.StringType())),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("body", T.StringType()),
])

# One row per event record of a page.
FLAT_EVENTS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("trans_min", T.DoubleType()),
    T.StructField("trans_max", T.DoubleType()),
    T.StructField("presale_start", T.TimestampType()),
    T.StructField("presale_end", T.TimestampType()),
    T.StructField("pub_sale_start", T.TimestampType()),
    T.StructField("pub_sale_end", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_promoter", T.StringType()),
    T.StructField("event_attraction_ids", T.ArrayType(T.StringType())),
])

FLAT_EVENT_COLUMNS = [f.name for f in FLAT_EVENTS.fields]

# The event fields that describe an event, as opposed to where it was seen.
EVENT_CONTENT_COLUMNS = FLAT_EVENT_COLUMNS[4:]

# One row per attraction record of a page.
FLAT_ATTRACTIONS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("attraction_id", T.StringType()),
    T.StructField("attraction_name", T.StringType()),
    T.StructField("total_upcoming_attraction_events", T.LongType()),
    T.StructField("upcoming_attraction_ticketmaster_events", T.LongType()),
    T.StructField("attraction_genre", T.StringType()),
])

FLAT_ATTRACTION_COLUMNS = [f.name for f in FLAT_ATTRACTIONS.fields]

# A block of an availability ledger.
LEDGER = T.StructType([
    T.StructField("eventId", T.StringType()),
    T.StructField("index", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("previous_hash", T.StringType()),
    T.StructField("block_hash", T.StringType()),
])
