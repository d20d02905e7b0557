"""Turn saved response pages into one typed row per record.

A page body is parsed once into a variant; ``posexplode`` over its record list
gives one row per record in server order, and every column is a variant path
read inside whole-stage code generation. No Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import nested as N
from ..schemas import FLAT_ATTRACTION_COLUMNS, FLAT_EVENT_COLUMNS

PAGE_COLUMNS = ["page_id", "run_id", "fetched_at"]


def page_records(pages: DataFrame, resource: str, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``_embedded.<resource>`` of every page whose body is valid JSON.

    Returns the page columns ``page_id, run_id, fetched_at`` plus ``keep``, ``pos``
    (0-based place in the list) and ``rec`` (the record as a variant). Pages that
    are not valid JSON, or hold no record list, give no rows.
    """
    cols = PAGE_COLUMNS + [c for c in (keep or []) if c not in PAGE_COLUMNS]
    return pages.select(
        *cols, F.posexplode(N.body_records(F.col("body"), resource)).alias("pos", "rec")
    )


def event_records(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Event records of event pages; see ``page_records``."""
    return page_records(pages, "events", keep)


def attraction_records(pages: DataFrame) -> DataFrame:
    """Attraction records of attraction pages; see ``page_records``."""
    return page_records(pages, "attractions")


def event_columns(rec) -> list:
    """The typed event columns read from an event record variant."""
    return [
        N.get(rec, "$.id").alias("event_id"),
        N.get(rec, "$.name").alias("event_name"),
        N.first_or_self(rec, "classifications", "genre.name").alias("event_type"),
        N.first_or_self(rec, "priceRanges", "min", "double").alias("trans_min"),
        N.first_or_self(rec, "priceRanges", "max", "double").alias("trans_max"),
        N.instant(N.first_or_self(rec, "sales.presales", "startDateTime")).alias("presale_start"),
        N.instant(N.first_or_self(rec, "sales.presales", "endDateTime")).alias("presale_end"),
        N.instant(N.get(rec, "$.sales.public.startDateTime")).alias("pub_sale_start"),
        N.instant(N.get(rec, "$.sales.public.endDateTime")).alias("pub_sale_end"),
        N.local_date(N.first_or_self(rec, "dates", "start.localDate")).alias("event_date"),
        N.get(rec, "$.promoter.name").alias("event_promoter"),
        F.coalesce(N.field_ids(N.records(rec, "attractions")),
                   F.array().cast("array<string>")).alias("event_attraction_ids"),
    ]


def flatten_events(pages: DataFrame) -> DataFrame:
    """Every event record of every page as one typed row.

    For ``classifications``, ``priceRanges``, ``sales.presales`` and ``dates`` the
    first list element wins, or the object itself when the API sent one object; an
    empty list, an absent key or a missing leaf gives NULL. Later, cheaper price
    ranges and earlier presales are ignored, as the flat table always has held the
    first listed one. Names are kept unchanged and attraction ids keep their order
    and repeats. Key: ``page_id, pos``.
    """
    recs = event_records(pages)
    return recs.select("page_id", "pos", "run_id", "fetched_at", *event_columns(F.col("rec"))) \
        .select(*FLAT_EVENT_COLUMNS)


def attraction_columns(rec) -> list:
    """The typed attraction columns read from an attraction record variant."""
    return [
        N.get(rec, "$.id").alias("attraction_id"),
        N.get(rec, "$.name").alias("attraction_name"),
        N.get(rec, "$.upcomingEvents._total", "bigint").alias("total_upcoming_attraction_events"),
        N.get(rec, "$.upcomingEvents.ticketmaster", "bigint")
        .alias("upcoming_attraction_ticketmaster_events"),
        N.get(rec, "$.classifications[0].genre.name").alias("attraction_genre"),
    ]


def flatten_attractions(pages: DataFrame) -> DataFrame:
    """Every attraction record of every page as one typed row.

    ``upcomingEvents`` counts come from ``_total`` and ``ticketmaster`` (NULL when
    that key is absent); the genre is that of the first classification. Key:
    ``page_id, pos``.
    """
    return attraction_records(pages).select(
        "page_id", "pos", "run_id", "fetched_at", *attraction_columns(F.col("rec"))).select(*FLAT_ATTRACTION_COLUMNS)


def unnest_event_records(pages: DataFrame) -> DataFrame:
    """One row per event record in server order: ``page_id, run_id, pos, event_id``.

    Add a global running number with ``operators.ordering.add_ordinal``.
    """
    return event_records(pages).select("page_id", "run_id", "fetched_at", "pos",
                                       N.get(F.col("rec"), "$.id").alias("event_id"))


def event_attraction_links(pages: DataFrame) -> DataFrame:
    """One row per element of every record's ``_embedded.attractions`` list.

    ``link_pos`` is the element's place; ids are kept exactly as sent, and an id
    listed twice gives two rows. Key: ``page_id, pos, link_pos``.
    """
    recs = event_records(pages).select(
        "page_id", "pos", N.get(F.col("rec"), "$.id").alias("event_id"),
        N.records(F.col("rec"), "attractions").alias("links"))
    return recs.select("page_id", "pos", F.posexplode("links").alias("link_pos", "link"), "event_id") \
        .select("page_id", "pos", "link_pos", "event_id",
                N.get(F.col("link"), "$.id").alias("attraction_id"))


def event_price_ranges(pages: DataFrame) -> DataFrame:
    """Every price range of every event record, one row per range.

    A single range object counts as one range at index 0. Key: ``page_id, pos, range_idx``.
    """
    recs = event_records(pages).select(
        "page_id", "pos", N.get(F.col("rec"), "$.id").alias("event_id"),
        N.as_list(F.col("rec"), "priceRanges").alias("ranges"))
    r = F.col("r")
    return recs.select("page_id", "pos", "event_id", F.posexplode("ranges").alias("range_idx", "r")) \
        .select("page_id", "pos", "range_idx", "event_id",
                N.get(r, "$.type").alias("range_type"),
                N.get(r, "$.currency").alias("currency"),
                N.get(r, "$.min", "double").alias("min_price"),
                N.get(r, "$.max", "double").alias("max_price"))


def event_presales(pages: DataFrame) -> DataFrame:
    """Every presale of every event record, one row per presale, in list order.

    Key: ``page_id, pos, presale_idx``.
    """
    recs = event_records(pages).select(
        "page_id", "pos", N.get(F.col("rec"), "$.id").alias("event_id"),
        N.as_list(F.col("rec"), "sales.presales").alias("presales"))
    p = F.col("p")
    return recs.select("page_id", "pos", "event_id", F.posexplode("presales").alias("presale_idx", "p")) \
        .select("page_id", "pos", "presale_idx", "event_id",
                N.get(p, "$.name").alias("presale_name"),
                N.instant(N.get(p, "$.startDateTime")).alias("presale_start"),
                N.instant(N.get(p, "$.endDateTime")).alias("presale_end"),
                F.char_length(N.get(p, "$.description")).cast("int").alias("description_chars"))


def page_quarantine(pages: DataFrame, resource: str) -> DataFrame:
    """Pages that yield no record, with the reason: ``resource, page_id, run_id, reason``.

    ``invalid_json`` when the body does not parse; otherwise ``fault`` when the
    top-level object has a ``fault`` key; otherwise ``no_records`` when the record
    list is absent or empty. Exactly the pages ``page_records`` gives no rows for.
    """
    # The body is parsed in its own projection so that the three tests below
    # read one parsed value instead of each parsing the body again.
    parsed = pages.select("page_id", "run_id", N.parse_body(F.col("body")).alias("_v"))
    v = F.col("_v")
    # A key that is present holds a variant even when its JSON value is null, so
    # these tests see the key itself; indexing an object rather than a list gives NULL.
    has_fault = N.get(v, "$.fault", "variant").isNotNull()
    has_records = N.get(v, f"$._embedded.{resource}[0]", "variant").isNotNull()
    reason = (F.when(v.isNull(), F.lit("invalid_json"))
              .when(has_fault, F.lit("fault"))
              .when(~has_records, F.lit("no_records")))
    return parsed.select(F.lit(resource).alias("resource"), "page_id", "run_id", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


# Checks a clean event record passes, as reason code and the rule it tests.
RECORD_RULES = [
    ("no_id", "id absent or null"),
    ("no_name", "name absent or null"),
    ("no_genre", "classifications absent or empty, or its first element lacks genre.name"),
    ("no_date", "dates lacks start.localDate"),
    ("bad_date", "localDate is not a valid yyyy-MM-dd date"),
    ("no_attractions", "_embedded or its attractions list absent"),
    ("price_leaf", "first price range lacks min or max"),
    ("empty_list", "priceRanges or presales is an empty list"),
    ("no_public_sale", "sales or sales.public absent"),
]


def _record_violations(rec) -> list:
    date_text = N.first_or_self(rec, "dates", "start.localDate")
    first_range = N.first_element(rec, "priceRanges")

    def empty(path):
        return F.coalesce(F.size(N.get(rec, path, "array<variant>")) == 0, F.lit(False))

    return [
        ~N.has_value(rec, "$.id"),
        ~N.has_value(rec, "$.name"),
        N.first_or_self(rec, "classifications", "genre.name").isNull(),
        date_text.isNull(),
        date_text.isNotNull() & N.local_date(date_text).isNull(),
        ~N.is_list(rec, "$._embedded.attractions"),
        first_range.isNotNull() & (~N.has_key(first_range, "$.min") | ~N.has_key(first_range, "$.max")),
        empty("$.priceRanges") | empty("$.sales.presales"),
        ~N.is_object(rec, "$.sales.public"),
    ]


def event_record_violations(pages: DataFrame) -> DataFrame:
    """One row per event record and rule it breaks: ``page_id, pos, event_id, reason``.

    The rules are those in ``RECORD_RULES``: the fields the flat event table has
    always required. Records that break none give no rows.
    """
    rec = F.col("rec")
    checks = F.array(*[F.when(ok, F.lit(code)) for (code, _), ok in zip(RECORD_RULES, _record_violations(rec))])
    return event_records(pages).select(
        "page_id", "pos", N.get(rec, "$.id").alias("event_id"),
        F.explode(F.array_compact(checks)).alias("reason"))


def clean_events(pages: DataFrame) -> DataFrame:
    """Flat event rows of the records that break no rule of ``RECORD_RULES``."""
    rec = F.col("rec")
    ok = ~F.exists(F.array(*_record_violations(rec)), lambda x: x)
    return event_records(pages).where(ok) \
        .select("page_id", "pos", "run_id", "fetched_at", *event_columns(rec)).select(*FLAT_EVENT_COLUMNS)


# Reference SQL (DuckDB) for the flat tables, over views named after the raw tables.
# It reads the bodies with DuckDB's own JSON functions, so it shares no parsing
# logic with the variant paths above.

def _first_or_self_sql(field: str, leaf: str) -> str:
    return (f"CASE json_type(e, '$.{field}') "
            f"WHEN 'ARRAY' THEN json_extract_string(e, '$.{field}[0].{leaf}') "
            f"WHEN 'OBJECT' THEN json_extract_string(e, '$.{field}.{leaf}') END")


def _ts_sql(text: str) -> str:
    return f"TRY_CAST({text} AS TIMESTAMPTZ)"


FLAT_EVENTS_SQL = f"""
WITH pages AS (
  SELECT page_id, run_id, fetched_at, json_extract(body, '$._embedded.events[*]') AS recs
  FROM event_pages WHERE json_valid(body) AND json_type(body, '$._embedded.events') = 'ARRAY'
), recs AS (
  SELECT page_id, run_id, fetched_at, unnest(recs) AS e, unnest(range(len(recs))) AS pos FROM pages
)
SELECT page_id, CAST(pos AS INTEGER) AS pos, run_id, fetched_at,
  json_extract_string(e, '$.id') AS event_id,
  json_extract_string(e, '$.name') AS event_name,
  {_first_or_self_sql('classifications', 'genre.name')} AS event_type,
  TRY_CAST({_first_or_self_sql('priceRanges', 'min')} AS DOUBLE) AS trans_min,
  TRY_CAST({_first_or_self_sql('priceRanges', 'max')} AS DOUBLE) AS trans_max,
  {_ts_sql(_first_or_self_sql('sales.presales', 'startDateTime'))} AS presale_start,
  {_ts_sql(_first_or_self_sql('sales.presales', 'endDateTime'))} AS presale_end,
  {_ts_sql("json_extract_string(e, '$.sales.public.startDateTime')")} AS pub_sale_start,
  {_ts_sql("json_extract_string(e, '$.sales.public.endDateTime')")} AS pub_sale_end,
  CASE WHEN regexp_full_match({_first_or_self_sql('dates', 'start.localDate')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN TRY_CAST({_first_or_self_sql('dates', 'start.localDate')} AS DATE) END AS event_date,
  json_extract_string(e, '$.promoter.name') AS event_promoter,
  list_transform(json_extract(e, '$._embedded.attractions[*]'), lambda a: json_extract_string(a, '$.id'))
    AS event_attraction_ids
FROM recs
"""

FLAT_ATTRACTIONS_SQL = """
WITH pages AS (
  SELECT page_id, run_id, fetched_at, json_extract(body, '$._embedded.attractions[*]') AS recs
  FROM attraction_pages WHERE json_valid(body) AND json_type(body, '$._embedded.attractions') = 'ARRAY'
), recs AS (
  SELECT page_id, run_id, fetched_at, unnest(recs) AS e, unnest(range(len(recs))) AS pos FROM pages
)
SELECT page_id, CAST(pos AS INTEGER) AS pos, run_id, fetched_at,
  json_extract_string(e, '$.id') AS attraction_id,
  json_extract_string(e, '$.name') AS attraction_name,
  TRY_CAST(json_extract_string(e, '$.upcomingEvents._total') AS BIGINT) AS total_upcoming_attraction_events,
  TRY_CAST(json_extract_string(e, '$.upcomingEvents.ticketmaster') AS BIGINT)
    AS upcoming_attraction_ticketmaster_events,
  CASE WHEN json_type(e, '$.classifications') = 'ARRAY'
       THEN json_extract_string(e, '$.classifications[0].genre.name') END AS attraction_genre
FROM recs
"""

UNNEST_EVENT_RECORDS_SQL = f"""
SELECT page_id, run_id, pos,
  CAST(row_number() OVER (ORDER BY fetched_at, page_id, pos) - 1 AS BIGINT) AS ordinal, event_id
FROM ({FLAT_EVENTS_SQL})
"""

EVENT_ATTRACTION_LINKS_SQL = f"""
WITH f AS ({FLAT_EVENTS_SQL})
SELECT page_id, pos, CAST(i - 1 AS INTEGER) AS link_pos, event_id, event_attraction_ids[i] AS attraction_id
FROM f, range(1, len(event_attraction_ids) + 1) t(i)
"""

_RECORDS_SQL = """
WITH pages AS (
  SELECT page_id, run_id, fetched_at, json_extract(body, '$._embedded.events[*]') AS recs
  FROM event_pages WHERE json_valid(body) AND json_type(body, '$._embedded.events') = 'ARRAY'
), recs AS (
  SELECT page_id, run_id, fetched_at, unnest(recs) AS e, unnest(range(len(recs))) AS pos FROM pages
)
"""


def _list_or_object_sql(path: str) -> str:
    return (f"CASE json_type(e, '{path}') WHEN 'ARRAY' THEN json_extract(e, '{path}[*]') "
            f"WHEN 'OBJECT' THEN [json_extract(e, '{path}')] END")


EVENT_PRICE_RANGES_SQL = _RECORDS_SQL + f"""
, lists AS (SELECT page_id, CAST(pos AS INTEGER) AS pos, json_extract_string(e, '$.id') AS event_id,
                   {_list_or_object_sql('$.priceRanges')} AS l FROM recs)
SELECT page_id, pos, CAST(i - 1 AS INTEGER) AS range_idx, event_id,
  json_extract_string(l[i], '$.type') AS range_type, json_extract_string(l[i], '$.currency') AS currency,
  TRY_CAST(json_extract_string(l[i], '$.min') AS DOUBLE) AS min_price,
  TRY_CAST(json_extract_string(l[i], '$.max') AS DOUBLE) AS max_price
FROM lists, range(1, len(l) + 1) t(i)
"""

EVENT_PRESALES_SQL = _RECORDS_SQL + f"""
, lists AS (SELECT page_id, CAST(pos AS INTEGER) AS pos, json_extract_string(e, '$.id') AS event_id,
                   {_list_or_object_sql('$.sales.presales')} AS l FROM recs)
SELECT page_id, pos, CAST(i - 1 AS INTEGER) AS presale_idx, event_id,
  json_extract_string(l[i], '$.name') AS presale_name,
  TRY_CAST(json_extract_string(l[i], '$.startDateTime') AS TIMESTAMPTZ) AS presale_start,
  TRY_CAST(json_extract_string(l[i], '$.endDateTime') AS TIMESTAMPTZ) AS presale_end,
  CAST(length(json_extract_string(l[i], '$.description')) AS INTEGER) AS description_chars
FROM lists, range(1, len(l) + 1) t(i)
"""


def _quarantine_sql(table: str, resource: str) -> str:
    return f"""
SELECT '{resource}' AS resource, page_id, run_id,
  CASE WHEN NOT json_valid(body) THEN 'invalid_json'
       WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'fault') THEN 'fault'
       WHEN coalesce(json_type(body, '$._embedded.{resource}') <> 'ARRAY', true)
            OR json_array_length(body, '$._embedded.{resource}') = 0 THEN 'no_records' END AS reason
FROM {table}"""


PAGE_QUARANTINE_SQL = f"""
SELECT * FROM ({_quarantine_sql('event_pages', 'events')}
               UNION ALL {_quarantine_sql('attraction_pages', 'attractions')}) WHERE reason IS NOT NULL
"""
