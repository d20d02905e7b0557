"""Current-state merges, run snapshots and slowly changing histories.

"Latest per key" is a ``row_number() == 1`` filter. Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so each map task keeps one row per key
and a key that holds a large share of the rows is cut down before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordering import with_previous
from .records import FLAT_ATTRACTIONS_SQL, FLAT_EVENTS_SQL



def record_recency() -> list[Column]:
    """Newest record first: greatest ``fetched_at``, then greatest ``page_id``, then least ``pos``."""
    return [F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("pos").asc()]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per ``keys`` under ``order``; ``order`` must break all ties."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def upsert_latest(current: DataFrame, batch: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Merge ``batch`` into ``current``: newer rows replace, new keys insert, the rest stay.

    Merging runs one at a time, in any split, equals merging them all at once.
    """
    return latest_per_key(current.unionByName(batch), keys, order)


def events_current(flat_events: DataFrame) -> DataFrame:
    """The latest version of every event: greatest ``fetched_at``, then ``page_id``, then least ``pos``."""
    return latest_per_key(flat_events.where(F.col("event_id").isNotNull()), ["event_id"], record_recency())


def attractions_current(flat_attractions: DataFrame) -> DataFrame:
    """The latest version of every attraction, ordered as for events."""
    return latest_per_key(flat_attractions.where(F.col("attraction_id").isNotNull()),
                          ["attraction_id"], record_recency())


def run_snapshot(flat_events: DataFrame, run_id: str) -> DataFrame:
    """One row per event of run ``run_id``: its latest record within that run."""
    return events_current(flat_events.where(F.col("run_id") == F.lit(run_id)))


# Columns whose change makes an event "changed" between two snapshots.
SNAPSHOT_COMPARED = ["event_name", "event_type", "trans_min", "trans_max", "pub_sale_start",
                     "pub_sale_end", "event_date", "event_promoter"]


def snapshot_diff(flat_events: DataFrame, old_run: str, new_run: str) -> DataFrame:
    """Events added, removed or changed between the snapshots of two runs.

    ``change`` is ``added``, ``removed`` or ``changed``; unchanged events are left
    out. NULL equals NULL when comparing.
    """
    cols = ["event_id"] + SNAPSHOT_COMPARED
    old = run_snapshot(flat_events, old_run).select(*[F.col(c).alias(f"o_{c}") for c in cols])
    new = run_snapshot(flat_events, new_run).select(*[F.col(c).alias(f"n_{c}") for c in cols])
    j = old.join(new, F.col("o_event_id") == F.col("n_event_id"), "full_outer")
    differs = F.lit(False)
    for c in SNAPSHOT_COMPARED:
        differs = differs | ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    change = (F.when(F.col("o_event_id").isNull(), F.lit("added"))
              .when(F.col("n_event_id").isNull(), F.lit("removed"))
              .when(differs, F.lit("changed")))
    return j.select(F.coalesce("o_event_id", "n_event_id").alias("event_id"), change.alias("change"),
                    F.col("o_trans_min").alias("old_min"), F.col("o_trans_max").alias("old_max"),
                    F.col("n_trans_min").alias("new_min"), F.col("n_trans_max").alias("new_max")) \
        .where(F.col("change").isNotNull())


def value_history(records: DataFrame, key: str, values: list[str],
                  order: tuple[str, ...] = ("fetched_at", "page_id", "pos")) -> DataFrame:
    """A slowly changing history of ``values`` per ``key``.

    Records of a key are taken in ``order``; a version starts at the first record
    and wherever ``values`` differ from the record before (NULL equals NULL). One
    row per version: ``key, version, *values, valid_from`` (the first column of
    ``order`` at the version's start), ``valid_to`` (start of the next version,
    NULL for the last) and ``is_current``. Change points are found without
    gathering a key's records in one task; only the versions, far fewer than the
    records, are numbered per key.
    """
    recs = records.where(F.col(key).isNotNull()).select(key, *order, *values)
    marked = with_previous(recs, [key], list(order), values)
    starts = marked.where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.struct(*values)))
    v = Window.partitionBy(key).orderBy(*order)
    return starts.select(
        key, F.row_number().over(v).cast("int").alias("version"), *values,
        F.col(order[0]).alias("valid_from"), F.lead(order[0]).over(v).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def price_history(flat_events: DataFrame) -> DataFrame:
    """A slowly changing history of each event's price range ``(trans_min, trans_max)``.

    See ``value_history``; records are ordered by ``fetched_at, page_id, pos``.
    """
    return value_history(flat_events, "event_id", ["trans_min", "trans_max"])


def attraction_upcoming_history(flat_attractions: DataFrame) -> DataFrame:
    """A slowly changing history of each attraction's declared upcoming-event counts.

    One row per period during which ``total_upcoming_attraction_events`` and
    ``upcoming_attraction_ticketmaster_events`` stayed the same; see ``value_history``.
    """
    return value_history(flat_attractions, "attraction_id",
                         ["total_upcoming_attraction_events", "upcoming_attraction_ticketmaster_events"])


def merge_price_history(history: DataFrame, flat_events: DataFrame) -> DataFrame:
    """Merge newly saved records into a stored price history.

    New records later than an event's open version either extend it (same prices)
    or close it and open a new version. Records must be later than the stored
    history; the result equals ``price_history`` over all records.
    """
    new = flat_events.where(F.col("event_id").isNotNull()) \
        .select("event_id", "fetched_at", "page_id", "pos", "trans_min", "trans_max")
    closed = history.where(~F.col("is_current"))
    # The open version stands in as a record placed before every new record of
    # its event (NULL page and place sort first at the same instant).
    open_rows = history.where(F.col("is_current")).select(
        "event_id", F.col("valid_from").alias("fetched_at"), F.lit(None).cast("bigint").alias("page_id"),
        F.lit(None).cast("int").alias("pos"), "trans_min", "trans_max", F.col("version").alias("_base"))
    seq = open_rows.unionByName(new.withColumn("_base", F.lit(None).cast("int")))
    order = ["fetched_at", "page_id", "pos"]
    marked = with_previous(seq, ["event_id"], order, ["trans_min", "trans_max"])
    starts = marked.where(F.col("_prev").isNull()
                          | ~F.col("_prev").eqNullSafe(F.struct("trans_min", "trans_max")))
    # Only version starts, far fewer than records, are numbered per event.
    v = Window.partitionBy("event_id").orderBy(*order)
    base = F.coalesce(F.max("_base").over(Window.partitionBy("event_id")), F.lit(1))
    reopened = starts.select(
        "event_id", (base + F.row_number().over(v) - 1).cast("int").alias("version"),
        "trans_min", "trans_max", F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(v).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
    return closed.unionByName(reopened)


# Reference SQL (DuckDB).
EVENTS_CURRENT_SQL = f"""
SELECT * EXCLUDE (_r) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, page_id DESC, pos) AS _r
  FROM ({FLAT_EVENTS_SQL}) WHERE event_id IS NOT NULL) WHERE _r = 1
"""

ATTRACTIONS_CURRENT_SQL = f"""
SELECT * EXCLUDE (_r) FROM (
  SELECT *, row_number() OVER (PARTITION BY attraction_id ORDER BY fetched_at DESC, page_id DESC, pos) AS _r
  FROM ({FLAT_ATTRACTIONS_SQL}) WHERE attraction_id IS NOT NULL) WHERE _r = 1
"""

def value_history_sql(source_sql: str, key: str, values: list[str]) -> str:
    """Reference SQL (DuckDB) of ``value_history`` over the rows of ``source_sql``."""
    vals = ", ".join(values)
    lags = ", ".join(f"lag({c}) OVER w AS _p_{c}" for c in values)
    differs = " OR ".join(f"_p_{c} IS DISTINCT FROM {c}" for c in values)
    return f"""
WITH r AS (
  SELECT {key}, fetched_at, page_id, pos, {vals}, {lags}, row_number() OVER w AS _n
  FROM ({source_sql}) WHERE {key} IS NOT NULL
  WINDOW w AS (PARTITION BY {key} ORDER BY fetched_at, page_id, pos)),
s AS (SELECT * FROM r WHERE _n = 1 OR {differs})
SELECT {key}, CAST(row_number() OVER w AS INTEGER) AS version, {vals},
  fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to, lead(fetched_at) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY {key} ORDER BY fetched_at, page_id, pos)
"""


ATTRACTION_UPCOMING_HISTORY_SQL = value_history_sql(
    FLAT_ATTRACTIONS_SQL, "attraction_id",
    ["total_upcoming_attraction_events", "upcoming_attraction_ticketmaster_events"])

PRICE_HISTORY_SQL = f"""
WITH r AS (
  SELECT event_id, fetched_at, page_id, pos, trans_min, trans_max,
    lag(trans_min) OVER w AS pmin, lag(trans_max) OVER w AS pmax, row_number() OVER w AS n
  FROM ({FLAT_EVENTS_SQL}) WHERE event_id IS NOT NULL
  WINDOW w AS (PARTITION BY event_id ORDER BY fetched_at, page_id, pos)),
s AS (SELECT * FROM r WHERE n = 1 OR pmin IS DISTINCT FROM trans_min OR pmax IS DISTINCT FROM trans_max)
SELECT event_id, CAST(row_number() OVER w AS INTEGER) AS version, trans_min, trans_max,
  fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to, lead(fetched_at) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY event_id ORDER BY fetched_at, page_id, pos)
"""

SNAPSHOT_DIFF_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id FROM event_pages ORDER BY run_id DESC LIMIT 2),
  r AS (SELECT max(run_id) AS new_run, CASE WHEN count(*) = 2 THEN min(run_id) ELSE max(run_id) END AS old_run
        FROM runs),
  f AS (SELECT * FROM ({FLAT_EVENTS_SQL}) WHERE event_id IS NOT NULL),
  snap AS (SELECT * EXCLUDE (_r) FROM (SELECT *, row_number() OVER (PARTITION BY run_id, event_id
             ORDER BY fetched_at DESC, page_id DESC, pos) AS _r FROM f) WHERE _r = 1),
  o AS (SELECT * FROM snap WHERE run_id = (SELECT old_run FROM r)),
  n AS (SELECT * FROM snap WHERE run_id = (SELECT new_run FROM r)),
  j AS (SELECT coalesce(o.event_id, n.event_id) AS event_id,
    CASE WHEN o.event_id IS NULL THEN 'added' WHEN n.event_id IS NULL THEN 'removed'
         WHEN o.event_name IS DISTINCT FROM n.event_name OR o.event_type IS DISTINCT FROM n.event_type
           OR o.trans_min IS DISTINCT FROM n.trans_min OR o.trans_max IS DISTINCT FROM n.trans_max
           OR o.pub_sale_start IS DISTINCT FROM n.pub_sale_start OR o.pub_sale_end IS DISTINCT FROM n.pub_sale_end
           OR o.event_date IS DISTINCT FROM n.event_date OR o.event_promoter IS DISTINCT FROM n.event_promoter
         THEN 'changed' END AS change,
    o.trans_min AS old_min, o.trans_max AS old_max, n.trans_min AS new_min, n.trans_max AS new_max
    FROM o FULL OUTER JOIN n ON o.event_id = n.event_id)
SELECT * FROM j WHERE change IS NOT NULL
"""
