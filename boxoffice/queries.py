"""Named queries over a folder of saved tables.

Each query takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with declared schemas and returns a DataFrame. Queries with
parameters take them as keyword arguments; the defaults are derived from the
tables (for example the latest run), so a query runs as-is on any folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from .operators import approx, availability as av, counters, events as ev, filters, graph, joins
from .operators import latest, ledger, proofs, records, reports, runs
from .operators.ordering import add_ordinal
from .plans import parse, warehouse
from .schemas import COUNTER_READINGS, EVENT_CONTENT_COLUMNS
from .settings import scratch_dir, stored
from .sinks.kept import KeptTable
from .sources import tables
from .streaming import availability as stream_availability
from .streaming import counters as stream_counters
from .streaming import deadlines
from .streaming import pages as stream_pages
from .streaming.runner import table_source

# Inputs ------------------------------------------------------------------------------------------


def flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.flatten_events(tables.event_pages(spark, data_dir))


def flat_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.flatten_attractions(tables.attraction_pages(spark, data_dir))


def current_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest.events_current(flat_events(spark, data_dir))


def current_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest.attractions_current(flat_attractions(spark, data_dir))


def _scalar(df: DataFrame):
    row = df.first()
    return None if row is None else row[0]


def latest_run(spark: SparkSession, data_dir: str) -> str | None:
    """The greatest run stamp that has event pages."""
    return _scalar(tables.event_pages(spark, data_dir, spread=False).agg(F.max("run_id")))


def _two_latest_runs(spark: SparkSession, data_dir: str) -> tuple[str | None, str | None]:
    rows = tables.event_pages(spark, data_dir, spread=False).select("run_id").distinct() \
        .orderBy(F.col("run_id").desc()).limit(2).collect()
    ids = [r[0] for r in rows]
    if not ids:
        return None, None
    return (ids[1] if len(ids) > 1 else ids[0]), ids[0]


def _most_frequent(df: DataFrame, col: str):
    return _scalar(df.where(F.col(col).isNotNull()).groupBy(col).count()
                   .orderBy(F.col("count").desc(), F.col(col).asc()).select(col).limit(1))


def _kept(spark: SparkSession, name: str, out_root: str | None) -> KeptTable:
    """The table a job keeps under ``out_root``, by default a fresh one under the checkpoint folder."""
    return KeptTable(spark, out_root or scratch_dir(spark, name))


# Flattening --------------------------------------------------------------------------------------


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved event record as one typed row."""
    return flat_events(spark, data_dir)


def flatten_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved attraction record as one typed row."""
    return flat_attractions(spark, data_dir)


def unnest_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event record with a gap-free global number in fetch order."""
    recs = records.unnest_event_records(tables.event_pages(spark, data_dir))
    return add_ordinal(recs, "page_id", ["fetched_at", "page_id"]) \
        .select("page_id", "run_id", "pos", "ordinal", "event_id")


def event_attraction_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attraction id every event record lists, in list order."""
    return records.event_attraction_links(tables.event_pages(spark, data_dir))


def event_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price range of every event record."""
    return records.event_price_ranges(tables.event_pages(spark, data_dir))


def event_presales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every presale of every event record."""
    return records.event_presales(tables.event_pages(spark, data_dir))


def page_quarantine(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Set aside the saved pages of either resource that yield no record, with the reason."""
    return _kept(spark, "page-quarantine", out_root).replace(
        records.page_quarantine(tables.event_pages(spark, data_dir), "events").unionByName(
            records.page_quarantine(tables.attraction_pages(spark, data_dir), "attractions")))


def event_record_validation(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Store every event record and required field it lacks; ``records.clean_events`` gives the others."""
    return _kept(spark, "record-quarantine", out_root).replace(
        records.event_record_violations(tables.event_pages(spark, data_dir)))


# Request options ---------------------------------------------------------------------------------


def keyword_filter_events(spark: SparkSession, data_dir: str, keyword: str | None = None) -> DataFrame:
    """Records whose name contains a keyword; by default the keyword most often searched for."""
    if keyword is None:
        keyword = _most_frequent(tables.event_pages(spark, data_dir, spread=False), "keyword") or ""
    return filters.keyword_filter(flat_events(spark, data_dir), keyword)


def country_filter_events(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """Records of pages requested for one country; by default the most requested one."""
    if country is None:
        country = _most_frequent(tables.event_pages(spark, data_dir, spread=False), "country")
    return filters.country_filter(tables.event_pages(spark, data_dir), country)


def limit_batch(spark: SparkSession, data_dir: str, run_id: str | None = None, n: int = 200) -> DataFrame:
    """The first ``n`` records of a run in server order; by default the latest run."""
    run_id = run_id or latest_run(spark, data_dir)
    return filters.limit_batch(tables.event_pages(spark, data_dir), run_id, n)


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relative request behind every saved event page."""
    return runs.request_plan(tables.event_pages(spark, data_dir, spread=False))


def run_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run stamp with its instant and rows per table."""
    return runs.run_calendar(tables.event_pages(spark, data_dir, spread=False),
                             tables.attraction_pages(spark, data_dir, spread=False),
                             tables.availability(spark, data_dir))


def batch_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's distinct event ids in lookup batches of at most 200."""
    return runs.batch_event_ids(flat_events(spark, data_dir))


# Current state and history -----------------------------------------------------------------------
# A job called again with the same ``out_root`` merges what ``data_dir`` holds into the table it
# keeps there, be it new runs only or earlier ones too.


def _upsert(table: KeptTable, rows: DataFrame, key: str) -> DataFrame:
    before = table.read()
    return table.replace(rows if before is None
                         else latest.upsert_latest(before, rows, [key], latest.record_recency()))


def events_current_merge(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge all runs into the table of every event's latest version."""
    return _upsert(_kept(spark, "events-current", out_root), current_events(spark, data_dir), "event_id")


def attractions_current_merge(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge all runs into the table of every attraction's latest version."""
    return _upsert(_kept(spark, "attractions-current", out_root), current_attractions(spark, data_dir),
                   "attraction_id")


def event_price_history(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge new runs into the periods during which each event's price range stayed the same.

    New are the pages not merged before, in whatever order runs arrive. Prices later
    than all merged ones extend the history; an event that an earlier page names is
    worked out again from all its prices, which are kept beside the history.
    """
    root = out_root or scratch_dir(spark, "price-history")
    table, log = KeptTable(spark, f"{root}/history"), KeptTable(spark, f"{root}/prices")
    history, merged, seen = table.read(), table.through(), log.read()
    pages = tables.event_pages(spark, data_dir)
    if seen is not None:
        pages = pages.join(seen.select("page_id").distinct(), "page_id", "left_anti")
    prices = stored(records.flatten_events(pages).select("event_id", "fetched_at", "page_id", "pos", "trans_min", "trans_max"),
                    "new-prices")
    newest = prices.agg(F.max("fetched_at")).first()[0]
    if history is None:
        history = table.replace(latest.price_history(prices), newest)
    elif newest is not None:
        late = stored(prices.where(F.col("fetched_at") <= F.lit(merged)).select("event_id").distinct(), "late-events")
        again = latest.price_history(seen.unionByName(prices).join(late, "event_id", "left_semi"))
        extended = latest.merge_price_history(history.join(late, "event_id", "left_anti"), prices.join(late, "event_id", "left_anti"))
        history = table.replace(extended.unionByName(again), max(newest, merged or newest))
    # The log follows the history: a stop in between merges the same pages again, to the same result.
    log.add(prices)
    return history


def attraction_upcoming_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods during which each attraction's declared upcoming-event counts stayed the same."""
    return latest.attraction_upcoming_history(flat_attractions(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str, old_run: str | None = None,
                  new_run: str | None = None) -> DataFrame:
    """Events added, removed or changed between two runs; by default the two latest."""
    if old_run is None or new_run is None:
        old_run, new_run = _two_latest_runs(spark, data_dir)
    return latest.snapshot_diff(flat_events(spark, data_dir), old_run, new_run)


def duplicate_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events seen in more than one record."""
    return ev.duplicate_event_records(flat_events(spark, data_dir))


# Joins and key checks ----------------------------------------------------------------------------


def join_event_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event records with the availability of their own run."""
    return joins.join_event_inventory(
        flat_events(spark, data_dir), tables.availability(spark, data_dir),
        ["page_id", "pos", "run_id", "event_id", "event_name", "trans_min", "trans_max", "event_date"])


def semi_join_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability rows whose event was saved in the same run."""
    return joins.semi_join_inventory(tables.availability(spark, data_dir), flat_events(spark, data_dir))


def join_event_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current events with the names of the attractions they list."""
    return joins.join_event_attractions(current_events(spark, data_dir), current_attractions(spark, data_dir))


def dangling_attraction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attraction ids named by events that no attraction record describes."""
    return joins.dangling_attraction_ids(flat_events(spark, data_dir), flat_attractions(spark, data_dir))


def events_missing_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved events no availability lookup returned."""
    return joins.events_missing_availability(flat_events(spark, data_dir), tables.availability(spark, data_dir))


def lookup_coverage_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, searched events, how many the lookup answered or missed, and orphan ids."""
    return joins.lookup_coverage(flat_events(spark, data_dir), tables.availability(spark, data_dir))


def orphan_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability ids that match no saved event."""
    return joins.orphan_availability(tables.availability(spark, data_dir), flat_events(spark, data_dir))


def case_collision_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that collide when letter case is ignored."""
    return joins.case_collision_ids(flat_events(spark, data_dir), tables.availability(spark, data_dir),
                                    flat_attractions(spark, data_dir))


# Event reports -----------------------------------------------------------------------------------


def attraction_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attractions that current events mention by name, and whether the event lists them."""
    return reports.attraction_mentions(current_events(spark, data_dir), current_attractions(spark, data_dir))


def saved_search_alerts_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Add an alert for every saved search and event that match for the first time; returns all alerts so far."""
    table = _kept(spark, "search-alerts", out_root)
    alerts = reports.search_alerts(tables.event_pages(spark, data_dir, spread=False), flat_events(spark, data_dir))
    raised = table.read()
    return table.add(alerts if raised is None else alerts.join(raised, ["keyword", "event_id"], "left_anti"))


def attraction_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attraction, its cheapest and dearest event."""
    return ev.attraction_price_extremes(current_events(spark, data_dir), current_attractions(spark, data_dir))


def genre_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, counts and prices of current events."""
    return ev.genre_price_summary(current_events(spark, data_dir))


def promoter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per promoter, counts, dates and prices of current events."""
    return ev.promoter_summary(current_events(spark, data_dir))


def sale_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current event, sale window lengths and lead times."""
    return ev.sale_window_metrics(current_events(spark, data_dir))


def events_on_sale_at(spark: SparkSession, data_dir: str, instant=None) -> DataFrame:
    """Current events on public sale at an instant; by default the latest fetch time."""
    if instant is None:
        instant = _scalar(tables.event_pages(spark, data_dir, spread=False).agg(F.max("fetched_at")))
    return ev.events_on_sale_at(current_events(spark, data_dir), instant)


def events_per_day_calendar(spark: SparkSession, data_dir: str, first=None, last=None) -> DataFrame:
    """Current events per show date, zero-filled; by default over the span of show dates."""
    cur = current_events(spark, data_dir)
    if first is None or last is None:
        span = cur.agg(F.min("event_date"), F.max("event_date")).first()
        first, last = span[0], span[1]
        if first is None:
            return cur.select(F.col("event_date").alias("day"), F.lit(0).cast("bigint").alias("events"),
                              F.lit(0).cast("bigint").alias("priced")).limit(0)
    return ev.events_per_day_calendar(cur, first, last)


def top_attractions_by_events(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The attractions listed by most current events."""
    return ev.top_attractions_by_events(current_events(spark, data_dir), current_attractions(spark, data_dir), k)


def upcoming_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared upcoming-event counts against events found."""
    return ev.upcoming_count_reconciliation(current_attractions(spark, data_dir), current_events(spark, data_dir))


def price_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current events per band of lowest price."""
    return ev.price_band_histogram(current_events(spark, data_dir))


def attraction_lineup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of attractions sharing bills, with how many events."""
    return graph.lineup_pairs(current_events(spark, data_dir))


def lineup_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of attractions connected through shared events."""
    return graph.lineup_components(current_events(spark, data_dir))


# Availability ------------------------------------------------------------------------------------


def latest_availability(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Replace the inventory table with the newest availability record of every event."""
    return _kept(spark, "inventory", out_root).replace(av.latest_availability(tables.availability(spark, data_dir)))


def availability_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of an event's ticket or resale availability."""
    return av.availability_transitions(tables.availability(spark, data_dir))


def sellout_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each event was first seen sold out."""
    return av.sellout_first_seen(tables.availability(spark, data_dir))


def availability_status_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability rows per run and status combination."""
    return av.availability_status_pairs(tables.availability(spark, data_dir))


def genre_availability_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and genre, the share of records with scarce or no tickets."""
    return av.genre_availability_share(flat_events(spark, data_dir), tables.availability(spark, data_dir))


def availability_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every availability record with the event's prices in force when it was checked."""
    return reports.price_when_checked(tables.availability(spark, data_dir), flat_events(spark, data_dir))


def ledger_chain(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Add blocks to every event's availability chain for the rows it does not hold; earlier blocks stay."""
    table = _kept(spark, "ledger", out_root)
    chain, rows = table.read(), tables.availability(spark, data_dir)
    if chain is None:
        return table.add(ledger.ledger_chain(rows))
    return table.add(ledger.extend_chain(ledger.ledger_head(chain), ledger.unchained_rows(chain, rows)))


def ledger_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest block of every event's availability chain."""
    return ledger.ledger_head(ledger.ledger_chain(tables.availability(spark, data_dir)))


def ledger_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every block of the availability chains with a short proof that it belongs to its event's chain."""
    chain = ledger.ledger_chain(tables.availability(spark, data_dir))
    nodes = stored(chain.select("eventId", (F.col("index") - 1).alias("place"), F.col("block_hash").alias("hash")), "blocks")
    return proofs.hash_trees(nodes, "eventId") \
        .select("eventId", (F.col("place") + 1).alias("index"), F.col("hash").alias("block_hash"), "root", "proof")


def ledger_verify(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """First broken block per event of a stored chain; by default the chain as computed now."""
    avail = tables.availability(spark, data_dir)
    return ledger.ledger_verify(stored if stored is not None else ledger.ledger_chain(avail), avail)


# Counter readings --------------------------------------------------------------------------------


def dedup_counter_readings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the table that holds each counter reading once."""
    return _kept(spark, "readings", out_root).replace(counters.dedup_readings(tables.counter_readings(spark, data_dir)))


def hourly_throughput(spark: SparkSession, data_dir: str, start=None, end=None, environment: str = "prod",
                      metric: str = "throughput", measure: str = "sum") -> DataFrame:
    """Dense hourly counter series; by default over the span of the selected readings."""
    return counters.hourly_throughput(tables.counter_readings(spark, data_dir), start, end, environment,
                                      metric, measure)


def hourly_throughput_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly production throughput per event."""
    return counters.hourly_throughput_by_event(tables.counter_readings(spark, data_dir))


def genre_hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly production throughput per genre of the served event."""
    return counters.genre_hourly_throughput(tables.counter_readings(spark, data_dir),
                                            current_events(spark, data_dir))


def daily_throughput_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily throughput per environment with subtotals."""
    return counters.daily_throughput_rollup(tables.counter_readings(spark, data_dir))


def peak_hours_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each environment's busiest hours."""
    return counters.peak_hours_top_k(tables.counter_readings(spark, data_dir), k)


def throughput_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly production throughput with a trailing three-hour mean."""
    return counters.throughput_moving_average(tables.counter_readings(spark, data_dir))


def throughput_anomaly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production hours far above the previous day's level."""
    return counters.throughput_anomaly_hours(tables.counter_readings(spark, data_dir))


def counter_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticket counter, activity and totals."""
    return counters.counter_activity_summary(tables.counter_readings(spark, data_dir))


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and early readings per environment and day."""
    return counters.late_readings_report(tables.counter_readings(spark, data_dir))


def late_arrival_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of late production readings per reading hour."""
    return counters.late_arrival_share_by_hour(tables.counter_readings(spark, data_dir))


def event_reading_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event, throughput readings and span, named from its latest record."""
    return counters.event_reading_totals(tables.counter_readings(spark, data_dir),
                                         current_events(spark, data_dir))


# Estimates ---------------------------------------------------------------------------------------


def approx_distinct_events_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct events per fetch run."""
    return approx.approx_distinct_events_per_run(flat_events(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated lowest-price quantiles per genre."""
    return approx.approx_price_quantiles(current_events(spark, data_dir))


def approx_heavy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events producing a large share of production readings."""
    return approx.heavy_events(tables.counter_readings(spark, data_dir))


# Whole jobs and sinks ----------------------------------------------------------------------------
# Each job writes under ``out_root``, by default a fresh folder under the session's
# checkpoint folder, and returns the table the job is for, read back from what it wrote.


def fetch_flatten_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Parse job over the saved pages; returns the flat event table as written."""
    out_root = out_root or scratch_dir(spark, "parse")
    return parse.fetch_flatten_job(spark, tables.event_pages(spark, data_dir),
                                   tables.attraction_pages(spark, data_dir), out_root)


# Streaming jobs --------------------------------------------------------------------------------
# Each job streams its table (or ``source``, a folder where files land) to the end of what is
# there now, keeping its checkpoint under ``out_root``; calling it again with the same
# ``out_root`` resumes after the last committed batch. Each returns the table the job keeps.


def _stream_root(spark: SparkSession, name: str, out_root: str | None) -> str:
    return out_root or scratch_dir(spark, name)


def streaming_counter_dedup(spark: SparkSession, data_dir: str, source: str | None = None,
                            out_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every counter reading written once, from a stream of readings."""
    root = _stream_root(spark, "counter-dedup", out_root)
    stream_counters.run_counter_dedup(spark, source or table_source(data_dir, "counter_readings"),
                                      f"{root}/readings", f"{root}/checkpoint", max_files_per_trigger)
    return stream_counters.stored_readings(spark, f"{root}/readings").select(COUNTER_READINGS.names)


def streaming_hourly_throughput(spark: SparkSession, data_dir: str, source: str | None = None,
                                out_root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counter totals from a stream, readings later than two hours after their hour dropped."""
    root = _stream_root(spark, "hourly-throughput", out_root)
    stream_counters.run_hourly_throughput(spark, source or table_source(data_dir, "counter_readings"),
                                          f"{root}/out", f"{root}/checkpoint", max_files_per_trigger)
    return stream_counters.hourly_totals(spark.read.parquet(f"{root}/out/partials"))


def streaming_latest_availability(spark: SparkSession, data_dir: str, source: str | None = None,
                                  out_root: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The current availability of every event, upserted batch by batch from a stream of records."""
    root = _stream_root(spark, "latest-availability", out_root)
    stream_availability.run_latest_availability(spark, source or table_source(data_dir, "availability"),
                                                f"{root}/current", f"{root}/checkpoint", max_files_per_trigger)
    return stream_availability.current_availability(spark, f"{root}/current")


def streaming_flatten_events(spark: SparkSession, data_dir: str, source: str | None = None,
                             out_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flat event rows from a stream of saved pages; pages without records go to the quarantine."""
    root = _stream_root(spark, "flatten-events", out_root)
    stream_pages.run_flatten_events(spark, source or table_source(data_dir, "event_pages"), f"{root}/out",
                                    f"{root}/checkpoint", max_files_per_trigger)
    return stream_pages.read_flat_events(spark, f"{root}/out")


def incremental_refresh(spark: SparkSession, data_dir: str, source: str | None = None,
                        out_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly saved pages flattened and joined to their run's availability, written per run."""
    root = _stream_root(spark, "refresh", out_root)
    stream_pages.run_incremental_refresh(spark, source or table_source(data_dir, "event_pages"),
                                         tables.availability(spark, data_dir), f"{root}/joined",
                                         f"{root}/checkpoint", max_files_per_trigger)
    return stream_pages.read_refreshed(spark, f"{root}/joined")


def streaming_lookup_deadlines(spark: SparkSession, data_dir: str, pages: str | None = None, availability: str | None = None,
                               out_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every searched event with the availability answer it got within twelve hours, from streams of pages and answers."""
    root = _stream_root(spark, "lookup-deadlines", out_root)
    deadlines.run_lookup_deadlines(spark, pages or table_source(data_dir, "event_pages"),
                                   availability or table_source(data_dir, "availability"), f"{root}/out", f"{root}/checkpoint",
                                   max_files_per_trigger)
    return deadlines.answered_in_time(spark, f"{root}/out")
