"""The warehouse job: publish each run's events, attractions, inventory and joined table.

A run R publishes

* ``events``      the flat event records of R's pages,
* ``attractions`` the flat attraction records of R's pages (possibly none),
* ``aggregated``  those events inner-joined to R's availability on the exact id,
* ``inventory``   R's availability, replacing the single inventory table,

each with a one-file CSV copy. ``publish_runs`` publishes any set of runs in one
write per table, with the same result as publishing them one by one in run order:
run tables are partitioned by run, and the inventory ends up holding the greatest
run's rows, as the last replacement leaves it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_event_inventory
from ..sinks.store import INVENTORY, FileStore


def publish_run(store: FileStore, flat_events: DataFrame, flat_attractions: DataFrame,
                availability: DataFrame, run_id: str) -> DataFrame:
    """Publish one run and return its joined table as stored."""
    run = F.col("run_id") == F.lit(run_id)
    runs = flat_events.sparkSession.createDataFrame([(run_id,)], "run_id string")
    _publish(store, runs, flat_events.where(run), flat_attractions.where(run), availability.where(run), run_id)
    return store.read("aggregated").where(run).select(*flat_events.columns, "status", "resaleStatus")


def publish_runs(store: FileStore, runs: DataFrame, flat_events: DataFrame, flat_attractions: DataFrame,
                 availability: DataFrame) -> None:
    """Publish every run in ``runs`` (column ``run_id``)."""
    keep = runs.select("run_id").distinct()
    last = keep.agg(F.max("run_id")).first()[0]
    _publish(store, keep,
             flat_events.join(keep, "run_id", "left_semi"),
             flat_attractions.join(keep, "run_id", "left_semi"),
             availability.join(keep, "run_id", "left_semi"), last)


def _publish(store, runs, events, attractions, availability, inventory_run) -> None:
    """Write all four tables and show them to readers together."""
    with store.commit():
        store.publish_runs("events", events, runs)
        store.publish_runs("attractions", attractions, runs)
        # The stored events are read back, so page bodies are parsed once.
        stored = store.read("events").join(runs, "run_id", "left_semi").select(events.columns)
        store.publish_runs("aggregated", join_event_inventory(stored, availability), runs)
        store.replace(INVENTORY, availability.where(F.col("run_id") == F.lit(inventory_run)), inventory_run)


def _latest_run_sql() -> str:
    return "(SELECT max(run_id) FROM event_pages)"


def publish_run_sql(flat_events_sql: str) -> str:
    """Reference SQL (DuckDB) for the joined table of the latest run."""
    return f"""
SELECT f.*, a.status, a.resaleStatus
FROM ({flat_events_sql}) f JOIN availability a ON f.event_id = a.eventId AND f.run_id = a.run_id
WHERE f.run_id = {_latest_run_sql()}
"""


def run_table_counts_sql(flat_events_sql: str, flat_attractions_sql: str) -> str:
    """Reference SQL (DuckDB) for the rows per stored table and run after publishing every run."""
    return f"""
WITH runs AS (SELECT DISTINCT run_id FROM event_pages),
ev AS (SELECT run_id, count(*) AS n FROM ({flat_events_sql}) GROUP BY run_id),
atr AS (SELECT run_id, count(*) AS n FROM ({flat_attractions_sql}) GROUP BY run_id),
ag AS (SELECT f.run_id, count(*) AS n FROM ({flat_events_sql}) f
       JOIN availability a ON f.event_id = a.eventId AND f.run_id = a.run_id GROUP BY f.run_id)
SELECT 'events' AS table_name, r.run_id, CAST(coalesce(ev.n, 0) AS BIGINT) AS row_count
FROM runs r LEFT JOIN ev USING (run_id)
UNION ALL SELECT 'attractions', r.run_id, CAST(coalesce(atr.n, 0) AS BIGINT) FROM runs r LEFT JOIN atr USING (run_id)
UNION ALL SELECT 'aggregated', r.run_id, CAST(coalesce(ag.n, 0) AS BIGINT) FROM runs r LEFT JOIN ag USING (run_id)
UNION ALL SELECT 'inventory', m.run_id, CAST((SELECT count(*) FROM availability a WHERE a.run_id = m.run_id) AS BIGINT)
FROM (SELECT max(run_id) AS run_id FROM runs) m
"""
