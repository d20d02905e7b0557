"""Which searched events got an availability answer in time, from two streams that may run apart.

Event pages and availability answers meet per run and event, in whatever order they
come. Each batch adds the first time its events were seen and their earliest answers;
both only ever move to earlier times, so what is written can be combined in any order,
and repeated rows change nothing. Events and answers whose deadline lies ahead are
passed on from batch to batch, and those still without an answer when it has passed
are reported. Time is that of the stream further behind, so no report comes before
both streams have delivered something.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.records import flatten_events
from ..schemas import AVAILABILITY, EVENT_PAGES
from .runner import run_to_end, table_stream

# Hours after an event was first seen within which its answer counts: one refresh interval.
DEADLINE_HOURS = 12
# Microseconds that a row may be behind the newest of its stream. Rows of one instant can fall into two batches.
_LATENESS = 60_000_000

_ANSWER = "checked_at: bigint, status: string, resaleStatus: string"
# Times are microseconds since 1970. A row without an event has the latest times of both streams.
_MATCHED = f"run_id string, event_id string, seen bigint, answer struct<{_ANSWER}>, last_seen bigint, last_checked bigint"


def _matched(rows: DataFrame) -> DataFrame:
    """One row per run and event: when it was first seen, its earliest answer, and the latest time of each kind."""
    return rows.groupBy("run_id", "event_id").agg(
        F.min("seen").alias("seen"), F.min("answer").alias("answer"),
        F.max("last_seen").alias("last_seen"), F.max("last_checked").alias("last_checked"))


def run_lookup_deadlines(spark: SparkSession, pages: str, availability: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, hours: int = DEADLINE_HOURS) -> StreamingQuery:
    """Match both streams to the end of what is there.

    ``out/matched`` holds a folder per batch with what it tells of each event,
    ``out/overdue`` the events reported after it, and ``out/open`` those whose deadline
    lies ahead, beside the latest times of both streams. A batch reads only the open
    events that the batch before it left, and a repeated batch writes its own folders anew.
    """
    wait = hours * 3_600_000_000

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        own = f"batch_id={batch_id}"
        _matched(batch).write.mode("overwrite").parquet(f"{out}/matched/{own}")
        new = session.read.schema(_MATCHED).parquet(f"{out}/matched/{own}")
        latest = [new.agg(F.max("last_seen"), F.max("last_checked")).first()]
        if batch_id:
            before = session.read.schema(_MATCHED).parquet(f"{out}/open/batch_id={batch_id - 1}")
            latest.append(before.where("event_id is null").select("last_seen", "last_checked").first())
            if None not in latest[1]:
                # What comes after its time was up has been dealt with.
                new = new.where(F.greatest("last_seen", "last_checked") >= min(latest[1]) - _LATENESS)
            new = _matched(new.union(before.where("event_id is not null")))
        reached = [max((t for t in times if t is not None), default=None) for times in zip(*latest)]
        # An answer that nobody asked for yet waits as long as an event would.
        due = F.coalesce("seen", "answer.checked_at") + wait
        over = F.lit(False) if None in reached else F.coalesce(due < min(reached) - _LATENESS, F.lit(True))
        unanswered = F.col("seen").isNotNull() & F.coalesce(F.col("answer.checked_at") > due, F.lit(True))
        new.where(over & unanswered).select("run_id", "event_id", "seen").write.mode("overwrite").parquet(f"{out}/overdue/{own}")
        times = session.range(1).select(*(F.lit(None).cast(kind) for _, kind in new.dtypes[:4]), *(F.lit(t).cast("bigint") for t in reached))
        new.where(~over).union(times).write.mode("overwrite").parquet(f"{out}/open/{own}")

    seen, checked = F.unix_micros("fetched_at"), F.unix_micros("checked_at")
    no_time = F.lit(None).cast("bigint")
    searched = flatten_events(table_stream(spark, pages, EVENT_PAGES, max_files_per_trigger)).where("event_id is not null") \
        .select("run_id", "event_id", seen.alias("seen"), F.lit(None).cast(f"struct<{_ANSWER}>").alias("answer"),
                seen.alias("last_seen"), no_time.alias("last_checked"))
    answers = table_stream(spark, availability, AVAILABILITY, max_files_per_trigger) \
        .where("eventId is not null and checked_at is not null") \
        .select("run_id", F.col("eventId").alias("event_id"), no_time.alias("seen"),
                F.struct(checked.alias("checked_at"), "status", "resaleStatus").alias("answer"),
                no_time.alias("last_seen"), checked.alias("last_checked"))
    return run_to_end(searched.union(answers).writeStream.foreachBatch(write), checkpoint)


def answered_in_time(spark: SparkSession, out: str, hours: int = DEADLINE_HOURS) -> DataFrame:
    """Every event of a run with its answer, null where none came by the deadline."""
    first = _matched(spark.read.schema(_MATCHED).parquet(f"{out}/matched"))
    in_time = F.col("answer.checked_at") <= F.col("seen") + hours * 3_600_000_000
    return first.where(F.col("seen").isNotNull()).select(
        "run_id", "event_id", F.timestamp_micros("seen").alias("first_seen"),
        *(F.when(in_time, F.col(f"answer.{c}")).alias(c) for c in ("status", "resaleStatus")),
        F.timestamp_micros(F.when(in_time, F.col("answer.checked_at"))).alias("checked_at"))


def overdue_events(spark: SparkSession, out: str) -> DataFrame:
    """Events reported without an answer once their deadline had passed on both streams."""
    return spark.read.schema("run_id string, event_id string, seen bigint").parquet(f"{out}/overdue").select(
        "run_id", "event_id", F.timestamp_micros("seen").alias("first_seen"))


LOOKUP_DEADLINES_SQL = """
WITH seen AS (SELECT run_id, event_id, min(fetched_at) AS first_seen FROM ({flat_events}) WHERE event_id IS NOT NULL GROUP BY ALL)
SELECT s.run_id, s.event_id, s.first_seen, a.status, a.resaleStatus, a.checked_at
FROM seen s LEFT JOIN availability a
  ON a.run_id = s.run_id AND a.eventId = s.event_id AND a.checked_at <= s.first_seen + INTERVAL 12 HOUR
QUALIFY row_number() OVER (PARTITION BY s.run_id, s.event_id ORDER BY a.checked_at, a.status, a.resaleStatus) = 1
"""
