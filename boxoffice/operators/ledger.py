"""Tamper-evident availability ledgers: one hash chain per event.

Each block's hash covers the hash of the block before, so a chain is a strict
sequence per event. Rows are hash-partitioned by event, sorted within each
partition, and one pass per partition carries the running hash from row to row
in Arrow batches; memory per task stays constant however long a chain is.
Everything that does not depend on the previous block (the timestamp text and
the payload hash) is computed in the JVM before that pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import LEDGER
from ..settings import ship_package

# Text each block hash is taken of: index, payload, previous hash and timestamp.
BLOCK_TEMPLATE = '{{"index": {index}, "payload": "{payload}", "previous_hash": "{previous_hash}", ' \
                 '"timestamp": "{timestamp}"}}'
GENESIS_HASH = "0"
LEDGER_ORDER = ["checked_at", "run_id", "status", "resaleStatus"]
TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def block_hash(index: int, payload: str, previous_hash: str, timestamp: str) -> str:
    """Lower-case hex SHA-256 of a block's canonical text."""
    text = BLOCK_TEMPLATE.format(index=index, payload=payload, previous_hash=previous_hash,
                                 timestamp=timestamp)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def block_hash_column(index, payload, previous_hash, timestamp):
    """``block_hash`` as a JVM expression, for checking stored blocks."""
    text = F.format_string('{"index": %d, "payload": "%s", "previous_hash": "%s", "timestamp": "%s"}',
                           index, payload, previous_hash, timestamp)
    return F.sha2(text, 256)


def row_payload():
    """The hash that a block keeps of its availability row."""
    ts = F.date_format(F.col("checked_at"), TS_FORMAT)
    return F.sha2(F.concat_ws("|", "eventId", "status", "resaleStatus", "run_id", ts), 256)


def ledger_rows(availability: DataFrame) -> DataFrame:
    """Availability rows with their block timestamp text and payload hash."""
    return availability.select("eventId", *LEDGER_ORDER, F.date_format(F.col("checked_at"), TS_FORMAT).alias("timestamp"),
                               row_payload().alias("payload"))


def _link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key = None
    index = 0
    previous = GENESIS_HASH
    for b in batches:
        if b.empty:
            continue
        out_index, out_prev, out_hash = [], [], []
        for ev, p, t, base_i, base_h in zip(b["eventId"], b["payload"], b["timestamp"],
                                            b["_base_index"], b["_base_hash"]):
            if ev != key:
                key = ev
                index = 0 if pd.isna(base_i) else int(base_i)
                previous = GENESIS_HASH if base_h is None or pd.isna(base_h) else base_h
            index += 1
            h = block_hash(index, p, previous, t)
            out_index.append(index)
            out_prev.append(previous)
            out_hash.append(h)
            previous = h
        yield pd.DataFrame({"eventId": b["eventId"], "index": out_index, "timestamp": b["timestamp"],
                            "payload": b["payload"], "previous_hash": out_prev, "block_hash": out_hash})


def _chain(rows: DataFrame) -> DataFrame:
    ship_package(rows.sparkSession)
    ordered = rows.repartition("eventId").sortWithinPartitions("eventId", *LEDGER_ORDER)
    return ordered.select("eventId", "payload", "timestamp", "_base_index", "_base_hash") \
        .mapInPandas(_link, LEDGER)


def ledger_chain(availability: DataFrame) -> DataFrame:
    """The full chain of every event: ``eventId, index, timestamp, payload, previous_hash, block_hash``.

    Rows of an event are taken by ``checked_at, run_id, status, resaleStatus``;
    identical rows are separate blocks. The first block links to ``'0'``.
    """
    rows = ledger_rows(availability).withColumn("_base_index", F.lit(None).cast("bigint")) \
        .withColumn("_base_hash", F.lit(None).cast("string"))
    return _chain(rows)


def ledger_head(chain: DataFrame) -> DataFrame:
    """The newest block of every event's chain: ``eventId, index, timestamp, block_hash``."""
    # Block indexes are unique within a chain, so the greatest one is the head; a
    # max aggregate combines map-side, so a long chain never moves whole.
    head = chain.groupBy("eventId").agg(F.max(F.struct("index", "timestamp", "block_hash")).alias("_h"))
    return head.select("eventId", "_h.index", "_h.timestamp", "_h.block_hash")


def unchained_rows(chain: DataFrame, availability: DataFrame) -> DataFrame:
    """Availability rows that no block of their event's chain holds yet.

    A row that occurs more often than blocks hold it is returned as often as blocks are missing.
    """
    rows = availability.groupBy(availability.columns).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_payload", row_payload())
    held = chain.groupBy("eventId", F.col("payload").alias("_payload")).agg(F.count(F.lit(1)).alias("_blocks"))
    missing = F.col("_rows") - F.coalesce("_blocks", F.lit(0))
    return rows.join(held, ["eventId", "_payload"], "left").where(missing > 0) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), missing))).select(availability.columns)


def extend_chain(heads: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Blocks for availability rows added after a stored chain, linked to its heads.

    ``heads`` is ``ledger_head`` of the stored chain; ``new_rows`` must all come
    after the stored rows of their event. Earlier blocks are not touched, so the
    result can be appended to the stored chain.
    """
    base = heads.select("eventId", F.col("index").alias("_base_index"), F.col("block_hash").alias("_base_hash"))
    rows = ledger_rows(new_rows).join(base, "eventId", "left")
    return _chain(rows)


# Why a stored block is wrong, in order of precedence.
VERIFY_REASONS = ["missing", "extra", "payload", "link"]


def ledger_verify(stored: DataFrame, availability: DataFrame) -> DataFrame:
    """The first broken block of every event whose stored chain differs from the expected one.

    The expected chain is ``ledger_chain`` of ``availability``. A block is
    ``missing`` or ``extra`` by index, a second block of the same index being extra
    too, ``payload`` when its payload differs, and ``link`` when its previous hash or
    block hash is wrong, also for its own fields (a changed timestamp shows there).
    """
    # An expected block's hash is that of its own fields. A stored block with the same one, and
    # whose fields give it too, has the same fields; so times and previous hashes need not be shuffled.
    # A block without a time never passes.
    exp = ledger_chain(availability).select(
        "eventId", "index", F.col("payload").alias("e_payload"),
        F.when(F.col("timestamp").isNotNull(), F.col("block_hash")).alias("e_block_hash"))
    self_hash = block_hash_column(F.col("index"), F.col("payload"), F.col("previous_hash"), F.col("timestamp"))
    # Counted over the keys of the join, so that both need the stored blocks shuffled only once.
    got = stored.select("eventId", "index", "payload", F.when(F.col("block_hash") == self_hash, F.col("block_hash")).alias("block_hash")) \
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("eventId", "index")))
    j = exp.join(got, ["eventId", "index"], "full_outer")
    rank = (F.when(F.col("_n").isNull(), F.lit(0))
            .when(F.col("e_payload").isNull() | (F.col("_n") > 1), F.lit(1))
            .when(F.col("payload") == F.col("e_payload"),
                  F.when(F.col("block_hash") == F.col("e_block_hash"), F.lit(None)).otherwise(F.lit(3)))
            .otherwise(F.lit(2)))
    bad = j.select("eventId", "index", rank.alias("_rank")).where(F.col("_rank").isNotNull())
    # Blocks of no event match none, so one index can be missing and extra there; extra it is.
    order = F.when(F.col("eventId").isNull(), -F.col("_rank")).otherwise(F.col("_rank"))
    first = bad.groupBy("eventId").agg(F.min(F.struct("index", order.alias("_order"), "_rank")).alias("_f"))
    reasons = F.array(*[F.lit(r) for r in VERIFY_REASONS])
    return first.select("eventId", F.col("_f.index").alias("first_bad_index"),
                        F.element_at(reasons, F.col("_f._rank") + 1).alias("reason"))


# Reference SQL (DuckDB): the chain as a recursive query, block by block.
LEDGER_CHAIN_SQL = """
WITH RECURSIVE r AS (
  SELECT eventId, ts, sha256(eventId || '|' || status || '|' || resaleStatus || '|' || run_id || '|' || ts) AS payload,
    row_number() OVER (PARTITION BY eventId ORDER BY checked_at, run_id, status, resaleStatus) AS idx
  FROM (SELECT *, strftime(timezone('UTC', checked_at), '%Y-%m-%d %H:%M:%S.%f') AS ts FROM availability)),
chain AS (
  SELECT eventId, idx, ts, payload, '0' AS previous_hash,
    sha256('{"index": ' || idx || ', "payload": "' || payload || '", "previous_hash": "0", "timestamp": "'
           || ts || '"}') AS block_hash
  FROM r WHERE idx = 1
  UNION ALL
  SELECT r.eventId, r.idx, r.ts, r.payload, c.block_hash,
    sha256('{"index": ' || r.idx || ', "payload": "' || r.payload || '", "previous_hash": "' || c.block_hash
           || '", "timestamp": "' || r.ts || '"}')
  FROM r JOIN chain c ON r.eventId = c.eventId AND r.idx = c.idx + 1)
SELECT eventId, CAST(idx AS BIGINT) AS index, ts AS timestamp, payload, previous_hash, block_hash FROM chain
"""

LEDGER_HEAD_SQL = f"""
SELECT eventId, index, timestamp, block_hash FROM (
  SELECT *, row_number() OVER (PARTITION BY eventId ORDER BY index DESC) AS _r FROM ({LEDGER_CHAIN_SQL}))
WHERE _r = 1
"""
