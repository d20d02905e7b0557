"""Incremental merges equal a rebuild over all rows: price history and ledger chains."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from boxoffice import queries as q
from boxoffice.operators import latest, ledger
from boxoffice.sources import tables


def as_counter(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def split_instant(df, col):
    """The middle instant of ``col``, so both parts hold rows."""
    return df.select(F.percentile_approx(F.unix_micros(col), 0.5).alias("m")).first()["m"]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_merged_price_history_equals_rebuild(spark, which, request):
    data_dir = request.getfixturevalue(which)
    flat = q.flat_events(spark, data_dir).cache()
    cut = split_instant(flat, "fetched_at")
    before = flat.where(F.unix_micros("fetched_at") <= cut)
    after = flat.where(F.unix_micros("fetched_at") > cut)
    merged = latest.merge_price_history(latest.price_history(before), after)
    cols = ["event_id", "version", "trans_min", "trans_max", "valid_from", "valid_to", "is_current"]
    assert as_counter(merged, cols) == as_counter(latest.price_history(flat), cols)
    flat.unpersist()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_extended_chain_equals_rebuild(spark, which, request):
    data_dir = request.getfixturevalue(which)
    avail = tables.availability(spark, data_dir).where(F.col("eventId").isNotNull())
    cut = split_instant(avail, "checked_at")
    before = avail.where(F.unix_micros("checked_at") <= cut)
    after = avail.where(F.unix_micros("checked_at") > cut)
    stored = ledger.ledger_chain(before)
    extended = stored.unionByName(ledger.extend_chain(ledger.ledger_head(stored), after))
    cols = ["eventId", "index", "timestamp", "payload", "previous_hash", "block_hash"]
    assert as_counter(extended, cols) == as_counter(ledger.ledger_chain(avail), cols)
