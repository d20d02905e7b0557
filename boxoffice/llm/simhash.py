"""Near-duplicate documents by SimHash, with anchors from a covering code.

Two fingerprints at most two bits apart differ in at most one bit on one of two
halves of 31 bits. On a half, the words of the Hamming code are the anchors:
every value is within one bit of exactly one anchor (covering radius one). Each
fingerprint stands at its nearest anchor and is also sent to every anchor within
radius plus one bit, so two values a bit apart meet at an anchor, and only
fingerprints that meet are compared. There are 2^26 anchors a half, so an anchor
sees few fingerprints even among billions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..settings import enable_checkpoints, ship_package
from .words import hash_all

MAX_DISTANCE = 2
_HALF = (1 << 31) - 1


def fingerprint(text: bytes | None, length: int) -> int:
    """Signed 64-bit SimHash: a bit is set if more than half of the shingle hashes have it."""
    words = (text or b"").lower().split()
    if len(words) > length:
        words = list(map(b" ".join, zip(*(words[k:] for k in range(length)))))
    elif words:
        words = [b" ".join(words)]
    hashes = hash_all(words)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        part = np.unpackbits(hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += part.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def simhash(text: Column, length: int) -> Column:
    """The SimHash of ``text`` over shingles of ``length`` words; 0 for texts without words."""

    @F.pandas_udf("bigint")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda t: fingerprint(t, length)).astype("int64")

    return of(text.cast("binary"))


def _flip(half: Column, place: Column) -> Column:
    """``half`` with the bit at ``place`` (1 to 31) flipped; place 0 flips nothing."""
    return half.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place - 1))


def _syndrome(half: Column) -> Column:
    """The place of the one bit to flip to reach the nearest anchor, or 0 at an anchor."""
    def parity(bit: int) -> Column:
        mask = sum(1 << (p - 1) for p in range(1, 32) if p >> bit & 1)
        return (F.bit_count(half.bitwiseAND(F.lit(mask))) % 2) * (1 << bit)
    return reduce(Column.__add__, map(parity, range(5)))


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct values of ``print`` that differ in at most two bits."""
    halves = F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("print").bitwiseAND(F.lit(_HALF)).alias("half")),
        F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("print", 33).alias("half"))))
    rows = prints.select("print", halves.alias("h")).select("print", "h.*") \
        .withColumn("place", _syndrome(F.col("half")))
    nearest = F.when(F.col("place") == 0, F.col("half")).otherwise(_flip(F.col("half"), F.col("place")))
    home = rows.select("side", nearest.alias("anchor"), F.col("print").alias("a"))
    # The anchors two bits away flip two places whose numbers combine to the syndrome.
    pairs = F.expr("filter(sequence(1, 31), p -> place > 0 AND p < (p ^ place))")
    further = F.transform(pairs, lambda p: _flip(_flip(F.col("half"), p), p.bitwiseXOR(F.col("place"))))
    sent = rows.select("side", F.explode(F.concat(F.array(nearest), further)).alias("anchor"),
                       F.col("print").alias("b"))
    return home.join(sent, ["side", "anchor"]) \
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)) \
        .select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 3) -> DataFrame:
    """``id_col``, ``fingerprint`` (signed 64 bits) and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most two bits; the
    component id is the least id reachable over links. Equal fingerprints are one
    node, so a large group of copies costs no more than one text. Texts without
    words (null, empty, white space) share fingerprint 0. Rows with a null id take
    part in links but never name a component, unless no row there has an id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    enable_checkpoints(spark)
    marked = docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), length).alias("print")).checkpoint()
    nodes = marked.groupBy("print").agg(F.min("id").alias("least"))
    groups = connected_components(near_fingerprints(nodes.select("print")), "a", "b")
    grouped = nodes.join(groups, F.col("print") == F.col("node"), "left") \
        .select("print", "least", F.coalesce("component", "print").alias("component"))
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(grouped.join(named, "component").select("print", "component_id"), "print") \
        .select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")
