"""Drop lines that repeat across documents, keeping one document's copy.

Two Bloom filters over line hashes tell which lines can repeat at all: a bit hit
by one line belongs to the once-seen filter, a bit hit again to the twice-seen
one. Both come from a single count per bit, whose size is fixed by the filter and
not by the corpus, and the twice-seen filter is small enough to broadcast. A
line whose bits are not all in it occurs once and never leaves its task; only
the others are counted exactly, each by a digest of its full text. A third filter
holds the documents that lose a line, so all others pass without being shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import ship_package, stored
from .bitmaps import bits_set, collect_bits
from .words import SPACE, hash_all


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The line stripped and in lower case, or None when it is shorter than ``min_chars`` code points."""
    key = line.strip(SPACE).lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return key


def text_keys(text: bytes | None, min_chars: int) -> list[bytes]:
    """The distinct line keys of a text."""
    keys = dict.fromkeys(line_key(line, min_chars) for line in (text or b"").split(b"\n"))
    keys.pop(None, None)
    return list(keys)


def line_digest(key: bytes) -> bytes:
    """Sixteen bytes that stand for a line key wherever lines are shuffled."""
    return blake2b(key, digest_size=16).digest()


def filter_places(keys: list[bytes], bits: int) -> np.ndarray:
    """The two bits of every key, one row per key."""
    hashes = hash_all(keys)
    return np.stack([hashes, (hashes >> np.uint64(32)) ^ (hashes << np.uint64(17))], 1) % np.uint64(bits)


def twice_seen(docs: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """The filter of bits hit by two or more lines, a line counting once per document."""

    @F.pandas_udf("array<int>")
    def places(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: filter_places(text_keys(t, min_chars), bits).ravel().astype(np.int32))

    hits = docs.select(F.explode(places("text")).alias("bit")).groupBy("bit").count()
    return collect_bits(hits.where("count > 1"), "bit", bits)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                        min_docs: int = 5, filter_bits: int = 1 << 27, counts: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` with ``text_col`` cleared of lines that at least ``min_docs`` documents share.

    Lines are compared without outer white space and in lower case; keys under
    ``min_chars`` code points stay everywhere. The document with the largest id
    keeps all its copies of a shared line. Every row counts as one document; a row
    with a null id is neither counted nor changed. Null texts stay null. ``counts``
    names two more columns: lines before dropping, and lines dropped.

    ``filter_bits`` (a multiple of 32768) bounds each of the two broadcast filters: 16 MB
    as it stands. With far more lines than bits more lines are suspected, and with far more
    documents that lose a line than bits more documents are shuffled; the result is the same.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.where(F.col(id_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    seen = spark.sparkContext.broadcast(twice_seen(texts, min_chars, filter_bits))

    @F.pandas_udf("array<binary>")
    def suspects(texts: pd.Series) -> pd.Series:
        def one(text: bytes | None) -> list[bytes]:
            if not (keys := text_keys(text, min_chars)):
                return []
            hit = bits_set(seen.value, filter_places(keys, filter_bits)).all(1)
            return [line_digest(k) for k, h in zip(keys, hit) if h]
        return texts.map(one)

    # Stored, since it is small and finding it reads every text.
    suspected = stored(texts.select("id", F.explode(suspects("text")).alias("key")), "suspected-lines")
    shared = suspected.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper")) \
        .where(F.col("n") >= min_docs).select("key", "keeper")
    # As a table of known size it is broadcast where small; else Spark can split the lines that fill a partition.
    dropped = stored(suspected.join(stored(shared, "shared-lines"), "key").where(F.col("id") < F.col("keeper"))
                     .select("id", "key"), "dropped-lines")
    drops = dropped.groupBy("id").agg(F.collect_set("key").alias("keys"))
    id_bit = F.pmod(F.xxhash64("id"), F.lit(filter_bits))
    losing = spark.sparkContext.broadcast(collect_bits(dropped.select(id_bit.alias("bit")), "bit", filter_bits))

    @F.pandas_udf("boolean")
    def may_lose(bits: pd.Series) -> pd.Series:
        return pd.Series(bits_set(losing.value, bits.to_numpy(np.uint64)))

    @F.pandas_udf("struct<text binary, n int, dropped int>")
    def cleared(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        def one(text: bytes | None, keys) -> tuple[bytes | None, int, int]:
            lines = (text or b"").split(b"\n")
            if keys is None or not len(keys):
                return text, len(lines), 0
            gone = set(keys)
            kept = [x for x in lines if (key := line_key(x, min_chars)) is None or line_digest(key) not in gone]
            return b"\n".join(kept), len(lines), len(lines) - len(kept)
        for texts, keys in batches:
            yield pd.DataFrame([one(*x) for x in zip(texts, keys)], columns=["text", "n", "dropped"])

    # The whole row travels in one column, so its names cannot clash with those used here.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    text = F.col(f"row.`{text_col}`")
    # Texts are long, so only documents that may lose a line are shuffled to meet their lines.
    some = rows.where(may_lose(id_bit)).join(drops, "id", "left").select("row", cleared(text.cast("binary"), "keys").alias("out"))
    breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    whole = rows.where(~may_lose(id_bit)).select("row", F.struct(
        text.cast("binary").alias("text"), (F.coalesce(breaks, F.lit(0)) + 1).alias("n"), F.lit(0).alias("dropped")).alias("out"))
    joined = some.union(whole)
    columns = [F.col("out.text").cast("string").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c)
               for c in docs.columns]
    return joined.select(*columns, *(F.col(f"out.{f}").cast("bigint").alias(c)
                                     for f, c in zip(("n", "dropped"), counts or ())))
