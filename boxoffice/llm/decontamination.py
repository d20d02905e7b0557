"""Find test items inside training documents: MinHash containment search by item size.

Items are short and documents long, so what counts is the share of an item's
shingles that a document holds. Items are partitioned into size classes. An item
of a class is indexed under its smallest shingle hashes, just as many as make it
impossible for a document holding enough of the item to miss them all. Documents
sharing an indexed hash are candidates, and the exact share decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import enable_checkpoints, ship_package
from .bitmaps import bits_set, collect_bits
from .words import hash_all, plain_words, shingle_hashes, window_hashes


def shingles(text: Column, length: int) -> Column:
    """The distinct shingle hashes of ``text``; texts of fewer words have one shingle, or none if empty."""

    @F.pandas_udf("array<bigint>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.unique(shingle_hashes(plain_words(t), length)).view(np.int64))

    return of(text.cast("binary"))


def shingle_length(text: Column, length: int) -> Column:
    """How many words a shingle of ``text`` has: ``length``, or all words of a shorter text."""

    @F.pandas_udf("int")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: min(length, len(plain_words(t)))).astype("int32")

    return of(text.cast("binary"))


def sketched(items: DataFrame, threshold: float) -> DataFrame:
    """``items`` with ``sketch``: the smallest hashes, as many as their size class needs.

    Class c holds the sizes from 2^c to 2^(c+1) - 1. A document that holds the share
    ``threshold`` of an item misses at most (1 - threshold) of the class's largest
    size, so one hash more than that cannot be missed entirely.
    """
    largest = F.pow(F.lit(2.0), F.floor(F.log2("size")) + 1) - 1
    needed = F.floor(largest * (1 - threshold) + 1e-9).cast("int") + 1
    return items.withColumn("sketch", F.slice(F.array_sort("hashes"), F.lit(1), F.least(needed, F.col("size"))))


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", length: int = 5,
                    threshold: float = 0.8, filter_bits: int = 1 << 26) -> DataFrame:
    """``id_col``, ``item_col`` and ``containment`` for every item that a document holds to ``threshold``.

    Words are compared in lower case without ASCII punctuation. An item of fewer
    than ``length`` words is one shingle of them all, and found wherever a document
    has these words in a row. Items without words match nothing. Rows count one by one, so null or
    repeated ids appear as they are. Documents send on only hashes that pass a
    filter of all item shingles, whose size ``filter_bits`` fixes (8 MB).
    """
    spark = docs.sparkSession
    ship_package(spark)
    enable_checkpoints(spark)
    known = items.select(F.col(item_col).alias("item"), shingles(F.col(item_text_col), length).alias("hashes"),
                         shingle_length(F.col(item_text_col), length).alias("length")) \
        .withColumn("size", F.size("hashes")).where(F.col("size") > 0) \
        .withColumn("item_row", F.monotonically_increasing_id()).checkpoint()
    hashes = known.select(F.explode("hashes").alias("hash"))
    lengths = sorted(r[0] for r in known.select("length").distinct().collect())
    filled = spark.sparkContext.broadcast(
        collect_bits(hashes.select(F.pmod("hash", F.lit(filter_bits)).alias("bit")), "bit", filter_bits))

    @F.pandas_udf("array<bigint>")
    def shared(texts: pd.Series) -> pd.Series:
        def one(text: bytes | None) -> np.ndarray:
            words = hash_all(plain_words(text))
            found = np.concatenate([np.empty(0, np.uint64), *(window_hashes(words, n) for n in lengths)])
            return np.unique(found[bits_set(filled.value, found % np.uint64(filter_bits))]).view(np.int64)
        return texts.map(one)

    hits = docs.select(F.col(id_col).alias("id"), shared(F.col(text_col).cast("binary")).alias("found")) \
        .where(F.size("found") > 0).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    index = sketched(known, threshold).select("item_row", F.explode("sketch").alias("hash"))
    candidates = hits.select("row", F.explode("found").alias("hash")).join(index, "hash") \
        .select("row", "item_row").distinct()
    share = F.size(F.array_intersect("hashes", "found")) / F.col("size")
    return candidates.join(known, "item_row").join(hits, "row") \
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), share.alias("containment")) \
        .where(F.col("containment") >= threshold)
