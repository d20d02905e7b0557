"""Texts whose statistics lie far from those of their language and source.

Every text becomes a few numbers: mean word length, and the shares of symbols,
capitals, repeated lines, repeated passages and echoed words, on scales where equal
steps mean about as much for small shares as for large ones. For each language and
source the densest three quarters of the texts give a centre and a covariance
(the minimum covariance determinant): take the texts nearest to the current
centre, estimate again from those alone, and go on until the choice settles. A
text is rejected when its Mahalanobis distance is one that a clean text would
hardly ever have.

A group of any size is only counted and summed, never gathered: the limit that
three quarters of its texts lie within is read from counts per step of distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..settings import ship_package, stored
from .words import SPACE, hash_all, window_hashes, word_parts

_LATER_BYTES = bytes(range(0x80, 0xC0))  # all but the first byte of a code point in UTF-8
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words", "n_echoes"]


def statistics(text: bytes | None, window: int = 8) -> tuple[int, ...]:
    """The numbers named in ``STATISTICS`` for one text.

    Lines count if they hold a word; a repeated line equals an earlier one. Repeated
    words lie in a passage of ``window`` words that the text holds twice or more, and
    an echo equals the word before it.
    """
    text = text or b""
    count = lambda chars: len(text) - len(text.translate(None, chars))
    hashes = np.concatenate([np.empty(0, np.uint64), *map(hash_all, word_parts(text))])
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    _, which, times = np.unique(window_hashes(hashes, window), return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    edges = np.bincount(again, minlength=len(hashes) + 1) - np.bincount(again + window, minlength=len(hashes) + 1)
    return (len(hashes), len(text) - count(SPACE + _LATER_BYTES), count(SYMBOLS), count(CAPITALS), len(lines),
            len(lines) - len(set(lines)), int(np.count_nonzero(np.cumsum(edges))), int(np.count_nonzero(hashes[1:] == hashes[:-1])))


# Each transformed statistic in SQL, and the difference in it that is too small to matter. Shares
# become angles, and some more of the whole keep short texts from extreme shares.
FEATURES = [
    ("ln((word_chars + 25) / (n_words + 5))", 0.05),
    ("asin(sqrt(least(1, n_symbols / (word_chars + 50))))", 0.05),
    ("asin(sqrt(least(1, n_capitals / (word_chars + 50))))", 0.05),
    ("asin(sqrt(n_dup_lines / (n_lines + 10)))", 0.1),
    ("asin(sqrt(n_repeat_words / (n_words + 50)))", 0.1),
    ("asin(sqrt(n_echoes / (n_words + 50)))", 0.1),
]


def chi_square_limit(dimensions: int, share: float) -> float:
    """The value that ``share`` of chi-square distances stay below (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * dimensions)
    return dimensions * (1 - spread + NormalDist().inv_cdf(share) * spread ** 0.5) ** 3


def _limits(values: DataFrame, keys: list[str], share: float) -> DataFrame:
    """Per ``keys`` the least ``step`` that at least ``share`` of the rows do not exceed."""
    up_to = Window.partitionBy(*keys).orderBy("step")
    return values.groupBy(*keys, "step").count() \
        .withColumns({"below": F.sum("count").over(up_to), "all": F.sum("count").over(Window.partitionBy(*keys))}) \
        .where(F.col("below") >= share * F.col("all")).groupBy(*keys).agg(F.min("step").alias("limit"))


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre`` under the flattened matrix ``precision``."""
    off = [F.get("x", F.lit(i)) - F.get("centre", F.lit(i)) for i in range(size)]
    return reduce(add, ((1 if i == j else 2) * F.get("precision", F.lit(i * size + j)) * off[i] * off[j]
                        for i in range(size) for j in range(i, size)))


def _estimates(chosen: DataFrame, tolerance: np.ndarray, prior: int) -> DataFrame:
    """``centre`` and ``precision`` of every ``cell``, from the vectors ``x`` chosen for it."""
    size = len(tolerance)
    x = [F.get("x", F.lit(i)) for i in range(size)]
    sums = stored(chosen.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.sum(v) for v in x)).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i in range(size) for j in range(i, size))).alias("products")), "cell-sums")
    upper = np.triu_indices(size)

    def scatter(n: np.ndarray, sums: np.ndarray, products: np.ndarray) -> np.ndarray:
        full = np.zeros((len(n), size, size))
        full[:, upper[0], upper[1]] = full[:, upper[1], upper[0]] = products
        return full - sums[:, :, None] * sums[:, None, :] / n[:, None, None]

    # One row: what all cells have in common.
    within = [F.get("products", F.lit(k)) - F.get("sums", F.lit(int(i))) * F.get("sums", F.lit(int(j))) / F.col("n")
              for k, (i, j) in enumerate(zip(*upper))]
    total = sums.agg(F.sum("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(size))),
                     F.array(*map(F.sum, within))).first()
    everyone = total[0] or 1
    mean = np.array([v or 0 for v in total[1]]) / everyone
    common = scatter(np.ones(1), np.zeros((1, size)), np.array([[v or 0 for v in total[2]]]))[0] / everyone

    @F.pandas_udf("struct<centre array<double>, precision array<double>>")
    def solved(n: pd.Series, sums: pd.Series, products: pd.Series) -> pd.DataFrame:
        if not len(n):
            return pd.DataFrame({"centre": [], "precision": []})
        n, sums, products = n.to_numpy(float), np.stack(sums), np.stack(products)
        spread = (scatter(n, sums, products) + prior * common) / (n + prior)[:, None, None]
        precision = np.linalg.inv(spread + np.diag(tolerance ** 2))
        centre = (sums + mean) / (n + 1)[:, None]
        return pd.DataFrame({"centre": list(centre), "precision": list(precision.reshape(len(n), -1))})

    return stored(sums.select("cell", solved("n", "sums", "products").alias("e")).select("cell", "e.*"), "cell-estimates")


def outlier_distances(rows: DataFrame, tolerance: list[float], coverage: float = 0.75, prior: int = 20,
                      rounds: int = 4) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance of the vector ``x`` from its ``cell``.

    A cell's centre and covariance come from the ``coverage`` share of its rows that
    lie nearest to them, found in ``rounds`` rounds from the median on. Differences
    within ``tolerance`` count little even where a cell has no spread at all, as when
    most of it are copies. Small cells lean on the spread of all, as if they had
    ``prior`` more rows of it. Rows with a null ``x`` are measured nowhere and get null.
    """
    tolerance = np.array(tolerance)
    size, known = len(tolerance), rows.where("x is not null")
    # Values and distances are counted in steps, so what a cell's limit needs does not grow with the cell.
    values = known.select("cell", F.posexplode("x").alias("feature", "value")) \
        .select("cell", "feature", F.floor(F.col("value") * 500).alias("step"))
    estimates = stored(_limits(values, ["cell", "feature"], 0.5).groupBy("cell")
                       .agg(F.transform(F.array_sort(F.collect_list(F.struct("feature", "limit"))), lambda m: m["limit"] / 500).alias("centre"))
                       .withColumn("precision", F.lit(np.diag(tolerance ** -2).ravel().tolist())), "cell-medians")
    for _ in range(rounds):
        near = known.join(estimates, "cell").withColumn("step", F.floor(F.log2(1 + _distance(size)) * 100))
        limits = stored(_limits(near, ["cell"], coverage), "cell-limits")
        estimates = _estimates(near.join(limits, "cell").where("step <= limit"), tolerance, prior)
    return rows.join(estimates, "cell", "left").withColumn("distance", _distance(size)).drop("centre", "precision")


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", by: tuple[str, ...] = ("lang", "source"),
                min_words: int = 20, max_repeated_percent: int = 30, clean_share: float = 0.9999) -> DataFrame:
    """``id_col``, the numbers of ``STATISTICS``, ``base_failed``, ``distance`` and ``kept`` for every document.

    A text fails the base rules with fewer than ``min_words`` words, or with more than
    ``max_repeated_percent`` of them in passages that it repeats. The others are compared with
    those of their ``by`` columns, null being a value like any other, and rejected
    beyond the distance that ``clean_share`` of regular texts stay within.

    Null and empty texts have no words and so fail. Every row counts as a document,
    whatever its id; an empty table gives an empty result. A group that holds a single
    text is compared with what all groups have in common, and with little else.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("struct<" + ", ".join(f"{name} bigint" for name in STATISTICS) + ">")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([statistics(t) for t in texts], columns=STATISTICS, dtype="int64")

    rows = docs.select(F.col(id_col).alias("id"), F.struct(*by).alias("cell"), measured(F.col(text_col).cast("binary")).alias("s"))
    rows = stored(rows.select("id", "cell", "s.*"), "text-statistics")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent)
    vector = F.array(*(F.expr(sql).cast("double") for sql, _ in FEATURES))
    rows = rows.withColumn("base_failed", failed).withColumn("x", F.when(~F.col("base_failed"), vector))
    limit = chi_square_limit(len(FEATURES), clean_share)
    return outlier_distances(rows, [tolerance for _, tolerance in FEATURES]).select(
        F.col("id").alias(id_col), *STATISTICS, "base_failed", "distance",
        (~F.col("base_failed") & (F.col("distance") <= limit)).alias("kept"))
