"""Link near-equal vectors by counting collisions on many one-dimensional projections.

A projection maps all unit vectors to a line, where vectors at a small angle land
close together. In the dense middle of a line a window around a vector holds much
of the table, so only the far end of each line is sorted and compared: there,
near-equal vectors still meet often, others hardly ever. Pairs are counted over
all lines. How many collisions a pair needs is calibrated on made-up pairs that
lie exactly at the wanted cosine, and an exact cosine decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..settings import enable_checkpoints, ship_package

# Lines on which a vector lands at the far end, on average.
MARKS = 16
_BLOCK = 8192


def far_ends(vectors: np.ndarray, lines: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, line and place of every vector that lands at the far end of a line.

    ``vectors`` are unit rows. Lines are drawn in blocks from a fixed seed, so all
    tasks use the same ones and none holds them all.
    """
    end = NormalDist().inv_cdf(1 - MARKS / lines)
    found = []
    for first in range(0, lines, _BLOCK):
        block = np.random.default_rng([7, first]).standard_normal((vectors.shape[1], min(_BLOCK, lines - first)), np.float32)
        for top in range(0, len(vectors), 1024):
            at = vectors[top:top + 1024] @ block
            row, line = np.nonzero(at > end)
            found.append((row + top, line + first, at[row, line]))
    return tuple(np.concatenate(x) for x in zip(*found))


def needed_collisions(size: int, lines: int, cosine: float, window: float, recall: float = 0.97) -> int:
    """The most collisions that the share ``recall`` of pairs exactly at ``cosine`` still reaches, 1 at least."""
    r = np.random.default_rng(11)
    a, b = r.standard_normal((2, 1000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = cosine * a + math.sqrt(1 - cosine ** 2) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    frames = [pd.DataFrame(dict(zip(("pair", "line", "at"), far_ends(x.astype(np.float32), lines)))) for x in (a, b)]
    met = frames[0].merge(frames[1], on=["pair", "line"])
    met = met[(met["at_x"] - met["at_y"]).abs() <= window]
    counts = np.bincount(met["pair"], minlength=1000)
    return max(1, int(np.quantile(counts, 1 - recall, method="lower")))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda total, x: total + x)


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   min_cosine: float = 0.9) -> DataFrame:
    """``id_col``, ``n_links`` and ``component_id`` of every vector.

    Vectors of equal length link at a cosine of ``min_cosine`` or more, computed in
    double precision. ``component_id`` is the least id reachable over links, the
    vector's own included. Vectors that are null, empty or zero, or hold null or
    non-finite numbers, link with nothing. Equal vectors are compared as one. At
    least 97 in 100 links right at ``min_cosine`` are found, closer ones almost
    surely. The number of lines grows with the root of the table, so that
    projecting and comparing grow alike and both stay far below all pairs.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    enable_checkpoints(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    alone = rows.where(~usable).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    rows = rows.where(usable)
    nodes = rows.groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least")) \
        .withColumn("node", F.monotonically_increasing_id()) \
        .withColumn("norm", F.sqrt(_dot(F.col("vector"), F.col("vector")))).checkpoint()
    sizes = {r.size: r["count"] for r in nodes.groupBy(F.size("vector").alias("size")).count().collect()}
    window = 2 * math.sqrt(1 - min_cosine ** 2)
    total = sum(sizes.values())
    lines = 1 << max(10, round(math.log2(150 * math.sqrt(total or 1))))
    needed = {size: needed_collisions(size, lines, min_cosine, window) for size in sizes}

    @F.pandas_udf("array<struct<line int, at float>>")
    def marks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = [[] for _ in batch]
            lengths = batch.map(len).to_numpy()
            for size in np.unique(lengths):
                own = np.flatnonzero(lengths == size)
                v = np.stack(batch.iloc[own].to_list()).astype(float)
                v /= np.abs(v).max(1, keepdims=True)
                v /= np.linalg.norm(v, axis=1, keepdims=True)
                for row, line, at in zip(*far_ends(v.astype(np.float32), lines)):
                    out[own[row]].append({"line": int(line), "at": float(at)})
            yield pd.Series(out, batch.index)

    tasks = max(spark.sparkContext.defaultParallelism, total * lines >> 26)
    marked = nodes.select("node", "vector").repartition(tasks) \
        .select("node", F.size("vector").alias("size"), F.explode(marks("vector")).alias("m")) \
        .select("node", "size", "m.*").checkpoint()
    enough = F.lit(1) if not needed else F.element_at(
        F.create_map(*(F.lit(x) for kv in needed.items() for x in kv)), F.col("size"))
    pairs = marked.toDF("a", "size", "line", "at_a").join(marked.toDF("b", "size", "line", "at_b"), ["size", "line"]) \
        .where((F.col("a") < F.col("b")) & (F.abs(F.col("at_a") - F.col("at_b")) <= window)) \
        .groupBy("a", "b", "size").count().where(F.col("count") >= enough).select("a", "b")
    sides = [nodes.select(*(F.col(c).alias(f"{c}_{s}") for c in ("vector", "norm", "copies")), F.col("node").alias(s))
             for s in "ab"]
    cosine = _dot(F.col("vector_a"), F.col("vector_b")) / (F.col("norm_a") * F.col("norm_b"))
    links = pairs.join(sides[0], "a").join(sides[1], "b").where(cosine >= min_cosine) \
        .select("a", "b", "copies_a", "copies_b").checkpoint()
    others = links.select(F.col("a").alias("node"), F.col("copies_b").alias("n")) \
        .union(links.select("b", "copies_a")).groupBy("node").agg(F.sum("n").alias("others"))
    grouped = nodes.select("vector", "node", "copies", "least").join(others, "node", "left") \
        .join(connected_components(links, "a", "b"), "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    result = rows.join(grouped.join(named, "component"), "vector") \
        .select("id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return result.union(alone).withColumnRenamed("id", id_col)
