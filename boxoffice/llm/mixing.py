"""Mix sources to target weights by repeating or thinning their documents.

Words are summed per source, each source gets a target by weight, and the ratio of
both is the rate at which its documents repeat: a rate of 1.3 takes every document
once and three in ten a second time. The extra copy is drawn from a hash of the
document, so reruns take the same copies and no task needs to know of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """``sizes`` (``source_size``, ``weight``) with ``target``, the words to take from each source.

    ``budget`` times all words is shared by weight. No source gives more than
    ``max_repeats`` times its words; what it cannot give is shared among the others
    by weight until none is above. Each step is one small sum over the sources.
    """
    most = F.col("source_size") * F.lit(float(max_repeats))
    total = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0] * min(budget, max_repeats)
    per_weight, above = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(per_weight) >= most
        n, given, open_weight = sizes.agg(F.count_if(full), F.sum(F.when(full, most)),
                                          F.sum(F.when(~full, F.col("weight")))).first()
        if n == above or not open_weight:
            return sizes.withColumn("target", F.when(full, most).otherwise(F.col("weight") * F.lit(per_weight)))
        above, per_weight = n, (total - (given or 0.0)) / open_weight


def planned(docs: DataFrame, weights: DataFrame, id_col: str, text_col: str, source_col: str,
            budget: float, max_repeats: float, seed: int) -> DataFrame:
    """Every document as ``row`` with its ``size``, its source's ``source_size`` and ``target``, and ``copies``."""
    sized = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = weights.select(F.col(source_col).alias("known"), F.col("weight").cast("double").alias("weight"))
    sizes = stored(sizes.join(weighed, F.col("source").eqNullSafe(F.col("known")), "left")
                   .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), "source-sizes")
    targets = source_targets(sizes, budget, max_repeats) \
        .select(F.col("source").alias("known"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(f"row.`{id_col}`"), F.col(f"row.`{text_col}`")), F.lit(1 << 52)) / (1 << 52)
    return sized.join(targets, F.col("source").eqNullSafe(F.col("known"))).withColumn("rate", rate) \
        .select("row", "size", "source_size", "target",
                (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).alias("copies"))


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", budget: float = 1.5, max_repeats: float = 2.0, seed: int = 42) -> DataFrame:
    """``docs`` with each document repeated as its source's rate asks, or left out.

    ``weights`` has one row per ``source_col`` with its ``weight``; null is a source
    like any other, and sources without a weight give nothing. Null texts have no
    words. A document repeats at most ``max_repeats`` times, rounded up.
    """
    plan = planned(docs, weights, id_col, text_col, source_col, budget, max_repeats, seed)
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def mixing_report(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", budget: float = 1.5, max_repeats: float = 2.0, seed: int = 42) -> DataFrame:
    """What ``mix_sources`` does with each document: its size, its source's size and target, and words taken."""
    plan = planned(docs, weights, id_col, text_col, source_col, budget, max_repeats, seed)
    return plan.select(F.col(f"row.`{id_col}`").alias(id_col), "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))
