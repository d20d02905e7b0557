"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams.

Every text becomes a set of hashed single words, word pairs and pairs with one
word between them. The learner keeps a learning rate per feature and an L1
penalty, so features without steady evidence stay exactly zero and the weights
that remain are a table of a few hundred to a few thousand rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import ship_package
from .words import hash_all, mix, plain_words

FEATURE_BITS = 20
BIAS = 0


def text_features(text: bytes | None) -> np.ndarray:
    """Feature numbers of a text, repeats included: words, word pairs and pairs around one word."""
    words = hash_all(plain_words(text))
    pairs = mix(words[:-1] + mix(words[1:]))
    skips = mix(words[:-2] + mix(words[2:] + np.uint64(1)))
    found = np.concatenate([words, pairs, skips]) >> np.uint64(64 - FEATURE_BITS)
    return np.maximum(found, 1).astype(np.int32)


class FtrlProximal:
    """Online logistic regression over sets of features, each with its own learning rate."""

    def __init__(self, rate: float = 0.3, l1: float = 2.0, l2: float = 0.1):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z = np.zeros(1 << FEATURE_BITS)
        self.n = np.zeros(1 << FEATURE_BITS)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - np.where(at == BIAS, 0, self.l1), 0)
        return -shrunk / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step on the distinct features ``at``, which include ``BIAS``."""
        w = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.rate * w
        self.n[at] = n + slope * slope


def _train(batches: Iterator[pd.DataFrame], passes: int) -> Iterator[pd.DataFrame]:
    rows = [(place, np.frombuffer(f, np.int32), label) for b in batches
            for place, f, label in zip(b["place"], b["features"], b["label"])]
    rows.sort(key=lambda r: r[0])
    model = FtrlProximal()
    for _ in range(passes):
        for _, features, label in rows:
            model.learn(features, label)
    weights = model.weights(np.arange(1 << FEATURE_BITS))
    kept = np.flatnonzero(weights)
    yield pd.DataFrame({"feature": kept.astype(np.int32), "weight": weights[kept]})


def learn_weights(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", sample_rows: int = 20_000, passes: int = 4) -> pd.DataFrame:
    """Weights (``feature``, ``weight``) learnt from about ``sample_rows`` labelled texts at most.

    The sample is drawn by a hash of the id, so reruns learn the same model. The
    learner is sequential: one task takes the sample's features, whose size the
    bound fixes whatever the corpus holds. Labels without a document, null labels
    and null ids are left out; an id labelled more than once counts as toxic if any
    of its labels says so. Without any label every text scores 0.5.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label")) \
        .withColumn("place", F.xxhash64("id"))
    share = min(1.0, sample_rows / max(1, known.count()))
    drawn = known.where(F.pmod("place", F.lit(1 << 30)) < int(share * (1 << 30)))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.unique(np.append(text_features(t), BIAS)).astype(np.int32).tobytes())

    # At most about sample_rows ids and labels: their size does not follow the corpus.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")) \
        .join(F.broadcast(drawn), "id").select("place", "label", features("text").alias("features"))
    return rows.repartition(1).mapInPandas(lambda batches: _train(batches, passes),
                                           "feature int, weight double").toPandas()


def toxicity_score(text: Column, weights: pd.DataFrame) -> Column:
    """Probability from 0 to 1 that ``text`` is toxic; null and empty texts get the model's base rate."""
    table = np.zeros(1 << FEATURE_BITS, np.float32)
    table[weights["feature"].to_numpy()] = weights["weight"].to_numpy()
    at, values = np.flatnonzero(table).astype(np.int32), table[np.flatnonzero(table)]

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros(1 << FEATURE_BITS, np.float32)
        dense[at] = values

        def one(t: bytes | None) -> float:
            found = text_features(t)
            found = np.unique(found[dense[found] != 0])
            return float(1 / (1 + np.exp(-np.clip(float(dense[BIAS]) + dense[found].sum(dtype=float), -35, 35))))

        for texts in batches:
            yield texts.map(one)

    return score(text.cast("binary"))
