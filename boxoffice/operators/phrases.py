"""Find many phrases in many texts at once.

The phrases of a block form one automaton (Aho and Corasick's), which reads a text
once and reports every phrase in it, however many there are. Texts are matched once
each, however often they occur. A block has a fixed number of phrases, so what the
tasks hold does not grow with the table of phrases; more phrases mean more passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import ship_package, stored
from .ordering import number_rows

BLOCK = 100_000


def _within_word(text: str, start: int, end: int) -> bool:
    """Whether a letter or digit stands right before ``start`` or at ``end``."""
    return start > 0 and text[start - 1].isalnum() or end < len(text) and text[end].isalnum()


def find_phrases(texts: DataFrame, phrases: DataFrame, whole: bool = False, block: int = BLOCK) -> DataFrame:
    """``text`` and ``phrase`` for every distinct text of column ``text`` and every phrase of column ``phrase`` in it.

    Both are compared as they are. ``whole`` leaves out phrases that begin or end
    within a word. Nulls match nothing, and an empty phrase is in every text.
    """
    spark = texts.sparkSession
    ship_package(spark)
    texts = stored(texts.where("text is not null").select("text").distinct(), "texts")
    numbered = stored(number_rows(phrases.where("phrase is not null").select("phrase").distinct(), ["phrase"], "n"), "phrases")
    found = []
    for start in range(0, numbered.count(), block):
        listed = [r[0] for r in numbered.where((F.col("n") >= start) & (F.col("n") < start + block)).select("phrase").collect()]
        shared = spark.sparkContext.broadcast(listed)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            import ahocorasick

            automaton = ahocorasick.Automaton()
            for phrase in filter(None, shared.value):
                automaton.add_word(phrase, phrase)
            automaton.make_automaton()
            always = [""] if "" in shared.value else []
            for batch in batches:
                pairs = []
                for text in batch["text"]:
                    hits = automaton.iter(text) if len(automaton) else ()
                    held = {p for end, p in hits if not (whole and _within_word(text, end + 1 - len(p), end + 1))}
                    pairs += [(text, p) for p in [*held, *always]]
                yield pd.DataFrame(pairs, columns=["text", "phrase"])

        found.append(texts.mapInPandas(search, "text string, phrase string"))
    if not found:
        return texts.select("text", F.lit("").alias("phrase")).limit(0)
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
