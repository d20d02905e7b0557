"""Clean and mix a text corpus: five stages from raw documents to a training mix.

Every stage takes the documents its predecessor kept and returns the same columns.
Each result is written to the checkpoint folder and read again, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm.decontamination import contained_items
from boxoffice.llm.line_dedup import drop_repeated_lines
from boxoffice.llm.mixing import mix_sources
from boxoffice.llm.queries import held_out, source_weights
from boxoffice.llm.simhash import near_duplicate_groups
from boxoffice.llm.toxicity import learn_weights, toxicity_score
from boxoffice.settings import stored
from boxoffice.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labels table, does not find more likely toxic than clean.

    A model without any label to learn from is undecided on every document, and all stay.
    """
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out())
    return docs.where(toxicity_score(F.col("text"), learn_weights(docs, labels)) <= 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long lines that five or more of them share, but for one copy of each."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the least id, of each group of near copies.

    Rows that repeat an id count as one document, and rows without an id stay.
    """
    copies = near_duplicate_groups(docs, length=3).where(F.col("doc_id") != F.col("component_id"))
    return docs.join(stored(copies.select("doc_id"), "near-copies"), "doc_id", "left_anti").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contained_items(docs, spark.read.parquet(table_path(data_dir, "benchmark"))).select("doc_id").distinct()
    return docs.join(stored(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned so that their sources reach their target weights."""
    return mix_sources(docs, source_weights(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaked),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
