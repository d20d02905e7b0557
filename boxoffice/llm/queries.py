"""The corpus operators applied to the saved corpus tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet
tables ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` and
``conversations``, and returns a DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import number_rows
from ..sources.tables import table_path
from .decontamination import contained_items
from .license_scan import find_licenses
from .license_texts import TEMPLATES
from .line_dedup import drop_repeated_lines
from .mixing import mixing_report
from .outlier_texts import judge_texts
from .personal_data import KINDS, find_personal_data, learn_tagger
from .simhash import near_duplicate_groups
from .toxicity import learn_weights, toxicity_score
from .url_templates import judge_urls
from .vector_links import linked_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning, to measure the classifier: one in five, by id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def source_weights(docs: DataFrame, source_col: str = "source") -> DataFrame:
    """Weights 5, 2, 1, 5, ... over the sources in code-point order, null last."""
    sources = docs.select(source_col).distinct().withColumn("last", F.col(source_col).isNull())
    pattern = F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0))
    return number_rows(sources, ["last", source_col], "place") \
        .select(source_col, F.element_at(pattern, (F.col("place") % 3 + 1).cast("int")).alias("weight"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that learns on four fifths of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    weights = learn_weights(docs, labels.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity_score(F.col("text"), weights).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it loses because others share them, and a digest of what stays."""
    kept = drop_repeated_lines(_table(spark, data_dir, "documents"), counts=("n_lines", "n_dropped"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), length=3) \
        .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of the item that is there."""
    return contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    docs = _table(spark, data_dir, "documents")
    return mixing_report(docs, source_weights(docs))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding, how many others are nearly equal to it, and which one stands for its group."""
    return linked_vectors(_table(spark, data_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


# Site rules: a host with all its subdomains, and how the path starts.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each saved page's url is allowed or blocked, by site rule or by its path template."""
    return judge_urls(_table(spark, data_dir, "pages"), SITE_RULES)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice or text in the documents, with how much of it is there and where."""
    return find_licenses(_table(spark, data_dir, "documents"), TEMPLATES)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, where it stands, and a digest of what patterns find."""
    docs = _table(spark, data_dir, "documents")
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, other)) for other in KINDS]
    counts = [(F.size("spans") - n).cast("bigint").alias(f"n_{kind}") for kind, n in zip(KINDS, counts)]
    return find_personal_data(docs, learn_tagger(docs)).select(
        "doc_id", *counts, F.sha2(written(F.filter("spans", lambda s: s["by_pattern"])).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is like the others of its language and source, with the statistics that tell."""
    return judge_texts(_table(spark, data_dir, "documents"))
