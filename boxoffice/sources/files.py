"""Readers for responses and tables saved as files.

Saved responses are whole JSON documents, often pretty-printed over many lines,
one document per file. Each file becomes one page row, shaped like the saved
page tables, so the flattening jobs take them unchanged. Files are read in
parallel, one split per file; a file is never cut, since a JSON document is
only readable whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import RUN_STAMP, run_stamp
from ..settings import prepare_session


def read_saved_pages(spark: SparkSession, path: str, run_id: str | None = None) -> DataFrame:
    """Saved response files under ``path`` (a folder or glob) as page rows.

    Returns ``page_id, run_id, fetched_at, page_no, page_size, body``: ``page_id``
    is a hash of the file's path, ``fetched_at`` the file's modification time,
    ``run_id`` the given stamp or else the ``yyyyMMdd_HHmmss`` stamp of that time,
    and ``page_no`` and ``page_size`` the values in the body's ``page`` object
    when it has one. The body is kept as the file holds it.
    """
    prepare_session(spark)
    files = spark.read.text(path, wholetext=True) \
        .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_modification_time").alias("fetched_at"))
    parsed = F.try_parse_json(F.col("body"))
    stamp = F.lit(run_id) if run_id else run_stamp(F.col("fetched_at"), RUN_STAMP)
    return files.select(
        F.xxhash64("_file").alias("page_id"), stamp.alias("run_id"), "fetched_at",
        F.try_variant_get(parsed, "$.page.number", "int").alias("page_no"),
        F.try_variant_get(parsed, "$.page.size", "int").alias("page_size"),
        "body")


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """A CSV table with a header row, column types inferred from the data.

    Quotes inside quoted values are doubled, as the CSV copies are written.
    Inferring types reads the data an extra time; pass a schema to
    ``spark.read.csv`` instead where the table is large and its types known.
    """
    return spark.read.options(header="true", inferSchema="true", escape='"', multiLine="true").csv(path)
