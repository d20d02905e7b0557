"""Session settings the library relies on, and scratch locations for jobs."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings that make results independent of where the job runs, and joins fit for large tables.
REQUIRED_CONF = {
    # Instants are written and bucketed in UTC.
    "spark.sql.session.timeZone": "UTC",
    # A JSON object with a repeated key is still valid JSON; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Saved pages take about 17 times the size of their files. Unless Spark knows, it takes the
    # records of many pages for a small table and broadcasts them through its driver.
    "spark.sql.sources.fileCompressionFactor": "17",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``REQUIRED_CONF`` to ``spark`` and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or the context's checkpoint folder.

    Jobs that cut lineage, keep streaming checkpoints or stage intermediate tables
    put them here, so that they survive the loss of any executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/boxoffice/{name}-{uuid.uuid4().hex[:12]}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the checkpoint root."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh table under the checkpoint root and read back.

    Cuts lineage like a checkpoint. Besides, Spark then knows the size of the table,
    and broadcasts it in a join only where it is small.
    """
    folder = scratch_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Bytes of rows handed to a Python worker at once.
WORKER_BATCH = "4m"

_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``, and keep their batches small.

    Rows reach a worker in batches that Spark's JVM and the worker both hold several
    times over while they convert them, so batches of long texts are cut by size.

    Operators that run Python on executors call this first. Once per application
    the package is zipped into a temporary folder of Spark's driver, from which
    ``addPyFile`` hands it to every executor; the folder goes when the process ends.
    Where the package is installed on every executor the copy is simply unused.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", WORKER_BATCH)
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    folder = tempfile.TemporaryDirectory(prefix="pyfiles-")
    package = Path(__file__).resolve().parent
    archive = Path(folder.name, "boxoffice.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for file in sorted(package.rglob("*")):
            if file.suffix in (".py", ".sql", ".txt"):
                zf.write(file, file.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _shipped[sc.applicationId] = folder
