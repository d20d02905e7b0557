"""Gap-free global numbering of records without funnelling rows through one task.

Records are numbered by a total order of their pages and their place within a
page. Only one row per page takes part in the global step: pages are range
partitioned on the order (balanced, because the order is unique per page), each
range adds up its record counts, and the running offsets of the ranges are a
table with one row per range. The page table is checkpointed first so a lost
executor cannot reshuffle pages between ranges mid-computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..settings import enable_checkpoints


def page_offsets(page_counts: DataFrame, order: list[str], count_col: str = "n",
                 ranges: int | None = None) -> DataFrame:
    """Add ``offset``, the number of records on all earlier pages, to a per-page table.

    ``page_counts`` holds one row per page with a unique ``order`` and its record
    count in ``count_col``.
    """
    spark = page_counts.sparkSession
    enable_checkpoints(spark)
    n_ranges = ranges or max(1, spark.sparkContext.defaultParallelism)
    ranged = page_counts.repartitionByRange(n_ranges, *order) \
        .withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_range").agg(F.sum(count_col).alias("_range_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: the count of all earlier ranges. Its size is the range count.
    starts = totals.select("_range", F.coalesce(F.sum("_range_total").over(before), F.lit(0))
                           .alias("_range_start"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(F.broadcast(starts), "_range") \
        .withColumn("offset", (F.col("_range_start")
                               + F.coalesce(F.sum(count_col).over(within), F.lit(0))).cast("bigint")) \
        .drop("_range", "_range_start")


def add_ordinal(records: DataFrame, page_key: str, page_order: list[str], pos: str = "pos",
                name: str = "ordinal") -> DataFrame:
    """Number records 0, 1, 2, ... by ``page_order`` then ``pos``; no gaps, no repeats.

    ``records`` needs ``page_key``, every column of ``page_order`` and ``pos``.
    The records are checkpointed once, so pages are parsed a single time although
    the numbering reads them twice.
    """
    enable_checkpoints(records.sparkSession)
    records = records.checkpoint()
    counts = records.groupBy(page_key, *[c for c in page_order if c != page_key]) \
        .agg(F.count(F.lit(1)).alias("_n"))
    offsets = page_offsets(counts, page_order, "_n").select(page_key, F.col("offset").alias("_offset"))
    return records.join(offsets, page_key).withColumn(name, (F.col("_offset") + F.col(pos)).cast("bigint")) \
        .drop("_offset")




def number_rows(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... by ``order``, without gathering rows in one task.

    Rows are range partitioned and sorted on ``order``; each row's place within its
    range comes from ``monotonically_increasing_id`` (whose low bits count rows of
    a partition in order), and each range's start is the sum of the sizes of the
    ranges before it, a table with one row per range. The sorted rows are
    checkpointed so the ranges and in-range places cannot change between the two
    uses. Ties in ``order`` are numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    enable_checkpoints(spark)
    n_ranges = max(1, spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n_ranges, *order).sortWithinPartitions(*order) \
        .withColumn("_range", F.spark_partition_id()) \
        .withColumn("_place", F.monotonically_increasing_id() - (F.spark_partition_id().cast("bigint") * (1 << 33))) \
        .checkpoint()
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return ranged.join(F.broadcast(starts), "_range") \
        .withColumn(name, (F.col("_start") + F.col("_place")).cast("bigint")) \
        .drop("_range", "_place", "_start")


def range_count(spark) -> int:
    """How many ranges to cut a table into: the larger of task slots and shuffle partitions."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, spark.sparkContext.defaultParallelism, shuffle)


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  prev: str = "_prev") -> DataFrame:
    """Add ``prev``: a struct of ``values`` from the row before within the same ``keys``.

    ``order`` must break all ties within a key; ``prev`` is NULL for the first row
    of a key. Rows are range partitioned on ``keys + order`` rather than hashed on
    ``keys``, so a key holding a large share of the rows is split over many ranges
    and no task sorts all of it. Inside a range the previous row comes from a
    window over ``(range, keys)``. Only the first row of a range can have its
    predecessor in an earlier range; it takes the last row of the nearest earlier
    non-empty range when that row has the same key, from a table with one row
    per range.

    The ranged rows are checkpointed before their two uses: range bounds come
    from a sample whose outcome depends on row order, which a shuffled input
    does not fix, so computing the ranges twice could disagree.
    """
    spark = df.sparkSession
    enable_checkpoints(spark)
    sort_cols = [*keys, *order]
    ranged = df.repartitionByRange(range_count(spark), *sort_cols) \
        .withColumn("_range", F.spark_partition_id()).checkpoint()
    bounds = ranged.groupBy("_range").agg(
        F.min(F.struct(*sort_cols)).alias("_first"),
        F.max(F.struct(*sort_cols, F.struct(*values).alias("_v"))).alias("_last"))
    # One row per non-empty range, so its size is bounded by the range count.
    bounds = bounds.select("_range", "_first", F.lag("_last").over(Window.orderBy("_range")).alias("_before"))
    inner = Window.partitionBy("_range", *keys).orderBy(*order)
    is_first = F.struct(*sort_cols).eqNullSafe(F.col("_first"))
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(f"_before.{k}").eqNullSafe(F.col(k))
    carried = F.when(is_first & F.col("_before").isNotNull() & same_key, F.col("_before._v"))
    return ranged.join(F.broadcast(bounds), "_range") \
        .withColumn(prev, F.coalesce(F.lag(F.struct(*values)).over(inner), carried)) \
        .drop("_range", "_first", "_before")


def with_last_known(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` up to and including each row within the same ``keys``.

    This is an as-of join once both sides are in one table: rows to look up hold a
    null ``value``. Rows with equal ``order`` see each other only by chance, so
    ``order`` should break ties. Rows are range partitioned on ``keys + order``, so
    a key holding a large share of the rows is split over many ranges. What a range
    needs from before is a single row, the last known value ahead of it, from a
    table with one row per range. The ranged rows are checkpointed before their two
    uses, as range bounds come from a sample.
    """
    enable_checkpoints(df.sparkSession)
    ranged = df.repartitionByRange(range_count(df.sparkSession), *keys, *order) \
        .withColumn("_range", F.spark_partition_id()).checkpoint()
    known = F.struct(F.struct(*keys).alias("k"), F.struct(*order).alias("o"), F.col(value).alias("v"))
    # One row per non-empty range, so its size is bounded by the range count.
    ahead = ranged.groupBy("_range").agg(F.max(F.when(F.col(value).isNotNull(), known)).alias("_last"))
    ahead = ahead.select("_range", F.max("_last").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_ahead"))
    inner = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = F.when(F.struct(*keys).eqNullSafe(F.col("_ahead.k")), F.col("_ahead.v"))
    return ranged.join(F.broadcast(ahead), "_range") \
        .withColumn(name, F.coalesce(F.last(value, ignorenulls=True).over(inner), carried)).drop("_range", "_ahead")
