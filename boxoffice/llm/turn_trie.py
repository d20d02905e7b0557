"""A prefix trie over conversations: what shared beginnings hold, and what reusing them saves.

Conversations become rows of turn ids, equal ones a single row with a count, and
are cut into ranges of their sort order. A task pads the rows of its range to a
matrix of turn ids and sorts it with numpy. Comparing neighbouring rows column by
column, and accumulating the changes from left to right, marks where each node of
each depth begins; one grouped sum per depth then gives its figures. A node at the
edge of a range goes on in the next one. Its parts carry a key made from the turns
that lead to it, and are added up afterwards: there are few, as only the first and
the last row of a range can have any.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import range_count
from ..settings import enable_checkpoints, ship_package, stored

# Numbers per turn in a row: two hashes, which make one id of 128 bits, and the words of its text.
_PARTS = 3
# Turns that the matrix holds at once; rows that are still equal then go on in a further matrix.
_WIDTH = 8
# Turns in a range, so that a task holds some tens of megabytes.
_RANGE_TURNS = 1 << 18
_PADDING = np.iinfo(np.int64).min

_FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = pa.schema([("depth", pa.int32()), ("least", pa.int64()), *((f, pa.int64()) for f in _FIGURES),
                   ("part", pa.binary()), ("parent", pa.int64()), ("parent_part", pa.binary()), ("ends", pa.binary())])


def _path(turns: Column) -> Column:
    """The row of a conversation: hashes and word count of every turn."""
    def numbers(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.array(F.xxhash64(role, text), F.xxhash64(F.lit(1), role, text),
                       F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint"))
    return F.coalesce(F.flatten(F.transform(turns, numbers)), F.array().cast("array<bigint>"))


def _path_key(path: Column) -> Column:
    """128 bits that stand for all conversations equal turn by turn."""
    return F.unhex(F.concat(*(F.lpad(F.hex(h), 16, "0") for h in (F.xxhash64(path), F.xxhash64(F.lit(1), path)))))


def sort_paths(turns: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort order of distinct rows, and how many turns each sorted row shares with the one before.

    ``turns`` holds the numbers of one turn per line; a row has ``size`` lines from
    ``start`` on. Shorter rows come before their continuations.
    """
    order, shared = np.arange(len(size)), np.zeros(len(size), np.int64)
    rows, group, done = np.arange(len(size)), np.zeros(len(size), np.int64), 0
    while len(rows) > 1 and (width := min(_WIDTH, int(size[order[rows]].max()) - done)) > 0:
        at = order[rows]
        places = np.arange(done, done + width)
        there = places < size[at][:, None]
        matrix = np.full((len(rows), width, _PARTS), _PADDING)
        matrix[there] = turns[(start[at][:, None] + places)[there]]
        by = np.lexsort((*matrix.reshape(len(rows), -1).T[::-1], group))
        order[rows], matrix, there = at[by], matrix[by], there[by]
        changed = np.logical_or.accumulate((matrix[1:] != matrix[:-1]).any(2), 1)
        together = group[1:] == group[:-1]
        shared[rows[1:]] += np.where(together, (~changed & there[1:]).sum(1), 0)
        same = together & ~changed[:, -1]
        group = np.cumsum(np.append(True, ~same))
        tied = np.append(same, False) | np.append(False, same)
        rows, group, done = rows[tied], group[tied], done + width
    return order, shared


def _edge_keys(path: np.ndarray, depth: int) -> list[bytes]:
    """Keys of the nodes at depth 0 to ``depth`` on a path, from the turns that lead there."""
    so_far, keys = hashlib.blake2b(digest_size=16), []
    for turn in range(depth + 1):
        keys.append(so_far.digest())
        so_far.update(path[turn:turn + 1].tobytes())
    return keys


def range_nodes(turns: np.ndarray, start: np.ndarray, size: np.ndarray, count: np.ndarray, least: np.ndarray,
                key: np.ndarray, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of rows, depth by depth.

    A row stands for ``count`` conversations, ``least`` being their smallest id.
    ``before`` and ``after`` tell how many turns the first and the last row share with
    the neighbouring ranges, -1 where there is none; nodes down to there are parts.
    """
    order, shared = sort_paths(turns, start, size)
    start, size, count, least, key = (a[order] for a in (start, size, count, least, key))
    shared[0] = before
    leaf = np.append(shared[1:], after) < size
    words = np.append(0, np.cumsum(turns[:, -1]))
    # Words that a row adds to the trie: those after the turns it shares with the row before.
    added = words[start + size] - words[start + np.maximum(shared, 0)]
    first_keys = _edge_keys(turns[start[0]:start[0] + size[0]], before)
    last_keys = _edge_keys(turns[start[-1]:start[-1] + size[-1]], after)
    rows, node = np.arange(len(size)), np.zeros(len(size), np.int64)
    lows, part = np.array([None]), np.array([None])
    for depth in range(int(size.max()) + 1):
        alive = size[rows] >= depth
        rows, node = rows[alive], node[alive]
        new = shared[rows] < depth
        begins = new.copy()
        begins[0] = True
        top = np.flatnonzero(begins)
        # Words from this turn on, for every conversation that holds them, less once for each node.
        rest = words[start[rows] + size[rows]] - words[start[rows] + max(depth - 1, 0)]
        figures = [count[rows], (shared[rows] <= depth) & (size[rows] > depth), leaf[rows],
                   count[rows] * rest - np.where(new, rest, added[rows])]
        above = lows[node[top]], part[node[top]]
        lows, part = np.minimum.reduceat(least[rows], top), np.full(len(top), None)
        if rows[0] == 0 and depth <= before:
            part[0] = first_keys[depth]
        if rows[-1] == len(size) - 1 and depth <= after:
            part[-1] = last_keys[depth]
        ends = np.where(size[rows[top]] == depth, key[rows[top]], None)
        columns = [np.full(len(top), depth), lows, *(np.add.reduceat(f.astype(np.int64), top) for f in figures), part, *above, ends]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODE)], schema=_NODE)
        node = np.cumsum(begins) - 1


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the range that one task holds."""
    table = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
    if not table:
        return
    paths = table["path"].combine_chunks()
    offsets = paths.offsets.to_numpy().astype(np.int64) // _PARTS
    numbers = {c: table[c].to_numpy() for c in ("count", "least", "key", "before", "after")}
    yield from range_nodes(paths.values.to_numpy().reshape(-1, _PARTS), offsets[:-1], np.diff(offsets), numbers["count"],
                           numbers["least"], numbers["key"], int(numbers["before"][0]), int(numbers["after"][0]))


def _shared_turns(a: str, b: str) -> Column:
    """How many turns two different paths share from their start; -1 if one is missing."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.coalesce(F.floor((differs - 1) / _PARTS), F.lit(-1)).cast("int")


def prefix_trie(convs: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per distinct beginning of the conversations in ``convs``, the empty one included.

    ``turns_col`` is an array of structs with ``role`` and ``text``; a null role or text
    equals an empty one, and a null array is a conversation without turns. Columns:
    ``id_col`` (smallest conversation that begins this way), ``depth`` in turns,
    ``parent_`` + ``id_col`` (that of the beginning one turn shorter), ``n_convs``,
    ``n_children``, ``n_leaves`` (beginnings at or below this one that nothing
    continues), ``saved_tokens`` (words of repeated turns at or below this one that a
    cache of beginnings need not read again) and ``ends``, a key for the conversations
    that end here, as in ``ended_conversations``, or null.

    Ids are whole numbers; rows without one are left out, repeated rows count each
    time, and an empty table has no beginning at all. However many conversations share
    a beginning, equal ones travel as one row and the others are spread by sort order.
    One conversation must fit in a task, as 24 bytes a turn.
    """
    spark = convs.sparkSession
    ship_package(spark)
    enable_checkpoints(spark)
    paths = stored(convs.where(F.col(id_col).isNotNull())
                   .select(F.col(id_col).cast("bigint").alias("id"), _path(F.col(turns_col)).alias("path"))
                   .groupBy("path").agg(F.count(F.lit(1)).alias("count"), F.min("id").alias("least")), "turn-paths")
    turns = paths.agg(F.sum(F.size("path") / _PARTS)).first()[0] or 0
    ranges = max(range_count(spark), int(turns) // _RANGE_TURNS)
    # Range bounds come from a sample, so the ranged rows are kept for their two uses.
    ranged = paths.repartitionByRange(ranges, "path").withColumn("range", F.spark_partition_id()).checkpoint()
    edges = ranged.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    in_order = Window.orderBy("range")
    # One row per range, so its size is bounded by the number of ranges.
    edges = edges.withColumns({"left": F.lag("last").over(in_order), "right": F.lead("first").over(in_order)}) \
        .select("range", _shared_turns("left", "first").alias("before"), _shared_turns("last", "right").alias("after"))
    nodes = stored(ranged.join(F.broadcast(edges), "range").withColumn("key", _path_key(F.col("path")))
                   .mapInArrow(_nodes, "depth int, least bigint, " + ", ".join(f"{f} bigint" for f in _FIGURES)
                               + ", part binary, parent bigint, parent_part binary, ends binary"), "turn-nodes")
    joined = nodes.where("part is not null").groupBy("part").agg(
        F.first("depth").alias("depth"), F.min("least").alias("least"), *(F.sum(f).alias(f) for f in _FIGURES),
        F.first("parent").alias("parent"), F.first("parent_part").alias("parent_part"), F.max("ends").alias("ends"))
    joined = stored(joined, "split-nodes")
    parents = joined.select(F.col("part").alias("parent_part"), F.col("least").alias("whole_parent"))
    return nodes.where("part is null").unionByName(joined).join(parents, "parent_part", "left").select(
        F.col("least").alias(id_col), F.col("depth").cast("bigint").alias("depth"),
        F.coalesce("whole_parent", "parent").alias(f"parent_{id_col}"), *_FIGURES, "ends")


def ended_conversations(convs: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """``id_col`` of every conversation and the key ``ends`` of the trie node at its last turn."""
    return convs.where(F.col(id_col).isNotNull()) \
        .select(F.col(id_col).cast("bigint").alias(id_col), _path_key(_path(F.col(turns_col))).alias("ends"))


def id_digests(members: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Per key ``ends`` the SHA-256 of its ids, as ascending decimal numbers with commas between.

    A digest reads its ids one after the other, so those of one key pass through one
    task, sorted by Spark; the task never holds more than a batch of them.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            keys, ids, done = batch["ends"].to_pylist(), batch[id_col].to_pylist(), []
            for now, i in zip(keys, ids):
                if now == key:
                    digest.update(b",%d" % i)
                else:
                    if key is not None:
                        done.append((key, digest.hexdigest()))
                    key, digest = now, hashlib.sha256(b"%d" % i)
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                             names=["ends", "digest"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["ends", "digest"])

    ship_package(members.sparkSession)
    return members.select("ends", id_col).repartition("ends").sortWithinPartitions("ends", id_col) \
        .mapInArrow(digests, "ends binary, digest string")
