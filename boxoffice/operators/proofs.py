"""Hash trees over chains, and short proofs that a block belongs to its chain.

A tree pairs the hashes of a chain level by level. It is built in parts of 1,024
neighbouring nodes, each by one task; the tops of the parts are the nodes of the next
round. So a chain of any length is spread over many tasks, in a round for every ten
levels, and checking a block takes one hash a level.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import ship_package, stored

# Nodes in a part; a power of two, so that no pair is cut.
PART = 1024


def tree(hashes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of the tree over ``hashes``, and per hash its partners on the way there, marked with their side."""
    proofs: list[list[str]] = [[] for _ in hashes]
    level, step = list(hashes), 0
    while len(level) > 1:
        for leaf, proof in enumerate(proofs):
            partner = (leaf >> step) ^ 1
            if partner < len(level):
                proof.append(("R" if partner & 1 else "L") + level[partner])
        pairs = (level[i:i + 2] for i in range(0, len(level), 2))
        level = [hashlib.sha256("".join(pair).encode()).hexdigest() if len(pair) == 2 else pair[0] for pair in pairs]
        step += 1
    return level[0], proofs


def hash_trees(nodes: DataFrame, key: str, part: int = PART) -> DataFrame:
    """``nodes`` (``key``, ``place`` from 0 without gaps, ``hash``) with the ``root`` of their key's tree and their ``proof``."""
    ship_package(nodes.sparkSession)

    @F.pandas_udf("struct<root string, proofs array<array<string>>>")
    def trees(hashes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([tree(list(h)) for h in hashes], columns=["root", "proofs"])

    parts = nodes.groupBy(key, F.expr(f"place div {part}").alias("part")) \
        .agg(F.sort_array(F.collect_list(F.struct("place", "hash"))).alias("held"))
    parts = stored(parts.withColumn("tree", trees(F.transform("held", lambda n: n["hash"]))), "tree-parts")
    rows = parts.select(key, "part", "tree.root", F.explode(F.arrays_zip("held", F.col("tree.proofs").alias("proofs"))).alias("node")) \
        .select(key, "part", "root", "node.held.place", "node.held.hash", F.col("node.proofs").alias("proof"))
    if parts.where("part > 0").isEmpty():
        return rows.select(key, "place", "hash", "root", "proof")
    above = hash_trees(parts.select(key, F.col("part").alias("place"), F.col("tree.root").alias("hash")), key, part) \
        .select(key, F.col("place").alias("part"), F.col("root").alias("top"), F.col("proof").alias("further"))
    return rows.join(above, [key, "part"]).select(key, "place", "hash", F.col("top").alias("root"), F.concat("proof", "further").alias("proof"))


def proven(block_hash: Column, proof: Column, root: Column) -> Column:
    """Whether hashing ``block_hash`` with its ``proof`` gives ``root``."""
    def step(so_far: Column, partner: Column) -> Column:
        other = F.substr(partner, F.lit(2))
        return F.sha2(F.when(partner.startswith("L"), F.concat(other, so_far)).otherwise(F.concat(so_far, other)), 256)
    return F.aggregate(proof, block_hash, step) == root
