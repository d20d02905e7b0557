"""Small made-up corpora with the odd rows that every operator must cope with."""

import random

WORDS = "sa re mi la tor ven dal kin pos rud fel gar hun jep lom nix".split()


def sentence(r: random.Random, n: int) -> str:
    return " ".join(r.choice(WORDS) + r.choice(WORDS) for _ in range(n))


ODD_TEXTS = [None, "", "   ", "\n\n\n", "one", "Two Words", " line\u0085next", "é" * 50, "x\x00y z"]


def documents(spark, texts, ids=None):
    """Documents whose extra columns share names with columns the operators use themselves."""
    ids = ids if ids is not None else range(len(texts))
    rows = [(i, t, "s", "k", 7, 1.5, "r") for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, key string, n int, size double, row string")
