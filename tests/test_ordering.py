"""Previous-row lookup over range-split keys, against a brute-force pass in pandas."""

import random

import pandas as pd

from boxoffice.operators.ordering import with_previous


def brute_force(pdf: pd.DataFrame) -> dict:
    out = {}
    for _, g in pdf.sort_values(["k", "t", "i"]).groupby("k", dropna=False, sort=False):
        prev = None
        for row in g.itertuples(index=False):
            out[row.i] = prev
            prev = (row.a, row.b)
    return out


def norm(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def test_previous_row_across_ranges_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # One key holds about a third of the rows; values repeat and are sometimes NULL.
        k = "hot" if rnd.random() < 0.35 else f"k{rnd.randrange(40)}"
        a = rnd.choice([None, "x", "y"])
        b = rnd.choice([None, 1, 2])
        rows.append((k, rnd.randrange(500), i, a, b))
    df = spark.createDataFrame(rows, "k string, t int, i int, a string, b int")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        got = {r.i: (None if r._prev is None else (r._prev.a, r._prev.b))
               for r in with_previous(df, ["k"], ["t", "i"], ["a", "b"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want = brute_force(pd.DataFrame(rows, columns=["k", "t", "i", "a", "b"]))
    assert len(got) == len(rows)
    for i, w in want.items():
        w = None if w is None else (norm(w[0]), None if pd.isna(w[1]) else int(w[1]))
        assert got[i] == w, i
