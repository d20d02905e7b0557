import random
from collections import Counter, defaultdict

import pytest

from boxoffice.llm.mixing import mix_sources, mixing_report
from boxoffice.llm.queries import source_weights

from .corpus import sentence

SCHEMA = "doc_id bigint, text string, source string, copies int, rate double, known string"


def targets(sizes, weights, budget=1.5, most=2.0):
    """Share by weight, cap, and share the excess again among the sources below their cap."""
    left, got, open_ = budget * sum(sizes.values()), dict.fromkeys(sizes, 0.0), set(sizes)
    while left > 1e-6 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            got[s] += left * weights[s] / total
        left = sum(max(0.0, got[s] - most * sizes[s]) for s in open_)
        for s in list(open_):
            if got[s] >= most * sizes[s]:
                got[s] = most * sizes[s]
                open_.discard(s)
    return got


def test_targets_and_copies(spark):
    r = random.Random(9)
    names = ["b", None, "a", "é", "Z", "\U0001f600", ""]
    rows = [(i, sentence(r, r.randrange(1, 60)), r.choices(names, [30, 5, 9, 20, 2, 9, 25])[0], 1, 1.0, "x") for i in range(3000)]
    rows += [(3000, None, "a", 1, 1.0, "x"), (3001, " \t\x0b", "only blank", 1, 1.0, "x"), (3001, "a b c", "b", 1, 1.0, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    order = sorted({x[2] for x in rows}, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    assert {x[0]: x[1] for x in source_weights(docs).collect()} == weights
    sizes = defaultdict(int)
    for x in rows:
        sizes[x[2]] += len((x[1] or "").encode().split())
    want = targets(sizes, weights)
    report = mixing_report(docs, source_weights(docs)).collect()
    source = {x[0]: x[2] for x in rows if x[0] != 3001}
    taken = Counter()
    for x in report:
        assert x.taken in (0, x["size"], 2 * x["size"])
        if x.doc_id != 3001:
            assert x.source_size == sizes[source[x.doc_id]]
            assert x.target == pytest.approx(want[source[x.doc_id]])
            taken[source[x.doc_id]] += x.taken
    for s, n in taken.items():
        assert n == pytest.approx(want[s], rel=.12, abs=60)
    mixed = mix_sources(docs, source_weights(docs))
    assert mixed.columns == docs.columns
    copies = Counter(x.doc_id for x in mixed.collect() if x.text and x.doc_id != 3001)
    assert copies == {x.doc_id: x.taken // x["size"] for x in report if x.taken and x.doc_id != 3001}


def test_empty_table_and_unweighted_source(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs, source_weights(docs)).collect() == []
    docs = spark.createDataFrame([(1, "a b", "s", 1, 1.0, "x")], SCHEMA)
    assert mix_sources(docs, docs.select("source", "rate").where("false").toDF("source", "weight")).collect() == []
