import random
from collections import defaultdict

from pyspark.sql import functions as F

from boxoffice.llm import line_dedup
from boxoffice.llm.line_dedup import drop_repeated_lines

from .corpus import ODD_TEXTS, documents, sentence

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(texts, ids, min_chars=40, min_docs=5):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(list)
    for place, (i, text) in enumerate(zip(ids, texts)):
        if i is not None:
            for k in {key(x) for x in (text or "").split("\n")}:
                if len(k) >= min_chars:
                    holders[k].append(i)
    shared = {k: max(h) for k, h in holders.items() if len(h) >= min_docs}
    out = []
    for i, text in zip(ids, texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or i >= shared.get(key(x), i)]
        out.append((i, text if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_matches_counting_every_line(spark):
    r = random.Random(3)
    common = [sentence(r, 12) for _ in range(12)] + ["é" * 40, "É" * 40, "é" * 39]
    texts = ["\n".join(r.choice([" {}", "{}\t", "{}"]).format(r.choice([c, c.upper()]) if c.isascii() else c)
                       for c in r.choices(common, k=r.randrange(1, 6))) + "\n" + sentence(r, 10) for _ in range(60)]
    texts += ODD_TEXTS + [common[0]] * 3
    ids = [*range(len(texts) - 3), 3, 3, None]
    got = drop_repeated_lines(documents(spark, texts, ids), counts=("lines", "gone"))
    assert got.columns == ["doc_id", "text", "source", "key", "n", "size", "row", "lines", "gone"]
    rows = [(x.doc_id, x.text, x.lines, x.gone) for x in got.collect()]
    assert sorted(rows, key=repr) == brute(texts, ids)
    assert sum(x[3] for x in rows) > 50


def test_a_full_filter_changes_nothing(spark):
    r = random.Random(4)
    lines = [sentence(r, 12) for _ in range(400)]
    texts = ["\n".join(r.choices(lines, k=200)) for _ in range(40)]
    got = drop_repeated_lines(documents(spark, texts), filter_bits=32768, counts=("lines", "gone"))
    assert sorted(((x.doc_id, x.text, x.lines, x.gone) for x in got.collect()), key=repr) == brute(texts, range(40))


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_long_lines_travel_as_digests(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(line_dedup, "stored", lambda df, name, keep=line_dedup.stored: tables.setdefault(name, keep(df, name)))
    r = random.Random(5)
    long_line = sentence(r, 400)
    texts = [f"{long_line}\n{sentence(r, 10)}" for _ in range(6)]
    got = drop_repeated_lines(documents(spark, texts), counts=("lines", "gone"))
    assert sorted((x.doc_id, x.text, x.lines, x.gone) for x in got.collect()) == brute(texts, range(6))
    counted = tables["suspected-lines"].select(F.count("key"), F.max(F.length("key"))).first()
    assert counted[0] >= 6 and counted[1] == 16
    assert [len(x.key) for x in tables["shared-lines"].collect()] == [16]


def test_only_documents_that_lose_a_line_are_shuffled(spark):
    def shuffled_rows(plan):
        """Rows written by the exchanges that carry whole documents."""
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            return shuffled_rows(plan.executedPlan())
        if name.endswith("QueryStage"):
            return shuffled_rows(plan.plan())
        whole = name == "Exchange" and plan.output().mkString(",").startswith("row#")
        return (plan.metrics().apply("shuffleRecordsWritten").value() if whole else 0) \
            + sum(shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))

    r = random.Random(6)
    common = sentence(r, 12)
    texts = [f"{common}\n{sentence(r, 10)}" if i % 8 == 0 else sentence(r, 10) for i in range(64)] + [None, "\n\n"]
    ids = [*range(64), None, 5]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = drop_repeated_lines(documents(spark, texts, ids), counts=("lines", "gone"))
        assert sorted(((x.doc_id, x.text, x.lines, x.gone) for x in got.collect()), key=repr) == brute(texts, ids)
        assert shuffled_rows(got._jdf.queryExecution().executedPlan()) == 7
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
