import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .corpus import ODD_TEXTS, documents, sentence


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labels that know one rude word, and one benchmark item; all made up for the test."""
    r = random.Random(3)
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, i % 2) for i in range(1000, 1400)] + [(None, 1), (1, None)], "doc_id bigint, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    item = sentence(r, 30)
    spark.createDataFrame([(1, item), (2, None), (None, "")], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    learnt = [sentence(r, 30) + (" flimwit " if i % 2 else " ") + sentence(r, 30) for i in range(400)]
    clean = [sentence(r, 200) for _ in range(20)]
    shared = "This made-up line stands at the end of many documents."
    cases = {"toxic": [sentence(r, 30) + " flimwit " + sentence(r, 30)], "clean": clean, "copy": [clean[3], clean[4].upper()],
             "leaked": [sentence(r, 40) + " " + item + " " + sentence(r, 40)],
             "shared": [sentence(r, 150) + "\n" + shared for _ in range(6)], "odd": ODD_TEXTS}
    kinds = [k for k, texts in cases.items() for _ in texts]
    docs = documents(spark, learnt + [t for texts in cases.values() for t in texts],
                     list(range(1000, 1400)) + list(range(2000, 2000 + len(kinds))))
    return folder, docs, dict(zip(range(2000, 2000 + len(kinds)), kinds)), shared


def run_stages(spark, docs, folder):
    """What every stage returns, by name."""
    out = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        out[name] = docs
    return out


def test_every_stage_drops_its_own_cases_and_keeps_the_rest(spark, tables):
    folder, docs, kinds, shared = tables
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    out = run_stages(spark, docs.withColumn("n_chars", F.length("text").cast("bigint")), folder)
    left = {name: [kinds[x.doc_id] for x in df.select("doc_id").collect() if x.doc_id in kinds] for name, df in out.items()}
    all_kinds = list(kinds.values())
    count = lambda name, kind: left[name].count(kind)
    assert count("toxicity", "toxic") == 0
    assert all(count("toxicity", k) == all_kinds.count(k) for k in ("clean", "copy", "leaked", "shared"))
    assert sorted(left["line_dedup"]) == sorted(left["toxicity"])
    assert out["line_dedup"].where(F.contains("text", F.lit(shared))).count() == 1
    assert (count("near_dedup", "clean"), count("near_dedup", "copy"), count("near_dedup", "shared")) == (20, 0, 6)
    assert (count("decontamination", "leaked"), count("decontamination", "clean"), count("decontamination", "shared")) == (0, 20, 6)
    assert all(df.columns == out["toxicity"].columns for df in out.values())
    # One source may give at most twice its words, and its target is one and a half times all.
    words = lambda df: df.select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert 1.2 < words(out["mixing"]) / words(out["decontamination"]) < 1.8


def test_stages_cope_with_null_ids_repeated_rows_and_no_rows(spark, tables):
    folder, _, _, _ = tables
    r = random.Random(9)
    text = sentence(r, 100)
    docs = documents(spark, [text, text, None, None, sentence(r, 90)], [None, 5, 5, None, 6]).withColumn("n_chars", F.lit(1).cast("bigint"))
    out = run_stages(spark, docs, folder)
    assert sorted(map(repr, (x.doc_id for x in out["decontamination"].collect()))) == ["5", "5", "6", "None", "None"]
    assert all(df.isEmpty() for df in run_stages(spark, docs.limit(0), folder).values())
