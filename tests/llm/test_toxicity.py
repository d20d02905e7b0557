import random

from pyspark.sql import functions as F

from boxoffice.llm.toxicity import learn_weights, toxicity_score

from .corpus import ODD_TEXTS, documents, sentence

# Made up for the test: two words that are rude only side by side or around another word.
RUDE = ["zorp grub", "zorp {} grub", "flimwit"]


def corpus(seed, n):
    r = random.Random(seed)
    texts, labels = [], []
    for _ in range(n):
        words, toxic = sentence(r, r.randrange(20, 120)).split(), r.random() < .3
        extra = r.choice(RUDE).format(r.choice(words)) if toxic else r.choice(["zorp", "grub", "calm"])
        words.insert(r.randrange(len(words)), extra)
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, labels


def test_held_out_texts_are_told_apart(spark):
    texts, labels = corpus(1, 1500)
    table = spark.createDataFrame([*enumerate(labels), (None, 1), (5, None), (10**9, 1)], "doc_id bigint, toxic int")
    weights = learn_weights(documents(spark, texts), table)
    assert 0 < len(weights) < 3000
    texts, labels = corpus(2, 400)
    rows = documents(spark, texts + ODD_TEXTS).select("doc_id", toxicity_score(F.col("text"), weights).alias("s")).collect()
    score = {x.doc_id: x.s for x in rows}
    assert all(0 <= s <= 1 for s in score.values())
    right = sum((score[i] >= .5) == bool(y) for i, y in enumerate(labels))
    assert right >= .95 * len(labels)
    again = learn_weights(documents(spark, corpus(1, 1500)[0]).repartition(7), table)
    assert again.equals(weights)


def test_without_labels_nothing_is_toxic_or_clean(spark):
    docs = documents(spark, ["a b c", None])
    weights = learn_weights(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert [x[0] for x in docs.select(toxicity_score(F.col("text"), weights)).collect()] == [.5, .5]
