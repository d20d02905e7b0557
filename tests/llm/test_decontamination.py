import random

from boxoffice.llm.decontamination import contained_items

from .corpus import ODD_TEXTS, documents, sentence


def shingles(text, length=5):
    plain = "".join(" " if c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else c.lower() if c.isascii() else c for c in text or "")
    words = plain.encode().split()
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def test_matches_comparing_every_document_with_every_item(spark):
    r = random.Random(2)
    items = [sentence(r, n) for n in (1, 4, 5, 6, 9, 15, 16, 31, 32, 60, 200)] + [None, "", "..."]
    items.append(items[6])
    texts = ODD_TEXTS + [sentence(r, 2000), items[0], items[1].upper() + "!"]
    texts += [f"{sentence(r, 30)}, {item.upper()}! {sentence(r, 300)}" for item in items[:2]]
    for item in items[2:11]:
        words = item.split()
        for changes in (0, 1, 2, 4):
            part = list(words)
            for at in r.sample(range(len(words)), min(changes, len(words))):
                part[at] = "changed"
            texts.append(f"{sentence(r, 40)} ({' '.join(part).upper()}), {sentence(r, 400)}")
        texts.append(" ".join(words[:int(len(words) * .83) + 1]))
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {(x.doc_id, x.item_id): x.containment for x in contained_items(documents(spark, texts), table).collect()}
    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            if (s := shingles(item)) and (share := len(s & shingles(text, len(min(s)))) / len(s)) >= .8:
                want[d, i] = share
    assert got == want and len({i for _, i in got}) == 12


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert contained_items(documents(spark, ["a b c d e f"]), items).collect() == []
    assert contained_items(documents(spark, []), items).collect() == []
