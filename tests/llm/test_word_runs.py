import random
import re

import pytest

from boxoffice.llm import words as words_module
from boxoffice.llm.word_runs import RunFinder, collapse, find_runs

from .corpus import ODD_TEXTS, documents, sentence


def slow_runs(words, min_length=6, min_repeats=4):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(min_length, min_repeats * period) \
                        and not any(all(words[j] == words[j - p] for j in range(start + p, i)) for p in range(1, period)):
                    found.append((start, i - start, period))
                start = i - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def slow_collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def texts_with_runs(r):
    """Made-up word sequences, many of them built from loops within loops."""
    yield from ([], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 200, ["a", "b"] * 3, ["a", "b"] * 4, list("aabaab" * 9))
    for _ in range(400):
        words = r.choices("abc"[:r.randrange(1, 4)], k=r.randrange(12))
        for _ in range(r.randrange(1, 4)):
            loop = words[-r.randrange(1, 12):] or ["a"]
            words = words + loop * r.randrange(1, 9) + loop[:r.randrange(len(loop))] + r.choices("abcd", k=r.randrange(3))
        yield words[:260]


@pytest.mark.parametrize("step", [1, 7, 64, 1000])
def test_runs_match_comparing_every_period(step):
    many = 0
    for words in texts_with_runs(random.Random(step)):
        finder = RunFinder()
        for start in range(0, len(words), step):
            finder.append([w.encode() for w in words[start:start + step]])
        want = slow_runs(words)
        assert [tuple(run) for run in finder.runs().tolist()] == want, words
        many += len(want)
    assert many > 300


def test_three_repeats_are_the_fewest():
    words = "x a b c a b c a b c y".split()
    finder = RunFinder(min_repeats=3)
    finder.append([w.encode() for w in words])
    assert finder.runs().tolist() == [[1, 9, 3]]
    with pytest.raises(ValueError):
        RunFinder(min_repeats=2)


def test_long_texts_are_read_in_parts(monkeypatch):
    r = random.Random(5)
    loop = sentence(r, 7000).split()
    words = sentence(r, 3000).split() + loop * 5 + ["end"] * 90_000 + sentence(r, 50).split()
    text = "\n ".join(words).encode()
    whole = collapse(text)
    assert [3000, 35000, 7000] in whole[0].tolist() and [38000, 90000, 1] in whole[0].tolist()
    assert len(whole[1].split()) == 3000 + 7000 + 1 + 50
    parts = words_module.word_parts
    monkeypatch.setattr("boxoffice.llm.word_runs.word_parts", lambda t: parts(t, 50_000))
    again = collapse(text)
    assert again[0].tolist() == whole[0].tolist() and again[1] == whole[1]


def test_documents_with_odd_rows(spark):
    r = random.Random(6)
    texts = ODD_TEXTS + [" ".join(w) for w in texts_with_runs(r)][:60] + ["Ab ab " * 4, "é é é " * 12]
    got = find_runs(documents(spark, texts), runs_col="n", collapsed_col="key")
    assert got.columns == ["doc_id", "text", "source", "size", "row", "key", "n"]
    rows = {x.doc_id: x for x in got.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = slow_runs(words)
        assert [tuple(run) for run in rows[i].n] == want and rows[i].key == slow_collapse(words, want)
        assert rows[i].text == text and rows[i].row == "r"
    assert find_runs(documents(spark, [])).collect() == []
