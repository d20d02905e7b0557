import random
import re

import numpy as np

from boxoffice.llm.char_tagger import WINDOW, CharTagger, windows
from boxoffice.llm.personal_data import _best_set, find_personal_data, learn_tagger, luhn, pattern_spans, tagged_spans

from .corpus import ODD_TEXTS, documents, sentence

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if passes(k, m[0])]


def card(r):
    digits = "4" + "".join(r.choices("0123456789", k=14))
    return next(digits + c for c in "0123456789" if luhn(digits + c))


def made_up(r, usual=True):
    """Invented personal data for the test."""
    name, a, b = r.choice(["ann", "bob.k", "c_d"]), r.randrange(100, 999), r.randrange(1000, 9999)
    c = card(r)
    if usual:
        return r.choice([f"{name}{a % 90}@mail{a % 9}.example.com", f"{a % 256}.{b % 256}.{a % 99}.{b % 99}", c, f"+1 ({a}) 555-{b}"])
    return r.choice([f"{name}{a % 90}(at)mail{a % 9}.example.com", f"1 ({a}) 555-{b}", ".".join(re.findall("....", c))])


def test_patterns_match_plain_search():
    r = random.Random(6)
    pieces = ["@", "a", "b.c", "..", "-", "+1", "(", ") ", " ", "12", "300", ".4", "4111 1111 1111 1111", "é", "1.2.3.4", "x@y.z", "\n", "+49 30 1234567"]
    for _ in range(20000):
        text = "".join(r.choices(pieces, k=r.randrange(1, 14)))
        assert pattern_spans(text) == plain(text), text
    for long in ("1" * 200_000, "a" * 200_000 + "@", "@" * 200_000, "1 " * 100_000, "+1" * 100_000, "1." * 100_000):
        pattern_spans(long)


def test_windows_cover_every_value():
    for n in [0, 1, 23, 24, 25, 400]:
        values = np.arange(1, n + 1)
        assert windows(values, 48, 12)[:, 12:-12].ravel()[:n].tolist() == values.tolist()
    assert windows(values, 48, 12).shape[1] == 48


class Marker:
    """Tags every ``x`` as part of an email, however much of it a window holds."""

    def decode(self, codes):
        inside = codes == ord("x") - 31
        begins = inside & ~np.pad(inside, ((0, 0), (1, 0)))[:, :-1]
        begins[:, 0] = False
        return np.where(begins, 1, np.where(inside, 2, 0)), np.ones(codes.shape)


def test_spans_cut_by_windows_are_joined():
    texts = ["." * before + "x" * size + "." * 700 for before in range(0, 900, 13) for size in (1, 40, 300, 1000)]
    for text, found in zip(texts, tagged_spans(texts, Marker())):
        assert found == [("email", text.index("x"), text.rindex("x") + 1)]


def test_gradients_match_small_changes():
    r = np.random.default_rng(0)
    codes, tags = r.integers(1, 90, (3, WINDOW)), r.integers(0, 5, (3, WINDOW))
    tagger = CharTagger(2, hidden=4, embedding=3)
    tagger.p = {k: v.astype(float) for k, v in tagger.p.items()}

    def loss():
        e, _ = tagger._emissions(codes)
        t = tags.T
        score = e[np.arange(WINDOW)[:, None], np.arange(3), t].sum(0) + tagger.p["move"][t[:-1], t[1:]].sum(0)
        return (tagger._marginals(e)[2] - score).mean()

    start = {k: v.copy() for k, v in tagger.p.items()}
    tagger.moments = {k: [np.zeros(v.shape), np.zeros(v.shape)] for k, v in start.items()}
    tagger.learn(codes, tags, 0.0)
    for name, (moment, _) in tagger.moments.items():
        at = np.unravel_index(np.abs(moment).argmax(), moment.shape)
        slopes = []
        for step in (1e-2, -1e-2):
            tagger.p[name][at] = start[name][at] + step
            slopes.append(loss())
            tagger.p[name][at] = start[name][at]
        real = (slopes[0] - slopes[1]) / 2e-2
        assert np.clip(real, -1, 1) == np.float32(moment[at] * 10) or abs(np.clip(real, -1, 1) - moment[at] * 10) < 2e-2


def test_decoding_searches_only_windows_where_a_span_can_gain(monkeypatch):
    r, tagger, searched = np.random.default_rng(3), CharTagger(2, hidden=4, embedding=3), []
    search = CharTagger._best_path
    monkeypatch.setattr(CharTagger, "_best_path", lambda self, e: searched.append(e.shape[1]) or search(self, e))
    codes, tagged = r.integers(0, 90, (700, 60)), []
    tagger.p["out"] *= 4
    for stay in (0, 1, 2):
        tagger.p["move"] = (r.standard_normal((5, 5)) * .3).astype(np.float32)
        tagger.p["move"][0, 0] += stay
        e = tagger._emissions(codes)[0]
        best, (ahead, back, total) = search(tagger, e), tagger._marginals(e)
        chance = np.take_along_axis(np.exp(ahead + back - total[:, None]), best.T[:, :, None], 2)[:, :, 0].T
        tags, sure = tagger.decode(codes)
        assert (tags == best).all()
        assert np.allclose(sure, np.where(best.any(1, keepdims=True), chance, 1), atol=1e-3)
        tagged.append(int(best.any(1).sum()))
    # The dearer it is to leave the outside, the fewer windows need a search; in the end none does.
    assert tagged[0] == 700 and 0 < tagged[1] < 350 and tagged[2] == 0
    assert len(searched) == 2 and searched[1] < 350


def test_best_set_has_no_overlap_and_the_largest_sum():
    assert _best_set([(0, 10, .9, "ip"), (0, 4, .8, "ip"), (4, 9, .7, "ip"), (12, 13, .5, "ip")]) == [
        (12, 13, .5, "ip"), (4, 9, .7, "ip"), (0, 4, .8, "ip")]


def test_unusual_writing_is_found_and_prose_left_alone(spark):
    r = random.Random(8)
    mail = lambda usual: f"{sentence(r, 12)} {made_up(r, usual)} {sentence(r, 12)}"
    decoys = lambda: f"{sentence(r, 9)} token={r.getrandbits(70):x} {sentence(r, 5)} version {r.randrange(9)}.{r.randrange(9)} in {r.randrange(2050)}"
    tagger = learn_tagger(documents(spark, [mail(True) for _ in range(900)] + [decoys() for _ in range(300)]))
    usual, unusual, clean = [mail(True) for _ in range(100)], [mail(False) for _ in range(100)], [decoys() for _ in range(100)]
    texts = usual + unusual + clean + ODD_TEXTS
    got = {x.doc_id: x.spans for x in find_personal_data(documents(spark, texts), tagger).collect()}
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in got[i] if s.by_pattern] == plain(text or "")
    assert sum(len(got[i]) > 0 for i in range(100, 200)) >= 70
    assert sum(any(not s.by_pattern for s in got[i]) for i in range(200, len(texts))) <= 3
    assert find_personal_data(documents(spark, []), None).collect() == []


def test_addresses_without_digits_are_found_in_prose(spark):
    r = random.Random(4)
    names, hosts = ["jane.doe", "support", "ann", "bob.k", "customer.care"], ["example.com", "customer-service.example.com", "mail.example.org"]
    # Invented addresses for the test.
    mail = lambda at: f"{r.choice(names)}{at}{r.choice(hosts)}"
    texts = lambda at, n: [f"{sentence(r, 30)} {mail(at)} {sentence(r, 30)}" for _ in range(n)]
    tagger = learn_tagger(documents(spark, texts("@", 900)))
    for at in ("(at)", " @ "):
        unusual = texts(at, 100)
        rows = find_personal_data(documents(spark, unusual), tagger).collect()
        whole = sum(any(at in unusual[x.doc_id][s.start:s.end] and unusual[x.doc_id][s.end - 4:s.end] in (".com", ".org")
                        for s in x.spans) for x in rows)
        assert whole >= 80, (at, whole)
