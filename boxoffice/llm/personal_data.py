"""Find emails, IP addresses, payment cards and phone numbers in whole texts.

Plain patterns with their checks (digits, Luhn sum, number range) find what is
written in the usual way. A character tagger learnt from those finds adds what is
written otherwise: without the plus sign, with unusual separators, with "(at)".
It reads every text from end to end in overlapping windows and joins what their
edges cut. What the windows say is settled for the whole text at once: the set of
spans without overlap that is surest in sum.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import ship_package
from .char_tagger import WINDOW, CharTagger, char_classes, windows

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so looking back saves trying every digit of long runs. The look back
# follows the first digit, so that other characters are passed over without it.
_NUMBERS = {
    "ip": re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# How many characters the tagger reads at once, and how many of them at either end only as context.
_WIDTH, _MARGIN = 480, 24

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[::-2]))) % 10 == 0


def holds(kind: str, text: str) -> bool:
    """Whether the digits of ``text`` can be of this kind, however they are separated."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return bool(re.search(r"[A-Za-z0-9].*[A-Za-z0-9]\W+[A-Za-z0-9-]+$", text, re.S))


def _emails(text: str) -> Iterator[Span]:
    done = 0
    for m in _DOMAIN.finditer(text):
        at = m.start()
        low = max(done, text.rfind("@", done, at) + 1)
        start = low + len(text[low:at].rstrip(_LOCAL))
        if start < at:
            done = m.end()
            yield "email", start, done


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find and their checks confirm, by kind and start."""
    found = list(_emails(text)) if "@" in text else []
    return found + [(kind, *m.span()) for kind, pattern in _NUMBERS.items() for m in pattern.finditer(text) if holds(kind, m[0])]


def _disguised(text: str, span: Span, r: np.random.Generator) -> str:
    """``span`` of ``text`` in an unusual writing."""
    kind, word = span[0], text[span[1]:span[2]]
    if kind == "email":
        return word.replace("@", r.choice(["(at)", " @ ", "[at]"]))
    if kind == "phone":
        return word.lstrip("+") if r.random() < .5 else re.sub("[ ().-]+", "/", word.lstrip("+"))
    if kind == "card":
        return re.sub(r"([0-9]{4})(?=[0-9])", r"\1" + r.choice([".", "/", "  "]), re.sub("[ -]", "", word))
    return word.replace(".", r.choice([" . ", ",", "-"]))


def examples(text: str, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Character classes of all windows of ``text``, and their tags; a third of the spans are rewritten in an unusual way."""
    r = np.random.default_rng(seed)
    spans, done = sorted(pattern_spans(text), key=lambda s: (s[1], s[1] - s[2])), 0
    parts, tags = [], []
    for kind, start, end in spans:
        if start < done:
            continue
        word = _disguised(text, (kind, start, end), r) if r.random() < .35 else text[start:end]
        parts += [text[done:start], word]
        first = 2 * KINDS.index(kind) + 1
        tags += [0] * (start - done) + [first] + [first + 1] * (len(word) - 1)
        done = end
    text = "".join(parts) + text[done:]
    tags += [0] * (len(text) - len(tags))
    return windows(char_classes(text)), windows(np.array(tags, np.uint8))


def learn_tagger(docs: DataFrame, text_col: str = "text", sample_rows: int = 2000, max_windows: int = 2500,
                 passes: int = 8) -> CharTagger | None:
    """A tagger learnt from the patterns' finds in about ``sample_rows`` texts that hold a digit or an at sign.

    At most ``max_windows`` windows of 48 characters that hold a digit, an at sign or
    personal data are learnt from, and half as many of plain prose, so the work is the
    same for any corpus. The sample is drawn by a hash of the text: reruns learn the
    same tagger. Without any such text there is none.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]")) \
        .withColumn("place", F.xxhash64("text"))
    share = min(1.0, sample_rows / max(1, texts.count()))

    spots = char_classes("0123456789@")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for place, text in zip(batch["place"], batch["text"]):
                codes, tags = examples(text, place & 0xFFFFFFFF)
                prose = ~(np.isin(codes, spots) | (tags > 0)).any(1)
                rows += [(place, i, *x) for i, x in enumerate(zip(prose.tolist(), map(bytes, codes), map(bytes, tags)))]
            yield pd.DataFrame(rows, columns=["place", "n", "prose", "codes", "tags"])

    drawn = texts.where(F.pmod("place", F.lit(1 << 30)) < int(share * (1 << 30))).select("text", "place").persist()
    cuts = drawn.mapInPandas(cut, "place bigint, n int, prose boolean, codes binary, tags binary") \
        .orderBy(F.xxhash64("place", "n"), "codes")
    rows = cuts.where("not prose").limit(max_windows).collect() + cuts.where("prose").limit(max_windows // 2).collect()
    drawn.unpersist()
    if not rows:
        return None
    codes, tags = (np.stack([np.frombuffer(r[name], np.uint8) for r in rows]).astype(np.int64) for name in ("codes", "tags"))
    tagger, order = CharTagger(len(KINDS)), np.random.default_rng(1)
    for k in range(passes):
        for part in np.array_split(order.permutation(len(rows)), max(1, len(rows) // 48)):
            tagger.learn(codes[part], tags[part], 0.02 if k < passes - 2 else 0.005)
    tagger.moments = {}
    return tagger


def _best_set(spans: list[tuple[int, int, float, str]]) -> list[tuple[int, int, float, str]]:
    """The spans without overlap whose probabilities sum to the most."""
    spans = sorted(set(spans), key=lambda s: (s[1], s[0], s[2], s[3]))
    ends, total, taken = [s[1] for s in spans], [0.0], []
    for i, s in enumerate(spans):
        before = bisect_right(ends, s[0], 0, i)
        taken.append((total[before] + s[2] > total[i], before))
        total.append(max(total[i], total[before] + s[2]))
    best, i = [], len(spans)
    while i:
        use, before = taken[i - 1]
        if use:
            best.append(spans[i - 1])
        i = before if use else i - 1
    return best


def _runs(tags: np.ndarray, chance: np.ndarray) -> list[tuple[int, int, float, str]]:
    """Start, end, least probability and kind of every span in ``tags``."""
    kinds = (tags + 1) // 2
    new = (tags % 2 == 1) | (np.diff(kinds, prepend=0) != 0)
    bounds = [*np.flatnonzero(new).tolist(), len(tags)]
    return [(a, b, round(float(chance[a:b].min()), 4), KINDS[kinds[a] - 1]) for a, b in zip(bounds, bounds[1:]) if kinds[a]]


def tagged_spans(texts: list[str], tagger: CharTagger, sure: float = 0.9) -> list[list[Span]]:
    """Per text the spans of which the tagger is ``sure`` at every character."""
    step, found = _WIDTH - 2 * _MARGIN, [[] for _ in texts]
    waiting: list[tuple[int, np.ndarray]] = []

    def settle() -> None:
        codes = np.concatenate([rows for _, rows in waiting])
        # Few windows hold a span, and only those are kept, so long texts take little more than their characters.
        tagged = []
        for k in range(0, len(codes), 1280):
            tags, chance = tagger.decode(codes[k:k + 1280])
            hits = np.flatnonzero(tags.any(1))
            tagged.append((hits + k, tags[hits].astype(np.int8), chance[hits]))
        hits, tags, chance = map(np.concatenate, zip(*tagged))
        first = 0
        for i, rows in waiting:
            own = slice(*np.searchsorted(hits, [first, first + len(rows)]))
            places, first = hits[own] - first, first + len(rows)
            spans = []
            for at in np.split(np.arange(own.start, own.stop), np.flatnonzero(np.diff(places) > 1) + 1):
                if not len(at):
                    continue
                start = int(places[at[0] - own.start]) * step
                spans += [(start + k * step + a - _MARGIN, start + k * step + b - _MARGIN, p, kind) for k, row in enumerate(at)
                          for a, b, p, kind in _runs(tags[row], chance[row]) if a > 0 and b < _WIDTH]
                # What no window sees whole is joined from the middle parts of neighbours.
                joined = _runs(tags[at, _MARGIN:-_MARGIN].ravel(), chance[at, _MARGIN:-_MARGIN].ravel())
                spans += [(start + a, start + b, p, kind) for a, b, p, kind in joined if a // step != (b - 1) // step]
            found[i] = [(kind, a, b) for a, b, _, kind in _best_set([s for s in spans if s[2] >= sure])]
        waiting.clear()

    for i, text in enumerate(texts):
        waiting.append((i, windows(char_classes(text), _WIDTH, _MARGIN)))
        if sum(len(w) for _, w in waiting) >= 1280:
            settle()
    if waiting:
        settle()
    return found


def find_personal_data(docs: DataFrame, tagger: CharTagger | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` (``kind``, ``start``, ``end``, ``by_pattern``) of every text.

    Offsets are code points, ends exclusive; spans are sorted by kind, then start.
    Every pattern's find stays. The tagger's are added where they overlap neither a
    find nor a number that a check refuted, and pass the check of their own kind.
    Null and empty texts have no spans.
    """
    ship_package(docs.sparkSession)

    def spans_of(text: str, tagged: list[Span]) -> list[dict]:
        found = pattern_spans(text)
        added = [s for s in tagged if holds(s[0], text[s[1]:s[2]])
                 and not text[max(0, s[1] - 1):s[1]].isalnum() and not text[s[2]:s[2] + 1].isalnum()
                 and all(s[2] <= a or b <= s[1] for _, a, b in found)]
        rows = [(*s, True) for s in found] + [(*s, False) for s in added]
        rows.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
        return [dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in rows]

    @F.pandas_udf("array<struct<kind string, start bigint, end bigint, by_pattern boolean>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out: list[list[dict]] = [[] for _ in batch]
            filled = [i for i, t in enumerate(batch) if t]
            texts = [batch.iloc[i] for i in filled]
            tagged = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
            for i, text, t in zip(filled, texts, tagged):
                out[i] = spans_of(text, t)
            yield pd.Series(out, batch.index)

    return docs.select(F.col(id_col).alias("id"), spans(F.col(text_col)).alias("spans")).withColumnRenamed("id", id_col)
