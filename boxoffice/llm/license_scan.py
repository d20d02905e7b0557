"""Find licence texts in documents, also where words were changed, added or left out.

Each template but the short ones is winnowed: of every few neighbouring word shingles the one with
the least hash is kept. An inverted index from these fingerprints to template and
place picks candidates. Each candidate is aligned word by word with the template
inside a narrow band around the place where they met, which gives the share of
the template that is there and where it starts and ends.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import ship_package
from .words import _PLAIN, hash_all, plain_words, shingle_hashes

SHINGLE = 3
WINDOW = 3
# Templates of fewer shingles keep them all: a single changed word may leave just one.
SHORT = 50


def winnowed(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Places of the least hash of every ``window`` neighbours."""
    if len(hashes) <= window:
        return np.argmin(hashes, keepdims=True) if len(hashes) else np.empty(0, int)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(views.argmin(1) + np.arange(len(views)))


def _last_match(template: np.ndarray, text: np.ndarray, band: int) -> tuple[int, int]:
    """How many words of ``template`` align with ``text``, and how many words of ``text`` that takes.

    Word i of the template may meet words i to i + 2 * band of the text. Only the
    previous row of the alignment is kept.
    """
    width = 2 * band + 1
    padded = np.concatenate([text, np.zeros(len(template) + width, np.uint64)])
    row = np.zeros(width + 1, np.int64)
    for i, word in enumerate(template):
        met = row[:width] + (padded[i:i + width] == word)
        row[:width] = np.maximum.accumulate(np.maximum(met, np.append(row[1:width], 0)))
        row[width] = 0
    best = int(row.max())
    return best, int(np.argmax(row == best)) + len(template)


class LicenseIndex:
    """Inverted index over the fingerprints of licence templates."""

    def __init__(self, templates: list[tuple[str, str]], coverage: float):
        self.coverage = coverage
        self.names = [name for name, _ in templates]
        self.words = [hash_all(plain_words(text.encode())) for _, text in templates]
        self.places = defaultdict(list)
        for t, (_, text) in enumerate(templates):
            hashes = shingle_hashes(plain_words(text.encode()), SHINGLE)
            for at in winnowed(hashes) if len(hashes) >= SHORT else range(len(hashes)):
                self.places[int(hashes[at])].append((t, int(at)))
        self.known = np.sort(np.fromiter(self.places, np.uint64, len(self.places)))

    def find(self, text: bytes | None) -> list[tuple[str, float, int, int]]:
        """Name, coverage, and start and end in code points of every licence text, longest first, none overlapping."""
        words = plain_words(text)
        if len(words) < SHINGLE or not len(self.known):
            return []
        hashes = shingle_hashes(words, SHINGLE)
        nearest = self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)]
        starts = defaultdict(set)
        for at in np.flatnonzero(nearest == hashes):
            for t, place in self.places[int(hashes[at])]:
                starts[t].add(int(at) - place)
        if not starts:
            return []
        numbers, found = hash_all(words), []
        for t, offsets in starts.items():
            template = self.words[t]
            least = self.coverage * len(template)
            if len(words) < least:
                continue
            # No more words can align than those of the text that the template has at all.
            shared = np.concatenate([[0], np.cumsum(np.isin(numbers, template))])
            band, done = 2 + len(template) // 8, -len(words)
            for start in sorted(offsets):
                if start <= done:
                    continue
                done = start + band // 2
                # The text may lag behind the template or run ahead of it by half the band.
                low = start - band // 2
                first, last = np.clip([low, low + len(template) + 2 * band], 0, len(words))
                if shared[last] - shared[first] < least:
                    continue
                blank = np.zeros(max(0, -low), np.uint64)
                part = np.concatenate([blank, numbers[max(0, low):max(0, low) + len(template) + 2 * band]])
                matched, end = _last_match(template, part, band)
                if matched >= least:
                    # Aligned backwards from its end, the match gives its start.
                    back = np.concatenate([np.zeros(band // 2, np.uint64), part[:end][::-1]])
                    size = _last_match(template[::-1], back, band)[1] - band // 2
                    found.append((matched / len(template), matched, max(0, low + end - size), low + end, self.names[t]))
        spans = [m.span() for m in re.finditer(rb"[^ \t\n\x0b\x0c\r]+", text.translate(_PLAIN))]
        kept: list[tuple[str, float, int, int]] = []
        taken = np.zeros(len(words), bool)
        for share, _, first, last, name in sorted(found, key=lambda x: (-x[1], -x[0], x[2:])):
            last = min(last, len(words))
            if not taken[first:last].any():
                taken[first:last] = True
                begin, end = spans[first][0], spans[last - 1][1]
                before = len(text[:begin].decode("utf-8", "replace"))
                kept.append((name, share, before, before + len(text[begin:end].decode("utf-8", "replace"))))
        return kept


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]], id_col: str = "doc_id", text_col: str = "text",
                  coverage: float = 0.8) -> DataFrame:
    """``id_col``, ``license``, ``coverage``, ``start`` and ``end`` (code points) of every licence text.

    A template counts where the share ``coverage`` of its words aligns. Of templates
    that overlap in a document the one with the most words there, then the best covered, is reported. Words
    are compared in lower case without ASCII punctuation. ``templates`` are names and
    wordings from code, not from a table, so what is sent to the tasks stays small.
    Null, empty and very short texts have no licence; rows count one by one.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<struct<license string, coverage double, start bigint, end bigint>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = LicenseIndex(templates, coverage)
        for texts in batches:
            yield texts.map(lambda t: [dict(zip(("license", "coverage", "start", "end"), x)) for x in index.find(t)])

    return docs.select(F.col(id_col).alias("id"), F.explode(found(F.col(text_col).cast("binary"))).alias("f")) \
        .select(F.col("id").alias(id_col), "f.*")
