"""Runs of words that repeat with a fixed period, such as looping boilerplate or stuck generators.

A text is read word by word, and for every power of two each completed block of
that many words has a catcher. Whenever a word is appended, the last 1, 2, 4, ...
words form a suffix that is compared with the block completed before the one
they begin in; equal means that the block came back one or more periods later.
Hashes of prefixes make each comparison a subtraction, so a text costs a few
passes for every doubling of its length. Blocks next to each other that come
back at the same distance belong to the same repeated squares, which merge into
one run; its ends are then found by comparing the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import ship_package
from .words import mix, word_parts

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_NO_RUNS = np.empty((0, 3), np.int64)


def _powers(base: int, first: int, count: int) -> np.ndarray:
    """``base`` to the powers ``first``, ``first + 1``, ..., modulo 2^64."""
    factors = np.full(count, base, np.uint64)
    factors[0] = pow(base, first, 1 << 64)
    return np.multiply.accumulate(factors)


def _merge(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join number ranges that follow one another without a gap."""
    order = np.argsort(first)
    first, last = first[order], last[order]
    begins = np.append(True, first[1:] != last[:-1] + 1)
    return first[begins], last[np.append(begins[1:], True)]


class Covered:
    """Stretches of text already known to repeat with a shorter period."""

    def __init__(self) -> None:
        self.start = self.end = np.empty(0, np.int64)

    def add(self, start: np.ndarray, end: np.ndarray) -> None:
        if len(start):
            start, end = np.append(self.start, start), np.append(self.end, end)
            order = np.argsort(start)
            self.start, self.end = start[order], np.maximum.accumulate(end[order])

    def holds(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether each of the given stretches lies within a known one."""
        if not len(self.start):
            return np.zeros(len(start), bool)
        at = np.searchsorted(self.start, start, "right") - 1
        return (at >= 0) & (self.end[at] >= end)


class RunFinder:
    """Finds runs while words are appended; ``runs()`` closes the text."""

    def __init__(self, min_length: int = 6, min_repeats: int = 4) -> None:
        if min_repeats < 3:
            raise ValueError("blocks only catch every run of three or more repeats")
        self.min_length, self.min_repeats = min_length, min_repeats
        self.numbers: dict[bytes, int] = {}
        self.words = np.empty(0, np.int64)
        self.sums = np.zeros(1, np.uint64)
        self.scale = np.ones(1, np.uint64)
        # By block size: the next suffix to compare, by the word it begins with.
        self.next: dict[int, int] = {}
        # By block size: block ranges caught at one distance that may still grow, and finished runs.
        self.growing: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.found: dict[int, list[tuple[int, int, int]]] = {}

    def append(self, words: list[bytes]) -> None:
        """Read further words and advance all catchers over them."""
        if not words:
            return
        before = len(self.words)
        numbers = self.numbers
        new = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
        self.words = np.append(self.words, new)
        # A hash sums (word value) * base^place; dividing by base^start makes equal windows equal anywhere.
        terms = mix(new.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, before, len(new))
        self.sums = np.append(self.sums, self.sums[-1] + np.cumsum(terms))
        self.scale = np.append(self.scale, _powers(_INVERSE, before + 1, len(new)))
        covered, size = Covered(), 1
        while size * self.min_repeats <= len(self.words):
            self._advance(size, covered)
            size *= 2

    def _windows(self, start: int, stop: int, size: int, step: int = 1) -> np.ndarray:
        """Hashes of the windows of ``size`` words that start at ``start``, ``start + step``, ... before ``stop``."""
        return (self.sums[start + size:stop + size:step] - self.sums[start:stop:step]) * self.scale[start:stop:step]

    def _advance(self, size: int, covered: Covered) -> None:
        """Compare every suffix of ``size`` words not compared yet with its catcher."""
        n = len(self.words)
        start, stop = self.next.get(size, size), n - size + 1
        self.next[size] = stop
        growing = self.growing.pop(size, None)
        if start < stop:
            block = start // size - 1
            catchers = self._windows(block * size, (stop - 1) // size * size, size, size)
            caught = np.repeat(catchers, size)[start - (block + 1) * size:][:stop - start]
            at = np.flatnonzero(self._windows(start, stop, size) == caught) + start
            if len(at):
                block = at // size - 1
                distance = at - block * size
                new = ~covered.holds(block * size, at + size)
                # Neighbouring blocks caught at one distance get neighbouring numbers.
                key = (distance << 32 | block)[new]
                growing = (key, key) if growing is None else (np.append(growing[0], key), np.append(growing[1], key))
        if growing is not None and len(growing[0]):
            self._settle(size, *_merge(*growing), covered, n)
        elif size in self.found:
            self._cover(size, covered)

    def _cover(self, size: int, covered: Covered) -> None:
        runs = np.array(self.found.get(size) or _NO_RUNS, np.int64)
        covered.add(runs[:, 0], runs[:, 0] + runs[:, 1])

    def _settle(self, size: int, first: np.ndarray, last: np.ndarray, covered: Covered, n: int | None) -> None:
        """Turn block ranges that can no longer grow into runs; ``n`` is None at the end of the text."""
        distance = first >> 32
        first_word, last_word = (first & 0xFFFFFFFF) * size, (last & 0xFFFFFFFF) * size
        grows = np.zeros(len(first), bool) if n is None else last_word + 2 * size + distance > n
        if grows.any():
            self.growing[size] = first[grows], last[grows]
            covered.add(first_word[grows], (last_word + size + distance)[grows])
        # The repeated stretch ends within the blocks before and after the caught ones.
        enough = last_word - first_word + 3 * size - 2 >= (self.min_repeats - 1) * distance
        for k in np.flatnonzero(enough & ~grows):
            period = int(distance[k])
            left = max(0, int(first_word[k]) - size)
            right = min(int(last_word[k]) + 2 * size, len(self.words) - period)
            differ = np.flatnonzero(self.words[left:right] != self.words[left + period:right + period]) + left
            edges = np.concatenate([[left - 1], differ, [right]])
            for e in np.flatnonzero(np.diff(edges) - 1 + period >= max(self.min_length, self.min_repeats * period)):
                run = int(edges[e]) + 1, int(edges[e + 1] - edges[e]) - 1 + period, period
                self.found.setdefault(size, []).append(run)
        self._cover(size, covered)

    def runs(self) -> np.ndarray:
        """All runs as rows of start, length and period, by start, then period."""
        covered, out = Covered(), [_NO_RUNS]
        for size in sorted({*self.growing, *self.found}):
            shorter = Covered()
            shorter.add(covered.start, covered.end)
            self._settle(size, *self.growing.pop(size, (_NO_RUNS[:, 0],) * 2), covered, None)
            runs = np.array(self.found.get(size) or _NO_RUNS, np.int64)
            # A run within one of a shorter period repeats that period.
            out.append(runs[~shorter.holds(runs[:, 0], runs[:, 0] + runs[:, 1])])
        runs = np.unique(np.concatenate(out), axis=0)
        return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(text: bytes | None, min_length: int = 6, min_repeats: int = 4) -> tuple[np.ndarray, bytes]:
    """The runs of a text, and its words with only the first period of every run kept."""
    finder = RunFinder(min_length, min_repeats)
    for words in word_parts(text):
        finder.append(words)
    runs = finder.runs()
    if not len(runs):
        return runs, b" ".join(b" ".join(words) for words in word_parts(text))
    edges = np.zeros(len(finder.words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept, out, done = np.cumsum(edges[:-1]) == 0, [], 0
    for words in word_parts(text):
        out += [w for w, k in zip(words, kept[done:done + len(words)]) if k]
        done += len(words)
    return runs, b" ".join(out)


def find_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed",
              min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """``docs`` with its repeated stretches in ``runs_col`` and the text without them in ``collapsed_col``.

    A run is a stretch of at least ``min_length`` words in which words one period
    apart are equal, whose shortest period fits in at least ``min_repeats`` (three or
    more) times, and which no neighbouring word continues. ``runs_col`` lists start
    (a word number from 0), length and period by start, then period. The collapsed
    text joins the remaining words by one space: those in no run, and the first
    period of each run unless another run covers them. Words are separated by ASCII
    white space and compared byte by byte.

    Null and empty texts have no runs and an empty collapsed text. Every row is
    judged alone, in one pass and without a shuffle, so repeated rows and empty
    tables need no care. Columns of ``docs`` that have the name of a result are replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("struct<runs array<struct<start bigint, length bigint, period bigint>>, collapsed binary>")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def one(text: bytes | None) -> tuple[list[dict], bytes]:
            runs, collapsed = collapse(text, min_length, min_repeats)
            return [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()], collapsed
        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["runs", "collapsed"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (runs_col, collapsed_col)]
    # The whole row travels beside the result, so its names cannot clash with those used here.
    return docs.select(*kept, judged(F.col(f"`{text_col}`").cast("binary")).alias(collapsed_col)) \
        .withColumns({runs_col: F.col(f"`{collapsed_col}`.runs"),
                      collapsed_col: F.col(f"`{collapsed_col}`.collapsed").cast("string")})
