"""Words and word hashes, taken from UTF-8 bytes so that results do not depend on a locale.

Operators hand text to Python as ``cast("binary")``: splitting and lower-casing
bytes touches ASCII only, needs no decoding and is the same everywhere.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
from xxhash import xxh64_intdigest

SPACE = b" \t\n\x0b\x0c\r"
_GAP = re.compile(rb"[ \t-\r]")

# ASCII punctuation becomes a space and A-Z becomes a-z; other bytes stay.
_PLAIN = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(128)).lower() \
    + bytes(range(128, 256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or b"").translate(_PLAIN).split()


def word_parts(text: bytes | None, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text as written, in lists from about ``size`` bytes each, so that long texts fit in memory."""
    text, start = text or b"", 0
    while start < len(text):
        gap = _GAP.search(text, start + size)
        end = gap.start() if gap else len(text)
        if words := text[start:end].split():
            yield words
        start = end


def hash_all(parts: list[bytes], seed: int = 42) -> np.ndarray:
    """The unsigned 64-bit hash of every part."""
    return np.fromiter(map(xxh64_intdigest, parts, itertools.repeat(seed)), np.uint64, len(parts))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums of word hashes are usable as hashes."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` word hashes."""
    out = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        out = mix(out + hashes[k:k + len(out)])
    return out


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """One hash per run of ``length`` words, in text order; fewer words make one shingle of them all."""
    if not words:
        return np.empty(0, np.uint64)
    return window_hashes(hash_all(words), min(length, len(words)))
