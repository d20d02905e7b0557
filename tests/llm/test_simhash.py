import random
import re

import pytest
from xxhash import xxh64_intdigest

from boxoffice.llm.simhash import fingerprint, near_duplicate_groups, near_fingerprints

from .corpus import ODD_TEXTS, documents, sentence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_fingerprint_matches_bit_by_bit_count():
    r = random.Random(1)
    for text in [*ODD_TEXTS, "a b", "a b c", "a b c d", "A B c", sentence(r, 500), sentence(r, 3) * 30]:
        assert fingerprint(text and text.encode(), 3) == signed(slow_fingerprint(text))
    long = " ".join(str(i % 977) for i in range(140_000))
    assert fingerprint(long.encode(), 3) == signed(slow_fingerprint(long))


@pytest.mark.parametrize("seed", [1, 2])
def test_every_pair_within_two_bits_is_found(spark, seed):
    r = random.Random(seed)
    centres = [r.getrandbits(64) for _ in range(40)] + [0, (1 << 64) - 1]
    values = set(centres)
    for c in centres:
        for _ in range(25):
            x = c
            for _ in range(r.randrange(4)):
                x ^= 1 << r.randrange(64)
            values.add(x)
    values = sorted(values)
    want = {(signed(a), signed(b)) for a in values for b in values if a != b and (a ^ b).bit_count() <= 2}
    rows = near_fingerprints(spark.createDataFrame([(signed(v),) for v in values], "print bigint")).collect()
    assert {(x.a, x.b) for x in rows} | {(x.b, x.a) for x in rows} == want and len(want) > 1000


def test_groups_match_links_between_all_documents(spark):
    r = random.Random(7)
    texts = ODD_TEXTS + ["a"] * 3
    for _ in range(12):
        text = sentence(r, 300)
        texts += [text, text.upper(), text + " end", text.replace(" ", "\n", 3), sentence(r, 4)]
    prints = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    rows = near_duplicate_groups(documents(spark, texts)).collect()
    assert {x.doc_id: (x.fingerprint, x.component_id) for x in rows} == {i: (signed(prints[i]), group[i]) for i in range(len(texts))}
    assert near_duplicate_groups(documents(spark, [])).collect() == []
