import random

import pytest

from boxoffice.llm.license_scan import LicenseIndex, _last_match, find_licenses
from boxoffice.llm.license_texts import TEMPLATES
from boxoffice.llm.words import hash_all

from .corpus import ODD_TEXTS, documents, sentence


def aligned(a, b):
    """Longest common subsequence over the whole table."""
    rows = [[0] * (len(b) + 1)]
    for x in a:
        rows.append([0])
        for j, y in enumerate(b):
            rows[-1].append(max(rows[-1][-1], rows[-2][j + 1], rows[-2][j] + (x == y)))
    return rows[-1][-1]


def test_alignment_matches_the_full_table():
    r = random.Random(1)
    for _ in range(200):
        a = [r.choice("abcdefgh") for _ in range(r.randrange(3, 30))]
        b = [x for x in a if r.random() < .9]
        b[r.randrange(len(b) + 1):0] = r.choices("xyz", k=r.randrange(3))
        pack = lambda words: hash_all([w.encode() for w in words])
        assert _last_match(pack(a), pack(["-"] * 9 + b), 18)[0] == aligned(a, b)


@pytest.mark.parametrize("name,text", TEMPLATES)
def test_changed_templates_are_found_where_they_stand(name, text):
    r = random.Random(len(text))
    index = LicenseIndex(TEMPLATES, .8)
    words = text.split()
    if len(words) > 12:
        for at in r.sample(range(3, len(words) - 3), len(words) // 12):
            words[at] = r.choice(["changed", "", "one more"])
    before, inside = "é " + sentence(r, 50) + ". ", " ".join(words).upper()
    whole = f"{before}{inside}, {sentence(r, 80)}"
    (found, coverage, start, end), = index.find(whole.encode())
    assert found == name and coverage >= .8
    assert whole[start:end].strip(".,() ") == inside.strip(".,() ")


def test_short_notices_are_found_by_any_shingle():
    index = LicenseIndex(TEMPLATES, .8)
    for text in ("Published under the MIT License", "Released under the MIT Licence",
                 "Available under CC BY 4.0", "Released under the 3-Clause BSD Licence"):
        assert len(index.find(text.encode())) == 1, text


def test_file_headers_and_terms_are_found():
    index = LicenseIndex(TEMPLATES, .8)
    header = """# This program is free software: you can redistribute it and/or modify
    # it under the terms of the GNU General Public License as published by
    # the Free Software Foundation, either version {} of the License, or
    # (at your option) any later version."""
    for version in "23":
        assert [x[0] for x in index.find(header.format(version).encode())] == [f"GPL-{version}.0"]
    for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"):
        terms = max((text for n, text in TEMPLATES if n == name), key=len)
        (found, coverage, start, end), = index.find(("Our terms. " + terms).encode())
        assert len(terms) > 5000 and (found, coverage) == (name, 1.0) and end - start > .99 * len(terms.strip())


def test_rows_and_odd_texts(spark):
    texts = [*ODD_TEXTS, "Released under the MIT License. Licensed under CC BY-NC 4.0.", "released under no license at all", sentence(random.Random(2), 9000)]
    rows = find_licenses(documents(spark, texts), TEMPLATES).collect()
    at = len(ODD_TEXTS)
    assert sorted((x.doc_id, x.license, x.coverage, texts[x.doc_id][x.start:x.end]) for x in rows) == [
        (at, "CC-BY-NC-4.0", 1.0, "Licensed under CC BY-NC 4.0"), (at, "MIT", 1.0, "Released under the MIT License")]
    assert find_licenses(documents(spark, []), TEMPLATES).collect() == []
