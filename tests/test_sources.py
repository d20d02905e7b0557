"""Saved-file readers and search-page fetching, over files and responses made up for the test."""

from __future__ import annotations

import json
import os

import pytest

from boxoffice.operators import records
from boxoffice.sources.files import read_saved_pages


def event_page(ids, number=0, size=20):
    # A made-up search response with the fields the flattening reads.
    events = [{"id": i, "name": f"Show {i}", "classifications": [{"genre": {"name": "Rock"}}],
               "priceRanges": [{"min": 10.5, "max": 20}], "dates": {"start": {"localDate": "2026-05-01"}},
               "_embedded": {"attractions": [{"id": "a1"}]}} for i in ids]
    return {"_embedded": {"events": events}, "page": {"number": number, "size": size}}


def test_saved_pretty_printed_pages_read_whole(spark, scratch):
    folder = f"{scratch}/saved"
    os.makedirs(folder)
    docs = {"p0.json": json.dumps(event_page(["e1", "e2"], 0), indent=4),
            "p1.json": json.dumps(event_page(["e3"], 1), indent=2),
            "bad.json": "{not json\n at all"}
    for name, text in docs.items():
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    pages = read_saved_pages(spark, folder, run_id="20260105_060000")
    rows = {r.body: r for r in pages.collect()}
    assert set(rows) == set(docs.values())
    assert {r.page_no for r in rows.values()} == {0, 1, None}
    assert {r.run_id for r in rows.values()} == {"20260105_060000"}
    assert len({r.page_id for r in rows.values()}) == 3
    flat = records.flatten_events(pages).collect()
    assert sorted(r.event_id for r in flat) == ["e1", "e2", "e3"]
    assert {r.trans_min for r in flat} == {10.5}
    stamped = read_saved_pages(spark, folder).select("run_id").distinct().collect()
    assert all(len(r.run_id) == 15 for r in stamped)


class Pages:
    """Answers search requests with made-up pages; page 1 of GB is missing."""

    def __call__(self, method, url, headers, timeout):
        from urllib.parse import parse_qs, urlsplit

        q = {k: v[0] for k, v in parse_qs(urlsplit(url).query).items()}
        if q.get("countryCode") == "GB" and q["page"] == "1":
            return 404, "{}"
        ids = [f"{q.get('countryCode', 'x')}-{q['page']}-{i}" for i in range(int(q["size"]))]
        return 200, json.dumps(event_page(ids, int(q["page"]), int(q["size"])))


class Paged:
    """Made-up search service: three pages, of which the last one fails."""

    def __call__(self, method, url, headers, timeout):
        return (404, "{}") if "page=2" in url else (200, '{"page": {"totalPages": 3}}')
