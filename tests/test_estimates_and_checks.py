"""Queries without reference SQL, against brute-force versions in plain Python.

Estimates are checked against exact counts within their stated error; line-up
components against a union-find; record validation against a second reading of
the same rules with the standard JSON parser.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from boxoffice import queries as q
from boxoffice.operators import latest

from .helpers import duck


@pytest.fixture(params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_lineup_components_match_union_find(spark, data_dir):
    pairs = duck(f"SELECT DISTINCT event_id, unnest(event_attraction_ids) AS a FROM ({latest.EVENTS_CURRENT_SQL})",
                 data_dir).dropna()
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, g in pairs.groupby("event_id"):
        ids = list(g["a"])
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups: dict[str, list[str]] = {}
    for a in set(pairs["a"]):
        groups.setdefault(find(a), []).append(a)
    want = {a: (min(m), len(m)) for m in groups.values() for a in m}
    got = {r.attraction_id: (r.component, r.component_size) for r in q.lineup_components(spark, data_dir).collect()}
    assert got == want


def test_distinct_event_estimate_within_error(spark, data_dir):
    exact = duck(f"SELECT run_id, count(DISTINCT event_id) AS n FROM ({q.records.FLAT_EVENTS_SQL}) GROUP BY run_id",
                 data_dir)
    want = dict(zip(exact.run_id, exact.n))
    got = {r.run_id: r.approx_events for r in q.approx_distinct_events_per_run(spark, data_dir).collect()}
    assert set(got) == set(want)
    for run, n in want.items():
        assert abs(got[run] - n) <= max(1.0, 0.05 * n), (run, got[run], n)


def test_price_quantiles_within_rank_error(spark, data_dir):
    prices = duck(f"SELECT event_type, trans_min FROM ({latest.EVENTS_CURRENT_SQL}) WHERE trans_min IS NOT NULL",
                  data_dir)
    by_genre = {k: sorted(g.trans_min) for k, g in prices.groupby("event_type", dropna=False)}
    got = q.approx_price_quantiles(spark, data_dir).collect()
    assert len(got) == len(by_genre)
    for r in got:
        key = r.event_type if r.event_type is not None else next(k for k in by_genre if not isinstance(k, str))
        xs = by_genre[key]
        n = len(xs)
        assert r.n == n
        tol = n / 10_000 + 1
        for frac, v in [(0.25, r.p25), (0.5, r.p50), (0.9, r.p90)]:
            below = sum(x < v for x in xs)
            upto = sum(x <= v for x in xs)
            assert v in xs
            assert below <= frac * n + tol and upto >= frac * n - tol, (key, frac, v)


def test_heavy_events_are_exactly_those_over_the_share(spark, data_dir):
    shares = duck("""
        WITH r AS (SELECT DISTINCT reading_id, event_id FROM counter_readings WHERE environment = 'prod')
        SELECT event_id, count(*) / (SELECT count(*) FROM r) AS share FROM r GROUP BY event_id""", data_dir)
    want = {e: s for e, s in zip(shares.event_id, shares.share) if s >= 0.0075}
    got = {r.event_id: r.approx_share for r in q.approx_heavy_events(spark, data_dir).collect()}
    assert set(got) == set(want)
    for e, s in want.items():
        assert math.isclose(got[e], s, rel_tol=1e-9)


# A second reading of the record rules with the standard JSON parser.
MISSING = object()


def at(v, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(v, list) or len(v) <= p:
                return MISSING
            v = v[p]
        else:
            if not isinstance(v, dict) or p not in v:
                return MISSING
            v = v[p]
    return v


def text(v):
    if v is MISSING or v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def first_or_self(rec, field, *leaf):
    found = text(at(rec, field, 0, *leaf))
    return found if found is not None else text(at(rec, field, *leaf))


def valid_date(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return False
    try:
        dt.date.fromisoformat(s)
    except ValueError:
        return False
    return True


def violations(rec):
    date_text = first_or_self(rec, "dates", "start", "localDate")
    pr = at(rec, "priceRanges")
    first_range = pr[0] if isinstance(pr, list) and pr else (pr if isinstance(pr, dict) else MISSING)
    out = []
    if at(rec, "id") in (MISSING, None):
        out.append("no_id")
    if at(rec, "name") in (MISSING, None):
        out.append("no_name")
    if first_or_self(rec, "classifications", "genre", "name") is None:
        out.append("no_genre")
    if date_text is None:
        out.append("no_date")
    if date_text is not None and not valid_date(date_text):
        out.append("bad_date")
    if not isinstance(at(rec, "_embedded", "attractions"), list):
        out.append("no_attractions")
    if first_range is not MISSING and not (isinstance(first_range, dict)
                                           and "min" in first_range and "max" in first_range):
        out.append("price_leaf")
    if at(rec, "priceRanges") == [] or at(rec, "sales", "presales") == []:
        out.append("empty_list")
    if not isinstance(at(rec, "sales", "public"), dict):
        out.append("no_public_sale")
    return out


def test_record_validation_matches_plain_json_reading(spark, data_dir):
    pages = pq.read_table(f"{data_dir}/event_pages.parquet", columns=["page_id", "body"]).to_pylist()
    want = Counter()
    for p in pages:
        try:
            body = json.loads(p["body"])
        except (TypeError, ValueError):
            continue
        recs = at(body, "_embedded", "events")
        if not isinstance(recs, list):
            continue
        for pos, rec in enumerate(recs):
            for reason in violations(rec):
                want[(p["page_id"], pos, reason)] += 1
    got = Counter((r.page_id, r.pos, r.reason) for r in q.event_record_validation(spark, data_dir).collect())
    assert got == want
