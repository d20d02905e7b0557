"""The HTTP client, distributed fetching and the fetch jobs, over made-up responses.

Every transport here is a stand-in written for the test: it answers from a dict
instead of the network, and its bodies are made up.
"""

from __future__ import annotations

import json
import os
import urllib.error

import pandas as pd
import pytest
from pyspark.sql import types as T


class Scripted:
    """Answers each url with the next status and body of its script; counts calls."""

    def __init__(self, script):
        self.script = {k: list(v) for k, v in script.items()}
        self.calls = []

    def __call__(self, method, url, headers, timeout):
        self.calls.append((method, url, dict(headers)))
        answers = self.script.get(url.split("?apikey=")[0].split("&apikey=")[0])
        if not answers:
            return 404, "{}"
        answer = answers.pop(0) if len(answers) > 1 else answers[0]
        if isinstance(answer, Exception):
            raise answer
        return answer


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_batches_cover_every_runs_distinct_ids_once(spark, which, request):
    from boxoffice import queries as q
    from boxoffice.operators.records import FLAT_EVENTS_SQL

    from .helpers import duck

    data_dir = request.getfixturevalue(which)
    exact = duck(f"SELECT DISTINCT run_id, event_id FROM ({FLAT_EVENTS_SQL}) WHERE event_id IS NOT NULL", data_dir)
    want = {(r, e) for r, e in zip(exact.run_id, exact.event_id)}
    batches = q.batch_event_ids(spark, data_dir).toPandas()
    got = [(r, i) for r, ids in zip(batches.run_id, batches.ids) for i in ids.split(",")]
    assert len(got) == len(set(got)) and set(got) == want
    assert (batches.n_ids <= 200).all() and (batches.n_ids == batches.ids.str.count(",") + 1).all()
    for _, g in batches.groupby("run_id"):
        assert sorted(g.batch_no) == list(range(len(g)))
