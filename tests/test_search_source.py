"""The search source against a stand-in service, made up for the test, that keeps its state in a folder."""

import json
import urllib.parse
import uuid
from pathlib import Path

import pytest

from boxoffice.sources.search_source import FORMAT, register_search_source


class FolderService:
    """Answers searches from ``pages.json`` and notes every request in a file of its own."""

    def __init__(self, root):
        self.root = root

    def __call__(self, method, url, headers, timeout):
        asked = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        Path(self.root, f"request-{uuid.uuid4().hex}").write_text(json.dumps(asked))
        state = json.loads(Path(self.root, "pages.json").read_text())
        if int(asked["page"]) in state.get("down", []):
            return 503, "", {}
        names = [n for n in state["names"] if asked.get("keyword", "").lower() in n.lower()]
        size, at = int(asked["size"]), int(asked["page"])
        events = [{"id": n, "name": n} for n in names[at * size:(at + 1) * size]]
        return 200, json.dumps({"_embedded": {"events": events}, "page": {"totalPages": -(-len(names) // size), "number": at}}), {}


@pytest.fixture()
def service(spark, scratch):
    register_search_source(spark)
    options = {"base_url": "http://search.test.invalid", "transport": "tests.test_search_source:FolderService",
               "transport_root": scratch, "backoff": "0", "retries": "1", "page_size": "2", "run_id": "r1"}

    def offer(names, down=()):
        Path(scratch, "pages.json").write_text(json.dumps({"names": names, "down": list(down)}))

    def requests():
        return [json.loads(p.read_text()) for p in Path(scratch).glob("request-*")]
    return options, offer, requests


def names(rows):
    return [e["name"] for r in rows for e in json.loads(r.body)["_embedded"]["events"]]


def test_every_page_is_a_partition_and_conditions_reach_the_service(spark, service, capsys):
    options, offer, requests = service
    offer(["Jazz a", "rock", "jazz b", "JAZZ c", "folk"])
    pages = spark.read.format(FORMAT).options(**options).load()
    assert pages.rdd.getNumPartitions() == 3
    assert names(sorted(pages.collect(), key=lambda r: r.page_no)) == ["Jazz a", "rock", "jazz b", "JAZZ c", "folk"]
    some = pages.where("keyword = 'jazz' and country = 'DE' and page_no < 9")
    some.explain("formatted")
    assert "PushedFilters: [EqualTo(keyword,jazz), EqualTo(country,DE)]" in capsys.readouterr().out
    rows = some.collect()
    assert names(sorted(rows, key=lambda r: r.page_no)) == ["Jazz a", "jazz b", "JAZZ c"]
    assert {(r.country, r.keyword, r.run_id, r.status) for r in rows} == {("DE", "jazz", "r1", 200)}
    assert {(r["keyword"], r["countryCode"]) for r in requests() if "keyword" in r} == {("jazz", "DE")}
    offer(["a", "b", "c"], down=[1])
    pages = spark.read.format(FORMAT).options(**options).load()
    assert sorted((r.page_no, r.status, r.attempts) for r in pages.collect()) == [(0, 200, 1), (1, 503, 2)]
    two_runs = spark.read.format(FORMAT).options(**options | {"run_id": "r1,r2", "resource": "attractions", "pages": "1"}).load()
    assert sorted((r.run_id, r.page_no) for r in two_runs.collect()) == [("r1", 0), ("r2", 0)]
    with pytest.raises(Exception, match="page_size"):
        spark.read.format(FORMAT).options(**options | {"page_size": "201"}).load().collect()


def test_a_stopped_stream_loses_and_repeats_no_page(spark, service, scratch):
    options, offer, requests = service

    def run():
        query = spark.readStream.format(FORMAT).options(**options).load().writeStream.format("parquet") \
            .option("checkpointLocation", scratch + "/checkpoint").trigger(availableNow=True).start(scratch + "/out")
        query.awaitTermination()

    offer(list("abcd"))
    run()
    offer(list("abcdefgh"), down=[3])
    with pytest.raises(Exception, match="no answer"):
        run()
    offer(list("abcdefghij"))
    run()
    run()
    rows = spark.read.parquet(scratch + "/out").collect()
    assert sorted(r.page_no for r in rows) == [0, 1, 2, 3, 4]
    assert names(sorted(rows, key=lambda r: r.page_no)) == list("abcdefghij")
    assert sum(r["page"] == "1" for r in requests()) == 1
