"""Search results as a Spark data source: ``spark.read.format("boxoffice_search")``.

Every page of a search is a partition of its own, fetched inside the task that reads
it. Conditions on ``country`` and ``keyword`` become part of the request, so the
service filters and only matching pages travel. As a stream, the source asks how many
pages there are and reads those it has not delivered yet; its place is kept in the
query's checkpoint.
"""

from __future__ import annotations

import datetime as dt
import json
import pkgutil
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlencode

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, Filter, InputPartition

from ..functions.text import ATTRACTIONS_PATH, EVENTS_PATH
from ..operators.filters import MAX_PAGE_SIZE
from ..settings import ship_package
from .api import ApiClient, Response, is_search_answer

FORMAT = "boxoffice_search"
PATHS = {"events": EVENTS_PATH, "attractions": ATTRACTIONS_PATH}


@dataclass
class Page(InputPartition):
    run_id: str | None
    number: int


@dataclass
class Search:
    """One search, as its options describe it, sent once for every run."""

    client: ApiClient
    resource: str
    runs: list[str | None]
    page_size: int
    keyword: str | None
    country: str | None

    @classmethod
    def from_options(cls, options: dict[str, str]) -> Search:
        resource, size = options.get("resource", "events"), int(options.get("page_size", "20"))
        if resource not in PATHS:
            raise ValueError("resource must be 'events' or 'attractions'")
        if not 1 <= size <= MAX_PAGE_SIZE:
            raise ValueError(f"page_size must be from 1 to {MAX_PAGE_SIZE}, got {size}")
        transport = options.get("transport")
        client = ApiClient(options["base_url"], key_env=options.get("key_env", "BOXOFFICE_API_KEY"),
                           retries=int(options.get("retries", "4")), backoff=float(options.get("backoff", "1")),
                           longest_wait=float(options.get("longest_wait", "300")),
                           transport=transport and pkgutil.resolve_name(transport)(options["transport_root"]), accept=is_search_answer)
        runs = options["run_id"].split(",") if options.get("run_id") else [None]
        return cls(client, resource, runs, size, options.get("keyword"), options.get("country"))

    def request(self, page: int) -> str:
        asked = {"size": self.page_size, "page": page, "keyword": self.keyword, "countryCode": self.country}
        return f"{PATHS[self.resource]}?" + urlencode({k: v for k, v in asked.items() if v is not None}, quote_via=quote)

    def fetch(self, page: Page) -> Response:
        return self.client.exchange("GET", self.request(page.number), f"{page.run_id}/{self.resource}/{page.number}")

    def total_pages(self, run_id: str | None, unknown: int) -> int:
        """How many pages the service announces, or ``unknown`` if the first page brings no answer."""
        first = self.fetch(Page(run_id, 0))
        if first.status != 200 or not is_search_answer(first.body):
            return unknown
        return int((json.loads(first.body).get("page") or {}).get("totalPages") or 0)

    def row(self, page: Page) -> tuple:
        got = self.fetch(page)
        return (self.resource, page.run_id, self.country, self.keyword, page.number, self.page_size, got.status, got.attempts,
                dt.datetime.now(dt.timezone.utc), got.body)


class SearchReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.options = dict(options)
        self.search = Search.from_options(self.options)

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Turn the first condition on ``country`` and ``keyword`` into a search option; Spark checks the others."""
        for condition in filters:
            name = condition.attribute[0] if isinstance(condition, EqualTo) else None
            if name in ("country", "keyword") and getattr(self.search, name) is None and self.search.resource == "events":
                setattr(self.search, name, condition.value)
            else:
                yield condition

    def partitions(self) -> list[Page]:
        pages = self.options.get("pages")
        return [Page(run, n) for run in self.search.runs for n in range(int(pages) if pages else self.search.total_pages(run, unknown=1))]

    def read(self, partition: Page) -> Iterator[tuple]:
        yield self.search.row(partition)


class SearchStreamReader(DataSourceStreamReader):
    """Delivers each page once, in page order; ``{"page": n}`` means that pages before ``n`` are delivered."""

    def __init__(self, options: dict[str, str]) -> None:
        self.search = Search.from_options(dict(options))
        if len(self.search.runs) > 1:
            raise ValueError("a stream follows the search of one run")
        self.known = 0

    def initialOffset(self) -> dict:
        return {"page": 0}

    def latestOffset(self) -> dict:
        # While the service does not answer, the stream waits at the last page known.
        self.known = max(self.known, self.search.total_pages(self.search.runs[0], unknown=self.known))
        return {"page": self.known}

    def partitions(self, start: dict, end: dict) -> list[Page]:
        return [Page(self.search.runs[0], n) for n in range(start["page"], end["page"])]

    def read(self, partition: Page) -> Iterator[tuple]:
        row = self.search.row(partition)
        if row[6] != 200:
            raise RuntimeError(f"page {partition.number} brought no answer (status {row[6]}); the batch is tried again")
        yield row


class SearchSource(DataSource):
    """Pages of an event or attraction search, one row each, bodies as they came.

    Options: ``base_url``; ``resource`` (``events`` or ``attractions``); ``page_size``;
    ``keyword`` and ``country``; ``pages`` to read that many instead of all (batch
    only); ``run_id`` to stamp the rows with, or several with commas between, each
    searched for anew (batch only); ``key_env``, ``retries``, ``backoff`` and ``longest_wait``
    as in ``ApiClient``; ``transport`` (``module:name``, called with ``transport_root``)
    to send requests another way. A page without an answer is a row with its last
    status; in a stream it fails the batch, which is then tried again. Every action
    sends the requests again, so store the pages before using them twice.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return ("resource string, run_id string, country string, keyword string, page_no int, page_size int, "
                "status int, attempts int, fetched_at timestamp, body string")

    def reader(self, schema) -> SearchReader:
        return SearchReader(self.options)

    def streamReader(self, schema) -> SearchStreamReader:
        return SearchStreamReader(self.options)


def register_search_source(spark: SparkSession) -> None:
    """Make the format known to ``spark``, with conditions pushed into its requests."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SearchSource)
