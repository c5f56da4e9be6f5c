"""The point-of-sale server as Spark data sources: reports by day, and terminal events as a stream.

Both are made for a client, which holds the address and credentials and is
sent to the executors, and registered under a name::

    spark.dataSource.register(report_source(client))
    spark.read.format("pos_reports").options(feeds="delivery_couriers", start="2024-03-01", end="2024-03-31").load()

    spark.dataSource.register(event_source(client))
    spark.readStream.format("pos_events").option("from_revision", 1200).load()
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from larder.sources.landing import LANDING_SCHEMAS
from larder.sources.requests import ANSWER_FIELDS, REQUEST_SCHEMA, ask


@dataclass
class Request(InputPartition):
    """One request for a report, which is one task."""

    feed: str
    day: dt.date
    param: str | None


@dataclass
class Revisions(InputPartition):
    """Events after one revision, up to and with another."""

    after: int
    last: int


class _Reports(DataSourceReader):
    def __init__(self, client, options: dict):
        self.client, self.options = client, options

    def partitions(self) -> list[Request]:
        start, end = (dt.date.fromisoformat(self.options[k]) for k in ("start", "end"))
        params = self.options.get("params")
        return [Request(feed.strip(), start + dt.timedelta(days=k), param) for k in range((end - start).days + 1)
                for feed in self.options["feeds"].split(",") for param in (params.split(",") if params else [None])]

    def read(self, request: Request) -> Iterator[tuple]:
        asked = (request.feed, request.day, request.day, request.day + dt.timedelta(days=1), request.param)
        yield (*asked, *ask(self.client, *asked))


class _Events(DataSourceStreamReader):
    def __init__(self, client, options: dict):
        self.client = client
        self.first = int(options.get("from_revision", 0))
        self.at_once = int(options.get("revisions_per_request", 1000))

    def initialOffset(self) -> dict:
        return {"revision": self.first - 1}

    def latestOffset(self) -> dict:
        return {"revision": max(self.first - 1, self.client.latest_revision())}

    def partitions(self, start: dict, end: dict) -> list[Revisions]:
        cuts = [*range(start["revision"], end["revision"], self.at_once), end["revision"]]
        return [Revisions(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]

    def read(self, part: Revisions) -> Iterator[tuple]:
        yield from self.client.events(part.after, part.last)


def report_source(client, name: str = "pos_reports") -> type[DataSource]:
    """Reports of the comma-separated ``feeds`` from day ``start`` to day ``end``, once for each of ``params`` if given.

    Every request is a partition of its own, so as many run at once as there
    are cores; limit the cores to spare the server. ``client`` has
    ``fetch(feed, request_date, date_from, date_to, param) -> (status, body)``.
    A request that fails gives a row with its status, or 599 without an answer."""

    class Reports(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType:
            return StructType([*REQUEST_SCHEMA.fields, *ANSWER_FIELDS])

        def reader(self, schema: StructType) -> DataSourceReader:
            return _Reports(client, dict(self.options))

    return Reports


def event_source(client, name: str = "pos_events") -> type[DataSource]:
    """Terminal events as a stream whose offset is the server's revision, from ``from_revision`` on.

    A restart goes on from the revision in the stream's checkpoint. One request
    covers ``revisions_per_request`` revisions. ``client`` has
    ``latest_revision() -> int`` and ``events(after, last)``, which gives rows of
    the landed event feed. A request that fails fails its task, which Spark
    repeats, so that no revision is passed over."""

    class Events(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType:
            return LANDING_SCHEMAS["pos_event_feed"]

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _Events(client, dict(self.options))

    return Events
