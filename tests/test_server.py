"""The server's data sources with a client that answers from files. All answers are made up."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from larder.sources.server import event_source, report_source
from larder.streaming import events


class FileClient:
    """Answers reports from ``<feed>-<day>.xml`` and events from ``<revision>.json``."""

    def __init__(self, folder: str):
        self.folder = folder

    def fetch(self, feed, request_date, date_from, date_to, param):
        assert date_to - date_from == dt.timedelta(days=1)
        return 200, Path(self.folder, f"{feed}-{request_date}.xml").read_text() + (param or "")

    def latest_revision(self) -> int:
        return max((int(f.stem) for f in Path(self.folder).glob("*.json")), default=0)

    def events(self, after: int, last: int):
        for file in Path(self.folder).glob("*.json"):
            if after < int(file.stem) <= last:
                for k, id in enumerate(json.loads(file.read_text())):
                    yield int(file.stem), k, dt.datetime(2024, 1, 5), id, "2024-01-05T10:00:00.000+05:00", "orderPaid", []


def test_each_request_is_a_partition(spark, tmp_path):
    for day in (1, 3):
        (tmp_path / f"couriers-2024-03-0{day}.xml").write_text(f"<r>{day}</r>")
    spark.dataSource.register(report_source(FileClient(str(tmp_path))))
    found = spark.read.format("pos_reports").options(feeds="couriers", start="2024-03-01", end="2024-03-03", params="A,B").load()
    assert found.rdd.getNumPartitions() == 6
    rows = sorted((r["request_date"].day, r["param"], r["status"], r["body"][:9]) for r in found.collect())
    assert rows == [(1, "A", 200, "<r>1</r>A"), (1, "B", 200, "<r>1</r>B"), (2, "A", 599, "FileNotFo"), (2, "B", 599, "FileNotFo"), (3, "A", 200, "<r>3</r>A"), (3, "B", 200, "<r>3</r>B")]


def test_event_stream_goes_on_from_its_revision(spark, tmp_path):
    answers, tables = tmp_path / "answers", str(tmp_path / "tables")
    answers.mkdir()
    put = lambda revision, ids: (answers / f"{revision}.json").write_text(json.dumps(ids))
    spark.dataSource.register(event_source(FileClient(str(answers))))
    run = lambda: events.ingest(spark.readStream.format("pos_events").options(from_revision=5, revisions_per_request=4).load(), tables, str(tmp_path / "checkpoint"))
    put(3, ["early"]), put(5, ["a", "b"]), put(12, ["b", "c"])
    run()
    assert events.loaded_revision(spark, tables) == 12
    # What was read is not asked for again, so its files may go.
    put(5, ["gone"]), put(14, ["d", "a"])
    run()
    assert sorted((r["event_id"], r["revision"]) for r in events.stored_events(spark, tables).collect()) == [("a", 5), ("b", 5), ("c", 12), ("d", 14)]
    assert events.loaded_revision(spark, tables) == 14
