"""Shared shape of the XML and JSON list and report feeds.

A feed is described by where its records sit in the document and which
fields a record holds. ``records_of`` parses every response of the feed with
``from_xml`` against that schema, keeps the latest good response per scope,
and explodes its records with their 0-based position. Leaves are text; jobs
convert them with ``larder.functions.clean``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.dedup import latest
from larder.operators.reshape import surrogate_key
from larder.sources import payloads


def text_fields(*names: str, arrays: Sequence[str] = (), nested: dict | None = None) -> T.StructType:
    """Record schema: text leaves, ``arrays`` as repeated text tags and
    ``nested`` as named sub-structures."""
    fields = [T.StructField(n, T.StringType()) for n in names]
    fields += [T.StructField(n, T.ArrayType(T.StringType())) for n in arrays]
    fields += [T.StructField(n, t) for n, t in (nested or {}).items()]
    return T.StructType(fields)


def records_of(responses: DataFrame, feed: str, record_path: str | Sequence[str], record: T.StructType,
               scope: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """``(response_id, request_date, *carry, rec_pos, rec.*)`` for the
    latest good XML response per ``scope`` of ``feed``."""
    out = payloads.feed_records(responses, feed, record_path, record, scope, carry)
    return out.select("response_id", "request_date", *carry, "rec_pos", "rec.*")


def json_records_of(responses: DataFrame, feed: str, record: T.StructType, scope: Sequence[str] = (),
                    envelope: str | None = None) -> DataFrame:
    """Records of the latest good JSON response per ``scope``: a top-level
    array, or the array under ``envelope`` of a top-level object."""
    rs = payloads.of_feed(responses, feed)
    parsed = (payloads.parse_json_envelope(rs, envelope, record) if envelope
              else payloads.parse_json_array(rs, record))
    chosen = payloads.latest_good(parsed, scope)
    return (payloads.explode_records(chosen, ["response_id", "request_date"])
            .select("response_id", "request_date", "rec_pos", "rec.*"))


def last_per_key(df: DataFrame, key: str) -> DataFrame:
    """A repeated key keeps its last element in document order."""
    return latest(df, [key], ["rec_pos"])


def stable_id(*cols) -> F.Column:
    """A repeatable row id: SHA-256 of the row's context (request scope and
    position in the document), identical whenever the job reruns on the
    same input."""
    return surrogate_key(*cols)


def non_empty(c: str) -> F.Column:
    """Key present: neither NULL nor ''."""
    return F.col(c).isNotNull() & (F.col(c) != "")
