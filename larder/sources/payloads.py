"""Response payloads: validity, choice of response, and record extraction.

Responses of the report and list feeds land as rows ``(response_id, feed,
request_date, date_from, date_to, param, fetched_at, status, body)``. Bodies
are parsed on executors with Spark's own ``from_xml`` / ``from_json`` against
declared schemas; nothing is collected to the driver.

A response is *good* when its status is 200 and its body is one complete,
well-formed document of the feed's format (and, for JSON, of the right
top-level kind). Jobs take the latest good response per scope (a request
day, a swept parameter, or the whole feed for full lists), ordered by
``fetched_at`` then ``response_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.dedup import latest

#: Feeds whose body is a JSON array at the top level.
JSON_ARRAY_FEEDS = ("accounts", "payment_types", "counterparty_balances")
#: Feeds whose body is a JSON object at the top level.
JSON_OBJECT_FEEDS = ("price_categories",)

#: Options for XML parsing: keep surrounding white space (jobs strip where
#: they mean to), so a missing tag is NULL and an empty one ''. A malformed
#: or cut body fills the corrupt-record field.
XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

CORRUPT = "_corrupt_record"
RESPONSE_ORDER = ("fetched_at", "response_id")


def of_feed(responses: DataFrame, feed: str) -> DataFrame:
    """The responses of one feed."""
    return responses.where(F.col("feed") == feed)


def feed_format(feed: Column) -> Column:
    """'json_array', 'json_object' or 'xml': the body format a feed must have."""
    return (F.when(feed.isin(*JSON_ARRAY_FEEDS), F.lit("json_array"))
            .when(feed.isin(*JSON_OBJECT_FEEDS), F.lit("json_object"))
            .otherwise(F.lit("xml")))


def _first_char(body: Column) -> Column:
    return F.regexp_extract(body, r"^\s*(\S)", 1)


def _inside(body: Column) -> Column:
    """The body as the content of an element ``all``: its XML declaration and document type go."""
    body = F.regexp_replace(body, r"^\s*<\?xml[^>]*\?>", "")
    body = F.regexp_replace(body, r"^((?:\s|<!--[\s\S]*?-->)*+)<!DOCTYPE[^>\[]*(?:\[[^\]]*\]\s*)?>", "$1")
    return F.concat(F.lit("<all>"), body, F.lit("</all>"))


def xml_well_formed(body: Column) -> Column:
    """One complete, well-formed XML document: a single root element, with at
    most comments and white space beside it. ``from_xml`` stops reading after
    the first element, so the body is read as the content of another one. That
    ends in a checksum of the body, which no body can hold itself, so all of it
    has been read where the checksum is found."""
    check = F.sha2(body, 256)
    whole = F.regexp_replace(_inside(body), "</all>$", F.concat(F.lit("<body_ends>"), check, F.lit("</body_ends></all>")))
    content = F.from_xml(whole, f"xs_any array<string>, body_ends string, _VALUE string, {CORRUPT} string", XML_OPTIONS)
    return F.coalesce(F.transform(F.array(content), lambda c: c.getField(CORRUPT).isNull() & c.getField("_VALUE").isNull()
                                  & (c.getField("body_ends") == check) & (F.size(c.getField("xs_any")) == 1))[0], F.lit(False))


#: What Spark's JSON reader accepts beyond the standard.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_well_formed(body: Column) -> Column:
    """One complete JSON document of any kind and size. ``from_json`` stops
    after the first value, so the body is read as the first of two elements, of
    which the second is a checksum of the body, which no body can hold itself."""
    check = F.sha2(body, 256)
    both = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), check, F.lit('"]')), "array<string>", STRICT_JSON)
    return F.coalesce(F.transform(F.array(both), lambda x: (F.size(x) == 2) & (F.try_element_at(x, F.lit(2)) == check))[0], F.lit(False))


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that Spark computes once per row. Filters and
    projections over a plain column repeat its expression; they do not
    reach through a generator."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def triage_reason(feed: Column, status: Column, body: Column) -> Column:
    """Why a response cannot load: 'http_status', 'malformed' or
    'wrong_shape'; NULL for a good response."""
    fmt = feed_format(feed)
    first = _first_char(body)
    is_json = fmt != "xml"
    return (F.when(status != 200, F.lit("http_status"))
            .when(is_json & ~json_well_formed(body), F.lit("malformed"))
            .when(~is_json & ~xml_well_formed(body), F.lit("malformed"))
            .when((fmt == "json_array") & (first != "["), F.lit("wrong_shape"))
            .when((fmt == "json_object") & (first != "{"), F.lit("wrong_shape")))


def payload_triage(responses: DataFrame) -> DataFrame:
    """One row per landed response that cannot load, with the reason."""
    checked = computed_once(responses, "reason", triage_reason(F.col("feed"), F.col("status"), F.col("body")))
    return checked.where(F.col("reason").isNotNull()).select("response_id", "feed", "request_date", "status", "reason")


def _records_at(body: Column, record_path: Sequence[str], record: T.DataType) -> Column:
    """The records at a fixed path below the root element."""
    t: T.DataType = T.ArrayType(record)
    for tag in reversed(record_path):
        t = T.StructType([T.StructField(tag, t)])
    out = F.from_xml(body, t, XML_OPTIONS)
    for tag in record_path:
        out = out.getField(tag)
    return out


def _plain_text(body: Column) -> Column:
    """The body without comments, and with escapes in place of CDATA sections, so that every ``<`` opens or closes a tag."""
    parts = F.regexp_extract_all(body, F.lit(r"(<!--[\s\S]*?-->|<!\[CDATA\[[\s\S]*?\]\]>|<|[^<]+)"), F.lit(1))
    text = lambda x: F.replace(F.replace(F.substr(x, F.lit(10), F.length(x) - 12), F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))
    plain = F.transform(parts, lambda x: F.when(x.startswith("<!--"), "").when(x.startswith("<![CDATA["), text(x)).otherwise(x))
    return F.when(body.contains("<!"), F.array_join(plain, "")).otherwise(body)


def _records_named(body: Column, tag: str, record: T.DataType) -> Column:
    """The elements called ``tag`` at any depth, in document order. Records
    do not hold further records of their own name."""
    attributes = r"""(?:\s(?:[^<>"']++|"[^"]*+"|'[^']*+')*+|/)?"""
    element = rf"(<{tag}{attributes}(?:(?<=/)>|(?<!/)>[\s\S]*?</{tag}\s*>))"
    found = F.regexp_extract_all(_plain_text(body), F.lit(element), F.lit(1))
    return _records_at(F.concat(F.lit("<all>"), F.array_join(found, ""), F.lit("</all>")), [tag], record)


def parse_xml(responses: DataFrame, records: str | Sequence[str], record: T.DataType) -> DataFrame:
    """Add ``good`` and the ``records`` array of each body (NULL when absent).
    ``records`` is the name of the record elements, found at any depth, or
    their path below the root element."""
    body = F.col("body")
    found = _records_named(body, records, record) if isinstance(records, str) else _records_at(body, records, record)
    checked = computed_once(responses, "good", F.coalesce((F.col("status") == 200) & xml_well_formed(body), F.lit(False)))
    return computed_once(checked, "records", F.when(F.col("good"), found)).drop("body")


def parse_json_array(responses: DataFrame, record: T.StructType) -> DataFrame:
    """Parse a body that must be a JSON array of records."""
    good = F.coalesce((F.col("status") == 200) & (_first_char(F.col("body")) == "[") & json_well_formed(F.col("body")), F.lit(False))
    records = F.when(F.col("good"), F.from_json(F.col("body"), T.ArrayType(record)))
    return computed_once(computed_once(responses, "good", good), "records", records).drop("body")


def parse_json_envelope(responses: DataFrame, key: str, record: T.StructType) -> DataFrame:
    """Parse a body that must be a JSON object holding the records under
    ``key``; an absent key gives no records."""
    good = F.coalesce((F.col("status") == 200) & (_first_char(F.col("body")) == "{") & json_well_formed(F.col("body")), F.lit(False))
    schema = T.StructType([T.StructField(key, T.ArrayType(record))])
    records = F.when(F.col("good"), F.from_json(F.col("body"), schema).getField(key))
    return computed_once(computed_once(responses, "good", good), "records", records).drop("body")


def latest_good(parsed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The latest good response per feed and ``scope`` columns."""
    return latest(parsed.where(F.col("good")), ["feed", *scope], list(RESPONSE_ORDER))


def explode_records(chosen: DataFrame, carry: Sequence[str]) -> DataFrame:
    """One row per record of the chosen responses, with its 0-based place
    ``rec_pos`` and the response columns in ``carry``."""
    return chosen.select(*carry, F.posexplode("records").alias("rec_pos", "rec"))


def feed_records(responses: DataFrame, feed: str, record_path: str | Sequence[str], record: T.StructType,
                 scope: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Records of the latest good XML response per scope of ``feed``, by
    their name (at any depth) or their path below the root element."""
    parsed = parse_xml(of_feed(responses, feed), record_path, record)
    chosen = latest_good(parsed, scope)
    return explode_records(chosen, ["response_id", "request_date", *carry])


def xml_map_records(responses: DataFrame, record_path: Sequence[str]) -> DataFrame:
    """Parse bodies whose records carry arbitrary child tags: each record
    becomes a ``map<string,string>`` from tag to text (an empty tag gives
    ''). Adds ``good`` and ``records`` like :func:`parse_xml`."""
    return parse_xml(responses, record_path, T.MapType(T.StringType(), T.StringType()))
