"""Exact search for windows of text that occur more than once in a corpus.

The windows of every document are cut into paths (see ``spans``). A first scan
counts the anchors; a second one lists only the paths whose anchor occurs
again, chosen through a bit table of fixed size that may let more through but
never less. A path whose whole content recurs is repeated in all its windows.
Where one anchor has several contents, the paths branch, and the caller's
``resolve`` finds the windows that two contents share.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.llm import spans
from larder.session import checkpoint_dir

#: Bits of each table that a scan receives: 16 MB, whatever the corpus size.
TABLE_BITS = 27

#: Bytes of text that a task cuts at a time. Every unit takes some arrays of 8 bytes, and a word holds several bytes.
SLICE = {"words": 4 << 20, "bytes": 1 << 20}

UNITS = {"words": spans.word_units, "bytes": spans.byte_units}


def identified(docs: DataFrame) -> DataFrame:
    """``doc`` (all columns but the text), ``doc_id``, ``text`` (null as empty) and ``row_key``.

    Rows that repeat both id and text share their key, and so their result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("doc"), F.col("doc_id").cast("long").alias("doc_id"),
                       text.alias("text"), F.xxhash64("doc_id", text).alias("row_key"))


def beside(rows: DataFrame, added: str) -> StructType:
    """The schema of ``doc`` followed by added columns."""
    return StructType([rows.schema["doc"], *StructType.fromDDL(added)])


def staged(frame: DataFrame) -> DataFrame:
    """Write a frame once to the shared checkpoint folder, as Parquet, and read it back."""
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/staged-{uuid.uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _bit_table(keys: DataFrame, column: str) -> np.ndarray:
    """A bit for each key's low bits; at most 2 ** TABLE_BITS bits reach the driver."""
    slot = F.col(column).bitwiseAND((1 << TABLE_BITS) - 1) + 1
    rows = (keys.groupBy(F.bitmap_bucket_number(slot).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    table = np.zeros((1 << TABLE_BITS) // 8, np.uint8)
    for row in rows:
        table[(row["part"] - 1) * 4096:row["part"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return table


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _cut(batches: Iterator[pa.RecordBatch], unit: str, width: int, kmer: int):
    for batch in batches:
        for part in spans.slices(batch, batch.num_columns - 1, SLICE[unit]):
            raw, bounds = spans.text_bytes(part.column(part.num_columns - 1))
            units = UNITS[unit](raw, bounds)
            rolling = spans.Rolling(units.values)
            yield part, raw, units, rolling, spans.paths(units, rolling, width, kmer)


def _window_hashes(raw, units, rolling, found, width) -> pa.Array:
    """For each path, the hashes of its windows."""
    each = rolling.each(width - units.reach + 1).view(np.int64)
    ends = np.concatenate([[0], np.cumsum(found.n)])
    at = np.repeat(found.at - ends[:-1], found.n) + np.arange(ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(each[at], pa.int64()))


def _surroundings(raw, units, rolling, found, width) -> pa.Array:
    """For each path, the bytes that its windows cover."""
    size = found.n + width - 1
    ends = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(found.at - ends[:-1], size) + np.arange(ends[-1])
    return pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(raw[at])]).cast(pa.binary())


#: What a branching path carries for its comparison, by unit.
CONTENT = {"words": ("array<long>", _window_hashes), "bytes": ("binary", _surroundings)}


def _select(found: spans.Paths, keep: np.ndarray) -> spans.Paths:
    return spans.Paths(*(getattr(found, x)[keep] for x in ("row", "lo", "n", "anchor", "content", "at")))


def repeated_paths(docs: DataFrame, unit: str, width: int, kmer: int) -> DataFrame:
    """Paths that may recur: doc_id, row_key, lo, n, anchor, path and, where paths branch, content."""

    def anchors(batches):
        for *_, found in _cut(batches, unit, width, kmer):
            yield pa.record_batch([pa.array(found.anchor.view(np.int64)), pa.array(found.content.view(np.int64))],
                                  ["anchor", "path"])

    counted = (docs.select("text").mapInArrow(anchors, "anchor long, path long").groupBy("anchor")
               .agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high")).filter("n > 1")
               .select("anchor", (F.col("low") != F.col("high")).alias("branches")))
    counted = staged(counted)
    context = docs.sparkSession.sparkContext
    again = context.broadcast(_bit_table(counted, "anchor"))
    branching = context.broadcast(_bit_table(counted.filter("branches"), "anchor"))
    kind, content_of = CONTENT[unit]

    def listed(batches):
        for part, raw, units, rolling, found in _cut(batches, unit, width, kmer):
            found = _select(found, _has(again.value, found.anchor))
            several = _has(branching.value, found.anchor)
            for branches in (False, True):
                some = _select(found, several == branches)
                if len(some.row):
                    rows = pa.array(some.row)
                    content = content_of(raw, units, rolling, some, width) if branches else pa.nulls(len(rows), pa.list_(pa.int64()) if unit == "words" else pa.binary())
                    yield pa.record_batch(
                        [part.column(0).take(rows), part.column(1).take(rows), pa.array(some.lo), pa.array(some.n.astype(np.int32)),
                         pa.array(some.anchor.view(np.int64)), pa.array(some.content.view(np.int64)), content],
                        ["doc_id", "row_key", "lo", "n", "anchor", "path", "content"])

    return staged(docs.select("doc_id", "row_key", "text").mapInArrow(
        listed, f"doc_id long, row_key long, lo long, n int, anchor long, path long, content {kind}"))


def repeated_spans(docs: DataFrame, unit: str, width: int, kmer: int, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The spans of each document that windows occurring more than once cover.

    ``docs`` comes from ``identified``. ``resolve`` receives the distinct
    branching paths (doc_id, row_key, lo, n, anchor, path, content, times) and
    returns the first unit and count of shared windows in those that occur
    once (doc_id, row_key, lo, n). Returns doc_id, row_key and ``spans``, a
    list of (start, end) in units; documents without any are absent.
    """
    found = repeated_paths(docs, unit, width, kmer)
    # Staged, so that both sides of the join are shuffled by path and Spark can split a path that very many documents share.
    whole = staged(found.groupBy("path").agg(F.count("*").alias("times")).filter("times > 1").select("path"))
    whole = found.select("doc_id", "row_key", "lo", "n", "path").join(whole, "path").select("doc_id", "row_key", "lo", "n")
    branching = found.filter("content is not null").groupBy("anchor", "path", "content").agg(
        F.count("*").alias("times"), F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.min("lo").alias("lo"), F.min("n").alias("n"))
    span = F.struct(F.col("lo").alias("start"), (F.col("lo") + F.col("n") + (width - 1)).alias("end"))
    return (whole.unionByName(resolve(branching).select("doc_id", "row_key", "lo", F.col("n").cast("int").alias("n")))
            .groupBy("doc_id", "row_key").agg(F.collect_list(span).alias("spans")))


def with_spans(docs: DataFrame, spans_: DataFrame) -> DataFrame:
    """Each document beside its spans (null when it has none)."""
    found = spans_.select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"), "spans")
    return docs.join(found, docs["row_key"].eqNullSafe(found["_key"]) & docs["doc_id"].eqNullSafe(found["_id"]), "left").drop("_id", "_key")


def covered(found: list[dict] | None, size: int) -> np.ndarray:
    """A mask over ``size`` units that is true inside any of the spans."""
    if not found:
        return np.zeros(size, bool)
    change = np.zeros(size + 1, np.int64)
    edges = np.array([(s["start"], s["end"]) for s in found])
    np.add.at(change, edges[:, 0], 1)
    np.add.at(change, edges[:, 1], -1)
    return np.cumsum(change[:-1]) > 0
