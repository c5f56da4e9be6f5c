"""Removal of long word sequences that a corpus holds more than once.

The corpus is read as a De Bruijn graph: each window of ``width`` words is an
edge between its first and last ``width - 1`` words. Edges that follow each
other without branching are kept together as one path, and paths are counted by
Spark joins. Only where paths branch are the edges themselves compared. The
places at which edges recur then mark the words to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.repeats import beside, covered, identified, repeated_spans, with_spans

#: Words of the k-mer that anchors a path; shorter ones make fewer, more branching paths.
ANCHOR_WORDS = 10


def shared_edges(branching: DataFrame) -> DataFrame:
    """Edges that at least two distinct branching paths hold, in paths that occur once."""
    edges = branching.select("doc_id", "row_key", "times", "lo", F.posexplode("content").alias("step", "edge"))
    shared = edges.groupBy("edge").agg(F.count("*").alias("paths")).filter("paths > 1").select("edge")
    return edges.filter("times = 1").join(shared, "edge").select("doc_id", "row_key", (F.col("lo") + F.col("step")).alias("lo"), F.lit(1).alias("n"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, total, removed, digest = [], [], [], []
        for text, found in zip(batch.column("text"), batch.column("spans"), strict=True):
            words = text.as_py().encode().split()
            gone = covered(found.as_py(), len(words))
            left = b" ".join(words if not gone.any() else [w for w, x in zip(words, gone.tolist(), strict=True) if not x])
            kept.append(left.decode())
            total.append(len(words))
            removed.append(int(gone.sum()))
            digest.append(hashlib.sha256(left).hexdigest())
        yield pa.record_batch([batch.column("doc"), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest, pa.string())],
                              ["doc", "kept_text", "n_words", "n_removed", "kept_sha256"])


def drop_repeated_words(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove every word that a repeated window of ``width`` words covers.

    ``docs`` needs ``doc_id`` and ``text``; words are runs of other characters
    than space and the controls 0x09 to 0x0D. A window counts as repeated when
    its words also start anywhere else, in the same document too. Returns one
    row per input row: ``doc`` (the other input columns), ``kept_text`` (the words
    left, joined by spaces), ``n_words``, ``n_removed`` and ``kept_sha256``.

    A null or empty text, or one shorter than a window, keeps all its words.
    Rows that repeat an id and text remove each other's words. An empty table
    gives an empty result.
    """
    rows = identified(docs)
    found = repeated_spans(rows, "words", width, ANCHOR_WORDS, shared_edges)
    return with_spans(rows, found).select("doc", "text", "spans").mapInArrow(
        _cut, beside(rows, "kept_text string, n_words long, n_removed long, kept_sha256 string"))


def substring_dedup(spark, root: str) -> DataFrame:
    """What is left of each document once word sequences of 35 words that recur are gone."""
    return drop_repeated_words(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).select(
        "doc.doc_id", "n_words", "n_removed", "kept_sha256")
