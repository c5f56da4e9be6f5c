"""Draws documents that resemble a target corpus, by importance resampling.

Words fall into hashed buckets. A bucket's gain is the log ratio of its share
in the target to its share in the corpus, and a document's weight is the mean
gain of its features. Random noise of a Gumbel distribution, fixed by the
document's id, turns the highest scores into a random draw by weight. The
scores are written once; counts over them halve the range of possible cut-offs
until exactly the wanted number of documents lies above. Only those are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.repeats import staged
from larder.llm.spans import slices
from larder.operators.ranking import numbered

#: Maps A-Z to a-z, and every other ASCII character that is no letter or digit to a space.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: A counting job halves the range of cut-offs this many times.
HALVINGS = 4


def feature_buckets(text: str | None, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of every run of one to ``longest`` words in a text, and its number of words."""
    words = (text or "").encode().translate(PLAIN).split()
    runs = (crc32(b" ".join(run) if n > 1 else run) for n in range(1, longest + 1) for run in (zip(*(words[k:] for k in range(n)), strict=False) if n > 1 else words))
    return np.fromiter(runs, np.int64) % buckets, len(words)


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), longest, buckets)[0], minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.record_batch([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    ratio = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(corpus)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _noise(seed: int) -> Column:
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))


def _least_holding(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """The least value that at least ``wanted`` rows do not exceed, and how many rows lie below it."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    below = 0
    while low < high:
        steps = sorted({low + (high - low) * k // (1 << HALVINGS) for k in range(1 << HALVINGS)})
        counts = rows.agg(*(F.count_if(F.col(column) <= step).alias(str(k)) for k, step in enumerate(steps))).first()
        enough = next((k for k, n in enumerate(counts) if n >= wanted), len(steps))
        if enough:
            below = counts[enough - 1]
            low = steps[enough - 1] + 1
        if enough < len(steps):
            high = steps[enough]
    return low, below


def highest(rows: DataFrame, wanted: int) -> Column:
    """A condition that exactly ``wanted`` rows meet: those of the highest ``score``, then of the least ``tie`` and ``row``."""
    chosen, above = F.lit(False), F.lit(True)
    for column in ("loss", "tie", "row"):
        if wanted <= 0:
            break
        value, below = _least_holding(rows, column, wanted)
        chosen = chosen | (above & (F.col(column) < value))
        above = above & (F.col(column) == value)
        rows, wanted = rows.filter(F.col(column) == value), wanted - below
        if rows.count() == wanted:
            return chosen | above
    return chosen


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, likelier the more they resemble ``target``.

    Both need ``text``, and ``docs`` also ``doc_id``; other columns are not
    read. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_features`` (runs of one to ``longest`` words), ``weight``, ``score`` and
    ``rank`` (from 1; null where not drawn). Ties go to the smaller id, null
    ids last. Null and empty texts have no features and weight 0. Rows that
    repeat an id share its noise and are drawn each for itself. With an empty
    target, common words weigh less than rare ones.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                rows = []
                for text in part.column(1):
                    found, n_words = feature_buckets(text.as_py(), longest, buckets)
                    rows.append((n_words, len(found), int(gains.value[found].sum()) // max(1, len(found))))
                yield pa.record_batch([part.column(0), *(pa.array(x, pa.int64()) for x in zip(*rows, strict=True))], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    rows = staged(rows.withColumn("score", F.col("weight") + _noise(seed)).withColumns(
        {"loss": -F.col("score"), "tie": F.coalesce("doc_id", F.lit((1 << 63) - 1)), "row": F.monotonically_increasing_id()}))
    fit = F.col("n_words") >= least_words
    drawn = fit & highest(rows.filter(fit), percent * rows.filter(fit).count() // 100)
    ranked = numbered(rows.filter(drawn), [F.col("loss"), F.col("tie"), F.col("row")], "rank")
    return ranked.unionByName(rows.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))).drop("loss", "tie", "row")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark's texts, with every document's weight."""
    docs, target = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target)
