"""Language-model scores of texts by context-tree weighting over bytes.

Each byte is eight binary decisions. Every decision is predicted in the context
of the ``DEPTH`` bytes before it, and of each shorter context, by
Krichevsky-Trofimov estimates from the counts of the training corpus. Context-
tree weighting mixes the depths: a node's weight compares how well it codes the
corpus by itself with how well the longer contexts below it do. Counting and
weighting are Spark aggregations over the whole corpus, and the whole tree
stays a Spark table. The chance of each byte in its context is worked out once.
Every task holds the chances of the commonest; the others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.repeats import staged
from larder.llm.spans import slices, text_bytes, word_units

#: Bytes of context. With the byte itself they fit a 64-bit number.
DEPTH = 5
#: The byte that ends a text and stands before its start; UTF-8 never uses it.
END = 0xFF
#: Bytes in context whose chances every task holds, at most: 12 bytes each.
COMMON_KEYS = 1 << 22
#: Words whose counts every task holds; the counts of the others are joined.
COMMON_WORDS = 1 << 19


def normal(text: str) -> bytes:
    """The text that is modelled: words in lower case (A to Z) with one space between."""
    return b" ".join(text.encode().lower().split())


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte to predict, with its context before it in one number, and the boundaries of the texts. A text ends with END."""
    pad = bytes([END])
    data = [normal(t) + pad for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in data])]).astype(np.int64)
    raw = np.frombuffer(b"".join(pad * DEPTH + x for x in data), np.uint8).astype(np.uint64)
    out = np.zeros(len(raw), np.uint64)
    for back in range(DEPTH + 1):
        out[back:] |= raw[:len(raw) - back] << np.uint64(8 * back)
    at = np.arange(bounds[-1]) + np.repeat(np.arange(1, len(data) + 1) * DEPTH, np.diff(bounds))
    return out[at], bounds


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every lower-case word, and the boundaries of the rows."""
    raw, bounds = text_bytes(column)
    units = word_units(np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8), bounds)
    return units.values, units.bounds


def _tally(held: list[np.ndarray], keys: np.ndarray) -> list[np.ndarray]:
    new, n = np.unique(keys, return_counts=True)
    if not held:
        return [new, n]
    both, where = np.unique(np.concatenate([held[0], new]), return_inverse=True)
    return [both, np.bincount(where, np.concatenate([held[1], n])).astype(np.int64)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count contexts (word false) and words (word true) of a task's texts; held counts are passed on once they are many."""
    held: dict[bool, list[np.ndarray]] = {False: [], True: []}

    def flush(word: bool) -> pa.RecordBatch:
        keys, n = held[word]
        held[word] = []
        return pa.record_batch([pa.array(np.full(len(keys), word)), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "key", "n"])

    for batch in batches:
        for part in slices(batch, 0):
            held[False] = _tally(held[False], grams(part.column(0).fill_null("").to_pylist())[0])
            held[True] = _tally(held[True], word_hashes(part.column(0))[0])
            for word, (keys, _) in list(held.items()):
                if len(keys) > 1 << 21:
                    yield flush(word)
    for word in held:
        if held[word]:
            yield flush(word)


def _log_gamma(x: Column) -> Column:
    """Stirling's series, for arguments from one half on."""
    y = x + 3
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - F.log(x * (x + 1) * (x + 2))


def _decisions(keys: DataFrame, depth: int = DEPTH) -> DataFrame:
    """The eight decisions of each key's byte: their node in the context of ``depth`` bytes, and whether the bit is one."""
    byte = F.col("key").bitwiseAND(255)
    context = F.shiftright("key", 8).bitwiseAND((1 << 8 * depth) - 1)
    steps = F.array(*(F.struct((F.shiftleft(context, 8) + F.shiftright(byte, 8 - bits) + (1 << bits)).alias("node"),
                               F.shiftright(byte, 7 - bits).bitwiseAND(1).alias("one"), F.lit(bits).alias("bit")) for bits in range(8)))
    return keys.select("*", F.explode(steps).alias("step")).select(*keys.columns, "step.*")


def tree(counts: DataFrame) -> list[DataFrame]:
    """The weighted context tree of ``counts`` (key, n), by context length: ``node`` and the ``chance`` of a one.

    A node is a context and the bits of the next byte so far. Its chance mixes
    the estimates of its own and all shorter contexts, and holds where no
    longer context is known.
    """
    level = (_decisions(counts).groupBy("node")
             .agg(F.sum(F.col("n") * F.col("one")).alias("ones"), F.sum("n").alias("total")).withColumn("below", F.lit(None).cast("double")))
    levels = []
    for depth in range(DEPTH, -1, -1):
        ones, zeros = F.col("ones"), F.col("total") - F.col("ones")
        own = _log_gamma(ones + 0.5) + _log_gamma(zeros + 0.5) - _log_gamma(F.col("total") + 1.0) - math.log(math.pi)
        both = F.greatest("own", "below") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("below")))) - math.log(2)
        level = staged(level.withColumn("own", own).select(
            "node", "ones", "total", F.coalesce(1 / (1 + F.exp(F.least(F.col("below") - F.col("own"), F.lit(700.0)))), F.lit(1.0)).alias("stop"), F.coalesce(both, "own").alias("coded")))
        levels.append(level.select("node", ((F.col("ones") + 0.5) / (F.col("total") + 1)).alias("own"), "stop"))
        if depth:
            shorter = F.col("node").bitwiseAND((1 << 8 * depth) - 1)
            level = level.groupBy(shorter.alias("node")).agg(F.sum("ones").alias("ones"), F.sum("total").alias("total"), F.sum("coded").alias("below"))
    # From the empty context on: what the shorter contexts add up to, and the weight they leave.
    mixed = [levels.pop().withColumns({"past": F.lit(0.0), "left": F.lit(1.0)})]
    for depth in range(1, DEPTH + 1):
        shorter = mixed[-1].select(F.col("node").alias("shorter"), (F.col("past") + F.col("left") * F.col("stop") * F.col("own")).alias("past"),
                                   (F.col("left") * (1 - F.col("stop"))).alias("left"))
        mixed.append(staged(levels.pop().withColumn("shorter", F.col("node").bitwiseAND((1 << 8 * depth) - 1)).join(shorter, "shorter").drop("shorter")))
    return [level.select("node", (F.col("past") + F.col("left") * F.col("own")).alias("chance")) for level in mixed]


def _score() -> Column:
    return F.log10(F.when(F.col("one") == 1, F.col("chance")).otherwise(1 - F.col("chance")))


def known_scores(counts: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The log10 chance of each counted byte in its context: key, n and score."""
    return _decisions(counts).join(levels[DEPTH], "node").groupBy("key").agg(F.first("n").alias("n"), F.sum(_score()).alias("score"))


def new_scores(keys: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The log10 chance of bytes in contexts that were not counted: key and score.

    Each bit is predicted in the longest context known for it, and has an even
    chance where there is none.
    """
    met = []
    for depth, level in enumerate(levels):
        # The shortest contexts are few, and every key asks for them.
        level = F.broadcast(level) if depth < 2 else level
        met.append(_decisions(keys, depth).join(level, "node").select("key", "bit", F.struct(F.lit(depth).alias("depth"), _score().alias("score")).alias("met")))
    bits = reduce(DataFrame.unionByName, met).groupBy("key", "bit").agg(F.max("met").alias("met"))
    found = bits.groupBy("key").agg(F.sum("met.score").alias("score"), F.count("*").alias("n"))
    even = (8 - F.coalesce("n", F.lit(0))) * math.log10(0.5)
    return keys.join(found, "key", "left").select("key", (F.coalesce("score", F.lit(0.0)) + even).alias("score"))


def _commonest(scores: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys counted most often, in order, and their scores; at most ``limit`` reach the driver."""
    size = F.floor(F.log2("n") * 8)
    least, held = math.inf, 0
    for row in sorted(scores.groupBy(size.alias("size")).count().collect(), reverse=True):
        held += row["count"]
        if held > limit:
            break
        least = row["size"]
    rows = scores.filter(size >= F.lit(float(least))).select("key", F.col("score").cast("float").alias("score")).toArrow()
    keys = rows.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows.column("score").to_numpy()[order]


def _look_up(keys: np.ndarray, common: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The score of each key, zero where it is not among the common ones, and whether it is."""
    new, where = np.unique(keys, return_inverse=True)
    if not len(common):
        return np.zeros(len(keys)), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(common, new), len(common) - 1)
    found = common[at] == new
    return np.where(found, scores[at].astype(float), 0.0)[where], found[where]


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every whole text with a model of the ``training`` texts.

    Both need ``text``, and ``docs`` also ``doc_id``. Returns one row per input
    row: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those that
    occur in training), ``train_tokens``, ``base_score`` (log10 probability
    under word counts plus one), ``score`` (log10 probability of the lower-case
    words with single spaces and their end, by the context tree) and
    ``bits_per_byte``. Null and empty texts consist of an end alone. With no
    training text, every bit has an even chance.
    """
    training = training.select(F.coalesce("text", F.lit("")).alias("text"))
    counts = staged(training.mapInArrow(_count, "word boolean, key long, n long").groupBy("word", "key").agg(F.sum("n").alias("n")))
    words = counts.filter("word").select("key", "n")
    n_docs = counts.filter(~F.col("word") & (F.col("key").bitwiseAND(255) == END)).agg(F.sum("n")).first()[0] or 0
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + n_docs, distinct + (n_docs > 0)
    common = words.orderBy(F.desc("n"), "key").limit(COMMON_WORDS).toArrow()
    keys = common.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    context = docs.sparkSession.sparkContext
    grams_seen = counts.filter("not word").select("key", "n")
    levels = tree(grams_seen)
    scores = staged(known_scores(grams_seen, levels))
    shared = context.broadcast((_commonest(scores, COMMON_KEYS), keys[order], common.column("n").to_numpy()[order]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances, known, times = shared.value
        lists = lambda x, at, bounds: pa.ListArray.from_arrays(pa.array(np.searchsorted(at, bounds), pa.int32()), pa.array(x[at].view(np.int64)))
        sums = lambda x, bounds: np.diff(np.concatenate([[0.0], np.cumsum(x)])[bounds])
        for batch in batches:
            for part in slices(batch, 1, 2 << 20):
                symbols, ends = grams(part.column(1).to_pylist())
                hashes, bounds = word_hashes(part.column(1))
                at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
                found = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                count = np.where(found, times[at] if len(known) else 0, 0)
                score, held = _look_up(symbols, *chances)
                yield pa.record_batch(
                    [part.column(0), pa.array(np.diff(bounds) + 1), pa.array(sums(found, bounds).astype(np.int64)), pa.array(sums(np.log10(count + 1.0), bounds)),
                     pa.array(sums(score, ends)), pa.array(np.diff(ends)), lists(hashes, np.flatnonzero(~found), bounds), lists(symbols, np.flatnonzero(~held), ends)],
                    ["doc_id", "n_tokens", "known", "base", "score", "bytes", "rare", "unscored"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        scan, "doc_id long, n_tokens long, known long, base double, score double, bytes long, rare array<long>, unscored array<long>")
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()))
    rare = (rows.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times")).join(words, "key")
            .groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_base")))
    asked = staged(rows.select("row", F.explode("unscored").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times")))
    new = staged(asked.select("key").distinct().join(scores, "key", "left_anti"))
    others = (asked.join(scores.select("key", "score").unionByName(new_scores(new, levels)), "key")
              .groupBy("row").agg(F.sum(F.col("times") * F.col("score")).alias("more_score")))
    rows = rows.join(others, "row", "left").withColumn("score", F.col("score") + F.coalesce("more_score", F.lit(0.0)))
    known = F.col("known") + F.coalesce("more", F.lit(0)) + (1 if n_docs else 0)
    base = F.col("base") + F.coalesce("more_base", F.lit(0.0)) + math.log10(n_docs + 1) - F.col("n_tokens") * math.log10(total + distinct + 1)
    return rows.join(rare, "row", "left").select(
        "doc_id", "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
        (-F.col("score") * math.log2(10) / F.col("bytes")).alias("bits_per_byte"))


def context_tree_score(spark, root: str) -> DataFrame:
    """The log10 probability of each document under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(docs, docs.filter(~held_out())).withColumn("held_out", held_out())
