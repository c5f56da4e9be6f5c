"""Tells the language of texts by interpolated Kneser-Ney models of their letters.

One model is learnt for each labelled language. It gives the chance of every
letter after the four before it, mixing all shorter contexts. A text has the
language whose model codes it in the fewest bits for each letter. Labelled
texts that no model has learnt from calibrate the confidence and the bound
beyond which a text looks like none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.repeats import staged
from larder.llm.spans import slices

#: Letters in a gram: the one to predict, in the low bits, and those before it.
ORDER = 5
#: Bits of a letter's hash. Letters of alphabets below U+1000 keep their code point; zero is the gap between words.
LETTER_BITS = 12
#: Labelled texts of each language to learn from, about. They are chosen by a hash and bound the size of a model.
FIT_TEXTS = 4000
#: Factors on the difference in bits, of which calibration chooses the one that predicts labels best.
SHARPNESS = [2.0 ** -k for k in range(12)]
#: Share of texts in their own language that the bound for unknown languages lets through.
ACCEPTED = 0.999
#: Language of texts without a letter.
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """The hash of every code point; zero for those that are no letters."""
    points = np.arange(0x110000)
    size = 1 << LETTER_BITS
    hashes = np.where(points < size, points, points * 2654435761 % (1 << 32) % (size - 1) + 1)
    return np.where(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000), hashes, 0).astype(np.uint16)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every letter and gap, in lower case, and the boundaries of the texts. Other characters between words make one gap."""
    lower = [t.lower() for t in texts]
    row = np.repeat(np.arange(len(lower)), [len(t) for t in lower])
    codes = _letters()[np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)]
    after = np.zeros(len(codes), bool)
    after[1:] = (codes[:-1] > 0) & (row[1:] == row[:-1])
    kept = (codes > 0) | after
    codes, row = codes[kept].astype(np.uint64), row[kept]
    bounds = np.searchsorted(row, np.arange(len(lower) + 1))
    place = np.arange(len(codes)) - bounds[row]
    out = codes.copy()
    for back in range(1, ORDER):
        out[back:] |= np.where(place[back:] >= back, codes[:-back], 0).astype(np.uint64) << np.uint64(LETTER_BITS * back)
    return out, bounds


def _suffix(keys: np.ndarray, order: int) -> np.ndarray:
    return keys & np.uint64((1 << LETTER_BITS * order) - 1)


def _context(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(LETTER_BITS)


def _find(held: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted array, and whether it is there."""
    at = np.minimum(np.searchsorted(held, keys), max(0, len(held) - 1))
    return at, (held[at] == keys if len(held) else np.zeros(len(keys), bool))


@dataclass
class Level:
    """Grams of one length, sorted by hash, with the log2 chance of their last letter; contexts with the log2 weight left to shorter ones."""

    keys: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


def learn(keys: np.ndarray, counts: np.ndarray) -> list[Level]:
    """The model of sorted distinct grams, shortest first.

    Shorter grams count how many different letters stand before them, not how
    often they occur.
    """
    tables = [(keys, counts.astype(float))]
    for order in range(ORDER - 1, 0, -1):
        shorter, n = np.unique(_suffix(tables[0][0], order), return_counts=True)
        tables.insert(0, (shorter, n.astype(float)))
    levels, below, chances = [], np.zeros(1, np.uint64), np.array([2.0 ** -LETTER_BITS])
    for order, (held, n) in enumerate(tables, 1):
        once, twice = np.count_nonzero(n == 1), np.count_nonzero(n == 2)
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, where, kinds = np.unique(_context(held), return_inverse=True, return_counts=True)
        total = np.bincount(where, n)
        left = discount * kinds / total
        chances = (n - discount) / total[where] + left[where] * chances[np.searchsorted(below, _suffix(held, order - 1))]
        below = held
        levels.append(Level(held, np.log2(chances).astype(np.float32), contexts, np.log2(left).astype(np.float32)))
    return levels


def log_chances(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """The log2 chance of each gram's last letter after those before it."""
    if not levels:
        return np.full(len(keys), -LETTER_BITS, np.float32)
    *shorter, level = levels
    keys = _suffix(keys, len(levels))
    at, known = _find(level.keys, keys)
    out = level.chances[at]
    new = np.flatnonzero(~known)
    if len(new):
        at, known = _find(level.contexts, _context(keys[new]))
        out[new] = np.where(known, level.left[at], 0) + log_chances(shorter, keys[new])
    return out


def coded_bits(models: list[list[Level]], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters and gaps of each text, and the bits that each model needs for them."""
    keys, bounds = grams(texts)
    distinct, where = np.unique(keys, return_inverse=True)
    bits = [np.diff(np.concatenate([[0.0], np.cumsum(-log_chances(m, distinct)[where], dtype=float)])[bounds]) for m in models]
    return np.diff(bounds), np.array(bits).reshape(len(models), len(texts)).T


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1, 2 << 20):
            langs = part.column(0).to_numpy(zero_copy_only=False)
            keys, bounds = grams(part.column(1).to_pylist())
            row = np.repeat(np.arange(len(langs)), np.diff(bounds))
            for lang in set(langs):
                found, n = np.unique(keys[(langs == lang)[row]], return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])


def _learn(counts: pa.Table) -> pa.Table:
    keys, n = (counts.column(x).to_numpy() for x in ("gram", "n"))
    order = np.argsort(keys)
    levels = learn(keys[order].view(np.uint64), n[order])
    parts = [[getattr(x, name).tobytes() for x in levels] for name in ("keys", "chances", "contexts", "left")]
    return pa.table([counts.column("lang")[:1], *(pa.array([x], pa.list_(pa.binary())) for x in parts)], ["lang", "keys", "chances", "contexts", "left"])


@dataclass
class Recogniser:
    """The models of all languages, and what calibration found: one sharpness, and for each language its usual bits and their greatest excess."""

    langs: list[str]
    models: list[list[Level]]
    sharpness: float
    usual: np.ndarray
    excess: np.ndarray


def fit(labelled: DataFrame, fit_texts: int = FIT_TEXTS) -> Recogniser:
    """Learn from rows with ``lang`` and ``text``, about ``fit_texts`` of each language; a fifth of them calibrate."""
    labelled = labelled.filter("lang is not null and text is not null").select("lang", "text")
    # One row for each language, like the models that every task receives.
    sizes = labelled.groupBy("lang").agg((fit_texts / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1 << 30)) / (1 << 30)
    chosen = staged(labelled.withColumn("draw", draw).join(F.broadcast(sizes), "lang").filter("draw < share").select("lang", "text", (F.col("draw") / F.least("share", F.lit(1.0))).alias("draw")))
    counts = chosen.filter("draw >= 0.2").select("lang", "text").mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = counts.groupBy("lang").applyInArrow(_learn, "lang string, keys array<binary>, chances array<binary>, contexts array<binary>, left array<binary>").toArrow().to_pylist()
    rows.sort(key=lambda r: r["lang"])
    kinds = {"keys": np.uint64, "chances": np.float32, "contexts": np.uint64, "left": np.float32}
    models = [[Level(*(np.frombuffer(r[x][k], kind) for x, kind in kinds.items())) for k in range(ORDER)] for r in rows]
    found = Recogniser([r["lang"] for r in rows], models, 1.0, np.zeros(len(rows)), np.full(len(rows), np.inf))
    return _calibrated(found, chosen.filter("draw < 0.2").select("lang", "text"))


def _calibrated(found: Recogniser, texts: DataFrame) -> Recogniser:
    shared = texts.sparkSession.sparkContext.broadcast(found)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        place = {lang: k for k, lang in enumerate(known.langs)}
        for batch in batches:
            for part in slices(batch.filter(pa.array([x.as_py() in place for x in batch.column(0)], pa.bool_())), 1, 2 << 20):
                own = np.array([place[x.as_py()] for x in part.column(0)])
                n, bits = coded_bits(known.models, part.column(1).to_pylist())
                loss = [-np.log(_confidence(bits, own, s) + 1e-12) for s in SHARPNESS]
                yield pa.record_batch([part.column(0), pa.array(n), pa.array(bits[np.arange(len(own)), own]), pa.array(list(np.array(loss).T), pa.list_(pa.float64()))],
                                      ["lang", "n", "bits", "loss"])

    coded = staged(texts.mapInArrow(code, "lang string, n long, bits double, loss array<double>").filter("n > 0"))
    loss = coded.agg(*(F.sum(F.col("loss")[k]) for k in range(len(SHARPNESS)))).first()
    if loss[0] is not None:
        found.sharpness = SHARPNESS[int(np.argmin(loss))]
    usual = coded.groupBy("lang").agg((F.sum("bits") / F.sum("n")).alias("usual"))
    excess = (F.col("bits") - F.col("usual") * F.col("n")) / F.sqrt("n")
    for row in coded.join(usual, "lang").groupBy("lang").agg(F.first("usual").alias("usual"), F.percentile_approx(excess, ACCEPTED, 10000).alias("excess")).collect():
        at = found.langs.index(row["lang"])
        found.usual[at], found.excess[at] = row["usual"], row["excess"]
    return found


def _confidence(bits: np.ndarray, chosen: np.ndarray, sharpness: float) -> np.ndarray:
    """The share of each row's chosen language in the chances that all models give, softened by ``sharpness``."""
    more = bits - bits[np.arange(len(bits)), chosen][:, None]
    return 1 / np.exp2(np.clip(-sharpness * more, -1000, 1000)).sum(axis=1)


def tell_languages(docs: DataFrame, recogniser: Recogniser) -> DataFrame:
    """The language of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Returns
    one row per input row: ``doc_id``, ``lang_pred``, ``score`` (confidence from
    0 to 1), ``bits_per_letter`` and ``rejected``, which is true where the text
    looks like none of the languages. Null texts and texts without a letter are
    ``und`` with score 0, as are all texts where no language was learnt. Of
    equally likely languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(recogniser)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.langs, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, 1, 2 << 20):
                n, bits = coded_bits(known.models, part.column(1).fill_null("").to_pylist())
                told = (n > 0) & bool(known.langs)
                best, score, own, rejected = np.full(len(n), len(known.langs)), np.zeros(len(n)), np.zeros(len(n)), told.copy()
                if told.any():
                    best[told] = bits[told].argmin(axis=1)
                    score[told] = _confidence(bits[told], best[told], known.sharpness)
                    own[told] = bits[told].min(axis=1)
                    usual, excess = known.usual[best[told]], known.excess[best[told]]
                    rejected[told] = (own[told] - usual * n[told]) / np.sqrt(n[told]) > excess
                yield pa.record_batch([part.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.array(own / np.maximum(n, 1)), pa.array(rejected)],
                                      ["doc_id", "lang_pred", "score", "bits_per_letter", "rejected"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, lang_pred string, score double, bits_per_letter double, rejected boolean")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learnt from three quarters of those with a known language."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return tell_languages(docs, fit(docs.filter(~held_out))).withColumn("held_out", held_out)
