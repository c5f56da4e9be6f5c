"""Search for benchmark passages, exact or reworded, in a corpus by latent semantic retrieval.

Benchmark items and corpus passages become TF-IDF vectors over the benchmark's
words. A distributed randomised singular value decomposition finds the latent
space of the items. It has a dimension for each of their passages, so it holds
every item's whole vector, and a corpus passage is at least as near to an item
there as among all words. Every passage of the corpus is compared there with
every item, and near ones are checked by the longest common subsequences of parts of
the item and by the item's answer. Word-for-word copies are also found by
their hashes, however far the search puts them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.spans import Rolling, slices, text_bytes, word_units

#: Words of half a passage. Passages overlap by half.
STEP = 24
#: Benchmark passages, about, that share a latent space; larger benchmarks take several.
PASSAGES = 512
#: Latent spaces that share a scan of the corpus.
SPACES = 8
#: A short item is left out when its words would meet this often by chance.
MOST_BY_CHANCE = 0.01
#: Share of an item's weight that a passage must have in the item's direction.
FAR_ENOUGH = 0.4
#: Words of an item that must keep their order.
PART = 8
#: Letters and digits in lower case, and a space for every other ASCII character.
PLAIN = np.array([x + 32 if 65 <= x <= 90 else x if x > 127 or 48 <= x <= 57 or 97 <= x <= 122 else 32 for x in range(256)], np.uint8)


@dataclass
class Found:
    """The words of some texts: their hashes, the boundaries of the texts, and the places and numbers of the numbered ones."""

    hashes: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    numbers: np.ndarray


@dataclass
class Terms:
    """The words of some items, numbered, with their inverse item frequency. ``keys`` are their hashes in order.

    Words are weighed by the items and not by the corpus, where a widely copied
    item would make its own words common and so hide itself.
    """

    number: dict[bytes, int]
    keys: np.ndarray
    order: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, items: list[list[bytes]]) -> Terms:
        distinct = {tuple(words) for words in items}
        holding = Counter(w for words in distinct for w in set(words))
        words = sorted(holding)
        keys, _ = _hashes(pa.array([w.decode() for w in words], pa.string()))
        order = np.argsort(keys)
        weight = np.log((len(distinct) + 1) / (np.array([holding[w] for w in words]) + 0.5))
        return cls({w: k for k, w in enumerate(words)}, keys[order], order, weight)

    def find(self, texts: pa.Array) -> Found:
        hashes, bounds = _hashes(texts)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        places = np.flatnonzero(self.keys[at] == hashes)
        return Found(hashes, bounds, places, self.order[at[places]])

    def passages(self, found: Found, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Unit vectors and lengths of the half-overlapping passages of some texts, with the text and first word of each."""
        places, numbers, bounds = found.places, found.numbers, found.bounds
        n = -(-np.diff(bounds) // STEP)
        ends = np.cumsum(n)
        row = np.searchsorted(bounds, places, "right") - 1
        # Word by word over many half passages at once; the last vector, of zeros, stands for words that no item has.
        slots = np.full((STEP, int(n.sum())), len(vectors))
        slots[(places - bounds[row]) % STEP, (ends - n)[row] + (places - bounds[row]) // STEP] = numbers
        vectors = np.concatenate([vectors, np.zeros((1, vectors.shape[1]), np.float32)])
        halves = np.zeros((slots.shape[1], vectors.shape[1]), np.float32)
        for a in range(0, len(halves), 512):
            for slot in slots[:, a:a + 512]:
                halves[a:a + 512] += vectors.take(slot, 0)
        text_of = np.repeat(np.arange(len(n)), n)
        last = np.zeros(len(halves), bool)
        last[ends[n > 0] - 1] = True
        both = halves.copy()
        both[:-1] += np.where(last[:-1, None], 0, halves[1:])
        keep = ~last | (n[text_of] == 1)
        start = (np.arange(len(halves)) - (ends - n)[text_of]) * STEP
        both = both[keep]
        norm = np.linalg.norm(both, axis=1)
        return both / np.maximum(norm, 1e-9)[:, None], norm, text_of[keep], start[keep]


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw, bounds = text_bytes(texts)
    units = word_units(PLAIN[raw], bounds)
    return units.values, units.bounds


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower())


class Copies:
    """Finds items word for word: by the place of their heaviest word, then by the hash of all their words."""

    def __init__(self, items: list[list[bytes]], terms: Terms):
        numbers = [np.array([terms.number[w] for w in words]) for words in items]
        offset = np.array([int(np.argmax(terms.weight[x])) for x in numbers])
        anchor = np.array([x[k] for x, k in zip(numbers, offset, strict=True)])
        self.item = np.argsort(anchor, kind="stable")
        self.offset = offset[self.item]
        self.size = np.array([len(x) for x in numbers])[self.item]
        self.times = np.bincount(anchor, minlength=len(terms.weight))
        self.first = np.cumsum(self.times) - self.times
        hashes, bounds = _hashes(pa.array([b" ".join(words).decode() for words in items], pa.large_string()))
        self.whole = Rolling(hashes).of(bounds[:-1], bounds[1:])[self.item]

    def find(self, found: Found) -> set[tuple[int, int]]:
        """Each text and item in it."""
        places, numbers, bounds = found.places, found.numbers, found.bounds
        some = self.times[numbers] > 0
        places, numbers = places[some], numbers[some]
        times = self.times[numbers]
        place = np.repeat(places, times)
        k = np.arange(len(place)) + np.repeat(self.first[numbers] - np.cumsum(times) + times, times)
        text = np.searchsorted(bounds, place, "right") - 1
        start = place - self.offset[k]
        inside = np.flatnonzero((start >= bounds[text]) & (start + self.size[k] <= bounds[text + 1]))
        start, k, text = start[inside], k[inside], text[inside]
        same = Rolling(found.hashes).of(start, start + self.size[k]) == self.whole[k]
        return set(zip(text[same].tolist(), self.item[k[same]].tolist(), strict=True))


def common(item: list[bytes], passage: list[bytes]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    places: dict[bytes, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for word in passage:
        if at := places.get(word):
            hit = row & at
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def answer_of(text: str) -> list[bytes]:
    """The words of an item's last sentence, which stands for its answer."""
    sentences = [w for x in re.split(r"[.!?\n]+", text) if (w := words_of(x))]
    return sentences[-1] if sentences else []


def overlap(item: list[bytes], words: list[bytes], start: int, end: int) -> tuple[float, int, int]:
    """The share of an item's words that a text holds around a passage, and the stretch looked at.

    Words must keep their order within parts of ``PART`` words. The parts
    themselves may stand in any order, as when sentences were moved.
    """
    start, end = max(0, start - len(item)), min(len(words), end + len(item))
    near = words[start:end]
    windows = [near[a:a + 2 * PART] for a in range(0, max(1, len(near) - PART), PART)]
    return sum(max(common(item[a:a + PART], w) for w in windows) for a in range(0, len(item), PART)) / len(item), start, end


def starts(n: int) -> range:
    """The first words of the passages of a text of ``n`` words."""
    return range(0, max(1, n - STEP), STEP)


def latent_space(passages: DataFrame, terms: Terms, rank: int, rounds: int = 3, seed: int = 5) -> np.ndarray:
    """An orthonormal basis (terms by rank) of the main directions of the passages' TF-IDF vectors.

    Each round multiplies a random basis by the matrix and its transpose, in
    tasks that hold the passages, and the driver adds up one table of fixed
    size for each of at most eight tasks.
    """
    basis = np.random.default_rng(seed).standard_normal((len(terms.weight), min(rank, len(terms.weight))))
    context = passages.sparkSession.sparkContext
    for _ in range(rounds):
        shared = context.broadcast((terms, np.linalg.qr(basis)[0].astype(np.float32)))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            terms, basis = shared.value
            out = np.zeros(basis.shape)
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    words = words_of(text)
                    for start in starts(len(words)):
                        at = np.array([k for w in words[start:start + 2 * STEP] if (k := terms.number.get(w)) is not None], int)
                        weight = terms.weight[at]
                        weight = weight / max(1e-9, float(np.sqrt((weight ** 2).sum())))
                        np.add.at(out, at, np.outer(weight, weight @ basis[at]))
            yield pa.record_batch([pa.array([out.tobytes()])], ["part"])

        parts = passages.select("text").coalesce(8).mapInArrow(multiply, "part binary").collect()
        basis = sum(np.frombuffer(p["part"]).reshape(basis.shape) for p in parts) if parts else basis
    return np.linalg.qr(basis)[0].astype(np.float32)


@dataclass
class Search:
    """The latent space of some items, given as (id, words, words of the answer), and what finds them there."""

    items: list[tuple[int, list[bytes], list[bytes]]]
    terms: Terms
    vectors: np.ndarray
    targets: np.ndarray
    norm: np.ndarray
    item_of: np.ndarray
    copies: Copies

    @classmethod
    def of(cls, own: DataFrame, items: list[tuple[int, list[bytes], list[bytes]]]) -> Search:
        words = [w for _, w, _ in items]
        terms = Terms.of(words)
        vectors = (latent_space(own, terms, sum(len(starts(len(w))) for w in words)) * terms.weight[:, None]).astype(np.float32)
        # Long items are compared by each of their passages.
        targets, norm, item_of, _ = terms.passages(terms.find(pa.array([b" ".join(w).decode() for w in words])), vectors)
        return cls(items, terms, vectors, targets, norm, item_of, Copies(words, terms))

    def find(self, texts: pa.Array, words: dict[int, list[bytes]], near: float, alike: float, with_answer: float) -> Iterator[tuple]:
        """The number of each text that holds an item, with the item's id, cosine, overlap and whether its answer is there.

        ``words`` keeps the words of texts that were looked at."""
        known = self.terms.find(texts)
        passages, norm, text_of, start = self.terms.passages(known, self.vectors)
        best = {(text, item): (1.0, 1.0, True) for text, item in self.copies.find(known)}
        for a in range(0, len(passages), 4096):
            cosine = passages[a:a + 4096] @ self.targets.T
            # A passage of common words alone may point an item's way, but not far.
            close = (cosine >= near) & (cosine * norm[a:a + 4096, None] >= FAR_ENOUGH * self.norm)
            for row, column in zip(*(x.tolist() for x in np.nonzero(close)), strict=True):
                text, item = int(text_of[a + row]), int(self.item_of[column])
                if best.get((text, item), (0, 0))[1] == 1:
                    continue
                if text not in words:
                    words[text] = words_of(texts[text].as_py())
                _, wanted, answer = self.items[item]
                share, first, last = overlap(wanted, words[text], int(start[a + row]), int(start[a + row]) + 2 * STEP)
                if share < with_answer:
                    continue
                has_answer = b" " + b" ".join(answer) + b" " in b" " + b" ".join(words[text][first:last]) + b" "
                if share >= alike or has_answer:
                    found = (float(cosine[row, column]), share, has_answer)
                    best[text, item] = max(best.get((text, item), found), found, key=lambda x: x[1])
        return ((text, self.items[item][0], *found) for (text, item), found in best.items())


def chance_copies(docs: DataFrame, items: list[list[bytes]]) -> list[float]:
    """How often each item would stand in the corpus if its words were strewn at random, each as often as it occurs."""
    keys = np.unique(_hashes(pa.array([w.decode() for x in items for w in x], pa.string()))[0])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, total = np.zeros(len(keys), np.int64), 0
        for batch in batches:
            for part in slices(batch, 0, 1 << 20):
                hashes, _ = _hashes(part.column(0))
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                times += np.bincount(at[keys[at] == hashes], minlength=len(keys))
                total += len(hashes)
        yield pa.record_batch([pa.array([-1, *range(len(keys))], pa.int64()), pa.array([total, *times.tolist()], pa.int64())], ["word", "n"])

    times = {r["word"]: r["n"] for r in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = max(1, times.get(-1, 0))
    share = lambda x: np.array([times.get(int(k), 0) for k in np.searchsorted(keys, _hashes(pa.array([b" ".join(x).decode()]))[0])]) / total
    return [float(total * share(x).prod()) for x in items]


def find_leaks(docs: DataFrame, benchmark: DataFrame, near: float = 0.4, alike: float = 0.6, with_answer: float = 0.5) -> DataFrame:
    """Find the benchmark items that documents contain, exactly or reworded.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``. A passage whose latent cosine to an item is at least ``near`` is a
    candidate. It is a leak when it holds ``alike`` of the item's words, in order
    within parts of the item, or ``with_answer`` of them and the item's answer
    word for word. Returns one row per document and item: ``doc_id``,
    ``item_id``, ``similarity``, ``overlap`` and ``has_answer``.

    An item that a document holds word for word is always a leak, with a
    ``similarity`` and ``overlap`` of 1. Items of less than ``PART`` words
    whose words would also meet by chance, such as "yes", say nothing about
    where a text comes from and match nothing.

    Null and empty texts and items match nothing. Rows that repeat an id report
    their leaks once. An empty benchmark or corpus gives an empty result.
    """
    schema = "doc_id long, item_id long, similarity double, overlap double, has_answer boolean"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    passages = F.greatest(F.ceil(F.size(F.split(F.coalesce("text", F.lit("")), r"\s+")) / STEP) - 1, F.lit(1))
    blocks = -(-(benchmark.agg(F.sum(passages)).first()[0] or 0) // PASSAGES)
    found = docs.sparkSession.createDataFrame([], schema)
    for first in range(0, blocks, SPACES):
        searches = []
        for block in range(first, min(blocks, first + SPACES)):
            own = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
            items = [(r["item_id"], words, answer_of(r["text"])) for r in own.collect() if (words := words_of(r["text"]))]
            if short := [words for _, words, _ in items if len(words) < PART]:
                common_ones = {tuple(x) for x, n in zip(short, chance_copies(docs, short), strict=True) if n > MOST_BY_CHANCE}
                items = [x for x in items if tuple(x[1]) not in common_ones]
            if items:
                searches.append(Search.of(own, items))
        if searches:
            found = found.union(_scan(docs, searches, (near, alike, with_answer), schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), F.max("overlap").alias("overlap"), F.max("has_answer").alias("has_answer"))


def _scan(docs: DataFrame, searches: list[Search], limits: tuple[float, float, float], schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(searches)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 1 << 20):
                words: dict[int, list[bytes]] = {}
                found = [x for one in shared.value for x in one.find(part.column(1), words, *limits)]
                text, *columns = list(zip(*found, strict=True)) or [[]] * 5
                yield pa.record_batch([part.column(0).take(pa.array(text, pa.int64())),
                                       *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.float64(), pa.float64(), pa.bool_()), strict=True))],
                                      ["doc_id", "item_id", "similarity", "overlap", "has_answer"])

    return docs.mapInArrow(search, schema)


def benchmark_decontamination(spark, root: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
