"""Toxic spans and document scores from a linear-chain conditional random field.

Documents carry labels, words do not. Words of toxic documents are therefore
labelled first: a word is toxic when one of its features (the word, or its
first letters) occurs almost only in toxic documents, and in many of them. The
field learns from those labels, in sequences of ``STEPS`` words. Scoring runs
forward-backward over every whole text, its sequences joined; words with a high
marginal form the toxic spans, and the spans give the document's score.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.repeats import beside, identified

#: Words of one sequence. Longer texts are several sequences.
STEPS = 64
#: Slots of hashed features; the last one is the bias.
SLOTS = 1 << 18
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Punctuation that is not part of a word.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"


def features(word: str) -> list[int]:
    """Feature slots of a lower-case word: the word, its first 4 and 5 letters, and the bias."""
    word = word.strip(MARKS) or word
    return [*(zlib.crc32(f"{n}:{word[:n] if n else word}".encode()) % (SLOTS - 1) for n in (0, 4, 5)), SLOTS - 1]


def sequences(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's words go in a table of sequences, and how many sequences there are."""
    rows = -(-lengths // STEPS)
    first = np.cumsum(rows) - rows
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(first, lengths) * STEPS + inside, int(rows.sum())


@dataclass
class Field:
    """Weights of the features for the toxic state, and the log weights of steps between the states."""

    weights: np.ndarray
    steps: np.ndarray

    def _messages(self, odds: np.ndarray, step: np.ndarray, used: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the words before and after each word say of its state, given what stands before and after the sequences."""
        n, length = odds.shape
        forward, backward = np.empty((length, n, 2), np.float32), np.empty((length, n, 2), np.float32)
        now, backward[-1] = first.copy(), last
        for t in range(length):
            now = now @ step if t else now
            now[:, 1] *= odds[:, t]
            now /= now.sum(axis=1, keepdims=True)
            forward[t] = now
        for t in range(length - 2, -1, -1):
            after = backward[t + 1].copy()
            after[:, 1] *= odds[:, t + 1]
            after = after @ step.T
            after /= after.sum(axis=1, keepdims=True)
            backward[t] = np.where(used[:, t + 1, None], after, 1.0)
        return forward, backward

    def marginals(self, emission: np.ndarray, used: np.ndarray, follows: np.ndarray | None = None, pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """For sequences of word scores, how likely each word is toxic and, if asked, the expected steps between states.

        ``follows`` marks sequences that continue the one before them. Their
        chains are joined by what a first pass finds at the cuts.
        """
        odds = np.exp(np.clip(emission, -30, 30)).astype(np.float32)
        step = np.exp(self.steps).astype(np.float32)
        first, last = np.ones((2, len(odds), 2), np.float32)
        if follows is not None and (later := np.flatnonzero(follows[1:]) + 1).size:
            forward, backward = self._messages(odds, step, used, first, last)
            after = backward[0, later]
            after[:, 1] *= odds[later, 0]
            first[later], last[later - 1] = forward[-1, later - 1] @ step, after @ step.T
        forward, backward = self._messages(odds, step, used, first, last)
        both = forward * backward
        toxic = (both[..., 1] / both.sum(axis=2)).T
        if not pairs:
            return toxic, None
        after = backward[1:].copy()
        after[..., 1] *= odds.T[1:]
        joint = forward[:-1, :, :, None] * step * after[:, :, None, :]
        return toxic, (joint / joint.sum(axis=(2, 3), keepdims=True) * used.T[1:, :, None, None]).sum(axis=(0, 1))


def word_labels(texts: list[tuple[str, ...]], toxic: list[bool], slots: dict[str, list[int]], share: float = 0.02) -> list[set[str] | None]:
    """The words of each toxic text that explain its label best; none in clean texts.

    A feature counts as evidence when at least ``share`` of the toxic texts (and
    three) have it and almost no clean one. A toxic text without any evidence
    gives None: nothing can be learnt from its words.
    """
    counts = {True: Counter(), False: Counter()}
    for words, label in zip(texts, toxic, strict=True):
        counts[label].update({s for w in words for s in slots[w][:-1]})
    rate, least = max(1, toxic.count(False)) / max(1, toxic.count(True)), max(3, share * toxic.count(True))
    support = {s: n for s, n in counts[True].items() if n >= least and counts[False][s] <= 0.02 * n * rate}
    found: list[set[str] | None] = []
    for words, label in zip(texts, toxic, strict=True):
        evidence = {w: n for w in words if (n := max(support.get(s, 0) for s in slots[w]))} if label else {}
        found.append({w for w, n in evidence.items() if 10 * n >= max(evidence.values())} if evidence or not label else None)
    return found


def fit(texts: Iterable[str], toxic: Iterable[bool], rounds: int = 18, rate: float = 0.5) -> Field:
    """Fit a field to labelled texts by gradient steps on its likelihood."""
    field = Field(np.zeros(SLOTS), np.zeros((2, 2)))
    # Every word is held once, however often it occurs.
    known: dict[str, str] = {}
    rows = [(words, bool(label)) for text, label in dict(zip(texts, toxic, strict=True)).items() if (words := [known.setdefault(w, w) for w in text.lower().split()])]
    if not rows:
        return field
    slot_of = {w: features(w) for w in set().union(*(x for x, _ in rows))}
    told = word_labels([tuple(set(x)) for x, _ in rows], [y for _, y in rows], slot_of)
    words = [x for (x, _), bad in zip(rows, told, strict=True) if bad is not None]
    if not words:
        return field
    wanted = np.array([w in bad for (x, _), bad in zip(rows, told, strict=True) if bad is not None for w in x])
    slots = np.array([slot_of[w] for text in words for w in text], np.int32)
    place, n = sequences(np.array([len(x) for x in words]))
    used, truth = np.zeros(n * STEPS, bool), np.zeros(n * STEPS, int)
    used[place], truth[place] = True, wanted
    used, truth = used.reshape(n, STEPS), truth.reshape(n, STEPS)
    seen = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & used[:, 1:]).sum() for b in (0, 1)] for a in (0, 1)])
    squares, step_squares = np.full(SLOTS, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        emission = np.zeros(n * STEPS)
        emission[place] = sum(field.weights[slots[:, k]] for k in range(slots.shape[1]))
        expected, pairs = np.zeros((n, STEPS)), np.zeros((2, 2))
        for a in range(0, n, 1 << 12):
            b = a + (1 << 12)
            expected[a:b], more = field.marginals(emission.reshape(n, STEPS)[a:b], used[a:b], pairs=True)
            pairs += more
        wrong = wanted - expected.ravel()[place]
        slope = sum(np.bincount(slots[:, k], wrong, SLOTS) for k in range(slots.shape[1])) - 0.01 * field.weights
        squares += slope ** 2
        field.weights += rate * slope / np.sqrt(squares)
        slope = seen - pairs
        step_squares += slope ** 2
        field.steps += rate * slope / np.sqrt(step_squares)
    return field


def labelled_sample(docs: DataFrame, labels: DataFrame | None = None, most_docs: int = 2000, most_chars: int = 20_000) -> DataFrame:
    """A bounded sample of ``docs`` (doc_id, text), with ``toxic``, to learn from.

    ``labels`` (doc_id, toxic) tells which are toxic; without it, ``docs`` has
    that column. Up to ``most_docs`` documents of either label are drawn by
    hash, and only their texts leave the tasks that read them. A text of more
    than ``most_chars`` characters gives a stretch of that length, at a place
    drawn by hash. Rows without a label or text are left out.
    """
    texts = docs.filter("text is not null").withColumn("place", F.xxhash64("doc_id", "text"))
    keys = texts.select("doc_id", "place", "toxic") if labels is None else texts.select("doc_id", "place").join(labels.select("doc_id", "toxic"), "doc_id")
    drawn = [keys.filter(F.col("toxic") == label).orderBy("place", "doc_id").limit(most_docs) for label in (0, 1)]
    stretch = F.substr("text", F.pmod(F.xxhash64("text"), F.length("text") - most_chars + 1).cast("int") + 1, F.lit(most_chars))
    # The rows drawn are few, whatever the corpus size.
    return (texts.select("doc_id", "place", F.when(F.length("text") > most_chars, stretch).otherwise(F.col("text")).alias("text"))
            .join(F.broadcast(drawn[0].union(drawn[1]).distinct()), ["doc_id", "place"]).dropDuplicates(["toxic", "place", "doc_id"]))


def fit_field(docs: DataFrame, labels: DataFrame | None = None, most_docs: int = 2000, most_chars: int = 20_000) -> Field:
    """Fit a field to the ``labelled_sample`` of ``docs``, in one task. Only the weights reach the driver."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
        field = fit(rows["text"].to_pylist(), rows["toxic"].to_pylist())
        yield pa.record_batch([[field.weights.tobytes()], [field.steps.tobytes()]], ["weights", "steps"])

    sample = labelled_sample(docs, labels, most_docs, most_chars).repartition(1).sortWithinPartitions("toxic", "place", "doc_id")
    found = sample.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(learn, "weights binary, steps binary").first()
    if found is None:
        return fit([], [])
    return Field(np.frombuffer(found["weights"]), np.frombuffer(found["steps"]).reshape(2, 2))


class _Scores(dict):
    """The score of each word, worked out when first met."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 1 << 20:
            self.clear()
        self[word] = score = float(self.weights[features(word)].sum())
        return score


def score_toxicity(docs: DataFrame, field: Field) -> DataFrame:
    """Tag toxic spans and score every whole text.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row:
    ``doc`` (the other input columns), ``text``, ``score`` from 0 to 1 and
    ``spans``, the (start, end) characters of runs of words that are likelier
    toxic than not. The score is the chance that at least one span is toxic, or
    below one half the greatest chance of any word. Null, empty and blank texts
    score 0 and have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast((field.weights.astype(np.float32), field.steps))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, steps = shared.value
        model, scores = Field(weights, steps), _Scores(weights)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.record_batch([*part.columns, *_score(part.column("text").to_pylist(), model, scores)], ["doc", "text", "score", "spans"])

    return identified(docs).select("doc", "text").mapInArrow(scan, beside(identified(docs), "text string, score double, spans array<struct<start:int,end:int>>"))


def _score(texts: list[str], model: Field, scores: _Scores) -> tuple[pa.Array, pa.Array]:
    words = [WORD.findall(t.lower()) for t in texts]
    lengths = np.array([len(w) for w in words])
    place, n = sequences(lengths)
    emission, used = np.zeros(n * STEPS), np.zeros(n * STEPS, bool)
    emission[place] = np.fromiter((scores[w] for text in words for w in text), float, int(lengths.sum()))
    used[place] = True
    emission, used = emission.reshape(n, STEPS), used.reshape(n, STEPS)
    rows = -(-lengths // STEPS)
    follows = np.ones(n, bool)
    follows[(np.cumsum(rows) - rows)[rows > 0]] = False
    toxic = np.empty((n, STEPS))
    for a in range(0, n, 1 << 12):
        # With a neighbour on either side, so that chains go on from block to block.
        before, b = max(0, a - 1), a + (1 << 12)
        toxic[a:b] = model.marginals(emission[before:b + 1], used[before:b + 1], follows[before:b + 1])[0][a - before:b - before]
    toxic, ends = toxic.ravel()[place], np.cumsum(lengths)
    result, spans = [], []
    for text, end, size in zip(texts, ends.tolist(), lengths.tolist(), strict=True):
        chance = toxic[end - size:end]
        most, found = float(chance.max(initial=0)), []
        if most >= 0.5:
            clean = 1.0
            places = [m.span() for m in WORD.finditer(text)]
            hit = np.flatnonzero(chance >= 0.5)
            for run in np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1):
                found.append({"start": places[run[0]][0], "end": places[run[-1]][1]})
                clean *= 1 - float(chance[run].max())
            most = 1 - clean
        result.append(min(1.0, most))
        spans.append(found)
    return pa.array(result, pa.float64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def toxicity(spark, root: str) -> DataFrame:
    """A toxicity score for each document, learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = lambda id: F.crc32(id.cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic").filter(~held_out(F.col("doc_id")))
    found = score_toxicity(docs, fit_field(docs, labels))
    id = F.col("doc.doc_id")
    return found.select(id.alias("doc_id"), F.coalesce(held_out(id), F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
