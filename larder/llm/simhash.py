"""Near-duplicate documents by SimHash fingerprints, found through a covering code.

Two fingerprints within ``max_bits`` bits agree up to one bit on at least one
of ``max_bits // 2 + 1`` blocks. Each block is covered by the words of a
Hamming code, the anchors: every value lies within one bit of an anchor, so two
values one bit apart are both within two bits of some anchor. A fingerprint is
therefore sent to all anchors within two bits, and compared there only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import components
from larder.llm.repeats import staged

#: Seed of the shingle hash.
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; zero when it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in parts), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big", signed=True)


def anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors near each fingerprint: places in ``prints`` and anchor keys."""
    blocks = max_bits // 2 + 1
    bits = 64 // blocks
    length = (1 << (bits + 1).bit_length() - 1) - 1  # of the longest Hamming code that fits
    which, keys = [], []
    for block in range(blocks):
        value = (prints >> np.uint64(block * bits)) & np.uint64((1 << length) - 1)
        wrong = np.zeros(len(prints), np.int64)
        for check in range(length.bit_length()):
            mask = np.uint64(sum(1 << i - 1 for i in range(1, length + 1) if i >> check & 1))
            wrong |= (np.bitwise_count(value & mask).astype(np.int64) & 1) << check
        flip = lambda place: np.where(place > 0, np.uint64(1) << np.maximum(place - 1, 0).astype(np.uint64), np.uint64(0))
        tag = np.uint64(block) << np.uint64(length) if length < 63 else np.uint64(0)
        which.append(np.arange(len(prints)))
        keys.append((value ^ flip(wrong)) | tag)
        for first in range(1, length + 1):
            some = np.flatnonzero((wrong > 0) & ((wrong ^ first) > first))  # each pair of places once
            which.append(some)
            keys.append((value[some] ^ flip(np.full(len(some), first)) ^ flip(wrong[some] ^ first)) | tag)
    return np.concatenate(which), np.concatenate(keys)


def _tree(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected within one anchor's fingerprints; fewer than there are fingerprints."""
    left, open_ = np.arange(len(prints)), []
    while len(left):
        if not open_:
            open_, left = [left[0]], left[1:]
        at = open_.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
        if near.any():
            yield np.full(int(near.sum()), at), left[near]
            open_.extend(left[near])
            left = left[~near]


def _linked(rows: pa.Table, max_bits: int) -> pa.RecordBatch:
    anchor, prints, nodes = (rows.column(x).to_numpy() for x in ("anchor", "fingerprint", "doc_id"))
    prints = prints.view(np.uint64)
    edge = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1], [True]]))
    size = np.diff(edge)
    two = edge[:-1][size == 2]
    two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
    a, b = [two], [two + 1]
    for start, n in zip(edge[:-1][size > 2].tolist(), size[size > 2].tolist(), strict=True):
        for x, y in _tree(prints[start:start + n], max_bits):
            a.append(x + start)
            b.append(y + start)
    return pa.record_batch([pa.array(nodes[np.concatenate(a)]), pa.array(nodes[np.concatenate(b)])], ["a", "b"])


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of ``doc_id`` that connect all distinct fingerprints within ``max_bits`` bits of each other.

    An anchor's fingerprints are linked as a tree, so their number never squares.
    """

    def spread(batches):
        for batch in batches:
            which, keys = anchors(batch.column("fingerprint").to_numpy().view(np.uint64), max_bits)
            yield pa.record_batch([pa.array(keys.view(np.int64)), *(c.take(pa.array(which)) for c in batch.columns)], ["anchor", "fingerprint", "doc_id"])

    def compare(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([*(held.to_batches() if held else []), batch])
            anchor = rows.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0  # the last anchor may go on
            if whole:
                yield _linked(rows.slice(0, whole), max_bits)
            held = rows.slice(whole)
        if held:
            yield _linked(held, max_bits)

    return (prints.select("fingerprint", "doc_id").mapInArrow(spread, "anchor long, fingerprint long, doc_id long")
            .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``max_bits`` bits.

    ``docs`` needs ``doc_id`` and ``text``. Texts are compared with A to Z in
    lower case, as shingles of ``shingle`` words (a shorter text is one
    shingle). Returns ``doc_id``, ``fingerprint`` (a long) and
    ``component_id``, the least doc_id of the group, one row per input row.

    Null, empty and blank texts have fingerprint zero and are linked like any
    other. Rows without an id join the group of their fingerprint but name
    none: their component_id is null if no document with an id is near.
    """

    def scan(batches):
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array([fingerprint(x.as_py(), shingle) for x in batch.column("text")], pa.int64())],
                                  ["doc_id", "fingerprint"])

    prints = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, "doc_id long, fingerprint long"))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = components(links(distinct.filter("first is not null").withColumnRenamed("first", "doc_id"), max_bits))
    groups = staged(distinct.join(found, F.col("first") == F.col("node"), "left").select("fingerprint", F.coalesce("root", "first").alias("component_id")))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_near_dedup(spark, root: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the least document id of its near-duplicate group."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
