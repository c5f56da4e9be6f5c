"""Removal of long byte strings that a corpus holds more than once, by suffix sorting.

A string repeats when the suffix it starts has a neighbour in suffix order
that shares at least its length. Suffixes are ordered in two steps, as in
deep-shallow sorting: a multikey quicksort orders them by their first bytes,
and blind tries order the groups that still agree there. Suffixes whose whole
surroundings recur are settled by a join beforehand and are not sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.repeats import beside, covered, identified, repeated_spans, with_spans

#: Bytes of the k-mer that anchors a path.
ANCHOR_BYTES = 64
#: Bytes by which the quicksort orders suffixes before tries take over.
SHALLOW = 32
#: Suffixes sorted at once; larger groups are sorted in several passes by first bytes.
SORTED_AT_ONCE = 1 << 21


def _eights(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number that orders like them."""
    out = np.concatenate([raw, np.zeros(7, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        out = (out[:-step] << np.uint64(8 * step)) | out[step:]
    return out


def _groups(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by group and key; number the new groups and leave out those of one member."""
    order = np.lexsort((key, group))
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = (group[order][1:] != group[order][:-1]) | (key[order][1:] != key[order][:-1])
    many = ~(new[:-1] & new[1:])
    return order[many], (np.cumsum(new[:-1]) - 1)[many]


def repeated_suffixes(raw: np.ndarray, start: np.ndarray, group: np.ndarray, width: int) -> np.ndarray:
    """Which suffixes share their first ``width`` bytes with another one of their group."""
    eights = _eights(raw)
    masks = [np.uint64((1 << 64) - (1 << 8 * max(0, 8 - (width - d)))) for d in range(0, width, 8)]
    alive, depth = np.arange(len(start)), 0
    while depth < min(SHALLOW, width) and len(alive):
        order, group = _groups(group, eights[start[alive] + depth] & masks[depth // 8])
        alive, depth = alive[order], depth + 8
    # A trie's node is the place where members leave its leader; the bytes between are not looked at again.
    while depth < width and len(alive):
        at = start[alive] + depth
        key = eights[at] & masks[depth // 8]
        first = np.ones(len(alive), bool)
        first[1:] = group[1:] != group[:-1]
        leader = np.maximum.accumulate(np.where(first, np.arange(len(alive)), 0))
        stays = key == key[leader]
        if stays.all():
            depth += 8
            continue
        left, branch = _groups(group[~stays], key[~stays])
        followers = np.bincount(leader[stays], minlength=len(alive))
        keep = stays & (followers[leader] > 1)
        branch = branch + (group[-1] + 1)
        alive, group = np.concatenate([alive[keep], alive[~stays][left]]), np.concatenate([group[keep], branch])
        depth += 8
    out = np.zeros(len(start), bool)
    out[alive] = True
    return out


def _runs(rows: pa.Table, width: int) -> pa.RecordBatch:
    """The shared windows of complete groups, as runs of paths that occur once."""
    content = rows.column("content").combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(content.buffers()[1], np.int64)[content.offset:content.offset + len(content) + 1]
    raw = np.frombuffer(content.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    n = np.diff(offsets) - width + 1
    begin = np.concatenate([[0], np.cumsum(n)])
    row = np.repeat(np.arange(len(n)), n)
    start = np.arange(begin[-1]) - begin[row] + (offsets[:-1] - offsets[0])[row]
    anchor = rows.column("anchor").to_numpy()
    hit = np.zeros(len(start), bool)
    passes = -(-len(start) // SORTED_AT_ONCE)
    bucket = (_eights(raw)[start] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(passes)
    for k in range(passes):
        some = np.flatnonzero(bucket == k)
        hit[some] = repeated_suffixes(raw, start[some], anchor[row[some]], width)
    hit &= (rows.column("times").to_numpy() == 1)[row]
    edge = np.zeros(len(hit) + 1, bool)
    edge[1:-1] = row[1:] != row[:-1]
    first = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]])))
    last = np.flatnonzero(hit & (edge[1:] | ~np.concatenate([hit[1:], [False]])))
    of = pa.array(row[first])
    lo = rows.column("lo").to_numpy()[row[first]] + first - begin[row[first]]
    return pa.record_batch([rows.column("doc_id").combine_chunks().take(of), rows.column("row_key").combine_chunks().take(of),
                            pa.array(lo, pa.int64()), pa.array(last - first + 1, pa.int32())], ["doc_id", "row_key", "lo", "n"])


def shared_suffixes(branching: DataFrame, width: int) -> DataFrame:
    """Sort the suffixes of each anchor's branching paths and return those that recur."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.column("content").nbytes
            if size < SORTED_AT_ONCE * 4:
                continue
            rows = pa.Table.from_batches(held)
            anchor = rows.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))  # the last group may go on
            if whole:
                yield _runs(rows.slice(0, whole), width)
                rows = rows.slice(whole)
            held = rows.to_batches()
            size = sum(x.column("content").nbytes for x in held)
        if held:
            yield _runs(pa.Table.from_batches(held), width)

    return (branching.select("doc_id", "row_key", "lo", "anchor", "times", "content").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(sort, "doc_id long, row_key long, lo long, n int"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, total, removed, runs, digest = [], [], [], [], []
        for text, found in zip(batch.column("text"), batch.column("spans"), strict=True):
            raw = text.as_py().encode()
            gone = covered(found.as_py(), len(raw))
            left = raw if not gone.any() else np.frombuffer(raw, np.uint8)[~gone].tobytes()
            kept.append(left)
            total.append(len(raw))
            removed.append(int(gone.sum()))
            runs.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            digest.append(hashlib.sha256(left).hexdigest())
        yield pa.record_batch([batch.column("doc"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (total, removed, runs)), pa.array(digest, pa.string())],
                              ["doc", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def drop_repeated_bytes(docs: DataFrame, width: int = 200) -> DataFrame:
    """Remove every byte that a repeated string of ``width`` UTF-8 bytes covers.

    ``docs`` needs ``doc_id`` and ``text``. A string counts as repeated when it
    also starts anywhere else, in the same document too; no match crosses
    documents. Returns one row per input row: ``doc`` (the other input
    columns), ``kept`` (the bytes left; a cut may split a character),
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept_sha256``.

    A null or empty text, or one shorter than ``width``, stays whole. Rows that
    repeat an id and text remove each other's bytes. An empty table gives an
    empty result. ``width`` must exceed the anchor length of 64 bytes.
    """
    rows = identified(docs)
    found = repeated_spans(rows, "bytes", width, ANCHOR_BYTES, lambda paths: shared_suffixes(paths, width))
    return with_spans(rows, found).select("doc", "text", "spans").mapInArrow(
        _cut, beside(rows, "kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def suffix_dedup(spark, root: str) -> DataFrame:
    """What is left of each document once strings of 200 bytes that recur are gone."""
    return drop_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).select(
        F.col("doc.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")
