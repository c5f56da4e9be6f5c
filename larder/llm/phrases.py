"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into the phrases that an LZ78 compressor would add to its
dictionary. Texts that compress well together share phrases, so the overlap of
two phrase sets estimates how alike the texts are. A fingerprint holds the
least phrase hash in each of ``BINS`` parts of the hash range.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

WORD = re.compile(r"\s*\S{1,16}|\s+")
#: Parts of the hash range; a power of two. The likeness of two texts is off by about 0.06.
BINS = 64
#: Hexadecimal digits of one part, and what stands for a part without phrases.
DIGITS = 8
NONE = "f" * DIGITS


def parse(text: str) -> list[str]:
    """The phrases of an LZ78 parse in order: each is the shortest run of words not met before.

    Words keep the white space before them, and long ones count as several, so
    that texts without spaces have phrases too.
    """
    seen: dict[str, None] = {}
    phrase = ""
    for word in WORD.findall(text):
        phrase += word
        if phrase not in seen:
            seen[phrase] = None
            phrase = ""
    return list(seen)


def summary(found: list[str]) -> str:
    """The fingerprint of a text's phrases. Texts without phrases (empty ones) have one of their own."""
    hashes = np.sort(np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)))
    part = (hashes >> np.uint64(64 - (BINS - 1).bit_length())).astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    least = np.full(BINS, 0xFFFFFFFF, ">u4")
    least[part[first]] = np.minimum((hashes[first] >> np.uint64(16)) & np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFE))
    return least.tobytes().hex()


def fingerprint(text: str | None) -> str:
    """The fingerprint of one text; null counts as empty."""
    return summary(parse(text or ""))


def fingerprint_texts(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints, in place and order of the rows.

    ``texts`` names the text columns and what their fingerprints are called.
    All other columns stay, whatever they are called.
    """
    others = [c for c in rows.columns if c not in texts]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [pa.array([fingerprint(x.as_py()) for x in batch.column(c)], pa.string()) for c in texts]
            yield pa.record_batch([*(batch.column(c) for c in others), *prints], [*others, *texts.values()])

    return rows.select(*others, *texts).mapInArrow(scan, StructType([*(rows.schema[c] for c in others), *(StructField(c, StringType()) for c in texts.values())]))


def alike(a: list[str], b: list[str]) -> np.ndarray:
    """For pairs of fingerprints, the share of parts with equal phrases among those where either has any."""
    one, two = (np.frombuffer("".join(x).encode(), f"S{DIGITS}").reshape(-1, BINS) for x in (a, b))
    used = (one != NONE.encode()) | (two != NONE.encode())
    total = used.sum(axis=1)
    return np.where(total, ((one == two) & used).sum(axis=1) / np.maximum(total, 1), 1.0)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprinted texts are, from 0 to 1. Two empty texts are alike."""

    @F.pandas_udf("double")
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(alike(x.tolist(), y.tolist()), dtype="float64")

    return compare(a, b)
