"""Importance resampling against a plain loop, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from larder.llm import resampling

WORDS = ["Ka", "lo", "MI", "ñu", "É7", "ta", "ra-sen", "tif.", "ß"]
BUCKETS = 50


def _texts() -> list[tuple]:
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choices(WORDS, weights=[k % 5 + 1, *[2] * 8], k=rng.randrange(60)))) for k in range(400)]
    return [*rows, (7, rows[7][1]), (7, rows[7][1]), (500, None), (501, ""), (502, " .\n"), (None, "no id " * 20)]


def _features(text: str | None, longest: int) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def _plain(docs: list[tuple], target: list[str], longest: int) -> list[tuple]:
    bucket = lambda x: crc32(x.encode()) % BUCKETS
    s, t = (Counter(bucket(x) for text in texts for x in _features(text, longest)) for texts in ([d[1] for d in docs], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS)))) for b in range(BUCKETS)]
    rows = []
    for id, text in docs:
        found = _features(text, longest)
        weight = sum(gain[bucket(x)] for x in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if id is None else id}".encode()).hexdigest()[:8], 16)
        rows.append((id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(_features(text, 1))))
    fit = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = fit[:30 * len(fit) // 100]
    return sorted([(*r[:4], k) for k, r in enumerate(drawn, 1)] + [(*r[:4], None) for r in rows if r not in drawn or r in fit[len(drawn):]], key=str)


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_a_plain_loop(spark, longest):
    docs, target = _texts(), ["ka ka lo", "Ka tif", None]
    frame = spark.createDataFrame([(*d, "clash", 1.5) for d in docs], "doc_id long, text string, score string, rank double").repartition(5)
    found = resampling.resample(frame, spark.createDataFrame([(x,) for x in target], "text string"), percent=30, longest=longest, buckets=BUCKETS)
    got = found.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted((tuple(r) for r in got), key=str) == _plain(docs, target, longest)


def test_equal_scores_are_cut_by_id(spark):
    rows = spark.createDataFrame([(-(k % 3), k // 2, k) for k in range(300)], "loss long, tie long, row long")
    order = sorted((-(k % 3), k // 2, k) for k in range(300))
    for wanted in (0, 1, 37, 100, 151, 299, 300):
        assert sorted(tuple(r) for r in rows.filter(resampling.highest(rows, wanted)).collect()) == order[:wanted]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).count() == 0
    some = spark.createDataFrame([(1, "one two " * 20)], empty.schema)
    assert [tuple(r)[3:] for r in resampling.resample(some, empty, percent=100).select("doc_id", "n_words", "n_features", "rank").collect()] == [(1,)]
