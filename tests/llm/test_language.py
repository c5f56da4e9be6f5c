"""Language models against a plain version, and languages told on held-out texts. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from larder.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "ta", "ré", "sen"], "bb": ["ko", "la", "mu", "ti", "ßa", "ner"], "cc": ["да", "ле", "мо", "ту", "ка"]}


def _prose(lang: str, rng: random.Random, n: int) -> str:
    return ", ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))).title() for _ in range(n))


def _plain_chance(seen: list[tuple], gram: tuple) -> float:
    """Kneser-Ney with dictionaries; ``seen`` holds every gram that occurs, as letters."""
    tables, chance = [Counter(seen)], 2.0 ** -language.LETTER_BITS
    while len(next(iter(tables[0]))) > 1:
        tables.insert(0, Counter(x[1:] for x in tables[0]))
    for table in tables:
        own = gram[-len(next(iter(table))):]
        once, twice = (sum(v == k for v in table.values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        beside = [v for x, v in table.items() if x[:-1] == own[:-1]]
        if beside:
            chance = max(0, table[own] - discount) / sum(beside) + discount * len(beside) / sum(beside) * chance
    return chance


def _letters(keys: np.ndarray) -> list[tuple]:
    return [tuple(int(k) >> language.LETTER_BITS * back & 4095 for back in range(language.ORDER - 1, -1, -1)) for k in keys]


def test_chances_equal_the_plain_version():
    rng = random.Random(1)
    keys, bounds = language.grams([_prose("aa", rng, 30), "", _prose("bb", rng, 20)])
    assert bounds[1] == bounds[2] and _letters(keys[:2])[1][:3] == (0, 0, 0)
    levels = language.learn(*np.unique(keys, return_counts=True))
    asked = np.unique(np.concatenate([keys[:40], language.grams(["kalozz", "Ω x", "ßatiré"])[0]]))
    want = [_plain_chance(_letters(keys), x) for x in _letters(asked)]
    assert np.allclose(np.exp2(language.log_chances(levels, asked)), want, rtol=1e-4)


def test_chances_of_all_letters_add_up_to_one():
    levels = language.learn(*np.unique(language.grams([_prose("aa", random.Random(2), 50)])[0], return_counts=True))
    for context in ("kal", "zzz", "", "ré"):
        before = language.grams([context + "a"])[0][-1] & np.uint64(~4095 & (1 << 64) - 1)
        assert np.isclose(np.exp2(language.log_chances(levels, before + np.arange(4096, dtype=np.uint64)).astype(float)).sum(), 1, atol=1e-3)


@pytest.fixture(scope="module")
def recogniser(spark):
    rng = random.Random(3)
    rows = [(lang, _prose(lang, rng, rng.randrange(1, 60))) for lang in SYLLABLES for _ in range(150)]
    return language.fit(spark.createDataFrame([*rows, (None, "no label"), ("aa", None), ("dd", "")], "lang string, text string"))


def test_held_out_texts_get_their_language(spark, recogniser):
    rng = random.Random(4)
    rows = [(k, _prose(lang, rng, 6), lang, "clash") for k, lang in enumerate([*SYLLABLES] * 40)]
    odd = [(200, None, None, None), (201, "", None, None), (202, " 12 +\n", None, None), (None, rows[0][1], None, None), (0, rows[0][1], None, None), (203, "qxw zqjx wvq " * 30, None, None)]
    found = language.tell_languages(spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string, score string"), recogniser).collect()
    told = {r["doc_id"]: r for r in found}
    assert len(found) == len(rows) + len(odd) and told[None]["lang_pred"] == "aa"
    assert [told[k][1:3] for k in (200, 201, 202)] == [("und", 0.0)] * 3
    assert sum(told[k]["lang_pred"] == lang for k, _, lang, _ in rows) >= 118
    assert all(0 <= r["score"] <= 1 for r in found) and told[203]["rejected"] and sum(told[r[0]]["rejected"] for r in rows) <= 6


def test_nothing_learnt_and_nothing_asked(spark, recogniser):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.tell_languages(empty, recogniser).count() == 0
    some = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    assert [tuple(r)[:3] for r in language.tell_languages(some, language.fit(empty)).collect()] == [(1, "und", 0.0)]
