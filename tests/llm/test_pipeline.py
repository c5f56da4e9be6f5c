"""Each stage of the corpus pipeline on made-up documents with odd rows among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ñu", "ta") for b in ("ra", "sen", "tif", "vola", "bo")]
SHARED = "A shared line of the house"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder, rng = tmp_path_factory.mktemp("corpus"), random.Random(5)
    texts = {k: _prose(rng, 60) for k in range(120)}
    item = _prose(rng, 30)
    texts |= {k: texts[k] + " grumfle hurgh" for k in range(0, 40)}  # made-up insults
    texts |= {k: f"{texts[k]}\n{SHARED}\n{k}" for k in range(50, 54)} | {60: texts[61], 70: f"{texts[70]} {item}", 80: None, 81: ""}
    rows = [(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in texts.items()] + [(None, f"{_prose(rng, 9)} {item}", None, None, None), (90, _prose(rng, 50), "en", "s1", None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 40)) for k in range(120)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, item), (1, _prose(rng, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def _kept(spark, root, stage):
    return stage(spark, spark.read.parquet(f"{root}/documents.parquet"), root)


def test_each_stage_drops_what_it_is_for(spark, root):
    everything = [*range(120), 90, None]
    ids = lambda stage: sorted((r["doc_id"] for r in _kept(spark, root, stage).collect()), key=str)
    without = lambda *gone: sorted((k for k in everything if k not in gone), key=str)
    assert ids(corpus_pipeline.drop_toxic) == without(*range(40))
    lines = {r["doc_id"]: r["text"] for r in _kept(spark, root, corpus_pipeline.drop_lines).collect()}
    assert [SHARED in (lines[k] or "") for k in range(50, 54)] == [False, False, False, True]
    near = ids(corpus_pipeline.drop_near_duplicates)
    assert 61 not in near and 81 not in near and {60, 80, 90, None} <= set(near) and near.count(90) == 2
    assert ids(corpus_pipeline.drop_leaks) == without(70, None)
    mixed = _kept(spark, root, corpus_pipeline.mix)
    assert not mixed.isEmpty()


def test_stages_run_in_turn(spark, root):
    found = corpus_pipeline.run(spark, root).collect()
    kept = {r["doc_id"] for r in found}
    assert kept and not kept & {*range(40), 61, 70}
