"""Corpus jobs against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import chat, components, context_tree, decontamination, line_dedup, mixing, phrases, simhash, substring_dedup, suffix_dedup, toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ñu", "ta") for b in ("ra", "sen", "tif", "ß", "", "vola")]
EMPTY = "doc_id long, text string, source string, kept_text string"


def _texts() -> list[tuple]:
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    shared, line = prose(60), "A shared line of the house"
    texts = [prose(80), f"{prose(20)} {shared} {prose(9)}", f"{prose(5)}\n{shared}\t{prose(30)}", "", None, " \n\t ", "x " * 300, "y" * 900,
             *(f"{prose(30)}\n{line}{' ' * k}\n{prose(9)}" for k in range(4)), prose(6000)]
    rows = [(k, t, f"s{k % 3}" if k % 5 else None, "clash") for k, t in enumerate(texts)]
    return [*rows, (20, rows[0][1], "s1", None), (20, rows[0][1], "s1", None), (None, "no id", None, None)]


ROWS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, EMPTY).cache()


def _sha(x: bytes | str) -> str:
    return hashlib.sha256(x.encode() if isinstance(x, str) else x).hexdigest()


def _uncovered(units: list, width: int, seen: Counter) -> list[bool]:
    keep = [True] * len(units)
    for j in range(len(units) - width + 1):
        if seen[tuple(units[j:j + width])] > 1:
            keep[j:j + width] = [False] * width
    return keep


@pytest.mark.parametrize(("drop", "units", "glue", "width"), [
    (substring_dedup.drop_repeated_words, lambda t: re.findall(rb"[^\x20\x09-\x0D]+", t.encode()), b" ", 35),
    (suffix_dedup.drop_repeated_bytes, lambda t: [bytes([x]) for x in t.encode()], b"", 200)])
def test_repeated_spans_go(docs, drop, units, glue, width):
    texts = [(r[0], units(r[1] or "")) for r in ROWS]
    seen = Counter(tuple(u[j:j + width]) for _, u in texts for j in range(len(u) - width + 1))
    want = sorted(((id, _sha(glue.join(u for u, k in zip(own, _uncovered(own, width, seen), strict=True) if k))) for id, own in texts), key=str)
    assert sorted(((r[0], r[1]) for r in drop(docs).select("doc.doc_id", "kept_sha256").collect()), key=str) == want


def test_shared_lines_stay_in_the_last_document(docs):
    found = {r[0]: r for r in line_dedup.drop_shared_lines(docs).select("doc.doc_id", "kept_text", "n_lines", "n_dropped").collect()}
    assert [found[k]["n_dropped"] for k in (8, 9, 10, 11, 3, 4)] == [1, 1, 1, 0, 0, 0]
    assert found[8]["kept_text"] == "\n".join(ROWS[8][1].split("\n")[::2]) and found[4]["n_lines"] == 1


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(6))]))
    links = simhash.links(spark.createDataFrame([(int(x), k) for k, x in enumerate(prints.view(np.int64))], "fingerprint long, doc_id long"), 3)
    found = {r["node"]: r["root"] for r in components.components(links).collect()}
    root = list(range(len(prints)))
    for _ in range(10):
        for a in range(len(prints)):
            near = np.flatnonzero(np.bitwise_count(prints ^ prints[a]) <= 3)
            low = min(root[k] for k in near)
            for k in near:
                root[k] = low
    assert [found.get(k, k) for k in range(len(prints))] == root


def test_near_duplicate_groups_of_odd_rows(docs):
    found = simhash.near_duplicates(docs).collect()
    groups = {r["doc_id"]: r["component_id"] for r in found}
    assert len(found) == len(ROWS) and groups[20] == 0 and groups[3] == groups[4] == groups[5] == 3


def test_mix_nears_its_targets(docs):
    rows = mixing.plan_mix(docs, shards=4).select("doc.source", "size", "source_size", "target", F.size("shards").alias("times")).collect()
    assert len(rows) == len(ROWS) and max(r["times"] for r in rows) <= 3
    assert math.isclose(sum({r["source"]: r["target"] for r in rows}.values()), sum(r["size"] for r in rows))
    assert mixing.targets(np.array([10, 100, 0]), np.array([5.0, 2.0, 1.0])).tolist() == [30.0, 80.0, 0.0]


def test_shards_grow_with_the_corpus(docs, monkeypatch):
    monkeypatch.setattr(mixing, "SHARDS", 2)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 1000)
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in ROWS)
    used = {r["mix_shard"] for r in mixing.mix_sources(docs).select("mix_shard").collect()}
    assert max(used) < -(-words // 1000) and len(used) > 2


def test_chats_of_several_layouts_read_back(spark):
    records = spark.createDataFrame([  # made-up turns that hold control strings
        (1, "say <|end|>\n", "&lt; </s>[INST]", None), (2, None, None, [("human", "a\nb"), ("gpt", "c")]), (3, None, None, None)],
        "conv_id long, prompt string, response string, conversations array<struct<from:string,value:string>>")
    rows = chat.format_chats(records, order=None).select("conv_id", chat.parse_chat(chat.formatted(F.col("pieces"))).alias("turns"), chat.loss_text(F.col("pieces")).alias("loss")).collect()
    assert {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in rows} == {
        1: ([("user", "say <|end|>\n"), ("assistant", "&lt; </s>[INST]")], "&lt; </s>[INST]"), 2: ([("user", "a\nb"), ("assistant", "c")], "c"), 3: ([], "")}


def test_chats_that_fill_several_layouts_keep_their_turns(spark):
    records = spark.createDataFrame([  # made-up turns
        (1, "ask", None, [("user", "a"), ("assistant", "b")], None), (2, "ask", "answer", None, "q"), (3, "ask", None, None, "q")],
        "conv_id long, prompt string, response string, messages array<struct<role:string,content:string>>, question string")
    rows = chat.format_chats(records, order=None).select("conv_id", chat.parse_chat(chat.formatted(F.col("pieces"))).alias("turns")).collect()
    assert {r[0]: [tuple(t) for t in r[1]] for r in rows} == {
        1: [("user", "a"), ("assistant", "b")], 2: [("user", "ask"), ("assistant", "answer")], 3: [("user", "ask"), ("assistant", "")]}


def test_context_tree_gives_probabilities(spark, docs):
    levels = context_tree.tree(spark.createDataFrame(
        [(int(k), n) for k, n in Counter(context_tree.grams([r[1] or "" for r in ROWS])[0].view(np.int64).tolist()).items()], "key long, n long"))
    context = int.from_bytes(b"ka lo", "big") << 8
    chances = context_tree.new_scores(spark.createDataFrame([(context + k,) for k in range(256)], "key long"), levels).collect()
    assert len(chances) == 256 and np.isclose(sum(10 ** r["score"] for r in chances), 1, atol=1e-4)
    found = context_tree.score_texts(docs, docs).collect()
    assert len(found) == len(ROWS) and all(r["score"] < 0 and r["n_known"] == r["n_tokens"] for r in found)


def test_scores_do_not_depend_on_what_tasks_hold(docs, monkeypatch):
    training = docs.filter("doc_id % 2 = 0")
    scores = lambda: sorted(((r["doc_id"] or -1, r["score"]) for r in context_tree.score_texts(docs, training).collect()))
    held = scores()
    monkeypatch.setattr(context_tree, "COMMON_KEYS", 50)
    assert np.allclose(held, scores(), rtol=1e-5)


def test_toxic_words_are_tagged():
    rng = random.Random(5)
    prose = lambda: [rng.choice(WORDS) for _ in range(40)]
    texts = [(" ".join([*prose(), *(["grumf" + rng.choice(WORDS)] if k % 2 else []), *prose()]), k % 2 == 1) for k in range(300)]
    field = toxicity.fit([t for t, _ in texts[:200]], [y for _, y in texts[:200]])
    scores, spans = toxicity._score([t for t, _ in texts[200:]] + ["", " "], field, toxicity._Scores(field.weights))
    assert [s >= 0.5 for s in scores.to_pylist()] == [y for _, y in texts[200:]] + [False, False]
    assert texts[201][0][spans[1][0]["start"].as_py():spans[1][0]["end"].as_py()].startswith("grumf")


def test_chains_go_on_from_sequence_to_sequence(monkeypatch):
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(WORDS, n)) for n in (700, 0, 1, 64, 65, 300, 8)]
    field = toxicity.Field(rng.normal(0, 1, toxicity.SLOTS), np.array([[2.0, -2], [-2, 2]]))
    monkeypatch.setattr(toxicity, "STEPS", 1000)
    whole = toxicity._score(texts, field, toxicity._Scores(field.weights))
    monkeypatch.setattr(toxicity, "STEPS", 64)
    parts = toxicity._score(texts, field, toxicity._Scores(field.weights))
    assert np.allclose(whole[0].to_numpy(), parts[0].to_numpy(), atol=1e-4) and whole[1] == parts[1] and len(whole[1][0]) > 1


def test_long_labelled_texts_teach_too(spark):
    rng = random.Random(7)
    rows = [(k, " ".join(rng.choice(WORDS) + (" grumf" if k % 2 and j % 9 == 0 else "") for j in range(300)), k % 2) for k in range(60)]  # made-up insult
    field = toxicity.fit_field(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), most_chars=500)
    assert [x >= 0.5 for x in toxicity._score(["ka grumf lo", "ka lo"], field, toxicity._Scores(field.weights))[0].to_pylist()] == [True, False]


def test_only_drawn_texts_are_shuffled(spark, capsys):
    docs = spark.range(40).selectExpr("id as doc_id", "repeat(cast(id as string), 9) as text")
    labels = spark.range(30).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sample = toxicity.labelled_sample(docs.union(docs), labels, most_docs=20, most_chars=12)
        rows = sample.collect()
        sample.explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(r["doc_id"] for r in rows) == sorted({r["doc_id"] for r in rows}) and {r["toxic"] == r["doc_id"] % 2 for r in rows} == {True}
    assert len(rows) >= 20 and all(r["text"] in str(r["doc_id"]) * 9 and len(r["text"]) <= 12 for r in rows)
    joined = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(doc_id#\d+L, \d+\)", capsys.readouterr().out)
    assert joined and not any("text" in columns for columns in joined)


def test_driver_holds_no_labelled_texts(spark):
    docs = spark.range(600).selectExpr("id as doc_id", "repeat(if(id % 2 = 1, 'ka grumf lo ', 'ka lo '), 300) || id as text")  # made-up insult
    tracemalloc.start()
    field = toxicity.fit_field(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic"))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 10e6
    assert [x >= 0.5 for x in toxicity._score(["ka grumf lo", "ka lo"], field, toxicity._Scores(field.weights))[0].to_pylist()] == [True, False]


def test_leaks_are_found_exact_and_reworded(spark):
    rng = random.Random(8)
    prose = lambda n: [f"{rng.choice(WORDS)}{rng.choice(WORDS)}" for _ in range(n)]
    items = [prose(30) for _ in range(5)]
    reworded = [w if k % 8 else "other" for k, w in enumerate(items[1])]
    docs = [(0, " ".join(prose(70) + items[0] + prose(50))), (1, " ".join(prose(10) + reworded)), (2, " ".join(prose(500))), (3, None), (4, "")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([*((k, " ".join(x)) for k, x in enumerate(items)), (9, None)], "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(0, 0), (1, 1)]


def test_an_item_in_a_third_of_the_documents_is_found(spark):
    rng = random.Random(4)
    prose = lambda n: [f"{rng.choice(WORDS)}{rng.choice(WORDS)}{rng.choice(WORDS)}" for _ in range(n)]
    items = [prose(30) for _ in range(20)]
    reworded = lambda: [w if k not in other else "other" for other in [rng.sample(range(30), 3)] for k, w in enumerate(items[0])]
    docs = [(k, " ".join(prose(20) + ([] if k % 3 else items[0] if k % 2 else reworded()) + prose(20))) for k in range(3000)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(k, 0) for k in range(0, 3000, 3)]


def test_a_short_copy_inside_another_item_is_found(spark):
    rng = random.Random(6)
    words = rng.sample([a + b + c for a in WORDS for b in WORDS for c in ("", "ri") if len(a + b + c) > 3], 880)
    items = [words[k * 44:k * 44 + 40] for k in range(20)] + [words[k * 44 + 40:k * 44 + 44] for k in range(20)]
    docs = [(k, " ".join(items[k][:20] + items[20 + k] + items[k][20:])) for k in range(20)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string"))
    assert {(k, 20 + k) for k in range(20)} <= {(r["doc_id"], r["item_id"]) for r in found.collect()}


def test_heavily_reworded_and_reordered_items_are_found(spark):
    rng = random.Random(9)
    prose = lambda n: [f"{rng.choice(WORDS)}{rng.choice(WORDS)}" for _ in range(n)]
    items = [prose(rng.randint(15, 60)) for _ in range(100)]
    reworded = [[w if rng.random() > 0.2 else prose(1)[0] for w in x] for x in items]
    swapped = [x[len(x) // 2:] + x[:len(x) // 2] for x in items]
    docs = [(k, " ".join(prose(100) + x + prose(100))) for k, x in enumerate(reworded + swapped)] + [(k, " ".join(prose(200))) for k in range(200, 400)]
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")).collect()}
    right = {(k, k % 100) for k in range(200)}
    assert len(found & {(k, k) for k in range(100)}) >= 90 and len(found & {(100 + k, k) for k in range(100)}) >= 90 and len(found - right) <= 2


def test_short_items_match_only_where_their_words_are_rare(spark):
    rng = random.Random(10)
    docs = [(k, " ".join(rng.choice(WORDS) for _ in range(200)) + (" yes" if k % 2 else "") + (" zeppelin over vladivostok" if k == 7 else "")) for k in range(50)]
    items = [(0, "Yes."), (1, f"{WORDS[0]} {WORDS[1]}"), (2, "Zeppelin over Vladivostok!")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(7, 2)]


def test_benchmarks_of_many_latent_spaces_are_searched_whole(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASSAGES", 4)
    monkeypatch.setattr(decontamination, "SPACES", 2)
    rng = random.Random(11)
    items = [(k, " ".join(f"{rng.choice(WORDS)}{rng.choice(WORDS)}{k}" for _ in range(30))) for k in range(20)]
    found = decontamination.find_leaks(spark.createDataFrame(items, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(k, k) for k in range(20)]


def test_phrase_fingerprints_tell_edits_from_others():
    a, b = " ".join(random.Random(1).choices(WORDS, k=300)), " ".join(random.Random(2).choices([w + "q" for w in WORDS], k=300))
    one, edited, other, empty = (phrases.fingerprint(x) for x in (a, a[:-200] + b[:200], b, None))
    near = phrases.alike([one, one, one, empty], [one, edited, other, phrases.fingerprint("")])
    assert near[0] == near[3] == 1 and near[1] > 0.5 > near[2]


@pytest.mark.parametrize("job", [substring_dedup.drop_repeated_words, suffix_dedup.drop_repeated_bytes, line_dedup.drop_shared_lines, simhash.near_duplicates,
                                 mixing.plan_mix, lambda d: context_tree.score_texts(d, d), lambda d: decontamination.find_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text")),
                                 lambda d: toxicity.score_toxicity(d, toxicity.fit([], []))])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], EMPTY)).count() == 0
