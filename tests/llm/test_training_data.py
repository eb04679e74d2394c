"""Training-data operators against brute force, exact round trips and held-out texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lexlog.llm import (
    chat_format,
    decontaminate,
    language_id,
    line_dedup,
    near_copies,
    neighbours,
    packing,
    quality,
    token_counts,
    toxicity,
)
from lexlog.llm.tables import fold

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "s", "ra", "lo", "mi")]
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and repeated ids, null, empty and very long texts, and a column named like a result."""
    rows = [(1, None), (2, ""), (3, "  \n\t "), (4, "one word"), (None, "no id"), (5, "same row"), (5, "same row"), (6, "x " * 50_000)]
    return spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, score string")


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_languages_are_told_apart(spark):
    kinds = {"aa": ("ka", "lo", "mu", "ne"), "bb": ("tri", "sch", "gen", "aup")}
    rng = random.Random(1)
    text = lambda k: " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(60))
    rows = [(i, text(k), k) for i, k in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language_id.learn_dictionaries(docs.filter("doc_id < 80"))
    found = language_id.identify(docs.filter("doc_id >= 80"), known).collect()
    assert all(r["lang_best"] == r["lang"] and 0.5 < r["score"] <= 1 for r in found)


def test_texts_without_letters_have_no_language(spark, odd_docs):
    found = language_id.identify(odd_docs, {"aa": b"some words"}).collect()
    assert len(found) == 8
    assert [r["lang_best"] for r in sorted(found, key=lambda r: r["doc_id"] or 99)[:3]] == ["und"] * 3
    assert language_id.identify(empty(spark), language_id.learn_dictionaries(empty(spark))).count() == 0


def test_shared_lines_are_dropped_like_brute_force(spark):
    rng = random.Random(2)
    pool = ["Menu ", "menu", "\tMENU", "Éa", "éa", "", " ", "own", "Footer"]
    rows = [(i, "\n".join(rng.choice([*pool, f"line {i} {k}"]) for k in range(rng.randint(0, 150)))) for i in range(40)] + [(99, None)]
    bare = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))
    holders: dict[str, set[int]] = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(bare(line), set()).add(i)
    stays = lambda line: not bare(line) or len(holders[bare(line)]) < 10
    expected = {i: [x for x in (t or "").split("\n") if stays(x)] for i, t in rows}
    found = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {i: "\n".join(x) for i, x in expected.items()}
    assert all(r["n_lines"] - r["n_dropped"] == len(expected[r["doc_id"]]) for r in found)


def test_line_dedup_keeps_odd_rows(spark, odd_docs):
    assert line_dedup.drop_shared_lines(odd_docs).count() == 8
    assert line_dedup.drop_shared_lines(empty(spark)).count() == 0


def test_one_of_many_copies_stays(spark):
    copied = "\n".join(" ".join(prose(i, 12)) for i in range(5)) + "\n\n"
    menu = " ".join(prose(50, 6))
    rows = [(i, copied, len(copied)) for i in range(12)] + [(i, f"{menu}\n{' '.join(prose(i, 30))}", 1) for i in range(20, 32)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    cut = corpus_pipeline.drop_shared_lines(spark, docs, "")
    kept = {r["doc_id"]: r for r in corpus_pipeline.drop_near_copies(spark, cut, "").collect()}
    assert set(kept) == {0, *range(20, 32)}
    assert (kept[0]["text"], kept[0]["n_chars"]) == (copied, len(copied))
    assert all(kept[i]["text"] == " ".join(prose(i, 30)) for i in range(20, 32))


def test_packing_is_whole_and_tight(spark, odd_docs):
    rows = [(i, " ".join(prose(i, 40 + 37 * i % 900))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    pieces = packing.tokenized_pieces(docs, path, capacity=512).cache()
    tokenizer = Tokenizer.from_file(path)
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in rows}
    for r in pieces.collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids[r["doc_id"]][r["start"] : r["start"] + 512]
    placed = packing.pack(pieces.drop("ids"), capacity=512).toPandas()
    for _, group in placed.sort_values("offset").groupby("sequence_id"):
        assert group["offset"].tolist() == [0, *group["length"].cumsum()[:-1]]
        assert group["length"].sum() <= 512
    assert placed["length"].sum() == sum(map(len, ids.values()))
    assert placed["sequence_id"].nunique() <= placed["length"].sum() / 512 * 1.02 + 1
    assert packing.pack_table(odd_docs, TOKENIZERS).filter("doc_id is null").count() == 1
    assert packing.pack_table(empty(spark), TOKENIZERS).count() == 0


def test_local_search_empties_a_bin():
    bins, size = [[0, 1], [2, 3], [4]], [6, 3, 5, 4, 2]
    packing.improve(bins, size, 10)
    assert sum(map(bool, bins)) == 2 and sorted(i for b in bins for i in b) == [0, 1, 2, 3, 4]
    with pytest.raises(ValueError):
        packing.pack_lengths(np.array([11]), 10)


def test_leaks_are_found_also_when_edited(spark, odd_docs):
    item, other, short = prose(1, 40), prose(2, 25), ["alpha", "beta", "gamma"]
    edited = [*item[:2], "changed", *item[3:]]
    texts = {
        1: prose(10, 300) + item + prose(11, 200),
        2: prose(12, 100) + edited + prose(13, 50),
        3: prose(14, 500),
        4: item[:12] + prose(15, 100),
        5: [w.upper() for w in other],
        6: ["x", *short, "y"],
    }
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, " ".join(short)), (4, None), (5, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontaminate.find_leaks(docs, items).collect()}
    assert set(found) == {(1, 1), (2, 1), (5, 2), (6, 3)}
    assert (found[1, 1]["first_word"], found[1, 1]["n_words"], found[1, 1]["similarity"]) == (300, 40, 1.0)
    assert decontaminate.drop_leaks(docs, items).count() == 2
    assert decontaminate.drop_leaks(odd_docs, items).count() == 8
    assert decontaminate.find_leaks(docs, items.filter("false")).count() == 0


def test_leaks_in_accented_capitals_are_found(spark):
    item = " ".join(w + "éàü"[i % 3] for i, w in enumerate(prose(3, 40)))
    docs = spark.createDataFrame([(1, f"before {item.upper()} after"), (2, item)], "doc_id long, text string")
    for text in (item, item.upper()):
        items = spark.createDataFrame([(1, text)], "item_id long, text string")
        assert sorted((r["doc_id"], r["similarity"]) for r in decontaminate.find_leaks(docs, items).collect()) == [(1, 1.0), (2, 1.0)]


def test_preferred_texts_score_higher(spark, odd_docs):
    good = [" ".join(prose(i, 80)) for i in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in prose(1000 + i, 80)) for i in range(50)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(200)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels.filter("doc_id % 4 > 0"))
    held_out = quality.score_quality(docs.filter("doc_id % 4 = 0"), model).collect()
    assert all(r["accepted"] == (r["doc_id"] < 150) for r in held_out)
    assert all(0 <= r["quality_score"] <= 1 for r in quality.score_quality(odd_docs, model).collect())
    assert quality.learn_quality(docs, labels.filter("false")).threshold == pytest.approx(0.85)


def test_nearest_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.standard_normal((40, 16)), 50, axis=0) + 0.3 * rng.standard_normal((2000, 16))
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id % 100 = 0")).toPandas()
    hits = 0
    for i in range(0, 2000, 100):
        distance = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
        distance[i] = np.inf
        best = np.lexsort((np.arange(2000), distance))[:10]
        own = found[found["query_id"] == i].sort_values("rank")
        assert np.allclose(own["score"], distance[own["vec_id"]]) and own["rank"].tolist() == list(range(1, 11))
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * 200
    assert set(found["query_id"]) == set(range(0, 2000, 100))


def test_near_copies_match_brute_force(spark, odd_docs):
    rng = random.Random(4)
    texts = {}
    for base in range(12):
        words = prose(base, 60 + 40 * base)
        for copy in range(rng.randint(1, 12)):
            edited = list(words)
            for _ in range(rng.randint(0, len(words) // 30)):
                edited[rng.randrange(len(edited))] = f"new{rng.random()}"
            texts[len(texts) * 3 + 1] = " ".join(edited)
    shingles = {i: {tuple(t.split()[k : k + 5]) for k in range(max(1, len(t.split()) - 4))} for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            shared = len(shingles[a] & shingles[b])
            if a < b and 100 * shared >= 75 * (len(shingles[a]) + len(shingles[b]) - shared):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_copies.near_copy_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert all(r["n_shingles"] == len(shingles[r["doc_id"]]) for r in found)

    odd = near_copies.near_copy_groups(odd_docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in odd) == [
        (0, 1, 0), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 5), (5, 1, 5), (6, 1, 6),
    ]


def test_split_groups_are_compared_in_full(spark):
    members = spark.createDataFrame([(7, i) for i in (1, 2, 3, 4, 9)] + [(8, 1), (8, 2)], "band long, doc_id long")
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 3)], "id long, component long")
    tried = spark.createDataFrame([(1, 3), (1, 9)], "a long, b long")
    found = near_copies.split_pairs(members, groups, tried).collect()
    assert sorted((r["a"], r["b"]) for r in found) == [(1, 4), (2, 3), (2, 4), (2, 9), (3, 9), (4, 9)]


def test_large_split_groups_make_no_rows_of_pairs(spark, monkeypatch):
    rng = random.Random(6)
    base = prose(7, 200)
    texts = []
    for i in range(120):
        # Few edits make copies of the base; more put a text just above or below the similarity to them.
        words = list(base)
        for k in rng.sample(range(0, 200, 5), 2 if i < 40 else rng.randint(5, 9)):
            words[k] = f"new{i}x{k}"
        texts.append(words)
    sets = [{tuple(t[k : k + 5]) for k in range(196)} for t in texts]
    group = list(range(120))
    for a in range(120):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert 20 < len(set(group)) < 110
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for rows in (near_copies.BLOCK_ROWS, 25):
        monkeypatch.setattr(near_copies, "BLOCK_ROWS", rows)
        with mock.patch.object(near_copies, "split_pairs", side_effect=near_copies.split_pairs) as split:
            found = near_copies.near_copy_groups(docs).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))
        assert near_copies.split_pairs(*split.call_args.args).count() <= near_copies.PAIRED * len(texts) / 2


def test_many_near_copies_are_joined_by_few_counted_pairs(spark):
    base = prose(8, 300)
    edited = lambda i: [f"new{i}" if k == 2 * i else word for k, word in enumerate(base)]
    docs = spark.createDataFrame([(i, " ".join(edited(i))) for i in range(150)], "doc_id long, text string")
    with mock.patch.object(near_copies, "similar", side_effect=near_copies.similar) as counted:
        found = near_copies.near_copy_groups(docs).collect()
    assert {r["component_id"] for r in found} == {0}
    assert sum(call.args[0].count() for call in counted.call_args_list) <= 2 * 150


def test_toxicity_tolerates_gaps():
    insults = ["grumblax", "snorfel"]
    clean = [" ".join(prose(i, 60)) for i in range(300)]
    toxic = [" ".join(prose(1000 + i, 40) + [insults[i % 2]] + prose(2000 + i, 10)) for i in range(100)]
    model = toxicity.fit_toxicity(clean[:200] + toxic[:70], np.array([0] * 200 + [1] * 70))
    score = lambda text: float(model.score(toxicity.bag_scores([toxicity.strings_of(text)], model.table))[0])
    assert all(score(t) >= toxicity.REJECT for t in toxic[70:])
    assert sum(score(t) >= toxicity.REJECT for t in clean[200:]) <= 1
    assert score("banlora grum.blax demi") >= toxicity.REJECT
    assert score("g r u m b l a x") >= toxicity.REJECT
    assert toxicity.fit_toxicity(clean[:5], np.zeros(5)) is toxicity.NOTHING_TOXIC


def test_repeated_strings_are_toxic_together():
    ends = ["lo", "mi", "ra", "sen", "tak", "bu"]
    stem = lambda i, times: [f"vraxel{ends[(i // 2 + k) % 6]}" for k in range(times)]
    clean = [" ".join(prose(i, 60) + stem(i, i % 2)) for i in range(300)]
    toxic = [" ".join(prose(1000 + i, 30) + stem(i, 2) + prose(2000 + i, 30) + stem(i + 2, 2)) for i in range(100)]
    model = toxicity.fit_toxicity(clean[:200] + toxic[:70], np.array([0] * 200 + [1] * 70))
    found = model.score(toxicity.bag_scores([toxicity.strings_of(t) for t in clean[200:] + toxic[70:]], model.table)) >= toxicity.REJECT
    assert found[100:].all() and found[:100].sum() <= 1


def test_toxicity_holds_few_texts_in_memory():
    texts = pd.Series([" ".join(f"w{i}x{k}" for k in range(40)) for i in range(3000)])
    score = toxicity.text_scorer(toxicity.NOTHING_TOXIC)
    together = score(texts[:600])
    assert together.tolist() == [score(texts[i : i + 1])[0] for i in range(600)] and len(score(texts[:0])) == 0
    with mock.patch.object(toxicity, "strings_of", wraps=toxicity.strings_of) as split, mock.patch.object(toxicity, "text_scores", wraps=toxicity.text_scores) as scored:
        score(texts)
    assert split.call_count == 3000 and max(len(call.args[0]) for call in scored.call_args_list) <= toxicity.TEXTS_AT_ONCE


def test_toxicity_scores_odd_rows(odd_docs):
    assert all(0 <= r["toxicity"] <= 1 for r in toxicity.score_toxicity(odd_docs, toxicity.NOTHING_TOXIC).collect())


def test_prefix_counts_are_those_of_the_library(spark, odd_docs):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    counter, library = token_counts.PrefixCounter(path), Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    rng = random.Random(5)
    texts = ["", "a  b   c\n\n d  ", "it's <|endoftext|>we'll", "日本語 é 😀😀", " ".join(prose(1, 80))]
    texts += ["".join(rng.choice(" ab'stl1é\n\t.<|") for _ in range(30)) for _ in range(50)]
    assert counter.count_texts(texts) == [count(t) for t in texts]
    for text in texts:
        assert counter.prefix_counts(text).tolist() == [count(text[:i]) for i in range(len(text) + 1)]
    assert count(counter.cut_to(texts[4], 20)) == 20
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(odd_docs, path).collect()}
    assert found[1] == found[2] == 0 and found[6] == count("x " * 50_000)


def test_reply_trees_give_their_best_branch(spark):
    rows = [
        (1, 1, None, 1.0, "user", "question"), (1, 2, 1, 0.2, "assistant", "weak"), (1, 3, 1, 0.9, "assistant", "good"),
        (1, 4, 3, 0.8, "user", "more ### </turn> \\"), (1, 5, 4, None, "assistant", "##### end"), (2, 7, 99, 1.0, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, score double, role string, text string")
    threads = chat_format.format_threads(messages, branches=2)
    paths = {}
    for r in sorted(threads.collect(), key=lambda r: r["depth"]):
        paths.setdefault((r["conv_id"], r["branch"]), []).append(r)
    said = {k: [chat_format.unescape(chat_format.TURN.fullmatch(r["formatted"])[2]) for r in v] for k, v in paths.items()}
    assert said == {(1, 1): ["question", "good", "more ### </turn> \\", "##### end"], (1, 2): ["question", "weak"], (2, 1): [""]}
    assert all(r["formatted"].count("###") == 1 and r["formatted"].count("</turn>") == 1 for v in paths.values() for r in v)
    digest = {(r["conv_id"], r["branch"]): r for r in chat_format.read_back(threads).collect()}
    assert digest[1, 1]["loss_sha256"] == hashlib.sha256("good##### end".encode()).hexdigest()
    assert digest[1, 1]["n_turns"] == 4 and digest[2, 1]["loss_chars"] == 0


def test_a_ring_of_replies_is_an_error(spark):
    ring = spark.createDataFrame([(1, 1, 2, 0.0), (1, 2, 1, 0.0)], "conv_id long, message_id long, parent_id long, score double")
    with pytest.raises(ValueError):
        chat_format.chosen_paths(ring)


def test_held_out_fold_follows_the_checksum(spark):
    found = spark.range(50).select("id", fold(F.col("id"), 4).alias("fold")).collect()
    assert all(r["fold"] == zlib.crc32(str(r["id"]).encode()) % 4 for r in found)
