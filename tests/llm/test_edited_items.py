"""Edited benchmark items under several ids or with a shared template, and token ids of words with unusual letters. All texts are made up."""

import os
import random

from tokenizers import Tokenizer

from lexlog.llm import decontaminate, packing

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "s", "ra", "lo", "mi")]


def prose(rng, n):
    return rng.choices(WORDS, k=n)


def test_an_edited_item_is_found_whatever_else_the_benchmark_holds(spark):
    rng = random.Random(11)
    template = prose(rng, 25)
    items = [(i, prose(rng, 50)) for i in range(20)] + [(i, template + prose(rng, 25)) for i in range(20, 30)]
    docs = []
    for i, words in items:
        edited = words[:25] + ["changed"] + words[26:]
        docs.append((i, " ".join(prose(rng, 40) + edited + prose(rng, 40))))
    docs += [(i, " ".join(prose(rng, 200))) for i in range(100, 120)]
    twice = [(i + 1000 * k, " ".join(words)) for i, words in items for k in range(2)]
    for benchmark in (twice[::2], twice):
        found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string"))
        pairs = {(r.doc_id, r.item_id) for r in found.collect()}
        assert {(i % 1000, i) for i, _ in benchmark} == pairs


def test_items_looked_for_in_parts_give_the_same_matches(spark, monkeypatch):
    rng = random.Random(12)
    common = prose(rng, 30)
    items = spark.createDataFrame([(i, " ".join(common + prose(rng, 20))) for i in range(12)], "item_id long, text string")
    texts = [(r.item_id, " ".join(prose(rng, 30)) + " " + r.text) for r in items.collect()]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    whole = sorted(map(tuple, decontaminate.find_leaks(docs, items).collect()))
    monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", 3)
    assert sorted(map(tuple, decontaminate.find_leaks(docs, items).collect())) == whole


def test_token_ids_of_letters_that_normalization_splits():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(13)
    letters = "aİıẞßéक़̈́ΣςǅÅ漢ﬁİ"
    texts = ["".join(rng.choices(letters, k=rng.randrange(1, 5))) + rng.choice([".", ",", "", "..", "!"]) for _ in range(600)]
    library, encoder = Tokenizer.from_file(path), packing.WordEncoder(path)
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [list(memoryview(ids).cast("I")) for ids in encoder.encode(texts)] == expected
