"""Models that are fitted on bounded samples behave alike at every size. All texts are made up."""

import os
import random

from lexlog.llm import language_id, packing, quality
from lexlog.llm.shingles import WordHashes

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "s", "ra", "lo", "mi")]


def test_the_share_of_accepted_documents_does_not_depend_on_the_sample(spark):
    rng = random.Random(21)
    # The kinds overlap: the more marks a text has, the likelier it is bad.
    docs, labels = [], []
    for i in range(800):
        marks = rng.randrange(20)
        docs.append((i, " ".join(rng.choices(WORDS, k=40) + ["#!"] * marks)))
        labels.append((i, int(rng.random() > marks / 60)))
    docs, labels_df = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")
    good = sum(label for _, label in labels) / len(labels)
    for rows in (40, 3000):
        model = quality.learn_quality(docs, labels_df, rows_per_label=rows)
        accepted = quality.score_quality(docs, model).filter("accepted").count() / 800
        assert abs(accepted - good) < 0.05


def test_languages_are_learned_behind_a_header_that_all_texts_share(spark):
    rng = random.Random(22)
    kinds = {"aa": ("ka", "lo", "mu", "ne"), "bb": ("tri", "sch", "gen", "aup")}
    header = "this notice stands at the top of every page and says nothing about it " * 8
    text = lambda k: header + " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(400))
    rows = [(i, text(k), k) for i, k in enumerate(["aa", "bb"] * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language_id.learn_dictionaries(docs.filter("doc_id < 250"), docs_per_language=100)
    found = language_id.identify(docs.filter("doc_id >= 250"), known).collect()
    assert all(r["lang_best"] == r["lang"] for r in found)


def test_remembered_words_stay_few():
    hashes = WordHashes()
    words = [f"word{i}" for i in range(150_000)]
    found = hashes.of(" ".join(words))
    assert len(hashes) <= 100_000
    assert found[[0, -1]].tolist() == [*WordHashes().of("word0"), *WordHashes().of("word149999")]


def test_encoded_words_stay_few():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = "abcdefghijklmnop"
    for first in "qrst":
        encoder.encode([" ".join(first + a + b + c + d for a in letters for b in letters for c in letters for d in letters)])
    assert len(encoder.known) <= 170_000
