"""Encoding by ranked merges against the tokenizer library, and decoding back to the text. All texts are made up."""

import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from lexlog.llm import byte_pairs

TEXTS = [
    None,
    "",
    " ",
    "The cat's pyjamas, don't they'll  fit?\n\n  Indented\tline \r\n",
    "Überraschung für façade naïve Ελληνικά 漢字かな 😀😀 ١٢٣",
    "<|endoftext|> is ordinary text",
    "a" * 700 + " " * 300 + "b",
    "xqzjkwv" * 90,
    "\x00\x1c  end ",
    "The cat's pyjamas, don't they'll  fit?\n\n  Indented\tline \r\n",
]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks):
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    encoded = byte_pairs.encode(docs, ranks)
    rows = encoded.select("doc_id", "ids", byte_pairs.decode(F.col("ids"), ranks).alias("decoded")).collect()
    assert sorted(r.doc_id or 0 for r in rows) == list(range(len(TEXTS)))
    for row in rows:
        text = TEXTS[row.doc_id or 0] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_every_token_is_ranked_after_the_two_it_is_made_of(ranks):
    """What makes one pass over the ranks right: with lower ranks only, a token's bytes end as two tokens."""

    def merged_below(token: bytes, limit: int) -> int:
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, i = min((ranks.get(parts[i] + parts[i + 1], limit), i) for i in range(len(parts) - 1))
            if rank >= limit:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return len(parts)

    assert all(merged_below(token, rank) == 2 for token, rank in ranks.items() if len(token) > 1)


def test_a_table_without_rows_gives_none(spark, ranks):
    assert byte_pairs.encode(spark.createDataFrame([], "doc_id long, text string"), ranks).collect() == []


def test_small_blocks_give_the_same_ids(spark, ranks, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    whole = {r.doc_id: r.ids for r in byte_pairs.encode(docs, ranks).collect()}
    monkeypatch.setattr(byte_pairs, "UNITS_PER_BLOCK", 3)
    assert {r.doc_id: r.ids for r in byte_pairs.encode(docs, ranks).collect()} == whole


def test_every_stretch_that_is_a_token_is_found(ranks):
    words = [b"", b" thoredon", "Überß漢".encode(), b"a" * 40, b" thoredon"]
    found = byte_pairs.TokenTree(ranks).tokens_of(words).to_pylist()
    assert [f["size"] for f in found] == [len(w) for w in words]
    for word, row in zip(words, found):
        stretches = [(i, j) for i in range(len(word)) for j in range(i + 1, len(word) + 1)]
        expected = sorted((ranks[word[i:j]], i + 1, j - i) for i, j in stretches if word[i:j] in ranks)
        assert [(t["rank"], t["start"], t["n"]) for t in row["tokens"]] == expected


def test_no_row_holds_many_words(ranks):
    """Spark keeps a row as a whole, with everything it makes of it."""
    text = " ".join(f"considerable{i}" for i in range(12_000))
    docs = pa.RecordBatch.from_pydict({"doc_id": ["1"], "text": [text]})
    rows = [r.column("words") for r in byte_pairs.gather(iter([docs]), byte_pairs.TokenTree(ranks)) if r.column("words")[0].is_valid]
    assert sum(len(words[0]) for words in rows) > 12_000
    assert max(words.nbytes for words in rows) < 500_000
