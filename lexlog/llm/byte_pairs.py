"""Byte-pair encoding and decoding with a table of ranked byte strings.

Documents are split into words by a pattern, and each distinct word of a block of documents is encoded once. Every
stretch of the word that is a token is looked up first, for many words at once. Then Spark's higher-order functions merge: a
fold over these stretches, lowest rank first, joins each that consists of exactly two tokens by then. That is the order in which byte-pair encoding merges, because a vocabulary built by merging
ranks every token after both of its halves. Decoding joins the byte strings of the tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.llm.tables import read

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
UNITS_PER_BLOCK = 4_000_000  # bounds the memory of a block; only a longer single text exceeds it
WORDS_PER_ROW, DOCS_PER_ROW = 500, 500  # small rows, since Spark holds each one as a whole, with all it makes of it
WORDS_AT_ONCE = 10_000
LONE_SPACE = re.compile(r" (?=\S)(?<=\S )")  # no token goes across the start of a space between two other characters

BLOCK = "words array<struct<size:int,tokens:array<struct<rank:int,start:int,n:int>>>>, sizes binary, members binary, doc_ids array<string>"
TOKEN = pa.struct([("rank", pa.int32()), ("start", pa.int32()), ("n", pa.int32())])
WORDS = pa.list_(pa.struct([("size", pa.int32()), ("tokens", pa.list_(TOKEN))]))
BLOCK_ROW = pa.schema([("words", WORDS), ("sizes", pa.binary()), ("members", pa.binary()), ("doc_ids", pa.list_(pa.string()))])


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a ``.tiktoken`` file and their ranks, which are also their ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class TokenTree:
    """All tokens as a tree of their bytes, for looking up many places of a text at once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        steps: dict[int, int] = {}
        found = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = steps.setdefault(node * 256 + byte, len(found))
                if node == len(found):
                    found.append(-1)
            found[node] = rank
        self.steps = np.array(sorted(steps), dtype=np.int32)
        self.nodes = np.array([steps[step] for step in self.steps.tolist()], dtype=np.int32)
        self.ranks = np.array(found, dtype=np.int32)

    def tokens_of(self, words: list[bytes]) -> pa.Array:
        """Size of every word, and rank, start (from 1) and size of every stretch of it that is a token, lowest rank first."""
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(sizes)
        word = np.repeat(np.arange(len(words)), sizes)
        start, node, n = np.arange(len(text)), np.zeros(len(text), dtype=np.int32), 0
        found = [(self.ranks[:0], start[:0], start[:0])]
        while len(start):
            step = node * 256 + text[start + n]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[place] == step
            start, node, n = start[known], self.nodes[place[known]], n + 1
            rank = self.ranks[node]
            token = rank >= 0
            found.append((rank[token], start[token], np.full(token.sum(), n)))
            inside = start + n < ends[word[start]]
            start, node = start[inside], node[inside]
        rank, start, n = map(np.concatenate, zip(*found))
        order = np.argsort(word[start] << 32 | rank, kind="stable")  # places of equal tokens are in order already
        rank, start, n = rank[order], start[order], n[order]
        first = start - (ends - sizes)[word[start]] + 1
        tokens = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in (rank, first, n)], fields=list(TOKEN))
        bounds = np.concatenate([[0], np.cumsum(np.bincount(word[start], minlength=len(words)))]).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(sizes.astype(np.int32)), pa.ListArray.from_arrays(bounds, tokens)], ["size", "tokens"])


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def encode_word(word: Column, longest: int) -> Column:
    """Token ids of one word, from its size and the stretches of it that are tokens, lowest rank first."""
    zeros = F.lit(b"0" * longest)
    whole = F.lit(b"1" + b"0" * longest)

    # Borders between tokens are written as 1, other places inside the word as 0.
    def is_pair(borders: Column, token: Column) -> Column:
        return F.substring(borders, token["start"], token["n"] + 1).cast("string").rlike("^10*10*1$")

    def is_whole(borders: Column, token: Column) -> Column:
        closed = F.substring(borders, token["start"] + token["n"], F.lit(1)) == F.lit(b"1")
        return closed & (F.substring(borders, token["start"], token["n"]) == F.substring(whole, F.lit(1), token["n"]))

    def merge(borders: Column, token: Column) -> Column:
        joined = F.overlay(borders, F.substring(zeros, F.lit(1), token["n"] - 1), token["start"] + 1)
        return F.when(is_pair(borders, token), joined).otherwise(borders)

    every = F.repeat(F.lit("1"), word["size"] + 1).cast("binary")
    return with_value(
        F.aggregate(F.filter(word["tokens"], lambda t: t["n"] > 1), every, merge),
        lambda borders: F.transform(
            F.sort_array(F.transform(F.filter(word["tokens"], lambda t: is_whole(borders, t)), lambda t: F.struct(t["start"], t["rank"]))),
            lambda t: t["rank"],
        ),
    )


def gather(batches: Iterator[pa.RecordBatch], tree: TokenTree) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: first the distinct words in rows of bounded size, then what the units of the block are made of,
    then the documents as sequences of units.

    Texts are cut into units at single spaces, which is fast; only distinct units are split by the pattern. A unit is kept without
    the space before it. The first one of a text has none, so it is marked by a space of its own, with which no other begins.
    """
    pattern = regex.compile(PATTERN)
    packed = lambda numbers: np.array(numbers, dtype=np.int32).tobytes()
    row = lambda **columns: pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(1, f.type)) for f in BLOCK_ROW], schema=BLOCK_ROW)
    single = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    binary = lambda value: pa.array([value], pa.binary())

    def block() -> Iterator[pa.RecordBatch]:
        words: dict[str, int] = {}
        sizes, members = [], []
        left = list(reversed(units))
        units.clear()
        while left:
            unit = left.pop()  # given up one by one, while the words grow
            found = pattern.findall(unit[1:] if unit[0] == " " else " " + unit)
            sizes.append(len(found))
            members += [words.setdefault(word, len(words)) for word in found]
        every = [w.encode("utf-8", "replace") for w in words]
        words.clear()
        sizes, members = packed(sizes), packed(members)
        for start in range(0, len(every), WORDS_AT_ONCE):
            found = tree.tokens_of(every[start : start + WORDS_AT_ONCE])
            for first in range(0, len(found), WORDS_PER_ROW):
                yield row(words=single(found[first : first + WORDS_PER_ROW]))
        yield row(sizes=binary(sizes), members=binary(members))
        for start in range(0, len(doc_ids), DOCS_PER_ROW):
            part = slice(start, start + DOCS_PER_ROW)
            ids = single(pa.array(doc_ids[part], pa.string()))
            yield row(doc_ids=ids, sizes=binary(packed(doc_sizes[part])), members=binary(b"".join(doc_units[part])))

    units, doc_ids, doc_sizes, doc_units, total = {}, [], [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            found = LONE_SPACE.split(" " + (text.as_py() or ""))
            if total and total + len(found) > UNITS_PER_BLOCK:
                yield from block()
                units, doc_ids, doc_sizes, doc_units, total = {}, [], [], [], 0
            doc_ids.append(doc_id.as_py())
            doc_sizes.append(len(found))
            doc_units.append(np.fromiter((units.setdefault(u, len(units)) for u in found), np.int32, len(found)).tobytes())
            total += len(found)
    if doc_ids:
        yield from block()


def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of every document, from the ids of the words of its block. Rows come in the order in which ``gather`` made them."""

    def joined(parts: list[bytes], sizes: bytes, members: bytes) -> list[bytes]:
        ends = np.cumsum(np.frombuffer(sizes, np.int32)).tolist()
        found = np.frombuffer(members, np.int32)
        return [b"".join(map(parts.__getitem__, found[s:e].tolist())) for s, e in zip([0, *ends], ends)]

    words, units = [], []
    for batch in batches:
        for i in range(len(batch)):
            ids, sizes, members, doc_ids = (batch.column(c)[i] for c in ("ids", "sizes", "members", "doc_ids"))
            if ids.is_valid:
                units = []
                raw = ids.values.flatten().to_numpy().astype("<u4").tobytes()
                ends = (4 * np.cumsum(pc.list_value_length(ids.values).to_numpy())).tolist()
                words += [raw[s:e] for s, e in zip([0, *ends], ends)]
            elif doc_ids.is_valid:
                texts = joined(units, sizes.as_py(), members.as_py())
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(texts, pa.binary())], ["doc_id", "ids"])
            else:
                units, words = joined(words, sizes.as_py(), members.as_py()), []


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, ids)`` for every row of doc_id and text: its token ids as little-endian unsigned 32-bit numbers.

    A null text is empty and has no ids. Strings of special tokens are ordinary text. Other columns are left out, and
    repeated rows stay repeated.
    """
    id_type = docs.schema["doc_id"].dataType
    tree, longest = TokenTree(ranks), max(map(len, ranks))
    blocks = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInArrow(lambda batches: gather(batches, tree), BLOCK)
    encoded = blocks.withColumn("ids", F.transform("words", lambda word: encode_word(word, longest))).drop("words")
    return encoded.mapInArrow(scatter, "doc_id string, ids binary").select(F.col("doc_id").cast(id_type).alias("doc_id"), "ids")


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that a sequence of ids, as ``encode`` returns it, stands for. An unknown id is an error."""

    # Takes Arrow arrays, a few documents at a time, so that the texts of a large batch are never in memory together.
    @F.arrow_udf("binary")
    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            for start in range(0, len(batch), DOCS_PER_ROW):
                ids = (np.frombuffer(i.as_buffer(), "<u4").tolist() for i in batch[start : start + DOCS_PER_ROW])
                yield pa.array([b"".join(map(pieces.__getitem__, i)) for i in ids], pa.binary())

    return join(ids)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and digest of every document's token ids, and a digest of the text decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode(read(spark, tables_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
