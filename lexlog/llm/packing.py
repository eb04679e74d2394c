"""Packing of tokenized documents into training sequences of a fixed length.

Documents go where they fit best. Then a local search works on the sequences that
are not full: it moves a document, or exchanges one for one or two for one, whenever the
sum of squared fills rises. Full sequences get fuller, the others run empty and
fall away.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from lexlog.llm.tables import read, stored

SEQUENCE_TOKENS = 4096
SEPARATOR_ID = 1
ITEMS_PER_GROUP = 6_000
CACHED_WORDS = 100_000
MARKS = (",", ".")
TARGETS = 8  # fullest sequences that each one tries to fill up per round
ODD_SPACES = "\x1c\x1d\x1e\x1f"


def all_letters(word: str) -> bool:
    """Whether the tokenizer still sees only letters after its normalization, which splits some into a letter and a mark."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, so that a worker which runs several tasks keeps the words that it knows."""
    return WordEncoder(path)


class WordEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers.

    For tokenizers that drop white space, a text's ids are those of its words one after the
    other, so each distinct word is encoded once and remembered within a fixed bound.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already keep every core busy
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.plain = self.plain_word_encoding(path)
        self.known: dict[str, bytes] = {}

    @staticmethod
    def plain_word_encoding(path: str) -> Encoding:
        """The same vocabulary for words of letters only, several times as fast: a zero byte stands for the end of a word.

        Ids follow the order of the merges, and bytes joined with the end of the word come before all of them.
        """
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["content"] for token in spec["added_tokens"]}
        printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        others = [b for b in range(1, 256) if b not in printable]  # a word of letters holds no zero byte of its own
        byte_of = {chr(b): b for b in printable} | {chr(257 + i): b for i, b in enumerate(others)}
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            letters = token.removesuffix("</w>")
            if token not in special and all(c in byte_of for c in letters):
                ranks[bytes(map(byte_of.__getitem__, letters)) + b"\0" * (letters != token)] = i
        return Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[bytes]:
        # Four control characters separate words for Python but not for the tokenizer.
        split = [[t] if any(c in t for c in ODD_SPACES) else t.split() for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = set().union(*split) - self.known.keys()
        # The mark after a word is a token of its own, so the word is encoded without it.
        marked = {w for w in new if w[-1:] in MARKS and all_letters(w[:-1])}
        plain = list((new - marked | {w[:-1] for w in marked} | set(MARKS)) - self.known.keys())
        # A capital sigma at the end of a word has a small letter of its own in Python, but not in the tokenizer.
        simple = [w for w in plain if all_letters(w) and "Σ" not in w]
        written = (unicodedata.normalize("NFC", w).lower() + "\0" for w in simple)
        self.known.update((w, array("I", ids).tobytes()) for w, ids in zip(simple, map(self.plain.encode_ordinary, written)))
        plain = [w for w in plain if w not in self.known]
        for start in range(0, len(plain), 20_000):
            part = plain[start : start + 20_000]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(part, found))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1]]) for w in marked)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, separator: int = SEPARATOR_ID
) -> DataFrame:
    """Splits every document into pieces of at most ``capacity`` tokens.

    A document is its token ids and the separator; a null text counts as empty.
    Returns doc_id, piece, start, length and ids (little-endian unsigned 32-bit numbers).
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end, width = word_encoder(tokenizer_path), np.array([separator], dtype="<u4").tobytes(), 4 * capacity
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first : first + 1000]
                rows = []
                for doc_id, ids in zip(part["doc_id"], encoder.encode([t or "" for t in part["text"]])):
                    ids += end
                    for start in range(0, len(ids), width):
                        chunk = ids[start : start + width]
                        rows.append((doc_id, start // width, start // 4, len(chunk) // 4, chunk))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    # A null id must not turn the others into floating-point numbers.
    marked = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    pieces = marked.mapInPandas(cut, "doc_id string, piece int, start long, length long, ids binary")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Distributes items over as few bins as it can; returns the item numbers of each bin.

    An item longer than ``capacity`` is an error.
    """
    if len(lengths) and int(lengths.max()) > capacity:
        raise ValueError("an item is longer than a sequence")
    size = lengths.tolist()
    bins: list[list[int]] = []
    free: list[tuple[int, int]] = []  # (room left, bin), sorted
    for item in sorted(range(len(size)), key=lambda i: (-size[i], i)):
        at = bisect_left(free, (size[item], -1))
        if at < len(free):
            room, number = free.pop(at)
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(item)
        if room > size[item]:
            insort(free, (room - size[item], number))
    improve([bins[number] for _, number in free], size, capacity)
    return [items for items in bins if items]


def improve(bins: list[list[int]], size: list[int], capacity: int) -> None:
    """Local search over the underfull bins, in place, until the tokens fill no fewer bins
    or no step raises the sum of squared fills.

    Each step shifts tokens from a bin to one at least as full: a move, an exchange of one
    for one, or of two for one. So every step raises the sum, and the search ends. In a round, a bin tries the ``TARGETS``
    fullest ones; those fill up or stay as they are, so others come up in later rounds only as far as these change.
    """
    fill = [sum(size[i] for i in items) for items in bins]
    fewest = -(-sum(fill) // capacity)
    changed = True
    while changed and sum(map(bool, bins)) > fewest:
        changed = False
        order = sorted((b for b in range(len(bins)) if bins[b] and fill[b] < capacity), key=lambda b: fill[b])
        for source in order:
            for target in order[: -TARGETS - 1 : -1]:
                if target == source or fill[target] < fill[source] or not bins[source] or fill[target] == capacity:
                    continue
                step = best_step(bins[source], bins[target], size, capacity - fill[target])
                if step:
                    given, taken = step
                    shifted = sum(size[i] for i in given) - sum(size[i] for i in taken)
                    bins[source][:] = [i for i in bins[source] if i not in given] + taken
                    bins[target][:] = [i for i in bins[target] if i not in taken] + given
                    fill[source] -= shifted
                    fill[target] += shifted
                    changed = True


def best_step(source: list[int], target: list[int], size: list[int], room: int) -> tuple[list[int], list[int]] | None:
    """The items to give and take that shift most tokens, but at most ``room``, to the target."""
    best, found = 0, None
    steps = [([i], []) for i in source]
    steps += [([i], [j]) for i in source for j in target]
    steps += [([i, k], [j]) for a, i in enumerate(source) for k in source[a + 1 :] for j in target]
    for given, taken in steps:
        shifted = sum(size[i] for i in given) - sum(size[j] for j in taken)
        if best < shifted <= room:
            best, found = shifted, (given, taken)
    return found


def pack(items: DataFrame, capacity: int = SEQUENCE_TOKENS, items_per_group: int = ITEMS_PER_GROUP) -> DataFrame:
    """Adds sequence_id and offset to items with the columns doc_id, piece and length.

    Items are dealt evenly over groups by a hash, and each group is packed on its own,
    so no task sees more than about ``items_per_group`` items. A group wastes less than one sequence,
    out of the thousand or so that it fills. ``items`` is read twice; store it first if it is dear to compute.
    Other columns come along.
    """
    groups = items.count() // items_per_group + 1
    schema = items.drop("sequence_id", "offset").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], kind="stable", ignore_index=True)
        lengths = rows["length"].to_numpy()
        sequence, offset = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=np.int64)
        for number, members in enumerate(pack_lengths(lengths, capacity)):
            sequence[members] = number * groups + key[0]
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        return rows.drop(columns="_group").assign(sequence_id=sequence, offset=offset)

    dealt = items.drop("sequence_id", "offset").withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack_group, schema)


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs all documents of a folder of tables; see ``pack_table``."""
    return pack_table(read(spark, tables_dir, "documents"), tokenizer_dir)


def pack_table(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece: where it stands in its document and its sequence, and a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(docs.select("doc_id", "text"), path)
    placed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(placed, "pieces")).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
