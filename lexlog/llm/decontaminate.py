"""Finds benchmark items inside documents, also slightly edited ones.

Every stretch of a document that is as long as an item gets a SimHash fingerprint. Fingerprints of similar
texts differ in few bits. Cut into blocks, two that lie within the radius must agree almost
fully on some block, so a table per block finds every item within the radius. Each hit is
then decided by the exact similarity of weighted shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.llm.shingles import SHINGLE_WORDS, SIMILARITY_PERCENT, WordHashes, in_order
from lexlog.llm.tables import read, stored

RADIUS = 23  # bits of 64; at the similarity asked for, 11 differ on average
BLOCKS, BLOCK_BITS = 8, 8
NEAR_IN_BLOCK = RADIUS // BLOCKS  # some block differs in no more bits than this
ITEMS_AT_ONCE = 20_000

BITS = np.arange(64, dtype=np.uint64)
MATCH = "doc_id long, item_id long, similarity double, first_word long, n_words long"


def bit_signs(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of the 64 bits of every hash."""
    return ((shingles[:, None] >> BITS) & np.uint64(1)).astype(np.float32) * 2 - 1


def fingerprint(sums: np.ndarray) -> np.ndarray:
    """64 bits, one for each positive sum."""
    return ((sums > 0).astype(np.uint64) << BITS).sum(axis=-1, dtype=np.uint64)


class CaselessHashes(WordHashes):
    """Hashes of words in lower case, letters with accents included: passages are often repeated in capitals."""

    def of(self, text: str | None) -> np.ndarray:
        return super().of((text or "").lower())


@dataclass
class ItemIndex:
    """Items with shingles of one size, ready for lookup."""

    size: int
    ids: list[int]
    sets: list[frozenset[int]]
    lengths: np.ndarray
    prints: np.ndarray
    shingles: np.ndarray  # all shingles of all items, sorted
    weights: dict[int, float]
    typical: np.ndarray  # mean weight of each item's shingles, which a shingle of no item gets beside it
    owners: dict[int, list[int]]
    tables: np.ndarray  # [block, value of the block, item]: whether the item is near there


def index_items(items: list[tuple[int, str]], shared: dict[tuple[int, int], int]) -> list[ItemIndex]:
    """Items grouped by shingle size: five words, or all words of a shorter item. Items without words are left out.

    A shingle found in several items weighs less: one divided by the number of their texts. ``shared`` holds that number by shingle
    size and shingle, where it is more than one.
    """
    hashes, by_size = CaselessHashes(), {}
    for item_id, text in items:
        words = hashes.of(text)
        if len(words):
            by_size.setdefault(min(SHINGLE_WORDS, len(words)), []).append((item_id, in_order(words)))
    near = np.array([[bin(a ^ b).count("1") <= NEAR_IN_BLOCK for b in range(256)] for a in range(256)])
    found = []
    for size, group in sorted(by_size.items()):
        owners: dict[int, list[int]] = {}
        for i, (_, shingles) in enumerate(group):
            for s in set(shingles.tolist()):
                owners.setdefault(s, []).append(i)
        weights = {s: 1 / shared.get((size, s), 1) for s in owners}
        typical = np.array([sum(map(weights.__getitem__, x)) / len(x) for x in (set(s.tolist()) for _, s in group)], np.float32)
        prints = np.array([fingerprint((bit_signs(s) * np.array([[weights[x]] for x in s.tolist()], np.float32)).sum(axis=0)) for _, s in group], np.uint64)
        blocks = [((prints >> np.uint64(BLOCK_BITS * b)) & np.uint64(255)).astype(int) for b in range(BLOCKS)]
        found.append(
            ItemIndex(
                size, [i for i, _ in group], [frozenset(s.tolist()) for _, s in group], np.array([len(s) for _, s in group]), prints,
                np.array(sorted(owners), dtype=np.uint64), weights, typical, owners, np.stack([near[:, b] for b in blocks]),
            )
        )
    return found


def matches(words: np.ndarray, index: ItemIndex) -> list[tuple[int, float, int, int]]:
    """(item id, similarity, first word, words) of the best stretch for every item found in a document.

    Only stretches that share a shingle with an item can be similar to it, so only those are looked at.
    """
    if len(words) < index.size:
        return []
    shingles = in_order(words, index.size)
    at = np.searchsorted(index.shingles, shingles)
    hits = np.flatnonzero(index.shingles[np.minimum(at, len(index.shingles) - 1)] == shingles)
    if not len(hits):
        return []
    places: dict[int, list[int]] = {}
    for hit in hits.tolist():
        for item in index.owners[int(shingles[hit])]:
            places.setdefault(item, []).append(hit)
    weights = np.zeros(len(shingles), dtype=np.float32)
    weights[hits] = [index.weights[int(s)] for s in shingles[hits]]
    found = []
    for item, own in sorted(places.items()):
        length = min(int(index.lengths[item]), len(shingles))
        spread = np.unique(np.clip(np.add.outer(own, np.arange(1 - length, 1)), 0, len(shingles) - length))
        for group in np.split(spread, np.flatnonzero(np.diff(spread) > length) + 1):
            low, high = int(group[0]), int(group[-1]) + length
            here = np.where(weights[low:high] > 0, weights[low:high], index.typical[item])
            sums = np.vstack([np.zeros((1, 64), np.float32), np.cumsum(bit_signs(shingles[low:high]) * here[:, None], axis=0)])
            prints = fingerprint(sums[group - low + length] - sums[group - low])
            near = np.zeros(len(group), dtype=bool)
            for b in range(BLOCKS):
                near |= index.tables[b][(((prints >> np.uint64(BLOCK_BITS * b)) & np.uint64(255)).astype(int), item)]
            near &= np.bitwise_count(prints ^ index.prints[item]) <= RADIUS
            best = (0.0, 0)
            for start in group[near].tolist():
                best = max(best, (similarity(shingles[start : start + length], index, item), -start))
            if best[0] * 100 >= SIMILARITY_PERCENT:
                found.append((index.ids[item], best[0], -best[1], length + index.size - 1))
    return found


def similarity(shingles: np.ndarray, index: ItemIndex, item: int) -> float:
    """Weight of the shared shingles by the weight of all shingles, or their plain share if that is more.

    So what several items have in common can't hide an item, and a rare part that stayed can still give one away.
    """
    here, there = set(shingles.tolist()), index.sets[item]
    typical = float(index.typical[item])
    weight = lambda s: sum(index.weights.get(x, typical) for x in s)
    return max(weight(here & there) / weight(here | there), len(here & there) / len(here | there))


def item_shingles(items: DataFrame) -> DataFrame:
    """``(size, shingle)``: the distinct shingles of every distinct text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = CaselessHashes()
        for batch in batches:
            for words in map(hashes.of, batch["text"]):
                yield pd.DataFrame({"size": min(SHINGLE_WORDS, len(words)), "shingle": np.unique(in_order(words)).view(np.int64)})

    return items.select("text").distinct().mapInPandas(cut, "size int, shingle long")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents repeat benchmark items.

    Takes doc_id and text, and item_id and text. One row per document and item with the best stretch: doc_id, item_id,
    similarity, first_word and n_words. Null texts hold nothing, rows with a null id are skipped, and repeated rows
    give repeated matches. Items are sent to the tasks in parts of ``ITEMS_AT_ONCE``, each with a scan of its own,
    so a large benchmark takes longer but never more memory.
    """
    items = benchmark.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    parts = items.count() // ITEMS_AT_ONCE + 1
    texts = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    counts = stored(item_shingles(items).groupBy("size", "shingle").agg(F.count("*").alias("n")).filter("n > 1"), "item-shingles")
    found = None
    for part in range(parts):
        chosen = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        rows = chosen.orderBy("item_id", "text").collect()
        shared = item_shingles(chosen).distinct().join(counts, ["size", "shingle"]).collect()  # no more than the shingles of the part
        weighed = {(r["size"], r["shingle"] % 2**64): r["n"] for r in shared}
        one = texts.mapInPandas(scan([(r["item_id"], r["text"]) for r in rows], weighed), MATCH)
        found = one if found is None else found.unionByName(one)
    return found


def scan(items: list[tuple[int, str]], shared: dict[tuple[int, int], int]):
    """The function that looks for these items in batches of documents."""

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indexes, hashes = index_items(items, shared), CaselessHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = hashes.of(text)
                rows += [(doc_id, *m) for index in indexes for m in matches(words, index)]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return look


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item; rows with a null id stay."""
    leaked = stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaked, "doc_id", "left_anti")


def find_document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in the documents."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
