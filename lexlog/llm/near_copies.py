"""Similarity join of documents on word shingles, and the groups of near copies it forms.

The order of all shingles (by hash) is cut into fragments. The shared shingles of a pair of documents are
counted in every fragment on its own, and the counts add up to the size of the
intersection, which decides.

Which pairs to count follows from the first shingles of many random orders: documents that
agree on one band of four first shingles are candidates. At the similarity asked for, a pair agrees on no band
with a probability below one in a million. Documents with the same shingles are one class from the start.

Groups, not pairs, are the result, so the members of a band first meet a few pivots only: the
most central member and others in changing orders. Of the pairs this makes, only the closest one of every document is counted,
then the closest one that leads from each group to another. That joins most groups at little cost, however many copies of a text there are.
Documents of bands that are then still
split between groups are compared in full: every pair of different groups that has one of its rarest shingles in common,
and two similar documents always have. Many noisy copies of one text make very many such pairs, so pairs never become rows
there: tasks compare the holders of a shingle by their sketches and return only which groups are alike. Alike groups form a
crowd, and the documents of a crowd are counted against each other inside tasks, which return the links that join groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexlog.llm.graph import components
from lexlog.llm.shingles import SIMILARITY_PERCENT, WordHashes, in_order, scramble
from lexlog.llm.tables import read, stored

BANDS, BAND_ORDERS = 40, 4
ORDERS = BANDS * BAND_ORDERS
LEAST_AGREEING = 92  # of 160; similar pairs agree on 120, and five deviations below that is still above 92
FRAGMENTS = 4
PIVOT_ORDERS = 8
PAIRED = 8  # crowds up to this size are compared as rows of pairs
BLOCK_ROWS, BLOCK_SHINGLES = 1_000, 1_000_000  # what bounds the memory of a task that compares two blocks

# The member that shares its bands with most others, as a rule the text that the others are edits of.
CENTRAL = "max(struct(weight, -doc_id AS id))"

SIGNATURE = "doc_id long, n_shingles long, s1 long, s2 long, sketch binary, bands array<long>"


def signature(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> tuple[int, int, bytes, np.ndarray]:
    """Two checksums of a set of shingles, a byte for each order's first shingle, and the bands."""
    first = np.full(ORDERS, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        np.minimum(first, (short[start : start + 1024, None] * factors + shifts).min(axis=0), out=first)
    grouped = first.astype(np.uint64).reshape(BANDS, BAND_ORDERS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ORDERS):
        keys = scramble(keys * np.uint64(0x9E3779B97F4A7C15) + grouped[:, i])
    sums = np.array([shingles.sum(dtype=np.uint64), scramble(shingles + np.uint64(1)).sum(dtype=np.uint64)]).view(np.int64)
    return int(sums[0]), int(sums[1]), (first & np.uint32(255)).astype(np.uint8).tobytes(), keys.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """One row per document: how many distinct shingles it has, checksums of the set, and what finds candidates."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng(5)
        factors = rng.integers(0, 2**32, ORDERS, dtype=np.uint32) | np.uint32(1)
        shifts = rng.integers(0, 2**32, ORDERS, dtype=np.uint32)
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = np.unique(in_order(hashes.of(text)))
                rows.append((doc_id, len(shingles), *signature(shingles, factors, shifts)))
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "s1", "s2", "sketch", "bands"])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    # Null ids come as text, so that they don't turn the others into floating-point numbers.
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(sign, SIGNATURE)


def agreeing(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Adds both sizes and ``agreed``, how often the sketches agree, to pairs (a, b) of class ids; drops those that agree too seldom."""

    @F.pandas_udf("int")
    def agree(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), dtype=np.uint8).reshape(-1, ORDERS) for x in (left, right))
        return pd.Series((a == b).sum(axis=1))

    side = lambda name: classes.select(
        F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}")
    )
    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SIMILARITY_PERCENT
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .filter(fits)
        .select("a", "b", "n_a", "n_b", agree("sketch_a", "sketch_b").alias("agreed"))
        .filter(F.col("agreed") >= LEAST_AGREEING)
    )


def closest(pairs: DataFrame, left: Column, right: Column) -> DataFrame:
    """Of the pairs on either side of which ``left`` or ``right`` gives the same value, the one whose sketches agree most."""
    sides = pairs.withColumn("side", F.explode(F.array(left, right)))
    best = sides.groupBy("side").agg(F.max(F.struct("agreed", "a", "b", "n_a", "n_b")).alias("best"))
    return best.select("best.*").distinct()


def closest_of_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """For every group the closest pair that leads to another one."""
    side = lambda name: groups.select(F.col("id").alias(name), F.col("component").alias(f"group_{name}"))
    placed = pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
    group_a, group_b = F.coalesce("group_a", "a"), F.coalesce("group_b", "b")
    return closest(placed.filter(group_a != group_b), group_a, group_b)


def fragments(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the wanted documents (doc_id, s1), one row for each document and fragment of the global order."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = []
                part = batch.iloc[start : start + 256]
                for doc_id, s1, text in zip(part["doc_id"], part["s1"], part["text"]):
                    shingles = np.unique(in_order(hashes.of(text)))
                    if int(shingles.sum(dtype=np.uint64).view(np.int64)) != s1:
                        continue  # another text under the same id
                    number = (shingles >> np.uint64(62)).astype(int)
                    ends = np.searchsorted(number, np.arange(FRAGMENTS + 1))
                    rows += [(doc_id, i, shingles[ends[i] : ends[i + 1]].view(np.int64)) for i in range(FRAGMENTS) if ends[i] < ends[i + 1]]
                yield pd.DataFrame(rows, columns=["doc_id", "fragment", "shingles"])

    texts = docs.select("doc_id", "text").join(wanted, "doc_id")
    return texts.mapInPandas(cut, "doc_id long, fragment int, shingles array<long>").dropDuplicates(["doc_id", "fragment"])


def similar(pairs: DataFrame, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b, n_a, n_b) that reach the similarity, by the exact sizes of intersection and union."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(fragments(docs, classes.select("doc_id", "s1").join(ids, "doc_id")), "fragments")
    side = lambda name: sets.select(F.col("doc_id").alias(name), "fragment", F.col("shingles").alias(f"in_{name}"))
    shared = (
        pairs.join(side("a"), "a")
        .join(side("b"), ["b", "fragment"])
        .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("in_a", "in_b")).alias("partial"))
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum("partial").alias("shared"))
    )
    return shared.filter(F.expr(f"100 * shared >= {SIMILARITY_PERCENT} * (n_a + n_b - shared)")).select("a", "b")


def paired(met: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), a < b, from rows of a document and the pivot it meets."""
    return met.filter("doc_id <> pivot").select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct()


def between_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``(band, doc_id, group)``: the members of the bands that hold documents of several groups."""
    placed = members.select("band", "doc_id").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("group")
    )
    mixed = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("band")
    return stored(placed.join(mixed, "band"), "bands")


def split_pairs(members: DataFrame, groups: DataFrame, tried: DataFrame) -> DataFrame:
    """All pairs (a, b) that share a band but no group and have not been tried."""
    placed = between_groups(members, groups)
    other = placed.select("band", F.col("doc_id").alias("pivot"), F.col("group").alias("other"))
    return paired(placed.join(other, "band").filter(F.col("group") < F.col("other"))).join(tried.select("a", "b"), ["a", "b"], "left_anti")


def rare_shingles(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``(band, doc_id)``: of every class, as many of its rarest shingles as two similar documents must have one of in common.

    Two documents that share 75% of all their shingles can't differ in more than a quarter of either's. So one of the rarest quarter
    and one more is in both, in any order that is the same for all. With the rarest first, a passage that thousands of
    otherwise different documents hold comes last and brings none of them together.
    """
    sets = stored(fragments(docs, classes.select("doc_id", "s1")), "fragments")
    single = sets.select("doc_id", F.explode("shingles").alias("band"))
    held = single.join(single.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "band").join(classes.select("doc_id", "n_shingles"), "doc_id")
    own = Window.partitionBy("doc_id")
    placed = held.select(
        "band",
        "doc_id",
        # Shingles of no other document come before all others.
        (F.col("n_shingles") - F.count("*").over(own) + F.row_number().over(own.orderBy("n", "band"))).alias("place"),
        (F.col("n_shingles") - F.ceil(F.col("n_shingles") * SIMILARITY_PERCENT / 100) + 1).alias("enough"),
    )
    return placed.filter("place <= enough").select("band", "doc_id")


def together(rows: DataFrame, key: str, weight: Column) -> DataFrame:
    """Deals the rows of each key to parts (key, low, high) such that every two of them meet in one.

    A key whose weights add up to no more than 1 is one part. Others are cut into blocks of about that weight, and a part holds two blocks.
    """
    large = rows.groupBy(key).agg(F.ceil(F.sum(weight)).alias("blocks")).filter("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = rows.join(F.broadcast(large), key, "left").withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return met.select(*rows.columns, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def whole_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``part``, cut anew so that no part goes across two batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        parts = batch["part"].to_numpy()
        last = int(np.searchsorted(parts, parts[-1]))
        if held and (last or held[0]["part"].iloc[0] != parts[0]):
            yield pd.concat([*held, batch.iloc[:last]], ignore_index=True)
            held = []
        elif last:
            yield batch.iloc[:last]
        held.append(batch.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def alike_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs (a, b) of groups that connect all groups with members of one part whose sizes and sketches allow a link."""
    for rows in whole_parts(batches):
        part, group, size = (rows[c].to_numpy() for c in ("part", "group", "n_shingles"))
        sketch = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint8).reshape(-1, ORDERS)
        crowd, found = group.copy(), []
        left = np.arange(len(rows))
        for step in range(1, len(rows)):
            left = left[: np.searchsorted(left, len(rows) - step)]
            left = left[part[left] == part[left + step]]
            if not len(left):
                break
            a = left[crowd[left] != crowd[left + step]]
            a = a[np.minimum(size[a], size[a + step]) * 100 >= np.maximum(size[a], size[a + step]) * SIMILARITY_PERCENT]
            for i in a[(sketch[a] == sketch[a + step]).sum(axis=1) >= LEAST_AGREEING]:
                if crowd[i] != crowd[i + step]:
                    found.append((group[i], group[i + step]))
                    crowd[crowd == crowd[i + step]] = crowd[i]
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def crowds(placed: DataFrame, classes: DataFrame) -> DataFrame:
    """``(crowd, doc_id, group, n_shingles, n)``: the documents of bands whose groups may have links, and how many their crowd has."""
    sketched = placed.join(classes.select("doc_id", "n_shingles", "sketch"), "doc_id")
    parts = together(sketched, "band", F.lit(1 / BLOCK_ROWS)).select(F.xxhash64("band", "low", "high").alias("part"), "group", "n_shingles", "sketch")
    alike = parts.repartition("part").sortWithinPartitions("part").mapInPandas(alike_groups, "a long, b long")
    crowd = components(alike).select(F.col("id").alias("group"), F.col("component").alias("crowd"))
    held = placed.select("doc_id", "group").distinct().join(crowd, "group").join(classes.select("doc_id", "n_shingles"), "doc_id")
    return stored(held.join(held.groupBy("crowd").agg(F.count("*").alias("n")), "crowd").select("crowd", "doc_id", "group", "n_shingles", "n"), "crowds")


def joining_links(part: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join all groups of a part with similar documents, from its rows of document and fragment."""
    part = part.sort_values("doc_id", ignore_index=True)
    docs, first, row_doc = np.unique(part["doc_id"], return_index=True, return_inverse=True)
    holder = np.repeat(row_doc, part["shingles"].map(len))
    shingle = np.unique(np.concatenate(part["shingles"].to_list()), return_inverse=True)[1]
    size = np.bincount(holder)
    ends = np.cumsum(size)
    group = np.unique(part["group"].to_numpy()[first], return_inverse=True)[1]
    links = []
    # Every pair of different groups has a member outside the largest one.
    for i in np.flatnonzero(group != np.bincount(group).argmax()):
        own = np.zeros(len(shingle), dtype=bool)
        own[shingle[ends[i] - size[i] : ends[i]]] = True
        shared = np.bincount(holder[own[shingle]], minlength=len(docs))
        for j in np.flatnonzero(100 * shared >= SIMILARITY_PERCENT * (size + size[i] - shared)):
            if group[i] != group[j]:
                links.append((docs[i], docs[j]))
                group[group == group[j]] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def crowd_links(docs: DataFrame, classes: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) that join the groups of each crowd, by the exact sizes of intersection and union."""
    sets = fragments(docs, classes.select("doc_id", "s1").join(members.select("doc_id"), "doc_id"))
    weight = F.greatest(F.lit(1 / BLOCK_ROWS), F.col("n_shingles") / BLOCK_SHINGLES)
    parts = together(members.select("crowd", "doc_id", "group", "n_shingles"), "crowd", weight).join(stored(sets, "fragments"), "doc_id")
    return parts.select("crowd", "low", "high", "doc_id", "group", "shingles").groupBy("crowd", "low", "high").applyInPandas(joining_links, "a long, b long")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """The group of near copies that every document belongs to.

    Takes doc_id (a whole number) and text. Documents are linked when they share at least
    ``SIMILARITY_PERCENT`` percent of all their distinct five-word shingles; a shorter text is one shingle, and a text
    without a word has none and no links. Returns doc_id, n_shingles and component_id, the smallest
    id reachable by links. Rows with a null id have no component; repeated rows are copies of each other.
    """
    signed = stored(signatures(docs), "signatures")
    same = ["n_shingles", "s1", "s2"]
    usable = signed.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    # Copies carry the same sketch and bands; the first row of each class speaks for it.
    lowest = usable.groupBy(*same).agg(F.min("doc_id").alias("doc_id"))
    classes = stored(usable.join(lowest, ["doc_id", *same], "left_semi").dropDuplicates(["doc_id"]), "classes")

    members = classes.select("doc_id", F.explode("bands").alias("band"))
    mask = F.xxhash64(F.pmod("band", F.lit(PIVOT_ORDERS)))  # orders the ids anew, so that documents meet different pivots
    ordered = F.col("doc_id").bitwiseXOR(mask)
    full = members.groupBy("band").agg(F.min(ordered).alias("pivot"), F.count("*").alias("n")).filter("n > 1")
    crowded = stored(members.join(full, "band").select("band", "doc_id", "n", F.col("pivot").bitwiseXOR(mask).alias("pivot")), "bands")
    weights = crowded.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    weighed = stored(crowded.join(weights, "doc_id").select("band", "doc_id", "weight", "pivot"), "bands")
    central = weighed.groupBy("band").agg(F.expr(CENTRAL).alias("centre")).select("band", (-F.col("centre.id")).alias("pivot"))
    met = weighed.select("doc_id", "pivot").unionByName(weighed.drop("pivot").join(central, "band").select("doc_id", "pivot"))
    met = stored(agreeing(paired(met), classes), "pairs")
    tried = stored(closest(met, F.col("a"), F.col("b")), "pairs")
    links = stored(similar(tried, docs, classes), "links")
    groups = stored(components(links), "groups")
    retried = stored(closest_of_groups(met, groups), "pairs")
    more = stored(similar(retried, docs, classes), "links")
    if more.take(1):
        links = links.unionByName(more)
        groups = stored(components(links), "groups")

    crowd = between_groups(weighed, groups).select("doc_id").distinct()
    rare = rare_shingles(docs, classes.join(crowd, "doc_id"))
    alike = crowds(between_groups(rare, groups), classes)
    few = alike.filter(F.col("n") <= PAIRED).select(F.col("crowd").alias("band"), "doc_id")
    apart = stored(agreeing(split_pairs(few, groups, tried.unionByName(retried)), classes), "pairs")
    last = stored(similar(apart, docs, classes).unionByName(crowd_links(docs, classes, alike.filter(F.col("n") > PAIRED))), "links")
    if last.take(1):
        groups = stored(components(links.unionByName(last)), "groups")

    named = lowest.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id")
    )
    found = signed.select("doc_id", *same).join(named, same, "left")
    alone = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", alone.alias("component_id"))


def group_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of near copies among all documents."""
    return near_copy_groups(read(spark, tables_dir, "documents"))
