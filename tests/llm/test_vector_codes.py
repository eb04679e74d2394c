"""Vector codes against a plain search of all entries. All vectors are made up."""

import numpy as np
import pytest

from lexlog.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows, parts, entries, rounds):
    kept = [(i, [int(np.floor(np.float64(np.float32(x)) * 4096)) for x in v], label) for i, v, label, _ in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    cut = np.array([v for _, v, _ in kept], dtype=np.int64).reshape(len(kept), parts, -1).transpose(1, 0, 2)
    order = sorted(range(len(kept)), key=lambda i: kept[i][:2])[:entries]
    books = cut[:, order].copy()
    for _ in range(rounds + 1):
        distances = ((cut[:, :, None] - books[:, None]) ** 2).sum(axis=-1)
        nearest = distances.argmin(axis=-1)
        before = books.copy()
        for p in range(parts):
            for e in set(nearest[p].tolist()):
                books[p, e] = cut[p, nearest[p] == e].sum(axis=0) // (nearest[p] == e).sum()
    codes = ["".join(f"{x:02x}" for x in nearest[:, i]) for i in range(len(kept))]
    return sorted((k[0], k[2] is None, k[2] or 0, c, int(e)) for k, c, e in zip(kept, codes, distances.min(axis=-1).sum(axis=0))), before


def test_codes_equal_a_search_of_all_entries(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).round(1).tolist(), [None, 1, 2][i % 3], "x") for i in range(120)]
    rows += [rows[5], rows[5], (5, [0.5] * 8, 1, "y"), (200, None, 1, None), (201, [], 1, None), (202, [1.0] * 7 + [None], 1, None)]
    rows += [(203, [1.0] * 7 + [float("nan")], 1, None), (204, [1.0] * 7 + [float("-inf")], None, None), (205, [0.0] * 8, None, None)]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=4, entries=6, rounds=3)
    expected, expected_books = brute_force(rows, 4, 6, 3)
    assert sorted((r.vec_id, r.label is None, r.label or 0, r.code, r.error) for r in codes.collect()) == expected
    assert (books == expected_books).all()


def test_search_finds_the_nearest_entry_with_ties_to_the_lower_number():
    rng = np.random.default_rng(4)
    points, entries = rng.integers(-3, 4, (500, 3)), rng.integers(-3, 4, (16, 3))  # small numbers: many ties and equal entries
    found, distance = vector_codes.nearest_entries(points, entries)
    every = ((points[:, None] - entries[None]) ** 2).sum(axis=-1)
    assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_no_vectors_and_fewer_vectors_than_entries(spark):
    codes, _ = vector_codes.compress(spark.createDataFrame([(1, None, 1, None)], SCHEMA))
    assert codes.collect() == []
    codes, _ = vector_codes.compress(spark.createDataFrame([(7, [1.0] * 8, None, None)], SCHEMA))
    assert [(r.vec_id, r.code, r.error) for r in codes.collect()] == [(7, "00" * 8, 0)]


def test_vectors_that_cannot_be_cut_evenly_are_an_error(spark):
    with pytest.raises(Exception, match="equal parts"):
        vector_codes.compress(spark.createDataFrame([(7, [1.0] * 9, None, None)], SCHEMA))
