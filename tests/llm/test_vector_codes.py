"""Vector codes against plain rounds that look at every entry for every part."""

import numpy as np
import pytest

from tallyspark.llm import vector_codes

NAN = float("nan")


def plain_codes(rows, parts, entries, rounds):
    rows = np.floor(np.array(rows, np.float64) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(rows, parts, axis=1):
        book = part[:entries].copy()
        for _ in range(rounds):
            near = ((part[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for entry in set(near.tolist()):
                held = part[near == entry]
                book[entry] = held.sum(axis=0) // len(held)
        distance = ((part[:, None] - book) ** 2).sum(axis=2)
        codes.append(distance.argmin(axis=1))
        errors = errors + distance.min(axis=1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in row) for row in np.transpose(codes).tolist()], errors.tolist(), np.array(books)


@pytest.mark.parametrize("scale", [0.002, 0.1, 5.0, 9000.0])
def test_codes_match_plain_rounds(spark, scale):
    """Small scales give many equally near entries, the largest one needs whole-number products."""
    r = np.random.default_rng(3)
    rows = (r.standard_normal((300, 8)) * scale).astype(np.float32).tolist()
    df = spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, rest string, codes string")
    coded, books = vector_codes.compress(df.repartition(5), parts=4, entries=20, rounds=4)
    codes, errors, plain_books = plain_codes(rows, 4, 20, 4)
    found = coded.orderBy("vec_id").collect()
    assert coded.columns == ["vec_id", "rest", "codes", "code", "error"]
    assert [r.code for r in found] == codes
    assert [r.error for r in found] == errors
    assert (books == plain_books).all()


def test_vectors_that_hold_no_numbers_are_dropped(spark):
    rows = [(1, None), (2, [1.0, None]), (3, [NAN, 1.0]), (4, [float("inf"), 1.0]), (5, [0.5, 1.0]), (5, [0.5, 1.0]),
            (6, [1.0, 2.0, 3.0]), (0, []), (None, [0.25, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    coded, books = vector_codes.compress(df, parts=2)
    assert sorted(((r.vec_id or 0), r.code, r.error) for r in coded.collect()) == [(0, "0000", 0), (5, "0100", 0), (5, "0100", 0)]
    assert books[0].tolist() == [[256], [512], [512]]


def test_no_vectors_give_no_rows(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.columns == ["vec_id", "code", "error"] and coded.collect() == [] and books.size == 0


def test_only_moved_entries_meet_parts_whose_entry_stayed():
    r = np.random.default_rng(1)
    rows, entries = r.integers(0, 5, (500, 3)), r.integers(0, 5, (12, 3))
    code, error = vector_codes.reassign(rows, entries, np.ones(12, bool), np.full(500, -1), np.zeros(500, np.int64))
    changed = entries.copy()
    changed[[2, 7]] = [[1, 1, 1], [4, 0, 2]]
    moved = (changed != entries).any(axis=1)
    code, error = vector_codes.reassign(rows, changed, moved, code, error)
    distance = ((rows[:, None] - changed) ** 2).sum(axis=2)
    assert (code == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()
