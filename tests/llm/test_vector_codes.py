"""Vector codes against plain k-means in Python integers, on random vectors made up for the test."""

import math

import numpy as np
import pytest

from moodlens.llm import vector_codes


def plain(rows, parts=4, entries=256, rounds=4):
    """rows: (id, vector), all whole. Codes and errors in that order, and the codebooks."""
    numbers = [[math.floor(1024 * x) for x in v] for _, v in rows]
    width = len(numbers[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in numbers]
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], numbers[i]))
    books = [[cut[i][p] for i in order[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for x in cut:
                members[nearest(x[p], book)[1]].append(x[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, book)]
    found = [[nearest(x[p], books[p]) for p in range(parts)] for x in cut]
    return ["".join(f"{i:02x}" for _, i in f) for f in found], [sum(d for d, _ in f) for f in found], books


@pytest.mark.parametrize("scale", [0.05, 2000.0])
def test_codes_equal_plain_means(spark, scale):
    draw = np.random.default_rng(5)
    centers = draw.normal(size=(30, 8))
    whole = [(i, [float(np.float32(x)) for x in (centers[i % 30] + draw.normal(size=8) * 0.4) * scale]) for i in range(700)]
    whole += [(700 + i, whole[3][1]) for i in range(200)] + [whole[0]]
    broken = [(-5, None), (-4, [0.0] * 7 + [None]), (-3, [float("nan")] * 8), (-2, [float("inf")] * 8)]
    table = spark.createDataFrame(whole + broken, "vec_id long, embedding array<float>").repartition(5)
    coded, books = vector_codes.compress_vectors(table)
    codes, errors, want = plain(whole)
    assert books.tolist() == want
    assert sorted(map(tuple, coded.collect())) == sorted((i, c, e) for (i, _), c, e in zip(whole, codes, errors))


def test_few_vectors_and_other_lengths(spark):
    rows = [(1, [0.1, 0.2, 0.3, 0.4, 0.5]), (2, [0.5] * 5), (None, [0.1, 0.2, 0.3, 0.4, 0.5]), (4, [1.0])]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert books.shape == (4, 3, 2)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == {1: ("00000000", 0), 2: ("01010000", 0), None: ("00000000", 0)}
    empty, books = vector_codes.compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert empty.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [2.0e5] * 4)], "vec_id long, embedding array<double>"))
