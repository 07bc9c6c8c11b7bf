"""Search by rotated one-bit codes against a full comparison."""

import math
import random

from cyclelife.llm import bit_codes


def _cosine(a, b):
    return sum(x * y for x, y in zip(a, b, strict=True)) / math.sqrt(sum(x * x for x in a)) / math.sqrt(sum(y * y for y in b))


def _nearest(vectors, query, k=5):
    scores = sorted((-_cosine(vectors[query], v), i) for i, v in vectors.items() if i != query)
    return [(i, -s) for s, i in scores[:k]]


def _found(table, where="vec_id % 20 = 0"):
    found = {}
    for r in sorted(bit_codes.neighbours(table, where).collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_most_true_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(bit_codes, "BLOCK_VALUES", 40_000)
    monkeypatch.setattr(bit_codes, "QUERY_BLOCK", 30)
    draw = random.Random(5)
    vectors = {i: [draw.gauss(0, 1) * (1 + i % 3) for _ in range(70)] for i in range(2000)}
    # A group of near copies.
    vectors |= {i: [x + draw.gauss(0, 0.05) for x in vectors[7]] for i in range(2000, 2300)}
    found = _found(spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<double>"))
    assert set(found) == set(range(0, 2300, 20))
    hits = 0
    for query, near in found.items():
        want = _nearest(vectors, query)
        hits += len({i for i, _ in want} & {i for i, _ in near})
        for i, score in near:
            assert math.isclose(score, _cosine(vectors[query], vectors[i]), abs_tol=1e-12)
    assert hits >= 0.97 * 5 * len(found)


def test_copies_odd_vectors_and_small_tables(spark):
    same = {i: [0.3, -2.0, 0.7] for i in range(0, 90)}
    odd = [(100, None, 1), (101, [1.0, None, 2.0], 1), (102, [math.nan, 1.0, 1.0], 1), (103, [math.inf, 1.0, 1.0], 1),
           (104, [0.0, 0.0, 0.0], 1), (105, [], 1), (None, [1.0, 1.0, 1.0], 1), (120, [1.0, 2.0], 1), (121, [2.0, 1.0], 1),
           (140, [5.0], 1), (0, [0.3, -2.0, 0.7], 1)]
    table = spark.createDataFrame([(i, v, 1) for i, v in same.items()] + odd, "vec_id long, embedding array<double>, rank int")
    found = _found(table)
    # Ties go to the smaller id, and a repeated row is no neighbour of itself.
    assert [i for i, _ in found[0]] == [1, 2, 3, 4, 5]
    assert [i for i, _ in found[20]] == [0, 0, 1, 2, 3]
    assert [(i, round(s, 12)) for i, s in found[120]] == [(121, 0.8)]
    assert set(found) == {0, 20, 40, 60, 80, 120}
    assert bit_codes.neighbours(table.where("false"), "true").count() == 0
