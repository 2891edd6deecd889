import math
import random

import numpy as np
import pytest

from aqualedger.llm.vector_search import top_inner_products, whole_vectors

SCHEMA = "vec_id bigint, embedding array<float>, query_id string"


def brute_force(rows, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("seed,count,width", [(1, 900, 16), (2, 3, 4), (3, 0, 4)])
def test_equals_brute_force_with_ties_and_broken_vectors(spark, seed, count, width):
    rng = random.Random(seed)
    common = [round(rng.uniform(-1, 1) * 64) / 64 for _ in range(width)]
    rows = [(i, list(common) if i % 3 == 0 else [round(rng.gauss(0, 1) * 64) / 64 for _ in range(width)], "x") for i in range(count)]
    if count > 100:
        rows[7] = (7, None, "x")
        rows[50] = (50, [None] * width, "x")
        rows[100] = (100, [float("nan")] * width, None)
        rows[11] = (11, [float("inf")] + common[1:], "x")
        rows[150] = (150, [0.0] * width, "x")
        rows[12] = (12, common[:3], "x")
        rows.append((None, common, "x"))
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA))
    found = top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), 5)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5)


def test_parts_meet(spark, monkeypatch):
    from aqualedger.llm import vector_search
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 3)
    monkeypatch.setattr(vector_search, "VECTORS_AT_ONCE", 40)
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-2, 2) * (i % 7) for _ in range(8)], None) for i in range(400)]
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA))
    found = top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), 5)
    assert sorted(map(tuple, found.collect())) == [
        (q, r, i, s) for q, r, i, s in brute_force([(i, [float(np.float32(x)) for x in v], n) for i, v, n in rows], 5)]


def test_parts_too_short_for_a_query_are_left_out(spark, monkeypatch):
    from aqualedger.llm import vector_search
    monkeypatch.setattr(vector_search, "VECTORS_AT_ONCE", 20)
    rng = random.Random(6)
    scales = [8.0] * 30 + [1.0] * 100 + [0.01] * 70  # each length makes more than one part
    rows = [(i, [scale * x for x in (rng.choice([-1.0, 1.0]) for _ in range(4))], None) for i, scale in enumerate(scales)]
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA))
    found = top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), 5)
    assert sorted(map(tuple, found.collect())) == brute_force([(i, [float(np.float32(x)) for x in v], n) for i, v, n in rows], 5)
    longest = [4096.0, 4096.0, 512.0, 512.0, 5.0]
    queries = spark.createDataFrame([(1, 10.0, 5200.0), (2, 10.0, 5000.0), (3, 1.0, float("-inf")), (4, 1.0, 4500.0)], "vec_id bigint, length double, least double")
    assert sorted((r.vec_id, r.part) for r in vector_search.open_parts(queries, longest).collect()) == [
        (1, 1), (2, 1), (2, 2), (2, 3), (3, 1), (3, 2), (3, 3), (3, 4)]


def test_query_with_two_vectors(spark):
    vectors = spark.createDataFrame([(50, [1.0, 0.0]), (50, [0.0, 2.0]), (1, [3.0, 1.0])], "vec_id bigint, embedding array<double>")
    assert [tuple(r) for r in top_inner_products(vectors, vectors.filter("vec_id = 50"), 5).collect()] == [(50, 1, 1, 2)]
