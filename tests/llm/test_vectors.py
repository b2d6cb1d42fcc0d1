"""Exact vector search against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from flowlens.llm import vectors

SCHEMA = "vec_id bigint, embedding array<double>, id string"


def nearest(rows, asked, k):
    """Every query's best products, from whole Python numbers."""
    def scaled(row):
        vec = row[1]
        if row[0] is None or vec is None or any(x is None or not math.isfinite(x) for x in vec):
            return None
        return row[0], [math.floor(1024 * x) for x in vec]
    usable = [r for r in map(scaled, rows) if r]
    out = []
    for query_id, query in {(r[0], tuple(r[1])) for r in map(scaled, asked) if r}:
        scores = sorted((-sum(a * b for a, b in zip(query, vec)), vec_id)
                        for vec_id, vec in usable if vec_id != query_id)
        out += [(query_id, i + 1, vec_id, -score) for i, (score, vec_id) in enumerate(scores[:k])]
    return sorted(out)


def made_up_vectors(scale):
    rng = random.Random(4)
    rows = [(i, [float(rng.choice([-1, 0, 0.5, 1, rng.random()]) * scale) for _ in range(6)], "x")
            for i in range(700)]
    rows += [(700 + i, rows[3][1], "copy") for i in range(300)]
    return rows + [rows[5], (2000, None, None), (2001, [1.0, None], None), (None, [1.0], None),
                   (2003, [math.nan, 1.0], None), (2004, [math.inf], None), (2100, [], None),
                   (2200, [0.5, -0.5], "short"), (2200, [0.25], "same id")]


@pytest.mark.parametrize("scale", [1, 1e3, 2e5])
def test_lists_equal_brute_force(spark, scale):
    rows = made_up_vectors(scale)
    asked = [r for r in rows if r[0] is not None and r[0] % 100 == 0]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = vectors.nearest_by_product(df, df.where("vec_id % 100 = 0"))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == nearest(rows, asked, 10)


def test_many_shards_merge_as_a_tree(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_BYTES", 1500)
    monkeypatch.setattr(vectors, "MERGED", 3)
    rows = made_up_vectors(1)[:400]
    df = spark.createDataFrame(rows, SCHEMA)
    found = vectors.nearest_by_product(df, df.where("vec_id % 50 = 0"), k=4)
    assert sorted(map(tuple, found.collect())) == nearest(rows, [r for r in rows if r[0] % 50 == 0], 4)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0], "a")], SCHEMA)
    two = one.unionByName(spark.createDataFrame([(7, [-3.0], "b")], SCHEMA))
    assert vectors.nearest_by_product(one, one).collect() == []
    assert [tuple(r) for r in vectors.nearest_by_product(two, one).collect()] == [
        (0, 1, 7, -3 * 1024 * 1024)]
    assert vectors.nearest_by_product(one.where("false"), one.where("false")).collect() == []


def test_tasks_hold_a_bounded_shard():
    shards, groups = vectors._grid(10 ** 9, 10 ** 7, 520, 4000)
    assert 10 ** 9 * 520 / shards <= vectors.SHARD_BYTES and shards * groups >= 4000
    assert vectors._grid(0, 0, 8, 8) == (8, 1)


def test_products_beyond_double_precision():
    big = np.array([[2.0 ** 30, 1.0], [2.0 ** 30, 2.0]])
    shard = vectors.Shard(np.array([1, 2]), big)
    _, found, score = shard.top(np.array([9]), np.array([[2.0 ** 30, 1.0]]), 2)
    assert found.tolist() == [2, 1] and score.tolist() == [2 ** 60 + 2, 2 ** 60 + 1]
