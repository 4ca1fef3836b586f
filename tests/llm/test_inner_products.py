"""Largest inner products against a plain search over all pairs."""

import numpy as np
import pytest

from hazardlake.llm import inner_products

SCHEMA = "vec_id long, vector array<long>, rank string, score double, block int"


def nearest(rows: dict, queries: dict, k: int) -> list[tuple]:
    found = []
    for q, v in queries.items():
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(v, w)), c) for c, w in rows.items() if c != q)
        found += [(q, rank, c, -score) for rank, (score, c) in enumerate(scores[:k], 1)]
    return sorted(found)


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 0.5, 1) for i, v in rows], SCHEMA).repartition(5)


@pytest.mark.parametrize("kind", ["even", "skewed", "copies"])
def test_every_query_finds_its_largest_products(spark, monkeypatch, kind):
    monkeypatch.setattr(inner_products, "LONGEST", 40)
    monkeypatch.setattr(inner_products, "BLOCK_CELLS", 300)  # several blocks of queries
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(900, 12)) * (draw.lognormal(0, 1.5, (900, 1)) if kind == "skewed" else 1)
    if kind == "copies":  # a third of all vectors are the same
        vectors[::3] = vectors[0]
    rows = {int(k): np.floor(256 * v).astype(int).tolist() for k, v in enumerate(vectors)}
    rows[5], rows[7], rows[2**40] = [0] * 12, [-40_000_000] * 12, [40_000_000] * 12
    queries = {k: v for k, v in rows.items() if k % 10 == 0 or k in (5, 7)}
    found = inner_products.largest_products(table(spark, rows.items()), table(spark, queries.items()), 5).collect()
    assert sorted(tuple(r) for r in found) == nearest(rows, queries, 5)


def test_odd_rows_and_few_candidates(spark):
    rows = [(1, [1, 2]), (2, [3, 4]), (2, [3, 4]), (3, None), (None, [9, 9]), (4, [None, 1]), (5, [0, 0])]
    whole = {1: [1, 2], 2: [3, 4], 5: [0, 0]}
    found = inner_products.largest_products(table(spark, rows), table(spark, rows), 5).collect()
    assert sorted(tuple(r) for r in found) == nearest(whole, whole, 5)


def test_empty_tables_give_no_rows(spark):
    some, none = table(spark, [(1, [1, 2])]), table(spark, [(1, [1, 2])]).limit(0)
    for vectors, queries in ((some, none), (none, some), (some, some)):
        found = inner_products.largest_products(vectors, queries)
        assert found.columns == ["query_id", "rank", "vec_id", "score"] and found.count() == 0
