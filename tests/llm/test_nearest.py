"""Exact vector search against comparing everything."""

from __future__ import annotations

import math
import random

import duckdb
import numpy as np
import pytest

from campaignscope.llm import nearest
from campaignscope.llm.nearest import NEAREST_VECTORS_SQL, highest_products, nearest_vectors, search_vectors

SCHEMA = "vec_id long, embedding array<double>, score int, rank int"


def expected(queries, candidates, best):
    usable = lambda rows: [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for query_id, query in usable(queries):
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in usable(candidates) if i != query_id)
        out += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:best], 1)]
    return sorted(out)


def found(spark, queries, candidates, best):
    table = lambda rows: spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)
    return sorted(map(tuple, search_vectors(table(queries), table(candidates), best).collect()))


def odd_vectors(rng):
    rows = [(i, [rng.gauss(0, 1) * (0.9**k) for k in range(20)]) for i in range(300)]
    rows += [(300 + i, rows[i % 3][1]) for i in range(60)]
    rows += [(400, None), (401, []), (402, [0.0] * 20), (403, [1.0, None]), (404, [math.nan] * 20), (405, [math.inf]), (406, [-3.0]), (None, [1.0])]
    return rows + [(407, [1e-300] * 20), (408, rows[0][1]), (408, rows[0][1])]


@pytest.mark.parametrize("best", [1, 5, 1000])
def test_search(spark, monkeypatch, best):
    monkeypatch.setattr(nearest, "CANDIDATES", 100)
    monkeypatch.setattr(nearest, "QUERIES", 30)
    rows = odd_vectors(random.Random(1))
    queries = rows[:360:4] + rows[360:-1]
    assert found(spark, queries, rows, best) == expected(queries, rows, best)


def test_search_of_huge_numbers(spark):
    rows = [(1, [1e9, 1.0]), (2, [3e4, 1.0]), (3, [3e4, 2.0]), (4, [1e30, 0.0])]
    assert found(spark, rows[:1], rows, 3) == [(1, 1, 4, 2**63 - 1), (1, 2, 3, 256**2 * (3 * 10**13 + 2)), (1, 3, 2, 256**2 * (3 * 10**13 + 1))]


def test_search_of_nothing(spark):
    assert found(spark, [], [(1, [1.0])], 5) == found(spark, [(1, [1.0])], [], 5) == found(spark, [(1, [1.0])], [(1, [1.0])], 5) == []


def test_hopeless_candidates_are_dropped():
    columns = np.floor(np.random.default_rng(2).normal(0, 256, (64, 5000)) * 0.8 ** np.arange(64)[:, None])
    kept, scores = highest_products(columns[:, 7], columns, nearest._left(columns), 5)
    every = columns[:, 7] @ columns
    assert len(kept) < 10 and set(np.argsort(-every)[:5]) <= set(kept) and (scores == every[kept]).all()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_nearest_vectors(spark, data_root, dataset):
    folder = data_root / dataset
    if not folder.exists():
        pytest.skip(f"no {dataset} tables")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'")
    assert sorted(map(tuple, nearest_vectors(spark, str(folder)).collect())) == sorted(con.sql(NEAREST_VECTORS_SQL).fetchall())
