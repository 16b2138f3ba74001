"""Exact search for the highest inner products, by columnar branch and bound.

Vectors lie in vertical layout, one row per dimension. Scores build up a few dimensions at a time
for all candidates at once. After each step, the length of what is left of a candidate and of the
query bounds the rest of their product, and candidates that can't reach the best ones any more are
dropped from the columns still to be read.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignscope.llm.storage import Workspace
from campaignscope.sources.tables import read_table

BEST = 5                       # results per query
SCALE = 256                    # components become whole numbers of this fraction
EVERY = 50                     # rows whose id it divides are the queries
STEP = 8                       # dimensions added between two bounds
COMPACT = 4                    # columns are copied once at most one in so many candidates is left
CANDIDATES = 16_384            # vectors that a task searches at once
FEWEST = 2_048                 # and at least, where fewer than that would keep all cores busy
QUERIES = 16_384               # queries that a task answers at once
TASKS = 10_000
EXACT = 2.0**53                # doubles hold all whole numbers up to this one

FOUND = "query_id long, vec_id long, score long"


def _columns(vectors: pa.Array, scale: int) -> np.ndarray:
    """Whole numbers floor(scale * x) in vertical layout; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(np.asarray(vectors.offsets))
    filled = np.zeros((lengths.max(initial=0), len(lengths)))
    filled.T[np.arange(len(filled)) < lengths[:, None]] = np.asarray(vectors.flatten(), np.float64)
    return np.floor(filled * scale)


def _left(columns: np.ndarray) -> np.ndarray:
    """Length of each vector from every ``STEP``-th dimension on, rounded up a little."""
    squares = [np.square(columns[at:at + STEP]).sum(axis=0) for at in range(0, len(columns), STEP)]
    return np.sqrt(np.cumsum([np.zeros(columns.shape[1]), *squares[::-1]], axis=0)[::-1]) * (1 + 1e-9)


def highest_products(query: np.ndarray, columns: np.ndarray, left: np.ndarray, best: int, skipped: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Candidates among which the ``best`` highest inner products with the query are, ties included, and their products.

    ``columns`` has a row per dimension and a column per candidate, ``left`` comes from ``_left``.
    """
    alive, rest, own = np.arange(columns.shape[1]), columns, _left(query[:, None])[:, 0]
    score = np.zeros(len(alive))
    if skipped is not None:
        score[skipped] = -np.inf
    for step, at in enumerate(range(0, len(query), STEP), 1):
        score += query[at:at + STEP] @ rest[:STEP]
        rest = rest[STEP:]
        if len(alive) <= best or 2 * own[step] > own[0]:  # most of the query is still to come, so nothing could be dropped
            continue
        room = own[step] * left[step, alive]
        possible = np.flatnonzero(score + room >= np.partition(score - room, -best)[-best])
        if not len(rest) or COMPACT * len(possible) < len(alive):
            alive, score, rest = alive[possible], score[possible], rest.take(possible, axis=1)
    known = score > -np.inf
    return alive[known], score[known]


def _search(scale: int, best: int) -> Callable:
    """The best candidates of one block for each query of another."""

    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        ids, query_ids = np.asarray(candidates["vec_id"]), np.asarray(queries["vec_id"])
        columns, asked = _columns(candidates["vector"], scale), _columns(queries["vector"], scale)
        size = max(len(columns), len(asked))
        columns, asked = (np.pad(x, ((0, size - len(x)), (0, 0))) for x in (columns, asked))
        whole = np.sqrt(np.square(columns).sum(axis=0).max(initial=0)) * np.sqrt(np.square(asked).sum(axis=0).max(initial=0)) < EXACT
        order = np.argsort(-np.square(columns).sum(axis=1), kind="stable")  # dimensions that say most come first
        columns, asked = np.ascontiguousarray(columns[order]), asked[order]
        left, by_id = _left(columns), np.argsort(ids, kind="stable")
        found = []
        for query_id, query in zip(query_ids, asked.T):
            a, b = np.searchsorted(ids, query_id, "left", by_id), np.searchsorted(ids, query_id, "right", by_id)
            own = np.zeros(len(ids), bool)
            own[by_id[a:b]] = True
            if whole:
                near, score = highest_products(query, columns, left, best, own if a < b else None)
                score = score.astype(np.int64)
            else:  # numbers beyond doubles are multiplied as Python integers
                near = np.flatnonzero(~own)
                exact = np.array([int(x) for x in query], object) @ np.frompyfunc(int, 1, 1)(columns[:, near])
                score = np.clip(exact, np.iinfo(np.int64).min, np.iinfo(np.int64).max).astype(np.int64)
            first = np.lexsort((ids[near], -score.astype(object) if not whole else -score))[:best]
            found.append((np.full(len(first), query_id), ids[near[first]], score[first]))
        return pa.table({k: np.concatenate([np.zeros(0, np.int64), *x]) for k, x in zip(("query_id", "vec_id", "score"), zip(*found))})

    return run


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Vectors with an id that neither are null nor hold a null or non-finite component."""
    finite: Column = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), F.col(vector).cast("array<double>").alias("vector")).where("vec_id IS NOT NULL").where(finite)


def search_vectors(queries: DataFrame, candidates: DataFrame, best: int = BEST, scale: int = SCALE, vector: str = "embedding") -> DataFrame:
    """The ``best`` candidates of every query by inner product, exact, ties going to the smaller vec_id.

    Input columns: vec_id and a vector of numbers, whose components x count as floor(scale * x).
    Vectors that are null, or hold a null or non-finite component, and rows without vec_id take no part.
    A shorter vector counts as ending in zeros. A query isn't compared with candidates of its own id.
    Of queries with one id, the smallest vector counts; repeated candidates are listed once each.
    Products beyond a long are cut to its range.

    Returns query_id, rank (from 1), vec_id and score; fewer rows where there are fewer candidates.

    Queries and candidates are dealt into blocks of bounded size by a hash of their ids, and every two
    blocks meet in one task, so neither side has to fit into memory and no id is hotter than others.
    """
    work = Workspace(candidates.sparkSession, "nearest")
    asked = work.keep(_usable(queries, vector).groupBy("vec_id").agg(F.min("vector").alias("vector")))
    every = _usable(candidates, vector)
    parts = lambda rows, size: max(1, -(-rows // size))
    n = candidates.count()
    groups, cores = parts(asked.count(), QUERIES), candidates.sparkSession.sparkContext.defaultParallelism
    blocks = max(parts(n, CANDIDATES), min(parts(n, FEWEST), cores))
    dealt_out = lambda side: side.repartition(min(TASKS, groups * blocks), "block", "part").groupBy("block", "part")  # by number, or small blocks would share a task
    all_of = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    dealt = lambda n, *by: F.pmod(F.xxhash64(*by), F.lit(n).cast("long"))
    candidate_side = every.withColumn("block", dealt(blocks, "vec_id", F.monotonically_increasing_id())).withColumn("part", all_of(groups))
    query_side = asked.withColumn("part", dealt(groups, "vec_id")).withColumn("block", all_of(blocks))
    met = dealt_out(candidate_side).cogroup(dealt_out(query_side))
    found = met.applyInArrow(_search(scale, best), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings of every ``EVERY``-th one, among all embeddings of the folder."""
    vectors = read_table(spark, folder, "embeddings", ("vec_id", "embedding"))
    return search_vectors(vectors.where(F.col("vec_id") % EVERY == 0), vectors)


# Reference SQL (DuckDB dialect) that compares every query with every vector.
NEAREST_VECTORS_SQL = f"""
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor({SCALE} * x::DOUBLE)) AS parts FROM embeddings
  WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding) AND len(list_filter(embedding, lambda x: NOT isfinite(x))) = 0),
scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.parts, c.parts)::BIGINT AS score
  FROM v q JOIN v c ON q.vec_id % {EVERY} = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= {BEST}
"""
