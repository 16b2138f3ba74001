"""Near-duplicate vectors by NN-descent: a neighbour graph refined through neighbours of neighbours."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignscope.llm.components import connected_components
from campaignscope.llm.grouping import group_for_join
from campaignscope.llm.storage import Workspace
from campaignscope.sources.tables import read_table

NEIGHBOURS = 8                 # first length of a list of linked or of unlinked neighbours
TABLES = 6                     # random groupings that start or restart the graph
BLOCK = 256                    # vectors of a random grouping's group on average, at most
COMPARED = 1024                # vectors compared with each other in one task's memory
SETTLED = 0.02                 # share of new list entries at which refinement ends
AUDITED = 1024                 # vectors whose links are also found by brute force
LEAST_RECALL = 0.97
ROUNDS = 6                     # groupings are restarted so often before all vectors are compared

_log = logging.getLogger(__name__)


def _unit(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 in double precision, shorter ones padded, and their dimensions."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    size = np.diff(np.asarray(lists.offsets))
    filled = np.zeros((len(size), size.max(initial=1)))
    filled[np.arange(filled.shape[1]) < size[:, None]] = np.asarray(lists.flatten(), np.float64)
    filled /= np.abs(filled).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return filled / np.linalg.norm(filled, axis=1, keepdims=True), size


def _cosines(lists: pa.Array, others: pa.Array | None = None) -> np.ndarray:
    """Cosine of every two vectors, -1 for those of different dimension."""
    unit, size = _unit(lists)
    other, other_size = (unit, size) if others is None else _unit(others)
    width = max(unit.shape[1], other.shape[1])
    unit, other = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (unit, other))
    return np.where(size[:, None] == other_size, np.clip(unit @ other.T, -1, 1), -1)


def _connecting(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect all that the given ones connect."""
    left, ends, others = linked.any(axis=1), [], []
    for root in np.flatnonzero(left):
        reached = [root] if left[root] else []
        left[root] = False
        for node in reached:
            new = np.flatnonzero(linked[node] & left)
            left[new] = False
            reached.extend(new)
            ends.extend([node] * len(new))
            others.extend(new)
    return np.array(ends, int), np.array(others, int)


def _compare(ids: np.ndarray, cosines: np.ndarray, threshold: float, length: int, worst: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """For each vector its nearest linked and unlinked ones, leaving out what its lists already beat, and links that connect all linked ones."""
    np.fill_diagonal(cosines, -2)
    linked, k = cosines >= threshold, min(length, len(ids) - 1)
    rows, nears = [np.zeros(0, int)], [np.zeros(0, int)]
    for side, chosen in enumerate((~linked, linked)):
        if k > 0 and (side == 0 or linked.any()):
            among = np.where(chosen, cosines, -2)
            near = np.argpartition(-among, k - 1, axis=1)[:, :k].ravel()
            row = np.repeat(np.arange(len(ids)), k)
            good = among[row, near] > (-1 if worst is None else worst[row, side])
            rows.append(row[good])
            nears.append(near[good])
    row, near = np.concatenate(rows), np.concatenate(nears)
    a, b = _connecting(linked)
    row, near, connects = np.concatenate([row, a]), np.concatenate([near, b]), np.arange(len(row) + len(a)) >= len(row)
    return {"node": ids[row], "other": ids[near], "cosine": cosines[row, near], "connects": connects}


GRAPH = "node long, other long, cosine double, connects boolean"


def _start(threshold: float, length: int) -> Callable:
    return lambda block: pa.table(_compare(np.asarray(block["node"]), _cosines(block["vector"]), threshold, length))


def _refine(threshold: float, length: int) -> Callable:
    """Compare the neighbours of each of a block's centres with each other."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("centre").combine_chunks()
        centres, ids = np.asarray(block["centre"]), np.asarray(block["node"])
        worst = np.stack([np.asarray(block["worst"]), np.asarray(block["worst_linked"])], axis=1)
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(centres)) + 1, [len(centres)]])
        found = [_compare(ids[a:b], _cosines(block["vector"].slice(a, b - a)), threshold, length, worst[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.table({k: np.concatenate([x[k] for x in found]) for k in found[0]})

    return run


def _shorten(graph: DataFrame, found: DataFrame, threshold: float, length: int) -> DataFrame:
    """Neighbour lists with what was found: the nearest linked and the nearest unlinked vectors of each one."""
    listed = graph.withColumn("fresh", F.lit(False)).union(found.where("NOT connects").drop("connects").withColumn("fresh", F.lit(True)))
    pairs = listed.groupBy("node", "other").agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh"))
    order = Window.partitionBy("node", F.col("cosine") >= threshold).orderBy(F.desc("cosine"), "other")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= length).drop("place")


def _random_groups(vectors: DataFrame, sample: pa.Table, n: int, dimensions: int, first_table: int, threshold: float, length: int) -> DataFrame:
    """Neighbours within groups that share the sides of random planes; groups of over ``COMPARED`` are split by a hash.

    Planes pass through the middle of the sample, so that vectors with a common direction are parted too.
    Planes seldom part near vectors, but a hash mostly does. So there are enough planes that few groups need one.
    """
    bits = int(np.ceil(np.log2(max(1, n / BLOCK))))
    rng = np.random.default_rng(first_table)
    planes = rng.standard_normal((TABLES, bits, dimensions))

    def padded(lists):
        unit, _ = _unit(lists)
        return np.pad(unit, ((0, 0), (0, dimensions - unit.shape[1])))

    middle = np.median(padded(sample["vector"]) @ planes.transpose(0, 2, 1), axis=1)

    def sides(batches):
        for batch in batches:
            unit = padded(batch.column("vector"))
            for table in range(TABLES):
                side = (unit @ planes[table].T > middle[table]) @ (1 << np.arange(bits)) if bits else np.zeros(len(unit), int)
                key = pa.array(side * TABLES + table, pa.int64())
                yield pa.RecordBatch.from_arrays([key, batch.column("node"), batch.column("vector")], ["key", "node", "vector"])

    grouped = vectors.mapInArrow(sides, "key long, node long, vector array<double>")
    parts = grouped.groupBy("key").agg(F.ceil(F.count("*") / COMPARED).alias("parts"))
    part = F.pmod(F.xxhash64("node", "key", F.lit(first_table)), "parts")
    return grouped.join(parts, "key").groupBy("key", part.alias("part")).applyInArrow(_start(threshold, length), GRAPH)


def _refined(graph: DataFrame, vectors: DataFrame, n: int, threshold: float, length: int) -> DataFrame:
    """One step of descent: neighbours of a common neighbour are compared, where any of them is new."""
    linked = F.col("cosine") >= threshold
    last = lambda side: F.when(F.count_if(side) < length, -1.0).otherwise(F.min(F.when(side, F.col("cosine"))))
    worst = graph.groupBy("node").agg(last(~linked).alias("worst"), last(linked).alias("worst_linked"))
    order = Window.partitionBy("centre").orderBy(F.xxhash64("centre", "node"))
    back = graph.select(F.col("other").alias("centre"), "node").withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= length
    ).drop("place")
    members = graph.select(F.col("node").alias("centre"), F.col("other").alias("node")).union(back).distinct()
    changed = graph.where("fresh").select(F.explode(F.array("node", "other")).alias("centre")).distinct()
    met = members.join(changed, "centre", "left_semi").join(vectors.join(worst, "node"), "node")
    return met.groupBy(F.pmod(F.xxhash64("centre"), F.lit(1 + n // BLOCK))).applyInArrow(_refine(threshold, length), GRAPH)


def _saturated(graph: DataFrame, threshold: float, length: int) -> bool:
    """Whether some vector's list is full of linked neighbours, so that it may have more."""
    return not graph.where(F.col("cosine") >= threshold).groupBy("node").count().where(F.col("count") >= length).isEmpty()


def _meetings(members: DataFrame) -> DataFrame:
    """Members of a group once for every block of theirs, so that each two of its ``parts`` blocks meet in one pair (low, high)."""
    members = members.withColumn("part", F.pmod(F.xxhash64("node"), "parts")).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return members.withColumn("low", F.least("part", "with")).withColumn("high", F.greatest("part", "with"))


def _all_links(vectors: DataFrame, n: int, threshold: float) -> DataFrame:
    """Links that connect all linked vectors, from a comparison of every two blocks."""

    def connect(block: pa.Table) -> pa.Table:
        cosines = _cosines(block["vector"])
        np.fill_diagonal(cosines, -2)
        ids, (a, b) = np.asarray(block["node"]), _connecting(cosines >= threshold)
        return pa.table({"node": ids[a], "other": ids[b]})

    blocks = F.lit(-(-n // (COMPARED // 2))).cast("long")
    return _meetings(vectors.withColumn("parts", blocks)).groupBy("low", "high").applyInArrow(connect, "node long, other long")


def _count_links(threshold: float) -> Callable:
    """Links within one block of a component, or between two, weighed by copies."""

    def run(block: pa.Table) -> pa.Table:
        ids, part, copies = (np.asarray(block[x]) for x in ("node", "part", "copies"))
        linked = _cosines(block["vector"]) >= threshold
        np.fill_diagonal(linked, False)
        if part.min() != part.max():  # pairs within a block are counted when it meets itself
            linked &= part[:, None] != part
        return pa.table({"node": ids, "links": linked @ copies})

    return run


def _audit(sample: pa.Table, components: np.ndarray, threshold: float) -> Callable:
    """Links of the sample with all vectors, and how many of them lie within a component."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, COMPARED):
                part = batch.slice(at, COMPARED)
                linked = _cosines(pa.chunked_array([part.column("vector")]), sample["vector"]) >= threshold
                linked &= np.asarray(part.column("node"))[:, None] != np.asarray(sample["node"])
                together = linked & (np.asarray(part.column("component"))[:, None] == components)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(components))), pa.array(linked.sum(axis=0)), pa.array(together.sum(axis=0))], ["place", "links", "found"]
                )

    return run


def least_recall(links: np.ndarray, found: np.ndarray) -> float:
    """Mean share of a vector's links that were found, for vectors with few links or for those with many, whichever is less."""
    share = found / np.maximum(links, 1)
    return min((share[x].mean() for x in ((links > 0) & (links <= NEIGHBOURS), links > NEIGHBOURS) if x.any()), default=1.0)


def link_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group what links connect.

    Equal vectors are one node. The neighbour graph starts from random groupings and is refined
    by comparing neighbours of neighbours. Lists of neighbours are short, so every comparison also
    stores links that connect all it found over the threshold, and these give components. A
    component is then compared in full, block by block, and only counts leave a task.

    Links of ``AUDITED`` vectors are also found by brute force against all others. Vectors with few
    links and those with many are judged apart, so that a large group doesn't hide lost pairs. While
    fewer than ``LEAST_RECALL`` of a vector's links lie within its component on average, the graph
    is extended from new groupings, with lists of twice the length if some are full of links. If
    ``ROUNDS`` groupings don't suffice, every two blocks of vectors are compared, which is exact
    but takes time with the square of their number.

    Input columns: vec_id and embedding. Returns vec_id, n_links (other vectors linked directly),
    component_id (smallest id reachable) and kept (whether that is the vector itself), one row
    per input row. Vectors that are null, zero, or hold a null or non-finite component link with
    nothing, as do those of different dimension. A null id is kept and has a null component.
    """
    work = Workspace(vectors.sparkSession, "vectors")
    every = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = every.where("vec_id IS NOT NULL").where(finite).withColumn("same", F.sha2(F.array_join(F.transform("vector", lambda x: (x + 0.0).cast("string")), ","), 256))
    usable = work.keep(usable)
    nodes = work.keep(usable.groupBy("same").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    n, dimensions = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    component, links = F.lit(None).cast("long"), F.lit(0)
    if n:
        plain = nodes.select("node", "vector")
        sample = plain.orderBy(F.xxhash64("node")).limit(AUDITED).toArrow()
        length = NEIGHBOURS
        graph, links_found = plain.sparkSession.createDataFrame([], "node long, other long, cosine double"), []

        def extended(found: DataFrame) -> DataFrame:
            found = work.keep(found)
            links_found.append(found.where("connects"))
            return work.keep(_shorten(graph.select("node", "other", "cosine"), found, threshold, length))

        for round_ in range(ROUNDS):
            graph = extended(_random_groups(plain, sample, n, dimensions, TABLES * round_, threshold, length))
            while graph.where("fresh").count() > SETTLED * graph.count():
                graph = extended(_refined(graph, plain, n, threshold, length))
            reached = connected_components(reduce(DataFrame.union, links_found).select("node", "other"), work)
            placed = plain.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
            known = {r.node: r.component for r in reached.join(F.broadcast(plain.sparkSession.createDataFrame(sample.select(["node"]))), "node").collect()}
            components = np.array([known.get(x, x) for x in sample["node"].to_pylist()])
            audited = placed.mapInArrow(_audit(sample, components, threshold), "place long, links long, found long").groupBy("place").agg(
                F.sum("links"), F.sum("found")
            ).toArrow()
            recall = least_recall(*(np.asarray(audited.column(k)) for k in (1, 2)))
            _log.info("round %d: recall %.3f of audited links", round_, recall)
            if recall >= LEAST_RECALL:
                break
            if _saturated(graph, threshold, length):
                length *= 2
        else:
            _log.warning("only %.3f of audited links were found in %d rounds; all vectors are compared", recall, ROUNDS)
            reached = connected_components(_all_links(plain, n, threshold), work)
        sizes = group_for_join(reached, ["component"], F.ceil(F.count("*") / (COMPARED / 2)).alias("parts"))
        members = reached.join(sizes, "component").join(nodes.drop("same"), "node")
        counted = _meetings(members).groupBy("component", "low", "high").applyInArrow(
            _count_links(threshold), "node long, links long"
        ).groupBy("node").agg(F.sum("links").alias("links"))
        nodes = nodes.join(counted, "node", "left").join(reached, "node", "left")
        component, links = F.coalesce("component", "node"), F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    grouped = usable.select("vec_id", "same").distinct().join(nodes.select("same", component.alias("found"), links.alias("n_links")), "same")
    found = grouped.groupBy("vec_id").agg(F.min("found").alias("found"), F.max("n_links").alias("n_links"))
    component = F.coalesce("found", "vec_id")
    return every.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def vector_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors among all embeddings of the folder."""
    return link_vectors(read_table(spark, folder, "embeddings", ("vec_id", "embedding")))
