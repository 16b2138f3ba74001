"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Every document's set of word shingles gets a signature of 64 positions, each holding the low 16
bits of a MinHash. Two sets agree in a position with about the probability of their Jaccard
similarity. The signature is cut into 16 chunks of 4 positions. Two signatures that differ in at
most 31 positions have, by the pigeonhole principle, a chunk with at most one difference, so both
are filed under an equal key when each chunk is entered once per position left out. For sets of
similarity 0.8 the expected distance is 12.8; the chance of one over 31 is below one in a million.
No pair within that distance is lost, however many other documents share its keys.

Signatures only choose what is compared. Links are decided on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from campaignscope.llm.components import connected_components
from campaignscope.llm.grouping import group_for_join
from campaignscope.llm.storage import Workspace, read_documents
from campaignscope.llm.words import Texts, list_array, mix, slices, within

POSITIONS = 64
CHUNK = 4
MAX_DISTANCE = 2 * (POSITIONS // CHUNK) - 1
ORDERS = 4                     # orders in which buckets pick the document that others are compared with
BLOCK_DOCUMENTS = 512          # documents compared with each other in one task's memory
BLOCK_SHINGLES = 400_000       # and their shingles
BLOCK_SIGNATURES = 4096        # signatures of a bucket compared with each other in one task's memory

_random = np.random.default_rng(20240301)
_FACTORS = _random.integers(0, 1 << 63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, POSITIONS, dtype=np.uint64)


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in lower case, and how many each text has.

    A text with fewer than ``size`` words has one shingle, its whole word sequence.
    """
    words = texts.word_hashes(lower=True)
    found = [texts.windows(words, size)]
    for short in range(1, size):
        at, hashes = texts.windows(words, short)
        whole = texts.n_words[texts.row[at]] == short
        found.append((at[whole], hashes[whole]))
    at, hashes = (np.concatenate(x) for x in zip(*found))
    row = texts.row[at]
    once = np.unique(within(hashes, row), return_index=True)[1]
    once = once[np.argsort(row[once], kind="stable")]
    return hashes[once], np.bincount(row[once], minlength=texts.n)


def _sign(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            hashes, counts = shingles(texts, size)
            filled = np.flatnonzero(counts)
            starts = np.concatenate([[0], np.cumsum(counts)])[filled]
            signature = np.zeros((texts.n, POSITIONS), np.uint16)
            digests = np.zeros((2, texts.n), np.uint64)
            if len(filled):
                for k in range(POSITIONS):
                    signature[filled, k] = mix(np.minimum.reduceat(hashes * _FACTORS[k] + _OFFSETS[k], starts)).astype(np.uint16)
                digests[0, filled] = np.add.reduceat(hashes, starts)
                digests[1, filled] = np.add.reduceat(mix(hashes), starts)
            bodies = pa.Array.from_buffers(pa.binary(2 * POSITIONS), texts.n, [None, pa.py_buffer(signature)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), *(pa.array(d.view(np.int64)) for d in digests), bodies.cast(pa.binary())],
                ["doc_id", "n_shingles", "set_sum", "set_mixed_sum", "signature"],
            )

    return run


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, POSITIONS)


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of a signature: for every chunk, the chunk without each of its positions in turn."""
    for batch in batches:
        parts = _signatures(batch.column("signature")).astype(np.uint64)
        for chunk in range(0, POSITIONS, CHUNK):
            for left_out in range(chunk, chunk + CHUNK):
                key = np.full(len(parts), left_out, np.uint64)
                for k in range(chunk, chunk + CHUNK):
                    if k != left_out:
                        key = mix(key) + parts[:, k]
                yield pa.RecordBatch.from_arrays([pa.array(mix(key).view(np.int64)), batch.column("doc_id")], ["key", "doc_id"])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many positions the signatures of each pair differ."""
    for batch in batches:
        distance = (_signatures(batch.column("signature")) != _signatures(batch.column("other_signature"))).sum(1)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("other"), pa.array(distance)], ["doc_id", "other", "distance"])


def _connect(bucket: pa.Table) -> pa.Table:
    """Links that connect all signatures under the distance threshold, where the bucket's pick does not."""
    ids, positions = np.asarray(bucket["doc_id"]), np.ascontiguousarray(_signatures(bucket["signature"]).T)
    equal = np.zeros((len(ids), len(ids)), np.uint8)
    for values in positions:
        equal += values[:, None] == values
    linked, near = equal >= POSITIONS - MAX_DISTANCE, np.asarray(bucket["distance"]) <= MAX_DISTANCE
    row, other = missing_links(linked, _linked_in_block(linked, bucket) | near[:, None] & near)
    return pa.table({"doc_id": ids[row], "other": ids[other]})


def _in_blocks(rows: DataFrame, group: str) -> GroupedData:
    """Deal each group's documents to its number of ``blocks``, and bring every two blocks together once."""
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    rows = rows.withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.groupBy(group, F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))


def _linked_in_block(linked: np.ndarray, blocks: pa.Table) -> np.ndarray:
    """Of the links between documents of two blocks, those inside one, which are found where that block is alone."""
    block = np.asarray(blocks["block"])
    return linked & (block[:, None] == block) & (block != block[0]).any()


def _candidate_links(signed: DataFrame) -> DataFrame:
    """Links that connect all documents with signatures under the distance threshold.

    Members of a bucket are first compared with one of them. Buckets follow one of ``ORDERS`` orders
    of all documents, and each picks its first member. In a large group of near copies most buckets
    of an order agree on their pick, so few different pairs arise.

    Members under the threshold are connected through the pick. Where others are left, they are
    compared with the whole bucket, except members so close to the pick that, by the triangle
    inequality, none of the others can be under the threshold.
    """
    work = Workspace(signed.sparkSession, "signatures")
    filed = signed.mapInArrow(_file, "key long, doc_id long")
    order = F.struct(F.xxhash64(F.pmod("key", F.lit(ORDERS)), "doc_id").alias("order"), F.col("doc_id").alias("other"))
    picks = group_for_join(filed, ["key"], F.min(order).alias("pick"), F.count("*").alias("n")).where("n > 1").select("key", "pick.other")
    shared = work.keep(filed.join(picks, "key"))
    signed = signed.select("doc_id", "signature")
    pairs = shared.where("doc_id <> other").select("doc_id", "other").distinct()
    measured = work.keep(pairs.join(signed, "doc_id").join(signed.toDF("other", "other_signature"), "other").mapInArrow(
        _measure, "doc_id long, other long, distance long"
    ))

    members = shared.join(measured, ["doc_id", "other"], "left").select("key", "doc_id", F.coalesce("distance", F.lit(0)).alias("distance"))
    nearest = F.min(F.when(F.col("distance") > MAX_DISTANCE, F.col("distance")))
    left = group_for_join(
        members, ["key"], nearest.alias("nearest"), F.count("*").alias("n"), F.ceil(F.count("*") / (BLOCK_SIGNATURES / 2)).alias("blocks")
    ).where("nearest IS NOT NULL AND n > 2")
    apart = members.join(left, "key").where(F.col("distance") >= F.col("nearest") - MAX_DISTANCE).select("key", "blocks", "doc_id", "distance")
    links = _in_blocks(apart.join(signed, "doc_id"), "key").applyInArrow(_connect, "doc_id long, other long")
    return measured.where(F.col("distance") <= MAX_DISTANCE).select("doc_id", "other").union(links).select(
        F.greatest("doc_id", "other").alias("node"), F.least("doc_id", "other").alias("other")
    ).distinct()


def _list_shingles(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            hashes, counts = shingles(texts, size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("cluster"), batch.column("blocks"), batch.column("doc_id"), list_array(pa.array(hashes.view(np.int64)), counts)],
                ["cluster", "blocks", "doc_id", "shingles"],
            )

    return run


def common_counts(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of ``n`` owners have in common."""
    _, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    rank = np.cumsum(counts > 1) - 1
    shared = counts[column] > 1
    owner, column = owner[shared], rank[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = max(256, (1 << 21) // n)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        held = np.zeros((n, width), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        common += held @ held.T
    return common


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is connected to."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        after = np.where(linked, label, len(label)).min(axis=1)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def missing_links(linked: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links (row, other) that, together with the ``known`` ones, connect all that are linked."""
    part, label = smallest_reachable(known), smallest_reachable(linked | known)
    row = np.flatnonzero((part == np.arange(len(part))) & (label != part))
    return row, label[row]


def _compare(percent: int) -> Callable:
    """Full comparison of the documents of one or two blocks, giving links that connect all linked ones.

    Two blocks only add links between groups that each block has found alone. So the number of
    links does not grow with the number of blocks that a document is compared with.
    """

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks().sort_by("doc_id")
        ids, lists = np.asarray(block["doc_id"]), block["shingles"].combine_chunks()
        sizes = np.diff(np.asarray(lists.offsets))
        common = common_counts(np.repeat(np.arange(len(ids)), sizes), np.asarray(lists.flatten()), len(ids))
        linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
        row, other = missing_links(linked, _linked_in_block(linked, block))
        return pa.table({"node": ids[row], "other": ids[other]})

    return run


def link_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Documents with equal sets are one class, and only one of each class is compared. The
    signature join connects candidates into clusters; within a cluster every pair is compared on
    full sets, in blocks of bounded memory that run as separate tasks.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over links) and kept
    (whether that is the document itself), one row per input row. Texts that are null or hold no
    word have no shingles and link with nothing. A row with a null id is kept, has a null
    component and links with nothing. Rows that share an id are one document, linked with whatever
    any of its texts is similar to. Other columns are ignored. The method is meant for ``percent`` of 80 or more; below, signatures miss pairs.
    """
    work = Workspace(documents.sparkSession, "near-duplicates")
    documents = documents.select("doc_id", "text")
    same_set = ["n_shingles", "set_sum", "set_mixed_sum"]
    signed = work.keep(documents.mapInArrow(
        _sign(shingle_words), "doc_id long, n_shingles long, set_sum long, set_mixed_sum long, signature binary"
    ))
    classes = work.keep(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set).agg(
        F.min("doc_id").alias("class_id"), F.first("signature").alias("signature")
    ))
    clusters = connected_components(_candidate_links(classes.select(F.col("class_id").alias("doc_id"), "signature")), work)

    members = clusters.join(classes.select(F.col("class_id").alias("node"), "n_shingles"), "node")
    sizes = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / (BLOCK_DOCUMENTS / 2), F.sum("n_shingles") / (BLOCK_SHINGLES / 2)
    )).alias("blocks"))
    chosen = clusters.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "blocks")
    compared = documents.join(chosen, "doc_id").mapInArrow(
        _list_shingles(shingle_words), "cluster long, blocks long, doc_id long, shingles array<long>"
    )
    links = _in_blocks(compared, "cluster").applyInArrow(_compare(percent), "node long, other long")
    # An id with several texts belongs to several classes.
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    several = filled.groupBy("doc_id").agg(F.min("set_sum").alias("one"), F.max("set_sum").alias("another")).where("one <> another")
    owned = filled.join(work.keep(several.select("doc_id")), "doc_id", "left_semi").join(classes, same_set).select(F.col("class_id").alias("node"), F.col("doc_id").alias("other"))
    reached = connected_components(links.union(owned), work)
    named = classes.join(reached, classes.class_id == reached.node, "left").select(
        *same_set, F.coalesce("component", "class_id").alias("found")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return signed.join(named, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of the folder, on shingles of four words."""
    return link_near_duplicates(read_documents(spark, folder), shingle_words=4)
