"""Importance resampling: draw the documents that look most like a target text collection.

Word sequences are hashed into buckets. A bucket's gain is the logarithm of how much more frequent
it is in the target than in the documents, and a document's weight sums the gains of its sequences.
Adding Gumbel noise to the weights and taking the highest scores draws without replacement, with
chances in proportion to the exponential of the weights. Texts are handled by Arrow kernels.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignscope.llm.storage import Workspace, read_documents
from campaignscope.operators.ranks import value_ranks
from campaignscope.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 1                    # words in the longest sequence that counts
LEAST_WORDS = 20               # shorter documents are never drawn
PERCENT = 10                   # of the documents that are long enough
SEED = 2024
UNIT = 1000                    # gains and scores are whole numbers of thousandths
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLICE_BYTES = 8 << 20


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``SLICE_BYTES`` of text, one text at least."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(at, end - at)
            at = end


def _sum_by_row(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``lengths`` values; 0 for empty runs."""
    sums, filled = np.zeros(len(lengths), np.int64), lengths > 0
    if filled.any():
        starts = np.cumsum(lengths) - lengths
        sums[filled] = np.add.reduceat(values, starts[filled], dtype=np.int64)
    return sums


def _features(texts: pa.Array, longest: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words per text and, for each length of sequence, the buckets of all sequences and their number per text."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), BETWEEN_WORDS)
    encoded = pc.list_flatten(split).dictionary_encode()
    words, index = [w.encode() for w in encoded.dictionary.to_pylist()], encoded.indices.to_numpy().astype(np.int64)
    real = np.array([bool(w) for w in words], bool)[index] if len(index) else np.zeros(0, bool)  # a separator at either end leaves an empty word
    n_words = _sum_by_row(real, pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64))
    index, row = index[real], np.repeat(np.arange(len(n_words)), n_words)
    hashes = np.array([zlib.crc32(w) for w in words], np.int64)
    sequence, found = index, [(hashes[index] % BUCKETS, n_words)]
    for length in range(2, longest + 1):
        inside = row[length - 1:] == row[:max(0, len(row) - length + 1)]
        # Sequences one word shorter, shifted against the next words, make pairs; each different pair is hashed once.
        pairs = sequence[:len(inside)] * len(words) + index[length - 1:]
        different, first, sequence = np.unique(pairs, return_index=True, return_inverse=True)
        before = hashes[pairs[first] // max(1, len(words))]
        hashes = np.array([zlib.crc32(b" " + words[w], int(h)) for h, w in zip(before, different % max(1, len(words)))], np.int64)
        found.append((hashes[sequence[inside]] % BUCKETS, np.maximum(n_words - length + 1, 0)))
    return n_words, found


def _count(longest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for part in _slices(batches):
            for buckets, _ in _features(part.column("text"), longest)[1]:
                counts += np.bincount(buckets, minlength=BUCKETS)
        bucket = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(counts[bucket])], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, longest: int = LONGEST) -> np.ndarray:
    """How many word sequences of all texts fall into each bucket; ``BUCKETS`` numbers, however many texts there are."""
    counted = texts.select("text").mapInArrow(_count(longest), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the corpus, smoothed by one."""
    wanted = (target + 1.0) * (float(corpus.sum()) + BUCKETS)
    present = (corpus + 1.0) * (float(target.sum()) + BUCKETS)
    return np.floor(UNIT * np.log(wanted / present)).astype(np.int64)


def _weigh(gains: np.ndarray, longest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            n_words, found = _features(part.column("text"), longest)
            n_features = sum(n for _, n in found)
            weight = sum(_sum_by_row(gains.take(buckets), n) for buckets, n in found)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, (n_words, n_features, weight))], ["doc_id", "n_words", "n_features", "weight"])

    return run


def score_documents(documents: DataFrame, target: DataFrame, longest: int = LONGEST, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Score all documents by their likeness to the target texts, and rank those that are drawn.

    Input columns: doc_id and text of ``documents``, text of ``target``; others are ignored. Words
    are runs of ASCII letters, digits and all other than ASCII characters, in lower case; features
    are all sequences of up to ``longest`` words. Of the documents with ``LEAST_WORDS`` words or
    more, ``percent`` in a hundred are drawn, rounded down; equal scores go by doc_id.

    Returns per input row: doc_id, n_features, weight (0 without features, as for a null text),
    score and rank, which is null if the document isn't drawn. Repeated rows are scored and drawn
    each on its own, with equal noise. An empty target favours words that are rare in the documents.
    """
    gains = bucket_gains(bucket_counts(target, longest), bucket_counts(documents, longest))
    seeded = F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string"))
    draw = F.conv(F.substring(F.sha2(seeded, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-UNIT * F.log(-F.log((draw + 0.5) / F.lit(2.0**32))))
    weighed = documents.select("doc_id", "text").mapInArrow(_weigh(gains, longest), "doc_id long, n_words long, n_features long, weight long")
    work = Workspace(documents.sparkSession, "resampling")
    scored = work.keep(weighed.withColumn("score", F.col("weight") + noise))

    enough = F.col("n_words") >= LEAST_WORDS
    drawn = scored.where(enough).count() * percent // 100
    higher = value_ranks(scored.where(enough).select((-F.col("score")).alias("order")), [], "order").where(F.col("below") < drawn)
    higher = work.keep(higher.select((-F.col("order")).alias("score"), F.col("below").alias("higher")))
    lowest = higher.agg(F.min("score")).first()[0]
    columns = ("doc_id", "n_features", "weight", "score")
    if lowest is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    reached = enough & (F.col("score") >= lowest)
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.where(reached).join(higher, "score").select(*columns, place.alias("rank"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).union(
        scored.where(~reached).select(*columns, F.lit(None).cast("long")))


def resample(documents: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The documents that ``score_documents`` draws, with all their columns."""
    return documents.join(score_documents(documents, target, **options).where("rank IS NOT NULL").select("doc_id"), "doc_id", "left_semi")


def importance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of the folder by their likeness to its benchmark texts."""
    return score_documents(read_documents(spark, folder), read_table(spark, folder, "benchmark", ("text",)))
