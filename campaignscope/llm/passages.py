"""Removal of passages that documents repeat from earlier documents, found level by level."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignscope.llm.grouping import group_for_join
from campaignscope.llm.storage import read_documents
from campaignscope.llm.words import Texts, mix, slices, within

WINDOW = 13          # words of a passage that counts as repeated
SHORTEST = 4         # no level looks at fewer words than this


def levels(length: int, shortest: int = SHORTEST) -> list[int]:
    """Lengths to look at, each at most twice the one before, the last being ``length``."""
    found = [length]
    while (found[0] + 1) // 2 >= shortest:
        found.insert(0, (found[0] + 1) // 2)
    return found


def _slide_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _signs(texts: Texts, words: np.ndarray, length: int, level: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows of ``length`` words, and the sign of each at a level.

    The sign is the smallest hash among the sequences of ``level`` words in the window. Equal
    windows have equal signs, and neighbouring windows mostly share theirs.
    """
    at, _ = texts.windows(words, length)
    starts, hashes = texts.windows(words, level)
    every = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    every[starts] = hashes
    return at, _slide_min(every, length - level + 1)[at] if len(at) else hashes[:0]


def _chosen(batch: pa.RecordBatch, texts: Texts, signs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which windows have a sign listed in their row's ``repeated`` column."""
    lists = batch.column("repeated")
    lengths = np.diff(np.asarray(lists.offsets))
    listed = np.asarray(lists.flatten()).view(np.uint64)
    if lists.null_count:  # a null list is empty, whatever its offsets say
        lengths = np.where(np.asarray(lists.is_valid()), lengths, 0)
    keys = within(listed, np.repeat(np.arange(texts.n), lengths))
    return np.isin(within(signs, texts.row[at]), keys)


def _find_signs(length: int, level: int, before: int | None) -> Callable:
    """Batches of documents to rows (sign, doc_id), once per document, at one level."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            words = texts.word_hashes()
            at, signs = _signs(texts, words, length, level)
            if before is not None:
                again = _chosen(batch, texts, _signs(texts, words, length, before)[1], at)
                at, signs = at[again], signs[again]
            counts = np.asarray(pc.and_(batch.column("doc_id").is_valid(), batch.column("is_copy").is_null()))[texts.row[at]]
            at, signs = at[counts], signs[counts]
            once = np.unique(within(signs, texts.row[at]), return_index=True)[1]
            ids = batch.column("doc_id").take(pa.array(texts.row[at[once]]))
            yield pa.RecordBatch.from_arrays([pa.array(signs[once].view(np.int64)), ids], ["sign", "doc_id"])

    return run


def _cut(length: int) -> Callable:
    """Batches of documents to their remaining text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            at, signs = _signs(texts, texts.word_hashes(), length, length)
            copies = np.asarray(batch.column("is_copy").fill_null(False))[texts.row[at]]
            removed = texts.covered(at[copies | _chosen(batch, texts, signs, at)], length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), texts.joined(~removed), pa.array(texts.n_words), pa.array(texts.total(removed))],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    return run


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of each document's whole word sequence."""
    for batch, texts in slices(batches):
        words = texts.word_hashes()
        place = mix(np.arange(len(words), dtype=np.uint64) - texts.first[texts.row].astype(np.uint64))
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (mix(words ^ place), mix(words + place))]
        parts = [pa.array((x[texts.first[1:]] - x[texts.first[:-1]]).view(np.int64)) for x in sums]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *parts], ["doc_id", "digest", "digest2"])


def _copies(documents: DataFrame) -> DataFrame:
    """Ids of documents whose words are, in full, those of a document with a smaller id."""
    digests = documents.mapInArrow(_digest, "doc_id long, digest long, digest2 long").where("doc_id IS NOT NULL")
    first = group_for_join(digests, ["digest", "digest2"], F.min("doc_id").alias("first_id"))
    judged = digests.join(first, ["digest", "digest2"]).groupBy("doc_id").agg(F.min(F.expr("doc_id > first_id")).alias("is_copy"))
    return judged.where("is_copy")


def remove_repeated_passages(documents: DataFrame, length: int = WINDOW) -> DataFrame:
    """Remove every word that lies in a ``length``-word window found in a document of smaller id.

    Windows are compared level by level. The first level looks at short sequences, and only
    windows whose sequence occurs in several documents are looked at again with sequences of
    twice the length, up to the whole window; most text drops out at the first level. At a level,
    a window stands for its smallest sequence hash, so about a fifth of the positions are
    shuffled, and only hashes and ids are. A sequence that many documents share is counted with
    map-side sums and joined back by a join that adaptive execution can split. Full copies are
    found first by a digest: they lose all their windows and are no evidence that an earlier
    document doesn't give already.

    Returns doc_id, text (the remaining words joined by one space), n_words and n_removed, one
    row per input row. Windows are judged on the input, not on what is left. A null or empty text
    gives an empty text. Rows that share an id are one document for this purpose and never remove
    words from each other. A document with a null id neither loses words nor causes removals.
    """
    documents = documents.select("doc_id", "text")
    documents = documents.join(_copies(documents), "doc_id", "left")
    listed, before = None, None
    for level in levels(length):
        source = documents if listed is None else documents.join(listed, "doc_id", "left")
        # Copies and null ids are skipped after the read, so that all levels share one shuffle of the texts.
        signs = source.mapInArrow(_find_signs(length, level, before), "sign long, doc_id long")
        if level < length:
            matched = signs.join(group_for_join(signs, ["sign"], F.count("*").alias("n")).where("n > 1"), "sign")
        else:
            first = group_for_join(signs, ["sign"], F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
            matched = signs.join(first.where("n > 1"), "sign").where("doc_id > first_id")
        listed, before = matched.groupBy("doc_id").agg(F.collect_list("sign").alias("repeated")), level
    return documents.join(listed, "doc_id", "left").mapInArrow(
        _cut(length), "doc_id long, text string, n_words long, n_removed long"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of the folder, as word counts and a digest of the text."""
    left = remove_repeated_passages(read_documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
