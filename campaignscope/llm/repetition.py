"""Quality rules on repetition: how much of a text lies in repeated word sequences and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from campaignscope.llm.storage import read_documents
from campaignscope.llm.words import Texts, hash_spans, slices, within

# Largest share of a text's characters that may lie in word sequences of a length seen earlier
# in the text, and in lines seen earlier (the limits published for the MassiveText corpus).
SEQUENCE_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20

MIN_WORDS = 20
BASE_WINDOW = 8
BASE_PERCENT = 30

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, repeated_share double, repeated_line_share double"
)


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(characters)] = 1
    return table


_SYMBOL = _flags(b"#*$%&|<>")
_CHARACTER = np.array([0 if 0x80 <= b < 0xC0 else 1 for b in range(256)], np.int64)  # first bytes of characters


def _later(keys: np.ndarray) -> np.ndarray:
    """Positions whose key occurred at a smaller position."""
    seen = np.ones(len(keys), bool)
    seen[np.unique(keys, return_index=True)[1]] = False
    return np.flatnonzero(seen)


def _span_sums(per_byte: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
    return sums[ends] - sums[starts]


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The measures of every text of a slice, by column name."""
    words = texts.word_hashes()
    characters = _span_sums(_CHARACTER[texts.data], texts.starts, texts.ends)
    total = texts.total(characters)
    some = np.maximum(total, 1)

    at, hashes = texts.windows(words, BASE_WINDOW)
    _, inverse, counts = np.unique(within(hashes, texts.row[at]), return_inverse=True, return_counts=True)
    repeated = texts.total(texts.covered(at[counts[inverse] > 1], BASE_WINDOW))

    worst, failed = np.zeros(texts.n), np.zeros(texts.n, bool)
    for length, limit in SEQUENCE_LIMITS.items():
        at, hashes = texts.windows(words, length)
        again = texts.covered(at[_later(within(hashes, texts.row[at]))], length)
        share = texts.total(characters * again) / some
        worst, failed = np.maximum(worst, share), failed | (share > limit)

    # Lines end at a line feed or with their text; lines without a word don't count.
    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([texts.bounds[1:], breaks]))
    n_words = np.searchsorted(texts.starts, ends) - np.searchsorted(texts.starts, starts)
    filled = n_words > 0
    starts, ends = starts[filled], ends[filled]
    row = np.searchsorted(texts.bounds, starts, "right") - 1
    later = _later(within(hash_spans(texts.data, starts, ends), row))
    in_lines = np.concatenate([[0], np.cumsum(characters)])
    in_lines = in_lines[np.searchsorted(texts.starts, ends[later])] - in_lines[np.searchsorted(texts.starts, starts[later])]
    line_share = np.bincount(row[later], in_lines, texts.n) / some

    few = texts.n_words < MIN_WORDS
    base_failed = few | (100 * repeated > BASE_PERCENT * texts.n_words)
    return {
        "n_words": texts.n_words,
        "word_chars": total,
        "n_symbols": _span_sums(_SYMBOL[texts.data], texts.bounds[:-1], texts.bounds[1:]),
        "n_dup_lines": np.bincount(row[later], minlength=texts.n),
        "n_repeat_words": repeated,
        "base_failed": base_failed,
        "kept": ~(base_failed | failed | (line_share > LINE_LIMIT)),
        "repeated_share": worst,
        "repeated_line_share": line_share,
    }


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches):
        columns = measure(texts)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns.values())], ["doc_id", *columns])


def score_repetition(documents: DataFrame) -> DataFrame:
    """Measure repetition in every document and decide which to keep.

    A document fails the base rules with fewer than 20 words, or when more than 30% of its words
    lie in 8-word sequences that it holds at least twice. It is kept if it passes them and no
    limit in ``SEQUENCE_LIMITS`` and ``LINE_LIMIT`` is exceeded; characters are counted once
    however many repeated sequences hold them, and a first occurrence doesn't count.

    One row per input row, repeated rows and null ids included. A null or empty text has no
    words: all counts are 0 and it is not kept. Other columns are ignored. Each text is measured
    on its own, so nothing is shuffled.
    """
    return documents.select("doc_id", "text").mapInArrow(_measure_batches, SCHEMA)


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and the keep decision for every document of the folder."""
    return score_repetition(read_documents(spark, folder))
