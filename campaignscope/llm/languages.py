"""Language identification from averaged embeddings of hashed byte sequences."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignscope.llm.storage import read_documents
from campaignscope.llm.words import list_array, slices

UNDETERMINED = "und"
SEQUENCE_BYTES = (2, 3)        # lengths of the byte sequences that are embedded
BUCKET_BITS = 15
DIMENSIONS = 16
ROWS_PER_LANGUAGE = 600        # labelled documents that the model is fitted on, for each language
EPOCHS = 8
LEARNING_RATE = 1.0
REJECTED_SHARE = 0.002         # share of correctly named calibration documents that rejection may cost

_BLOCK = 1 << 16
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[0x09:0x0E] = 0x20


def _buckets(data: np.ndarray, length: int) -> np.ndarray:
    """The embedding row of the byte sequence that starts at each position."""
    codes = _FOLD[data]
    mixed = np.full(len(codes) - length + 1, length, np.uint32)
    for k in range(length):
        mixed = (mixed ^ codes[k:len(codes) - length + 1 + k]) * np.uint32(0x01000193)
    return (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def _text_blocks(data: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Buckets of one whole text, a block at a time."""
    for first in range(0, len(data) - length + 1, _BLOCK):
        yield _buckets(data[first:first + _BLOCK + length - 1], length)


@dataclass
class LanguageModel:
    """Scores of each language for each bucket, and how to turn a text's mean score into a decision."""

    languages: list[str]
    scores: np.ndarray          # bucket by language: embeddings times output weights
    bias: np.ndarray
    temperature: float = 1.0
    least_confidence: float = 0.0

    def confidences(self, mean_scores: np.ndarray) -> np.ndarray:
        scaled = (mean_scores + self.bias) / self.temperature
        raised = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches):
        rows = []
        for i in range(texts.n):
            counts = np.zeros(1 << BUCKET_BITS, np.int64)
            for length in SEQUENCE_BYTES:
                for part in _text_blocks(texts.data[texts.bounds[i]:texts.bounds[i + 1]], length):
                    counts += np.bincount(part, minlength=len(counts))
            rows.append((found := np.flatnonzero(counts), counts[found] / max(1, counts.sum())))
        sizes = [len(x) for x, _ in rows]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), list_array(pa.array(np.concatenate([x for x, _ in rows]), pa.int32()), sizes),
             list_array(pa.array(np.concatenate([x for _, x in rows]), pa.float32()), sizes)],
            ["lang", "buckets", "shares"],
        )


def _descend(examples: list, n_languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Stochastic gradient descent on embeddings and a linear softmax; scores by bucket, and bias."""
    rng = np.random.default_rng(11)
    embeddings = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)) / DIMENSIONS
    weights, bias = np.zeros((DIMENSIONS, n_languages)), np.zeros(n_languages)
    steps, total = 0, EPOCHS * len(examples)
    for _ in range(EPOCHS):
        for k in rng.permutation(len(examples)):
            buckets, shares, language = examples[k]
            shares = shares.astype(float)
            rate = LEARNING_RATE * (1 - steps / total)
            hidden = shares @ embeddings[buckets]
            scores = hidden @ weights + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[language] -= 1
            # A bucket's gradient has its small share as a factor; dividing by the mean share keeps steps usable.
            embeddings[buckets] -= rate * np.outer(shares / shares.max(), weights @ error)
            weights -= rate * np.outer(hidden, error)
            bias -= 0.1 * rate * error
            steps += 1
    return embeddings @ weights, bias


def fit_languages(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model on columns doc_id, text and lang; None without any labelled text.

    The fit uses at most ``rows_per_language`` documents of each language, chosen by a hash of
    their id, whole texts each. Only about three times as many are read into the choice, however
    large the table. A fifth of them is set
    aside to calibrate: a temperature makes confidences match the observed accuracy, and the
    rejection limit lies where only ``REJECTED_SHARE`` of correctly named documents fall below.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang", "text")
    counts = labelled.groupBy("lang").count().withColumn("every", F.greatest(F.lit(1), F.floor(F.col("count") / (3 * rows_per_language))))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "text")
    picked = labelled.join(F.broadcast(counts), "lang").where(F.pmod(F.xxhash64("doc_id", F.lit(1)), "every") == 0)  # a row per language
    sample = picked.select("lang", "text", "doc_id").withColumn(
        "place", F.row_number().over(order)
    ).where(F.col("place") <= rows_per_language)
    rows = sample.mapInArrow(_count_sequences, "lang string, buckets array<int>, shares array<float>").where("size(buckets) > 0").toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    if not languages:
        return None
    place = {x: i for i, x in enumerate(languages)}
    # The driver holds the sample once: examples are views of its rows, and only those of equal length are compared by content.
    length = lambda e: (e[2], len(e[0]))
    examples = sorted(
        ((b.values.to_numpy(), s.values.to_numpy(), place[x.as_py()]) for x, b, s in zip(rows["lang"], rows["buckets"], rows["shares"])), key=length
    )
    examples = [e for _, alike in groupby(examples, length) for e in sorted(alike, key=lambda e: (e[0].tobytes(), e[1].astype(float).tobytes()))]
    scores, bias = _descend([e for k, e in enumerate(examples) if k % 5], len(languages)) if len(examples) > 1 else (np.zeros((1 << BUCKET_BITS, 1)), np.zeros(1))
    model = LanguageModel(languages, np.ascontiguousarray(scores.T, np.float32), bias)
    aside = examples[::5]
    means = np.array([shares.astype(float) @ scores[buckets] for buckets, shares, _ in aside])
    truth = np.array([language for *_, language in aside])

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.confidences(means)[np.arange(len(truth)), truth] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    confidences = model.confidences(means)
    correct = confidences.max(axis=1)[confidences.argmax(axis=1) == truth]
    model.least_confidence = min(0.5, float(np.quantile(correct, REJECTED_SHARE))) if len(correct) else 0.0
    return model


def _name(model: LanguageModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            means = np.zeros((texts.n, len(model.languages)))
            places = np.zeros(texts.n)
            for length in SEQUENCE_BYTES:
                filled = np.flatnonzero(np.diff(texts.bounds) >= length)
                if not len(filled):
                    continue
                starts, ends = texts.bounds[filled], texts.bounds[filled + 1] - length + 1
                places[filled] += ends - starts
                for first in range(0, len(texts.data) - length + 1, _BLOCK):
                    buckets = _buckets(texts.data[first:first + _BLOCK + length - 1], length)
                    a, b = np.searchsorted(ends, first, "right"), np.searchsorted(starts, first + len(buckets))
                    low = np.maximum(starts[a:b] - first, 0)
                    high = np.minimum(ends[a:b] - first, len(buckets))
                    for language, scores in enumerate(model.scores):
                        sums = np.concatenate([[0.0], np.cumsum(scores[buckets], dtype=np.float64)])
                        means[filled[a:b], language] += sums[high] - sums[low]
            confidences = model.confidences(means / np.maximum(places, 1)[:, None])
            written = np.asarray(batch.column("written"))
            best = np.where(written, confidences.argmax(axis=1), len(model.languages))
            score = np.where(written, confidences.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([*model.languages, UNDETERMINED]).take(pa.array(best)), pa.array(score),
                 pa.array(~written | (score < model.least_confidence))],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return run


def name_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Name the language of every document from its whole text.

    Returns doc_id, lang_pred, score (calibrated confidence, 0 to 1) and rejected (whether the
    model is too unsure for the name to be used), one row per input row. A text that is null or
    has no letter is ``und`` with score 0 and rejected, as is every text when ``model`` is None.
    """
    written = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return documents.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return documents.select("doc_id", "text", written.alias("written")).mapInArrow(
        _name(model), "doc_id long, lang_pred string, score double, rejected boolean"
    )


def is_held_out() -> Column:
    """Whether a document is kept from fitting: a fixed quarter of all ids, and null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of the folder, by a model fitted on those not held out."""
    documents = read_documents(spark, folder, "doc_id", "text", "lang")
    model = fit_languages(documents.where(~is_held_out()))
    return name_languages(documents, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected")
