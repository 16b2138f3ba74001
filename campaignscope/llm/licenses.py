"""License notices in documents: fingerprints pick candidates, alignment confirms them."""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from campaignscope.llm.license_templates import TEMPLATES, Template
from campaignscope.llm.storage import read_documents
from campaignscope.llm.words import Texts, slices

SHINGLE = 3                    # words of a fingerprint
WINNOW = 2                     # of so many neighbouring fingerprints, the smallest is indexed
BAND = 12                      # words that a notice may shift against its template
LEAST_COVERAGE = 0.8
NAME = 8                       # words after a match in which the name of its license may end

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 0x20

SCHEMA = "doc_id long, license string, template int, coverage double, start long, end long, text string"


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Places of the smallest hash of every ``WINNOW`` neighbouring ones."""
    if len(hashes) <= WINNOW:
        return np.array([int(hashes.argmin())] if len(hashes) else [], int)
    runs = np.lib.stride_tricks.sliding_window_view(hashes, WINNOW)
    return np.unique(runs.argmin(axis=1) + np.arange(len(runs)))


def align(template: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Most template words found in order in ``words``, and the first and last of those.

    Only places within ``BAND`` words of the line where template word i meets word i + shift
    are looked at. Of equally good alignments the one that ends first, then starts last, is taken.
    """
    low = max(0, shift - BAND)
    part = words[low:shift + len(template) + BAND]
    # A cell holds matches so far, then the place of the first match.
    scale = len(part) + 1
    row = np.zeros(len(part) + 1, np.int64)
    for i, word in enumerate(template):
        inside = np.abs(np.arange(len(part)) + low - i - shift) <= BAND
        matched = np.where(row[:-1] >= scale, row[:-1], np.arange(len(part))) + scale
        after = row.copy()
        after[1:] = np.where((part == word) & inside, np.maximum(row[1:], matched), row[1:])
        row = np.maximum.accumulate(after)
    end = int((row // scale).argmax())
    return int(row[end] // scale), low + int(row[end] % scale), low + end - 1


class TemplateIndex:
    """Winnowed fingerprints of all templates, with where they stand."""

    def __init__(self, templates: tuple[Template, ...]):
        self.templates = templates
        (_, texts), = slices(iter([pa.RecordBatch.from_arrays([pa.array([t.text for t in templates])], ["text"])]))
        texts = _plain(texts)
        hashes = texts.word_hashes(lower=True)
        self.words = np.split(hashes, texts.first[1:-1])
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        at, found = texts.windows(hashes, SHINGLE)
        for number in range(len(templates)):
            own = np.flatnonzero(texts.row[at] == number)
            for k in own[winnow(found[own])]:
                self.places[int(found[k])].append((number, int(at[k] - texts.first[number])))
        self.known = np.array(sorted(self.places), np.uint64)


def _plain(texts: Texts) -> Texts:
    """The same texts with words of letters and digits only, so that punctuation and comment marks don't matter."""
    return Texts(_PLAIN[texts.data], texts.bounds)


class Match(NamedTuple):
    """Words ``first`` to ``last`` of a slice that match a template."""

    row: int
    first: int
    last: int
    template: int
    license: str
    matched: int
    missing: int


def _best(matches: list[Match]) -> list[Match]:
    """Of matches that overlap, the one with most words matched, less those missing."""
    kept: list[Match] = []
    for match in sorted(matches, key=lambda m: (m.missing - m.matched, m.first, m.template)):
        place = bisect(kept, match.first, key=lambda m: m.first)
        if (not place or kept[place - 1].last < match.first) and (place == len(kept) or match.last < kept[place].first):
            kept.insert(place, match)
    return kept


def _matches(index: TemplateIndex, texts: Texts, data: np.ndarray, least: float) -> Iterator[Match]:
    """All matches of templates in a slice of plain texts, whose original bytes are ``data``."""
    words = texts.word_hashes(lower=True)
    at, hashes = texts.windows(words, SHINGLE)
    hits = np.flatnonzero(np.isin(hashes, index.known))
    done: dict[tuple[int, int], int] = {}      # where the last match of a template in a text ends
    for place, value in zip(at[hits], hashes[hits]):
        row = int(texts.row[place])
        for number, offset in index.places[int(value)]:
            begin = max(int(texts.first[row]), done.get((row, number), -1) + 1)
            if place < begin:
                continue
            template = index.words[number]
            base = max(begin, place - offset - BAND)
            near = words[base:min(texts.first[row + 1], place - offset + len(template) + BAND)]
            if np.isin(template, near).sum() < least * len(template):
                continue
            matched, a, b = align(template, near, int(place - offset - base))
            if matched < least * len(template):
                continue
            first, last = int(base + a), int(base + b)
            start, end = texts.starts[first], texts.ends[last]
            until = texts.ends[min(last + NAME, texts.first[row + 1] - 1)]
            wording = data[start:until].tobytes().decode("latin-1")  # one character per byte
            named = index.templates[number].name(wording, int(end - start))
            if named:
                last = max(last, int(np.searchsorted(texts.starts, start + named[1])) - 1)
                done[row, number] = last
                yield Match(row, first, last, number, named[0], matched, len(template) - matched)


def _scan(index: TemplateIndex, least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            plain, data = _plain(texts), texts.data
            found = _best(list(_matches(index, plain, data, least)))
            spans = [(int(plain.starts[m.first]), int(plain.ends[m.last])) for m in found]
            characters = lambda a, b: int(np.count_nonzero((data[a:b] & 0xC0) != 0x80))
            starts = [characters(texts.bounds[m.row], a) for m, (a, _) in zip(found, spans)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array([m.row for m in found], pa.int64())), pa.array([m.license for m in found], pa.string()),
                pa.array([m.template for m in found], pa.int32()), pa.array([m.matched / (m.matched + m.missing) for m in found], pa.float64()),
                pa.array(starts, pa.int64()), pa.array([s + characters(a, b) for s, (a, b) in zip(starts, spans)], pa.int64()),
                pa.array([data[a:b].tobytes().decode("utf-8", "replace") for a, b in spans], pa.string()),
            ], ["doc_id", "license", "template", "coverage", "start", "end", "text"])

    return run


def find_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Find license notices and texts in whole documents, also where some words are changed, added or missing.

    Every task holds the index of all ``templates``, so their total size must fit its memory;
    documents are not shuffled. A fingerprint shared with a template makes a candidate, which is
    aligned word by word; case, punctuation and comment marks don't matter. A match has at least
    ``least_coverage`` of the template's words and names the license and its version as the
    template's pattern asks. Where matches overlap, the best one counts. The name is an SPDX
    identifier, or BSD where only the opening that several licenses share is there.

    Returns doc_id, license, template (its number), coverage, start and end in code points, and
    the text. Texts without a notice, null and empty texts give no rows; repeated rows are each
    reported.
    """
    return documents.select("doc_id", "text").mapInArrow(_scan(TemplateIndex(templates), least_coverage), SCHEMA)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents of the folder."""
    return find_licenses(read_documents(spark, folder))
