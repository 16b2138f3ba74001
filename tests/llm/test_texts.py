"""Word finding, repetition rules and passage removal against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from campaignscope.llm.passages import levels, remove_repeated_passages
from campaignscope.llm.repetition import score_repetition
from llm_helpers import make_documents, words_of


def expected_base(text):
    words, lines = words_of(text), (text or "").split("\n")
    lines = [x for x in lines if words_of(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered.update(range(i, i + 8))
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words),
    )


def test_repetition_measures(spark, odd_texts):
    found = score_repetition(make_documents(spark, odd_texts)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted((tuple(r)[:7] for r in found), key=key) == sorted(((i, *expected_base(t)) for i, t in odd_texts), key=key)
    assert all(not r.kept for r in found if r.base_failed)
    kept = {r.doc_id: r.kept for r in found}
    assert not kept[206] and not kept[208] and kept[207]


def expected_removal(rows, length):
    first = {}
    for i, text in rows:
        words = words_of(text)
        for k in range(len(words) - length + 1):
            if i is not None:
                w = tuple(words[k:k + length])
                first[w] = min(first.get(w, i), i)
    out = []
    for i, text in rows:
        words, gone = words_of(text), set()
        for k in range(len(words) - length + 1):
            if i is not None and first[tuple(words[k:k + length])] < i:
                gone.update(range(k, k + length))
        out.append((i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return out


@pytest.mark.parametrize("length", [13, 5])
def test_removed_passages(spark, odd_texts, length):
    found = [tuple(r) for r in remove_repeated_passages(make_documents(spark, odd_texts), length).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(found, key=key) == sorted(expected_removal(odd_texts, length), key=key)


def test_levels_double():
    assert levels(13) == [4, 7, 13]
    assert levels(50) == [4, 7, 13, 25, 50]
    assert levels(5) == [5]


def test_empty_table(spark):
    none = make_documents(spark, [])
    assert score_repetition(none).collect() == []
    assert remove_repeated_passages(none).collect() == []
