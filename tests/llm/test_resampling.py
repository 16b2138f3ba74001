"""Importance resampling against counting in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from campaignscope.llm.resampling import importance_report, resample, score_documents
from llm_helpers import make_documents

TARGET = ["The one and the ra,3 other.", "tord 12 Äön words12", None, ""]


def features(text, longest):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def expected(rows, target, longest=1, percent=10):
    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    corpus = Counter(bucket(f) for _, text in rows for f in features(text, longest)[1])
    wanted = Counter(bucket(f) for text in target for f in features(text, longest)[1])
    S, T = corpus.total(), wanted.total()
    out = []
    for doc_id, text in rows:
        words, found = features(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (S + 10000) / ((corpus[b] + 1) * (T + 10000)))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    eligible = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(eligible[:percent * len(eligible) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in out)


@pytest.mark.parametrize("longest,percent", [(1, 10), (3, 45), (2, 100)])
def test_scores(spark, odd_texts, longest, percent):
    rows = list({i: (i, t) for i, t in odd_texts if i is not None}.values())
    documents = make_documents(spark, rows).selectExpr("*", "1 AS weight", "2 AS rank")
    found = score_documents(documents, spark.createDataFrame([(t,) for t in TARGET], "text string"), longest, percent)
    assert sorted(map(tuple, found.collect())) == expected(rows, TARGET, longest, percent)


def test_scores_of_stored_tables(spark, data_root):
    folder = str(data_root / "sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert sorted(map(tuple, importance_report(spark, folder).collect())) == expected(rows, target)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(1, text)] * 10 + [(None, text)] * 10 + [(2, None)]
    found = score_documents(make_documents(spark, rows), spark.createDataFrame([], "text string"), percent=50).collect()
    assert sorted(r.rank for r in found if r.rank) == list(range(1, 11)) and len(found) == 21
    assert [r[1:3] for r in found if r.doc_id == 2] == [(0, 0)]


def test_drawn_documents(spark):
    near, far = "the river and the boat " * 8, "stock market prices rose today " * 8  # made-up texts
    rows = [(i, near if i % 10 == 0 else far) for i in range(100)]
    drawn = resample(make_documents(spark, rows), spark.createDataFrame([("the river and the boat",)] * 50, "text string"))
    assert drawn.columns == make_documents(spark, []).columns
    assert {r.doc_id for r in drawn.collect()} == set(range(0, 100, 10))


def test_no_documents(spark):
    assert score_documents(make_documents(spark, []), spark.createDataFrame([("a b",)], "text string")).collect() == []
