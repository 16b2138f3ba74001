"""Language identification by held-out accuracy, and source mixing against its targets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from campaignscope.llm.languages import fit_languages, is_held_out, name_languages
from campaignscope.llm.mixing import mix_sources
from campaignscope.llm.storage import Workspace
from llm_helpers import SCHEMA, words_of

# Made-up vocabularies that look like four languages.
SYLLABLES = {"en": "the th ing er on and", "de": "sch ung ein ü der ß", "fr": "eau é que ç les oi", "zz": "日本 語の てに をは"}


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(3), []
    for i in range(600):
        lang = rng.choice(list(SYLLABLES))
        parts = SYLLABLES[lang].split()
        text = " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.choice([4, 30, 300])))
        rows.append((i, text, None if i % 10 == 0 else lang, None, None))
    rows += [(1000, None, "en", None, None), (1001, "", "en", None, None), (1002, "12 ... 3", "de", None, None), (None, "the ing", "en", None, None),
             (1003, "the and ing " * 60_000, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_languages(labelled):
    model = fit_languages(labelled.where(~is_held_out()))
    truth = {r.doc_id: r.lang for r in labelled.where(is_held_out() & (labelled.doc_id < 600)).collect() if r.lang}
    found = {r.doc_id: r for r in name_languages(labelled, model).collect()}
    assert len(found) == labelled.count()
    assert sum(found[i].lang_pred == x for i, x in truth.items()) >= 0.98 * len(truth)
    assert sum(found[i].rejected for i in truth) <= 0.05 * len(truth)
    assert all((found[i].lang_pred, found[i].score, found[i].rejected) == ("und", 0.0, True) for i in (1000, 1001, 1002))
    assert found[1003].lang_pred == "en" and found[None].lang_pred == "en"


def test_languages_without_labels(labelled):
    assert fit_languages(labelled.where("false")) is None
    assert {r.lang_pred for r in name_languages(labelled, None).collect()} == {"und"}
    assert name_languages(labelled.where("false"), None).collect() == []


def expected_targets(sizes):
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        free = sum(w for s, w in weights.items() if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weights[s] / free for s in sizes}
        over = {s for s in sizes if target[s] > 3 * sizes[s] and s not in capped}
        if not over:
            return target
        capped |= over


def test_mixing(spark):
    rng, rows = random.Random(5), []
    for i in range(3000):
        source = rng.choice(["a", "b", "c", "d", "é", "日", None] + ["big"] * 6)
        rows.append((i, " ".join(["w"] * min(2000, int(rng.paretovariate(1) * 5))), None, source, None))
    rows += [(4000, None, None, "a", None), (4001, "", None, "empty", None), (4002, "one", None, "tiny", None), (None, "a b", None, "a", None)]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    sizes, taken, source_of = defaultdict(int), defaultdict(int), {i: s for i, _, _, s, _ in rows}
    for i, text, _, source, _ in rows:
        sizes[source] += len(words_of(text))
    target = expected_targets(sizes)
    for r in found:
        taken[source_of[r.doc_id]] += r.taken
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        assert r.source_size == sizes[source_of[r.doc_id]] and r.target == pytest.approx(target[source_of[r.doc_id]])
    for source in sizes:
        assert abs(taken[source] - target[source]) <= max(2000, 0.02 * target[source])
    assert taken["tiny"] == 3
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert {r.doc_id: r.taken for r in found} == {r.doc_id: r.taken for r in again}


def test_mixing_nothing(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_mixing_plans_few_queries(spark, monkeypatch):
    """The driver plans the same few queries however many steps the balance of a source takes."""
    stored, keep = [], Workspace.keep
    monkeypatch.setattr(Workspace, "keep", lambda work, df: stored.append(df.columns) or keep(work, df))
    rows = [(i, "w " * (1 + i * i % 700), None, f"s{i % 5}", None) for i in range(500)]
    assert mix_sources(spark.createDataFrame(rows, SCHEMA)).count() == 500
    assert len(stored) <= 5
