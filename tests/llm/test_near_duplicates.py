"""Near-duplicate groups against comparing every pair."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from campaignscope.llm import near_duplicates
from campaignscope.llm.components import connected_components
from campaignscope.llm.near_duplicates import CHUNK, MAX_DISTANCE, POSITIONS, link_near_duplicates
from campaignscope.llm.storage import Workspace
from llm_helpers import make_documents, words_of


def shingle_set(text, size):
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words_of(text)]
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def expected_groups(rows, size):
    sets = {i: shingle_set(t, size) for i, t in rows if i is not None}
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def near_copies(rng):
    """Groups of copies with a growing number of changed words, some just over and some just under the limit."""
    rows, at = [], 1000
    for length in (8, 30, 100, 400):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        for share in (0, 0, .005, .01, .02, .03, .04, .05, .06, .1):
            words = list(base)
            for _ in range(round(share * length)):
                words[rng.randrange(length)] = f"new{rng.randrange(10**6)}"
            rows.append((at, " ".join(words)))
            at += 1
    return rows


@pytest.mark.parametrize("size", [4, 5])
def test_groups(spark, odd_texts, size):
    rows = near_copies(random.Random(size)) + odd_texts
    found = link_near_duplicates(make_documents(spark, rows), size).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected_groups(rows, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)
    assert all(r.kept and r.component_id is None for r in found if r.doc_id is None)


def test_groups_of_many_blocks(spark, monkeypatch):
    """Near copies of one text, a chain of gradual changes and strangers with a common passage, in blocks of few documents."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    rng = random.Random(5)
    new = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    base, chain, passage, rows = new(150), new(150), new(60), []
    for i in range(120):
        copy = list(base)
        copy[rng.randrange(150)] = copy[rng.randrange(150)] = f"new{i}"
        chain[i % 150:i % 150 + 4] = new(4)
        rows += [(3 * i, " ".join(copy)), (3 * i + 1, " ".join(chain)), (3 * i + 2, " ".join(passage + new(30)))]
    found = link_near_duplicates(make_documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(rows, 5)


def test_links_of_a_large_group_do_not_grow_with_its_blocks(spark, monkeypatch):
    """Near copies of one text, each compared with the others in 50 blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    counts = []
    monkeypatch.setattr(near_duplicates, "connected_components", lambda links, work: counts.append(links.count()) or connected_components(links, work))
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join([*base[:i % 150], f"new{i}", *base[i % 150 + 1:]])) for i in range(400)]
    found = link_near_duplicates(make_documents(spark, rows)).collect()
    assert {r.component_id for r in found} == {0}
    assert counts[-1] < 5 * len(rows)


def test_signatures_at_the_largest_distance_are_linked(spark):
    """Pairs that share a single key: two differences in every chunk but one, which has one."""
    rng, rows = np.random.default_rng(4), []
    for i in range(200):
        one = rng.integers(0, 1 << 16, POSITIONS).astype(np.uint16)
        two = one.copy()
        for chunk in range(POSITIONS // CHUNK):
            two[chunk * CHUNK + rng.choice(CHUNK, 1 if chunk == i % (POSITIONS // CHUNK) else 2, replace=False)] += 1
        assert (one != two).sum() == MAX_DISTANCE
        rows += [(2 * i, bytearray(one.tobytes())), (2 * i + 1, bytearray(two.tobytes()))]
    links = near_duplicates._candidate_links(spark.createDataFrame(rows, "doc_id long, signature binary"))
    assert {tuple(r) for r in links.collect()} == {(i + 1, i) for i in range(0, 400, 2)}


def test_a_bucket_only_adds_links_that_its_pick_lacks():
    """Five signatures near the pick, two more that are near each other, and one that is near the fifth alone."""
    rng = np.random.default_rng(3)
    one, other = rng.integers(0, 1 << 16, (2, POSITIONS)).astype(np.uint16)
    between = np.where(np.arange(POSITIONS) < 30, other + 1, one).astype(np.uint16)
    beyond = np.where(np.arange(POSITIONS) < 50, other + 1, one).astype(np.uint16)
    signatures = [one, one, one, one, between, other, other, beyond]
    distance = [int((x != one).sum()) for x in signatures]
    bucket = pa.table({"doc_id": range(8), "signature": [x.tobytes() for x in signatures], "distance": distance, "block": [0] * 8})
    links = near_duplicates._connect(bucket).to_pydict()
    assert list(zip(links["doc_id"], links["other"])) == [(6, 5), (7, 0)]


@pytest.mark.parametrize("block", [4096, 64])
def test_similar_signatures_among_many_partly_similar_ones(spark, monkeypatch, block):
    """Pairs whose every bucket holds many documents that share about half of the positions and are no partners."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", block)
    rng = np.random.default_rng(8)
    base = rng.integers(0, 1 << 16, POSITIONS)
    changed = lambda one, n: np.where(rng.permutation(POSITIONS) < n, rng.integers(0, 1 << 16, POSITIONS), one)
    signatures = [changed(base, 38) for _ in range(1500)]
    signatures = np.array(signatures + [changed(one, 12) for one in signatures[:40]], np.uint16)
    near = np.array([(one != signatures).sum(1) <= MAX_DISTANCE for one in signatures])
    expected = near_duplicates.smallest_reachable(near)
    assert 40 <= (expected != np.arange(len(expected))).sum() < 100
    rows = [(i, bytearray(one.tobytes())) for i, one in enumerate(signatures)]
    links = near_duplicates._candidate_links(spark.createDataFrame(rows, "doc_id long, signature binary"))
    found = dict(connected_components(links, Workspace(spark, "test")).collect())
    assert [found.get(i, i) for i in range(len(rows))] == expected.tolist()


def test_one_id_with_several_texts(spark):
    text = lambda k: " ".join(f"{k}word{i}" for i in range(40))
    rows = [(5, text("a")), (3, text("a")), (5, text("b")), (7, text("b")), (5, text("c")), (9, text("d"))]
    found = link_near_duplicates(make_documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [(3, 3, True), *[(5, 3, False)] * 3, (7, 3, False), (9, 9, True)]


def test_no_documents(spark):
    assert link_near_duplicates(make_documents(spark, [])).collect() == []


def test_components_of_long_chain_and_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 700)] + [(900, 900)]
    found = connected_components(spark.createDataFrame(links, "node long, other long"), Workspace(spark, "test")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(101)} | {(i, 500) for i in range(500, 700)}
    assert len(found) == 301


def test_components_that_are_stars_take_no_round(spark):
    """Each round costs the driver several joins to plan."""
    work = Workspace(spark, "test")
    links = [(1, i) for i in range(2, 50)] + [(100, 101), (101, 100)]
    found = connected_components(spark.createDataFrame(links, "node long, other long"), work).collect()
    assert {tuple(r) for r in found} == {(i, 1) for i in range(1, 50)} | {(100, 100), (101, 100)}
    assert work.made == 1
