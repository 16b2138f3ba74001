"""Vector links against all cosines, and license notices in made-up texts."""

from __future__ import annotations

import numpy as np

from campaignscope.llm import neighbours
from campaignscope.llm.license_templates import (
    BSD_DISCLAIMER, BSD_OPENING, BSD_THIRD, BSD_TWO, GNU_NOTICE, ISC_CONDITION, ISC_GRANT, ISC_REST, MIT_GRANT, MIT_REST,
)
from campaignscope.llm.licenses import find_licenses
from campaignscope.llm.neighbours import least_recall, link_vectors
from llm_helpers import make_documents


def test_vector_links(spark):
    rng = np.random.default_rng(1)
    near = lambda v, n, s: v + rng.standard_normal((n, 16)) * s
    parts = [rng.standard_normal((1500, 16)), near(rng.standard_normal(16), 300, 0.05), np.repeat(rng.standard_normal((1, 16)), 40, 0)]
    parts += [near(v, 2, 0.08) for v in rng.standard_normal((60, 16))]
    vectors = np.concatenate(parts).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [1.0, None] * 8), (9003, [float("nan")] * 16), (9004, [float("inf")] * 16), (9005, []), (9006, [1.0]),
           (None, rows[0][1])]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    assert len(found) == len(rows) + len(odd)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    true, got = linked.sum(1) - 1, np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= true).all() and got.sum() >= 0.97 * true.sum()
    same = np.mean([found[i].component_id == found[j].component_id for i, j in zip(*np.nonzero(linked))])
    assert same >= 0.97
    assert all(found[i].n_links == 0 and found[i].kept and found[i].component_id == i for i, _ in odd)
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_groups_larger_than_a_list_stay_linked(spark):
    """Two groups of 50 near copies whose members all link across: each one's nearest are in its own group."""
    rng = np.random.default_rng(3)
    centres = np.zeros((2, 16))
    centres[0, 0], centres[1, :2] = 1, (0.97, (1 - 0.97**2) ** 0.5)
    vectors = np.concatenate([np.repeat(centres, 50, 0) + rng.standard_normal((100, 16)) * 0.005, rng.standard_normal((900, 16))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (unit[:100] @ unit[:100].T >= 0.95).all()
    found = link_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    assert {(r.component_id, r.n_links) for r in found if r.vec_id < 100} == {(0, 99)}


def test_too_low_a_recall_leads_to_an_exact_comparison(spark, monkeypatch):
    """With a wanted recall that no round reaches, lists grow and the result equals all cosines."""
    monkeypatch.setattr(neighbours, "LEAST_RECALL", 1.1)
    monkeypatch.setattr(neighbours, "ROUNDS", 2)
    monkeypatch.setattr(neighbours, "COMPARED", 64)
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.standard_normal((200, 8)), np.ones(8) + rng.standard_normal((60, 8)) * 0.2])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    component = np.arange(len(vectors))
    for _ in vectors:
        component = np.where(linked, component, len(vectors)).min(axis=1)
    rows = link_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in rows} == {(i, linked[i].sum() - 1, component[i]) for i in range(len(vectors))}


def test_random_groups_bring_near_vectors_together(spark, monkeypatch):
    """Pairs meet at the start also when the vectors don't fill a power of two groups."""
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.standard_normal((1500, 32)), 2, 0) + rng.standard_normal((3000, 32)) * 0.05
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<double>")
    found = neighbours._random_groups(nodes, nodes.limit(1000).toArrow(), 3000, 32, 0, 0.95, 8).where("cosine >= 0.95").select("node", "other")
    assert len({(min(r), max(r)) for r in found.collect()}) >= 0.995 * 1500


def test_recall_counts_small_groups_on_their_own():
    links, found = np.array([1] * 10 + [5000] * 500 + [0] * 9), np.array([1] * 7 + [0] * 3 + [5000] * 500 + [0] * 9)
    assert least_recall(links, found) == 0.7 and least_recall(links[10:], found[10:]) == 1 and least_recall(links[:0], found[:0]) == 1


def test_licenses(spark, odd_texts):
    changed = MIT_GRANT.replace("free of charge", "at no charge").replace("merge,", "")
    rows = [
        (1, "é some text\nReleased under the MIT License.\nmore"), (2, f"x {changed} y {GNU_NOTICE.replace('either version', 'either version 3').upper()}"),
        (3, "Released under the"), (4, "Licensed under CC BY-NC 4.0. a Licensed under CC BY-NC 4.0."),
    ]
    found = find_licenses(make_documents(spark, rows + [(i, t) for i, t in odd_texts if i is None or i > 20])).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (2, "GPL-3.0"), (2, "MIT"), (4, "CC-BY-NC-4.0"), (4, "CC-BY-NC-4.0")]
    texts = dict(rows)
    assert all(texts[r.doc_id][r.start:r.end] == r.text for r in found)
    assert {r.text for r in found if r.doc_id == 2 and r.license == "MIT"} == {changed}
    assert all(r.coverage == 1 for r in found if r.doc_id != 2)


NOTICES = [
    ("GPL-2.0", GNU_NOTICE.replace("either version", "either version 2")),
    ("GPL-2.0", "it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nCopyright (C) 1989, 1991 Free Software Foundation, Inc."),
    ("LGPL-3.0", GNU_NOTICE.replace("GNU General", "GNU Lesser General").replace("either version", "either version 3")),
    ("LGPL-2.1", GNU_NOTICE.replace("program", "library").replace("GNU General", "GNU Lesser General").replace("either version", "either version 2.1")),
    ("AGPL-3.0", GNU_NOTICE.replace("GNU General", "GNU Affero General").replace("either version", "either version 3")),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 International License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
                " * file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("ISC", ISC_GRANT + ISC_CONDITION + ISC_REST), ("ISC", ISC_GRANT + ISC_CONDITION), ("0BSD", ISC_GRANT + "." + ISC_REST),
    ("MIT", MIT_GRANT + MIT_REST), ("BSD", BSD_OPENING),
    ("BSD-2-Clause", BSD_OPENING + BSD_TWO + BSD_DISCLAIMER), ("BSD-3-Clause", BSD_OPENING + BSD_TWO + BSD_THIRD + BSD_DISCLAIMER),
    ("GPL-2.0-or-later", "// SPDX-License-Identifier: GPL-2.0-or-later"),
]


def test_licenses_and_their_versions_are_told_apart(spark):
    """Each notice gives one match with its own name, in a comment and in running text, and other licenses' names give none."""
    commented = lambda text: "\n".join(f"# {line}" for line in text.split("\n"))
    rows = [(i, f"some words before {form(text)}\n\nand some words after") for i, (_, text) in enumerate(NOTICES) for form in (str, commented)]
    rows.append((99, "Released under the FOO License. Licensed under the Apache License. Distributed under the license of the museum."))
    found = find_licenses(make_documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(NOTICES) for _ in range(2)]


def test_long_text_of_many_notices(spark):
    text = "Licensed under the Apache License, Version 2.0.\n" * 5000 + "permission is hereby granted free " * 20000
    assert find_licenses(make_documents(spark, [(1, text)])).groupBy("license").count().collect() == [("Apache-2.0", 5000)]
