"""Personal data against the same rules in plain Python. All addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

from campaignscope.llm.personal_data import find_personal_data, remove_personal_data
from llm_helpers import make_documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
        return 13 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, p in PLAIN.items() for m in re.finditer(p, text or "")
            if valid(kind, m[0])] if text and ("@" in text or len(text) < 40_000) else []


def test_spans(spark, odd_texts):
    rng = random.Random(2)
    parts = ["a.b@c.de", "x_y@z", "@", ".", "-", "+", " ", "é", "日", "😀", "1", "0", "255", "256", "4111 1111 1111 1111", "10.0.0.1", "+1 (555) 010-9999",
             "a@b.c_d@e.f", "\n", "%", "00012", "@x.y", "4111-1111-1111-1112"]
    rows = odd_texts + [(1000 + i, "".join(rng.choices(parts, k=rng.randint(1, 25)))) for i in range(1500)]
    rows += [(5000, "1" * 15_000), (5001, "1 " * 15_000), (5002, "a." * 15_000), (5003, "a@" + "b." * 5_000 + "c"), (5004, "x@y.zz " * 500)]
    found = find_personal_data(make_documents(spark, rows)).collect()
    assert len(found) == len(rows)
    spans = lambda r: [f"{k}:{x.start}:{x.end}" for k in PLAIN for x in r[k]]
    by_text = {(r.doc_id, r.text): spans(r) for r in found}
    for i, text in rows:
        assert by_text[i, text] == expected(text), (i, (text or "")[:200])


def test_revealing_terms(spark):
    """A name that stands beside one address in several contexts, and hardly anywhere else, is found everywhere."""
    rng = random.Random(4)
    filler = lambda: " ".join(rng.choice("some common words that many texts share here and there".split()) for _ in range(12))
    rows = [(i, f"{filler()} Zyxwolf wrote from zed@mail.example and {filler()}") for i in range(6)]
    rows += [(i, f"{filler()} nobody {filler()}") for i in range(10, 60)] + [(100, f"Ask ZYXWOLF, {filler()}"), (101, None), (102, "x +1 555 010 9999 y")]
    documents = make_documents(spark, rows)
    found = {r.doc_id: r for r in find_personal_data(documents).collect()}
    assert [x.value for x in found[100].term] == ["ZYXWOLF"] and found[100].term[0].start == 4
    assert all(not found[i].term for i in range(10, 60))
    clean = {r.doc_id: r.text for r in remove_personal_data(documents).collect()}
    assert "zed@" not in clean[0] and "[EMAIL]" in clean[0] and "yxwolf" not in clean[0].lower()
    assert clean[100].startswith("Ask [TERM],") or clean[100].startswith("Ask ,")
    assert clean[20] == dict(rows)[20] and clean[101] is None and clean[102] == "x [PHONE] y"


def test_a_name_beside_an_address_that_ends_the_text(spark):
    """The text after the address is always empty. Near copies of one text are no evidence, wherever they differ."""
    rng = random.Random(6)
    filler = lambda n: " ".join(rng.choice("some common words that many texts share here and there".split()) for _ in range(n))
    rows = [(i, f"{filler(30)} Zyxwolf, zed@mail.example") for i in range(8)]
    copied = f"{filler(60)} %s Quorvex wrote from quo@mail.example"
    rows += [(100 + i, copied % f"changed{i}") for i in range(8)] + [(200, "Zyxwolf and Quorvex met")]
    found = {r.doc_id: [x.value for x in r.term] for r in find_personal_data(make_documents(spark, rows)).collect()}
    assert found[200] == ["Zyxwolf"]


def test_a_short_name_far_from_its_address(spark):
    """Names and addresses share all their documents, but stand side by side in a third of them only."""
    rng = random.Random(8)
    filler = lambda n: " ".join(rng.choice("some common words that many texts share here and there".split()) for _ in range(n))
    rows = [(i, f"{filler(30)} Kim, 李明: kim@mail.example {filler(30)}") for i in range(5)]
    rows += [(10 + i, f"Dear Kim, 李明, {filler(40)} kim@mail.example") for i in range(10)] + [(100 + i, filler(30)) for i in range(40)]
    found = {r.doc_id: [x.value for x in r.term] for r in find_personal_data(make_documents(spark, rows + [(200, "Kim, 李明")])).collect()}
    assert found[200] == ["Kim", "李明"] and not found[100]


def test_very_many_addresses_and_clashing_columns(spark):
    text = "".join(f"user{i}@mail.example, " for i in range(50_000))
    columns = "*", "1 AS email", "2 AS term", "3 AS others", "4 AS pieces", "5 AS removed_terms"
    documents = make_documents(spark, [(1, text), (2, text[:700]), (3, None)]).selectExpr(*columns)
    spans = {r.doc_id: [(x.start, x.end) for x in r.email] for r in find_personal_data(documents).select("doc_id", "email").collect()}
    assert spans[1] == [m.span() for m in re.finditer(PLAIN["email"], text)] and spans[3] == []
    clean = remove_personal_data(documents)
    assert clean.columns == documents.columns
    rows = {r.doc_id: tuple(r)[1:2] + tuple(r)[-5:] for r in clean.collect()}
    assert rows[1] == ("[EMAIL], " * 50_000, 1, 2, 3, 4, 5)
    assert rows[2][0] == re.sub(PLAIN["email"], "[EMAIL]", text[:700]) and rows[3][0] is None


def test_nothing(spark):
    assert find_personal_data(make_documents(spark, [])).collect() == []
