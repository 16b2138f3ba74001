"""Conversation repair against trying every edit."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from campaignscope.llm.conversations import cheapest_edits, plan_repairs, repair_conversations, repair_report

VALID = re.compile(r"(s?(ua)+)?")


def all_repairs(turns, most_inserts):
    """Every (cost, edits) that gives a valid conversation, with a bounded number of inserted turns."""
    def options(turn):
        yield 4, "D", ""
        if turn != "-":
            extra = 3 if turn.isupper() else 0
            yield extra, "K", turn.lower()
            yield from ((3 + extra, "R", role) for role in "ua")

    for inserts in range(most_inserts + 1):
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), inserts):
            steps = [[(3, "I", "u"), (3, "I", "a")] for _ in range(places.count(0))]
            for i, turn in enumerate(turns):
                steps += [list(options(turn)), *([(3, "I", "u"), (3, "I", "a")] for _ in range(places.count(i + 1)))]
            for chosen in itertools.product(*steps):
                if VALID.fullmatch("".join(x[2] for x in chosen)):
                    yield sum(x[0] for x in chosen), "".join(x[1] for x in chosen)


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_cheapest_edits_among_all(length):
    kinds = "suaxSUAX-"
    for turns in itertools.product(kinds, repeat=length):
        assert cheapest_edits("".join(turns)) == min(all_repairs(turns, 2)), turns


def cheapest_prefixes(turns):
    """Least (cost, edits) turn by turn, for each way in which the repaired roles can end."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def with_inserts(best):
        for _ in range(3):
            for last, (cost, edits) in list(best.items()):
                role = "a" if last == "u" else "u"
                best[role] = min(best.get(role, (10**9, "")), (cost + 3, edits + "I"))
        return best

    for turn in turns:
        after = {}
        for last, (cost, edits) in with_inserts(best).items():
            extra, options = 3 if turn.isupper() else 0, [(4, "D", last)]
            if turn != "-":
                options.append((3 + extra, "R", "a" if last == "u" else "u"))
                if turn.lower() in follow[last]:
                    options.append((extra, "K", turn.lower()))
            for more, edit, role in options:
                after[role] = min(after.get(role, (10**9, "")), (cost + more, edits + edit))
        best = after
    best = with_inserts(best)
    return min(best[x] for x in ("", "a") if x in best)


def test_cheapest_edits_of_longer_conversations():
    rng = random.Random(3)
    for length in range(4, 60):
        turns = "".join(rng.choices("suaxSUAX-", (1, 5, 5, 1, 1, 1, 1, 1, 2), k=length))
        assert cheapest_edits(turns) == cheapest_prefixes(turns), turns


def test_cost_of_very_long_conversation():
    assert cheapest_edits("ua" * 20_000) == (0, "K" * 40_000)
    assert cheapest_edits("s" + "u" * 1000) == (3 * 500, "K" + "KR" * 500)


# Made-up chat turns: conv_id, turn, role, text.
TURNS = [
    (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "What now"),
    (2, None, "system", "Be brief."), (2, 0, "user", "Why?"), (2, 1, "assistant", " \n"),
    (3, 5, None, None), (None, 0, "user", "No number."), (None, 1, "assistant", "None at all!"),
    (4, 0, "user", "One. "), (4, 1, "tool", "Two."),
]


def found(spark, rows):
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, place int, audit string")
    return {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}


def test_report(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found(spark, TURNS) == {
        1: (2, 0, 1, 1, 1, 4 + 4, "KKDD", sha("user:Hello there.\nassistant:Hello.")),
        2: (0, 1, 0, 0, 0, 7, "KKDI", sha("system:Be brief.\nuser:Why?\nassistant:")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:No number.\nassistant:None at all!")),
        4: (0, 0, 0, 0, 1, 3, "KR", sha("user:One. \nassistant:Two.")),
    }


def test_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    repaired = repair_conversations(turns, plan_repairs(turns)).where("conv_id = 2").orderBy("place").collect()
    assert [tuple(r)[1:] for r in repaired] == [(0, "K", "system", "Be brief."), (1, "K", "user", "Why?"), (2, "I", "assistant", "")]


def test_no_turns_and_repeated_turns(spark):
    assert found(spark, [(9, 1, "user", "Again.")] * 500)[9][:6] == (0, 0, 499, 0, 499, 499 * 4 + 3)
    assert repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
