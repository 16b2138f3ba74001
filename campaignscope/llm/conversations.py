"""Repair of broken conversations at the least cost, by the auction algorithm for shortest paths.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Each turn can be kept, given another role or deleted, and empty turns can be
inserted. These edits are the arcs of a small graph: its nodes are a place between two turns and
the role that the repaired text ends in there.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3      # costs; keeping a turn is free

START, SYSTEM, USER, ASSISTANT = range(4)           # what the repaired text ends in
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEEDED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
COMPLETE = (START, ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant"}
ROUTES_KEPT = 1 << 16                               # solved conversations that a worker remembers

PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = "conv_id long, place long, edit string, role string, text string"


def _arcs(turns: str, node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int] | None]]:
    """Edits possible at a node in order of their initials, with cost and next node; None is the end.

    A turn is the initial of its role, in upper case if its text is truncated, or ``-`` if it must go.
    """
    at, last = node
    if at == len(turns):
        if last in COMPLETE:
            yield "", 0, None
        yield "I", INSERT, (at, NEEDED[last])
        return
    turn = turns[at]
    yield "D", DELETE, (at + 1, last)
    yield "I", INSERT, (at, NEEDED[last])
    if turn != "-":
        extra = TRUNCATED if turn.isupper() else 0
        if turn.lower() in AFTER[last]:
            yield "K", extra, (at + 1, AFTER[last][turn.lower()])
        yield "R", REROLE + extra, (at + 1, NEEDED[last])


@lru_cache(ROUTES_KEPT)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost to repair a conversation, and the initials of its cheapest edits, the first by ASCII.

    Every node is the origin of an auction in turn, from the end backwards. A node's price never
    exceeds the cost of an arc plus the price behind it. The path grows along an arc that meets this
    bound; where none does, the last node's price rises to the bound and the path shrinks by that
    node. It ends where an earlier path leads on. All prices are then costs to the end, and the arcs
    that meet their bound are those of cheapest repairs, so the first edit by ASCII is taken at each.
    """
    price: dict[tuple[int, int] | None, int] = defaultdict(int)
    settled: set[tuple[int, int] | None] = {None}
    for at in range(len(turns), -1, -1):
        for last in range(4):
            path = [(at, last)]
            while path[-1] not in settled:
                node = path[-1]
                bound, onward = min(((cost + price[to], to) for _, cost, to in _arcs(turns, node)), key=lambda x: x[0])
                if price[node] < bound:
                    price[node] = bound
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(onward)
            settled.update(path)
    node, edits = (0, START), []
    while node is not None:
        edit, node = next((edit, to) for edit, cost, to in _arcs(turns, node) if price[node] == cost + price[to])
        edits.append(edit)
    return price[0, START], "".join(edits)


def _in_order(turns: DataFrame, *columns: str) -> DataFrame:
    """Whole conversations per partition, each in order; a spilling sort, so that none needs to fit in memory."""
    order = [F.col(c).asc_nulls_first() for c in columns]
    return turns.repartition("conv_id").sortWithinPartitions(F.col("conv_id").asc_nulls_first(), *order)


def _clean(turns: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))


class _Conversation:
    """Counts over the turns of one conversation, one character per turn and a fingerprint per different turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.seen = conv_id, bytearray(), set()
        self.first = self.last = self.before = None
        self.different = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, fingerprint: bytes, blank: bool, ended: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.different += 1
        if self.before is not None and self.before + role not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role
        known = role if role in ("s", "u", "a") else "x"
        if blank:
            self.blank += 1
            known = "-"
        elif fingerprint in self.seen:
            self.duplicate += 1
            known = "-"
        elif not ended:
            self.truncated += 1
            known = known.upper()
        self.seen.add(fingerprint)
        self.turns += known.encode()

    def plan(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.different
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *cheapest_edits(self.turns.decode())


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


_PLAN = pa.schema([("conv_id", pa.int64()), *((k, pa.int64()) for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
_REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
_DIGEST = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if conversation is None or conv_id != conversation.conv_id:
                if conversation is not None:
                    done.append(conversation.plan())
                conversation = _Conversation(conv_id)
            conversation.add(*turn)
        if done:
            yield _batch(done, _PLAN)
    if conversation is not None:
        yield _batch([conversation.plan()], _PLAN)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Input columns: conv_id, turn, role and text; others are ignored. Turns are taken by turn number,
    nulls first, then by role and text. A null role or text counts as one space. Each turn has one
    fault at most: blank, else duplicate (an earlier turn has the same role and text), else
    truncated (its text ends without ``.``, ``!`` or ``?``).

    Returns per conv_id, a null one included: gaps (turn numbers missing between the first and the last), blank, duplicate,
    truncated, illegal (neighbouring roles that can't follow each other), cost, and audit, the
    initials of all edits in order (Keep, Rerole, Delete, Insert). Among equally cheap repairs it is
    the first by ASCII. No turns give no rows. Only flags and a fingerprint of each text reach Python.
    """
    ordered = _in_order(_clean(turns), "turn", "role", "text")
    body = F.rtrim("text", F.lit(SPACE))
    ended = F.lit(False)
    for end in SENTENCE_ENDS:
        ended = ended | body.endswith(end)
    whole: Column = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    flags = ordered.select("conv_id", "turn", F.substring("role", 1, 1), F.unhex(F.md5(whole)), body == "", ended)
    return flags.toDF("conv_id", "turn", "initial", "fingerprint", "blank", "ended").mapInArrow(_plans, PLAN)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come before its turns."""
    conv_id, audit, at, place, last = None, "", 0, 0, START

    def inserted() -> Iterator[tuple]:
        nonlocal at, place, last
        while audit[at:at + 1] == "I":
            last = NEEDED[last]
            yield conv_id, place, "I", NAMES[last], ""
            at, place = at + 1, place + 1

    for batch in batches:
        rows = []
        for next_id, is_turn, role, text in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "is_turn", "role", "text"))):
            if not is_turn:
                rows.extend(inserted())
                conv_id, audit, at, place, last = next_id, text, 0, 0, START
                continue
            rows.extend(inserted())
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            last = NEEDED[last] if edit == "R" else AFTER[last][role[0]]
            rows.append((conv_id, place, edit, NAMES[last] if edit == "R" else role, text))
            place += 1
        if rows:
            yield _batch(rows, _REPAIRED)
    if rows := list(inserted()):
        yield _batch(rows, _REPAIRED)


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns left after the edits that ``plan_repairs`` found for the same turns.

    Returns conv_id, place (from 0), edit, role and text. A conversation lies in one partition, in
    order. Conversations of which nothing is left have no rows.
    """
    none = F.lit(None)
    edits = plans.select("conv_id", F.lit(False).alias("is_turn"), none.cast("long").alias("turn"), none.cast("string").alias("role"), F.col("audit").alias("text"))
    both = edits.union(_clean(turns).select("conv_id", F.lit(True), "turn", "role", "text"))
    return _in_order(both, "is_turn", "turn", "role", "text").mapInArrow(_edited, REPAIRED)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id, digest = None, None
    for batch in batches:
        done = []
        for next_id, place, role, text in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if digest:
                    done.append((conv_id, digest.hexdigest()))
                conv_id, digest = next_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        if done:
            yield _batch(done, _DIGEST)
    if digest:
        yield _batch([(conv_id, digest.hexdigest())], _DIGEST)


def repair_report(turns: DataFrame) -> DataFrame:
    """``plan_repairs`` with repaired_sha256, the hash of the repaired turns as lines ``role:text``."""
    plans = plan_repairs(turns)
    digests = repair_conversations(turns, plans).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    digests = digests.select(F.col("conv_id").alias("repaired_id"), "repaired_sha256")
    empty = F.lit(hashlib.sha256().hexdigest())
    joined = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").drop("repaired_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", empty))
