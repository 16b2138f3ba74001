"""Packing: exact token ids, gapless sequences, and few of them."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from campaignscope.llm.packing import WordTokenizer, best_fit, pack_documents, plan_sequences, reduce_instance, tokenizer_path
from campaignscope.llm.words import Texts
from llm_helpers import make_documents


def test_pieces_and_places(spark, odd_texts):
    extra = ["It's A.B, <|endoftext|>. <|ENDOFTEXT|>, naïve H̱. I'd; x'. 3rd: éä, İ. ʼn", "(a),b. ''s. don't.", "\x00 a\x0b\x1c b", "ǅ. ß; x."]
    rows = odd_texts + [(400 + i, t) for i, t in enumerate(extra)]
    found = pack_documents(make_documents(spark, rows), tokenizer_path()).collect()
    encoder = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    for i, text in rows:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 2048):
            part = ids[k:k + 2048]
            expected[i, k // 2048, k, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part)), tuple(part)] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, tuple(r.ids)) for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_words_are_encoded_once_whatever_marks_follow():
    words, marks = ["one", "naïve", "don't", "x1y"], ["", ".", "...", "%%%", "&&&", "'", "!?)", "|", "_"]
    text = " ".join(w + m for w in words for m in marks)
    data = np.frombuffer(text.encode(), np.uint8)
    tokenizer = WordTokenizer(tokenizer_path())
    ids, counts = tokenizer.encode(Texts(data, np.array([0, len(data)])))
    assert ids.tolist() == tokenizer.encoder.encode(text, add_special_tokens=False).ids and counts.tolist() == [len(ids)]
    assert len(tokenizer.known) == len(words) + len(words) + len(marks) - 2  # words, words with "|", other marks


def test_nothing_to_pack(spark):
    assert pack_documents(make_documents(spark, []), tokenizer_path()).collect() == []


def fewest(items, capacity):
    """The least number of sequences, by trying everything."""
    best = len(items)

    def put(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(items):
            best = len(rooms)
            return
        for i in {r: i for i, r in enumerate(rooms)}.values():
            if rooms[i] >= items[k]:
                put(k + 1, [*rooms[:i], rooms[i] - items[k], *rooms[i + 1:]])
        put(k + 1, [*rooms, capacity - items[k]])

    items = sorted(items, reverse=True)
    put(0, [])
    return best


@pytest.mark.parametrize("seed", range(40))
def test_reduction_keeps_a_best_packing(seed):
    rng = random.Random(seed)
    items = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
    counts = [0] * 21
    for x in items:
        counts[x] += 1
    fixed = reduce_instance(counts, 20)
    rest = [x for x, n in enumerate(counts) for _ in range(n)]
    assert all(sum(p) <= 20 for p in fixed)
    assert sum(fixed.values()) + (fewest(rest, 20) if rest else 0) == fewest(items, 20)


def test_reduction_sees_all_small_pieces_left():
    """Long pieces use up two of the three shortest lengths; many short pieces of other lengths remain."""
    counts = [{3: 1, 4: 1, 5: 1, 96: 1, 97: 1, 60: 10, 20: 20}.get(x, 0) for x in range(101)]
    assert sum((reduce_instance(counts, 100) + best_fit(counts, 100)).values()) == 13


def test_few_sequences_for_many_pieces():
    rng = random.Random(1)
    histogram = Counter(min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(200_000))
    plan = plan_sequences(histogram, 2048)
    least = -(-sum(k * n for k, n in histogram.items()) // 2048)
    counts = [histogram.get(x, 0) for x in range(2049)]
    assert sum(best_fit(counts, 2048).values()) <= 1.02 * least
    assert plan[:, 3].max() <= 1.02 * least and len(plan) < 100_000
