"""Made-up documents for tests of the corpus jobs."""

from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Texts with shared passages, copies, near copies, nulls, no words, odd spaces and one very long one."""
    rng = random.Random(7)
    vocabulary = [f"{a}{b}" for a in "The a of én ß ge to wh日 Or".split() for b in ("", "n", "ra,", "st.", "ÄÖ", "|")]
    sentence = lambda n: [rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(n)]
    shared = [sentence(n) for n in (6, 13, 14, 60)]
    out: list[tuple[int | None, str | None]] = []
    for i in range(60):
        words = sentence(rng.choice([0, 1, 3, 12, 13, 40, 200]))
        for part in rng.sample(shared, rng.choice([0, 1, 1, 2])):
            k = rng.randint(0, len(words))
            words[k:k] = part
        out.append((i, "".join(w + rng.choice([" ", " ", "\n", "\t ", "  "]) for w in words)))
    base = out[40][1] + " " + " ".join(sentence(120))
    out += [(100 + i, base) for i in range(5)]
    out += [(110 + i, base.replace(" ", f" new{i} ", 1) + " end") for i in range(5)]
    out += [(200, None), (201, ""), (202, " \n\t "), (203, "one"), (204, "One"), (205, "one two three"),
            (206, " ".join(sentence(50) * 3)), (207, " ".join(sentence(30_000))), (208, "\n".join(["same line here"] * 40)),
            (300, "x" * 300_000), (None, base), (None, None), (101, base)]
    return out
