"""Small rows for the text operators, odd ones included; all texts are made up for the tests."""

from __future__ import annotations

import random

WORDS = "the river bridge and market ferry old council spring garden walk stone bread light water over under seven".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + (str(rng.randrange(300)) if rng.random() < 0.5 else "") for _ in range(n))


def texts(seed: int = 1) -> list[tuple]:
    """``doc_id, text``: random texts, copies, near copies, shared lines, and odd cases."""
    rng = random.Random(seed)
    out = [sentence(rng, rng.randrange(5, 200)) for _ in range(60)]
    shared = [sentence(rng, 12) for _ in range(3)]
    for i in range(0, 40, 3):
        out[i] += "\n" + shared[i % 3].upper() + " \n" + sentence(rng, 20)
    base = sentence(rng, 300)
    for i in range(8):
        words = base.split()
        words[rng.randrange(300)] = f"changed{i}"
        out.append(" ".join(words))
    out += [out[5], out[5], out[7] + " ", None, "", " \n\t", "one", "two words", "a\x0bb\x0cc d", "Ünïcode ß ŒUVRE naïve €5 — 漢字 🙂",
            "x" * 5000, "ab " * 3000, "don't we'll\xa0stop\x85now  \n\n end", "line\n" * 50, shared[0] + "\n" + shared[0]]
    return list(enumerate(out))
