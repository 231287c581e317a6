"""Small documents made up for the tests: copies, near copies, nulls, empty, very short and long texts."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, shard string, mix string"


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(n)]


def documents(seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "two words", " ".join(base), " ".join(base).upper(), "\n".join(base)]
    for changed in range(1, 16):
        copy = list(base)
        for at in rng.sample(range(len(copy)), changed):
            copy[at] = sentence(rng, 1)[0]
        texts.append(" ".join(copy))
    texts += [" ".join(sentence(rng, 30) + passage + sentence(rng, 30)) for _ in range(5)]
    texts += [" ".join(["ha"] * 50), " ".join(sentence(rng, 6000)), "é ü x y\x0bz " * 12]
    texts += [" ".join(sentence(rng, rng.randint(1, 80))) for _ in range(40)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[k], "en", [None, "a", "b", "ä", "c"][min(i % 7, 4)], len(texts[k] or ""), "x", "y", "z") for i, k in enumerate(order)]


def words(text: str | None, lower: bool = False) -> list[bytes]:
    raw = (text or "").encode()
    return (raw.lower() if lower else raw).split()
