"""Exact copies, phrases and periodic runs against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerolith.llm import collocations, exact_copies, periodic_runs
from tests.llm.rows import SCHEMA, documents, words


def test_exact_copies(spark):
    rows = documents() + [(900, " ".join(["ab"] * 3000), *["x"] * 2, 1, *["x"] * 3), (901, "a b" * 3000, *["x"] * 2, 1, *["x"] * 3), (None, "one", *["x"] * 2, 1, *["x"] * 3)]
    rows += rows[:3]
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    expected = []
    for text, members in groups.items():
        keep = min(members)[2]
        expected += [(x[2], keep, len(members), x[2] == keep, hashlib.sha256(text.encode()).hexdigest()) for x in members]
    docs = spark.createDataFrame(rows, SCHEMA)
    order = lambda found: sorted(found, key=str)
    for size in (7, exact_copies.BLOCK_BYTES):
        assert order(tuple(x) for x in exact_copies.mark_copies(docs, size).collect()) == order(expected)
    assert exact_copies.mark_copies(docs.limit(0)).count() == 0


def brute_phrases(rows: list[tuple], most: int, least: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text or ""):
            found = [x.decode() for x in re.findall(rb"[^\x20\x09]+", piece.encode().lower())]
            total[lang] += len(found)
            counts[lang].update(" ".join(found[i : i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    result = []
    for lang, f in counts.items():
        known = {x: a for x, a in f.items() if " " in x and a >= least}
        scored = []
        for phrase, a in known.items():
            part = phrase.split(" ")
            if any(100 * b >= 50 * a for longer, b in known.items() if len(longer) > len(phrase) and f" {phrase} " in f" {longer} "):
                continue
            cuts = [(f[" ".join(part[:k])], f[" ".join(part[k:])]) for k in range(1, len(part))]
            score, _, left, right = min((1000000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), left, right))
        result += [(lang, k, p.decode(), -a, x, y, total[lang], -s) for k, (s, a, p, x, y) in enumerate(sorted(scored)[:most], 1)]
    return sorted(result)


def test_phrases(spark):
    rng = random.Random(5)
    common = ["the", "Cat", "sat", "on", "mat", "é", "x-y", "(a)", "THE"]
    rows = [(i, "".join(rng.choice(common) + rng.choice([" ", " ", "  ", "\t ", ", ", "\n", ". "]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None]), *["x"] * 2) for i in range(150)]
    rows += [(None, None, "en", "x", "x"), (1, "", None, "x", "x"), (2, ". ; \n", "fr", "x", "x"), (3, "new york city. " * 40, "en", "x", "x")] + rows[:5]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, prefix string, n string")
    for most in (7, 2000):
        assert sorted(tuple(x) for x in collocations.best_phrases(docs, most).collect()) == brute_phrases(rows, most, 10)
    assert collocations.best_phrases(docs.limit(0)).count() == 0


def brute_runs(text: list) -> list[tuple[int, int, int]]:
    found, n = {}, len(text)
    for p in range(1, n // 3 + 1):
        start = 0
        for i in range(n - p + 1):
            if i == n - p or text[i] != text[i + p]:
                if i > start and i - start + p >= max(24, 3 * p):
                    found.setdefault((start, i + p), p)
                start = i + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def looping(rng: random.Random) -> list[int]:
    """Made-up words with loops inside loops."""
    text: list[int] = []
    for _ in range(rng.randint(0, 6)):
        part = [rng.randint(0, 3) for _ in range(rng.randint(1, 12))] * rng.randint(1, 9)
        text += (part + [rng.randint(0, 3)] * rng.randint(0, 2)) * rng.randint(1, 5)
        text += [rng.randint(0, 30) for _ in range(rng.randint(0, 12))]
    return text


@pytest.mark.parametrize("base", [periodic_runs.BASE, 1])
def test_runs_equal_brute_force(base):
    """Also with fingerprints that take any order of the same words for equal."""
    rng = random.Random(11)
    for _ in range(150 if base > 1 else 0):
        text = looping(rng)
        assert [tuple(x) for x in periodic_runs.runs(np.array(text, np.int64), len(text), base).tolist()] == brute_runs(text)
    assert periodic_runs.runs(np.arange(200) % 9, 200, base).tolist() == [[0, 200, 9]]


def test_find_runs(spark):
    rng = random.Random(2)
    texts = [x[1] for x in documents()] + [" ".join(f"w{x}" for x in looping(rng)) for _ in range(40)] + ["a b  c\n" * 4000]
    docs = spark.createDataFrame([(k % 50 or None, x, k) for k, x in enumerate(texts)], "doc_id long, text string, n_runs int")
    expected = []
    for k, text in enumerate(texts):
        found = words(text)
        runs = brute_runs(found) if len(found) < 3000 else [(0, 12000, 3)] if len(found) == 12000 else []
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        top = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None,) * 3)
        digest = lambda x: hashlib.sha256(x).hexdigest()
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in sorted(runs, key=lambda x: (x[0], x[2])))
        expected.append((k % 50 or None, len(runs), *top, 1000 * top[1] // top[2] if runs else None, digest(lines.encode()), digest(b" ".join(x for i, x in enumerate(found) if i not in gone))))
    assert sorted((tuple(x) for x in periodic_runs.find_runs(docs).collect()), key=str) == sorted(expected, key=str)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
