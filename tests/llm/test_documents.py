"""Document operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerolith.llm import components, decontamination, language_model, mixing, near_duplicates, quality, repeated_passages, sharding
from tests.llm.rows import SCHEMA, documents, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def smallest_reachable(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 60)] + [(5, 5), (9, 8)]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(100, 141)}, **{k: 7 for k in range(7, 60)}}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, size):
    sets = {}
    for i, text, *_ in documents():
        w = words(text, lower=True)
        sets[i] = {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = smallest_reachable(sets, linked)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, size).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_one_of_each_group_stays_with_all_columns(spark, docs, nothing):
    extra = spark.createDataFrame([(None, "no id", "en", "a", 5, "x", "y", "z")] * 2, SCHEMA)
    kept = near_duplicates.keep_first(docs.unionByName(docs).unionByName(extra))
    ids = [r.doc_id for r in kept.collect()]
    want = [r.doc_id for r in near_duplicates.near_duplicates(docs).filter("kept").collect()]
    assert sorted(i for i in ids if i is not None) == sorted(want) and ids.count(None) == 2
    assert kept.columns == docs.columns
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_other_texts_under_one_id_stay(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(60)) for x in "abc")
    rows = [(1, a), (1, b), (1, b), (1, b + " end"), (2, c), (3, a + " end"), (4, b), (2, c + " end")]
    kept = sorted(tuple(r) for r in near_duplicates.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert [(i, text[0]) for i, text in kept] == [(1, "a"), (1, "b"), (2, "c")]


def test_registers_merge_and_estimate():
    values = np.random.default_rng(1).integers(0, 2**63, 3000).astype(np.uint64)
    a, b, both = values[:2000], values[500:], values
    x, y, z = (near_duplicates.registers(np.array([0, len(v)]), v)[0] for v in (a, b, both))
    assert (near_duplicates.merged(x, y) == z).all()
    j = near_duplicates.similarity(np.array([(x > y).sum()]), np.array([(x < y).sum()]), np.array([2000.0]), np.array([2500.0]))
    assert abs(j[0] - 0.5) < 0.12


def test_repeated_passages(docs, nothing):
    seen, want = set(), {}
    for i, text, *_ in documents():
        w = words(text)
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        left = b" ".join(x for x, g in zip(w, gone) if not g)
        want[i] = len(w), sum(gone), hashlib.sha256(left).hexdigest()
    got = {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == want
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_language_model(docs, nothing):
    tokens = {i: words(text, lower=True) + [b""] for i, text, *_ in documents()}
    count = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws)
    n, kinds = sum(count.values()), len(count)
    rows = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    for i, ws in tokens.items():
        base = sum(math.log10((count[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in ws)
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(count[w] > 0 for w in ws), n)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert len(rows) == len(tokens)
    assert language_model.score_documents(nothing).count() == 0


def test_forward_recursion_sums_over_all_paths():
    model = language_model.Parameters(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), np.array([[0.2, 0.5], [0.8, 0.5]]))
    seen = [0, 1, 1, 0]
    total = 0.0
    for path in itertools.product((0, 1), repeat=4):
        p = model.start[path[0]] * model.emit[seen[0], path[0]]
        for t in range(1, 4):
            p *= model.step[path[t - 1], path[t]] * model.emit[seen[t], path[t]]
        total += p
    got = language_model.likelihood(np.array([0, 4, 5]), np.array([*seen, 1]), model, model.emit)
    assert got[0] == pytest.approx(math.log10(total)) and got[1] == pytest.approx(math.log10(0.3 * 0.8 + 0.7 * 0.5))


def test_mixing_reaches_its_targets(docs, nothing):
    sizes = defaultdict(int)
    for _, text, _, source, *_ in documents():
        sizes[source] += len(words(text))
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), itertools.cycle((5, 2, 1))))
    capped: set = set()
    while True:
        free = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        open_ = sum(w for s, w in weight.items() if s not in capped)
        over = {s for s in weight if s not in capped and free * weight[s] / open_ > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    want = {s: 3 * sizes[s] if s in capped else free * weight[s] / open_ for s in sizes}
    rows = mixing.repeat_counts(docs).collect()
    assert len(rows) == len(documents())
    for r in rows:
        assert r.mix.target == pytest.approx(want[r.source]) and r.mix.size == len(words(r.text)) and r.mix.copies <= 3
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.mix.copies for r in rows)
    assert mixing.repeat_counts(nothing).count() == 0


def test_shards_are_even_and_move_little(spark, docs, nothing):
    before, after = (sharding.slot_table(sharding.shard_names(n), 6553) for n in (20, 21))
    counts = Counter(before).values()
    assert max(counts) - min(counts) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 0.15 * len(before)
    placed = sharding.assign_shards(docs.unionByName(docs), sharding.shard_names(4))
    assert placed.count() == 2 * len(documents()) and placed.select("doc_id", "shard").distinct().count() == len(documents())
    assert sharding.assign_shards(nothing, ["only"]).count() == 0


def test_leaks_in_any_order(spark, nothing):
    item = "Which river, of the five named here, is the longest one in the whole northern province?"
    w = item.split()
    texts = [f"intro words {item} more words", " ".join(w[8:] + ["and", "then"] + w[:8]).upper(), " ".join(w[:6]) + " something else entirely", None, "", item + " " + item]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)], "item_id long, text string")
    found = decontamination.find_leaks(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (5, 1)]
    assert all(r.coverage == 1.0 for r in found)
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, bench, block_bytes=40).collect()) == [2, 3, 4]
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0
    assert decontamination.drop_leaks(nothing, bench).count() == 0


def test_items_with_other_spaces_leak(spark):
    item = "Which\u00a0river is the longest one in\u2003the whole northern province of the five\u00a0named here?"
    docs = spark.createDataFrame([(1, f"intro {item} end")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.coverage for r in decontamination.find_leaks(docs, bench).collect()] == [1.0]


def test_stages_keep_columns_named_like_their_own(spark):
    names = ["row", "_row", "_kept", "mix", "_mix", "mix_source", "MIX_SIZE", "mix_rate", "shard_slot", "_shard_slot"]
    docs = spark.createDataFrame([(i, f"text number {i}", "a", *range(10)) for i in range(5)], f"doc_id long, text string, source string, {', '.join(f'{x} int' for x in names)}")
    values = {tuple(x) for x in docs.collect()}
    for out in (near_duplicates.keep_first(docs), mixing.mix_sources(docs), sharding.assign_shards(docs, ["x", "y"]).select(docs.columns)):
        assert out.columns == docs.columns and {tuple(x) for x in out.collect()} <= values


def test_short_items_leak_as_one_run(spark):
    texts = ["Well, who wrote the old Song? Nobody. Who wrote the old song", "who wrote the very old song", "who wrote the", "old song", "Stop!", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame([(1, "Who wrote the old song?"), (2, "stop"), (3, "..."), (4, "the old")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.coverage, [tuple(t) for t in r.tiles]) for r in decontamination.find_leaks(docs, bench).collect())
    assert found == [(0, 1, 1.0, [(0, 1, 5)]), (0, 4, 1.0, [(0, 3, 2)]), (4, 2, 1.0, [(0, 0, 1)])]
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, bench).collect()) == [1, 2, 3, 5]


def test_quality_on_held_out_documents(spark, nothing):
    good = [(i, " ".join(f"word{k % 17} and" for k in range(i % 90 + 5)) + ".") for i in range(200)]
    poor = [(i, " ".join(f"WORD{k % 7}!! ###" for k in range(i % 90 + 5))) for i in range(200, 300)]
    docs = spark.createDataFrame([*good, *poor, (300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    rows = quality.score_documents(docs, labels).collect()
    assert len(rows) == 302 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 300]
    assert held and all(r.predicted == int(r.doc_id < 200) for r in held)
    kept = {r.doc_id for r in quality.keep_good(docs, labels).collect()}
    assert kept == {r.doc_id for r in rows if r.predicted}
    assert quality.score_documents(docs, labels.limit(0)).count() == 302
