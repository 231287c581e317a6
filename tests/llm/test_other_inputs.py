"""Embeddings, web pages and tool calls on small made-up rows."""

from __future__ import annotations

import json
from collections import defaultdict

import numpy as np
import pytest

from aerolith.llm import embeddings, pages, tool_calls


@pytest.mark.parametrize("tile_rows", [7, 1024])
def test_near_vectors(spark, tile_rows):
    rng = np.random.default_rng(5)
    rows, centres = [], rng.normal(size=(6, 16))
    for i in range(150):
        v = centres[i % 6] + rng.normal(size=16) * rng.choice([0.0, 0.05, 0.12])
        rows.append((i, (v * rng.uniform(0.1, 9)).tolist(), None if i % 29 == 0 else i % 2))
    rows += [(150, None, 1), (151, [0.0] * 16, 1), (152, [float("nan")] * 16, 1), (153, [None] * 16, 1), (154, [1.0, 2.0], 1), (155, [], 1)]
    links, root = defaultdict(int), {i: i for i, *_ in rows}
    fine = [r for r in rows if r[2] is not None and r[0] < 150]
    pairs = []
    for a, x, la in fine:
        for b, y, lb in fine:
            if a != b and la == lb and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                links[a] += 1
                pairs.append((a, b))
    for _ in rows:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_vectors(table.unionByName(table), tile_rows=tile_rows).collect()}
    assert got == {i: (links[i], root[i], root[i] == i) for i in root}
    assert embeddings.near_vectors(table.limit(0)).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div>%s<div id="comments"><p>First!</p></div><aside>More</aside>
<script>var x = "</p>";</script><form><p>Sign up</p></form><footer>&copy; Site"""
BODY = "<h1>Fish &amp; chips</h1><p>Long   text\n with&nbsp;<b>bold</b> words.<div class='ad'>Buy</div><p>Ok.<br>Next <a href=x>link</a>.</p>"


@pytest.mark.parametrize("wrap", ["<article>%s</article>", "<main>%s</main>", "<div class='content'>%s</div>", "%s"])
def test_article_without_furniture(wrap):
    assert pages.main_text(PAGE % (wrap % BODY)) == "Fish & chips\n\nLong text with bold words.\n\nOk. Next link."


LINKS = "<ul>%s</ul>" % "".join(f"<li><a href={k}>Link {k}</a></li>" for k in range(4))
LINKED = [f"Link {k}" for k in range(4)]


@pytest.mark.parametrize("wrap", ["<article>%s</article>", "<main>%s</main>"])
def test_marked_article_keeps_all_blocks(wrap):
    page = PAGE % (wrap % f"<p>One two three.</p>{LINKS}<p>Four.</p><aside>More</aside><p>Five.</p>{LINKS}")
    assert pages.main_text(page).split("\n\n") == ["One two three.", *LINKED, "Four.", "Five.", *LINKED]


@pytest.mark.parametrize("wrap", ["<div class='content'>%s</div>", "<div><div class=tagline>A site</div><nav>Menu</nav><div class=text>%s</div></div>", "%s"])
@pytest.mark.parametrize("part", ["<p>%s</p>", "<div class=part><p>%s</p></div>", "<section><p>%s</p></section>"])
def test_interrupted_article_is_whole(wrap, part):
    a, b, c = (part % x for x in ("One two three.", "Four.", "Five."))
    page = PAGE % (wrap % f"{a}{LINKS}{b}<aside>More</aside>{c}")
    assert pages.main_text(page).split("\n\n") == ["One two three.", *LINKED, "Four.", "Five."]


def test_text_in_other_containers_is_left_out():
    page = "<div class=top><p>Welcome.</p></div>%s<div class=text><p>One two three.</p><nav>Menu</nav><p>Four.</p></div><nav>Menu</nav><div class=end>Bye.</div>"
    assert pages.main_text(page % LINKS).split("\n\n")[-2:] == ["One two three.", "Four."]
    assert "Welcome" not in pages.main_text(page % LINKS) and "Bye" not in pages.main_text(page % LINKS)


@pytest.mark.parametrize("part, expected", [
    ('<a href="/the-hidden-valley">valley</a> <a href="/item?id=search">find</a>', "valley find"),
    ('<p title="A hidden gem">gem</p>', "gem"),
    ('<p data-hidden="false">shown</p><p hidden>gone</p>', "shown"),
    ('<header><h1>Title</h1></header><p class="article-header">Lead</p>', "Title\n\nLead"),
    ('<div class="cookie-banner">We use cookies</div><p>x</p>', "x"),
])
def test_attributes_are_read_one_by_one(part, expected):
    """Made-up parts of an article, in a page whose frame is named after its lack of a side column."""
    for frame in ("page no-sidebar", "page sidebar-left"):
        page = f'<body><div class="{frame}"><nav>Home</nav><article>{part}</article><div class="comments"><article>Nice!</article></div></div></body>'
        assert pages.main_text(page.replace("<article>Nice!</article>", "Nice!")) == expected
    assert pages.main_text(f'<form class="page"><article>{part}</article></form>') == expected


def test_pages_without_text(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>a < b"), (4, "u", "<nav>only a menu</nav>"), (5, "u", "plain")]
    got = {r.page_id: (r.text, r.n_chars) for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: ("", 0), 2: ("", 0), 3: ("a < b", 5), 4: ("", 0), 5: ("plain", 5)}


def test_tool_calls(spark):
    # An invented conversation: a chain of calls, a circle, and every kind of flaw.
    calls = [
        ("c", "add", '{"b": {"$ref": "b"}, "a": 1}'), ("b", "add", '{"b":2,"a":{"$ref":"a"}}'), ("a", "add", '{ "b" : 1, "a" : 1 }'),
        ("x", "add", '{"a":{"$ref":"y"},"b":1}'), ("y", "add", '{"a":{"$ref":"x"},"b":1}'),
        ("d", "add", '{"a":"one","z":1}'), ("e", "add", "{broken"), ("f", "none", "{}"), (None, "add", "{}"),
    ]
    kind = "conv_id long, turn long, role string, text string, tool_calls array<struct<id string, name string, arguments string>>, tool_call_id string"
    rows = [(1, 0, "user", 'say "hi"', None, None), (1, 1, "assistant", None, calls, None)]
    rows += [(1, 2, "tool", f"result {i}", None, i) for i in ("f", "e", "d", "y", "x", "a", "b", "c", "lost")]
    tools = spark.createDataFrame([("add", "a", "integer", True), ("add", "b", "integer", True)], "tool string, parameter string, type string, required boolean")
    out = tool_calls.format_messages(spark.createDataFrame(rows, kind), tools).collect()
    got = {r.call_id: r for r in out if r.call_id}
    assert {i: r.step for i, r in got.items() if i in "abcxy"} == {"a": 1, "b": 2, "c": 3, "x": -1, "y": -1}
    assert got["c"].json == '{"arguments":{"a":1,"b":{"$ref":"b"}},"id":"c","name":"add","result":"result c","role":"tool"}'
    assert [got[i].problems for i in "abc"] == [[], [], []]
    assert got["x"].problems == ["circular reference"]
    assert got["d"].problems == ["missing b", "not of type integer: a", "unknown z"]
    assert got["e"].problems == ["arguments are no JSON object"] and got["f"].problems == ["unknown tool"] and got["lost"].problems == ["result without a call"]
    assert json.loads(got["e"].json)["arguments"] == "{broken"
    assert json.loads(next(r.json for r in out if r.turn == 0)) == {"content": 'say "hi"', "role": "user"}
    assert tool_calls.format_messages(spark.createDataFrame([], kind), tools).count() == 0


def test_every_call_and_result_is_written(spark):
    # An invented conversation that uses an identifier in three turns, has a result too many and calls without an identifier.
    kind = "conv_id long, turn long, role string, text string, tool_calls array<struct<id string, name string, arguments string>>, tool_call_id string"
    use = '{"a":{"$ref":"a"}}'
    rows = [(1, t, "assistant", None, [("a", "add", f'{{"a":{t}}}'), ("b", "add", use)], None) for t in (1, 3, 5)]
    rows += [(1, t + 1, "tool", f"{i}{t}", None, i) for t in (1, 3, 5) for i in "ab"] + [(1, 8, "tool", "a8", None, "a")]
    rows += [(1, 9, "assistant", None, [(None, "add", '{"a":9}'), (None, "add", use)], None)]
    tools = spark.createDataFrame([("add", "a", "integer", True)], "tool string, parameter string, type string, required boolean")
    out = tool_calls.format_messages(spark.createDataFrame(rows, kind), tools).filter("step <> 0").collect()
    got = sorted((r.turn, r.step, r.call_id or "", str(json.loads(r.json).get("arguments", {}).get("a")), json.loads(r.json).get("result")) for r in out)
    ref = "{'$ref': 'a'}"
    want = [x for t in (1, 3, 5) for x in ((t, 1, "a", str(t), f"a{t}"), (t, 2, "b", ref, f"b{t}"))]
    assert got == [*want, (8, 1, "a", "None", "a8"), (9, 1, "", "9", None), (9, 2, "", ref, None)]
    problems = {(r.turn, r.call_id): r.problems for r in out}
    assert problems[3, "b"] == ["repeated identifier"] and problems[9, None] == ["no identifier", "no result"]
    assert problems[8, "a"] == ["result without a call", "repeated identifier", "repeated result"]
