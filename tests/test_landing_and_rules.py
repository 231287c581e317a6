"""JSON Lines landing, merging of table versions, constraint rules and passenger cubes, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from aerolith.plans.quality import Rule, check_constraints
from aerolith.sources import feeds, jsonl

NOW = dt.datetime(2026, 4, 1, 12)


def test_files_land_once(spark, tmp_path):
    files, lake, checkpoint = (str(tmp_path / x) for x in ("files", "lake", "checkpoint"))

    def land(name, *lines):
        path = tmp_path / "files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n")
        jsonl.land_jsonl(spark, files, lake, checkpoint)
        return sorted((r.source, r.ingestion_date, json.loads(r.record)["a"]) for r in jsonl.landed(spark, lake).collect())

    assert jsonl.landed(spark, lake).count() == 0
    lines = ['{"a": 1}', "", "  ", '{"a": 1}', '{"a": 2, "ingestion_date": "2026-03-01"}', '{"a": 3, "ingestion_date": null}', "[1]", "7", '{"a": ', "{a}\r"]
    first = [("flights", "2026-03-01", 2), ("flights", "2026-04-01", 1), ("flights", "2026-04-01", 1), ("flights", "2026-04-01", 3)]
    assert land("flights/2026-04-01/one.jsonl", *lines) == first
    second = land("topic=eu weather/day=2026-04-02/two.jsonl", '{"a": 9}')
    assert second == [("eu weather", "2026-04-02", 9), *first]
    jsonl.land_jsonl(spark, files, lake, checkpoint)
    assert jsonl.landed(spark, lake).count() == len(second)
    assert sorted(r.record.strip() for r in jsonl.landed(spark, lake, usable=False).collect()) == ["7", "[1]", '{"a":', "{a}"]
    records, broken = jsonl.read_jsonl(spark, files)
    assert (records.count(), broken.count()) == (5, 4)


def test_rules_count_failures(spark):
    flights = spark.createDataFrame([("a", "x", 1), ("a", None, 2), ("b", "y", None), (None, "z", 1), (None, "x", 9)], "id string, status string, `to` int")
    tables = {"flights": flights, "airports": spark.createDataFrame([(1,), (2,), (None,)], "id int"), "empty": spark.createDataFrame([], "id int")}
    rules = [
        (Rule("not_null", "flights", "id"), 2), (Rule("unique", "flights", "id"), 2), (Rule("accepted_values", "flights", "status", ("x", "y"), "warn"), 1),
        (Rule("relationships", "flights", "to", ("airports", "id")), 1), (Rule("not_empty", "flights"), 0), (Rule("not_empty", "empty", name="any row"), 1), (Rule("unique", "empty", "id"), 0),
    ]
    got = {r.test_name: (r.failures, r.severity, r.passed) for r in check_constraints(tables, [r for r, _ in rules]).collect()}
    assert got == {r.label: (n, r.severity, n == 0) for r, n in rules}
    with pytest.raises(ValueError):
        check_constraints(tables, [Rule("positive", "flights", "to")])


def test_cube_cells_find_their_codes(spark):
    index = {"freq": {"M": 0}, "unit": {"FLT": 1, "PAS": 0}, "time": {"2026-02": 1, "2026-01": 0}, "rep_airp": {"XX_ABCD": 0, "XX_efgh": 2, "XX_TOTAL": 1}}
    order = ["freq", "unit", "rep_airp", "time"]
    cube = lambda values, ids=order: json.dumps({"id": ids, "size": [len(index[d]) for d in ids], "dimension": {d: {"category": {"index": index[d]}} for d in ids}, "value": values})
    texts = [cube({"0": 10, "1": 11, "2": 12, "4": "14.0", "5": None, "6": 99, "x": 1}), cube({"0": 20}), "{", "", cube({"0": 5}, order[:3])]
    payloads = spark.createDataFrame([(i, "passenger_cube", None, 200, NOW, t) for i, t in enumerate(texts)], "payload_id long, provider string, request string, status_code int, collected_at timestamp, payload string")
    assert sorted(map(tuple, feeds.decode_passenger_cube(payloads).collect())) == [("2026-01", "ABCD", 20), ("2026-01", "EFGH", 14), ("2026-02", "ABCD", 11)]
