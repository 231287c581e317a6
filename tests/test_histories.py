"""Flown flights, record versions, the bus audit, compaction and stream figures, on made-up rows and against plain loops."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from aerolith.operators.history import reconstruct_flights, record_versions
from aerolith.plans import jobs
from aerolith.sources import bus
from aerolith.sources.compaction import CompactedTable
from aerolith.sources.tables import read_table
from tests.fixtures import data_root

NOON = dt.datetime(2026, 4, 1, 12)
FIX = "icao24 string, collected_at timestamp, received_at timestamp, latitude double, longitude double, on_ground boolean, origin_icao string, destination_icao string, co2_kg_per_hour double"


def kilometres(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (a[3], a[4], b[3], b[4]))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def fold_flights(rows):
    """The flights of all airframes, by walking through their fixes in order."""
    best = {}
    for r in rows:
        if r[1] is not None and (r[:2] not in best or (r[2], -r[3], -r[4]) > (best[r[:2]][2], -best[r[:2]][3], -best[r[:2]][4])):
            best[r[:2]] = r
    flights, before = [], None
    for r in sorted(best.values(), key=lambda r: r[:2]):
        if not r[5]:
            if before is None or before[0] != r[0] or before[5] or r[1] - before[1] > dt.timedelta(hours=1):
                flights.append([])
            flights[-1].append(r)
        before = r
    out = {}
    for fixes in flights:
        steps = list(zip(fixes, fixes[1:]))
        origin = next((f[6] for f in fixes if f[6]), None)
        destination = next((f[7] for f in reversed(fixes) if f[7]), None)
        co2 = sum((a[8] or 0) * (b[1] - a[1]).total_seconds() / 3600 for a, b in steps)
        out[fixes[0][:2]] = (fixes[-1][1], len(fixes), origin, destination, sum(kilometres(a, b) for a, b in steps), co2)
    return out


def test_flights_equal_a_walk_through_all_fixes(spark):
    draw = random.Random(5)
    rows, at = [], NOON
    for n in range(700):
        at += dt.timedelta(minutes=draw.choice([0, 1, 20, 45, 60, 61, 200]))
        rows.append((
            draw.choice(["A", "A", "A", "B"]), None if n % 90 == 0 else at, at + dt.timedelta(minutes=draw.choice([1, 2000])), draw.uniform(40, 60), draw.uniform(-179, 179),
            draw.choice([False, False, False, None, True]), draw.choice([None, None, "QAAA", "QBBB"]), draw.choice([None, None, "QCCC"]), draw.choice([None, 3000.5]),
        ))
    want = fold_flights(rows)
    assert any(end.date() > start[1].date() for start, (end, *_) in want.items())
    shuffled = rows + rows[::7]
    draw.shuffle(shuffled)
    got = {(r.icao24, r.first_seen): r[2:] for r in reconstruct_flights(spark.createDataFrame(shuffled, FIX)).collect()}
    assert got.keys() == want.keys()
    for key, flight in want.items():
        assert tuple(got[key][:4]) == flight[:4]
        assert tuple(got[key][4:]) == pytest.approx(flight[4:])
    assert reconstruct_flights(spark.createDataFrame([], FIX)).count() == 0


def test_versions_change_with_the_content_alone(spark):
    hour = dt.timedelta(hours=1)
    one, same, other = '{"_kind": "a", "n": 1.0, "x": {"p": 1, "q": 2}}', '{"x": {"q": 2, "p": 1}, "n": 1, "collected_at": "now"}', '{"n": "1", "x": {"p": 1, "q": 2}}'
    sent = [(1, "k", one, NOON), (2, "k", same, NOON + hour), (3, "k", same, NOON + 20 * hour), (4, "k", other, NOON + 21 * hour), (5, "k", one, NOON + 21 * hour), (9, "z", other, NOON), (6, "k", same, NOON + 90 * hour)]
    rows = spark.createDataFrame([("d", *s) for s in reversed(sent)], "dataset string, message_id long, natural_key string, record string, published_at timestamp")
    got = sorted(record_versions(rows).select("natural_key", "version", "record", "valid_from", "valid_to", "is_current").collect())
    assert [tuple(r) for r in got] == [
        ("k", 1, one, NOON, NOON + 21 * hour, False),
        ("k", 2, other, NOON + 21 * hour, NOON + 21 * hour, False),
        ("k", 3, one, NOON + 21 * hour, None, True),
        ("z", 1, other, NOON, None, True),
    ]


def test_the_audit_finds_gaps_retries_and_unusable_messages(spark):
    values = [(0, "k", '{"a": 1}'), (1, "k", '{"a": 1}'), (1, "k", '{"a": 1}'), (4, None, "[1]"), (5, None, "[1]"), (6, "j", '{"a": 1}'), (7, "j", ""), (8, "j", '{"a": '), (9, "j", "7")]
    rows = [(i, "t", 0, offset, key, value, NOON) for i, (offset, key, value) in enumerate(values)] + [(99, "t", 1, 3, None, "{}", NOON)]
    messages = spark.createDataFrame(rows, "message_id long, topic string, partition int, offset long, key string, value string, published_at timestamp")
    assert sorted(map(tuple, bus.audit_bus(messages).collect())) == [("t", 0, 9, 0, 9, 2, 3, 5, NOON), ("t", 1, 1, 3, 3, 0, 0, 0, NOON)]
    reasons = {r.offset: r.reason for r in bus.unusable_messages(messages).collect()}
    assert reasons == {4: "an array", 5: "an array", 7: "empty", 8: "broken JSON", 9: "a single value"}


def test_compaction_changes_files_but_no_rows(spark, tmp_path):
    landed = str(tmp_path / "landed")
    table = CompactedTable(spark, landed, str(tmp_path / "compacted"), "n long, x double", by="dt")
    assert table.compact() == [] and table.read().count() == 0

    def land(day, *numbers):
        for n in numbers:
            spark.createDataFrame([(n, math.nan, day), (n, None, day)], "n long, x double, dt string").coalesce(1).write.mode("append").partitionBy("dt").parquet(landed)

    rows = lambda: sorted(json.dumps([r.dt, r.n, r.x]) for r in table.read().collect())
    files = lambda: table.read().select("dt", F.input_file_name()).distinct().groupBy("dt").count().collect()
    land("2026-04-01", 1, 1, 2)
    land("2026-04-02", 3)
    before = rows()
    assert len(before) == 8
    assert table.compact() == ["2026-04-01"]
    assert rows() == before
    assert {tuple(r) for r in files()} == {("2026-04-01", 1), ("2026-04-02", 1)}
    assert table.compact() == []
    land("2026-04-01", 4)
    after = rows()
    assert len(after) == 10
    assert table.compact() == ["2026-04-01"]
    assert rows() == after
    assert {tuple(r) for r in files()} == {("2026-04-01", 1), ("2026-04-02", 1)}


def test_live_sections_count_what_their_streams_read(spark, tmp_path):
    whole, folder = data_root("sf0.001"), str(tmp_path / "live")
    positions = read_table(spark, whole, "positions")
    read_table(spark, whole, "flight_reports").write.parquet(str(tmp_path / "flight_reports.parquet"))
    for run in (1, 2):
        positions.coalesce(1).write.mode("append").parquet(str(tmp_path / "positions.parquet"))
        for _ in range(2):  # the second time nothing new has landed
            health = {r.section: r for r in jobs.live_sections_health(spark, str(tmp_path), folder).collect()}
        assert (health["positions"].batches, health["positions"].rows_seen) == (run, run * positions.count())
    assert health["positions"].keys == jobs.live_state(spark, whole).count()
    assert not health["positions"].degraded
    assert health["flights"].rows_seen == read_table(spark, whole, "flight_reports").count()
