"""Payload normalisers, the read-only guard and file streams. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import ParseException

from aerolith.plans import jobs
from aerolith.plans.warehouse import read_only_sql
from aerolith.sources import feeds
from aerolith.sources.sinks import publish_if_changed
from aerolith.sources.tables import read_table
from tests.fixtures import data_root

PAYLOAD = "payload_id long, provider string, request string, status_code int, collected_at timestamp, payload string"
NOW = dt.datetime(2026, 4, 1, 12)


def payloads(spark, provider, texts):
    return spark.createDataFrame([(i, provider, '{"station": "QAAA"}', 200, NOW, t) for i, t in enumerate(texts)], PAYLOAD)


def test_only_numbers_are_coordinates(spark):
    entry = lambda **x: {"hex": "abc001", "lat": 50.5, "lon": 4, **x}
    text = json.dumps({"ac": [entry(), entry(hex="abc002", lat="50.5"), entry(hex="abc003", lon=None), entry(hex=""), entry(hex="abc004", lon=float("nan"))]})
    got = [(r.icao24, r.latitude, r.longitude) for r in feeds.normalise_adsb(payloads(spark, "adsb", [text, "{}", "", "<html>"])).collect()]
    assert got == [("ABC001", 50.5, 4.0)]


def test_current_weather_needs_a_json_object(spark):
    texts = ['{"main": {"temp": 3.5}}', "{}", "<html>busy</html>", '{"main": {"te', "[1]", "", "7"]
    rows = feeds.normalise_current_weather(payloads(spark, "current", texts)).collect()
    assert sorted((r.payload_id, r.temperature_c) for r in rows) == [(0, 3.5), (1, None)]


def test_commands_are_refused(spark):
    assert read_only_sql(spark, "WITH q AS (SELECT 2 AS a) SELECT a FROM q -- all of it").collect()[0].a == 2
    for text in ("DROP TABLE t", "WITH q AS (SELECT 1 AS a) INSERT INTO t SELECT a FROM q", ""):
        with pytest.raises((ValueError, ParseException)):
            read_only_sql(spark, text)


def test_an_empty_table_is_no_change_to_nothing(spark, tmp_path):
    from pyspark.sql import functions as F

    row = publish_if_changed(spark.range(0), "t", str(tmp_path / "t"), 0, F.lit(NOW)).first()
    assert (row.row_count, row.changed, row.published) == (0, False, False)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables as single files, and the same rows as folders of several files."""
    single, parts = data_root("sf0.001"), str(tmp_path_factory.mktemp("parts"))
    for name in ("positions", "bus_messages", "airports", "flight_reports"):
        read_table(spark, single, name).repartition(2).write.parquet(f"{parts}/{name}.parquet")
    return single, parts


@pytest.mark.parametrize("job", ["drain_bus_to_bronze", "live_state_stream", "live_flights_section", "sample_positions"])
def test_streams_read_files_and_folders_alike(spark, folders, job):
    first, second = (getattr(jobs, job)(spark, root) for root in folders)
    assert first.count() > 0
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0
