"""Marts written in one run against the jobs of the same name, and staged tables on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from aerolith.operators import star
from aerolith.plans import jobs
from aerolith.plans.analytics import departure_weather_impact
from aerolith.sources.sinks import read_current, replace_tables
from tests.fixtures import data_root


@pytest.fixture(scope="module")
def marts(spark):
    return {r.mart: r for r in jobs.warehouse_marts(spark, data_root("sf0.001")).collect()}


@pytest.mark.parametrize("mart", ["airline_rankings", "weather_impact", "notam_summary", "route_performance"])
def test_written_marts_hold_the_rows_of_their_jobs(spark, marts, mart):
    want = getattr(jobs, mart)(spark, data_root("sf0.001"))
    view = spark.table(marts[mart].view_name)
    assert view.columns == want.columns
    assert sorted(map(repr, view.collect())) == sorted(map(repr, want.collect()))
    assert marts[mart].row_count == view.count()


def test_all_marts_and_staged_tables_are_views(spark, marts):
    assert len(marts) == 12
    for view in ("gold_aircraft_class_mix", "stage_weather", "stage_passengers", "stage_airports", "stage_notams"):
        assert spark.catalog.tableExists(view)


def test_a_second_run_leaves_no_older_rows(spark, tmp_path):
    for n in (5, 0):
        tables = replace_tables({"a": spark.range(n), "b": spark.range(2 * n)}, str(tmp_path))
        assert [tables[k].count() for k in "ab"] == [n, 2 * n]
        assert read_current(spark, str(tmp_path / "b")).count() == 2 * n


def test_staged_rows_have_known_keys_and_common_units(spark):
    at = dt.datetime(2026, 4, 1, 23, 30)
    silver = spark.createDataFrame(
        [("QAAA", at, 3.0, 80.0, 4.0, 1500.0, 1010.0, "Rain", at + dt.timedelta(hours=1)), ("QAAA", at, 3.0, None, None, None, None, None, None)],
        "station_icao string, timestamp timestamp, temperature_c double, humidity_pct double, wind_speed_ms double, visibility_m double, pressure_hpa double, condition string, collected_at timestamp",
    )
    assert [(r.visibility_km, r.ingestion_date) for r in star.stage_weather(silver).collect()] == [(1.5, dt.date(2026, 4, 2)), (None, None)]
    official = spark.createDataFrame([("QAAA", "2026-02", 5), ("QAAA", "2026-Q1", 6), ("QAAA", None, 7), (None, "2026-02", 8)], "airport_icao string, period string, passengers long")
    assert [(r.passengers, r.month_start) for r in star.stage_passengers(official).collect()] == [(5, dt.date(2026, 2, 1))]


def test_flights_count_once_per_observation_of_their_day(spark):
    day = dt.date(2026, 4, 1)
    flights = [("QAAA", day, 10), ("QAAA", day, 25), ("QAAA", day, None), ("QBBB", day, 7), (None, day, 1), ("QAAA", day + dt.timedelta(days=1), 99)]
    seen = [("QAAA", 6, "Rain"), ("QAAA", 7, "Rain"), ("QAAA", 8, None), ("QBBB", 9, "Rain"), (None, 9, "Rain")]
    got = departure_weather_impact(
        spark.createDataFrame(flights, "departure_icao string, date date, delay_minutes long"),
        spark.createDataFrame([(s, dt.datetime(2026, 4, 1, h), c) for s, h, c in seen], "station_icao string, timestamp timestamp, condition string"),
    )
    pairs = [(c, d) for s, _, c in seen for a, f, d in flights if s and s == a and f == day and d is not None]
    want = {c: (len(v), round(sum(v) / len(v), 2)) for c in {c for c, _ in pairs} for v in [[d for k, d in pairs if k == c]]}
    assert {r.condition: (r.flights, r.avg_delay_minutes) for r in got.collect()} == want
