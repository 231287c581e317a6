"""Tables kept up to date batch by batch: merges, restarts and replays. Small rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from aerolith.plans import jobs
from aerolith.sources.tables import RAW_SCHEMAS


def rows(df):
    return sorted((tuple(x) for x in df.collect()), key=repr)


def same(a, b):
    columns = sorted(a.columns)
    return sorted(b.columns) == columns and rows(a.select(columns)) == rows(b.select(columns))


LANDED = {"flights": "collected_at", "weather": "collected_at", "positions": "received_at"}


def land(spark, folder, name, rows):
    """Append made-up rows, given by some of their columns, to a landed table."""
    columns = [c.split()[0] for c in RAW_SCHEMAS[name].split(", ")]
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_flights_leave_the_live_picture(spark, tmp_path):
    root, folder = str(tmp_path / "landed"), str(tmp_path / "live")
    report = lambda i, time, **x: {"flight_id": i, "collected_at": time, "status": "active", "source": "made-up", **x}

    def held(*reports):
        land(spark, root, "flight_reports", reports)
        return sorted((r.flight_id, r.status, r.delay_minutes) for r in jobs.live_flights_section(spark, root, folder).collect())

    assert held(report("a", "2026-04-01T00:00:00Z"), report("b", "2026-04-01T06:00Z"), report("", "2026-04-02"), report("c", "soon")) == [("a", "active", None), ("b", "active", None)]
    # an older report, a repeated one, one of the same time with a delay, and one that puts the first flight 12 hours back to the second
    late = [report("b", "2026-04-01T05:00:00Z", status="scheduled"), report("b", "2026-04-01T06:00Z"), report("b", "2026-04-01 06:00", delay_minutes=5), report("d", "2026-04-01T12:00:01Z")]
    assert held(*late) == [("b", "active", 5), ("d", "active", None)]
    assert held(report("a", "2026-04-01T00:00:00Z")) == [("b", "active", 5), ("d", "active", None)]


def test_a_window_is_exported_once(spark, tmp_path):
    root, folder = str(tmp_path / "landed"), str(tmp_path / "zone")
    fix = lambda i, day, hour: {"icao24": i, "collected_at": "x", "source": "made-up", "received_at": dt.datetime(2026, 4, day, hour)}
    land(spark, root, "positions", [fix("a", 1, 1), fix("b", 1, 20), fix("b", 1, 20), fix("c", 2, 1)])
    export = lambda **x: sorted((r.icao24, r.dt) for r in jobs.export_recent_positions(spark, root, folder=folder, **x).collect())
    first = [("b", "2026-04-01"), ("b", "2026-04-01"), ("c", "2026-04-02")]
    assert export() == export() == export(now="2026-04-02 01:00:00") == first
    assert export(now="2026-04-01 02:00:00") == [("a", "2026-04-01"), *first]
