"""Operator behaviour on small hand-built rows, including odd ones.

All flights, callsigns, airframe addresses, airports and fuel grids below are
made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from aerolith.functions.columns import parse_time
from aerolith.operators import silver
from aerolith.operators.emissions import position_emissions
from aerolith.operators.flights import join_weather_asof
from aerolith.operators.geo import estimate_legs, nearest_airport
from aerolith.operators.routes import learn_routes
from aerolith.operators.star import upsert_dimension
from aerolith.sources.tables import RAW_SCHEMAS

FLIGHT_COLS = RAW_SCHEMAS["flight_reports"]


def flights(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys([c.split(" ")[0] for c in FLIGHT_COLS.split(", ")])
        base.update({"source": "airlabs", "collected_at": "2026-03-01T10:00:00Z", "status": "landed"})
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, FLIGHT_COLS)


def test_clean_flights_dedup_and_validity(spark):
    known = {"departure_icao": "QAAA", "arrival_icao": "QBBB"}
    raw = flights(
        spark,
        [
            {"flight_id": "early-complete", **known, "collected_at": "2026-04-02T05:00:00Z"},
            {"flight_id": "early-complete", "arrival_icao": "QBBB", "collected_at": "2026-04-02T08:00:00Z"},
            {"flight_id": "one-end", "departure_icao": "QCCC"},
            {"flight_id": None, **known},
            {"flight_id": "no-ends"},
            {"flight_id": "round-trip", "departure_icao": "QAAA", "arrival_icao": "QAAA"},
        ],
    )
    valid, rejected = silver.clean_flights(raw)
    got = {r.flight_id: (r.departure_icao, r.arrival_icao) for r in valid.collect()}
    assert got == {"early-complete": ("QAAA", "QBBB"), "one-end": ("QCCC", None)}
    assert {r.flight_id for r in rejected.collect()} == {None, "no-ends", "round-trip"}


def test_times_and_status(spark):
    df = spark.createDataFrame(
        [("2026-01-01T10:00:00+01:00", "en_route"), ("2026-01-01T09:00:00", "EN ROUTE"), ("2026-01-01", " landed "), ("N/A", None), ("2026", "x")],
        "t string, s string",
    )
    rows = df.select(parse_time("t").alias("p"), silver.canonical_status("s").alias("s")).collect()
    assert rows[0].p == rows[1].p == dt.datetime(2026, 1, 1, 9, 0)
    assert rows[2].p == dt.datetime(2026, 1, 1)
    assert rows[3].p is None and rows[4].p is None
    assert [r.s for r in rows[:3]] == ["en-route", "en-route", "landed"]


def test_unknown_type_is_estimated(spark):
    rows = spark.createDataFrame([(None, 30000.0, 400.0, 0.0, False), ("GND", 0.0, 5.0, 0.0, True)], "aircraft_type string, altitude double, velocity double, vertical_rate double, on_ground boolean")
    out = {r.aircraft_type: r for r in position_emissions(rows, fuel(spark)).collect()}
    assert out[None].co2_estimated is True and out["GND"].co2_estimated is False


def fuel(spark):
    grid = [[[float(100 * c + 10 * a + s) for s in range(4)] for a in range(9)] for c in range(3)]
    return spark.createDataFrame(
        [("A320", 2500.0, 600.0, None), ("B738", None, 500.0, grid), ("GND", None, None, None)],
        "aircraft_type string, cruise_lph double, taxi_kgph double, flow array<array<array<double>>>",
    )


def test_position_emissions(spark):
    rows = spark.createDataFrame(
        [
            ("a", "A320", None, None, None, False),
            ("b", "ZZZ9", None, None, None, False),
            ("c", "GND", None, None, None, True),
            ("d", "B738", 35000.0, 450.0, 0.0, False),
            ("e", " b738 ", 2500.0, 200.0, -750.0, False),
            ("f", "B738", None, None, None, True),
            ("g", "B738", float("nan"), None, None, False),
        ],
        "icao24 string, aircraft_type string, altitude double, velocity double, vertical_rate double, on_ground boolean",
    )
    got = {r.icao24: (r.fuel_burn_kg_per_hour, r.co2_kg_per_hour, r.co2_estimated) for r in position_emissions(rows, fuel(spark)).collect()}
    assert got["a"] == (2000.0, 5040.0, False)
    assert got["b"] == (2000.0, 5040.0, True)
    assert got["c"] == (0.0, 0.0, False)
    assert got["d"][0] == 100 * 1 + 10 * 7 + 3  # cell [1][7][3]
    assert got["e"][0] == 100 * 0 + 10 * 0 + 0  # halfway bands go low
    assert got["f"][0] == 500.0  # taxi rate on the ground
    assert got["g"][0] == 2000.0 and got["g"][2] is True  # no telemetry: no grid, no flat rate of its own


AIRPORTS = [("EDDF", 50.03, 8.56), ("EGLL", 51.47, -0.45), ("EDDS", 48.69, 9.22), ("ZZZA", 50.30, 8.56)]


def airports_df(spark):
    return spark.createDataFrame(AIRPORTS, "icao string, latitude double, longitude double")


def test_estimate_legs(spark):
    rows = spark.createDataFrame(
        [
            ("d", 50.05, 8.60, 5000.0, 1500.0, False),
            ("a", 50.00, 8.50, 4000.0, -1200.0, False),
            ("g", 50.033, 8.571, None, None, True),
            ("c", 50.0, 8.5, 30000.0, 0.0, False),
            ("n", None, None, 3000.0, 900.0, False),
            ("x", float("nan"), 8.5, 3000.0, 900.0, False),
        ],
        "icao24 string, latitude double, longitude double, altitude double, vertical_rate double, on_ground boolean",
    )
    got = {r.icao24: (r.flight_phase, r.origin_icao, r.destination_icao) for r in estimate_legs(rows, airports_df(spark)).collect()}
    assert got["d"] == ("departing", "EDDF", None)
    assert got["a"] == ("arriving", None, "EDDF")
    assert got["g"] == ("ground", "EDDF", None)
    assert got["c"][0] == got["n"][0] == got["x"][0] == "enroute"


def haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def test_nearest_airport_equals_brute_force(spark):
    rnd = random.Random(7)
    pts = [(f"p{i}", rnd.uniform(48.0, 52.0), rnd.uniform(-1.0, 10.0)) for i in range(400)]
    pts += [("edge", 50.53, 8.56), ("far", 10.0, 10.0), ("bad", 95.0, 8.0)]
    df = spark.createDataFrame(pts, "icao24 string, latitude double, longitude double")
    got = {r.icao24: r.nearest_icao for r in nearest_airport(df, airports_df(spark), 40.0).collect()}
    for name, lat, lon in pts:
        if not (-90 <= lat <= 90):
            assert name not in got
            continue
        cands = [
            (haversine(lat, lon, a_lat, a_lon), code)
            for code, a_lat, a_lon in AIRPORTS
            if abs(a_lat - lat) <= 0.5 and abs(a_lon - lon) <= 0.5 and haversine(lat, lon, a_lat, a_lon) < 40.0
        ]
        assert got[name] == (min(cands)[1] if cands else None), name


def brute_fold(legs):
    """Reference fold over one callsign's (time, kind, airport) legs in order."""
    counts, first = {}, {}
    anchor, t = None, None
    for s, kind, x in legs:
        if anchor is not None and (s - t).total_seconds() > 12 * 3600:
            anchor, t = None, None
        if kind == "O":
            if anchor is not None and anchor != x:
                counts[(anchor, x)] = counts.get((anchor, x), 0) + 1
                first.setdefault((anchor, x), s)
            anchor, t = x, s
        else:
            if anchor is None:
                anchor, t = x, s
            elif anchor != x:
                counts[(anchor, x)] = counts.get((anchor, x), 0) + 1
                first.setdefault((anchor, x), s)
                anchor, t = x, s
    return counts, first


def test_learn_routes_equals_sequential_fold(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 1)
    rows, per_cs = [], {}
    for cs in ("QXA7", "DLH1", "ABC9"):
        t = base
        legs = []
        for _ in range(120):
            t += dt.timedelta(minutes=rnd.choice([5, 30, 90, 400, 800]))
            kind = rnd.choice("OD")
            x = rnd.choice(["EDDF", "EGLL", "EDDS"])
            legs.append((t, kind, x))
            rows.append((cs + ("  " if rnd.random() < 0.2 else ""), t, t, x if kind == "O" else None, x if kind == "D" else None))
        per_cs[cs] = legs
    rows.append(("", base, base, "EDDF", None))  # blank callsign: ignored
    df = spark.createDataFrame(
        rows, "callsign string, _event_time timestamp, received_at timestamp, origin_icao string, destination_icao string"
    )
    got = {(r.callsign, r.origin, r.destination): (r["count"], r.first_learned) for r in learn_routes(df).collect()}
    want = {}
    for cs, legs in per_cs.items():
        counts, first = brute_fold(legs)
        for k, n in counts.items():
            want[(cs,) + k] = (n, first[k])
    assert got == want


def test_asof_join_equals_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 3, 1)
    obs = [("EGLL", base + dt.timedelta(hours=h, minutes=30), f"c{h}", float(h), 1.0, 9999.0) for h in range(0, 72, 5)]
    obs.append(("EDDF", base, "fog", 1.0, 1.0, 100.0))
    w = spark.createDataFrame(obs, "station_icao string, timestamp timestamp, condition string, temperature_c double, wind_speed_ms double, visibility_m double")
    fl = []
    for i in range(80):
        t = base + dt.timedelta(minutes=rnd.randint(-60, 72 * 60))
        fl.append((f"F{i}", "EGLL", t, None, "landed", 1.0))
    fl.append(("FX", "EGLL", None, None, "landed", 1.0))
    fl.append(("FY", None, base, None, "landed", 1.0))
    fl.append(("FZ", "EGLL", obs[3][1], None, "landed", 1.0))  # exactly at an observation: inclusive
    f = spark.createDataFrame(
        fl, "flight_id string, arrival_icao string, actual_arrival timestamp, scheduled_arrival timestamp, status string, delay_minutes double"
    )
    got = {r.flight_id: r.condition for r in join_weather_asof(f, w).collect()}
    for fid, ap, t, _, _, _ in fl:
        cands = [o for o in obs if ap is not None and t is not None and o[0] == ap and o[1] <= t]
        assert got[fid] == (max(cands, key=lambda o: o[1])[2] if cands else None), fid


def test_upsert_is_idempotent(spark):
    dim = spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int")
    batch = spark.createDataFrame([("B", 20), ("C", 30)], "k string, v int")
    once = upsert_dimension(dim, batch, ["k"])
    twice = upsert_dimension(once, batch, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted([("A", 1), ("B", 20), ("C", 30)])


def test_publish_only_on_change(spark, tmp_path):
    from aerolith.sources.sinks import publish_if_changed, read_current

    df = spark.createDataFrame([("a", 1, None), ("b", None, 2.0)], "k string, n int, x double")
    serving = str(tmp_path / "serving")
    now = F.lit("2026-03-01 10:00:00").cast("timestamp")
    first = publish_if_changed(df, "t", serving, 60, now).collect()[0]
    assert first.changed and first.published
    again = publish_if_changed(df.repartition(3).orderBy(F.desc("k")), "t", serving, 60, now).collect()[0]
    assert not again.changed and not again.published
    moved = spark.createDataFrame([("a", None, 1.0), ("b", 2, None)], "k string, n int, x double")
    soon = publish_if_changed(moved, "t", serving, 60, now).collect()[0]
    assert soon.changed and not soon.published  # the refresh floor has not elapsed
    assert sorted(read_current(spark, serving).collect()) == sorted(df.collect())
