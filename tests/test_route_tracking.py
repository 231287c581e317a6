"""Routes learned online, against the batch job and over restarts. Landed rows are made up or split from the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolith.plans import jobs
from aerolith.sources.tables import read_table
from aerolith.streaming import tracking
from tests.fixtures import data_root


def test_restarts_change_no_counts_and_every_row_gets_a_route(spark, tmp_path):
    whole = data_root("sf0.001")
    positions = read_table(spark, whole, "positions").withColumn("part", F.ntile(2).over(tracking_order()))
    read_table(spark, whole, "airports").write.parquet(str(tmp_path / "airports.parquet"))
    at_once = jobs.track_routes(spark, whole)
    folder = str(tmp_path / "kept")
    for part in (1, 2):
        positions.filter(F.col("part") == part).drop("part").write.mode("append").parquet(str(tmp_path / "positions.parquet"))
        in_parts = jobs.track_routes(spark, str(tmp_path), folder)
    assert at_once.count() > 0
    assert sorted(map(tuple, at_once.collect())) == sorted(map(tuple, in_parts.collect()))
    labels = tracking.route_table(spark, folder).read_beside("labels")
    assert labels.count() == positions.count()
    assert labels.filter("trim(coalesce(callsign, '')) = ''").filter("route_source = 'typical'").isEmpty()


def tracking_order():
    from pyspark.sql import Window

    return Window.orderBy("received_at", "collected_at", "icao24")


def test_a_pair_needs_two_airports_within_twelve_hours():
    hour = 3_600_000_000
    known = {"cs": "QXA1", "anchor": None, "since": None, "pairs": []}
    legs = [("QAAA", None, 0), (None, "QBBB", 2), (None, "QBBB", 3), ("QBBB", None, 5), (None, "QAAA", 18), ("QAAA", None, 19), (None, "QBBB", 20)]
    for origin, destination, at in legs:
        tracking.learn(known, origin, destination, at * hour)
    assert known["pairs"] == [{"origin": "QAAA", "destination": "QBBB", "count": 2, "first_learned": 2 * hour}]
    row = {"origin": None, "destination": "QBBB", "source": None}
    tracking.label(row, known["pairs"])
    assert row == {"origin": "QAAA", "destination": "QBBB", "source": "typical"}
    row = {"origin": "QBBB", "destination": None, "source": None}
    tracking.label(row, known["pairs"])
    assert row == {"origin": "QBBB", "destination": None, "source": "estimated"}
