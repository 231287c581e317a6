"""Spatial operators: nearest airport, flight legs and dead reckoning.

The nearest-airport search is a grid-cell equi-join instead of a distance
join: airports are copied into the 3 x 3 cells around their own half-degree
cell and grouped into one candidate array per cell. That table is bounded by
the airport list, so it is broadcast; positions are matched to their cell
without any shuffle and the exact box, radius and tie rules are applied to
the few candidates with higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.functions.columns import haversine_km, nan_to_null

BOX_DEG = 0.5
GROUND_RADIUS_KM = 15.0
AIRBORNE_RADIUS_KM = 40.0
LOW_ALTITUDE_FT = 12000.0
CLIMB_FPM = 500.0


def airport_cells(airports: DataFrame, box_deg: float = BOX_DEG) -> DataFrame:
    """Candidate airports per grid cell: ``(_clat, _clon, _cands)``."""
    pts = airports.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.upper("icao").alias("icao"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    spread = pts.select(
        "*",
        F.explode(offsets).alias("_di"),
    ).select("*", F.explode(offsets).alias("_dj"))
    spread = spread.select(
        (F.floor(F.col("lat") / box_deg) + F.col("_di")).alias("_clat"),
        (F.floor(F.col("lon") / box_deg) + F.col("_dj")).alias("_clon"),
        F.struct("icao", "lat", "lon").alias("_a"),
    )
    return spread.groupBy("_clat", "_clon").agg(F.collect_list("_a").alias("_cands"))


def _with_candidates(points: DataFrame, airports: DataFrame, lat: Column, lon: Column, box_deg: float) -> DataFrame:
    cells = airport_cells(airports, box_deg)
    keyed = points.withColumn("_plat", lat).withColumn("_plon", lon)
    keyed = keyed.withColumn("_clat", F.floor(F.col("_plat") / box_deg)).withColumn("_clon", F.floor(F.col("_plon") / box_deg))
    j = keyed.join(cells, ["_clat", "_clon"], "left")
    inbox = F.filter(
        F.coalesce(F.col("_cands"), F.array()),
        lambda a: (F.abs(a["lat"] - F.col("_plat")) <= box_deg) & (F.abs(a["lon"] - F.col("_plon")) <= box_deg),
    )
    scored = F.transform(
        inbox,
        lambda a: F.struct(
            haversine_km(F.col("_plat"), F.col("_plon"), a["lat"], a["lon"]).alias("d"), a["icao"].alias("icao")
        ),
    )
    return j.withColumn("_scored", scored).drop("_cands", "_clat", "_clon")


def _nearest_within(radius_km: float) -> Column:
    """The (d, icao) candidate with the least distance strictly below the radius, ties to the smaller code."""
    return F.array_min(F.filter(F.col("_scored"), lambda s: s["d"] < F.lit(radius_km)))


def valid_point(lat: Column, lon: Column) -> Column:
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def nearest_airport(points: DataFrame, airports: DataFrame, radius_km: float = AIRBORNE_RADIUS_KM, box_deg: float = BOX_DEG) -> DataFrame:
    """Add ``nearest_icao`` and ``distance_km`` to points with valid coordinates."""
    lat, lon = nan_to_null("latitude"), nan_to_null("longitude")
    pts = points.filter(valid_point(lat, lon))
    j = _with_candidates(pts, airports, lat, lon, box_deg)
    best = _nearest_within(radius_km)
    return (
        j.withColumn("_best", best)
        .withColumn("nearest_icao", F.col("_best.icao"))
        .withColumn("distance_km", F.col("_best.d"))
        .drop("_best", "_scored", "_plat", "_plon")
    )


def estimate_legs(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``origin_icao, destination_icao, flight_phase`` to every position row.

    On the ground the origin is the airport within 15 km (phase ``ground``).
    Low, climbing or descending aircraft reveal the airport within 40 km: the
    destination when descending (``arriving``), else the origin
    (``departing``). Everything else, and rows without coordinates, are
    ``enroute``.
    """
    lat, lon = nan_to_null("latitude"), nan_to_null("longitude")
    has_point = F.coalesce(valid_point(lat, lon), F.lit(False))
    j = _with_candidates(positions, airports, F.when(has_point, lat), F.when(has_point, lon), BOX_DEG)
    near_ground = _nearest_within(GROUND_RADIUS_KM)["icao"]
    near_air = _nearest_within(AIRBORNE_RADIUS_KM)["icao"]
    alt = nan_to_null("altitude")
    vr = nan_to_null("vertical_rate")
    on_ground = F.coalesce(F.col("on_ground"), F.lit(False))
    low = F.coalesce(alt < LOW_ALTITUDE_FT, F.lit(False))
    climbing = F.coalesce(vr > CLIMB_FPM, F.lit(False))
    descending = F.coalesce(vr < -CLIMB_FPM, F.lit(False))
    moving = low | climbing | descending
    arriving = descending & ~climbing
    j = j.withColumn("_ng", near_ground).withColumn("_na", near_air)
    origin = (
        F.when(~has_point, F.lit(None))
        .when(on_ground, F.col("_ng"))
        .when(moving & ~arriving, F.col("_na"))
    )
    destination = F.when(has_point & ~on_ground & moving & arriving, F.col("_na"))
    phase = (
        F.when(~has_point, "enroute")
        .when(on_ground, F.when(F.col("_ng").isNotNull(), "ground").otherwise("enroute"))
        .when(~moving, "enroute")
        .when(F.col("_na").isNull(), "enroute")
        .when(arriving, "arriving")
        .otherwise("departing")
    )
    return (
        j.withColumn("origin_icao", origin.cast("string"))
        .withColumn("destination_icao", destination.cast("string"))
        .withColumn("flight_phase", phase)
        .drop("_scored", "_plat", "_plon", "_ng", "_na")
    )


def project_positions(live: DataFrame, at: Column) -> DataFrame:
    """Dead-reckon each fix to the instant ``at``, at most 30 s ahead.

    Ground speed in knots becomes km (x 1.852), one degree of latitude is
    111.32 km, and the longitude scale uses cos(latitude) floored at 0.1.
    """
    dt = F.least(F.lit(30.0), F.greatest(F.lit(0.0), (F.unix_micros(at) - F.unix_micros("collected_at")) / 1e6))
    moving = ~F.coalesce(F.col("on_ground"), F.lit(False))
    dist = F.coalesce(F.col("velocity"), F.lit(0.0)) * F.lit(1.852) * dt / F.lit(3600.0)
    hd = F.radians("heading")
    has_heading = F.col("heading").isNotNull()
    dlat = F.when(moving & has_heading, dist * F.cos(hd) / F.lit(111.32)).otherwise(F.lit(0.0))
    dlon = F.when(
        moving & has_heading,
        dist * F.sin(hd) / (F.lit(111.32) * F.greatest(F.cos(F.radians("latitude")), F.lit(0.1))),
    ).otherwise(F.lit(0.0))
    climb = F.coalesce(F.col("vertical_rate"), F.lit(0.0)) * dt / F.lit(60.0)
    alt = F.when(moving, F.greatest(F.lit(0.0), F.col("altitude") + climb)).otherwise(F.col("altitude"))
    return live.select(
        "icao24",
        (F.col("latitude") + dlat).alias("projected_latitude"),
        (F.col("longitude") + dlon).alias("projected_longitude"),
        alt.alias("projected_altitude"),
    )
