"""Silver layer: validate landed rows, quarantine rejects, keep one row per key.

Every cleaner returns ``(valid, rejected)``. A rejected row carries
``quarantine_reason`` and ``quarantined_at`` and never reaches the valid
output; a row is judged once, so it is quarantined exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.functions.columns import (
    missing_to_null,
    non_empty,
    parse_time,
    upper_trim,
)
from aerolith.functions.frames import first_per_key, split_quarantine

FLIGHT_TIMES = ("scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival")

# Spellings of the en-route status that feeds use, after trimming and lower-casing.
EN_ROUTE_SPELLINGS = ("en_route", "enroute", "en route")


def canonical_status(c: Column | str) -> Column:
    """Trim and lower-case a status; unify the en-route spellings."""
    s = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(s.isin(*EN_ROUTE_SPELLINGS), F.lit("en-route")).otherwise(s)


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason text of the first failed check."""
    out = None
    for ok, reason in checks:
        bad = ~F.coalesce(ok, F.lit(False))
        out = F.when(bad, F.lit(reason)) if out is None else out.when(bad, F.lit(reason))
    return out


# ---------------------------------------------------------------- flights


def check_flights(raw: DataFrame, keep_unknown_delay: bool = False) -> tuple[DataFrame, DataFrame]:
    """Type and validate flight reports: all valid rows, and the rejected ones.

    Times parse to UTC; an unknown or negative delay becomes 0 (set
    ``keep_unknown_delay`` to keep NULL instead); ``cancelled`` defaults to
    false; status is canonical. A row is valid with a non-empty id, at least
    one non-empty end and two ends that are not the same airport. The text of
    ``collected_at`` is kept as ``_collected_text`` to rank the reports of a flight.
    """
    delay = F.col("delay_minutes").cast("double")
    if not keep_unknown_delay:
        delay = F.greatest(F.coalesce(delay, F.lit(0.0)), F.lit(0.0))
    else:
        delay = F.when(delay < 0, F.lit(0.0)).otherwise(delay)
    typed = raw.select(
        "flight_id",
        "callsign",
        "airline_icao",
        "airline_name",
        "departure_icao",
        "arrival_icao",
        *[parse_time(c).alias(c) for c in FLIGHT_TIMES],
        canonical_status("status").alias("status"),
        delay.alias("delay_minutes"),
        F.coalesce("cancelled", F.lit(False)).alias("cancelled"),
        "source",
        parse_time("collected_at").alias("collected_at"),
        "ingestion_date",
        F.col("collected_at").alias("_collected_text"),
    )
    has_id = non_empty("flight_id")
    has_end = non_empty("departure_icao") | non_empty("arrival_icao")
    distinct_ends = ~(
        F.col("departure_icao").isNotNull()
        & F.col("arrival_icao").isNotNull()
        & (F.col("departure_icao") == F.col("arrival_icao"))
    )
    reason = _first_failure(
        (has_id, "missing flight_id"),
        (has_end, "no departure or arrival airport"),
        (distinct_ends, "departure equals arrival"),
    )
    return split_quarantine(typed, has_id & has_end & distinct_ends, reason)


def clean_flights(raw: DataFrame, keep_unknown_delay: bool = False) -> tuple[DataFrame, DataFrame]:
    """One valid row per flight id, and the rejected reports.

    The report with fewest unknown ends wins, then the latest collection time.
    """
    valid, rejected = check_flights(raw, keep_unknown_delay)
    null_ends = F.col("departure_icao").isNull().cast("int") + F.col("arrival_icao").isNull().cast("int")
    kept = first_per_key(
        valid,
        ["flight_id"],
        [
            null_ends.asc(),
            F.col("collected_at").desc_nulls_last(),
            F.col("_collected_text").desc_nulls_last(),
            F.col("source").desc_nulls_last(),
            *[F.col(c).desc_nulls_last() for c in FLIGHT_TIEBREAK],
        ],
    )
    return kept.drop("_collected_text"), rejected.drop("_collected_text")


# Remaining columns, used only to make the choice among otherwise equal rows total.
FLIGHT_TIEBREAK = (
    "callsign",
    "airline_icao",
    "airline_name",
    "departure_icao",
    "arrival_icao",
    *FLIGHT_TIMES,
    "status",
    "delay_minutes",
    "cancelled",
    "ingestion_date",
)


# ---------------------------------------------------------------- weather

OBSERVATION_KINDS = ("metar", "")
PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?$"


def weather_kind(c: Column | str = "kind") -> Column:
    """Record kind with case and blanks ignored; NULL and empty mean an observation."""
    k = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.coalesce(k, F.lit(""))


def _typed_weather(raw: DataFrame) -> DataFrame:
    vis = F.col("visibility_m")
    return raw.select(
        "station_icao",
        parse_time("observed_at").alias("timestamp"),
        F.col("temperature_c").cast("double").alias("temperature_c"),
        F.col("humidity_pct").cast("double").alias("humidity_pct"),
        F.col("wind_speed_ms").cast("double").alias("wind_speed_ms"),
        F.when(vis.rlike(PLAIN_NUMBER), vis.try_cast("double")).alias("visibility_m"),
        F.col("pressure_hpa").cast("double").alias("pressure_hpa"),
        "condition",
        "flight_category",
        F.col("precipitation_mm").cast("double").alias("precipitation_mm"),
        F.col("weather_code"),
        parse_time("collected_at").alias("collected_at"),
        weather_kind("kind").alias("_kind"),
    )


WEATHER_COLUMNS = (
    "station_icao",
    "timestamp",
    "temperature_c",
    "humidity_pct",
    "wind_speed_ms",
    "visibility_m",
    "pressure_hpa",
    "condition",
    "flight_category",
    "collected_at",
)


def _check_station_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    ok_station = F.col("station_icao").isNotNull()
    ok_time = F.col("timestamp").isNotNull()
    ok_temp = F.col("temperature_c").between(-80.0, 60.0)
    reason = _first_failure(
        (ok_station, "missing station"),
        (ok_time, "missing or unparsable time"),
        (ok_temp, "temperature missing or outside [-80, 60]"),
    )
    return split_quarantine(rows, ok_station & ok_time & ok_temp, reason)


def _clean_station_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid, rejected = _check_station_rows(rows)
    kept = first_per_key(
        valid,
        ["station_icao", "timestamp"],
        [
            F.col("collected_at").desc_nulls_last(),
            F.col("temperature_c").desc_nulls_last(),
            *[F.col(c).desc_nulls_last() for c in WEATHER_TIEBREAK],
        ],
    )
    return kept, rejected


WEATHER_TIEBREAK = (
    "humidity_pct",
    "wind_speed_ms",
    "visibility_m",
    "pressure_hpa",
    "condition",
    "flight_category",
    "precipitation_mm",
    "weather_code",
)


def check_weather(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All valid observations of a station's weather, and the rejected ones."""
    return _check_station_rows(_typed_weather(raw).filter(F.col("_kind").isin(*OBSERVATION_KINDS)).drop("_kind"))


def clean_weather(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate station observations (kind metar, empty or NULL).

    Valid: station and time known, temperature within [-80, 60]. Visibility is
    kept only when its text is a plain number. One row per station and time:
    the latest collection wins, then the higher temperature.
    """
    typed = _typed_weather(raw).filter(F.col("_kind").isin(*OBSERVATION_KINDS)).drop("_kind")
    kept, rejected = _clean_station_rows(typed)
    return kept.select(*WEATHER_COLUMNS), rejected


def clean_forecasts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forecast rows under the same rule as observations, keyed by station and time."""
    typed = _typed_weather(raw).filter(F.col("_kind") == "forecast").drop("_kind")
    kept, rejected = _clean_station_rows(typed)
    return kept.select(*WEATHER_COLUMNS, "precipitation_mm", "weather_code"), rejected


def taf_rows(raw: DataFrame) -> DataFrame:
    """Terminal aerodrome forecasts with a known station, repeats kept."""
    return raw.filter((weather_kind("kind") == "taf") & non_empty("station_icao")).select(
        "station_icao",
        parse_time("observed_at").alias("issue_time"),
        parse_time("valid_from").alias("valid_from"),
        parse_time("valid_to").alias("valid_to"),
        F.col("raw_text").alias("raw_taf"),
        parse_time("collected_at").alias("collected_at"),
    )


def clean_tafs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """TAF table: needs station and raw text; one row per station and issue time."""
    rows = raw.filter(weather_kind("kind") == "taf").select(
        "station_icao",
        parse_time("observed_at").alias("issue_time"),
        parse_time("valid_from").alias("valid_from"),
        parse_time("valid_to").alias("valid_to"),
        F.col("raw_text").alias("raw_taf"),
        parse_time("collected_at").alias("collected_at"),
    )
    ok = non_empty("station_icao") & non_empty("raw_taf") & F.col("issue_time").isNotNull()
    reason = _first_failure(
        (non_empty("station_icao"), "missing station"),
        (non_empty("raw_taf"), "missing raw text"),
        (F.col("issue_time").isNotNull(), "missing issue time"),
    )
    valid, rejected = split_quarantine(rows, ok, reason)
    kept = first_per_key(
        valid,
        ["station_icao", "issue_time"],
        [F.col("collected_at").desc_nulls_last(), F.col("raw_taf").desc_nulls_last()],
    )
    return kept, rejected


# ---------------------------------------------------------------- positions

POSITION_COLUMNS = (
    "icao24",
    "callsign",
    "registration",
    "aircraft_type",
    "category",
    "latitude",
    "longitude",
    "altitude",
    "velocity",
    "heading",
    "vertical_rate",
    "on_ground",
    "squawk",
    "emergency",
    "source",
    "collected_at",
    "received_at",
)


def validate_positions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upper-case and trim the airframe address, parse the fix time, check coordinates.

    Valid: non-empty address, latitude in [-90, 90], longitude in [-180, 180].
    Returns every valid row (no de-duplication) and the rejects. The text of
    ``collected_at`` is kept as ``collected_text`` for callers that report it.
    """
    typed = raw.select(
        upper_trim("icao24").alias("icao24"),
        *[c for c in POSITION_COLUMNS if c not in ("icao24", "collected_at")],
        parse_time("collected_at").alias("collected_at"),
        F.col("collected_at").alias("collected_text"),
    )
    ok_id = non_empty("icao24")
    ok_lat = F.col("latitude").between(-90.0, 90.0)
    ok_lon = F.col("longitude").between(-180.0, 180.0)
    reason = _first_failure(
        (ok_id, "missing icao24"),
        (ok_lat, "latitude missing or out of range"),
        (ok_lon, "longitude missing or out of range"),
    )
    return split_quarantine(typed, ok_id & ok_lat & ok_lon, reason)


def latest_per_airframe(valid: DataFrame) -> DataFrame:
    """One fix per airframe: the latest collection, ties to the latest landing."""
    return first_per_key(
        valid,
        ["icao24"],
        [
            F.col("collected_at").desc_nulls_last(),
            F.col("received_at").desc_nulls_last(),
            *[F.col(c).desc_nulls_last() for c in POSITION_TIEBREAK],
        ],
    )


POSITION_TIEBREAK = (
    "callsign",
    "registration",
    "aircraft_type",
    "category",
    "latitude",
    "longitude",
    "altitude",
    "velocity",
    "heading",
    "vertical_rate",
    "on_ground",
    "squawk",
    "emergency",
    "source",
    "collected_text",
)


# ---------------------------------------------------------------- airports


def flatten_airports(raw: DataFrame) -> dict[str, DataFrame]:
    """The airport list as one row per ICAO ident plus four child tables.

    ``\\N`` text is NULL. Per ident the row with the greatest ``airport_id``
    wins. Children (runways, frequencies, navaids, stations) carry
    ``airport_ident`` and come from the winning rows.
    """
    text_cols = ("name", "city", "country", "iata", "icao", "tz", "type", "data_source", "size", "scheduled_service")
    cleaned = raw.select(
        *[missing_to_null(c).alias(c) if c in text_cols else F.col(c) for c in raw.columns],
    ).filter(F.col("icao").isNotNull())
    kept = first_per_key(cleaned, ["icao"], [F.col("airport_id").desc()])
    airports = kept.select(
        F.col("icao").alias("ident"),
        "name",
        F.coalesce("size", "type").alias("type"),
        F.col("latitude").alias("latitude_deg"),
        F.col("longitude").alias("longitude_deg"),
        F.col("altitude_ft").alias("elevation_ft"),
        F.col("country").alias("iso_country"),
        F.col("city").alias("municipality"),
        F.col("iata").alias("iata_code"),
        "scheduled_service",
    )
    runways = kept.select(F.col("icao").alias("airport_ident"), F.inline("runways"))
    frequencies = kept.select(F.col("icao").alias("airport_ident"), F.inline("frequencies"))
    navaids = kept.select(F.col("icao").alias("airport_ident"), F.inline("navaids"))
    stations = kept.filter(F.col("station.icao").isNotNull()).select(
        F.col("icao").alias("airport_ident"),
        F.col("station.icao").alias("station_icao"),
        F.col("station.elevation_m").alias("elevation_m"),
    )
    return {
        "airports": airports,
        "runways": runways,
        "frequencies": frequencies,
        "navaids": navaids,
        "stations": stations,
    }


# ---------------------------------------------------------------- bus reference records

# Required fields and natural key per reference dataset carried on the bus.
REFERENCE_RULES: dict[str, dict[str, tuple[str, ...]]] = {
    "holidays": {"required": ("country", "date", "name"), "key": ("country", "date")},
    "fuel": {"required": ("date",), "key": ("date", "region")},
    "aircraft": {"required": ("type_icao", "manufacturer"), "key": ("type_icao",)},
    "routes": {"required": ("airline", "origin", "destination"), "key": ("airline", "origin", "destination")},
    "emissions": {"required": ("aircraft_type", "fuel_burn_lph"), "key": ("aircraft_type",)},
}


def _field(c: str) -> Column:
    """A top-level field of the JSON record as text (numbers and booleans as their JSON text)."""
    return F.get_json_object(F.col("record"), f"$.{c}")


def check_reference(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate routed reference records, adding their ``natural_key``; repeats are kept.

    ``routed`` holds ``message_id, dataset, record, published_at``. Records of
    datasets without a rule are ignored.
    """
    parts = []
    for dataset, rule in REFERENCE_RULES.items():
        ok = F.lit(True)
        checks = []
        for c in rule["required"]:
            check = non_empty(_field(c))
            ok = ok & check
            checks.append((check, f"missing {c}"))
        if dataset == "fuel":
            price = F.coalesce(_field("price_per_litre"), _field("price"))
            ok = ok & non_empty(price)
            checks.append((non_empty(price), "missing price"))
            key_parts = [_field("date"), F.coalesce(F.when(non_empty(_field("region")), _field("region")), F.lit("EU"))]
        else:
            key_parts = [_field(c) for c in rule["key"]]
        if dataset == "aircraft":
            cap = _field("capacity").try_cast("double")
            ok = ok & (cap > 0)
            checks.append((cap > 0, "capacity not positive"))
        if dataset == "routes":
            differ = _field("origin") != _field("destination")
            ok = ok & differ
            checks.append((differ, "origin equals destination"))
        rows = routed.filter(F.col("dataset") == dataset).withColumn(
            "natural_key", F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in key_parts])
        )
        parts.append((rows, ok, _first_failure(*checks)))
    valid_parts, rejected_parts = [], []
    for rows, ok, reason in parts:
        v, r = split_quarantine(rows, ok, reason)
        valid_parts.append(v)
        rejected_parts.append(r)
    return _union_all(valid_parts), _union_all(rejected_parts)


def clean_reference(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest valid record per dataset and natural key, and the rejects.

    The record with the greatest ``published_at`` wins, then the greatest ``message_id``.
    """
    valid, rejected = check_reference(routed)
    kept = first_per_key(
        valid,
        ["dataset", "natural_key"],
        [F.col("published_at").desc_nulls_last(), F.col("message_id").desc()],
    )
    return kept.select("dataset", "natural_key", "record", "published_at"), rejected


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
