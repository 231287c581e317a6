"""Feed normalisation: raw provider payloads and bus records to canonical rows.

Each normaliser is a column-expression job over a table of landed payloads
``(payload_id, provider, request, collected_at, payload)``: the JSON is parsed
with ``from_json`` against a declared schema whose numeric fields are read as
text and converted leniently, so NaN, text in numeric fields, truncated JSON,
empty bodies and HTML error pages give NULLs or no rows, never a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.functions.columns import nan_to_null, parse_time, round_half_up
from aerolith.functions.frames import first_per_key
from aerolith.sources.bus import record_map


def num(c: Column) -> Column:
    """Lenient double: numbers pass; text, NaN and missing become NULL."""
    return nan_to_null(c.try_cast("double"))


def _req(field: str) -> Column:
    return F.get_json_object(F.col("request"), f"$.{field}")


def _provider(payloads: DataFrame, name: str) -> DataFrame:
    return payloads.filter(F.col("provider") == name)


def _trim_or_empty(c: Column) -> Column:
    return F.coalesce(F.trim(c), F.lit(""))


# ---------------------------------------------------------------- positions

ADSB_SCHEMA = (
    "struct<ac: array<struct<hex: string, flight: string, r: string, t: string, lat: double, lon: double, "
    "alt_baro: string, alt_geom: string, gs: string, track: string, true_heading: string, baro_rate: string, "
    "squawk: string, emergency: string, category: string, ground: string>>>"
)


def normalise_adsb(payloads: DataFrame) -> DataFrame:
    """One position per aircraft entry with a hex address and numeric coordinates."""
    rows = _provider(payloads, "adsb").select(
        "payload_id", "collected_at", F.explode(F.from_json("payload", ADSB_SCHEMA)["ac"]).alias("a")
    )
    a = F.col("a")
    lat, lon = nan_to_null(a["lat"]), nan_to_null(a["lon"])  # quoted text is no number and reads as null
    return rows.filter((F.coalesce(a["hex"], F.lit("")) != "") & lat.isNotNull() & lon.isNotNull()).select(
        "payload_id",
        F.upper(a["hex"]).alias("icao24"),
        _trim_or_empty(a["flight"]).alias("callsign"),
        a["r"].alias("registration"),
        a["t"].alias("aircraft_type"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        F.coalesce(num(a["alt_baro"]), num(a["alt_geom"])).alias("altitude"),
        num(a["gs"]).alias("velocity"),
        F.coalesce(num(a["track"]), num(a["true_heading"])).alias("heading"),
        num(a["baro_rate"]).alias("vertical_rate"),
        a["squawk"].alias("squawk"),
        a["emergency"].alias("emergency"),
        a["category"].alias("category"),
        F.coalesce(F.lower(a["ground"]) == "true", F.lit(False)).alias("on_ground"),
        F.lit("adsb").alias("source"),
        "collected_at",
    )


METRES_PER_FOOT = 0.3048
KNOTS_PER_MS = 1.94384
FPM_PER_MS = 196.85


def normalise_state_vectors(payloads: DataFrame) -> DataFrame:
    """State-vector arrays to positions in feet, knots and feet per minute (halves to even)."""
    rows = _provider(payloads, "states").select(
        "payload_id",
        "collected_at",
        F.explode(F.from_json("payload", "struct<states: array<array<string>>>")["states"]).alias("s"),
    )

    def slot(i: int) -> Column:
        return F.get(F.col("s"), i)

    return rows.filter(slot(5).isNotNull() & slot(6).isNotNull()).select(
        "payload_id",
        F.upper(slot(0)).alias("icao24"),
        _trim_or_empty(slot(1)).alias("callsign"),
        num(slot(6)).alias("latitude"),
        num(slot(5)).alias("longitude"),
        F.bround(F.coalesce(num(slot(7)), num(slot(13))) / METRES_PER_FOOT, 0).alias("altitude"),
        F.bround(num(slot(9)) * KNOTS_PER_MS, 0).alias("velocity"),
        num(slot(10)).alias("heading"),
        F.bround(num(slot(11)) * FPM_PER_MS, 0).alias("vertical_rate"),
        F.coalesce(F.lower(slot(8)) == "true", F.lit(False)).alias("on_ground"),
        slot(14).alias("squawk"),
        F.lit("opensky").alias("source"),
        "collected_at",
    )


# ---------------------------------------------------------------- flights

MOVEMENTS_SCHEMA = (
    "array<struct<icao24: string, firstSeen: string, lastSeen: string, estDepartureAirport: string, "
    "estArrivalAirport: string, callsign: string>>"
)


def normalise_movements(payloads: DataFrame) -> DataFrame:
    """Airport movement lists to flights keyed by airframe and first-seen time."""
    rows = _provider(payloads, "movements").select(
        "payload_id",
        "collected_at",
        _req("airport").alias("_airport"),
        _req("direction").alias("_direction"),
        F.explode(F.from_json("payload", MOVEMENTS_SCHEMA)).alias("m"),
    )
    m = F.col("m")
    first = m["firstSeen"].try_cast("bigint")
    last = m["lastSeen"].try_cast("bigint")

    def end(field: str, direction: str) -> Column:
        v = m[field]
        missing = v.isNull() | (v == "")
        return F.when(missing & (F.col("_direction") == direction), F.col("_airport")).otherwise(v)

    dep = end("estDepartureAirport", "departure")
    arr = end("estArrivalAirport", "arrival")
    return rows.filter(F.coalesce(m["icao24"], F.lit("")) != "").select(
        "payload_id",
        F.concat(m["icao24"], F.lit("_"), F.coalesce(first, last, F.lit(0)).cast("string")).alias("flight_id"),
        F.upper(m["icao24"]).alias("icao24"),
        _trim_or_empty(m["callsign"]).alias("callsign"),
        dep.alias("departure_icao"),
        arr.alias("arrival_icao"),
        F.timestamp_seconds(first).alias("actual_departure"),
        F.timestamp_seconds(last).alias("actual_arrival"),
        F.when(F.coalesce(arr, F.lit("")) != "", F.lit("landed")).otherwise(F.lit("en-route")).alias("status"),
        F.lit(None).cast("double").alias("delay_minutes"),
        F.col("_direction").alias("movement"),
        F.lit("opensky").alias("source"),
        "collected_at",
    )


SCHEDULES_SCHEMA = (
    "struct<response: array<struct<flight_iata: string, flight_icao: string, dep_iata: string, dep_icao: string, "
    "dep_time_utc: string, arr_iata: string, arr_icao: string, arr_time_utc: string, status: string, "
    "dep_delayed: string, arr_delayed: string, delayed: string>>>"
)
SCHEDULE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?$"
SCHEDULE_STATUSES_KEPT = ("landed", "cancelled", "diverted", "scheduled")


def normalise_schedules(payloads: DataFrame, iata_map: DataFrame) -> DataFrame:
    """Schedule responses to flights: ICAO ends, canonical status and one delay figure.

    ``iata_map`` has ``iata, icao`` (one ICAO code per IATA code).
    """
    rows = _provider(payloads, "schedules").select(
        "payload_id",
        "collected_at",
        _req("dep_icao").alias("_hub"),
        F.explode(F.from_json("payload", SCHEDULES_SCHEMA)["response"]).alias("f"),
    )
    f = F.col("f")
    code = F.coalesce(F.when(F.trim(f["flight_icao"]) != "", F.trim(f["flight_icao"])), F.when(F.trim(f["flight_iata"]) != "", F.trim(f["flight_iata"])))
    rows = rows.withColumn("_code", code).filter(F.col("_code").isNotNull())
    m = iata_map.select(F.col("iata").alias("_arr_iata"), F.col("icao").alias("_arr_mapped"))
    rows = rows.withColumn("_arr_iata", F.upper(F.trim(f["arr_iata"]))).join(m, "_arr_iata", "left")

    def when_time(c: Column) -> Column:
        return F.when(c.rlike(SCHEDULE_TIME_PATTERN), F.try_to_timestamp(c))

    s = F.lower(F.trim(f["status"]))
    status = F.when(s.isin(*SCHEDULE_STATUSES_KEPT), s).when(s == "active", F.lit("en-route")).otherwise(F.lit("scheduled"))
    delay = F.greatest(F.lit(0.0), F.coalesce(F.greatest(num(f["arr_delayed"]), num(f["dep_delayed"]), num(f["delayed"])), F.lit(0.0)))
    sched_dep = when_time(f["dep_time_utc"])
    return rows.select(
        "payload_id",
        F.concat(
            F.lit("airlabs_"), F.col("_code"), F.lit("_"), F.date_format(F.coalesce(sched_dep, F.col("collected_at")), "yyyyMMdd'T'HHmm")
        ).alias("flight_id"),
        F.col("_code").alias("callsign"),
        F.when(F.length("_code") >= 3, F.substring("_code", 1, 3)).alias("airline_icao"),
        F.upper(F.coalesce(f["dep_icao"], F.col("_hub"))).alias("departure_icao"),
        F.coalesce(F.upper(f["arr_icao"]), F.col("_arr_mapped")).alias("arrival_icao"),
        sched_dep.alias("scheduled_departure"),
        when_time(f["arr_time_utc"]).alias("scheduled_arrival"),
        status.alias("status"),
        delay.alias("delay_minutes"),
        (status == "cancelled").alias("cancelled"),
        F.lit("airlabs").alias("source"),
        "collected_at",
    )


# ---------------------------------------------------------------- weather

METAR_SCHEMA = (
    "array<struct<icaoId: string, reportTime: string, obsTime: string, temp: string, dewp: string, wspd: string, "
    "wdir: string, visib: string, altim: string, fltCat: string, cover: string, lat: string, lon: string, rawOb: string>>"
)
MS_PER_KNOT = 0.514444
METRES_PER_MILE = 1609.344


def normalise_metar(payloads: DataFrame) -> DataFrame:
    """METAR lists to weather rows in metres per second and metres."""
    rows = _provider(payloads, "metar").select(
        "payload_id", "collected_at", F.explode(F.from_json("payload", METAR_SCHEMA)).alias("m")
    )
    m = F.col("m")
    return rows.filter((F.coalesce(m["icaoId"], F.lit("")) != "") & m["lat"].isNotNull()).select(
        "payload_id",
        m["icaoId"].alias("station_icao"),
        F.coalesce(parse_time(m["reportTime"]), F.timestamp_seconds(m["obsTime"].try_cast("bigint"))).alias("timestamp"),
        num(m["temp"]).alias("temperature_c"),
        num(m["dewp"]).alias("dewpoint_c"),
        round_half_up(num(m["wspd"]) * MS_PER_KNOT, 2).alias("wind_speed_ms"),
        num(m["wdir"]).alias("wind_dir_deg"),
        round_half_up(num(F.regexp_replace(m["visib"], r"\+", "")) * METRES_PER_MILE, 0).alias("visibility_m"),
        F.coalesce(m["fltCat"], m["cover"]).alias("condition"),
        m["fltCat"].alias("flight_category"),
        num(m["altim"]).alias("pressure_hpa"),
        num(m["lat"]).alias("latitude"),
        num(m["lon"]).alias("longitude"),
        m["rawOb"].alias("raw_metar"),
        "collected_at",
    )


CURRENT_SCHEMA = (
    "struct<dt: string, main: struct<temp: string, humidity: string, pressure: string>, "
    "wind: struct<speed: string, deg: string>, clouds: struct<all: string>, weather: array<struct<main: string>>, "
    "visibility: string>"
)


def normalise_current_weather(payloads: DataFrame) -> DataFrame:
    """Current-weather responses flattened to one row per station response."""
    objects = _provider(payloads, "current").filter(record_map(F.col("payload")).isNotNull())
    rows = objects.select(
        "payload_id", "collected_at", _req("station").alias("station_icao"), F.from_json("payload", CURRENT_SCHEMA).alias("w")
    )
    w = F.col("w")
    return rows.select(
        "payload_id",
        "station_icao",
        F.timestamp_seconds(w["dt"].try_cast("bigint")).alias("timestamp"),
        num(w["main"]["temp"]).alias("temperature_c"),
        num(w["main"]["humidity"]).alias("humidity_pct"),
        num(w["main"]["pressure"]).alias("pressure_hpa"),
        num(w["wind"]["speed"]).alias("wind_speed_ms"),
        num(w["wind"]["deg"]).alias("wind_dir_deg"),
        num(w["clouds"]["all"]).alias("cloud_pct"),
        F.get(w["weather"], 0)["main"].alias("condition"),
        num(w["visibility"]).alias("visibility_m"),
        "collected_at",
    )


# WMO weather interpretation codes and their labels.
WMO_CONDITIONS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Slight snow",
    73: "Moderate snow",
    75: "Heavy snow",
    80: "Rain showers",
    81: "Moderate rain showers",
    82: "Violent rain showers",
    95: "Thunderstorm",
    96: "Thunderstorm with hail",
    99: "Thunderstorm with heavy hail",
}

FORECAST_FIELDS = ("temperature_2m", "precipitation", "wind_speed_10m", "wind_direction_10m", "weather_code")
FORECAST_SCHEMA = (
    "struct<current: struct<time: string, "
    + ", ".join(f"{c}: string" for c in FORECAST_FIELDS)
    + ">, hourly: struct<time: array<string>, "
    + ", ".join(f"{c}: array<string>" for c in FORECAST_FIELDS)
    + ">>"
)


def wmo_condition(code: Column) -> Column:
    out = F.lit("Unknown")
    for k in sorted(WMO_CONDITIONS, reverse=True):
        out = F.when(code == k, F.lit(WMO_CONDITIONS[k])).otherwise(out)
    return out


def explode_forecast(payloads: DataFrame) -> DataFrame:
    """One current row plus one row per hour within [collected - 1 h, collected + 24 h]."""
    rows = _provider(payloads, "forecast").select(
        "payload_id", "collected_at", _req("station").alias("station_icao"), F.from_json("payload", FORECAST_SCHEMA).alias("f")
    )
    f = F.col("f")

    def shaped(ts: Column, forecast: bool, values: list[Column]) -> list[Column]:
        code = values[4].try_cast("int")
        return [
            "payload_id",
            "station_icao",
            ts.alias("timestamp"),
            F.lit(forecast).alias("is_forecast"),
            num(values[0]).alias("temperature_c"),
            num(values[1]).alias("precipitation_mm"),
            num(values[2]).alias("wind_speed_kmh"),
            num(values[3]).alias("wind_dir_deg"),
            code.alias("weather_code"),
            wmo_condition(code).alias("condition"),
        ]

    current = rows.filter(f["current"].isNotNull()).select(
        *shaped(parse_time(f["current"]["time"]), False, [f["current"][c] for c in FORECAST_FIELDS])
    )
    hours = rows.select("*", F.posexplode(f["hourly"]["time"]).alias("_i", "_t")).withColumn("_ts", parse_time(F.col("_t")))
    hours = hours.filter(
        F.col("_ts").between(
            F.col("collected_at") - F.expr("INTERVAL 1 HOUR"), F.col("collected_at") + F.expr("INTERVAL 24 HOURS")
        )
    )
    hourly = hours.select(*shaped(F.col("_ts"), True, [F.get(f["hourly"][c], F.col("_i")) for c in FORECAST_FIELDS]))
    return current.unionByName(hourly)


# ---------------------------------------------------------------- passenger cube

CUBE_SCHEMA = (
    "struct<id: array<string>, size: array<int>, "
    "dimension: map<string, struct<category: struct<index: map<string, int>>>>, value: map<string, string>>"
)


def decode_passenger_cube(payloads: DataFrame) -> DataFrame:
    """JSON-stat cubes to monthly passengers per airport.

    A flat value index is split into a position on each dimension, the last one varying
    fastest. The dimensions' index maps are unfolded once and joined with the cells on their
    positions, so the work grows with the cells. Cells are kept for unit PAS and a
    4-character airport code.
    """
    cubes = _provider(payloads, "passenger_cube").select("payload_id", "collected_at", F.from_json("payload", CUBE_SCHEMA).alias("c")).filter("c is not null")
    place = lambda name: F.array_position("c.id", name).cast("int")
    after = lambda name: F.aggregate(F.slice("c.size", place(name) + 1, F.size("c.size")), F.lit(1).cast("bigint"), lambda n, x: n * x)
    sides = {name: (after(name), F.get("c.size", place(name) - 1)) for name in ("unit", "rep_airp", "time")}
    whole = cubes.filter(" and ".join(f"array_contains(c.id, '{name}')" for name in sides))
    cells = whole.select(
        "payload_id", "collected_at", *[c.alias(f"{name}_{of}") for name, pair in sides.items() for of, c in zip(("step", "size"), pair)], F.explode("c.value").alias("at", "value")
    ).withColumn("at", F.col("at").try_cast("bigint"))
    for name in sides:
        codes = whole.select("payload_id", F.explode(F.col("c.dimension")[name]["category"]["index"]).alias(f"{name}_code", "position"))
        cells = cells.withColumn("position", F.expr(f"cast((at div {name}_step) % {name}_size as int)")).join(codes, ["payload_id", "position"]).drop("position")
    airport = F.upper(F.element_at(F.split("rep_airp_code", "_"), -1))
    rows = cells.filter("unit_code = 'PAS'").select("payload_id", "collected_at", F.col("time_code").alias("period"), airport.alias("airport_icao"), num(F.col("value")).alias("passengers"))
    rows = rows.filter(F.col("passengers").isNotNull() & F.col("airport_icao").rlike("^[A-Z0-9]{4}$"))
    best = first_per_key(rows, ["period", "airport_icao"], [F.col("collected_at").desc_nulls_last(), F.col("payload_id").desc()])
    return best.select("period", "airport_icao", F.round("passengers", 0).cast("bigint").alias("passengers"))


# ---------------------------------------------------------------- notices to airmen

# Keyword rules for notice types, tested in this order; each is (type, all-of groups of any-of words).
NOTAM_RULES = (
    ("runway_closure", (("RWY", "RUNWAY"), ("CLSD", "CLOSED"))),
    ("taxiway_closure", (("TWY", "TAXIWAY"), ("CLSD", "CLOSED"))),
    ("navaid", (("NAV", "VOR", "NDB", "ILS"),)),
    ("obstacle", (("OBST", "CRANE", "TOWER"),)),
    ("airspace", (("AIRSPACE", "RESTRICTED", "PROHIBITED"),)),
    ("bird_activity", (("BIRD", "FLOCK"),)),
    ("weather", (("SNOW", "ICE", "FROST"),)),
)
NOTAM_MESSAGE_CHARS = 500


def classify_notams(notams: DataFrame) -> DataFrame:
    """Notices with an id, classified by the first matching keyword rule; message cut to 500 characters."""

    def present(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    nid = F.coalesce(present("id"), present("notamId"), present("number"))
    text = F.coalesce(F.col("text"), F.col("message"), F.lit(""))
    u = F.upper(text)
    kind = None
    for name, groups in NOTAM_RULES:
        cond = F.lit(True)
        for words in groups:
            any_word = F.lit(False)
            for wd in words:
                any_word = any_word | u.contains(wd)
            cond = cond & any_word
        kind = F.when(cond, F.lit(name)) if kind is None else kind.when(cond, F.lit(name))
    kind = kind.otherwise(F.lit("other"))
    return notams.filter(nid.isNotNull()).select(
        nid.alias("notam_id"),
        F.col("location").alias("icao_location"),
        kind.alias("notam_type"),
        F.substring(text, 1, NOTAM_MESSAGE_CHARS).alias("message"),
        "qualification",
        F.coalesce("validFrom", "startDate").alias("valid_from"),
        F.coalesce("validTo", "endDate").alias("valid_to"),
        "collected_at",
    )


def latest_notams(classified: DataFrame) -> DataFrame:
    """One row per notice id (latest fetch, ties to the greatest message, place and validity), times parsed."""
    from aerolith.functions.frames import first_per_key

    rows = classified.filter((F.col("notam_id") != "") & (F.coalesce(F.col("icao_location"), F.lit("")) != "")).select(
        "notam_id",
        "icao_location",
        "notam_type",
        "message",
        parse_time("valid_from").alias("valid_from"),
        parse_time("valid_to").alias("valid_to"),
        parse_time("collected_at").alias("collected_at"),
    )
    order = ("collected_at", "message", "icao_location", "valid_from", "valid_to")
    return first_per_key(rows, ["notam_id"], [F.desc_nulls_last(c) for c in order])
