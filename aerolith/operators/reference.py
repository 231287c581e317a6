"""Reference data: airports, aircraft types, operators, fleet, routes, fuel rates.

These tables are small (bounded by the number of airports, types and operators in
the world), so the planner broadcasts them by its own size estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.functions.columns import haversine_km, missing_to_null, round_half_up
from aerolith.functions.frames import first_per_key

# Two-letter ICAO prefixes of European airports.
EUROPEAN_ICAO_PREFIXES = (
    "BI", "EF", "EN", "ES", "EK", "EG", "EI", "EB", "EH", "EL", "LF", "LS", "ED", "ET", "LO", "LK",
    "LZ", "LH", "EP", "LE", "GC", "LP", "LI", "LM", "LG", "LC", "LA", "LD", "LJ", "LQ", "LY", "LW",
    "LB", "LR", "LU", "EE", "EV", "EY", "UK", "UM", "UU", "UL", "UB", "UD", "UG", "LT",
)

# Airframe letter and engine letter of an ICAO type designator such as L2J.
AIRFRAME_LETTERS = {"L": "landplane", "H": "helicopter", "G": "gyrocopter", "S": "seaplane", "A": "amphibian", "T": "tiltrotor"}
ENGINE_LETTERS = {"P": "piston", "T": "turboprop", "J": "jet", "E": "electric"}
DESIGNATOR_PATTERN = r"^([LHGSAT])([0-9]*)([PTJE]?)$"
FREIGHTER_CODE_PATTERN = r"^[A-Z]{1,2}[0-9]{2,3}F$"

# Words in aircraft model names that tell a type's use, tested in this order.
TYPE_WORDS = {"military": ("military",), "drone": ("uav", "drone", "unmanned"), "glider": ("glider",), "cargo": ("freighter",), "business": ("business",)}

# Words in operator names and telephony callsigns that tell their trade, tested in this order.
OPERATOR_WORDS = {
    "military": ("air force", "military", "army", "navy", "police", "government", "coast guard"),
    "cargo": ("cargo", "freight", "courier", "logistics", "parcel"),
    "government": ("government", "ministry", "authority", "administration"),
}

# Operator codes that stand for "no code".
PLACEHOLDER_OPERATOR_CODES = ("", "-", "N/A", "\\N", "NA")
# Type codes that stand for "no code".
PLACEHOLDER_TYPE_CODES = ("", "\\N", "-")


def contains_any(text: Column, hints: Sequence[str]) -> Column:
    """True when any hint occurs as a substring of ``text``."""
    out = F.lit(False)
    for h in hints:
        out = out | text.contains(h)
    return out


def stored_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` giving each row's position in the stored table."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


# ---------------------------------------------------------------- airports


def load_airports(airports: DataFrame, prefixes: Sequence[str] = EUROPEAN_ICAO_PREFIXES) -> DataFrame:
    """European airports by ICAO prefix; ``\\N`` text becomes NULL. Repeated codes stay."""
    return airports.filter(
        (F.col("icao") != "\\N") & F.substring("icao", 1, 2).isin(*prefixes)
    ).select(
        "airport_id",
        "name",
        "city",
        "country",
        missing_to_null("iata").alias("iata"),
        "icao",
        "latitude",
        "longitude",
        "altitude_ft",
        F.col("utc_offset").alias("timezone_offset"),
        missing_to_null("tz").alias("timezone"),
        missing_to_null("type").alias("airport_type"),
        missing_to_null("data_source").alias("source"),
    )


def score_airports(airports: DataFrame) -> DataFrame:
    """Importance score from size, scheduled service, runways, ILS, surface, lighting, radio and navaids."""
    runways = F.coalesce(F.col("runways"), F.array())
    lengths = F.transform(runways, lambda r: r["length_ft"])
    longest = F.array_max(lengths)
    n_runways = F.size(runways)
    n_freq = F.coalesce(F.size("frequencies"), F.lit(0))
    n_nav = F.coalesce(F.size("navaids"), F.lit(0))
    ils = F.coalesce(F.exists(runways, lambda r: F.coalesce(r["ils"], F.lit(False))), F.lit(False))
    hard = F.coalesce(
        F.exists(
            runways,
            lambda r: F.coalesce(
                F.upper(r["surface"]).startswith("ASP") | F.upper(r["surface"]).startswith("CON"), F.lit(False)
            ),
        ),
        F.lit(False),
    )
    lit = F.coalesce(F.exists(runways, lambda r: F.coalesce(r["lighted"], F.lit(False))), F.lit(False))
    size_points = (
        F.when(F.col("size") == "large_airport", 100)
        .when(F.col("size") == "medium_airport", 50)
        .when(F.col("size") == "small_airport", 10)
        .otherwise(0)
    )
    score = (
        size_points
        + F.when(F.col("scheduled_service") == "yes", 50).otherwise(0)
        + n_runways * 10
        + F.coalesce(F.floor(longest / 1000).cast("int") * 5, F.lit(0))
        + F.when(ils, 40).otherwise(0)
        + F.when(hard, 20).otherwise(0)
        + F.when(lit, 20).otherwise(0)
        + n_freq * 2
        + n_nav * 5
    )
    return airports.filter(F.col("icao") != "\\N").select(
        "airport_id",
        "icao",
        "size",
        n_runways.cast("int").alias("runway_count"),
        longest.cast("int").alias("longest_runway_ft"),
        score.cast("int").alias("score"),
    )


def iata_to_icao(airports: DataFrame) -> DataFrame:
    """One ``(iata, icao)`` pair per IATA code, lowest ``airport_id`` winning; ``\\N`` ignored."""
    rows = airports.filter((F.col("iata") != "\\N") & (F.col("icao") != "\\N")).select(
        F.upper(F.trim("iata")).alias("iata"), F.upper(F.trim("icao")).alias("icao"), "airport_id"
    )
    return first_per_key(rows, ["iata"], [F.col("airport_id").asc()]).select("iata", "icao")


def airport_points(airports: DataFrame) -> DataFrame:
    """One coordinate pair per ICAO code (lowest ``airport_id`` when a code repeats)."""
    rows = airports.filter(F.col("icao") != "\\N").select(
        F.upper(F.trim("icao")).alias("icao"), "latitude", "longitude", "airport_id"
    )
    return first_per_key(rows, ["icao"], [F.col("airport_id").asc()]).select("icao", "latitude", "longitude")


# ---------------------------------------------------------------- aircraft types


def build_aircraft_types(types: DataFrame) -> DataFrame:
    """Decode designators into airframe, engine count and engine type, plus a category hint."""
    d = F.trim("designator")
    ok = F.coalesce(d.rlike(DESIGNATOR_PATTERN), F.lit(False))
    letter = F.regexp_extract(d, DESIGNATOR_PATTERN, 1)
    digits = F.regexp_extract(d, DESIGNATOR_PATTERN, 2)
    engine_letter = F.regexp_extract(d, DESIGNATOR_PATTERN, 3)
    airframe = F.lit(None).cast("string")
    for k, v in AIRFRAME_LETTERS.items():
        airframe = F.when(letter == k, F.lit(v)).otherwise(airframe)
    engine_type = F.lit(None).cast("string")
    for k, v in ENGINE_LETTERS.items():
        engine_type = F.when(engine_letter == k, F.lit(v)).otherwise(engine_type)
    model = F.lower(F.coalesce("model", F.lit("")))
    code = F.upper(F.coalesce("type_code", F.lit("")))
    category = (
        F.when(contains_any(model, TYPE_WORDS["military"]), "military")
        .when(contains_any(model, TYPE_WORDS["drone"]), "drone")
        .when(contains_any(model, TYPE_WORDS["glider"]), "glider")
        .when(contains_any(model, TYPE_WORDS["cargo"]) | code.rlike(FREIGHTER_CODE_PATTERN), "cargo")
        .when(contains_any(model, TYPE_WORDS["business"]), "business")
    )
    return types.select(
        "type_code",
        F.when(ok, airframe).otherwise(F.lit("unknown")).alias("airframe"),
        F.when(ok & (digits != ""), digits.cast("int")).alias("engines"),
        F.when(ok, engine_type).alias("engine_type"),
        category.alias("type_category"),
    )


def build_fleet(types: DataFrame) -> DataFrame:
    """Aircraft dimension: one row per upper-cased type code, first stored row winning.

    ``types`` must come straight from the file scan (its stored order is read
    from the file metadata).
    """
    rows = stored_order(types).select(
        F.upper("type_code").alias("type_icao"),
        F.when(F.col("type_iata").isNull() | F.col("type_iata").isin("\\N", "-"), F.lit("")).otherwise(
            F.col("type_iata")
        ).alias("type_iata"),
        F.col("model").alias("name"),
        "manufacturer",
        "family",
        "engine",
        "capacity",
        "range_km",
        "_file",
        "_row",
    ).filter(F.col("type_icao").isNotNull() & ~F.col("type_icao").isin(*PLACEHOLDER_TYPE_CODES))
    return first_per_key(rows, ["type_icao"], [F.col("_file").asc(), F.col("_row").asc()]).drop("_file", "_row")


def type_details(types: DataFrame) -> DataFrame:
    """Decoded designator and category per upper-cased type code, first stored row winning.

    ``types`` must come straight from the file scan.
    """
    rows = stored_order(types).select(
        F.upper(F.trim("type_code")).alias("type_icao"), "type_code", "model", "designator", "_file", "_row"
    ).filter(F.col("type_icao").isNotNull() & ~F.col("type_icao").isin(*PLACEHOLDER_TYPE_CODES))
    first = first_per_key(rows, ["type_icao"], [F.col("_file").asc(), F.col("_row").asc()])
    decoded = build_aircraft_types(first)
    return decoded.select(F.upper(F.trim("type_code")).alias("type_icao"), "airframe", "engines", "engine_type", "type_category")


# ---------------------------------------------------------------- operators


def build_operators(operators: DataFrame) -> DataFrame:
    """Operator lookup: placeholder codes dropped, last stored row per ICAO code, a category."""

    def clean(c: str) -> Column:
        return F.when(F.col(c).isin("\\N", "-"), F.lit("")).otherwise(F.col(c))

    rows = stored_order(operators).select(
        F.upper(F.trim("icao")).alias("icao"),
        clean("name").alias("name"),
        clean("country").alias("country"),
        clean("callsign").alias("callsign"),
        "_file",
        "_row",
    ).filter(F.col("icao").isNotNull() & ~F.col("icao").isin(*PLACEHOLDER_OPERATOR_CODES))
    last = first_per_key(rows, ["icao"], [F.col("_file").desc(), F.col("_row").desc()])
    hay = F.lower(F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("callsign", F.lit(""))))
    category = (
        F.when(contains_any(hay, OPERATOR_WORDS["military"]), "military")
        .when(contains_any(hay, OPERATOR_WORDS["cargo"]), "cargo")
        .when(contains_any(hay, OPERATOR_WORDS["government"]), "government")
        .otherwise("passenger")
    )
    return last.select("icao", "name", "country", "callsign", category.alias("category"))


# ---------------------------------------------------------------- routes


def build_routes(routes: DataFrame, airports: DataFrame, prefixes: Sequence[str] = EUROPEAN_ICAO_PREFIXES) -> DataFrame:
    """Route ends mapped to ICAO, routes touching Europe kept, great-circle km added.

    The planner decides by size how the lookups (IATA map, coordinates, European
    codes) are joined.
    """
    codes = iata_to_icao(airports)
    points = airport_points(airports)
    europe = load_airports(airports, prefixes).select(F.col("icao").alias("eu_icao")).distinct()

    r = routes.select(
        "airline",
        F.upper(F.trim("source_airport")).alias("_src"),
        F.upper(F.trim("dest_airport")).alias("_dst"),
        "stops",
        "equipment",
    )
    src_map = codes.select(F.col("iata").alias("_src"), F.col("icao").alias("_src_icao"))
    dst_map = codes.select(F.col("iata").alias("_dst"), F.col("icao").alias("_dst_icao"))
    r = r.join(src_map, "_src", "left").join(dst_map, "_dst", "left")
    r = r.withColumn("origin", F.coalesce("_src_icao", "_src")).withColumn("destination", F.coalesce("_dst_icao", "_dst"))
    eu_o = europe.select(F.col("eu_icao").alias("origin"), F.lit(True).alias("_eu_o"))
    eu_d = europe.select(F.col("eu_icao").alias("destination"), F.lit(True).alias("_eu_d"))
    r = r.join(eu_o, "origin", "left").join(eu_d, "destination", "left")
    r = r.filter(F.coalesce("_eu_o", F.lit(False)) | F.coalesce("_eu_d", F.lit(False)))
    po = points.select(F.col("icao").alias("origin"), F.col("latitude").alias("_olat"), F.col("longitude").alias("_olon"))
    pd_ = points.select(
        F.col("icao").alias("destination"), F.col("latitude").alias("_dlat"), F.col("longitude").alias("_dlon")
    )
    r = r.join(po, "origin", "left").join(pd_, "destination", "left")
    dist = round_half_up(haversine_km(F.col("_olat"), F.col("_olon"), F.col("_dlat"), F.col("_dlon")), 1)
    return r.select("airline", "origin", "destination", "stops", "equipment", dist.alias("distance_km"))


def unique_routes(built: DataFrame) -> DataFrame:
    """Routes with both ends non-empty and different, one per (airline, origin, destination)."""
    ok = (
        F.col("origin").isNotNull()
        & (F.col("origin") != "")
        & F.col("destination").isNotNull()
        & (F.col("destination") != "")
        & (F.col("origin") != F.col("destination"))
    )
    return first_per_key(
        built.filter(ok),
        ["airline", "origin", "destination"],
        [
            F.col("distance_km").desc_nulls_last(),
            F.col("stops").asc_nulls_last(),
            F.col("equipment").asc_nulls_last(),
        ],
    )


# ---------------------------------------------------------------- emissions

FUEL_DENSITY_KG_PER_L = 0.8
CO2_PER_KG_FUEL = 2.52


def emission_factors(fuel_burn: DataFrame) -> DataFrame:
    """Hourly fuel mass and CO2 per aircraft type from flat fuel burn rates."""
    kg = F.col("cruise_lph") * F.lit(FUEL_DENSITY_KG_PER_L)
    co2 = round_half_up(kg * F.lit(CO2_PER_KG_FUEL), 1)
    return fuel_burn.filter(F.col("cruise_lph").isNotNull()).select(
        "aircraft_type",
        F.col("cruise_lph").alias("fuel_burn_lph"),
        round_half_up(kg, 1).alias("fuel_burn_kg_per_hour"),
        co2.alias("co2_kg_per_hour"),
        round_half_up(co2 / 1000.0, 3).alias("co2_tonnes_per_hour"),
        F.lit(CO2_PER_KG_FUEL).alias("emission_factor"),
        F.lit(FUEL_DENSITY_KG_PER_L).alias("fuel_density"),
    )


# ---------------------------------------------------------------- tagged reference records


def tag_reference(frames: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Union reference datasets into keyed JSON records tagged with their kind.

    ``frames`` maps a kind to ``(rows, key columns)``. The record holds the
    row's non-NULL columns plus ``_kind``.
    """
    out = None
    for kind, (rows, keys) in frames.items():
        nk = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        rec = F.to_json(F.struct(*[F.col(c) for c in rows.columns], F.lit(kind).alias("_kind")))
        part = rows.select(
            F.lit(kind).alias("_kind"),
            nk.alias("natural_key"),
            F.concat(F.lit(kind + ":"), nk).alias("record_id"),
            rec.alias("record"),
        )
        out = part if out is None else out.unionByName(part)
    return out
