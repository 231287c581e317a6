"""Warehouse star schema: facts, dimensions and the staged views the marts read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.functions.columns import utc_day_text
from aerolith.functions.frames import first_per_key
from aerolith.operators.silver import canonical_status

# Status values the marts understand; anything else is staged as NULL.
KNOWN_STATUSES = ("landed", "scheduled", "cancelled", "diverted", "active", "en-route")

# Tracking providers cannot know a schedule delay.
SOURCES_WITHOUT_DELAY = ("opensky",)

FACT_FLIGHTS_SCHEMA = (
    "flight_id string, callsign string, airline_icao string, airline_name string, departure_icao string, "
    "arrival_icao string, scheduled_departure timestamp, scheduled_arrival timestamp, actual_departure timestamp, "
    "actual_arrival timestamp, status string, delay_minutes double, cancelled boolean, source string, "
    "ingestion_date string, collected_at timestamp"
)


def fact_flights(silver: DataFrame) -> DataFrame:
    """Flight fact: canonical status, no delay for tracking sources, ingestion day filled."""
    return silver.select(
        "flight_id",
        "callsign",
        "airline_icao",
        "airline_name",
        "departure_icao",
        "arrival_icao",
        "scheduled_departure",
        "scheduled_arrival",
        "actual_departure",
        "actual_arrival",
        canonical_status("status").alias("status"),
        F.when(F.col("source").isin(*SOURCES_WITHOUT_DELAY), F.lit(None).cast("double"))
        .otherwise(F.col("delay_minutes").cast("double"))
        .alias("delay_minutes"),
        F.coalesce("cancelled", F.lit(False)).alias("cancelled"),
        "source",
        F.coalesce("ingestion_date", utc_day_text("collected_at")).alias("ingestion_date"),
        "collected_at",
    )


def dim_airline(silver: DataFrame) -> DataFrame:
    """One row per airline code seen in flights, with the greatest known name."""
    return (
        silver.filter(F.col("airline_icao").isNotNull())
        .groupBy("airline_icao")
        .agg(F.max("airline_name").alias("airline_name"))
    )


def dim_date(start: str, end: str, spark) -> DataFrame:
    """Inclusive calendar with ISO day of week (Monday 1 … Sunday 7)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 day"))).alias("date")
    )
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        (F.weekday("date") + 1).alias("day_of_week"),
        F.quarter("date").alias("quarter"),
        (F.weekday("date") >= 5).alias("is_weekend"),
        F.date_format("date", "MMMM").alias("month_name"),
    )


def dim_airport_batch(silver_airports: DataFrame) -> DataFrame:
    """Silver airports shaped as airport-dimension rows."""
    return silver_airports.select(
        F.col("ident").alias("airport_icao"),
        "name",
        "type",
        "latitude_deg",
        "longitude_deg",
        "elevation_ft",
        "iso_country",
        "municipality",
        "iata_code",
    )


def upsert_dimension(existing: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Type-1 upsert: every batch row, plus existing rows whose key the batch lacks.

    Idempotent: applying the same batch twice gives the same table.
    """
    if existing is None:
        return batch
    kept = existing.join(batch.select(*keys).distinct(), keys, "left_anti")
    return batch.unionByName(kept.select(*batch.columns))


def stage_flights(fact: DataFrame) -> DataFrame:
    """Flights staged for the marts (not de-duplicated across providers)."""
    s = canonical_status("status")
    prefix = F.substring(F.upper(F.trim("callsign")), 1, 3)
    return fact.filter(F.col("flight_id").isNotNull()).select(
        "flight_id",
        "callsign",
        F.trim("callsign").alias("callsign_clean"),
        F.coalesce(F.col("airline_icao"), F.when(prefix != "", prefix)).alias("airline_icao"),
        "departure_icao",
        "arrival_icao",
        "scheduled_departure",
        "scheduled_arrival",
        "actual_departure",
        "actual_arrival",
        F.when(s.isin(*KNOWN_STATUSES), s).alias("status"),
        F.col("delay_minutes").cast("double").alias("delay_minutes"),
        F.coalesce("cancelled", F.lit(False)).alias("cancelled"),
        F.col("source").alias("data_source"),
        F.coalesce("ingestion_date", utc_day_text("collected_at")).alias("ingestion_date"),
        "collected_at",
    )


def fact_positions_recent(enriched_valid: DataFrame, hours: float = 1.0, cap: int = 5000) -> DataFrame:
    """Latest fix per airframe within ``hours`` of the newest fix; the newest ``cap`` airframes.

    The cutoff is a scalar subquery computed once; the cap is a top-k
    (``TakeOrderedAndProject``), not a global sort.
    """
    newest = enriched_valid.agg(F.max("collected_at")).scalar()
    recent = enriched_valid.filter(
        F.col("collected_at") >= newest - F.make_dt_interval(secs=F.lit(float(hours * 3600)))
    )
    latest = first_per_key(
        recent,
        ["icao24"],
        [F.col("collected_at").desc_nulls_last(), F.col("received_at").desc_nulls_last(), F.col("collected_text").desc_nulls_last()],
    )
    return latest.orderBy(F.col("collected_at").desc_nulls_last(), F.col("icao24").asc()).limit(cap)


def stage_positions(fact: DataFrame) -> DataFrame:
    """Position fact with defaults so marts never see NULL categories."""
    return fact.filter(F.col("icao24").isNotNull()).select(
        "icao24",
        F.when(F.col("aircraft_type").isNull() | (F.col("aircraft_type") == ""), F.lit("unknown"))
        .otherwise(F.col("aircraft_type"))
        .alias("aircraft_type"),
        F.coalesce("aircraft_class", F.lit("other")).alias("aircraft_class"),
        F.coalesce("is_cargo", F.lit(False)).alias("is_cargo"),
        F.coalesce("is_military", F.lit(False)).alias("is_military"),
        F.coalesce("on_ground", F.lit(False)).alias("on_ground"),
        "co2_kg_per_hour",
        F.coalesce("co2_estimated", F.lit(True)).alias("co2_estimated"),
        "collected_at",
    )


def stage_weather(silver: DataFrame) -> DataFrame:
    """Observations with visibility in kilometres and the day they were collected."""
    return silver.select(
        "station_icao",
        "timestamp",
        "temperature_c",
        "wind_speed_ms",
        (F.col("visibility_m") / 1000.0).alias("visibility_km"),
        "humidity_pct",
        "pressure_hpa",
        "condition",
        F.to_date("collected_at").alias("ingestion_date"),
    )


def stage_passengers(official: DataFrame) -> DataFrame:
    """Monthly passenger counts of known airports, dated by the first day of their month."""
    month = F.try_to_date(F.concat("period", F.lit("-01")), "yyyy-MM-dd")
    return official.filter(F.col("airport_icao").isNotNull() & month.isNotNull()).withColumn("month_start", month)


def stage_keyed(table: DataFrame, *keys: str) -> DataFrame:
    """The rows of a dimension or fact whose keys are all known."""
    return table.dropna("any", subset=list(keys))
