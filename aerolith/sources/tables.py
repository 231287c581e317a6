"""Landed feed tables and how to read them.

Each landed dataset is one Parquet table named after the dataset under a
root folder (any URI Spark can read). Schemas are declared, never inferred,
so a batch with an unexpected type fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS: dict[str, str] = {
    "airports": (
        "airport_id bigint, name string, city string, country string, iata string, icao string, "
        "latitude double, longitude double, altitude_ft bigint, utc_offset double, dst string, tz string, "
        "type string, data_source string, size string, scheduled_service string, "
        "runways array<struct<length_ft:int,surface:string,lighted:boolean,ils:boolean>>, "
        "frequencies array<struct<kind:string,mhz:double>>, "
        "navaids array<struct<ident:string,kind:string>>, "
        "station struct<icao:string,elevation_m:double>"
    ),
    "aircraft_types": (
        "type_code string, type_iata string, manufacturer string, model string, designator string, "
        "wake string, engine string, family string, capacity int, range_km int"
    ),
    "operators": "icao string, name string, callsign string, country string, active string",
    "fuel_burn": "aircraft_type string, cruise_lph double, taxi_kgph double, flow array<array<array<double>>>",
    "routes": (
        "airline string, airline_id string, source_airport string, source_airport_id string, "
        "dest_airport string, dest_airport_id string, codeshare string, stops int, equipment string"
    ),
    "passenger_counts": "period string, airport_icao string, passengers bigint, source string, fetched_at timestamp",
    "positions": (
        "icao24 string, callsign string, registration string, aircraft_type string, category string, "
        "latitude double, longitude double, altitude double, velocity double, heading double, "
        "vertical_rate double, on_ground boolean, squawk string, emergency string, source string, "
        "collected_at string, received_at timestamp"
    ),
    "flight_reports": (
        "flight_id string, callsign string, airline_icao string, airline_name string, departure_icao string, "
        "arrival_icao string, scheduled_departure string, scheduled_arrival string, actual_departure string, "
        "actual_arrival string, status string, delay_minutes bigint, cancelled boolean, source string, "
        "collected_at string, ingestion_date string"
    ),
    "weather_reports": (
        "station_icao string, kind string, observed_at string, temperature_c double, dewpoint_c double, "
        "humidity_pct bigint, wind_speed_ms double, wind_direction bigint, visibility_m string, "
        "pressure_hpa double, condition string, flight_category string, precipitation_mm double, "
        "weather_code bigint, is_forecast boolean, valid_from string, valid_to string, raw_text string, "
        "collected_at string"
    ),
    "notams": (
        "location string, id string, notamId string, number string, text string, message string, "
        "qualification string, validFrom string, validTo string, startDate string, endDate string, "
        "collected_at string"
    ),
    "payloads": (
        "payload_id bigint, provider string, request string, status_code int, collected_at timestamp, payload string"
    ),
    "bus_messages": (
        "message_id bigint, topic string, partition int, offset bigint, key string, value string, published_at timestamp"
    ),
}
RAW_SCHEMAS["reference_messages"] = RAW_SCHEMAS["bus_messages"]

TABLE_NAMES = tuple(RAW_SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: every time in the lake is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
