"""Flight enrichment: airport and airline details, reconciliation, delays, emissions, weather joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.columns import haversine_km, minutes_between, non_empty
from aerolith.functions.frames import first_per_key
from aerolith.operators.reference import CO2_PER_KG_FUEL, FUEL_DENSITY_KG_PER_L

# Flat fuel burn per kilometre used for flight-level CO2 estimates.
FUEL_LITRES_PER_KM = 25.0
ON_TIME_MINUTES = 15


def flight_details(staged: DataFrame, dim_airport: DataFrame, airlines: DataFrame) -> DataFrame:
    """Staged flights with both airports, airline name, duration, punctuality and date parts.

    Both lookups are checked for size and broadcast, so the flights are never
    shuffled for this step.
    """
    ap = dim_airport.select("airport_icao", "name", "iso_country")
    dep = ap.select(
        F.col("airport_icao").alias("departure_icao"),
        F.col("name").alias("departure_airport_name"),
        F.col("iso_country").alias("departure_country"),
    )
    arr = ap.select(
        F.col("airport_icao").alias("arrival_icao"),
        F.col("name").alias("arrival_airport_name"),
        F.col("iso_country").alias("arrival_country"),
    )
    al = airlines.select("airline_icao", "airline_name")
    j = staged.join(dep, "departure_icao", "left").join(arr, "arrival_icao", "left").join(al, "airline_icao", "left")
    delay = F.col("delay_minutes")
    late = minutes_between("actual_arrival", "scheduled_arrival")
    ref = F.coalesce("scheduled_departure", "actual_departure")
    return j.select(
        "flight_id",
        "callsign",
        "airline_icao",
        "airline_name",
        "departure_icao",
        "departure_airport_name",
        "departure_country",
        "arrival_icao",
        "arrival_airport_name",
        "arrival_country",
        "status",
        delay.alias("delay_minutes"),
        F.when(late.isNotNull(), F.greatest(F.lit(0.0), late)).otherwise(delay).alias("effective_delay_minutes"),
        (delay > ON_TIME_MINUTES).alias("is_delayed"),
        (delay <= ON_TIME_MINUTES).alias("is_on_time"),
        minutes_between("actual_arrival", "actual_departure").alias("flight_duration_minutes"),
        "actual_arrival",
        "data_source",
        F.to_date(ref).alias("flight_date"),
        F.hour(ref).alias("departure_hour"),
        (F.dayofweek(ref) - 1).alias("departure_day_of_week"),
        "scheduled_departure",
        "scheduled_arrival",
        "actual_departure",
        "cancelled",
    )


def reconcile_flights(details: DataFrame) -> DataFrame:
    """One row per real flight across providers.

    Key: callsign (else id) | date (else id) | departure (else arrival). The
    schedule provider wins, then a known delay, then the latest arrival, then
    the smallest id. The partial WindowGroupLimit keeps hot keys map-side.
    """
    cs = F.upper(F.trim("callsign"))
    key = F.concat(
        F.when(non_empty(cs), cs).otherwise(F.col("flight_id")),
        F.lit("|"),
        F.coalesce(F.date_format("flight_date", "yyyy-MM-dd"), F.col("flight_id")),
        F.lit("|"),
        F.coalesce("departure_icao", "arrival_icao", F.lit("")),
    )
    keyed = details.withColumn("flight_key", key)
    return first_per_key(
        keyed,
        ["flight_key"],
        [
            (F.col("data_source") == "airlabs").desc_nulls_last(),
            F.col("delay_minutes").isNull().asc(),
            F.col("actual_arrival").desc_nulls_last(),
            F.col("flight_id").asc(),
        ],
    )


def flight_delays(staged: DataFrame) -> DataFrame:
    """Departed flights with a delay category and departure and arrival slips in minutes."""
    d = F.col("delay_minutes")
    category = (
        F.when(F.col("status") == "cancelled", "cancelled")
        .when(d.isNull(), "unknown")
        .when(d <= 0, "early_or_on_time")
        .when(d <= 15, "minor_delay")
        .when(d <= 60, "moderate_delay")
        .when(d <= 180, "significant_delay")
        .otherwise("severe_delay")
    )
    return staged.filter(F.col("actual_departure").isNotNull()).select(
        "flight_id",
        "departure_icao",
        "arrival_icao",
        "airline_icao",
        "status",
        d.alias("delay_minutes"),
        category.alias("delay_category"),
        minutes_between("actual_departure", "scheduled_departure").alias("departure_delay_min"),
        minutes_between("actual_arrival", "scheduled_arrival").alias("arrival_delay_min"),
    )


def flight_emissions(staged: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Great-circle distance between the two airports and CO2 from a flat burn per km."""
    ap = dim_airport.select("airport_icao", "latitude_deg", "longitude_deg")
    dep = ap.select(F.col("airport_icao").alias("departure_icao"), F.col("latitude_deg").alias("_dlat"), F.col("longitude_deg").alias("_dlon"))
    arr = ap.select(F.col("airport_icao").alias("arrival_icao"), F.col("latitude_deg").alias("_alat"), F.col("longitude_deg").alias("_alon"))
    j = staged.join(dep, "departure_icao", "left").join(arr, "arrival_icao", "left")
    km = haversine_km(F.col("_dlat"), F.col("_dlon"), F.col("_alat"), F.col("_alon"))
    return j.select(
        "flight_id",
        "departure_icao",
        "arrival_icao",
        "airline_icao",
        km.alias("estimated_distance_km"),
        (km * F.lit(FUEL_LITRES_PER_KM) * F.lit(FUEL_DENSITY_KG_PER_L) * F.lit(CO2_PER_KG_FUEL)).alias("estimated_co2_kg"),
    )


def join_weather_hour(staged: DataFrame, weather: DataFrame) -> DataFrame:
    """Every arrival-airport observation in the clock hour of the scheduled arrival.

    An equi-join on (station, hour): a flight matching k observations gives k
    rows; one with none keeps a single row of NULL weather.
    """
    f = staged.withColumn("_hour", F.date_trunc("hour", "scheduled_arrival"))
    w = weather.select(
        F.col("station_icao").alias("_station"),
        F.date_trunc("hour", "timestamp").alias("_whour"),
        F.col("timestamp").alias("weather_timestamp"),
        "condition",
        "temperature_c",
        "wind_speed_ms",
        (F.col("visibility_m") / 1000.0).alias("visibility_km"),
    )
    j = f.join(w, (f["arrival_icao"] == w["_station"]) & (f["_hour"] == w["_whour"]), "left")
    return j.select(
        "flight_id",
        "arrival_icao",
        "scheduled_arrival",
        "status",
        "delay_minutes",
        (F.col("delay_minutes") > ON_TIME_MINUTES).alias("is_delayed"),
        "weather_timestamp",
        "condition",
        "temperature_c",
        "wind_speed_ms",
        "visibility_km",
    )


def join_weather_asof(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Backward as-of join: the latest arrival-airport observation at or before arrival.

    Flights and observations are unioned and ordered per (station, UTC day),
    observations first on equal times, and the whole observation struct is
    carried forward, so fields of different observations never mix. Partitioning
    by day keeps a busy hub's history split across tasks; each day is seeded
    with the last observation of the station's previous observed day, found by
    a small per-(station, day) aggregate.
    """
    obs = weather.select(
        F.col("station_icao").alias("_station"),
        F.col("timestamp").alias("_t"),
        F.struct(
            F.col("timestamp").alias("weather_timestamp"),
            "condition",
            "temperature_c",
            "wind_speed_ms",
            "visibility_m",
        ).alias("_obs"),
    ).filter(F.col("_station").isNotNull() & F.col("_t").isNotNull())
    obs = obs.withColumn("_day", F.to_date("_t"))
    # Last observation of each (station, day); a window over the small
    # station-day table then gives each day the latest observation of any earlier day.
    daily_last = obs.groupBy("_station", "_day").agg(F.max_by("_obs", "_t").alias("_last"))
    w_days = Window.partitionBy("_station").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    f = flights.withColumn("arrival_time", F.coalesce("actual_arrival", "scheduled_arrival"))
    fk = f.filter(F.col("arrival_time").isNotNull() & F.col("arrival_icao").isNotNull()).select(
        "flight_id",
        F.col("arrival_icao").alias("_station"),
        F.col("arrival_time").alias("_t"),
        F.to_date("arrival_time").alias("_day"),
    )
    # Flights on a day without observations take the carry-in of that day:
    # the latest observation of any earlier day.
    days = fk.select("_station", "_day").distinct()
    all_days = daily_last.select("_station", "_day", "_last").unionByName(
        days.join(daily_last.select("_station", "_day"), ["_station", "_day"], "left_anti").withColumn(
            "_last", F.lit(None).cast(daily_last.schema["_last"].dataType)
        )
    )
    seeds = all_days.select(
        "_station", "_day", F.last("_last", ignorenulls=True).over(w_days).alias("_carry")
    )
    events = (
        obs.select("_station", "_day", "_t", F.lit(0).alias("_side"), F.lit(None).cast("string").alias("flight_id"), "_obs")
        .unionByName(
            fk.select("_station", "_day", "_t", F.lit(1).alias("_side"), "flight_id", F.lit(None).cast(obs.schema["_obs"].dataType).alias("_obs"))
        )
    )
    w = Window.partitionBy("_station", "_day").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    matched = (
        events.withColumn("_seen", F.last("_obs", ignorenulls=True).over(w))
        .filter(F.col("_side") == 1)
        .join(seeds, ["_station", "_day"], "left")
        .select("flight_id", F.coalesce("_seen", "_carry").alias("_m"))
    )
    out = f.join(matched, "flight_id", "left")
    return out.select(
        "flight_id",
        "arrival_icao",
        "arrival_time",
        "status",
        "delay_minutes",
        F.col("_m.weather_timestamp").alias("weather_timestamp"),
        F.col("_m.condition").alias("condition"),
        F.col("_m.temperature_c").alias("temperature_c"),
        F.col("_m.wind_speed_ms").alias("wind_speed_ms"),
        F.col("_m.visibility_m").alias("visibility_m"),
    )
