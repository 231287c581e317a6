"""Marts: grouped summaries over reconciled, staged and silver flights.

Rounding is half away from zero (``round_half_up``). Ranks follow an
aggregation, so their unpartitioned windows only ever see one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.columns import rate, round_half_up

ON_TIME = 15


def _cancelled() -> F.Column:
    return F.count_if(F.col("status") == "cancelled")


def airport_metrics(reconciled: DataFrame) -> DataFrame:
    """Per departure airport: volume, delay, punctuality, cancellations, duration."""
    return (
        reconciled.filter(F.col("departure_icao").isNotNull())
        .groupBy(
            F.col("departure_icao").alias("airport_icao"),
            F.col("departure_airport_name").alias("airport_name"),
            F.col("departure_country").alias("country"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_flights"),
            round_half_up(F.avg("delay_minutes"), 2).alias("avg_delay_minutes"),
            F.max("delay_minutes").cast("double").alias("max_delay_minutes"),
            round_half_up(rate(F.col("is_on_time")), 4).alias("on_time_rate"),
            _cancelled().alias("cancelled_flights"),
            round_half_up(F.avg("flight_duration_minutes"), 1).alias("avg_flight_duration_min"),
        )
    )


def airline_rankings(reconciled: DataFrame) -> DataFrame:
    """Airlines ranked by average delay, with the gap to the previous rank."""
    agg = (
        reconciled.filter(F.col("airline_icao").isNotNull())
        .groupBy("airline_icao", "airline_name")
        .agg(
            F.count(F.lit(1)).alias("total_flights"),
            round_half_up(F.avg("delay_minutes"), 2).alias("avg_delay_minutes"),
            round_half_up(rate(F.col("is_on_time")), 4).alias("on_time_rate"),
            _cancelled().alias("cancelled_flights"),
            F.count_distinct("departure_icao").alias("unique_departure_airports"),
            F.count_distinct("arrival_icao").alias("unique_arrival_airports"),
        )
    )
    w = Window.orderBy(
        F.col("avg_delay_minutes").asc_nulls_last(),
        F.col("airline_icao").asc_nulls_last(),
        F.col("airline_name").asc_nulls_last(),
    )
    prev = F.lag("avg_delay_minutes").over(w)
    return agg.select(
        "*",
        F.row_number().over(w).alias("rank"),
        round_half_up(F.col("avg_delay_minutes") - prev, 2).alias("delay_gap_from_previous"),
    )


def delay_analysis(delays: DataFrame) -> DataFrame:
    """Departed flights' delays by status."""
    return delays.groupBy("status").agg(
        F.count(F.lit(1)).alias("flight_count"),
        round_half_up(F.avg("delay_minutes"), 2).alias("avg_delay_minutes"),
        F.min("delay_minutes").cast("double").alias("min_delay_minutes"),
        F.max("delay_minutes").cast("double").alias("max_delay_minutes"),
    )


def weather_impact(joined_hour: DataFrame) -> DataFrame:
    """Arrival weather condition against delay, one row per observation match."""
    d = F.col("delay_minutes")
    return (
        joined_hour.filter(F.col("condition").isNotNull())
        .groupBy(F.col("condition").alias("weather_condition"))
        .agg(
            F.count("flight_id").alias("flight_count"),
            round_half_up(F.avg(d), 2).alias("avg_delay_minutes"),
            round_half_up(F.avg("temperature_c"), 1).alias("avg_temperature_c"),
            round_half_up(F.avg("wind_speed_ms"), 1).alias("avg_wind_speed_ms"),
            round_half_up(F.avg(F.when(d > ON_TIME, 1.0).otherwise(0.0)), 4).alias("delay_rate"),
        )
    )


def seasonal_trends(reconciled: DataFrame) -> DataFrame:
    """Traffic and punctuality by departure date and hour."""
    return (
        reconciled.filter(F.col("flight_date").isNotNull())
        .groupBy("flight_date", F.col("departure_hour").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("flight_count"),
            round_half_up(F.avg("delay_minutes"), 2).alias("avg_delay_minutes"),
            round_half_up(rate(F.col("is_on_time")), 4).alias("on_time_rate"),
            _cancelled().alias("cancelled_flights"),
        )
    )


def route_performance(routes: DataFrame, staged: DataFrame) -> DataFrame:
    """Listed routes matched to staged flights by both ends.

    Flights are aggregated per airport pair before the join, so the join moves
    one row per pair instead of one per flight; a flight still counts once per
    airline listing its route.
    """
    d = F.col("delay_minutes")
    per_pair = staged.groupBy(
        F.col("departure_icao").alias("origin"), F.col("arrival_icao").alias("destination")
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(d).alias("_dsum"),
        F.count(d).alias("_dn"),
        F.sum(F.when(d <= ON_TIME, 1.0).when(d > ON_TIME, 0.0)).alias("_otsum"),
    )
    j = routes.select("origin", "destination", "airline", "distance_km").join(per_pair, ["origin", "destination"])
    return j.groupBy("origin", "destination", "airline").agg(
        F.sum("_n").alias("total_flights"),
        round_half_up(F.try_divide(F.sum("_dsum"), F.sum("_dn")), 2).alias("avg_delay_minutes"),
        round_half_up(F.try_divide(F.sum("_otsum"), F.sum("_dn")), 4).alias("on_time_rate"),
        F.try_divide(
            F.sum(F.col("distance_km") * F.col("_n")), F.sum(F.when(F.col("distance_km").isNotNull(), F.col("_n")))
        ).alias("avg_distance_km"),
    )


def sector_analysis(staged: DataFrame) -> DataFrame:
    """Daily departures per airport; unknown delays count as late."""
    d = F.col("delay_minutes")
    return (
        staged.filter(F.col("scheduled_departure").isNotNull())
        .groupBy(F.col("departure_icao").alias("sector_code"), F.to_date("scheduled_departure").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("flight_count"),
            round_half_up(F.avg(d), 2).alias("avg_delay_minutes"),
            round_half_up(F.avg(F.when(d <= ON_TIME, 1.0).otherwise(0.0)), 4).alias("on_time_rate"),
        )
    )


def aircraft_class_mix(positions: DataFrame) -> DataFrame:
    """Live fleet mix by aircraft class."""
    return (
        positions.withColumn("aircraft_class", F.coalesce("aircraft_class", F.lit("other")))
        .groupBy("aircraft_class")
        .agg(
            F.count(F.lit(1)).alias("aircraft"),
            F.round(F.avg("altitude"), 0).alias("avg_altitude_ft"),
            F.round(F.avg("velocity"), 0).alias("avg_ground_speed_kt"),
            round_half_up(F.sum("co2_kg_per_hour"), 1).alias("total_co2_kg_per_hour"),
            round_half_up(F.avg("co2_kg_per_hour"), 1).alias("avg_co2_kg_per_hour"),
            F.count_if(F.col("is_cargo")).alias("cargo_aircraft"),
            F.count_if(F.col("is_military")).alias("military_aircraft"),
        )
    )


def aircraft_utilization(fleet: DataFrame, routes: DataFrame, factors: DataFrame) -> DataFrame:
    """Per type: routes flown with exactly that equipment, their distance, CO2 and fuel rates."""
    per_type = routes.groupBy(F.col("equipment").alias("type_icao")).agg(
        F.count(F.lit(1)).alias("routes_served"),
        round_half_up(F.avg("distance_km"), 1).alias("avg_route_distance_km"),
    )
    f = factors.select(
        F.col("aircraft_type").alias("type_icao"),
        "co2_kg_per_hour",
        F.col("fuel_burn_lph").alias("fuel_burn_liters_per_hour"),
    )
    f = f.groupBy("type_icao").agg(
        F.max("co2_kg_per_hour").alias("co2_kg_per_hour"),
        F.max("fuel_burn_liters_per_hour").alias("fuel_burn_liters_per_hour"),
    )
    return fleet.join(per_type, "type_icao", "left").join(f, "type_icao", "left").select(
        "type_icao",
        "manufacturer",
        "family",
        "engine",
        "capacity",
        "range_km",
        F.coalesce("routes_served", F.lit(0)).cast("bigint").alias("routes_served"),
        "avg_route_distance_km",
        "co2_kg_per_hour",
        "fuel_burn_liters_per_hour",
    )


def official_rows(passenger_counts: DataFrame) -> DataFrame:
    """One passenger count per (period, airport), the latest fetch winning."""
    from aerolith.functions.frames import first_per_key

    return first_per_key(
        passenger_counts,
        ["period", "airport_icao"],
        [F.col("fetched_at").desc_nulls_last(), F.col("passengers").desc_nulls_last(), F.col("source").desc_nulls_last()],
    )


def airport_official_traffic(passenger_counts: DataFrame, dim_airport: DataFrame, months: int = 12) -> DataFrame:
    """Per airport: latest month, trailing and year-to-date passengers, months reported, rank.

    The trailing window is inclusive, so "12 months" spans 13 periods. The
    newest month overall is a scalar subquery, not a cross join.
    """
    off = official_rows(passenger_counts).withColumn(
        "period_start", F.to_date(F.concat(F.col("period"), F.lit("-01")))
    )
    latest = off.agg(F.max("period_start")).scalar()
    p = F.col("passengers")
    agg = off.groupBy("airport_icao").agg(
        F.max("period_start").alias("latest_month"),
        F.sum(F.when(F.col("period_start") >= F.add_months(latest, -months), p)).alias("passengers_12m"),
        F.sum(F.when(F.col("period_start") >= F.trunc(latest, "year"), p)).alias("passengers_ytd"),
        F.count_distinct("period").alias("months_reported"),
    ).filter(F.col("passengers_12m").isNotNull())
    names = dim_airport.select("airport_icao", F.col("name").alias("airport_name"), F.col("iso_country").alias("country"))
    w = Window.orderBy(F.col("passengers_12m").desc(), F.col("airport_icao").asc())
    return agg.join(names, "airport_icao", "left").select(
        "airport_icao",
        "airport_name",
        "country",
        "latest_month",
        "passengers_12m",
        "passengers_ytd",
        "months_reported",
        F.row_number().over(w).alias("official_rank"),
    )


def notam_summary(notams: DataFrame) -> DataFrame:
    """Notices per location and type."""
    return notams.groupBy("icao_location", "notam_type").agg(
        F.count(F.lit(1)).alias("notam_count"),
        F.max("collected_at").alias("latest_notam"),
        F.min("valid_from").alias("earliest_valid_from"),
        F.max("valid_to").alias("latest_valid_to"),
    )


def top_notam_locations(notams: DataFrame, k: int = 50) -> DataFrame:
    """Side output: the ``k`` locations with most notices, ties by location."""
    return (
        notams.groupBy("icao_location")
        .agg(F.count(F.lit(1)).alias("notam_count"))
        .orderBy(F.col("notam_count").desc(), F.col("icao_location").asc())
        .limit(k)
    )


def emissions_analysis(factors: DataFrame) -> DataFrame:
    """Per-type fuel and CO2 rates, highest emitter first."""
    return factors.select(
        "aircraft_type",
        F.col("fuel_burn_lph").alias("fuel_burn_liters_per_hour"),
        "fuel_burn_kg_per_hour",
        "co2_kg_per_hour",
        "co2_tonnes_per_hour",
        F.col("emission_factor").alias("emission_factor_kg_per_kg_fuel"),
    ).orderBy(F.col("co2_kg_per_hour").desc_nulls_last(), F.col("aircraft_type").asc())


def fuel_price_series(fuel: DataFrame) -> DataFrame:
    """Jet fuel price per date and region, newest first."""
    from aerolith.functions.frames import first_per_key

    rows = fuel.filter(F.col("date").isNotNull() & F.col("price_per_litre").isNotNull() & F.col("region").isNotNull())
    one = first_per_key(rows, ["date", "region"], [F.col("published_at").desc_nulls_last(), F.col("message_id").desc()])
    return one.select("date", "region", "price_per_litre", "currency").orderBy(F.col("date").desc(), F.col("region").asc())


# ---------------------------------------------------------------- portable marts over silver flights


def _operated(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("status").isNotNull() & (F.col("status") != "cancelled"))


def operated_airport_metrics(silver: DataFrame) -> DataFrame:
    """Operated flights per departure airport, no reconciliation, NULL airport kept."""
    d = F.col("delay_minutes")
    return (
        _operated(silver)
        .groupBy(F.col("departure_icao").alias("airport_icao"))
        .agg(
            F.count(F.lit(1)).alias("total_flights"),
            round_half_up(F.avg(d), 2).alias("avg_delay_minutes"),
            F.max(d).cast("double").alias("max_delay_minutes"),
            round_half_up(F.avg(F.when(d <= ON_TIME, 1.0).otherwise(0.0)), 4).alias("on_time_rate"),
        )
    )


def operated_airline_rankings(silver: DataFrame) -> DataFrame:
    """Operated flights per airline, ranked by average delay; every rank distinct."""
    d = F.col("delay_minutes")
    agg = (
        _operated(silver)
        .groupBy("airline_icao")
        .agg(
            F.min_by(
                "airline_name",
                F.struct(F.coalesce("collected_at", F.lit("9999-12-31").cast("timestamp")), F.col("flight_id")),
            ).alias("_name_first"),
            F.count(F.lit(1)).alias("total_flights"),
            round_half_up(F.avg(d), 2).alias("avg_delay_minutes"),
            round_half_up(F.avg(F.when(d <= ON_TIME, 1.0).otherwise(0.0)), 4).alias("on_time_rate"),
        )
    )
    w = Window.orderBy(F.col("avg_delay_minutes").asc_nulls_last(), F.col("airline_icao").asc_nulls_last())
    return agg.select(
        "airline_icao",
        F.col("_name_first").alias("airline_name"),
        "total_flights",
        "avg_delay_minutes",
        "on_time_rate",
        F.row_number().over(w).alias("rank"),
    )


def status_mix(silver: DataFrame) -> DataFrame:
    """Count and delay statistics by status over all flights."""
    d = F.col("delay_minutes")
    return silver.groupBy("status").agg(
        F.count(F.lit(1)).alias("flight_count"),
        round_half_up(F.avg(d), 2).alias("avg_delay_minutes"),
        F.min(d).cast("double").alias("min_delay_minutes"),
        F.max(d).cast("double").alias("max_delay_minutes"),
    )


def weather_impact_asof(joined_asof: DataFrame) -> DataFrame:
    """Operated flights by the arrival weather last observed before arrival."""
    return (
        _operated(joined_asof)
        .groupBy(F.col("condition").alias("weather_condition"))
        .agg(
            F.count(F.lit(1)).alias("flight_count"),
            round_half_up(F.avg("delay_minutes"), 2).alias("avg_delay_minutes"),
            round_half_up(F.avg("temperature_c"), 1).alias("avg_temperature_c"),
            round_half_up(F.avg("wind_speed_ms"), 1).alias("avg_wind_speed_ms"),
        )
    )


def scheduled_trends(silver: DataFrame) -> DataFrame:
    """Flights by scheduled departure date and hour, cancelled included."""
    t = F.col("scheduled_departure")
    return silver.groupBy(
        F.date_format(t, "yyyy-MM-dd").alias("flight_date"), F.hour(t).alias("hour_of_day")
    ).agg(
        F.count(F.lit(1)).alias("flight_count"),
        round_half_up(F.avg("delay_minutes"), 2).alias("avg_delay_minutes"),
    )
