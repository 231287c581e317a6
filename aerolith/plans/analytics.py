"""Analytical queries and top-k reports over flights, routes, passengers and weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.functions.columns import parse_time, round_half_up

ON_TIME = 15


# ---------------------------------------------------------------- curated flights


def curate_flights(raw: DataFrame) -> DataFrame:
    """Trimmed text, parsed times, a partition date and the newest row per business key.

    Text columns whose name mentions a time, date or ``_at`` (other than
    ``ingestion_date``) and the four schedule and actual times parse to UTC.
    The business key is (flight_id, departure_icao, arrival_icao) with NULLs
    equal; the latest collection wins, then the greatest status.
    """
    from aerolith.operators.silver import FLIGHT_TIMES

    string_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    timed = {c for c in string_cols if c != "ingestion_date" and any(k in c for k in ("time", "date", "_at"))}
    timed |= set(FLIGHT_TIMES) & set(string_cols)
    cols = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        if f.name in string_cols:
            c = F.when(F.trim(c) != "", F.trim(c))
            if f.name in timed:
                c = parse_time(c)
        cols.append(c.alias(f.name))
    cleaned = raw.select(*cols).dropna(how="all")
    day = F.to_date(F.coalesce("scheduled_departure", "actual_departure", "collected_at"))
    cleaned = cleaned.withColumn("date", day)
    w = Window.partitionBy("flight_id", "departure_icao", "arrival_icao").orderBy(
        F.col("collected_at").desc_nulls_last(), F.col("status").desc_nulls_last()
    )
    kept = cleaned.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    return kept.select(
        "flight_id",
        "callsign",
        "airline_icao",
        "departure_icao",
        "arrival_icao",
        "scheduled_departure",
        "scheduled_arrival",
        "actual_departure",
        "actual_arrival",
        "status",
        "delay_minutes",
        "cancelled",
        "source",
        "collected_at",
        "date",
    )


def daily_traffic(curated: DataFrame, days: int = 30) -> DataFrame:
    """Daily flights and known-delay punctuality for the latest ``days`` dates."""
    d = F.col("delay_minutes")
    known = F.count(d)
    agg = (
        curated.filter(F.col("date").isNotNull())
        .groupBy(F.col("date").alias("flight_date"))
        .agg(
            F.count(F.lit(1)).alias("total_flights"),
            round_half_up(F.avg(d), 2).alias("avg_delay_minutes"),
            known.alias("known_delay_flights"),
            round_half_up(F.try_divide(F.count_if(d <= ON_TIME).cast("double"), known), 4).alias("on_time_rate"),
        )
    )
    return agg.orderBy(F.col("flight_date").desc()).limit(days)


def busiest_airports(curated: DataFrame, k: int = 20) -> DataFrame:
    """Airports with most movements, departures and arrivals counted together."""
    moves = curated.select(F.explode(F.array("departure_icao", "arrival_icao")).alias("airport_icao")).filter(
        F.col("airport_icao").isNotNull()
    )
    return (
        moves.groupBy("airport_icao")
        .agg(F.count(F.lit(1)).alias("movements"))
        .orderBy(F.col("movements").desc(), F.col("airport_icao").asc())
        .limit(k)
    )


def worst_airports(curated: DataFrame, min_flights: int = 20, k: int = 20) -> DataFrame:
    """Highest average known delay among departure airports with enough flights."""
    d = F.col("delay_minutes")
    agg = curated.groupBy(F.col("departure_icao").alias("airport_icao")).agg(
        F.count(F.lit(1)).alias("flights"),
        round_half_up(F.avg(d), 2).alias("avg_delay_minutes"),
        F.count(d).alias("flights_with_known_delay"),
    )
    return (
        agg.filter(F.col("flights") >= min_flights)
        .orderBy(F.col("avg_delay_minutes").desc_nulls_last(), F.col("airport_icao").asc_nulls_last())
        .limit(k)
    )


def departure_weather_impact(curated: DataFrame, weather: DataFrame) -> DataFrame:
    """Known delays by condition at the departure station on the flight's day.

    A flight counts once per observation that day. Both sides are added up per station and
    day before they meet, so a busy station's flights are never paired with its observations.
    """
    day = ["departure_icao", "date"]
    delay = F.col("delay_minutes").cast("double")
    f = curated.filter(delay.isNotNull()).groupBy(*day).agg(F.count(F.lit(1)).alias("flights"), F.sum(delay).alias("minutes"))
    w = weather.groupBy(F.col("station_icao").alias("departure_icao"), F.to_date("timestamp").alias("date"), "condition").agg(F.count(F.lit(1)).alias("seen"))
    total = F.sum(F.col("flights") * F.col("seen"))
    return f.join(w, day).groupBy("condition").agg(
        total.alias("flights"),
        round_half_up(F.sum(F.col("minutes") * F.col("seen")) / total, 2).alias("avg_delay_minutes"),
    )


# ---------------------------------------------------------------- headline figures


def network_kpis(spark: SparkSession, fact: DataFrame, airports: DataFrame, airlines: DataFrame,
                 positions: DataFrame, weather: DataFrame) -> DataFrame:
    """One row of headline figures; each figure is a scalar subquery, so empty input still gives one row."""
    operated = (F.col("status").isNotNull()) & (F.col("status") != "cancelled")
    f = fact.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.avg(F.when(operated, F.col("delay_minutes"))).alias("avg_delay_minutes"),
        F.count_if(F.col("status") == "cancelled").alias("_cancelled"),
        F.count_distinct(F.to_date(F.coalesce("scheduled_departure", "actual_departure"))).alias("calendar_days"),
        F.max("collected_at").alias("_newest"),
    )
    return f.select(
        "total_flights",
        "avg_delay_minutes",
        F.try_divide(F.col("_cancelled").cast("double"), F.col("total_flights")).alias("cancellation_rate"),
        airports.agg(F.count(F.lit(1))).scalar().alias("airports"),
        airlines.agg(F.count(F.lit(1))).scalar().alias("airlines"),
        "calendar_days",
        F.greatest(
            F.col("_newest"),
            positions.agg(F.max("collected_at")).scalar(),
            weather.agg(F.max("collected_at")).scalar(),
        ).alias("newest_data_at"),
    )


def emission_totals(factors: DataFrame) -> DataFrame:
    return factors.agg(
        F.count_distinct("aircraft_type").alias("aircraft_types_monitored"),
        F.sum("co2_kg_per_hour").alias("total_co2_per_hour"),
        F.avg("co2_kg_per_hour").alias("avg_co2_per_hour"),
        F.sum("fuel_burn_lph").alias("total_fuel_burn_per_hour"),
    )


def fleet_reach(fleet: DataFrame, routes: DataFrame, factors: DataFrame) -> DataFrame:
    """Per type: distinct city pairs flown with exactly that equipment and the highest CO2 rate."""
    pairs = routes.groupBy(F.col("equipment").alias("type_icao")).agg(
        F.count_distinct(F.concat(F.col("origin"), F.lit("-"), F.col("destination"))).alias("_pairs")
    )
    co2 = factors.groupBy(F.col("aircraft_type").alias("type_icao")).agg(F.max("co2_kg_per_hour").alias("co2_kg_per_hour"))
    return fleet.join(pairs, "type_icao", "left").join(co2, "type_icao", "left").select(
        "type_icao",
        "manufacturer",
        "family",
        "engine",
        "capacity",
        "range_km",
        F.coalesce("_pairs", F.lit(0)).cast("bigint").alias("routes_served"),
        "co2_kg_per_hour",
    )


def route_network(routes: DataFrame, fact: DataFrame, k: int = 500) -> DataFrame:
    """Every listed route with its observed flights (0 if unflown); the busiest ``k``.

    Flights are aggregated per airport pair before the join.
    """
    d = F.col("delay_minutes")
    per_pair = fact.groupBy(F.col("departure_icao").alias("origin"), F.col("arrival_icao").alias("destination")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(d).alias("_avg")
    )
    j = routes.join(per_pair, ["origin", "destination"], "left")
    return (
        j.select(
            "origin",
            "destination",
            "airline",
            "stops",
            "equipment",
            "distance_km",
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("total_flights"),
            F.col("_avg").alias("avg_delay_minutes"),
        )
        .orderBy(F.col("total_flights").desc(), "origin", "destination", "airline")
        .limit(k)
    )


def current_delays(fact: DataFrame, now: Column | None = None) -> DataFrame:
    """Delays by departure airport for flights scheduled in the six hours before ``now``."""
    if now is None:
        now = fact.agg(F.max("collected_at")).scalar()
    d = F.col("delay_minutes")
    recent = fact.filter(F.col("scheduled_departure") > now - F.expr("INTERVAL 6 HOURS"))
    return recent.groupBy(F.col("departure_icao").alias("airport_icao")).agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.avg(d).alias("avg_delay_minutes"),
        F.max(d).alias("max_delay_minutes"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_flights"),
    )


def sector_loading(fact: DataFrame, k: int = 100) -> DataFrame:
    """The newest and busiest departure-airport days."""
    agg = (
        fact.filter(F.col("scheduled_departure").isNotNull())
        .groupBy(F.col("departure_icao").alias("sector_code"), F.to_date("scheduled_departure").alias("date"))
        .agg(F.count(F.lit(1)).alias("flight_count"), F.avg("delay_minutes").alias("avg_delay_minutes"))
    )
    return agg.orderBy(
        F.col("date").desc(), F.col("flight_count").desc(), F.col("sector_code").asc_nulls_last()
    ).limit(k)


DELAY_BUCKETS = (
    (0, "On time"),
    (15, "Minor (0-15 min)"),
    (60, "Moderate (15-60 min)"),
    (180, "Severe (1-3 hours)"),
)


def delay_histogram(fact: DataFrame) -> DataFrame:
    """Operated flights per delay bucket; unknown delays in their own bucket."""
    d = F.col("delay_minutes")
    bucket = F.when(d.isNull(), F.lit("Unknown"))
    for limit, label in DELAY_BUCKETS:
        bucket = bucket.when(d <= limit, F.lit(label))
    bucket = bucket.otherwise(F.lit("Critical (>3 hours)"))
    operated = fact.filter(F.col("status").isNotNull() & (F.col("status") != "cancelled"))
    return operated.groupBy(bucket.alias("delay_bucket")).agg(F.count(F.lit(1)).alias("count"))


def traffic_profile(trends: DataFrame) -> DataFrame:
    """Date-and-hour trend rolled up by date and by hour; unweighted mean of mean delays."""
    by_date = trends.groupBy(F.lit("date").alias("grain"), F.date_format("flight_date", "yyyy-MM-dd").alias("bucket"))
    by_hour = trends.groupBy(F.lit("hour").alias("grain"), F.col("hour_of_day").cast("string").alias("bucket"))
    aggs = [F.sum("flight_count").alias("total_flights"), F.avg("avg_delay_minutes").alias("avg_delay")]
    return by_date.agg(*aggs).unionByName(by_hour.agg(*aggs))


def airport_directory(dim_airport: DataFrame, scores: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every airport of the dimension with its score and departure metrics."""
    w = Window.partitionBy("icao").orderBy(F.col("airport_id").desc())
    score = scores.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        F.col("icao").alias("airport_icao"), "score"
    )
    m = metrics.select("airport_icao", "total_flights", "avg_delay_minutes", "on_time_rate")
    j = dim_airport.join(score, "airport_icao", "left").join(m, "airport_icao", "left")
    return j.select(
        F.col("airport_icao").alias("icao"),
        F.col("iata_code").alias("iata"),
        "name",
        F.col("municipality").alias("city"),
        F.col("iso_country").alias("country"),
        F.col("latitude_deg").alias("lat"),
        F.col("longitude_deg").alias("lon"),
        "elevation_ft",
        "type",
        "score",
        F.coalesce("total_flights", F.lit(0)).cast("bigint").alias("total_flights"),
        "avg_delay_minutes",
        "on_time_rate",
    )


def official_vs_observed_rank(official: DataFrame, metrics: DataFrame, k: int = 100) -> DataFrame:
    """Official passenger rank beside the rank by observed departures, for the top ``k``."""
    w = Window.orderBy(F.col("total_flights").desc(), F.col("airport_icao").asc())
    obs = metrics.select(
        "airport_icao", F.col("total_flights").alias("observed_flights"), F.row_number().over(w).alias("observed_rank")
    )
    top = official.filter(F.col("official_rank") <= k)
    return top.join(obs, "airport_icao", "left").select(
        "airport_icao",
        "airport_name",
        "passengers_12m",
        "passengers_ytd",
        "latest_month",
        "official_rank",
        "observed_flights",
        "observed_rank",
    )


def official_vs_observed_monthly(official: DataFrame, curated: DataFrame) -> DataFrame:
    """Monthly official passengers per airport beside the departures observed that month."""
    o = official.select(
        F.substring("period", 1, 4).cast("int").alias("year"),
        F.substring("period", 6, 2).cast("int").alias("month"),
        "airport_icao",
        F.col("passengers").alias("official_passengers"),
    )
    obs = (
        curated.filter(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"), F.col("departure_icao").alias("airport_icao"))
        .agg(F.count(F.lit(1)).alias("observed_flights"))
    )
    return o.join(obs, ["year", "month", "airport_icao"], "left").select(
        "year", "month", "airport_icao", "official_passengers", "observed_flights"
    )


def quality_trends(reconciled: DataFrame) -> DataFrame:
    """Daily flights, delay, on-time, cancellation and delay rates over reconciled flights."""
    from aerolith.functions.columns import rate

    d = F.col("delay_minutes")
    n = F.count(F.lit(1))
    cancelled = F.count_if(F.col("status") == "cancelled")
    return (
        reconciled.filter(F.col("flight_date").isNotNull())
        .groupBy("flight_date")
        .agg(
            n.alias("total_flights"),
            round_half_up(F.avg(d), 2).alias("avg_delay_minutes"),
            round_half_up(rate(F.col("is_on_time")), 4).alias("on_time_rate"),
            cancelled.alias("cancelled_count"),
            round_half_up(cancelled / n, 4).alias("cancellation_rate"),
            round_half_up(F.avg(F.when(d > ON_TIME, 1.0).otherwise(0.0)), 4).alias("delay_rate"),
        )
    )
