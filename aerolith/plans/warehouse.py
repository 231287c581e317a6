"""Station weather reports, headline insights, the star-schema build, the lake cycle and SQL access."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.frames import first_per_key
from aerolith.operators import star
from aerolith.operators.flights import join_weather_asof, join_weather_hour
from aerolith.plans import marts
from aerolith.plans.lake import Lake
from aerolith.sources.sinks import replace_tables

# ---------------------------------------------------------------- station weather


def latest_per_station(weather: DataFrame) -> DataFrame:
    return first_per_key(weather, ["station_icao"], [F.col("timestamp").desc_nulls_last(), F.col("collected_at").desc_nulls_last()])


def station_weather_summary(weather: DataFrame, top: int = 10) -> DataFrame:
    """One row over the latest observation of every station.

    Extremes are ``min`` over (value, code) structs, so ties go to the smaller
    code without sorting; only the ``top`` windiest stations are ever gathered.
    """
    st = latest_per_station(weather)
    wind = F.coalesce(F.col("wind_speed_ms"), F.lit(0.0))
    t = F.col("temperature_c")
    main = st.agg(
        F.count(F.lit(1)).alias("stations"),
        F.avg(t).alias("avg_temperature_c"),
        F.avg(wind).alias("avg_wind_ms"),
        F.coalesce(F.max(wind), F.lit(0.0)).alias("max_wind_ms"),
        F.min(F.when(t.isNotNull(), F.struct(t.alias("k"), F.col("station_icao").alias("s")))).alias("_cold"),
        F.min(F.when(t.isNotNull(), F.struct((-t).alias("k"), F.col("station_icao").alias("s")))).alias("_warm"),
    )
    cats = st.groupBy(F.coalesce("flight_category", F.lit("unknown")).alias("k")).agg(F.count(F.lit(1)).alias("v"))
    cat_map = cats.agg(F.map_from_entries(F.collect_list(F.struct("k", "v")))).scalar()
    windy = st.select(F.struct((-wind).alias("k"), F.col("station_icao").alias("s")).alias("e")).orderBy("e").limit(top)
    windiest = windy.agg(F.transform(F.array_sort(F.collect_list("e")), lambda e: e["s"])).scalar()
    return main.select(
        "stations",
        "avg_temperature_c",
        "avg_wind_ms",
        "max_wind_ms",
        F.coalesce(cat_map, F.create_map().cast("map<string,bigint>")).alias("category_counts"),
        F.coalesce(windiest, F.array().cast("array<string>")).alias("windiest"),
        F.col("_cold.s").alias("coldest_station"),
        F.col("_warm.s").alias("warmest_station"),
    )


def station_outlook(weather: DataFrame, forecasts: DataFrame, airports: DataFrame) -> DataFrame:
    """Per located station: its current weather and its forecast hours in time order."""
    pts = first_per_key(
        airports.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()),
        ["icao"],
        [F.col("airport_id").asc()],
    ).select(F.col("icao").alias("station_icao"), "latitude", "longitude")
    obs = weather.select("station_icao", "timestamp", "temperature_c", F.lit(False).alias("is_forecast"))
    fc = forecasts.select("station_icao", "timestamp", "temperature_c", F.lit(True).alias("is_forecast"))
    current = first_per_key(
        obs.unionByName(fc),
        ["station_icao"],
        [F.col("is_forecast").asc(), F.col("timestamp").desc_nulls_last()],
    )
    hourly = forecasts.groupBy("station_icao").agg(
        F.array_sort(
            F.collect_list(F.struct("timestamp", "temperature_c", "precipitation_mm", F.col("weather_code").cast("bigint").alias("weather_code")))
        ).alias("hourly")
    )
    j = current.join(pts, "station_icao").join(hourly, "station_icao", "left")
    empty = F.array().cast("array<struct<timestamp:timestamp,temperature_c:double,precipitation_mm:double,weather_code:bigint>>")
    return j.select(
        "station_icao",
        "latitude",
        "longitude",
        F.col("timestamp").alias("current_timestamp"),
        F.col("temperature_c").alias("current_temperature_c"),
        F.col("is_forecast").alias("current_is_forecast"),
        F.coalesce("hourly", empty).alias("hourly"),
    )


# ---------------------------------------------------------------- headline insights


def insights(lake: Lake) -> DataFrame:
    """One row per headline insight; every figure tolerates empty or all-NULL input.

    Each insight is a single aggregate over a mart (``max_by``/``min_by``), and
    the rows are unioned: ``insight, headline, value, severity``.
    """
    metrics = marts.airport_metrics(lake.reconciled)
    rankings = marts.airline_rankings(lake.reconciled)
    asof = marts.weather_impact_asof(join_weather_asof(lake.silver_flights, lake.silver_weather))
    trends = marts.seasonal_trends(lake.reconciled)
    routes = lake.routes
    factors = lake.emission_factors
    snapshot = lake.live_snapshot
    stations = latest_per_station(lake.silver_weather)

    def row(name: str, df: DataFrame, headline: Column, value: Column, severity: Column | None = None) -> DataFrame:
        return df.agg(
            F.lit(name).alias("insight"),
            F.coalesce(headline.cast("string"), F.lit("no data")).alias("headline"),
            value.cast("double").alias("value"),
            (severity if severity is not None else F.lit("info")).alias("severity"),
        )

    total = F.sum("total_flights")
    delayed_share = F.avg(F.when(F.col("delay_minutes") > 15, 1.0).when(F.col("delay_minutes").isNotNull(), 0.0))
    parts = [
        row("busiest_hub", metrics, F.max_by("airport_icao", F.struct("total_flights", "airport_icao")),
            F.try_divide(F.max("total_flights").cast("double"), total)),
        row("punctuality_gap", rankings.filter(F.col("on_time_rate").isNotNull()),
            F.concat_ws(" vs ", F.max_by("airline_icao", "on_time_rate"), F.min_by("airline_icao", "on_time_rate")),
            F.max("on_time_rate") - F.min("on_time_rate")),
        row("delay_burden", lake.reconciled, F.format_string("%.1f%% of flights delayed", F.coalesce(delayed_share, F.lit(0.0)) * 100),
            delayed_share, F.when(delayed_share > 0.3, "critical").otherwise("info")),
        row("weather_penalty", asof.filter(F.col("weather_condition").isNotNull()),
            F.max_by("weather_condition", "avg_delay_minutes"), F.max("avg_delay_minutes") - F.avg("avg_delay_minutes")),
        row("peak_hour", trends.groupBy("hour_of_day").agg(F.sum("flight_count").alias("n")),
            F.max_by("hour_of_day", F.struct("n", -F.col("hour_of_day"))), F.max("n")),
        row("longest_route", routes.filter(F.col("distance_km").isNotNull()),
            F.max_by(F.concat_ws("-", "origin", "destination"), F.struct("distance_km", "origin", "destination")), F.max("distance_km")),
        row("top_emitter", factors, F.max_by("aircraft_type", F.struct("co2_kg_per_hour", "aircraft_type")), F.max("co2_kg_per_hour")),
        row("live_count", snapshot, F.format_string("%d aircraft, mean altitude %.0f ft", F.count(F.lit(1)), F.coalesce(F.avg("altitude"), F.lit(0.0))),
            F.count(F.lit(1))),
        row("strongest_wind", stations, F.max_by("station_icao", F.struct(F.coalesce("wind_speed_ms", F.lit(0.0)), "station_icao")),
            F.max("wind_speed_ms"), F.when(F.max("wind_speed_ms") > 12, "warning").otherwise("info")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- star schema and lake cycle


def star_tables(lake: Lake) -> dict[str, DataFrame]:
    """The warehouse tables built from one lake."""
    span = lake.fact_flights.agg(
        F.min(F.to_date("scheduled_departure")).alias("lo"), F.max(F.to_date("scheduled_departure")).alias("hi")
    ).collect()[0]
    tables = {
        "dim_airport": lake.dim_airport,
        "dim_airline": lake.dim_airline,
        "dim_aircraft": lake.fleet,
        "dim_route": lake.unique_routes,
        "dim_fuel": marts.fuel_price_series(lake.fuel_prices),
        "fact_flights": lake.fact_flights,
        "fact_positions": lake.fact_positions_recent,
        "fact_weather": lake.silver_weather,
        "fact_emissions": lake.emission_factors,
        "fact_notams": lake.notices,
        "fact_passengers": marts.official_rows(lake.raw("passenger_counts")),
    }
    if span["lo"] is not None:
        tables["dim_date"] = star.dim_date(str(span["lo"]), str(span["hi"]), lake.spark)
    return tables


def staged_tables(lake: Lake) -> dict[str, DataFrame]:
    """Facts and dimensions in the form that reports join: known keys, filled days, common units."""
    return {
        "stage_flights": lake.stage_flights,
        "stage_positions": star.stage_positions(lake.fact_positions_recent),
        "stage_weather": lake.stage_weather,
        "stage_passengers": star.stage_passengers(marts.official_rows(lake.raw("passenger_counts"))),
        "stage_airports": star.stage_keyed(lake.dim_airport, "airport_icao"),
        "stage_airlines": star.stage_keyed(lake.dim_airline, "airline_icao"),
        "stage_aircraft": star.stage_keyed(lake.fleet, "type_icao"),
        "stage_routes": star.stage_keyed(lake.unique_routes, "origin", "destination"),
        "stage_emissions": star.stage_keyed(lake.emission_factors, "aircraft_type"),
        "stage_notams": star.stage_keyed(lake.notices, "notam_id", "icao_location"),
    }


def mart_tables(lake: Lake) -> dict[str, DataFrame]:
    """Every mart under its warehouse name."""
    return {
        "gold_airport_metrics": marts.airport_metrics(lake.reconciled),
        "gold_airline_rankings": marts.airline_rankings(lake.reconciled),
        "gold_airport_official_traffic": marts.airport_official_traffic(lake.raw("passenger_counts"), lake.dim_airport),
        "gold_aircraft_class_mix": marts.aircraft_class_mix(lake.fact_positions_recent),
        "gold_aircraft_utilization": marts.aircraft_utilization(lake.fleet, lake.unique_routes, lake.emission_factors),
        "gold_delay_analysis": marts.delay_analysis(lake.flight_delays),
        "gold_emissions_analysis": marts.emissions_analysis(lake.emission_factors),
        "gold_fuel_price_series": marts.fuel_price_series(lake.fuel_prices),
        "gold_notam_summary": marts.notam_summary(lake.notices),
        "gold_route_performance": marts.route_performance(lake.unique_routes, lake.stage_flights),
        "gold_seasonal_trends": marts.seasonal_trends(lake.reconciled),
        "gold_sector_analysis": marts.sector_analysis(lake.stage_flights),
        "gold_status_mix": marts.status_mix(lake.silver_flights),
        "gold_weather_impact": marts.weather_impact(join_weather_hour(lake.stage_flights, lake.silver_weather)),
    }


# Layers that several marts read; each group is built from the ones before.
SHARED_LAYERS = (
    ("silver_flights", "silver_weather", "dim_airport", "fleet", "unique_routes", "emission_factors", "fuel_prices", "notices", "fact_positions_recent"),
    ("dim_airline", "stage_flights"),
    ("reconciled",),
)


def build_marts(lake: Lake, folder: str) -> dict[str, DataFrame]:
    """Write the shared layers once, then the staged tables and every mart from them; the written tables by name.

    Each table is replaced in full, so a later run over the same folder leaves no older rows.
    """
    for layers in SHARED_LAYERS:
        lake.store(f"{folder}/layers", *layers)
    return replace_tables(staged_tables(lake) | mart_tables(lake), folder)


def view_counts(spark: SparkSession, views: list[str]) -> DataFrame:
    """The rows of each view: ``view_name, row_count``."""
    return reduce(DataFrame.unionByName, [spark.table(v).agg(F.lit(v).alias("view_name"), F.count(F.lit(1)).alias("row_count")) for v in views])


def build_star_schema(lake: Lake, warehouse_dir: str) -> DataFrame:
    """Write every star table as a new committed version and list them with counts and layers."""
    from aerolith.plans.quality import table_inventory

    return table_inventory(replace_tables(star_tables(lake), warehouse_dir))


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Expose tables as temporary views for ad-hoc SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def read_only_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run one query; anything other than SELECT or WITH is refused."""
    stmt = text.strip().rstrip(";").strip()
    if not stmt or stmt.split(None, 1)[0].upper() not in ("SELECT", "WITH"):
        raise ValueError("only queries (SELECT or WITH) are allowed")
    return spark.sql(f"SELECT * FROM (\n{stmt}\n)")  # a command cannot stand in a subquery, also not behind WITH


WORKBENCH_EXAMPLE = """
SELECT a.airport_icao, a.name, m.total_flights, m.avg_delay_minutes, m.on_time_rate
FROM dim_airport a JOIN gold_airport_metrics m ON m.airport_icao = a.airport_icao
ORDER BY m.total_flights DESC, a.airport_icao
LIMIT 25
"""
