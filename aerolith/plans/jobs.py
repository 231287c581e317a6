"""Jobs: each takes a Spark session and the root folder of landed tables and returns a result.

These are the entry points a scheduler or notebook calls. Each builds its
plan from the lake layers it needs and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators import flights as fl
from aerolith.operators import reference as ref
from aerolith.operators import star
from aerolith.plans import disruptions, marts
from aerolith.plans.lake import Lake

# ------------------------------------------------------------------ silver and star schema


def silver_flights(spark: SparkSession, root: str) -> DataFrame:
    """Validated flight reports, one row per flight id."""
    return Lake(spark, root).silver_flights


def silver_weather(spark: SparkSession, root: str) -> DataFrame:
    """Validated station observations, one row per station and time."""
    return Lake(spark, root).silver_weather


def silver_positions(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid fix per airframe with class, emissions and leg."""
    return Lake(spark, root).silver_positions


def silver_airports(spark: SparkSession, root: str) -> DataFrame:
    """One row per airport ident, the greatest airport id winning."""
    return Lake(spark, root).silver_airports


def fact_flights(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).fact_flights


def dim_airline(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).dim_airline


def upsert_dim_airport(spark: SparkSession, root: str) -> DataFrame:
    """First-run upsert of the airport dimension (no existing version)."""
    return Lake(spark, root).dim_airport


def stage_flights(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).stage_flights


def fact_positions_recent(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).fact_positions_recent.drop("is_cargo", "is_military")


def stage_weather(spark: SparkSession, root: str) -> DataFrame:
    """Observations with visibility in kilometres and the day they were collected."""
    return Lake(spark, root).stage_weather


def stage_positions(spark: SparkSession, root: str) -> DataFrame:
    return star.stage_positions(Lake(spark, root).fact_positions_recent)


# ------------------------------------------------------------------ flight enrichment


def flight_details(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).flight_details.drop("scheduled_departure", "scheduled_arrival", "actual_departure", "cancelled")


def reconcile_flights(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).reconciled.drop("scheduled_departure", "scheduled_arrival", "actual_departure", "cancelled")


def flight_delays(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).flight_delays


def flight_emissions(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return fl.flight_emissions(lake.stage_flights, lake.dim_airport)


def join_weather_hour(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return fl.join_weather_hour(lake.stage_flights, lake.silver_weather)


def join_weather_asof(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return fl.join_weather_asof(lake.silver_flights, lake.silver_weather)


# ------------------------------------------------------------------ marts


def airport_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Which airports are busiest and how punctual are they (reconciled flights)."""
    return marts.airport_metrics(Lake(spark, root).reconciled)


def airline_rankings(spark: SparkSession, root: str) -> DataFrame:
    return marts.airline_rankings(Lake(spark, root).reconciled)


def delay_analysis(spark: SparkSession, root: str) -> DataFrame:
    return marts.delay_analysis(Lake(spark, root).flight_delays)


def weather_impact(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return marts.weather_impact(fl.join_weather_hour(lake.stage_flights, lake.silver_weather))


def seasonal_trends(spark: SparkSession, root: str) -> DataFrame:
    return marts.seasonal_trends(Lake(spark, root).reconciled)


def route_performance(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return marts.route_performance(lake.unique_routes, lake.stage_flights)


def sector_analysis(spark: SparkSession, root: str) -> DataFrame:
    return marts.sector_analysis(Lake(spark, root).stage_flights)


def aircraft_class_mix(spark: SparkSession, root: str) -> DataFrame:
    return marts.aircraft_class_mix(Lake(spark, root).fact_positions_recent)


def aircraft_utilization(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return marts.aircraft_utilization(lake.fleet, lake.unique_routes, lake.emission_factors)


def airport_official_traffic(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return marts.airport_official_traffic(lake.raw("passenger_counts"), lake.dim_airport)


def emissions_analysis(spark: SparkSession, root: str) -> DataFrame:
    return marts.emissions_analysis(Lake(spark, root).emission_factors)


def operated_airport_metrics(spark: SparkSession, root: str) -> DataFrame:
    return marts.operated_airport_metrics(Lake(spark, root).silver_flights)


def operated_airline_rankings(spark: SparkSession, root: str) -> DataFrame:
    return marts.operated_airline_rankings(Lake(spark, root).silver_flights)


def status_mix(spark: SparkSession, root: str) -> DataFrame:
    return marts.status_mix(Lake(spark, root).silver_flights)


def weather_impact_asof(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return marts.weather_impact_asof(fl.join_weather_asof(lake.silver_flights, lake.silver_weather))


def scheduled_trends(spark: SparkSession, root: str) -> DataFrame:
    return marts.scheduled_trends(Lake(spark, root).silver_flights)


# ------------------------------------------------------------------ reference builders


def load_airports(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).european_airports


def score_airports(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).airport_scores


def top_scored_airports(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` best-scored large airports."""
    s = Lake(spark, root).airport_scores.filter(F.col("size") == "large_airport")
    return s.orderBy(F.col("score").desc(), F.col("icao").asc(), F.col("airport_id").asc()).limit(k).select(
        "airport_id", "icao", "score"
    )


def build_aircraft_types(spark: SparkSession, root: str) -> DataFrame:
    return ref.build_aircraft_types(Lake(spark, root).raw("aircraft_types"))


def build_operators(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).operators


def build_fleet(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).fleet


def build_routes(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).routes


def emission_factors(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).emission_factors


# ------------------------------------------------------------------ curated zone and analytics


def _curated(lake: Lake) -> DataFrame:
    from aerolith.plans.analytics import curate_flights as curate

    return curate(lake.raw("flight_reports"))


def curate_flights(spark: SparkSession, root: str) -> DataFrame:
    """Curate flight reports into a date-partitioned zone (only touched dates rewritten) and read it back."""
    from aerolith.sources.sinks import write_curated
    from aerolith.sources.work import fresh_dir

    path = fresh_dir(spark, "curated-flights")
    write_curated(_curated(Lake(spark, root)), path, "date")
    back = spark.read.parquet(path)
    return back.select(*[c for c in back.columns if c != "date"], "date")


def daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import analytics as an

    return an.daily_traffic(_curated(Lake(spark, root)))


def busiest_airports(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import analytics as an

    return an.busiest_airports(_curated(Lake(spark, root)))


def worst_airports(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import analytics as an

    return an.worst_airports(_curated(Lake(spark, root)))


def departure_weather_impact(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import analytics as an

    lake = Lake(spark, root)
    return an.departure_weather_impact(_curated(lake), lake.silver_weather)


def official_vs_observed_monthly(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import analytics as an

    lake = Lake(spark, root)
    return an.official_vs_observed_monthly(marts.official_rows(lake.raw("passenger_counts")), _curated(lake))


def official_vs_observed_rank(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import analytics as an

    lake = Lake(spark, root)
    official = marts.airport_official_traffic(lake.raw("passenger_counts"), lake.dim_airport)
    return an.official_vs_observed_rank(official, marts.airport_metrics(lake.reconciled))


def network_kpis(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import analytics as an

    lake = Lake(spark, root)
    return an.network_kpis(spark, lake.fact_flights, lake.dim_airport, lake.dim_airline, lake.valid_positions, lake.silver_weather)


def emission_totals(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import analytics as an

    return an.emission_totals(Lake(spark, root).emission_factors)


def fleet_reach(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import analytics as an

    lake = Lake(spark, root)
    return an.fleet_reach(lake.fleet, lake.unique_routes, lake.emission_factors)


def route_network(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import analytics as an

    lake = Lake(spark, root)
    return an.route_network(lake.unique_routes, lake.fact_flights)


def current_delays(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import analytics as an

    return an.current_delays(Lake(spark, root).fact_flights)


def sector_loading(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import analytics as an

    return an.sector_loading(Lake(spark, root).fact_flights)


def delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import analytics as an

    return an.delay_histogram(Lake(spark, root).fact_flights)


def traffic_profile(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import analytics as an

    return an.traffic_profile(marts.seasonal_trends(Lake(spark, root).reconciled))


def airport_directory(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import analytics as an

    lake = Lake(spark, root)
    return an.airport_directory(lake.dim_airport, lake.airport_scores, marts.airport_metrics(lake.reconciled))


def quality_trends(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import analytics as an

    return an.quality_trends(Lake(spark, root).reconciled)


# ------------------------------------------------------------------ data quality


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Bronze, silver and quarantined counts and pass rate for flights, weather and positions."""
    from aerolith.operators.silver import OBSERVATION_KINDS, weather_kind
    from aerolith.plans import quality as qa

    lake = Lake(spark, root)
    observations = lake.raw("weather_reports").filter(weather_kind("kind").isin(*OBSERVATION_KINDS))
    return qa.quality_report(
        spark,
        {
            "flights": (lake.raw("flight_reports"), lake.silver_flights, lake.quarantined_flights),
            "weather": (observations, lake.silver_weather, lake.quarantined_weather),
            "positions": (lake.raw("positions"), lake.latest_positions, lake.quarantined_positions),
        },
    )


def data_freshness(spark: SparkSession, root: str, now: str = "2026-05-01T00:00:00Z") -> DataFrame:
    from aerolith.plans import quality as qa

    lake = Lake(spark, root)
    return qa.data_freshness(
        {"fact_flights": qa.load_day(F.col("ingestion_date")), "silver_weather": F.to_date("collected_at")},
        {"fact_flights": lake.fact_flights, "silver_weather": lake.silver_weather},
        F.lit(now).cast("timestamp"),
    )


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """How often the staged flights and the airport dimension break the warehouse's rules."""
    from aerolith.plans import quality as qa

    lake = Lake(spark, root)
    return qa.check_constraints({"stage_flights": lake.stage_flights, "upsert_dim_airport": lake.dim_airport})


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import quality as qa

    lake = Lake(spark, root)
    metrics = marts.airport_metrics(lake.reconciled)
    return qa.check_ranges(
        spark,
        [
            ("delay_range", lake.fact_flights, F.col("delay_minutes").between(0, 1440)),
            ("rate_range", metrics, F.col("on_time_rate").between(0, 1)),
            (
                "coordinates",
                lake.dim_airport,
                F.coalesce(F.col("latitude_deg").between(-90, 90), F.lit(True))
                & F.coalesce(F.col("longitude_deg").between(-180, 180), F.lit(True)),
            ),
            ("temperature_range", lake.silver_weather, F.col("temperature_c").between(-80, 60)),
            ("wind_range", lake.silver_weather, F.col("wind_speed_ms").between(0, 100)),
            ("positive", metrics, F.col("total_flights") > 0),
        ],
    )


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import quality as qa
    from aerolith.sources.tables import TABLE_NAMES

    lake = Lake(spark, root)
    return qa.table_inventory({name: lake.raw(name) for name in TABLE_NAMES})


# ------------------------------------------------------------------ serving and export


def replace_serving_table(spark: SparkSession, root: str) -> DataFrame:
    """Load airport metrics as a new serving version, switch readers to it, read it back."""
    from aerolith.sources.sinks import read_current, replace_table
    from aerolith.sources.work import fresh_dir

    serving = fresh_dir(spark, "serving-airport-metrics")
    replace_table(marts.airport_metrics(Lake(spark, root).reconciled), serving)
    return read_current(spark, serving)


def publish_if_changed(spark: SparkSession, root: str, floor_seconds: float = 900.0) -> DataFrame:
    """Publish airport metrics into an empty serving folder: changed and published on a first run."""
    from aerolith.sources.sinks import publish_if_changed as publish
    from aerolith.sources.work import fresh_dir

    serving = fresh_dir(spark, "serving-airport-metrics")
    mart = marts.airport_metrics(Lake(spark, root).reconciled)
    return publish(mart, "airport_metrics", serving, floor_seconds, F.current_timestamp())


PUBLISHED = ("flight_id", "callsign", "departure_icao", "arrival_icao", "status", "delay_minutes", "source", "collected_at", "actual_arrival")


def publish_increment_flights(spark: SparkSession, root: str, folder: str | None = None, limit: int = 20000, schema_changed: bool = False) -> DataFrame:
    """Publish the silver flights that are newer than those published last, oldest first.

    A run takes ``limit`` rows and all further ones of the last one's time. ``folder`` holds the
    serving table and how far it has come; without one publishing starts anew. With
    ``schema_changed`` the last 24 hours are published again.
    """
    from aerolith.sources.sinks import publish_increment
    from aerolith.sources.work import fresh_dir

    rows = Lake(spark, root).silver_flights.select(*PUBLISHED)
    return publish_increment(rows, folder or fresh_dir(spark, "serving-flights"), ["flight_id"], limit, again_hours=24 if schema_changed else 0)


def export_mart_files(spark: SparkSession, root: str) -> DataFrame:
    """Export daily traffic as CSV and JSON lines; return the CSV read back as text."""
    from aerolith.sources.sinks import export_result
    from aerolith.sources.work import fresh_dir

    csv_dir, _ = export_result(daily_traffic(spark, root), fresh_dir(spark, "export-daily-traffic"))
    return spark.read.option("header", True).schema(
        "flight_date string, total_flights string, avg_delay_minutes string, known_delay_flights string, on_time_rate string"
    ).csv(csv_dir)


# ------------------------------------------------------------------ positions


def _position_rows(lake: Lake) -> DataFrame:
    """Every landed position row with its parsed event time in ``_event_time``."""
    from aerolith.functions.columns import parse_time

    return lake.raw("positions").withColumn("_event_time", parse_time("collected_at"))


def _legs(lake: Lake) -> DataFrame:
    from aerolith.operators.geo import estimate_legs as legs

    return legs(_position_rows(lake), lake.european_airports)


def nearest_airport(spark: SparkSession, root: str, radius_km: float = 40.0) -> DataFrame:
    from aerolith.operators.geo import nearest_airport as nearest

    lake = Lake(spark, root)
    out = nearest(lake.raw("positions"), lake.european_airports, radius_km)
    return out.select("icao24", "collected_at", "received_at", "latitude", "longitude", "nearest_icao", "distance_km")


def estimate_legs(spark: SparkSession, root: str) -> DataFrame:
    return _legs(Lake(spark, root)).select(
        "icao24", "callsign", "collected_at", "received_at", "origin_icao", "destination_icao", "flight_phase"
    )


def classify_aircraft(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.operators.classify import classify_aircraft as classify

    lake = Lake(spark, root)
    out = classify(lake.raw("positions"), lake.type_details, lake.operators)
    return out.select(
        "icao24", "collected_at", "received_at", "emitter_class", "operator_name", "operator_country", "airframe",
        "aircraft_class", "is_cargo", "is_military",
    )


def position_emissions(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.operators.emissions import position_emissions as emissions

    lake = Lake(spark, root)
    out = emissions(lake.raw("positions"), lake.raw("fuel_burn"))
    return out.select(
        "icao24", "aircraft_type", "collected_at", "received_at", "fuel_burn_kg_per_hour", "co2_kg_per_hour", "co2_estimated"
    )


def learn_routes(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.operators.routes import learn_routes as learn

    return learn(_legs(Lake(spark, root)))


def resolve_routes(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.operators.routes import learn_routes as learn
    from aerolith.operators.routes import resolve_routes as resolve

    legs = _legs(Lake(spark, root))
    out = resolve(legs, learn(legs))
    return out.select(
        "icao24", "callsign", "collected_at", "received_at", "route_origin", "route_destination", "route_source", "route"
    )


def reconstruct_flights(spark: SparkSession, root: str, gap_minutes: float = 60.0) -> DataFrame:
    """Flights flown, rebuilt from all positions: times, airports, distance and carbon dioxide."""
    from aerolith.operators.emissions import position_emissions
    from aerolith.operators.geo import estimate_legs
    from aerolith.operators.history import reconstruct_flights as rebuild

    lake = Lake(spark, root)
    fixes = position_emissions(lake.valid_positions, lake.raw("fuel_burn"))
    return rebuild(estimate_legs(fixes, lake.european_airports), gap_minutes)


def route_segments(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.operators.routes import learn_routes as learn
    from aerolith.operators.routes import resolve_routes as resolve
    from aerolith.operators.routes import route_segments as segments

    lake = Lake(spark, root)
    legs = _legs(lake)
    return segments(resolve(legs, learn(legs)), lake.european_airports)


def live_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest fix per airframe heard from within 120 s of the newest fix (batch form)."""
    from aerolith.plans import live

    return live.live_state(Lake(spark, root).valid_positions)


def project_positions(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.operators.geo import project_positions as project
    from aerolith.plans import live

    state = live.live_fixes(Lake(spark, root).valid_positions)
    return project(state, state.agg(F.max("collected_at")).scalar())


def merge_position_providers(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.functions.columns import parse_time, upper_trim
    from aerolith.plans import live

    raw = Lake(spark, root).raw("positions")
    rows = raw.select(
        upper_trim("icao24").alias("icao24"), "source", "callsign", "latitude", "longitude", "altitude", "received_at",
        parse_time("collected_at").alias("collected_at"), F.col("collected_at").alias("collected_text"),
    ).filter(F.col("icao24").isNotNull())
    return live.merge_providers(rows)


def airspace_summary(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import live

    return live.airspace_summary(Lake(spark, root).live_snapshot)


def emergencies(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import live

    return live.emergencies(Lake(spark, root).live_snapshot)


def search_live(spark: SparkSession, root: str, query: str = "qxa") -> DataFrame:
    from aerolith.plans import live

    return live.search_live(Lake(spark, root).live_snapshot, query)


def live_emissions(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import live

    return live.live_emissions(Lake(spark, root).live_snapshot)


def fleet_profile(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import live

    lake = Lake(spark, root)
    return live.fleet_profile(lake.live_snapshot, lake.operators)


def daily_airframes_approx(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import live

    return live.daily_airframes_approx(Lake(spark, root).valid_positions)


# ------------------------------------------------------------------ disruptions


def delay_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Whether late mornings carry over to the afternoon, per airline."""
    return disruptions.delay_propagation(Lake(spark, root).reconciled)


def airline_recovery(spark: SparkSession, root: str) -> DataFrame:
    """How many hours airlines take to run on time again."""
    return disruptions.airline_recovery(Lake(spark, root).reconciled)


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    """Connections offered and missed per airport."""
    return disruptions.missed_connections(Lake(spark, root).stage_flights)


def notam_delay_impact(spark: SparkSession, root: str) -> DataFrame:
    """Delays by the types of notices in force at the departure airport."""
    lake = Lake(spark, root)
    return disruptions.notam_delay_impact(lake.stage_flights, lake.notices)


def _reference_bus(lake: Lake) -> DataFrame:
    return lake.raw("bus_messages").unionByName(lake.raw("reference_messages"))


def holidays_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Calendars of public holidays from the reference records on the bus."""
    return disruptions.holidays_by_country(_reference_bus(Lake(spark, root)))


def holiday_traffic_impact(spark: SparkSession, root: str) -> DataFrame:
    """Departures and delays on public holidays against other days."""
    lake = Lake(spark, root)
    return disruptions.holiday_traffic_impact(lake.reconciled, _reference_bus(lake))


def aircraft_rotations(spark: SparkSession, root: str) -> DataFrame:
    """Each scheduled flight's airframe and how late that came in."""
    lake = Lake(spark, root)
    return disruptions.aircraft_rotations(lake.stage_flights, lake.valid_positions)


def delay_causes(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Delays per airline and cause; the delayed flights with their causes replace the table in ``folder``."""
    from aerolith.sources.sinks import replace_table
    from aerolith.sources.work import fresh_dir

    lake = Lake(spark, root)
    causes = disruptions.flight_causes(lake.reconciled, lake.stage_weather)
    replace_table(causes.filter("delay_minutes > 0").select("flight_key", "cause", "delay_minutes"), folder or fresh_dir(spark, "fact-delays"))
    return disruptions.delay_causes(causes)


def airport_briefing(spark: SparkSession, root: str, now: str | None = None) -> DataFrame:
    """Weather, forecast and notices in force per airport, by default at the newest weather report."""
    from aerolith.functions.columns import parse_time
    from aerolith.operators.silver import check_weather, taf_rows
    from aerolith.plans import live

    lake = Lake(spark, root)
    reports = lake.raw("weather_reports")
    at = F.lit(now).cast("timestamp") if now else reports.agg(F.max(parse_time("collected_at"))).scalar()
    return live.airport_briefing(lake.dim_airport, check_weather(reports)[0], taf_rows(reports), lake.notices, at)


def arrival_times(spark: SparkSession, root: str, split: str = "2026-04-24") -> DataFrame:
    """Expected landing times of flights from ``split`` on, told at each of their fixes."""
    lake = Lake(spark, root)
    return disruptions.arrival_times(disruptions.fixes_in_flight(lake.stage_flights, lake.valid_positions, lake.dim_airport), split)


def delay_risk(spark: SparkSession, root: str, split: str = "2026-04-24") -> DataFrame:
    """Probability of a late departure for flights from ``split`` on."""
    return disruptions.delay_risk(Lake(spark, root).reconciled, split)


# ------------------------------------------------------------------ streams


def drain_bus_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Stream the bus into a fresh Bronze zone (checkpointed) and read the landed rows back."""
    from aerolith.sources.work import fresh_dir
    from aerolith.streaming import jobs as st

    Lake(spark, root)
    bronze, ckpt = fresh_dir(spark, "bronze"), fresh_dir(spark, "ckpt-drain")
    st.drain_bus_to_bronze(spark, root, bronze, ckpt)
    back = spark.read.schema(
        "message_id bigint, record string, published_at timestamp, dataset string, ingestion_date string"
    ).parquet(bronze)
    return back.select("message_id", "dataset", "record", "published_at", "ingestion_date")


def merge_snapshot(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The silver flights with the flight records of the bus merged in, with the columns of both.

    ``folder`` keeps the merged table; without one it starts anew.
    """
    from aerolith.sources import bus
    from aerolith.sources.keyed import KeyedTable
    from aerolith.sources.work import fresh_dir

    lake = Lake(spark, root)
    table = KeyedTable(spark, folder or fresh_dir(spark, "merged-flights"), ["flight_id"])
    table.merge(lake.silver_flights, "silver")
    table.merge(bus.conform(bus.flight_records(lake.raw("bus_messages")), lake.silver_flights.schema), "bus")
    columns = [*lake.silver_flights.columns, "published_at"]
    merged = table.read()
    return spark.createDataFrame([], lake.silver_flights.schema).withColumn("published_at", F.lit(None).cast("timestamp")) if merged is None else merged.select(columns)


FIGURES_SCHEMA = "dataset string, day date, rows_read bigint, rejected bigint, inserted bigint, updated bigint, table_rows bigint"


def incremental_silver(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge newly landed flights, weather and positions into the silver tables in ``folder``; what each day changed.

    Without a folder the tables start anew.
    """
    from aerolith.sources.work import fresh_dir
    from aerolith.streaming import silver

    folder = folder or fresh_dir(spark, "silver")
    silver.update_silver(spark, root, folder)
    return silver.batch_figures(spark, folder) or spark.createDataFrame([], FIGURES_SCHEMA)


LIVE_FLIGHT_SCHEMA = (
    "flight_id string, callsign string, airline_icao string, departure_icao string, arrival_icao string, status string, "
    "delay_minutes bigint, source string, collected_at timestamp"
)


def live_state_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Latest fix per airframe heard from within 120 seconds of the newest; the flights section is kept beside it.

    ``folder`` holds the live picture between runs; without one it starts anew.
    """
    from aerolith.sources.work import fresh_dir
    from aerolith.streaming import jobs as st

    Lake(spark, root)
    folder = folder or fresh_dir(spark, "live")
    for name in st.SECTIONS:
        st.update_live(spark, root, folder, name)
    state = st.live_table(spark, folder, "positions").read()
    if state is None:  # nothing has landed yet
        return live_state(spark, root)
    return state.select(
        "icao24", F.trim("callsign").alias("callsign"), "latitude", "longitude", "altitude", "velocity", "heading",
        "on_ground", "collected_at",
    )


def live_flights_section(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Latest report per flight reported within 12 hours of the newest report.

    ``folder`` holds the live picture between runs; without one it starts anew.
    """
    from aerolith.sources.work import fresh_dir
    from aerolith.streaming import jobs as st

    Lake(spark, root)
    folder = folder or fresh_dir(spark, "live")
    st.update_live(spark, root, folder, "flights")
    state = st.live_table(spark, folder, "flights").read()
    return spark.createDataFrame([], LIVE_FLIGHT_SCHEMA) if state is None else state.select(*[c.split()[0] for c in LIVE_FLIGHT_SCHEMA.split(", ")])


def live_sections_health(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring the live sections up to date and report what their streams counted: keys, batches, rows, newest time and age.

    ``folder`` holds the live picture between runs; without one it starts anew.
    """
    from aerolith.sources.work import fresh_dir
    from aerolith.streaming import jobs as st

    Lake(spark, root)
    folder = folder or fresh_dir(spark, "live")
    for name in st.SECTIONS:
        st.update_live(spark, root, folder, name)
    return st.section_health(spark, folder)


SAMPLE_SCHEMA = (
    "window_start timestamp, icao24 string, callsign string, latitude double, longitude double, altitude double, velocity double, collected_at timestamp"
)


def sample_positions(spark: SparkSession, root: str) -> DataFrame:
    """One snapshot per airframe per 300 s window, kept by a checkpointed stream."""
    from aerolith.sources.work import fresh_dir
    from aerolith.streaming import jobs as st

    Lake(spark, root)
    table, ckpt = fresh_dir(spark, "sampled-positions"), fresh_dir(spark, "ckpt-sample")
    st.sample_positions_stream(spark, root, table, ckpt)
    sampled = st.sample_table(spark, table).read()
    if sampled is None:  # nothing has landed yet
        return spark.createDataFrame([], SAMPLE_SCHEMA)
    return sampled.select(
        "window_start", "icao24", F.trim("callsign").alias("callsign"), "latitude", "longitude", "altitude", "velocity",
        "collected_at",
    )


def track_routes(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How often each callsign flew each airport pair, learned online while every position gets a route.

    ``folder`` keeps what was learned and the labels between runs; without one they start anew.
    """
    from aerolith.sources.work import fresh_dir
    from aerolith.streaming import tracking

    Lake(spark, root)
    folder = folder or fresh_dir(spark, "routes")
    tracking.track_routes(spark, root, folder)
    return tracking.learned_pairs(spark, folder)


def stream_health(spark: SparkSession, root: str) -> DataFrame:
    """Keys held, rows seen, last update, age and degradation per live section."""
    from aerolith.functions.columns import parse_time
    from aerolith.plans import live

    lake = Lake(spark, root)
    valid = lake.valid_positions
    now = valid.agg(F.max("collected_at")).scalar()
    state = live.live_fixes(valid, now)
    pos = valid.agg(F.count(F.lit(1)).alias("rows_seen"), F.max("collected_at").alias("last_update")).select(
        F.lit("positions").alias("section"),
        state.agg(F.count(F.lit(1))).scalar().alias("keys"),
        "rows_seen",
        "last_update",
    )
    recent = lake.silver_flights.filter(F.col("collected_at") >= now - F.expr("INTERVAL 12 HOURS"))
    fl_ = lake.raw("flight_reports").agg(
        F.count(F.lit(1)).alias("rows_seen"), F.max(parse_time("collected_at")).alias("last_update")
    ).select(
        F.lit("flights").alias("section"),
        F.least(recent.agg(F.count(F.lit(1))).scalar(), F.lit(20000)).cast("bigint").alias("keys"),
        "rows_seen",
        "last_update",
    )
    both = pos.unionByName(fl_)
    age = (F.unix_seconds(now) - F.unix_seconds("last_update")).cast("bigint")
    return both.select(
        "section",
        F.col("keys").cast("bigint").alias("keys"),
        "rows_seen",
        "last_update",
        age.alias("age_seconds"),
        F.when(F.col("section") == "positions", (F.col("keys") == 0) | F.coalesce(age > 120, F.lit(True))).otherwise(F.lit(False)).alias(
            "degraded"
        ),
    )


# ------------------------------------------------------------------ feeds and bus


def normalise_adsb(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.sources import feeds

    return feeds.normalise_adsb(Lake(spark, root).raw("payloads"))


def normalise_state_vectors(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.sources import feeds

    return feeds.normalise_state_vectors(Lake(spark, root).raw("payloads"))


def normalise_movements(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.sources import feeds

    return feeds.normalise_movements(Lake(spark, root).raw("payloads"))


def normalise_schedules(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.sources import feeds

    lake = Lake(spark, root)
    return feeds.normalise_schedules(lake.raw("payloads"), ref.iata_to_icao(lake.raw("airports")))


def normalise_metar(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.sources import feeds

    return feeds.normalise_metar(Lake(spark, root).raw("payloads"))


def normalise_taf(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.operators.silver import taf_rows

    return taf_rows(Lake(spark, root).raw("weather_reports"))


def normalise_current_weather(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.sources import feeds

    return feeds.normalise_current_weather(Lake(spark, root).raw("payloads"))


def explode_forecast(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.sources import feeds

    return feeds.explode_forecast(Lake(spark, root).raw("payloads"))


def decode_passenger_cube(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.sources import feeds

    return feeds.decode_passenger_cube(Lake(spark, root).raw("payloads"))


def classify_notams(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.sources import feeds

    return feeds.classify_notams(Lake(spark, root).raw("notams"))


def notam_summary(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.sources import feeds

    latest = feeds.latest_notams(feeds.classify_notams(Lake(spark, root).raw("notams")))
    return marts.notam_summary(latest)


def top_notam_locations(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.sources import feeds

    latest = feeds.latest_notams(feeds.classify_notams(Lake(spark, root).raw("notams")))
    return marts.top_notam_locations(latest)


def normalise_fuel(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.sources import bus

    return bus.normalise_fuel(Lake(spark, root).raw("bus_messages")).drop("published_at")


def fuel_price_series(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.sources import bus

    return marts.fuel_price_series(bus.normalise_fuel(Lake(spark, root).raw("bus_messages")))


def silver_reference(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.operators.silver import clean_reference
    from aerolith.sources import bus

    return clean_reference(bus.route_messages(Lake(spark, root).raw("bus_messages")))[0]


def reference_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each valid reference record, with the time it was valid."""
    from aerolith.operators.history import record_versions
    from aerolith.operators.silver import check_reference
    from aerolith.sources import bus

    lake = Lake(spark, root)
    return record_versions(check_reference(bus.route_messages(_reference_bus(lake)))[0])


def audit_bus(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Lost offsets, producer retries and unusable messages per topic and partition.

    The unusable messages themselves replace the dead-letter table in ``folder``.
    """
    from aerolith.sources import bus
    from aerolith.sources.sinks import replace_table
    from aerolith.sources.work import fresh_dir

    messages = Lake(spark, root).raw("bus_messages")
    replace_table(bus.unusable_messages(messages), folder or fresh_dir(spark, "dead-letters"))
    return bus.audit_bus(messages)


def encode_events(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.sources import bus

    lake = Lake(spark, root)
    return bus.encode_positions(lake.raw("positions")).unionByName(bus.encode_weather(lake.raw("weather_reports")))


def union_position_batches(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.sources import bus

    lake = Lake(spark, root)
    return bus.union_position_batches(lake.raw("positions"), lake.raw("bus_messages"))


def tag_reference_records(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return ref.tag_reference(
        {
            "route": (lake.routes, ("airline", "origin", "destination")),
            "airport": (lake.european_airports, ("icao",)),
            "aircraft": (lake.fleet, ("type_icao",)),
            "emission": (lake.emission_factors, ("aircraft_type",)),
        }
    )


def export_recent_positions(spark: SparkSession, root: str, now: str | None = None, hours: int = 6, folder: str | None = None) -> DataFrame:
    """Add the positions landed in the last ``hours`` to the raw zone in ``folder``, kept by landing day.

    The zone's commits name the windows exported so far, so a window is exported once.
    Without a folder the zone starts anew.
    """
    from aerolith.sources.keyed import KeyedTable
    from aerolith.sources.work import fresh_dir

    pos = Lake(spark, root).raw("positions")
    columns = ["icao24", "callsign", "latitude", "longitude", "altitude", "collected_at", "received_at"]
    end = F.lit(now).cast("timestamp") if now else pos.agg(F.max("received_at")).scalar()
    rows = pos.filter(F.col("received_at").between(end - F.make_dt_interval(hours=F.lit(hours)), end)).select(*columns, F.date_format("received_at", "yyyy-MM-dd").alias("dt"))
    window = spark.range(1).select(F.date_format(end, "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    zone = KeyedTable(spark, folder or fresh_dir(spark, "raw-positions"), [], part="dt")
    if window is not None:
        zone.merge(rows, f"{hours} hours to {window}")
    exported = zone.read()
    return rows if exported is None else exported.select(*columns, "dt")


# ------------------------------------------------------------------ warehouse, cycle and workbench


def station_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import warehouse as wh

    return wh.station_weather_summary(Lake(spark, root).silver_weather)


def station_outlook(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import warehouse as wh

    lake = Lake(spark, root)
    return wh.station_outlook(lake.silver_weather, lake.forecasts, lake.european_airports)


def insights(spark: SparkSession, root: str) -> DataFrame:
    from aerolith.plans import warehouse as wh

    return wh.insights(Lake(spark, root))


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the warehouse star schema into a fresh folder; list its tables."""
    from aerolith.plans import warehouse as wh
    from aerolith.sources.work import fresh_dir

    return wh.build_star_schema(Lake(spark, root), fresh_dir(spark, "warehouse"))


def warehouse_marts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write every mart and staged table in full, register each as a view, and count the marts' rows.

    ``folder`` keeps the tables; without one they go to a new one.
    """
    from aerolith.plans import warehouse as wh
    from aerolith.sources.work import fresh_dir

    views = wh.register_views(spark, wh.build_marts(Lake(spark, root), folder or fresh_dir(spark, "marts")))
    unreported = ("gold_aircraft_class_mix", "gold_status_mix")
    counts = wh.view_counts(spark, [v for v in views if v.startswith("gold_") and v not in unreported])
    return counts.select(F.expr("substring(view_name, 6)").alias("mart"), "view_name", "row_count")


def lake_cycle(spark: SparkSession, root: str) -> DataFrame:
    """One scheduled cycle: drain the bus to Bronze, clean to silver, rebuild warehouse and marts, measure quality.

    Flights, weather and the other shared layers are derived once and read back by all that follows.
    """
    from aerolith.plans import warehouse as wh
    from aerolith.sources.sinks import replace_table
    from aerolith.sources.work import fresh_dir
    from aerolith.streaming import jobs as st

    lake = Lake(spark, root)
    base = fresh_dir(spark, "lake-cycle")
    st.drain_bus_to_bronze(spark, root, f"{base}/bronze", f"{base}/checkpoints/drain")
    wh.build_marts(lake, f"{base}/gold")
    replace_table(lake.silver_positions, f"{base}/silver/silver_positions")
    wh.build_star_schema(lake, f"{base}/warehouse")
    return quality_report(spark, root)


def sql_workbench(spark: SparkSession, root: str) -> DataFrame:
    """Register the star schema and marts as views and run an example read-only query."""
    from aerolith.plans import warehouse as wh

    lake = Lake(spark, root)
    wh.register_views(spark, {**wh.star_tables(lake), **wh.mart_tables(lake)})
    return wh.read_only_sql(spark, wh.WORKBENCH_EXAMPLE)


def live_fleet_picture(spark: SparkSession, root: str) -> DataFrame:
    """Raw position polls to the live enriched fleet.

    ADS-B and state-vector payloads are normalised, merged (ADS-B first, the
    state vectors adding missing airframes), classified, given emissions and
    legs, labelled with routes learned from the same legs, and reduced to the
    latest fix per airframe.
    """
    from aerolith.operators.classify import classify_aircraft
    from aerolith.operators.emissions import position_emissions
    from aerolith.operators.geo import estimate_legs
    from aerolith.operators.routes import learn_routes, resolve_routes
    from aerolith.plans import live
    from aerolith.sources import feeds

    lake = Lake(spark, root)
    payloads = lake.raw("payloads")
    cols = ["icao24", "callsign", "latitude", "longitude", "altitude", "velocity", "heading", "vertical_rate",
            "on_ground", "squawk", "source", "collected_at"]
    adsb = feeds.normalise_adsb(payloads)
    states = feeds.normalise_state_vectors(payloads)
    polls = adsb.select(*cols, "registration", "aircraft_type", "category").unionByName(
        states.select(*cols, F.lit(None).cast("string").alias("registration"), F.lit(None).cast("string").alias("aircraft_type"),
                      F.lit(None).cast("string").alias("category"))
    ).withColumn("received_at", F.col("collected_at")).withColumn("collected_text", F.col("collected_at").cast("string"))
    merged_keys = live.merge_providers(polls).select("icao24", "source", "collected_at")
    latest = polls.join(merged_keys, ["icao24", "source", "collected_at"], "left_semi")
    latest = first_per_key_latest(latest)
    enriched = classify_aircraft(latest, lake.type_details, lake.operators)
    enriched = position_emissions(enriched, lake.raw("fuel_burn"))
    legs_all = estimate_legs(polls.withColumn("_event_time", F.col("collected_at")), lake.european_airports)
    pairs = learn_routes(legs_all)
    enriched = estimate_legs(enriched.withColumn("_event_time", F.col("collected_at")), lake.european_airports)
    routed = resolve_routes(enriched, pairs)
    return routed.select(
        "icao24", F.trim("callsign").alias("callsign"), "source", "aircraft_type", "latitude", "longitude", "altitude",
        "velocity", "heading", "on_ground", "collected_at", "aircraft_class", "emitter_class", "co2_kg_per_hour",
        "co2_estimated", "flight_phase", "route_origin", "route_destination", "route_source",
    )


def first_per_key_latest(df: DataFrame) -> DataFrame:
    from aerolith.functions.frames import first_per_key

    return first_per_key(df, ["icao24"], [F.col("collected_at").desc_nulls_last(), F.col("source").asc()])
