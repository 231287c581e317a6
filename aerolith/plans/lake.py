"""The lake as lazily built layers over one root of landed tables.

``Lake(spark, root)`` exposes each layer (silver, star schema, enrichment)
as a property that builds a DataFrame plan on first use. Nothing is
computed until a job acts on a result, so a mart reads only the columns and
rows its plan needs and Catalyst prunes and pushes filters into the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators import flights as fl
from aerolith.operators import reference as ref
from aerolith.operators import silver as sv
from aerolith.operators import star
from aerolith.sources import bus
from aerolith.sources.feeds import classify_notams, latest_notams
from aerolith.sources.sinks import replace_tables
from aerolith.sources.tables import read_table, use_utc


class Lake:
    """Layers of the lake built from the landed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def store(self, folder: str, *layers: str) -> None:
        """Write layers to tables under ``folder``; what is built from them later reads the tables.

        What was built from a layer before keeps its own plan, so store a layer before it is used.
        """
        self.__dict__.update(replace_tables({layer: getattr(self, layer) for layer in layers}, folder))

    # ------------------------------------------------------------ flights

    @cached_property
    def _flights_split(self) -> tuple[DataFrame, DataFrame]:
        return sv.clean_flights(self.raw("flight_reports"))

    @cached_property
    def silver_flights(self) -> DataFrame:
        return self._flights_split[0]

    @property
    def quarantined_flights(self) -> DataFrame:
        return self._flights_split[1]

    @cached_property
    def fact_flights(self) -> DataFrame:
        return star.fact_flights(self.silver_flights)

    @cached_property
    def stage_flights(self) -> DataFrame:
        return star.stage_flights(self.fact_flights)

    @cached_property
    def dim_airline(self) -> DataFrame:
        return star.dim_airline(self.silver_flights)

    # ------------------------------------------------------------ airports

    @cached_property
    def airport_tables(self) -> dict[str, DataFrame]:
        return sv.flatten_airports(self.raw("airports"))

    @property
    def silver_airports(self) -> DataFrame:
        return self.airport_tables["airports"]

    @cached_property
    def dim_airport(self) -> DataFrame:
        """The airport dimension after a first-run upsert of silver airports."""
        return star.upsert_dimension(None, star.dim_airport_batch(self.silver_airports), ["airport_icao"])

    @cached_property
    def european_airports(self) -> DataFrame:
        return ref.load_airports(self.raw("airports"))

    @cached_property
    def airport_scores(self) -> DataFrame:
        return ref.score_airports(self.raw("airports"))

    # ------------------------------------------------------------ flight enrichment

    @cached_property
    def flight_details(self) -> DataFrame:
        return fl.flight_details(self.stage_flights, self.dim_airport, self.dim_airline)

    @cached_property
    def reconciled(self) -> DataFrame:
        return fl.reconcile_flights(self.flight_details)

    @cached_property
    def flight_delays(self) -> DataFrame:
        return fl.flight_delays(self.stage_flights)

    # ------------------------------------------------------------ weather

    @cached_property
    def _weather_split(self) -> tuple[DataFrame, DataFrame]:
        return sv.clean_weather(self.raw("weather_reports"))

    @cached_property
    def silver_weather(self) -> DataFrame:
        return self._weather_split[0]

    @property
    def quarantined_weather(self) -> DataFrame:
        return self._weather_split[1]

    @cached_property
    def stage_weather(self) -> DataFrame:
        return star.stage_weather(self.silver_weather)

    @cached_property
    def forecasts(self) -> DataFrame:
        return sv.clean_forecasts(self.raw("weather_reports"))[0]

    @cached_property
    def tafs(self) -> DataFrame:
        return sv.clean_tafs(self.raw("weather_reports"))[0]

    # ------------------------------------------------------------ reference

    @cached_property
    def fleet(self) -> DataFrame:
        return ref.build_fleet(self.raw("aircraft_types"))

    @cached_property
    def type_details(self) -> DataFrame:
        return ref.type_details(self.raw("aircraft_types"))

    @cached_property
    def operators(self) -> DataFrame:
        return ref.build_operators(self.raw("operators"))

    @cached_property
    def routes(self) -> DataFrame:
        return ref.build_routes(self.raw("routes"), self.raw("airports"))

    @cached_property
    def unique_routes(self) -> DataFrame:
        return ref.unique_routes(self.routes)

    @cached_property
    def emission_factors(self) -> DataFrame:
        return ref.emission_factors(self.raw("fuel_burn"))

    @cached_property
    def fuel_prices(self) -> DataFrame:
        return bus.normalise_fuel(self.raw("bus_messages"))

    @cached_property
    def notices(self) -> DataFrame:
        """One row per notice to airmen, classified."""
        return latest_notams(classify_notams(self.raw("notams")))

    # ------------------------------------------------------------ positions

    @cached_property
    def _positions_split(self) -> tuple[DataFrame, DataFrame]:
        return sv.validate_positions(self.raw("positions"))

    @property
    def valid_positions(self) -> DataFrame:
        return self._positions_split[0]

    @property
    def quarantined_positions(self) -> DataFrame:
        return self._positions_split[1]

    def enrich(self, positions: DataFrame) -> DataFrame:
        """Add class, emissions and leg columns to validated position rows."""
        from aerolith.operators.classify import classify_aircraft
        from aerolith.operators.emissions import position_emissions
        from aerolith.operators.geo import estimate_legs

        out = classify_aircraft(positions, self.type_details, self.operators)
        out = position_emissions(out, self.raw("fuel_burn"))
        return estimate_legs(out, self.european_airports)

    @cached_property
    def latest_positions(self) -> DataFrame:
        """One valid fix per airframe, the latest; not yet enriched."""
        return sv.latest_per_airframe(self.valid_positions)

    @cached_property
    def live_snapshot(self) -> DataFrame:
        """The latest valid fix per airframe with class and emissions."""
        from aerolith.operators.classify import classify_aircraft
        from aerolith.operators.emissions import position_emissions

        out = classify_aircraft(self.latest_positions, self.type_details, self.operators)
        return position_emissions(out, self.raw("fuel_burn"))

    @cached_property
    def silver_positions(self) -> DataFrame:
        return _trim_callsign(self.enrich(self.latest_positions).select(*SILVER_POSITION_COLUMNS))

    @cached_property
    def fact_positions_recent(self) -> DataFrame:
        recent = star.fact_positions_recent(self.valid_positions)
        return _trim_callsign(self.enrich(recent).select(*FACT_POSITION_COLUMNS))


def _trim_callsign(df: DataFrame) -> DataFrame:
    return df.withColumn("callsign", F.trim("callsign"))


SILVER_POSITION_COLUMNS = (
    "icao24",
    "callsign",
    "aircraft_type",
    "latitude",
    "longitude",
    "altitude",
    "velocity",
    "vertical_rate",
    "on_ground",
    "collected_at",
    "aircraft_class",
    "is_cargo",
    "is_military",
    "fuel_burn_kg_per_hour",
    "co2_kg_per_hour",
    "co2_estimated",
    "origin_icao",
    "flight_phase",
)

FACT_POSITION_COLUMNS = (
    "icao24",
    "callsign",
    "aircraft_type",
    "latitude",
    "longitude",
    "altitude",
    "velocity",
    "on_ground",
    "collected_at",
    "aircraft_class",
    "co2_kg_per_hour",
    "co2_estimated",
    "is_cargo",
    "is_military",
)
