"""Per-position fuel burn and CO2 from a kinematic fuel grid, a flat rate or a default type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.functions.columns import nan_to_null, round_half_up
from aerolith.operators.reference import CO2_PER_KG_FUEL, FUEL_DENSITY_KG_PER_L

# Pseudo types of ground vehicles and towers: they burn no fuel.
GROUND_PSEUDO_TYPES = ("GND", "GRND", "TWR", "TOWER")
# Type whose flat rate stands in, flagged estimated, for types without data.
DEFAULT_TYPE = "A320"

# Fuel grid bands: climb rate (ft/min), altitude (ft) and ground speed (kt).
CLIMB_BANDS = (-1500.0, 0.0, 1500.0)
ALTITUDE_BANDS = tuple(float(a) for a in range(0, 40001, 5000))
SPEED_BANDS = (150.0, 250.0, 350.0, 450.0)


def nearest_band(x: Column, first: float, step: float, count: int) -> Column:
    """Index of the nearest of ``count`` evenly spaced bands; halfway goes to the lower band."""
    idx = F.ceil((x - F.lit(first)) / F.lit(step) - F.lit(0.5))
    return F.least(F.greatest(idx, F.lit(0)), F.lit(count - 1)).cast("int")


def position_emissions(positions: DataFrame, fuel_burn: DataFrame) -> DataFrame:
    """Add ``fuel_burn_kg_per_hour, co2_kg_per_hour, co2_estimated``.

    Ground pseudo types burn nothing. A type with a grid uses its taxi rate on
    the ground, else the nearest grid cell unless altitude and speed are both
    unknown (a missing altitude or speed takes the top band, a missing climb
    rate counts as level). Otherwise the type's flat rate, else the default
    type's flat rate flagged as estimated.
    """
    fb = (
        fuel_burn.select(
            F.upper(F.trim("aircraft_type")).alias("_code"),
            F.col("cruise_lph").alias("_cruise"),
            F.col("taxi_kgph").alias("_taxi"),
            F.col("flow").alias("_flow"),
        )
    )
    default_cruise = fuel_burn.filter(F.upper(F.trim("aircraft_type")) == DEFAULT_TYPE).agg(F.max("cruise_lph")).scalar()
    df = positions.withColumn("_code", F.upper(F.trim("aircraft_type"))).join(fb, "_code", "left")
    alt = nan_to_null("altitude")
    spd = nan_to_null("velocity")
    vr = F.coalesce(nan_to_null("vertical_rate"), F.lit(0.0))
    ci = nearest_band(vr, CLIMB_BANDS[0], 1500.0, len(CLIMB_BANDS))
    ai = F.when(alt.isNull(), F.lit(len(ALTITUDE_BANDS) - 1)).otherwise(nearest_band(alt, 0.0, 5000.0, len(ALTITUDE_BANDS)))
    si = F.when(spd.isNull(), F.lit(len(SPEED_BANDS) - 1)).otherwise(nearest_band(spd, SPEED_BANDS[0], 100.0, len(SPEED_BANDS)))
    cell = F.get(F.get(F.get(F.col("_flow"), ci), ai), si)
    has_grid = F.col("_flow").isNotNull()
    on_ground = F.coalesce(F.col("on_ground"), F.lit(False))
    grid_fuel = F.when(has_grid & on_ground, F.col("_taxi")).when(
        has_grid & ~(alt.isNull() & spd.isNull()), cell
    )
    flat = F.col("_cruise") * F.lit(FUEL_DENSITY_KG_PER_L)
    fallback = default_cruise * F.lit(FUEL_DENSITY_KG_PER_L)
    ground = F.coalesce(F.col("_code").isin(*GROUND_PSEUDO_TYPES), F.lit(False))
    fuel = (
        F.when(ground, F.lit(0.0))
        .when(grid_fuel.isNotNull(), round_half_up(grid_fuel, 1))
        .when(flat.isNotNull(), round_half_up(flat, 1))
        .otherwise(round_half_up(fallback, 1))
    )
    estimated = ~ground & grid_fuel.isNull() & flat.isNull()
    out = df.withColumn("fuel_burn_kg_per_hour", fuel)
    out = out.withColumn("co2_kg_per_hour", round_half_up(F.col("fuel_burn_kg_per_hour") * F.lit(CO2_PER_KG_FUEL), 1))
    out = out.withColumn("co2_estimated", estimated)
    return out.drop("_code", "_cruise", "_taxi", "_flow")
