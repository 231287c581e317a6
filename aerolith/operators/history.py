"""Histories told from what was reported over time: flown flights and versions of reference records.

Both look from each row to the one before it. An airframe or a record that reports all the
time would pile its whole history up in one task, so rows are compared within a day first.
What is left of a day, its runs or its changes, is small and is compared over all days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.columns import haversine_km, seconds_between

# ---------------------------------------------------------------- flown flights


def reconstruct_flights(fixes: DataFrame, gap_minutes: float = 60.0) -> DataFrame:
    """One row per flight: an airframe's fixes in the air, up to one on the ground or a longer gap.

    ``fixes`` are valid positions with their legs and emissions. Of several fixes of an
    airframe at one instant the one landed last counts, then the southernmost, then the
    westernmost. Fixes without a time are left out.
    """
    on_ground = F.coalesce("on_ground", F.lit(False)).alias("on_ground")
    rate = F.coalesce("co2_kg_per_hour", F.lit(0.0)).alias("rate")
    daily = fixes.filter("collected_at is not null").select(
        "icao24", F.to_date("collected_at").alias("day"), "collected_at", "received_at", "latitude", "longitude", on_ground, "origin_icao", "destination_icao", rate
    ).repartition("icao24", "day")
    per_instant = Window.partitionBy("icao24", "day", "collected_at").orderBy(F.desc("received_at"), "latitude", "longitude", "on_ground", "origin_icao", "destination_icao", "rate")
    daily = daily.withColumn("nth", F.row_number().over(per_instant)).filter("nth = 1")

    in_day = Window.partitionBy("icao24", "day").orderBy("collected_at")
    fix = F.struct("collected_at", "latitude", "longitude", "on_ground", "rate")
    daily = daily.withColumn("fix", fix).withColumn("before", F.lag("fix").over(in_day))
    starts = _starts(F.col("before"), F.col("fix"), gap_minutes)
    km, kg = _between(F.col("before"), F.col("fix"))
    runs = (
        daily.withColumn("starts", starts)
        .withColumn("run", F.sum(F.col("starts").cast("int")).over(in_day))
        .groupBy("icao24", "day", "run")
        .agg(
            F.min_by("fix", "collected_at").alias("first"),
            F.max_by("fix", "collected_at").alias("last"),
            F.count(F.lit(1)).alias("fixes"),
            F.min_by("origin_icao", F.when(F.col("origin_icao").isNotNull(), F.col("collected_at"))).alias("origin"),
            F.max_by("destination_icao", F.when(F.col("destination_icao").isNotNull(), F.col("collected_at"))).alias("destination"),
            F.sum(F.when(~F.col("starts"), km)).alias("km"),
            F.sum(F.when(~F.col("starts"), kg)).alias("kg"),
        )
    )

    over_days = Window.partitionBy("icao24").orderBy("first.collected_at")
    runs = runs.withColumn("before", F.lag("last").over(over_days))
    km, kg = _between(F.col("before"), F.col("first"))
    runs = runs.withColumn("starts", _starts(F.col("before"), F.col("first"), gap_minutes))
    runs = runs.withColumn("flight", F.sum(F.col("starts").cast("int")).over(over_days))
    added = lambda within, link: F.sum(F.coalesce(within, F.lit(0.0)) + F.when(F.col("starts"), 0.0).otherwise(link))
    start = F.col("first.collected_at")
    return (
        runs.filter("not first.on_ground")
        .groupBy("icao24", "flight")
        .agg(
            F.min(start).alias("first_seen"),
            F.max("last.collected_at").alias("last_seen"),
            F.sum("fixes").alias("fixes"),
            F.min_by("origin", F.when(F.col("origin").isNotNull(), start)).alias("departure_icao"),
            F.max_by("destination", F.when(F.col("destination").isNotNull(), start)).alias("arrival_icao"),
            added(F.col("km"), km).alias("distance_km"),
            added(F.col("kg"), kg).alias("co2_kg"),
        )
        .drop("flight")
    )


def _starts(before: Column, fix: Column, gap_minutes: float) -> Column:
    """Whether a fix does not go on with the run of the fix before it."""
    gap = seconds_between(fix["collected_at"], before["collected_at"]) > gap_minutes * 60
    return before.isNull() | (before["on_ground"] != fix["on_ground"]) | (~fix["on_ground"] & gap)


def _between(before: Column, fix: Column) -> tuple[Column, Column]:
    """Kilometres flown and carbon dioxide emitted, in kg, from one fix to the next."""
    hours = seconds_between(fix["collected_at"], before["collected_at"]) / 3600
    return haversine_km(before["latitude"], before["longitude"], fix["latitude"], fix["longitude"]), before["rate"] * hours


# ---------------------------------------------------------------- versions of records

# Fields that say how a record came, not what it holds.
DELIVERY_FIELDS = ("_kind", "collected_at")


def record_content(record: Column) -> Column:
    """A JSON object as text that is the same for equal objects, without the fields on its delivery."""
    fields = F.map_filter(F.from_json(record, "map<string,variant>"), lambda name, _: ~name.isin(*DELIVERY_FIELDS))
    return F.coalesce(F.to_json(F.try_parse_json(F.to_json(fields))), record)


def record_versions(records: DataFrame) -> DataFrame:
    """Every version of each record, ``dataset`` and ``natural_key`` naming it, with the time it was valid.

    A record that is sent again unchanged adds no version; one that returns to older values does.
    """
    keys = ("dataset", "natural_key")
    sent = (F.col("published_at"), F.col("message_id"))
    rows = records.select(*keys, "record", "published_at", "message_id", F.to_date("published_at").alias("day"), F.sha2(record_content(F.col("record")), 256).alias("content"))
    for window in (Window.partitionBy(*keys, "day"), Window.partitionBy(*keys)):
        before = F.lag("content").over(window.orderBy(*sent))
        # the last change of a day holds what its last record held, so the next day can be compared with it
        rows = rows.withColumn("changed", ~F.col("content").eqNullSafe(before)).filter("changed")
    ordered = Window.partitionBy(*keys).orderBy(*sent)
    until = F.lead("published_at").over(ordered)
    return rows.select(
        *keys,
        F.row_number().over(ordered).alias("version"),
        "record",
        F.col("published_at").alias("valid_from"),
        until.alias("valid_to"),
        F.lead("message_id").over(ordered).isNull().alias("is_current"),
    )
