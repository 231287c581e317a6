"""Route memory: learn which airport pairs a callsign flies, and fill missing route ends.

Learning folds a callsign's legs in time order with an anchor airport A and
an anchor time t. After any leg, A is that leg's airport, so a pair A -> X
can only be counted where the airport changes between consecutive legs: at
the first leg of a *run* of legs at one airport. Whether it counts depends on
the anchor time at the end of the previous run (the anchor is cleared after
more than 12 h). Within a run, an origin leg sets t; destination legs after
the last origin leg reset t only when more than 12 h after it, a short
recurrence folded over that tail of the run alone. So the job is: number
runs with a window, fold each run's tail, then compare consecutive runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ANCHOR_TTL_SECONDS = 12 * 3600


def legs_for_learning(legs: DataFrame) -> DataFrame:
    """Legs with an airport end and a non-empty callsign: ``cs, s, r, kind, airport``."""
    cs = F.upper(F.trim("callsign"))
    return legs.filter(
        (F.col("origin_icao").isNotNull() | F.col("destination_icao").isNotNull())
        & (cs != "")
        & F.col("_event_time").isNotNull()
    ).select(
        cs.alias("cs"),
        F.col("_event_time").alias("s"),
        F.col("received_at").alias("r"),
        F.when(F.col("origin_icao").isNotNull(), F.lit("O")).otherwise(F.lit("D")).alias("kind"),
        F.coalesce("origin_icao", "destination_icao").alias("airport"),
    )


def learn_routes(legs: DataFrame, ttl_seconds: int = ANCHOR_TTL_SECONDS) -> DataFrame:
    """Pair counts per callsign: ``callsign, origin, destination, count, first_learned``.

    ``legs`` are estimate-legs rows with ``callsign, received_at, origin_icao,
    destination_icao`` and the parsed event time in ``_event_time``.
    """
    lg = legs_for_learning(legs)
    order = [F.col("s"), F.col("r").asc_nulls_last(), F.col("kind"), F.col("airport")]
    w = Window.partitionBy("cs").orderBy(*order)
    lg = lg.withColumn("_new_run", F.coalesce(F.lag("airport").over(w) != F.col("airport"), F.lit(True)))
    lg = lg.withColumn("run", F.sum(F.col("_new_run").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = lg.groupBy("cs", "run").agg(
        F.first("airport").alias("airport"),
        F.min("s").alias("first_s"),
        F.max(F.when(F.col("kind") == "O", F.col("s"))).alias("last_origin_s"),
    )
    runs = runs.withColumn("seg_start", F.coalesce("last_origin_s", "first_s"))
    # The run tail: destination legs after the segment start, folded in time order.
    tails = (
        lg.join(runs.select("cs", "run", "seg_start"), ["cs", "run"])
        .filter((F.col("kind") == "D") & (F.col("s") > F.col("seg_start")))
        .groupBy("cs", "run")
        .agg(F.array_sort(F.collect_list(F.unix_micros("s"))).alias("_tail"))
    )
    ttl = F.lit(ttl_seconds * 1_000_000)
    runs = runs.join(tails, ["cs", "run"], "left").withColumn(
        "t_end",
        F.aggregate(
            F.coalesce(F.col("_tail"), F.array().cast("array<bigint>")),
            F.unix_micros("seg_start"),
            lambda t, x: F.when(x - t > ttl, x).otherwise(t),
        ),
    )
    wr = Window.partitionBy("cs").orderBy("run")
    steps = runs.select(
        "cs",
        F.lag("airport").over(wr).alias("origin"),
        F.col("airport").alias("destination"),
        F.lag("t_end").over(wr).alias("_prev_t"),
        "first_s",
    )
    counted = steps.filter(F.col("origin").isNotNull() & (F.unix_micros("first_s") - F.col("_prev_t") <= ttl))
    return counted.groupBy(F.col("cs").alias("callsign"), "origin", "destination").agg(
        F.count(F.lit(1)).alias("count"), F.min("first_s").alias("first_learned")
    )


def resolve_routes(legs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Fill missing ends from the callsign's most frequent agreeing pair.

    Each callsign's pairs are grouped into one small array (a callsign flies
    few airport pairs), broadcast when its size allows, and the best agreeing
    pair is picked with array functions, so positions are not shuffled.
    """
    per_cs = pairs.groupBy(F.col("callsign").alias("_cs")).agg(
        F.collect_list(
            F.struct(
                (-F.col("count")).alias("neg_count"),
                F.col("first_learned"),
                F.col("origin"),
                F.col("destination"),
            )
        ).alias("_pairs")
    )
    j = legs.withColumn("_cs", F.upper(F.trim("callsign"))).join(per_cs, "_cs", "left")
    o, d = F.col("origin_icao"), F.col("destination_icao")
    agree = F.filter(
        F.coalesce(F.col("_pairs"), F.array().cast(per_cs.schema["_pairs"].dataType)),
        lambda p: (o.isNull() | (p["origin"] == o)) & (d.isNull() | (p["destination"] == d)),
    )
    best = F.array_min(agree)
    j = j.withColumn("_best", best)
    ro = F.coalesce(o, F.col("_best.origin"))
    rd = F.coalesce(d, F.col("_best.destination"))
    source = (
        F.when(ro.isNull() & rd.isNull(), "none")
        .when(F.col("_best").isNotNull() & ro.isNotNull() & rd.isNotNull(), "typical")
        .otherwise("estimated")
    )
    route = F.when(
        source != "none",
        F.concat(F.coalesce(ro, F.lit("?")), F.lit(" → "), F.coalesce(rd, F.lit("?"))),
    )
    return j.select(
        "*",
        ro.alias("route_origin"),
        rd.alias("route_destination"),
        source.alias("route_source"),
        route.alias("route"),
    ).drop("_cs", "_pairs", "_best")


def route_segments(resolved: DataFrame, airports: DataFrame) -> DataFrame:
    """Map endpoints for each live aircraft's route: the latest row per airframe with a known destination."""
    w = Window.partitionBy("_id").orderBy(F.col("_event_time").desc_nulls_last(), F.col("received_at").desc_nulls_last())
    latest = (
        resolved.withColumn("_id", F.upper(F.trim("icao24")))
        .withColumn("_rn", F.row_number().over(w))
        .filter((F.col("_rn") == 1) & F.col("route_destination").isNotNull())
    )
    pts = airports.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.upper("icao").alias("icao"), "latitude", "longitude", "airport_id"
    )
    pts = (
        pts.withColumn("_rn", F.row_number().over(Window.partitionBy("icao").orderBy("airport_id"))).filter("_rn = 1")
    )
    po = pts.select(F.col("icao").alias("route_origin"), F.col("latitude").alias("_olat"), F.col("longitude").alias("_olon"))
    pd_ = pts.select(F.col("icao").alias("route_destination"), F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"))
    j = latest.join(po, "route_origin", "left").join(pd_, "route_destination", "inner")
    found = F.col("_olat").isNotNull()
    return j.select(
        F.col("_id").alias("icao24"),
        "route_origin",
        "route_destination",
        F.when(found, F.col("_olat")).otherwise(F.col("latitude")).alias("from_latitude"),
        F.when(found, F.col("_olon")).otherwise(F.col("longitude")).alias("from_longitude"),
        "to_latitude",
        "to_longitude",
    )
