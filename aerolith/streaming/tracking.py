"""Routes learned online: each position gets a route from what its callsign flew before.

What is known of a callsign (the airport it was last seen at, since when, and the airport
pairs it has flown) lies in a keyed table between micro-batches. A batch's rows are sorted
behind what is known of their callsign and folded as a stream, so a task holds one callsign's
pairs and never all its rows. Labels and knowledge are committed together under the batch's
number: a batch that runs again after a restart changes nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.columns import parse_time
from aerolith.operators.geo import estimate_legs
from aerolith.operators.reference import load_airports
from aerolith.sources.keyed import KeyedTable
from aerolith.sources.tables import read_table
from aerolith.streaming.jobs import read_stream, run_once

IDLE_MICROS = 12 * 3600 * 1_000_000  # an airport seen longer ago starts no pair

KNOWN = ("cs", "anchor", "since", "pairs")
LABELS = ("icao24", "callsign", "collected_at", "received_at", "route_origin", "route_destination", "route_source", "route")
ROWS = (
    "cs string, anchor string, since bigint, pairs array<struct<origin:string,destination:string,count:bigint,first_learned:bigint>>, "
    "icao24 string, callsign string, collected_at string, received bigint, origin string, destination string, source string"
)


def label(row: dict, pairs: list[dict]) -> None:
    """Fill the row's missing ends from the most frequent pair that agrees with the known ones."""
    origin, destination = row["origin"], row["destination"]
    agreeing = [p for p in pairs if origin in (None, p["origin"]) and destination in (None, p["destination"])]
    if agreeing:
        best = min(agreeing, key=lambda p: (-p["count"], p["first_learned"], p["origin"], p["destination"]))
        row["origin"], row["destination"] = best["origin"], best["destination"]
    row["source"] = "typical" if agreeing else "estimated" if origin or destination else "none"


def learn(known: dict, origin: str | None, destination: str | None, at: int) -> None:
    """Count a pair when the callsign turns up at another airport than the one it was last seen at."""
    airport = origin or destination
    if known["anchor"] is not None and at - known["since"] > IDLE_MICROS:
        known["anchor"] = None
    if known["anchor"] == airport and not origin:
        return  # still arriving there
    if known["anchor"] not in (None, airport):
        flown = next((p for p in known["pairs"] if (p["origin"], p["destination"]) == (known["anchor"], airport)), None)
        if flown is None:
            flown = {"origin": known["anchor"], "destination": airport, "count": 0, "first_learned": at}
            known["pairs"].append(flown)
        flown["count"] += 1
    known["anchor"], known["since"] = airport, at


def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label sorted rows one by one; behind each callsign's rows comes what is known of it now.

    A row with ``pairs`` holds what was known before and comes first.
    """
    known = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if known is None or known["cs"] != row["cs"]:
                out += [known] if known else []
                known = {"cs": row["cs"], "anchor": row["anchor"], "since": row["since"], "pairs": row["pairs"] or []}
            if row["pairs"] is not None:
                continue
            origin, destination = row["origin"], row["destination"]
            label(row, known["pairs"])
            if (origin or destination) and row["since"] is not None:
                learn(known, origin, destination, row["since"])
            out.append(row)
        yield pa.RecordBatch.from_pylist(out, schema=batch.schema)
    if known:
        yield pa.RecordBatch.from_pylist([known], schema=batch.schema)


def route_table(spark: SparkSession, folder: str) -> KeyedTable:
    """What is known per callsign; the labels of all positions lie beside it under ``labels``."""
    return KeyedTable(spark, f"{folder}/routes", ["cs"])


def track_routes(spark: SparkSession, root: str, folder: str) -> None:
    """Label all positions landed since the last run and learn from them, in order of arrival.

    Rows count in order of ``received_at`` within a micro-batch, and files in the order they
    landed. Positions without a callsign teach nothing and keep the ends that they show.
    """
    table = route_table(spark, folder)
    airports = load_airports(read_table(spark, root, "airports"))
    columns = [c.split()[0] for c in ROWS.split(", ")]
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

    def write(batch: DataFrame, batch_id: int) -> None:
        legs = estimate_legs(batch, airports).select(
            F.upper(F.trim("callsign")).alias("cs"), F.unix_micros(parse_time("collected_at")).alias("since"), "icao24", "callsign", "collected_at",
            F.unix_micros("received_at").alias("received"), F.col("origin_icao").alias("origin"), F.col("destination_icao").alias("destination"),
        )
        named = F.coalesce(F.col("cs") != "", F.lit(False))
        rows = legs.filter(named)
        held = table.read()
        if held is not None:
            rows = rows.unionByName(held.select(*KNOWN).join(rows.select("cs").distinct(), "cs", "left_semi"), allowMissingColumns=True)
        rows = spark.createDataFrame([], ROWS).unionByName(rows, allowMissingColumns=True).select(columns)
        order = ["cs", F.col("pairs").isNull(), F.col("received").asc_nulls_last(), "since", "icao24", "origin", "destination", "collected_at"]
        followed = rows.repartition("cs").sortWithinPartitions(*order).mapInArrow(follow, ROWS).persist()
        shown = F.when(F.coalesce("origin", "destination").isNull(), "none").otherwise("estimated")
        labelled = followed.filter("pairs is null").unionByName(legs.filter(~named).withColumn("source", shown), allowMissingColumns=True)
        route = F.concat(F.coalesce("origin", F.lit("?")), F.lit(" → "), F.coalesce("destination", F.lit("?")))
        labels = labelled.select(
            "icao24", "callsign", "collected_at", F.timestamp_micros("received").alias("received_at"), F.col("origin").alias("route_origin"),
            F.col("destination").alias("route_destination"), F.col("source").alias("route_source"), F.when(F.col("source") != "none", route).alias("route"),
        )
        table.merge(followed.filter("pairs is not null").select(*KNOWN), str(batch_id), beside={"labels": labels})
        followed.unpersist()

    run_once(read_stream(spark, root, "positions").writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(write))


def learned_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """How often each callsign flew each pair of airports so far."""
    held = route_table(spark, folder).read()
    if held is None:  # nothing has landed yet
        return spark.createDataFrame([], "callsign string, origin string, destination string, count bigint")
    return held.select(F.col("cs").alias("callsign"), F.inline("pairs")).drop("first_learned")
