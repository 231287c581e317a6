"""The event bus: routing keyed JSON records to datasets and encoding rows as records.

The bus is read as ``(message_id, topic, partition, offset, key, value,
published_at)`` rows, from a table in batch or a file stream in streaming.
A usable record is a JSON object; arrays, scalars, empty and broken values
are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from aerolith.functions.columns import nan_to_null, parse_time

# Topic to dataset for topics that carry one dataset.
TOPIC_DATASETS = {
    "eu-positions": "positions",
    "eu-flights": "flights",
    "eu-fuel": "fuel",
    "eu-metar": "weather",
    "eu-taf": "weather_taf",
    "eu-forecast": "weather_forecast",
}
# Record kinds on the weather topic.
WEATHER_KINDS = {"metar": "weather", "taf": "weather_taf", "forecast": "weather_forecast"}
# Record kinds on the reference topic.
REFERENCE_KINDS = {"airport": "airports", "route": "routes", "aircraft": "aircraft", "emission": "emissions", "holiday": "holidays"}

RECORD = "map<string,string>"


def record_map(value: Column) -> Column:
    """The record as a map of top-level fields (nested values as JSON text); NULL unless a JSON object."""
    return F.from_json(value, RECORD)


def route_dataset(topic: Column, rec: Column) -> Column:
    """Dataset of a record by topic and ``_kind``; NULL when the record is dropped."""
    kind = rec["_kind"]
    has_kind = kind.isNotNull() & (kind != "")
    weather = F.when(has_kind, F.coalesce(_lookup(kind, WEATHER_KINDS), F.lit("weather"))).otherwise(
        F.when(F.map_contains_key(rec, "raw_taf"), F.lit("weather_taf"))
        .when(F.map_contains_key(rec, "is_forecast"), F.lit("weather_forecast"))
        .otherwise(F.lit("weather"))
    )
    reference = F.coalesce(F.when(has_kind, _lookup(kind, REFERENCE_KINDS)), F.lit("reference"))
    out = F.when(topic == "eu-weather", weather).when(topic == "eu-reference", reference)
    out = out.otherwise(_lookup(topic, TOPIC_DATASETS))
    return F.when(rec.isNotNull(), out)


def _lookup(c: Column, table: dict[str, str]) -> Column:
    out = None
    for k, v in table.items():
        out = F.when(c == k, F.lit(v)) if out is None else out.when(c == k, F.lit(v))
    return out


FLIGHT_RECORD = ("callsign", "departure_icao", "arrival_icao", "status", "delay_minutes", "source", "collected_at")


def flight_records(bus: DataFrame) -> DataFrame:
    """The latest record of each flight on the bus, its fields as text, and when it was published."""
    records = bus.filter("topic = 'eu-flights'").withColumn("r", record_map(F.col("value"))).filter(F.col("r")["flight_id"] != "")
    row = F.struct(*[F.col("r")[c].alias(c) for c in FLIGHT_RECORD], "published_at")
    latest = F.max_by(row, F.struct("published_at", "message_id")).alias("row")
    return records.groupBy(F.col("r")["flight_id"].alias("flight_id")).agg(latest).select("flight_id", "row.*")


def conform(rows: DataFrame, schema: StructType) -> DataFrame:
    """``rows`` with the types of ``schema`` in the columns they share; text that does not convert becomes null."""
    types = {f.name: f.dataType for f in schema}
    shaped = lambda c: parse_time(c) if types[c] == TimestampType() else F.col(c).try_cast(types[c])
    return rows.select(*[shaped(f.name).alias(f.name) if f.name in types and f.dataType != types[f.name] else F.col(f.name) for f in rows.schema])


def route_messages(bus: DataFrame) -> DataFrame:
    """Usable records with their dataset: ``message_id, dataset, record, published_at, ingestion_date``."""
    rec = record_map(F.col("value"))
    routed = bus.select(
        "message_id",
        route_dataset(F.col("topic"), rec).alias("dataset"),
        F.col("value").alias("record"),
        "published_at",
        F.date_format("published_at", "yyyy-MM-dd").alias("ingestion_date"),
    )
    return routed.filter(F.col("dataset").isNotNull())


def unusable_messages(bus: DataFrame) -> DataFrame:
    """The messages whose value is not a JSON object, with the reason."""
    value = F.try_parse_json("value")
    reason = (
        F.when(F.trim(F.coalesce("value", F.lit(""))) == "", "empty")
        .when(value.isNull(), "broken JSON")
        .when(F.schema_of_variant(value).startswith("ARRAY"), "an array")
        .otherwise("a single value")
    )
    return bus.filter(record_map(F.col("value")).isNull()).withColumn("reason", reason)


def audit_bus(bus: DataFrame) -> DataFrame:
    """Per topic and partition: messages, offsets that are missing, retries of producers and unusable messages.

    A retry has the key and value of a message at a smaller offset. Values are compared by
    their SHA-256, so that long ones are not shuffled.
    """
    place = ("topic", "partition")
    offset = F.col("offset")
    unusable = F.count_if(record_map(F.col("value")).isNull())
    sums = bus.groupBy(*place).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        (F.max(offset) - F.min(offset) + 1 - F.count_distinct(offset)).alias("missing_offsets"),
        unusable.alias("unusable"),
        F.max("published_at").alias("newest_published_at"),
    )
    same = bus.groupBy(*place, "key", F.sha2("value", 256).alias("digest"), "offset").agg(F.count(F.lit(1)).alias("n"))
    same = same.groupBy(*place, "key", "digest").agg((F.sum("n") - F.min_by("n", "offset")).alias("retries"))
    retries = same.groupBy(*place).agg(F.sum("retries").alias("retries"))
    matched = sums["topic"].eqNullSafe(retries["topic"]) & sums["partition"].eqNullSafe(retries["partition"])
    return sums.join(retries, matched).select(
        sums["topic"], sums["partition"], "messages", "first_offset", "last_offset", "missing_offsets", "retries", "unusable", "newest_published_at"
    )


def normalise_fuel(bus: DataFrame) -> DataFrame:
    """Fuel price records: price from two aliases, region EU and currency EUR by default."""
    rec = record_map(F.col("value"))
    rows = bus.filter(F.col("topic") == "eu-fuel").withColumn("_r", rec).filter(F.col("_r").isNotNull())
    r = F.col("_r")

    def text_or(c: Column, default: str) -> Column:
        return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)

    price = F.coalesce(nan_to_null(r["price_per_litre"].try_cast("double")), nan_to_null(r["price"].try_cast("double")))
    date = F.coalesce(r["date"], F.date_format("published_at", "yyyy-MM-dd"))
    region = text_or(r["region"], "EU")
    return rows.select(
        "message_id",
        date.alias("date"),
        region.alias("region"),
        price.alias("price_per_litre"),
        text_or(r["currency"], "EUR").alias("currency"),
        F.concat(date, F.lit("_"), region).alias("series_key"),
        "published_at",
    )


def to_record(df: DataFrame, extra: dict[str, Column] | None = None) -> Column:
    """A JSON object of the row's non-NULL columns (times as ISO text, NaN as null) plus ``extra`` fields."""
    cols = [F.col(c) for c in df.columns] + [v.alias(k) for k, v in (extra or {}).items()]
    js = F.to_json(F.struct(*cols), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    doubles = [f.name for f in df.schema.fields if f.dataType.simpleString() in ("double", "float")]
    if doubles:
        names = "|".join(doubles)
        js = F.regexp_replace(js, f'"({names})":"NaN"', '"$1":null')
    return js


def encode_positions(positions: DataFrame) -> DataFrame:
    return positions.select(
        F.lit("eu-positions").alias("topic"), F.upper(F.trim("icao24")).alias("key"), to_record(positions).alias("value")
    )


def encode_weather(weather: DataFrame) -> DataFrame:
    k = F.col("kind")
    kind = F.when(k.isin("metar", "forecast", "taf"), k).otherwise(F.lit("metar"))
    return weather.select(
        F.lit("eu-weather").alias("topic"), F.col("station_icao").alias("key"), to_record(weather, {"_kind": kind}).alias("value")
    )


POSITION_BATCH_COLUMNS = {
    "icao24": "string",
    "callsign": "string",
    "aircraft_type": "string",
    "latitude": "double",
    "longitude": "double",
    "altitude": "double",
    "velocity": "double",
    "vertical_rate": "double",
    "on_ground": "boolean",
    "squawk": "string",
    "source": "string",
    "collected_at": "timestamp",
}


def _conform_batch(cols: dict[str, Column], batch: str) -> list[Column]:
    out = [F.lit(batch).alias("batch")]
    for name, t in POSITION_BATCH_COLUMNS.items():
        c = cols.get(name)
        if c is None:
            out.append(F.lit(None).cast(t).alias(name))
        elif name == "collected_at":
            out.append(parse_time(c.cast("string")).alias(name))
        else:
            out.append(c.try_cast(t).alias(name))
    return out


def union_position_batches(positions: DataFrame, bus: DataFrame) -> DataFrame:
    """Positions from the table and from bus records, unioned by name; unconvertible values become NULL."""
    table = positions.select(*_conform_batch({c: F.col(c) for c in positions.columns}, "positions"))
    recs = bus.filter(F.col("topic") == "eu-positions").withColumn("_r", record_map(F.col("value"))).filter(F.col("_r").isNotNull())
    r = F.col("_r")
    from_bus = recs.select(*_conform_batch({c: r[c] for c in POSITION_BATCH_COLUMNS}, "bus"))
    return table.unionByName(from_bus)
