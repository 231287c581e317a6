"""Writing results: curated zones, serving tables, incremental publishing and file exports.

Tables are Parquet folders. A serving table is a series of immutable
versions ``v-<time>-<id>`` under one folder. After a version is written in
full, a one-row commit record naming it is written beside it; the current
version is the newest one with a commit record. Readers therefore see either
the old or the new table, a failed load leaves the previous version current,
and no path is ever overwritten while it may be read.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version_name(prefix: str = "v") -> str:
    return f"{prefix}-{time.time_ns():020d}-{uuid.uuid4().hex}"


COMMIT_SCHEMA = "version string"


def commit_version(spark: SparkSession, folder: str, version: str, prefix: str = "v") -> None:
    """Record that ``version`` is complete; it becomes visible to readers."""
    spark.createDataFrame([(version,)], COMMIT_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/commit-{prefix}-{version.rsplit('/', 1)[-1]}"
    )


def latest_committed(spark: SparkSession, folder: str, prefix: str = "v") -> str | None:
    """Path of the newest committed version under ``folder``, or None."""
    try:
        records = spark.read.schema(COMMIT_SCHEMA).parquet(f"{folder}/commit-{prefix}-*")
        return records.agg(F.max("version")).collect()[0][0]
    except AnalysisException:
        return None


# ---------------------------------------------------------------- curated zone


def write_curated(df: DataFrame, path: str, partition_col: str = "date") -> None:
    """Date-partitioned Parquet; only the partitions present in ``df`` are replaced."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).option("compression", "zstd").parquet(path)


# ---------------------------------------------------------------- versioned serving tables


def replace_table(df: DataFrame, table_dir: str) -> str:
    """Load ``df`` as a new version of the table; it becomes current once committed."""
    version = f"{table_dir}/{new_version_name()}"
    df.write.mode("errorifexists").parquet(version)
    commit_version(df.sparkSession, table_dir, version)
    return version


def replace_tables(tables: dict[str, DataFrame], folder: str, at_once: int = 8) -> dict[str, DataFrame]:
    """Replace independent tables under ``folder``, several at a time so that small ones fill the cluster; the new tables by name."""
    with ThreadPoolExecutor(at_once) as pool:
        versions = list(pool.map(lambda name: replace_table(tables[name], f"{folder}/{name}"), tables))
    return {name: tables[name].sparkSession.read.parquet(version) for name, version in zip(tables, versions)}


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    return latest_committed(spark, table_dir)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    v = current_version(spark, table_dir)
    return None if v is None else spark.read.parquet(v)


# ---------------------------------------------------------------- publish only on change


def content_fingerprint(df: DataFrame) -> DataFrame:
    """An order-free fingerprint: row count and the sum of 64-bit hashes of whole rows.

    Each row is hashed through its JSON text, so a NULL moving between
    columns changes the hash; summing makes the result independent of row
    order and partitioning. One aggregate, partial on every partition.
    """
    h = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(h.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).cast("string").alias("hash_sum"),
    )


PUBLISH_STATE_SCHEMA = "row_count bigint, hash_sum string, published_at double"


def publish_if_changed(df: DataFrame, table_name: str, serving_dir: str, floor_seconds: float, now: Column) -> DataFrame:
    """Replace the serving copy only when the content changed and the refresh floor has elapsed.

    The publish state (fingerprint and time) is itself a versioned one-row
    table beside the serving table, written only after the new version is in place.
    """
    spark = df.sparkSession
    state_dir = f"{serving_dir}/_state"
    prev = latest_committed(spark, state_dir, "s")
    state = spark.read.schema(PUBLISH_STATE_SCHEMA).parquet(prev).collect()[0] if prev else None
    fp = content_fingerprint(df).collect()[0]
    count, hsum = int(fp["row_count"]), fp["hash_sum"]
    before = (state["row_count"], state["hash_sum"]) if state else (0, "0")
    changed = before != (count, hsum)
    now_s = spark.range(1).select(F.unix_micros(now).alias("t")).collect()[0]["t"] / 1e6
    due = state is None or now_s - state["published_at"] >= floor_seconds
    published = changed and due
    if published:
        replace_table(df, serving_dir)
        state_version = f"{state_dir}/{new_version_name('s')}"
        spark.createDataFrame([(count, hsum, now_s)], PUBLISH_STATE_SCHEMA).coalesce(1).write.parquet(state_version)
        commit_version(spark, state_dir, state_version, "s")
    return spark.createDataFrame(
        [(table_name, count, changed, published)],
        "table_name string, row_count bigint, changed boolean, published boolean",
    )


# ---------------------------------------------------------------- incremental publishing


def increment_since(df: DataFrame, mark: Column | None, limit: int, time_col: str = "collected_at") -> DataFrame:
    """Rows newer than ``mark``, oldest first: the first ``limit`` plus ties with the last one taken.

    ``new_mark`` is the greatest time among the rows taken. The boundary is a
    top-k over the newer rows, not a sort of the whole table.
    """
    t = F.col(time_col)
    newer = df.filter(t.isNotNull() & (t > mark) if mark is not None else t.isNotNull())
    boundary = newer.select(t).orderBy(t.asc()).limit(limit).agg(F.max(time_col)).scalar()
    taken = newer.filter(t <= boundary)
    return taken.withColumn("new_mark", boundary)


def publish_increment(df: DataFrame, folder: str, keys: list[str], limit: int, time_col: str = "collected_at", again_hours: int = 0) -> DataFrame:
    """Upsert the next rows of ``df`` into the serving table in ``folder``; returns them with ``new_mark``.

    The table's commit records the greatest time published, so a run that fails leaves both
    as they were and the next one takes the same rows. ``again_hours`` moves the mark back once.
    """
    from aerolith.sources.keyed import KeyedTable

    table = KeyedTable(df.sparkSession, folder, keys)
    text = table.note()
    mark = None if text is None else F.lit(text).cast("timestamp") - F.make_dt_interval(hours=F.lit(again_hours))
    version = f"{folder}/increment-{new_version_name()}"
    increment_since(df, mark, limit, time_col).write.parquet(version)
    taken = df.sparkSession.read.parquet(version)
    newest = taken.agg(F.date_format(F.max("new_mark"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    if newest is not None:
        table.merge(taken.drop("new_mark"), version, note=max(newest, text or ""))
    return taken


# ---------------------------------------------------------------- file exports


def export_result(df: DataFrame, path: str) -> tuple[str, str]:
    """Write ``df`` as one CSV file with a header and one JSON-lines file.

    Times become ISO-8601 text and NaN is written as NULL (empty in CSV, null
    in JSON). Returns the two folder paths.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        t = f.dataType.simpleString()
        if t in ("double", "float"):
            c = F.nanvl(c, F.lit(None).cast(t))
        elif t == "timestamp":
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        elif t == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(f.name))
    out = df.select(*cols).coalesce(1)
    csv_dir, json_dir = f"{path}/csv", f"{path}/json"
    out.write.mode("errorifexists").option("header", True).option("nullValue", "").option("emptyValue", "").csv(csv_dir)
    out.write.mode("errorifexists").option("ignoreNullFields", False).json(json_dir)
    return csv_dir, json_dir
