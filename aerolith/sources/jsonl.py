"""JSON Lines files, one record a line, in folders named after their source and day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.sources.bus import record_map

FOLDERS = r"([^/]+)/([^/]+)/[^/]+$"
LANDED = "record string, usable boolean, source string, ingestion_date string"
FILES_PER_BATCH = 1000


def with_records(lines: DataFrame) -> DataFrame:
    """Lines of text files as records: record (the line), usable, source and ingestion_date.

    A usable line holds a JSON object. Its day is its own ``ingestion_date``, or else the
    name of the file's folder; the folder around that names the source. Both may be written
    as ``name=value``. Blank lines are left out.
    """
    path = F.col("_metadata.file_path")
    folder = lambda k: F.url_decode(F.regexp_replace(F.regexp_extract(path, FOLDERS, k), "^[^=]*=", ""))
    record = record_map(F.col("value"))
    own = F.when(record["ingestion_date"] != "", record["ingestion_date"])
    return lines.filter(F.trim("value") != "").select(
        F.col("value").alias("record"), record.isNotNull().alias("usable"), folder(1).alias("source"), F.coalesce(own, folder(2)).alias("ingestion_date")
    )


def read_jsonl(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The records in all files of ``path``/source/day, and the lines that hold none."""
    lines = with_records(spark.read.option("lineSep", "\n").text(f"{path}/*/*"))
    return lines.filter("usable").drop("usable"), lines.filter("not usable").drop("usable")


def land_jsonl(spark: SparkSession, path: str, lake: str, checkpoint: str) -> None:
    """Append the files of ``path``/source/day that no earlier run landed to the Parquet table ``lake``.

    The checkpoint remembers the files, and the table's log tells which of its own are whole,
    so a run that stops neither loses nor repeats a file. Lines without a record lie in
    partitions of their own.
    """
    files = spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", FILES_PER_BATCH).text(f"{path}/*/*")
    writer = with_records(files).writeStream.format("parquet").partitionBy("usable", "source", "ingestion_date")
    query = writer.option("path", lake).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def landed(spark: SparkSession, lake: str, usable: bool = True) -> DataFrame:
    """The landed records, source, ingestion_date and record, or the lines that hold none."""
    try:
        rows = spark.read.schema(LANDED).parquet(lake)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], LANDED)
    return rows.filter(F.col("usable") == usable).select("source", "ingestion_date", "record")
