"""Merging the many small files of frequent landings into few large ones.

Landings add files to ``landed/<column>=<value>/``. Compacting copies the rows of a partition
into a table beside it, whose commit record also names the files it copied. Readers take those
rows from the table and leave the named files out, so they see either the old files or the new
one, and a run that fails changes nothing. Landed files are never altered or removed here; those
that are named can be removed by whatever rule the lake has for old files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.sources.keyed import KeyedTable

TARGET_BYTES = 128 * 1024 * 1024


class CompactedTable:
    """Rows landed in ``landed``, partitioned by the text column ``by``, with their compacted copies in ``folder``."""

    def __init__(self, spark: SparkSession, landed: str, folder: str, schema: str, by: str):
        self.spark, self.landed, self.schema, self.by = spark, landed, f"{schema}, {by} string", by
        self.table = KeyedTable(spark, folder, [], part=by)

    def open_files(self) -> DataFrame:
        """Path, length and partition of the landed files that are not compacted yet. Only their listing is read."""
        try:
            files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{self.landed}/{self.by}=*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], "path string, length bigint, part string")
        files = files.select("path", "length", F.url_decode(F.regexp_extract("path", f"/{self.by}=([^/]*)/[^/]*$", 1)).alias("part"))
        copied = self.table.read_beside("copied")
        return files if copied is None else files.join(copied, "path", "left_anti")

    def _read_files(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).option("basePath", self.landed).parquet(*paths)

    def read(self) -> DataFrame:
        """Every landed row once."""
        paths = [r.path for r in self.open_files().select("path").collect()]
        parts = [self._read_files(paths)] if paths else []
        held = self.table.read()
        parts += [] if held is None else [held]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def compact(self, target_bytes: int = TARGET_BYTES) -> list[str]:
        """Compact the partitions with newly landed files that have more files than their size needs; returns them."""
        files = self.open_files().persist()
        sizes = files.groupBy("part").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
        held = [f"{version}/rows/part={part}" for part, (version, _) in self.table.held_parts().items()]
        if held:
            old = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(held)
            old = old.groupBy(F.regexp_extract("path", "/part=([^/]*)/[^/]*$", 1).alias("part")).agg(F.count(F.lit(1)).alias("held_files"), F.sum("length").alias("held_bytes"))
            sizes = sizes.join(old, "part", "left").select("part", (F.col("files") + F.coalesce("held_files", F.lit(0))).alias("files"), (F.col("bytes") + F.coalesce("held_bytes", F.lit(0))).alias("bytes"))
        needed = F.greatest(F.ceil(F.col("bytes") / target_bytes), F.lit(1))
        due = {r.part: r.needed for r in sizes.withColumn("needed", needed).filter("files > needed").collect()}
        if due:
            copied = files.filter(F.col("part").isin(*due)).select("path")
            paths = sorted(r.path for r in copied.collect())
            batch = self.spark.range(1).select(F.sha2(F.lit("\n".join(paths)), 256)).first()[0]
            self.table.merge(self._read_files(paths), batch, beside={"copied": self.spark.createDataFrame([(p,) for p in paths], "path string")}, files=due)
        files.unpersist()
        return sorted(due)
