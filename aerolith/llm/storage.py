"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.sources.work import fresh_dir

LOOKUP_ROWS = 50_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared checkpoint folder and read from there."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(df: DataFrame, name: str, most: int = LOOKUP_ROWS) -> DataFrame:
    """A stored table of narrow rows, broadcast if it has at most ``most`` of them, else left to a shuffle join."""
    table = stored(df, name)
    return F.broadcast(table) if table.count() <= most else table


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no column of that name."""
    taken = {x.lower() for x in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
