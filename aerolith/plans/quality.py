"""Data quality: layer counts and pass rates, freshness, constraint and range checks, inventory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.columns import parse_time, round_half_up


def _one_row(spark: SparkSession, **cols: Column) -> DataFrame:
    return spark.range(1).select(*[c.alias(n) for n, c in cols.items()])


def quality_report(spark: SparkSession, layers: dict[str, tuple[DataFrame, DataFrame, DataFrame]]) -> DataFrame:
    """Bronze, silver and quarantined rows, pass rate and newest record per source, plus ``overall``.

    ``layers`` maps a source name to ``(bronze, silver, quarantined)``; the
    silver frame must carry a parsed ``collected_at``.
    """
    parts = []
    for source, (bronze, silver, rejected) in layers.items():
        s = silver.agg(F.count(F.lit(1)).alias("silver_rows"), F.max("collected_at").alias("newest_record"))
        parts.append(
            s.select(
                F.lit(source).alias("source"),
                bronze.agg(F.count(F.lit(1))).scalar().alias("bronze_rows"),
                "silver_rows",
                rejected.agg(F.count(F.lit(1))).scalar().alias("quarantined_rows"),
                "newest_record",
            )
        )
    per = parts[0]
    for p in parts[1:]:
        per = per.unionByName(p)
    overall = per.agg(
        F.lit("overall").alias("source"),
        F.sum("bronze_rows").alias("bronze_rows"),
        F.sum("silver_rows").alias("silver_rows"),
        F.sum("quarantined_rows").alias("quarantined_rows"),
        F.max("newest_record").alias("newest_record"),
    )
    both = per.unionByName(overall)
    total = F.col("silver_rows") + F.col("quarantined_rows")
    return both.select(
        "source",
        F.col("bronze_rows").cast("bigint").alias("bronze_rows"),
        F.col("silver_rows").cast("bigint").alias("silver_rows"),
        F.col("quarantined_rows").cast("bigint").alias("quarantined_rows"),
        round_half_up(F.try_divide(F.col("silver_rows").cast("double"), total), 4).alias("pass_rate"),
        "newest_record",
    )


def data_freshness(tables: dict[str, Column], frames: dict[str, DataFrame], now: Column) -> DataFrame:
    """Age of each table's newest load day: STALE over 24 h, WARNING over 12 h, else FRESH.

    ``tables`` maps a table name to the expression giving its load date.
    Tables without any date produce no row.
    """
    out = None
    for name, day in tables.items():
        last = frames[name].agg(F.max(day).alias("last_loaded"))
        secs = (F.unix_seconds(now) - F.unix_seconds(F.col("last_loaded").cast("timestamp"))).cast("bigint")
        part = last.filter(F.col("last_loaded").isNotNull()).select(
            F.lit(name).alias("table_name"),
            "last_loaded",
            secs.alias("staleness_seconds"),
            F.when(secs > 24 * 3600, "STALE").when(secs > 12 * 3600, "WARNING").otherwise("FRESH").alias("freshness_status"),
        )
        out = part if out is None else out.unionByName(part)
    return out


ACCEPTED_STATUSES = ("landed", "scheduled", "cancelled", "diverted", "active", "en-route")


class Rule(NamedTuple):
    """A rule that rows of a table must keep.

    Kinds: ``not_null``; ``unique`` (null passes, every row of a repeated value fails);
    ``accepted_values`` lists them (null passes); ``relationships`` names the table and column
    in which each value must occur (null passes); ``not_empty`` fails once for a table without rows.
    """

    kind: str
    table: str
    column: str = ""
    accepts: tuple[str, ...] = ()
    severity: str = "error"
    name: str = ""

    @property
    def label(self) -> str:
        return self.name or ".".join(x for x in (self.kind, self.table, self.column) if x)


WAREHOUSE_RULES = (
    Rule("not_null", "stage_flights", "flight_id"),
    Rule("unique", "stage_flights", "flight_id"),
    Rule("accepted_values", "stage_flights", "status", ACCEPTED_STATUSES),
    Rule("relationships", "stage_flights", "departure_icao", ("upsert_dim_airport", "airport_icao"), "warn"),
    Rule("not_null", "upsert_dim_airport", "airport_icao"),
    Rule("unique", "upsert_dim_airport", "airport_icao"),
    Rule("not_empty", "upsert_dim_airport", name="at_least_one_airport"),
)


def _failures(rule: Rule) -> Column:
    """The number of failures of a rule that needs the table's rows alone."""
    value = F.col(f"`{rule.column}`") if rule.column else None
    if rule.kind == "not_null":
        return F.count_if(value.isNull())
    if rule.kind == "accepted_values":
        return F.count_if(value.isNotNull() & ~value.isin(*rule.accepts))
    if rule.kind == "not_empty":
        return F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0))
    raise ValueError(f"unknown kind of rule: {rule.kind}")


def check_constraints(tables: dict[str, DataFrame], rules: Sequence[Rule] = WAREHOUSE_RULES) -> DataFrame:
    """One row per rule: test_name, failures, severity and passed.

    All rules of a table that look at one row at a time are counted in one pass. Uniqueness
    groups by the column, so a very common value is counted before it is sent anywhere;
    relationships are an anti-join.
    """
    found = []
    for name in dict.fromkeys(r.table for r in rules):
        df, own = tables[name], [r for r in rules if r.table == name]
        if plain := [r for r in own if r.kind not in ("unique", "relationships")]:
            counted = df.agg(F.array(*[F.struct(F.lit(r.label).alias("test_name"), _failures(r).cast("bigint").alias("failures"), F.lit(r.severity).alias("severity")) for r in plain]).alias("rules"))
            found.append(counted.select(F.inline("rules")))
        for r in own:
            value = F.col(f"`{r.column}`").alias("value") if r.column else None
            if r.kind == "unique":
                failed = df.select(value).filter("value is not null").groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
            elif r.kind == "relationships":
                known = tables[r.accepts[0]].select(F.col(f"`{r.accepts[1]}`").alias("value"))
                failed = df.select(value).filter("value is not null").join(known, "value", "left_anti").withColumn("n", F.lit(1))
            else:
                continue
            found.append(failed.agg(F.lit(r.label).alias("test_name"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failures"), F.lit(r.severity).alias("severity")))
    return reduce(DataFrame.unionByName, found).withColumn("passed", F.col("failures") == 0)


def check_ranges(spark: SparkSession, checks: Sequence[tuple[str, DataFrame, Column]]) -> DataFrame:
    """Count rows failing each range rule; a NULL rule result passes."""
    out = None
    for name, df, ok in checks:
        part = df.agg(F.count_if(~F.coalesce(ok, F.lit(True))).alias("failures")).select(
            F.lit(name).alias("check_name"), F.col("failures").cast("bigint")
        )
        out = part if out is None else out.unionByName(part)
    return out


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, columns and layer (by name prefix) per table."""
    out = None
    for name, df in tables.items():
        layer = (
            "dimension" if name.startswith("dim_") else "fact" if name.startswith("fact_") else "mart" if name.startswith("gold_") else "source"
        )
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.lit(", ".join(df.columns)).alias("columns"),
            F.lit(layer).alias("layer"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def load_day(text_day: Column) -> Column:
    """A load day held as yyyy-MM-dd text, NULL for anything else."""
    return F.to_date(parse_time(text_day))
