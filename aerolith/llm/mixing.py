"""Mixing of sources to target weights by repeating and thinning whole documents.

Each source gets a target number of words. Its repetition rate is the target over
its size: every document is emitted floor(rate) times, and once more if a number
hashed from its id falls under the rate's fraction. Of a fixed set of hash seeds
each source uses the one whose draw comes nearest to its target, so that a few
very long documents do not push a source off it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm.storage import lookup, stored, unused
from aerolith.llm.text import WORD_PATTERN

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Targets from (source, source_size): source, source_size, target.

    Sources in code point order, null last, take the weights in turn. The targets
    add up to all words, but none exceeds ``most`` times its source's size; what a
    capped source leaves is shared among the others by weight. So an uncapped
    source gets ``level * weight``, and the capped ones are those whose cap per
    weight lies under the level. In the order of cap per weight, running sums tell
    the level for each possible border between the two; it rises up to the right
    border and falls after it, so the highest is the level.
    """
    turn = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.partitionBy(F.lit(0)).orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    border = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights))) + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    )
    return border.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", F.least(F.col("cap"), F.col("level") * F.col("weight")).alias("target")
    )


def _copies(rate: Column, key: Column, size: Column, seed: Column, most: int) -> Column:
    drawn = F.pmod(F.xxhash64(key, size, seed), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return F.least(F.floor(rate) + F.when(drawn < rate - F.floor(rate), 1).otherwise(0), F.lit(most)).cast("int")


def repeat_counts(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seeds: int = SEEDS, column: str = "mix") -> DataFrame:
    """All rows and columns of ``docs`` with ``column``: size, source_size, target and copies.

    Needs doc_id, text and source. Texts without words count nothing and are taken
    as often as the rest of their source; a source without any words is left out.
    An existing column of that name is replaced.
    """
    docs = docs.drop(column)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = stored(sized, "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    targets = lookup(targets.withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))), "mix-targets")

    of = lambda left, right: left.join(right, left["source"].eqNullSafe(right["source"])).drop(right["source"])
    draws = [F.sum(F.col("size") * _copies(F.col("rate"), F.col("doc_id"), F.col("size"), F.lit(k), most)) for k in range(seeds)]
    drawn = of(sized, targets).groupBy("source").agg(F.first("target").alias("target"), F.array(*draws).alias("taken"))
    off = F.transform("taken", lambda x, k: F.struct(F.abs(x - F.col("target")).alias("off"), k.alias("seed")))
    seed = drawn.select("source", F.array_min(off)["seed"].alias("seed"))
    source, rate, words = (unused(docs, f"mix_{x}") for x in ("source", "rate", "size"))
    plan = of(targets, seed).select(F.col("source").alias(source), F.struct("source_size", "target", "rate", "seed").alias(rate))
    plan = lookup(plan, "mix-plan")

    joined = docs.join(plan, docs["source"].eqNullSafe(plan[source])).withColumn(words, word_count(F.col("text")))
    copies = _copies(F.col(f"{rate}.rate"), F.col("doc_id"), F.col(words), F.col(f"{rate}.seed"), most)
    mix = F.struct(F.col(words).alias("size"), f"{rate}.source_size", f"{rate}.target", copies.alias("copies"))
    return joined.withColumn(column, mix).drop(source, rate, words)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The mixed documents themselves: each row as often as its source's rate says, columns as before."""
    mix = unused(docs, "mix")
    counted = repeat_counts(docs, weights, most, column=mix).filter(F.col(f"{mix}.copies") > 0)
    return counted.withColumn(mix, F.explode(F.array_repeat(F.lit(0), F.col(f"{mix}.copies")))).drop(mix)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document: doc_id, size, source_size, target, taken, copies."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return repeat_counts(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies"
    )
