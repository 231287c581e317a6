"""DataFrame-level helpers: de-duplication, quarantine splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.columns import col_

def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first in ``order``.

    Written as ``row_number() = 1``; Spark plans a partial WindowGroupLimit
    before the shuffle, so each map task sends at most one row per key and a
    hot key cannot pile up in a single reducer.
    """
    w = Window.partitionBy(*[col_(k) for k in keys]).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def split_quarantine(df: DataFrame, rule: Column, reason: Column, now: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows on a rule into (valid, rejected).

    A NULL rule result counts as a failure, so every row lands in exactly one
    output. Rejected rows gain ``quarantine_reason`` and ``quarantined_at``.
    """
    ok = F.coalesce(rule, F.lit(False))
    valid = df.filter(ok)
    stamp = now if now is not None else F.current_timestamp()
    rejected = df.filter(~ok).withColumn("quarantine_reason", reason).withColumn("quarantined_at", stamp)
    return valid, rejected
