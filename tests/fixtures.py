"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from aerolith.sources.tables import TABLE_NAMES, table_path


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("aerolith-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aerolith-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    yield con
    con.close()


def _norm(v):
    import datetime as dt

    import numpy as np
    import pandas as pd

    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same_rows(spark_df, duck_sql, duck, ordered: bool = False):
    """The Spark result and the DuckDB statement hold the same rows (floats to 6 decimals)."""
    cols = spark_df.columns
    got = [r.asDict() for r in spark_df.collect()]
    want_df = duck.execute(duck_sql).df()
    assert list(want_df.columns) == cols, (list(want_df.columns), cols)
    want = want_df.to_dict("records")
    want = [{k: (None if (not isinstance(v, (list, dict, str)) and v is not None and _isnull(v)) else v) for k, v in r.items()} for r in want]
    if ordered:
        g = [tuple(_norm(r[c]) for c in cols) for r in got]
        w = [tuple(_norm(r[c]) for c in cols) for r in want]
        assert g == w
    else:
        g, w = rows_of(got, cols), rows_of(want, cols)
        assert len(g) == len(w), (len(g), len(w))
        diff = [x for x in g if x not in set(w)][:5]
        assert g == w, diff


def _isnull(v):
    import pandas as pd

    try:
        return bool(pd.isna(v)) and not (isinstance(v, float) and math.isnan(v) and False)
    except (TypeError, ValueError):
        return False
