"""Shared fixtures: one local Spark session, the table folders and a DuckDB view of them.

The tables live below the folder named by the ``TEST_DATA_DIR`` environment
variable: ``sf0.001`` (smallest scale) and ``odd`` (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import datetime as dt
import math
import os
import sys

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[8]")
               .appName("lapsekit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    # A local session has no shared folder; give it one for the tables jobs write.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return table_folder("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return table_folder("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of ``folder`` as a view under its table name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS "
                        f"SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def norm(v):
    """A value in a comparable form: numbers rounded to 6 places, NaN as null, dates as dates."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float)):
        v = float(v)
        if math.isnan(v):
            return None
        return round(v + 1e-9, 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = v.to_pydatetime() if isinstance(v, pd.Timestamp) else v
        return v.date() if v.time() == dt.time(0) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def sorted_rows(rows) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def frame_rows(df: pd.DataFrame) -> list[tuple]:
    return sorted_rows(df.itertuples(index=False, name=None))
