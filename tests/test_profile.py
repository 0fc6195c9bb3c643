"""The one-pass column profile against plain Python over small rows built here."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapsekit.operators.imputation import fit_fill_values, profile_columns

ROWS = [
    ("M", dt.date(2019, 1, 2), 1.0, None, 5),
    ("F", dt.date(2019, 1, 2), None, None, 7),
    ("F", dt.date(2018, 5, 1), 3.0, None, 9),
    ("M", None, 2.5, None, None),
    (None, dt.date(2018, 5, 1), 4.0, None, 12),
    (None, None, None, None, 5),
]
SCHEMA = "gender string, day date, amount double, unknown double, code int"


def brute_mode(values):
    counts = Counter(v for v in values if v is not None)
    if not counts:
        return None
    top = max(counts.values())
    return min(v for v, n in counts.items() if n == top)


def test_profile_matches_plain_python(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = profile_columns(df, ["gender", "day"], ["amount", "unknown"], domains={
        "band": ("day", lambda day: F.year(day) - 2018),
        "only_f": ("gender", lambda gender: F.when(gender == "F", 7))})

    cols = list(zip(*ROWS))
    gender, day, amount, unknown, _ = cols
    # A tie between M and F (two rows each) goes to the smaller text.
    assert got["gender"].mode == brute_mode(gender) == "F"
    assert got["gender"].missing == 2
    assert got["day"].mode == brute_mode(day)
    assert got["day"].missing == 2
    known = [a for a in amount if a is not None]
    assert got["amount"].mean == pytest.approx(sum(known) / len(known))
    assert got["amount"].missing == len(amount) - len(known)
    assert got["unknown"].mean is None and got["unknown"].missing == len(unknown)
    assert got["band"].values == (0, 1)
    assert got["band"].missing == sum(d is None for d in day)
    assert got["only_f"].values == (7,)
    assert got["only_f"].missing == sum(g != "F" for g in gender)


def test_means_without_a_mode_column(spark):
    got = profile_columns(spark.createDataFrame(ROWS, SCHEMA), mean_columns=["code", "unknown"])
    assert got["code"].mean == pytest.approx(38 / 5) and got["code"].missing == 1
    assert got["unknown"].mean is None


def test_profile_of_an_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    got = profile_columns(df, ["gender"], ["amount"])
    assert got["gender"].mode is None and got["amount"].mean is None


def test_fill_values_in_table_order(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    fills = fit_fill_values(df, mode_columns=["day", "gender"], mean_columns=["amount"])
    assert list(fills.values) == ["gender", "day", "amount"]
    assert fills.values["gender"] == "F"


def test_profile_rejects_numbers_as_mode_columns(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    with pytest.raises(TypeError):
        profile_columns(df, ["amount"])
