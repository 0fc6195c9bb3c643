"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lapsekit.functions import columns as C


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def results(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_null_tokens_are_exact_matches(spark):
    df = one_column(spark, ["NaT", "", "NA", "#N/A", " NA", "na", "M", None, "nan", "NULL"])
    assert results(df, C.null_tokens_to_null("v")) == [
        None, None, None, None, " NA", "na", "M", None, None, None]


def test_nan_becomes_null(spark):
    df = one_column(spark, [1.5, float("nan"), None, 0.0], "double")
    assert results(df, C.nan_to_null("v")) == [1.5, None, None, 0.0]


def test_short_dates_padded_unpadded_and_century(spark):
    df = one_column(spark, ["01/02/19", "1/2/19", "31/12/68", "1/1/69", "29/02/16", None])
    assert results(df, C.parse_short_date("v")) == [
        dt.date(2019, 2, 1), dt.date(2019, 2, 1), dt.date(2068, 12, 31), dt.date(1969, 1, 1),
        dt.date(2016, 2, 29), None]


@pytest.mark.parametrize("text", ["31/02/19", "2019-04-01", "1/2/2019", "12/13/19"])
def test_impossible_or_foreign_dates(spark, text):
    df = one_column(spark, [text])
    assert results(df, C.parse_short_date("v", strict=False)) == [None]
    with pytest.raises(Exception, match="not a d/m/yy date"):
        df.select(C.parse_short_date("v")).collect()


def test_days_between_is_signed_and_takes_constants(spark):
    df = spark.createDataFrame([(0, dt.date(2019, 1, 10), dt.date(2019, 1, 1)),
                                (1, dt.date(2019, 1, 1), dt.date(2019, 1, 10)),
                                (2, None, dt.date(2019, 1, 1))], "i int, a date, b date")
    assert results(df, C.days_between("a", "b")) == [9, -9, None]
    assert results(df, C.days_between(C.date_lit(dt.date(2019, 2, 1)), "b")) == [31, 22, 31]


def test_elapsed_days_floor_timestamps(spark):
    df = spark.createDataFrame([
        (0, dt.datetime(2024, 1, 31, 0, 0, 1)), (1, dt.datetime(2024, 1, 30, 23, 59)),
        (2, dt.datetime(2024, 2, 1, 12, 0)), (3, None)], "i int, t timestamp_ntz")
    end = F.lit("2024-02-01 00:00:00").cast("timestamp_ntz")
    assert results(df, C.elapsed_days(end, "t")) == [0, 1, -1, None]


def test_cast_strict_int(spark):
    good = one_column(spark, ["1970", "+5", "-12", None])
    assert results(good, C.cast_strict_int("v")) == [1970, 5, -12, None]
    for bad in ["19.5", "abc", " 1970"]:
        with pytest.raises(Exception, match="not an integer"):
            one_column(spark, [bad]).select(C.cast_strict_int("v")).collect()


def test_try_numbers(spark):
    df = one_column(spark, ["12.5", "1.5E-05", "12,50", "ten", "3..0", ".5", "-4", None])
    assert results(df, C.try_decimal("v")) == [12.5, 1.5e-05, None, None, None, 0.5, -4.0, None]
    assert results(df, C.try_integer("v")) == [None, None, None, None, None, None, -4, None]


def test_flags(spark):
    df = one_column(spark, [100.0, 100.5, float("nan"), None, -1.0], "double")
    assert results(df, C.flag_above("v", 100)) == [0, 1, 0, 0, 0]
    codes = one_column(spark, ["10", "13", None, "010", "20"])
    assert results(codes, C.flag_in("v", ["10", "20"])) == [1, 0, 0, 0, 1]


def test_bins_are_right_closed_and_leave_outside_values_null(spark):
    df = one_column(spark, [1900, 1901, 1959, 1960, 2001, 2002, None], "int")
    assert results(df, C.bin_values("v", [1900, 1959, 1984, 2001])) == [None, 0, 0, 1, 2, None, None]


def test_one_hot_drops_first_level(spark):
    df = one_column(spark, [0, 1, 2, None], "int")
    cols = C.one_hot("v", [0, 1, 2], "b")
    assert list(cols) == ["b_1", "b_2"]
    got = [tuple(r) for r in df.orderBy("i").select(*cols.values()).collect()]
    assert got == [(0, 0), (1, 0), (0, 1), (0, 0)]


def test_text_repairs(spark):
    df = one_column(spark, ["f", "F", " F", "Fe male", "U", None, "Ｆ"])
    assert results(df, C.replace_literal("v", "f", "F")) == ["F", "F", " F", "Fe male", "U", None, "Ｆ"]
    assert results(df, C.replace_regex("v", r"\s", "")) == ["f", "F", "F", "Female", "U", None, "Ｆ"]
    assert results(df, C.repair_category("v", "[MF]", "M")) == ["M", "F", " F", "Fe male", "M", None, "M"]


def test_repair_numeric_text(spark):
    df = one_column(spark, ["-12.4", "1,5E-05", "-2,4E-07", "4,7E-08", "3", "1.5E-05", "-0", None])
    assert results(df, C.repair_numeric_text("v")) == [
        -12.4, 0.0, -0.0, 0.0, 3.0, 1.5e-05, -0.0, None]
    with pytest.raises(Exception, match="not a number"):
        one_column(spark, ["ten"]).select(C.repair_numeric_text("v")).collect()


def test_packed_order_sorts_like_the_struct_order(spark):
    rows = [(0, dt.date(2019, 1, 2), 5), (1, dt.date(2019, 1, 2), 3), (2, None, 1),
            (3, dt.date(2016, 1, 1), 99), (4, None, 0), (5, dt.date(1969, 12, 31), 7)]
    df = spark.createDataFrame(rows, "i int, d date, n long")
    by_struct = [r[0] for r in df.orderBy(C.ledger_order("d", "n")).select("i").collect()]
    by_packed = [r[0] for r in df.orderBy(C.packed_ledger_order("d", "n")).select("i").collect()]
    assert by_struct == by_packed == [5, 3, 1, 0, 4, 2]
    with pytest.raises(Exception, match="packable"):
        spark.createDataFrame([(0, dt.date(2019, 1, 1), -1)], "i int, d date, n long") \
            .select(C.packed_ledger_order("d", "n")).collect()


def test_lookup_of_unknown_values_is_null(spark):
    df = one_column(spark, [0, 2, 5, None], "int")
    assert results(df, C.lookup("v", {0: 0, 2: 1})) == [0, 1, None, None]


def test_unknown_column_fails_analysis(spark):
    with pytest.raises(AnalysisException):
        one_column(spark, ["x"]).select(C.null_tokens_to_null("missing")).collect()


def python_short_date(text):
    """Plain-Python reading of d/m/yy text, for comparison."""
    import re

    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", text):
        return None
    d, m, y = (int(p) for p in text.split("/"))
    try:
        return dt.date(y + (1900 if y >= 69 else 2000), m, d)
    except ValueError:
        return None


def test_short_dates_against_python_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    part = st.one_of(st.integers(0, 40).map(str), st.integers(0, 9).map(lambda i: f"0{i}"),
                     st.sampled_from(["", "x", "123", " 1"]))
    text = st.one_of(st.tuples(part, part, st.integers(0, 99).map(lambda y: f"{y:02d}"))
                     .map(lambda t: "/".join(t)), st.text(max_size=8), st.none())
    batches = []

    @settings(max_examples=300, deadline=None)
    @given(text)
    def collect(value):
        batches.append(value)

    collect()
    got = results(one_column(spark, batches), C.parse_short_date("v", strict=False))
    assert got == [python_short_date(v) for v in batches]
