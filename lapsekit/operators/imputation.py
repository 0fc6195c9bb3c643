"""Learned fill values: the most frequent value of text and date columns, the mean of numbers.

Statistics are global and weighted by record, so busy customers count more.
All of a table's statistics come from one pass that counts (column, value)
pairs with a keyed aggregation and sums the numbers beside them, so the work is
spread over the distinct values; a global ``mode`` would instead merge every
task's map of distinct values in one final task. Only one row per column
reaches the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_SORTABLE_TEXT = (T.StringType, T.DateType)


@dataclass(frozen=True)
class ColumnProfile:
    """What one pass over a table learned about one column or expression."""

    mode: object = None          # most frequent non-null value (ties go to the smallest)
    missing: int = 0             # rows where it is null
    mean: float | None = None    # mean of the non-null values (mean columns only)
    values: tuple = ()           # distinct non-null results (domains only)


def profile_columns(df: DataFrame, mode_columns: Sequence[str] = (),
                    mean_columns: Sequence[str] = (),
                    domains: dict[str, tuple[str, Callable[[Column], Column]]] | None = None,
                    ) -> dict[str, ColumnProfile]:
    """Most frequent values, missing counts, means and small value sets, in one pass.

    Every row emits one (name, value) entry per mode column; the first of them
    also carries the row's numbers. One keyed aggregation counts rows per
    (name, value) and sums the numbers; a second, tiny aggregation per name picks
    the top value and adds up the missing rows and the sums. ``domains`` names
    functions of a mode column whose results are few, such as band codes; they
    are evaluated once per distinct value. Both aggregations combine map-side,
    so the work is spread over the distinct values and no task holds a column's
    whole value set. Values travel as text, whose order matches the column's own
    for text and ISO dates, the types a most frequent value is learned for.
    """
    domains = dict(domains or {})
    names = list(mode_columns) + list(mean_columns) + list(domains)
    if len(set(names)) != len(names):
        raise ValueError(f"each column or expression is profiled once: {names}")
    if not names:
        return {}
    types = {c: df.schema[c].dataType for c in mode_columns}
    wrong = [c for c, t in types.items() if not isinstance(t, _SORTABLE_TEXT)]
    if wrong:
        raise TypeError(f"most frequent values are learned for text and date columns, not {wrong}")

    # Without a mode column, one unnamed entry carries the numbers.
    carriers = list(mode_columns) or [""]
    numbers = range(len(mean_columns))
    entries = [F.struct(
        F.lit(name).alias("name"), (F.col(name) if name else F.lit(None)).cast("string").alias("value"),
        *[(F.col(m) if name == carriers[0] else F.lit(None)).cast("double").alias(f"number{i}")
          for i, m in enumerate(mean_columns)]) for name in carriers]
    counts = df.select(F.explode(F.array(*entries)).alias("p")).select("p.*").groupBy("name", "value").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(f"number{i}").alias(f"total{i}") for i in numbers],
        *[F.count(f"number{i}").alias(f"known{i}") for i in numbers])
    value, n = F.col("value"), F.col("n")
    counts = counts.withColumns({
        f"domain{i}": F.when(F.col("name") == source, of(value.cast(types[source])))
        for i, (source, of) in enumerate(domains.values())})
    per_name = counts.groupBy("name").agg(
        F.min_by(value, F.when(value.isNotNull(), F.struct((-n).alias("c"), value.alias("v")))).alias("mode"),
        F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0)).alias("missing"),
        F.sum("n").alias("rows"),
        *[F.sum(f"{what}{i}").alias(f"{what}{i}") for i in numbers for what in ("total", "known")],
        *[F.collect_set(f"domain{i}").alias(f"values{i}") for i in range(len(domains))],
        *[F.coalesce(F.sum(F.when(F.col(f"domain{i}").isNull(), n)), F.lit(0)).alias(f"outside{i}")
          for i in range(len(domains))],
    )
    rows = {r["name"]: r for r in per_name.collect()}
    if not rows:  # an empty table
        return {name: ColumnProfile() for name in names}
    out = {}
    for name in mode_columns:
        mode = rows[name]["mode"]
        out[name] = ColumnProfile(None if mode is None else _from_text(mode, types[name]), int(rows[name]["missing"]))
    carrier = rows[carriers[0]]
    for i, name in enumerate(mean_columns):
        known = carrier[f"known{i}"]
        out[name] = ColumnProfile(missing=carrier["rows"] - known, mean=carrier[f"total{i}"] / known if known else None)
    for i, (name, (source, _)) in enumerate(domains.items()):
        out[name] = ColumnProfile(missing=int(rows[source][f"outside{i}"]),
                                  values=tuple(sorted(rows[source][f"values{i}"])))
    return out


def counted_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value of each column (ties go to the smallest)."""
    return {c: p.mode for c, p in profile_columns(df, mode_columns=columns).items()}


@dataclass(frozen=True)
class FillValues:
    """Fill value per column (``None`` when the column had no known value)."""

    values: dict[str, object] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace nulls by the learned values; columns without a value are left alone."""
        fills = {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                 for c, v in self.values.items() if v is not None and c in df.columns}
        return df.withColumns(fills)

    def column(self, name: str, c: Column | None = None) -> Column:
        """``c`` (default: the column ``name``) filled with the learned value."""
        c = F.col(name) if c is None else c
        v = self.values.get(name)
        return c if v is None else F.coalesce(c, F.lit(v))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per column: ``column_name``, ``fill_value`` as text."""
        rows = [(c, _as_text(v)) for c, v in self.values.items()]
        schema = T.StructType([T.StructField("column_name", T.StringType(), False),
                               T.StructField("fill_value", T.StringType(), True)])
        return spark.createDataFrame(rows, schema)

    @classmethod
    def from_frame(cls, df: DataFrame, schema: T.StructType) -> "FillValues":
        """Read values written by ``to_frame`` back into the types of ``schema``."""
        values = {}
        for r in df.collect():
            name, text = r["column_name"], r["fill_value"]
            values[name] = None if text is None else _from_text(text, schema[name].dataType)
        return cls(values)


def _as_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return repr(v)
    return str(v)


def _from_text(text: str, dtype: T.DataType):
    if isinstance(dtype, T.DateType):
        return dt.date.fromisoformat(text)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(text)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(text)
    return text


def fit_fill_values(df: DataFrame, mode_columns: Sequence[str] = (),
                    mean_columns: Sequence[str] = ()) -> FillValues:
    """Learn fill values over all rows of ``df`` in one pass: most frequent values and means."""
    profile = profile_columns(df, mode_columns, mean_columns)
    values = {c: profile[c].mode for c in mode_columns}
    values.update({c: profile[c].mean for c in mean_columns})
    order = [c for c in df.columns if c in values]
    return FillValues({c: values[c] for c in order})
