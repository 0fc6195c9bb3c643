"""Categorical encodings: ordinal codes of observed levels and one-hot columns.

The few levels of banded columns are applied as literal expressions, so encoding
them adds no join and no shuffle. A column with any number of levels is coded by a join
with the table of its ranked levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.functions.columns import lookup, one_hot
from lapsekit.operators.joins import attach
from lapsekit.operators.ranking import with_places
from lapsekit.session import new_table_path, write_table


def ranked_levels(df: DataFrame, column: str, out: str = "code") -> DataFrame:
    """The distinct non-null values of ``column`` and their ranks from 0, in the order of their type."""
    levels = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return with_places(levels, [column], out).withColumn(out, F.col(out).cast("int"))


def encode_ranks(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by its ordinal code, however many levels it has; null stays null."""
    codes = ranked_levels(df, column, "__code")
    return attach(df, codes, column, "left").withColumn(column, F.col("__code")).select(*df.columns)


@dataclass(frozen=True)
class OrdinalLevels:
    """For each column, the observed levels in ascending order; a level's code is its rank."""

    levels: dict[str, list] = field(default_factory=dict)

    def codes(self, column: str) -> dict:
        return {lv: i for i, lv in enumerate(self.levels.get(column, []))}

    def encode(self, df: DataFrame, columns: Sequence[str] | None = None,
               move_to_end: bool = False) -> DataFrame:
        """Replace each column by its code (null for null or unseen levels)."""
        columns = list(self.levels) if columns is None else list(columns)
        coded = {c: lookup(c, self.codes(c)).cast("int") for c in columns}
        if not move_to_end:
            return df.withColumns(coded)
        rest = [F.col(c) for c in df.columns if c not in coded]
        return df.select(*rest, *[e.alias(c) for c, e in coded.items()])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, int(lv), i) for c, lvs in self.levels.items() for i, lv in enumerate(lvs)]
        schema = T.StructType([T.StructField("feature", T.StringType(), False),
                               T.StructField("band", T.IntegerType(), False),
                               T.StructField("code", T.IntegerType(), False)])
        return spark.createDataFrame(rows, schema)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "OrdinalLevels":
        levels: dict[str, list] = {}
        for r in sorted(df.collect(), key=lambda r: (r["feature"], r["code"])):
            levels.setdefault(r["feature"], []).append(r["band"])
        return cls(levels)


def encode_one_hot(df: DataFrame, column: str, levels: Sequence, prefix: str | None = None,
                   drop_source: bool = True) -> DataFrame:
    """One 0/1 column per declared level except the first; null and the first level give zeros."""
    cols = one_hot(column, levels, prefix or column)
    out = df.withColumns(cols)
    return out.drop(column) if drop_source else out


def one_hot_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with ``ones``, the numbers of the indicators that are 1, and ``width``, how many there are.

    Every level of a column but its first has an indicator. They are numbered from 0 through
    the columns and, in code-point order, their levels. The levels are written to the shared folder as
    ``indicator``, ``column``, ``value``.
    """
    width, tables = 0, []
    for c in columns:
        levels = ranked_levels(df, c, "rank").filter("rank > 0").select(
            (F.col("rank") - 1 + width).cast("int").alias("indicator"), F.lit(c).alias("column"), F.col(c).alias("value"))
        levels = write_table(levels, new_table_path(df.sparkSession, f"one_hot_levels/{c}"))
        width += levels.count()
        tables.append(levels.select(F.col("value").alias(c), F.col("indicator").alias(f"__{c}")))
    for c, levels in zip(columns, tables):
        df = df.join(levels, c, "left")
    ones = F.array_compact(F.array(*[F.col(f"__{c}") for c in columns]))
    return df.withColumns({"ones": ones, "width": F.lit(width)}).drop(*[f"__{c}" for c in columns])
