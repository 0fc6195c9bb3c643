"""Per-key aggregates of a ledger: statistics, ordered first/last values and whole first rows.

Every operator here is a single ``groupBy`` whose aggregates all combine
map-side (partial aggregation), so a customer holding a large share of the
records is reduced inside each input task before the shuffle and never lands
in one task whole. Ordered statistics use ``min_by`` / ``max_by`` over an
explicit order instead of ``first`` / ``last``, which are not deterministic
after a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATS = ("min", "max", "mean", "sum", "first", "last")


def stat_expr(value: str, stat: str, order: Column | None = None) -> Column:
    """Aggregate expression for one statistic; nulls are skipped."""
    v = F.col(value)
    if stat == "min":
        return F.min(v)
    if stat == "max":
        return F.max(v)
    if stat == "mean":
        return F.avg(v)
    if stat == "sum":
        # An all-missing group sums to 0, not null.
        return F.coalesce(F.sum(v), F.lit(0))
    if stat in ("first", "last"):
        if order is None:
            raise ValueError(f"'{stat}' needs an order")
        known = F.when(v.isNotNull(), order)
        return F.min_by(v, known) if stat == "first" else F.max_by(v, known)
    raise ValueError(f"unknown statistic {stat!r}; expected one of {STATS}")


def agg_stat(df: DataFrame, key: str, value: str, stat: str, out: str | None = None,
             order: Column | None = None) -> DataFrame:
    """One row per non-null key with ``stat`` of ``value``."""
    out = out or f"{stat}_{value}"
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(stat_expr(value, stat, order).alias(out))


def agg_where(df: DataFrame, key: str, value: str, predicate: Column, default,
              out: str | None = None) -> DataFrame:
    """Mean of ``value`` over rows passing ``predicate``, ``default`` for keys with none."""
    out = out or f"mean_{value}"
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.coalesce(F.avg(F.when(predicate, F.col(value))), F.lit(default)).alias(out))


def first_row_per_key(df: DataFrame, key: str, order: Column,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """The whole first row of each key in ``order``, missing values included."""
    columns = [c for c in (columns or df.columns) if c != key]
    first = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in columns]), order).alias("row"))
    return first.select(key, *[F.col(f"row.{c}").alias(c) for c in columns])
