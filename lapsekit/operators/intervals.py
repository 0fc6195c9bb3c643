"""What was on record for a key on each day, and since when.

Records are first brought down to one row per key and day. Everything ordered runs over a key's days, of which even the busiest
key has no more than the calendar, so no task sorts all records of one key and nothing is joined by ranges of dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_values(df: DataFrame, key: str, date: str, line: str, columns: Sequence[str], also: Sequence[Column] = ()) -> DataFrame:
    """One row per key and day: the last known value of each column on that day, null if the day states none.

    ``also`` are further aggregates of the day. Rows without key or date are left out.
    """
    rows = df.filter(F.col(key).isNotNull() & F.col(date).isNotNull())
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col(line))).alias(c) for c in columns]
    return rows.groupBy(key, date).agg(*last, *also)


def values_on_record(days: DataFrame, key: str, date: str, columns: Sequence[str]) -> DataFrame:
    """``days`` with each missing value replaced by the key's last known one before it; null if there is none yet."""
    so_far = Window.partitionBy(key).orderBy(date)
    return days.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in columns})


def value_intervals(days: DataFrame, key: str, date: str, columns: Sequence[str]) -> DataFrame:
    """The stretches of time in which each column of ``days`` kept its value.

    Returns the key, ``attribute`` (the column's name), ``value``, ``valid_from``, ``valid_to`` (the day before another value came up; null
    for the present one) and ``last_seen``, the last day that stated the value. A value that comes back later starts anew.
    """
    stated = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in columns]))
    values = days.select(key, F.col(date).alias("valid_from"), stated.alias("s")).select(key, "valid_from", "s.*").filter("value is not null")
    group = Window.partitionBy(key, "attribute")
    order = group.orderBy("valid_from")
    starts = values.withColumns({
        "before": F.lag("value").over(order), "seen_before": F.lag("valid_from").over(order),
        "seen": F.max("valid_from").over(group)}).filter("not (value <=> before)")
    return starts.select(key, "attribute", "value", "valid_from", F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"),
                         F.coalesce(F.lead("seen_before").over(order), "seen").alias("last_seen"))
