"""Ordered per-customer operations that stay balanced when one customer holds many records.

A plain ``Window.partitionBy(customer)`` sorts all records of a customer in one
task. Here the ordering is split in two levels instead: records are grouped by
(customer, day), which has few rows even for the busiest customer, and the
per-customer ordering runs only over the distinct days of each customer, a
table bounded by the calendar. Results are joined back on (customer, day),
which spreads a busy customer over as many tasks as it has days; adaptive
execution splits a day that is still too large for one task. Numbering
rows goes one level further and splits a day into blocks of file positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# File positions per block in ``order_events``: no window sorts more rows than this.
BLOCK_BITS = 20


def event_gaps(df: DataFrame, key: str, date: str, line: str, out: str = "gap") -> DataFrame:
    """Days since the same key's previous row in (date, line) order.

    Null on a key's first row, 0 for a second row on the same day. Rows with a
    null key or date are left out.
    """
    rows = df.filter(F.col(key).isNotNull() & F.col(date).isNotNull())
    days = rows.groupBy(key, date).agg(F.min(line).alias("__first_line"))
    days = days.withColumn(
        "__prev_date", F.lag(date).over(Window.partitionBy(key).orderBy(date)))
    joined = rows.join(days, [key, date], "inner")
    gap = F.when(F.col(line) == F.col("__first_line"), F.datediff(F.col(date), F.col("__prev_date"))) \
        .otherwise(F.lit(0))
    return joined.withColumn(out, gap.cast("int")).drop("__first_line", "__prev_date")


def order_events(df: DataFrame, key: str, date: str, line: str, out: str = "position",
                 block_bits: int = BLOCK_BITS) -> DataFrame:
    """Number each key's rows 1, 2, ... in order: missing dates last, then date, then line.

    A row's number is the count of the key's rows on earlier days, plus the count
    of the day's rows in earlier blocks of file positions (``line`` shifted right
    by ``block_bits``), plus its rank inside its block. Each window is bounded:
    the days of one key, the blocks of one day, and at most ``2**block_bits``
    rows of one block, however many rows a key has on one day.
    """
    group = [key, "__missing", "__day", "__block"]
    rows = df.filter(F.col(key).isNotNull()).withColumns({
        "__missing": F.col(date).isNull(),
        "__day": F.coalesce(F.col(date), F.lit("9999-12-31").cast("date")),
        "__block": F.shiftright(F.col(line), block_bits),
    })
    per_block = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    per_day = per_block.groupBy(key, "__missing", "__day").agg(F.sum("__n").alias("__n"))
    earlier_days = Window.partitionBy(key).orderBy("__missing", "__day").rowsBetween(
        Window.unboundedPreceding, -1)
    per_day = per_day.select(key, "__missing", "__day",
                             F.coalesce(F.sum("__n").over(earlier_days), F.lit(0)).alias("__day_offset"))
    earlier_blocks = Window.partitionBy(key, "__missing", "__day").orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1)
    per_block = per_block.select(*group, F.coalesce(F.sum("__n").over(earlier_blocks), F.lit(0))
                                 .alias("__block_offset"))
    offsets = per_block.join(per_day, [key, "__missing", "__day"], "inner").select(
        *group, (F.col("__day_offset") + F.col("__block_offset")).alias("__offset"))
    within = Window.partitionBy(*group).orderBy(line)
    numbered = rows.join(offsets, group, "inner")
    return numbered.withColumn(out, (F.col("__offset") + F.row_number().over(within)).cast("int")) \
        .drop("__missing", "__day", "__block", "__offset")
