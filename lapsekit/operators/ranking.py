"""The places of rows in an order, and sums up to each row, without one task that sees all rows.

Rows are cut into ranges of the order, sorted and numbered or summed inside each range. What all ranges before it hold is
then added to a range's numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.session import new_table_path, write_table


def with_places(rows: DataFrame, order: Sequence[str], place: str = "place") -> DataFrame:
    """``rows`` with the gapless ``place`` (long, from 0) of each in ascending ``order``, nulls first.

    The rows are written to the shared folder in this order. One number for each range reaches the driver.
    """
    numbered = _sorted_ranges(rows, order)
    counts = sorted(numbered.groupBy("__range").count().collect())
    before, starts = 0, []
    for number, count in counts:
        starts.append((number, before))
        before += count
    starts = rows.sparkSession.createDataFrame(starts, "__range long, __before long")
    return numbered.join(F.broadcast(starts), "__range").withColumn(
        place, F.col("__before") + F.col("__at")).select(*rows.columns, place)


def with_group_places(rows: DataFrame, group: str, order: Sequence[str], place: str = "place",
                      size: str = "size") -> DataFrame:
    """``rows`` with the ``place`` of each within its ``group`` and the group's ``size``.

    A null group is a group. One that holds most rows is numbered by many tasks.
    """
    numbered = _sorted_ranges(rows, [group, *order])
    parts = numbered.groupBy("__range", F.col(group).alias("__group")).agg(
        F.min("__at").alias("__first"), F.count("*").alias("__rows"))
    ranges = Window.partitionBy("__group")
    before = F.sum("__rows").over(ranges.orderBy("__range").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parts = parts.select(F.col("__range").alias("__part"), "__group", F.sum("__rows").over(ranges).alias(size),
                         (before - F.col("__rows") - F.col("__first")).alias("__shift"))
    same = (F.col("__range") == F.col("__part")) & F.col(group).eqNullSafe(F.col("__group"))
    return numbered.join(parts, same).withColumn(place, F.col("__at") + F.col("__shift")).select(
        *[c for c in rows.columns if c not in (place, size)], place, size)


def with_running_sums(rows: DataFrame, order: Sequence[str], sums: Sequence[str], group: str | None = None) -> DataFrame:
    """``rows`` with ``<column>_so_far`` for each column of ``sums``: its sum over the rows up to this one in ascending ``order``.

    The sums begin anew in each ``group``, if one is named. Nulls add nothing; rows must differ in ``order``.
    """
    held = [F.lit(0).alias("__group")] if group is None else [F.col(group).alias("__group")]
    ranges = _sorted_ranges(rows, [*([group] if group else []), *order]).select("*", *held)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    parts = ranges.groupBy("__group", "__range").agg(*[total(c).alias(f"__{c}") for c in sums])
    before = Window.partitionBy("__group").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("__group").alias("__of"), F.col("__range").alias("__part"),
                         *[F.coalesce(F.sum(f"__{c}").over(before), F.lit(0)).alias(f"__{c}") for c in sums])
    so_far = Window.partitionBy("__group", "__range").orderBy("__at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranges.select("*", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(f"__{c}_inside") for c in sums])
    same = (F.col("__range") == F.col("__part")) & F.col("__group").eqNullSafe(F.col("__of"))
    return summed.join(parts, same).select(*rows.columns, *[(F.col(f"__{c}") + F.col(f"__{c}_inside")).alias(f"{c}_so_far") for c in sums])


def _sorted_ranges(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` as a written table with ``__range``, ascending with the order, and ``__at``, the place in the range."""
    # The id has the task's number in its upper bits and counts the task's rows in the 33 lower ones.
    number = F.monotonically_increasing_id()
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__id", number)
    written = write_table(ordered, new_table_path(rows.sparkSession, "ranges"))
    return written.withColumns({"__range": F.shiftright("__id", 33), "__at": F.col("__id").bitwiseAND((1 << 33) - 1)})
