"""Attaching per-customer results to the customer's records, and repeating group statistics.

The per-customer side has one row per customer, so it grows with the data and
is not broadcast by hand: adaptive execution turns the join into a broadcast
when the side measured at run time is under ``autoBroadcastJoinThreshold``,
and splits the partition of a customer with very many records (skew join)
otherwise. It can split only where both sides come straight from a shuffle, so the
aggregated per-customer table is written first. A window over the customer would instead hold all of that
customer's records in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.operators.aggregates import stat_expr
from lapsekit.session import new_table_path, write_table


def attach(records: DataFrame, per_key: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join a one-row-per-key table onto records; ``inner`` drops unmatched records."""
    if how not in ("inner", "left"):
        raise ValueError("attach joins records to a per-key table with 'inner' or 'left'")
    per_key = write_table(per_key, new_table_path(records.sparkSession, "per_key"))
    return records.join(per_key, on=key, how=how)


def with_group_stat(df: DataFrame, key: str, value: str, stat: str, out: str) -> DataFrame:
    """Repeat a per-key statistic of ``value`` on every row of the key (null keys dropped)."""
    rows = df.filter(F.col(key).isNotNull())
    per_key = rows.groupBy(key).agg(stat_expr(value, stat).alias(out))
    return attach(rows, per_key, key, "inner")
