"""Data-quality reports on the ledgers: unreadable export lines and conflicting customer attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.config import KEY
from lapsekit.queries import common
from lapsekit.queries.ingest import LINES_TABLE, ingest_lines
from lapsekit.queries.sql_fragments import typed_cte
from lapsekit.session import new_table_path
from lapsekit.sources.ledger import read_ledger_table

CONFLICT_COLUMNS = ("year_of_birth", "acquisition_channel_id")


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that cannot be read, with their position, text and the reason."""
    _, rejected = ingest_lines(read_ledger_table(spark, folder, LINES_TABLE),
                               new_table_path(spark, "ledger_import"))
    return rejected


def attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose records disagree on a known birth year or channel, with the values seen.

    The sets of values are collected per customer with partial aggregation, so a
    busy customer contributes one small set per input task; the sets are bounded
    by the number of distinct values, not by the number of records.
    """
    ledger = common.keyed_typed(spark, folder)
    per_customer = ledger.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("records"),
        *[F.array_sort(F.collect_set(c)).alias(f"{c}_values") for c in CONFLICT_COLUMNS])
    conflict = None
    for c in CONFLICT_COLUMNS:
        cond = F.size(f"{c}_values") > 1
        conflict = cond if conflict is None else conflict | cond
    return per_customer.filter(conflict).select(
        KEY, *[f"{c}_values" for c in CONFLICT_COLUMNS], "records")


ATTRIBUTE_CONFLICTS_SQL = f"""WITH {typed_cte()},
per_customer AS (
  SELECT customer_key, count(*) AS records,
    coalesce(list_sort(list(DISTINCT year_of_birth) FILTER (WHERE year_of_birth IS NOT NULL)), [])
      AS year_of_birth_values,
    coalesce(list_sort(list(DISTINCT acquisition_channel_id)
      FILTER (WHERE acquisition_channel_id IS NOT NULL)), []) AS acquisition_channel_id_values
  FROM typed WHERE customer_key IS NOT NULL GROUP BY customer_key)
SELECT customer_key, year_of_birth_values, acquisition_channel_id_values, records FROM per_customer
WHERE len(year_of_birth_values) > 1 OR len(acquisition_channel_id_values) > 1"""
