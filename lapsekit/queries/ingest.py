"""Reading raw ledger export lines into a typed ledger table, with a quarantine of bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.session import new_table_path
from lapsekit.sources.ledger import RECORD_FIELDS, read_ledger_table, stage_export_lines

LINES_TABLE = "ledger_lines"
OUTCOME = "outcome"


def ingest_lines(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse export lines in one pass and write the outcome as one table partitioned by ``outcome``.

    ``<path>/outcome=records`` holds the typed records and
    ``<path>/outcome=rejected`` the rejected lines with ``line_no``, text and
    reason. Returns both, read back (each read prunes to its own partition).
    """
    staged = stage_export_lines(lines)
    rejected_line = F.col("reason").isNotNull()
    staged.select(
        "line_no", *RECORD_FIELDS,
        F.when(rejected_line, F.col("line")).alias("line"), "reason",
        F.when(rejected_line, F.lit("rejected")).otherwise(F.lit("records")).alias(OUTCOME),
    ).write.mode("overwrite").partitionBy(OUTCOME).parquet(path)
    table = lines.sparkSession.read.parquet(path)
    records = table.filter(F.col(OUTCOME) == "records").select("line_no", *RECORD_FIELDS)
    rejected = table.filter(F.col(OUTCOME) == "rejected").select("line_no", "line", "reason")
    return records, rejected


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the raw export lines; unreadable lines are set aside in a quarantine table."""
    records, _ = ingest_lines(read_ledger_table(spark, folder, LINES_TABLE),
                              new_table_path(spark, "ledger_import"))
    return records
