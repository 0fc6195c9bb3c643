"""Streaming jobs over a ledger: running activity totals, current inactivity labels and scores, alerts and repeats.

Each job reads the ledger folder's table as a stream, runs it to the end of the
available input (``availableNow``) with its checkpoint in the shared folder,
compacts the per-customer state into a snapshot and returns the current
per-customer table. Run again with the same output and checkpoint folders, a
job continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.config import DEFAULT_CONFIG, EXPORT_FIELDS, KEY, LABEL, ORDER
from lapsekit.functions.columns import date_lit
from lapsekit.plans.features import Preprocessing, customer_aggregates, features_of, inactive_flag
from lapsekit.plans.model import LinearModel
from lapsekit.queries import common
from lapsekit.queries.modelling import (
    SCORE_WITH_TRAINING_STATISTICS_SQL, stored_classifier, training_statistics,
)
from lapsekit.queries.records import INACTIVITY_LABEL_SQL
from lapsekit.queries.sql_fragments import typed_cte
from lapsekit.session import new_table_path, write_table
from lapsekit.streaming.ledger_stream import (
    ACTIVITY_COLUMNS, CHANGES, activity_aggregates, activity_breaks, activity_totals_table, compact, current_state,
    distinct_records, ledger_stream, start_customer_stream, state_on_disk,
)

CFG = DEFAULT_CONFIG
SCORE_COLUMNS = ["prediction", "probability"]
# Files that land one after the other, and the one table of a ledger folder (a file or a folder of part files).
LEDGER_FILES = "bet_ledger*.parquet"
# As much of the ledger's files as one micro-batch compares record by record.
PORTION_BYTES = 1 << 30
LEDGER_TABLE = f"{common.TRAINING_LEDGER}.parquet*"


def run_activity_totals(spark: SparkSession, source: str, output: str, checkpoint: str,
                        file_glob: str = LEDGER_FILES) -> DataFrame:
    """Process all available ledger files in ``source`` and return the current totals."""
    records = ledger_stream(spark, source, file_glob)
    query = start_customer_stream(records, activity_aggregates(), output, checkpoint)
    query.awaitTermination()
    compact(spark, output, ACTIVITY_COLUMNS)
    return activity_totals_table(spark, output)


def run_inactivity_label(spark: SparkSession, source: str, output: str, checkpoint: str,
                         file_glob: str = LEDGER_FILES) -> DataFrame:
    """Process all available ledger files in ``source`` and return current inactivity labels."""
    last = [F.max("transaction_date").alias("last_transaction_date")]
    query = start_customer_stream(ledger_stream(spark, source, file_glob), last, output, checkpoint)
    query.awaitTermination()
    compact(spark, output, ["last_transaction_date"])
    state = current_state(spark, output, ["last_transaction_date"])
    return state.select(KEY, inactive_flag(F.col("last_transaction_date"), CFG).alias(LABEL))


def run_customer_scores(spark: SparkSession, source: str, output: str, checkpoint: str, prep: Preprocessing,
                        model: LinearModel, file_glob: str) -> DataFrame:
    """Process all available ledger files in ``source`` and return every customer's current score.

    Each micro-batch scores the customers it has changed. The aggregates behind the features keep a
    customer's first and last record by date and file position, so late records take their place. A
    restarted stream must be given the statistics and the classifier it was started with.
    """
    query = start_customer_stream(
        ledger_stream(spark, source, file_glob), customer_aggregates(prep), output, checkpoint,
        result=lambda changed: model.score(features_of(changed, prep, with_label=False)))
    query.awaitTermination()
    compact(spark, output, SCORE_COLUMNS)
    return current_state(spark, output, SCORE_COLUMNS)


def run_inactivity_alerts(spark: SparkSession, source: str, output: str, checkpoint: str,
                          file_glob: str = LEDGER_FILES) -> DataFrame:
    """Process all available ledger files in ``source`` and return the alerts that every customer has raised so far.

    Each micro-batch rewrites the alerts of the customers it has records of. The state of a customer is the set of active days,
    which the calendar bounds, so it doesn't matter when and how often a record arrives.
    """
    days = [F.collect_set("transaction_date").alias("days")]
    dated = ledger_stream(spark, source, file_glob).filter("transaction_date is not null")
    alerts = activity_breaks(F.col("days"), CFG.horizon_days).alias("breaks")
    query = start_customer_stream(dated, days, output, checkpoint, result=lambda changed: changed.select(KEY, alerts))
    query.awaitTermination()
    compact(spark, output, ["breaks"])
    return current_state(spark, output, ["breaks"]).select(KEY, F.inline("breaks"))


def run_repeated_records(spark: SparkSession, source: str, output: str, checkpoint: str,
                         file_glob: str = LEDGER_FILES) -> DataFrame:
    """Process all available ledger files in ``source`` and write the ledger without repeats to ``<output>/ledger``.

    The state holds each different record with its smallest ``line_no``: a repeat may come any time later, or before the
    first copy. Micro-batches write what has changed; the ledger keeps the smallest of what they wrote.

    Nearly every record is its own group. So the records are dealt out before they are grouped, else a task would hold
    all that it reads; and the state lies on disk.
    """
    records = ledger_stream(spark, source, file_glob, with_unkeyed=True, max_bytes_per_trigger=PORTION_BYTES)
    same = [c for c in records.columns if c != ORDER]
    with state_on_disk(spark):
        query = start_customer_stream(records.repartition(*same), [F.min(ORDER).alias(ORDER)], output, checkpoint, keys=same)
    query.awaitTermination()
    written = spark.read.parquet(f"{output}/{CHANGES}").select(ORDER, *same)
    return write_table(distinct_records(written), f"{output}/ledger")


def stream_activity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-customer activity totals over the training ledger read as a stream."""
    base = new_table_path(spark, "activity_stream")
    return run_activity_totals(spark, folder, f"{base}/totals", f"{base}/checkpoint", LEDGER_TABLE)


def stream_inactivity_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's inactivity label kept current while ledger records stream in."""
    base = new_table_path(spark, "label_stream")
    return run_inactivity_label(spark, folder, f"{base}/labels", f"{base}/checkpoint", LEDGER_TABLE)


def stream_customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Churn scores of the new batch's customers, kept current while its records stream in.

    Fill values and band codes are those of the training ledger.
    """
    base = new_table_path(spark, "score_stream")
    return run_customer_scores(spark, folder, f"{base}/scores", f"{base}/checkpoint",
                               training_statistics(spark, folder), stored_classifier(spark, folder),
                               f"{common.SCORING_LEDGER}.parquet*")


def stream_inactivity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every time a customer had no record for 90 days by the export day, and when the customer came back."""
    base = new_table_path(spark, "alert_stream")
    alerts = run_inactivity_alerts(spark, folder, f"{base}/customers", f"{base}/checkpoint", LEDGER_TABLE)
    return write_table(alerts.filter(F.col("alert_date") <= date_lit(CFG.as_of)), f"{base}/alerts")


STREAM_INACTIVITY_ALERTS_SQL = f"""WITH {typed_cte()},
days AS (SELECT DISTINCT customer_key, transaction_date AS day FROM typed WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL),
breaks AS (SELECT customer_key, day, lead(day) OVER (PARTITION BY customer_key ORDER BY day) AS returned_on FROM days)
SELECT customer_key, day AS last_activity, day + 91 AS alert_date, returned_on FROM breaks
WHERE day + 91 <= DATE '2019-07-23' AND (returned_on IS NULL OR returned_on > day + 90)"""


def stream_repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    """The typed ledger with each record once, however often and in which order it was delivered."""
    base = new_table_path(spark, "delivery_stream")
    records = run_repeated_records(spark, folder, f"{base}/records", f"{base}/checkpoint", LEDGER_TABLE)
    return records.select(ORDER, *EXPORT_FIELDS)


STREAM_REPEATED_RECORDS_SQL = f"""WITH {typed_cte()}
SELECT min(line_no) AS line_no, customer_key, registration_date, year_of_birth, gender, acquisition_channel_id, transaction_date,
  bet_nb, bet_amount, profit_loss, deposit_nb, deposit_amount, segment FROM typed
GROUP BY ALL"""


STREAM_CUSTOMER_SCORES_SQL = SCORE_WITH_TRAINING_STATISTICS_SQL

STREAM_INACTIVITY_LABEL_SQL = INACTIVITY_LABEL_SQL

STREAM_ACTIVITY_TOTALS_SQL = f"""WITH {typed_cte()}
SELECT customer_key, count(*) AS records,
  CAST(coalesce(sum(bet_nb), 0) AS DOUBLE) AS bets, CAST(coalesce(sum(bet_amount), 0) AS DOUBLE) AS stakes,
  CAST(coalesce(sum(deposit_nb), 0) AS DOUBLE) AS deposits,
  CAST(coalesce(sum(deposit_amount), 0) AS DOUBLE) AS deposited,
  max(transaction_date) AS last_transaction_date
FROM typed WHERE customer_key IS NOT NULL GROUP BY customer_key"""
