"""Customer-level jobs: the feature table, its parts, and churn rates by segment.

``customer_features`` is the flagship job: it reads the training ledger, learns
fill values and band codes in one pass, builds one row per customer with one
keyed aggregation, and writes the table to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.config import DEFAULT_CONFIG, FEATURES, KEY, LABEL
from lapsekit.plans.features import BAND_COLUMNS, churn_rates, customer_table, fit_preprocessing
from lapsekit.plans.model import assemble_features as pack_features
from lapsekit.queries import common
from lapsekit.queries.sql_fragments import features_ctes

CFG = DEFAULT_CONFIG
_FEATURES = f"WITH {features_ctes()}"


def feature_table(spark: SparkSession, folder: str, name: str = common.TRAINING_LEDGER,
                  cfg=CFG, columns=None) -> DataFrame:
    """The feature table of one ledger (lazy; its fit has run).

    A job that keeps only activity features names the ``columns`` they are filled from; band codes are then missing.
    """
    ledger = common.keyed_typed(spark, folder, name)
    bands = BAND_COLUMNS if columns is None else ()
    return customer_table(ledger, fit_preprocessing(ledger, cfg, columns=columns, bands=bands))


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """One feature row and a 90-day inactivity label per customer of the training ledger, written."""
    return common.written(feature_table(spark, folder), "customer_features")


CUSTOMER_FEATURES_SQL = f"{_FEATURES} SELECT * FROM features"


def recency(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each customer's last observed record to the cutoff."""
    return feature_table(spark, folder, columns=["transaction_date"]).select(KEY, "ndays_last_transaction")


RECENCY_SQL = f"{_FEATURES} SELECT customer_key, ndays_last_transaction FROM features"


def mean_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days between consecutive observed records; recency for a single record."""
    return feature_table(spark, folder, columns=["transaction_date"]).select(KEY, "frequency_transactions")


MEAN_GAP_SQL = f"{_FEATURES} SELECT customer_key, frequency_transactions FROM features"


def activity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total bets and total deposits of each customer over observed records."""
    return feature_table(spark, folder, columns=["transaction_date", "bet_nb", "deposit_nb"]).select(
        KEY, "total_bet_nb", "total_deposit_nb")


ACTIVITY_TOTALS_SQL = f"{_FEATURES} SELECT customer_key, total_bet_nb, total_deposit_nb FROM features"


def mean_stake(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stake per betting record over observed records, 0 without bets."""
    return feature_table(spark, folder, columns=["transaction_date", "bet_nb", "bet_amount"]).select(
        KEY, "mean_bet_amount")


MEAN_STAKE_SQL = f"{_FEATURES} SELECT customer_key, mean_bet_amount FROM features"


def split_features_label(spark: SparkSession, folder: str) -> DataFrame:
    """The eight model features in model order and the label, without working columns."""
    return feature_table(spark, folder).select(KEY, *FEATURES, LABEL)


SPLIT_FEATURES_LABEL_SQL = CUSTOMER_FEATURES_SQL


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's eight features packed, unscaled and in order, into one array of doubles."""
    return pack_features(feature_table(spark, folder))


ASSEMBLE_FEATURES_SQL = f"""{_FEATURES}
SELECT customer_key, [CAST(acquisition_channel_id AS DOUBLE), CAST(year_of_birth AS DOUBLE),
  CAST(customer_fidelity AS DOUBLE), CAST(ndays_last_transaction AS DOUBLE), frequency_transactions,
  total_bet_nb, total_deposit_nb, mean_bet_amount] AS features, target FROM features"""


def _rates(spark: SparkSession, folder: str, by: str) -> DataFrame:
    return churn_rates(feature_table(spark, folder), by)


def churn_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, churners and churn rate per frequent-channel flag."""
    return _rates(spark, folder, "acquisition_channel_id")


def churn_rate_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, churners and churn rate per birth-band code."""
    return _rates(spark, folder, "year_of_birth")


def churn_rate_by_tenure_band(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, churners and churn rate per tenure-band code."""
    return _rates(spark, folder, "customer_fidelity")


def _rates_sql(by: str) -> str:
    return (f"{_FEATURES} SELECT {by}, count(*) AS customers, CAST(sum(target) AS BIGINT) AS churners, "
            f"sum(target) / count(*) AS churn_rate FROM features GROUP BY {by}")


CHURN_RATE_BY_CHANNEL_SQL = _rates_sql("acquisition_channel_id")
CHURN_RATE_BY_AGE_BAND_SQL = _rates_sql("year_of_birth")
CHURN_RATE_BY_TENURE_BAND_SQL = _rates_sql("customer_fidelity")



def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each model feature.

    The feature table is unpivoted to (feature, value) pairs and aggregated per
    feature: eight groups, each combined map-side, so every task sends at most
    eight partial rows to the shuffle.
    """
    table = feature_table(spark, folder).select(KEY, *[F.col(c).cast("double") for c in FEATURES])
    pairs = table.unpivot(KEY, list(FEATURES), "feature", "value")
    position = F.array_position(F.array(*[F.lit(c) for c in FEATURES]), F.col("feature")) - 1
    return pairs.groupBy("feature").agg(
        F.count("value").alias("customers"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.max("value").alias("max"),
    ).select(position.cast("int").alias("position"), "feature", "customers", "mean", "stddev",
             "min", "max")


FEATURE_SUMMARY_SQL = f"""{_FEATURES},
pairs AS (UNPIVOT (SELECT customer_key, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURES)}
  FROM features) ON {", ".join(FEATURES)} INTO NAME feature VALUE value)
SELECT CAST(list_position([{", ".join(f"'{c}'" for c in FEATURES)}], feature) - 1 AS INTEGER) AS position,
  feature, count(value) AS customers, avg(value) AS mean, stddev_samp(value) AS stddev,
  min(value) AS min, max(value) AS max
FROM pairs GROUP BY feature"""
