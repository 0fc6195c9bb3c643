"""Model jobs: sampling, fitting, storing, scoring and evaluating the churn classifier.

Training reads the training ledger, builds its feature table (fill values and
band codes learned before sampling), draws an exact seeded 70 % of the
customers, fits the classifier and stores it with its preprocessing. Scoring
reads a new ledger batch and a stored model and writes one score per customer.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.config import DEFAULT_CONFIG, FEATURES, KEY, LABEL
from lapsekit.operators.sampling import flag_sample, sample_exact as draw_sample
from lapsekit.plans.features import Preprocessing, customer_table, fit_preprocessing
from lapsekit.plans.model import LinearModel, fit_logistic
from lapsekit.plans.store import load_model, save_model
from lapsekit.plans.uncertainty import redrawn_weights
from lapsekit.queries import common
from lapsekit.queries.ingest import LINES_TABLE, ingest_lines
from lapsekit.queries.sql_fragments import features_ctes
from lapsekit.session import drop_table, new_table_path, write_table
from lapsekit.sources.ledger import keyed, read_ledger_table, read_table

CFG = DEFAULT_CONFIG
STORED_MODEL = "model_coefficients"


def _features(spark: SparkSession, folder: str, name: str = common.TRAINING_LEDGER,
              prep: Preprocessing | None = None) -> DataFrame:
    """Feature table of a ledger, for one use."""
    ledger = common.keyed_typed(spark, folder, name)
    return customer_table(ledger, prep or fit_preprocessing(ledger, CFG))


def _written_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table of the training ledger, written to the shared folder to be read several times."""
    return common.written(_features(spark, folder), "customer_features")


def stored_classifier(spark: SparkSession, folder: str) -> LinearModel:
    """The stored classifier of the ledger folder (its coefficient table)."""
    return LinearModel.from_frame(read_table(spark, folder, STORED_MODEL))


# --- sampling ---------------------------------------------------------------------------------

def sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly round-half-even(70 %) of the feature table's customers, seed 123."""
    return draw_sample(_written_features(spark, folder), KEY, CFG.train_fraction, CFG.seed)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer of the feature table, flagged 1 for the seeded 70 % training part."""
    customers = _written_features(spark, folder).select(KEY)
    return flag_sample(customers, KEY, CFG.train_fraction, CFG.seed, out="in_train")


# --- fitting ----------------------------------------------------------------------------------

def fit_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The penalised-intercept logistic regression fitted on all customers of the feature table."""
    model = fit_logistic(_features(spark, folder))
    return model.to_frame(spark)


def weight_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each weight of the classifier fitted on all customers, with the bounds that hold it in 95 % of redraws of the customers."""
    features = _written_features(spark, folder)
    model = fit_logistic(features)
    bounds = np.percentile(redrawn_weights(features, model, seed=CFG.seed), [2.5, 97.5], axis=0)
    rows = [(*row, *map(float, pair)) for row, pair in zip(model.rows(), bounds.T)]
    return spark.createDataFrame(rows, "feature string, position int, weight double, lower double, upper double")


def train_and_store(spark: SparkSession, folder: str) -> str:
    """Train on a seeded 70 % of the training customers; returns the folder of the stored model.

    The folder holds the coefficients, fill values, band codes, settings and the
    training customers.
    """
    ledger = common.keyed_typed(spark, folder)
    prep = fit_preprocessing(ledger, CFG)
    features_path = new_table_path(spark, "customer_features")
    features = write_table(customer_table(ledger, prep), features_path)
    flagged = flag_sample(features, KEY, CFG.train_fraction, CFG.seed, out="in_train")
    train = flagged.filter(F.col("in_train") == 1).drop("in_train")
    model = fit_logistic(train)
    path = save_model(spark, new_table_path(spark, "churn_model"), model, prep, train.select(KEY))
    drop_table(spark, features_path)
    return path


def train_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on a seeded 70 % of the training customers, store the model and return its coefficients."""
    return spark.read.parquet(f"{train_and_store(spark, folder)}/coefficients")


def train_and_evaluate_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the 70 % training part, predict the 30 % holdout and report its accuracy.

    A holdout customer with a missing feature gets no prediction and counts as a miss.
    """
    features = _written_features(spark, folder)
    flagged = flag_sample(features, KEY, CFG.train_fraction, CFG.seed, out="in_train")
    model = fit_logistic(flagged.filter(F.col("in_train") == 1))
    scored = model.score(flagged, keep=(KEY, LABEL, "in_train"))
    holdout = F.col("in_train") == 0
    hit = F.coalesce((F.col("prediction") == F.col(LABEL)).cast("double"), F.lit(0.0))
    return scored.agg(
        F.count_if(F.col("in_train") == 1).alias("train_customers"),
        F.count_if(holdout).alias("holdout_customers"),
        F.avg(F.when(holdout, hit)).alias("accuracy"),
    )


def persist_model(spark: SparkSession, folder: str) -> DataFrame:
    """Store the classifier of the ledger folder and read it back in a fresh read."""
    model = stored_classifier(spark, folder)
    path = save_model(spark, new_table_path(spark, "churn_model"), model)
    reloaded = load_model(spark, path).model
    if reloaded != model:
        raise RuntimeError("the stored model does not read back unchanged")
    return spark.read.parquet(f"{path}/coefficients")


# --- scoring ----------------------------------------------------------------------------------

def predict_class(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted churn class per training customer from the stored classifier."""
    return stored_classifier(spark, folder).score(_features(spark, folder)).select(KEY, "prediction")


def predict_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of churn per training customer from the stored classifier."""
    return stored_classifier(spark, folder).score(_features(spark, folder)).select(KEY, "probability")


def score_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every customer of the new batch, fill values and codes re-learned from the batch."""
    features = _features(spark, folder, common.SCORING_LEDGER)
    return common.written(stored_classifier(spark, folder).score(features), "scores")


def training_statistics(spark: SparkSession, folder: str) -> Preprocessing:
    """The fill values and band codes of the training ledger, stored and read back."""
    training = common.keyed_typed(spark, folder, common.TRAINING_LEDGER)
    path = save_model(spark, new_table_path(spark, "preprocessing"), prep=fit_preprocessing(training, CFG))
    return load_model(spark, path).preprocessing


def score_from_store(spark: SparkSession, ledger: DataFrame, path: str, relearn: bool = False) -> DataFrame:
    """Features, margin and score per customer of ``ledger`` from the model stored under ``path`` alone.

    ``ledger`` holds typed records that name a customer. Fill values and band codes are the stored
    ones; ``relearn`` takes them from ``ledger`` instead. A null feature leaves no margin or score.
    """
    stored = load_model(spark, path)
    prep = stored.preprocessing
    if relearn:
        prep = fit_preprocessing(ledger, prep.config)
    features = customer_table(ledger, prep, with_label=False)
    scores = stored.model.score_columns()
    return features.select(
        KEY, F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        stored.model.margin().alias("margin"), *[c.alias(n) for n, c in scores.items()])


def train_and_score_export(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store the classifier, then score the customers of a raw export from the stored model.

    Rejected export lines are set aside in a quarantine table; fill values and band codes are
    learned from the readable records.
    """
    model_path = train_and_store(spark, folder)
    records, _ = ingest_lines(read_ledger_table(spark, folder, LINES_TABLE), new_table_path(spark, "ledger_import"))
    return common.written(score_from_store(spark, keyed(records), model_path, relearn=True), "scores")


def score_with_training_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the new batch with fill values and band codes stored at training time."""
    features = _features(spark, folder, common.SCORING_LEDGER, prep=training_statistics(spark, folder))
    return common.written(stored_classifier(spark, folder).score(features), "scores")


def score_current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Scores for the coming 90 days: the observation date moves one horizon ahead."""
    cfg = CFG.shifted(CFG.horizon_days)
    ledger = common.keyed_typed(spark, folder, common.SCORING_LEDGER)
    features = customer_table(ledger, fit_preprocessing(ledger, cfg), with_label=False)
    return common.written(stored_classifier(spark, folder).score(features), "scores")


def evaluate_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and confusion counts of the stored classifier on the scoring batch's labels."""
    features = _features(spark, folder, common.SCORING_LEDGER)
    scored = stored_classifier(spark, folder).score(features, keep=(KEY, LABEL)) \
        .filter(F.col("prediction").isNotNull())
    p, t = F.col("prediction"), F.col(LABEL)
    return scored.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if((p == 1) & (t == 1)).alias("true_pos"),
        F.count_if((p == 1) & (t == 0)).alias("false_pos"),
        F.count_if((p == 0) & (t == 0)).alias("true_neg"),
        F.count_if((p == 0) & (t == 1)).alias("false_neg"),
    ).withColumn("accuracy", F.when(F.col("customers") > 0,
                                    (F.col("true_pos") + F.col("true_neg")) / F.col("customers")))


def score_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, mean predicted probability and observed churn rate per tenth of probability.

    The scoring batch is scored with the stored classifier and compared with the
    batch's own inactivity labels. Tenths are fixed probability ranges
    ([0, 0.1), ..., [0.9, 1]), so no global sort is needed; customers without a
    score are left out.
    """
    features = _features(spark, folder, common.SCORING_LEDGER)
    scored = stored_classifier(spark, folder).score(features, keep=(KEY, LABEL)) \
        .filter(F.col("probability").isNotNull())
    tenth = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return scored.groupBy(tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col(LABEL).cast("double")).alias("churn_rate"),
    )


# --- reference SQL ----------------------------------------------------------------------------

def _score_sql(features_sql: str, features_from: str = "features") -> str:
    margin = ("(SELECT weight FROM model_coefficients WHERE feature = 'intercept')"
              + "".join(f" + (SELECT weight FROM model_coefficients WHERE feature = '{c}') * {c}"
                        for c in ("acquisition_channel_id", "year_of_birth", "customer_fidelity",
                                  "ndays_last_transaction", "frequency_transactions", "total_bet_nb",
                                  "total_deposit_nb", "mean_bet_amount")))
    return f"""{features_sql},
scored AS (SELECT customer_key, target, {margin} AS margin FROM {features_from})"""


_TRAIN_SCORED = _score_sql(f"WITH {features_ctes()}")
_BATCH_SCORED = _score_sql(f"WITH {features_ctes('scoring_ledger')}")
_PREDICTION = "CAST(CASE WHEN margin > 0 THEN 1 WHEN margin <= 0 THEN 0 END AS INTEGER)"
_PROBABILITY = "1.0 / (1.0 + exp(-margin))"

PREDICT_CLASS_SQL = f"{_TRAIN_SCORED} SELECT customer_key, {_PREDICTION} AS prediction FROM scored"
PREDICT_PROBABILITY_SQL = f"{_TRAIN_SCORED} SELECT customer_key, {_PROBABILITY} AS probability FROM scored"
SCORE_CUSTOMERS_SQL = (f"{_BATCH_SCORED} SELECT customer_key, {_PREDICTION} AS prediction, "
                       f"{_PROBABILITY} AS probability FROM scored")
SCORE_WITH_TRAINING_STATISTICS_SQL = (
    _score_sql(f"WITH {features_ctes('scoring_ledger', fit_table='bet_ledger')}")
    + f" SELECT customer_key, {_PREDICTION} AS prediction, {_PROBABILITY} AS probability FROM scored")
SCORE_CURRENT_CUSTOMERS_SQL = (
    _score_sql(f"WITH {features_ctes('scoring_ledger', as_of='2019-10-21', cutoff='2019-07-23')}")
    + f" SELECT customer_key, {_PREDICTION} AS prediction, {_PROBABILITY} AS probability FROM scored")
EVALUATE_ACCURACY_SQL = f"""{_BATCH_SCORED},
p AS (SELECT {_PREDICTION} AS prediction, target FROM scored WHERE margin IS NOT NULL)
SELECT count(*) AS customers,
  count(*) FILTER (WHERE prediction = 1 AND target = 1) AS true_pos,
  count(*) FILTER (WHERE prediction = 1 AND target = 0) AS false_pos,
  count(*) FILTER (WHERE prediction = 0 AND target = 0) AS true_neg,
  count(*) FILTER (WHERE prediction = 0 AND target = 1) AS false_neg,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE prediction = target)) / count(*) END AS accuracy
FROM p"""
PERSIST_MODEL_SQL = "SELECT feature, position, weight FROM model_coefficients"

SCORE_DECILES_SQL = f"""{_BATCH_SCORED},
p AS (SELECT target, {_PROBABILITY} AS probability FROM scored WHERE margin IS NOT NULL)
SELECT CAST(least(floor(probability * 10), 9) AS INTEGER) AS tenth, count(*) AS customers,
  avg(probability) AS mean_probability, avg(CAST(target AS DOUBLE)) AS churn_rate
FROM p GROUP BY 1"""
