"""What to do with current scores: whom to contact first, and how likely churn really is at a score."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.config import DEFAULT_CONFIG, FEATURES, KEY, LABEL
from lapsekit.functions.columns import date_lit
from lapsekit.operators.ranking import with_running_sums
from lapsekit.plans.features import customer_table, fit_preprocessing
from lapsekit.plans.model import LinearModel
from lapsekit.queries import common
from lapsekit.queries.modelling import SCORE_CURRENT_CUSTOMERS_SQL, score_current_customers, stored_classifier
from lapsekit.queries.sql_fragments import features_ctes, typed_cte
from lapsekit.session import new_table_path

CFG = DEFAULT_CONFIG
CURRENT = CFG.shifted(CFG.horizon_days)


def ranked_targets(customers: DataFrame, model: LinearModel) -> DataFrame:
    """Customers in order of the deposits at risk, and the feature that speaks most for the churn of each.

    ``customers`` has the key, the features and ``deposited``. A customer with a missing feature has no probability and no place.
    """
    spark = customers.sparkSession
    probability = model.score_columns()["probability"]
    scored = common.written(customers.withColumn("probability", probability), "scored_customers")
    placed = scored.filter("probability is not null")
    means = placed.agg(*[F.avg(F.col(f).cast("double")) for f in model.features]).first()
    # How much each feature moves a customer's margin from the usual.
    pushes = F.array(*[F.lit(w) * (F.col(f) - F.lit(mean or 0.0)) for f, w, mean in zip(model.features, model.weights, means)])
    reason = F.element_at(F.array(*map(F.lit, model.features)), F.array_position("pushes", F.array_max("pushes")).cast("int"))
    at_risk = F.round(F.col("probability") * F.col("deposited"), 2)
    listed = placed.withColumn("pushes", pushes).select(
        KEY, "probability", "deposited", at_risk.alias("at_risk"), (-at_risk).alias("descending"), F.lit(1).cast("long").alias("place"),
        reason.alias("main_reason"))
    summed = with_running_sums(listed, ["descending", KEY], ["place", "at_risk"])
    total = listed.agg(F.sum("at_risk")).first()[0]
    share = F.col("at_risk_so_far") / F.lit(total) if total else F.lit(None).cast("double")
    columns = [KEY, "probability", "deposited", "at_risk", F.col("place_so_far").alias("position"),
               share.alias("cumulative_share"), "main_reason"]
    others = scored.filter("probability is null").select(KEY, "probability", "deposited")
    return summed.select(*columns).unionByName(others, allowMissingColumns=True)


def retention_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Whom to contact first to prevent churn, and why: current customers by their recent deposits times the probability of churn."""
    ledger = common.keyed_typed(spark, folder, common.SCORING_LEDGER)
    features = customer_table(ledger, fit_preprocessing(ledger, CURRENT), with_label=False)
    date = F.col("transaction_date")
    recent = (date > date_lit(CFG.cutoff)) & (date <= date_lit(CFG.as_of))
    deposits = ledger.groupBy(KEY).agg(F.coalesce(F.sum(F.when(recent, F.col("deposit_amount"))), F.lit(0.0)).alias("deposited"))
    return common.written(ranked_targets(features.join(deposits, KEY), stored_classifier(spark, folder)), "retention_targets")


_WEIGHTS_SQL = ", ".join(f"(SELECT weight FROM model_coefficients WHERE feature = '{f}') * ({f} - avg({f}) FILTER (known) OVER ())" for f in FEATURES)
RETENTION_TARGETS_SQL = f"""WITH scores AS ({SCORE_CURRENT_CUSTOMERS_SQL}),
current AS (WITH {features_ctes('scoring_ledger', str(CURRENT.as_of), str(CURRENT.cutoff))} SELECT * FROM features),
deposits AS (WITH {typed_cte('scoring_ledger')} SELECT customer_key, sum(deposit_amount) AS deposited FROM typed
  WHERE transaction_date BETWEEN DATE '{CFG.cutoff + dt.timedelta(days=1)}' AND DATE '{CFG.as_of}' GROUP BY 1),
customers AS (SELECT *, probability IS NOT NULL AS known, coalesce(deposited, 0) AS held
  FROM scores JOIN current USING (customer_key) LEFT JOIN deposits USING (customer_key)),
pushed AS (SELECT *, [{_WEIGHTS_SQL}] AS pushes, round(probability * held, 2) AS risk FROM customers),
placed AS (SELECT customer_key, row_number() OVER w AS position, sum(risk) OVER w / nullif(sum(risk) OVER (), 0) AS share
  FROM pushed WHERE known WINDOW w AS (ORDER BY risk DESC, customer_key ROWS UNBOUNDED PRECEDING))
SELECT customer_key, probability, CAST(held AS DOUBLE) AS deposited, risk AS at_risk, position, share AS cumulative_share,
  CASE WHEN known THEN {list(FEATURES)}[list_position(pushes, list_max(pushes))] END AS main_reason
FROM pushed LEFT JOIN placed USING (customer_key)"""


def fit_calibration(scored: DataFrame, path: str) -> bool:
    """Store the non-decreasing function of ``probability`` that is nearest to ``target`` in squares under ``path``.

    Probabilities count to 6 decimals, so the fit sees at most a million and one points. Returns whether there were any customers.
    """
    points = scored.filter("probability is not null").groupBy(F.round("probability", 6).alias("probability")).agg(
        F.avg(F.col(LABEL).cast("double")).alias("churned"), F.count("*").cast("double").alias("customers"))
    points = common.written(points, "calibration_points")
    if points.isEmpty():
        return False
    isotonic = IsotonicRegression(featuresCol="probability", labelCol="churned", weightCol="customers")
    isotonic.fit(points).write().save(path)
    return True


def calibrated(scores: DataFrame, path: str) -> DataFrame:
    """``scores`` with ``calibrated``, the stored function of ``probability``; it is straight between known points."""
    known = F.round("probability", 6).alias("__p")
    model = IsotonicRegressionModel.load(path).setFeaturesCol("__p").setPredictionCol("__g")
    # Each probability is looked up once.
    values = model.transform(scores.filter("probability is not null").select(known).distinct())
    return scores.join(values, F.round("probability", 6) == F.col("__p"), "left").select(
        *scores.columns, F.col("__g").alias("calibrated"))


def calibrated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Churn probabilities of current customers that match the churn observed at such scores one horizon earlier."""
    ledger = common.keyed_typed(spark, folder, common.SCORING_LEDGER)
    features = customer_table(ledger, fit_preprocessing(ledger, CFG))
    path = new_table_path(spark, "calibration")
    scores = score_current_customers(spark, folder).select(KEY, "probability")
    if fit_calibration(stored_classifier(spark, folder).score(features, keep=(KEY, LABEL)), path):
        return common.written(calibrated(scores, path), "calibrated_scores")
    return common.written(scores.withColumn("calibrated", F.lit(None).cast("double")), "calibrated_scores")
