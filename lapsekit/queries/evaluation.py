"""How good the churn scores turn out to be: on past days, and once the scored customers' next 90 days are known."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.config import DEFAULT_CONFIG, FEATURES, KEY, LABEL, ChurnConfig
from lapsekit.functions.columns import date_lit
from lapsekit.operators.sampling import flag_sample
from lapsekit.plans.features import (
    FEATURE_MEAN_COLUMNS, FEATURE_MODE_COLUMNS, customer_table, fit_preprocessing, inactivity_label,
)
from lapsekit.plans.forest import fit_forest, forest_scores
from lapsekit.plans.model import fit_logistic, softplus
from lapsekit.plans.snapshots import SNAPSHOT, feature_snapshots, write_snapshots
from lapsekit.plans.store import save_model
from lapsekit.queries import common
from lapsekit.queries.modelling import SCORE_CURRENT_CUSTOMERS_SQL, score_current_customers
from lapsekit.queries.sql_fragments import typed_cte
from lapsekit.session import drop_table, new_table_path

CFG = DEFAULT_CONFIG
LATER_LEDGER = "later_ledger"
# The last five days that lie one horizon apart, oldest first.
BACKTEST_DAYS = tuple(CFG.as_of - dt.timedelta(days=CFG.horizon_days * back) for back in range(4, -1, -1))


def area_under_curve(scored: DataFrame, score: str, label: str = LABEL) -> float | None:
    """Share of pairs of a positive and a negative row in which the positive scores higher; ties count half.

    ``scored`` is read twice and has no null scores. Without such pairs the result is null.
    """
    seen = scored.agg(F.min(label), F.max(label)).first()
    if seen[0] == seen[1]:
        return None
    # Zero bins: every distinct score is its own threshold.
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, numBins=0).evaluate(scored)


def backtest(ledger: DataFrame, days: Sequence[dt.date], cfg: ChurnConfig = CFG) -> DataFrame:
    """For each day: train on what was known one horizon earlier and compare predictions with what followed.

    ``ledger`` holds typed records that name a customer; a day's features, fill values and labels come
    from the records dated on or before it. Customers with a missing feature take no part. A day whose
    training customers are all of one class has no model, so its accuracy and curve are null.
    """
    spark = ledger.sparkSession
    horizon = dt.timedelta(days=cfg.horizon_days)
    folder = new_table_path(spark, "backtest")
    past = [day - horizon for day in days]
    columns = [KEY, "line_no", *FEATURE_MODE_COLUMNS, *FEATURE_MEAN_COLUMNS]
    features = feature_snapshots(ledger.select(*columns), [*days, *past], cfg).dropna(subset=list(FEATURES))
    features = write_snapshots(features, folder)
    sizes = {day: (n, churners) for day, n, churners in features.groupBy(SNAPSHOT).agg(F.count("*"), F.sum(LABEL)).collect()}
    tables = {day: features.filter(F.col(SNAPSHOT) == date_lit(day)) for day in (*days, *past)}
    rows = []
    for day in days:
        trained_on, trained_churners = sizes.get(day - horizon, (0, 0))
        customers, churners = sizes.get(day, (0, 0))
        accuracy = auc = None
        if 0 < trained_churners < trained_on and customers:
            model = fit_logistic(tables[day - horizon])
            scored = tables[day].select(model.margin().alias("margin"), LABEL)
            hit = (F.col("margin") > 0).cast("int") == F.col(LABEL)
            accuracy = scored.agg(F.avg(hit.cast("double"))).first()[0]
            auc = area_under_curve(scored, "margin")
        rows.append((day, trained_on, customers, churners, accuracy, auc))
    drop_table(spark, folder)
    return spark.createDataFrame(rows, "evaluation_date date, train_customers long, customers long, "
                                       "churners long, accuracy double, auc double")


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the churn model on five past days, each trained on what was known 90 days earlier."""
    return backtest(common.keyed_typed(spark, folder), BACKTEST_DAYS)


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """The linear classifier beside a random forest: both learn from 70 % of the customers and are judged on the others.

    The one with the lower log loss is stored with its fill values and band codes; ``classifier`` in its folder is a forest.
    """
    ledger = common.keyed_typed(spark, folder)
    prep = fit_preprocessing(ledger, CFG)
    table = common.written(customer_table(ledger, prep), "customer_features")
    flagged = common.written(flag_sample(table, KEY, CFG.train_fraction, CFG.seed, out="in_train").dropna(subset=list(FEATURES)),
                             "divided_customers")
    train, holdout = flagged.filter("in_train = 1"), flagged.filter("in_train = 0")
    linear, forest = fit_logistic(train), fit_forest(train, CFG.seed)
    margin = F.when(F.col(LABEL) == 1, linear.margin()).otherwise(-linear.margin())
    given = F.when(F.col(LABEL) == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    scored = {
        # From the margin, since a probability can round to 1.
        "linear": holdout.select(LABEL, linear.score_columns()["probability"].alias("probability"), softplus(-margin).alias("loss")),
        "nonlinear": forest_scores(forest, holdout, keep=(LABEL,)).withColumn("loss", -F.log(given))}
    sizes, rows = (train.count(), holdout.count()), {}
    for name, some in scored.items():
        some = common.written(some, "holdout_scores")
        rows[name] = (area_under_curve(some, "probability"), some.agg(F.avg("loss")).first()[0])
    better = min(rows, key=lambda name: (rows[name][1] or 0, name))
    path = save_model(spark, new_table_path(spark, "churn_model"), linear if better == "linear" else None, prep, train.select(KEY))
    if better == "nonlinear":
        forest.write().save(f"{path}/classifier")
    return spark.createDataFrame(
        [(name, *sizes, *found, int(name == better)) for name, found in rows.items()],
        "classifier string, train_customers long, customers long, auc double, log_loss double, chosen int")


def evaluate_current_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, accuracy and area under the curve of the current scores after their 90 days.

    A customer has churned if neither ledger holds a record of the 90 days after the export day.
    Each customer's score and outcome are written as a table.
    """
    activity = [common.keyed_typed(spark, folder, name).select(KEY, "transaction_date")
                for name in (common.SCORING_LEDGER, LATER_LEDGER)]
    outcome = inactivity_label(activity[0].unionByName(activity[1]), KEY, "transaction_date",
                               CFG.shifted(CFG.horizon_days))
    table = common.written(score_current_customers(spark, folder).join(outcome, KEY), "score_outcomes")
    scored = table.filter(F.col("prediction").isNotNull())
    p, t = F.col("prediction"), F.col(LABEL)
    auc = area_under_curve(scored, "probability")
    return table.agg(
        F.count(p).alias("customers"),
        F.count_if(p.isNull()).alias("unscored"),
        F.count_if((p == 1) & (t == 1)).alias("true_pos"),
        F.count_if((p == 1) & (t == 0)).alias("false_pos"),
        F.count_if((p == 0) & (t == 0)).alias("true_neg"),
        F.count_if((p == 0) & (t == 1)).alias("false_neg"),
        F.avg((p == t).cast("double")).alias("accuracy"),
    ).withColumn("auc", F.lit(auc).cast("double"))


EVALUATE_CURRENT_SCORES_SQL = f"""WITH {typed_cte('scoring_ledger', 'before')}, {typed_cte('later_ledger', 'after')},
scores AS ({SCORE_CURRENT_CUSTOMERS_SQL}),
lasts AS (SELECT customer_key, max(transaction_date) AS day
  FROM (SELECT customer_key, transaction_date FROM before UNION ALL SELECT customer_key, transaction_date FROM after)
  GROUP BY 1),
outcomes AS (SELECT prediction, probability,
    CASE WHEN date_diff('day', day, DATE '2019-10-21') > 90 THEN 1 ELSE 0 END AS target
  FROM scores LEFT JOIN lasts USING (customer_key)),
ranked AS (SELECT target, rank() OVER (ORDER BY probability)
    + (count(*) OVER (PARTITION BY probability) - 1) / 2.0 AS place
  FROM outcomes WHERE prediction IS NOT NULL),
curve AS (SELECT count(*) FILTER (target = 1) AS pos, count(*) FILTER (target = 0) AS neg,
    sum(place) FILTER (target = 1) AS places FROM ranked)
SELECT count(prediction) AS customers, count(*) FILTER (prediction IS NULL) AS unscored,
  count(*) FILTER (prediction = 1 AND target = 1) AS true_pos,
  count(*) FILTER (prediction = 1 AND target = 0) AS false_pos,
  count(*) FILTER (prediction = 0 AND target = 0) AS true_neg,
  count(*) FILTER (prediction = 0 AND target = 1) AS false_neg,
  avg(CASE WHEN prediction = target THEN 1.0 WHEN prediction IS NOT NULL THEN 0.0 END) AS accuracy,
  (SELECT CASE WHEN pos > 0 AND neg > 0 THEN (places - pos * (pos + 1) / 2.0) / (pos * neg) END FROM curve) AS auc
FROM outcomes"""
