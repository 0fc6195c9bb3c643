"""The classifier: the distributed fit against a NumPy solve, scoring, storing and the jobs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import duck
from lapsekit.config import DEFAULT_CONFIG, FEATURES, KEY, LABEL
from lapsekit.operators.encoding import OrdinalLevels
from lapsekit.operators.imputation import FillValues
from lapsekit.operators.sampling import exact_size, flag_sample
from lapsekit.plans.features import Preprocessing
from lapsekit.plans.model import LinearModel, fit_logistic
from lapsekit.plans.store import load_model, save_model
from lapsekit.queries import customers, modelling
from lapsekit.queries.sql_fragments import fills_cte, typed_cte
from lapsekit.session import new_table_path


def objective_parts(x: np.ndarray, y01: np.ndarray, theta: np.ndarray):
    """Objective, gradient and Hessian of the penalised-intercept logistic loss."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    y = 2 * y01 - 1
    m = xb @ theta
    loss = np.logaddexp(0, -y * m).sum() + 0.5 * theta @ theta
    p = 1 / (1 + np.exp(-m))
    grad = xb.T @ (p - y01) + theta
    hess = (xb * (p * (1 - p))[:, None]).T @ xb + np.eye(len(theta))
    return loss, grad, hess


def numpy_fit(x: np.ndarray, y01: np.ndarray) -> np.ndarray:
    theta = np.zeros(x.shape[1] + 1)
    for _ in range(200):
        f, g, h = objective_parts(x, y01, theta)
        step = np.linalg.solve(h, -g)
        t = 1.0
        while objective_parts(x, y01, theta + t * step)[0] > f + 1e-4 * t * (g @ step) and t > 1e-12:
            t /= 2
        theta = theta + t * step
        if np.abs(g).max() < 1e-10 * max(1.0, abs(f)):
            break
    return theta


def assert_same_weights(model: LinearModel, theta: np.ndarray):
    got = np.array([*model.weights, model.intercept])
    assert np.all(np.abs(got - theta) <= np.maximum(1e-3 * np.abs(theta), 1e-6)), (got, theta)


def test_fit_matches_numpy_on_made_up_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3)) * [1.0, 20.0, 0.1]
    y = (x @ [1.0, -0.05, 3.0] + rng.normal(size=400) > 0).astype(float)
    pdf = pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "t": y})
    df = spark.createDataFrame(pdf).repartition(5)
    model = fit_logistic(df, features=("a", "b", "c"), label="t")
    assert_same_weights(model, numpy_fit(x, y))


def test_rows_with_null_features_are_left_out(spark):
    rows = [(1.0, 1), (2.0, 1), (-1.0, 0), (-3.0, 0), (None, 1), (0.5, 0)]
    df = spark.createDataFrame(rows, "a double, t int")
    model = fit_logistic(df, features=("a",), label="t")
    x = np.array([[1.0], [2.0], [-1.0], [-3.0], [0.5]])
    assert_same_weights(model, numpy_fit(x, np.array([1, 1, 0, 0, 0.0])))


def test_single_class_is_rejected(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "a double, t int")
    with pytest.raises(ValueError, match="both classes"):
        fit_logistic(df, features=("a",), label="t")


def test_scores_follow_the_margin(spark):
    model = LinearModel(("a", "b"), (2.0, -1.0), 0.5)
    df = spark.createDataFrame([(1, 0.0, 0.5), (2, -1.0, 0.0), (3, None, 1.0), (4, 1.0, 1.0)],
                               "customer_key long, a double, b double")
    got = {r[KEY]: (r["prediction"], r["probability"]) for r in model.score(df).collect()}
    assert got[1] == (0, 0.5)  # margin exactly 0 predicts class 0
    assert got[2][0] == 0 and got[2][1] == pytest.approx(1 / (1 + np.exp(1.5)))
    assert got[3] == (None, None)
    assert got[4][0] == 1


def test_fit_classifier_job_matches_numpy(spark, small):
    features = customers.customer_features(spark, small).toPandas()
    complete = features.dropna(subset=list(FEATURES))
    theta = numpy_fit(complete[list(FEATURES)].to_numpy(float), complete[LABEL].to_numpy(float))
    model = LinearModel.from_frame(modelling.fit_classifier(spark, small))
    assert model.features == FEATURES
    assert_same_weights(model, theta)


def test_train_churn_model_stores_what_it_trained_on(spark, small):
    coefficients = modelling.train_churn_model(spark, small)
    assert [r["feature"] for r in coefficients.orderBy("position").collect()] == [*FEATURES, "intercept"]
    features = customers.customer_features(spark, small)
    n = features.count()
    flagged = flag_sample(features, KEY, 0.7, 123, out="in_train").toPandas()
    train = flagged[flagged["in_train"] == 1]
    assert len(train) == exact_size(n, 0.7)
    complete = train.dropna(subset=list(FEATURES))
    theta = numpy_fit(complete[list(FEATURES)].to_numpy(float), complete[LABEL].to_numpy(float))
    assert_same_weights(LinearModel.from_frame(coefficients), theta)
    stored_path = coefficients.inputFiles()[0].rsplit("/coefficients", 1)[0]
    stored = load_model(spark, stored_path)
    assert stored.preprocessing.levels.levels
    assert set(stored.preprocessing.fills.values) >= {"registration_date", "bet_nb"}
    kept = {r[KEY] for r in spark.read.parquet(f"{stored_path}/training_customers").collect()}
    assert kept == set(train[KEY])


def test_holdout_evaluation_matches_a_numpy_replay(spark, small):
    result = modelling.train_and_evaluate_holdout(spark, small).first()
    features = customers.customer_features(spark, small)
    flagged = flag_sample(features, KEY, 0.7, 123, out="in_train").toPandas()
    train, holdout = flagged[flagged["in_train"] == 1], flagged[flagged["in_train"] == 0]
    assert (result["train_customers"], result["holdout_customers"]) == (len(train), len(holdout))
    complete = train.dropna(subset=list(FEATURES))
    theta = numpy_fit(complete[list(FEATURES)].to_numpy(float), complete[LABEL].to_numpy(float))
    margin = holdout[list(FEATURES)].to_numpy(float) @ theta[:-1] + theta[-1]
    # A customer with a missing feature gets no prediction, which never equals the label.
    hit = ~np.isnan(margin) & ((margin > 0).astype(int) == holdout[LABEL].to_numpy())
    accuracy = np.mean(hit)
    assert result["accuracy"] == pytest.approx(accuracy)


def test_holdout_split_job(spark, small):
    split = modelling.holdout_split(spark, small).toPandas()
    n = customers.customer_features(spark, small).count()
    assert len(split) == split[KEY].nunique() == n
    assert split["in_train"].sum() == exact_size(n, 0.7)
    again = modelling.holdout_split(spark, small).toPandas()
    assert split.sort_values(KEY).equals(again.sort_values(KEY))
    sample = {r[KEY] for r in modelling.sample_exact(spark, small).collect()}
    assert sample == set(split.loc[split["in_train"] == 1, KEY])


def test_model_and_preprocessing_round_trip(spark):
    model = LinearModel(FEATURES, tuple(float(i) / 3 for i in range(8)), -1e-300)
    fills = FillValues({"registration_date": dt.date(2017, 3, 4), "year_of_birth": "1980",
                        "gender": "M", "segment": None, "bet_nb": 0.1 + 0.2, "deposit_amount": 1e-17})
    levels = OrdinalLevels({"year_of_birth": [0, 2], "customer_fidelity": [0, 1, 2]})
    prep = Preprocessing(fills, levels, DEFAULT_CONFIG.shifted(90))
    path = save_model(spark, new_table_path(spark, "round_trip"), model, prep)
    back = load_model(spark, path)
    assert back.model == model
    assert back.preprocessing == prep


def test_fill_statistics_match_sql_fills(spark, small, odd):
    for folder in (small, odd):
        from lapsekit.queries import cleaning
        got = {r["column_name"]: r["fill_value"] for r in cleaning.fill_statistics(spark, folder).collect()}
        row = duck(folder).execute(f"WITH {typed_cte()}, {fills_cte()} SELECT * FROM fills").fetchdf()
        want = {}
        for c in row.columns:
            v = row[c].iloc[0]
            if v is None or (isinstance(v, float) and np.isnan(v)):
                want[c] = None
            elif isinstance(v, pd.Timestamp):
                want[c] = v.date().isoformat()
            elif isinstance(v, float):
                want[c] = repr(float(v))
            else:
                want[c] = str(v)
        assert set(got) == set(want)
        for c in want:
            if c in ("bet_nb", "bet_amount", "deposit_nb", "deposit_amount") and want[c] is not None:
                assert float(got[c]) == pytest.approx(float(want[c]), rel=1e-12)
                assert repr(float(got[c])) == got[c]
            else:
                assert got[c] == want[c], c


def test_scoring_keeps_one_row_per_customer(spark, small):
    scores = modelling.score_customers(spark, small)
    assert scores.columns == [KEY, "prediction", "probability"]
    assert scores.count() == scores.select(KEY).distinct().count()
    assert scores.filter(F.col(KEY).isNull()).count() == 0
