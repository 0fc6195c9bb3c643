"""Past-day evaluation and scoring from a stored model, replayed with NumPy and DuckDB."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pyspark.ml.classification import RandomForestClassificationModel

from conftest import duck
from lapsekit.config import FEATURES, KEY, LABEL
from lapsekit.plans.forest import fit_forest, forest_scores
from lapsekit.plans.store import load_model
from lapsekit.queries import common, evaluation, modelling
from lapsekit.queries.sql_fragments import features_ctes, typed_cte
from test_model import numpy_fit


def pair_share(score, label):
    """Share of (positive, negative) pairs that the scores put in order; a tie is half a pair."""
    difference = score[label == 1][:, None] - score[label == 0][None, :]
    return ((difference > 0) + 0.5 * (difference == 0)).mean() if difference.size else None


def test_area_under_curve_counts_pairs(spark):
    rows = [(0.1, 0), (0.1, 1), (0.4, 0), (0.4, 0), (0.4, 1), (0.9, 1), (-2.0, 1)]
    df = spark.createDataFrame(rows, "s double, target int").repartition(3)
    score, label = np.array(rows).T
    assert evaluation.area_under_curve(df, "s") == pytest.approx(pair_share(score, label))
    assert evaluation.area_under_curve(df.filter("target = 1"), "s") is None
    assert evaluation.area_under_curve(df.filter("target = 2"), "s") is None


def test_backtest_replayed_with_numpy(spark, small):
    got = {r["evaluation_date"]: r for r in evaluation.walk_forward_backtest(spark, small).collect()}
    assert sorted(got) == [dt.date(2018, 7, 28), dt.date(2018, 10, 26), dt.date(2019, 1, 24),
                           dt.date(2019, 4, 24), dt.date(2019, 7, 23)]
    con = duck(small)

    def features_on(day):
        con.execute(f"""CREATE OR REPLACE TABLE known AS WITH {typed_cte()}
            SELECT * FROM bet_ledger SEMI JOIN (SELECT line_no FROM typed WHERE transaction_date <= DATE '{day}')
            USING (line_no)""")
        cutoff = day - dt.timedelta(days=90)
        table = con.execute(f"WITH {features_ctes('known', str(day), str(cutoff))} SELECT * FROM features").fetchdf()
        table = table.dropna(subset=list(FEATURES))
        return table[list(FEATURES)].to_numpy(float), table[LABEL].to_numpy(float)

    for day, row in got.items():
        x, y = features_on(day - dt.timedelta(days=90))
        theta = numpy_fit(x, y)
        later_x, later_y = features_on(day)
        margin = later_x @ theta[:-1] + theta[-1]
        assert (row["train_customers"], row["customers"], row["churners"]) == (len(y), len(later_y), later_y.sum())
        assert row["accuracy"] == pytest.approx(np.mean((margin > 0) == later_y), abs=1.01 / len(later_y))
        assert row["auc"] == pytest.approx(pair_share(margin, later_y), abs=1e-3)


def test_backtest_of_one_class_has_no_accuracy(spark):
    # Made-up records of customers who all stay.
    day = dt.date(2019, 3, 1)
    rows = [(n, n % 3, dt.date(2018, 1, 1), "1980", "10", day - dt.timedelta(days=n), 1.0, 2.0, 0.0) for n in range(150)]
    ledger = spark.createDataFrame(rows, "line_no long, customer_key long, registration_date date, year_of_birth string, "
                                   "acquisition_channel_id string, transaction_date date, bet_nb double, "
                                   "bet_amount double, deposit_nb double")
    row = evaluation.backtest(ledger, [day]).first()
    assert (row["customers"], row["churners"], row["accuracy"], row["auc"]) == (3, 0, None, None)
    empty = evaluation.backtest(ledger.limit(0), [day]).first()
    assert (empty["train_customers"], empty["customers"], empty["churners"], empty["accuracy"]) == (0, 0, 0, None)


def test_scores_come_from_the_stored_model_alone(spark, small, monkeypatch):
    path = modelling.train_and_store(spark, small)
    stored = load_model(spark, path)
    batch = common.keyed_typed(spark, small, common.SCORING_LEDGER)
    # With the stored statistics nothing is learned while scoring.
    monkeypatch.setattr(modelling, "fit_preprocessing", None)
    scores = modelling.score_from_store(spark, batch, path)
    assert all("bet_ledger" not in f for f in scores.inputFiles())
    rows = scores.collect()
    assert len({r[KEY] for r in rows}) == len(rows) > 0
    for r in rows:
        if None in r["features"]:
            assert r["margin"] is r["prediction"] is r["probability"] is None
            continue
        margin = np.dot(r["features"], stored.model.weights) + stored.model.intercept
        assert r["margin"] == pytest.approx(margin)
        assert r["prediction"] == int(margin > 0)
        assert r["probability"] == pytest.approx(1 / (1 + np.exp(-margin)))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_export_scores(spark, request, which):
    folder = request.getfixturevalue(which)
    scores = modelling.train_and_score_export(spark, folder)
    assert scores.columns == [KEY, "features", "margin", "prediction", "probability"]
    rows = scores.collect()
    assert len({r[KEY] for r in rows}) == len(rows) > 0
    complete = [r for r in rows if None not in r["features"]]
    x = np.column_stack([np.array([r["features"] for r in complete], float), np.ones(len(complete))])
    margins = np.array([r["margin"] for r in complete])
    # One linear model explains every row.
    theta = np.linalg.lstsq(x, margins, rcond=None)[0]
    assert np.allclose(x @ theta, margins)


def test_classifiers_are_compared_on_the_same_holdout(spark, small):
    rows = {r["classifier"]: r for r in evaluation.compare_classifiers(spark, small).collect()}
    assert set(rows) == {"linear", "nonlinear"}
    table = modelling._features(spark, small).toPandas()
    split = {r[KEY]: r["in_train"] for r in modelling.holdout_split(spark, small).collect()}
    table = table.assign(in_train=table[KEY].map(split)).dropna(subset=list(FEATURES))
    train, holdout = table[table.in_train == 1], table[table.in_train == 0]
    theta = numpy_fit(train[list(FEATURES)].to_numpy(float), train[LABEL].to_numpy(float))
    margin = holdout[list(FEATURES)].to_numpy(float) @ theta[:-1] + theta[-1]
    label = holdout[LABEL].to_numpy(float)
    linear = rows["linear"]
    assert linear["log_loss"] == pytest.approx(np.logaddexp(0, np.where(label == 1, -margin, margin)).mean(), rel=1e-3)
    assert linear["auc"] == pytest.approx(pair_share(margin, label), abs=1e-3)
    for row in rows.values():
        assert (row["train_customers"], row["customers"]) == (len(train), len(holdout))
        assert row["chosen"] == int(row["log_loss"] == min(r["log_loss"] for r in rows.values()))


def test_forest_learns_a_bend_and_reads_back(spark, tmp_path):
    # Made-up customers who churn in the middle of one feature's range.
    rows = [(i, *[float(i % 10)] * 8, int(3 <= i % 10 < 7)) for i in range(2000)]
    table = spark.createDataFrame(rows, ", ".join([f"{KEY} long", *[f"{f} double" for f in FEATURES], f"{LABEL} int"]))
    forest = fit_forest(table, 1)
    forest.write().save(str(tmp_path / "forest"))
    scores = forest_scores(RandomForestClassificationModel.load(str(tmp_path / "forest")), table, keep=(LABEL,)).collect()
    assert all(r["prediction"] == r[LABEL] and 0 < r["probability"] < 1 for r in scores)
