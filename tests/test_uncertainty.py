"""Redraws of the training customers against single fits with NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from lapsekit.config import FEATURES, KEY, LABEL
from lapsekit.plans.model import LinearModel, fit_logistic
from lapsekit.plans.uncertainty import redrawn_weights, times_drawn
from lapsekit.queries import modelling
from test_model import numpy_fit


def made_up_customers(spark, n, churners=None):
    random = np.random.default_rng(7)
    x = random.normal(size=(n, len(FEATURES))) * [1, 1, 1, 50, 10, 100, 5, 20]
    t = random.random(n) < 1 / (1 + np.exp(-x[:, 0] - 0.02 * x[:, 3])) if churners is None else np.arange(n) < churners
    rows = [(i * 31, *map(float, v), int(c)) for i, (v, c) in enumerate(zip(x, t))]
    schema = ", ".join([f"{KEY} long", *[f"{f} double" for f in FEATURES], f"{LABEL} int"])
    return x, t.astype(float), spark.createDataFrame([*rows, (5, *[None] * 8, 1)], schema)


def test_each_redraw_is_a_fit_on_repeated_customers(spark):
    x, t, customers = made_up_customers(spark, 600)
    model = fit_logistic(customers)
    found = redrawn_weights(customers.repartition(7), model, redraws=5, seed=3)
    assert np.allclose(found, redrawn_weights(customers.coalesce(1), model, redraws=5, seed=3))
    times = times_drawn(np.arange(600) * 31, np.arange(5), 3).astype(int)
    for theta, n in zip(found, times.T):
        assert theta == pytest.approx(numpy_fit(np.repeat(x, n, axis=0), np.repeat(t, n)), rel=1e-3, abs=1e-4)


def test_customers_are_drawn_once_on_average():
    times = times_drawn(np.arange(20_000), np.arange(20), 1)
    assert times.mean() == pytest.approx(1, abs=0.01) and times.var() == pytest.approx(1, abs=0.02)
    assert abs(np.corrcoef(times.T)[0, 1:]).max() < 0.03


def test_redraws_of_one_class_are_replaced(spark):
    _, _, customers = made_up_customers(spark, 40, churners=1)
    found = redrawn_weights(customers.dropna(), fit_logistic(customers.dropna()), redraws=30)
    assert len(np.unique(found[:, 0])) == 30
    with pytest.raises(ValueError):
        redrawn_weights(customers.limit(0), LinearModel(FEATURES, (0.0,) * 8, 0.0), redraws=3)


def test_weight_intervals(spark, small):
    rows = modelling.weight_intervals(spark, small).collect()
    fitted = {r["feature"]: r["weight"] for r in modelling.fit_classifier(spark, small).collect()}
    assert {r["feature"]: r["weight"] for r in rows} == pytest.approx(fitted)
    assert [r["position"] for r in rows] == list(range(9))
    assert all(r["lower"] < r["upper"] for r in rows) and sum(r["lower"] <= r["weight"] <= r["upper"] for r in rows) >= 7
