"""Calibration against pooling of neighbours in plain Python, and the order of retention targets."""

from __future__ import annotations

import numpy as np
import pytest

from lapsekit.config import FEATURES, KEY
from lapsekit.plans.model import LinearModel
from lapsekit.queries import modelling, targeting


def pooled(points: dict[float, tuple[float, int]]) -> tuple[list[float], list[float]]:
    """Neighbours out of order share their mean; ``points`` maps a probability to its sum and number of targets."""
    blocks = []
    for p in sorted(points):
        total, n = points[p]
        blocks.append([[p], total, n])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            ps, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + ps, blocks[-1][1] + total, blocks[-1][2] + n]
    return [p for ps, _, _ in blocks for p in ps], [total / n for ps, total, n in blocks for _ in ps]


def expected(history, probabilities):
    points = {}
    for p, target in history:
        total, n = points.get(round(p, 6), (0, 0))
        points[round(p, 6)] = (total + target, n + 1)
    return np.interp(np.round(probabilities, 6), *pooled(points))


def test_calibration_pools_neighbours(spark, tmp_path):
    random = np.random.default_rng(2)
    history = [(float(p), int(random.random() < p ** 2)) for p in random.random(400).round(2)] + [(0.5, 1), (0.5000001, 0)]
    path = str(tmp_path / "calibration")
    assert targeting.fit_calibration(spark.createDataFrame([*history, (None, 1)], "probability double, target int").repartition(5), path)
    asked = [0.0, 1.0, 0.123456789, 0.5, 0.505, 0.999, 0.3, 0.3, None]
    rows = targeting.calibrated(spark.createDataFrame([(i, p) for i, p in enumerate(asked)], "i int, probability double"), path)
    found = {r.i: r.calibrated for r in rows.collect()}
    assert found.pop(8) is None
    assert [found[i] for i in range(8)] == pytest.approx(expected(history, asked[:-1]).tolist())
    nothing = spark.createDataFrame([(None, 1)], "probability double, target int")
    assert not targeting.fit_calibration(nothing, str(tmp_path / "none"))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_calibrated_scores(spark, request, which):
    folder = request.getfixturevalue(which)
    table = modelling._features(spark, folder, "scoring_ledger")
    history = modelling.stored_classifier(spark, folder).score(table, keep=("target",)).filter("probability is not null")
    history = [(r.probability, r.target) for r in history.collect()]
    rows = targeting.calibrated_scores(spark, folder).collect()
    known = [r for r in rows if r.probability is not None]
    assert len(rows) == modelling.score_current_customers(spark, folder).count()
    assert [r.calibrated for r in known] == pytest.approx(expected(history, [r.probability for r in known]).tolist())
    assert np.mean(expected(history, [p for p, _ in history])) == pytest.approx(np.mean([t for _, t in history]))


def test_targets_without_deposits_have_no_share(spark):
    model = LinearModel(FEATURES, (0.5,) * 8, 0.0)
    rows = [(key, *[value] * 8, 0.0) for key, value in ((3, 1.0), (1, 2.0), (2, None))]
    table = spark.createDataFrame(rows, ", ".join([f"{KEY} long", *[f"{f} double" for f in FEATURES], "deposited double"]))
    found = {r[KEY]: tuple(r)[3:] for r in targeting.ranked_targets(table, model).collect()}
    assert found == {1: (0.0, 1, None, FEATURES[0]), 3: (0.0, 2, None, FEATURES[0]), 2: (None, None, None, None)}
    assert targeting.ranked_targets(table.limit(0), model).count() == 0
