"""The Spark ML stages: same results as the plain functions, and a pipeline that saves and loads."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel

from conftest import frame_rows
from lapsekit.config import KEY
from lapsekit.plans.features import customer_table, fit_preprocessing
from lapsekit.plans.model import fit_logistic
from lapsekit.plans.stages import ChurnClassifier, ChurnFeatures
from lapsekit.queries import common
from lapsekit.session import new_table_path


def test_feature_stage_matches_the_recipe(spark, odd):
    ledger = common.keyed_typed(spark, odd)
    model = ChurnFeatures().fit(ledger)
    assert model.preprocessing() == fit_preprocessing(ledger)
    assert frame_rows(model.transform(ledger).toPandas()) == \
        frame_rows(customer_table(ledger, fit_preprocessing(ledger)).toPandas())


def test_pipeline_round_trip_scores_a_new_batch(spark, small):
    training = common.typed(spark, small)
    batch = common.typed(spark, small, common.SCORING_LEDGER)
    fitted = Pipeline(stages=[ChurnFeatures(), ChurnClassifier()]).fit(training)
    path = new_table_path(spark, "pipeline")
    fitted.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    before = fitted.transform(batch).select(KEY, "prediction", "probability").toPandas()
    after = loaded.transform(batch).select(KEY, "prediction", "probability").toPandas()
    assert frame_rows(before) == frame_rows(after) and len(after) > 0
    features = customer_table(common.keyed_typed(spark, small), fit_preprocessing(
        common.keyed_typed(spark, small)))
    direct = fit_logistic(features)
    stored = loaded.stages[1].linear_model()
    assert stored.weights == pytest.approx(direct.weights, rel=1e-9, abs=1e-12)
    assert stored.intercept == pytest.approx(direct.intercept, rel=1e-9, abs=1e-12)


def test_forward_looking_features_have_no_label(spark, small):
    ledger = common.keyed_typed(spark, small, common.SCORING_LEDGER)
    model = ChurnFeatures(asOf="2019-10-21", withLabel=False).fit(ledger)
    out = model.transform(ledger)
    assert "target" not in out.columns and out.count() > 0
