"""Spark ML stages for the churn workflow, so it composes and persists as a ``Pipeline``.

``ChurnFeatures`` learns fill values and band codes from a typed ledger; its
model turns a ledger into the customer feature table. ``ChurnClassifier`` fits
the penalised-intercept logistic regression; its model adds ``prediction`` and
``probability``. Learned values are stored as JSON parameters, so
``PipelineModel.save`` / ``load`` keep them without any custom format::

    pipeline = Pipeline(stages=[ChurnFeatures(), ChurnClassifier()])
    fitted = pipeline.fit(typed_ledger)
    fitted.write().overwrite().save(path)
    scores = PipelineModel.load(path).transform(new_typed_ledger)
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from lapsekit.config import DEFAULT_CONFIG, FEATURES, LABEL
from lapsekit.operators.encoding import OrdinalLevels
from lapsekit.operators.imputation import FillValues
from lapsekit.plans.features import Preprocessing, customer_table, fit_preprocessing
from lapsekit.plans.model import LinearModel, fit_logistic
from lapsekit.sources.ledger import keyed


class _RecipeParams(Params):
    asOf = Param(Params._dummy(), "asOf", "observation date, yyyy-mm-dd",
                 typeConverter=TypeConverters.toString)
    horizonDays = Param(Params._dummy(), "horizonDays", "days without activity that mean churn",
                        typeConverter=TypeConverters.toInt)
    withLabel = Param(Params._dummy(), "withLabel", "add the inactivity label",
                      typeConverter=TypeConverters.toBoolean)

    def _config(self):
        return replace(DEFAULT_CONFIG, as_of=dt.date.fromisoformat(self.getOrDefault(self.asOf)),
                       horizon_days=self.getOrDefault(self.horizonDays))


def _encode_fills(fills: FillValues) -> str:
    out = {}
    for c, v in fills.values.items():
        if isinstance(v, dt.date):
            out[c] = ["date", v.isoformat()]
        elif isinstance(v, float):
            out[c] = ["double", repr(v)]
        else:
            out[c] = ["text", v]
    return json.dumps(out)


def _decode_fills(text: str) -> FillValues:
    values = {}
    for c, (kind, v) in json.loads(text).items():
        if v is None:
            values[c] = None
        elif kind == "date":
            values[c] = dt.date.fromisoformat(v)
        elif kind == "double":
            values[c] = float(v)
        else:
            values[c] = v
    return FillValues(values)


class ChurnFeatures(Estimator, _RecipeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the ledger's fill values and band codes (one aggregation pass)."""

    def __init__(self, asOf: str = DEFAULT_CONFIG.as_of.isoformat(),
                 horizonDays: int = DEFAULT_CONFIG.horizon_days, withLabel: bool = True):
        super().__init__()
        self._setDefault(asOf=DEFAULT_CONFIG.as_of.isoformat(),
                         horizonDays=DEFAULT_CONFIG.horizon_days, withLabel=True)
        self._set(asOf=asOf, horizonDays=horizonDays, withLabel=withLabel)

    def _fit(self, ledger: DataFrame) -> "ChurnFeaturesModel":
        prep = fit_preprocessing(keyed(ledger), self._config())
        model = ChurnFeaturesModel()
        model._set(asOf=self.getOrDefault(self.asOf), horizonDays=self.getOrDefault(self.horizonDays),
                   withLabel=self.getOrDefault(self.withLabel), fills=_encode_fills(prep.fills),
                   levels=json.dumps(prep.levels.levels))
        return model


class ChurnFeaturesModel(Model, _RecipeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Turns a typed ledger into the customer feature table with the learned values."""

    fills = Param(Params._dummy(), "fills", "learned fill values (JSON)",
                  typeConverter=TypeConverters.toString)
    levels = Param(Params._dummy(), "levels", "learned band codes (JSON)",
                   typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(withLabel=True)

    def preprocessing(self) -> Preprocessing:
        levels = {c: list(v) for c, v in json.loads(self.getOrDefault(self.levels)).items()}
        return Preprocessing(_decode_fills(self.getOrDefault(self.fills)), OrdinalLevels(levels),
                             self._config())

    def _transform(self, ledger: DataFrame) -> DataFrame:
        return customer_table(keyed(ledger), self.preprocessing(),
                              with_label=self.getOrDefault(self.withLabel))


class _ClassifierParams(Params):
    labelCol = Param(Params._dummy(), "labelCol", "0/1 label column", typeConverter=TypeConverters.toString)
    maxIter = Param(Params._dummy(), "maxIter", "most Newton steps", typeConverter=TypeConverters.toInt)


class ChurnClassifier(Estimator, _ClassifierParams, DefaultParamsReadable, DefaultParamsWritable):
    """Logistic regression with the intercept penalised like the weights, on the eight features."""

    def __init__(self, labelCol: str = LABEL, maxIter: int = 100):
        super().__init__()
        self._setDefault(labelCol=LABEL, maxIter=100)
        self._set(labelCol=labelCol, maxIter=maxIter)

    def _fit(self, features: DataFrame) -> "ChurnClassifierModel":
        fitted = fit_logistic(features, FEATURES, self.getOrDefault(self.labelCol),
                              max_iter=self.getOrDefault(self.maxIter))
        model = ChurnClassifierModel()
        model._set(coefficients=json.dumps({"features": list(fitted.features),
                                            "weights": [repr(w) for w in fitted.weights],
                                            "intercept": repr(fitted.intercept)}))
        return model


class ChurnClassifierModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction`` (1 when the margin is positive) and ``probability`` to each row."""

    coefficients = Param(Params._dummy(), "coefficients", "weights and intercept (JSON)",
                         typeConverter=TypeConverters.toString)

    def linear_model(self) -> LinearModel:
        c = json.loads(self.getOrDefault(self.coefficients))
        return LinearModel(tuple(c["features"]), tuple(float(w) for w in c["weights"]),
                           float(c["intercept"]))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.linear_model().score_columns())
