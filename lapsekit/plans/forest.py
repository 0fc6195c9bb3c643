"""A churn classifier without a straight line: a random forest over the customer features.

The churn probability may rise and fall along a feature and depend on combinations of features. All trees grow level by level
in passes over the customers, and only sums by bin of each feature are exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.config import FEATURES, KEY, LABEL

TREES = 60
DEPTH = 8
# Smaller leaves would follow single customers.
LEAF_CUSTOMERS = 20
# Leaves can hold one class only, but no customer's future is certain.
DOUBT = 0.001

_ASSEMBLED = "feature_vector"


def _assembled(customers: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol=_ASSEMBLED).transform(customers)


def fit_forest(customers: DataFrame, seed: int) -> RandomForestClassificationModel:
    """Fit on customers without missing features."""
    forest = RandomForestClassifier(featuresCol=_ASSEMBLED, labelCol=LABEL, numTrees=TREES, maxDepth=DEPTH,
                                    minInstancesPerNode=LEAF_CUSTOMERS, seed=seed)
    return forest.fit(_assembled(customers))


def forest_scores(model: RandomForestClassificationModel, customers: DataFrame, keep: Sequence[str] = (KEY,)) -> DataFrame:
    """The ``keep`` columns with ``prediction`` and ``probability`` of churn, for customers without missing features."""
    churn = F.get(vector_to_array("probability"), 1) if model.numClasses > 1 else F.lit(0.0)
    scored = model.transform(_assembled(customers.drop("prediction", "probability"))).select(
        *keep, (F.lit(DOUBT / 2) + (1 - DOUBT) * churn).alias("probability"))
    return scored.select(*keep, (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability")
