"""The churn classifier: fitting, scoring and storing a binary logistic regression.

The model is L2-regularised with a *penalised* intercept: it minimises

    0.5 * (|w|^2 + b^2) + sum_i log(1 + exp(-y_i (w . x_i + b))),   y_i in {-1, +1}

on unscaled features. Spark ML's ``LogisticRegression`` never penalises the
intercept, so the fit is a damped Newton method whose every step is one
distributed aggregation: each task sums its customers' contributions to the
loss, the gradient (9 values) and the Hessian (45 distinct values), and only
those sums reach the driver, which solves the 9 x 9 system. The cost per step
is one pass over the feature table (one row per customer); convergence is
quadratic, so a handful of passes reach the optimum to machine precision.

Scoring is a column expression (``w . x + b``), so it runs inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from lapsekit.config import FEATURES, KEY, LABEL
from lapsekit.session import drop_table, new_table_path, write_table

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """Weights of a binary linear classifier, in feature order, and its intercept."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def margin(self) -> Column:
        """``intercept + sum(weight * feature)``; null if any feature is null."""
        m = F.lit(self.intercept)
        for name, w in zip(self.features, self.weights):
            m = m + F.lit(w) * F.col(name).cast("double")
        return m

    def score_columns(self) -> dict[str, Column]:
        """``prediction`` (1 when the margin is positive) and ``probability`` of class 1."""
        m = self.margin()
        return {"prediction": F.when(m > 0, 1).when(m.isNotNull(), 0),
                "probability": F.lit(1.0) / (F.lit(1.0) + F.exp(-m))}

    def score(self, df: DataFrame, keep: Sequence[str] = (KEY,)) -> DataFrame:
        """The ``keep`` columns with ``prediction`` and ``probability``."""
        return df.select(*keep, *[c.alias(n) for n, c in self.score_columns().items()])

    def rows(self) -> list[tuple[str, int, float]]:
        """Name, position and weight of each parameter, the intercept last."""
        named = zip((*self.features, INTERCEPT), (*self.weights, self.intercept))
        return [(name, i, float(w)) for i, (name, w) in enumerate(named)]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), COEFFICIENT_SCHEMA)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "LinearModel":
        """Read a (feature, position, weight) table; the intercept row is named ``intercept``."""
        rows = sorted(df.select("feature", "position", "weight").collect(), key=lambda r: r["position"])
        named = [r for r in rows if r["feature"] != INTERCEPT]
        icpt = [r["weight"] for r in rows if r["feature"] == INTERCEPT]
        if len(icpt) != 1:
            raise ValueError("a stored model needs exactly one intercept row")
        return cls(tuple(r["feature"] for r in named), tuple(r["weight"] for r in named), icpt[0])


COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("weight", T.DoubleType(), False),
])


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES,
                      label: str = LABEL, out: str = "features") -> DataFrame:
    """Pack the features, unscaled and in order, into one ``array<double>`` beside the label."""
    return df.select(KEY, F.array(*[F.col(c).cast("double") for c in features]).alias(out), label)


def softplus(z: Column) -> Column:
    """log(1 + exp(z)) without overflow."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def fit_logistic(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
                 max_iter: int = 100, tol: float = 1e-12) -> LinearModel:
    """Fit the penalised-intercept logistic regression on rows without null features.

    ``label`` is 0/1. Training data with a single class is rejected, and so is a fit that does not converge.

    Each pass over the rows returns the objective, gradient and Hessian at one
    point. A damped Newton step proposes the next point, and the next pass
    evaluates everything there at once, so accepting a step costs no extra
    pass; only a rejected step (rare near the optimum) halves and re-evaluates.
    """
    features = tuple(features)
    d = len(features) + 1
    names = [f"x{i}" for i in range(d - 1)]
    train = df.select(*[F.col(c).cast("double").alias(n) for n, c in zip(names, features)],
                      F.col(label).cast("double").alias("t"))
    # The rows are written once to the shared folder and read back: the
    # passes below then never recompute the (shuffled) feature table, and a
    # lost executor re-reads its cached blocks from that table, not the ledger.
    spark = df.sparkSession
    folder = new_table_path(spark, "fit_rows")
    train = write_table(train.dropna(), folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The point comes as a row, not as constants: all passes share these expressions and their generated code.
        point = ", ".join(f"b{j} double" for j in range(d))
        # Margin, then probability, as their own projections: every sum multiplies plain columns and stays in generated code.
        margin = sum((F.col(n) * F.col(f"b{j}") for j, n in enumerate(names)), F.col(f"b{d - 1}")).alias("m")
        signed = (F.col("t") * 2.0 - 1.0) * F.col("m")
        projections = [
            [*names, "t", margin],
            [*names, "t", "m", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("m")))).alias("p")],
            [*names, "t", softplus(-signed).alias("loss"), (F.col("p") - F.col("t")).alias("r"),
             (F.col("p") * (F.lit(1.0) - F.col("p"))).alias("w")]]
        xs = [F.col(n) for n in names] + [F.lit(1.0)]
        aggs = [F.sum("loss").alias("loss"), F.count(F.lit(1)).alias("n"), F.sum("t").alias("positives")]
        aggs += [F.sum(F.col("r") * xs[j]).alias(f"g{j}") for j in range(d)]
        aggs += [F.sum(F.col("w") * xs[j] * xs[k]).alias(f"h{j}_{k}") for j in range(d) for k in range(j, d)]

        def evaluate(theta: np.ndarray, check_classes: bool = False) -> tuple[float, np.ndarray, np.ndarray]:
            terms = train.crossJoin(F.broadcast(spark.createDataFrame([tuple(map(float, theta))], point)))
            for columns in projections:
                terms = terms.select(*columns)
            row = terms.agg(*aggs).first()
            if check_classes and (not row["n"] or row["positives"] in (0, row["n"])):
                raise ValueError("training data must contain both classes")
            g = np.array([row[f"g{j}"] for j in range(d)]) + theta
            h = np.eye(d)
            for j in range(d):
                for k in range(j, d):
                    h[j, k] += row[f"h{j}_{k}"]
                    h[k, j] = h[j, k]
            return row["loss"] + 0.5 * float(theta @ theta), g, h

        theta = np.zeros(d)
        f, g, h = evaluate(theta, check_classes=True)
        for _ in range(max_iter + 1):
            step = -np.linalg.solve(h, g)
            decrement = float(-(g @ step))
            if decrement / 2 <= tol * max(1.0, abs(f)):
                break
            t = 1.0
            while True:
                cand = theta + t * step
                f_new, g_new, h_new = evaluate(cand)
                if f_new <= f - 1e-4 * t * decrement:
                    break
                t /= 2
                if t <= 1e-10:
                    break
            if t <= 1e-10:
                if decrement > 1e-7 * max(1.0, abs(f)):
                    raise RuntimeError("the fit has stopped short of the optimum")
                break  # only rounding is left
            theta, f, g, h = cand, f_new, g_new, h_new
        else:
            raise RuntimeError(f"the fit has not converged within {max_iter} steps")
        return LinearModel(features, tuple(float(v) for v in theta[:-1]), float(theta[-1]))
    finally:
        train.unpersist()
        drop_table(spark, folder)
