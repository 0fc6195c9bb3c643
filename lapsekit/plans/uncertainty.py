"""How far the classifier's weights would move on other customers of the same kind, by redraws of the training set.

In a redraw each customer counts as often as a Poisson variable of mean one says, which is drawing with replacement without
knowing the number of customers. The draws come from a hash of customer and redraw, so they are the same under any
partitioning. All redraws are fitted together: a pass over the customers sums the gradient and Hessian of every
redraw with matrix products, and only these sums reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.config import FEATURES, KEY, LABEL
from lapsekit.plans.model import LinearModel
from lapsekit.session import drop_table, new_table_path, write_table

REDRAWS = 400
ROWS_AT_ONCE = 4096
# The chance that a Poisson variable of mean one is at most 0, 1, 2, ...
AT_MOST = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(18)])


def times_drawn(keys: np.ndarray, redraws: np.ndarray, seed: int) -> np.ndarray:
    """How often each customer counts in each redraw: customers x redraws."""
    x = keys.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + redraws.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    x += np.uint64(seed)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(AT_MOST, (x >> np.uint64(11)) * 2.0 ** -53, "right").astype(np.float64)


def redraw_sums(rows: DataFrame, redraws: np.ndarray, theta: np.ndarray, seed: int) -> dict[str, np.ndarray]:
    """For each redraw at its point of ``theta`` (redraws x parameters): customers, churners, loss, gradient and Hessian."""
    d = theta.shape[1]
    upper = np.triu_indices(d)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3 + d + len(upper[0]), len(redraws)))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                keys, t, *xs = (c.to_numpy() for c in batch.slice(start, ROWS_AT_ONCE).columns)
                x = np.column_stack([*xs, np.ones(len(t))])
                counts = times_drawn(keys, redraws, seed)
                margin = x @ theta.T
                p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                total += np.concatenate([
                    counts.sum(0)[None], (t @ counts)[None],
                    (counts * np.logaddexp(0, np.where(t[:, None] > 0, -margin, margin))).sum(0)[None],
                    x.T @ (counts * (p - t[:, None])), (x[:, upper[0]] * x[:, upper[1]]).T @ (counts * p * (1 - p))])
        term, redraw = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (term, redraw, total)], ["term", "redraw", "value"])

    sums = np.zeros((3 + d + len(upper[0]), len(redraws)))
    found = rows.mapInArrow(summed, "term int, redraw int, value double").groupBy("term", "redraw").agg(F.sum("value").alias("value")).toPandas()
    sums[found["term"], found["redraw"]] = found["value"]
    hessian = np.zeros((len(redraws), d, d))
    hessian[:, upper[0], upper[1]] = hessian[:, upper[1], upper[0]] = sums[3 + d:].T
    return {"customers": sums[0], "churners": sums[1], "loss": sums[2] + 0.5 * np.square(theta).sum(1),
            "gradient": sums[3:3 + d].T + theta, "hessian": hessian + np.eye(d)}


def redrawn_weights(customers: DataFrame, model: LinearModel, redraws: int = REDRAWS, seed: int = 123) -> np.ndarray:
    """The parameters fitted on each redraw (redraws x parameters, the intercept last).

    ``model`` is the fit on all ``customers``; those with a missing feature take no part. A redraw of one class is replaced by
    another, so ``customers`` must have both.
    """
    spark = customers.sparkSession
    folder = new_table_path(spark, "redrawn_rows")
    rows = write_table(customers.select(F.col(KEY).cast("long"), F.col(LABEL).cast("double"), *[F.col(c).cast("double") for c in FEATURES])
                       .dropna(), folder)
    theta = np.tile([*model.weights, model.intercept], (redraws, 1))
    numbers = np.arange(redraws)
    now = redraw_sums(rows, numbers, theta, seed)
    if not now["customers"].any():
        raise ValueError("there are no training customers")
    while len(bad := np.flatnonzero((now["churners"] == 0) | (now["churners"] == now["customers"]))):
        numbers[bad] = numbers.max() + 1 + np.arange(len(bad))
        now = redraw_sums(rows, numbers, theta, seed)
    size = np.ones(redraws)
    for _ in range(100):
        step = -np.linalg.solve(now["hessian"], now["gradient"][..., None])[..., 0]
        gain = -(now["gradient"] * step).sum(1)
        # A ten-thousandth of the distance between the bounds is far below 1e-6 of the loss.
        active = gain > 1e-9 * np.maximum(1, now["loss"])
        if not active.any():
            drop_table(spark, folder)
            return theta
        tried = theta + np.where(active, size, 0)[:, None] * step
        then = redraw_sums(rows, numbers, tried, seed)
        better = active & (then["loss"] <= now["loss"] - 1e-4 * size * gain + 1e-12 * now["loss"])
        theta[better] = tried[better]
        for name, values in now.items():
            values[better] = then[name][better]
        size = np.where(better, 1, size / 2)
    raise RuntimeError("the fits of the redraws have not converged")
