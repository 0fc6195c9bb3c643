"""Exact search for the highest inner products with a pivot-distance index.

Vectors x get one more component, sqrt(M^2 - |x|^2) with M the greatest norm, and queries a zero. The
highest inner product is then the smallest distance. Each vector is keyed by its
nearest pivot and its distance to it, and the table is sorted by both: a run of rows is an
annulus round a pivot. By the triangle inequality a query can't be nearer to any
vector of an annulus than it is to the annulus, so a search expands from the nearest annuli and stops at
those that lie beyond its k-th best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.query_files import write_queries
from lapsekit.llm.vectors import best_columns, bounded_sample, clean_vectors, matrix, ranked, runs, search
from lapsekit.llm.words import read_table
from lapsekit.session import new_table_path, result_only, write_table

PIVOTS = 64
SAMPLE_ROWS = 4096


def lifted(vectors: np.ndarray, norm2: float) -> np.ndarray:
    last = np.sqrt(np.maximum(0, norm2 - np.square(vectors).sum(1)))
    return np.column_stack([vectors, last])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.square(a).sum(1)[:, None] + np.square(b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(0, squares))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Centres of a few rounds of k-means from spread-out starts."""
    centres = sample[:1]
    away = distances(sample, centres)[:, 0]
    while len(centres) < min(count, len(sample)) and away.max() > 0:
        centres = np.vstack([centres, sample[away.argmax()]])
        away = np.minimum(away, distances(sample, centres[-1:])[:, 0])
    for _ in range(5):
        nearest = distances(sample, centres).argmin(1)
        centres = np.array([sample[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def pivot_index(vectors: DataFrame, pivots: np.ndarray, norm2: float) -> DataFrame:
    """The written index: ``pivot``, ``distance``, ``vec_id``, ``vector``, in this order."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = distances(lifted(matrix(batch["vector"]), norm2), pivots)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(away.argmin(1), "int32"), pa.array(away.min(1)), batch["vec_id"], batch["vector"]],
                    ["pivot", "distance", "vec_id", "vector"])

    order = ["pivot", "distance", "vec_id"]
    rows = vectors.mapInArrow(keyed, "pivot int, distance double, vec_id long, vector array<double>")
    return write_table(rows.repartitionByRange(*order).sortWithinPartitions(*order),
                       new_table_path(vectors.sparkSession, "pivot-index"))


def highest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both have ``vec_id`` and ``vector``, an array of whole numbers as doubles. A query's own id is left out; ties go
    to the smaller vec_id. Returns ``query_id``, ``rank``, ``vec_id``, ``score``. With fewer than ``k`` others, all are
    returned; with none, the query has no row. Products must stay below 2^53 to be exact.
    """
    spark = vectors.sparkSession
    vectors = write_table(vectors, new_table_path(spark, "vectors"))
    norm2 = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    if norm2 is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample_ids, sample = bounded_sample(vectors, SAMPLE_ROWS)
    pivots = choose_pivots(lifted(sample, norm2), PIVOTS)
    index = pivot_index(vectors, pivots, norm2)

    def describe(ids: np.ndarray, asked: np.ndarray) -> dict[str, np.ndarray]:
        # The k-th best within the sample is a first bound.
        floor = np.full(len(asked), -np.inf)
        if len(sample) > k:
            products = asked @ sample.T
            products[ids[:, None] == sample_ids] = -np.inf
            floor = np.partition(products, -k, axis=1)[:, -k]
        return {"floor": floor, "to_pivots": distances(np.column_stack([asked, np.zeros(len(asked))]), pivots)}

    def scan(batch: pa.RecordBatch, queries: dict[str, np.ndarray], least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_ids, asked, to_pivots = queries["ids"], queries["vectors"], queries["to_pivots"].reshape(len(least), -1)
        reach2 = np.square(asked).sum(1) + norm2
        pivot, distance = batch["pivot"].to_numpy(), batch["distance"].to_numpy()
        ids, rows = batch["vec_id"].to_numpy(), matrix(batch["vector"])
        annuli = []
        for run in runs(pivot):
            away = to_pivots[:, pivot[run.start]]
            # A task can read files in any order, so distances may fall within a run.
            annuli.append((np.maximum(away - distance[run].max(), distance[run].min() - away), run))
        out = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for gap, run in sorted(annuli, key=lambda a: np.median(a[0])):
            # What lies farther than the k-th best; a little slack for rounding.
            reach = np.sqrt(np.maximum(0, reach2 - 2 * least)) * (1 + 1e-9) + 1e-6
            near = np.flatnonzero(gap <= reach)
            if len(near):
                scores = asked[near] @ rows[run].T
                scores[query_ids[near][:, None] == ids[run]] = -np.inf
                row, column, least[near] = best_columns(scores, ids[run], least[near], k)
                out.append((near[row], ids[run][column], scores[row, column]))
        return tuple(map(np.concatenate, zip(*out)))

    found = search(index, k, write_queries(queries, describe=describe), scan, "long")
    return ranked(found, k).select("query_id", "rank", "vec_id", "score")


@result_only
def embedding_products(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """Exact top ``k`` inner products of quantised embeddings, for the rows whose id is divisible by ``every``."""
    vectors = clean_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding").withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    return highest_products(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
