"""What the vector indexes share: clean vectors, bounded samples, and searches by blocks of queries.

An index is a table of all vectors in an order that keeps similar ones together. A
search goes through it once: each task reads the queries block by block from the shared folder, skips runs of its part of the
index that can't matter, and returns the best it has found for each query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.llm.query_files import QueryFiles

RUN_ROWS = 1024
# Blocks of queries whose bounds a task carries from one batch to the next; the others start again from their floors.
FLOORS_KEPT = 256


def clean_vectors(table: DataFrame, id_column: str, vector: str, zero: bool = True) -> DataFrame:
    """``vec_id`` (long) and ``vector`` (array<double>) of the rows that can be compared.

    Left out are null ids and vectors, vectors with null or non-finite
    components, with ``zero=False`` also those of zeros only, and vectors of another length than most (of two
    equally frequent lengths the greater counts). Of rows with the same id the least vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    if not zero:
        rows = rows.filter(F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.filter(F.size("vector") == (lengths["n"] if lengths else 0))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.Array, kind=np.float64) -> np.ndarray:
    """A list column as one row per vector."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(kind, copy=False) if len(column) else np.empty((0, 0), kind)


def bounded_sample(vectors: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of ``rows`` rows, or all if there are fewer, picked by a hash of the id."""
    found = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).toArrow().combine_chunks()
    return found["vec_id"].to_numpy(), matrix(found["vector"].combine_chunks())


def runs(*keys: np.ndarray) -> Iterator[slice]:
    """Stretches of at most ``RUN_ROWS`` rows in which all keys stay the same."""
    n = len(keys[0])
    changed = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1 if n else []
    for start, end in zip([0, *changed], [*changed, n]):
        for at in range(start, end, RUN_ROWS):
            yield slice(at, min(end, at + RUN_ROWS))


def best_columns(scores: np.ndarray, ids: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest scores of each row at or above its floor, ties to the
    smaller id; and each row's floor, raised to its k-th score."""
    if scores.shape[1] >= k:
        floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
    row, column = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
    keep = first_of_each(row, scores[row, column], ids[column], k)
    return row[keep], column[keep], floor


def first_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each group, ties to the smaller id."""
    order = np.lexsort((ids, -score, group))
    sorted_group = group[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_group, sorted_group) < k]


def search(index: DataFrame, k: int, queries: QueryFiles,
           scan: Callable[[pa.RecordBatch, dict[str, np.ndarray], np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
           kind: str) -> DataFrame:
    """The ``k`` best rows of the index for each query: ``query_id``, ``vec_id``, ``score``.

    ``scan`` gets a batch, a block of queries and the scores below which nothing matters to them, which it raises in
    place; it returns query number, vec_id and score of what it finds. The first of these scores are the queries' ``floor``.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[str, np.ndarray] = {}
        for batch in batches:
            length = len(batch["vector"][0]) if batch.num_rows else 0
            for name, block in queries.blocks(length):
                least = floors[name] if name in floors else block["floor"].copy()
                if len(floors) < FLOORS_KEPT:
                    floors[name] = least
                number, ids, scores = scan(batch, block, least)
                keep = first_of_each(number, scores, ids, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["ids"][number[keep]], "int64"), pa.array(ids[keep], "int64"), pa.array(scores[keep]).cast(
                        "int64" if kind == "long" else "float64")], ["query_id", "vec_id", "score"])

    return index.mapInArrow(part, f"query_id long, vec_id long, score {kind}")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` over all tasks, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
