"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is put into its leaf. A query
walks the tree best bin first: a priority queue holds the branches it has passed, nearest centre first. How many
leaves it visits is calibrated: the number is widened until a sample of queries, checked
against all rows, finds the wanted share of its true neighbours. A query whose leaves hold too few rows visits more.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.pivot_index import choose_pivots, distances
from lapsekit.llm.query_files import QueryFiles, write_queries
from lapsekit.llm.vectors import best_columns, bounded_sample, clean_vectors, matrix, ranked, runs, search
from lapsekit.llm.words import read_table
from lapsekit.session import new_table_path, result_only, write_table

SAMPLE_ROWS = 16_384
LEAF_ROWS = 64
BRANCHES = 8
CALIBRATION_QUERIES = 256
RECALL = 0.97


@dataclass
class Node:
    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


def fit_tree(sample: np.ndarray) -> tuple[Node, int]:
    """The root, and the number of leaves; leaves hold at most ``LEAF_ROWS`` different sample rows."""
    count = 0

    def grow(rows: np.ndarray) -> Node:
        nonlocal count
        if len(rows) > LEAF_ROWS:
            centres = choose_pivots(rows, BRANCHES)
            nearest = distances(rows, centres).argmin(1)
            used = np.unique(nearest)
            if len(used) > 1:
                return Node(centres[used], [grow(rows[nearest == i]) for i in used])
        count += 1
        return Node(leaf=count - 1)

    return grow(sample), count


def leaves_of(root: Node, vectors: np.ndarray) -> np.ndarray:
    """The leaf that each vector falls into, by the nearest centre at every level."""
    out = np.zeros(len(vectors), np.int32)

    def descend(node: Node, at: np.ndarray) -> None:
        if node.centres is None:
            out[at] = node.leaf
            return
        nearest = distances(vectors[at], node.centres).argmin(1)
        for i, child in enumerate(node.children):
            if (nearest == i).any():
                descend(child, at[nearest == i])

    descend(root, np.arange(len(vectors)))
    return out


def leaf_order(root: Node, query: np.ndarray, visits: int, sizes: np.ndarray, rows: int = 0) -> list[int]:
    """The first ``visits`` leaves of a best-bin-first walk, and further ones until they hold ``rows`` rows by ``sizes``."""
    queue, order, number, held = [(0.0, 0, root)], [], 1, 0
    while queue and (len(order) < visits or held < rows):
        _, _, node = heapq.heappop(queue)
        while node.centres is not None:
            away = distances(query[None], node.centres)[0]
            near = int(away.argmin())
            for i, child in enumerate(node.children):
                if i != near:
                    heapq.heappush(queue, (float(away[i]), number, child))
                    number += 1
            node = node.children[near]
        order.append(node.leaf)
        held += sizes[node.leaf]
    return order


def tree_index(vectors: DataFrame, root: Node) -> DataFrame:
    """The written index: every vector with its leaf, sorted by leaf."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = pa.array(leaves_of(root, matrix(batch["vector"])), "int32")
                yield pa.RecordBatch.from_arrays([leaf, batch["vec_id"], batch["vector"]], ["leaf", "vec_id", "vector"])

    rows = vectors.mapInArrow(placed, "leaf int, vec_id long, vector array<double>")
    return write_table(rows.repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf", "vec_id"),
                       new_table_path(vectors.sparkSession, "tree-index"))


def visited_leaves(root: Node, sizes: np.ndarray, visits: int, rows: int) -> Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]:
    """What a search needs of its queries: the leaves that each visits, as bits, and no bound to begin with."""

    def describe(ids: np.ndarray, asked: np.ndarray) -> dict[str, np.ndarray]:
        leaves = np.zeros((len(asked), len(sizes)), bool)
        for i, vector in enumerate(asked):
            leaves[i, leaf_order(root, vector, visits, sizes, rows)] = True
        return {"leaves": np.packbits(leaves, axis=1), "floor": np.full(len(asked), -np.inf)}

    return describe


def visit(index: DataFrame, k: int, queries: QueryFiles) -> DataFrame:
    """The ``k`` nearest rows in the visited leaves of each query; score is the negative distance."""

    def scan(batch: pa.RecordBatch, queries: dict[str, np.ndarray], least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_ids, asked = queries["ids"], queries["vectors"]
        visits, norms = np.unpackbits(queries["leaves"].reshape(len(least), -1), axis=1), np.square(asked).sum(1)
        leaf, ids, rows = batch["leaf"].to_numpy(), batch["vec_id"].to_numpy(), matrix(batch["vector"])
        out = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for run in runs(leaf):
            near = np.flatnonzero(visits[:, leaf[run.start]])
            if not len(near):
                continue
            squares = np.square(rows[run]).sum(1)
            rough = 2 * asked[near] @ rows[run].T - norms[near][:, None] - squares
            rough[query_ids[near][:, None] == ids[run]] = -np.inf
            # Matrix products pick the candidates, with slack for rounding; their distances are then computed directly.
            slack = 1e-12 * (norms[near] + squares.max() + 1)
            bound = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] >= k else np.full(len(near), -np.inf)
            row, column = np.nonzero((rough >= np.maximum(bound - slack, -np.square(least[near]) - slack)[:, None])
                                     & (rough > -np.inf))
            exact = np.full(rough.shape, -np.inf)
            exact[row, column] = -np.sqrt(np.square(asked[near[row]] - rows[run][column]).sum(1))
            row, column, least[near] = best_columns(exact, ids[run], least[near], k)
            out.append((near[row], ids[run][column], exact[row, column]))
        return tuple(map(np.concatenate, zip(*out)))

    return search(index, k, queries, scan, "double")


def calibrated_visits(index: DataFrame, root: Node, sizes: np.ndarray, k: int, queries: DataFrame, recall: float) -> int:
    """The fewest leaf visits with which some of the queries find ``recall`` of their true neighbours."""
    query_ids, asked = bounded_sample(queries, CALIBRATION_QUERIES)
    trial = queries.filter(F.col("vec_id").isin(query_ids.tolist()))
    everywhere = write_queries(trial, describe=visited_leaves(root, sizes, len(sizes), 0))
    true = ranked(visit(index, k, everywhere), k).select("query_id", "vec_id")
    pairs = np.array(true.join(index.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").collect())
    if not len(pairs):
        return len(sizes)
    places = {q: {leaf: i for i, leaf in enumerate(leaf_order(root, v, len(sizes), sizes))} for q, v in zip(query_ids, asked)}
    needed = np.sort([places[q][leaf] + 1 for q, leaf in pairs])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, recall: float = RECALL) -> DataFrame:
    """About the ``k`` nearest rows of ``vectors`` by Euclidean distance for each query.

    Both have ``vec_id`` and ``vector``. A query's own id is left out; ties go to the smaller vec_id. Returns
    ``query_id``, ``rank``, ``vec_id``, ``score`` (the exact distance). ``recall`` is the share of true neighbours
    to be found on the calibration queries. With at most ``k`` others every row is visited, and all are returned.
    """
    spark = vectors.sparkSession
    vectors = write_table(vectors, new_table_path(spark, "vectors"))
    _, sample = bounded_sample(vectors, SAMPLE_ROWS)
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    root, leaves = fit_tree(sample)
    index = tree_index(vectors, root)
    sizes = np.zeros(leaves, np.int64)
    for leaf, held in index.groupBy("leaf").count().collect():
        sizes[leaf] = held
    visits = calibrated_visits(index, root, sizes, k, queries, recall) if len(sample) > LEAF_ROWS else leaves
    # One row more, as the query itself may be among them.
    asked = write_queries(queries, describe=visited_leaves(root, sizes, visits, k + 1))
    return ranked(visit(index, k, asked), k).select("query_id", "rank", "vec_id", (-F.col("score")).alias("score"))


@result_only
def embedding_neighbours(spark: SparkSession, folder: str, k: int = 10, every: int = 100) -> DataFrame:
    """About the ``k`` nearest embeddings of the rows whose id is divisible by ``every``."""
    vectors = clean_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", zero=False)
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
