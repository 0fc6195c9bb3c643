"""Hard negatives: rows of other labels that score nearly as high as an anchor's own kind.

Vectors are turned on their side, so that a task reads its rows dimension by dimension. Each anchor starts with the
dimensions in which it is greatest. After every few of them, the least and greatest values of the dimensions left say how
much a candidate's score can still change, and those that can no longer be among the wanted ones are dropped. What is
left has exact scores in the end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsekit.llm.query_files import QueryFiles, by_length, write_queries
from lapsekit.llm.words import read_table
from lapsekit.session import new_table_path, result_only, write_table

# Dimensions read before the next look at the bounds.
STRIDE = 16


@dataclass
class Columns:
    """Vectors by dimension, with the least and greatest value of each."""

    values: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Columns:
        values = np.ascontiguousarray(vectors.T)
        return cls(values, values.min(1), values.max(1))

    def best(self, anchor: np.ndarray, candidates: np.ndarray, low: np.ndarray, high: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray]:
        """Candidates and their scores: at least the ``k`` highest scores, with all ties, within each window [low, high]."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        anchor = anchor[order]
        ends = np.sort([anchor * self.least[order], anchor * self.greatest[order]], axis=0)
        # What the dimensions from each on can add at least and at most.
        less, more = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
        scores = np.zeros(len(candidates))
        for at in range(0, len(anchor), STRIDE):
            some = order[at:at + STRIDE]
            scores += anchor[at:at + STRIDE] @ self.values[some[:, None], candidates]
            rest = min(at + STRIDE, len(anchor))
            lower, upper = scores + less[rest], scores + more[rest]
            wanted = np.zeros(len(candidates), bool)
            for floor, ceiling in zip(low, high):
                inside = lower[(lower >= floor) & (upper <= ceiling)]
                if len(inside) >= k:
                    floor = max(floor, np.partition(inside, -k)[-k])
                wanted |= (upper >= floor) & (lower <= ceiling)
            if not wanted.all():
                candidates, scores = candidates[wanted], scores[wanted]
            if not len(candidates):
                break
        return candidates, scores


def scan(rows: DataFrame, anchors: QueryFiles, same_label: bool, k: int, windows_of: Sequence[tuple[str, str]]) -> DataFrame:
    """The ``k`` best rows of each anchor and window: ``anchor_id``, ``number`` of the window, ``vec_id`` and ``score``.

    ``windows_of`` names the anchors' columns with the least and greatest score of each window; one without numbers is none.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, some, vectors in by_length(batch):
                columns, ids = Columns.of(vectors), some["vec_id"].to_numpy()
                labels = some["label"].to_numpy()
                for _, block in anchors.blocks(length):
                    found = []
                    bounds = np.array([[block[end] for end in pair] for pair in windows_of]).T  # anchors x ends x windows
                    for anchor_id, label, anchor, (low, high) in zip(block["ids"], block["label"], block["vectors"], bounds):
                        fits = (labels == label) == same_label
                        windows = np.flatnonzero(low <= high)
                        at, scores = columns.best(anchor, np.flatnonzero(fits & (ids != anchor_id)), low[windows], high[windows], k)
                        for number in windows:
                            inside = np.flatnonzero((scores >= low[number]) & (scores <= high[number]))
                            inside = inside[np.lexsort((ids[at[inside]], -scores[inside]))][:k]
                            found.append((np.full(len(inside), anchor_id), np.full(len(inside), number), ids[at[inside]], scores[inside]))
                    if found:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.concatenate(c).astype(t)) for c, t in zip(zip(*found), ("i8", "i4", "i8", "i8"))],
                            ["anchor_id", "number", "vec_id", "score"])

    found = rows.mapInArrow(part, "anchor_id long, number int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def comparable(vector: str) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80,
                   most: int = 100) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label: the ``negatives`` best rows of other
    labels that score from ``least`` to ``most`` per cent of the positive.

    Both tables have ``vec_id``, ``label`` (a whole number) and ``vector``, an array of whole numbers as doubles; the score is the inner product,
    which must stay below 2^46. Higher scores come first, then smaller ids. Rows with the anchor's id are left out. Rows
    with nulls or non-finite components take no part, nor do empty vectors; vectors of different lengths never
    meet. A repeated row is a candidate each time, a repeated anchor counts once. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = rows.sparkSession
    usable = lambda table: table.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector").filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & comparable("vector"))
    rows = write_table(usable(rows), new_table_path(spark, "labelled-vectors"))
    once = write_table(usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a")).select("vec_id", "a.*"),
                       new_table_path(spark, "anchors"))
    anywhere = once.withColumns({"low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    best = write_table(scan(rows, write_queries(anywhere, ["label", "low", "high"]), True, positives, [("low", "high")]).select(
        "anchor_id", (F.col("rank") - 1).alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        new_table_path(spark, "positives"))
    # The window of each positive, in whole numbers.
    bounds = []
    for i in range(positives):
        score = F.max(F.when(F.col("number") == i, F.col("positive_score")))
        bounds += [(-F.floor(-score * least / 100)).alias(f"low{i}"), F.floor(score * most / 100).alias(f"high{i}")]
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(*bounds)
    ends = [(f"low{i}", f"high{i}") for i in range(positives)]
    asked = write_queries(once.join(windows, "vec_id"), ["label", *[end for pair in ends for end in pair]])
    found = scan(rows, asked, False, negatives, ends).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    return found.join(best, ["anchor_id", "number"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mislabelled(label: str = "label", every: int = 7, labels: int = 10) -> Column:
    """The label, moved to the next of ``labels`` where the id is divisible by ``every``: a share of wrong labels, to mine against."""
    return F.when(F.col("vec_id") % every == 0, (F.col(label) + 1) % labels).otherwise(F.col(label))


@result_only
def embedding_hard_negatives(spark: SparkSession, folder: str, every: int = 100) -> DataFrame:
    """Hard negatives among quantised embeddings for the rows whose id is divisible by ``every``, with some labels moved."""
    rows = read_table(spark, folder, "embeddings").filter(comparable("embedding")).select(
        "vec_id", mislabelled().alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return hard_negatives(rows, rows.filter(F.col("vec_id") % every == 0))
