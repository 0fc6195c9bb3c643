"""Mixing sources to target weights by hash thresholds.

Each record has a fixed pseudo-random position given by a hash of its key. A
source contributes the records whose position lies below its threshold, plus
whole repeats where its target exceeds what it holds. Thresholds come from
histograms of tokens by source and hash bucket; only the bucket in which a
budget ends is looked at more closely, so nothing is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsekit.llm.words import read_table, word_count
from lapsekit.session import new_table_path, result_only, write_table

HASH_BITS = 60
DIGIT_BITS = 12


def share_targets(sizes: dict, weights: Sequence[float], most: float) -> dict:
    """Split the sum of all sizes by weight, no target above ``most`` times its source's size.

    Sources in code-point order, null last, take the weights in turn. What a
    source can't take goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(order)}
    left, open_weight, targets = float(sum(sizes.values())), sum(weight.values()), {}
    # The sources that fill up first are settled first; the rest share what is left.
    for s in sorted(order, key=lambda s: most * sizes[s] / weight[s]):
        targets[s] = float(min(most * sizes[s], left * weight[s] / open_weight))
        left, open_weight = left - targets[s], open_weight - weight[s]
    return targets


def mix_thresholds(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """One row per source: size, target, whole repeats and the hash threshold of the rest.

    ``sized`` has ``source``, ``size`` and ``position``. The driver sees one row per source and pass.
    """
    spark = sized.sparkSession
    sizes = {s: n or 0 for s, n in sized.groupBy("source").agg(F.sum("size")).collect()}
    targets = share_targets(sizes, weights, most)
    repeats = {s: int(targets[s] // sizes[s]) if sizes[s] else 0 for s in sizes}
    budget = {s: round(targets[s] - repeats[s] * sizes[s]) for s in sizes}
    threshold = {s: 0 for s in sizes}
    searched = {s for s in sizes if budget[s] > 0}
    for shift in range(HASH_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        if not searched:
            break
        # Tokens by source and digit, inside the bucket that the previous pass ended in.
        bounds = spark.createDataFrame(
            [(s, threshold[s] >> (shift + DIGIT_BITS), budget[s]) for s in searched],
            "__source string, __prefix long, __budget long")
        inside = (F.col("source").eqNullSafe(F.col("__source"))
                  & (F.shiftright("position", shift + DIGIT_BITS) == F.col("__prefix")))
        digits = sized.join(F.broadcast(bounds), inside).groupBy(
            "source", "__budget", F.shiftright("position", shift).alias("digit")).agg(
            F.sum("size").alias("held"), F.count("*").alias("records"))
        so_far = Window.partitionBy("source").orderBy("digit").rowsBetween(Window.unboundedPreceding, 0)
        ends = (digits.withColumn("until", F.sum("held").over(so_far))
                .filter((F.col("until") > F.col("__budget")) & (F.col("until") - F.col("held") <= F.col("__budget")))
                .select("source", "digit", "until", "held", "records").collect())
        for source in searched - {end["source"] for end in ends}:  # the budget takes all of it
            threshold[source] = 1 << HASH_BITS
        searched = set()
        for source, digit, until, held, records in ends:
            budget[source] -= until - held
            threshold[source] = digit << shift
            if records > 1 and shift and budget[source] > 0:
                searched.add(source)
            elif 2 * budget[source] > held:  # the next record brings the sum nearer
                threshold[source] = (digit + 1) << shift
    rows = [(s, sizes[s], targets[s], repeats[s], threshold[s]) for s in sizes]
    return spark.createDataFrame(
        rows, "__source string, source_size long, target double, __repeats long, __threshold long")


def mix_to_weights(records: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                   weights: Sequence[float] = (1, 2, 3), most: float = 3) -> DataFrame:
    """``records`` with ``size`` (words), ``source_size``, ``target``, and ``copies`` in the mix.

    All sources together keep their total size. Each source's share follows its
    weight, but no record is taken more than ``most`` times. A source's taken
    words miss its target by at most half a record, or by the records that share a
    key: these are taken or left together. Null sources are a source; null texts have size 0 and
    follow their position like others. The outcome depends only on keys, sources and texts, so
    reruns agree. Existing columns of the added names are replaced.
    """
    added = ("size", "source_size", "target", "copies")
    records = records.drop(*[c for c in added if c not in (key, text, source)])
    position = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit("mix")), 64 - HASH_BITS)
    measured = records.withColumns({"size": word_count(F.col(text)), "__position": position})
    small = write_table(measured.select(F.col(source).alias("source"), "size",
                                        F.col("__position").alias("position")),
                        new_table_path(records.sparkSession, "mix-sizes"))
    plan = mix_thresholds(small, weights, most)
    taken = F.col("__repeats") + (F.col("__position") < F.col("__threshold")).cast("long")
    return (measured.join(F.broadcast(plan), F.col(source).eqNullSafe(F.col("__source")))
            .withColumn("copies", taken)
            .select(*records.columns, "size", "source_size", "target", "copies"))


def repeat_records(mixed: DataFrame) -> DataFrame:
    """The mix itself: each record as often as it is taken."""
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).drop("__copy")


@result_only
def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of the sources at weights 1, 2, 3 in turn."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_to_weights(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
