"""Even shards by sampled splitters.

Records are put in order of a key and cut into shards of nearly equal bytes. A
size-weighted sample of the keys gives quantile boundaries, which part the
records into many ranges that are worked on independently; ranges that hold far more records than others are
subdivided. Sums over the ranges then tell where each shard ends. Records with equal first keys, such as copies of a
text, stay in one shard if they fit into one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsekit.llm.words import read_table
from lapsekit.session import new_table_path, result_only, write_table

SAMPLES_PER_RANGE = 32
ROWS_PER_RANGE = 2_000_000
# Times the mean number of records above which a range is subdivided.
OVERFULL = 3
# The lower bits of a record's key, which spread records with equal first keys.
SPREAD_BITS = 24


def sampled_splitters(records: DataFrame, key: str, size: str, ranges: int) -> list:
    """Boundaries that part the records into ``ranges`` ranges of about equal size.

    Each record enters the sample with a probability in proportion to its size,
    decided by a hash of its key. About ``ranges * SAMPLES_PER_RANGE`` keys reach
    the driver, however many records there are.
    """
    total = records.agg(F.sum(size)).first()[0] or 0
    if not total:
        return []
    rate = ranges * SAMPLES_PER_RANGE / total
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("splitter")), F.lit(1 << 30)) / float(1 << 30)
    # A record larger than a sampling step counts as often as it spans steps.
    times = F.floor(F.col(size) * rate + draw).cast("int")
    drawn = records.select(key, times.alias("__times")).filter("__times > 0").collect()
    keys = sorted(k for k, times in drawn for _ in range(min(times, SAMPLES_PER_RANGE)))
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def even_splitters(records: DataFrame, key: str, size: str, ranges: int) -> list:
    """Boundaries of ranges of about equal size, of which none holds far more records than the mean."""
    splitters = sampled_splitters(records, key, size, ranges)
    ranged = records.select(key, range_of(F.col(key), splitters).alias("__range"), F.lit(1).alias("__row"))
    counts = dict(ranged.groupBy("__range").count().collect())
    mean = sum(counts.values()) / max(1, len(counts))
    overfull = [number for number, rows in counts.items() if rows > OVERFULL * mean]
    if not overfull:
        return splitters
    more = sampled_splitters(ranged.filter(F.col("__range").isin(overfull)), key, "__row",
                             math.ceil(sum(counts[number] for number in overfull) / mean))
    return sorted({*splitters, *more})


def range_of(key: Column, splitters: list, first: int = 0) -> Column:
    """The number of splitters at or below the key, by a balanced tree of comparisons."""
    if not splitters:
        return F.lit(first)
    mid = len(splitters) // 2
    return (F.when(key < F.lit(splitters[mid]), range_of(key, splitters[:mid], first))
            .otherwise(range_of(key, splitters[mid + 1:], first + mid + 1)))


def shard_by_size(records: DataFrame, order: list[str], size: str, shards: int,
                  ranges_per_shard: int = 4) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in a shard).

    Shards would differ in bytes by no more than the largest record, but for what keeps equal values of the first column of ``order``
    together: those that fit into a shard all go to the one that has their middle. Records are ordered by a hash of
    the first column, then by the others. ``size`` must be positive. A null is a value
    like others. Records that agree in all of ``order`` are interchangeable. Existing columns
    ``shard`` and ``slot`` are replaced. An empty table gives an empty result.
    """
    spark = records.sparkSession
    records = records.drop("shard", "slot")
    # One comparable long per record: the leading 40 bits follow a hash of the first column,
    # the rest spreads the records of a value that fills more than one range.
    spread = F.shiftleft(F.shiftrightunsigned(F.xxhash64(order[0]), SPREAD_BITS + 1), SPREAD_BITS)
    within = F.shiftrightunsigned(F.xxhash64(*order), 40)
    records = records.withColumn("__key", spread.bitwiseOR(within))
    ranges = max(shards * ranges_per_shard, -(-records.count() // ROWS_PER_RANGE))
    splitters = even_splitters(records, "__key", size, ranges)
    in_range = Window.partitionBy("__range").orderBy("__key", *order)
    running = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = write_table(
        records.withColumn("__range", range_of(F.col("__key"), splitters))
        .withColumn("__row", F.row_number().over(in_range))
        .withColumn("__until", F.sum(size).over(running)).withColumn("__value", F.shiftright("__key", SPREAD_BITS)).drop("__key"),
        new_table_path(spark, "shard-ranges"))

    # One row per range: the bytes of all ranges before it.
    sums = sorted(placed.groupBy("__range").agg(F.max("__until")).collect())
    total, starts = 0, []
    for number, held in sums:
        starts.append((number, total))
        total += held
    bases = spark.createDataFrame(starts, "__range int, __before long")
    placed = placed.join(F.broadcast(bases), "__range")
    end = F.col("__before") + F.col("__until")
    shard_at = lambda middle2: F.least(F.floor(middle2 * shards / max(1, 2 * total)), F.lit(shards - 1)).cast("int")
    cut = placed.withColumn("shard", shard_at(end * 2 - F.col(size)))
    # Values on both sides of the end of a shard, at most one for each end.
    edges = sorted(cut.groupBy("shard").agg(F.min(F.struct("__range", "__row", "__value")), F.max(F.struct("__range", "__row", "__value"))).collect())
    parted = {last["__value"] for (_, _, last), (_, first, _) in zip(edges, edges[1:]) if last["__value"] == first["__value"]}
    whole = placed.filter(F.col("__value").isin([*parted])).groupBy("__value").agg(
        F.max(end).alias("end"), F.sum(size).alias("held")).filter(F.col("held") * shards <= total)
    moved = whole.select("__value", shard_at(F.col("end") * 2 - F.col("held")).alias("shard")).collect()
    if moved:
        together = F.create_map(*[F.lit(x) for row in moved for x in row])
        cut = cut.withColumn("shard", F.coalesce(F.try_element_at(together, F.col("__value")), "shard"))

    # At most one row per range and one more per shard boundary.
    parts = cut.groupBy("shard", "__range").agg(
        F.min("__row").alias("__first"), F.count("*").alias("__rows")).collect()
    held, firsts = {}, []
    for shard, number, first, rows in sorted(parts):
        firsts.append((shard, number, held.get(shard, 0) - first))
        held[shard] = held.get(shard, 0) + rows
    slots = spark.createDataFrame(firsts, "shard int, __range int, __shift long")
    return (cut.join(F.broadcast(slots), ["shard", "__range"])
            .withColumn("slot", (F.col("__row") + F.col("__shift")).cast("long"))
            .select(*[c for c in records.columns if c != "__key"], "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the records as one folder ``shard=N`` per shard."""
    sharded.write.partitionBy("shard").parquet(path)


@result_only
def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard, by equal bytes (text and 16 bytes of header); copies lie together.

    A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("copy"))
    return shard_by_size(records, ["copy", "doc_id"], "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
