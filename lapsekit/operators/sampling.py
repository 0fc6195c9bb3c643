"""Seeded samples of an exact size, the same under any partitioning.

Each key gets a 64-bit hash of (seed, key); the sample is the ``k`` keys with
the smallest (hash, key) pairs, ``k = round_half_even(fraction * n)``. The
k-th pair is a threshold, and a key is in the sample when its pair is at or
below it: one comparison per key, with no join and no sort of all keys.

To find the threshold without sorting every key in one task, keys are counted
per hash bucket (the top bits of the hash, so buckets are ordered like the
hashes): the cumulative counts name the bucket that holds the k-th pair. While
that bucket is large, its keys are counted by the next bits of the hash; the
last bucket's keys are sorted. Neither a histogram nor that last bucket has more
than ``2**bucket_bits`` rows, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16


def sample_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("long"), F.col(key))


def exact_size(n: int, fraction: float) -> int:
    """Number of keys drawn: ``fraction * n`` rounded half to even on the double product."""
    return round(fraction * n)


def flag_sample(keys: DataFrame, key: str, fraction: float, seed: int, out: str = "in_sample",
                bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``out`` = 1 for exactly ``round(fraction * n)`` of the distinct keys, else 0.

    ``keys`` must hold each key once; its other columns are kept.
    """
    h = F.col("__h")
    hashed = keys.withColumn("__h", sample_hash(key, seed))
    n = hashed.count()
    rank = exact_size(n, fraction)
    if rank <= 0:
        flag = F.lit(0)
    elif rank >= n:
        flag = F.lit(1)
    else:
        rows, size, bits = hashed.select("__h", key), n, 0
        while size > 2 ** bucket_bits and bits < 64:
            bits = min(bits + bucket_bits, 64)
            # An arithmetic shift keeps the signed order of the hashes.
            bucket = F.shiftright(h, 64 - bits)
            for boundary, size in sorted(map(tuple, rows.groupBy(bucket).count().collect())):
                if rank <= size:
                    break
                rank -= size
            rows = rows.filter(bucket == F.lit(boundary))
        edge = rows.orderBy("__h", key).offset(rank - 1).limit(1).first()
        t_hash, t_key = edge["__h"], edge[key]
        at_or_below = (h < F.lit(t_hash)) | ((h == F.lit(t_hash)) & (F.col(key) <= F.lit(t_key)))
        flag = F.when(at_or_below, 1).otherwise(0)
    return hashed.withColumn(out, flag.cast("int")).drop("__h")


def sample_exact(keys: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """The sampled keys (one column)."""
    return flag_sample(keys.select(key), key, fraction, seed).filter(F.col("in_sample") == 1).select(key)
