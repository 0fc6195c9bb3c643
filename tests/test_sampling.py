"""Exact seeded samples: size, membership by hash rank, and independence from partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapsekit.operators.sampling import exact_size, flag_sample, sample_exact, sample_hash


@pytest.mark.parametrize("n,k", [(5, 4), (15, 10), (25, 18), (45, 31)])
def test_sample_size_rounds_half_to_even(spark, n, k):
    keys = spark.range(n).select((F.col("id") * 7 + 1000).alias("customer_key"))
    assert exact_size(n, 0.7) == k
    assert sample_exact(keys, "customer_key", 0.7, 123).count() == k


@pytest.mark.parametrize("bucket_bits", [1, 3, 20])
def test_sample_is_the_k_smallest_hashes(spark, bucket_bits):
    # Few buckets force the boundary bucket to be ranked; many buckets take whole buckets.
    keys = spark.range(2_000).select((F.col("id") * 13 - 500).alias("k"))
    flagged = flag_sample(keys, "k", 0.7, 123, bucket_bits=bucket_bits)
    chosen = {r["k"] for r in flagged.filter("in_sample = 1").collect()}
    hashes = keys.select("k", sample_hash("k", 123).alias("h")).toPandas()
    brute = set(hashes.sort_values(["h", "k"]).head(exact_size(2_000, 0.7))["k"])
    assert chosen == brute
    assert flagged.count() == 2_000


def test_sample_does_not_depend_on_partitioning(spark):
    keys = spark.range(3_000).select((F.col("id") * 3).alias("k"))
    one = {r["k"] for r in sample_exact(keys.repartition(1), "k", 0.7, 123).collect()}
    many = {r["k"] for r in sample_exact(keys.repartition(13), "k", 0.7, 123).collect()}
    other_seed = {r["k"] for r in sample_exact(keys, "k", 0.7, 124).collect()}
    assert one == many
    assert one != other_seed


def test_tiny_and_empty_inputs(spark):
    empty = spark.range(0).select(F.col("id").alias("k"))
    assert sample_exact(empty, "k", 0.7, 123).count() == 0
    single = spark.range(1).select(F.col("id").alias("k"))
    assert sample_exact(single, "k", 0.7, 123).count() == 1
    assert sample_exact(single, "k", 0.2, 123).count() == 0
