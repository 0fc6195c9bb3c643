"""Vector searches against brute force over the same rows."""

from __future__ import annotations

import numpy as np

from lapsekit.llm.pivot_index import embedding_products, highest_products
from lapsekit.llm.vector_tree import embedding_neighbours, nearest_neighbours
from lapsekit.llm.vectors import clean_vectors


def load(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)


def ordered(ids, score, own, k):
    order = np.lexsort((ids, score))
    return [(int(ids[i]), score[i]) for i in order if ids[i] != own][:k]


def grouped(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r.rank
    return out


def test_highest_products_are_exact(spark, small):
    ids, vectors = load(spark, small)
    whole = np.floor(vectors * 256).astype(int)
    got = grouped(embedding_products(spark, small).collect())
    assert set(got) == {int(i) for i in ids if i % 50 == 0}
    for own, found in got.items():
        products = whole @ whole[ids == own][0]
        assert found == [(i, -s) for i, s in ordered(ids, -products, own, 5)]


def test_neighbours_have_exact_distances_and_high_recall(spark, small):
    ids, vectors = load(spark, small)
    got = grouped(embedding_neighbours(spark, small).collect())
    assert set(got) == {int(i) for i in ids if i % 100 == 0}
    hits = 0
    for own, found in got.items():
        away = np.sqrt(np.square(vectors - vectors[ids == own][0]).sum(1))
        true = ordered(ids, away, own, 10)
        assert len(found) == 10 and found == sorted(found, key=lambda x: (x[1], x[0]))
        assert all(abs(away[ids == i][0] - s) < 1e-12 for i, s in found)
        hits += len({i for i, _ in found} & {i for i, _ in true})
    assert hits >= 0.9 * 10 * len(got)


def test_recall_on_clusters_with_a_very_common_vector(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 12)) * 3
    vectors = centres[rng.integers(30, size=3000)] + rng.normal(size=(3000, 12))
    vectors[::3] = vectors[0]
    ids = np.arange(3000)
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, vector array<double>")
    queries = table.filter("vec_id % 10 = 0")
    got = grouped(nearest_neighbours(table, queries, 10).collect())
    hits = sum(len({i for i, _ in found} & {i for i, _ in ordered(ids, np.sqrt(np.square(vectors - vectors[own]).sum(1)), own, 10)})
               for own, found in got.items())
    assert len(got) == 300 and hits >= 0.9 * 3000
    whole = table.selectExpr("vec_id", "transform(vector, x -> double(floor(x * 9))) vector")
    exact = np.floor(vectors * 9)
    for own, found in grouped(highest_products(whole, whole.filter("vec_id % 10 = 0"), 5).collect()).items():
        assert found == [(i, -s) for i, s in ordered(ids, -(exact @ exact[own]), own, 5)]


def test_outliers_get_all_their_neighbours(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(200, 64))
    vectors = np.vstack([np.repeat(centres, 30, 0) + rng.normal(size=(6000, 64)) * 0.01, rng.normal(size=(20, 64)) * 10])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    got = grouped(nearest_neighbours(table, table.filter("vec_id % 30 = 0 or vec_id >= 6000"), 10, recall=0.5).collect())
    assert len(got) == 220 and all(len(found) == 10 for found in got.values())


def test_products_are_exact_when_a_task_reads_several_files_of_a_pivot(spark):
    rng = np.random.default_rng(5)
    # One dense group, and far ones that take the other pivots.
    dense = np.array([1.0, 0, 0, 0, 0, 0]) + np.pad(rng.normal(size=(4000, 2)) * 0.1, ((0, 0), (1, 3)))
    vectors = np.vstack([dense, rng.normal(size=(100, 6)) * [0.1, 1, 1, 1, 1, 1]])
    vectors = np.rint(vectors / np.linalg.norm(vectors, axis=1)[:, None] * 100_000)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    settings = {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = grouped(highest_products(table, table.filter("vec_id % 20 = 0"), 5).collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for own, found in got.items():
        assert found == [(i, -s) for i, s in ordered(np.arange(len(vectors)), -(vectors @ vectors[own]), own, 5)]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [0.0, 0.0]),
            (7, []), (8, [1.0, 2.0, 3.0]), (9, [3.0, 4.0]), (9, [3.0, 4.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, vector int")
    clean = clean_vectors(table, "vec_id", "embedding")
    assert sorted(r.vec_id for r in clean.collect()) == [0, 1, 6, 9]
    products = grouped(highest_products(clean, clean.filter("vec_id = 0"), 5).collect())
    assert products == {0: [(9, 11), (1, 5), (6, 0)]}
    near = clean_vectors(table, "vec_id", "embedding", zero=False)
    assert grouped(nearest_neighbours(near, near.filter("vec_id = 0"), 5).collect()) == {0: [(1, 0.0), (9, 8 ** 0.5)]}
    none = clean.limit(0)
    assert highest_products(none, none, 5).count() == 0 and nearest_neighbours(none, none, 5).count() == 0
    alone = clean.filter("vec_id = 0")
    assert highest_products(alone, alone, 5).count() == 0
