"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import math

import numpy as np

from lapsekit.llm.hard_negatives import Columns, embedding_hard_negatives, hard_negatives


def mined(rows, anchor_ids) -> set:
    """Every pair compared; ``rows`` are (id, label, vector)."""
    usable = [(i, label, v) for i, label, v in rows if i is not None and label is not None and v
              and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, label, vector in usable:
        if anchor not in anchor_ids:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other == label) for i, other, v in usable
                        if i != anchor and len(v) == len(vector))
        for p, positive, _ in [x for x in scored if x[2]][:5]:
            near = [(n, i) for n, i, same in scored if not same and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near, 1)}
    return out


def test_embeddings_of_given_tables(spark, small, odd):
    for folder in (small, odd):
        rows = []
        for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
            label = r.label if r.label is None or r.vec_id % 7 else (r.label + 1) % 10
            finite = r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)
            rows.append((r.vec_id, label, [math.floor(256 * x) for x in r.embedding] if finite else None))
        found = embedding_hard_negatives(spark, folder).collect()
        assert found and {tuple(r) for r in found} == mined(rows, {i for i, *_ in rows if i % 100 == 0})
        assert len(found) == len({tuple(r) for r in found})


def test_copies_ties_other_lengths_and_unusable_rows(spark):
    random = np.random.default_rng(5)
    rows = [(i, i % 3, [3.0, 1.0, 2.0] if i % 2 else random.integers(-4, 5, 3).astype(float).tolist()) for i in range(300)]
    rows += [(300, 1, [1.0, 2.0]), (301, 2, [1.0, 2.0]), (302, 1, [2.0, 2.0]), (303, None, [1.0] * 3), (304, 1, None),
             (305, 1, [float("nan")] * 3), (306, 2, [1.0, None, 2.0]), (307, 2, []), (None, 2, [1.0] * 3), (308, 7, [0.0] * 3)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label long, vector array<double>, score string").repartition(4)
    anchors = [0, 1, 2, 3, 300, 302, 303, 305, 308]
    found = hard_negatives(table, table.filter(table.vec_id.isin(anchors)))
    assert {tuple(r) for r in found.collect()} == mined(rows, set(anchors))
    assert hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_bounds_drop_candidates_but_no_winner():
    random = np.random.default_rng(1)
    vectors = random.integers(-9, 10, (2000, 64)).astype(float) * (random.random((2000, 1)) < 0.2)
    columns, anchor = Columns.of(vectors), random.integers(-9, 10, 64) * 2.0 ** -np.arange(64).clip(0, 5)
    scores = vectors @ anchor
    at, found = columns.best(anchor, np.arange(2000), np.array([-np.inf]), np.array([np.inf]), 5)
    assert len(at) < 50 and np.array_equal(np.sort(found)[-5:], np.sort(scores)[-5:])
    low, high = np.percentile(scores, [90, 95])
    at, found = columns.best(anchor, np.arange(2000), np.array([low]), np.array([high]), 5)
    inside = np.sort(scores[(scores >= low) & (scores <= high)])
    assert np.array_equal(np.sort(found)[-5:], inside[-5:])
