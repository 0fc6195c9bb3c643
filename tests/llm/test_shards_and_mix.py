"""Shards and source mixes against plain Python over the same rows."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lapsekit.llm.mixing import document_mix, mix_to_weights, repeat_records, share_targets
from lapsekit.llm.sharding import document_shards, even_splitters, range_of, shard_by_size, write_shards


def test_shards_hold_equal_bytes_and_every_document(spark, small):
    rows = document_shards(spark, small, shards=7).collect()
    texts = dict(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect())
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    held, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        held[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(held) == set(range(7))
    copies = defaultdict(set)
    for r in rows:
        copies[texts[r.doc_id] or ""].add(r.shard)
    assert all(len(shards) == 1 for shards in copies.values())
    assert max(held.values()) - min(held.values()) <= 2 * max(sum(r.size for r in rows if texts[r.doc_id] == t) for t in copies)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shard_and_slot_follow_the_order_and_keep_copies_together(spark):
    rows = [(f"v{i * i % 97}", i, 10 + i % 50) for i in range(3000)] + [("much", i, 100) for i in range(3000, 4500)]
    records = spark.createDataFrame(rows, "value string, id long, size long").repartition(5)
    found = {r.id: r for r in shard_by_size(records, ["value", "id"], "size", 8).collect()}
    bits = lambda n, by: (n & (1 << 64) - 1) >> by
    hashed = records.select("value", "id", "size", F.xxhash64("value"), F.xxhash64("value", "id")).collect()
    ordered = sorted((bits(a, 25), bits(b, 40), value, i, size) for value, i, size, a, b in hashed)
    total, groups, end = sum(r[4] for r in ordered), defaultdict(list), 0
    for _, _, value, i, size in ordered:
        end += size
        groups[value].append((i, end, size))
    slots = Counter()
    for value, held in groups.items():
        start = held[0][1] - held[0][2]
        fits = (held[-1][1] - start) * 8 <= total
        for i, end, size in held:
            shard = (start + held[-1][1] if fits else 2 * end - size) * 8 // (2 * total)
            assert (found[i].shard, found[i].slot) == (shard, slots[shard])
            slots[shard] += 1
    assert len({found[i].shard for i in range(3000, 4500)}) > 1


def test_ranges_with_far_more_records_are_subdivided(spark):
    # Half of the bytes are one record; the other half are thousands.
    rows = spark.range(20_000).selectExpr("id as k", "if(id < 5, 100000000, 1) as size")
    splitters = even_splitters(rows, "k", "size", 10)
    counts = rows.groupBy(range_of(F.col("k"), splitters).alias("r")).count().collect()
    assert max(r["count"] for r in counts) < 9000


def test_a_value_that_holds_most_rows_is_spread_over_shards(spark, tmp_path):
    rows = [("same" if i % 3 else f"v{i}", i, 10, "x", None) for i in range(600)] + [(None, 600, 10, None, None)] * 2
    records = spark.createDataFrame(rows, "value string, id long, size long, shard string, Slot string")
    out = shard_by_size(records, ["value", "id"], "size", 5)
    assert out.columns == ["value", "id", "size", "shard", "slot"]
    counts = {r["shard"]: r["count"] for r in out.groupBy("shard").count().collect()}
    assert sorted(counts) == [0, 1, 2, 3, 4] and max(counts.values()) - min(counts.values()) <= 2
    write_shards(out, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 602
    assert shard_by_size(records.limit(0), ["value", "id"], "size", 5).count() == 0


def brute_targets(sizes, weights, most):
    """Share by weight, cap, and share the excess again until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, excess = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    for _ in range(1000):
        free = [s for s in order if targets[s] < most * sizes[s] - 1e-9]
        if excess < 1e-9 or not free:
            break
        part = excess / sum(weight[s] for s in free)
        excess = 0.0
        for s in free:
            targets[s] += part * weight[s]
            excess += max(0.0, targets[s] - most * sizes[s])
            targets[s] = min(targets[s], most * sizes[s])
    return targets


def test_targets_follow_weights_and_stop_at_the_cap():
    for sizes in ({"a": 10, "b": 1000, "c": 5, None: 40}, {"a": 0, "b": 3}, {None: 7}, {f"s{i}": i * i for i in range(9)}):
        assert share_targets(sizes, (1, 2, 3), 3) == pytest.approx(brute_targets(sizes, (1, 2, 3), 3), abs=1e-4)


def test_mix_meets_each_target_within_a_document(spark, small):
    rows = document_mix(spark, small).collect()
    source = dict(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "source").collect())
    taken, largest, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        s = source[r.doc_id]
        taken[s] += r.taken
        largest[s], target[s] = max(largest[s], r.size), r.target
        assert r.taken <= 3 * r.size
    assert len(rows) == len(source)
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    assert {tuple(r) for r in rows} == {tuple(r) for r in document_mix(spark, small).collect()}


def test_mix_of_odd_rows(spark):
    rows = [(1, "a b", "x", 0), (2, None, None, 1), (3, "", "x", 2), (4, " w " * 500, "y", 3), (4, " w " * 500, "y", 3),
            (None, "c", "x", 4)]
    records = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    mixed = mix_to_weights(records)
    assert mixed.columns == ["doc_id", "text", "source", "size", "source_size", "target", "copies"]
    got = mixed.collect()
    assert sorted(r["size"] for r in got) == [0, 0, 1, 2, 500, 500]
    x = [r for r in got if r["source"] == "x"]
    assert all(r["source_size"] == 3 and r["target"] == 9 and r["copies"] == 3 for r in x)
    assert repeat_records(mixed).filter("source = 'x'").count() == 9
    assert mix_to_weights(records.limit(0)).count() == 0
