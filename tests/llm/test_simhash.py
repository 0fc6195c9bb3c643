"""Fingerprints and their components against direct computation."""

from __future__ import annotations

import os
import random
import re

import xxhash

from lapsekit.llm.components import connected_components, flatter
from lapsekit.llm.simhash import document_near_copies, drop_near_copies, linked_fingerprints, near_copies
from lapsekit.session import shared_dir


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, linked):
    """value -> least value reachable, by search."""
    root = {}
    for start in sorted(values):
        queue = [start] if start not in root else []
        while queue:
            v = queue.pop()
            if v not in root:
                root[v] = start
                queue += [w for w in values if w not in root and linked(v, w)]
    return root


def check(spark, documents, rows):
    prints = {doc_id: plain_simhash(text) for doc_id, text in rows}
    near = lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3
    root = plain_components(prints, near)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in documents} == {
        (d, f"{prints[d]:016x}", root[d]) for d in prints}


def test_documents_match_a_direct_search(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    check(spark, document_near_copies(spark, small).collect(), rows)


def test_all_pairs_within_the_distance_are_found(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(300)}
    for v in list(values):  # chains of values a few bits apart
        for _ in range(3):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                v ^= 1 << bit
            values.add(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_no_machine_holds_all_turned_fingerprints(spark):
    pairs = linked_fingerprints(spark.range(1000).toDF("fingerprint"))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    names = rng.sample(range(-999, 999), 300)
    edges = [(names[a], names[b]) for a, b in edges]
    values = {v for a, b in edges for v in (a, b)}
    expected = plain_components(values, lambda a, b: (a, b) in edges or (b, a) in edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(expected) and {r.node: r.root for r in got} == expected


def test_no_machine_holds_the_whole_graph(spark):
    forest = flatter(spark.range(1, 1000).selectExpr("id as node", "id - 1 as root"))
    assert "Broadcast" not in forest._jdf.queryExecution().executedPlan().toString()


def test_odd_documents(spark):
    long = "w " * 200_000
    rows = [(5, None, 1), (3, "", 1), (9, " \n", 1), (4, "one", 2), (8, "ONE", 2), (1, long, 3), (1, long, 3), (2, long + "w", 3),
            (None, "no id here at all", 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = near_copies(documents)
    assert sorted((r.doc_id or 0, r.component_id) for r in got.collect() if r.doc_id) == [
        (1, 1), (1, 1), (2, 1), (3, 3), (4, 4), (5, 3), (8, 4), (9, 3)]
    left = drop_near_copies(documents)
    assert left.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 3, 4]
    assert near_copies(documents.limit(0)).count() == 0


def test_different_texts_under_one_id_both_stay(spark):
    a, b = "one two three four five six", "quite another text of some more words"
    rows = [(1, a), (1, b), (1, a), (2, b), (3, "something else once more here"), (3, a)]
    left = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == [(1, a), (1, b), (3, "something else once more here")]


def test_only_the_result_stays_in_the_shared_folder(spark, small):
    def files():
        top = os.path.join(shared_dir(spark).removeprefix("file:"), "lapsekit")
        return {os.path.join(d, f) for d, _, names in os.walk(top) for f in names if f.endswith(".parquet")}

    before = files()
    table = document_near_copies(spark, small)
    made = files() - before
    assert made and {f.removeprefix("file://") for f in table.inputFiles()} == made and table.count()
