"""The manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lapsekit.llm.manifest import document_manifest, proven_records, record_hash, refolded


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and each leaf's neighbours (left, right) from the leaf up."""
    paths, nodes, below = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        upper, held = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start:start + 16]
            for i in range(len(run)):
                for leaf in below[start + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
            upper.append(sha("".join(run)))
            held.append(sum(below[start:start + 16], []))
        nodes, below = upper, held
    return nodes[0], paths


def plain_manifest(rows: list) -> dict:
    groups = defaultdict(list)
    for doc_id, source, lang, n_chars, text in rows:
        head = "".join(map(field, (doc_id, source, lang, n_chars)))
        leaf = sha(head + field(text))
        changed = leaf
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0 and text is not None:
            changed = sha(head + field("".join(c.lower() if "A" <= c <= "Z" else c for c in text)))
        groups[source].append((doc_id, leaf, changed))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, leaf, _ in sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    out = {}
    for s, upper in zip(order, above):
        ordered = sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        for (doc_id, leaf, changed), path in zip(ordered, trees[s][1]):
            path = path + upper
            folded = changed
            for left, right in path:
                folded = sha(left + folded + right)
            out[doc_id] = (leaf, trees[s][0], root, sha("".join(a + b for a, b in path)), folded, folded == root)
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def written(spark, tmp_path, rows) -> str:
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("sizes", [[1], [16, 1], [17, 2, 300], [1] * 18 + [4100]])
def test_manifest_is_that_of_a_plain_tree(spark, tmp_path, sizes):
    # Texts made up for the test; some null, empty or with capitals beyond ASCII.
    texts = ["Plain Text", None, "", "ÄÖ É Z", "lower"]
    rows = [(1000 * g + i * 3, None if g == 0 else f"s{g}é", None if i % 4 else "de", None if i % 5 else i, texts[i % 5])
            for g, n in enumerate(sizes) for i in range(n)]
    found = document_manifest(spark, written(spark, tmp_path, rows)).collect()
    assert len(found) == len(rows)
    assert {r[0]: tuple(r[1:]) for r in found} == plain_manifest(rows)


def test_manifest_of_given_tables(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()
    found = document_manifest(spark, odd).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == plain_manifest(rows)
    changed = [r for r in found if not r.verified]
    assert changed and len(changed) < len(found) / 4


def test_repeated_rows_null_keys_and_clashing_columns(spark):
    rows = [(None, None, "x", 1), (None, None, "x", 1), (5, "a", None, 2), (5, "a", None, 2), (6, "a", "y", 3)]
    records = spark.createDataFrame(rows, "id long, source string, path string, size int").withColumn(
        "leaf", record_hash(F.col("id"), F.col("size")))
    proofs = proven_records(records, "source", ["id"], "leaf")
    assert proofs.columns == ["id", "source", "size", "leaf", "subroot", "root", "path"]
    assert proofs.count() == 5
    assert proofs.filter(refolded(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    assert proven_records(records.limit(0), "source", ["id"], "leaf").count() == 0
