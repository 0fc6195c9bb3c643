"""Fingerprints against a plain search for anchors, and edited texts against plain slices."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from lapsekit.llm.syncmers import CODE, INNER, LENGTH, anchors, compared_documents, document_fingerprints, likeness, mixed


def plain_anchors(text: bytes) -> list[int]:
    """Where the least inner run of a run of bytes is its first or last."""
    def rank(i):
        return int(mixed(np.frombuffer(text[i:i + INNER], "<u8"))[0]) >> 32
    found = []
    for i in range(len(text) - LENGTH + 1):
        inner = [rank(j) for j in range(i, i + LENGTH - INNER + 1)]
        if min(inner) in (inner[0], inner[-1]):
            found.append(i)
    return found


def prose(seed: int, words: int) -> str:
    some = random.Random(seed)
    return " ".join("".join(some.choices("abcdefghéü", k=some.randint(2, 9))) for _ in range(words))


def codes(fingerprint: bytes) -> list[bytes]:
    return [fingerprint[i:i + CODE] for i in range(0, len(fingerprint), CODE)]


def test_anchors_are_found_wherever_a_text_stands():
    texts = [prose(i, n).encode() for i, n in enumerate([0, 1, 4, 30, 200, 0, 60])]
    together = anchors(texts)
    assert together == [anchors([t])[0] for t in texts]
    for text, found in zip(texts, together):
        assert len(codes(found)) == max(len(plain_anchors(text)), min(1, len(text)))
    # A passage keeps its anchors in another text, and 55 bytes always have one.
    passage, long = texts[4], texts[4] + b" " + texts[6]
    assert anchors([long])[0].startswith(together[4])
    places = plain_anchors(passage)
    assert max(np.diff([-1, *places, len(passage) - LENGTH + 1])) <= LENGTH - INNER


def plain_likeness(a: bytes, b: bytes) -> float:
    if a == b:
        return 1.0
    number = lambda xs: [(x, xs[:i].count(x)) for i, x in enumerate(xs)]
    x, y = number(codes(a)), number(codes(b))
    best = np.zeros((len(x) + 1, len(y) + 1), int)
    for i in range(len(x)):
        for j in range(len(y)):
            best[i + 1, j + 1] = best[i, j] + 1 if x[i] == y[j] else max(best[i, j + 1], best[i + 1, j])
    return 2 * best[-1, -1] / (len(x) + len(y))


def test_likeness_is_the_longest_common_order():
    some = random.Random(3)
    make = lambda: b"".join(some.choice([b"aaaa", b"bbbb", b"cccc", b"dddd", b"eeee"]) for _ in range(some.randint(0, 12)))
    for _ in range(200):
        a, b = make(), make()
        assert likeness(a, b) == pytest.approx(plain_likeness(a, b))
    assert likeness(b"", b"") == 1 and likeness(b"", b"aaaa") == 0


def expected(rows):
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        own, changed, following = (f.decode() for f in anchors([t.encode() for t in (text, edited, after)]))
        yield (i, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, changed,
               likeness(own.encode(), changed.encode()), likeness(own.encode(), following.encode()))


def test_documents_of_given_tables(spark, small, odd):
    for folder in (small, odd):
        rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        found = document_fingerprints(spark, folder).collect()
        assert sorted(map(tuple, found)) == sorted(expected(rows))


def test_few_empty_null_repeated_and_very_long_texts(spark):
    schema = "doc_id long, text string, range int, size string"
    one = compared_documents(spark.createDataFrame([(4, "ab", 1, None)], schema)).first()
    assert one[:3] == (4, 2, hashlib.sha256(b"aa").hexdigest())
    rows = [(i, t, None, "x") for i, t in enumerate([None, "", prose(1, 60_000), "é", prose(2, 50), prose(2, 50)])]
    rows += [(9, "twice", 1, ""), (9, "twice", 1, ""), (None, "no id", 0, "")]
    found = compared_documents(spark.createDataFrame(rows, schema).repartition(3)).collect()
    key = lambda r: (r[0] is not None, r)
    assert sorted(map(tuple, found), key=key) == sorted(expected([r[:2] for r in rows]), key=key)
    assert compared_documents(spark.createDataFrame([], schema)).count() == 0


def test_half_a_text_is_recognised_and_another_text_is_not(spark):
    rows = compared_documents(spark.createDataFrame([(i, prose(i, 80)) for i in range(60)], "doc_id long, text string")).collect()
    assert min(r.near_edited for r in rows) > 0.25 and max(r.near_next for r in rows) < 0.1
