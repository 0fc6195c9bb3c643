"""The trie and its coding against plain Python counts."""

from __future__ import annotations

import math
import os
import resource
import zlib
from collections import Counter

import numpy as np
import pytest

from lapsekit.llm.monotone import Monotone, encode
from lapsekit.llm.ngram_trie import SHARDS_OPEN, Text, build_trie, document_scores, score_texts


@pytest.mark.parametrize("top", [0, 5, 1000, 2 ** 40, 2 ** 64 - 1])
def test_monotone_sequences_are_read_back(top):
    rng = np.random.default_rng(top % 97)
    for n in (0, 1, 7, 3000):
        values = np.sort(rng.integers(0, top, n, np.uint64, endpoint=True))
        coded = Monotone(encode(values).__getitem__)
        assert (coded.get(np.arange(n)) == values).all()
        asked = np.concatenate([values, rng.integers(0, top, 500, np.uint64, endpoint=True), np.array([0, top], np.uint64)])
        found = coded.find(asked)
        known = np.isin(asked, values)
        assert ((found >= 0) == known).all() and (values[found[known]] == asked[known]).all()


def tokens(text):
    return [*(text or "").lower().split(), None]


def plain_scores(train, texts, order, prior):
    grams = [Counter() for _ in range(order + 1)]
    for text in train:
        row = [None, *tokens(text)]
        for k in range(1, order + 1):
            grams[k].update(tuple(row[i:i + k]) for i in range(1 if k == 1 else 0, len(row) - k + 1))
    total, distinct = sum(grams[1].values()), len(grams[1])
    once = sum(c == 1 for c in grams[1].values())
    out = []
    for text in texts:
        row, base, score = [None, *tokens(text)], 0, 0
        for i in range(1, len(row)):
            c = grams[1][row[i],]
            base += math.log10((c + 1) / (total + distinct + 1))
            p = (c - once / distinct) / total if c else max(once, 0.5) / total
            for k in range(2, min(order, i + 1) + 1):
                context = tuple(row[i - k + 1:i])
                if grams[k - 1][context]:
                    weight = prior / (grams[k - 1][context] + prior)
                    p = grams[k][*context, row[i]] * weight / prior + weight * p
            score += math.log10(p)
        out.append((len(row) - 1, sum(grams[1][t,] > 0 for t in row[1:]), base, score))
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_plain_counts(spark, tmp_path, order):
    rows = ["the cat sat on the mat", "The cat sat on the hat", "the dog sat on the mat", "a b a b a b", None, "", "the the the"]
    asked = [*rows, "the cat sat on the dog again", "new words", "a b\n\nThe  cat"]
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string").repartition(3)
    trie = build_trie(documents, str(tmp_path / "trie"), order, prior=2.0)
    got = score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string"), trie).orderBy("doc_id").collect()
    for row, expected in zip(got, plain_scores(rows, asked, order, 2.0), strict=True):
        assert tuple(row)[1:3] == expected[:2]
        assert row.base_score == pytest.approx(expected[2]) and row.score == pytest.approx(expected[3], abs=0.01)


def test_documents_score_better_than_by_single_words(spark, small):
    rows = document_scores(spark, small).collect()
    texts = dict(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect())
    assert sorted(texts) == sorted(r.doc_id for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in rows)
    assert {r.train_tokens for r in rows} == {sum(r.n_tokens for r in rows if not r.held_out)}
    for held_out in (True, False):
        some = [r for r in rows if r.held_out == held_out]
        assert sum(r.score for r in some) > sum(r.base_score for r in some)
    # Every pair of a training text is known, also those seen once.
    assert all(r.score > r.base_score for r in rows if not r.held_out and r.n_tokens > 1)


def test_no_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    trie = build_trie(none, str(tmp_path / "trie"))
    assert score_texts(none, trie).count() == 0
    alone = score_texts(spark.createDataFrame([(None, "a b")], "doc_id long, text string"), trie).first()
    assert alone.n_tokens == 3 and alone.n_known == 0 and math.isfinite(alone.score)


def test_many_shards_need_few_file_handles(spark, tmp_path):
    words = [f"w{i % 700} v{i % 300}" for i in range(4000)]
    documents = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "doc_id int, text string")
    trie = build_trie(documents, str(tmp_path / "trie"), prior=2.0, rows_per_shard=8)
    assert trie.bits[1] >= 10
    before = resource.getrlimit(resource.RLIMIT_NOFILE)
    held = len(os.listdir("/proc/self/fd"))
    try:
        resource.setrlimit(resource.RLIMIT_NOFILE, (held + SHARDS_OPEN + 20, before[1]))
        found = trie.score(Text.read(words), len(words))["score"]
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, before)
    assert found[:50] == pytest.approx([s[3] for s in plain_scores(words, words[:50], 2, 2.0)], abs=0.01)


def test_repeated_rows_long_texts_and_other_columns(spark, tmp_path):
    rows = [(1, "a b", None, 5), (1, "a b", None, 5), (2, "a long text " * 40_000, 0.5, 6)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, score double, n_tokens int")
    found = score_texts(documents, build_trie(documents, str(tmp_path / "trie"), prior=2.0)).collect()
    expected = plain_scores([r[1] for r in rows], [r[1] for r in rows], 2, 2.0)
    for row, (n, known, base, score) in zip(sorted(found), expected, strict=True):
        # Each probability is held to half a step of its 16-bit code.
        assert row[1:3] == (n, known) and row.base_score == pytest.approx(base) and row.score == pytest.approx(score, abs=0.01 + n / 8192)
