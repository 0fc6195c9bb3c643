"""Token files and pieces against the tokenizer libraries run on whole texts."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsekit.llm.pieces import PieceEncoder, decoded_digests, default_model, document_pieces, encode_documents
from lapsekit.llm.token_files import WordTokenizer, document_token_files, read_token_digests, write_token_files

# Texts made up for the test: control strings, rare characters and white space of several kinds.
ODD = ["", " ", "  a  b ", "It's THE end... don't!?", "<|endoftext|> x <|ENDOFTEXT|>", "á á İİ", "▁x ▁▁ y",
       "tab\tnew\nline\x0b\x0c\x85\xa0z\x1cq", "\U0001f600　ßẞ", "x" * 3000, "word, " * 5000, "\x00", "ﬁ A."]
WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = st.text(st.sampled_from("aB z.,'!▁\t\né́\U0001f600<|>s1　ß"), max_size=40)


@pytest.fixture(scope="module")
def words():
    return WordTokenizer(WORD_FILE)


@pytest.fixture(scope="module")
def pieces():
    return PieceEncoder(default_model())


def check_words(words, texts):
    for text, ids in zip(texts, words.encode(texts)):
        assert np.frombuffer(ids, words.dtype).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_words_encode_like_whole_texts(words, spark, small):
    texts = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    check_words(words, ODD + texts)


def test_letters_that_gain_a_mark_stay_with_their_punctuation(words):
    check_words(words, ["BELEDİYESİ.", "İ?! x", "\u0915\u0958.", "\ufb2a, a"])


def test_tokenizers_that_keep_white_space_and_case_encode_whole_texts(words, spark, small):
    other = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert words.by_word and not other.by_word
    check_words(other, ODD + [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").limit(50).collect()])


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_words_encode_like_generated_texts(words, text):
    check_words(words, [text])


def check_pieces(pieces, texts):
    for text, ids in zip(texts, pieces.encode(texts)):
        assert ids == pieces.model.encode(text), text
        spans = pieces.spans(text)
        assert [s[0] for s in spans] == ids
        raw = text.encode()
        if spans:
            assert spans[0][1] == 0 and spans[-1][2] == len(raw)
            assert all(a[2] == b[1] or a[1:] == b[1:] for a, b in zip(spans, spans[1:]))
        for i, start, end in spans[1:]:
            if not pieces.model.is_byte(i):
                assert pieces.model.id_to_piece(i).replace("▁", " ") == raw[start:end].decode().replace("▁", " ")


def test_pieces_encode_like_whole_texts(pieces, spark, small):
    texts = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    assert pieces.by_unit
    check_pieces(pieces, ODD + texts)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_pieces_encode_like_generated_texts(pieces, text):
    check_pieces(pieces, [text])


def test_token_files_hold_documents_in_order(spark, tmp_path, words):
    rows = [(i * 7 % 13, t) for i, t in enumerate(ODD)] + [(3, None), (3, "again"), (None, "no id")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    folder = str(tmp_path / "tokens")
    got = sorted(read_token_digests(write_token_files(documents, folder, WORD_FILE, 2), folder).collect(), key=lambda r: r.start)
    start = 0
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = [*words.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    none = write_token_files(documents.limit(0), folder + "-none", WORD_FILE, 2)
    assert read_token_digests(none, folder).count() == 0


def test_documents_as_token_files(spark, small):
    rows = sorted(document_token_files(spark, small).collect())
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]


def test_digests_of_ids_and_decoded_text(spark, odd, pieces):
    got = document_pieces(spark, odd).collect()
    source = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = []
    for doc_id, text in source:
        ids = pieces.model.encode(text or "")
        spans = np.array([s[1:] for s in pieces.spans(text or "")], "<i4").reshape(-1, 2)
        expected.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(pieces.model.decode(ids)),
                         hashlib.sha256(spans.T.tobytes()).hexdigest()))
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


def test_spans_are_those_of_the_library(pieces, spark, small):
    for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect():
        told = [(p.id, p.begin, p.end) for p in pieces.model.encode(r.text, return_type="proto").pieces]
        # The library gives the bytes of an unknown character no width but for the last; the others have equal spans.
        assert [s for s in pieces.spans(r.text) if not pieces.model.is_byte(s[0])] == [s for s in told if not pieces.model.is_byte(s[0])]


def test_encoded_documents_carry_spans(spark):
    documents = spark.createDataFrame([(1, "ab é"), (2, None)], "doc_id int, text string")
    rows = {r.doc_id: r for r in encode_documents(documents, default_model()).collect()}
    assert rows[2].ids == [] and rows[1].starts[0] == 0 and rows[1].ends[-1] == 5
    assert decoded_digests(encode_documents(documents.limit(0), default_model()), default_model()).count() == 0
