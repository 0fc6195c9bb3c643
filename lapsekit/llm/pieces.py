"""SentencePiece encoding with the source bytes of every piece.

The model's normaliser rewrites a text by the longest matching prefixes of its character map and
records which source character each result comes from. Pieces cut the normalised text; through
that record each piece is projected to the bytes of the original text it stands for.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lapsekit.llm.words import read_table, text_slices

SPACE = "▁"
UNITS_KEPT = 400_000
UNIT = re.compile(f"[ {SPACE}]+[^ {SPACE}]*")

_open_encoders: dict[str, PieceEncoder] = {}


class PieceEncoder:
    """Ids and source spans of texts under one SentencePiece model.

    Where the model leaves characters as they are and has no piece with a space after another
    character, merges never cross from a word into the next space. Each run of spaces with its word
    is then encoded and projected once and remembered. Other models encode every text whole.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        numbers = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in numbers]
        probe = " é ﬁ  Á　b\t  "
        self.by_unit = (not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
                        and self.model.normalize(probe) == SPACE + probe.replace(" ", SPACE))
        # How many normalised characters a piece covers, and how many it adds to those before it: of a
        # character's byte pieces each covers it and the first adds it.
        byte = [int(p[3:5], 16) if self.model.is_byte(i) else None for i, p in zip(numbers, pieces)]
        self.covers = np.array([len(p) if b is None else 1 for p, b in zip(pieces, byte)])
        self.adds = np.array([len(p) if b is None else b & 0xC0 != 0x80 for p, b in zip(pieces, byte)], np.int64)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.sizes = np.zeros(0, np.int64)  # bytes of each known unit
        self.firsts = np.zeros(1, np.int64)  # where its pieces start, and last where all end
        self.pieces = np.zeros((3, 0), np.int32)  # id, first byte and end byte in the unit

    def project(self, texts: list[str], ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """How many pieces each text has; and id, first byte and end byte of all pieces, through the normaliser's record."""
        source, lengths = array("i"), []
        for text in texts:
            record = self.model.normalize(text, with_offsets=True)[1]
            source.extend(record)
            lengths.append(len(record))
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())
        before = lambda sizes: np.repeat(np.cumsum(sizes) - sizes, counts)
        added = np.concatenate([[0], np.cumsum(self.adds[flat])])
        at = added[1:] - added[before(counts)] + before(np.array(lengths, np.int64))
        raw = np.frombuffer("".join(texts).encode(), np.uint8)
        characters = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))
        start = before(np.fromiter(map(len, texts), np.int64, len(texts)))
        source = np.array(source, np.int64)
        first, end = (characters[start + source[i]] - characters[start] for i in (at - self.covers[flat], at))
        return counts, np.array([flat, first, end], np.int32)

    def learn(self, units: list[str]) -> None:
        # The model puts a space before a text, which stands for the unit's first.
        texts = [u[1:] for u in units]
        # A single space is the prefix of an empty text.
        alone = [self.model.piece_to_id(SPACE)]
        counts, pieces = self.project(texts, [ids if t else [] for t, ids in zip(texts, self.model.encode(texts, num_threads=1))])
        spaces = np.array([len(u[0].encode()) for u in units])
        pieces[1:] += np.repeat(spaces, counts).astype(np.int32)
        starts = np.cumsum(counts) - counts
        pieces[1, starts[counts > 0]] = 0
        empty = np.flatnonzero(counts == 0)
        pieces = np.insert(pieces, starts[empty], np.array([alone * len(empty), [0] * len(empty), spaces[empty]]), axis=1)
        counts[empty] = 1
        self.known.update(zip(units, range(len(self.known), len(self.known) + len(units))))
        self.sizes = np.append(self.sizes, [len(u.encode()) for u in units])
        self.firsts = np.append(self.firsts, self.firsts[-1] + np.cumsum(counts))
        self.pieces = np.concatenate([self.pieces, pieces], axis=1)

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """How many pieces each text has, without begin and end; and id, first byte and end byte of all pieces.

        Bytes are those of the text in UTF-8. The spans cover it without gaps. Several pieces can share one source character, as
        byte pieces do: each byte of an unknown character then gets the character's whole span. Null is empty.
        """
        if not self.by_unit:
            texts = [t or "" for t in texts]
            return self.project(texts, self.model.encode(texts, num_threads=1))
        split = [UNIT.findall(" " + t) if t else [] for t in texts]
        if len(self.known) > UNITS_KEPT:
            self.forget()
        new = list({u for units in split for u in units} - self.known.keys())
        if new:
            self.learn(new)
        units = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        edges = np.cumsum([0, *map(len, split)])
        # Where each unit starts in its text, which lacks the space put before it.
        ends = np.concatenate([[0], np.cumsum(self.sizes[units])])
        start = ends[:-1] - np.repeat(ends[edges[:-1]], np.diff(edges)) - 1
        counts = self.firsts[units + 1] - self.firsts[units]
        total = np.concatenate([[0], np.cumsum(counts)])
        found = self.pieces[:, np.arange(total[-1]) + np.repeat(self.firsts[units] - total[:-1], counts)]
        found[1:] = np.maximum(found[1:] + np.repeat(start, counts), 0)
        return np.diff(total[edges]), found

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """The library's ids of each text."""
        counts, (ids, _, _) = self.align(texts)
        return [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(id, first byte, end byte) of each piece of a text."""
        return list(zip(*self.align([text])[1].tolist()))


def open_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, with the words it knows from earlier tasks."""
    if path not in _open_encoders:
        _open_encoders[path] = PieceEncoder(path)
    return _open_encoders[path]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each document, and ``starts`` and ``ends``: the source bytes of each id.

    A null text counts as empty and has no ids. Repeated rows are encoded alike. Only ``doc_id`` and ``text`` are
    read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = open_encoder(model)
        for batch in batches:
            for some in text_slices(batch, most=1 << 20):
                counts, pieces = encoder.align(some["text"].to_pylist())
                offsets = pa.array(np.cumsum([0, *counts]), "int32")
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in pieces)],
                    ["doc_id", "ids", "starts", "ends"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, starts array<int>, ends array<int>")


def decoded_digests(encoded: DataFrame, model: str) -> DataFrame:
    """Decode ``ids`` and digest both sides: ``n_tokens``, ``ids_sha256`` (decimal, joined by commas), ``decoded_sha256`` (UTF-8)
    and ``spans_sha256`` (the first bytes of all pieces, then their end bytes, as little-endian 32-bit integers)."""
    names = ["ids_sha256", "decoded_sha256", "spans_sha256"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = open_encoder(model)
        decimal = [str(i) for i in range(encoder.model.get_piece_size())]
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                # One list of all ids, cut by the documents' offsets, costs far less than a list for each from Arrow.
                edges = np.cumsum([0, *some["ids"].value_lengths().to_pylist()])
                flat, starts, ends = (some[c].flatten().to_numpy() for c in ("ids", "starts", "ends"))
                ids = flat.tolist()
                texts = list(map(decimal.__getitem__, ids))
                parts = list(zip(edges.tolist(), edges[1:].tolist()))
                digests = [[sha(",".join(texts[a:b]).encode()) for a, b in parts],
                           [sha(text.encode()) for text in encoder.model.decode([ids[a:b] for a, b in parts])],
                           [sha(np.concatenate([starts[a:b], ends[a:b]]).astype("<i4").tobytes()) for a, b in parts]]
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array(np.diff(edges)), *map(pa.array, digests)], ["doc_id", "n_tokens", *names])

    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.select("doc_id", "ids", "starts", "ends").mapInArrow(
        decode, f"doc_id {kind}, n_tokens long, " + ", ".join(f"{n} string" for n in names))


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids, of the text they decode to and of the bytes they stand for.

    ``model`` defaults to ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    model = model or default_model()
    return decoded_digests(encode_documents(read_table(spark, folder, "documents"), model), model)
