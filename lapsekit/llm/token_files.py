"""Token ids as flat binary files with document offsets.

A dataset folder holds numbered parts in document order. ``N.ids`` has the ids of part N
one after the other as little-endian unsigned integers, 16 bits wide if the vocabulary
allows it and else 32. ``N.offsets`` has 64-bit integers: where each document starts in
the part, and last where the part ends. ``N.documents`` has the doc_ids, also 64 bits wide. All
are made to be memory-mapped. Where each part starts in the dataset is a prefix sum over the parts.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.storage import mapped, new_file
from lapsekit.llm.words import read_table, text_slices
from lapsekit.session import new_table_path, write_table

WORDS_KEPT = 800_000
# A word and the punctuation after it are separate for the tokenizer, so each is looked up alone.
TRAILED = re.compile(r"(.*[^\W_])([.,;:!?]+)", re.DOTALL)
ASCII_SPACE = re.compile(r"[ \t-\r]+")

_open_tokenizers: dict[str, WordTokenizer] = {}


def lowered(text: str) -> str:
    """The text in lower case where that can't change its ids.

    The tokenizer lower-cases all but special tokens, which look like <|this|>. Beyond Latin-1 it
    matters that it composes accents first.
    """
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text if "<|" in text else text.lower()


@cache
def gains_mark(letter: str) -> bool:
    """Whether a letter ends in a combining mark once composed and lower-cased, as a capital I with dot does."""
    return unicodedata.category(unicodedata.normalize("NFC", letter).lower()[-1])[0] == "M"


def trailed(word: str) -> re.Match | None:
    """A word and the punctuation after it, unless the tokenizer joins that with a mark before it."""
    match = TRAILED.fullmatch(word)
    return match if match and not gains_mark(match[1][-1]) else None


# Capitals, accents, white space of several kinds, numbers, punctuation and a special token.
PROBE = "It's The END,  of\tone\r\n\nnaïve word-list: Ünder é 12,5x! <|endoftext|>  (a) İT.  "


class WordTokenizer:
    """A tokenizer that is run once per distinct word where that gives the ids of whole texts.

    That is so if it drops white space and case: it then encodes every word by itself, so a text's ids are those of
    its words in order. A probe tells; others encode every text whole. The store of known words is emptied when it is full.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.by_word = True
        self.by_word = self.encode([PROBE]) == self.encode_whole([PROBE])

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def learn(self, words: set[str]) -> None:
        parts = {w: trailed(w) for w in words}
        single = {p for w, m in parts.items() for p in (m.groups() if m else (w,))} - self.known.keys()
        single = list(single)
        for i in range(0, len(single), 10_000):
            some = single[i:i + 10_000]
            self.known.update(zip(some, self.encode_whole(some)))
        self.known.update((w, self.known[m[1]] + self.known[m[2]]) for w, m in parts.items() if m)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids in binary form; null is empty."""
        if not self.by_word:
            return self.encode_whole([t or "" for t in texts])
        split = [ASCII_SPACE.split(lowered(t)) if t else [] for t in texts]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        new = {w for words in split for w in words} - self.known.keys()
        if new:
            self.learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def open_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, with the words it knows from earlier tasks."""
    if path not in _open_tokenizers:
        _open_tokenizers[path] = WordTokenizer(path)
    return _open_tokenizers[path]


NO_ID = -(1 << 63)


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode ``documents`` (``doc_id``, ``text``) into ``folder`` in ascending doc_id order.

    Every document ends with ``end_id``; a null text has no other id. Null doc_ids
    come first and repeated ones follow each other by text. Other columns are not
    read. Returns a row per part: ``part``, ``width`` (bytes an id), ``ids``, ``start``
    (ids in the parts before it). An empty table has none.
    """
    spark = documents.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = open_tokenizer(tokenizer_path)
        width = tokenizer.dtype.itemsize
        end = np.array([end_id], tokenizer.dtype).tobytes()
        part, lengths, doc_ids = TaskContext.get().partitionId(), [0], []
        with new_file(folder, f"{part}.ids") as out:
            for batch in batches:
                for some in text_slices(batch):
                    encoded = tokenizer.encode(some["text"].to_pylist())
                    out.write(end.join([*encoded, b""]))
                    lengths += [len(ids) // width + 1 for ids in encoded]
                    doc_ids.append(some["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False))
        offsets = np.cumsum(np.array(lengths, "<i8"))
        for name, numbers in (("offsets", offsets), ("documents", np.concatenate([*doc_ids, np.empty(0, "<i8")]))):
            with new_file(folder, f"{part}.{name}") as out:
                out.write(numbers.astype("<i8").tobytes())
        if doc_ids:
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], "int32"), "width": pa.array([width], "int32"), "ids": [int(offsets[-1])]})

    ordered = (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    parts = write_table(ordered.mapInArrow(encode, "part int, width int, ids long"),
                        new_table_path(spark, "token-parts")).collect()
    start, rows = 0, []
    for part, width, ids in sorted(parts):
        rows.append((part, width, ids, start))
        start += ids
    return (spark.createDataFrame(rows, "part int, width int, ids long, start long")
            .repartition(max(1, len(rows))))


def documents_of(folder: str, part: int, width: int) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, offset in the part, ids) of each document of a part, read by memory map."""
    ids = mapped(folder, f"{part}.ids", f"<u{width}")
    offsets = mapped(folder, f"{part}.offsets", "<i8").tolist()
    for doc_id, start, end in zip(mapped(folder, f"{part}.documents", "<i8").tolist(), offsets, offsets[1:]):
        yield None if doc_id == NO_ID else doc_id, start, ids[start:end]


def read_token_digests(parts: DataFrame, folder: str) -> DataFrame:
    """Per document of a written dataset: where it starts, how many ids it has, and their checksum
    (CRC-32 of the ids as little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [(doc_id, row["start"] + at, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                         for doc_id, at, ids in documents_of(folder, row["part"], row["width"])]
                columns = [pa.array(x, "int64") for x in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return parts.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files below the shared folder and describe what they hold.

    ``tokenizer`` is the path of a tokenizer file and defaults to
    ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    target = new_table_path(spark, "tokens")
    parts = write_token_files(read_table(spark, folder, "documents"), target, tokenizer, end_id=2)
    return read_token_digests(parts, target)
