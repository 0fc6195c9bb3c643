"""Fingerprints of documents that match passages by their place.

A run of 32 bytes is an anchor if, of the 8-byte runs inside it, one with the least hash is the first or the last. Whether a run
is an anchor depends on nothing around it, so a passage has the same anchors in every text, and any
passage of 55 bytes has one. A fingerprint lists the anchors of a whole text in order, and two texts are alike as
far as their anchors match in the same order.
"""

from __future__ import annotations

import hashlib
from base64 import b64encode
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.sharding import range_of, sampled_splitters
from lapsekit.llm.words import read_table, text_slices

LENGTH = 32
INNER = 8
CODE = 4  # characters of a fingerprint for each anchor
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
SLICE_BYTES = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * FIRST
    return (values ^ (values >> np.uint64(29))) * SECOND


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, from windows of doubled widths."""
    least, held = values, 1
    while held * 2 <= width:
        least = np.minimum(least[:-held], least[held:])
        held *= 2
    return np.minimum(least[:len(values) - width + 1], least[width - held:])


def anchors(texts: list[bytes]) -> list[bytes]:
    """The fingerprint of each text: a code of 4 characters for each anchor, in order.

    A text without anchors, as short ones are, is one itself; an empty text has none.
    """
    raw = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    at = np.zeros(0, np.int64)
    if len(raw) >= LENGTH:
        # Every 8 bytes as a number, wherever they start.
        inner = mixed(np.ndarray(len(raw) - INNER + 1, "<u8", raw, strides=(1,)))
        last = LENGTH - INNER
        rank = (inner >> np.uint64(32)).astype(np.uint32)
        least = window_least(rank, last + 1)
        at = np.flatnonzero((rank[:len(least)] == least) | (rank[last:] == least))
        at = at[at + LENGTH <= ends[np.searchsorted(ends, at, "right")]]
        code = inner[at]
        for part in range(INNER, LENGTH, INNER):
            code = mixed(code + inner[at + part])
        # Three bytes are four characters.
        codes = b64encode(np.ascontiguousarray((code >> np.uint64(40)).astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:]).tobytes())
    cuts = np.searchsorted(at, [0, *ends])
    found = [codes[CODE * a:CODE * b] if b > a else b"" for a, b in zip(cuts, cuts[1:])]
    return [f or (b64encode(hashlib.blake2b(t, digest_size=3).digest()) if t else b"") for f, t in zip(found, texts)]


def likeness(a: bytes, b: bytes) -> float:
    """The share of both fingerprints' anchors that match in the same order, from 0 to 1; 1 for equal ones.

    Of an anchor that repeats, the first meets the first, the second the second, and so on.
    """
    if a == b:
        return 1.0
    places = defaultdict(list)
    for i in range(len(b) - CODE, -1, -CODE):
        places[b[i:i + CODE]].append(i)
    ends: list[int] = []  # of chains of each length, the least place a chain ends in
    for i in range(0, len(a), CODE):
        rest = places.get(a[i:i + CODE])
        if rest:
            place = rest.pop()
            if not ends or place > ends[-1]:
                ends.append(place)
            else:
                ends[bisect_left(ends, place)] = place
    return 2 * CODE * len(ends) / (len(a) + len(b))


def with_next(documents: DataFrame, key: str = "doc_id", size: str = "size") -> DataFrame:
    """``documents`` in ranges of ``key``, each range followed by a copy of the record after it (``guest``).

    Adds ``range`` and ``guest``; a range is in one task and in order. After the last record comes the first. ``size`` is positive.
    """
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = sampled_splitters(documents.select(key, size), key, size, ranges)
    first = documents.agg(F.min(key)).first()[0]
    splitters = [s for s in splitters if s != first]
    number = range_of(F.col(key), splitters)
    # Each range starts with a splitter, which also ends the range before.
    starts = F.col(key).isin([first, *splitters]) if first is not None else F.lit(False)
    before = F.pmod(number - 1, F.lit(len(splitters) + 1))
    own, guest = (F.struct(n.alias("range"), F.lit(g).alias("guest")) for n, g in ((number, False), (before, True)))
    dealt = documents.withColumn("__put", F.explode(F.when(starts, F.array(own, guest)).otherwise(F.array(own))))
    return dealt.select(*documents.columns, "__put.*").repartitionById(
        len(splitters) + 1, "range").sortWithinPartitions("range", "guest", key, "text")


def compared_documents(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint, that of an edited text, and how like the first is to both it and the next document's.

    In the edited text, the latter half of the characters is replaced by as many from the start of the document with the next greater
    ``doc_id``, or by all of a shorter one. The last document's next is the first. Null texts are empty; documents without doc_id
    come first; those with equal ids follow each other by text. Only ``doc_id`` and ``text`` are read. An empty table gives no rows.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    text = F.coalesce("text", F.lit(""))
    held = with_next(documents.select(key.alias("doc_id"), text.alias("text"), (F.octet_length(text) + 64).cast("long").alias("size")))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the document that waits for its next one
        for batch in batches:
            for some in text_slices(batch, most=SLICE_BYTES):
                texts, edited, pairs = some["text"].to_pylist(), [], []
                prints = anchors([t.encode() for t in texts])
                for number, guest, doc_id, text, found in zip(some["range"].to_pylist(), some["guest"].to_pylist(),
                                                              some["doc_id"].to_pylist(), texts, prints):
                    if last and last[0] == number:
                        _, own_id, own, own_print = last
                        half = len(own) // 2
                        edited.append((own[:len(own) - half] + text[:half]).encode())
                        pairs.append((own_id, len(own), own_print, found))
                    # Of several guests the first counts.
                    last = None if guest else (number, doc_id, text, found)
                rows = [(None if i == -(1 << 63) else i, n, hashlib.sha256(e).hexdigest(), own.decode(), changed.decode(),
                         likeness(own, changed), likeness(own, after))
                        for (i, n, own, after), e, changed in zip(pairs, edited, anchors(edited))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) if k else pa.array(c, "int64") for k, c in enumerate(zip(*rows))], names)

    return held.select("range", "guest", "doc_id", "text").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of half-edited ones, with their likeness."""
    return compared_documents(read_table(spark, folder, "documents"))
