"""Near copies by SimHash fingerprints.

Two fingerprints that differ in at most k bits are found through k + 1 segments
laid out as a ring. The differences of the segments sum to at most k, so from
some segment on every chain of l segments differs in at most l - 1 bits: the first is equal,
the first two differ in one bit at most, and so on round the ring. Candidates meet on the first two
segments of such a chain; longer chains and the whole fingerprints are compared after that.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from lapsekit.llm.components import connected_components
from lapsekit.llm.words import lower_words, read_table, text_slices
from lapsekit.session import new_table_path, result_only, write_table

BITS = 64
ADDED_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of a text as a signed 64-bit integer; 0 if it has no words.

    Each run of ``shingle`` words, repeats included, votes on every bit with its
    XXH64 hash; a bit is set if over half the votes are. A shorter text is one shingle.
    """
    words = lower_words(text)
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.frombuffer(b"".join(map(xxh64_digest, map(b" ".join, runs), repeat(42))), np.uint8).reshape(-1, 8)
    votes = sum(np.unpackbits(hashes[i:i + ADDED_AT_ONCE], axis=1).sum(0, dtype=np.int64)
                for i in range(0, len(hashes), ADDED_AT_ONCE))
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document; only ``doc_id`` and ``text`` are read."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch):
                values = pa.array([simhash(text.as_py(), shingle) for text in some["text"]], "int64")
                yield pa.RecordBatch.from_arrays([some["doc_id"], values], ["doc_id", "fingerprint"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def _rotated(value: Column, by: int) -> Column:
    by %= BITS
    return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by)) if by else value


def linked_fingerprints(distinct: DataFrame, most_bits: int = 3) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct ``fingerprint`` values that differ in at most ``most_bits`` bits."""
    segments = most_bits + 1
    if segments < 2 or BITS % segments:
        raise ValueError("most_bits must be 1, 3, 7, 15 or 31")
    width = BITS // segments
    turned = F.explode(F.array(*[
        F.struct(F.lit(i).alias("start"), _rotated(F.col("fingerprint"), i * width).alias("ring")) for i in range(segments)]))
    rings = distinct.select(turned.alias("r")).select("r.*")
    head = lambda ring: F.shiftrightunsigned(ring, BITS - 2 * width)
    kept = rings.select("start", "ring", head(F.col("ring")).alias("head"))
    flips = F.array(*[F.lit(flip) for flip in (0, *(1 << bit for bit in range(width)))])
    asked = rings.select("start", F.col("ring").alias("other"), F.explode(flips).alias("flip")).select(
        "start", "other", head(F.col("other")).bitwiseXOR(F.col("flip")).alias("head"))
    differs = F.col("ring").bitwiseXOR(F.col("other"))
    near = F.bit_count(differs) <= most_bits
    for chain in range(segments - 1, 2, -1):
        near = (F.bit_count(F.shiftrightunsigned(differs, BITS - chain * width)) < chain) & near
    a, b = (F.element_at(F.array(*[_rotated(F.col(c), BITS - i * width) for i in range(segments)]), F.col("start") + 1)
            for c in ("ring", "other"))
    # Each fingerprint stands many times on both sides, which an estimate by the table's size doesn't tell: never broadcast them.
    return (kept.join(asked.hint("merge"), ["start", "head"]).filter((F.col("ring") != F.col("other")) & near)
            .select(a.alias("a"), b.alias("b")).filter("a < b").distinct())


def near_copies(documents: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document, and ``root``, a fingerprint that names its component too.

    Documents are linked if their fingerprints differ in at most ``most_bits`` bits; the
    component is named by the smallest doc_id reachable over links. Copies share
    a fingerprint and are handled as one. Null, empty and blank texts have fingerprint 0. Repeated rows are
    kept. Null doc_ids name no component unless all of its documents have none.
    """
    spark = documents.sparkSession
    marked = write_table(fingerprints(documents, shingle), new_table_path(spark, "fingerprints"))
    distinct = write_table(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                           new_table_path(spark, "distinct-fingerprints"))
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), most_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    # Written first, so that a fingerprint with very many copies can be split in the join.
    named = write_table(rooted.join(named, "root").select("fingerprint", "component_id", "root"),
                        new_table_path(spark, "components"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "root")


def drop_near_copies(documents: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """``documents`` with one of each component: a row with the smallest doc_id.

    Different texts under one doc_id are judged each by itself. Documents without doc_id stay.
    """
    found = write_table(near_copies(documents, shingle, most_bits), new_table_path(documents.sparkSession, "near-copies"))
    repeated = found.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    copies = found.filter("doc_id <> component_id").select("doc_id")
    once = documents.join(copies, "doc_id", "left_anti")
    if repeated.isEmpty():
        return once.select(*documents.columns)
    once = once.join(repeated, "doc_id", "left_anti")
    # Rows that share a doc_id are told apart by their fingerprints.
    shared = documents.join(repeated, "doc_id", "left_semi").withColumn("__text", F.xxhash64(F.coalesce("text", F.lit(""))))
    prints = fingerprints(shared.select(F.col("__text").alias("doc_id"), "text"), shingle).distinct().toDF("__text", "__print")
    first = found.filter("doc_id = component_id").select("doc_id", F.col("fingerprint").alias("__print"), F.col("root").alias("__root")).distinct()
    again = shared.join(prints, "__text").join(first, ["doc_id", "__print"]).dropDuplicates(["doc_id", "__root"])
    return once.select(*documents.columns).unionByName(again.select(*documents.columns))


@result_only
def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies among all documents; fingerprints as 16 hexadecimal digits."""
    return near_copies(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
