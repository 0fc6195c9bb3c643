"""An n-gram language model in a trie of Elias-Fano levels.

Level 1 holds every word of the training text with its count. A node of level k is an n-gram of k
words; it is found among the successors of its first k - 1 words. Levels are cut into shards, files of the shared
folder that scoring tasks map into memory: sorted contexts, monotone pointers to where
each context's successors begin, the successors' keys, and two 16-bit codes for each: the logarithms of
its probability and of the weight it gives, as a context, to shorter ones. N-grams seen once are kept: what a context's
successors have and what it gives to shorter ones then add up to 1.

The probability of a word w after a context h is

    p(w | h) = (count(h w) + M p(w | shorter h)) / (count(h) + M)

and that of a word alone is its count less a discount; words that the training text lacks
share what the discounts free, as one unknown word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from lapsekit.llm.monotone import U, Monotone, encode, first_match
from lapsekit.llm.storage import file_names, mapped_arrays, write_arrays
from lapsekit.llm.words import read_table, text_slices
from lapsekit.session import new_table_path, result_only, write_table

ORDER = 2
PRIOR = 20.0
STEP = 4096
ROWS_PER_SHARD = 2_000_000
SHARDS_OPEN = 256
SHARD_BIT = 40
END = b"\n"  # no word holds white space
# Counting takes as much text at once as it can, since more repeats then fall together.
COUNTED_BYTES = 64 << 20
GRAMS = "shard int, contexts binary, words binary, counts binary"


def code(value: np.ndarray) -> np.ndarray:
    """A logarithm to base 10 from 0 to -16 as a 16-bit code."""
    return np.minimum(np.rint(-value * STEP), 65535).astype("<u2")


def decode(codes: np.ndarray) -> np.ndarray:
    return np.power(10.0, codes / -STEP)


def mixed(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash that spreads the successors of a frequent word, and its contexts, over all shards."""
    x = (contexts * U(0x9E3779B97F4A7C15)) ^ words
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def shard_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> U(63 - bits) >> U(1)).astype(np.int64)


@dataclass
class Text:
    """A run of documents as numbers: each starts and ends with the end mark."""

    words: np.ndarray  # hash of each distinct word, ascending, so that lookups go through the trie in order
    tokens: np.ndarray  # position in ``words``
    document: np.ndarray  # of each token
    first: np.ndarray  # whether it is the mark before a document

    @classmethod
    def read(cls, texts: list[str | None]) -> Text:
        number = defaultdict(count().__next__)
        number[END]
        tokens, lengths = [], []
        for text in texts:
            words = text.encode("utf-8", "replace").lower().split() if text else []
            tokens += [0, *map(number.__getitem__, words), 0]
            lengths.append(len(words) + 2)
        hashes = np.frombuffer(b"".join(map(xxh64_digest, number)), ">u8").astype(U)
        order = np.argsort(hashes)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        lengths = np.array(lengths, np.int64)
        first = np.zeros(len(tokens), bool)
        first[np.cumsum(lengths) - lengths] = True
        return cls(hashes[order], rank[np.array(tokens, np.int64)], np.repeat(np.arange(len(texts)), lengths), first)


class Shard:
    """One file of a level, memory-mapped."""

    def __init__(self, folder: str, level: int, shard: int):
        arrays = mapped_arrays(folder, f"{level}-{shard}")
        part = lambda prefix: Monotone(lambda name: arrays[f"{prefix}-{name}"])
        self.level = level
        self.contexts = part("contexts")
        self.weights = arrays["weights"]
        if level == 1:
            self.counts = arrays["counts"]
        else:
            self.pointers, self.keys, self.chances = part("pointers"), arrays["keys"], arrays["chances"]

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The position of each successor, or -1. On level 1 the words are what is sorted."""
        if self.level == 1:
            return self.contexts.find(words)
        # A context's successors are asked for in a row, so it is looked up once for all of them.
        new = np.concatenate([[True], contexts[1:] != contexts[:-1]])
        context = self.contexts.find(contexts[new])
        known = np.flatnonzero(context >= 0)
        start, end = np.zeros((2, len(context)), np.int64)
        start[known], end[known] = (self.pointers.get(context[known] + i) for i in (0, 1))
        each = np.cumsum(new) - 1
        return first_match(self.keys.__getitem__, start[each], end[each], (words >> U(32)).astype(np.uint32))


@dataclass
class Trie:
    """A trie in ``folder`` whose levels have 2^bits shards each."""

    folder: str
    bits: tuple[int, ...]
    tokens: int
    distinct: int
    once: int
    prior: float

    def shard(self, level: int, shard: int) -> Shard:
        key = self.folder, level, shard
        if _open_shards and next(iter(_open_shards))[0] != self.folder:
            _open_shards.clear()
        # The one used last goes to the end; the first is closed, as each holds a file handle.
        found = _open_shards[key] = _open_shards.pop(key, None) or Shard(*key)
        if len(_open_shards) > SHARDS_OPEN:
            del _open_shards[next(iter(_open_shards))]
        return found

    def find(self, level: int, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Node numbers of the successors ``words`` of ``contexts``; -1 if the trie has none."""
        bits = self.bits[level - 1]
        shards = shard_of(words if level == 1 else mixed(contexts, words), bits)
        order = np.argsort(shards, kind="stable")
        edges = np.searchsorted(shards[order], np.arange((1 << bits) + 1))
        out = np.full(len(words), -1)
        for shard, (start, end) in enumerate(zip(edges, edges[1:])):
            if start < end:
                at = order[start:end]
                found = self.shard(level, shard).find(contexts[at] if level > 1 else contexts, words[at])
                out[at] = np.where(found >= 0, found | shard << SHARD_BIT, -1)
        return out

    def read(self, level: int, nodes: np.ndarray, name: str) -> np.ndarray:
        """What the nodes hold under a name; 0 for -1."""
        shards, at = nodes >> SHARD_BIT, nodes & (1 << SHARD_BIT) - 1
        out = np.zeros(len(nodes), np.int64)
        for shard in np.unique(shards[nodes >= 0]):
            mine = shards == shard
            out[mine] = getattr(self.shard(level, int(shard)), name)[at[mine]]
        return out

    def walk(self, text: Text, upto: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Level by level: the distinct n-grams of a text as contexts and words, their number at each token (-1 where
        no context is known), and the nodes of the contexts there."""
        distinct, at = text.words, text.tokens
        contexts = np.zeros(0, U)
        words = text.words
        for level in range(1, upto + 1):
            yield level, contexts, words, at, distinct
            if level == upto:
                return
            nodes = self.find(level, contexts, words)
            # The n-gram that ends one token earlier is the context of the next level.
            before = np.concatenate([[-1], at[:-1]])
            known = np.flatnonzero((before >= 0) & ~text.first & (nodes[before] >= 0))
            pair = before[known] * len(text.words) + text.tokens[known]
            pairs, number = np.unique(pair, return_inverse=True)
            at = np.full(len(text.tokens), -1)
            at[known] = number
            distinct = nodes[pairs // len(text.words)]
            contexts, words = distinct.astype(U), text.words[pairs % len(text.words)]

    def score(self, text: Text, documents: int) -> dict[str, np.ndarray]:
        """Sums over each document's words and its end."""
        counted = ~text.first
        document = text.document[counted]
        total = lambda values: np.bincount(document, values[counted], documents)
        for level, contexts, words, at, parents in self.walk(text, len(self.bits)):
            nodes = self.find(level, contexts, words)
            if level == 1:
                counts = self.read(1, nodes, "counts")
                base = np.log10((counts + 1) / (self.tokens + self.distinct + 1))
                discount = self.once / self.distinct if self.distinct else 0
                # Without words seen once, an unknown word counts as half a token.
                free = max(self.once, 0.5) / max(self.tokens, 1)
                chance = np.where(counts > 0, (counts - discount) / max(self.tokens, 1), free)[at]
                sums = {"n_known": total((counts > 0)[at]), "base_score": total(base[at])}
            else:
                seen = np.where(nodes >= 0, decode(self.read(level, nodes, "chances")), 0)
                weight = decode(self.read(level - 1, parents, "weights"))
                known = np.flatnonzero(at >= 0)
                chance[known] = seen[at[known]] + weight[at[known]] * chance[known]
        return sums | {"n_tokens": np.bincount(document, minlength=documents), "score": total(np.log10(chance))}


_open_shards: dict[tuple[str, int, int], Shard] = {}


def shard_bits(rows: int, rows_per_shard: int) -> int:
    return max(0, math.ceil(math.log2(max(1, rows) / rows_per_shard)))


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all documents, ends included."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in chain.from_iterable(text_slices(batch, most=COUNTED_BYTES) for batch in batches):
            text = Text.read(some["text"].to_pylist())
            counts = np.bincount(text.tokens[~text.first], minlength=len(text.words))
            yield pa.RecordBatch.from_arrays([pa.array(text.words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return documents.select("text").mapInArrow(counted, "word long, n long").filter("n > 0").groupBy("word").agg(
        F.sum("n").alias("n"))


def write_words(words: DataFrame, folder: str, bits: int, prior: float) -> None:
    """Level 1."""

    def write(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        hashes, counts = table["word"].to_numpy().view(U), table["n"].to_numpy()
        order = np.argsort(hashes)
        write_arrays(folder, f"1-{table['shard'][0].as_py()}", {f"contexts-{k}": v for k, v in encode(hashes[order]).items()} | {
            "counts": counts[order], "weights": code(np.log10(prior / (counts[order] + prior)))})
        return table.select(["shard"]).slice(0, 1)

    shard = F.shiftrightunsigned("word", 64 - bits).cast("int") if bits else F.lit(0)
    words.withColumn("shard", shard).groupBy("shard").applyInArrow(write, "shard int").count()


def count_successors(documents: DataFrame, trie: Trie, bits: int) -> DataFrame:
    """The n-grams of the level after the trie's last, counted within each batch and packed by shard."""
    level = len(trie.bits) + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in chain.from_iterable(text_slices(batch, most=COUNTED_BYTES) for batch in batches):
            text = Text.read(some["text"].to_pylist())
            *_, (_, contexts, words, at, _) = trie.walk(text, level)
            counts = np.bincount(at[at >= 0], minlength=len(words)).astype("<u4")
            shards = shard_of(mixed(contexts, words), bits)
            order = np.lexsort((words, contexts, shards))
            rows = []
            for shard, mine in enumerate(np.split(order, np.searchsorted(shards[order], np.arange(1, 1 << bits)))):
                if len(mine):
                    steps = np.diff(contexts[mine], prepend=U(0))  # small numbers, which compress well
                    rows.append((shard, steps.tobytes(), (words[mine] >> U(32)).astype("<u4").tobytes(), counts[mine].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*rows), ("int32", "binary", "binary", "binary"))] if rows else [pa.array([], t) for t in (
                    "int32", "binary", "binary", "binary")], ["shard", "contexts", "words", "counts"])

    return documents.select("text").mapInArrow(counted, GRAMS)


def write_successors(grams: DataFrame, trie: Trie) -> None:
    """The next level: every n-gram counted."""
    level = len(trie.bits) + 1

    def write(table: pa.Table) -> pa.Table:
        parts = table.to_pylist()
        contexts = np.concatenate([np.cumsum(np.frombuffer(p["contexts"], "<u8"), dtype=U) for p in parts])
        keys, counts = (np.frombuffer(b"".join(p[c] for p in parts), "<u4") for c in ("words", "counts"))
        order = np.lexsort((keys, contexts))
        contexts, keys = contexts[order], keys[order]
        new = np.flatnonzero(np.concatenate([[True], (contexts[1:] != contexts[:-1]) | (keys[1:] != keys[:-1])]))
        counts = np.add.reduceat(counts[order].astype(np.int64), new)
        contexts, keys = contexts[new], keys[new]
        parents, starts = np.unique(contexts, return_index=True)
        sizes = np.diff(np.append(starts, len(contexts)))
        # A context's weight is M / (its count + M).
        weight = decode(trie.read(level - 1, parents.astype(np.int64), "weights"))
        chance = counts * np.repeat(weight, sizes) / trie.prior
        write_arrays(trie.folder, f"{level}-{parts[0]['shard']}", {
            **{f"contexts-{k}": v for k, v in encode(parents).items()},
            **{f"pointers-{k}": v for k, v in encode(np.append(starts, len(contexts))).items()},
            "keys": keys, "chances": code(np.log10(np.minimum(chance, 1))),
            "weights": code(np.log10(trie.prior / (counts + trie.prior)))})
        return pa.table({"shard": pa.array([parts[0]["shard"]], "int32")})

    grams.groupBy("shard").applyInArrow(write, "shard int").count()


def build_trie(documents: DataFrame, folder: str, order: int = ORDER, prior: float = PRIOR,
               rows_per_shard: int = ROWS_PER_SHARD) -> Trie:
    """Count the n-grams of all texts of ``documents`` and write the trie's levels into ``folder``.

    Words are runs other than ASCII white space, with A-Z lower-cased; a null text is empty. Repeated rows count each time, very
    long texts are counted whole, and only ``text`` is read.
    """
    spark = documents.sparkSession
    words = write_table(count_words(documents), new_table_path(spark, "words"))
    distinct, tokens, once = words.agg(F.count("*"), F.sum("n"), F.count(F.when(F.col("n") == 1, 1))).first()
    bits = shard_bits(distinct, rows_per_shard)
    write_words(words, folder, bits, prior)
    trie = Trie(folder, (bits,), tokens or 0, distinct, once, prior)
    # Shards without rows have files too, so that tasks need not ask which there are.
    none = np.empty(0, U)
    empty = {f"{p}-{k}": v for p in ("contexts", "pointers") for k, v in encode(none if p == "contexts" else np.zeros(1, U)).items()}
    empty |= {k: none.astype(kind) for k, kind in (("keys", "<u4"), ("chances", "<u2"), ("weights", "<u2"), ("counts", "<i8"))}
    for level in range(1, order + 1):
        if level > 1:
            bits = shard_bits(trie.tokens, rows_per_shard)
            grams = count_successors(documents, trie, bits)
            write_successors(grams, trie)
            trie = Trie(folder, (*trie.bits, bits), *(getattr(trie, f) for f in ("tokens", "distinct", "once", "prior")))
        for name in {f"{level}-{shard}" for shard in range(1 << bits)} - file_names(folder):
            write_arrays(folder, name, empty)
    return trie


def score_texts(documents: DataFrame, trie: Trie) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every document.

    ``score`` is the model's log10 probability of the text with its end, ``base_score`` that of single words with one
    added to each count. Null and empty texts are an end alone. Only ``doc_id`` and ``text`` are read.
    """
    names = {"n_tokens": "int64", "n_known": "int64", "base_score": "float64", "score": "float64"}

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch):
                sums = trie.score(Text.read(some["text"].to_pylist()), some.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], *(pa.array(sums[k].astype(t)) for k, t in names.items())], ["doc_id", *names])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


@result_only
def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them; ``held_out`` marks the others."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    trie = build_trie(documents.filter(~held_out), new_table_path(spark, "trie"))
    return score_texts(documents, trie).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(trie.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
