"""A manifest of hashes that proves every record of a dataset.

Records are the leaves of one Merkle tree for each group. Up to 16 neighbours have a parent, which is the hash
of their hashes, until one node is left; the groups' last nodes are then the leaves of one more tree, whose
last node is the root. A record is proven by the hashes of its neighbours on every level.

A leaf's place is written in digits to base 16. Blocks of 16^3 leaves are put together by grouping one digit away
after the other, which nests the nodes below their parent. The nodes above the blocks are blocks
again, so no task holds more than one block however large a group is. Proofs come from unfolding the nested nodes from the
root down; what lies above a block reaches it by its key in one more grouping, so nothing is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.words import read_table
from lapsekit.operators.ranking import with_group_places, with_places
from lapsekit.session import new_table_path, result_only, write_table

BITS = 4
DIGITS = ("digit2", "digit1", "digit0")
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def sha(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_hash(*values: Column) -> Column:
    """The hash of a record: each value with its length in bytes before it, ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return sha(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def nested_blocks(nodes: DataFrame) -> DataFrame:
    """A row for each block of consecutive ``nodes``: the ``digest`` above them, and the nested ``nodes`` themselves.

    ``nodes`` has ``tree``, ``size`` (nodes of the tree on this level), ``place``, ``digest`` and ``item``.
    """
    digits = [F.shiftright("place", BITS * (len(DIGITS) - 1 - i)).bitwiseAND((1 << BITS) - 1).alias(d) for i, d in enumerate(DIGITS)]
    rows = nodes.select("tree", "size", F.shiftright("place", BITS * len(DIGITS)).alias("block"), *digits, "digest",
                        F.col("item").alias("nodes")).repartition("tree", "block")
    for level in range(len(DIGITS)):
        *others, last = DIGITS[:len(DIGITS) - level]
        rows = rows.groupBy("tree", "size", "block", *others).agg(
            F.sort_array(F.collect_list(F.struct(last, "digest", "nodes"))).alias("nodes"))
        # A tree ends where one node is left.
        ended = F.col("size") <= 1 << BITS * level
        rows = rows.withColumn("digest", F.when(ended, F.col("nodes")[0].digest).otherwise(
            sha(F.array_join("nodes.digest", ""))))
    return write_table(rows, new_table_path(nodes.sparkSession, "manifest-blocks"))


def grown_tree(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every level, up to one block for each tree."""
    levels = []
    while True:
        blocks = nested_blocks(nodes)
        levels.append(blocks)
        below = 1 << BITS * len(DIGITS)
        if (blocks.agg(F.max("size")).first()[0] or 0) <= below:
            return levels
        nodes = blocks.select("tree", F.ceil(F.col("size") / below).alias("size"), F.col("block").alias("place"), "digest",
                              F.struct("tree", "block").alias("item"))


def unfolded(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``item`` and ``digest`` of all leaves, and what ``above`` says of their tree.

    ``above`` has ``tree``, ``block`` (0), ``subroot``, ``root`` and ``path``; a leaf's ``path`` has the ``left`` and ``right``
    neighbours on each level, from the leaf up.
    """
    carried = ("subroot", "root", "path")
    for number, blocks in reversed([*enumerate(levels)]):
        both = blocks.select("tree", "block", "size", "nodes").unionByName(above, allowMissingColumns=True)
        rows = both.groupBy("tree", "block").agg(
            *[F.first(c, ignorenulls=True).alias(c) for c in ("size", "nodes", *carried)])
        for level in reversed(range(len(DIGITS))):
            rows = rows.select("size", *carried, F.col("nodes.digest").alias("run"), F.posexplode("nodes").alias("at", "node"))
            beside = F.struct(F.array_join(F.slice("run", F.lit(1), F.col("at")), "").alias("left"),
                              F.array_join(F.slice("run", F.col("at") + 2, F.lit(1 << BITS)), "").alias("right"))
            longer = F.when(F.col("size") > 1 << BITS * level, F.concat(F.array(beside), "path")).otherwise(F.col("path"))
            rows = rows.select("size", "subroot", "root", longer.alias("path"), F.col("node.digest").alias("digest"),
                               F.col("node.nodes").alias("nodes"))
        if number:
            above = rows.select("nodes.tree", "nodes.block", *carried)
    return rows.select(F.col("nodes").alias("item"), "digest", *carried)


def refolded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash gives with the neighbours of its path."""
    return F.aggregate(path, leaf, lambda node, beside: sha(F.concat(beside.left, node, beside.right)))


def proven_records(records: DataFrame, group: str, order: list[str], leaf: str) -> DataFrame:
    """``records`` with ``subroot``, ``root`` and ``path``; ``leaf`` names the column of their hashes.

    The leaves of a group follow ``order``, then their hash; repeated rows are a leaf each. Groups are in ascending order, null first; null
    is a group. Columns of the added names are replaced. An empty table has no root and gives no rows.
    """
    spark = records.sparkSession
    records = write_table(records.drop(*[c for c in ("subroot", "root", "path") if c not in (group, leaf, *order)]),
                          new_table_path(spark, "manifest-leaves"))
    held = records.select(F.col(group).alias("tree"), *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)],
                          F.col(leaf).alias("digest"), F.struct(*records.columns).alias("item"))
    leaves = with_group_places(held, "tree", [*[f"order{i}" for i in range(len(order))], "digest"])
    groups = grown_tree(leaves)
    tops = with_places(groups[-1].select("tree", "digest"), ["tree"])
    whole = grown_tree(tops.select(F.lit(0).alias("tree"), F.lit(tops.count()).cast("long").alias("size"), "place", "digest",
                                   F.struct("tree").alias("item")))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    roots = whole[-1].select("tree", "block", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                             nothing.alias("path"))
    subroots = unfolded(whole, roots).select("item.tree", F.lit(0).cast("long").alias("block"), F.col("digest").alias("subroot"),
                                             "root", "path")
    return unfolded(groups, subroots).select("item.*", "subroot", "root", "path")


@result_only
def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The proof of every document in a tree for each source, and whether it finds texts that lost their capitals.

    For about a fifth of the documents, picked by a checksum of doc_id, A-Z of the text is lower-cased before the root is
    computed again from the proof.
    """
    documents = read_table(spark, folder, "documents")
    before = [F.col(c) for c in FIELDS[:-1]]
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaf = record_hash(*before, F.col("text"))
    lowered = record_hash(*before, F.translate("text", UPPER, LOWER))
    hashed = documents.select("doc_id", "source", leaf.alias("leaf"), F.when(picked, lowered).alias("changed"))
    proofs = proven_records(hashed, "source", ["doc_id"], "leaf")
    beside = F.array_join(F.transform("path", lambda b: F.concat(b.left, b.right)), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", sha(beside).alias("proof_sha256"),
                         refolded(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
