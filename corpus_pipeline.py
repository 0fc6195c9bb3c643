"""Prepare a document corpus for training: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, folder) and works on all documents that the stage before it kept.
``folder`` holds the tables the stages look things up in, such as ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.mixing import mix_to_weights, repeat_records
from lapsekit.llm.perplexity import keep_good_documents, trusted_documents
from lapsekit.llm.pieces import default_model, encode_documents
from lapsekit.llm.simhash import drop_near_copies
from lapsekit.llm.words import read_table
from lapsekit.session import new_table_path, result_only, write_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like trusted text."""
    return keep_good_documents(docs, trusted_documents(spark, folder))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    # Held as one value, so that the mix's own columns replace none of theirs.
    held = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("document"))
    return repeat_records(mix_to_weights(held)).select("document.*")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and SentencePiece ``ids`` of each document, with the source bytes of each id."""
    return encode_documents(docs, default_model())


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", one_of_each),
    ("source mixing", mixed_sources),
    ("piece encoding", encoded),
]


@result_only
def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    *before, (_, last) = STAGES
    for _, stage in before:
        docs = write_table(stage(spark, docs, folder), new_table_path(spark, "corpus"))
    return last(spark, docs, folder)
