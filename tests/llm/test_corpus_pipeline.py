"""The corpus pipeline end to end on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from lapsekit.llm.pieces import PieceEncoder, default_model


def test_each_stage_keeps_the_columns_and_its_decisions(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, texts = docs.columns, dict(docs.select("doc_id", "text").collect())
    kept = [set(texts)]
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, small).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert kept[-1] and kept[-1] <= kept[-2]
        assert docs.columns == columns or i == len(STAGES) - 1
    assert len(kept[1]) < len(kept[0]) and len(kept[2]) < len(kept[1])
    model = PieceEncoder(default_model()).model
    for r in docs.collect():
        assert r.ids == model.encode(texts[r.doc_id])
        assert len(r.starts) == len(r.ends) == len(r.ids)
        assert not r.ids or (r.starts[0], r.ends[-1]) == (0, len(texts[r.doc_id].encode()))


def test_odd_documents_pass_through(spark, odd):
    assert run(spark, odd).count() > 0


def test_stages_leave_columns_with_any_name_alone(spark, small, tmp_path):
    added = {"size": F.lit(777), "source_size": F.col("doc_id"), "target": F.lit("mine"), "copies": F.lit(None).cast("int"),
             "document": F.lit(2.5), "fingerprint": F.lit("f"), "kept": F.lit(True)}
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumns(added)
    columns = docs.columns
    rows = {r.doc_id: r for r in docs.collect()}
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, small).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        found = docs.collect()
        assert docs.columns == columns and found and all(r == rows[r.doc_id] for r in found)
