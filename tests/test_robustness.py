"""Jobs on input outside the usual: other bands, many levels, stray text, one dominant customer, foldered ledgers."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from conftest import frame_rows
from lapsekit.config import DEFAULT_CONFIG
from lapsekit.functions import columns as C
from lapsekit.operators.encoding import encode_ranks
from lapsekit.operators.joins import with_group_stat
from lapsekit.operators.windows import event_gaps
from lapsekit.plans.features import banded_ledger, fit_preprocessing
from lapsekit.plans.model import fit_logistic
from lapsekit.queries import cleaning, common, customers, records, streams


def test_four_bands_have_four_codes(spark, small):
    edges = (*DEFAULT_CONFIG.tenure_edges[:-1], 1500, DEFAULT_CONFIG.tenure_edges[-1])
    cfg = dataclasses.replace(DEFAULT_CONFIG, tenure_edges=tuple(sorted(edges)))
    ledger = common.keyed_typed(spark, small)
    prep = fit_preprocessing(ledger, cfg)
    assert len(prep.levels.levels["customer_fidelity"]) == 4
    codes = banded_ledger(ledger, prep).select("customer_fidelity").distinct().collect()
    assert {r[0] for r in codes} >= {0, 1, 2, 3}


def test_a_fit_that_does_not_converge_is_an_error(spark):
    rows = spark.createDataFrame([(float(i % 7), int(i % 3 == 0)) for i in range(60)], "x double, y int")
    fit_logistic(rows, ["x"], "y")
    with pytest.raises(RuntimeError, match="converged"):
        fit_logistic(rows, ["x"], "y", max_iter=1)


def test_any_number_of_levels_is_coded(spark):
    values = spark.range(12_000).select((F.col("id") * 3).alias("v")).union(spark.createDataFrame([(None,)], "v long"))
    wrong = encode_ranks(values.withColumn("w", F.col("v")), "v").filter("not (v * 3 <=> w)")
    assert wrong.count() == 0


def test_a_line_break_is_not_part_of_a_number(spark):
    df = spark.createDataFrame([("1985\n",), ("1985",)], "t string")
    assert [r[0] for r in df.select(C.try_integer("t")).collect()] == [None, 1985]
    assert [r[0] for r in df.select(C.try_decimal("t")).collect()] == [None, 1985.0]
    with pytest.raises(Exception, match="1985"):
        df.select(C.cast_strict_int("t")).collect()


def test_jobs_need_only_their_own_columns(spark, small, tmp_path):
    ledger = spark.read.parquet(f"{small}/bet_ledger.parquet")
    year = F.when(F.col("line_no") == ledger.agg(F.min("line_no")).first()[0], "1985.0").otherwise(F.col("year_of_birth"))
    ledger.filter("customer_key is not null").withColumn("year_of_birth", year).write.parquet(
        str(tmp_path / "bet_ledger.parquet"))
    for job in (cleaning.impute_table, cleaning.fill_statistics, cleaning.channel_flag, records.observation_window,
                cleaning.repair_category, cleaning.gender_flag, cleaning.tenure_band, records.attach_left, customers.recency,
                customers.mean_gap, customers.activity_totals, customers.mean_stake):
        assert job(spark, str(tmp_path)).count() > 0, job.__name__
        job(spark, str(tmp_path)).write.format("noop").mode("overwrite").save()
    for job in (cleaning.cast_strict, cleaning.bin_values, cleaning.age_band):
        with pytest.raises(Exception, match="1985.0"):
            job(spark, str(tmp_path)).write.format("noop").mode("overwrite").save()


def test_a_dominant_customer_is_split_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(0, 400_000, 1, 8).select(
            F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), F.rand(1).alias("v"))
        # Half of all rows belong to one customer, and all of that customer's rows to one day.
        dated = rows.select("k", F.date_add(F.lit("2019-01-02").cast("date"), (F.col("k") % 300).cast("int")).alias("d"),
                            F.monotonically_increasing_id().alias("line"))
        for out in (with_group_stat(rows, "k", "v", "sum", "total"), event_gaps(dated, "k", "d", "line")):
            out.collect()
            assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_streams_read_a_ledger_stored_as_a_folder(spark, small, tmp_path):
    spark.read.parquet(f"{small}/bet_ledger.parquet").repartition(3).write.parquet(str(tmp_path / "bet_ledger.parquet"))
    for job in (streams.stream_activity_totals, streams.stream_inactivity_label):
        assert frame_rows(job(spark, str(tmp_path)).toPandas()) == frame_rows(job(spark, small).toPandas())
