"""Streaming per-customer state: files arriving in turns, late records and restarts."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import duck, frame_rows
from lapsekit.queries.records import INACTIVITY_LABEL_SQL
from lapsekit.queries.modelling import stored_classifier, training_statistics
from lapsekit.queries.streams import (
    STREAM_ACTIVITY_TOTALS_SQL, STREAM_CUSTOMER_SCORES_SQL, STREAM_INACTIVITY_ALERTS_SQL, STREAM_REPEATED_RECORDS_SQL,
    run_activity_totals, run_customer_scores, run_inactivity_alerts, run_inactivity_label, run_repeated_records,
)
from lapsekit.session import new_table_path
from lapsekit.streaming.ledger_stream import ACTIVITY_COLUMNS, activity_totals_table, current_state, distinct_records


def split_ledger(spark, folder: str, target: str):
    """Write the ledger as two files: records up to line 60 %, then the rest (late ones included)."""
    ledger = spark.read.parquet(f"{folder}/bet_ledger.parquet")
    cut = ledger.select(F.percentile_approx("line_no", 0.6)).first()[0]
    first = ledger.filter(F.col("line_no") <= cut)
    second = ledger.filter(F.col("line_no") > cut)
    return first, second, cut


def write_part(df, target: str, name: str):
    pq.write_table(df.toArrow(), f"{target}/{name}.parquet")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_totals_continue_across_runs(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    source = tmp_path / "incoming"
    source.mkdir()
    first, second, _ = split_ledger(spark, folder, str(source))
    base = new_table_path(spark, "stream_test")
    output, checkpoint = f"{base}/out", f"{base}/checkpoint"

    write_part(first, str(source), "bet_ledger_1")
    run_activity_totals(spark, str(source), output, checkpoint)
    write_part(second, str(source), "bet_ledger_2")
    totals = run_activity_totals(spark, str(source), output, checkpoint).toPandas()

    con = duck(str(source))
    con.execute(f"CREATE OR REPLACE VIEW bet_ledger AS SELECT * FROM read_parquet('{source}/*.parquet')")
    assert frame_rows(totals) == frame_rows(con.execute(STREAM_ACTIVITY_TOTALS_SQL).fetchdf())


def test_labels_see_late_records_once(spark, small, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    ledger = spark.read.parquet(f"{small}/bet_ledger.parquet")
    # The second file holds only records with old dates, arriving after newer ones.
    is_old = F.coalesce(F.try_to_date("transaction_date", "d/M/yy") < F.lit("2017-01-01").cast("date"),
                        F.lit(False))
    late = ledger.filter(is_old)
    rest = ledger.filter(~is_old)
    base = new_table_path(spark, "label_test")
    write_part(rest, str(source), "bet_ledger_a")
    run_inactivity_label(spark, str(source), f"{base}/out", f"{base}/cp")
    write_part(late, str(source), "bet_ledger_b")
    labels = run_inactivity_label(spark, str(source), f"{base}/out", f"{base}/cp").toPandas()
    # Running again without new files changes nothing.
    again = run_inactivity_label(spark, str(source), f"{base}/out", f"{base}/cp").toPandas()

    con = duck(str(source))
    con.execute(f"CREATE OR REPLACE VIEW bet_ledger AS SELECT * FROM read_parquet('{source}/*.parquet')")
    want = frame_rows(con.execute(INACTIVITY_LABEL_SQL).fetchdf())
    assert frame_rows(labels) == want
    assert frame_rows(again) == want
    assert isinstance(labels, pd.DataFrame) and len(labels) == labels["customer_key"].nunique()


def test_state_is_compacted_and_cut_short_snapshots_are_ignored(spark, small, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    first, second, _ = split_ledger(spark, small, str(source))
    base = new_table_path(spark, "compact_test")
    output, checkpoint = f"{base}/out", f"{base}/checkpoint"
    write_part(first, str(source), "bet_ledger_1")
    run_activity_totals(spark, str(source), output, checkpoint)
    write_part(second, str(source), "bet_ledger_2")
    want = frame_rows(run_activity_totals(spark, str(source), output, checkpoint).toPandas())
    assert spark.read.parquet(f"{output}/snapshots").select("upto").distinct().count() == 2
    # A snapshot whose write was cut short (no _SUCCESS marker) must not be read.
    current_state(spark, output, ACTIVITY_COLUMNS).limit(3).write.parquet(f"{output}/snapshots/upto=999")
    os.remove(f"{output.removeprefix('file:')}/snapshots/upto=999/_SUCCESS")
    assert frame_rows(activity_totals_table(spark, output).toPandas()) == want


def test_scores_do_not_depend_on_arrival_order(spark, small, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    batch = spark.read.parquet(f"{small}/scoring_ledger.parquet")
    cut = batch.select(F.percentile_approx("line_no", 0.5)).first()[0]
    base = new_table_path(spark, "stream_test")
    learned = training_statistics(spark, small), stored_classifier(spark, small)
    # The later half of the file arrives first; the stream stops and is restarted for the rest.
    for name, part in [("a", batch.filter(F.col("line_no") > cut)), ("b", batch.filter(F.col("line_no") <= cut))]:
        write_part(part, str(source), name)
        scores = run_customer_scores(spark, str(source), f"{base}/out", f"{base}/checkpoint", *learned, "*.parquet")
    want = duck(small).execute(STREAM_CUSTOMER_SCORES_SQL).fetchdf()
    assert frame_rows(scores.toPandas()) == frame_rows(want)


def test_alerts_and_repeats_after_a_restart_and_late_records(spark, odd, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    first, second, _ = split_ledger(spark, odd, str(source))
    base = new_table_path(spark, "stream_test")
    early = None
    # The later half arrives first; the rest changes alerts and brings first copies with smaller numbers.
    for name, part in (("bet_ledger_b", second), ("bet_ledger_a", first.unionByName(second.limit(50)))):
        write_part(part, str(source), name)
        alerts = run_inactivity_alerts(spark, str(source), f"{base}/alerts", f"{base}/alerts_checkpoint")
        records = run_repeated_records(spark, str(source), f"{base}/records", f"{base}/records_checkpoint")
        early = early or alerts.count()
    assert early
    con = duck(odd)
    due = alerts.filter("alert_date <= date '2019-07-23'")
    assert frame_rows(due.toPandas()) == frame_rows(con.execute(STREAM_INACTIVITY_ALERTS_SQL).fetchdf())
    want = con.execute(STREAM_REPEATED_RECORDS_SQL).fetchdf()
    assert frame_rows(records.select(*want.columns).toPandas()) == frame_rows(want)
    assert records.count() < spark.read.parquet(f"{odd}/bet_ledger.parquet").count()


def test_repeats_are_found_without_holding_the_ledger_in_memory(spark, small, tmp_path):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    ledger = spark.read.parquet(f"{small}/bet_ledger.parquet").limit(50)
    zero = ledger.limit(1)  # the same record with either zero
    for i, value in enumerate((0.0, -0.0)):
        ledger = ledger.unionByName(zero.withColumns({"line_no": F.lit(-2 + i).cast("long"), "bet_amount": F.lit(value)}))
    source = tmp_path / "incoming"
    source.mkdir()
    write_part(ledger, str(source), "bet_ledger_1")
    base = new_table_path(spark, "stream_test")
    records = run_repeated_records(spark, str(source), f"{base}/out", f"{base}/checkpoint")
    assert [r.line_no for r in records.filter("line_no < 0").collect()] == [-2]
    started_with = "".join(r.value for r in spark.read.text(f"{base}/checkpoint/offsets/0").collect())
    assert "RocksDBStateStoreProvider" in started_with and spark.conf.get(provider) == before
    plan = distinct_records(records)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
