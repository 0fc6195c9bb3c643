"""Physical plans of the main jobs: one keyed shuffle, pruned scans and no Python on executors."""

from __future__ import annotations

from lapsekit.config import DEFAULT_CONFIG
from lapsekit.plans.features import customer_table, fit_preprocessing
from lapsekit.plans.model import LinearModel
from lapsekit.queries import common, records
from lapsekit.sources.ledger import SCAN_TASKS, parse_export_lines, read_ledger_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python(plan: str):
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_feature_table_is_one_keyed_aggregation(spark, small):
    ledger = common.keyed_typed(spark, small)
    plan = physical(customer_table(ledger, fit_preprocessing(ledger, DEFAULT_CONFIG)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "hashpartitioning(customer_key" in plan
    assert "Window" not in plan and "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
    # Fixed-width buffers keep the aggregation hash-based and partially combined map-side.
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
    assert "partial_min_by" in plan
    assert_no_python(plan)


def test_feature_scan_reads_only_the_columns_it_needs(spark, small):
    ledger = common.keyed_typed(spark, small)
    plan = physical(customer_table(ledger, fit_preprocessing(ledger, DEFAULT_CONFIG)))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for unused in ("segment", "gender", "profit_loss", "deposit_amount"):
        assert unused not in scan
    assert "PushedFilters: [IsNotNull(customer_key)]" in scan


def test_scoring_and_parsing_stay_in_the_jvm(spark, small):
    model = LinearModel(("a",), (1.0,), 0.0)
    scored = model.score(spark.range(10).selectExpr("id AS customer_key", "CAST(id AS DOUBLE) AS a"))
    assert_no_python(physical(scored))
    lines = spark.read.parquet(f"{small}/ledger_lines.parquet")
    parsed, rejected = parse_export_lines(lines)
    assert_no_python(physical(parsed))
    assert "Exchange" not in physical(parsed)


def test_ordered_operators_never_sort_a_customer_whole(spark, small):
    # The window runs over (customer, day) summaries, not over the customer's records.
    plan = physical(records.order_events(spark, small))
    assert "Window" in plan
    assert_no_python(plan)
    first = physical(records.agg_first(spark, small))
    assert "Window" not in first and "SortAggregate" not in first


def test_records_are_dealt_over_tasks_only_on_request(spark, small):
    assert "Exchange" not in physical(read_ledger_table(spark, small, "bet_ledger"))
    spark.conf.set(SCAN_TASKS, "5")
    try:
        dealt = read_ledger_table(spark, small, "bet_ledger")
        assert "RoundRobinPartitioning(5)" in physical(dealt)
        assert dealt.count() == spark.read.parquet(f"{small}/bet_ledger.parquet").count()
    finally:
        spark.conf.unset(SCAN_TASKS)
