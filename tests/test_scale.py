"""Tests for the query plan properties needed to scale to large and skewed data."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import collect_multiset, event, make_line, get_physical_plan
from tillroll import runtime
from tillroll.operators import accounts, cleaning, gold, retention, sales, star
from tillroll.plans import live
from tillroll.plans import star as star_plans
from tillroll.sources import csv_files

NUM_ROWS = 60_000


@pytest.fixture
def as_if_large(setting):
    """Disable automatic broadcast joins and lower AQE thresholds so a few thousand rows make a skewed partition."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")


def replicate_row(spark, row, **column_exprs):
    """Return NUM_ROWS copies of a row, adding or overriding columns with SQL expressions over each copy's ``id``."""
    constants = {name: lit(value) for name, value in row.items()}
    columns = constants | {name: F.expr(expr) for name, expr in column_exprs.items()}
    return runtime.materialize(
        spark.range(NUM_ROWS, numPartitions=4).withColumns(columns).drop("id"), "test"
    )


def get_final_plan(df, capsys):
    df.collect()
    return get_physical_plan(df, capsys).partition("== Initial Plan ==")[0]


def test_top_n_queries_apply_limit_before_shuffle(spark, samples, capsys):
    plan = get_physical_plan(
        live.top_customers(spark, str(samples / "sf0.001")), capsys
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    plan = get_final_plan(
        star_plans.top_products_by_country(spark, str(samples / "sf0.001")), capsys
    )
    assert (
        re.search(r"WindowGroupLimit .* Partial", plan) and plan.count("FileScan") == 1
    )


@pytest.mark.parametrize(
    "operator",
    [cleaning.sales_lines, cleaning.batch_rows],
)
def test_duplicate_lines_are_aggregated_before_first_shuffle(spark, capsys, operator):
    events = replicate_row(spark, event(source_file="a.json"), line_no="id")
    assert (
        "Aggregate"
        in get_physical_plan(operator(events), capsys).rpartition("Exchange")[2]
    )


@pytest.mark.parametrize(
    "operator",
    [gold.invoice_deltas, star.kpi_cltv, retention.cohorts, retention.repeat_rate],
)
def test_customer_lines_are_aggregated_before_first_shuffle(spark, capsys, operator):
    lines = replicate_row(
        spark, make_line(change_type="insert"), date="DATE '2024-07-01'"
    )
    assert (
        "Aggregate"
        in get_physical_plan(operator(lines), capsys).rpartition("Exchange")[2]
    )


@pytest.mark.parametrize(
    "name", ["dim_customer", "dim_product", "kpi_cltv", "kpi_top_products"]
)
def test_first_stage_uses_hash_aggregate_without_sort(spark, samples, capsys, name):
    plan = get_physical_plan(
        getattr(star_plans, name)(spark, str(samples / "sf0.001")), capsys
    )
    assert (
        "HashAggregate" in plan.rpartition("Exchange")[2]
        and "Sort" not in plan.rpartition("Exchange")[2]
    )


def test_large_csv_export_uses_skew_join(spark, as_if_large, capsys):
    lines = replicate_row(
        spark,
        {"file_name": "a.csv"},
        line_no="id",
        body="IF(id = 0, 'InvoiceNo', string(id))",
    )
    assert "skew=true" in get_final_plan(csv_files.parse_exports(lines), capsys)


def test_large_order_uses_skew_join(spark, as_if_large, capsys):
    lines = replicate_row(spark, make_line(), stock_code="string(id)")
    fact = star.fact_sales(lines)
    report = sales.weekday_revenue(fact, star.dim_customer(lines), star.dim_date(fact))
    assert "skew=true" in get_final_plan(report, capsys)


def test_large_account_group_uses_skew_join(spark, as_if_large, capsys):
    cdc_exprs = {
        "change_type": "IF(id % 2 = 0, 'update_preimage', 'update_postimage')",
        "customer_id": "id % 2 * id",
    }
    feed = replicate_row(spark, {"commit_version": 1}, line_key="id div 2", **cdc_exprs)
    linked = accounts.group_linked_accounts(
        feed, spark.range(10).selectExpr("id AS customer_id", "1D AS amount")
    )
    assert "skew=true" in get_final_plan(linked, capsys)
    assert collect_multiset(linked, "group_id", "group_size", "group_value") == {
        (0, NUM_ROWS // 2 + 1, 6.0): NUM_ROWS // 2 + 1
    }


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = runtime.materialize(spark.range(1), "test")
    assert all(
        runtime.get_shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(
            SimpleNamespace(sparkContext=cluster_context, conf={})
        )
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert runtime.get_shared_folder(configured_session) == "hdfs:///scratch"
