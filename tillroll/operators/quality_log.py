"""Queries over the data quality run log, which stores one result per batch and rule.

A replayed batch may appear in the log more than once. ``counted`` deduplicates the results; the other
functions expect its output.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, substring

from tillroll import schemas
from tillroll.functions import money
from tillroll.operators import changes, quality
from tillroll.operators.fold import keep_latest

RUN_KEY = ("batch_id", "rule_id")
CONTROL_SCHEMA = (
    f"{schemas.RULE_RESULT}, batches bigint, last_batch_id bigint, updated_ts string"
)
STORED_CONTROL_SCHEMA = f"{CONTROL_SCHEMA}, first_batch_id bigint, first_ts string"


def counted(runs: DataFrame) -> DataFrame:
    """Deduplicate the run log, keeping the latest result for each batch and rule."""
    return keep_latest(runs, RUN_KEY, ["generated_ts"])


def with_passed_percent(results: DataFrame) -> DataFrame:
    return results.withColumn("passed_percent", money.percent("rows_passed", "total"))


def with_date(runs: DataFrame) -> DataFrame:
    return runs.withColumn("quality_date", substring("generated_ts", 1, 10))


def latest_batch_results(runs: DataFrame) -> DataFrame:
    """Return the results for the highest batch ID. Also accepts the raw log, as it deduplicates after filtering."""
    return with_passed_percent(
        counted(runs.filter(col("batch_id") == runs.agg(F.max("batch_id")).scalar()))
    )


def control(runs: DataFrame) -> DataFrame:
    """Aggregate each rule's totals across all batches."""
    return control_deltas(runs.withColumn("change_type", lit(changes.INSERT)))


def control_deltas(feed: DataFrame) -> DataFrame:
    """Compute per-rule deltas from the log's change feed. An updated result retracts the previous one."""
    deltas = changes.signed(feed).selectExpr(
        *schemas.names(schemas.RULE),
        *(f"sign * {name} AS {name}" for name in schemas.names(schemas.RULE_COUNTS)),
        "bigint(sign) AS batches",
        "batch_id AS last_batch_id",
        "generated_ts AS updated_ts",
        "batch_id AS first_batch_id",
        "generated_ts AS first_ts",
    )
    return fold_control(deltas)


def fold_control(deltas: DataFrame) -> DataFrame:
    """Aggregate deltas per rule, with metadata from its first batch and a pass rate recomputed from summed counts."""
    metadata = (
        "struct(check_name, column_name, dimension, critical, first_batch_id, first_ts)"
    )
    sum_columns = (*schemas.names(schemas.RULE_COUNTS), "batches")
    aggregated = deltas.groupBy("rule_id").agg(
        expr(f"max_by({metadata}, struct(-1 - first_batch_id, first_ts)) AS first"),
        expr("max(struct(last_batch_id, updated_ts)) AS last"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    flattened = aggregated.selectExpr("rule_id", "first.*", "last.*", *sum_columns)
    return with_passed_percent(flattened).selectExpr(
        *schemas.names(STORED_CONTROL_SCHEMA)
    )


def overall(totals: DataFrame) -> DataFrame:
    """Summarize all quality checks to date in one row, given the output of ``control``."""
    rows_checked = expr("coalesce(max(total), 0) AS rows_checked")
    return quality.summarize(
        totals, rows_checked, expr("coalesce(max(batches), 0) AS batches")
    )


def critical_batches(runs: DataFrame) -> DataFrame:
    """Return the batches that violated a rule marked critical at the time of the run."""
    batches = runs.groupBy("batch_id").agg(
        F.max("total").alias("row_count"), *quality.critical_totals()
    )
    return batches.filter("critical_violations > 0")


def daily_trend(runs: DataFrame) -> DataFrame:
    """Compute each rule's daily and cumulative pass rates. Each window partition has one row per day."""
    daily_totals = (
        with_date(runs)
        .groupBy("quality_date", "rule_id")
        .agg(
            count("*").alias("batches"),
            *(F.sum(name).alias(name) for name in schemas.names(schemas.RULE_COUNTS)),
        )
    )
    window = Window.partitionBy("rule_id").orderBy("quality_date")
    running_totals = daily_totals.withColumns(
        {
            "passed_so_far": F.sum("rows_passed").over(window),
            "total_so_far": F.sum("total").over(window),
        }
    )
    return with_passed_percent(running_totals).select(
        "quality_date",
        "rule_id",
        "batches",
        "total",
        "rows_failed",
        "passed_percent",
        money.percent("passed_so_far", "total_so_far").alias("running_percent"),
    )
