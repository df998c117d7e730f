"""Queries over a quality run log that contains duplicate entries for replayed batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tillroll.jobs import quality_checks
from tillroll.jobs.home import Home
from tillroll.operators import quality, quality_log
from tillroll.plans import shared_sql as sql
from tillroll.sources.datasets import load
from tillroll.streaming import replay


def _load_deduplicated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_log.counted(load(spark, data_dir, "quality_runs"))


def _with_failures_as_text(df: DataFrame) -> DataFrame:
    return df.withColumn("critical_failures", array_join("critical_failures", ","))


RULE_TOTALS_SQL = f"""
    WITH {sql.DEDUPLICATED_RUNS_CTE}
    SELECT rule_id, arg_min(check_name, batch_id) AS check_name, arg_min(column_name, batch_id) AS column_name,
        arg_min(dimension, batch_id) AS dimension, arg_min(critical, batch_id) AS critical,
        sum(total)::BIGINT AS total, sum(rows_passed)::BIGINT AS rows_passed, sum(rows_failed)::BIGINT AS rows_failed,
        {sql.percent("sum(rows_passed)", "sum(total)")} AS passed_percent,
        count(*) AS batches, max(batch_id) AS last_batch_id, arg_max(generated_ts, batch_id) AS updated_ts
    FROM counted GROUP BY rule_id
"""


def quality_control_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the control table from the earlier batches of the log, add the newest one, and return it."""
    home = Home.scratch(spark)
    runs_df = load(spark, data_dir, "quality_runs")
    for batch_filter in replay.build_batch_filters(runs_df, "batch_id", fresh=1):
        quality_checks.import_results(home, runs_df.filter(batch_filter))
    return quality_checks.control(home)


LATEST_RESULTS_SQL = f"""
    WITH {sql.DEDUPLICATED_RUNS_CTE}
    SELECT *, {sql.percent("rows_passed", "total")} AS passed_percent
    FROM counted WHERE batch_id = (SELECT max(batch_id) FROM quality_runs)
"""


def quality_current_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's result for the highest batch ID, keeping the latest result if the batch was replayed."""
    return quality_log.latest_batch_results(load(spark, data_dir, "quality_runs"))


DIMENSION_FAILURES_SQL = f"""
    SELECT scope, dimension, count(*) AS rules, sum(rows_failed)::BIGINT AS rows_failed
    FROM (
        SELECT 'current' AS scope, dimension, rows_failed FROM ({LATEST_RESULTS_SQL})
        UNION ALL SELECT 'overall', dimension, rows_failed FROM ({RULE_TOTALS_SQL})
    )
    GROUP BY scope, dimension
"""


def quality_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts by quality dimension for the latest batch and across all batches."""
    current_df = quality.by_dimension(quality_current_batch(spark, data_dir))
    overall_df = quality.by_dimension(
        quality_log.control(_load_deduplicated_runs(spark, data_dir))
    )
    return current_df.selectExpr("'current' AS scope", "*").union(
        overall_df.selectExpr("'overall'", "*")
    )


OVERALL_QUALITY_SQL = f"""
    SELECT coalesce(max(total), 0) AS rows_checked, coalesce(max(batches), 0) AS batches,
        coalesce(sum(rows_failed) FILTER (critical), 0)::BIGINT AS critical_violations,
        coalesce(string_agg(rule_id, ',' ORDER BY rule_id) FILTER (critical AND rows_failed > 0), '')
            AS critical_failures
    FROM ({RULE_TOTALS_SQL})
"""


def quality_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of all runs: rows checked, batch count and critical rule violations."""
    summary_df = quality_log.overall(
        quality_log.control(_load_deduplicated_runs(spark, data_dir))
    )
    return _with_failures_as_text(summary_df.drop("rules", "by_dimension"))


CRITICAL_BATCHES_SQL = f"""
    WITH {sql.DEDUPLICATED_RUNS_CTE}
    SELECT batch_id, max(row_count) AS row_count, sum(rows_failed)::BIGINT AS critical_violations,
        string_agg(rule_id, ',' ORDER BY rule_id) AS critical_failures
    FROM (SELECT *, max(total) OVER (PARTITION BY batch_id) AS row_count FROM counted)
    WHERE critical AND rows_failed > 0 GROUP BY batch_id
"""


def quality_critical_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches a strict quality gate would have blocked, with the critical rules each one failed."""
    return _with_failures_as_text(
        quality_log.critical_batches(_load_deduplicated_runs(spark, data_dir))
    )


DAILY_PASS_RATES_SQL = f"""
    WITH {sql.DEDUPLICATED_RUNS_CTE},
    days AS (
        SELECT generated_ts[:10] AS quality_date, rule_id, count(*) AS batches, sum(total)::BIGINT AS total,
            sum(rows_passed) AS passed, sum(rows_failed)::BIGINT AS rows_failed
        FROM counted GROUP BY 1, 2
    )
    SELECT quality_date, rule_id, batches, total, rows_failed, {sql.percent("passed", "total")} AS passed_percent,
        {sql.percent("sum(passed) OVER so_far", "sum(total) OVER so_far")} AS running_percent
    FROM days WINDOW so_far AS (PARTITION BY rule_id ORDER BY quality_date)
"""


def quality_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's daily and cumulative pass rates to highlight days when quality dropped."""
    return quality_log.daily_trend(_load_deduplicated_runs(spark, data_dir))
