"""Queries that evaluate tables against data quality rules."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tillroll import schemas
from tillroll.jobs import quality_checks
from tillroll.jobs.home import Home
from tillroll.operators import cleaning, quality
from tillroll.plans import shared_sql as sql
from tillroll.rules import KNOWN_COUNTRIES, LINE_RULES, WEB_EVENT_RULES
from tillroll.sources.datasets import load

_RESULT_COLUMNS = schemas.names(schemas.RULE_RESULT)

# Each entry is (rule ID, critical flag, SQL predicate that a passing row satisfies).
_LINE_TESTS = [
    ("not_null::invoice_no::completeness", True, "invoice_no IS NOT NULL"),
    ("not_null::stock_code::completeness", True, "stock_code IS NOT NULL"),
    ("not_null::invoice_ts::completeness", False, "invoice_ts IS NOT NULL"),
    ("not_null::customer_id::completeness", False, "customer_id IS NOT NULL"),
    ("min_value::unit_price::accuracy", True, "unit_price >= 0.01"),
    ("between::quantity::accuracy", False, "quantity BETWEEN -10000 AND 10000"),
    ("in_set::country::validity", False, f"country IN {KNOWN_COUNTRIES}"),
    ("length::line_key::validity", False, "length(line_key) = 64"),
    ("unique::line_key::uniqueness", False, "copies = 1"),
]
_EVENT_TESTS = [
    ("not_null::user_id::completeness", True, "user_id IS NOT NULL"),
    ("not_null::ts::completeness", True, "ts IS NOT NULL"),
    ("min_value::value::accuracy", False, "value >= 0.01"),
    ("max_value::value::accuracy", False, "value <= 200"),
    (
        "in_set::event_type::validity",
        False,
        "event_type IN ('view', 'click', 'purchase', 'signup')",
    ),
    ("regex::props::validity", False, "regexp_matches(props, '[0-9][0-9]')"),
    ("unique::event_id::uniqueness", True, "copies = 1"),
]
_LINES_WITH_KEY_COUNTS_SQL = (
    "(SELECT *, count(*) OVER (PARTITION BY line_key) AS copies FROM stored_lines)"
)


def _scores_sql(
    relation: str, rules: list[tuple[str, bool, str]], per: str = ""
) -> str:
    return " UNION ALL ".join(
        f"""SELECT {per} '{rule_id}' AS rule_id, split_part(rule_id, '::', 1) AS check_name,
            split_part(rule_id, '::', 2) AS column_name, split_part(rule_id, '::', 3) AS dimension,
            {critical} AS critical, total, rows_passed, total - rows_passed AS rows_failed,
            {sql.percent("rows_passed", "total")} AS passed_percent
        FROM (SELECT {per} count(*) AS total, count(*) FILTER ({predicate}) AS rows_passed FROM {relation} GROUP BY ALL)"""
        for rule_id, critical, predicate in rules
    )


LINE_SCORES_SQL = _scores_sql(_LINES_WITH_KEY_COUNTS_SQL, _LINE_TESTS)


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the silver table against the standard rules, save the JSON report and return the per-rule results."""
    report_df = quality_checks.run(
        Home.scratch(spark), load(spark, data_dir, "stored_lines")
    )
    return report_df.select(inline("rules"))


GATE_OUTCOMES_SQL = f"""
    SELECT strict, row_count, critical_violations, critical_failures, strict AND critical_failures <> '' AS blocked
    FROM (
        SELECT unnest([false, true]) AS strict, max(total) AS row_count,
            sum(rows_failed)::BIGINT AS critical_violations,
            coalesce(string_agg(rule_id, ',' ORDER BY rule_id) FILTER (rows_failed > 0), '') AS critical_failures
        FROM ({LINE_SCORES_SQL}) WHERE critical
    )
"""


def quality_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the critical rules and return the quality gate outcome in non-strict and strict modes."""
    critical_rules = [rule for rule in LINE_RULES if rule.critical]
    report_df = quality_checks.run(
        Home.scratch(spark), load(spark, data_dir, "stored_lines"), critical_rules
    )

    def evaluate_gate(strict: bool) -> DataFrame:
        blocked = False
        try:
            quality_checks.enforce_quality_gate(report_df, strict)
        except quality_checks.GateClosed:
            blocked = True
        failures_expr = "array_join(critical_failures, ',') AS critical_failures"
        return report_df.selectExpr(
            f"{strict} AS strict",
            "row_count",
            "critical_violations",
            failures_expr,
            f"{blocked} AS blocked",
        )

    return reduce(DataFrame.union, map(evaluate_gate, (False, True)))


BATCH_SCORES_SQL = f"""
    WITH {sql.LANDED_CTES},
    kept AS (
        SELECT * FROM typed
        QUALIFY row_number() OVER (PARTITION BY batch_id, {sql.IDENTITY} ORDER BY {sql.LATEST_FIRST}) = 1
    ),
    scored AS (SELECT *, count(*) OVER (PARTITION BY batch_id, line_key) AS copies FROM kept)
    {_scores_sql("scored", _LINE_TESTS, per="batch_id,")}
"""


def quality_run_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run quality checks on each bronze batch before invalid rows are dropped, and return the run log."""
    home = Home.scratch(spark)
    events_df = cleaning.prune_details(
        load(spark, data_dir, "landed_events"), {rule.column for rule in LINE_RULES}
    )
    quality_checks.score_batches(home, cleaning.batch_rows(events_df))
    return home.quality_runs.read().select("batch_id", *_RESULT_COLUMNS)


FAILED_LINES_SQL = " UNION ALL ".join(
    f"""SELECT line_key, '{rule_id}' AS rule_id, {critical} AS critical, invoice_no, line_amount
    FROM {_LINES_WITH_KEY_COUNTS_SQL} WHERE ({predicate}) IS NOT TRUE"""
    for rule_id, critical, predicate in _LINE_TESTS
)


def quality_failed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver lines that fail each quality rule."""
    failures_df = quality.failing_rows(
        load(spark, data_dir, "stored_lines"), LINE_RULES
    )
    return failures_df.select(
        "line_key", "rule_id", "critical", "invoice_no", "line_amount"
    )


def quality_rules_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate silver against user-defined rules loaded from a table, flagging rules that cannot be applied."""
    rules = quality.load_rules(load(spark, data_dir, "quality_rules"))
    results_df = quality.evaluate(
        load(spark, data_dir, "stored_lines"), rules, keep_unusable=True
    )
    return results_df.selectExpr(
        "rule_no",
        "rule_id",
        "critical",
        "rows_failed IS NOT NULL AS usable",
        "total",
        "rows_failed",
        "passed_percent",
    )


WEB_EVENT_SCORES_SQL = _scores_sql(
    "(SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM events)",
    _EVENT_TESTS,
)


def quality_events_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the web event log against its own rules using the shared rule engine."""
    return quality.evaluate(load(spark, data_dir, "events"), WEB_EVENT_RULES).select(
        *_RESULT_COLUMNS
    )
