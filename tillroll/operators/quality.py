"""Data quality rule engine for any table. Rules are declarative: each names a check, which is a column expression."""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from tillroll import schemas
from tillroll.functions import money
from tillroll.operators.matching import KeyHashFilter

MAX_RULES = 10_000


@dataclass(frozen=True)
class Rule:
    """A check on one column, assigned to a data quality dimension. Violating a critical rule can fail a job."""

    check: str
    column: str
    dimension: str
    critical: bool = False
    params: Mapping[str, Any] = field(default_factory=dict)
    number: int | None = None

    @property
    def id(self) -> str:
        return f"{self.check}::{self.column}::{self.dimension}"


@dataclass(frozen=True)
class Check:
    """A check's required column type, required parameters and row-level predicate.

    ``test`` takes the column name and the parameters; a null result counts as a failure. It is None for the
    uniqueness check, which compares rows with each other.
    """

    column_type: type[DataType]
    params: tuple[str, ...]
    test: Callable[..., Column] | None


def _is_in(column: str, allowed: Sequence[str | None]) -> Column:
    """Build a single SQL IN expression for any number of values. Values are hex-encoded to avoid escaping."""
    values_sql = ", ".join(
        f"string(X'{value.encode().hex()}')" for value in allowed if value is not None
    )
    return expr(f"{column} IN ({values_sql})" if values_sql else "false")


CHECKS = {
    "not_null": Check(DataType, (), isnotnull),
    "min_value": Check(
        NumericType, ("min_value",), lambda column, min_value: col(column) >= min_value
    ),
    "max_value": Check(
        NumericType, ("max_value",), lambda column, max_value: col(column) <= max_value
    ),
    "between": Check(
        NumericType,
        ("min_value", "max_value"),
        lambda column, *bounds: col(column).between(*bounds),
    ),
    "in_set": Check(StringType, ("allowed",), _is_in),
    "regex": Check(
        StringType, ("regex_text",), lambda column, pattern: col(column).rlike(pattern)
    ),
    "length": Check(
        StringType, ("exact_length",), lambda column, length: F.length(column) == length
    ),
    "unique": Check(DataType, (), None),
}


def load_rules(config_table: DataFrame, max_rules: int = MAX_RULES) -> list[Rule]:
    """Load rules from a configuration table. They all compile into one plan, so exceeding ``max_rules`` is an error."""
    rows = config_table.take(max_rules + 1)
    if len(rows) > max_rules:
        raise ValueError(
            f"more than {max_rules} rules; split them into several runs or raise the limit"
        )
    return [
        Rule(
            row.check_name,
            row.column_name,
            row.dimension,
            critical=bool(row.critical),
            params=row.params.asDict() if row.params else {},
            number=row.rule_no,
        )
        for row in rows
    ]


def get_rule_error(rule: Rule, df: DataFrame) -> str | None:
    """Return the reason a rule cannot be applied to ``df``, or None if the rule is valid."""
    check = CHECKS.get(rule.check)
    if check is None:
        return f"unknown check {rule.check}"
    if rule.column not in df.columns:
        return f"unknown column {rule.column}"
    column_type = df.schema[rule.column].dataType
    if not isinstance(column_type, check.column_type):
        return f"{rule.check} does not apply to a column of type {column_type.simpleString()}"
    for name in check.params:
        value = rule.params.get(name)
        if value is None:
            return f"{name} is missing"
        if isinstance(value, float) and math.isnan(value):
            return f"{name} is not a number"
        if name == "regex_text" and not _is_valid_regex(df.sparkSession, value):
            return f"{name} is not a regular expression"
    return None


def _is_valid_regex(spark: SparkSession, pattern: str) -> bool:
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True


def _validate_rules(rules: Sequence[Rule], df: DataFrame) -> None:
    errors = [
        f"{rule.id}: {error}" for rule in rules if (error := get_rule_error(rule, df))
    ]
    if errors:
        raise ValueError("; ".join(errors))


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _pass_condition(rule: Rule) -> Column:
    check = CHECKS[rule.check]
    return check.test(
        _quote_identifier(rule.column), *(rule.params[name] for name in check.params)
    )


def _described(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Replace ``rule_index`` with that rule's metadata columns."""
    columns = ["rule_no", *schemas.names(schemas.RULE)]
    rule_metadata = [
        dict(
            zip(
                columns,
                (
                    rule.number,
                    rule.id,
                    rule.check,
                    rule.column,
                    rule.dimension,
                    rule.critical,
                ),
            )
        )
        for rule in rules
    ]
    rule_lookup = from_json(
        lit(json.dumps(rule_metadata)), f"array<struct<rule_no bigint, {schemas.RULE}>>"
    )
    return (
        df.withColumn("rule", rule_lookup[col("rule_index")])
        .select("rule.*", "*")
        .drop("rule", "rule_index")
    )


def evaluate(
    df: DataFrame,
    rules: Sequence[Rule],
    per: Sequence[str] = (),
    keep_unusable: bool = False,
    repeats: Callable[[str], KeyHashFilter] | None = None,
) -> DataFrame:
    """Evaluate rules against ``df``, returning one result per rule, optionally grouped by the ``per`` columns.

    Each uniqueness rule needs one scan to count its column's values. All row-level checks share the first of those
    scans, or run in a single scan without shuffling rows if there is none. An invalid rule raises an error, or with
    ``keep_unusable`` produces a result with null counts. ``repeats`` maps a column to a filter for its possible
    duplicates, so only those values are counted.
    """
    if not keep_unusable:
        _validate_rules(rules, df)
    conditions, unique_checks = {}, []
    for index, rule in enumerate(rules):
        if keep_unusable and get_rule_error(rule, df):
            conditions[index] = None
        elif CHECKS[rule.check].test:
            conditions[index] = _pass_condition(rule)
        else:
            unique_checks.append((index, _quote_identifier(rule.column)))
    first_check, *remaining_checks = unique_checks or [None]
    results = [_count_passed(df, per, conditions, first_check, repeats)]
    results += [
        _count_passed(df, per, {}, unique_check, repeats)
        for unique_check in remaining_checks
    ]
    return _described(reduce(DataFrame.union, results), rules).select(
        "*",
        expr("total - rows_passed AS rows_failed"),
        when(isnotnull("rows_passed"), money.percent("rows_passed", "total")).alias(
            "passed_percent"
        ),
    )


def _count_passed(
    df: DataFrame,
    per: Sequence[str],
    conditions: Mapping[int, Column | None],
    unique_check: tuple[int, str] | None,
    repeats: Callable[[str], KeyHashFilter] | None,
) -> DataFrame:
    """Count passing rows by rule index in one scan, for row-level conditions and at most one uniqueness check."""
    counts = [count("*").alias("total")]
    counts += [
        count_if(condition).alias(f"passed_{index}")
        for index, condition in conditions.items()
        if condition is not None
    ]
    passed_sql = {
        index: "NULL" if condition is None else f"coalesce(sum(passed_{index}), 0)"
        for index, condition in conditions.items()
    }
    group_columns = []
    if unique_check:
        index, column = unique_check
        group_columns.append(col(column).alias("checked_value"))
        passed_sql[index] = "count_if(total = 1)"
        if repeats:
            duplicate_filter = repeats(column)
            unique_rows = duplicate_filter.others(df).withColumn("is_lone", lit(True))
            df = unique_rows.unionByName(
                duplicate_filter.among(df).withColumn("is_lone", lit(False))
            )
            group_columns = [
                col("is_lone"),
                when(~col("is_lone"), col(column)).alias("checked_value"),
            ]
            passed_sql[index] = (
                "coalesce(sum(total) FILTER (WHERE is_lone OR total = 1), 0)"
            )
    entries_sql = ", ".join(
        f"{index}, {count_sql}" for index, count_sql in passed_sql.items()
    )
    passed_by_rule = expr(f"map({entries_sql})").cast("map<int, bigint>")
    return (
        df.groupBy(*per, *group_columns)
        .agg(*counts)
        .groupBy(*per)
        .agg(expr("coalesce(sum(total), 0) AS checked"), passed_by_rule.alias("passed"))
        .selectExpr(
            *per, "checked AS total", "explode(passed) AS (rule_index, rows_passed)"
        )
    )


def failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once for every rule it fails, with that rule's metadata."""
    _validate_rules(rules, df)
    annotated, failures = df, []
    for index, rule in enumerate(rules):
        if CHECKS[rule.check].test:
            is_valid = _pass_condition(rule)
        else:
            value_column = f"repeated_value_{index}"
            count_column = f"copies_{index}"
            duplicates = (
                df.groupBy(_quote_identifier(rule.column))
                .count()
                .filter("count > 1")
                .toDF(value_column, count_column)
            )
            annotated = annotated.join(
                duplicates,
                expr(f"{_quote_identifier(rule.column)} <=> {value_column}"),
                "left",
            )
            is_valid = isnull(count_column)
        failures.append(when(is_valid, None).otherwise(index))
    rule_index = explode(array(*failures).cast("array<int>")).alias("rule_index")
    exploded = annotated.select(*map(_quote_identifier, df.columns), rule_index)
    return _described(exploded.filter("rule_index IS NOT NULL"), rules)


def critical_totals() -> list[Column]:
    """Return aggregates over rule results: the critical violation count and the sorted ids of failed critical rules."""
    critical_filter = "FILTER (WHERE critical AND rows_failed > 0)"
    return [
        expr(f"coalesce(sum(rows_failed) {critical_filter}, 0) AS critical_violations"),
        expr(
            f"sort_array(collect_list(rule_id) {critical_filter}) AS critical_failures"
        ),
    ]


def by_dimension(results: DataFrame) -> DataFrame:
    """Count rules and failures per dimension, given one result per rule. A row that fails two rules counts twice."""
    return results.groupBy("dimension").agg(
        count("*").alias("rules"), F.sum("rows_failed").alias("rows_failed")
    )


SUMMARY_SCHEMA = (
    f"rules array<struct<{schemas.RULE_RESULT}>>, "
    "by_dimension map<string, struct<rules bigint, rows_failed bigint>>, "
    "critical_violations bigint, critical_failures array<string>"
)


def summarize(results: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate one result per rule into a single row with the ``SUMMARY_SCHEMA`` columns and any extra aggregates."""
    fields_sql = ", ".join(schemas.names(schemas.RULE_RESULT))
    dimension_rules_sql = "filter(rules, rule -> rule.dimension = name)"
    totals_sql = (
        f"struct(bigint(size({dimension_rules_sql})) AS rules, "
        f"aggregate({dimension_rules_sql}, 0L, (failed, rule) -> failed + rule.rows_failed) AS rows_failed)"
    )
    dimensions_sql = f"map_from_entries(transform(sort_array(array_distinct(rules.dimension)), name -> (name, {totals_sql})))"
    summary = results.agg(
        *extra_aggregates,
        expr(f"sort_array(collect_list(struct({fields_sql}))) AS rules"),
        *critical_totals(),
    )
    return summary.selectExpr("*", f"{dimensions_sql} AS by_dimension")


def report(results: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Summarize the results for one table or batch, with ``row_count`` as the first column."""
    return summarize(
        results, expr("coalesce(max(total), 0) AS row_count"), *extra_aggregates
    )
