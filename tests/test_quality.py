"""Tests for the data quality rule engine, report, quality gate, run log and control table."""

import json
import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from tests import odd_data
from tests.support import (
    collect_multiset,
    bronze,
    event,
    make_df,
    make_line,
    lines,
    collect_list,
    result,
)
from tillroll import schemas
from tillroll.jobs import quality_checks
from tillroll.jobs.home import Home
from tillroll.operators import cleaning, quality
from tillroll.operators.quality import Rule
from tillroll.plans.quality import quality_rules_from_table
from tillroll.sources.datasets import load

PRICE_RULE = "min_value::unit_price::accuracy"
COUNTRY_RULE = "in_set::country::validity"


@pytest.fixture
def things(spark):
    rows = [
        (1, 1.0, "ab"),
        (2, 5.0, "it's \\"),
        (3, float("nan"), "😀é"),
        (4, None, None),
        (5, 5.0, None),
    ]
    return make_df(spark, "id int, `net.size` double, name string", rows)


def make_numbered_rules(*specs):
    return [
        Rule(check, column, "any", params=params, number=rule_no)
        for rule_no, (check, column, params) in enumerate(specs)
    ]


def test_each_check_counts_and_returns_failing_rows(things):
    cases = [
        (("not_null", "net.size", {}), [4]),
        (("min_value", "net.size", {"min_value": 5}), [1, 4]),
        (("max_value", "net.size", {"max_value": 5}), [3, 4]),
        (("between", "id", {"min_value": 2, "max_value": 4.5}), [1, 5]),
        (("in_set", "name", {"allowed": ["AB", "it's \\", None]}), [1, 3, 4, 5]),
        (("in_set", "name", {"allowed": []}), [1, 2, 3, 4, 5]),
        (("regex", "name", {"regex_text": "b|'"}), [3, 4, 5]),
        (("length", "name", {"exact_length": 2}), [2, 4, 5]),
        (("unique", "name", {}), [4, 5]),
        (("unique", "net.size", {}), [2, 5]),
    ]
    rules = make_numbered_rules(*(spec for spec, _ in cases))
    scores = collect_list(
        quality.evaluate(things, rules).orderBy("rule_no"),
        "total",
        "rows_failed",
        "passed_percent",
    )
    assert scores == [
        (5, len(failing_ids), 100 - 20 * len(failing_ids)) for _, failing_ids in cases
    ]
    failures = collect_multiset(quality.failing_rows(things, rules), "rule_no", "id")
    assert failures == collect_multiset(
        (rule_no, row_id)
        for rule_no, (_, failing_ids) in enumerate(cases)
        for row_id in failing_ids
    )


def test_invalid_rules_are_rejected_or_flagged(things):
    rules = make_numbered_rules(
        ("not_null", "NAME", {}),
        ("Not_Null", "name", {}),
        ("between", "id", {"min_value": 1}),
        ("min_value", "id", {"min_value": float("nan")}),
        ("min_value", "name", {"min_value": 1}),
        ("length", "id", {"exact_length": 1}),
        ("regex", "name", {"regex_text": "("}),
    )
    for rule in rules:
        with pytest.raises(ValueError, match=rule.id):
            quality.evaluate(things, [rule])
    flagged = quality.evaluate(things, rules, keep_unusable=True)
    assert collect_multiset(flagged, "total", "rows_failed", "passed_percent") == {
        (5, None, None): len(rules)
    }


def count_expected_failures(rule, rows):
    """Return the number of rows that fail a configured rule, or None if the rule cannot be applied."""
    if rule.column_name not in rows[0]:
        return None
    values = [row[rule.column_name] for row in rows]
    params = rule.params
    if rule.check_name == "unique":
        return sum(count for count in Counter(values).values() if count > 1)
    if rule.check_name == "in_set" and not any(
        isinstance(value, str) for value in values
    ):
        return None
    predicates = {
        "not_null": lambda value: True,
        "min_value": lambda value: value >= params.min_value,
        "max_value": lambda value: value <= params.max_value,
        "between": lambda value: params.min_value <= value <= params.max_value,
        "in_set": lambda value: value in params.allowed,
        "regex": lambda value: re.search(params.regex_text, value),
        "length": lambda value: len(value) - params.exact_length == 0,
    }
    try:
        return sum(
            value is None or not predicates[rule.check_name](value) for value in values
        )
    except (KeyError, TypeError, AttributeError):
        return None


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_configured_rules_match_reference_implementation(
    spark, samples, tmp_path, data
):
    folder = str(samples / "sf0.01" if data == "sample" else odd_data.write(tmp_path))
    rows, rules = (
        load(spark, folder, name).collect()
        for name in ("stored_lines", "quality_rules")
    )
    expected = {rule.rule_no: count_expected_failures(rule, rows) for rule in rules}
    scores = collect_multiset(
        quality_rules_from_table(spark, folder),
        "rule_no",
        "usable",
        "total",
        "rows_failed",
    )
    assert scores == collect_multiset(
        (rule_no, failed is not None, len(rows), failed)
        for rule_no, failed in expected.items()
    )


def test_quality_gate_raises_only_in_strict_mode_after_writing_report(spark, home):
    low_price_df = lines(spark, make_line("1"), make_line("2", unit_price=0.004))
    quality_checks.run(home, low_price_df)
    with pytest.raises(quality_checks.GateClosed, match=PRICE_RULE):
        quality_checks.run(home, low_price_df, strict=True)

    reports = [
        json.loads(file.read_text())
        for file in Path(home.quality_reports).glob("*/*.json")
    ]
    assert [
        (report["row_count"], report["critical_failures"]) for report in reports
    ] == [(2, [PRICE_RULE])] * 2
    assert len(reports[0]["rules"]) == 9
    assert reports[0]["by_dimension"]["accuracy"] == {"rules": 2, "rows_failed": 1}


def test_non_critical_rules_do_not_fail_quality_gate(spark, home):
    report = quality_checks.run(
        home, lines(spark, make_line(country="Atlantis", customer_id=None)), strict=True
    )
    assert collect_list(
        report, "critical_violations", "by_dimension.validity.rows_failed"
    ) == [(0, 1)]


def test_batch_is_logged_once_and_partitioned_by_display_timezone_date(spark, home):
    df = cleaning.batch_rows(
        bronze(spark, event(), event(), event(unitprice="-1"), event(batch_id=2))
    )
    quality_checks.score_batches(home, df.filter("batch_id = 1"), offset_minutes=-600)
    quality_checks.score_batches(home, df, offset_minutes=-600)

    run_log = home.quality_runs.read().filter(f"rule_id = '{PRICE_RULE}'")
    assert collect_multiset(
        run_log, "batch_id", "total", "rows_failed"
    ) == collect_multiset([(1, 2, 1), (2, 1, 0)])
    generated_at = datetime.fromisoformat(f"{run_log.first().generated_ts}-10:00")
    assert (
        timedelta() <= datetime.now(timezone.utc) - generated_at < timedelta(minutes=10)
    )
    assert list(
        Path(home.quality_runs.path).rglob(f"quality_date={generated_at.date()}")
    )


def test_control_table_accumulates_batches_and_retracts_superseded_results(spark, home):
    result_batches = [
        [
            result(1, PRICE_RULE, 100, 50, "2024-06-01 10:00:00"),
            result(2, PRICE_RULE, 300, 0),
        ],
        [
            result(1, PRICE_RULE, 100, 4, "2024-06-01 12:00:00"),
            result(2, COUNTRY_RULE, 300, 15),
        ],
        [
            result(1, PRICE_RULE, 100, 99, "2024-06-01 11:00:00"),
            result(2, COUNTRY_RULE, 300, 15),
        ],
    ]
    for results in result_batches:
        quality_checks.import_results(
            Home(spark, home.path), make_df(spark, schemas.QUALITY_RUN, results)
        )
    control = collect_multiset(
        quality_checks.control(home),
        "rule_id",
        "batches",
        "total",
        "passed_percent",
        "last_batch_id",
    )
    assert control == collect_multiset(
        [(PRICE_RULE, 2, 400, 99.0, 2), (COUNTRY_RULE, 1, 300, 95.0, 2)]
    )
