"""Tests for audit and analytics reports against hand-calculated values. Malformed lines are synthetic."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOON,
    make_arrow_table,
    collect_multiset,
    bronze,
    make_change,
    event,
    make_df,
    make_line,
    lines,
    collect_list,
)
from tillroll import schemas
from tillroll.operators import changes, retention, sales, star
from tillroll.plans import streams
from tillroll.sources import datasets

JANUARY = datetime(2024, 1, 31)
MARCH = datetime(2024, 3, 1)


def as_json(row: dict, **extra_fields: object) -> str:
    return json.dumps(
        {field: row[field.lower()] for field in schemas.EVENT_FIELDS} | extra_fields
    )


@pytest.fixture
def fact(spark):
    """Customer 1 buys in January and March, customer 2 buys and cancels in January, and a guest buys in March."""
    rows = [
        make_line("1", "MUG", 4, 10.0, JANUARY, customer_id=1),
        make_line("1", "TEA", -1, 2.0, JANUARY, customer_id=1),
        make_line("2", "MUG", 1, 10.0, JANUARY, customer_id=2),
        make_line("C3", "MUG", -1, 10.0, JANUARY, customer_id=2),
        make_line("4", "MUG", 3, 10.0, MARCH, customer_id=1),
        make_line("5", "JAM", 2, 3.0, MARCH, customer_id=None),
    ]
    return star.fact_sales(lines(spark, *rows))


def test_cohorts(fact):
    assert collect_multiset(retention.cohorts(fact)) == collect_multiset(
        [("2024-01", 0, 2, 2, 38.0, 19.0), ("2024-01", 2, 2, 1, 30.0, 34.0)]
    )


def test_repeat_rate(fact):
    assert collect_multiset(retention.repeat_rate(fact)) == collect_multiset(
        [("2024-01", 2, 2, 0, 0.0), ("2024-03", 1, 1, 1, 1.0)]
    )


def test_cancellation_gap(fact):
    expected = [("2024-01", 50.0, 48.0, 2, 2, 2.0), ("2024-03", 36.0, 36.0, 2, 2, 0.0)]
    assert collect_multiset(sales.cancellation_gap(fact)) == collect_multiset(expected)


def test_return_rates(fact):
    assert sorted(collect_list(sales.return_rates(fact))) == [
        ("JAM", 2, 0, 6.0, 0.0, 6.0, 0.0),
        ("MUG", 8, 1, 80.0, 10.0, 70.0, 0.125),
        ("TEA", 0, 1, 0.0, 2.0, -2.0, None),
    ]


def test_version_history(spark):
    change_types = {
        1: ["insert", "insert", "INSERT"],
        2: ["update_preimage", "update_postimage", "delete"],
    }
    feed = [
        make_change(version, change_type, make_line())
        for version in change_types
        for change_type in change_types[version]
    ]
    assert sorted(
        collect_list(changes.version_history(make_df(spark, schemas.LINE_CHANGE, feed)))
    ) == [
        (1, NOON, "2024-07-01 17:30:00", 2, 0, 0, 1, False),
        (2, NOON, "2024-07-01 17:30:00", 0, 1, 1, 0, True),
    ]


def test_dashboard_from_landed_files(spark, tmp_path):
    file_events = [
        ("a.json", event("1")),
        ("a.json", event("1", "TEA", quantity="1", unitprice="4")),
        ("a.json", event("2", quantity="8", customerid="8")),
        ("b.json", event("2", quantity="8", customerid="8", country="Spain")),
        ("b.json", event("C3", quantity="-1")),
        ("b.json", event("4", unitprice="free")),
        ("c.json.tmp", event("5")),
    ]
    rows = [
        (name, line_no, NOON, as_json(row))
        for line_no, (name, row) in enumerate(file_events, 1)
    ]
    pq.write_table(
        make_arrow_table(datasets.SCHEMAS["landing_json"], rows),
        tmp_path / "landing_json.parquet",
    )
    entries = streams.stream_landing_dashboard(spark, str(tmp_path)).drop(
        "snapshot_version"
    )
    assert sorted(
        collect_list(
            entries.filter("section NOT IN ('current', 'overall') OR tally > 0")
        )
    ) == [
        ("country", 1, "Spain", 20.0, 1),
        ("country", 2, "France", 6.5, 2),
        ("current", 9, "min_value::unit_price::accuracy", 80.0, 1),
        ("customers", 1, "8", 20.0, 1),
        ("customers", 2, "7", 6.5, 2),
        ("overall", 9, "min_value::unit_price::accuracy", 80.0, 1),
        ("overview", 1, None, 29.0, 2),
        ("top_products", 1, "MUG", 22.5, 9),
        ("top_products", 2, "TEA", 4.0, 1),
    ]
