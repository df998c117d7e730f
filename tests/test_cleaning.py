"""Tests for type casting, validation, line key generation and deduplication."""

from datetime import datetime

import pytest

from tests.support import (
    collect_multiset,
    bronze,
    event,
    make_df,
    make_line,
    collect_list,
    sha256,
)
from tillroll.functions import money
from tillroll.operators import cleaning
from tillroll.sources import landing

# Raw strings and their expected parsed values. The malformed values are synthetic.
PARSING_CASES = {
    ("quantity", "quantity"): {
        "6": 6,
        " -6.9\t": -6,
        "+007.": 7,
        "-.5": 0,
        "2147483647.99": 2147483647,
        **dict.fromkeys(
            [
                "2147483648",
                "1e3",
                "0x10",
                "6 6",
                "6.9.1",
                "٦",
                "\xa06",
                ".",
                "-",
                "",
                None,
            ]
        ),
    },
    ("customerid", "customer_id"): {
        "17850.0": 17850,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(["9223372036854775808", "guest", " "]),
    },
    ("unitprice", "unit_price"): {
        " 2.550 ": 2.55,
        ".5": 0.5,
        "-1E2": -100.0,
        **dict.fromkeys(["NaN", "inf", "1e999", "2,55", "2.5d", "0x1p3", "£2", ""]),
    },
    ("invoicedate", "invoice_ts"): {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            [
                "2023-02-29 10:00:00",
                "2024-07-01 24:00:00",
                "2024-07-01 10:00:60",
                "2024-7-1 10:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-07-01T10:00:00",
                "2024-07-01 10:00:00.5",
                "2024-07-01 10:00:00\n",
                "2024-07-01",
            ]
        ),
    },
    ("country", "country"): {
        "  Spain ": "Spain",
        "\tSpain\xa0": "\tSpain\xa0",
        " ": "",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("raw, typed", PARSING_CASES)
def test_cast_events_parses_strictly_without_raising(spark, setting, ansi, raw, typed):
    setting("spark.sql.ansi.enabled", ansi)
    cases = PARSING_CASES[raw, typed]
    typed_df = cleaning.cast_events(
        bronze(spark, *(event(**{raw: text}) for text in cases))
    )
    assert dict(zip(cases, collect_list(typed_df, typed), strict=True)) == cases


def test_amounts_round_to_cents_half_away_from_zero(spark):
    cases = [
        ("6", "2.55"),
        ("1", "1.005"),
        ("-1", "0.125"),
        ("1", "0.004"),
        ("x", "1"),
        ("1", "x"),
    ]
    events_df = bronze(
        spark, *(event(quantity=quantity, unitprice=price) for quantity, price in cases)
    )
    assert collect_list(cleaning.cast_events(events_df), "line_amount") == [
        15.3,
        1.01,
        -0.13,
        0.0,
        None,
        None,
    ]


def test_cancellation_flag_uses_three_valued_logic(spark):
    cases = {
        ("1", "2"): False,
        ("c1", "2"): False,
        (" C1", None): True,
        (None, "-2"): True,
        (None, "2"): None,
    }
    events_df = bronze(
        spark, *(event(invoice, quantity=quantity) for invoice, quantity in cases)
    )
    assert collect_list(cleaning.cast_events(events_df), "is_cancellation") == list(
        cases.values()
    )


def test_accepts_landing_schema_without_customer_name(spark):
    events_df = landing.to_landing_schema(bronze(spark, event())).drop("CustomerName")
    assert cleaning.sales_lines(events_df).first().asDict() == make_line(
        customer_name=None, batch_id=1
    )


def test_line_key_is_hash_of_typed_key_columns(spark):
    events_df = bronze(
        spark,
        event(" 1", quantity="2.0", unitprice="3"),
        event(unitprice="10000000"),
        event(unitprice="0.0005"),
        event(None, quantity="x", invoicedate="x"),
    )
    hash_inputs = [
        *(
            f"1||MUG||2||{price}||2024-07-01 12:00:00"
            for price in ("3.0", "1.0E7", "5.0E-4")
        ),
        "MUG||2.5||",
    ]
    assert collect_list(
        cleaning.keyed(cleaning.cast_events(events_df)), "line_key"
    ) == list(map(sha256, hash_inputs))


def test_deduplication_keeps_latest_record_including_nulls(spark):
    events_df = bronze(
        spark,
        event(batch_id=2, source_file="b", line_no=2, country=None),
        event(batch_id=2, source_file="b", line_no=1, description="earlier line"),
        event(batch_id=2, source_file="a", line_no=9, description="earlier file"),
        event(batch_id=1, source_file="z", line_no=9, description="earlier batch"),
    )
    assert [row.asDict() for row in cleaning.sales_lines(events_df).collect()] == [
        make_line(country=None, batch_id=2)
    ]


def test_every_input_row_is_either_valid_or_rejected(spark):
    invalid_event = event(None, None, quantity="0", unitprice="-1", invoicedate="soon")
    events_df = bronze(
        spark,
        event(),
        event("", " "),
        event(unitprice="0"),
        invalid_event,
        invalid_event,
    )
    all_reasons = "invoice_no,stock_code,invoice_ts,unit_price,quantity"
    rejected = collect_list(
        cleaning.get_rejected_events(events_df), "line_no", "reasons"
    )
    assert rejected == [(3, "unit_price"), (4, all_reasons), (5, all_reasons)]
    assert collect_multiset(
        cleaning.filter_valid(cleaning.cast_events(events_df)), "line_no"
    ) == collect_multiset([1, 2])


def test_money_total_avoids_floating_point_drift(spark):
    amounts_df = spark.range(100_001, numPartitions=1).selectExpr(
        "IF(id = 0, 1e12, 0.01D) AS amount"
    )
    assert collect_list(amounts_df.agg(money.total("amount"))) == [1e12 + 1000]


def test_percent_rounds_half_up_and_is_100_for_zero_total(spark):
    counts_df = make_df(
        spark, "part bigint, whole bigint", [(799, 800), (201, 20_000), (2, 3), (0, 0)]
    )
    assert collect_list(counts_df.select(money.percent("part", "whole"))) == [
        99.88,
        1.01,
        66.67,
        100.0,
    ]
