"""Tests comparing sketch estimates with exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from tests import odd_data
from tests.support import collect_list, run_sql
from tillroll.functions import sketches
from tillroll.jobs import totals
from tillroll.operators import estimates
from tillroll.plans import live, star, streams


@pytest.fixture(params=["sample data", "odd rows"])
def folder(request, spark, samples, tmp_path):
    return (
        samples / "sf0.1"
        if request.param == "sample data"
        else odd_data.write(tmp_path)
    )


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def assert_estimates(df, query, data_dir):
    """Assert that ``df`` matches the query for each key: one metric exactly and two counts within tolerance."""
    _, exact_rows = run_sql(query, data_dir)
    expected = {
        key: [metric, approx_count(first_count), approx_count(second_count)]
        for key, metric, first_count, second_count in exact_rows
    }
    assert {key: metrics for key, *metrics in collect_list(df)} == expected


def test_approx_orders_and_customers_by_country(spark, folder):
    assert_estimates(
        star.approx_country_kpis(spark, str(folder)),
        star.EXACT_COUNTRY_KPIS_SQL,
        folder,
    )


def test_streaming_approx_customers_and_invoices(spark, folder):
    assert_estimates(
        streams.stream_approx_customers(spark, str(folder)),
        streams.EXACT_COUNTRY_COUNTS_SQL,
        folder,
    )


def test_approx_monthly_and_cumulative_customers(spark, folder):
    assert_estimates(
        live.approx_running_customers(spark, str(folder)),
        live.EXACT_RUNNING_CUSTOMERS_SQL,
        folder,
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    amounts_by_country = dict(run_sql(live.SORTED_ORDER_VALUES_SQL, folder)[1])
    for country, order_count, mean, *quantiles in collect_list(
        live.approx_order_value_quantiles(spark, str(folder))
    ):
        amounts = amounts_by_country.pop(country)
        assert (order_count, mean) == (
            len(amounts),
            pytest.approx(sum(amounts) / order_count),
        )
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.005 * order_count + 1
            assert (
                amount in amounts
                and min_rank - tolerance
                <= probability * order_count
                <= max_rank + tolerance
            )
    assert not amounts_by_country


def test_monthly_sketches_update_incrementally(spark, home):
    months_table = totals.customer_months(home)
    for start_id, day in (
        (0, "2024-01-05"),
        (50_000, "2024-01-25"),
        (100_000, "2024-02-01"),
    ):
        invoices_df = spark.range(start_id, start_id + 100_000).selectExpr(
            "id AS customer_id", f"DATE '{day}' last_order_date"
        )
        months_table.append(estimates.month_summaries(invoices_df))
    assert collect_list(estimates.running_customers(months_table.read())) == [
        ("2024-01", 200_000, approx_count(150_000), approx_count(150_000)),
        ("2024-02", 100_000, approx_count(100_000), approx_count(200_000)),
    ]
    assert (
        max(map(len, collect_list(months_table.read(), "customers")))
        <= 2**sketches.REGISTER_BITS + 64
    )
