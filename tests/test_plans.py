"""Tests that compare each built-in query with an exactly specifiable result against reference SQL run in DuckDB."""

from collections.abc import Callable
from typing import NamedTuple

import pytest

from tests import odd_data
from tests.support import assert_matches_sql, collect_list
from tillroll.plans import (
    customers,
    live,
    maintenance,
    star,
    streams,
)

SORTED_QUERIES = {
    star.kpi_cltv,
    star.kpi_country,
    star.kpi_top_products,
    star.monthly_revenue,
    live.live_country,
    live.live_customers,
    live.live_products,
}


class QueryCase(NamedTuple):
    query: Callable
    data: str
    options: dict = {}
    zone: str = "UTC"

    def __str__(self):
        return " ".join(
            [
                self.query.__name__,
                self.data,
                *(f"{name}={value}" for name, value in self.options.items()),
            ]
        )


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return odd_data.write(tmp_path_factory.mktemp("odd"))


def test_streamed_product_totals(spark, samples, odd_folder):
    for folder in (samples / "sf0.01", odd_folder):
        products = streams.stream_gold_product(spark, str(folder))
        assert_matches_sql(
            products.drop("description"), streams.PRODUCT_SUMS_SQL, folder
        )
    assert collect_list(products.filter("stock_code = 'mug'"), "description") == [
        odd_data.SPECIAL_CHARS_TEXT
    ]


def test_dashboard_from_landed_files(spark, odd_folder):
    entries = streams.stream_landing_dashboard(spark, str(odd_folder))
    sales = entries.filter("section IN ('overview', 'top_products')").orderBy("section")
    assert collect_list(sales, "label", "amount", "tally") == [
        (None, 5.0, 1),
        ("MUG", 5.0, 1),
    ]
    assert entries.filter("section = 'current'").count() == 9


def test_compaction_preserves_data_and_reduces_file_count(spark, samples, odd_folder):
    for folder in (samples / "sf0.01", odd_folder):
        report = maintenance.table_compaction_job(spark, str(folder))
        assert_matches_sql(
            report.drop("files_before", "files_after"),
            maintenance.COMPACTED_TABLES_SQL,
            folder,
        )
        assert all(
            after < before
            for before, after in collect_list(report, "files_before", "files_after")
        )
