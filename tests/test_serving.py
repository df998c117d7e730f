"""Tests for the serving layer: the star schema, the dashboard snapshot and SQL over the live views."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.odd_data import SPECIAL_CHARS_TEXT
from tests.support import (
    collect_multiset,
    make_df,
    make_line,
    lines,
    collect_list,
    result,
)
from tillroll import schemas
from tillroll.jobs import analyst, serving, star_schema
from tillroll.jobs.home import Home
from tillroll.operators import live, quality_log, star

DAY = date(2024, 7, 1)
PRICE_RULE = "min_value::unit_price::accuracy"


@pytest.fixture
def invoices(spark):
    rows = [
        ("1", "Spain", 7, "Seven", False, DAY, 30.0),
        ("C2", None, 8, None, True, DAY, -5.0),
    ]
    return make_df(
        spark, schemas.INVOICE, [*rows, ("3", "Spain", None, None, False, DAY, 0.01)]
    )


@pytest.fixture
def products(spark):
    return make_df(
        spark,
        schemas.PRODUCT,
        [(f"P{number:02}", None, float(number), 1) for number in range(12)],
    )


@pytest.fixture
def views(invoices, products):
    return live.build_views(invoices, products)


def test_star_schema_is_overwritten_and_exports_round_trip(spark, home):
    star_schema.write_fact(home, lines(spark, make_line("earlier")))
    sales = lines(
        spark,
        make_line("1", "A", 2, 10.0, customer_id=1, description=SPECIAL_CHARS_TEXT),
        make_line("2", "B", 1, 5.0, customer_id=1, country=""),
        make_line("3", "A", 3, 10.0, customer_id=2, country=None),
    )
    assert list(star_schema.run(home, sales).values()) == [2, 2, 1, 3, 2, 3, 2, 1]
    assert collect_list(star_schema.read(home, "kpi_overview")) == [
        (55.0, 3, 18.33, 2, 27.5)
    ]
    assert collect_multiset(
        star_schema.read(home, "kpi_cltv"), "lifetime_value", "orders"
    ) == collect_multiset([(25.0, 2), (30.0, 1)])
    for name in star.TABLE_BUILDERS:
        assert collect_multiset(
            star_schema.read_export(home, name)
        ) == collect_multiset(star_schema.read(home, name))


def test_external_reader_sees_current_rows_after_failed_write(spark, home):
    for sales in (
        lines(spark, make_line("1"), make_line("2")),
        lines(spark, make_line("3")),
    ):
        star_schema.write_fact(home, sales)
    with pytest.raises(Exception, match="lost"):
        star_schema.write_fact(
            home, sales.withColumn("country", expr("string(raise_error('lost'))"))
        )
    version_dirs = Path(home.gold_path("fact_sales")).glob("table_version=*")
    latest_dir = max(
        version_dirs, key=lambda folder: int(folder.name.partition("=")[2])
    )
    assert pq.read_table(latest_dir)["invoice_no"].to_pylist() == ["3"]


def test_payload_and_version_are_none_before_first_snapshot(home):
    assert serving.payload(home) is None
    assert serving.version(home) is None


def test_snapshot_stores_full_payload_in_one_row(spark, home, invoices, products):
    results = [
        result(1, PRICE_RULE, 10, 1, critical=True),
        result(4, PRICE_RULE, 30, 0),
    ]
    runs = make_df(spark, schemas.QUALITY_RUN, results)
    serving.publish_snapshot(
        home, invoices.limit(0), products, runs, quality_log.control(runs)
    )
    assert set(serving.payload(home)["overview"].values()) == {0}
    serving.publish_snapshot(home, invoices, products, runs, quality_log.control(runs))

    reader = Home(spark, home.path)
    payload = serving.payload(reader)
    assert collect_list(reader.snapshot.read(), "snapshot_version") == [4]
    assert serving.version(reader) == payload["version"] == 4
    assert payload["generated_at"].endswith("+05:30")
    assert list(payload["overview"].values()) == [30.01, 2, 15.01, 2, 15.01]
    assert payload["country"][1] == {"country": None, "revenue": -5.0, "orders": 1}
    assert list(payload["customers"][0].values()) == [7, "Seven", 30.0, 1, "2024-07-01"]
    assert [product["revenue"] for product in payload["top_products"]] == list(
        range(11, 1, -1)
    )
    current, overall = (
        payload["data_quality"][scope] for scope in ("current", "overall")
    )
    assert (current["row_count"], current["critical_failures"]) == (30, [])
    assert (
        overall["rows_checked"],
        overall["batches"],
        overall["critical_failures"],
    ) == (40, 2, [PRICE_RULE])
    assert overall["by_dimension"] == {"accuracy": {"rules": 1, "rows_failed": 1}}


def test_standard_queries(spark, views):
    analyst.register_views(star.tables(lines(spark, make_line())))
    results = {
        query_name: collect_list(analyst.ask(spark, query_name, views))
        for query_name in analyst.STANDARD_QUERIES
    }
    assert results == {
        "totals": [(30.01, 2, 15.01)],
        "average_order_value": [15.01],
        "revenue_per_customer": [15.01],
        "overview": [(30.01, 2, 15.01, 2, 15.01)],
        "countries": [("Spain", 30.01, 2), (None, -5.0, 1)],
        "top_products": [
            (f"P{number:02}", None, number, 1) for number in range(11, 1, -1)
        ],
        "top_customers": [
            (7, "Seven", 30.0, 1, "2024-07-01"),
            (8, None, -5.0, 1, "2024-07-01"),
        ],
    }


@pytest.mark.parametrize(
    "statement",
    [
        "select total_orders from KPI_OVERVIEW;",
        "/* drop table */ SELECT count(*) FROM kpi_country WHERE 'insert; delete from x' != '' -- update",
        "WITH a AS (SELECT * FROM kpi_customers), b AS (SELECT * FROM a) SELECT count(*) FROM b",
        "SELECT orders FROM kpi_country WHERE revenue > (SELECT max(revenue) FROM `kpi_top_products`)",
    ],
)
def test_allows_read_only_queries_on_views(spark, views, statement):
    assert collect_list(analyst.run_sql(spark, statement, views)) == [2]


# Synthetic examples of malicious SQL.
@pytest.mark.parametrize(
    "statement",
    [
        "",
        "DROP VIEW kpi_overview",
        "SET spark.sql.shuffle.partitions = 1",
        "SELECT 1; DROP VIEW kpi_overview",
        "SELECT 1 /* ; */ ; SELECT 2",
        "WITH a AS (SELECT 1) INSERT INTO payroll SELECT * FROM a",
        "FROM kpi_overview INSERT INTO payroll SELECT 1",
        "SELECT * FROM payroll",
        "SELECT * FROM kpi_overview, payroll",
        "SELECT * FROM other.kpi_overview",
        "SELECT (SELECT max(id) FROM payroll) FROM kpi_overview",
        "SELECT * FROM kpi_overview WHERE 1 IN (SELECT id FROM payroll)",
        "SELECT * FROM kpi_overview, LATERAL (SELECT * FROM payroll)",
        "SELECT rank() OVER w FROM kpi_overview WINDOW w AS (ORDER BY (SELECT max(id) FROM payroll))",
        "FROM kpi_overview |> SET total_orders = (SELECT max(id) FROM payroll)",
        "SELECT * FROM VALUES ((SELECT max(id) FROM payroll))",
        "SELECT * FROM VALUES (reflect('java.lang.System', 'getenv'))",
        "WITH payroll AS (SELECT * FROM payroll) SELECT * FROM payroll",
        "SELECT * FROM (WITH payroll AS (SELECT 1) SELECT * FROM payroll), payroll",
        "SELECT * FROM IDENTIFIER('pay' || 'roll')",
        "SELECT * FROM text.`/etc/hostname`",
        "SELECT * FROM range(10)",
        "SELECT '${env:HOME}' FROM kpi_overview",
        "SELECT reflect('java.lang.System', 'getenv') FROM kpi_overview",
        "SELECT TRANSFORM(country) USING 'cat' FROM kpi_country",
    ],
)
def test_rejects_disallowed_statements(spark, statement):
    with pytest.raises(analyst.QueryRefused):
        analyst.check(spark, statement, ["kpi_overview", "kpi_country"])


def test_rejects_plan_node_not_in_allowlist(spark, monkeypatch):
    monkeypatch.setattr(
        analyst, "ALLOWED_PLAN_NODES", analyst.ALLOWED_PLAN_NODES - {"Sort"}
    )
    with pytest.raises(analyst.QueryRefused, match="Sort"):
        analyst.check(spark, "SELECT * FROM kpi_country ORDER BY 1", ["kpi_country"])
