"""Dashboard and analyst queries over the invoice and product aggregates."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import analyst, serving, totals
from tillroll.jobs.home import Home
from tillroll.operators import estimates, live, quality_log, ranking, snapshot
from tillroll.plans import shared_sql as sql
from tillroll.sources.datasets import load

INVOICE_OVERVIEW_SQL = f"""
    SELECT round(revenue, 2)::DOUBLE AS total_revenue, total_orders,
        {sql.quotient("revenue", "total_orders")} AS avg_order_value, unique_customers,
        {sql.quotient("revenue", "unique_customers", otherwise="NULL")} AS revenue_per_customer
    FROM (
        SELECT {sql.exact_sum("amount", "NOT is_cancellation")} AS revenue,
            count(*) FILTER (NOT is_cancellation) AS total_orders, count(DISTINCT customer_id) AS unique_customers
        FROM invoice_state
    )
"""


def live_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five headline KPIs, excluding cancelled invoices, and register the ``kpi_overview`` view."""
    return analyst.ask(
        spark,
        "overview",
        {"kpi_overview": live.overview(load(spark, data_dir, "invoice_state"))},
    )


INVOICE_COUNTRIES_SQL = f"""
    SELECT country, {sql.money("amount")} AS revenue, count(*) AS orders
    FROM invoice_state GROUP BY country ORDER BY revenue DESC, country NULLS FIRST
"""


def live_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and invoice counts by country, and register the ``kpi_country`` view."""
    return analyst.ask(
        spark,
        "countries",
        {"kpi_country": live.countries(load(spark, data_dir, "invoice_state"))},
    )


INVOICE_CUSTOMERS_SQL = f"""
    SELECT customer_id, max(customer_name) AS customer_name, {sql.money("amount")} AS lifetime_value,
        count(*) AS orders, max(last_order_date)::VARCHAR AS last_order_date
    FROM invoice_state WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY lifetime_value DESC, customer_id
"""


def live_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers ordered by lifetime value, and register the ``kpi_customers`` view."""
    analyst.register_views(
        {"kpi_customers": live.customers(load(spark, data_dir, "invoice_state"))}
    )
    return spark.table("kpi_customers")


RANKED_PRODUCTS_SQL = """
    SELECT stock_code, description, round(revenue::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS revenue, units
    FROM product_state ORDER BY 3 DESC, stock_code
"""


def live_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products ordered by revenue, and register the ``kpi_top_products`` view."""
    analyst.register_views(
        {"kpi_top_products": live.products(load(spark, data_dir, "product_state"))}
    )
    return spark.table("kpi_top_products")


TOP_PRODUCTS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY revenue DESC, stock_code))::INTEGER AS rank, *
    FROM ({RANKED_PRODUCTS_SQL}) ORDER BY rank LIMIT 10
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue, breaking ties by ascending stock code."""
    return ranking.rank_top_n(
        live_products(spark, data_dir),
        snapshot.TOP_PRODUCTS,
        by="revenue",
        ties="stock_code",
    )


TOP_CUSTOMERS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY lifetime_value DESC, customer_id))::INTEGER AS rank, *
    FROM ({INVOICE_CUSTOMERS_SQL}) ORDER BY rank LIMIT 10
"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by net lifetime value, breaking ties by ascending customer ID."""
    return ranking.rank_top_n(
        live_customers(spark, data_dir),
        snapshot.TOP_CUSTOMERS,
        by="lifetime_value",
        ties="customer_id",
    )


TOP_COUNTRIES_SQL = f"""
    SELECT (row_number() OVER (ORDER BY revenue DESC, country NULLS FIRST))::INTEGER AS rank, *
    FROM ({INVOICE_COUNTRIES_SQL}) ORDER BY rank LIMIT 12
"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twelve countries by net revenue, as shown on the dashboard."""
    return ranking.rank_top_n(
        live_country(spark, data_dir),
        snapshot.TOP_COUNTRIES,
        by="revenue",
        ties="country",
    )


# Example analyst query that uses all four views to compare each country with the overall KPIs.
COUNTRY_COMPARISON = """
    SELECT country, revenue, orders,
        revenue / nullif((SELECT total_revenue FROM kpi_overview), 0) AS share_of_sales,
        revenue > (SELECT max(lifetime_value) FROM kpi_customers) AS above_best_customer,
        revenue > (SELECT max(revenue) FROM kpi_top_products) AS above_best_product
    FROM kpi_country
    ORDER BY revenue DESC, country NULLS FIRST
"""
COUNTRY_COMPARISON_SQL = f"""
    WITH kpi_overview AS ({INVOICE_OVERVIEW_SQL}), kpi_country AS ({INVOICE_COUNTRIES_SQL}),
        kpi_customers AS ({INVOICE_CUSTOMERS_SQL}), kpi_top_products AS ({RANKED_PRODUCTS_SQL})
    {COUNTRY_COMPARISON}
"""


def ad_hoc_kpi_sql(
    spark: SparkSession, data_dir: str, statement: str = COUNTRY_COMPARISON
) -> DataFrame:
    """Run ad hoc SQL against the four live views, rejecting anything other than a single query on those views."""
    views = live.build_views(
        load(spark, data_dir, "invoice_state"), load(spark, data_dir, "product_state")
    )
    return analyst.run_sql(spark, statement, views)


DASHBOARD_ENTRIES_SQL = f"""
    WITH {sql.DEDUPLICATED_RUNS_CTE},
    entries (section, label, amount, tally) AS (
        SELECT 'overview', NULL, total_revenue, total_orders FROM ({INVOICE_OVERVIEW_SQL})
        UNION ALL SELECT 'country', country, revenue, orders FROM ({INVOICE_COUNTRIES_SQL})
        UNION ALL SELECT 'customers', customer_id::VARCHAR, lifetime_value, orders FROM ({INVOICE_CUSTOMERS_SQL})
        UNION ALL SELECT 'top_products', stock_code, revenue, units FROM ({RANKED_PRODUCTS_SQL})
        UNION ALL SELECT 'current', rule_id, {sql.percent("rows_passed", "total")}, rows_failed
            FROM counted WHERE batch_id = (SELECT max(batch_id) FROM counted)
        UNION ALL SELECT 'overall', rule_id, {sql.percent("sum(rows_passed)", "sum(total)")}, sum(rows_failed)
            FROM counted GROUP BY rule_id
    )
    SELECT section, (row_number() OVER (PARTITION BY section ORDER BY amount DESC, label NULLS FIRST))::INTEGER AS rank,
        label, amount, tally::BIGINT AS tally, (SELECT max(batch_id) FROM counted) AS snapshot_version
    FROM entries
    QUALIFY section IN ('current', 'overall') OR rank <= CASE section WHEN 'country' THEN 12 ELSE 10 END
"""


def serving_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the single-row dashboard snapshot, read it back and return its flattened payload."""
    home = Home.scratch(spark)
    invoices_df = load(spark, data_dir, "invoice_state")
    products_df = load(spark, data_dir, "product_state")
    runs_df = load(spark, data_dir, "quality_runs")
    serving.publish_snapshot(
        home,
        invoices_df,
        products_df,
        runs_df,
        quality_log.control(quality_log.counted(runs_df)),
    )
    return snapshot.flatten_payload(home.snapshot.read())


EXACT_RUNNING_CUSTOMERS_SQL = """
    WITH dated AS (SELECT strftime(last_order_date, '%Y-%m') AS month, customer_id FROM invoice_state)
    SELECT month, count(*) AS invoices, count(DISTINCT customer_id) AS customers,
        (SELECT count(DISTINCT customer_id) FROM dated AS earlier WHERE earlier.month <= dated.month) AS to_date
    FROM dated GROUP BY month
"""


def approx_running_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and estimate monthly and cumulative distinct customers from the sketches alone."""
    sketch_table = totals.customer_months(Home.scratch(spark))
    sketch_table.append(
        estimates.month_summaries(load(spark, data_dir, "invoice_state"))
    )
    return estimates.running_customers(sketch_table.read())


SORTED_ORDER_VALUES_SQL = """
    SELECT country, list(amount ORDER BY amount) AS amounts FROM invoice_state WHERE NOT is_cancellation GROUP BY 1
"""


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate order value quantiles and the mean order value by country."""
    return estimates.order_value_quantiles(load(spark, data_dir, "invoice_state"))
