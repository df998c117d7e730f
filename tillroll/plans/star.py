"""Queries that build the star schema from the silver table and report on it."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tillroll.functions import money
from tillroll.jobs import analyst, silver, star_schema
from tillroll.jobs.home import Home
from tillroll.operators import estimates, sales, star
from tillroll.plans import shared_sql as sql
from tillroll.plans.silver import MERGED_LINES_SQL
from tillroll.runtime import materialize
from tillroll.sources.datasets import load

DIM_CUSTOMER_SQL = """
    SELECT customer_id, max(customer_name) AS customer_name, max(country) AS country,
        min(invoice_ts) AS first_seen, max(invoice_ts) AS last_seen
    FROM stored_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with name, country and first and last seen timestamps, excluding guests."""
    return star.dim_customer(load(spark, data_dir, "stored_lines"))


DIM_PRODUCT_SQL = "SELECT stock_code, max(description) AS description FROM stored_lines GROUP BY stock_code"


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one description per stock code, so inconsistent descriptions do not create duplicate products."""
    return star.dim_product(load(spark, data_dir, "stored_lines"))


DIM_DATE_SQL = """
    SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day,
        dayname(date) AS day_of_week
    FROM (SELECT DISTINCT invoice_ts::DATE AS date FROM stored_lines)
"""


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct invoice dates with year, month, day and English weekday name."""
    return star.dim_date(fact_sales(spark, data_dir))


FACT_SALES_SQL = """
    SELECT line_key, invoice_no, stock_code, customer_id, customer_name, invoice_ts::DATE AS date,
        quantity, unit_price, line_amount, is_cancellation, country
    FROM stored_lines
"""


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sales line, including cancellations and guests, with foreign keys to the three dimensions."""
    return star.fact_sales(load(spark, data_dir, "stored_lines"))


LIFETIME_VALUES_SQL = f"""
    SELECT customer_id, max(customer_name) AS customer_name, {sql.money("line_amount")} AS lifetime_value,
        count(DISTINCT invoice_no) AS orders, max(invoice_ts)::DATE AS last_order_date
    FROM stored_lines WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY lifetime_value DESC, customer_id
"""


def kpi_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers by lifetime value net of cancellations, with distinct invoice count and last order date."""
    return star.kpi_cltv(fact_sales(spark, data_dir))


COUNTRY_REVENUE_SQL = f"""
    SELECT country, {sql.money("line_amount")} AS revenue, count(DISTINCT invoice_no) AS orders
    FROM stored_lines GROUP BY country ORDER BY revenue DESC, country NULLS FIRST
"""


def kpi_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries by revenue net of cancellations, counting the distinct invoices with a line in each."""
    return star.kpi_country(fact_sales(spark, data_dir))


EXACT_COUNTRY_KPIS_SQL = f"""
    SELECT country, {sql.money("line_amount")} AS revenue, count(DISTINCT invoice_no) AS orders,
        count(DISTINCT customer_id) AS customers
    FROM stored_lines GROUP BY country
"""


def approx_country_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country revenue with approximate order and customer counts, shuffling one sketch per country and task."""
    return estimates.country_kpis(fact_sales(spark, data_dir))


PRODUCT_REVENUE_SQL = f"""
    SELECT stock_code, {sql.money("line_amount")} AS revenue, sum(quantity)::BIGINT AS units,
        max(description) AS description
    FROM stored_lines GROUP BY stock_code ORDER BY revenue DESC, stock_code
"""


def kpi_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products by revenue net of cancellations, with net units and description."""
    return star.kpi_top_products(load(spark, data_dir, "stored_lines"))


SALES_OVERVIEW_SQL = f"""
    SELECT round(revenue, 2)::DOUBLE AS total_revenue, total_orders,
        {sql.quotient("revenue", "total_orders")} AS avg_order_value, unique_customers,
        {sql.quotient("revenue", "unique_customers")} AS revenue_per_customer
    FROM (
        SELECT {sql.exact_sum("line_amount", "NOT is_cancellation")} AS revenue,
            count(DISTINCT invoice_no) FILTER (NOT is_cancellation) AS total_orders,
            count(DISTINCT customer_id) AS unique_customers
        FROM stored_lines
    )
"""


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders, average order value, customers and revenue per customer, excluding cancelled lines."""
    return star.kpi_overview(fact_sales(spark, data_dir))


_TABLES_SQL = {
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_sales": FACT_SALES_SQL,
    "kpi_cltv": LIFETIME_VALUES_SQL,
    "kpi_country": COUNTRY_REVENUE_SQL,
    "kpi_top_products": PRODUCT_REVENUE_SQL,
    "kpi_overview": SALES_OVERVIEW_SQL,
}
STAR_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) AS csv_rows FROM ({query})"
    for name, query in _TABLES_SQL.items()
)


def gold_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight gold tables and their CSV exports, and return the row count of each table and export."""
    home = Home.scratch(spark)
    row_counts = star_schema.run(home, load(spark, data_dir, "stored_lines"))
    count_dfs = (
        star_schema.read_export(home, name).select(
            lit(name).alias("table_name"),
            lit(row_count).cast("bigint").alias("row_count"),
            count("*").alias("csv_rows"),
        )
        for name, row_count in row_counts.items()
    )
    return reduce(DataFrame.union, count_dfs)


# Monetary amount column for each table that has one.
_AMOUNT_COLUMNS = {
    "fact_sales": "line_amount",
    "kpi_cltv": "lifetime_value",
    "kpi_country": "revenue",
    "kpi_top_products": "revenue",
    "kpi_overview": "total_revenue",
}
PUBLISHED_TABLES_SQL = f"WITH merged AS MATERIALIZED ({MERGED_LINES_SQL}) " + " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no, '{name}' AS table_name, count(*) AS row_count,
        {sql.money(_AMOUNT_COLUMNS[name]) if name in _AMOUNT_COLUMNS else "NULL"} AS total_amount
    FROM ({query.replace("stored_lines", source_table)})"""
    for run_no, source_table in enumerate(("stored_lines", "merged"), 1)
    for name, query in _TABLES_SQL.items()
)


def star_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema before and after upserting new sales, and summarize what external readers see."""
    home = Home.scratch(spark)
    silver.import_keyed_lines(home, load(spark, data_dir, "stored_lines"))
    first_run_df = _publish_and_read_back(Home(spark, home.path), 1)
    silver.upsert(
        Home(spark, home.path), load(spark, data_dir, "landed_events"), backlog=True
    )
    return first_run_df.union(_publish_and_read_back(Home(spark, home.path), 2))


def _publish_and_read_back(home: Home, run_no: int) -> DataFrame:
    star_schema.run(home, silver.lines(home))
    summary_dfs = (
        home.spark.read.parquet(
            star_schema.find_current_folder(home.spark, home.gold_path(name))
        ).select(
            lit(run_no).alias("run_no"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            (
                money.total(_AMOUNT_COLUMNS[name])
                if name in _AMOUNT_COLUMNS
                else expr("double(NULL)")
            ).alias("total_amount"),
        )
        for name in star.TABLE_BUILDERS
    )
    return materialize(reduce(DataFrame.union, summary_dfs), "published")


MONTHLY_REVENUE_SQL = f"""
    SELECT strftime(invoice_ts, '%Y-%m') AS month, {sql.money("line_amount")} AS revenue
    FROM stored_lines WHERE NOT is_cancellation GROUP BY 1 ORDER BY 1
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the star schema as SQL views and query monthly revenue, excluding cancellations."""
    analyst.register_views(star.tables(load(spark, data_dir, "stored_lines")))
    return spark.sql(analyst.MONTHLY_REVENUE)


WEEKDAY_REVENUE_SQL = f"""
    SELECT year(invoice_ts)::INTEGER AS year, dayname(invoice_ts) AS day_of_week,
        CASE WHEN customer_id IS NULL THEN 'guest' WHEN invoice_ts::DATE = first_seen::DATE THEN 'new'
            ELSE 'returning' END AS buyer_type,
        {sql.money("line_amount")} AS revenue, sum(quantity)::BIGINT AS units,
        count(DISTINCT invoice_no) AS orders, count(DISTINCT stock_code) AS products
    FROM (SELECT *, min(invoice_ts) OVER (PARTITION BY customer_id) AS first_seen FROM stored_lines)
    WHERE NOT is_cancellation GROUP BY 1, 2, 3
"""


def star_weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by year, weekday and buyer type (new, returning or guest)."""
    return sales.weekday_revenue(
        fact_sales(spark, data_dir),
        dim_customer(spark, data_dir),
        dim_date(spark, data_dir),
    )


COUNTRY_BEST_SELLERS_SQL = f"""
    SELECT country, (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, stock_code))::INTEGER AS rank,
        stock_code, revenue, units,
        revenue / nullif(sum(revenue::DECIMAL(30, 2)) OVER (PARTITION BY country), 0) AS share
    FROM (
        SELECT country, stock_code, {sql.money("line_amount")} AS revenue, sum(quantity)::BIGINT AS units
        FROM stored_lines WHERE NOT is_cancellation GROUP BY 1, 2
    )
    QUALIFY rank <= 10
"""


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten products by revenue with their share of its sales, excluding cancelled lines."""
    return sales.top_products_by_country(fact_sales(spark, data_dir))


CANCELLATION_GAP_SQL = f"""
    SELECT strftime(invoice_ts, '%Y-%m') AS month,
        {sql.money("line_amount", "NOT is_cancellation")} AS line_revenue,
        {sql.money("line_amount", "invoice_no NOT LIKE 'C%'")} AS invoice_revenue,
        count(DISTINCT invoice_no) FILTER (NOT is_cancellation) AS line_orders,
        count(DISTINCT invoice_no) FILTER (invoice_no NOT LIKE 'C%') AS invoice_orders,
        round(line_revenue - invoice_revenue, 2) AS gap
    FROM stored_lines GROUP BY 1
"""


def cancellation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue between the star schema and the live KPIs.

    The star schema excludes every negative line. The live KPIs exclude only cancelled invoices, so their revenue is
    net of returns recorded on regular invoices.
    """
    return sales.cancellation_gap(fact_sales(spark, data_dir))


RETURN_RATES_SQL = f"""
    SELECT stock_code, coalesce(sum(quantity) FILTER (NOT is_cancellation), 0)::BIGINT AS units_sold,
        coalesce(-sum(quantity) FILTER (is_cancellation), 0)::BIGINT AS units_returned,
        {sql.money("line_amount", "NOT is_cancellation")} AS gross_revenue,
        {sql.money("-line_amount", "is_cancellation")} AS returned_amount,
        {sql.money("line_amount")} AS net_revenue,
        units_returned / nullif(units_sold, 0) AS return_rate
    FROM stored_lines GROUP BY stock_code
"""


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's sales, cancellations and return rate (units returned / units sold)."""
    return sales.return_rates(fact_sales(spark, data_dir))
