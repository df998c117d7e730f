"""Star schema for sales lines, and the KPIs computed from its fact table.

Conflicting names or descriptions resolve to the maximum non-null value, so reruns are deterministic. Aggregating a
string makes Spark sort the entire input, so lines are first grouped by key and string, which uses a hash aggregate.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, expr

from tillroll.functions import money


def dim_customer(lines: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per known customer, with first and last seen timestamps."""
    return (
        lines.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "customer_name", "country")
        .agg(
            F.min("invoice_ts").alias("first_seen"),
            F.max("invoice_ts").alias("last_seen"),
        )
        .groupBy("customer_id")
        .agg(
            F.max("customer_name").alias("customer_name"),
            F.max("country").alias("country"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _description() -> Column:
    return F.max("description").alias("description")


def dim_product(lines: DataFrame) -> DataFrame:
    """Build the product dimension, with one description per stock code."""
    # Filter on the count to keep the pre-aggregation; the optimizer would remove one that only outputs its keys.
    descriptions = (
        lines.groupBy("stock_code", "description").count().filter("count > 0")
    )
    return descriptions.groupBy("stock_code").agg(_description())


def dim_date(fact: DataFrame) -> DataFrame:
    """Build the date dimension: one row per invoice date, with its calendar attributes."""
    dates = fact.select("date").distinct()
    return dates.selectExpr(
        "date",
        "year(date) AS year",
        "month(date) AS month",
        "day(date) AS day",
        "date_format(date, 'EEEE') AS day_of_week",
    )


def fact_sales(lines: DataFrame) -> DataFrame:
    """Build the sales fact table: one row per line, with foreign keys to the three dimensions."""
    return lines.selectExpr(
        "line_key",
        "invoice_no",
        "stock_code",
        "customer_id",
        "customer_name",
        "date(invoice_ts) AS date",
        "quantity",
        "unit_price",
        "line_amount",
        "is_cancellation",
        "country",
    )


def kpi_cltv(fact: DataFrame) -> DataFrame:
    """Compute each customer's net lifetime value, order count and last order date, highest value first."""
    return (
        fact.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "invoice_no", "customer_name")
        .agg(
            money.total_cents("line_amount").alias("cents"), F.max("date").alias("date")
        )
        .groupBy("customer_id")
        .agg(
            F.max("customer_name").alias("customer_name"),
            money.total("cents / 100").alias("lifetime_value"),
            count_distinct("invoice_no").alias("orders"),
            F.max("date").alias("last_order_date"),
        )
        .orderBy(desc("lifetime_value"), "customer_id")
    )


def kpi_country(fact: DataFrame) -> DataFrame:
    """Compute net revenue and distinct invoices by country. An invoice with lines in two countries counts in both."""
    return (
        fact.groupBy("country")
        .agg(
            money.total("line_amount").alias("revenue"),
            count_distinct("invoice_no").alias("orders"),
        )
        .orderBy(desc("revenue"), "country")
    )


def kpi_top_products(lines: DataFrame) -> DataFrame:
    """Return all products sorted by net revenue, highest first.

    Descriptions match ``dim_product`` but are computed in the same pass to avoid a join.
    """
    return (
        lines.groupBy("stock_code", "description")
        .agg(
            money.total_cents("line_amount").alias("cents"),
            F.sum("quantity").alias("units"),
        )
        .groupBy("stock_code")
        .agg(
            money.total("cents / 100").alias("revenue"),
            F.sum("units").alias("units"),
            _description(),
        )
        .orderBy(desc("revenue"), "stock_code")
    )


def kpi_overview(fact: DataFrame) -> DataFrame:
    """Compute the five headline KPIs as one row. Cancelled lines count toward customers, but not revenue or orders."""
    totals = fact.agg(
        money.total_cents("line_amount", where="NOT is_cancellation").alias("cents"),
        expr("count(DISTINCT IF(is_cancellation, NULL, invoice_no)) AS total_orders"),
        count_distinct("customer_id").alias("unique_customers"),
    )
    return headline_kpis(totals)


def headline_kpis(totals: DataFrame, without_customers: str = "0") -> DataFrame:
    """Derive the headline KPIs from ``cents``, ``total_orders`` and ``unique_customers``."""
    return totals.select(
        money.from_cents("cents").alias("total_revenue"),
        "total_orders",
        money.from_cents("cents", per="total_orders").alias("avg_order_value"),
        "unique_customers",
        money.from_cents(
            "cents", per="unique_customers", otherwise=without_customers
        ).alias("revenue_per_customer"),
    )


FACT_TABLE = "fact_sales"
# Builders for the three dimensions, the fact table and the four KPI tables. Each reads the sales lines or fact table.
TABLE_BUILDERS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "dim_customer": lambda lines, fact: dim_customer(lines),
    "dim_product": lambda lines, fact: dim_product(lines),
    "dim_date": lambda lines, fact: dim_date(fact),
    FACT_TABLE: lambda lines, fact: fact,
    "kpi_cltv": lambda lines, fact: kpi_cltv(fact),
    "kpi_country": lambda lines, fact: kpi_country(fact),
    "kpi_top_products": lambda lines, fact: kpi_top_products(lines),
    "kpi_overview": lambda lines, fact: kpi_overview(fact),
}


def tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Build every table in ``TABLE_BUILDERS`` from the given lines, keyed by table name."""
    fact = fact_sales(lines)
    return {name: build(lines, fact) for name, build in TABLE_BUILDERS.items()}
