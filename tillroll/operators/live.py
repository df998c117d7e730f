"""Live KPIs, served from the per-invoice and per-product totals instead of from sales lines.

They intentionally differ from the star schema KPIs: cancellation applies to a whole invoice, an invoice has one
country, and an invoice whose lines were all retracted still counts as an order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, expr, lit

from tillroll.functions import money
from tillroll.operators import star


def preaggregate_invoices(invoices: DataFrame) -> DataFrame:
    """Pre-aggregate invoices to the grain the KPIs below need, so one scan can serve all of them."""
    return invoices.groupBy(
        "customer_id", "customer_name", "country", "is_cancellation"
    ).agg(
        (money.total_cents("amount") / 100).alias("amount"),
        F.max("last_order_date").alias("last_order_date"),
        count("*").alias("invoices"),
    )


def _with_invoice_count(invoices: DataFrame) -> DataFrame:
    return (
        invoices
        if "invoices" in invoices.columns
        else invoices.withColumn("invoices", lit(1))
    )


def overview(invoices: DataFrame) -> DataFrame:
    """Return the five headline KPIs, excluding cancelled invoices from revenue and orders.

    Revenue per customer is null if there are no customers.
    """
    totals = _with_invoice_count(invoices).agg(
        money.total_cents("amount", where="NOT is_cancellation").alias("cents"),
        expr(
            "coalesce(sum(invoices) FILTER (WHERE NOT is_cancellation), 0) AS total_orders"
        ),
        count_distinct("customer_id").alias("unique_customers"),
    )
    return star.headline_kpis(totals, without_customers="NULL")


def countries(invoices: DataFrame) -> DataFrame:
    """Return net revenue and invoice count by country, highest revenue first."""
    return (
        _with_invoice_count(invoices)
        .groupBy("country")
        .agg(money.total("amount").alias("revenue"), F.sum("invoices").alias("orders"))
        .orderBy(desc("revenue"), "country")
    )


def customers(invoices: DataFrame) -> DataFrame:
    """Return each customer's net lifetime value, invoice count and last order date, highest value first."""
    return (
        _with_invoice_count(invoices)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max("customer_name").alias("customer_name"),
            money.total("amount").alias("lifetime_value"),
            F.sum("invoices").alias("orders"),
            F.max("last_order_date").cast("string").alias("last_order_date"),
        )
        .orderBy(desc("lifetime_value"), "customer_id")
    )


def products(totals: DataFrame) -> DataFrame:
    """Return all products with revenue rounded to cents, highest revenue first."""
    rounded = totals.selectExpr(
        "stock_code", "description", "round(revenue, 2) AS revenue", "units"
    )
    return rounded.orderBy(desc("revenue"), "stock_code")


def build_views(invoices: DataFrame, product_totals: DataFrame) -> dict[str, DataFrame]:
    """Return the four live KPI tables, keyed by their analyst-facing view names."""
    return {
        "kpi_overview": overview(invoices),
        "kpi_country": countries(invoices),
        "kpi_customers": customers(invoices),
        "kpi_top_products": products(product_totals),
    }
