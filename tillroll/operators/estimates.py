"""Approximate KPIs from sketches, for tables where exact distinct counts and quantiles would shuffle too much data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tillroll.functions import clock, money, sketches

MONTH_SUMMARY_SCHEMA = "month string, invoices bigint, customers binary"
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def country_kpis(lines: DataFrame) -> DataFrame:
    """Return exact revenue and approximate invoice and customer counts by country."""
    return lines.groupBy("country").agg(
        money.total("line_amount").alias("revenue"),
        sketches.approx_count_distinct("invoice_no").alias("approx_orders"),
        sketches.approx_count_distinct("customer_id").alias("approx_customers"),
    )


def country_reach(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct customers and invoices by country. Streaming state is two sketches per group."""
    return df.groupBy("country").agg(
        count("*").alias("valid_rows"),
        sketches.approx_count_distinct("customer_id").alias("approx_customers"),
        sketches.approx_count_distinct("invoice_no").alias("approx_invoices"),
    )


def month_summaries(invoices: DataFrame) -> DataFrame:
    """Return the invoice count and an HLL sketch of customers for each month."""
    return (
        invoices.groupBy(clock.month_start("last_order_date").alias("month"))
        .agg(
            count("*").alias("invoices"),
            sketches.distinct_sketch("customer_id").alias("customers"),
        )
        .withColumn("month", clock.month_label("month"))
    )


def combine_months(summaries: DataFrame) -> DataFrame:
    """Merge summaries from different loads into one row per month."""
    return summaries.groupBy("month").agg(
        F.sum("invoices").alias("invoices"),
        hll_union_agg("customers").alias("customers"),
    )


def running_customers(summaries: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customers using only the summaries, which have one row per month."""
    cumulative_sketch = hll_union_agg("customers").over(Window.orderBy("month"))
    return summaries.select(
        "month",
        "invoices",
        hll_sketch_estimate("customers").alias("approx_customers"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_customers_to_date"),
    )


def order_value_quantiles(invoices: DataFrame) -> DataFrame:
    """Return the exact mean and the approximate median, 90th and 99th percentile of order value by country."""
    countries = (
        invoices.filter("NOT is_cancellation")
        .groupBy("country")
        .agg(
            count("*").alias("orders"),
            money.total_cents("amount").alias("cents"),
            percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
        )
    )
    return countries.selectExpr(
        "country",
        "orders",
        "cents / orders / 100 AS mean_amount",
        "q[0] AS p50",
        "q[1] AS p90",
        "q[2] AS p99",
    )
