"""Sales analytics over the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    first,
    lit,
    row_number,
    try_divide,
)

from tillroll.functions import clock, money
from tillroll.operators.cleaning import IS_CANCELLED_INVOICE


def weekday_revenue(
    fact: DataFrame, customers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Aggregate sales by year, weekday and buyer type (new that day, returning or guest).

    The date dimension is broadcast because it has one small row per calendar day, regardless of sales volume.
    """
    # Include the date in the join key to reduce skew from very large customers and guests.
    first_seen_dates = customers.selectExpr(
        "customer_id", "date(first_seen) AS date", "true AS is_first_day"
    )
    buyer_type = "CASE WHEN customer_id IS NULL THEN 'guest' WHEN is_first_day THEN 'new' ELSE 'returning' END"
    return (
        fact.filter("NOT is_cancellation")
        .join(first_seen_dates, ["customer_id", "date"], "left")
        .join(broadcast(dates), "date")
        .groupBy("year", "day_of_week", expr(f"{buyer_type} AS buyer_type"))
        .agg(
            money.total("line_amount").alias("revenue"),
            F.sum("quantity").alias("units"),
            count_distinct("invoice_no").alias("orders"),
            count_distinct("stock_code").alias("products"),
        )
    )


def top_products_by_country(fact: DataFrame, count: int = 10) -> DataFrame:
    """Return each country's top products by revenue, with their share of the country's total."""
    units = F.sum("units").alias("units")
    sales = fact.filter("NOT is_cancellation").withColumnRenamed("quantity", "units")
    products = sales.groupBy("country", "stock_code").agg(
        money.total("line_amount").alias("revenue"), units
    )
    countries = products.groupBy("country").agg(
        money.total("revenue").alias("revenue"), units
    )
    # Each country's total sorts first (rank 0), so shares can be computed from the top-N rows alone.
    combined = products.withColumn("is_product", lit(True)).unionByName(
        countries, allowMissingColumns=True
    )
    window = Window.partitionBy("country").orderBy(
        asc_nulls_first("is_product"), desc("revenue"), "stock_code"
    )
    # Spark applies the window group limit within each task before the shuffle.
    ranked = combined.withColumn("position", row_number().over(window)).filter(
        col("position") <= count + 1
    )
    return (
        ranked.withColumn("share", try_divide("revenue", first("revenue").over(window)))
        .filter("position > 1")
        .selectExpr(
            "country", "position - 1 AS rank", "stock_code", "revenue", "units", "share"
        )
    )


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Compute total and cancelled line counts per month, plus revenue and orders excluding cancellations."""
    monthly_totals = fact.groupBy(clock.month_start("date").alias("month")).agg(
        F.count("*").alias("lines"),
        count_if("is_cancellation").alias("cancelled_lines"),
        money.total("line_amount", where="NOT is_cancellation").alias("revenue"),
        expr("count(DISTINCT IF(is_cancellation, NULL, invoice_no)) AS orders"),
    )
    return monthly_totals.withColumn("month", clock.month_label("month"))


def cancellation_gap(fact: DataFrame) -> DataFrame:
    """Compare monthly revenue excluding cancelled lines with monthly revenue excluding cancelled invoices."""
    invoice_totals = fact.groupBy(
        clock.month_start("date").alias("month"), "invoice_no"
    ).agg(
        money.total_cents("line_amount", where="NOT is_cancellation").alias(
            "line_cents"
        ),
        money.total_cents("line_amount", where=f"NOT {IS_CANCELLED_INVOICE}").alias(
            "invoice_cents"
        ),
        expr("bool_or(NOT is_cancellation) AS has_sale"),
    )
    monthly_totals = invoice_totals.groupBy("month").agg(
        money.total("line_cents / 100").alias("line_revenue"),
        money.total("invoice_cents / 100").alias("invoice_revenue"),
        count_if("has_sale").alias("line_orders"),
        expr(f"count_if(NOT {IS_CANCELLED_INVOICE}) AS invoice_orders"),
    )
    gap = expr("round(line_revenue - invoice_revenue, 2)")
    return monthly_totals.withColumns({"month": clock.month_label("month"), "gap": gap})


def return_rates(fact: DataFrame) -> DataFrame:
    """Compute each product's gross revenue, returned amount, net revenue and unit return rate."""
    return (
        fact.groupBy("stock_code")
        .agg(
            expr("sum(IF(is_cancellation, 0, quantity)) AS units_sold"),
            expr("-sum(IF(is_cancellation, quantity, 0)) AS units_returned"),
            money.total("line_amount", where="NOT is_cancellation").alias(
                "gross_revenue"
            ),
            money.total("-line_amount", where="is_cancellation").alias(
                "returned_amount"
            ),
            money.total("line_amount").alias("net_revenue"),
        )
        .withColumn("return_rate", try_divide("units_returned", "units_sold"))
    )
