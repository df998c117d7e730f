"""Customer retention metrics by month and by cohort.

Lines are aggregated to one row per customer and month before any window is applied, so even the largest
customer's window partition is bounded by the number of months.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first, try_divide

from tillroll.functions import clock, money


def repeat_rate(fact: DataFrame) -> DataFrame:
    """Compute the share of each month's buyers who have placed at least two orders by the end of that month."""
    orders = (
        fact.filter("customer_id IS NOT NULL AND NOT is_cancellation")
        .groupBy("customer_id", "invoice_no")
        .agg(clock.month_start("min(date)").alias("month"))
    )
    window = Window.partitionBy("customer_id").orderBy("month")
    buyers = (
        orders.groupBy("customer_id", "month")
        .count()
        .withColumn("orders_so_far", F.sum("count").over(window))
    )
    monthly_totals = buyers.groupBy("month").agg(
        F.sum("count").alias("orders"),
        count("*").alias("customers"),
        expr("count_if(orders_so_far >= 2) AS repeat_customers"),
    )
    rate = try_divide("repeat_customers", "customers")
    return monthly_totals.withColumns(
        {"month": clock.month_label("month"), "repeat_rate": rate}
    )


def cohorts(fact: DataFrame) -> DataFrame:
    """Compute monthly active customers and cumulative value per customer for each cohort (month first seen)."""
    activity = (
        fact.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", clock.month_start("date").alias("month"))
        .agg(money.total_cents("line_amount").alias("cents"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_totals = activity.groupBy(
        "cohort", expr("int(months_between(month, cohort)) AS months_since")
    ).agg(
        count("*").alias("active_customers"),
        money.total("cents / 100").alias("revenue"),
    )
    window = Window.partitionBy("cohort").orderBy("months_since")
    cohort_size = first("active_customers").over(window)
    return cohort_totals.select(
        clock.month_label("cohort").alias("cohort"),
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
        (F.round(F.sum("revenue").over(window), 2) / cohort_size).alias(
            "value_per_customer"
        ),
    )
