"""Incremental aggregations of the sales line change feed by day, country, customer and batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, desc, expr

from tillroll.functions import money
from tillroll.operators.gold import signed_lines


def daily_deltas(feed: DataFrame) -> DataFrame:
    """Compute line count, unit and revenue deltas per sale date, excluding cancelled lines."""
    return (
        signed_lines(feed.filter("NOT is_cancellation"))
        .groupBy(expr("date(invoice_ts) AS sale_date"))
        .agg(
            F.sum("sign").alias("lines"),
            F.sum("signed_quantity").alias("units"),
            money.total("signed_amount").alias("revenue"),
        )
    )


def country_invoice_deltas(feed: DataFrame) -> DataFrame:
    """Compute line count and revenue deltas per invoice and country."""
    return (
        signed_lines(feed)
        .groupBy("invoice_no", "country")
        .agg(
            F.sum("sign").alias("lines"), money.total("signed_amount").alias("revenue")
        )
        .filter("lines != 0 OR revenue != 0")
    )


def with_order_count_deltas(deltas: DataFrame, state: DataFrame) -> DataFrame:
    """Add ``orders``: 1 when an invoice's first line in a country is added, -1 when its last is removed.

    This makes the distinct order count additive.
    """
    previous = state.selectExpr(
        "invoice_no AS held_invoice", "country AS held_country", "lines AS held_lines"
    )
    join_condition = expr("invoice_no = held_invoice AND country <=> held_country")
    return deltas.join(previous, join_condition, "left").selectExpr(
        *deltas.columns,
        "bigint(nvl(held_lines, 0) + lines > 0) - bigint(nvl(held_lines, 0) > 0) AS orders"
    )


def opening_customer_values(invoices: DataFrame) -> DataFrame:
    """Compute each customer's opening value from the per-invoice totals, before any changes are applied."""
    return (
        invoices.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(money.total_cents("amount").alias("opening_cents"))
        .selectExpr(
            "*", "0D AS change_cents", "0L AS feed_rows", "bigint(NULL) AS last_version"
        )
    )


def customer_deltas(feed: DataFrame) -> DataFrame:
    """Compute value deltas per customer.

    Preimages and postimages each apply to their own customer, so a correction can move value between customers.
    """
    return (
        signed_lines(feed.filter("customer_id IS NOT NULL"))
        .groupBy("customer_id")
        .agg(
            money.total_cents("signed_amount").alias("change_cents"),
            count("*").alias("feed_rows"),
            F.max("commit_version").alias("last_version"),
        )
        .selectExpr("*", "0D AS opening_cents")
    )


def customer_values(state: DataFrame) -> DataFrame:
    """Convert the merged output of ``opening_customer_values`` and ``customer_deltas`` from cents to currency units."""
    return state.select(
        "customer_id",
        money.from_cents("opening_cents").alias("opening_value"),
        money.from_cents("change_cents").alias("net_change"),
        money.from_cents("opening_cents + change_cents").alias("lifetime_value"),
        "last_version",
    )


def order_deltas(feed: DataFrame) -> DataFrame:
    """Compute revenue deltas per invoice and batch, excluding cancelled invoices."""
    return (
        signed_lines(feed)
        .filter("NOT cancelled_invoice")
        .groupBy("invoice_no", "batch_id")
        .agg(money.total("signed_amount").alias("revenue"))
    )


def with_new_orders(deltas: DataFrame, state: DataFrame) -> DataFrame:
    """Add ``orders``: 1 for the first batch of an invoice not yet in ``state``, otherwise 0."""
    first_batch = F.min("batch_id").over(Window.partitionBy("invoice_no"))
    return (
        deltas.withColumn("first_batch", first_batch)
        .join(state.selectExpr("invoice_no", "true AS is_held"), "invoice_no", "left")
        .selectExpr(
            *deltas.columns,
            "bigint(is_held IS NULL AND batch_id = first_batch) AS orders"
        )
    )


def extend_history(
    history: DataFrame, deltas: DataFrame, batches: DataFrame
) -> DataFrame:
    """Compute the headline KPIs after each new batch by adding cumulative deltas to the latest history row.

    Every batch in ``batches`` gets a row, even if it has no changes.
    """
    latest_snapshot = history.orderBy(desc("snapshot_version")).limit(1)
    totals = (
        latest_snapshot.selectExpr(
            "bigint(NULL) AS batch_id",
            "total_revenue AS revenue",
            "total_orders AS orders",
        )
        .unionByName(deltas.select("batch_id", "revenue", "orders"))
        .unionByName(batches.selectExpr("batch_id", "0D AS revenue", "0L AS orders"))
        .groupBy("batch_id")
        .agg(
            money.total_cents("revenue").alias("cents"), F.sum("orders").alias("orders")
        )
    )
    # The window is unpartitioned, but covers only one row per batch in this trigger.
    window = Window.orderBy(asc_nulls_first("batch_id"))
    running_totals = totals.withColumns(
        {"cents": F.sum("cents").over(window), "orders": F.sum("orders").over(window)}
    )
    return running_totals.filter("batch_id IS NOT NULL").select(
        col("batch_id").alias("snapshot_version"),
        money.from_cents("cents").alias("total_revenue"),
        col("orders").alias("total_orders"),
        money.from_cents("round(cents)", per="orders").alias("avg_order_value"),
    )
