"""Additive per-invoice and per-product totals, maintained incrementally from the sales line change feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillroll.functions import money
from tillroll.operators import changes, cleaning
from tillroll.operators.cleaning import IS_CANCELLED_INVOICE
from tillroll.operators.fold import fold, keep_latest

INVOICE_DETAILS = ("country", "customer_id", "customer_name")


def signed_lines(feed: DataFrame) -> DataFrame:
    """Add the signed amount, signed quantity and cancelled invoice flag to a sales line change feed."""
    return changes.signed(feed).selectExpr(
        "*",
        "line_amount * sign AS signed_amount",
        "bigint(quantity) * sign AS signed_quantity",
        f"{IS_CANCELLED_INVOICE} AS cancelled_invoice",
    )


def _prefer_new_value(column: str) -> Column:
    """Pick a non-null value from signed rows deterministically, preferring new values over retracted ones."""
    return expr(
        f"coalesce(max({column}) FILTER (WHERE sign > 0), max({column})) AS {column}"
    )


def invoice_deltas(feed: DataFrame, *per: str) -> DataFrame:
    """Aggregate a change feed into deltas, grouped by invoice and the ``per`` columns."""
    return (
        signed_lines(feed)
        .groupBy("invoice_no", *per)
        .agg(
            *map(_prefer_new_value, INVOICE_DETAILS),
            expr(f"{IS_CANCELLED_INVOICE} AS is_cancellation"),
            expr("date(max(invoice_ts)) AS last_order_date"),
            money.total("signed_amount").alias("amount"),
        )
    )


def product_deltas(feed: DataFrame, *per: str) -> DataFrame:
    """Aggregate a change feed into deltas, grouped by product and the ``per`` columns."""
    return (
        signed_lines(feed)
        .groupBy("stock_code", *per)
        .agg(
            _prefer_new_value("description"),
            money.total("signed_amount").alias("revenue"),
            F.sum("signed_quantity").alias("units"),
        )
    )


def aggregate_invoices(
    deltas: DataFrame, *order: str, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by invoice: sum amounts, OR the cancellation flags and take other columns from the latest delta."""
    key = ["invoice_no", *per]
    latest_columns = [*INVOICE_DETAILS, "last_order_date", *order]
    return fold(
        deltas,
        key,
        amounts=["amount"],
        flags=["is_cancellation"],
        latest=latest_columns,
        order=order,
    )


def aggregate_products(deltas: DataFrame, *order: str) -> DataFrame:
    """Aggregate by product: sum revenue and units, and take the description from the latest delta."""
    latest_columns = ["description", *order]
    return fold(
        deltas,
        ["stock_code"],
        amounts=["revenue"],
        counts=["units"],
        latest=latest_columns,
        order=order,
    )


def reconcile(stored_lines: DataFrame, events: DataFrame) -> DataFrame:
    """Merge events into stored lines both batch by batch and in a single upsert, then compare the totals.

    Both paths reuse the same two shuffles by key, which Spark runs once. By then each key has one row per batch.
    """
    key = cleaning.MERGE_KEY
    columns = ["line_key", "invoice_no", "stock_code", "line_amount"]
    lines = cleaning.keyed(
        cleaning.deduplicate_lines(
            cleaning.filter_valid(cleaning.cast_events(events)), per_batch=True
        )
    )
    source = cleaning.with_merge_key(lines.select(*columns, "batch_id")).repartition(
        *key
    )
    target = (
        cleaning.with_merge_key(stored_lines.select(*columns))
        .filter("line_key IS NOT NULL")
        .repartition(*key)
    )
    feed = changes.stepwise_feed(target, source, key, "batch_id")
    return compare_totals(
        stored_lines,
        feed,
        changes.upsert(target, keep_latest(source, key, ["batch_id"]), key),
    )


def compare_totals(
    initial_lines: DataFrame, feed: DataFrame, final_lines: DataFrame
) -> DataFrame:
    """Compare invoice and product totals of the initial lines plus the change feed with those of the final lines."""
    id_columns = ("invoice_no", "stock_code")
    amounts = (
        initial_lines.selectExpr(
            *id_columns, "line_amount AS incremental", "0D AS recomputed"
        )
        .union(changes.signed(feed).selectExpr(*id_columns, "sign * line_amount", "0D"))
        .union(final_lines.selectExpr(*id_columns, "0D", "line_amount"))
    )
    return (
        amounts.selectExpr(
            "*",
            "stack(2, 'invoice', invoice_no, 'product', stock_code) AS (level, item)",
        )
        .groupBy("level", "item")
        .agg(
            money.total("incremental").alias("incremental_amount"),
            money.total("recomputed").alias("full_amount"),
        )
        .selectExpr("*", "incremental_amount = full_amount AS agrees")
    )
