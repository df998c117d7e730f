"""Additive aggregates for the live KPIs, updated incrementally by adding and retracting changed invoices.

One table holds cents and invoice counts at several aggregation levels. A maximum name or date cannot be retracted,
so each customer's invoices are also counted by name and day. That level is only read for the top customers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillroll import schemas
from tillroll.functions import money
from tillroll.operators import live

LEVELS = {
    "overview": ("is_cancellation",),
    "country": ("country",),
    "customer": ("customer_id",),
    "customer_details": ("customer_id", "customer_name", "last_order_date"),
}
_GROUP_SCHEMA = "is_cancellation boolean, country string, customer_id bigint, customer_name string, last_order_date date"
KEY = ("level", *schemas.names(_GROUP_SCHEMA))
SCHEMA = f"level string, {_GROUP_SCHEMA}, cents double, invoices bigint"


def compute_deltas(invoices: DataFrame) -> DataFrame:
    """Compute deltas to the totals from invoice changes. ``sign`` is 1 for a post-image and -1 for a pre-image."""

    def build_grouping_key(level: str) -> Column:
        fields = (
            when(lit(name in LEVELS[level]), col(name)).alias(name) for name in KEY[1:]
        )
        return struct(lit(level).alias("level"), *fields)

    return (
        invoices.select(
            "sign", "amount", inline(array(*map(build_grouping_key, LEVELS)))
        )
        .filter("customer_id IS NOT NULL OR level IN ('overview', 'country')")
        .groupBy(*KEY)
        .agg(
            money.total_cents("sign * amount").alias("cents"),
            F.sum("sign").alias("invoices"),
        )
        .filter("cents != 0 OR invoices != 0")
    )


def overview(totals: DataFrame) -> DataFrame:
    """Compute the equivalent of ``live.overview`` from the totals."""
    return live.overview(
        _totals_at_level(totals, "overview").unionByName(
            _totals_at_level(totals, "customer"), allowMissingColumns=True
        )
    )


def countries(totals: DataFrame) -> DataFrame:
    """Compute the equivalent of ``live.countries`` from the totals, unsorted."""
    return _totals_at_level(totals, "country").selectExpr(
        "country", "amount AS revenue", "invoices AS orders"
    )


def customer_values(totals: DataFrame) -> DataFrame:
    """Return each customer's lifetime value and order count."""
    return _totals_at_level(totals, "customer").selectExpr(
        "customer_id", "amount AS lifetime_value", "invoices AS orders"
    )


def customers(totals: DataFrame, customer_ids: Sequence[int]) -> DataFrame:
    """Compute the equivalent of ``live.customers`` from the totals, for ``customer_ids`` only."""
    return live.customers(
        _totals_at_level(
            totals.filter(col("customer_id").isin(customer_ids)), "customer_details"
        )
    )


def _totals_at_level(totals: DataFrame, level: str) -> DataFrame:
    """Sum any number of ``compute_deltas`` outputs at one level, keeping the groups that still have invoices."""
    grouped = totals.filter(col("level") == level).groupBy(*LEVELS[level])
    aggregated = grouped.agg(
        money.total("cents / 100").alias("amount"), F.sum("invoices").alias("invoices")
    )
    return aggregated.filter("invoices > 0")
