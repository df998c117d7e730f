"""Build the dashboard payload as a single JSON row, so a page load reads one row instead of scanning gold tables.

Each section is a top-N list or a single row, so the payload size is independent of data volume.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, from_json, inline

from tillroll import schemas
from tillroll.operators import live, quality, quality_log, ranking

TOP_COUNTRIES = 12
TOP_PRODUCTS = 10
TOP_CUSTOMERS = 10

ENTRY_COLUMNS = ("section", "rank", "label", "amount", "tally")
SCHEMA = "snapshot_version bigint, generated_at string, payload string"
PAYLOAD_SCHEMA = f"""
    version bigint,
    generated_at string,
    overview struct<total_revenue double, total_orders bigint, avg_order_value double,
                    unique_customers bigint, revenue_per_customer double>,
    country array<struct<country string, revenue double, orders bigint>>,
    top_products array<struct<{schemas.PRODUCT}>>,
    customers array<struct<customer_id bigint, customer_name string, lifetime_value double,
                           orders bigint, last_order_date string>>,
    data_quality struct<batch_id bigint, generated_at string,
                        current struct<row_count bigint, {quality.SUMMARY_SCHEMA}>,
                        overall struct<rows_checked bigint, batches bigint, {quality.SUMMARY_SCHEMA}>>
"""


def invoice_sections(
    overview: DataFrame, countries: DataFrame, customers: DataFrame
) -> dict[str, DataFrame]:
    """Build the invoice-based payload sections from the corresponding live KPIs."""
    return {
        "overview": overview.fillna({"revenue_per_customer": 0.0}),
        "country": ranking.best(countries, TOP_COUNTRIES, "revenue", "country"),
        "customers": top_customers(customers),
    }


def top_customers(customers: DataFrame) -> DataFrame:
    return ranking.best(
        customers, TOP_CUSTOMERS, "lifetime_value", expr("string(customer_id)")
    )


def product_sections(products: DataFrame) -> dict[str, DataFrame]:
    """Build the top products section from the per-product totals."""
    return {
        "top_products": ranking.best(
            live.products(products), TOP_PRODUCTS, "revenue", "stock_code"
        )
    }


def quality_sections(runs: DataFrame, control: DataFrame) -> dict[str, DataFrame]:
    """Build the data quality sections from the run log and control table. ``runs`` only needs the latest batch."""
    return {
        "current": quality.report(
            quality_log.latest_batch_results(runs), F.max("batch_id").alias("batch_id")
        ),
        "overall": quality_log.overall(control),
    }


def payload(
    sections: Mapping[str, list[dict]], now: datetime, version: int | None
) -> dict:
    """Assemble section rows into the dashboard payload. ``data_quality`` is null if its sections are missing."""
    data_quality = None
    if "current" in sections:
        current = dict(sections["current"][0])
        data_quality = {
            "batch_id": current.pop("batch_id"),
            "generated_at": f"{now:%Y-%m-%d %H:%M:%S}",
            "current": current,
            "overall": sections["overall"][0],
        }
    return {
        "version": version,
        "generated_at": now.isoformat(timespec="seconds"),
        "overview": sections["overview"][0],
        "country": sections["country"],
        "top_products": sections["top_products"],
        "customers": sections["customers"],
        "data_quality": data_quality,
    }


def flatten_payload(snapshot: DataFrame, per_customer: bool = False) -> DataFrame:
    """Flatten snapshot payloads into rows of ``section``, ``rank``, ``label``, ``amount`` and ``tally``.

    If ``per_customer`` is true, add a section with the revenue per customer and the customer count.
    """
    sections = {
        "overview": ("array(overview)", "NULL", "e.total_revenue", "e.total_orders"),
        "country": ("country", "e.country", "e.revenue", "e.orders"),
        "customers": ("customers", "e.customer_id", "e.lifetime_value", "e.orders"),
        "top_products": ("top_products", "e.stock_code", "e.revenue", "e.units"),
        "current": (
            "data_quality.current.rules",
            "e.rule_id",
            "e.passed_percent",
            "e.rows_failed",
        ),
        "overall": (
            "data_quality.overall.rules",
            "e.rule_id",
            "e.passed_percent",
            "e.rows_failed",
        ),
    }
    if per_customer:
        sections["per_customer"] = (
            "array(overview)",
            "NULL",
            "e.revenue_per_customer",
            "e.unique_customers",
        )
    map_entries_sql = ", ".join(
        f"'{name}', sort_array(transform({source}, "
        f"e -> struct(-{amount} AS descending, string({label}) AS label, {amount} AS amount, {count} AS tally)))"
        for name, (source, label, amount, count) in sections.items()
    )
    return (
        snapshot.select(
            "snapshot_version", inline(array(from_json("payload", PAYLOAD_SCHEMA)))
        )
        .selectExpr(
            "snapshot_version", f"explode(map({map_entries_sql})) AS (section, entries)"
        )
        .selectExpr("*", "posexplode(entries) AS (position, entry)")
        .selectExpr(
            "section",
            "position + 1 AS rank",
            "entry.label",
            "entry.amount",
            "entry.tally",
            "snapshot_version",
        )
    )
