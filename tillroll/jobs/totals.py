"""Maintain the invoice, product and KPI aggregates. Only a full rebuild scans the silver line items."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit

from tillroll import schemas
from tillroll.jobs.home import Home
from tillroll.operators import changes, estimates, gold, kpi_totals
from tillroll.runtime import run_together
from tillroll.sources.keyed_tables import KeyedTable
from tillroll.sources.tables import VERSION, SourceOffset, retry_on_conflict

DEFAULT_FEED = "feed"


class OutOfOrderVersionError(ValueError):
    """Raised when a change feed version arrives after a later version has already been applied."""


def invoices(home: Home) -> DataFrame:
    return home.invoices.read().selectExpr(*schemas.names(schemas.INVOICE))


def products(home: Home) -> DataFrame:
    return home.products.read().selectExpr(*schemas.names(schemas.PRODUCT))


def overwrite_invoices(
    home: Home, totals: DataFrame, offset: SourceOffset | None = None
) -> None:
    """Overwrite the invoice table with ``totals``, which must have one row per invoice."""
    _overwrite_totals(home.invoices, totals, offset)


def overwrite_products(
    home: Home, totals: DataFrame, offset: SourceOffset | None = None
) -> None:
    """Overwrite the product table with ``totals``, which must have one row per product."""
    _overwrite_totals(
        home.products, totals.withColumn("revenue", F.round("revenue", 2)), offset
    )


def _overwrite_totals(
    table: KeyedTable, totals: DataFrame, offset: SourceOffset | None
) -> None:
    table.overwrite(totals.withColumn("commit_version", expr("bigint(NULL)")), offset)


def merge_invoices(home: Home, feed: DataFrame, feed_name: str = DEFAULT_FEED) -> None:
    """Merge complete change feed versions into the invoice table, skipping replays and rejecting late versions."""
    _merge(home.invoices, gold.invoice_deltas, feed, feed_name)


def merge_products(home: Home, feed: DataFrame, feed_name: str = DEFAULT_FEED) -> None:
    """Merge complete change feed versions into the product table, skipping replays and rejecting late versions."""
    _merge(home.products, gold.product_deltas, feed, feed_name)


@retry_on_conflict
def _merge(
    table: KeyedTable, deltas: Callable[..., DataFrame], feed: DataFrame, feed_name: str
) -> None:
    """Apply new feed versions. ``marks`` tracks each applied version range: start in the key, end in the value."""
    snapshot = table.latest()
    prefix = f"{feed_name} from "
    ranges = {
        int(name.removeprefix(prefix)): last
        for name, last in snapshot.marks.items()
        if name.startswith(prefix)
    }
    feed_versions = sorted(feed.agg(collect_set("commit_version")).first()[0])
    new_versions = [
        version
        for version in feed_versions
        if not any(first <= version <= last for first, last in ranges.items())
    ]
    if new_versions and ranges and new_versions[0] < max(ranges.values()):
        raise OutOfOrderVersionError(
            f"{table.name} has version {max(ranges.values())} of {feed_name} but never got {new_versions[0]}"
        )
    for version in new_versions:
        ranges[
            max(ranges) if ranges and ranges[max(ranges)] == version - 1 else version
        ] = version
    if new_versions:
        offsets = snapshot.marks | {
            f"{prefix}{first}": last for first, last in ranges.items()
        }
        new_changes = feed.filter(
            col("commit_version").between(new_versions[0], new_versions[-1])
        )
        table.write(
            deltas(new_changes, "commit_version"), replace(snapshot, marks=offsets)
        )


def _deltas_by_batch(
    deltas: Callable[..., DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    return lambda feed: deltas(feed, "batch_id").withColumnRenamed(
        "batch_id", "commit_version"
    )


def update_invoices(home: Home) -> None:
    """Apply unprocessed silver changes to the invoice table and propagate them to the KPI totals."""
    home.invoices.follow(home.silver, _deltas_by_batch(gold.invoice_deltas))
    update_kpis(home)


def update_products(home: Home) -> None:
    """Apply unprocessed silver changes to the product table."""
    home.products.follow(home.silver, _deltas_by_batch(gold.product_deltas))


@retry_on_conflict
def update_kpis(home: Home) -> None:
    """Update the KPI totals by subtracting each changed invoice's pre-image and adding its post-image.

    A full recompute runs only on the initial load, or if the invoice table was overwritten or compacted with changes
    not yet processed here.
    """
    snapshot = home.kpi_totals.latest()
    upstream = home.invoices.latest()
    last_processed = snapshot.marks.get(home.invoices.name, 0)
    end_offset = SourceOffset(home.invoices.name, upstream.number)
    new_versions = []
    for version in home.invoices.writes_after(last_processed, upstream):
        if last_processed == 0 or version not in upstream.changes:
            full_totals = kpi_totals.compute_deltas(
                home.invoices.read(upstream).withColumn("sign", lit(1))
            )
            home.kpi_totals.write(full_totals, snapshot, end_offset, whole=True)
            return
        new_versions.append(version)
    if new_versions:
        history = home.invoices.stored_for(
            home.invoices.added(last_processed, upstream), upstream
        )
        signed_history = history.withColumn(
            "sign",
            expr(
                f"explode(IF({VERSION} < {min(new_versions)}, array(-1, 1), array(1)))"
            ),
        )
        change_images = gold.aggregate_invoices(
            signed_history, VERSION, "commit_version", per=["sign"]
        )
        home.kpi_totals.write(
            kpi_totals.compute_deltas(change_images), snapshot, end_offset
        )


def update(home: Home) -> None:
    """Incrementally update the invoice, product and KPI totals from silver."""
    run_together(
        home.spark, lambda: update_invoices(home), lambda: update_products(home)
    )


def rebuild_from(
    home: Home, lines: DataFrame, offset: SourceOffset | None = None
) -> None:
    """Overwrite the invoice and product tables with totals computed from the given line items."""
    inserts = changes.as_inserts(lines)
    run_together(
        home.spark,
        lambda: overwrite_invoices(home, gold.invoice_deltas(inserts), offset),
        lambda: overwrite_products(home, gold.product_deltas(inserts), offset),
    )


def rebuild(home: Home) -> None:
    """Rebuild the invoice and product tables from silver, recording the offset where incremental updates resume."""
    silver_snapshot = home.silver.latest()
    rebuild_from(
        home,
        home.silver.read(silver_snapshot),
        SourceOffset(home.silver.name, silver_snapshot.number),
    )


def customer_months(home: Home) -> KeyedTable:
    """Return the monthly customer sketch table. Append ``estimates.month_summaries`` of new invoices to update it."""
    path = home.gold_path("customer_months")
    return KeyedTable(
        home.spark,
        path,
        estimates.MONTH_SUMMARY_SCHEMA,
        ["month"],
        estimates.combine_months,
    )
