"""Publish the dashboard snapshot and serve it without reading any other table."""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillroll.functions import clock
from tillroll.jobs import totals
from tillroll.jobs.home import Home
from tillroll.operators import kpi_totals, live, snapshot
from tillroll.runtime import cached, run_together
from tillroll.sources.tables import SourceOffset

_BATCHES = "batches"
SnapshotSections = dict[str, list[dict]]


def publish_snapshot(
    home: Home,
    invoices_df: DataFrame,
    products_df: DataFrame,
    runs_df: DataFrame,
    control_df: DataFrame,
    offset_minutes: int = clock.SHOP_OFFSET_MINUTES,
) -> int | None:
    """Overwrite the snapshot from the given tables and return its version, the highest batch ID in the run log."""

    def collect_sales_sections() -> SnapshotSections:
        with cached(live.preaggregate_invoices(invoices_df)) as totals_df:
            kpis = (
                live.overview(totals_df),
                live.countries(totals_df),
                live.customers(totals_df),
            )
            return _collect_sections(home, snapshot.invoice_sections(*kpis))

    def collect_other_sections() -> SnapshotSections:
        return _collect_sections(
            home,
            snapshot.product_sections(products_df)
            | snapshot.quality_sections(runs_df, control_df),
        )

    sales_sections, other_sections = run_together(
        home.spark, collect_sales_sections, collect_other_sections
    )
    return _write_snapshot(
        home,
        sales_sections | other_sections,
        other_sections["current"][0]["batch_id"],
        offset_minutes,
    )


def refresh_snapshot(
    home: Home,
    offset_minutes: int = clock.SHOP_OFFSET_MINUTES,
    version: int | None = None,
) -> int | None:
    """Publish a snapshot from the KPI totals maintained by ``totals.update``, without reading the invoices table.

    Returns the snapshot version, which defaults to the highest batch ID in the home's run log.
    """
    runs_commit = home.quality_runs.latest()

    def collect_sales_sections() -> SnapshotSections:
        totals_df = home.kpi_totals.stored()
        kpis = (
            kpi_totals.overview(totals_df),
            kpi_totals.countries(totals_df),
            kpi_totals.customer_values(totals_df),
        )
        sections = _collect_sections(home, snapshot.invoice_sections(*kpis))
        customers_df = kpi_totals.customers(
            totals_df, [customer["customer_id"] for customer in sections["customers"]]
        )
        return sections | {
            "customers": _collect_dicts(snapshot.top_customers(customers_df))
        }

    def collect_other_sections() -> SnapshotSections:
        sections = snapshot.product_sections(totals.products(home))
        if runs_commit.number:
            latest_run_df = home.quality_runs.read(runs_commit).filter(
                col("batch_id") == runs_commit.last_batch
            )
            sections |= snapshot.quality_sections(
                latest_run_df, home.quality_control.read()
            )
        return _collect_sections(home, sections)

    sales_sections, other_sections = run_together(
        home.spark, collect_sales_sections, collect_other_sections
    )
    return _write_snapshot(
        home,
        sales_sections | other_sections,
        runs_commit.last_batch if version is None else version,
        offset_minutes,
    )


def _write_snapshot(
    home: Home, sections: SnapshotSections, version: int | None, offset_minutes: int
) -> int | None:
    content = snapshot.payload(sections, clock.now(offset_minutes), version)
    snapshot_df = home.spark.range(1, numPartitions=1).select(
        lit(version).cast("bigint").alias("snapshot_version"),
        lit(content["generated_at"]).alias("generated_at"),
        lit(json.dumps(content)).alias("payload"),
    )
    home.snapshot.overwrite(
        snapshot_df, None if version is None else SourceOffset(_BATCHES, version)
    )
    return version


def _collect_sections(
    home: Home, sections: Mapping[str, DataFrame]
) -> SnapshotSections:
    results = run_together(
        home.spark, *(partial(_collect_dicts, section) for section in sections.values())
    )
    return dict(zip(sections, results, strict=True))


def _collect_dicts(section: DataFrame) -> list[dict]:
    json_df = section.selectExpr("to_json(struct(*), map('ignoreNullFields', 'false'))")
    return [json.loads(text) for (text,) in json_df.collect()]


def payload(home: Home) -> dict | None:
    """Return the dashboard payload, or None if no snapshot has been published."""
    row = home.snapshot.read().first()
    return json.loads(row.payload) if row else None


def version(home: Home) -> int | None:
    """Return the snapshot's batch ID, or None if there is no snapshot. Runs no Spark job, so it is cheap to poll."""
    return home.snapshot.latest().marks.get(_BATCHES)
