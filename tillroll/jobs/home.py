"""The layout of a home folder. The tables defined here are the only state shared between jobs."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import SparkSession

from tillroll import schemas
from tillroll.operators import cleaning, gold, kpi_totals, quality_log, snapshot
from tillroll.operators.fold import fold
from tillroll.runtime import create_scratch_folder
from tillroll.sources.keyed_tables import KeyedTable, UpsertTable
from tillroll.sources.tables import VERSION, Table


class Home:
    """The folders and tables of one sales channel."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.raw = f"{self.path}/raw"
        self.workbook_csv = f"{self.raw}/workbook"
        self.landing = f"{self.path}/landing"
        self.landing_checkpoint = self.checkpoint("landing")
        self.exports = f"{self.path}/exports"
        self.quality_reports = f"{self.path}/quality/reports"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Home":
        """Create an empty home in shared scratch space that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "home"))

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.path}/checkpoints/{stream_name}"

    def gold_path(self, table_name: str) -> str:
        return f"{self.path}/gold/{table_name}"

    def star_table(self, name: str) -> Table:
        """Return a dimension, fact or KPI table of the star schema."""
        return Table(self.spark, self.gold_path(name))

    def rollup(
        self, name: str, schema: str, key: Sequence[str], **policies: Sequence[str]
    ) -> KeyedTable:
        """Return a gold table whose appended rows are aggregated using the column policies of ``fold``."""
        return KeyedTable(
            self.spark,
            self.gold_path(name),
            schema,
            key,
            partial(fold, key=key, **policies),
        )

    def ledger(self, name: str, detail_columns: Sequence[str]) -> UpsertTable:
        """Return a narrow silver table of sales lines, keyed by natural key, with only the given detail columns."""
        excluded = {"line_key", *schemas.LINE_DETAILS} - set(detail_columns)
        columns = ",".join(
            column
            for column in schemas.LINE.split(",")
            if column.split()[0] not in excluded
        )
        return self._lines(f"{name}_ledger", columns, cleaning.IDENTITY_BY_TIME)

    def _lines(
        self, name: str, columns: str, key: Sequence[str], counts_batches: bool = False
    ) -> UpsertTable:
        path = f"{self.path}/silver/{name}"
        schema = f"{columns}, batch_id bigint, sale_month date"
        return UpsertTable(
            self.spark, path, schema, key, "batch_id", ["sale_month"], counts_batches
        )

    @cached_property
    def bronze(self) -> Table:
        """All raw events, partitioned by ingestion date."""
        path = f"{self.path}/bronze/events"
        schema = f"{schemas.BRONZE}, ingest_date date"
        return Table(
            self.spark, path, schema, partition_by=["ingest_date"], shelved=True
        )

    @cached_property
    def quarantine(self) -> Table:
        """Events that failed silver validation, with their rejection reasons."""
        return Table(
            self.spark,
            f"{self.path}/bronze/quarantine",
            f"{schemas.BRONZE}, reasons string",
        )

    @cached_property
    def silver(self) -> UpsertTable:
        """One row per sales line, with a change feed."""
        return self._lines(
            "lines",
            f"{schemas.LINE}, invoice_bars int",
            cleaning.MERGE_KEY,
            counts_batches=True,
        )

    @cached_property
    def purged_lines(self) -> Table:
        """Quarantined lines deleted from silver, with the rules they failed."""
        return Table(
            self.spark,
            f"{self.path}/silver/quarantine",
            f"{schemas.LINE}, broken_rules array<string>",
        )

    @cached_property
    def invoices(self) -> KeyedTable:
        """The net amount and the details of each invoice."""
        schema = f"{schemas.INVOICE}, commit_version bigint"
        return KeyedTable(
            self.spark,
            self.gold_path("invoices"),
            schema,
            ["invoice_no"],
            lambda deltas: gold.aggregate_invoices(deltas, VERSION, "commit_version"),
        )

    @cached_property
    def products(self) -> KeyedTable:
        """The net revenue and units of each product."""
        schema = f"{schemas.PRODUCT}, commit_version bigint"
        return KeyedTable(
            self.spark,
            self.gold_path("products"),
            schema,
            ["stock_code"],
            lambda deltas: gold.aggregate_products(deltas, VERSION, "commit_version"),
        )

    @cached_property
    def kpi_totals(self) -> KeyedTable:
        """Invoice totals aggregated overall, by country and by customer."""
        combine = partial(fold, key=kpi_totals.KEY, counts=["cents", "invoices"])
        path = self.gold_path("kpi_totals")
        return KeyedTable(
            self.spark,
            path,
            kpi_totals.SCHEMA,
            kpi_totals.KEY,
            combine,
            partition_by=["level"],
        )

    @cached_property
    def quality_runs(self) -> Table:
        """The run log: one quality result per batch and rule, partitioned by date."""
        schema = f"{schemas.QUALITY_RUN}, passed_percent double, quality_date string"
        path = f"{self.path}/quality/runs"
        return Table(
            self.spark,
            path,
            schema,
            ["batch_id"],
            partition_by=["quality_date"],
            counts_batches=True,
        )

    @cached_property
    def imported_results(self) -> UpsertTable:
        """The latest quality result per batch and rule, imported from an external log."""
        path = f"{self.path}/quality/imported"
        return UpsertTable(
            self.spark,
            path,
            schemas.QUALITY_RUN,
            quality_log.RUN_KEY,
            step="generated_ts",
        )

    @cached_property
    def quality_control(self) -> KeyedTable:
        """Each rule's totals across all batches."""
        path = f"{self.path}/quality/control"
        return KeyedTable(
            self.spark,
            path,
            quality_log.STORED_CONTROL_SCHEMA,
            ["rule_id"],
            quality_log.fold_control,
        )

    @cached_property
    def snapshot(self) -> Table:
        """The dashboard payload, stored as a single row."""
        return Table(self.spark, self.gold_path("snapshot"), snapshot.SCHEMA)
