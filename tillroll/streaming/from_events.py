"""Streaming jobs over raw sales events. Each accepts any stream with the landing columns.

A duplicate line may arrive years after the original, so no watermark can bound the deduplication state. Jobs that
must count each line once therefore track lines in a table instead of the state store.

``SilverUpsert``, ``ProductTotals`` and ``QualityControl`` each run one stage of the main job and write to the same
tables, so they must not share a ``Home`` with it. The other jobs write to their own tables.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame

from tillroll import schemas
from tillroll.jobs import quality_checks, silver, totals
from tillroll.operators import cleaning, estimates, gold, matching, rollups
from tillroll.operators.quality import Rule
from tillroll.rules import LINE_RULES
from tillroll.runtime import cached, default_setting
from tillroll.sources import landing
from tillroll.sources.keyed_tables import KeyedTable, UpsertTable
from tillroll.sources.tables import VERSION, SourceOffset, Table
from tillroll.streaming.job import StreamJob


class SilverUpsert(StreamJob):
    """Deduplicates and upserts events into silver, keeping the latest record for each line."""

    name = "silver_upsert"

    def process(self, batch_df: DataFrame, offset: SourceOffset) -> None:
        silver.upsert(
            self.home, landing.with_arrival_columns(batch_df, offset.position), offset
        )

    def tables(self) -> Sequence[Table]:
        return [self.home.silver]

    def result(self) -> DataFrame:
        return silver.lines(self.home)


class LineRollup(StreamJob):
    """Base class for jobs that count each line once by upserting into a ledger and aggregating its change feed.

    The ledger is like silver, but omits the hashed key and keeps only the ``details`` columns that the job needs,
    which makes it about a tenth of the size.
    """

    details: ClassVar[Sequence[str]] = ()

    @cached_property
    def ledger(self) -> UpsertTable:
        return self.home.ledger(self.name, self.details)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return cleaning.prune_details(stream, self.details)

    def process(self, batch_df: DataFrame, offset: SourceOffset) -> None:
        valid_df = cleaning.filter_valid(
            cleaning.cast_events(
                landing.with_arrival_columns(batch_df, offset.position)
            )
        )
        with (
            cached(
                valid_df.select(
                    *cleaning.IDENTITY_BY_TIME, *self.details, *schemas.ARRIVAL_ORDER
                )
            ) as lines_df,
            matching.repeats_in(lines_df, cleaning.IDENTITY_BY_TIME) as duplicate_keys,
        ):
            deduplicated_df = cleaning.deduplicate_lines(
                lines_df, self.details, copied=duplicate_keys
            )
            self.ledger.upsert(silver.with_month(deduplicated_df), offset)


class ProductTotals(LineRollup):
    """Maintains revenue and unit totals per product."""

    name = "product_totals"
    details = ("description",)

    def process(self, batch_df: DataFrame, offset: SourceOffset) -> None:
        super().process(batch_df, offset)
        self.home.products.follow(self.ledger, gold.product_deltas)

    def tables(self) -> Sequence[Table]:
        return [self.ledger, self.home.products]

    def result(self) -> DataFrame:
        return totals.products(self.home)


class DailyRevenue(LineRollup):
    """Aggregates sales by invoice date. A late-arriving line updates the totals for its invoice date."""

    name = "daily_revenue"

    @cached_property
    def days(self) -> KeyedTable:
        schema = "sale_date date, lines bigint, units bigint, revenue double"
        return self.home.rollup(
            "days",
            schema,
            ["sale_date"],
            counts=["lines", "units"],
            amounts=["revenue"],
        )

    def process(self, batch_df: DataFrame, offset: SourceOffset) -> None:
        super().process(batch_df, offset)
        self.days.follow(self.ledger, rollups.daily_deltas)

    def tables(self) -> Sequence[Table]:
        return [self.ledger, self.days]

    def result(self) -> DataFrame:
        return self.days.read()


class CountryRollup(LineRollup):
    """Aggregates lines, revenue and distinct orders by country, reassigning them when a line's country is corrected."""

    name = "country_rollup"
    details = ("country",)

    @cached_property
    def invoices(self) -> KeyedTable:
        """Line counts per invoice and country, used to detect when a country gains or loses an order."""
        return self._sums("country_invoices", "invoice_no string, country string")

    @cached_property
    def countries(self) -> KeyedTable:
        return self._sums("countries", "country string")

    def process(self, batch_df: DataFrame, offset: SourceOffset) -> None:
        super().process(batch_df, offset)
        self.invoices.follow(self.ledger, self._moves)
        self.countries.follow(self.invoices, self.countries.combine)

    def tables(self) -> Sequence[Table]:
        return [self.ledger, self.invoices, self.countries]

    def result(self) -> DataFrame:
        return self.countries.read().filter("lines > 0")

    def _sums(self, table_name: str, key: str) -> KeyedTable:
        schema = f"{key}, lines bigint, revenue double, orders bigint"
        return self.home.rollup(
            table_name,
            schema,
            schemas.names(key),
            counts=["lines", "orders"],
            amounts=["revenue"],
        )

    def _moves(self, changes_df: DataFrame) -> DataFrame:
        return rollups.with_order_count_deltas(
            rollups.country_invoice_deltas(changes_df), self.invoices.lookup(changes_df)
        )


class DashboardHistory(LineRollup):
    """Records the headline KPIs as of each batch, even when a trigger contains multiple batches."""

    name = "dashboard_history"

    @cached_property
    def orders(self) -> KeyedTable:
        """The invoices that have been counted as orders."""
        schema = "invoice_no string, batch_id bigint, revenue double, orders bigint"
        merge_policies = {
            "amounts": ["revenue"],
            "counts": ["orders"],
            "greatest": ["batch_id"],
        }
        return self.home.rollup("orders", schema, ["invoice_no"], **merge_policies)

    @cached_property
    def history(self) -> KeyedTable:
        schema = "snapshot_version bigint, total_revenue double, total_orders bigint, avg_order_value double"
        key, *kpi_columns = schemas.names(schema)
        return self.home.rollup(
            "snapshot_history", schema, [key], latest=kpi_columns, order=[VERSION]
        )

    def process(self, batch_df: DataFrame, offset: SourceOffset) -> None:
        super().process(batch_df, offset)
        self.orders.follow(self.ledger, self._new_orders)
        events = landing.with_arrival_columns(batch_df, offset.position)
        self.history.follow(
            self.orders,
            lambda deltas: rollups.extend_history(self.history.read(), deltas, events),
        )

    def tables(self) -> Sequence[Table]:
        return [self.ledger, self.orders, self.history]

    def result(self) -> DataFrame:
        return self.history.read()

    def _new_orders(self, changes_df: DataFrame) -> DataFrame:
        return rollups.with_new_orders(
            rollups.order_deltas(changes_df), self.orders.lookup(changes_df)
        )


@dataclass
class QualityControl(StreamJob):
    """Runs quality checks on each batch, including invalid rows, and maintains per-rule totals.

    Each batch must arrive in a single trigger.
    """

    rules: Sequence[Rule] = LINE_RULES

    name = "quality_control"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return cleaning.prune_details(stream, {rule.column for rule in self.rules})

    def process(self, batch_df: DataFrame, offset: SourceOffset) -> None:
        cleaned_df = cleaning.batch_rows(
            landing.with_arrival_columns(batch_df, offset.position)
        )
        quality_checks.score_batches(self.home, cleaned_df, self.rules, mark=offset)
        quality_checks.update_control_table(self.home)

    def tables(self) -> Sequence[Table]:
        return [self.home.quality_runs, self.home.quality_control]

    def result(self) -> DataFrame:
        return quality_checks.control(self.home)


@dataclass
class CountryReach(StreamJob):
    """Estimates distinct customers and invoices per country with a streaming aggregation of fixed-size sketches.

    The state has one row per country, and each of the ``state_partitions`` commits a state store on every trigger.
    An explicit shuffle partition count on the session overrides ``state_partitions``.
    """

    state_partitions: int = 8

    name = "country_reach"
    output_mode = "update"

    @cached_property
    def countries(self) -> KeyedTable:
        schema = "country string, valid_rows bigint, approx_customers bigint, approx_invoices bigint"
        key, *count_columns = schemas.names(schema)
        return self.home.rollup(
            "country_reach", schema, [key], latest=count_columns, order=[VERSION]
        )

    def settings(self) -> AbstractContextManager:
        return default_setting(
            self.home.spark, "spark.sql.shuffle.partitions", self.state_partitions
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return estimates.country_reach(
            cleaning.filter_valid(cleaning.cast_events(stream))
        )

    def process(self, batch_df: DataFrame, offset: SourceOffset) -> None:
        """Write the micro-batch even on replay: Spark needs it evaluated, and rewriting its rows is idempotent."""
        self.countries.append(batch_df)

    def tables(self) -> Sequence[Table]:
        return [self.countries]

    def result(self) -> DataFrame:
        return self.countries.read()
