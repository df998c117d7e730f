"""Jobs that consume a silver table's change feed, either from an external stream or from another ``Home``."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from tillroll import schemas
from tillroll.jobs import serving, totals
from tillroll.jobs.home import Home
from tillroll.operators import changes, cleaning, matching, rollups, snapshot
from tillroll.runtime import cached, materialize, run_together
from tillroll.sources.keyed_tables import KeyedTable
from tillroll.sources.tables import VERSION, SourceOffset, Table
from tillroll.streaming.job import StreamJob


class CustomerRollup(StreamJob):
    """Maintains each customer's lifetime value. Changes are additive, so their order does not matter."""

    name = "customer_rollup"

    @cached_property
    def customers(self) -> KeyedTable:
        schema = "customer_id bigint, opening_cents double, change_cents double, feed_rows bigint, last_version bigint"
        merge_policies = {
            "counts": ["opening_cents", "change_cents", "feed_rows"],
            "greatest": ["last_version"],
        }
        return self.home.rollup("customers", schema, ["customer_id"], **merge_policies)

    def open(self, invoices: DataFrame) -> None:
        """Seed customer values from the per-invoice totals, unless the job is already initialized."""
        self.customers.append(
            rollups.opening_customer_values(invoices), SourceOffset("opening", 1)
        )

    def process(self, batch_df: DataFrame, offset: SourceOffset) -> None:
        self.customers.append(rollups.customer_deltas(batch_df), offset)

    def tables(self) -> Sequence[Table]:
        return [self.customers]

    def result(self) -> DataFrame:
        return rollups.customer_values(self.customers.read())


class Replica(StreamJob):
    """Replicates changed lines. Deletes are kept as tombstones so that an older change cannot undo them.

    Changes are ordered by commit version. Those from a ``Subscriber`` are ordered by source write first, because
    silver also accepts batches that arrive late or across several writes.
    """

    name = "replica"

    @cached_property
    def lines(self) -> KeyedTable:
        path = f"{self.home.path}/silver/replica"
        key = cleaning.MERGE_KEY
        schema = f"{schemas.LINE}, commit_version bigint, change_type string, source_write bigint, invoice_bars int"
        combine = partial(
            changes.deciding_changes, key=key, order=["source_write", "commit_version"]
        )
        return KeyedTable(self.home.spark, path, schema, key, combine)

    def process(self, batch_df: DataFrame, offset: SourceOffset) -> None:
        self.lines.append(_to_replica_rows(batch_df), offset)

    def tables(self) -> Sequence[Table]:
        return [self.lines]

    def result(self) -> DataFrame:
        """Return the current lines. Only keys with multiple stored changes are shuffled to find the latest one."""
        stored_df = self.lines.stored().drop(VERSION)
        key = self.lines.key
        duplicate_hashes = matching.pack_hashes(
            matching.find_duplicate_hashes(matching.key_hashes(stored_df, key))
        )
        duplicate_filter = matching.KeyHashFilter(
            materialize(duplicate_hashes, "revised"), key
        )
        latest_df = duplicate_filter.others(stored_df).unionByName(
            self.lines.combine(duplicate_filter.among(stored_df))
        )
        return changes.new_images(latest_df).drop(
            "change_type", "source_write", "invoice_bars"
        )


class LiveDashboard(StreamJob):
    """Maintains both gold tables and the KPI totals, and publishes a snapshot for every version with changes.

    Each version must arrive in a single trigger. Snapshots are also appended to a log, used to resume after a restart.
    """

    name = "live_dashboard"

    @cached_property
    def log(self) -> Table:
        return Table(
            self.home.spark,
            self.home.gold_path("snapshot_log"),
            snapshot.SCHEMA,
            ["snapshot_version"],
        )

    def open(self, invoices: DataFrame, products: DataFrame) -> None:
        """Seed the gold tables from the given totals, unless the job is already initialized."""
        if not self.home.invoices.exists():
            totals.overwrite_invoices(self.home, invoices)
        if not self.home.products.exists():
            totals.overwrite_products(self.home, products)
        totals.update_kpis(self.home)

    def process(self, batch_df: DataFrame, offset: SourceOffset) -> None:
        with cached(changes.signed(batch_df).drop("sign")) as changes_df:
            for version in sorted(
                changes_df.agg(collect_set("commit_version")).first()[0]
            ):
                log_offset = SourceOffset(self.name, version)
                if not self.log.latest().includes(log_offset):
                    self._apply(changes_df.filter(col("commit_version") == version))
                    serving.refresh_snapshot(self.home, version=version)
                    self.log.append(self.home.snapshot.read(), log_offset)

    def tables(self) -> Sequence[Table]:
        return [
            self.home.invoices,
            self.home.products,
            self.home.kpi_totals,
            self.home.snapshot,
            self.log,
        ]

    def result(self) -> DataFrame:
        return snapshot.flatten_payload(self.log.read(), per_customer=True)

    def _apply(self, changes_df: DataFrame) -> None:
        home = self.home
        run_together(
            home.spark,
            lambda: totals.merge_invoices(home, changes_df),
            lambda: totals.merge_products(home, changes_df),
        )
        totals.update_kpis(home)


class Subscriber:
    """Syncs a ``Replica`` and a ``CustomerRollup`` in one ``Home`` with the silver table of another.

    After an initial full load, only silver's change feed is read. Each table commits its offset atomically with its
    data, so the subscriber can pause or stop at any point. Pausing beyond the retention period raises
    ``FeedExpired``.
    """

    def __init__(self, home: Home, publisher: Home):
        self.silver = publisher.silver
        self.replica = Replica(home)
        self.rollup = CustomerRollup(home)

    def catch_up(self) -> None:
        """Run a full load of silver on the first call, and apply incremental changes on later calls."""
        replica_table = self.replica.lines
        customers = self.rollup.customers
        if not replica_table.exists():
            silver_snapshot = self.silver.latest()
            inserts_df = changes.as_inserts(
                self.silver.read(silver_snapshot)
            ).withColumn("commit_version", expr("bigint(NULL)"))
            replica_table.overwrite(
                _to_replica_rows(inserts_df),
                SourceOffset(self.silver.name, silver_snapshot.number),
            )
        if not customers.exists():
            initial_values_df = rollups.opening_customer_values(
                replica_table.read().withColumnRenamed("line_amount", "amount")
            )
            customers.overwrite(
                initial_values_df,
                SourceOffset(self.silver.name, replica_table.position_in(self.silver)),
            )
        run_together(
            replica_table.spark,
            lambda: replica_table.follow(
                self.silver,
                lambda changes_df: _to_replica_rows(
                    _with_commit_version(changes_df), VERSION
                ),
                numbered=True,
            ),
            lambda: customers.follow(
                self.silver,
                lambda changes_df: rollups.customer_deltas(
                    _with_commit_version(changes_df)
                ),
            ),
        )


def _with_commit_version(changes_df: DataFrame) -> DataFrame:
    return changes_df.withColumnRenamed("batch_id", "commit_version")


def _to_replica_rows(
    changes_df: DataFrame, source_write_expr: str = "NULL"
) -> DataFrame:
    change_columns = (
        "commit_version",
        "change_type",
        f"bigint({source_write_expr}) AS source_write",
    )
    return cleaning.with_merge_key(
        changes.drop_preimages(changes_df).selectExpr(
            *schemas.names(schemas.LINE), *change_columns
        )
    )
