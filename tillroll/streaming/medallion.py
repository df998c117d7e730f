"""The main streaming job, which processes landed events through bronze, silver, gold and quality to the dashboard.

Only bronze is written directly from the stream. Every other table reads its upstream table incrementally and commits
its offset atomically with its data, so a run can stop at any point and the next one resumes exactly where it left off.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import clock
from tillroll.jobs import ingest, maintenance, quality_checks, serving, silver, totals
from tillroll.jobs.home import Home
from tillroll.operators import cleaning
from tillroll.operators.quality import Rule
from tillroll.rules import LINE_RULES
from tillroll.runtime import cached, run_together
from tillroll.sources import landing
from tillroll.sources.tables import SourceOffset
from tillroll.streaming import triggers


@dataclass
class Medallion:
    """The pipeline's configuration and stages. Its only state is its checkpoint and the tables in its ``Home``.

    Accepts any stream with the landing columns, and reads from ``home.landing`` by default.
    """

    home: Home
    rules: Sequence[Rule] = LINE_RULES
    offset_minutes: int = clock.SHOP_OFFSET_MINUTES
    maintain_every: int = maintenance.MAINTENANCE_INTERVAL_BATCHES
    retain_hours: float = maintenance.RETENTION_HOURS
    checkpoint: str | None = None

    def start(
        self,
        events: DataFrame | None = None,
        every_seconds: float = triggers.TRIGGER_INTERVAL_SECONDS,
    ) -> StreamingQuery:
        """Start or resume the streaming query, which runs until stopped."""
        return triggers.start(
            self._source(events), self.process, self._checkpoint(), every_seconds
        )

    def drain(self, events: DataFrame | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        triggers.drain(self._source(events), self.process, self._checkpoint())

    def process(self, events: DataFrame, offset: SourceOffset) -> None:
        """Process one micro-batch through every stage of the pipeline."""
        home = self.home
        ingest.append_bronze(home, events, offset)
        self._follow_bronze()
        previous_version = serving.version(home)
        current_version = serving.refresh_snapshot(home, self.offset_minutes)
        if maintenance.is_due(
            previous_version or 0, current_version or 0, self.maintain_every
        ):
            with maintenance.never_fatal():
                maintenance.run(home, self.retain_hours)

    def update_gold(self) -> None:
        totals.update(self.home)

    def _source(self, events: DataFrame | None) -> DataFrame:
        return (
            landing.read_stream(self.home.spark, self.home.landing)
            if events is None
            else events
        )

    def _checkpoint(self) -> str:
        return self.checkpoint or self.home.landing_checkpoint

    def _follow_bronze(self) -> None:
        """Run the sales and quality branches on new bronze rows, sharing the cleaned data if their offsets match."""
        home = self.home
        bronze_snapshot = self.home.bronze.latest()
        end_offset = SourceOffset(home.bronze.name, bronze_snapshot.number)
        silver_position = home.silver.position_in(home.bronze)
        quality_position = home.quality_runs.position_in(home.bronze)
        with ExitStack() as stack:
            cleaned_by_position = {
                position: stack.enter_context(
                    cached(
                        cleaning.batch_rows(
                            home.bronze.added(position, bronze_snapshot)
                        )
                    )
                )
                for position in {silver_position, quality_position}
            }
            run_together(
                home.spark,
                lambda: self._sales(cleaned_by_position[silver_position], end_offset),
                lambda: self._quality(
                    cleaned_by_position[quality_position], end_offset
                ),
            )

    def _sales(self, cleaned_df: DataFrame, end_offset: SourceOffset) -> None:
        self.home.silver.upsert_in_steps(
            silver.with_storage_columns(cleaning.filter_valid(cleaned_df)), end_offset
        )
        self.update_gold()

    def _quality(self, cleaned_df: DataFrame, end_offset: SourceOffset) -> None:
        quality_checks.score_batches(
            self.home,
            cleaned_df,
            self.rules,
            self.offset_minutes,
            end_offset,
            rows_are_cached=True,
        )
        quality_checks.update_control_table(self.home)
