"""Base class for streaming jobs that incrementally maintain one stored result."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.jobs import maintenance
from tillroll.jobs.home import Home
from tillroll.sources.tables import SourceOffset, Table
from tillroll.streaming import triggers


@dataclass
class StreamJob(ABC):
    """A job that stores all state in its ``Home``: a checkpoint and tables that apply each micro-batch exactly once."""

    home: Home
    maintain_every: int = maintenance.MAINTENANCE_INTERVAL_BATCHES
    retain_hours: float = maintenance.RETENTION_HOURS

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def start(
        self,
        stream: DataFrame,
        every_seconds: float = triggers.TRIGGER_INTERVAL_SECONDS,
    ) -> StreamingQuery:
        """Start or resume the streaming query, which runs until stopped."""
        checkpoint = self.home.checkpoint(self.name)
        with self.settings():
            return triggers.start(
                self.prepare(stream),
                self._step,
                checkpoint,
                every_seconds,
                self.output_mode,
            )

    def drain(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with self.settings():
            triggers.drain(
                self.prepare(stream),
                self._step,
                self.home.checkpoint(self.name),
                self.output_mode,
            )

    def settings(self) -> AbstractContextManager:
        """Return a context manager that applies session settings while the query is being started."""
        return nullcontext()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run as part of the streaming query."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, offset: SourceOffset) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def tables(self) -> Sequence[Table]:
        """Return the tables that ``process`` writes to."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored result."""

    def _step(self, batch_df: DataFrame, offset: SourceOffset) -> None:
        self.process(batch_df, offset)
        if maintenance.is_due(
            offset.position - 1, offset.position, self.maintain_every
        ):
            with maintenance.never_fatal():
                maintenance.maintain(self.tables(), self.retain_hours)
