"""Table maintenance: compaction and history retention to keep reads fast."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    input_file_name,
    lead,
    regexp_replace,
    struct,
)

from tillroll.jobs.home import Home
from tillroll.operators import star
from tillroll.runtime import materialize, run_together
from tillroll.sources import csv_files
from tillroll.sources.tables import Table, retry_on_conflict

log = logging.getLogger(__name__)

MAINTENANCE_INTERVAL_BATCHES = 50
RETENTION_HOURS = 168
ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class MaintenanceResult:
    """Maintenance errors by table name, and expired folders from earlier runs that still need to be removed."""

    failures: dict[str, Exception] = field(default_factory=dict)
    left_to_remove: list[str] = field(default_factory=list)


def is_due(
    previous_batch: int, batch: int, interval: int = MAINTENANCE_INTERVAL_BATCHES
) -> bool:
    """Return whether the batch ID has just crossed a multiple of ``interval``. Always false for an interval of 0."""
    return interval > 0 and batch // interval > max(previous_batch, 0) // interval


@contextmanager
def never_fatal() -> Iterator[None]:
    """Log and suppress maintenance errors so that the enclosing stream keeps running."""
    try:
        yield
    except Exception:
        log.exception("upkeep failed; the stream goes on")


def count_data_files(table: Table) -> int:
    """Return the number of files scanned when reading the table."""
    return len(table.stored().inputFiles())


@retry_on_conflict
def compact(
    table: Table, whole: bool = True, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Rewrite a table into fewer files, each covering one sorted key range.

    If ``whole`` is false, an existing base is left unchanged and only the appended changes are merged. The old files
    stay active until the new ones are committed, so an interruption loses no data.
    """
    commit = table.latest()
    if table.key and commit.number and (whole or len(commit.changes) > 1):
        table.rewrite(commit, rows_per_file, whole or not commit.base)


def maintain(
    tables: Sequence[Table], retain_hours: float = RETENTION_HOURS, whole: bool = False
) -> MaintenanceResult:
    """Compact each table and expire its old folders. A failure on one table does not stop the others."""
    result = MaintenanceResult()

    def maintain_table(table: Table) -> None:
        try:
            compact(table, whole)
            result.left_to_remove.extend(
                _log_leftover_folders(table, table.expire(retain_hours))
            )
        except Exception as error:
            log.exception("maintenance of %s failed", table.name)
            result.failures[table.name] = error

    run_together(tables[0].spark, *(partial(maintain_table, table) for table in tables))
    return result


def run(
    home: Home, retain_hours: float = RETENTION_HOURS, whole: bool = False
) -> MaintenanceResult:
    """Maintain the tables written by the main stream and the batch jobs. Bronze is never rewritten."""
    append_tables = [
        home.silver,
        home.invoices,
        home.products,
        home.kpi_totals,
        home.quality_runs,
        home.quality_control,
    ]
    overwrite_tables = [
        home.snapshot,
        home.quarantine,
        *map(home.star_table, star.TABLE_BUILDERS),
    ]
    result = maintain([*append_tables, *overwrite_tables], retain_hours, whole)
    for folder in (home.raw, home.exports):
        result.left_to_remove.extend(csv_files.replaced(home.spark, folder))
    return result


def expire_history(
    history: Table, retain_hours: float = RETENTION_HOURS
) -> tuple[DataFrame, list[str]]:
    """Drop versions older than the retention period from a change history partitioned by ``commit_version``.

    Age is measured from the last commit rather than the current time, so a paused feed keeps its latest versions. The
    expiry is committed, so expired versions are hidden from all readers regardless of which run wrote their files.

    Returns a per-version report with ``commit_ts``, ``expired`` and ``rows_before``, and the expired folders that
    still need to be removed because an earlier run wrote them.
    """
    history_df = history.read()
    cutoff = (
        history_df.agg(F.max("commit_ts")).scalar()
        - expr("INTERVAL '1' HOUR") * retain_hours
    )
    versions_df = history_df.groupBy("commit_version").agg(
        F.max("commit_ts").alias("commit_ts"), count("*").alias("rows_before")
    )
    report_df = materialize(
        versions_df.withColumn("expired", col("commit_ts") < cutoff), "versions"
    )
    # Safe to collect: one value per partition, and Spark already holds the partition list to plan a read.
    expired_versions = (
        report_df.filter("expired").agg(collect_list("commit_version")).first()[0]
    )
    return report_df, _log_leftover_folders(
        history, history.drop_partitions(expired_versions)
    )


def _log_leftover_folders(table: Table, folders: list[str]) -> list[str]:
    if folders:
        log.warning(
            "%s no longer needs %d folders of earlier runs, such as %s",
            table.name,
            len(folders),
            folders[0],
        )
    return folders


def overlapping_files(table: Table) -> DataFrame:
    """Return the data files whose key ranges overlap within a folder. There are none after compaction."""
    key = struct(*table.key)
    ranges_df = (
        table.stored()
        .groupBy(input_file_name())
        .agg(F.min(key), F.max(key))
        .toDF("file", "least", "most")
    )
    # With files sorted by minimum key, it is enough to compare each with the next file and all earlier ones.
    window = Window.partitionBy(regexp_replace("file", "/[^/]*$", "")).orderBy(
        "least", "most"
    )
    overlaps_previous = col("least") <= F.max("most").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps_next = col("most") >= lead("least").over(window)
    return (
        ranges_df.withColumn("overlaps", overlaps_previous | overlaps_next)
        .filter("overlaps")
        .select("file")
    )
