"""Event ingestion: workbook to CSV, CSV to the landing folder, and the landing folder to bronze."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from tillroll import schemas
from tillroll.jobs.home import Home
from tillroll.sources import csv_files, landing, workbook
from tillroll.sources.tables import SourceOffset, retry_on_conflict
from tillroll.streaming import triggers


class NoRecords(ValueError):
    """Raised when an input has no records, which usually means the path is wrong."""


def conform_workbook(home: Home, *sheets: DataFrame) -> None:
    """Write a workbook's sheets as raw CSV in the landing schema, replacing any previous workbook."""
    csv_files.write(
        workbook.conform_sheets(*sheets), home.workbook_csv, mark_empty_text=False
    )


def read_conformed_workbook(home: Home) -> DataFrame:
    """Read the workbook's raw CSV as string columns, treating empty fields as null."""
    return csv_files.read(home.spark, home.workbook_csv, workbook.CONFORMED_SCHEMA)


def replay_workbook(home: Home, events_per_file: int = landing.EVENTS_PER_FILE) -> int:
    """Write the conformed workbook to the landing folder and return the record count.

    Its header is known, so unlike other exports it may contain multiline fields.
    """
    events = (
        read_conformed_workbook(home)
        .fillna("")
        .withColumn("customername", lit(None).cast("string"))
    )
    return _write_landing_files(home, events, events_per_file)


def replay_csv(
    home: Home, lines_df: DataFrame, events_per_file: int = landing.EVENTS_PER_FILE
) -> int:
    """Write CSV exports to the landing folder as JSON Lines files of bounded size and return the record count."""
    return _write_landing_files(
        home, csv_files.parse_exports(lines_df), events_per_file
    )


def _write_landing_files(home: Home, events: DataFrame, events_per_file: int) -> int:
    if events.isEmpty():
        raise NoRecords("the input holds no records")
    observation = Observation()
    landing.land(
        events.observe(observation, count("*").alias("events")),
        home.landing,
        events_per_file,
    )
    return observation.get["events"]


@retry_on_conflict
def append_bronze(
    home: Home, events: DataFrame, mark: SourceOffset | None = None
) -> None:
    """Append raw events with ingestion metadata. A missing batch ID defaults to this append's commit number."""
    commit = home.bronze.latest()
    bronze_df = landing.with_arrival_columns(events, commit.number + 1)
    home.bronze.write(
        bronze_df.withColumn("ingest_date", col("ingested_at").cast("date")),
        commit,
        mark,
    )


def ingest_landed_files(
    home: Home,
    fields: Sequence[str] = schemas.EVENT_FIELDS,
    files_per_trigger: int = landing.FILES_PER_TRIGGER,
) -> int:
    """Append files landed since the last run to bronze, stop the stream and return the bronze row count."""
    stream = landing.read_stream(home.spark, home.landing, fields, files_per_trigger)
    triggers.drain(stream, partial(append_bronze, home), home.landing_checkpoint)
    return home.bronze.read().count()
