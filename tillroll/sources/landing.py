"""Read and write the landing folder, where sales events arrive as JSON Lines files.

A file written by multiple tasks may also be stored as part files in a Spark partition directory, ``file_name=NAME``.
The same reader handles both layouts.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    substring_index,
    try_url_decode,
    when,
)

from tillroll import schemas
from tillroll.functions import clock, records
from tillroll.runtime import limit_listing_parallelism
from tillroll.sources import files

log = logging.getLogger(__name__)

FINISHED_SUFFIX = ".json"
FILES_PER_TRIGGER = 10_000
EVENTS_PER_FILE = 1000
_LINES_PER_PART = 20_000
# By default, Spark ignores a new file whose modification time is over a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


def is_finished(file_name_col: str) -> Column:
    """Check whether a file is complete. Producers write to a temporary name, such as ``x.json.tmp``, then rename."""
    return col(file_name_col).endswith(FINISHED_SUFFIX)


def parse_events(
    lines: DataFrame, fields: Sequence[str] = schemas.EVENT_FIELDS
) -> DataFrame:
    """Parse lines (``file_name``, ``body``) into ``source_file`` and one string column per field, named in lowercase.

    Blank lines are skipped. Any other line that is not a single complete JSON object produces a row of nulls.
    """
    parsed_df = lines.filter(~records.is_blank("body")).withColumn(
        "parsed", records.parse_json_line(records.quote_numbers("body"), fields)
    )
    return parsed_df.withColumn("event", records.get_single_object("parsed")).select(
        col("file_name").alias("source_file"),
        *(
            records.get_member_text("event", "body", field).alias(field.lower())
            for field in fields
        ),
    )


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    fields: Sequence[str] = schemas.EVENT_FIELDS,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream events from the completed files in a landing folder, reading every field as a string.

    A backlog is processed oldest first in micro-batches of ``files_per_trigger`` files, so a restart replays only one.
    """
    files.make_folder(spark, landing_dir)
    if hidden_files := list_hidden_files(spark, landing_dir):
        log.warning(
            "Spark cannot read these landed files until they are renamed: %s",
            ", ".join(hidden_files),
        )
    reader = spark.readStream.options(
        lineSep="\n", maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=files_per_trigger
    )
    with limit_listing_parallelism(spark):
        lines = reader.text(
            landing_dir,
            pathGlobFilter=f"{{*{FINISHED_SUFFIX},part-*.txt}}",
            recursiveFileLookup=True,
        )
    path = _url_decode_path(col("_metadata.file_path"))
    partition_value = _url_decode_path(
        regexp_extract(path, r"/file_name=([^/]*)/[^/]*\z", 1)
    )
    file_name = when(
        path.endswith(FINISHED_SUFFIX), substring_index(path, "/", -1)
    ).otherwise(partition_value)
    file_lines_df = lines.select(
        col("value").alias("body"), file_name.alias("file_name")
    )
    return parse_events(file_lines_df.filter(is_finished("file_name")), fields)


def list_hidden_files(spark: SparkSession, landing_dir: str) -> list[str]:
    """List the completed files that Spark ignores because their names start with an underscore or a dot."""
    finished_files = (
        name
        for name in files.children(spark, landing_dir)
        if name.endswith(FINISHED_SUFFIX)
    )
    return sorted(
        name
        for name in finished_files
        if name.startswith(".") or name.startswith("_") and "=" not in name
    )


def _url_decode_path(path: Column) -> Column:
    return try_url_decode(replace(path, lit("+"), lit("%2B")))


def with_arrival_columns(events: DataFrame, batch_id: int) -> DataFrame:
    """Add any ingestion metadata columns that the source did not supply to a micro-batch."""
    defaults = {
        "source_file": "''",
        "line_no": "monotonically_increasing_id()",
        "batch_id": f"{batch_id:d}L",
        "ingested_at": f"TIMESTAMP_NTZ '{clock.now():%Y-%m-%d %H:%M:%S.%f}'",
    }
    missing_columns = (
        f"{expr} AS {name}"
        for name, expr in defaults.items()
        if name not in events.columns
    )
    return events.toDF(*map(str.lower, events.columns)).selectExpr(
        *missing_columns, "*"
    )


def to_landing_schema(events: DataFrame) -> DataFrame:
    """Rename bronze event columns to the field names used in landing files."""
    return events.withColumnsRenamed(
        dict(zip(schemas.EVENT_COLUMNS, schemas.EVENT_FIELDS))
    )


def land(
    events: DataFrame, landing_dir: str, events_per_file: int = EVENTS_PER_FILE
) -> None:
    """Append events to a landing folder. Spark moves the files into place only once they are complete."""
    to_landing_schema(events).write.mode("append").options(
        maxRecordsPerFile=events_per_file, ignoreNullFields=False
    ).json(landing_dir)


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the events written by ``land`` as a batch DataFrame."""
    schema = ", ".join(f"{field} string" for field in schemas.EVENT_FIELDS)
    return spark.read.schema(schema).json(landing_dir).toDF(*schemas.EVENT_COLUMNS)


def restore_landing_files(lines: DataFrame, landing_dir: str) -> None:
    """Restore archived lines (``file_name``, ``line_no``, ``body``) to a landing folder.

    Each file becomes a partition directory, so large files can be written in parallel and any file name is safe.
    """
    partitioned_df = lines.repartition(
        "file_name", F.expr(f"line_no div {_LINES_PER_PART}")
    )
    sorted_df = partitioned_df.sortWithinPartitions("file_name", "line_no").select(
        "body", "file_name"
    )
    sorted_df.write.mode("append").partitionBy("file_name").text(landing_dir)
