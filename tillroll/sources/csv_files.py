"""CSV readers and writers for raw sales exports with per-file headers and for table exports."""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.functions import records
from tillroll.runtime import materialize
from tillroll.sources import files

# Escape quotes by doubling them, treat backslashes as literals and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Multiline CSV files cannot be split across read tasks, so cap their size.
_RECORDS_PER_FILE = 1_000_000
_REPLACED_PREFIX = "_replaced-"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name``, ``body`` and a ``line_no`` that orders the lines within each file.

    The result is materialized because a second read could split the files differently and change the numbering.
    """
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "named_struct('split', _metadata.file_block_start, 'row', monotonically_increasing_id()) AS line_no",
        "value AS body",
    )
    return materialize(lines_df, "lines")


def parse_exports(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines into one raw event per record, mapping fields by each file's own header.

    Spark's CSV reader would apply one header to all files. Fields missing from the header or the line become null,
    empty fields become empty strings, and extra fields are ignored. Multiline records are not supported.
    """
    header_names = expr(f"transform(names, name -> {records.csv_unquote('name')})")
    positions = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in schemas.EVENT_FIELDS
    )
    headers_df = (
        lines_df.groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            min_by("body", "line_no").alias("header"),
        )
        .withColumn("names", records.split_csv_fields("header"))
        .withColumn("names", header_names)
        .selectExpr("file_name", "header_no", f"array({positions}) AS positions")
    )
    fields_df = (
        lines_df.filter("body != ''")
        .join(materialize(headers_df, "headers"), "file_name")
        .filter("line_no != header_no")
        .select("positions", records.split_csv_fields("body").alias("fields"))
    )
    return fields_df.selectExpr(
        *(
            f"{records.csv_unquote(f'get(fields, positions[{index}])')} AS {name}"
            for index, name in enumerate(schemas.EVENT_COLUMNS)
        )
    )


def write(
    df: DataFrame, folder: str, single_file: bool = False, mark_empty_text: bool = True
) -> None:
    """Write CSV with a header to a staging folder, then move it into place, keeping any previous export as a backup.

    ``single_file`` writes all rows in one task and is meant for small tables. Nulls are written as empty fields;
    empty strings are written as a pair of quotes unless ``mark_empty_text`` is false.
    """
    spark = df.sparkSession
    parent, name = posixpath.split(folder)
    staging, backup = (
        posixpath.join(parent, f"{prefix}{name}-{uuid.uuid4().hex}")
        for prefix in ("_draft-", _REPLACED_PREFIX)
    )
    writer = (
        df.repartition(1).write
        if single_file
        else df.write.option("maxRecordsPerFile", _RECORDS_PER_FILE)
    )
    try:
        writer.options(**_CSV_OPTIONS, emptyValue='""' if mark_empty_text else "").csv(
            staging
        )
        is_target_available = not files.exists(spark, folder) or files.rename(
            spark, folder, backup
        )
        if not (is_target_available and files.rename(spark, staging, folder)):
            raise OSError(f"could not put the new export in place of {folder}")
    finally:
        files.remove_folder(spark, staging)


def replaced(spark: SparkSession, parent: str) -> list[str]:
    """List the backups of previous exports that ``write`` has left under ``parent``."""
    return [
        f"{parent}/{name}"
        for name in files.children(spark, parent)
        if name.startswith(_REPLACED_PREFIX)
    ]


def read(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export produced by ``write``."""
    # Unquoted empty fields are null regardless of nullValue. With Spark's default, quoted ones would be null too.
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex)
        .csv(folder)
    )
