"""Readers for the shop's archived datasets, each stored as one Parquet file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas

SCHEMAS = {
    "landed_events": schemas.BRONZE,
    "landing_json": "file_name string, line_no bigint, landed_at timestamp_ntz, body string",
    "export_csv": "file_name string, line_no bigint, body string",
    "workbook_rows": f"sheet string, {schemas.SHEET}",
    "stored_lines": schemas.LINE,
    "line_changes": schemas.LINE_CHANGE,
    "invoice_state": schemas.INVOICE,
    "product_state": schemas.PRODUCT,
    "quality_runs": schemas.QUALITY_RUN,
    "quality_rules": schemas.RULE_SETTINGS,
}


def path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset, using its declared schema, if any, to enforce types and skip schema inference."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path(data_dir, name))


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset in place as a streaming DataFrame."""
    # The file stream source rejects a single file path, but accepts a glob that matches only that path.
    return spark.readStream.schema(SCHEMAS[name]).parquet(path(data_dir, f"{{{name}}}"))
