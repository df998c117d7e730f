"""Test data builders and helpers for collecting and comparing results."""

import hashlib
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll import schemas

NOON = datetime(2024, 7, 1, 12)


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def event(
    invoiceno: str | None = "1", stockcode: str | None = "MUG", **overrides
) -> dict:
    """Build a raw event with valid defaults and optional field overrides."""
    fields = {
        "batch_id": 1,
        "ingested_at": NOON,
        "invoiceno": invoiceno,
        "stockcode": stockcode,
        "description": "Mug",
        "quantity": "2",
        "invoicedate": str(NOON),
        "unitprice": "2.5",
        "customerid": "7",
        "customername": "Customer Seven",
        "country": "France",
    }
    return fields | overrides


def make_bronze_rows(events: Iterable[dict]) -> list[dict]:
    """Convert events to bronze rows, with one source file per batch."""
    return [
        {"source_file": f"{row['batch_id']:03}.json", "line_no": line_no} | row
        for line_no, row in enumerate(events, 1)
    ]


def bronze(spark: SparkSession, *events: dict) -> DataFrame:
    return make_df(spark, schemas.BRONZE, make_bronze_rows(events))


def make_line(
    invoice_no="1",
    stock_code="MUG",
    quantity=2,
    unit_price=2.5,
    invoice_ts=NOON,
    **overrides,
) -> dict:
    """Build a silver row. The defaults match the cleaned output of ``event()``."""
    key_fields = dict(
        zip(
            schemas.LINE_IDENTITY,
            (invoice_no, stock_code, quantity, unit_price, invoice_ts),
            strict=True,
        )
    )
    other_fields = {
        "line_key": sha256("||".join(map(str, key_fields.values()))),
        "description": "Mug",
        "line_amount": round(quantity * unit_price, 2),
        "customer_id": 7,
        "customer_name": "Customer Seven",
        "country": "France",
        "is_cancellation": invoice_no.startswith("C") or quantity < 0,
    }
    return key_fields | other_fields | overrides


def lines(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.LINE, rows)


def make_change(
    version: int, change_type: str, row_image: dict, commit_ts: datetime = NOON
) -> dict:
    return row_image | {
        "change_type": change_type,
        "commit_version": version,
        "commit_ts": commit_ts,
    }


def result(
    batch_id: int,
    rule_id: str,
    total: int,
    failed: int,
    generated_ts: str = str(NOON),
    **overrides,
) -> dict:
    """Build a row of the data quality run log."""
    check_name, column_name, dimension = rule_id.split("::")
    values = (
        batch_id,
        generated_ts,
        rule_id,
        check_name,
        column_name,
        dimension,
        False,
        total,
        total - failed,
        failed,
    )
    return (
        dict(zip(schemas.names(schemas.QUALITY_RUN), values, strict=True)) | overrides
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def collect_list(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars if there is only one column."""
    selected_df = df.select(*columns) if columns else df
    return [row[0] if len(row) == 1 else tuple(row) for row in selected_df.collect()]


def collect_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Collect rows into a Counter for comparisons that ignore order but count duplicates."""
    return Counter(
        collect_list(rows, *columns) if isinstance(rows, DataFrame) else rows
    )


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def run_sql(query: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet datasets in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for dataset in data_dir.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {dataset.stem} AS FROM '{dataset}'")
        rows = connection.execute(query).fetchall()
        return [column[0] for column in connection.description], rows


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: Path, in_order: bool = False
) -> None:
    columns, expected = run_sql(query, data_dir)
    assert sorted(df.columns) == sorted(columns)
    container = list if in_order else Counter
    assert container(map(_normalise_value, df.select(*columns).collect())) == container(
        map(_normalise_value, expected)
    )


def _normalise_value(value):
    """Round floats to 13 significant digits, since Spark and DuckDB may divide in a different order."""
    if isinstance(value, list | tuple):
        return tuple(map(_normalise_value, value))
    return float(f"{value:.13g}") if isinstance(value, float) else value
