"""Clean raw text events into sales lines: type casting, validation, key generation and deduplication."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct, trim

from tillroll import schemas
from tillroll.functions import parsing
from tillroll.operators import matching
from tillroll.operators.fold import fold

# Conditions a typed row must meet to be a valid sales line, keyed by rejection reason.
VALIDITY_CONDITIONS = {
    "invoice_no": "invoice_no IS NOT NULL",
    "stock_code": "stock_code IS NOT NULL",
    "invoice_ts": "invoice_ts IS NOT NULL",
    "unit_price": "(unit_price > 0) IS TRUE",
    "quantity": "(quantity != 0) IS TRUE",
}
IS_VALID = " AND ".join(VALIDITY_CONDITIONS.values())
IS_CANCELLED_INVOICE = "startswith(invoice_no, 'C')"

# A line's natural key, used for grouping. Events arrive roughly in time order, so sorting by timestamp first is cheap.
IDENTITY_BY_TIME = ("invoice_ts", "invoice_no", "stock_code", "quantity", "unit_price")

# Join key for merges. Pipe characters in an invoice number or stock code can cause line_key collisions, which the
# number of pipes in the invoice number resolves.
MERGE_KEY = ("line_key", "invoice_bars")

_LINE_COLUMNS = schemas.names(schemas.LINE)


def cast_events(events: DataFrame) -> DataFrame:
    """Cast events to typed rows and add the amount and cancellation flag. Bad values become null; no row is dropped.

    Event column names are case-insensitive and the customer name is optional. Other columns are passed through.
    """
    column_lookup = {name.lower(): name for name in events.columns}
    passthrough_columns = [
        name for name in events.columns if name.lower() not in schemas.EVENT_COLUMNS
    ]
    parsed = events.select(
        *passthrough_columns,
        trim(column_lookup["invoiceno"]).alias("invoice_no"),
        trim(column_lookup["stockcode"]).alias("stock_code"),
        trim(column_lookup["description"]).alias("description"),
        parsing.parse_integer(column_lookup["quantity"], "int").alias("quantity"),
        parsing.parse_finite_double(column_lookup["unitprice"]).alias("unit_price"),
        parsing.parse_timestamp_ntz(column_lookup["invoicedate"]).alias("invoice_ts"),
        parsing.parse_integer(column_lookup["customerid"], "bigint").alias(
            "customer_id"
        ),
        expr(f"trim({column_lookup.get('customername', 'NULL')}) AS customer_name"),
        trim(column_lookup["country"]).alias("country"),
    )
    return _with_derived_values(parsed)


def prune_details(events: DataFrame, required_columns: Collection[str]) -> DataFrame:
    """Null out the line detail columns that are not required, so they are neither read nor shuffled.

    Spark cannot prune them itself because deduplication packs the detail columns into a single struct.
    """
    unused_columns = {
        name.replace("_", "")
        for name in schemas.LINE_DETAILS
        if name not in required_columns
    }
    return events.withColumns(
        {
            name: expr("string(NULL)")
            for name in events.columns
            if name.lower() in unused_columns
        }
    )


def _with_derived_values(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "round(quantity * unit_price, 2) AS line_amount",
        f"{IS_CANCELLED_INVOICE} OR quantity < 0 AS is_cancellation",
    )


def _filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter without predicate pushdown. Spark would push a plain filter below the casts and parse each field twice."""
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(true), array())) AS kept"
    ).drop("kept")


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the typed rows that are valid sales lines."""
    return _filter_without_pushdown(df, IS_VALID)


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return the invalid raw events unchanged, with every failed condition listed in ``reasons``."""
    reasons_sql = ", ".join(
        f"IF({condition}, NULL, '{name}')"
        for name, condition in VALIDITY_CONDITIONS.items()
    )
    rejected = _filter_without_pushdown(
        cast_events(events.withColumn("raw", struct("*"))), f"NOT ({IS_VALID})"
    )
    return rejected.selectExpr("raw.*", f"concat_ws(',', {reasons_sql}) AS reasons")


def line_key() -> Column:
    """Return the hex SHA-256 of a line's five natural key columns, cast to strings and joined with ``||``."""
    key_columns_sql = "invoice_no, stock_code, string(quantity), string(unit_price), nvl(string(invoice_ts), '')"
    # The hash is never null. Marking it non-nullable with nvl stops joins from recomputing it in a null check.
    return expr(f"nvl(sha2(concat_ws('||', {key_columns_sql}), 256), '')")


def keyed(df: DataFrame) -> DataFrame:
    """Add the ``line_key`` column to typed rows."""
    return df.withColumn("line_key", line_key())


def with_merge_key(lines: DataFrame) -> DataFrame:
    """Add ``invoice_bars`` to keyed lines, so they have both ``MERGE_KEY`` columns."""
    return lines.withColumn(
        "invoice_bars",
        expr("nvl(length(invoice_no) - length(replace(invoice_no, '|')), 0)"),
    )


def deduplicate_lines(
    df: DataFrame,
    detail_columns: Sequence[str] = (),
    per_batch: bool = False,
    copied: matching.KeyHashFilter | None = None,
) -> DataFrame:
    """Deduplicate typed rows by natural key (null-safe), taking ``detail_columns`` from the latest record.

    ``batch_id`` is the first batch that contained the line. With ``per_batch``, each batch is deduplicated separately.
    ``copied`` selects the keys that may have duplicates, so only those rows are sorted and shuffled.
    """
    key, min_columns = (
        ([*IDENTITY_BY_TIME, "batch_id"], [])
        if per_batch
        else (IDENTITY_BY_TIME, ["batch_id"])
    )
    lines = fold(
        copied.among(df) if copied else df,
        key,
        least=min_columns,
        latest=detail_columns,
        order=schemas.ARRIVAL_ORDER,
    )
    if copied:
        lines = copied.others(df).select(*lines.columns).unionByName(lines)
    return _with_derived_values(lines)


def batch_rows(events: DataFrame) -> DataFrame:
    """Return the latest record per natural key and batch, with its ``line_key``. Invalid rows are included."""
    deduplicated = keyed(
        deduplicate_lines(cast_events(events), schemas.LINE_DETAILS, per_batch=True)
    )
    return deduplicated.selectExpr(*_LINE_COLUMNS, "batch_id")


def sales_lines(
    events: DataFrame,
    per_batch: bool = False,
    copied: matching.KeyHashFilter | None = None,
) -> DataFrame:
    """Return the valid sales lines, keeping the latest record and its ``batch_id`` for each natural key.

    With ``per_batch``, each batch is deduplicated separately. ``copied`` selects the keys that may have duplicates,
    so only those rows are sorted and shuffled.
    """
    key = [*IDENTITY_BY_TIME, *(["batch_id"] if per_batch else [])]
    value_columns = [
        name for name in (*schemas.LINE_DETAILS, "batch_id") if name not in key
    ]
    valid_rows = filter_valid(cast_events(events))
    deduplicated = fold(
        copied.among(valid_rows) if copied else valid_rows,
        key,
        latest=value_columns,
        order=schemas.ARRIVAL_ORDER,
    )
    if copied:
        deduplicated = (
            copied.others(valid_rows)
            .select(*key, *value_columns)
            .unionByName(deduplicated)
        )
    return keyed(_with_derived_values(deduplicated)).selectExpr(
        *_LINE_COLUMNS, "batch_id"
    )
