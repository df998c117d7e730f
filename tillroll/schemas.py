"""Column names and schemas shared across modules."""

# Sales event fields, as named by the point-of-sale systems and CSV exports.
EVENT_FIELDS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "CustomerName",
    "Country",
)
EVENT_COLUMNS = tuple(name.lower() for name in EVENT_FIELDS)

# Sort key that orders events by arrival.
ARRIVAL_ORDER = ("batch_id", "source_file", "line_no")

# Events with the same natural key are duplicates of one sales line; a later one may correct the detail columns.
LINE_IDENTITY = ("invoice_no", "stock_code", "quantity", "unit_price", "invoice_ts")
LINE_DETAILS = ("description", "customer_id", "customer_name", "country")

EVENT = ", ".join(f"{name} string" for name in EVENT_COLUMNS)
BRONZE = f"source_file string, line_no bigint, batch_id bigint, ingested_at timestamp_ntz, {EVENT}"
SHEET = (
    "invoice string, stockcode string, description string, quantity bigint, "
    "invoicedate timestamp_ntz, price double, customer_id double, country string"
)
LINE = (
    "line_key string, invoice_no string, stock_code string, description string, quantity int, "
    "unit_price double, line_amount double, invoice_ts timestamp_ntz, customer_id bigint, "
    "customer_name string, country string, is_cancellation boolean"
)
LINE_CHANGE = (
    f"{LINE}, change_type string, commit_version bigint, commit_ts timestamp_ntz"
)
INVOICE = (
    "invoice_no string, country string, customer_id bigint, customer_name string, "
    "is_cancellation boolean, last_order_date date, amount double"
)
PRODUCT = "stock_code string, description string, revenue double, units bigint"
RULE = "rule_id string, check_name string, column_name string, dimension string, critical boolean"
RULE_SETTINGS = (
    "rule_no bigint, rule_set string, column_name string, check_name string, dimension string, critical boolean, "
    "params struct<min_value double, max_value double, exact_length int, regex_text string, allowed array<string>>"
)
RULE_COUNTS = "total bigint, rows_passed bigint, rows_failed bigint"
RULE_RESULT = f"{RULE}, {RULE_COUNTS}, passed_percent double"
QUALITY_RUN = f"batch_id bigint, generated_ts string, {RULE}, {RULE_COUNTS}"


def names(schema: str) -> list[str]:
    """Return the column names of one of the flat DDL schemas above."""
    return [column.split()[0] for column in schema.split(",")]
