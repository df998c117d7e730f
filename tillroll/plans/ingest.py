"""Queries that ingest landed JSON, CSV exports and the historical workbook."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillroll import schemas
from tillroll.jobs import batch, ingest, silver, star_schema
from tillroll.jobs.home import Home
from tillroll.operators import sales
from tillroll.plans import shared_sql as sql
from tillroll.runtime import materialize
from tillroll.sources import landing, workbook
from tillroll.sources.datasets import load

# From this timestamp onward, each event includes the name of its till.
TILL_ROLLOUT = "2024-09-20 00:00:00"


def _split_files(lines: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split lines into those from files that fully landed before ``cutoff`` and those from the remaining files."""
    later_lines = lines.filter(col("landed_at") >= lit(cutoff).cast("timestamp_ntz"))
    later_files = materialize(later_lines.select("file_name").distinct(), "files")
    return lines.join(later_files, "file_name", "left_anti"), lines.join(
        later_files, "file_name", "left_semi"
    )


BRONZE_EVENTS_SQL = f"""
    WITH {sql.BRONZE_CTE}
    SELECT * EXCLUDE (line_no, batch_id, ingested_at, till) FROM bronze
"""


def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived landing files into bronze and return the events, with all fields as strings."""
    home = Home.scratch(spark)
    landing.restore_landing_files(load(spark, data_dir, "landing_json"), home.landing)
    ingest.ingest_landed_files(home)
    return home.bronze.read().select("source_file", *schemas.EVENT_COLUMNS)


INGEST_RUNS_SQL = f"""
    WITH {sql.BRONZE_CTE}
    SELECT source_file, CASE WHEN ingested_at < '{TILL_ROLLOUT}' THEN 1 ELSE 2 END AS run_no, count(*) AS bronze_rows
    FROM bronze GROUP BY ALL
"""


def bronze_ingest_resume(
    spark: SparkSession, data_dir: str, first_run_at: str = TILL_ROLLOUT
) -> DataFrame:
    """Run ingestion three times with a shared checkpoint as files arrive, and report which run ingested each file."""
    home = Home.scratch(spark)
    earlier_lines, later_lines = _split_files(
        load(spark, data_dir, "landing_json"), first_run_at
    )
    last_batch_ids = []
    for new_lines in (earlier_lines, later_lines, None):
        if new_lines is not None:
            landing.restore_landing_files(new_lines, home.landing)
        ingest.ingest_landed_files(home)
        last_batch_ids.append(home.bronze.latest().number)
    run_no = "CASE " + " ".join(
        f"WHEN batch_id <= {max_id} THEN {run}"
        for run, max_id in enumerate(last_batch_ids, 1)
    )
    grouped = home.bronze.read().groupBy("source_file", expr(f"{run_no} END AS run_no"))
    return grouped.agg(F.count("*").alias("bronze_rows"))


TILLS_BY_LOAD_SQL = f"""
    WITH {sql.BRONZE_CTE}
    SELECT CASE WHEN ingested_at < '{TILL_ROLLOUT}' THEN 1 ELSE 2 END AS load_no,
        CASE WHEN ingested_at >= '{TILL_ROLLOUT}' THEN bronze.till END AS till,
        count(*) AS bronze_rows, count(invoiceno) AS with_invoice
    FROM bronze GROUP BY 1, 2
"""


def bronze_schema_growth(
    spark: SparkSession, data_dir: str, rollout_at: str = TILL_ROLLOUT
) -> DataFrame:
    """Evolve the bronze schema by appending events with the new Till field, then count rows by load and till."""
    home = Home.scratch(spark)
    lines = load(spark, data_dir, "landing_json")
    earlier_lines, later_lines = _split_files(
        lines.filter(landing.is_finished("file_name")), rollout_at
    )
    ingest.append_bronze(home, landing.parse_events(earlier_lines))
    ingest.append_bronze(
        home, landing.parse_events(later_lines, [*schemas.EVENT_FIELDS, "Till"])
    )
    grouped = home.bronze.read().groupBy(expr("int(batch_id) AS load_no"), "till")
    return grouped.agg(
        F.count("*").alias("bronze_rows"), F.count("invoiceno").alias("with_invoice")
    )


BATCH_RUN_SUMMARY_SQL = f"""
    WITH {sql.BRONZE_CTE}, {sql.cleaning_ctes("bronze")}
    SELECT (SELECT count(*) FROM bronze) AS bronze_rows, count(*) AS silver_rows,
        count(*) FILTER (unit_price < 0.01) AS critical_rows,
        count(DISTINCT stock_code) AS products, count(DISTINCT invoice_ts::DATE) AS dates,
        {sql.money("line_amount", "NOT is_cancellation")} AS total_revenue,
        count(DISTINCT invoice_no) FILTER (NOT is_cancellation) AS total_orders,
        {sql.quotient(sql.exact_sum("line_amount", "NOT is_cancellation"), "total_orders")} AS avg_order_value
    FROM lines
"""


def batch_medallion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four batch jobs on the archived landing files and summarize each job's output."""
    home = Home.scratch(spark)
    landing.restore_landing_files(load(spark, data_dir, "landing_json"), home.landing)
    result = batch.run(home)
    counts = {
        "bronze_rows": result.bronze_rows,
        "silver_rows": result.silver_rows,
        "critical_rows": result.quality_report.select("critical_violations").scalar(),
        "products": result.gold_rows["dim_product"],
        "dates": result.gold_rows["dim_date"],
    }
    return star_schema.read(home, "kpi_overview").select(
        *(lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        "total_revenue",
        "total_orders",
        "avg_order_value",
    )


_CSV_COLUMNS = ", ".join(
    f"fields[list_position(header, '{name}')] AS {name.lower()}"
    for name in schemas.EVENT_FIELDS
)
CSV_EVENTS_SQL = f"""
    WITH split AS (
        SELECT *, list_transform(
            regexp_extract_all(body || ',', '("([^"]|"")*"|[^,]*),', 1),
            lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
        FROM export_csv
    ),
    headed AS (
        SELECT *, first(fields) OVER file AS header, row_number() OVER file AS position
        FROM split WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    )
    SELECT {_CSV_COLUMNS} FROM headed WHERE position > 1 AND body <> ''
"""


def csv_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw CSV exports into a landing directory and return the landed events."""
    home = Home.scratch(spark)
    ingest.replay_csv(home, load(spark, data_dir, "export_csv"))
    return landing.read_landed(spark, home.landing)


CONFORMED_WORKBOOK_SQL = """
    SELECT nullif(invoice, '') AS invoiceno, nullif(stockcode, '') AS stockcode, nullif(description, '') AS description,
        quantity, strftime(invoicedate, '%Y-%m-%d %H:%M:%S') AS invoicedate, price AS unitprice,
        customer_id AS customerid, nullif(country, '') AS country
    FROM workbook_rows
"""


def _conform_workbook(spark: SparkSession, data_dir: str) -> Home:
    home = Home.scratch(spark)
    ingest.conform_workbook(
        home, *workbook.split_sheets(load(spark, data_dir, "workbook_rows"))
    )
    return home


def workbook_conform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the workbook's sheets as a single raw CSV with the landing schema and return its rows."""
    numeric_types = {
        "quantity": "bigint",
        "unitprice": "double",
        "customerid": "double",
    }
    conformed = ingest.read_conformed_workbook(_conform_workbook(spark, data_dir))
    return conformed.withColumns(
        {name: col(name).cast(data_type) for name, data_type in numeric_types.items()}
    )


WORKBOOK_MONTHS_SQL = f"""
    WITH lines AS (
        SELECT DISTINCT regexp_replace(coalesce(invoice, ''), '^ +| +$', '', 'g') AS invoice_no,
            regexp_replace(coalesce(stockcode, ''), '^ +| +$', '', 'g') AS stock_code,
            quantity, price, date_trunc('second', invoicedate) AS invoice_ts,
            round((quantity * price)::VARCHAR::DECIMAL(38, 18), 2) AS amount,
            invoice_no LIKE 'C%' OR quantity < 0 AS cancelled
        FROM workbook_rows
        WHERE invoicedate IS NOT NULL AND isfinite(price) AND price > 0 AND try_cast(quantity AS INTEGER) <> 0
    )
    SELECT strftime(invoice_ts, '%Y-%m') AS month, count(*) AS lines, count(*) FILTER (cancelled) AS cancelled_lines,
        {sql.money("amount", "NOT cancelled")} AS revenue, count(DISTINCT invoice_no) FILTER (NOT cancelled) AS orders
    FROM lines GROUP BY 1
"""


def workbook_to_gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbook through CSV, landing, bronze and silver, and return a monthly summary of the fact table."""
    home = _conform_workbook(spark, data_dir)
    with suppress(ingest.NoRecords):
        ingest.replay_workbook(home)
    ingest.ingest_landed_files(home)
    silver.run(home)
    return sales.monthly_summary(star_schema.write_fact(home, silver.lines(home)))
