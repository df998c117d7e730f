"""Queries that replay archived rows through a streaming job and return its output table.

Input batches are replayed one at a time; for each, the job resumes from its checkpoint and runs one trigger. If
``fresh`` is set, all but the last ``fresh`` batches arrive together as a backlog. This does not affect the results.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, struct

from tillroll.functions import money
from tillroll.jobs import quality_checks, silver, totals
from tillroll.jobs.home import Home
from tillroll.operators import quality_log, snapshot
from tillroll.plans import shared_sql as sql
from tillroll.plans.changes import INVOICE_DELTAS_SQL, PRODUCT_DELTAS_SQL
from tillroll.plans.quality import BATCH_SCORES_SQL
from tillroll.sources import landing
from tillroll.sources.datasets import load
from tillroll.streaming import from_changes, from_events, replay
from tillroll.streaming.job import StreamJob
from tillroll.streaming.medallion import Medallion

STREAMED_INVOICES_SQL = f"""
    WITH {sql.LANDED_CTES}, {sql.feed("(SELECT * FROM lines LIMIT 0)")},
    last_batch AS (
        SELECT invoice_no, {sql.prefer_new_value("country")}, {sql.prefer_new_value("customer_id")},
            {sql.prefer_new_value("customer_name")}, invoice_no LIKE 'C%' AS is_cancellation,
            max(invoice_ts)::DATE AS last_order_date
        FROM (SELECT * FROM feed QUALIFY batch_id = max(batch_id) OVER (PARTITION BY invoice_no))
        GROUP BY invoice_no
    )
    SELECT * FROM last_batch
    JOIN (SELECT invoice_no, {sql.money("line_amount")} AS amount FROM lines GROUP BY 1) USING (invoice_no)
"""


def stream_medallion_job(
    spark: SparkSession, data_dir: str, fresh: int | None = None
) -> DataFrame:
    """Run the medallion streaming job over the archived events and return its per-invoice totals.

    The job also writes bronze, silver with its change feed, the product totals, the quality tables and the snapshot.
    """
    job = Medallion(Home.scratch(spark))
    for events in replay.replay_batches(spark, data_dir, "landed_events", fresh):
        job.drain(events)
    return totals.invoices(job.home)


def stream_landing_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the medallion streaming job on a landing folder of raw JSON Lines files and return the dashboard snapshot."""
    home = Home.scratch(spark)
    landing.restore_landing_files(load(spark, data_dir, "landing_json"), home.landing)
    Medallion(home).drain()
    return snapshot.flatten_payload(home.snapshot.read())


class _PlannedStop(Exception):
    """Raised to simulate a crash during a recovery test."""


class _StopsBeforeGold(Medallion):
    """A medallion job that fails after committing a batch to silver but before updating gold."""

    def update_gold(self) -> None:
        raise _PlannedStop


STREAMED_TABLE_TOTALS_SQL = f"""
    WITH {sql.LANDED_CTES}
    SELECT (SELECT count(*) FROM landed_events) AS bronze_rows,
        count(*) AS silver_rows, {sql.money("line_amount")} AS silver_amount,
        count(DISTINCT invoice_no) AS invoices, silver_amount AS invoice_amount,
        count(DISTINCT stock_code) AS products, silver_amount AS product_revenue,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        (SELECT count(DISTINCT batch_id) FROM typed) AS batches,
        (SELECT count(DISTINCT (batch_id, {sql.IDENTITY})) FROM typed) AS rows_checked,
        (SELECT max(batch_id) FROM typed) AS snapshot_version
    FROM lines
"""


def stream_medallion_restart(
    spark: SparkSession, data_dir: str, fresh: int | None = None
) -> DataFrame:
    """Test recovery: fail the medallion job on every fourth input batch, restart it, and return each table's totals.

    Each run creates a new ``Home``, so its only state comes from the checkpoint and the stored tables.
    """
    path = Home.scratch(spark).path
    for batch_index, events in enumerate(
        replay.replay_batches(spark, data_dir, "landed_events", fresh)
    ):
        if batch_index % 4 == 0:
            _run_until_injected_failure(Home(spark, path), events)
        Medallion(Home(spark, path)).drain(events)
    return _table_totals(Home(spark, path))


def _run_until_injected_failure(home: Home, events: DataFrame) -> None:
    """Run the job until the injected failure occurs. Only an empty stream may finish without it."""
    try:
        _StopsBeforeGold(home).drain(events)
    except StreamingQueryException as exc:
        if _PlannedStop.__name__ not in str(exc):
            raise
    else:
        if home.bronze.exists():
            raise RuntimeError("the drill did not stop between silver and gold")


def _table_totals(home: Home) -> DataFrame:
    row_count = count("*")
    metric_dfs = [
        home.bronze.read().agg(row_count.alias("bronze_rows")),
        silver.lines(home).agg(
            row_count.alias("silver_rows"),
            money.total("line_amount").alias("silver_amount"),
        ),
        totals.invoices(home).agg(
            row_count.alias("invoices"), money.total("amount").alias("invoice_amount")
        ),
        totals.products(home).agg(
            row_count.alias("products"),
            money.total("revenue").alias("product_revenue"),
            expr("coalesce(sum(units), 0) AS units"),
        ),
        quality_log.overall(quality_checks.control(home)).select(
            "batches", "rows_checked"
        ),
        home.snapshot.read().select("snapshot_version"),
    ]
    subqueries = {
        f"part{index}": df.select(struct("*")).scalar()
        for index, df in enumerate(metric_dfs)
    }
    return (
        home.spark.range(1, numPartitions=1)
        .withColumns(subqueries)
        .select(*(f"{name}.*" for name in subqueries))
    )


def _replay(
    job: StreamJob, data_dir: str, fresh: int | None, dataset: str = "landed_events"
) -> DataFrame:
    for stream in replay.replay_batches(job.home.spark, data_dir, dataset, fresh):
        job.drain(stream)
    return job.result()


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, fresh: int | None = None
) -> DataFrame:
    """Upsert an event stream into silver, keeping the latest record for each line, including late arrivals."""
    return _replay(from_events.SilverUpsert(Home.scratch(spark)), data_dir, fresh)


PRODUCT_SUMS_SQL = f"""
    WITH {sql.LANDED_CTES}
    SELECT stock_code, {sql.money("line_amount")} AS revenue, sum(quantity)::BIGINT AS units FROM lines GROUP BY 1
"""


def stream_gold_product(
    spark: SparkSession, data_dir: str, fresh: int | None = None
) -> DataFrame:
    """Incrementally aggregate revenue and units by product from an event stream."""
    return _replay(from_events.ProductTotals(Home.scratch(spark)), data_dir, fresh)


STREAMED_RULE_TOTALS_SQL = f"""
    SELECT rule_id, check_name, column_name, dimension, critical, sum(total)::BIGINT AS total,
        sum(rows_passed)::BIGINT AS rows_passed, sum(rows_failed)::BIGINT AS rows_failed,
        {sql.percent("sum(rows_passed)", "sum(total)")} AS passed_percent,
        count(*) AS batches, max(batch_id) AS last_batch_id
    FROM ({BATCH_SCORES_SQL}) GROUP BY 1, 2, 3, 4, 5
"""


def stream_quality_control(
    spark: SparkSession, data_dir: str, fresh: int | None = None
) -> DataFrame:
    """Return each rule's cumulative pass rate over an event stream. Failures are recorded but never stop the stream."""
    return _replay(
        from_events.QualityControl(Home.scratch(spark)), data_dir, fresh
    ).drop("updated_ts")


HEADLINE_HISTORY_SQL = f"""
    WITH {sql.LANDED_CTES},
    sales AS (
        SELECT invoice_no, line_amount, min(batch_id) AS first_batch
        FROM valid WHERE invoice_no NOT LIKE 'C%' GROUP BY {sql.IDENTITY}, line_amount
    )
    SELECT batch_id AS snapshot_version, {sql.money("line_amount")} AS total_revenue,
        count(DISTINCT invoice_no) AS total_orders,
        {sql.quotient(sql.exact_sum("line_amount"), "total_orders")} AS avg_order_value
    FROM (SELECT DISTINCT batch_id FROM landed_events) LEFT JOIN sales ON first_batch <= batch_id GROUP BY batch_id
"""


def stream_dashboard_history(
    spark: SparkSession, data_dir: str, fresh: int | None = None
) -> DataFrame:
    """Return the dashboard's headline KPIs as of each batch."""
    return _replay(from_events.DashboardHistory(Home.scratch(spark)), data_dir, fresh)


COUNTRY_TOTALS_SQL = f"""
    WITH {sql.LANDED_CTES}
    SELECT country, count(*) AS lines, {sql.money("line_amount")} AS revenue, count(DISTINCT invoice_no) AS orders
    FROM lines GROUP BY country
"""


def stream_country_rollup(
    spark: SparkSession, data_dir: str, fresh: int | None = None
) -> DataFrame:
    """Aggregate lines, revenue and orders by country, applying corrections to a line's country."""
    return _replay(from_events.CountryRollup(Home.scratch(spark)), data_dir, fresh)


DAILY_SALES_SQL = f"""
    WITH {sql.LANDED_CTES}
    SELECT invoice_ts::DATE AS sale_date, count(*) AS lines, sum(quantity)::BIGINT AS units,
        {sql.money("line_amount")} AS revenue
    FROM lines WHERE NOT is_cancellation GROUP BY 1
"""


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, fresh: int | None = None
) -> DataFrame:
    """Aggregate sales by invoice date, updating past dates when late lines arrive."""
    return _replay(from_events.DailyRevenue(Home.scratch(spark)), data_dir, fresh)


EXACT_COUNTRY_COUNTS_SQL = f"""
    WITH {sql.LANDED_CTES}
    SELECT country, count(*) AS valid_rows, count(DISTINCT customer_id) AS customers,
        count(DISTINCT invoice_no) AS invoices
    FROM valid GROUP BY country
"""


def stream_approx_customers(
    spark: SparkSession, data_dir: str, fresh: int | None = None
) -> DataFrame:
    """Return approximate distinct customer and invoice counts by country over an event stream."""
    return _replay(from_events.CountryReach(Home.scratch(spark)), data_dir, fresh)


CUSTOMER_VALUES_SQL = f"""
    WITH {sql.SIGNED_CHANGES_CTE}
    SELECT customer_id, {sql.money("amount", "commit_version IS NULL")} AS opening_value,
        {sql.money("amount", "commit_version IS NOT NULL")} AS net_change,
        {sql.money("amount")} AS lifetime_value, max(commit_version) AS last_version
    FROM (
        SELECT customer_id, amount, NULL AS commit_version FROM invoice_state
        UNION ALL SELECT customer_id, sign * line_amount, commit_version FROM signed
    )
    WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def stream_customer_rollup(
    spark: SparkSession, data_dir: str, fresh: int | None = None
) -> DataFrame:
    """Compute each customer's lifetime value from the per-invoice totals and a streamed change feed."""
    job = from_changes.CustomerRollup(Home.scratch(spark))
    job.open(load(spark, data_dir, "invoice_state"))
    return _replay(job, data_dir, fresh, "line_changes")


REPLICA_LINES_SQL = f"""
    SELECT {sql.LINE_COLUMNS}, commit_version
    FROM line_changes WHERE change_type IN ('delete', 'update_postimage', 'insert')
    QUALIFY change_type <> 'delete' AND 1 = row_number() OVER (
        PARTITION BY line_key ORDER BY commit_version DESC, change_type <> 'delete', change_type = 'insert')
"""


def stream_change_replica(
    spark: SparkSession, data_dir: str, fresh: int | None = None
) -> DataFrame:
    """Replicate the changed lines by applying a streamed change feed, including deletes."""
    return _replay(
        from_changes.Replica(Home.scratch(spark)), data_dir, fresh, "line_changes"
    )


VERSION_SNAPSHOTS_SQL = f"""
    WITH invoice_moves AS (SELECT * FROM invoice_state UNION ALL BY NAME ({INVOICE_DELTAS_SQL})),
    product_moves AS (SELECT * FROM product_state UNION ALL BY NAME ({PRODUCT_DELTAS_SQL})),
    versions AS (SELECT DISTINCT commit_version AS shown FROM invoice_moves WHERE commit_version IS NOT NULL),
    invoices AS (
        SELECT shown, country, customer_id, bool_or(is_cancellation) OVER invoice AS cancelled,
            sum(amount::DECIMAL(30, 8)) OVER invoice AS net
        FROM versions JOIN invoice_moves ON coalesce(commit_version <= shown, true)
        WINDOW invoice AS (PARTITION BY shown, invoice_no)
        QUALIFY row_number() OVER (PARTITION BY shown, invoice_no ORDER BY commit_version DESC NULLS LAST) = 1
    ),
    entries (snapshot_version, section, label, amount, tally) AS (
        SELECT shown, 'overview', NULL, {sql.money("net", "NOT cancelled")}, count(*) FILTER (NOT cancelled)
            FROM invoices GROUP BY shown
        UNION ALL SELECT shown, 'per_customer', NULL,
                {sql.quotient(sql.exact_sum("net", "NOT cancelled"), "count(DISTINCT customer_id)")},
                count(DISTINCT customer_id)
            FROM invoices GROUP BY shown
        UNION ALL SELECT shown, 'country', country, {sql.money("net")}, count(*) FROM invoices GROUP BY shown, country
        UNION ALL SELECT shown, 'customers', customer_id::VARCHAR, {sql.money("net")}, count(*)
            FROM invoices WHERE customer_id IS NOT NULL GROUP BY shown, customer_id
        UNION ALL SELECT shown, 'top_products', stock_code, {sql.money("revenue")}, sum(units)::BIGINT
            FROM versions JOIN product_moves ON coalesce(commit_version <= shown, true) GROUP BY shown, stock_code
    )
    SELECT *, (row_number() OVER ranking)::INTEGER AS rank FROM entries
    WINDOW ranking AS (PARTITION BY snapshot_version, section ORDER BY amount DESC, label NULLS FIRST)
    QUALIFY rank <= CASE section WHEN 'country' THEN 12 ELSE 10 END
"""


def rollup_snapshot_job(
    spark: SparkSession, data_dir: str, fresh: int | None = None
) -> DataFrame:
    """Return the dashboard snapshot after each change feed version, built from incrementally updated totals."""
    job = from_changes.LiveDashboard(Home.scratch(spark))
    job.open(
        load(spark, data_dir, "invoice_state"), load(spark, data_dir, "product_state")
    )
    return _replay(job, data_dir, fresh, "line_changes").select(
        "snapshot_version", *snapshot.ENTRY_COLUMNS
    )
