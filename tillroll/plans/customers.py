"""Customer behavior queries: retention, market basket analysis and spend forecasting."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import accounts, baskets, customer_models, retention
from tillroll.plans import shared_sql as sql
from tillroll.plans.star import fact_sales
from tillroll.sources.datasets import load

REPEAT_RATES_SQL = """
    WITH placed AS (
        SELECT customer_id, strftime(min(invoice_ts), '%Y-%m') AS month,
            row_number() OVER (PARTITION BY customer_id ORDER BY min(invoice_ts)) AS order_no
        FROM stored_lines WHERE customer_id IS NOT NULL AND NOT is_cancellation GROUP BY customer_id, invoice_no
    )
    SELECT month, count(*) AS orders, count(DISTINCT customer_id) AS customers,
        count(DISTINCT customer_id) FILTER (order_no > 1) AS repeat_customers,
        repeat_customers / customers AS repeat_rate
    FROM placed GROUP BY month
"""


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's buyers who have ordered more than once."""
    return retention.repeat_rate(fact_sales(spark, data_dir))


COHORTS_SQL = f"""
    WITH known AS (
        SELECT *, min(invoice_ts) OVER (PARTITION BY customer_id) AS first_seen, strftime(first_seen, '%Y-%m') AS cohort
        FROM stored_lines WHERE customer_id IS NOT NULL
    ),
    sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM known GROUP BY cohort),
    cells AS (
        SELECT cohort, date_diff('month', first_seen, invoice_ts)::INTEGER AS months_since,
            count(DISTINCT customer_id) AS active_customers, {sql.money("line_amount")} AS revenue
        FROM known GROUP BY 1, 2
    )
    SELECT cohort, months_since, cohort_size, active_customers, revenue,
        sum(revenue::DECIMAL(30, 2)) OVER (PARTITION BY cohort ORDER BY months_since) / cohort_size
            AS value_per_customer
    FROM cells JOIN sizes USING (cohort)
"""


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active customers and cumulative value per customer for each cohort (month first seen)."""
    return retention.cohorts(fact_sales(spark, data_dir))


ACCOUNT_GROUPS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT one.customer_id AS here, other.customer_id AS there
        FROM line_changes AS one JOIN line_changes AS other USING (line_key, commit_version)
        WHERE list_sort([one.change_type, other.change_type]) = ['update_postimage', 'update_preimage']
            AND one.customer_id <> other.customer_id
    ),
    reached AS (
        SELECT here, here AS there FROM links
        UNION
        SELECT reached.here, links.there FROM reached JOIN links ON reached.there = links.here
    ),
    worth AS (SELECT customer_id AS there, {sql.exact_sum("amount")} AS amount FROM invoice_state GROUP BY 1)
    SELECT here AS customer_id, min(there) AS group_id, count(*) AS group_size, {sql.money("amount")} AS group_value
    FROM reached LEFT JOIN worth USING (there) GROUP BY here
"""


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by corrections that moved lines between them, and compute each group's value."""
    return accounts.group_linked_accounts(
        load(spark, data_dir, "line_changes"), load(spark, data_dir, "invoice_state")
    )


FREQUENT_SETS_SQL = """
    WITH RECURSIVE items AS (SELECT DISTINCT invoice_no, stock_code FROM stored_lines WHERE NOT is_cancellation),
    everything AS (SELECT count(DISTINCT invoice_no) AS baskets FROM items),
    found AS (
        SELECT invoice_no, [stock_code] AS stock_codes FROM items
        UNION ALL
        SELECT invoice_no, list_append(found.stock_codes, stock_code) AS longer
        FROM found JOIN items USING (invoice_no) WHERE stock_code > found.stock_codes[-1]
        QUALIFY 200 * count(*) OVER (PARTITION BY longer) >= greatest(2000, (SELECT baskets FROM everything))
    )
    SELECT stock_codes, len(stock_codes)::INTEGER AS set_size, count(*) AS baskets,
        count(*) / (SELECT baskets FROM everything) AS support
    FROM found WHERE len(stock_codes) > 1 GROUP BY stock_codes
"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets that have at least 0.5% support and appear on at least ten invoices."""
    return baskets.frequent_sets(fact_sales(spark, data_dir))


_PURCHASES_CTE = """
    purchases AS (
        SELECT *, max(invoice_ts::DATE) OVER () - invoice_ts::DATE AS days_ago
        FROM stored_lines WHERE customer_id IS NOT NULL AND NOT is_cancellation AND quantity <= 10000
    )
"""

# The three SQL queries below omit the model's prediction column.
CUSTOMER_RFM_SQL = f"""
    WITH {_PURCHASES_CTE}
    SELECT customer_id, min(days_ago) AS recency_days, count(DISTINCT invoice_no) AS orders,
        {sql.money("line_amount")} AS spend
    FROM purchases GROUP BY customer_id
"""


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM)."""
    return customer_models.segments(fact_sales(spark, data_dir))


HOLDOUT_SPEND_SQL = f"""
    WITH {_PURCHASES_CTE}
    SELECT customer_id, {sql.money("line_amount", "days_ago >= 90")} AS past_value,
        {sql.money("line_amount", "days_ago < 90")} AS actual_value
    FROM purchases GROUP BY customer_id HAVING max(days_ago) >= 90
"""


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's forecast and actual spend for the holdout period (the last 90 days)."""
    return customer_models.value_forecast(fact_sales(spark, data_dir))


HOLDOUT_PURCHASES_SQL = f"""
    WITH {_PURCHASES_CTE}
    SELECT customer_id, count(DISTINCT invoice_no) FILTER (days_ago >= 90) AS orders,
        min(days_ago - 90) FILTER (days_ago >= 90) AS recency_days, min(days_ago) < 90 AS bought_again
    FROM purchases GROUP BY customer_id HAVING orders > 0
"""


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the holdout period (the last 90 days)."""
    return customer_models.repeat_purchase(fact_sales(spark, data_dir))
