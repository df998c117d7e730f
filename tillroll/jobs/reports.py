"""Registry of named audit and analysis reports, each paired with its input table."""

from pyspark.sql import DataFrame

from tillroll.jobs import silver, totals
from tillroll.jobs.home import Home
from tillroll.operators import (
    audits,
    baskets,
    customer_models,
    estimates,
    quality_log,
    retention,
    sales,
    star,
)


def _read_events(home: Home) -> DataFrame:
    return home.bronze.read()


def _build_fact_sales(home: Home) -> DataFrame:
    return star.fact_sales(silver.lines(home))


def _read_quality_runs(home: Home) -> DataFrame:
    return home.quality_runs.read()


_REPORTS = {
    "duplicate_lines": (_read_events, audits.duplicate_lines),
    "late_arrivals": (_read_events, audits.late_arrivals),
    "inconsistent_invoices": (silver.lines, audits.inconsistent_invoices),
    "critical_batches": (_read_quality_runs, quality_log.critical_batches),
    "quality_trend": (_read_quality_runs, quality_log.daily_trend),
    "months": (_build_fact_sales, sales.monthly_summary),
    "cancellation_gap": (_build_fact_sales, sales.cancellation_gap),
    "return_rates": (_build_fact_sales, sales.return_rates),
    "top_products_by_country": (_build_fact_sales, sales.top_products_by_country),
    "order_values": (totals.invoices, estimates.order_value_quantiles),
    "repeat_rate": (_build_fact_sales, retention.repeat_rate),
    "cohorts": (_build_fact_sales, retention.cohorts),
    "baskets": (_build_fact_sales, baskets.frequent_sets),
    "segments": (_build_fact_sales, customer_models.segments),
    "repeat_purchase": (_build_fact_sales, customer_models.repeat_purchase),
    "value_forecast": (_build_fact_sales, customer_models.value_forecast),
}
REPORT_NAMES = tuple(_REPORTS)


def run(home: Home, name: str) -> DataFrame:
    """Run one of the reports in ``REPORT_NAMES`` on the home's current tables."""
    read_input, build_report = _REPORTS[name]
    return build_report(read_input(home))
