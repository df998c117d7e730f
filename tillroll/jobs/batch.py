"""Run the four batch jobs in order. Each can also run independently, since they share only a home's tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.jobs import ingest, quality_checks, silver, star_schema
from tillroll.jobs.home import Home
from tillroll.operators.quality import Rule
from tillroll.rules import LINE_RULES


@dataclass(frozen=True)
class BatchResult:
    bronze_rows: int
    silver_rows: int
    quality_report: DataFrame
    gold_rows: dict[str, int]


def run(
    home: Home, rules: Sequence[Rule] = LINE_RULES, strict: bool = False
) -> BatchResult:
    """Load newly landed files into bronze and silver, then build the quality report and the star schema.

    In strict mode, a failed critical rule raises ``GateClosed`` and leaves the star schema unchanged.
    """
    bronze_rows = ingest.ingest_landed_files(home)
    silver_rows = silver.run(home)
    lines_df = silver.lines(home)
    report_df = quality_checks.run(home, lines_df, rules, strict)
    return BatchResult(
        bronze_rows, silver_rows, report_df, star_schema.run(home, lines_df)
    )
