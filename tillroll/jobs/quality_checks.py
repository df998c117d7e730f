"""The data quality report and gate, plus the run log and control table that track results across batches."""

import uuid
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll import schemas
from tillroll.functions import clock
from tillroll.jobs.home import Home
from tillroll.operators import matching, quality, quality_log
from tillroll.operators.quality import Rule
from tillroll.rules import LINE_RULES
from tillroll.runtime import cached
from tillroll.sources.tables import SourceOffset, retry_on_conflict


class GateClosed(RuntimeError):
    """Raised when critical rules fail in strict mode."""

    def __init__(self, rule_ids: Sequence[str]):
        super().__init__(f"critical quality rules are broken: {', '.join(rule_ids)}")
        self.rule_ids = list(rule_ids)


def run(
    home: Home,
    lines_df: DataFrame,
    rules: Sequence[Rule] = LINE_RULES,
    strict: bool = False,
) -> DataFrame:
    """Evaluate the rules, write a new JSON report and return it as one row. The gate is enforced after the write."""
    now = clock.now()
    path = f"{home.quality_reports}/{now:%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    generated_at = lit(now.isoformat(timespec="seconds")).alias("generated_at")
    summary_df = quality.report(quality.evaluate(lines_df, rules)).select(
        generated_at, "*"
    )
    summary_df.write.json(path)
    report_df = home.spark.read.schema(summary_df.schema).json(path)
    enforce_quality_gate(report_df, strict)
    return report_df


def enforce_quality_gate(report_df: DataFrame, strict: bool) -> None:
    """Raise ``GateClosed`` in strict mode if the report lists a failed critical rule."""
    if strict and (failed_rule_ids := report_df.select("critical_failures").first()[0]):
        raise GateClosed(failed_rule_ids)


def score_batches(
    home: Home,
    df: DataFrame,
    rules: Sequence[Rule] = LINE_RULES,
    offset_minutes: int = clock.SHOP_OFFSET_MINUTES,
    mark: SourceOffset | None = None,
    rows_are_cached: bool = False,
) -> None:
    """Evaluate the rules for each batch of ``cleaning.batch_rows`` and log any results not already logged.

    Cached rows are cheap to rescan, so their uniqueness checks prefilter on key hashes.
    """
    generated_ts = lit(f"{clock.now(offset_minutes):%Y-%m-%d %H:%M:%S}")
    with ExitStack() as stack:

        def find_duplicates(column: str) -> matching.KeyHashFilter:
            return stack.enter_context(matching.repeats_in(df, [column]))

        scored_df = quality.evaluate(
            df,
            rules,
            per=["batch_id"],
            repeats=find_duplicates if rows_are_cached else None,
        )
        columns = [*schemas.names(schemas.QUALITY_RUN), "passed_percent"]
        results = stack.enter_context(
            cached(
                scored_df.withColumn("generated_ts", generated_ts).select(*columns),
                eager=False,
            )
        )
        _log_new_results(
            home,
            results,
            results.agg(F.min("batch_id"), F.max("batch_id")).first(),
            mark,
        )


@retry_on_conflict
def _log_new_results(
    home: Home,
    results: DataFrame,
    batches: Sequence[int | None],
    mark: SourceOffset | None,
) -> None:
    """Append results missing from the run log, checking only the (min, max) batch ID range in ``batches``."""
    commit = home.quality_runs.latest()
    if commit.includes(mark):
        return
    logged_df = home.quality_runs.read(commit).filter(col("batch_id").between(*batches))
    new_df = results.join(logged_df, list(quality_log.RUN_KEY), "left_anti")
    home.quality_runs.write(
        quality_log.with_date(new_df).hint("rebalance"), commit, mark, batches=batches
    )


def update_control_table(home: Home) -> None:
    """Incrementally update the control table with new results from the run log."""
    home.quality_control.follow(home.quality_runs, quality_log.control)


def control(home: Home) -> DataFrame:
    """Read the control table, which holds each rule's totals across all batches so far."""
    return home.quality_control.read().selectExpr(
        *schemas.names(quality_log.CONTROL_SCHEMA)
    )


def import_results(home: Home, runs_df: DataFrame) -> None:
    """Merge results from an external log, which may repeat replayed batches, into the control table.

    The latest results are stored in a separate table. A newer result for the same batch and rule replaces the
    stored one, and only the delta is applied to the totals. Results with an older or equal timestamp are ignored.
    """
    results = quality_log.counted(
        runs_df.selectExpr(*schemas.names(schemas.QUALITY_RUN))
    )
    home.imported_results.upsert(results, only_later=True)
    home.quality_control.follow(home.imported_results, quality_log.control_deltas)
