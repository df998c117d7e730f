"""The silver table: one typed, validated row per sales line, reflecting its latest correction.

Rows are partitioned by sale month. A line's timestamp is part of its key, so a duplicate can only match a row in the
same month, and a merge can prune the other months.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, sort_array, when

from tillroll import schemas
from tillroll.functions import clock
from tillroll.jobs.home import Home
from tillroll.operators import changes, cleaning, matching, quality
from tillroll.rules import ACCURACY_RULES
from tillroll.runtime import cached
from tillroll.sources.tables import SourceOffset, retry_on_conflict

_LINE_COLUMNS = schemas.names(schemas.LINE)


def with_month(df: DataFrame) -> DataFrame:
    """Add the ``sale_month`` partition column."""
    return df.withColumn("sale_month", clock.month_start("invoice_ts"))


def with_storage_columns(df: DataFrame) -> DataFrame:
    """Add silver's merge key and partition columns to keyed sales lines."""
    return with_month(cleaning.with_merge_key(df))


def lines(home: Home) -> DataFrame:
    """Read the current sales lines."""
    return home.silver.read().selectExpr(*_LINE_COLUMNS)


def feed(home: Home, from_batch: int | None = None) -> DataFrame:
    """Read the change feed (inserts, update pre- and post-images, and deletes) starting at ``from_batch``.

    Raises ``FeedExpired`` if that batch is no longer retained.
    """
    return home.silver.feed(from_batch).selectExpr(
        "batch_id", "change_type", *_LINE_COLUMNS
    )


def import_keyed_lines(home: Home, keyed_df: DataFrame) -> None:
    """Overwrite silver with externally keyed sales lines.

    Keys are preserved as given. A key that differs from its line's hash does not determine the month, so that row
    goes to the null partition, which every merge scans.
    """
    partition_month = when(col("line_key") == cleaning.line_key(), col("sale_month"))
    lines_df = with_storage_columns(
        keyed_df.selectExpr(*_LINE_COLUMNS, "bigint(NULL) AS batch_id")
    )
    home.silver.overwrite(lines_df.withColumn("sale_month", partition_month))


def upsert(
    home: Home,
    events: DataFrame,
    source_offset: SourceOffset | None = None,
    backlog: bool = False,
) -> None:
    """Clean bronze rows and upsert the latest record for each line, creating the table if it does not exist.

    A ``backlog`` is large enough to use all tasks without repartitioning, so only its duplicate lines are shuffled.
    """
    with _find_duplicate_candidates(events) if backlog else nullcontext() as duplicates:
        home.silver.upsert(
            with_storage_columns(cleaning.sales_lines(events, copied=duplicates)),
            source_offset,
        )


def _find_duplicate_candidates(
    events: DataFrame,
) -> AbstractContextManager[matching.KeyHashFilter]:
    return matching.repeats_in(
        cleaning.filter_valid(cleaning.cast_events(events)), cleaning.IDENTITY_BY_TIME
    )


def upsert_by_batch(
    home: Home, events: DataFrame, source_offset: SourceOffset | None = None
) -> None:
    """Clean bronze rows and upsert them in batch order so that the change feed records each batch's changes."""
    with (
        _find_duplicate_candidates(events) as duplicates,
        cached(
            with_storage_columns(
                cleaning.sales_lines(events, per_batch=True, copied=duplicates)
            )
        ) as lines_df,
    ):
        home.silver.upsert_in_steps(lines_df, source_offset)


def merge_events(
    home: Home, events: DataFrame, source_offset: SourceOffset | None = None
) -> int:
    """Upsert bronze rows and return the silver row count."""
    upsert(home, events, source_offset, backlog=True)
    return home.silver.count()


def run(home: Home) -> int:
    """Merge the bronze rows added since the last run and return the silver row count."""
    merged_version = home.silver.position_in(home.bronze)
    bronze_commit = home.bronze.latest()
    if bronze_commit.number == merged_version:
        return home.silver.count()
    return merge_events(
        home,
        home.bronze.added(merged_version, bronze_commit),
        SourceOffset(home.bronze.name, bronze_commit.number),
    )


def quarantine(home: Home, events: DataFrame) -> None:
    """Overwrite the quarantine table with the events that fail silver validation and all their rejection reasons."""
    home.quarantine.overwrite(cleaning.get_rejected_events(events))


@retry_on_conflict
def purge(home: Home, rules: Sequence[quality.Rule] = ACCURACY_RULES) -> int:
    """Move lines that fail a rule from silver to its quarantine table and return their count.

    The deletes are added to the latest batch of the change feed, which propagates them to the totals. Lines are
    quarantined before deletion and never twice, so an interrupted purge is safe to rerun.
    """
    silver_commit = home.silver.latest()
    quarantine_commit = home.purged_lines.latest()
    current_df = home.silver.read(silver_commit)
    broken_rules = sort_array(collect_list("rule_id")).alias("broken_rules")
    with cached(
        quality.failing_rows(current_df, rules)
        .groupBy(*current_df.columns)
        .agg(broken_rules)
    ) as failing_df:
        count = failing_df.count()
        if count:
            new_df = failing_df.join(
                home.purged_lines.read(quarantine_commit),
                ["line_key", "invoice_no"],
                "left_anti",
            )
            home.purged_lines.write(
                new_df.select(*_LINE_COLUMNS, "broken_rules"), quarantine_commit
            )
            delete_metadata = {
                "change_type": lit(changes.DELETE),
                "batch_id": lit(silver_commit.last_batch or 0).cast("bigint"),
            }
            home.silver.write(
                failing_df.drop("broken_rules").withColumns(delete_metadata),
                silver_commit,
            )
    return count
