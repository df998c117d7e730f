"""Queries that run compaction and retention on copies of the stored tables and report the results."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tillroll.functions import money
from tillroll.jobs import maintenance
from tillroll.operators import changes
from tillroll.plans import shared_sql as sql
from tillroll.runtime import run_together, create_scratch_folder
from tillroll.sources.datasets import load
from tillroll.sources.tables import Table

# Merge key and amount column for each table that accumulates small files from merges.
_MERGED_TABLES = {
    "stored_lines": ("line_key", "line_amount"),
    "invoice_state": ("invoice_no", "amount"),
    "product_state": ("stock_code", "revenue"),
}
_SHUFFLED_FILE_ROWS = maintenance.ROWS_PER_FILE // 8

COMPACTED_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, min({key_col}) AS min_key, max({key_col}) AS max_key,
        {sql.money(amount_col)} AS total_amount, 0 AS changed_rows, 0 AS overlapping_files
    FROM {name}"""
    for name, (key_col, amount_col) in _MERGED_TABLES.items()
)


def table_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver and aggregate tables as small files, compact them and compare each result with its input."""
    scratch_dir = create_scratch_folder(spark, "compaction")
    tables = [
        Table(spark, f"{scratch_dir}/{name}", key=[key_col])
        for name, (key_col, _) in _MERGED_TABLES.items()
    ]
    files_before = run_together(
        spark, *(partial(_write_hash_partitioned, table, data_dir) for table in tables)
    )
    maintenance.maintain(tables, whole=True)
    report_dfs = (
        _compaction_report(table, load(spark, data_dir, table.name), file_count)
        for table, file_count in zip(tables, files_before, strict=True)
    )
    return reduce(DataFrame.union, report_dfs)


def _write_hash_partitioned(table: Table, data_dir: str) -> int:
    """Hash-partition a dataset into small files that each span the full key range, and return the file count."""
    df = load(table.spark, data_dir, table.name)
    table.overwrite(df.repartition(8 + df.count() // _SHUFFLED_FILE_ROWS, *table.key))
    return maintenance.count_data_files(table)


def _compaction_report(
    table: Table, original_df: DataFrame, files_before: int
) -> DataFrame:
    key_col, amount_col = _MERGED_TABLES[table.name]
    compacted_df = table.read()
    return compacted_df.select(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        F.min(key_col).alias("min_key"),
        F.max(key_col).alias("max_key"),
        money.total(amount_col).alias("total_amount"),
    ).withColumns(
        {
            "changed_rows": changes.diff_tables(compacted_df, original_df)
            .select(count_distinct(key_col))
            .scalar(),
            "overlapping_files": maintenance.overlapping_files(table)
            .select(count("*"))
            .scalar(),
            "files_before": lit(files_before).cast("bigint"),
            "files_after": lit(maintenance.count_data_files(table)).cast("bigint"),
        }
    )


RETAINED_VERSIONS_SQL = """
    SELECT *, CASE WHEN expired THEN 0 ELSE rows_before END AS rows_after
    FROM (
        SELECT commit_version, max(commit_ts) AS commit_ts,
            max(commit_ts) + INTERVAL 168 HOUR < (SELECT max(commit_ts) FROM line_changes) AS expired,
            count(*) AS rows_before
        FROM line_changes GROUP BY commit_version
    )
"""


def history_retention_job(
    spark: SparkSession,
    data_dir: str,
    retain_hours: float = maintenance.RETENTION_HOURS,
) -> DataFrame:
    """Write a copy of the change history, expire old versions and count the remaining rows per version."""
    history = Table(
        spark,
        f"{create_scratch_folder(spark, 'retention')}/history",
        partition_by=["commit_version"],
    )
    history.overwrite(load(spark, data_dir, "line_changes"))
    versions_df, _ = maintenance.expire_history(history, retain_hours)
    retained_counts_df = history.read().groupBy("commit_version").count()
    return versions_df.join(retained_counts_df, "commit_version", "left").selectExpr(
        "commit_version",
        "commit_ts",
        "expired",
        "rows_before",
        "coalesce(count, 0) AS rows_after",
    )
