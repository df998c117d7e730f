"""Write the star schema and its KPI tables, each as a stored table and as a CSV export.

Readers do not need this library: a table's current rows are the plain Parquet files in its ``table_version=N``
subfolder with the highest N. That folder is published in full by a single rename and is immutable.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.home import Home
from tillroll.operators import star
from tillroll.runtime import run_together
from tillroll.sources import csv_files, files
from tillroll.sources.tables import VERSION


def read(home: Home, name: str) -> DataFrame:
    """Read a star schema table by name."""
    table = home.star_table(name)
    if not table.exists():
        raise FileNotFoundError(f"{name} has not been built in {home.path}")
    return table.read()


def find_current_folder(spark: SparkSession, table_path: str) -> str:
    """Find the latest version folder for external readers, using only a directory listing of the table path."""
    return f"{table_path}/{VERSION}={max(files.list_partition_numbers(spark, table_path, VERSION))}"


def read_export(home: Home, name: str) -> DataFrame:
    """Read a table's CSV export using the table's schema."""
    return csv_files.read(home.spark, f"{home.exports}/{name}", read(home, name).schema)


def run(home: Home, lines_df: DataFrame, single_file: bool = False) -> dict[str, int]:
    """Overwrite the eight tables and their exports from sales lines, and return the row count of each.

    Where possible, tables are built from the written fact table, which is cheaper to scan than silver with updates.
    """
    fact_df = write_fact(home, lines_df)

    def publish_table(name: str) -> int:
        table_df = (
            fact_df
            if name == star.FACT_TABLE
            else _overwrite_table(
                home, name, star.TABLE_BUILDERS[name](lines_df, fact_df)
            )
        )
        csv_files.write(table_df, f"{home.exports}/{name}", single_file)
        return table_df.count()

    row_counts = run_together(
        home.spark, *(partial(publish_table, name) for name in star.TABLE_BUILDERS)
    )
    return dict(zip(star.TABLE_BUILDERS, row_counts, strict=True))


def write_fact(home: Home, lines_df: DataFrame) -> DataFrame:
    """Overwrite only the fact table and return it."""
    return _overwrite_table(home, star.FACT_TABLE, star.fact_sales(lines_df))


def _overwrite_table(home: Home, name: str, df: DataFrame) -> DataFrame:
    table = home.star_table(name)
    table.overwrite(df)
    return table.read()
