"""Read the historical sales workbook, whose sheets have their own column names and typed cells."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from tillroll.functions import clock

CONFORMED_SCHEMA = (
    "invoiceno string, stockcode string, description string, quantity string, "
    "invoicedate string, unitprice string, customerid string, country string"
)


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet saved as Parquet or as CSV with a header."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.csv(path, header=True, escape='"', multiLine=True)


def split_sheets(workbook_df: DataFrame) -> list[DataFrame]:
    """Split a workbook stored as a single table into one DataFrame per sheet."""
    sheet_names = sorted(workbook_df.agg(collect_set("sheet")).first()[0]) or [""]
    return [
        workbook_df.filter(col("sheet") == name).drop("sheet") for name in sheet_names
    ]


def conform_sheets(*sheets: DataFrame) -> DataFrame:
    """Union sheets by column name and conform them to the landing schema, without filtering or deduplicating.

    Column names are lowercased and spaces become underscores, so "Customer ID" matches customer_id.
    """
    normalized_sheets = (
        sheet.toDF(*(name.lower().replace(" ", "_") for name in sheet.columns))
        for sheet in sheets
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), normalized_sheets
    )
    # IDs are stored as doubles. From ten million up they would be formatted like 1.0E7, which is not a valid ID.
    integer_id_expr = "try_cast(customer_id AS bigint)"
    return combined_df.select(
        col("invoice").alias("InvoiceNo"),
        col("stockcode").alias("StockCode"),
        col("description").alias("Description"),
        col("quantity").alias("Quantity"),
        clock.format_timestamp(col("invoicedate")).alias("InvoiceDate"),
        col("price").alias("UnitPrice"),
        expr(
            f"IF({integer_id_expr} = customer_id, string({integer_id_expr}), string(customer_id))"
        ).alias("CustomerID"),
        col("country").alias("Country"),
    )
