"""Top-N selection and ranking without a full sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number


def best(df: DataFrame, n: int, by: str, ties: str | Column) -> DataFrame:
    """Return the top ``n`` rows in descending order of ``by``, breaking ties by ``ties`` ascending."""
    return df.orderBy(desc(by), ties).limit(n)


def rank_top_n(df: DataFrame, n: int, by: str, ties: str) -> DataFrame:
    """Return the top ``n`` rows with a ``rank`` column. The window is applied after the limit."""
    rank = row_number().over(Window.orderBy(desc(by), ties))
    return best(df, n, by, ties).select(rank.alias("rank"), "*")
