"""Aggregate rows by key, with a configurable aggregation for each column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillroll.functions import money


def fold(
    rows: DataFrame,
    key: Sequence[str],
    *,
    amounts: Sequence[str] = (),
    counts: Sequence[str] = (),
    flags: Sequence[str] = (),
    least: Sequence[str] = (),
    greatest: Sequence[str] = (),
    latest: Sequence[str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per key. Non-key columns without an aggregation are dropped.

    ``amounts`` are summed and rounded to cents, but a single value is left unrounded. ``counts`` are summed, ``flags``
    are ORed, and ``least`` and ``greatest`` take the minimum and maximum. All ``latest`` columns, including nulls,
    come from the row that sorts last by ``order``. Every aggregation is associative, so results can be re-aggregated
    with new rows, and partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    columns_by_function = {
        "sum": counts,
        "bool_or": flags,
        "min": least,
        "max": greatest,
    }
    aggregates = [
        expr(f"IF(count({name}) = 1, sum({name}), {money.total_sql(name)}) AS {name}")
        for name in amounts
    ]
    aggregates += [
        expr(f"{function}({name}) AS {name}")
        for function, names in columns_by_function.items()
        for name in names
    ]
    if not latest:
        return (
            rows.groupBy(*key).agg(*aggregates)
            if aggregates
            else rows.selectExpr(*key).distinct()
        )
    last_row = expr(
        f"max_by(struct({', '.join(latest)}), struct({', '.join(order)})) AS last_row"
    )
    aggregated = rows.groupBy(*key).agg(last_row, *aggregates)
    return aggregated.selectExpr(
        *key, "last_row.*", *amounts, *counts, *flags, *least, *greatest
    )


def keep_latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by ``order``. Null keys are treated as equal."""
    value_columns = [name for name in rows.columns if name not in key]
    return fold(rows, key, latest=value_columns, order=order).selectExpr(*rows.columns)
