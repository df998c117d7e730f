"""Exact quantiles and running totals over a global ordering, without moving all rows to a single partition."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType

from tillroll.llm.columns import let, long_array, temp_column_name
from tillroll.llm.steps import saved_steps


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous key ranges.

    ``limits`` holds the inclusive lower bound of every range but the first, and ``before`` holds the cumulative weight
    preceding each range.
    """

    key_type: DataType
    limits: list
    before: list[int]
    total: int

    def number_of(self, key: Column) -> Column:
        """Find the index of the range containing ``key`` by binary search. Null keys map to the first range."""
        as_array = (
            long_array
            if self.limits and isinstance(self.key_type, IntegralType)
            else lit
        )
        bounds = as_array(self.limits).cast(ArrayType(self.key_type))
        strides = lit(
            [1 << bit for bit in range(len(self.limits).bit_length(), -1, -1)]
        )

        def binary_search(value: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return when(
                    get(bounds, index + stride - 1) <= value, index + stride
                ).otherwise(index)

            return aggregate(strides, lit(0), advance)

        return let(key, binary_search)


def compute_balanced_ranges(
    df: DataFrame, key: Column, weight: Column, max_ranges: int
) -> KeyRanges:
    """Split the keys into at most ``max_ranges`` ranges of roughly equal weight. Equal keys share a range.

    Only keys and weights are shuffled, after map-side aggregation. One row per partition and per range is collected.
    """
    weights = df.groupBy(key.alias("key")).agg(F.sum(weight).alias("weight"))
    with saved_steps(df.sparkSession, "ranges") as checkpoint:
        # Range partition bounds come from random sampling; checkpoint so both passes see the same partitions.
        partitioned = checkpoint(
            weights.repartitionByRange("key").withColumn("part", spark_partition_id())
        )
        totals = dict(partitioned.groupBy("part").sum("weight").collect())
        partition_weights = (
            totals.get(partition_id, 0)
            for partition_id in range(max(totals, default=0) + 1)
        )
        *offsets, total = itertools.accumulate(partition_weights, initial=0)
        local_offset = F.sum("weight").over(
            Window.partitionBy("part").orderBy("key")
        ) - col("weight")
        key_offsets = partitioned.select(
            "key", (long_array(offsets)[col("part")] + local_offset).alias("before")
        )
        stride = max(1, -(-total // max_ranges))
        starts = key_offsets.groupBy(expr(f"before div {stride}")).agg(
            F.min("key"), F.min("before")
        )
        starts = sorted(starts.collect())
    bounds = [first_key for _, first_key, _ in starts[1:]]
    return KeyRanges(
        weights.schema["key"].dataType,
        bounds,
        [offset for _, _, offset in starts] or [0],
        total,
    )


def reweight_by_row_count(ranges: KeyRanges, df: DataFrame, key: Column) -> KeyRanges:
    """Recompute the cumulative weights with a weight of 1 per row, keeping the range boundaries."""
    counts = dict(df.groupBy(ranges.number_of(key).alias("range")).count().collect())
    *offsets, total = itertools.accumulate(
        (counts.get(index, 0) for index in range(len(ranges.before))), initial=0
    )
    return replace(ranges, before=offsets, total=total)


def with_preceding_weight(
    df: DataFrame,
    output_col: str,
    ranges: KeyRanges,
    order: Sequence[Column],
    weight: Column,
) -> DataFrame:
    """Add the total weight of all preceding rows, sorting with a single shuffle and one partition per range.

    ``ranges`` must have been computed from the same rows and weight, keyed on the first column of ``order``.
    """
    range_col = temp_column_name()
    partitioned = df.withColumn(range_col, ranges.number_of(order[0])).repartitionById(
        len(ranges.before), range_col
    )
    window = (
        Window.partitionBy(range_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_weight = (
        long_array(ranges.before)[col(range_col)] + F.sum(weight).over(window) - weight
    )
    return partitioned.withColumn(output_col, preceding_weight).drop(range_col)
