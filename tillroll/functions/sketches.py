"""HyperLogLog sketches for compact, mergeable distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    when,
    xxhash64,
)

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%. Small counts are nearly exact.
REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a sketch. Values are hashed first so that empty strings are not skipped."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), REGISTER_BITS)


def approx_count_distinct(column: str) -> Column:
    """Return an aggregate that estimates the number of distinct non-null values."""
    return hll_sketch_estimate(distinct_sketch(column))
