"""Hilbert curve sharding over several metadata columns, using only Spark built-in functions.

Rows that are close on the curve are close in every dimension, so each shard spans a narrow range of each column, and
queries that filter on any of them can skip files using Parquet statistics.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    getbit,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillroll.llm.columns import let, temp_column_name
from tillroll.llm.ordering import (
    reweight_by_row_count,
    compute_balanced_ranges,
    with_preceding_weight,
)
from tillroll.runtime import run_together

MAX_DIMENSIONS = 5
KEY_BITS = 62
BYTES_PER_TASK = 1 << 27
# Per-row overhead added to the size estimate when balancing tasks.
ROW_BYTES = 512


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = 8,
    size: str | None = None,
) -> DataFrame:
    """Add each row's Hilbert index (``curve``), ``shard`` and ``slot`` within the shard, zero-based in curve order.

    Each dimension is split into 2 ** bits buckets by exact quantiles, nulls first. The curve is split into ranges whose
    row counts differ by at most one. Rows in the same cell, such as duplicate texts, stay adjacent and are ordered by
    a hash of ``doc_id``, so a skewed cell is spread across tasks and shards like any other range.

    The curve may cluster large rows together. If ``size`` names a column of approximate row sizes in bytes, tasks are
    balanced by bytes instead of row count. This does not affect the result, and null or negative sizes count as 0.

    Full rows are shuffled once. Duplicate rows each get a slot, and some shards are empty if there are fewer rows than
    shards. Other columns are preserved unless their names collide with the output columns.
    """
    if (
        n_shards < 1
        or not 0 < len(dimensions) <= MAX_DIMENSIONS
        or not 0 < bits * len(dimensions) <= 48
    ):
        raise ValueError(
            f"sharding needs a shard, 1 to {MAX_DIMENSIONS} dimensions and at most 48 bits in all"
        )
    spark = documents.sparkSession
    coordinates = run_together(
        spark,
        *(
            partial(_quantile_coordinate, documents, col(name), bits)
            for name in dimensions
        ),
    )
    tiebreak_bits = KEY_BITS - bits * len(dimensions)
    tiebreaker = shiftrightunsigned(xxhash64("doc_id"), 64 - tiebreak_bits)
    key_col = temp_column_name()
    position_col = temp_column_name()
    keyed = documents.withColumn(
        key_col, shiftleft(hilbert_index(coordinates, bits), tiebreak_bits) + tiebreaker
    )

    estimated_bytes = greatest(col(size), lit(0)) if size else lit(0)
    weight = least(estimated_bytes, lit(BYTES_PER_TASK)).cast("long") + ROW_BYTES
    total_weight = documents.agg(F.sum(weight)).first()[0] or 0
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        total_weight // BYTES_PER_TASK + 1,
    )
    ranges = reweight_by_row_count(
        compute_balanced_ranges(keyed, col(key_col), weight, n_tasks),
        keyed,
        col(key_col),
    )
    ordered = with_preceding_weight(
        keyed, position_col, ranges, [col(key_col), col("doc_id")], lit(1)
    )
    shard_sql = f"({position_col} * {n_shards}) div {max(ranges.total, 1)}"
    output_columns = {
        "curve": shiftright(key_col, tiebreak_bits),
        "shard": expr(shard_sql).cast("int"),
        "slot": expr(
            f"{position_col} - (({shard_sql}) * {ranges.total} + {n_shards - 1}) div {n_shards}"
        ),
    }
    return ordered.withColumns(output_columns).drop(key_col, position_col)


def write(
    documents: DataFrame,
    path: str,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = 8,
    size: str | None = None,
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory as Parquet partitioned by shard, and read it back."""
    sharded = assign_shards(documents, dimensions, n_shards, bits, size)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(path)


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count (``rows``) and ``low``/``high`` bounds per dimension, for shard pruning."""
    bounds = (
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    )
    return sharded.groupBy("shard").agg(count("*").alias("rows"), *bounds)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point whose coordinates are less than 2 ** bits."""
    n = len(coordinates)
    digits, next_states = (
        lit(list(table)) for table in zip(*_build_hilbert_transitions(n), strict=True)
    )

    def encode_point(point: Column) -> Column:
        def apply_transition(acc: Column, bit: Column) -> Column:
            transition = shiftleft(acc["state"], n) + sum(
                shiftleft(getbit(point[i], bit), i) for i in range(n)
            )
            index = shiftleft(acc["index"], n) + digits[transition]
            return struct(index.alias("index"), next_states[transition].alias("state"))

        initial = struct(lit(0).cast("long").alias("index"), lit(0).alias("state"))
        return aggregate(lit(list(reversed(range(bits)))), initial, apply_transition)[
            "index"
        ]

    return let(array(*coordinates), encode_point)


def _build_hilbert_transitions(n: int) -> list[tuple[int, int]]:
    """Build the table mapping each (state, cube corner) to the corner's index digit and its subcube's state.

    A state is the corner at which the curve enters a cube and the axis along which it leaves (Hamilton, 2006).
    """
    n_corners = 1 << n
    gray_codes = [digit ^ digit >> 1 for digit in range(n_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift % n | corner >> n - shift % n) % n_corners

    transitions = []
    for entry in range(n_corners):
        for axis in range(n):
            for corner in range(n_corners):
                digit = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
                inner_entry = gray_codes[(digit - 1) & ~1] if digit else 0
                odd_digit = digit if digit % 2 else max(digit - 1, 0)
                inner_axis = (odd_digit ^ (odd_digit + 1)).bit_length() - 1
                transitions.append(
                    (
                        digit,
                        (entry ^ rotate_left(inner_entry, axis + 1)) * n
                        + (axis + inner_axis + 1) % n,
                    )
                )
    return transitions


def _quantile_coordinate(rows: DataFrame, value: Column, bits: int) -> Column:
    """Return the fraction of rows below a value's quantile range, scaled by 2 ** bits."""
    ranges = compute_balanced_ranges(rows, value, lit(1), 1 << bits)
    return lit([(offset << bits) // max(ranges.total, 1) for offset in ranges.before])[
        ranges.number_of(value)
    ]
