"""Helpers for applying Python functions to column values in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20


def iter_chunks(values: pa.Array) -> Iterator[list]:
    """Yield the values of an Arrow array as lists of Python objects, about a megabyte at a time."""
    chunk_size = max(1, len(values) * CHUNK_BYTES // max(values.nbytes, 1))
    for start in range(0, len(values), chunk_size):
        yield values.slice(start, chunk_size).to_pylist()


def map_to_struct(
    values: Column, function: Callable[..., Sequence], schema: str
) -> Column:
    """Apply ``function`` to each value to build a struct column. It must return one item per schema field."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                columns = zip(*map(function, chunk), strict=True)
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF again for a filter on its result.
    return arrow_udf(apply, struct_type).asNondeterministic()(values)


def tally(
    df: DataFrame, values: Column, to_indices: Callable[..., np.ndarray], n_bins: int
) -> np.ndarray:
    """Count the occurrences of each integer below ``n_bins`` in ``to_indices(value)`` across all rows.

    Counts are pre-aggregated per task, so each task emits at most ``n_bins`` rows and at most ``n_bins`` are collected.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_bins, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch.column(0)):
                counts += np.bincount(
                    np.concatenate([to_indices(value) for value in chunk]),
                    minlength=n_bins,
                )
        nonzero_bins = np.flatnonzero(counts)
        yield pa.record_batch({"number": nonzero_bins, "times": counts[nonzero_bins]})

    partial_counts = df.select(values).mapInArrow(
        count_partition, "number long, times long"
    )
    aggregated = (
        partial_counts.groupBy("number").agg(F.sum("times").alias("times")).toArrow()
    )
    totals = np.zeros(n_bins, np.int64)
    totals[aggregated["number"].to_numpy()] = aggregated["times"].to_numpy()
    return totals
