"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import string
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    split,
    transform,
    translate,
    when,
)

# Matches a run of ASCII letters, digits and non-ASCII characters in lowercased text. Separators are listed
# individually so that Java's regex engine uses a lookup table, which is many times faster than chained range checks.
_SEPARATORS = (
    code
    for code in range(128)
    if chr(code) not in string.ascii_lowercase + string.digits
)
WORD_PATTERN = "[^" + "".join(rf"\x{code:02X}" for code in _SEPARATORS) + "]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so results do not depend on the locale or Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Tokenize text into lowercased words without punctuation. Null yields an empty array."""
    return regexp_extract_all(
        ascii_lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0
    )


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 for a Python worker. Null becomes empty bytes, and invalid sequences become U+FFFD."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array if count is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def long_array(numbers: Iterable[int]) -> Column:
    """Build a constant array of one or more longs as a single plan node; ``lit`` would create one per element."""
    return split(lit(",".join(map(str, numbers))), ",").cast("array<long>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating the value once per row however often the body and its lambdas use it."""
    return transform(array(value), body)[0]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any existing columns with the same names."""
    temp_name = temp_column_name()
    struct_df = df.withColumn(temp_name, struct_col)
    return struct_df.withColumns(
        {
            field: struct_df[temp_name][field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)
