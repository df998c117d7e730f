"""Parse numbers and timestamps from strings. Malformed input yields null regardless of ANSI mode or time zone.

Each cast is guarded by a regex, because Spark's casts accept formats that are invalid in point-of-sale events
("1.5d", "2024-07-01T10:00") and are slow to fail.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DECIMAL_PATTERN = r"^\s*[+-]?\d+(?:\.\d*)?\s*\z"
_FRACTION_ONLY_PATTERN = r"^\s*[+-]?\.\d+\s*\z"
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_integer(column: str, data_type: str) -> Column:
    """Parse a plain decimal, truncating the fraction ("6.9" becomes 6). Return null if it overflows ``data_type``."""
    return expr(
        f"CASE WHEN {column} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast(substring_index({column}, '.', 1) AS {data_type}) "
        f"WHEN {column} RLIKE r'{_FRACTION_ONLY_PATTERN}' THEN 0 END"
    )


def parse_finite_double(column: str) -> Column:
    """Parse a finite double with "." as the decimal separator and an optional exponent."""
    cast_expr = f"try_cast({column} AS double)"
    return expr(
        f"CASE WHEN {column} RLIKE r'{_NUMBER_PATTERN}' AND abs({cast_expr}) < double('inf') THEN {cast_expr} END"
    )


def parse_timestamp_ntz(column: str) -> Column:
    """Parse a valid timestamp in the exact format yyyy-MM-dd HH:mm:ss as ``timestamp_ntz``."""
    return expr(
        f"CASE WHEN {column} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({column} AS timestamp_ntz) END"
    )
