"""Extract fields from a JSON or CSV line while preserving their original text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_OF_LINE = "__end_of_line"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
# Match from the previous match, skipping strings, to the next colon followed by a number the parser would reformat.
_NEXT_NUMBER_PATTERN = rf"""(?s)\G((?:{_STRING_PATTERN}|[^":]++|:(?!\s*+(?:-0|-?\d++[.eE])))*+:\s*+)({_NUMBER_PATTERN})"""
_TOKEN_PATTERN = rf"""(?s){_STRING_PATTERN}|[^"\[\]{{}},:]++|."""
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def is_blank(line: str) -> Column:
    """Return whether a line is empty or contains only whitespace."""
    return expr(rf"{line} NOT RLIKE r'\S'")


def parse_json_line(line: Column, members: Iterable[str] = ()) -> Column:
    """Parse the named members of a JSON line as strings, returning an array for ``get_single_object``.

    Spark's parser stops after the first value and treats an array as multiple records. Wrapping the line in an
    array with a trailing sentinel makes it possible to detect anything other than exactly one complete object.
    """
    fields = ", ".join(f"`{name}` string" for name in (*members, _END_OF_LINE))
    wrapped_line = concat(lit("["), line, lit(f',{{"{_END_OF_LINE}":""}}]'))
    return from_json(wrapped_line, f"array<struct<{fields}>>", _STRICT_JSON_OPTIONS)


def get_single_object(parsed: str) -> Column:
    """Return the struct from a ``parse_json_line`` result, or null if the line was not one complete JSON object."""
    return expr(
        f"IF(size({parsed}) = 2 AND get({parsed}, 1).{_END_OF_LINE} = '', get({parsed}, 0), NULL)"
    )


def quote_numbers(line: str) -> Column:
    """Quote fractional member values in a JSON line so that parsing does not turn 3.50 into 3.5."""
    return regexp_replace(line, _NEXT_NUMBER_PATTERN, '$1"$2"')


def get_member_text(parsed: str, line: str, member: str) -> Column:
    """Return a member's text. Arrays and objects come from the raw line because the parser alters their whitespace."""
    value = f"{parsed}.`{member}`"
    raw_unless_string = f"""cut -> IF(startswith(cut, '"'), {value}, cut)"""
    original_text = (
        f"transform(array({_raw_member_sql(line, member)}), {raw_unless_string})[0]"
    )
    return expr(
        f"IF(startswith({value}, '[') OR startswith({value}, '{{'), {original_text}, {value})"
    )


def _raw_member_sql(line: str, member: str) -> str:
    """Build SQL that extracts a top-level member's raw text from a valid JSON object by tracking nesting depth."""
    is_member_end = "walk.depth = 1 AND token IN (',', '}')"
    member_name = "from_json(concat('[', walk.last_string, ']'), 'array<string>')[0]"
    return rf"""aggregate(
        regexp_extract_all({line}, r'{_TOKEN_PATTERN}', 0),
        struct(0 AS depth, 0 AS passed, '' AS last_string, int(NULL) AS start, string(NULL) AS cut),
        (walk, token) -> struct(
            walk.depth + int(token IN ('[', '{{')) - int(token IN (']', '}}')) AS depth,
            walk.passed + length(token) AS passed,
            IF(startswith(token, '"'), token, walk.last_string) AS last_string,
            CASE WHEN {is_member_end} THEN NULL
                WHEN walk.depth = 1 AND token = ':' AND {member_name} = string(X'{member.encode().hex()}') THEN walk.passed + 1
                ELSE walk.start END AS start,
            IF({is_member_end} AND walk.start > 0, substring({line}, walk.start + 1, walk.passed - walk.start), walk.cut)
                AS cut),
        walk -> btrim(walk.cut, ' \t\r\n'))"""


def split_csv_fields(line: str) -> Column:
    """Split a CSV line into fields, keeping quotes. Unlike ``from_csv``, this distinguishes empty from missing."""
    return regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN))


def csv_unquote(field: str) -> str:
    """Build SQL that strips a CSV field's outer quotes and unescapes doubled quotes, leaving the rest unchanged."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF({field} LIKE '"%"', {unquoted}, {field})"""
