"""Column expressions for validating JSON Lines text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, xxhash64

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_blank(line: Column) -> Column:
    return ~(line.startswith("{") | line.rlike(r"\S"))


def is_json_object(line: Column) -> Column:
    """Check whether a line is exactly one complete JSON object.

    Spark's JSON functions ignore everything after the first value, so they would accept two
    concatenated documents. To catch this, the line is wrapped in an array followed by a sentinel
    containing its hash. The sentinel parses as the second element only if the line is one complete value.
    """
    sentinel = xxhash64(line).cast("string")
    wrapped = concat(lit("["), line, lit(',{"_end":"'), sentinel, lit('"}]'))
    second_element = get(
        from_json(wrapped, "array<struct<_end: string>>", _STRICT_JSON_OPTIONS), 1
    )
    return (line.startswith("{") | line.rlike(r"\A[ \t\r]+\{")) & second_element[
        "_end"
    ].eqNullSafe(sentinel)
