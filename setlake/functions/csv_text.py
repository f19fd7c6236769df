"""Column expressions that split CSV text into records and fields.

Spark's CSV reader applies one schema to all files and does not expose a record's field count.
Validating many files with different headers needs per-file schemas and field counts, so the text
is split with regular expressions instead. All quantifiers are possessive, which avoids
backtracking and recursion regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Quoting only begins at the start of a field, so a stray quote cannot consume subsequent records.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,]*+"
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'
_FIRST_LINE_PATTERN = r"\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"


def records(content: Column) -> Column:
    """Split file content into raw records, header first, dropping line terminators and empty lines."""
    return regexp_extract_all(strip_bom(content), lit(_RECORD_PATTERN), 0)


def fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    return when(
        record.contains('"'), transform(_split_quoted_record(record), _unquote)
    ).otherwise(split(record, ","))


def split_raw_fields(record: Column) -> Column:
    return when(record.contains('"'), _split_quoted_record(record)).otherwise(
        split(record, ",")
    )


def parse_field_value(field: Column) -> Column:
    """Unquote a raw field. An empty field becomes null, while a quoted empty field becomes an empty string."""
    return when(field != "", _unquote(field))


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a record has an unterminated quoted field, as in a truncated file."""
    return record.contains('"') & record.rlike(
        rf'\A(?:(?:{_QUOTED_PATTERN}|(?!"))[^,]*+,)*+(?!{_QUOTED_PATTERN})"'
    )


def to_csv_record(*values: Column) -> Column:
    """Serialize values as a CSV record, quoting all non-null values so that only nulls produce empty fields."""
    escaped_values = (
        replace(value.cast("string"), lit('"'), lit('""')) for value in values
    )
    return concat_ws(
        ",",
        *(
            coalesce(concat(lit('"'), text, lit('"')), lit(""))
            for text in escaped_values
        ),
    )


def first_non_empty_line(content: Column) -> Column:
    """Return the first non-empty line, or an empty string if there is none."""
    return regexp_extract(strip_bom(content), _FIRST_LINE_PATTERN, 1)


def strip_bom(content: Column) -> Column:
    return when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))).otherwise(
        content
    )


def _split_quoted_record(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    inner_text = substr(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(field)
