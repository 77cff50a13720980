"""Column expressions for parsing CSV text.

Spark's CSV reader requires one schema for all files, pads or truncates ragged records and repairs
malformed quotes. Archives have varying schemas and must be rejected for exactly those errors, so
their text is parsed here instead. Fields retain their quotes until `field_value`, which
distinguishes an unquoted empty field (null) from a quoted one (empty string).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

_RECORD_PATTERN = r'(?!\z)((?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))*+)(?:\r?\n|\z)'
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def split_records(text: Column) -> Column:
    """Split text into records on LF or CRLF, preserving line breaks inside quotes."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 1)


def split_fields(record: Column, separator: str = ",") -> Column:
    """Split a record into fields, preserving their quotes."""
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(f"{separator!r} cannot separate fields")
    escaped_sep = rf"\x{{{ord(separator):x}}}"
    field_pattern = rf'\G((?:[^"{escaped_sep}]++|"[^"]*+")*+){escaped_sep}'
    quoted_fields = regexp_extract_all(
        concat(record, lit(separator)), lit(field_pattern), 1
    )
    return when(record.contains('"'), quoted_fields).otherwise(
        split(record, re.escape(separator))
    )


def has_unclosed_quote(text: Column) -> Column:
    """Return whether the text ends inside a quoted field."""
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1


def field_value(field: Column) -> Column:
    """Unquote a field, returning null if it is empty and unquoted."""
    unquoted = replace(
        regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(field.contains('"'), unquoted).when(field != "", field)


def are_numeric_fields(*fields: Column) -> Column:
    """Return whether every field is null, empty and unquoted, or a decimal number."""
    joined_fields = concat_ws("\n", *fields, lit(""))
    return joined_fields.rlike(
        rf'\A(?:(?:{_DECIMAL_PATTERN}|"{_DECIMAL_PATTERN}")?\n)*+\z'
    )


def parse_numeric_field(field: Column) -> Column:
    """Parse a field accepted by `are_numeric_fields` as a double."""
    return when(field != "", btrim(field, lit('"')).try_cast("double"))


def is_decimal(value: Column) -> Column:
    """Return whether a value is a decimal number, with optional sign and exponent."""
    return value.rlike(rf"\A{_DECIMAL_PATTERN}\z")


def is_integer(value: Column) -> Column:
    """Return whether a value is an integer literal that fits in a bigint."""
    return value.rlike(r"\A[+-]?[0-9]++\z") & value.try_cast("bigint").isNotNull()
