"""Expressions for parsing CSV lines and for inferring and casting numeric fields.

Quotes inside quoted fields are escaped by doubling, and an unclosed quote runs to the end of the line. Empty
fields and the literal ``null`` parse as null, ``""`` parses as the empty string, and whitespace is not trimmed.

``from_csv`` is not suitable here: it needs the schema before the header has been read, and after a malformed
line its parser can misread the quotes in a later line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "null"

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f',("{_QUOTED_TEXT}(?:"[^,]*+)?|[^,]*+)'
_QUOTED_FIELD = f'(?s)"({_QUOTED_TEXT})"?(.*)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def parse_csv_line(line: str) -> Column:
    """Parse a CSV line into an array of field values.

    Decoding all fields in one expression keeps the generated code small. With one expression per column it
    exceeds the JVM's JIT compilation limit, and parsing becomes several times slower.
    """
    value = f"""CASE WHEN startswith(field, '"') THEN nullif({_unquote_sql("field")}, '{NULL_TOKEN}')
                     WHEN field NOT IN ('', '{NULL_TOKEN}') THEN field END"""
    return F.expr(f"transform({_split_fields_sql(line)}, field -> {value})")


def parse_csv_header(line: str) -> Column:
    """Parse a header line into column names, stripping any byte order mark. An empty line yields an empty array."""
    fields = _split_fields_sql(f"trim(LEADING '{_BYTE_ORDER_MARK}' FROM {line})")
    return F.expr(
        f"IF({line} = '', array(), transform({fields}, name -> {_unquote_sql('name')}))"
    )


def strict_cast(text: str, sql_type: str) -> Column:
    """Cast a string to one of :data:`INFERRED_TYPES`, returning null if it is not a valid value of that type.

    A plain cast is too lenient, as it accepts padding, ``NaN`` and suffixes such as ``1d``.
    """
    if sql_type == "string":
        return F.expr(text)
    pattern = _DECIMAL_PATTERN if sql_type == "double" else _INTEGER_PATTERN
    return F.expr(
        f"IF({text} RLIKE r'{pattern}', try_cast({text} AS {sql_type}), NULL)"
    )


def infer_type_index(text: str, beyond_bigint: str = "double") -> Column:
    """Return the index in :data:`INFERRED_TYPES` of the narrowest type that fits the value, or null for null input.

    ``beyond_bigint`` is the type for integers that overflow ``bigint``. Using ``double`` loses precision.
    """
    is_integer = f"{text} RLIKE r'{_INTEGER_PATTERN}'"
    # An overflowing cast throws and catches an exception, so trying ``int`` first would incur one for each 64-bit id.
    return F.expr(f"""CASE WHEN NOT {text} RLIKE r'{_DECIMAL_PATTERN}' THEN 3
                 WHEN {is_integer} AND try_cast({text} AS BIGINT) BETWEEN {-(2**31)} AND {2**31 - 1} THEN 0
                 WHEN {is_integer} AND try_cast({text} AS BIGINT) IS NOT NULL THEN 1
                 WHEN {is_integer} THEN {INFERRED_TYPES.index(beyond_bigint)}
                 WHEN {text} IS NOT NULL THEN 2 END""")


def _split_fields_sql(line: str) -> str:
    quote_aware_split = f"regexp_extract_all(concat(',', {line}), r'{_FIELD}', 1)"
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ',', -1))"""


def _unquote_sql(field: str) -> str:
    quoted, suffix = (
        f"regexp_extract({field}, r'{_QUOTED_FIELD}', {group})" for group in (1, 2)
    )
    return f"""IF(startswith({field}, '"'), replace({quoted}, '""', '"') || {suffix}, {field})"""
