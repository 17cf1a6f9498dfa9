"""Expressions for parsing CSV text stored in a column, where each row may have a different header.

A field that starts with a double quote extends to its closing quote and may contain commas, line breaks and
doubled quotes. Other quotes and backslashes are treated literally. All quantifiers in the patterns are
possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from deskledger.functions.names import quoted

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+[^,]*+"
_FIELD_START_PATTERN = r"(?<![^,\n])"
_RECORD_PATTERN = rf'((?:[^"\r\n]++|{_FIELD_START_PATTERN}{_QUOTED_FIELD_PATTERN}|"|\r(?!\n))*+)(?:\r?\n|\z)'
_BYTE_ORDER_MARK = "\ufeff"


def split_records(column: str) -> Column:
    """Split file contents into CSV records, dropping empty lines and a leading byte-order mark.

    A line terminator is appended first. An unclosed quoted field consumes it, which is how
    `ends_inside_quotes` detects truncation.
    """
    column_sql = quoted(column)
    without_bom = f"IF(startswith({column_sql}, '{_BYTE_ORDER_MARK}'), substr({column_sql}, 2), {column_sql})"
    return expr(
        f"array_remove(regexp_extract_all({without_bom} || chr(13) || chr(10), r'{_RECORD_PATTERN}'), '')"
    )


def ends_inside_quotes(records_column: str) -> Column:
    """Return whether the output of `split_records` comes from a file truncated inside a quoted field."""
    return expr(
        f"endswith(try_element_at({quoted(records_column)}, -1), chr(10)) IS TRUE"
    )


def split_fields_sql(record_sql: str) -> str:
    """Build SQL that splits the CSV record in a SQL expression into unquoted fields."""
    unquoted = f"""replace(regexp_extract(field, r'^"({_QUOTED_CONTENT_PATTERN})'), '""', '"')
        || regexp_extract(field, r'(?s)^{_QUOTED_FIELD_PATTERN}(.*+)')"""
    return f"""IF(contains({record_sql}, '"'),
        transform(regexp_extract_all({record_sql} || ',', r'\\G({_FIELD_PATTERN}),'),
                  field -> IF(startswith(field, '"'), {unquoted}, field)),
        split({record_sql}, ','))"""


def has_more_fields_sql(record_sql: str, max_fields: str) -> str:
    """Build SQL that checks for more than `max_fields` fields. A comma count lets most records skip the regex."""
    comma_count = (
        f"octet_length({record_sql}) - octet_length(replace({record_sql}, ','))"
    )
    return f"({comma_count} >= {max_fields} AND regexp_count({record_sql}, r'\\G{_FIELD_PATTERN},') >= {max_fields})"


def has_unclosed_quote_sql(record_sql: str) -> str:
    """Build SQL that checks whether a record's last field has an unclosed quote."""
    return rf"""({record_sql} RLIKE r'^(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z')"""
