"""Expressions for numeric parsing, column type inference and exact division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

from deskledger.functions.names import quoted

_INTEGER_PATTERN = r"r'^ *+[+-]?\d++ *+\z'"
_INTEGER_WITH_ZERO_FRACTION_PATTERN = r"r'^ *+[+-]?\d++(?:\.0*+)? *+\z'"
_DECIMAL_PATTERN = r"r'^ *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z'"
_BOOLEAN_LITERALS = "('True', 'TRUE', 'true', 'False', 'FALSE', 'false')"

# Candidate types for a string column, narrowest first, each mapped to its bit in a bitmask of compatible types.
TYPE_BITS = {"boolean": 1, "bigint": 2, "double": 4}


def _is_number_sql(value_sql: str) -> str:
    return f"{value_sql} RLIKE {_DECIMAL_PATTERN} AND abs(try_cast({value_sql} AS DOUBLE)) < double('Infinity')"


def parse_number(column: str) -> Column:
    """Parse a string as a finite double, or return null. Stricter than a cast, which accepts `5d` and `NaN`."""
    column_sql = quoted(column)
    return expr(
        f"CASE WHEN {_is_number_sql(column_sql)} THEN try_cast({column_sql} AS DOUBLE) END"
    )


def parse_as(column: str, spark_type: str) -> Column:
    """Parse a string as `spark_type`, or return null if it is invalid. An integer may be written as `12.0`."""
    column_sql = quoted(column)
    if spark_type == "double":
        return parse_number(column)
    if spark_type == "bigint":
        integer_part = f"substring_index({column_sql}, '.', 1)"
        return expr(
            f"IF({column_sql} RLIKE {_INTEGER_WITH_ZERO_FRACTION_PATTERN}, try_cast({integer_part} AS BIGINT), NULL)"
        )
    return expr(f"try_cast({column_sql} AS {spark_type})")


def _type_mask_sql(value_sql: str, fits_double: str) -> str:
    return f"""bit_and(CASE
        WHEN {value_sql} IS NULL THEN NULL
        WHEN {value_sql} IN {_BOOLEAN_LITERALS} THEN {TYPE_BITS["boolean"]}
        WHEN NOT ({_is_number_sql(value_sql)}) THEN 0
        ELSE IF({value_sql} RLIKE {_INTEGER_PATTERN} AND try_cast({value_sql} AS BIGINT) IS NOT NULL, {TYPE_BITS["bigint"]}, 0)
            | IF({fits_double}, {TYPE_BITS["double"]}, 0) END)"""


def infer_type(column: str) -> Column:
    """Aggregate a column's non-null strings into an inferred type: `empty`, `boolean`, `integer`, `float` or `text`."""
    mask = _type_mask_sql(quoted(column), "true")
    type_labels = zip(TYPE_BITS.values(), ("boolean", "integer", "float"))
    when_clauses = " ".join(
        f"WHEN {mask} & {bit} > 0 THEN '{label}'" for bit, label in type_labels
    )
    return expr(f"CASE WHEN {mask} IS NULL THEN 'empty' {when_clauses} ELSE 'text' END")


def lossless_type_mask(column: str) -> Column:
    """Aggregate a string column into a `TYPE_BITS` mask of the types that store every value without precision loss.

    The mask is null if the column has no non-null values. Checking precision keeps distinct numbers from
    collapsing into one, as long ids would in a double.
    """
    column_sql = quoted(column)

    def significant_digits_sql(value_sql: str) -> str:
        return rf"btrim(regexp_replace({value_sql}, r'[eE].*+|\D', ''), '0')"

    is_short = f"length({column_sql}) <= 15 AND NOT contains(lower({column_sql}), 'e')"
    round_trip = f"string(try_cast({column_sql} AS DOUBLE))"
    return expr(
        _type_mask_sql(
            column_sql,
            f"{is_short} OR {significant_digits_sql(column_sql)} = {significant_digits_sql(round_trip)}",
        )
    )


def narrowest_type(mask: Column) -> Column:
    """Return the name of the narrowest Spark type in a `TYPE_BITS` mask, falling back to `string`."""
    return coalesce(
        *(when(mask.bitwiseAND(bit) > 0, name) for name, bit in TYPE_BITS.items()),
        lit("string"),
    )


def floored_mean(total_column: str, count_column: str) -> Column:
    """Divide the total by the count and round down to two decimal places. Return null if the count is 0.

    Uses exact arithmetic, because in floating point 23 / 20 is just below 1.15 and would round down to 1.14.
    """
    scaled_total = f"(CAST({quoted(total_column)} AS DECIMAL(30, 9)) * 100)"
    divisor = f"nullif({quoted(count_column)}, 0)"
    return expr(
        f"(({scaled_total} - pmod({scaled_total}, {divisor})) DIV {divisor}) / 100"
    )
