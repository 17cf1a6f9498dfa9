"""Expressions for normalizing missing-value markers and delta actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from deskledger.functions.names import quoted

# Placeholders that spreadsheets, databases and DataFrame libraries write to CSV for missing values.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Valid actions for a delta row. Both `add` and `update` are upserts.
ACTIONS = ("add", "update", "delete")


def null_if_missing_sql(value_sql: str) -> str:
    """Build the SQL equivalent of `null_if_missing` for a SQL expression."""
    markers = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))
    return f"IF({value_sql} IN ({markers}), NULL, {value_sql})"


def null_if_missing(column: str) -> Column:
    """Replace empty strings and missing-value markers with null, leaving other values unchanged."""
    return expr(null_if_missing_sql(quoted(column)))


def normalize_action_sql(value_sql: str) -> str:
    """Build the SQL equivalent of `normalize_action` for a SQL expression."""
    whitespace = r"\p{IsWhite_Space}*+"
    when_clauses = " ".join(
        rf"WHEN {value_sql} RLIKE r'(?i)^{whitespace}{action}{whitespace}\z' THEN '{action}'"
        for action in ACTIONS
    )
    return f"CASE WHEN {value_sql} IN {ACTIONS} THEN {value_sql} {when_clauses} END"


def normalize_action(column: str) -> Column:
    """Map a value to one of `ACTIONS`, ignoring case and surrounding Unicode whitespace, or to null if none match."""
    return expr(normalize_action_sql(quoted(column)))
