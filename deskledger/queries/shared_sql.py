"""Shared DuckDB SQL fragments used to compute expected query results."""

from __future__ import annotations

from deskledger.functions.text import MISSING_MARKERS
from deskledger.schemas import INTERACTIONS, RATING, SNAPSHOT_COLUMNS, TIME_COLUMNS

KEY_COLUMNS = {name: next(iter(columns)) for name, columns in SNAPSHOT_COLUMNS.items()}
COLUMN_NAMES = list(SNAPSHOT_COLUMNS[INTERACTIONS])
COLUMNS = ", ".join(f'"{name}"' for name in COLUMN_NAMES)
MISSING_MARKERS_SQL = (
    "(" + ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS)) + ")"
)


def parse_utc_sql(column: str) -> str:
    """Return SQL that parses a string column to a UTC timestamp, or NULL if it is invalid."""
    trimmed = f"trim(\"{column}\", ' ')"
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
    local_timestamp = (
        rf"try_cast(regexp_replace({trimmed}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    offset_sign = f"CASE {trimmed}[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 END"
    offset_minutes = f"coalesce({offset_sign} * (try_cast({trimmed}[-5:-4] AS INT) * 60 + try_cast({trimmed}[-2:] AS INT)), 0)"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {local_timestamp} - to_minutes({offset_minutes}) END"


def to_eastern_sql(utc_timestamp: str) -> str:
    """Return SQL that converts a UTC timestamp to Eastern wall-clock time."""
    return f"timezone('America/New_York', timezone('UTC', {utc_timestamp}))"


def month(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the first day of its month."""
    return f"date_trunc('month', {timestamp})::DATE"


def minutes_between_sql(start: str, end: str) -> str:
    """Return SQL for the minutes between two timestamps, truncated toward zero."""
    return f"((epoch_us({end}) - epoch_us({start})) // 60000000)"


def number(expr: str) -> str:
    """Return SQL that parses a decimal string to a DOUBLE, or NULL if it is invalid or non-finite."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def null_if_missing_sql(expr: str) -> str:
    """Return SQL that replaces empty strings and missing-value markers with NULL."""
    return f"CASE WHEN {expr} NOT IN {MISSING_MARKERS_SQL} THEN {expr} END"


def normalize_action_sql(expr: str) -> str:
    """Return SQL that lowercases a string and trims surrounding whitespace."""
    whitespace_pattern = r"[\s\p{Z}\x0b\x{85}]+"
    return f"lower(regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g'))"


def valid_deltas_sql(table: str, batch_filter: str = "true") -> str:
    """Return SQL for a table's valid delta rows whose `batch_month` satisfies `batch_filter`."""
    return f"""(SELECT * FROM (SELECT * REPLACE ({normalize_action_sql("action")} AS action) FROM {table}_delta)
        WHERE action IN ('add', 'update', 'delete') AND {batch_filter})"""


def current(table: str, batch_filter: str = "true") -> str:
    """Return SQL that applies the deltas matching `batch_filter`, keeping non-delete rows from each key's latest batch."""
    return f"""(SELECT * EXCLUDE (action, batch_month) FROM (
            SELECT *, 'add' AS action, '' AS batch_month FROM {table}
            UNION ALL BY NAME FROM {valid_deltas_sql(table, batch_filter)})
        QUALIFY rank() OVER (PARTITION BY {KEY_COLUMNS[table]} ORDER BY batch_month DESC) = 1 AND action != 'delete')"""


def table_states_sql(table: str) -> str:
    """Return SQL for the full table state as of the snapshot (empty `as_of`) and each batch month."""
    return f"""(SELECT * EXCLUDE (action, batch_month) FROM (
            SELECT *, 'add' AS action, '' AS batch_month FROM {table} UNION ALL BY NAME FROM {valid_deltas_sql(table)})
        JOIN {as_of_months_sql(table)} ON batch_month <= as_of
        QUALIFY rank() OVER (PARTITION BY as_of, {KEY_COLUMNS[table]} ORDER BY batch_month DESC) = 1
            AND action != 'delete')"""


def as_of_months_sql(table: str) -> str:
    """Return SQL that selects one `as_of` row for the snapshot and one per batch month."""
    return f"(SELECT '' AS as_of UNION SELECT batch_month FROM {table}_delta)"


def clean_interactions_sql(relation: str) -> str:
    """Return SQL that converts interaction timestamps to Eastern time and ratings to numbers."""
    timestamp_exprs = ", ".join(
        f'{to_eastern_sql(parse_utc_sql(name))} AS "{name}"' for name in TIME_COLUMNS
    )
    return f"(SELECT * REPLACE ({timestamp_exprs}, {number(RATING)} AS {RATING}) FROM {relation})"


def with_timestamps_sql(relation: str) -> str:
    """Return SQL that adds the UTC timestamps `logged`, `started`, `resolved` and `ended`, and the Eastern `month`."""
    aliases = ("logged", "started", "resolved", "ended")
    timestamp_exprs = ", ".join(
        f"{parse_utc_sql(column)} AS {alias}"
        for alias, column in zip(aliases, TIME_COLUMNS)
    )
    return f"(SELECT *, {month(to_eastern_sql('started'))} AS month FROM (SELECT *, {timestamp_exprs} FROM {relation}))"


CURRENT = current(INTERACTIONS)
UPSERTS = f"(FROM {valid_deltas_sql(INTERACTIONS)} WHERE action != 'delete')"
VERSIONS = (
    f"(FROM interactions UNION ALL BY NAME SELECT * EXCLUDE (action) FROM {UPSERTS})"
)
QUARTER = "'Q' || quarter(month) || ' ' || year(month)"


def join_dimensions_sql(interactions: str, centers: str, categories: str) -> str:
    """Return SQL that left-joins interactions to every matching center and category row."""
    return f"""(SELECT i.*, contact_center_name, coalesce(department, 'Unknown') AS department
        FROM {with_timestamps_sql(interactions)} i
        LEFT JOIN {centers} USING (contact_center_id) LEFT JOIN {categories} USING (category_id))"""


def report(joined_relation: str) -> str:
    """Return SQL that aggregates the output of `join_dimensions_sql` into the support report."""
    return f"""SELECT month, channel, contact_center_name, department,
            count(DISTINCT interaction_id) AS total_interactions,
            count(DISTINCT interaction_id) FILTER (channel = 'phone') AS total_calls,
            sum(call_duration_minutes)::BIGINT AS total_call_duration
        FROM {joined_relation} GROUP BY ALL"""


def join_current_tables_sql(batch_filter: str = "true") -> str:
    """Return `join_dimensions_sql` applied to the `current` tables."""
    return join_dimensions_sql(
        *(
            current(table, batch_filter)
            for table in (INTERACTIONS, "contact_centers", "service_categories")
        )
    )
