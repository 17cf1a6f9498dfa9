"""DuckDB SQL equivalents of the queries in `queries.quality`."""

from deskledger.queries.shared_sql import (
    COLUMN_NAMES,
    COLUMNS,
    CURRENT,
    KEY_COLUMNS,
    MISSING_MARKERS_SQL,
    VERSIONS,
    clean_interactions_sql,
    current,
    as_of_months_sql,
    to_eastern_sql,
    number,
    table_states_sql,
    with_timestamps_sql,
    parse_utc_sql,
    valid_deltas_sql,
)
from deskledger.schemas import INTERACTIONS, RATING, TIME_COLUMNS

EASTERN_TIMES = f"""
SELECT interaction_id, "timestamp", interaction_start, agent_resolution_timestamp, interaction_end
FROM {clean_interactions_sql("interactions")}
"""

_TIME_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, "{name}" AS text FROM held"""
    for name in TIME_COLUMNS
)

TIMESTAMP_FORMATS = f"""
WITH held AS (FROM {CURRENT}),
completed AS (
    SELECT *, trim(text, ' ')[:16] || ':00' || trim(text, ' ')[17:] AS with_seconds,
        trim(text, ' ') || ' 00:00:00' AS at_midnight
    FROM ({_TIME_VALUES})),
parsed AS (
    SELECT *, {parse_utc_sql("text")} AS standard, {parse_utc_sql("at_midnight")} AS date_only,
        IF(contains(text, '.'), NULL, {parse_utc_sql("with_seconds")}) AS no_seconds
    FROM completed),
classified AS (
    SELECT column_name, 1 AS counted, {to_eastern_sql("coalesce(standard, no_seconds, date_only)")} AS local_time,
        CASE WHEN text IS NULL OR text IN {MISSING_MARKERS_SQL} THEN 'missing' WHEN standard IS NOT NULL THEN 'standard'
            WHEN no_seconds IS NOT NULL THEN 'no_seconds' WHEN date_only IS NOT NULL THEN 'date_only'
            ELSE 'unreadable' END AS spelling
    FROM parsed)
SELECT column_name, spelling, count(counted) AS value_count, min(local_time) AS earliest, max(local_time) AS latest
FROM unnest({list(TIME_COLUMNS)}) c(column_name)
CROSS JOIN unnest(['missing', 'standard', 'no_seconds', 'date_only', 'unreadable']) s(spelling)
LEFT JOIN classified USING (column_name, spelling)
GROUP BY ALL
"""

NUMERIC_RATINGS = f"SELECT interaction_id, {RATING} AS rating_text, {number(RATING)} AS {RATING} FROM interactions"

CLEANED_CURRENT_INTERACTIONS = f"SELECT * FROM {clean_interactions_sql(CURRENT)}"

KEY_CHECKS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, nullif(as_of, '') AS month, coalesce(sum(n), 0)::BIGINT AS row_count,
        coalesce(sum(n) FILTER ({key} IS NULL), 0)::BIGINT AS null_key_rows, count(*) FILTER (n > 1) AS duplicate_keys
    FROM {as_of_months_sql(table)}
    LEFT JOIN (SELECT as_of, {key}, count(*) AS n FROM {table_states_sql(table)} GROUP BY ALL) USING (as_of)
    GROUP BY as_of
    """ for table, key in KEY_COLUMNS.items())

_HAS_INVALID_TIMESTAMP = " OR ".join(
    f'("{name}" NOT IN {MISSING_MARKERS_SQL} AND {parse_utc_sql(name)} IS NULL)'
    for name in TIME_COLUMNS
)

QUARANTINED_INTERACTIONS = f"""
SELECT *, concat_ws(',',
    IF(interaction_id IS NULL, 'null_key', NULL),
    IF(count(interaction_id) OVER (PARTITION BY interaction_id) > 1, 'repeated_key', NULL),
    IF({_HAS_INVALID_TIMESTAMP}, 'bad_time', NULL),
    IF({RATING} NOT IN {MISSING_MARKERS_SQL} AND {number(RATING)} IS NULL, 'bad_rating', NULL)) AS reasons
FROM interactions QUALIFY reasons != ''
"""

LAST_LOGGED_INTERACTIONS = f"""
SELECT {COLUMNS}, count(*) OVER (PARTITION BY interaction_id) AS copies
FROM {with_timestamps_sql(CURRENT)} WHERE interaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY logged DESC NULLS LAST, {COLUMNS}) = 1
"""

ORPHAN_REFERENCES = " UNION ALL ".join(f"""
    SELECT '{key}' AS column_name, id::VARCHAR AS missing_value, row_count,
        EXISTS (FROM {table} WHERE {key} = id)
            OR EXISTS (FROM {valid_deltas_sql(table)} WHERE {key} = id AND action != 'delete') AS was_deleted
    FROM (SELECT {key} AS id, count(*) AS row_count FROM {CURRENT} WHERE {key} IS NOT NULL GROUP BY ALL)
    WHERE NOT EXISTS (FROM {current(table)} WHERE {key} = id)
    """ for table, key in KEY_COLUMNS.items() if table != INTERACTIONS)

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT batch_month, '{name}' AS column_name, count(*) AS row_count, count(*) - count("{name}") AS null_count,
        count(DISTINCT "{name}") AS distinct_count, max(length("{name}"::VARCHAR)) AS max_length
    FROM (FROM interactions UNION ALL BY NAME FROM interactions_delta) GROUP BY batch_month
    """ for name in COLUMN_NAMES)

REKEYED_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT interaction_id AS one,
        min(interaction_id) OVER (PARTITION BY contact_center_id, agent_id, channel, started) AS other
    FROM {with_timestamps_sql(VERSIONS)}
    WHERE interaction_id IS NOT NULL AND contact_center_id IS NOT NULL AND agent_id IS NOT NULL
        AND channel IS NOT NULL AND started IS NOT NULL
    QUALIFY one != other),
steps AS (FROM links UNION SELECT other, one FROM links),
reached(id, origin) AS (
    SELECT other, other FROM links
    UNION SELECT other, origin FROM reached JOIN steps ON one = id)
SELECT id AS interaction_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY id
"""
