"""DuckDB reference SQL for `queries.publishing`."""

from deskledger.queries.calls_sql import GAPS_AND_RATINGS_BY_CENTER, WORK_BY_CENTER
from deskledger.queries.changes_sql import INTERACTION_HISTORY
from deskledger.queries.reports_sql import (
    CALL_DURATION_RANK,
    FIRST_QUARTER_TOTALS,
    MONTHLY_VOLUME_RANK,
)
from deskledger.queries.shared_sql import (
    COLUMNS,
    CURRENT,
    KEY_COLUMNS,
    clean_interactions_sql,
    current,
    join_current_tables_sql,
    report,
)
from deskledger.schemas import INTERACTIONS

CLEANED_SNAPSHOT = f"SELECT * FROM {clean_interactions_sql('interactions')}"

_TEXT_COLUMNS = (
    "interaction_id",
    "contact_center_id",
    "category_id",
    "channel",
    "notes",
)
_EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)

CLEANED_SNAPSHOT_WITHOUT_EMPTY_TEXT = (
    f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM {clean_interactions_sql('interactions')}"
)

_INTERACTION_TOTALS = f""",
    min(interaction_start) AS first_start, max(interaction_start) AS last_start,
    avg(satisfaction_rating) AS mean_rating FROM {clean_interactions_sql(CURRENT)}"""

CONTROL_TOTALS = " UNION ALL BY NAME ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_key_rows,
        count(DISTINCT {key}) AS distinct_keys
    {_INTERACTION_TOTALS if table == INTERACTIONS else "FROM " + current(table)}
    """ for table, key in KEY_COLUMNS.items())

_ANSWER_QUERIES = {
    "quarter_center_totals": (FIRST_QUARTER_TOTALS, "quarter", "contact_center_name"),
    "monthly_volume_rank": (MONTHLY_VOLUME_RANK, "strftime(month, '%Y-%m')", "NULL"),
    "call_duration_rank": (CALL_DURATION_RANK, "NULL", "contact_center_name"),
    "survey_gap_by_center": (GAPS_AND_RATINGS_BY_CENTER, "NULL", "contact_center_name"),
    "agent_work_time": (WORK_BY_CENTER, "NULL", "contact_center_name"),
}

ANSWER_MEASURES = " UNION ALL ".join(f"""
    SELECT '{question}' AS question, {period}::VARCHAR AS period, {center}::VARCHAR AS contact_center_name,
        measure, value::DOUBLE AS value
    FROM ({query}) UNPIVOT INCLUDE NULLS (
        value FOR measure IN (COLUMNS(lambda name: name NOT IN ('quarter', 'month', 'contact_center_name'))))
    """ for question, (query, period, center) in _ANSWER_QUERIES.items())

CURRENT_ROWS_PER_KEY = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value, count(*) AS row_count
    FROM {current(table)} GROUP BY {key}
    """ for table, key in KEY_COLUMNS.items())

INTERACTIONS_WITH_LOAD_MONTH = f"""
SELECT {COLUMNS}, valid_from AS loaded_in FROM ({INTERACTION_HISTORY}) WHERE valid_to IS NULL
"""

_WITHOUT_MARCH = current("interactions", "batch_month != '202503'")

LATE_MONTH_REPAIR = f"""
SELECT {COLUMNS}, count(*) FILTER (stored) AS copies_before, count(*) FILTER (NOT stored) AS copies_after
FROM (SELECT *, true AS stored FROM {_WITHOUT_MARCH} UNION ALL SELECT *, false FROM {CURRENT})
GROUP BY ALL HAVING copies_before != copies_after
"""

_BEFORE_LATEST_MONTH = """batch_month < (SELECT max(batch_month) FROM (
    SELECT batch_month FROM interactions_delta
    UNION SELECT batch_month FROM contact_centers_delta
    UNION SELECT batch_month FROM service_categories_delta))"""
_GROUP_COLUMNS = ("month", "channel", "contact_center_name", "department")

REPORT_CHANGES = f"""
SELECT {", ".join(f"coalesce(n.{name}, o.{name}) AS {name}" for name in _GROUP_COLUMNS)},
    n.total_interactions, n.total_calls, n.total_call_duration,
    CASE WHEN o.total_calls IS NULL THEN 'insert' WHEN n.total_calls IS NULL THEN 'delete' ELSE 'update' END AS change
FROM ({report(join_current_tables_sql(_BEFORE_LATEST_MONTH))}) o
FULL JOIN ({report(join_current_tables_sql())}) n ON {" AND ".join(f"o.{name} IS NOT DISTINCT FROM n.{name}" for name in _GROUP_COLUMNS)}
WHERE o.total_interactions IS DISTINCT FROM n.total_interactions
    OR o.total_calls IS DISTINCT FROM n.total_calls
    OR o.total_call_duration IS DISTINCT FROM n.total_call_duration
"""
