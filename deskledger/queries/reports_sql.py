"""DuckDB SQL equivalents of the queries in `queries.reports`."""

from deskledger.queries.shared_sql import (
    CURRENT,
    QUARTER,
    VERSIONS,
    current,
    join_current_tables_sql,
    as_of_months_sql,
    number,
    report,
    table_states_sql,
    with_timestamps_sql,
)

SUPPORT_REPORT = report(join_current_tables_sql())

FIRST_QUARTER_TOTALS = f"""
SELECT {QUARTER} AS quarter, contact_center_name, sum(total_interactions)::BIGINT AS total_interactions
FROM ({SUPPORT_REPORT}) WHERE month(month) <= 3 GROUP BY ALL
"""

MONTHLY_VOLUME_RANK = f"""
WITH months AS (
    SELECT month, sum(total_interactions)::BIGINT AS total_interactions FROM ({SUPPORT_REPORT}) GROUP BY ALL)
SELECT *, 1 + (SELECT count(*) FROM months busier WHERE busier.total_interactions > m.total_interactions) AS rank
FROM months m
"""

CALL_DURATION_RANK = f"""
WITH centers AS (
    SELECT contact_center_name, sum(total_call_duration) * 100 AS hundredths, nullif(sum(total_calls), 0) AS calls
    FROM ({SUPPORT_REPORT}) WHERE channel = 'phone' GROUP BY ALL)
SELECT contact_center_name, floor(hundredths / calls) / 100 AS avg_call_duration,
    rank() OVER (ORDER BY hundredths / calls DESC NULLS LAST) AS rank
FROM centers
"""

CENTER_MONTHLY_TREND = f"""
WITH totals AS (
    SELECT contact_center_name AS name, month AS counted, sum(total_interactions) AS n
    FROM ({SUPPORT_REPORT}) WHERE month IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT name AS contact_center_name, min(counted) AS opening,
        unnest(generate_series(min(counted), max(counted), INTERVAL 1 MONTH))::DATE AS month
    FROM totals GROUP BY name),
aged AS (
    SELECT *, date_diff('month', counted, month) AS age, date_diff('month', opening, month) AS months_open
    FROM calendar JOIN totals ON name IS NOT DISTINCT FROM contact_center_name)
SELECT contact_center_name, month, sum(IF(age = 0, n, 0))::BIGINT AS total_interactions,
    IF(months_open >= 1, total_interactions - sum(IF(age = 1, n, 0)), NULL)::BIGINT AS month_change,
    IF(months_open >= 12, total_interactions - sum(IF(age = 12, n, 0)), NULL)::BIGINT AS year_change,
    sum(IF(age >= 0 AND year(counted) = year(month), n, 0))::BIGINT AS year_to_date
FROM aged GROUP BY contact_center_name, month, months_open
"""

REPORT_SUBTOTALS = f"""
SELECT CASE grouping(quarter, contact_center_name, department)
        WHEN 0 THEN 'department' WHEN 1 THEN 'center' WHEN 3 THEN 'quarter' ELSE 'all' END AS level,
    quarter, contact_center_name, department,
    count(DISTINCT interaction_id) AS total_interactions,
    count(DISTINCT interaction_id) FILTER (channel = 'phone') AS total_calls
FROM (SELECT *, {QUARTER} AS quarter FROM {join_current_tables_sql()})
GROUP BY ROLLUP (quarter, contact_center_name, department)
"""

REPORT_RECONCILIATION = f"""
WITH reported AS (
    SELECT month, sum(total_interactions)::BIGINT AS report_interactions,
        coalesce(sum(total_call_duration), 0)::BIGINT AS report_minutes
    FROM ({SUPPORT_REPORT}) GROUP BY ALL),
facts AS (
    SELECT month, count(*) AS fact_rows, count(*) - count(interaction_id) AS null_id_rows,
        count(DISTINCT interaction_id) AS distinct_ids,
        coalesce(sum(call_duration_minutes), 0)::BIGINT AS fact_minutes
    FROM {with_timestamps_sql(CURRENT)} GROUP BY ALL)
SELECT reported.*, facts.* EXCLUDE (month),
    report_interactions = fact_rows AND report_interactions = distinct_ids AND report_minutes = fact_minutes AS agrees
FROM reported JOIN facts ON reported.month IS NOT DISTINCT FROM facts.month
"""


def _join_as_of_start_month(table: str, join_key: str) -> str:
    latest_as_of_sql = f"SELECT max(as_of) FROM {as_of_months_sql(table)} WHERE as_of <= coalesce(strftime(month, '%Y%m'), '')"
    return f"""LEFT JOIN (
        FROM (SELECT month AS in_month, ({latest_as_of_sql}) AS as_of FROM (SELECT DISTINCT month FROM facts))
        JOIN {table_states_sql(table)} USING (as_of)
    ) {table}_then ON {table}_then.{join_key} = facts.{join_key} AND {table}_then.in_month IS NOT DISTINCT FROM month"""


_HISTORIC_JOINED_ROWS = f"""(SELECT facts.*, contact_center_name, coalesce(department, 'Unknown') AS department FROM facts
    {_join_as_of_start_month("contact_centers", "contact_center_id")}
    {_join_as_of_start_month("service_categories", "category_id")})"""

REPORT_WITH_HISTORIC_NAMES = (
    f"WITH facts AS {with_timestamps_sql(CURRENT)} {report(_HISTORIC_JOINED_ROWS)}"
)

SATISFACTION_BY_DEPARTMENT = f"""
SELECT month, coalesce(department, 'Unknown') AS department, count(*) AS row_count,
    count(*) FILTER (rating BETWEEN 1 AND 5) AS rated_rows,
    count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS off_scale_rows,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
FROM (SELECT *, {number("satisfaction_rating")} AS rating FROM {with_timestamps_sql(CURRENT)})
LEFT JOIN {current("service_categories")} USING (category_id) GROUP BY 1, 2
"""

EXACT_IDS_EVER_RECORDED = f"""
SELECT {QUARTER} AS quarter, contact_center_id, count(*) AS row_count, count(DISTINCT interaction_id) AS ids
FROM {with_timestamps_sql(VERSIONS)} WHERE interaction_id IS NOT NULL AND started IS NOT NULL GROUP BY ALL
"""
