"""DuckDB reference SQL for `queries.changes`."""

from deskledger.queries.shared_sql import (
    COLUMN_NAMES,
    COLUMNS,
    CURRENT,
    UPSERTS,
    VERSIONS,
    current,
    as_of_months_sql,
    table_states_sql,
    with_timestamps_sql,
    valid_deltas_sql,
)

_VALID = valid_deltas_sql("interactions")
_BATCH_MONTH_PAIRS = f"""(SELECT as_of AS batch_month, lag(as_of) OVER (ORDER BY as_of) AS previous
    FROM {as_of_months_sql("interactions")} QUALIFY previous IS NOT NULL)"""

CURRENT_INTERACTIONS = f"SELECT * FROM {CURRENT}"

INTERACTIONS_AFTER_MARCH_ONLY = f"""
WITH march AS (FROM {_VALID} WHERE batch_month = '202503')
SELECT {COLUMNS} FROM interactions i
WHERE NOT EXISTS (FROM march WHERE march.interaction_id IS NOT DISTINCT FROM i.interaction_id)
UNION ALL SELECT {COLUMNS} FROM march WHERE action != 'delete'
"""

INTERACTIONS_AFTER_SELECTED_MONTHS = "SELECT * FROM " + current(
    "interactions", "batch_month IN ('202502', '202505', '202506')"
)

CURRENT_AGENTS = f"SELECT * FROM {current('agents')}"

NET_DELTA = f"""
WITH last AS (FROM {_VALID} QUALIFY batch_month = max(batch_month) OVER (PARTITION BY interaction_id))
SELECT {COLUMNS}, 'update' AS action, batch_month FROM last WHERE last.action != 'delete'
UNION ALL BY NAME
SELECT interaction_id, batch_month, 'delete' AS action FROM last
GROUP BY interaction_id, batch_month HAVING bool_and(last.action = 'delete')
"""

INTERACTION_HISTORY = f"""
WITH changes AS (FROM {_VALID}),
dated AS (
    SELECT {COLUMNS}, batch_month AS valid_from, (
        SELECT min(c.batch_month) FROM changes c
        WHERE c.interaction_id IS NOT DISTINCT FROM v.interaction_id AND c.batch_month > coalesce(v.batch_month, '')
    ) AS valid_to FROM {VERSIONS} v)
SELECT *, (
    SELECT max(IF(action = 'delete', 'delete', 'upsert')) FROM changes c
    WHERE c.interaction_id IS NOT DISTINCT FROM dated.interaction_id AND c.batch_month = valid_to
) AS ended_by FROM dated
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"""IF(b.copies[1]."{name}" IS DISTINCT FROM a.copies[1]."{name}", '{name}', NULL)"""
    for name in COLUMN_NAMES
)

SNAPSHOT_DIFF = f"""
WITH b AS (SELECT interaction_id, list_sort(list(r)) AS copies FROM interactions r GROUP BY ALL),
a AS (SELECT interaction_id, list_sort(list(r)) AS copies FROM {CURRENT} r GROUP BY ALL)
SELECT coalesce(b.interaction_id, a.interaction_id) AS interaction_id,
    CASE WHEN b.copies IS NULL THEN 'added' WHEN a.copies IS NULL THEN 'removed' ELSE 'changed' END AS change,
    coalesce(len(b.copies), 0) AS rows_before, coalesce(len(a.copies), 0) AS rows_after,
    IF(rows_before = 1 AND rows_after = 1, concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns
FROM b FULL JOIN a ON b.interaction_id IS NOT DISTINCT FROM a.interaction_id
WHERE b.copies IS DISTINCT FROM a.copies
"""

DELTA_EFFECTS = f"""
WITH held AS (SELECT as_of, interaction_id, count(*) AS n FROM {table_states_sql("interactions")} GROUP BY ALL),
touched AS (
    SELECT batch_month, interaction_id, count(*) AS valid_rows, count(*) FILTER (action != 'delete') AS upserts
    FROM {_VALID} GROUP BY ALL),
effects AS (
    SELECT touched.*, coalesce(n, 0) AS earlier FROM touched JOIN {_BATCH_MONTH_PAIRS} USING (batch_month)
    LEFT JOIN held ON as_of = previous AND held.interaction_id IS NOT DISTINCT FROM touched.interaction_id),
sizes AS (SELECT batch_month, count(*) AS delta_rows FROM interactions_delta GROUP BY ALL)
SELECT batch_month, delta_rows, (delta_rows - coalesce(sum(valid_rows), 0))::BIGINT AS ignored_rows,
    count(*) FILTER (upserts > 0 AND earlier = 0) AS keys_inserted,
    count(*) FILTER (upserts > 0 AND earlier > 0) AS keys_replaced,
    count(*) FILTER (upserts = 0 AND earlier > 0) AS keys_deleted,
    count(*) FILTER (upserts = 0 AND earlier = 0) AS deletes_missed,
    coalesce(sum(earlier), 0)::BIGINT AS rows_removed, coalesce(sum(upserts), 0)::BIGINT AS rows_added
FROM sizes LEFT JOIN effects USING (batch_month) GROUP BY batch_month, delta_rows
"""

DELTA_CONFLICTS = f"""
SELECT batch_month, interaction_id,
    count(*) FILTER (action = 'add') AS add_rows,
    count(*) FILTER (action = 'update') AS update_rows,
    count(*) FILTER (action = 'delete') AS delete_rows,
    count(DISTINCT row({COLUMNS})) FILTER (action != 'delete') AS distinct_versions
FROM {_VALID} GROUP BY ALL HAVING count(*) > 1 AND add_rows + update_rows > 0
"""

LATE_CHANGE_MATRIX = f"""
SELECT batch_month, month,
    count(*) FILTER (action = 'add') AS add_rows,
    count(*) FILTER (action = 'update') AS update_rows,
    count(DISTINCT interaction_id) AS distinct_ids,
    date_diff('month', month, try_strptime(batch_month, '%Y%m')) AS months_late
FROM {with_timestamps_sql(UPSERTS)} GROUP BY batch_month, month
"""

REPORT_RESTATEMENTS = f"""
WITH totals AS (
    SELECT as_of, month, count(DISTINCT interaction_id) AS ids, coalesce(sum(call_duration_minutes), 0) AS total
    FROM {with_timestamps_sql(table_states_sql("interactions"))} GROUP BY ALL)
SELECT batch_month, month,
    sum(IF(as_of = previous, ids, 0))::BIGINT AS interactions_before,
    sum(IF(as_of = previous, 0, ids))::BIGINT AS interactions_after,
    sum(IF(as_of = previous, total, 0))::BIGINT AS minutes_before,
    sum(IF(as_of = previous, 0, total))::BIGINT AS minutes_after
FROM {_BATCH_MONTH_PAIRS} JOIN totals ON as_of IN (previous, batch_month)
GROUP BY ALL HAVING interactions_before != interactions_after OR minutes_before != minutes_after
"""
