"""DuckDB reference SQL for `queries.calls`."""

from deskledger.queries.shared_sql import (
    CURRENT,
    clean_interactions_sql,
    current,
    to_eastern_sql,
    minutes_between_sql,
    month,
    with_timestamps_sql,
)

_SNAPSHOT = with_timestamps_sql("interactions")
_CALLS_WITH_WORK_TIME = f"""(SELECT *, {minutes_between_sql("started", "resolved")} AS work FROM {with_timestamps_sql(CURRENT)}
    WHERE channel = 'phone' AND work IS NOT NULL)"""

CALLS_WITH_GAP = f"""
SELECT *, {minutes_between_sql("agent_resolution_timestamp", "interaction_end")} AS timediff
FROM {clean_interactions_sql(CURRENT)} WHERE channel = 'phone'
"""

GAPS_AND_RATINGS_BY_CENTER = f"""
SELECT contact_center_name, count(*) AS calls, count(*) FILTER (timediff > 0) AS calls_with_gap,
    count(satisfaction_rating) AS rated_calls,
    count(satisfaction_rating) FILTER (timediff > 0) AS rated_calls_with_gap, sum(timediff)::BIGINT AS gap_minutes
FROM ({CALLS_WITH_GAP}) LEFT JOIN {current("contact_centers")} USING (contact_center_id) GROUP BY ALL
"""

WORK_BY_CENTER = f"""
SELECT contact_center_name, count(*) AS calls, sum(work)::BIGINT AS work_minutes,
    floor(sum(work) * 100 / count(*)) / 100 AS avg_work_minutes
FROM {_CALLS_WITH_WORK_TIME} LEFT JOIN {current("contact_centers")} USING (contact_center_id) GROUP BY ALL
"""

LONGEST_CALLS = f"""
SELECT contact_center_id, rank() OVER (PARTITION BY contact_center_id ORDER BY call_duration_minutes DESC) AS rank,
    interaction_id, call_duration_minutes, timediff, satisfaction_rating
FROM ({CALLS_WITH_GAP}) WHERE call_duration_minutes IS NOT NULL QUALIFY rank <= 10
"""

CLOCK_CHANGE_ERRORS = " UNION ALL ".join(
    f"""
    SELECT interaction_id, contact_center_id, '{span}' AS span, {minutes_between_sql(start, end)} AS elapsed_minutes,
        {minutes_between_sql(to_eastern_sql(start), to_eastern_sql(end))} AS wall_minutes
    FROM {with_timestamps_sql(CURRENT)} WHERE elapsed_minutes != wall_minutes
    """
    for span, start, end in [
        ("work", "started", "resolved"),
        ("gap", "resolved", "ended"),
    ]
)

AGENT_WORK_RANK = f"""
SELECT contact_center_id, agent_id, calls, work_minutes, work_minutes / calls AS avg_work_minutes,
    rank() OVER (PARTITION BY contact_center_id ORDER BY work_minutes / calls DESC) AS rank
FROM (SELECT DISTINCT agent_id, contact_center_id FROM {current("agents")})
JOIN (SELECT agent_id, count(*) AS calls, sum(work)::BIGINT AS work_minutes FROM {_CALLS_WITH_WORK_TIME} GROUP BY ALL)
USING (agent_id)
"""

RECORDED_DURATION_CHECK = f"""
SELECT contact_center_id, count(*) AS calls,
    count(*) FILTER (class = 1) AS incomplete, count(*) FILTER (class = 2) AS out_of_order,
    count(*) FILTER (class = 3) AS equals_work, count(*) FILTER (class = 4) AS equals_whole_call,
    count(*) FILTER (class = 5) AS unexplained
FROM (
    SELECT contact_center_id, CASE
        WHEN call_duration_minutes IS NULL OR started IS NULL OR resolved IS NULL OR ended IS NULL THEN 1
        WHEN resolved NOT BETWEEN started AND ended THEN 2
        WHEN call_duration_minutes = {minutes_between_sql("started", "resolved")} THEN 3
        WHEN call_duration_minutes = {minutes_between_sql("started", "ended")} THEN 4
        ELSE 5 END AS class
    FROM {_SNAPSHOT} WHERE channel = 'phone')
GROUP BY ALL
"""

CALL_DURATION_OUTLIERS = """
WITH calls AS (FROM interactions WHERE channel = 'phone' AND call_duration_minutes IS NOT NULL),
ordered AS (SELECT category_id AS category, list_sort(list(call_duration_minutes)) AS v FROM calls GROUP BY ALL),
quartiles AS (
    SELECT category, v[ceil(len(v) / 4)::BIGINT] AS lower_quartile, v[ceil(3 * len(v) / 4)::BIGINT] AS upper_quartile
    FROM ordered)
SELECT interaction_id, contact_center_id, category_id, call_duration_minutes, lower_quartile, upper_quartile
FROM calls JOIN quartiles ON category IS NOT DISTINCT FROM category_id
WHERE call_duration_minutes - upper_quartile > 3 * (upper_quartile - lower_quartile)
"""

MONTH_SHIFT_BY_ZONE = f"""
WITH months AS (
    SELECT contact_center_id, {month("started")} AS by_utc, month AS by_eastern
    FROM {_SNAPSHOT} WHERE started IS NOT NULL)
SELECT contact_center_id, month,
    count(*) FILTER (by_utc = month) AS utc_rows, count(*) FILTER (by_eastern = month) AS eastern_rows,
    count(*) FILTER (by_utc != month) AS moved_in, count(*) FILTER (by_eastern != month) AS moved_out
FROM (SELECT *, unnest(list_distinct([by_utc, by_eastern])) AS month FROM months) GROUP BY ALL
"""

HOURLY_LOAD_PROFILE = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY contact_center_id) AS load_share
FROM (
    SELECT contact_center_id, isodow({to_eastern_sql("started")})::INT AS weekday, hour({to_eastern_sql("started")})::INT AS hour,
        count(*) AS row_count, count(*) FILTER (channel = 'phone') AS calls,
        coalesce(sum(call_duration_minutes) FILTER (channel = 'phone'), 0)::BIGINT AS call_minutes
    FROM {_SNAPSHOT} WHERE started IS NOT NULL GROUP BY ALL)
"""

PEAK_CONCURRENT_CALLS = f"""
WITH calls AS (FROM {_SNAPSHOT} WHERE channel = 'phone' AND started < ended),
starts AS (
    SELECT contact_center_id, moment, sum(step) OVER (PARTITION BY contact_center_id ORDER BY moment) AS open
    FROM (SELECT contact_center_id, unnest([started, ended]) AS moment, unnest([1, -1]) AS step FROM calls)
    QUALIFY step = 1)
SELECT contact_center_id, {to_eastern_sql("moment")}::DATE AS day, count(*) AS calls, max(open)::BIGINT AS peak_calls,
    {to_eastern_sql("first(moment ORDER BY open DESC, moment)")} AS peak_at
FROM starts GROUP BY 1, 2
"""

AGENT_BUSY_TIME = f"""
WITH spans AS (
    SELECT agent_id, epoch_us(started) AS opens, max(epoch_us(resolved)) AS closes, count(*) AS n,
        sum(epoch_us(resolved) - epoch_us(started)) AS micros
    FROM {_SNAPSHOT} WHERE agent_id IS NOT NULL AND started < resolved GROUP BY ALL),
marked AS (
    SELECT *, opens > max(closes) OVER (
        PARTITION BY agent_id ORDER BY opens ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_pause
    FROM spans),
periods AS (
    SELECT agent_id, sum(n) AS n, sum(micros) AS micros, max(closes) - min(opens) AS length
    FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY agent_id ORDER BY opens) AS period FROM marked)
    GROUP BY agent_id, period)
SELECT agent_id, sum(n)::BIGINT AS row_count, sum(micros) / 1e6 AS summed_seconds,
    count(*) AS busy_periods, sum(length) / 1e6 AS busy_seconds
FROM periods GROUP BY agent_id
"""
