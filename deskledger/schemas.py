"""Names and schemas of the contact-centre tables. The first column of each table is its key."""

from __future__ import annotations

from collections.abc import Mapping

from deskledger.functions.names import quoted

INTERACTIONS = "interactions"
CENTERS = "contact_centers"
CATEGORIES = "service_categories"
AGENTS = "agents"

# Change metadata columns included in every delta.
ACTION = "action"
BATCH_MONTH = "batch_month"

# Interaction columns ingested as strings: the UTC timestamps and a free-text numeric rating.
TIME_COLUMNS = (
    "timestamp",
    "interaction_start",
    "agent_resolution_timestamp",
    "interaction_end",
)
LOGGED, START, RESOLUTION, END = TIME_COLUMNS
RATING = "satisfaction_rating"

LOWEST_RATING, HIGHEST_RATING = 1, 5

IS_CALL = "channel = 'phone'"
IS_VALID_RATING = f"({RATING} BETWEEN {LOWEST_RATING} AND {HIGHEST_RATING})"

SNAPSHOT_COLUMNS = {
    INTERACTIONS: {
        "interaction_id": "string",
        "timestamp": "string",
        "contact_center_id": "string",
        "category_id": "string",
        "channel": "string",
        "interaction_start": "string",
        "agent_resolution_timestamp": "string",
        "interaction_end": "string",
        "call_duration_minutes": "bigint",
        "satisfaction_rating": "string",
        "agent_id": "bigint",
        "notes": "string",
    },
    CENTERS: {"contact_center_id": "string", "contact_center_name": "string"},
    CATEGORIES: {"category_id": "string", "department": "string"},
    AGENTS: {
        "agent_id": "bigint",
        "agent_name": "string",
        "contact_center_id": "string",
        "desk_code": "string",
    },
}

_CHANGE_COLUMNS = {ACTION: "string", BATCH_MONTH: "string"}

DELTA_COLUMNS = {
    INTERACTIONS: SNAPSHOT_COLUMNS[INTERACTIONS] | _CHANGE_COLUMNS,
    CENTERS: SNAPSHOT_COLUMNS[CENTERS] | _CHANGE_COLUMNS,
    CATEGORIES: SNAPSHOT_COLUMNS[CATEGORIES] | _CHANGE_COLUMNS,
    AGENTS: {
        "agent_id": "bigint",
        "agent_name": "string",
        "contact_center_id": "string",
        "work_mode": "string",
        **_CHANGE_COLUMNS,
    },
}

FEED_FILE_COLUMNS = {"file_path": "string", "file_text": "string"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark's readers."""
    return ", ".join(
        f"{quoted(name)} {spark_type}" for name, spark_type in columns.items()
    )
