"""Naive pure-Python reference implementations of text parsing and feed refresh."""

import math
import re
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from deskledger.functions.text import MISSING_MARKERS


def instant(text):
    text = (text or "").strip(" ")
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?",
        text,
        re.A,
    ):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    if parsed.tzinfo is None:
        return parsed.replace(tzinfo=timezone.utc)
    return (
        parsed.astimezone(timezone.utc)
        if abs(parsed.utcoffset()) <= timedelta(hours=18)
        else None
    )


def eastern(text):
    return instant(text) and instant(text).astimezone(
        ZoneInfo("America/New_York")
    ).replace(tzinfo=None)


def number(text):
    if text is None or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.A
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def infer_type(values):
    if not values:
        return "empty"
    if all(
        value in ("True", "TRUE", "true", "False", "FALSE", "false") for value in values
    ):
        return "boolean"
    if all(
        re.fullmatch(r" *[+-]?\d+ *", value, re.A) and -(2**63) <= int(value) < 2**63
        for value in values
    ):
        return "integer"
    return "float" if all(number(value) is not None for value in values) else "text"


def parse_csv(text):
    """Return the header and data records as lists of fields, or None if the CSV is malformed."""
    text = text.removeprefix("\ufeff")
    records = []
    fields = []
    field = ""
    state = "start"
    for position, character in enumerate(text):
        if state == "quoted":
            field, state = (
                (field, "closed") if character == '"' else (field + character, state)
            )
        elif character == '"' and state in ("start", "closed"):
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif character == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif character == "\n":
            records += [[*fields, field]] if fields or state != "start" else []
            fields, field, state = [], "", "start"
        elif text[position : position + 2] != "\r\n":
            field, state = field + character, "plain"
    records += [[*fields, field]] if fields or state != "start" else []
    if (
        state == "quoted"
        or not records
        or max(map(len, records)) > len(set(records[0]))
    ):
        return None
    return records


@dataclass
class FeedFile:
    path: str
    feed: str
    folder: str
    name: str
    header: list | None
    rows: list

    @property
    def month(self):
        return (
            self.name[-6:]
            if self.folder == "delta" and re.fullmatch("[0-9]{6}", self.name[-6:])
            else None
        )


def load_feeds(feed_files):
    """Parse the files that match the feed path layout and group them by feed."""
    feeds = {}
    for entry in feed_files:
        if match := re.fullmatch(
            r"([^/]+)/(initial|delta)/([^/]+)\.csv", entry["file_path"]
        ):
            header, *records = parse_csv(entry["file_text"]) or [None]
            rows = [
                {k: v for k, v in zip(header, record) if v and v not in MISSING_MARKERS}
                for record in records
            ]
            feeds.setdefault(match[1], []).append(
                FeedFile(match[0], *match.groups(), header, rows)
            )
    return feeds


def snapshots(files):
    return [file for file in files if file.folder == "initial" and file.header]


def route(delta, files):
    """Return the target table name and routing status of a delta file."""
    target = next(
        (
            s
            for s in snapshots(files)
            if delta.month and delta.name == f"{s.name}_delta_{delta.month}"
        ),
        None,
    )
    if delta.header is None:
        status = "broken"
    elif target is None:
        status = "no_snapshot" if delta.month else "no_month"
    else:
        status = (
            "applied"
            if {"action", target.header[0]} <= set(delta.header)
            else "missing_column"
        )
    return target and target.name, status


def find_file_errors(files):
    statuses = {file.path: route(file, files)[1] for file in files}
    return {
        path: status
        for path, status in statuses.items()
        if status in ("broken", "missing_column")
    }


def replay_states(snapshot, files):
    """Yield a table's (month, columns, rows) for the initial snapshot and after each applied delta."""
    key_column, columns, rows = (
        snapshot.header[0],
        dict.fromkeys(snapshot.header),
        snapshot.rows,
    )
    yield None, columns, rows
    for delta in sorted(
        (f for f in files if route(f, files) == (snapshot.name, "applied")),
        key=lambda f: f.month,
    ):
        changes = [(row.get("action", "").strip().lower(), row) for row in delta.rows]
        changed_keys = {
            row.get(key_column)
            for action, row in changes
            if action in ("add", "update", "delete")
        }
        upserts = [
            row | {"action": None}
            for action, row in changes
            if action in ("add", "update")
        ]
        rows = [
            row for row in rows if row.get(key_column) not in changed_keys
        ] + upserts
        if upserts:
            columns = columns | {
                name: delta.month
                for name in delta.header
                if name not in (*columns, "action")
            }
        yield delta.month, columns, rows
