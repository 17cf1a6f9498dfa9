"""Generators for small edge-case test tables. All values, including the corrupt ones, are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from deskledger.schemas import (
    DELTA_COLUMNS,
    FEED_FILE_COLUMNS,
    INTERACTIONS,
    SNAPSHOT_COLUMNS,
    TIME_COLUMNS,
)

ACTIONS = [
    "add",
    "add",
    "update",
    "delete",
    " ADD",
    "Update\u00a0",
    "\tdelete\n",
    "\u2003add",
    "up date",
    "",
    None,
]
MONTHS = ["202402", "202502", "202503", "202504", "202506", "202513"]

TIMES = [
    # Around the US Eastern DST transitions, and within those of the test session's time zone.
    *(f"2024-03-10 0{hour}:{minute}:30" for hour in (6, 7) for minute in ("00", "59")),
    *(f"2024-11-03T0{hour}:{minute}:00Z" for hour in (5, 6) for minute in ("10", "30")),
    "2024-03-31 02:30:00",
    "2024-10-27 00:30:00",
    "2024-10-27 01:30:00",
    # Day, month and year boundaries.
    "2025-01-01 04:59:59.999999",
    "2025-01-01 05:00:00",
    "2025-01-01T10:30:00+05:30",
    "2025-03-01 03:00:00.5",
    " 2025-04-01T00:00:00-08:00 ",
    "2025-07-04 12:00:00",
    "1969-12-31 23:59:30",
    # Unparseable values.
    "2024-02-30 10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05",
    "2024-01-05 10:00:00\n",
    "pending",
    "N/A",
    "",
    None,
]
TEXTS = [
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    " padded ",
    "#hash",
    "🙂",
    "\uffee",
    "NULL",
    "",
    None,
]

VALUES = {
    "interaction_id": [
        *(f"I{i:03d}" for i in range(150)),
        *["HOT"] * 70,
        *[None] * 9,
        "",
        "NA",
        "i001",
        "🙂",
    ],
    "contact_center_id": ["C1", "C1", "C1", "C2", "C3", "C4", "c1", "C1 ", "", None],
    "category_id": ["K1", "K1", "K2", "K3", "K4", "K5", "N/A", None],
    "channel": ["phone", "phone", "phone", "phone", "chat", "Phone", None],
    "call_duration_minutes": [*range(1, 9), *range(1, 9), 0, -4, 90, 10**12, None],
    "satisfaction_rating": [
        "1",
        "5",
        " 4.5 ",
        "3.",
        "1e0",
        "99",
        "1e999",
        "5d",
        "NaN",
        "\t4",
        "５",
        "",
        None,
        None,
    ],
    "agent_id": [*range(1, 12), 5_000_000_000, 5_000_000_000, -1, None],
    "notes": TEXTS,
    "contact_center_name": [
        "North",
        "North",
        "north",
        "South, East",
        'The "Hub"',
        "",
        None,
    ],
    "department": ["Billing", "Claims", "Unknown", "billing ", None],
    "agent_name": TEXTS,
    "desk_code": ["D1", "D2", None],
    "work_mode": ["remote", "hybrid", None],
    "action": ACTIONS,
    "batch_month": MONTHS,
    **dict.fromkeys(TIME_COLUMNS, TIMES),
}

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64()}
_TABLES = SNAPSHOT_COLUMNS | {
    f"{name}_delta": columns for name, columns in DELTA_COLUMNS.items()
}


def generate_rows(rng, columns, n_rows):
    """Generate `n_rows` random rows, then append exact duplicates of 10% of them."""
    rows = [{name: rng.choice(VALUES[name]) for name in columns} for _ in range(n_rows)]
    return rows + rng.sample(rows, n_rows // 10)


def write_parquet(path, columns, rows):
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    for name, columns in _TABLES.items():
        n_rows = 400 if name.startswith(INTERACTIONS) else 12
        write_parquet(
            output_dir / f"{name}.parquet", columns, generate_rows(rng, columns, n_rows)
        )
    files = [
        {"file_path": path, "file_text": text}
        for path, text in _generate_feed_files(rng).items()
    ]
    write_parquet(output_dir / "feed_files.parquet", FEED_FILE_COLUMNS, files)
    return str(output_dir)


def write_empty_tables(output_dir):
    for name, columns in (_TABLES | {"feed_files": FEED_FILE_COLUMNS}).items():
        write_parquet(output_dir / f"{name}.parquet", columns, [])
    return str(output_dir)


def _generate_csv_text(rng, columns, n_rows):
    def format_field(value):
        text = "" if value is None else str(value)
        must_quote = text.startswith('"') or any(
            delimiter in text for delimiter in ",\r\n"
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    lines = [",".join(map(format_field, columns))]
    for row in generate_rows(rng, columns, n_rows):
        fields = [format_field(value) for value in row.values()]
        lines += [",".join(fields[: rng.choice([len(fields)] * 9 + [1])])] + [""] * (
            rng.random() < 0.1
        )
    line_end = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff", line_end])
        + line_end.join(lines)
        + rng.choice(["", line_end])
    )


def _generate_feed_files(rng):
    key_column, *value_columns = SNAPSHOT_COLUMNS[INTERACTIONS]
    files = {}
    for feed_id in range(12):
        files[f"desk {feed_id}/initial/interactions.csv"] = _generate_csv_text(
            rng, [key_column, *rng.sample(value_columns, 9)], 30
        )
        files[f"desk {feed_id}/initial/service_categories.csv"] = _generate_csv_text(
            rng, ["category_id", "department"], feed_id
        )
        for month in rng.sample(MONTHS, 3):
            columns = [
                key_column,
                "action",
                *rng.sample([*value_columns, "work_mode", "desk_code"], 8),
            ]
            rng.shuffle(columns)
            files[f"desk {feed_id}/delta/interactions_delta_{month}.csv"] = (
                _generate_csv_text(rng, columns, rng.choice([0, 1, 25]))
            )
    return files | {
        "desk 0/delta/interactions_delta_202601.csv": 'interaction_id,action\nI001,"cut ""off""\n',
        "desk 1/delta/interactions_delta_202601.csv": "interaction_id,action\nI001,add,\n",
        "desk 2/delta/interactions_delta_202601.csv": "interaction_id,Action\nI001,add\n",
        "desk 3/delta/interactions_delta_202601.csv": "channel,action\nphone,add\n",
        "desk 4/delta/leftover.csv": "\ufeff\r\n\n",
        "desk 5/initial/queues.csv": "id,name,name\n",
        "desk 5/delta/queues_delta_202502.csv": "id,action\n",
        "desk 6/delta/Interactions_delta_202502.csv": "interaction_id\nI001\n",
        "desk 6/delta/interactions_delta_20250415.csv": "interaction_id,action\nHOT,delete\n",
        "desk 6/delta/interactions_delta_202601.CSV": "",
        "desk 6/delta/interactions_delta_202601.csv\n": "",
        "desk 6/delta/interactions_delta_２０２６０１.csv": "interaction_id,action\nHOT,delete\n",
        "desk 6/delta/old/interactions_delta_202601.csv": "",
        "desk 6/delta/.csv": "",
        "/delta/interactions_delta_202502.csv": "",
        "desk 7/initial/odd-shapes.csv": 'id,Id,a.b,,feed,open,big\n1,27" wide,"x"y,\rz,1.0,True,9223372036854775808\r',
        "desk 7/delta/odd-shapes_delta_202502.csv": 'action,id,late,open\nadd, 2,+7,false\n""\n \n',
        "rekeyed/initial/interactions.csv": "channel,interaction_id\nphone,I001\nchat,I002\n,I003\n",
        "rekeyed/delta/interactions_delta_202502.csv": "action,channel\ndelete,phone\nupdate,NA\n",
        "no snapshot/delta/interactions_delta_202502.csv": "interaction_id,action\nI001,add\n",
    }
