"""Timestamp expressions that are independent of the session time zone.

An *instant* is a Spark `timestamp`. A *wall-clock time* is a `timestamp_ntz`: a local time with no time
zone. Casting between the two would use the session time zone, so conversions in both directions go
through epoch microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    from_utc_timestamp,
    lit,
    quarter,
    to_date,
    trunc,
    unix_micros,
    year,
)

from deskledger.functions.names import quoted

EASTERN = "America/New_York"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_TIMESTAMP_PATTERN = r"r'^ *+(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?+(?:Z|[+-]\d\d:\d\d)?+ *+\z'"
_NO_SECONDS_PATTERN = (
    r"r'^( *+\d{4}-\d\d-\d\d[ T]\d\d:\d\d)((?:Z|[+-]\d\d:\d\d)?+ *+)\z'"
)
_DATE_ONLY_PATTERN = r"r'^ *+(\d{4}-\d\d-\d\d) *+\z'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def parse_instant(column: str) -> Column:
    """Parse a timestamp string as an instant, or return null if it is malformed or out of range.

    Accepts `YYYY-MM-DD HH:MM:SS` with a space or `T`, up to six fractional digits, and an optional `Z`, `+HH:MM`
    or `-HH:MM` offset of at most 18 hours. Values without an offset are treated as UTC.
    """
    column_sql = quoted(column)
    # The length checks let most values skip string manipulation. The expression is kept short on purpose: the
    # JVM does not JIT-compile a stage's generated method beyond 8,000 bytes, and a stage may parse four columns.
    base_length = len("YYYY-MM-DD HH:MM:SS")
    has_offset = f"octet_length({column_sql}) > {base_length + 5} AND substr(rtrim({column_sql}), -6, 1) IN ('+', '-')"
    without_z = f"IF(octet_length({column_sql}) > {base_length}, btrim({column_sql}, ' Z'), {column_sql})"
    as_utc = f"timestamp_micros((try_cast({without_z} AS TIMESTAMP_NTZ) - {_EPOCH}) DIV {_MICROSECOND})"
    return expr(
        f"IF({column_sql} RLIKE {_TIMESTAMP_PATTERN}, IF({has_offset}, try_cast({column_sql} AS TIMESTAMP_LTZ), {as_utc}), NULL)"
    )


def expand_short_timestamp(column: str) -> Column:
    """Add missing seconds to a timestamp string, or expand a date to midnight UTC. Other values are unchanged."""
    with_seconds = f"regexp_replace({quoted(column)}, {_NO_SECONDS_PATTERN}, '$1:00$2')"
    return expr(f"regexp_replace({with_seconds}, {_DATE_ONLY_PATTERN}, '$1 00:00:00')")


def classify_timestamp_format(column: str) -> Column:
    """Classify a timestamp string as `no_seconds`, `date_only` or `standard`.

    Assumes the value is parseable after `expand_short_timestamp`.
    """
    column_sql = quoted(column)
    when_clauses = f"WHEN {column_sql} RLIKE {_NO_SECONDS_PATTERN} THEN 'no_seconds' WHEN {column_sql} RLIKE {_DATE_ONLY_PATTERN} THEN 'date_only'"
    return expr(f"CASE {when_clauses} ELSE 'standard' END")


def to_local_time(instant: Column | str, zone: str = EASTERN) -> Column:
    """Convert an instant to wall-clock time in `zone`, accounting for daylight saving time."""
    return expr(_EPOCH) + expr(_MICROSECOND) * unix_micros(
        from_utc_timestamp(instant, zone)
    )


def zone_offset(instant: Column | str, zone: str = EASTERN) -> Column:
    """Return the UTC offset of `zone` at an instant, in microseconds (positive when ahead of UTC)."""
    return unix_micros(from_utc_timestamp(instant, zone)) - unix_micros(instant)


def to_local_date(instant: Column | str, zone: str = EASTERN) -> Column:
    """Convert an instant to its local date in `zone`."""
    return to_date(to_local_time(instant, zone))


def truncate_to_month(local_time: Column | str) -> Column:
    """Truncate a wall-clock time or date to the first day of its month."""
    return trunc(to_date(local_time), "month")


def quarter_label(date: Column | str) -> Column:
    """Format a date as a quarter label such as `Q1 2025`."""
    return concat(lit("Q"), quarter(date), lit(" "), year(date))


def wall_clock_minutes(start: str, end: str) -> Column:
    """Return the minutes between two wall-clock times, truncated toward zero. Includes any clock shift, such as DST."""
    return expr(f"({quoted(end)} - {quoted(start)}) DIV INTERVAL '1' MINUTE")


def elapsed_minutes(start: str, end: str, whole: bool = True) -> Column:
    """Return the elapsed minutes between two instants: truncated toward zero if `whole`, otherwise fractional."""
    micros = f"(unix_micros({quoted(end)}) - unix_micros({quoted(start)}))"
    return expr(f"{micros} {'DIV' if whole else '/'} {MICROS_PER_MINUTE}")
