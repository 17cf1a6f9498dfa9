"""Select the batch months to apply."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskledger.schemas import BATCH_MONTH

log = logging.getLogger(__name__)

# A comma-separated string such as "202502,202503", or an iterable of months. None or empty selects all months.
MonthList = str | Iterable[str] | None

# Extract the month and table from a file name. Months only order changes, so they are not validated as dates.
FILENAME_MONTH_PATTERN = r"([0-9]{6})\.csv"
FILENAME_TABLE_PATTERN = r"(?s)(.+)_delta_[0-9]{6}\.csv"


def parse_months(months: MonthList) -> list[str] | None:
    """Return the distinct months in ascending order, or None if the list is blank."""
    entries = months.split(",") if isinstance(months, str) else months or ()
    return sorted({entry.strip() for entry in entries} - {""}) or None


def resolve_months(requested: MonthList, available: Collection[str]) -> list[str]:
    """Return the requested months that have a delta, and log a warning for each one that does not.

    The list is an exact selection, not a cutoff: requesting only March excludes February.
    """
    months = parse_months(requested) or sorted(available)
    for month in months:
        if month not in available:
            log.warning("Month %s has no delta and is skipped", month)
    return [month for month in months if month in available]


def months_in(*deltas: DataFrame) -> list[str]:
    """Return the distinct batch months across the given deltas in ascending order."""
    months_df = reduce(DataFrame.union, (delta.select(BATCH_MONTH) for delta in deltas))
    return sorted(row[BATCH_MONTH] for row in months_df.distinct().collect())


def filter_by_months(delta: DataFrame, months: Collection[str]) -> DataFrame:
    """Filter a multi-month delta to the rows whose batch month is in `months`."""
    return delta.filter(col(BATCH_MONTH).isin(list(months)))


def select_months(delta: DataFrame, requested: MonthList) -> DataFrame:
    """Filter a multi-month delta to the requested months, and log a warning for each one with no rows."""
    months = parse_months(requested)
    if months is None:
        return delta
    return filter_by_months(
        delta, resolve_months(months, months_in(filter_by_months(delta, months)))
    )
