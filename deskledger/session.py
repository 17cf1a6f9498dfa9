"""Spark session setup for the CLI, and temporary configuration defaults for individual steps."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Adaptive query execution sizes shuffle partitions, picks broadcasts from runtime statistics and handles join skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A refresh generates more classes than fit in the default 100-entry codegen cache, and reuses most of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. These settings don't affect results, so any session can be used instead."""
    builder = SparkSession.builder.appName("deskledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of a `with` block, unless the session already sets it.

    Blocks may overlap across threads; the first block's value applies until the last block exits.
    """
    ref_key = spark, name
    with _ref_counts_lock:
        is_unset = spark.conf.get(name, None) is None
        if is_unset:
            spark.conf.set(name, value)
        if is_managed := is_unset or ref_key in _ref_counts:
            _ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _ref_counts_lock:
                _ref_counts[ref_key] -= 1
                if not _ref_counts[ref_key]:
                    del _ref_counts[ref_key]
                    spark.conf.unset(name)
