"""Test helpers for comparing results as multisets of rows and querying Parquet tables with DuckDB."""

import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def parametrize_queries(*queries):
    """Parametrize a test over `queries`. The `result` fixture provides each query's output."""
    return pytest.mark.parametrize("query", queries)


def make_df(spark, schema, rows):
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def _as_arrow(table):
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_tuples(table):
    """Collect a DataFrame or Arrow table as a list of tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


def to_multiset(rows):
    """Count occurrences of each row. Floats are rounded to ten significant digits, as sums are order-dependent."""
    records = collect_tuples(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in records
    )


def assert_same_rows(actual, expected):
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}\nmissing: {missing[:5]}"


def read_parquet_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, data_dir, sql):
    """Assert that `result` has the same column names, types and rows as the DuckDB output for `sql`."""
    actual = _as_arrow(result)
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def reference_replay(snapshot, changes):
    """Apply (key, ..., action, month) change records to (key, ...) snapshot rows one month at a time."""
    rows = list(snapshot)
    for month in sorted({change[-1] for change in changes}):
        batch = [
            ((action or "").strip().lower(), tuple(row))
            for *row, action, m in changes
            if m == month
        ]
        changed_keys = {
            row[0] for action, row in batch if action in ("add", "update", "delete")
        }
        rows = [row for row in rows if row[0] not in changed_keys]
        rows += [row for action, row in batch if action in ("add", "update")]
    return rows


@contextmanager
def settings(spark, overrides):
    """Override session configs within a `with` block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def new_scratch_tables(spark):
    """Yield a list that is populated on exit with the labels of new scratch directories that still exist."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    labels = []
    existing_dirs = set(checkpoint_dir.glob("deskledger-*"))
    yield labels
    labels += sorted(
        "-".join(path.name.split("-")[1:-1])
        for path in set(checkpoint_dir.glob("deskledger-*")) - existing_dirs
    )


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the plan of each query executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    yield plans
    for execution_id in range(previous_id + 1, get_last_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        plans.append("\n".join(nodes.apply(i).desc() for i in range(nodes.size())))


@contextmanager
def executed_stages(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stage_metrics = []
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_metrics
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_metrics += map(
        jvm_context.statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    )


@contextmanager
def shuffling_less_than(spark, limit_bytes):
    """Assert that the block's total shuffle write is nonzero and below `limit_bytes`."""
    with executed_stages(spark) as stages:
        yield
    shuffle_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    assert 0 < shuffle_bytes < limit_bytes, f"{shuffle_bytes} bytes were shuffled"


def count_input_rows(stages):
    """Return the number of rows read from files by the stages captured with `executed_stages`."""
    return sum(stage.inputRecords() for stage in stages)
