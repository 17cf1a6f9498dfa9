"""Parse and route raw files from many independent feeds, held as a table of `file_path` and `file_text`.

Each feed has its own snapshot folder and delta folder: `FEED/initial/TABLE.csv` and
`FEED/delta/TABLE_delta_YYYYMM.csv`. There can be millions of files, each with a different header, so
all feeds are parsed and routed together using joins on `feed`, never one at a time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    lit,
    row_number,
    substring_index,
    transform,
)

from deskledger.folders import Folder, escape_glob, require_not_hidden
from deskledger.functions.csv_text import (
    ends_inside_quotes,
    split_fields_sql,
    has_more_fields_sql,
    split_records,
)
from deskledger.functions.names import quoted
from deskledger.functions.numbers import infer_type
from deskledger.functions.text import normalize_action_sql, null_if_missing_sql
from deskledger.operators.months import FILENAME_MONTH_PATTERN, FILENAME_TABLE_PATTERN
from deskledger.operators.relational import with_columns_no_pushdown, join_on_keys
from deskledger.schemas import ACTION, FEED_FILE_COLUMNS, to_ddl
from deskledger.sources.column_types import cast_columns

IS_SNAPSHOT = "folder = 'initial'"
IS_DELTA = "folder = 'delta'"

_LARGE_FILE_BYTES = 1 << 17


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of UTF-8 feed files into a DataFrame of `file_path` and `file_text`.

    Uses `wholeTextFiles` because Spark's DataFrame readers skip empty files, and an empty delivery must fail its feed.
    """
    if hidden_file := Folder(spark, folder).last_name("*/{initial,delta}/[_.]*.csv"):
        require_not_hidden(hidden_file)
    sc = spark.sparkContext
    files_rdd = sc.wholeTextFiles(
        f"{escape_glob(folder)}/*/{{initial,delta}}/*.csv", sc.defaultParallelism
    )
    return files_rdd.toDF(to_ddl(FEED_FILE_COLUMNS)).withColumn(
        "file_path", substring_index("file_path", "/", -3)
    )


def locate_files(feed_files: DataFrame) -> DataFrame:
    """Select the files that a refresh loads and extract metadata from their paths.

    Adds `feed`, `folder`, `name` (without the extension), `file_bytes`, a delta's `month`, and the target
    `table_name`. The last two are null if they can't be derived from the file name.
    """
    csv_files = feed_files.filter(
        r"file_path RLIKE r'^[^/]+/(?:initial|delta)/[^/]+\.csv\z'"
    )
    file_name = "substring_index(file_path, '/', -1)"
    stem = f"left({file_name}, length({file_name}) - length('.csv'))"
    month = rf"nullif(regexp_extract({file_name}, r'{FILENAME_MONTH_PATTERN}\z'), '')"
    table_name = (
        rf"nullif(regexp_extract({file_name}, r'^{FILENAME_TABLE_PATTERN}\z'), '')"
    )
    return csv_files.selectExpr(
        "file_path",
        "split_part(file_path, '/', 1) AS feed",
        "split_part(file_path, '/', 2) AS folder",
        f"{stem} AS name",
        "octet_length(file_text) AS file_bytes",
        "file_text",
    ).selectExpr(
        "*",
        f"IF({IS_DELTA}, {month}, NULL) AS month",
        f"IF({IS_DELTA}, {table_name}, name) AS table_name",
    )


def parse_files(feed_files: DataFrame) -> DataFrame:
    """Parse each file from `locate_files` into its `header` names and raw data `records`.

    A file is `broken` if it has no header, duplicate header names, an unclosed quote, or a record with
    more fields than its header. Its header, records, `row_count` and `has_upsert` are then null.
    """
    with_lines = with_columns_no_pushdown(
        locate_files(feed_files), lines=split_records("file_text")
    )
    with_header = with_columns_no_pushdown(
        with_lines,
        names=expr(split_fields_sql("get(lines, 0)")),
        cut_off=ends_inside_quotes("lines"),
    )
    is_malformed = f"""names IS NULL OR cut_off OR array_distinct(names) != names
        OR exists(lines, line -> {has_more_fields_sql("line", "array_size(names)")})"""
    action_index = f"int(array_position(names, '{ACTION}')) - 1"
    validated = with_columns_no_pushdown(
        with_header, broken=expr(is_malformed), action_index=expr(action_index)
    )
    # The one-element array binds the action to a lambda variable, so each record is split only once.
    action_array = f"array(get({split_fields_sql('record')}, action_index))"
    is_upsert = f"exists({action_array}, action -> {normalize_action_sql('action')} != 'delete')"
    return validated.selectExpr(
        "* EXCEPT (file_text, lines, names, cut_off, action_index)",
        "IF(broken, NULL, names) AS header",
        "IF(broken, NULL, slice(lines, 2, array_size(lines))) AS records",
        "0L AS records_before",
        "IF(broken, NULL, array_size(lines) - 1L) AS row_count",
        f"exists(records, record -> {is_upsert}) AS has_upsert",
    )


def parse_headers(feed_files: DataFrame) -> DataFrame:
    """Return `parse_files` output without records. Routing reads this small table repeatedly, so materialize it."""
    return parse_files(feed_files).drop("records", "records_before")


def attach_records(routed_files: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Reattach records to the headers of well-formed files in a single join. Large files are split into chunks."""
    with_text = join_on_keys(
        feed_files.select("file_path", "file_text"), routed_files, ["file_path"]
    )
    with_lines = with_columns_no_pushdown(with_text, lines=split_records("file_text"))
    record_exprs = (
        "slice(lines, 2, array_size(lines)) AS records",
        "0L AS records_before",
    )
    return split_large_files(
        with_lines.selectExpr("* EXCEPT (file_text, lines)", *record_exprs)
    )


def list_tables(files: DataFrame) -> DataFrame:
    """Return the table name, column count and row count of each parsed file."""
    column_count = "bigint(array_size(header)) AS column_count"
    return files.selectExpr(
        "file_path",
        "feed",
        "folder",
        "name AS table_name",
        "broken",
        column_count,
        "row_count",
    )


def split_large_files(files: DataFrame, max_records: int = 10_000) -> DataFrame:
    """Split large files into chunks of at most `max_records` records and repartition them across tasks.

    Small files are not shuffled. File size is known before parsing, so each file is still parsed only once.
    """
    offsets = f"sequence(0, greatest(array_size(_whole) - 1, 0), {max_records})"
    large_files = with_columns_no_pushdown(
        files.filter(f"file_bytes > {_LARGE_FILE_BYTES}"), _whole=col("records")
    )
    chunks_sql = f"transform({offsets}, start -> struct(bigint(start), slice(_whole, start + 1, {max_records})))"
    chunk_columns = "records_before, records"
    chunks = large_files.selectExpr(
        f"* EXCEPT ({chunk_columns}, _whole)",
        f"inline({chunks_sql}) AS ({chunk_columns})",
    )
    repartitioned = chunks.repartition(
        files.sparkSession.sparkContext.defaultParallelism,
        "file_path",
        "records_before",
    )
    return files.filter(f"file_bytes <= {_LARGE_FILE_BYTES}").unionByName(repartitioned)


def discover_months(feed_files: DataFrame) -> DataFrame:
    """Return each feed's delta months and their replay order, using only the file paths."""
    deltas = locate_files(feed_files).filter("month IS NOT NULL")
    position = row_number().over(Window.partitionBy("feed").orderBy("month"))
    months = deltas.groupBy("feed", "month").agg(expr("count(*) AS file_count"))
    return months.withColumn("replay_position", position.cast("bigint"))


def read_records(
    files: DataFrame, columns: Mapping[str, Column], keep_empty_files: bool = False
) -> DataFrame:
    """Explode parsed files into one row per record, numbered from 1, with string columns resolved by header name.

    `columns` maps each output column to its source header name. Missing columns, missing fields and
    missing-value markers become null. With `keep_empty_files`, a file without records yields one row
    with a null `record_number`.
    """
    indexes = transform(
        array(*columns.values()),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    explode_fn = "posexplode_outer" if keep_empty_files else "posexplode"
    records = files.withColumn("_indexes", indexes).selectExpr(
        "* EXCEPT (header, records)",
        f"{explode_fn}(coalesce(records, array())) AS (_index, _record)",
    )
    parsed = with_columns_no_pushdown(
        records, _fields=expr(split_fields_sql("_record"))
    ).selectExpr(
        "* EXCEPT (records_before, _indexes, _index, _record, _fields)",
        "records_before + _index + 1 AS record_number",
        f"transform(_indexes, index -> {null_if_missing_sql('get(_fields, index)')}) AS _values",
    )
    value_exprs = (
        f"get(_values, {index}) AS {quoted(name)}" for index, name in enumerate(columns)
    )
    return parsed.selectExpr("* EXCEPT (_values)", *value_exprs)


def scan_snapshots(files: DataFrame, table: str, types: Mapping[str, str]) -> DataFrame:
    """Read one table's snapshots across all feeds, returning `feed`, `record_number` and the columns in `types`."""
    snapshots = split_large_files(
        files.filter(IS_SNAPSHOT).filter(col("name") == table)
    )
    chunks = snapshots.select("feed", "header", "records", "records_before")
    return cast_columns(
        read_records(chunks, {name: lit(name) for name in types}), types
    )


def infer_file_types(files: DataFrame) -> DataFrame:
    """Infer each column's type and count its nulls, separately for each well-formed file."""
    records = split_large_files(files).selectExpr(
        "file_path", "header", "explode_outer(records) AS record"
    )
    records = records.withColumn("fields", expr(split_fields_sql("record")))
    cells = records.selectExpr(
        "file_path",
        "fields",
        "posexplode(coalesce(header, array())) AS (index, column_name)",
    )
    values = cells.withColumn("value", expr(null_if_missing_sql("get(fields, index)")))
    return values.groupBy(
        "file_path", "column_name", expr("index + 1L AS column_position")
    ).agg(
        infer_type("value").alias("inferred_type"),
        expr("count_if(fields IS NOT NULL AND value IS NULL) AS null_count"),
    )


def route_deltas(files: DataFrame) -> DataFrame:
    """Match parsed delta files to their snapshots, adding a `status` and the snapshot's `key_column`.

    The status is the first match among `broken`, `no_month`, `no_snapshot`, `missing_column` (no action
    or no key) and `applied`. `table_name` is null unless the feed has a well-formed snapshot of that table.
    """
    snapshots = files.filter(IS_SNAPSHOT).selectExpr(
        "feed", "table_name", "header[0] AS key_column"
    )
    status_sql = f"""CASE
        WHEN broken THEN 'broken'
        WHEN month IS NULL THEN 'no_month'
        WHEN key_column IS NULL THEN 'no_snapshot'
        WHEN array_contains(header, '{ACTION}') AND array_contains(header, key_column) THEN 'applied'
        ELSE 'missing_column' END"""
    return join_on_keys(
        files.filter(IS_DELTA), snapshots, ["feed", "table_name"], "left"
    ).withColumns(
        {
            "table_name": expr("IF(key_column IS NULL, NULL, table_name)"),
            "status": expr(status_sql),
        }
    )


def select_mergeable_files(files: DataFrame) -> DataFrame:
    """Return well-formed snapshots (null `month`) and their applied deltas, each with its table's `key_column`."""
    snapshots = files.filter(f"{IS_SNAPSHOT} AND NOT broken").withColumn(
        "key_column", expr("header[0]")
    )
    return snapshots.unionByName(
        route_deltas(files).filter("status = 'applied'").drop("status")
    )


def find_invalid_files(files: DataFrame) -> DataFrame:
    """Return the `feed`, `file_path` and `fault` of each file that fails its feed's refresh."""
    snapshots = files.filter(f"{IS_SNAPSHOT} AND broken").selectExpr(
        "feed", "file_path", "'broken' AS fault"
    )
    deltas = route_deltas(files).filter("status IN ('broken', 'missing_column')")
    return snapshots.union(deltas.select("feed", "file_path", "status"))


def merge_schemas(mergeable_files: DataFrame) -> DataFrame:
    """Return each table's merged columns and the month each was added, given `select_mergeable_files` output.

    A delta appends its new columns to the schema only if it contains an upsert.
    """
    columns_sql = "posexplode(IF(month IS NULL OR has_upsert, header, NULL)) AS (index, column_name)"
    first_seen = (
        mergeable_files.selectExpr("feed", "table_name", "month", columns_sql)
        .filter(f"month IS NULL OR column_name != '{ACTION}'")
        .groupBy("feed", "table_name", "column_name")
        .agg(expr("min(struct(month, index)) AS origin"))
    )
    position = row_number().over(
        Window.partitionBy("feed", "table_name").orderBy("origin")
    )
    return first_seen.withColumns(
        {"column_position": position.cast("bigint"), "added_in": expr("origin.month")}
    ).drop("origin")
