"""Parallel reader for CSV files of any size, using the same grammar as the feeds (`functions.csv_text`).

Spark splits files into line-aligned byte ranges. Whether a line starts a record depends on every preceding quote,
so the first pass collects, per range, only the lines that can change the quote state. Chaining these summaries
gives each range's initial state, and from that the line numbers that belong to multiline records. The second pass
filters on those numbers to defer these few lines for reassembly, and parses the remaining lines as records without
a shuffle. The first pass has already counted the remaining lines, so validation doesn't need to rescan them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    regexp_replace,
    transform,
    when,
)

from deskledger.concurrency import run_concurrently
from deskledger.folders import Folder, escape_glob, require_not_hidden
from deskledger.functions.csv_text import split_fields_sql, has_unclosed_quote_sql
from deskledger.functions.names import make_unique_names, quoted
from deskledger.functions.text import null_if_missing_sql
from deskledger.operators.relational import (
    with_columns_no_pushdown,
    flag_possible_matches,
)
from deskledger.scratch import ScratchSpace
from deskledger.session import default_setting

log = logging.getLogger(__name__)

_RANGE_KEYS = ["file", "start"]
_RECORD_PARTITION_COLUMNS = ["delivery", "is_header"]

# `opens`: a line or range ends inside quotes if it starts outside them. `stays`: it ends inside if it starts inside.
# A transition (`turn`) is a line that can change the state, encoded as its line number followed by these two bits.
_QUOTE_TRANSITION_SQL = (
    "IF(opens OR NOT stays, 4 * line + 2 * int(opens) + int(stays), NULL)"
)
_DEFERRED = -1
_IS_NON_EMPTY = "text NOT IN ('', chr(13))"

# One open writer per delivery lets a task skip sorting its records. Above this limit, Spark falls back to sorting.
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters", "8"


class CsvFiles:
    """CSV deliveries parsed together, once, into a scratch table. Each is a file or a folder of part files.

    Short records are padded with nulls. A delivery fails the job if it has no header, duplicate header names, an
    unclosed quote, a record with more fields than its header, or part files with different headers.
    """

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], scratch: ScratchSpace
    ):
        self._paths = list(dict.fromkeys(paths))
        self._records = parse_records(spark, self._paths, scratch)
        self._width = sum(name.startswith("field_") for name in self._records.columns)
        summaries = {
            self._paths[row.delivery]: row
            for row in summarize_records(self._records).collect()
        }
        self.headers = {
            path: _validate_header(path, summaries.get(path)) for path in self._paths
        }
        for path in self._paths:
            log.info("Loaded %s: %d rows", path, summaries[path].row_count)

    def read(
        self, paths: Sequence[str], names: Mapping[str, str], **labels: Sequence[str]
    ) -> DataFrame:
        """Read the given deliveries in one scan, as string columns with missing values converted to null.

        `names` maps header names to output column names; a column is null for deliveries that lack it. Each entry
        in `labels` adds a column, with one value per path in `paths`.
        """
        delivery_ids = [self._paths.index(path) for path in paths]

        def build_column_sql(name: str) -> str:
            fields = {
                delivery_id: self._field(path, name)
                for delivery_id, path in zip(delivery_ids, paths)
            }
            if len(set(fields.values())) <= 1:
                return next(iter(fields.values()), "string(NULL)")
            return f"CASE delivery {' '.join(f'WHEN {delivery_id} THEN {field}' for delivery_id, field in fields.items())} END"

        def build_label_column(values: Sequence[str]) -> Column:
            label_map = create_map(
                *(lit(item) for pair in zip(delivery_ids, values) for item in pair)
            )
            return label_map.cast("map<int, string>")[col("delivery")]

        return self._records.filter(
            col("delivery").isin(delivery_ids) & ~col("is_header")
        ).select(
            *(
                expr(f"{build_column_sql(name)} AS {quoted(alias)}")
                for name, alias in names.items()
            ),
            *(
                build_label_column(values).alias(name)
                for name, values in labels.items()
            ),
        )

    def _field(self, path: str, name: str) -> str:
        if name not in self.headers[path]:
            return "string(NULL)"
        index = self.headers[path].index(name)
        return (
            f"field_{index}"
            if index < self._width
            else null_if_missing_sql(f"get(further, {index - self._width})")
        )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one delivery using its header. If names differ only in case, later ones get a suffix, as in `note_2`."""
    files = CsvFiles(spark, [path], ScratchSpace(spark, "csv"))
    return files.read([path], make_unique_names(files.headers[path]))


def parse_records(
    spark: SparkSession, paths: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Return one row per CSV record, with its fields and its `delivery`, an index into `paths`.

    Each file's first record is flagged `is_header` and also has its fields in `header`. Fields up to the width of
    the widest first line get their own columns to allow column pruning; the rest go into `further`.

    `is_plain` marks a single-line record that is neither a header nor malformed. `n_lines` counts a record's
    non-empty lines, and a header's `file_lines` counts those of its whole file.
    """
    for path in paths:
        require_not_hidden(path)
    # Both passes must use the same file splits, even if the cluster scales up in between.
    with default_setting(
        spark,
        "spark.sql.files.minPartitionNum",
        str(spark.sparkContext.defaultParallelism),
    ):
        lines = _read_lines(spark, paths)
        range_stats = scratch.table(_summarize_ranges(lines))

        def compute_file_stats() -> tuple[DataFrame, int]:
            stats = scratch.table(
                _summarize_files(
                    range_stats, [Folder(spark, path).encoded_path() for path in paths]
                )
            )
            return stats, stats.agg(F.max("width")).first()[0] or 1

        jobs = compute_file_stats, lambda: scratch.table(
            _find_multiline_parts(range_stats)
        )
        (file_stats, width), multiline_parts = run_concurrently(spark, jobs)
        # Broadcast: one row per file is no larger than Spark's own listing, and a shuffle sends each file to one task.
        enriched_lines = lines.join(broadcast(file_stats), "file")
        flagged = flag_possible_matches(
            enriched_lines, multiline_parts, ["line"], "may_be_partial"
        )
        records = _split_fields(_classify_lines(flagged), width)
        path = scratch.folder() / "records"
        with default_setting(spark, *_CONCURRENT_WRITERS_SETTING):
            records.write.partitionBy(*_RECORD_PARTITION_COLUMNS).parquet(
                path, compression="zstd"
            )

    def read_staged() -> DataFrame:
        return spark.read.schema(records.schema).parquet(escape_glob(path))

    reassembled = _reassemble_records(
        read_staged().filter(f"delivery = {_DEFERRED}").select("part.*"),
        multiline_parts,
    )
    _split_fields(reassembled, width).write.partitionBy(
        *_RECORD_PARTITION_COLUMNS
    ).mode("append").parquet(path, compression="zstd")
    return read_staged().filter(f"delivery != {_DEFERRED}").drop("part")


def summarize_records(records: DataFrame) -> DataFrame:
    """Aggregate `parse_records` output into each delivery's `header`, `row_count` and first `fault`, if any.

    Parquet statistics let the scan skip plain records. Their count is the number of lines not used by other records.
    """
    fault_sql = """CASE
        WHEN count(cut_off) > 0 THEN concat_ws(' ', 'ends inside quotes in record', left(min_by(field_0, cut_off), 80))
        WHEN min(header) != max(header) THEN 'has part files with different headers'
        WHEN max(n_fields) > size(min(header))
            THEN concat_ws(' ', 'has more fields than its header in record', left(max_by(field_0, n_fields), 80))
        END AS fault"""
    row_count_sql = (
        "count_if(header IS NULL) + sum(file_lines) - sum(n_lines) AS row_count"
    )
    return (
        records.filter("NOT is_plain")
        .groupBy("delivery")
        .agg(expr("min(header) AS header"), expr(row_count_sql), expr(fault_sql))
    )


def _validate_header(path: str, summary: Row | None) -> list[str]:
    if summary is None or summary.fault:
        raise ValueError(f"{path} {summary.fault if summary else 'has no header'}")
    names = [
        name or f"unnamed_{position}" for position, name in enumerate(summary.header, 1)
    ]
    if len(set(names)) < len(names):
        raise ValueError(f"{path} repeats a name in its header")
    return names


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line with its byte range. Line numbers are unique, and consecutive within a range."""
    return spark.read.text(
        [escape_glob(path) for path in paths], lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_size AS file_size",
        "monotonically_increasing_id() AS line",
        "value AS text",
    )


def _summarize_ranges(lines: DataFrame) -> DataFrame:
    """First pass: aggregate quote transitions and line statistics per byte range."""
    quote_flags = lines.selectExpr(
        "*",
        f"""contains(text, '"') AND {has_unclosed_quote_sql("text")} AS opens""",
        f"""NOT contains(text, '"') OR {has_unclosed_quote_sql("chr(34) || text")} AS stays""",
    )
    range_stats = quote_flags.groupBy(*_RANGE_KEYS, "file_size").agg(
        expr(f"sort_array(collect_list({_QUOTE_TRANSITION_SQL})) AS turns"),
        expr(
            f"min(IF({_IS_NON_EMPTY}, struct(start, line, text), NULL)) AS first_filled"
        ),
        expr(f"count_if({_IS_NON_EMPTY}) AS n_lines"),
        expr("min(line) AS first_line"),
        expr("max(line) AS last_line"),
        expr("sum(octet_length(text) + 1) AS bytes"),
    )
    reducer = "(inside, turn) -> turn & IF(inside, 1, 2) > 0"
    range_flags = (
        f"aggregate(turns, false, {reducer}) AS opens",
        f"aggregate(turns, true, {reducer}) AS stays",
    )
    return range_stats.selectExpr("*", *range_flags)


def _summarize_files(range_stats: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Return each file's `delivery`, `file_lines`, `header_line` and its `width`, and any unterminated last line."""
    path = concat(regexp_replace("file", r"^[^/]*(//[^/]*)?", ""), lit("/"))
    root_matches = transform(
        lit([f"{root}/" for root in roots]), lambda root: path.startswith(root)
    )
    # The byte total is one too high without a trailing line feed, and three too low with a byte-order mark.
    unterminated_sql = "IF(sum(bytes) - max(file_size) IN (1, -2), max_by(last_line, start), NULL) AS unended_line"
    file_stats = range_stats.groupBy("file").agg(
        expr("min(first_filled) AS first"),
        expr("sum(n_lines) AS file_lines"),
        expr(unterminated_sql),
    )
    return file_stats.withColumn(
        "place", array_position(root_matches, True)
    ).selectExpr(
        "file",
        "IF(place = 0, raise_error('No delivery holds ' || file), int(place) - 1) AS delivery",
        "file_lines",
        "coalesce(first.line, unended_line) AS header_line",
        f"size({split_fields_sql('first.text')}) AS width",
        "unended_line",
    )


def _with_quote_states(
    transitions: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add the `starts_inside` and `ends_inside` quote states to each line or range.

    A transition preserves, toggles or overwrites the state. The current state is therefore the last value set,
    inverted once for each toggle since.
    """
    flip_counts = transitions.withColumn(
        "flips", count_if(expr("opens AND NOT stays")).over(window)
    )
    last_set = last(
        expr("IF(opens = stays, int(opens) + flips, NULL)"), ignorenulls=True
    ).over(window)
    states = flip_counts.withColumn(
        "ends_inside",
        (coalesce(last_set, initial_state.cast("long")) + col("flips")) % 2 == 1,
    )
    return states.withColumn(
        "starts_inside", coalesce(lag("ends_inside").over(window), initial_state)
    )


def _link_ranges(range_stats: DataFrame) -> DataFrame:
    """Return each range's initial (`opening`) and final (`left_open`) quote state and start boundary ID (`border`).

    Boundaries spanned by the same record share an ID. `open_end` is the end-of-file ID if a quote is left unclosed.
    """
    file_window = Window.partitionBy("file")
    ordered_window = file_window.orderBy("start")
    has_record_end = expr("int(NOT (starts_inside AND all_stay))")
    transitions = range_stats.selectExpr(
        *_RANGE_KEYS,
        "opens",
        "stays",
        "forall(turns, turn -> turn & 1 > 0) AS all_stay",
    )
    has_unclosed_quote = max_by("ends_inside", "start").over(file_window)
    return _with_quote_states(transitions, ordered_window, lit(False)).select(
        *_RANGE_KEYS,
        col("starts_inside").alias("opening"),
        col("ends_inside").alias("left_open"),
        (F.sum(has_record_end).over(ordered_window) - has_record_end).alias("border"),
        when(has_unclosed_quote, F.sum(has_record_end).over(file_window)).alias(
            "open_end"
        ),
    )


def _find_multiline_parts(range_stats: DataFrame) -> DataFrame:
    """Return each `line` of a multiline record, with its `ends_inside` quote state and a `record` grouping key.

    An unclosed quote fails its delivery, so the rest of that file is not grouped into a single record.
    """
    # Prepend a no-op sentinel before the first line to cover the lines up to the first transition.
    exploded = expr("explode(array_prepend(turns, 4 * first_line - 3))")
    decoded = {
        "line": expr("shiftright(turn, 2)"),
        "opens": expr("turn & 2 > 0"),
        "stays": expr("turn & 1 > 0"),
    }
    transitions = (
        range_stats.join(_link_ranges(range_stats), _RANGE_KEYS)
        .withColumn("turn", exploded)
        .withColumns(decoded)
        .drop("turns")
    )
    window = Window.partitionBy(*_RANGE_KEYS).orderBy("line")
    states = _with_quote_states(transitions, window, col("opening")).withColumns(
        {
            "begun": count_if(~col("starts_inside")).over(window),
            "next_turn": lead("line").over(window),
        }
    )
    is_last = col("begun") == F.max("begun").over(Window.partitionBy(*_RANGE_KEYS))
    record_key = "IF(begun = 0, array(border), IF(is_last AND left_open, array(border + 1), array(start, begun)))"
    end_line = "IF(ends_inside, coalesce(next_turn - 1, last_line), line)"
    parts = states.withColumn("is_last", is_last).filter("starts_inside OR ends_inside")
    lines = parts.withColumn(
        "line", expr(f"explode(sequence(line, {end_line}))")
    ).filter("line >= first_line")
    return lines.selectExpr(
        "line",
        "ends_inside",
        f"IF({record_key} = array(open_end), array(-1, line), {record_key}) AS record",
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Second pass: keep the `text` of lines known to be complete records, and defer the rest in a `part` struct.

    Headers and unterminated last lines are also deferred, so the remaining records are plain unless they are too wide.
    """
    flagged = lines.selectExpr(
        "* EXCEPT (file_lines)",
        "line <=> header_line AS is_header",
        "line <=> unended_line AS is_unended",
        "IF(line = header_line, file_lines, 0) AS file_lines",
        f"bigint({_IS_NON_EMPTY}) AS n_lines",
    )
    is_deferred = "may_be_partial OR is_header OR is_unended"
    part_sql = "struct(start, line, text, file, delivery, is_header, is_unended, file_lines, n_lines)"
    return flagged.selectExpr(
        f"IF({is_deferred}, {_DEFERRED}, delivery) AS delivery",
        f"IF({is_deferred}, NULL, text) AS text",
        "false AS is_header",
        "false AS is_unended",
        "file_lines",
        "n_lines",
        "width AS plain_width",
        "CAST(NULL AS array<long>) AS cut_off",
        f"IF({is_deferred}, {part_sql}, NULL) AS part",
    )


def _reassemble_records(
    deferred_lines: DataFrame, multiline_parts: DataFrame
) -> DataFrame:
    """Reassemble deferred lines into records. `cut_off` is the position of a record with an unclosed quote."""
    # A deferred line that isn't part of a multiline record gets its own record key.
    keyed_lines = deferred_lines.join(multiline_parts, "line", "left").withColumns(
        {
            "record": expr("coalesce(record, array(-1, line))"),
            "ends_inside": expr("ends_inside IS TRUE"),
        }
    )
    return (
        keyed_lines.groupBy("file", "record", "delivery")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(start, line, text))).text, chr(10)) AS text"
            ),
            expr("bool_or(is_header) AS is_header"),
            expr("bool_or(is_unended) AS is_unended"),
            expr("sum(file_lines) AS file_lines"),
            expr("sum(n_lines) AS n_lines"),
            expr("int(NULL) AS plain_width"),
            expr("IF(bool_and(ends_inside), min(array(start, line)), NULL) AS cut_off"),
        )
        .drop("file", "record")
    )


def _split_fields(records: DataFrame, width: int) -> DataFrame:
    """Split each record's `text` into field columns and drop empty lines."""
    text = expr(
        "IF(endswith(text, chr(13)) AND NOT is_unended, left(text, length(text) - 1), text)"
    )
    non_empty = records.withColumn("text", text).filter("text IS DISTINCT FROM ''")
    return with_columns_no_pushdown(
        non_empty, fields=expr(split_fields_sql("text"))
    ).selectExpr(
        "* EXCEPT (text, fields, is_unended, plain_width)",
        "(array_size(fields) <= plain_width) IS TRUE AS is_plain",
        "IF(is_header, fields, NULL) AS header",
        "array_size(fields) AS n_fields",
        *(
            f"{null_if_missing_sql(f'get(fields, {index})')} AS field_{index}"
            for index in range(width)
        ),
        f"slice(fields, {width + 1}, array_size(fields)) AS further",
    )
