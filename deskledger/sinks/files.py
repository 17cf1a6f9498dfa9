"""Exporting a table as `NAME.FORMAT`: a folder of part files, globally sorted by key when read in file name order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, length, zeroifnull
from pyspark.sql.types import StructType

from deskledger.folders import Folder, escape_glob
from deskledger.functions.names import quoted
from deskledger.operators.relational import join_on_keys, salted_sort
from deskledger.scratch import materialize

FORMATS = ("csv", "json", "parquet")

# By default, Spark's text writers trim whitespace, omit nulls and truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
_CSV_DIALECT = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
    "parquet": {},
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_READ_OPTIONS = {
    "csv": {**_CSV_DIALECT, "multiLine": True, "lineSep": "\n", "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


def check_format(file_format: str) -> None:
    """Raise `ValueError` unless the format is one of `FORMATS`."""
    if file_format not in FORMATS:
        raise ValueError(
            f"The format must be one of {', '.join(FORMATS)}, not {file_format!r}"
        )


def get_write_options(file_format: str) -> dict[str, object]:
    """Return the writer options for lossless output in the given format."""
    check_format(file_format)
    return dict(_WRITE_OPTIONS[file_format])


def get_table_path(folder: str, name: str, file_format: str) -> str:
    """Return the path of an exported table."""
    check_format(file_format)
    return f"{folder}/{name}.{file_format}"


def sort_by_key(rows: DataFrame) -> DataFrame:
    """Sort by the first column, nulls last."""
    return salted_sort(rows, asc_nulls_last(quoted(rows.columns[0])))


def write_table(
    rows: DataFrame, folder: str, name: str, file_format: str, *, compress: bool = False
) -> DataFrame:
    """Write rows in their current order, overwriting existing output, and return the written table.

    Existing output stays readable until the write completes. Rows are staged in a hidden sibling folder,
    `.NAME.FORMAT.spare`, which is then swapped with the output. An overwritten table therefore uses storage
    for two versions: the staging folder retains the previous version until the next write reuses it.

    With `compress`, CSV and JSON part files are gzipped. Parquet is always compressed, using Zstandard unless the
    session configures a codec.
    """
    spark = rows.sparkSession
    path = get_table_path(folder, name, file_format)
    parent = Folder(spark, folder)
    output_name = f"{name}.{file_format}"
    write_target = f".{output_name}.spare" if parent.holds(output_name) else output_name
    if any(
        Folder(spark, parent / entry).covers(rows.inputFiles())
        for entry in {output_name, write_target}
    ):
        raise ValueError(
            f"{path} is an input of this table, and replacing it would destroy it"
        )
    options = get_write_options(file_format)
    if file_format == "parquet":
        options["compression"] = spark.conf.get(
            "spark.sql.parquet.compression.codec", "zstd"
        )
    elif compress:
        options |= _GZIP_OPTIONS
    rows.write.mode("overwrite").format(file_format).options(**options).save(
        parent / write_target
    )
    if write_target != output_name:
        parent.swap(output_name, write_target)
        spark.catalog.refreshByPath(path)
    return read_table(spark, folder, name, file_format, rows.schema)


def export_table(
    rows: DataFrame, folder: str, name: str, file_format: str
) -> DataFrame:
    """Write rows sorted by key, overwriting existing output, and return the written table."""
    return write_table(sort_by_key(rows), folder, name, file_format)


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    file_format: str,
    schema: StructType | str,
) -> DataFrame:
    """Read an exported table. Only CSV is lossy: empty strings are read back as null."""
    path = escape_glob(get_table_path(folder, name, file_format))
    return (
        spark.read.schema(schema)
        .format(file_format)
        .options(**_READ_OPTIONS[file_format])
        .load(path)
    )


def with_row_positions(parquet_df: DataFrame) -> DataFrame:
    """Add a 1-based `row_position` to a Parquet table, ordered by file name and then by row index.

    Parquet metadata provides each row's index within its file, so only the file row counts need a cumulative sum.
    """
    indexed_df = parquet_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    row_counts = indexed_df.groupBy("_file").agg(expr("count(*) AS _rows"))
    # Part numbers above 99,999 exceed their zero padding, so sort by file name length first.
    preceding_files = Window.orderBy(length("_file"), "_file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = row_counts.select(
        "_file", zeroifnull(F.sum("_rows").over(preceding_files)).alias("_offset")
    )
    return join_on_keys(
        indexed_df, materialize(offsets, "file-offsets"), ["_file"]
    ).selectExpr(
        "_offset + _index + 1 AS row_position", *map(quoted, parquet_df.columns)
    )
