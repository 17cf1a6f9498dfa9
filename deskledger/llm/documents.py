"""Helpers for selecting document text, processing it, and joining the results back to the source rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    isnull,
    transform,
    xxhash64,
)

from deskledger.llm.texts import SLICE_BYTES, byte_sizes, slice_by_size
from deskledger.operators.relational import join_on_keys

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"

# The join key includes a hash of the text, so rows that share an id never get each other's results.
DOCUMENT_KEY = ("doc_id", "variant")

BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only the `DOCUMENT_KEY` columns and `text`."""
    return docs.select(*_key_values(), "text").toDF(*DOCUMENT_KEY, "text")


def _key_values() -> tuple[Column, Column]:
    return col("doc_id").cast("long"), xxhash64("text", isnull("text"))


def unique_column_name(existing_names: Iterable[str], name: str) -> str:
    """Prefix `name` with underscores until it doesn't collide with `existing_names`, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. It is evaluated once, even if a filter references a field."""
    name = unique_column_name(df.columns, "fields")
    packed = df.select("*", explode(array(struct)).alias(name))
    return packed.withColumns(
        {field: col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def join_document_results(
    docs: DataFrame, results: DataFrame, build_outputs: Callable[[Column], Column]
) -> DataFrame:
    """Left join `results` (at most one row per `DOCUMENT_KEY`) to `docs` and add the fields of `build_outputs(result)`.

    `result` is a struct of the non-key columns of `results`, or null for an unmatched document. `results` is
    the build side of a shuffle hash join, so the texts are shuffled at most once and never sorted or broadcast.
    """
    id_col, variant_col, result_col = (
        unique_column_name(docs.columns, name) for name in ("key", "variant", "result")
    )
    join_keys = dict(zip((id_col, variant_col), _key_values()))
    packed = results.select(
        *DOCUMENT_KEY, F.struct(*results.drop(*DOCUMENT_KEY).columns)
    ).toDF(id_col, variant_col, result_col)
    joined = join_on_keys(
        docs.withColumns(join_keys),
        packed.hint("shuffle_hash"),
        [id_col, variant_col],
        "left",
    )
    return with_struct_fields(joined, build_outputs(col(result_col))).drop(
        id_col, variant_col, result_col
    )


def make_text_udf(
    compute: Callable[..., Mapping[str, object]],
    fields: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column, plus any extra columns, and returns a struct of `fields`.

    `compute` receives Arrow arrays in slices of about `slice_bytes` of text and returns one array per field, in order.
    """

    def compute_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_by_size(byte_sizes(columns[0]), slice_bytes)
        results = (
            compute(*(column[row_slice] for column in columns)) for row_slice in slices
        )
        return pa.concat_arrays(
            [pa.record_batch(dict(result)).to_struct_array() for result in results]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(compute_in_slices, f"struct<{fields}>")


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size, unless the session already sets it.

    A Python worker holds a whole batch and its results in memory, and Spark's 64 MB default is meant for short rows.
    Plans are evaluated lazily, so the setting must remain in place.
    """
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, "8m")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` references it, even inside a higher-order array function."""
    return transform(array(value), lambda bound: body(bound))[0]
