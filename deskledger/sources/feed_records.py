"""A common record format for all feed tables. Schemas are held as data, so query plans don't depend on column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_and,
    coalesce,
    col,
    create_map,
    expr,
    from_json,
    lit,
    map_from_arrays,
    to_json,
    transform,
    when,
)

from deskledger.functions.csv_text import split_fields_sql
from deskledger.functions.names import catalog_names
from deskledger.functions.numbers import TYPE_BITS, lossless_type_mask, narrowest_type
from deskledger.functions.text import normalize_action_sql, null_if_missing_sql
from deskledger.functions.times import EASTERN
from deskledger.operators.changes import IS_UPSERT
from deskledger.operators.cleaning import clean_interactions
from deskledger.operators.relational import with_columns_no_pushdown, join_on_keys
from deskledger.schemas import ACTION, INTERACTIONS, RATING, TIME_COLUMNS

FEED_TABLE_KEYS = ["feed", "table_name"]

# Interaction columns whose types are set by cleaning rather than inferred.
_CLEANED_COLUMN_TYPES = dict.fromkeys(TIME_COLUMNS, "timestamp_ntz") | {
    RATING: "double"
}


def map_fields_by_header(files: DataFrame) -> DataFrame:
    """Parse each record from `attach_records` into `month`, `action`, `key` and `cells`, a map keyed by header name.

    A file without records yields one row with null `cells`. A column named `action` is data only in snapshots.
    """
    records = files.selectExpr("* EXCEPT (records)", "explode_outer(records) AS record")
    values_sql = f"zip_with(header, {split_fields_sql('record')}, (name, field) -> {null_if_missing_sql('field')})"
    mapped = with_columns_no_pushdown(
        records, cells=expr(f"map_from_arrays(header, {values_sql})")
    )
    return mapped.selectExpr(
        *FEED_TABLE_KEYS,
        "month",
        f"IF(month IS NULL, NULL, {normalize_action_sql(f'cells[{ACTION!r}]')}) AS {ACTION}",
        "cells[key_column] AS key",
        f"map_filter(cells, (name, value) -> value IS NOT NULL AND (month IS NULL OR name != '{ACTION}')) AS cells",
    )


def infer_column_types(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Add `column_type` and a bitmask of compatible types (`fitting_types`) to `merge_schemas` output, per feed.

    Inference uses only values that can affect a table: snapshot rows, upsert rows and delete keys.
    """
    data_records = records.filter(f"month IS NULL OR {IS_UPSERT}")
    cells = data_records.selectExpr(
        *FEED_TABLE_KEYS, "explode(cells) AS (column_name, value)"
    )
    value_masks = cells.groupBy(*FEED_TABLE_KEYS, "column_name").agg(
        lossless_type_mask("value").alias("of_values")
    )
    deletes = records.filter(f"NOT {IS_UPSERT}").groupBy(
        *FEED_TABLE_KEYS, expr("1L AS column_position")
    )
    column_masks = columns.join(
        value_masks, [*FEED_TABLE_KEYS, "column_name"], "left"
    ).join(
        deletes.agg(lossless_type_mask("key").alias("of_deletes")),
        [*FEED_TABLE_KEYS, "column_position"],
        "left",
    )
    cleaned_type = create_map(
        *(lit(item) for pair in _CLEANED_COLUMN_TYPES.items() for item in pair)
    )[col("column_name")]
    type_override = when(col("table_name") == INTERACTIONS, cleaned_type)
    mask = expr("coalesce(of_values & of_deletes, of_values, of_deletes)")
    type_columns = coalesce(type_override, narrowest_type(mask)).alias(
        "column_type"
    ), mask.alias("fitting_types")
    return column_masks.select(*columns.columns, *type_columns)


def collect_layouts(columns: DataFrame) -> DataFrame:
    """Return one row per feed and table, with a `layout` listing each column's `name` and type (`kind`) in order."""
    entry_sql = "struct(column_position, coalesce(column_name, '') AS name, column_type AS kind)"
    return columns.groupBy(*FEED_TABLE_KEYS).agg(
        expr(f"sort_array(collect_list({entry_sql})) AS layout")
    )


def normalize_keys(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Convert each key to its type's canonical string, so that `007` and `7` match in an integer column."""
    typed = join_on_keys(
        records,
        layouts.selectExpr(*FEED_TABLE_KEYS, "layout[0].kind AS kind"),
        FEED_TABLE_KEYS,
    )
    return typed.withColumn(
        "key", _cast_via_type(col("key"), col("kind"), "string")
    ).drop("kind")


def build_typed_records(
    records: DataFrame, layouts: DataFrame, zone: str = EASTERN
) -> DataFrame:
    """Return each `key` with its `record`, a JSON object of all the table's columns. Interactions are cleaned."""
    is_interaction = col("table_name") == INTERACTIONS
    raw_columns = {
        name: when(is_interaction, col("cells")[name]) for name in _CLEANED_COLUMN_TYPES
    }
    cleaned_values = create_map(
        *(
            item
            for name in _CLEANED_COLUMN_TYPES
            for item in (lit(name), col(name).cast("variant"))
        )
    )
    records_with_layout = join_on_keys(records, layouts, FEED_TABLE_KEYS).withColumns(
        raw_columns
    )
    cleaned_records = with_columns_no_pushdown(
        clean_interactions(records_with_layout, zone), cleaned=cleaned_values
    )

    def get_typed_value(column: Column) -> Column:
        is_cleaned = is_interaction & column["name"].isin(*_CLEANED_COLUMN_TYPES)
        cast_value = _cast_via_type(
            col("cells")[column["name"]], column["kind"], "variant"
        )
        return when(is_cleaned, col("cleaned")[column["name"]]).otherwise(cast_value)

    record_json = to_json(
        map_from_arrays("layout.name", transform("layout", get_typed_value))
    )
    return cleaned_records.select(*FEED_TABLE_KEYS, "key", record_json.alias("record"))


def build_wide_table(records: DataFrame, columns: DataFrame, table: str) -> DataFrame:
    """Expand one table's `build_typed_records` output across all feeds into `feed` plus catalog-safe columns.

    If a column's type differs between feeds, use the narrowest type that fits all values, falling back to string.
    """
    columns_by_name = columns.filter(col("table_name") == table).groupBy(
        expr("coalesce(column_name, '')")
    )
    common_type = when(
        F.min("column_type") == F.max("column_type"), F.min("column_type")
    )
    column_stats = columns_by_name.agg(
        common_type.otherwise(narrowest_type(bit_and("fitting_types"))),
        avg("column_position"),
    ).collect()
    types = {
        name: dtype
        for name, dtype, _ in sorted(column_stats, key=lambda row: (row[2], row[0]))
    }
    aliases = catalog_names(types, reserved=["feed"])
    parsed = with_columns_no_pushdown(
        records.filter(col("table_name") == table),
        cells=from_json("record", "map<string, string>"),
    )
    return parsed.select(
        "feed",
        *(
            col("cells")[name].cast(dtype).alias(aliases[name])
            for name, dtype in types.items()
        ),
    )


def _cast_via_type(text: Column, type_name: Column, target_type: str) -> Column:
    """Cast `text` to the type named by `type_name`, then to `target_type`."""
    casts = (
        when(type_name == name, text.cast(name).cast(target_type)) for name in TYPE_BITS
    )
    return coalesce(*casts, text.cast(target_type))
