"""Join, grouping, projection and sort helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from deskledger.functions.names import make_unique_names, quoted

# The Bloom filter has at most 2 ** 20 64-bit words. With ten million keys, the false positive rate is about 6%.
_FILTER_WORD_BITS, _FILTER_BITS_PER_KEY = 20, 3


def join_on_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Perform a null-safe join on `keys` and an additional SQL `condition`, keeping the key columns of `df`.

    Spark shuffles, sorts and probes on a hash of the join keys, and compares the keys themselves only when
    the hashes match. This halves the join cost for IDs with a common prefix. It also means the join never
    shares its partitioning with an upstream or downstream aggregation, so adaptive query execution can
    split a skewed key in `df` across many tasks.
    """
    aliases = make_unique_names(
        (f"_partner_{position}" for position in range(len(keys))), reserved=df.columns
    )
    lookup_keys = dict(zip(keys, aliases.values()))
    predicates = [
        f"{quoted(key)} <=> {lookup_key}" for key, lookup_key in lookup_keys.items()
    ]
    if _key_types_match(df, lookup_df, keys):
        # `least` acts as AND here, and stops the planner from extracting the original columns as join keys.
        hash_predicate = f"xxhash64({', '.join(map(quoted, keys))}) = xxhash64({', '.join(lookup_keys.values())})"
        predicates = [hash_predicate, f"least({', '.join(predicates)}, true)"]
    join_condition = expr(" AND ".join([*predicates, f"({condition})"]))
    return df.join(lookup_df.withColumnsRenamed(lookup_keys), join_condition, how).drop(
        *lookup_keys.values()
    )


def flag_possible_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking the rows whose `keys` may have a null-safe match in `lookup_df`.

    Broadcasts a bounded-size Bloom filter instead of shuffling `df`, so an exact join can follow on just the
    flagged rows. A larger `lookup_df` produces more false positives, but never false negatives.
    """
    if not _key_types_match(df, lookup_df, keys):
        return df.withColumn(flag_col, lit(True))
    hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    word_index = expr(f"shiftrightunsigned({hash_sql}, {64 - _FILTER_WORD_BITS})")
    key_bits = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
        for n in range(_FILTER_BITS_PER_KEY)
    )
    mask = expr(" | ".join(key_bits))
    word_col, bits_col = make_unique_names(
        ["_word", "_bits"], reserved=[*df.columns, flag_col]
    ).values()
    bloom_filter = lookup_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    joined_df = df.join(broadcast(bloom_filter), word_index == col(word_col), "left")
    return joined_df.withColumn(
        flag_col, col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    ).drop(word_col, bits_col)


def _key_types_match(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> bool:
    return all(
        df.schema[key].dataType == lookup_df.schema[key].dataType for key in keys
    )


def window_per_key(*keys: str) -> WindowSpec:
    """Build a window for many small groups. The key hash comes first because it sorts much faster than long IDs."""
    return Window.partitionBy(xxhash64(*keys), *keys)


def group_per_key(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys`, with their hash as an extra leading column. Intended for sort-based aggregations."""
    return df.groupBy(xxhash64(*keys).alias("_hash"), *keys)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that downstream filters can reference without re-evaluating them.

    Predicate pushdown inlines a projected expression into every filter that references it. Generator
    output is not inlined, and filters on the other columns are still pushed down to the scan.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))


def salted_sort(df: DataFrame, order: Column) -> DataFrame:
    """Sort globally, leaving the order of ties unspecified.

    Range partitioning sends equal sort keys to a single task. Salting with the source partition ID
    spreads a skewed value across as many tasks as needed, even when its rows are identical.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(order, "_origin")
        .drop("_origin")
    )
