"""Pack documents into training batches, using length bucketing to minimize padding."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    least,
    lit,
    shiftright,
    xxhash64,
)

from deskledger.llm.arrays import sizes_to_offsets
from deskledger.scratch import materialize

_SHARDS_PER_TASK = 8


def pack_batches(
    docs: DataFrame,
    n_tokens: Column | str = "n_tokens",
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 32_768,
    seed: int = 0,
    shard_rows: int = 1_000_000,
) -> DataFrame:
    """Assign all tokens of every document to batches. Returns one row per sequence.

    Each document is split into sequences (`piece` 0, 1, ...) of `n_tokens` tokens starting at `token_start`; all
    but the last have `max_length` tokens. A sequence is padded to the `padded_length` of its `bucket`, with bucket
    lengths optimal for the whole corpus, and is assigned a `slot` in batch `batch_id`. A batch holds as many
    padded sequences from one bucket as fit in `token_budget`; only a bucket's last batch may be partial.
    Sequences are assigned in a pseudorandom order determined by `seed`, independent of partitioning.

    A document with a null, zero or negative token count produces one row with no tokens, bucket or batch.
    Duplicate rows are packed separately. Other columns are dropped.

    Only the length histogram, at most `max_length` rows, is collected to the driver. Each bucket's rows are numbered
    in equal-sized shards of up to about `shard_rows`, so a hot bucket spreads across tasks in proportion to its size.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "Packing needs 1 <= max_length <= token_budget and at least one bucket"
        )
    sequences = materialize(
        _split_into_sequences(
            docs.select("doc_id", n_tokens).toDF("doc_id", "total"), max_length
        ),
        "pieces",
    )
    nonempty = sequences.filter("n_tokens > 0")
    histogram = dict(nonempty.groupBy("n_tokens").count().collect())
    padded_lengths = np.array(optimal_boundaries(histogram, n_buckets) or [max_length])

    bucket_sizes = np.zeros(len(padded_lengths), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(padded_lengths, list(histogram)),
        np.array(list(histogram.values()), np.int64),
    )
    batch_sizes = token_budget // padded_lengths
    batch_offsets = sizes_to_offsets(-(-bucket_sizes // batch_sizes))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return array(*(lit(value).cast("long") for value in values.tolist()))[
            col("bucket")
        ]

    bucket = sum(
        (col("n_tokens") > length).cast("int") for length in padded_lengths.tolist()
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = (
        bucket_sizes
        // min(shard_rows, bucket_sizes.sum() // (_SHARDS_PER_TASK * n_partitions) + 1)
        + 1
    )
    assignments = _number_within_buckets(
        nonempty.withColumn("bucket", bucket), seed, lookup_by_bucket(n_shards)
    ).select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(padded_lengths).alias("padded_length"),
        (
            lookup_by_bucket(batch_offsets)
            + call_function("div", col("number"), lookup_by_bucket(batch_sizes))
        ).alias("batch_id"),
        (col("number") % lookup_by_bucket(batch_sizes)).alias("slot"),
    )
    return assignments.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to `n_buckets` ascending lengths that minimize padding when each sequence uses the smallest that fits.

    Uses dynamic programming with one more bucket per pass: `min_costs[j]` is the minimum padded size of the
    sequences with the `j` shortest lengths. The optimal start of the last bucket is non-decreasing in `j`, so each
    pass uses divide and conquer, solving the middle `j` first to narrow the search on either side.
    """
    lengths = sorted(histogram)
    prefix_counts = sizes_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    min_costs = prefix_counts * np.array([0, *lengths])
    backpointers = []
    for n_previous_buckets in range(1, min(n_buckets, len(lengths))):
        next_costs = min_costs.copy()
        best_starts = np.zeros(len(min_costs), np.int64)
        stack = [
            (n_previous_buckets + 1, len(lengths), n_previous_buckets, len(lengths) - 1)
        ]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                starts = slice(min_start, min(max_start + 1, end))
                costs = (
                    min_costs[starts]
                    + (prefix_counts[end] - prefix_counts[starts]) * lengths[end - 1]
                )
                next_costs[end], best_starts[end] = (
                    costs.min(),
                    min_start + costs.argmin(),
                )
                stack += [
                    (low, end - 1, min_start, best_starts[end]),
                    (end + 1, high, best_starts[end], max_start),
                ]
        min_costs = next_costs
        backpointers.append(best_starts)
    ends = [len(lengths)] if lengths else []
    for best_starts in reversed(backpointers):
        ends.append(best_starts[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends)]


def _split_into_sequences(token_counts: DataFrame, max_length: int) -> DataFrame:
    clamped_counts = token_counts.selectExpr(
        "doc_id", "greatest(CAST(total AS long), 0) AS total"
    )
    sequences = clamped_counts.selectExpr(
        "*", f"explode(sequence(0L, greatest(total - 1, 0) div {max_length})) AS piece"
    )
    start = col("piece") * max_length
    length = least(col("total") - start, lit(max_length))
    return sequences.select(
        "doc_id", "piece", start.alias("token_start"), length.alias("n_tokens")
    )


def _number_within_buckets(
    sequences: DataFrame, seed: int, n_shards: Column
) -> DataFrame:
    """Number each bucket's sequences from 0 in hash order. Each shard covers a range of hash values."""
    hashed = sequences.withColumn("draw", xxhash64(lit(seed), "doc_id", "piece"))
    sharded = hashed.withColumn(
        "shard", shiftright(shiftright("draw", 32) * n_shards, 32)
    )
    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("shard")) - col(
        "count"
    )
    shard_offsets = (
        sharded.groupBy("bucket", "shard")
        .count()
        .select("bucket", "shard", offset.alias("ahead"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("bucket", "shard").orderBy(
            "draw", "doc_id", "piece", "n_tokens"
        )
    )
    return sharded.join(shard_offsets, ["bucket", "shard"]).withColumn(
        "number", col("ahead") + row_number - 1
    )
