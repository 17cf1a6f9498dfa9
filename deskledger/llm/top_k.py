"""Exact top-k search by inner product, using score histograms instead of a sort.

Every query is scored against every candidate within the candidate's partition. Tasks emit only the score counts
for each bin of the query's current range. The merged histogram identifies the bin containing the kth score, which
becomes the next range. Once the range narrows to a single value, a final pass keeps the scores at or above it.
Candidate vectors are never shuffled, and the full score matrix is never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from deskledger.folders import escape_glob
from deskledger.llm.arrays import list_sizes, parent_indices, concat_ranges
from deskledger.scratch import ScratchSpace, create_scratch_folder

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_MAX_SCORES_PER_TILE = 1 << 20
_FLOAT64_EXACT_INT_LIMIT = 2.0**53
_MAX_SCORE = 2.0**61


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to `floor(scale * x)`. Return null if any component is null or non-finite."""
    doubles = embedding.cast("array<double>")
    all_finite = forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    bins: int = 512,
    block_queries: int = 8192,
) -> DataFrame:
    """Return the `k` candidates with the highest inner product for each query, or all if there are fewer.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Returns `query_id`, `rank`
    (1-based), `vec_id` and `score`. Ties are broken by ascending `vec_id`. With `exclude_self`, candidates with
    the query's own id are skipped.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate candidate
    rows count separately. Query rows are deduplicated, and distinct vectors that share a query id each get
    their own results. Raises `OverflowError` if the vector norms are large enough for a score to overflow.

    Queries are broadcast sequentially in blocks of about `block_queries`. A task emits at most `k` rows per
    query in each pass, regardless of ties.
    """
    if k < 1 or bins < 2 or block_queries < 1:
        raise ValueError("A search needs k >= 1, bins >= 2 and block_queries >= 1")
    spark = candidates.sparkSession
    path = f"{create_scratch_folder(spark, 'top-k')}/rows"
    with ScratchSpace(spark, "search") as scratch:
        valid_candidates = scratch.table(_prepare_vectors(candidates))
        valid_queries = scratch.table(_prepare_vectors(queries).distinct())
        max_norm = valid_candidates.agg(F.max("norm")).first()[0] or 0.0
        n_blocks = max(1, math.ceil(valid_queries.count() / block_queries))
        queries_with_block = valid_queries.withColumn(
            "block", pmod(xxhash64("vec_id", "vector"), lit(n_blocks))
        )
        blocks = scratch.table(queries_with_block.repartition("block"), ["block"])
        for block_id in range(n_blocks):
            block = blocks.filter(col("block") == block_id).toArrow()
            score_bounds = np.ceil(block["norm"].to_numpy() * max_norm * (1 + 1e-9))
            if score_bounds.max(initial=0) > _MAX_SCORE:
                raise OverflowError(
                    "These vectors are too long for 64-bit scores; quantize them more coarsely"
                )
            exact_dtype = (
                np.float64
                if score_bounds.max(initial=0) < _FLOAT64_EXACT_INT_LIMIT
                else np.int64
            )
            matrix = _to_padded_matrix(block["vector"].combine_chunks(), exact_dtype)
            broadcast_block = spark.sparkContext.broadcast(
                (block["vec_id"].to_numpy(), matrix)
            )
            search = _BlockSearch(
                valid_candidates.drop("norm"), broadcast_block, k, exclude_self
            )
            search.select(
                search.kth_scores(score_bounds.astype(np.int64), bins)
            ).write.mode("append").parquet(path)
            broadcast_block.unpersist()
    return spark.read.schema(RESULT_SCHEMA).parquet(escape_glob(path))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr("CAST(vec_id AS long)", "CAST(vector AS array<long>)")
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    )
    return valid_df.selectExpr(
        "*",
        "sqrt(aggregate(vector, 0D, (total, x) -> total + CAST(x AS double) * x)) AS norm",
    )


class _BlockSearch:
    """Multi-pass top-k search over all candidates for one block of queries."""

    def __init__(
        self, candidates: DataFrame, block: Broadcast, k: int, exclude_self: bool
    ):
        self._rows = candidates
        self._block = block
        self._k = k
        self._exclude_self = exclude_self

    def kth_scores(self, score_bounds: np.ndarray, bins: int) -> np.ndarray:
        """Search `[-score_bounds, score_bounds]` for each query's kth highest score, or its lowest if it has fewer."""
        low = -score_bounds
        high = score_bounds.copy()
        wanted = np.full(len(score_bounds), self._k)
        while (low < high).any():
            width = (high - low) // bins + 1
            histogram_fn = partial(
                _partition_histograms,
                self._block,
                self._exclude_self,
                low,
                high,
                width,
                wanted,
                bins,
            )
            histograms = self._rows.mapInArrow(
                histogram_fn, "query long, wanted long, bin long, n long"
            )
            totals = histograms.groupBy("query", "wanted", "bin").agg(
                F.sum("n").alias("n")
            )
            n_above_expr = F.sum("n").over(
                Window.partitionBy("query").orderBy(desc("bin"))
            ) - col("n")
            top_bins = totals.withColumn("above", n_above_expr).filter("above < wanted")
            kth_bin_table = (
                top_bins.groupBy("query").agg(F.min("bin"), F.max("above")).toArrow()
            )
            query_idx, kth_bin, n_above = (
                column.to_numpy() for column in kth_bin_table.columns
            )
            low[query_idx] += kth_bin * width[query_idx]
            wanted[query_idx] -= n_above
            high = np.minimum(high, low + width - 1)
        return low

    def select(self, kth_scores: np.ndarray) -> DataFrame:
        top_k_fn = partial(
            _partition_top_k, self._block, self._exclude_self, kth_scores, self._k
        )
        local_top_k = self._rows.mapInArrow(
            top_k_fn, "query long, query_id long, vec_id long, score long"
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        )
        return local_top_k.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= self._k)


def _to_padded_matrix(
    vectors: pa.Array, dtype: type, width: int | None = None
) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components beyond `width` would be multiplied by zero, so they are dropped."""
    sizes = list_sizes(vectors)
    matrix = np.zeros(
        (len(sizes), sizes.max(initial=0) if width is None else width), dtype
    )
    row = parent_indices(sizes)
    column = concat_ranges(0, sizes)
    in_bounds = column < matrix.shape[1]
    matrix[row[in_bounds], column[in_bounds]] = vectors.flatten().to_numpy()[in_bounds]
    return matrix


def _iter_scores_in_range(
    block: Broadcast,
    exclude_self: bool,
    low: np.ndarray,
    high: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Score all candidates tile by tile, yielding (query indices, candidate ids, scores) for the scores in range."""
    query_ids, queries = block.value
    tile_size = max(1, _MAX_SCORES_PER_TILE // max(*queries.shape, 1))
    for batch in batches:
        for start in range(0, len(batch), tile_size):
            tile = batch.slice(start, tile_size)
            candidate_ids = tile["vec_id"].to_numpy()
            scores = (
                queries
                @ _to_padded_matrix(tile["vector"], queries.dtype, queries.shape[1]).T
            ).astype(np.int64)
            in_range = (scores >= low[:, None]) & (scores <= high[:, None])
            if exclude_self:
                in_range &= query_ids[:, None] != candidate_ids
            query_idx, candidate_idx = np.nonzero(in_range)
            yield query_idx, candidate_ids[candidate_idx], scores[in_range]


def _partition_histograms(
    block: Broadcast,
    exclude_self: bool,
    low: np.ndarray,
    high: np.ndarray,
    width: np.ndarray,
    wanted: np.ndarray,
    bins: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's score histogram for each query.

    A bin with at least `wanted` scores above it in this partition alone can't contain the kth score, so it is pruned.
    """
    counts = np.zeros((len(low), bins), np.int64)
    for query_idx, _, score in _iter_scores_in_range(
        block, exclude_self, low, high, batches
    ):
        np.add.at(
            counts.reshape(-1),
            query_idx * bins + (score - low[query_idx]) // width[query_idx],
            1,
        )
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (n_above < wanted[:, None]))
    yield pa.record_batch(
        {
            "query": query_idx,
            "wanted": wanted[query_idx],
            "bin": bin_idx,
            "n": counts[query_idx, bin_idx],
        }
    )


def _partition_top_k(
    block: Broadcast,
    exclude_self: bool,
    kth_scores: np.ndarray,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield up to `k` of one partition's candidates per query, scoring at or above that query's kth score.

    Fewer than `k` score strictly higher; ties fill the remaining slots in ascending id order.
    """
    top_k = np.zeros((3, 0), np.int64)
    for matches in _iter_scores_in_range(
        block,
        exclude_self,
        kth_scores,
        np.full_like(kth_scores, np.iinfo(np.int64).max),
        batches,
    ):
        top_k = np.concatenate([top_k, np.stack(matches)], axis=1)
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        top_k = top_k[:, concat_ranges(0, np.bincount(top_k[0])) < k]
    query_idx, vec_id, score = top_k
    yield pa.record_batch(
        {
            "query": query_idx,
            "query_id": block.value[0][query_idx],
            "vec_id": vec_id,
            "score": score,
        }
    )
