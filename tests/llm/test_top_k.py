"""Test histogram-based top-k selection against a full sort of all scores."""

import math
import random

import pytest
from pyspark.sql.functions import col

from deskledger.llm.top_k import exact_top_k, quantize
from tests.helpers import to_multiset, make_df, collect_tuples
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k, exclude_self=True):
    def filter_valid_rows(rows):
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    for query_id, query in set(filter_valid_rows(queries)):
        eligible_candidates = (
            row
            for row in filter_valid_rows(candidates)
            if row[0] != query_id or not exclude_self
        )
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in eligible_candidates
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def run_top_k(spark, queries, candidates, **options):
    candidates_df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, candidates)
    ).repartition(3)
    return exact_top_k(make_df(spark, VECTOR_SCHEMA, queries), candidates_df, **options)


@pytest.mark.parametrize(
    "options",
    [{"k": 5}, {"k": 12, "bins": 16, "block_queries": 20, "exclude_self": False}],
)
def test_ties_and_edge_case_vectors_match_reference(spark, options):
    rng = random.Random(0)
    rows = [
        (
            vec_id,
            [9, 9, 9] if vec_id % 3 == 0 else [rng.randint(-9, 9) for _ in range(3)],
        )
        for vec_id in range(300)
    ]
    edge_cases = [(300, None), (301, [1, None, 1]), (None, [50, 50, 50]), (302, [])]
    edge_cases += [(303, [20]), (304, [1, 1, 1, 30]), (0, [-1])]
    queries = rows[::10] + edge_cases + rows[:1]
    candidates = rows + edge_cases + rows[:2]
    expected = reference_top_k(
        queries, candidates, options["k"], options.get("exclude_self", True)
    )
    assert to_multiset(run_top_k(spark, queries, candidates, **options)) == to_multiset(
        expected
    )


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(vec_id, [2**29 + 1, vec_id]) for vec_id in range(1, 5)]
    assert to_multiset(
        run_top_k(spark, rows[:1], rows, k=2, bins=2**15)
    ) == to_multiset(reference_top_k(rows[:1], rows, 2))
    with pytest.raises(OverflowError):
        run_top_k(spark, [(1, [2**40])], [(2, [2**40])])


@pytest.mark.parametrize("size", [0, 1, 3])
def test_fewer_candidates_than_k(spark, size):
    rows = [(vec_id, [vec_id - 1, 2]) for vec_id in range(size)]
    assert to_multiset(run_top_k(spark, rows, rows)) == to_multiset(
        reference_top_k(rows, rows, 5)
    )


def test_quantize_floors_values_and_returns_null_for_invalid_embeddings(spark):
    embeddings = [[0.5, -0.001, 0.0039], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings_df = make_df(
        spark, "embedding array<float>", [(embedding,) for embedding in embeddings]
    )
    vectors = [
        vector
        for (vector,) in collect_tuples(
            embeddings_df.select(quantize(col("embedding")))
        )
    ]
    assert vectors == [[128, -1, 0], [], None, None, None, None]
