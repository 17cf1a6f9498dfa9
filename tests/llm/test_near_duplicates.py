"""Test ProbMinHash signatures against exact probability Jaccard, and clustering against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from deskledger.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from deskledger.llm.probminhash import Shingles
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    has_own_columns,
    collect_dicts,
    generate_text,
    record_scratch_tables,
    with_conflicting_columns,
    words_of,
)


def weights(text, shingle_size=5):
    words = words_of((text or "").lower())
    return Counter(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    )


def probability_jaccard(p, q):
    weight_pair_counts = Counter(
        (p[shingle], q[shingle]) for shingle in p.keys() | q.keys()
    )
    shared = ((a, b, count) for (a, b), count in weight_pair_counts.items() if a and b)
    return sum(
        count / sum(n * max(x / a, y / b) for (x, y), n in weight_pair_counts.items())
        for a, b, count in shared
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"new{rng.random()}"
    return " ".join(words)


def reference_clusters(rows):
    shingle_weights, labels = [weights(text) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and not shingle_weights[i].keys().isdisjoint(
            shingle_weights[j]
        ):
            if (
                probability_jaccard(shingle_weights[i], shingle_weights[j])
                >= 0.8 - 1e-9
            ):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    for (doc_id, _), label in zip(rows, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label
        ]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, min_id, len(member_ids), doc_id == min_id


def test_similarity_upper_bound_and_estimate_agree_with_probability_jaccard():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefgh", [9, 5, 3, 2, 1, 1, 1, 1], k=size))
        for size in (0, 1, 3, 9, 30, 30, 900)
    ]
    shingles = Shingles.of(pa.array(texts), 1)
    signatures = shingles.signatures(4096)
    bounds = shingles.similarity_bounds(np.arange(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        expected = probability_jaccard(weights(texts[i], 1), weights(texts[j], 1))
        assert (
            shingles.similarity(i, j) == pytest.approx(expected)
            and bounds[i, j] >= expected - 1e-5
        )
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.03
        )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(seed, size) for seed, size in enumerate((2, 40, 5000))]
    batch_signatures = Shingles.of(pa.array(texts), 5).signatures(160)
    assert np.array_equal(
        batch_signatures,
        np.vstack([Shingles.of(pa.array([text]), 5).signatures(160) for text in texts]),
    )


@pytest.mark.parametrize("block_words", [300_000, 1500])
def test_clusters_match_all_pairs_reference(spark, block_words):
    original = generate_text("original", 120)
    passage = generate_text("passage", 60)
    edit_chain = [generate_text("chain", 100)]
    for step in range(10):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    variants = [
        apply_random_edits(original, 1 + seed % 4, seed) for seed in range(90)
    ] + [original, original.upper()] * 15
    shared_prefix_texts = [
        f"{passage} {generate_text(seed, 5 + seed % 20)}" for seed in range(50)
    ]
    borderline_texts = [
        generate_text("edge", 14),
        generate_text("edge", 12),
        generate_text("below", 14),
        generate_text("below", 11),
    ]
    repetitive_texts = [
        "a b c d e " * 50 + generate_text(1, 9),
        "a b c d e " * 2 + generate_text(1, 9),
        "a b c d e " * 70 + generate_text(2, 9),
    ]
    long_texts = [
        generate_text("long", 60_000),
        apply_random_edits(generate_text("long", 60_000), 500, 0),
    ]
    texts = [
        *edit_chain,
        *variants,
        *shared_prefix_texts,
        *borderline_texts,
        *repetitive_texts,
        *long_texts,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "one two",
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, original),
        (None, "nameless"),
        (1, "same id, other text"),
    ]
    clusters_df = cluster_near_duplicates(
        make_documents(spark, rows), NearDuplicateConfig(block_words=block_words)
    )
    assert to_multiset(clusters_df) == to_multiset(reference_clusters(rows))


def test_skips_pairwise_comparison_for_documents_sharing_only_boilerplate(
    spark, monkeypatch
):
    scratch_tables = record_scratch_tables(monkeypatch)
    unique_suffixes = (
        " ".join(f"word{doc_id}x{pos}" for pos in range(25)) for doc_id in range(1000)
    )
    docs_df = make_documents(
        spark,
        [f"{generate_text('boilerplate', 75)} {suffix}" for suffix in unique_suffixes],
    )
    assert (
        cluster_near_duplicates(docs_df, NearDuplicateConfig(block_words=1000))
        .filter("NOT kept")
        .isEmpty()
    )
    _, n_rows_before, n_rows_after = [
        n_rows for df, n_rows in scratch_tables if "probes" in df.columns
    ]
    assert n_rows_before > 1000 and n_rows_after == 0


def test_keeps_min_id_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 200)
    rows = [
        (7, text),
        (3, apply_random_edits(text, 1, 0)),
        (5, text),
        (9, generate_text(1, 200)),
        (9, generate_text(1, 200)),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(
        row["doc_id"] for row in collect_dicts(deduped_df) if has_own_columns(row)
    ) == [3, 9]


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
