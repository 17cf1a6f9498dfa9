"""Test the built-in queries on the sample tables against reference SQL, plain Python or held-out labels."""

import hashlib
import os
import re
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from deskledger.llm import queries, queries_sql
from deskledger.llm.bpe_vocabulary import DEFAULT_VOCABULARY_FILE
from tests.helpers import assert_matches_sql, to_multiset, read_parquet_records
from tests.llm.corpus import collect_by_id, make_documents, collect_dicts


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(sample_dir):
    return read_parquet_records(sample_dir, "documents")


@pytest.mark.parametrize(
    ("query", "n_columns", "sql"),
    [
        (queries.host_quality, 7, queries_sql.QUALITY_MEASURES),
        (queries.top_neighbours, 4, queries_sql.HIGHEST_INNER_PRODUCTS),
        (queries.substring_dedup, 4, queries_sql.WORDS_OUTSIDE_REPEATED_WINDOWS),
    ],
    ids=["host_quality", "top_neighbours", "substring_dedup"],
)
def test_leading_columns_match_sql(spark, sample_dir, query, n_columns, sql):
    assert_matches_sql(
        query(spark, sample_dir).toArrow().select(range(n_columns)), sample_dir, sql
    )


def test_language_id_has_high_held_out_accuracy_and_low_rejection_rate(
    spark, sample_dir, docs
):
    predictions = collect_by_id(queries.language_id(spark, sample_dir))
    is_correct = [
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"]
        for doc in docs
        if predictions[doc["doc_id"]]["held_out"]
    ]
    assert (
        len(predictions) == len(docs)
        and len(is_correct) > len(docs) / 5
        and sum(is_correct) >= 0.98 * len(is_correct)
    )
    assert sum(row["rejected"] for row in predictions.values()) <= 0.02 * len(docs)


def test_pattern_spans_match_python_regex(spark, sample_dir, docs):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    results_by_id = collect_by_id(queries.secret_scan(spark, sample_dir))
    for doc in docs:
        matches = (
            (kind, match, min_length)
            for kind, pattern, min_length in rules
            for match in re.finditer(pattern, doc["text"])
        )
        spans = [
            (kind, *match.span())
            for kind, match, min_length in matches
            if len(match[1]) >= min_length
        ]
        formatted_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        ]
        row = results_by_id[doc["doc_id"]]
        assert row["base_sha256"] == sha256(",".join(formatted_spans)) and set(
            formatted_spans
        ) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind, *_ in rules
        )


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    # These are fake test credentials.
    cases = {
        f"é😀 TOKEN = '{'0' * 24}'": "assign:3:36,hex:12:36",
        "password=short": "",
        None: "",
    }
    make_documents(spark, list(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.secret_scan(spark, str(tmp_path)).select(
        "doc_id", "spans", "base_sha256"
    )
    assert to_multiset(result_df) == to_multiset(
        [(doc_id, spans, sha256(spans)) for doc_id, spans in enumerate(cases.values())]
    )


def test_tokens_match_reference_tokenizer_and_are_all_packed(spark, sample_dir, docs):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE))
    )
    token_ids_by_doc = {
        doc["doc_id"]: tokenizer.encode(doc["text"], add_special_tokens=False).ids
        for doc in docs
    }
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(tokenizer.decode(token_ids, skip_special_tokens=False)),
        )
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    assert to_multiset(queries.bpe_round_trip(spark, sample_dir)) == to_multiset(
        expected
    )
    packed_token_counts = Counter()
    for row in collect_dicts(queries.length_buckets(spark, sample_dir)):
        packed_token_counts[row["doc_id"]] += row["n_tokens"]
    assert packed_token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_exact_duplicates_cluster_with_first_occurrence_and_have_all_lines_removed(
    spark, sample_dir, docs
):
    clusters = collect_by_id(queries.near_duplicates(spark, sample_dir))
    deduped = collect_by_id(queries.line_dedup(spark, sample_dir))
    first_id_by_text = {
        doc["text"]: doc["doc_id"]
        for doc in sorted(docs, key=lambda doc: -doc["doc_id"])
    }
    duplicates = {
        doc["doc_id"]: first_id_by_text[doc["text"]]
        for doc in docs
        if first_id_by_text[doc["text"]] != doc["doc_id"]
    }
    assert duplicates and len(clusters) == len(deduped) == len(docs)
    assert all(
        clusters[duplicate_id]["class_id"] == clusters[first_id]["class_id"]
        for duplicate_id, first_id in duplicates.items()
    )
    assert not any(
        clusters[duplicate_id]["kept"] or deduped[duplicate_id]["text"].strip()
        for duplicate_id in duplicates
    )
