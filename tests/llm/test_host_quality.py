"""Test quality metrics against a pure-Python reference, and host-level filtering on synthetic hosts."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from deskledger.llm.host_quality import (
    QUALITY_METRICS,
    fit_beta_prior,
    extract_host,
    evaluate_quality_by_host,
)
from tests.helpers import to_multiset, make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    generate_text,
    with_conflicting_columns,
    words_of,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
HOST_STATS_SCHEMA = "host_documents long, host_failures long"


def reference_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_quality_metrics_match_reference(spark):
    boundary_text = f"a b c d e {generate_text(1, 40)} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "x\nx\n \n \nx \nx",
        "w " * 12,
        "<b>#1</b> & 5%|$*",
        generate_text(0, 200_000),
        boundary_text,
    ]
    rows = [
        (doc_id, text, "host")
        for doc_id, text in enumerate([*texts, boundary_text.replace(" ", "", 6)])
    ]
    rows += [rows[8], (None, "no id", None), (8, "same id, other text", "host")]
    evaluated_df = evaluate_quality_by_host(
        with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows)).withColumn(
            "n_words", lit("own")
        )
    )
    actual_df = evaluated_df.select("doc_id", *QUALITY_METRICS, "base_failed")
    assert to_multiset(actual_df) == to_multiset(
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text, _ in rows]
    )


def test_rejects_all_documents_from_low_quality_host_unless_sample_is_too_small(spark):
    host_stats = {f"good{i}": (40, i % 5) for i in range(20)} | {
        "bad": (40, 34),
        "tiny": (3, 2),
        None: (9, 8),
    }
    cases = [
        (host, i < n_failures)
        for host, (n_docs, n_failures) in host_stats.items()
        for i in range(n_docs)
    ]
    rows = [
        (doc_id, generate_text(doc_id, 3 if should_fail else 30), host)
        for doc_id, (host, should_fail) in enumerate(cases)
    ]
    evaluated_rows = collect_dicts(
        evaluate_quality_by_host(make_df(spark, DOCUMENT_SCHEMA, rows))
    )
    assert {row["host"] for row in evaluated_rows if not row["host_kept"]} == {"bad"}
    assert all(
        row["kept"] == (row["host"] != "bad" and not row["base_failed"])
        for row in evaluated_rows
    )
    rates = {row["host"]: row["host_failure_rate"] for row in evaluated_rows}
    assert (
        0
        < rates["good0"]
        < rates["good4"]
        < rates["tiny"]
        < 0.5
        < rates["bad"]
        < 34 / 40
        and rates[None] is None
    )


def test_fit_beta_prior_recovers_failure_rate_distribution(spark):
    rng, host_stats = random.Random(0), []
    for _ in range(3000):
        n_docs, failure_rate = rng.randint(1, 60), rng.betavariate(3, 12)
        host_stats.append(
            (n_docs, sum(rng.random() < failure_rate for _ in range(n_docs)))
        )
    prior = fit_beta_prior(make_df(spark, HOST_STATS_SCHEMA, host_stats))
    assert prior.mean == pytest.approx(
        0.2, abs=0.01
    ) and prior.strength == pytest.approx(15, rel=0.15)


@pytest.mark.parametrize(
    "hosts", [[(10, 3)], [(1, 0), (1, 1)], [(5, 0), (7, 0)], [(5, 5), (7, 7)], []]
)
def test_prior_has_max_strength_without_overdispersion(spark, hosts):
    assert fit_beta_prior(make_df(spark, HOST_STATS_SCHEMA, hosts)).strength == 1000


def test_extracts_normalized_host_from_url(spark):
    urls_df = make_df(
        spark,
        "url string",
        [("https://WWW.Example.org:8/a?b#c",), ("http://m.example.org",), ("no url",)],
    )
    assert collect_tuples(urls_df.select(extract_host(col("url")))) == [
        ("example.org",),
        ("example.org",),
        (None,),
    ]


def test_empty_table(spark):
    assert evaluate_quality_by_host(make_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()
