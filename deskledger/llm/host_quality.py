"""Score hosts by how often their documents fail quality rules, and flag documents from low-quality hosts.

The raw failure rate is noisy for a host with few documents, so rates are smoothed with empirical Bayes: a beta
prior is fitted across all hosts, and each host is scored by its posterior mean. Small hosts shrink toward the
corpus average, while large hosts converge to their observed rate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    regexp_replace,
    size,
    try_parse_url,
    when,
)

from deskledger.llm.arrays import (
    run_start_mask,
    combine_hashes,
    is_duplicated,
    row_sums,
    find_runs,
)
from deskledger.llm.documents import make_text_udf, with_struct_fields
from deskledger.llm.texts import Words, hash_spans, hash_windows
from deskledger.operators.relational import join_on_keys
from deskledger.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds.

    Failing either of the first two (the base rules) drops a document. All four count toward its host's failure rate.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30

    def base_failures(self) -> dict[str, Column]:
        return {
            "too_short": col("n_words") < self.min_words,
            "repeated_words": 100 * col("n_repeat_words")
            > self.max_repeat_percent * col("n_words"),
        }

    def failures(self) -> dict[str, Column]:
        return {
            **self.base_failures(),
            "symbols": 100 * col("n_symbols")
            > self.max_symbol_percent * col("word_chars"),
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * col("n_lines"),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta distribution parameterized by mean and strength (its effective sample size, in documents)."""

    mean: float
    strength: float

    def shrink(self, n_failures: Column, n_docs: Column) -> Column:
        return (n_failures + self.mean * self.strength) / (n_docs + self.strength)


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading `www.` or `m.`, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def evaluate_quality_by_host(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
    max_host_failure_rate: float = 0.5,
) -> DataFrame:
    """Return quality metrics and pass/fail flags for each row of `docs`, without its text or other columns.

    The columns are `doc_id`, the `QUALITY_METRICS`, `base_failed`, `kept`, `failed_rules`, `host`, `host_documents`,
    `host_failure_rate` (smoothed) and `host_kept`. A document is kept if it passes the base rules and its host's
    rate is at most `max_host_failure_rate`.

    A null or empty text has no words and fails. Documents with a null host are not grouped together: their host
    statistics are null, `host_kept` is true, and they are excluded from the prior. Duplicate rows are each counted.

    The texts are read once and never shuffled. Skewed hosts are partially aggregated before the shuffle. When
    joining back, Spark broadcasts the host statistics if their measured size allows, or else splits skewed partitions.
    """
    metrics_udf = make_text_udf(
        _compute_metrics,
        ", ".join(f"{name} long" for name in (*QUALITY_METRICS, "n_lines")),
    )
    texts = docs.select("doc_id", host, "text").toDF("doc_id", "host", "text")
    metrics = materialize(
        with_struct_fields(texts, metrics_udf("text")).drop("text"), "quality-measures"
    )
    failed_rules = array_compact(
        array(*(when(failed, name) for name, failed in rules.failures().items()))
    )
    rule_results = metrics.withColumns(
        {
            "base_failed": greatest(*rules.base_failures().values()),
            "failed_rules": failed_rules,
        }
    )

    counts = count("*").alias("host_documents"), count_if(
        size("failed_rules") > 0
    ).alias("host_failures")
    host_stats = materialize(
        rule_results.filter("host IS NOT NULL").groupBy("host").agg(*counts),
        "quality-hosts",
    )
    rate = fit_beta_prior(host_stats).shrink(
        col("host_failures"), col("host_documents")
    )
    joined = join_on_keys(
        rule_results,
        host_stats.withColumn("host_failure_rate", F.round(rate, 9)),
        ["host"],
        "left",
    )

    host_kept = coalesce(col("host_failure_rate") <= max_host_failure_rate, lit(True))
    results = joined.withColumns(
        {"host_kept": host_kept, "kept": host_kept & ~col("base_failed")}
    )
    host_cols = "host", "host_documents", "host_failure_rate", "host_kept"
    return results.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", "failed_rules", *host_cols
    )


def fit_beta_prior(
    host_stats: DataFrame, min_strength: float = 2.0, max_strength: float = 1000.0
) -> BetaPrior:
    """Fit a beta prior to the `host_failures` and `host_documents` counts of all hosts by the method of moments.

    Variance in the rates beyond sampling noise is attributed to the prior. If there is no overdispersion, as with
    a single host, the strength is `max_strength`, which a large host can still outweigh.
    """
    n_hosts, n_docs, n_failures, sum_squared_sizes, weighted_squared_rates = (
        host_stats.selectExpr(
            "count(*)",
            "sum(host_documents)",
            "sum(host_failures)",
            "sum(pow(host_documents, 2))",
            "sum(pow(host_failures, 2) / host_documents)",
        ).first()
    )
    if not n_hosts:
        return BetaPrior(0.0, max_strength)
    mean = n_failures / n_docs
    sampling_dispersion = mean * (1 - mean) * (n_hosts - 1)
    max_dispersion = mean * (1 - mean) * (n_docs - sum_squared_sizes / n_docs)
    observed_dispersion = weighted_squared_rates - n_docs * mean**2
    if min(observed_dispersion, max_dispersion) <= sampling_dispersion * (1 + 1e-9):
        return BetaPrior(mean, max_strength)
    correlation = (observed_dispersion - sampling_dispersion) / (
        max_dispersion - sampling_dispersion
    )
    return BetaPrior(mean, min(max(1 / correlation - 1, min_strength), max_strength))


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_offsets))

    n_lines, n_distinct_lines = _count_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": row_sums(words.ends - words.starts, words.offsets)
        - count_bytes(words.data & 0xC0 == 0x80),
        "n_symbols": count_bytes(
            np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": n_lines,
    }


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    starts, ends = find_runs(words.data != 0x0A)
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    text_ids = np.searchsorted(words.byte_offsets, starts, side="right") - 1
    hashes = combine_hashes(hash_spans(words.data, starts, ends), text_ids)
    order = np.argsort(hashes)
    distinct = order[run_start_mask(hashes[order])]
    return np.bincount(text_ids, minlength=len(words.counts)), np.bincount(
        text_ids[distinct], minlength=len(words.counts)
    )


def _count_repeat_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by a `REPEAT_WINDOW`-word n-gram that repeats within that text."""
    starts, text_ids = words.windows(REPEAT_WINDOW)
    repeat_starts = starts[
        is_duplicated(
            combine_hashes(
                hash_windows(words.hashes(), REPEAT_WINDOW)[starts], text_ids
            )
        )
    ]
    return row_sums(
        words.covered(repeat_starts, repeat_starts + REPEAT_WINDOW),
        words.offsets,
        np.int64,
    )
