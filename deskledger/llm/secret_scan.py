"""Detect and redact secrets using known patterns and randomness tests.

Every long token is run through the tests in `randomness`. Keys pass, while words, identifiers and paths fail. With
billions of tokens a fixed p-value threshold would mean little, so it is derived from the corpus: the
Benjamini-Hochberg procedure selects the significantly non-random tokens, and all others are reported. A false
discovery is therefore a real key classified as harmless, which is the costly error for a scanner. The tests gain
power with token length, so each encoding and length class has its own threshold.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, make_valid_utf8

from deskledger.llm.documents import make_text_udf, with_struct_fields
from deskledger.llm.randomness import NO_ENCODING, infer_encodings, randomness_p_values

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)
MIN_TOKEN_CHARS = 20

_TOKEN_PATTERN = rf"[A-Za-z0-9+/_-]{{{MIN_TOKEN_CHARS},}}"
_TOKEN_PART_PATTERN = rf"[A-Za-z0-9]{{{MIN_TOKEN_CHARS},}}"
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)

# p-values are binned on a log scale. A grade is a bin index: grade g has upper bound 10 ** (-g / _GRADES_PER_DECADE).
_GRADES_PER_DECADE, _TOP_GRADE = 20, 400

Stratum = tuple[int, int]


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, *, whole_matches: bool = False
) -> DataFrame:
    """Add `secrets`, an array of (`kind`, `start`, `end`) spans with zero-based, end-exclusive code point offsets.

    Spans are sorted by start and then by `KINDS` order, and spans of different kinds may overlap. Pattern matches are
    always kept; a random token is added unless one of them covers it. Null or empty text has no spans.
    Duplicate rows get the same spans, and each counts towards the thresholds.

    An assignment's span covers only its value. With `whole_matches` it starts at the name, such as `password`.

    The texts are read twice and never shuffled. Only a fixed-size histogram is collected between the passes.
    """
    scan = partial(
        _scan, compute_fdr_thresholds(docs, false_discovery_rate), whole_matches
    )
    schema = "secrets array<struct<kind string, start long, end long>>"
    return with_struct_fields(
        docs, make_text_udf(scan, schema)(make_valid_utf8("text"))
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Replace the spans `find_secrets` detects in `text` with `marker`, and add the replacement count as `n_redacted`.

    Overlapping spans are merged into one marker. Null text stays null.
    """
    redact = partial(
        _redact, compute_fdr_thresholds(docs, false_discovery_rate), marker
    )
    return with_struct_fields(
        docs,
        make_text_udf(redact, "text string, n_redacted long")(make_valid_utf8("text")),
    )


def compute_fdr_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[Stratum, int]:
    """Compute the corpus-wide minimum grade at which a token counts as non-random, per encoding and length class."""
    score_udf = make_text_udf(
        _score_tokens,
        "tokens array<struct<encoding long, length_class long, grade long>>",
    )
    tokens = docs.select(inline(score_udf(make_valid_utf8("text"))["tokens"]))
    histograms = defaultdict(dict)
    for encoding, length_class, token_grade, count in (
        tokens.groupBy(*tokens.columns).count().collect()
    ):
        histograms[encoding, length_class][token_grade] = count
    return {
        stratum: benjamini_hochberg_threshold(histogram, false_discovery_rate)
        for stratum, histogram in histograms.items()
    }


def benjamini_hochberg_threshold(
    histogram: Mapping[int, int], false_discovery_rate: float
) -> int:
    """Return the Benjamini-Hochberg threshold as a grade: the largest p with p <= FDR * rank / total."""
    threshold = _TOP_GRADE + 1
    cumulative_count = 0
    total = sum(histogram.values())
    for grade in sorted(histogram, reverse=True):
        cumulative_count += histogram[grade]
        if (
            10 ** (-grade / _GRADES_PER_DECADE)
            <= false_discovery_rate * cumulative_count / total
        ):
            threshold = grade
    return threshold


def _iter_matching_rows(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield the index and text of each matching row. Only these few rows are converted to Python strings."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _iter_scored_tokens(texts: pa.Array) -> Iterator[tuple[int, Span, Stratum, int]]:
    """Yield (row, span, stratum, grade) for each token and each long part of one, such as a key after its prefix."""
    matches, part_regex = [], re.compile(_TOKEN_PART_PATTERN)
    for row, text in _iter_matching_rows(texts, _TOKEN_PATTERN):
        for token in re.finditer(_TOKEN_PATTERN, text):
            parts = (
                [] if token[0].isalnum() else part_regex.finditer(text, *token.span())
            )
            matches += [(row, match) for match in (token, *parts)]
    tokens = [match[0] for _, match in matches]
    encodings = infer_encodings(tokens)
    p_values = np.clip(
        randomness_p_values(tokens, encodings),
        10.0 ** (-_TOP_GRADE / _GRADES_PER_DECADE),
        1,
    )
    grades = (-_GRADES_PER_DECADE * np.log10(p_values)).astype(np.int64)
    for (row, match), encoding, grade in zip(
        matches, encodings.tolist(), grades.tolist()
    ):
        if encoding != NO_ENCODING:
            yield row, Span(RANDOM, *match.span()), (
                encoding,
                len(match[0]).bit_length(),
            ), grade


def _score_tokens(texts: pa.Array) -> dict[str, pa.Array]:
    tokens_by_row = [[] for _ in range(len(texts))]
    for row, _, stratum, grade in _iter_scored_tokens(texts):
        tokens_by_row[row].append((*stratum, grade))
    token_type = pa.struct(
        [(name, pa.int64()) for name in ("encoding", "length_class", "grade")]
    )
    return {"tokens": pa.array(tokens_by_row, pa.list_(token_type))}


def _find_spans(
    thresholds: Mapping[Stratum, int], texts: pa.Array, whole_matches: bool = False
) -> dict[int, list[Span]]:
    """Return secret spans by row index, omitting rows that have none."""
    spans_by_row = defaultdict(list)
    for kind, (pattern, group, min_chars) in PATTERNS.items():
        for row, text in _iter_matching_rows(texts, pattern):
            matches = (
                match
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[group]) >= min_chars
            )
            spans_by_row[row] += [
                Span(kind, *match.span(0 if whole_matches else group))
                for match in matches
            ]
    for row, span, stratum, grade in _iter_scored_tokens(texts):
        if grade < thresholds.get(stratum, _TOP_GRADE):
            spans_by_row[row].append(span)
    return {
        row: list(_drop_covered_tokens(spans))
        for row, spans in spans_by_row.items()
        if spans
    }


def _drop_covered_tokens(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), -span.end)
    ):
        if span.kind != RANDOM or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _scan(
    thresholds: Mapping[Stratum, int], whole_matches: bool, texts: pa.Array
) -> dict[str, pa.Array]:
    spans_by_row = _find_spans(thresholds, texts, whole_matches)
    return {
        "secrets": pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_SPAN_TYPE),
        )
    }


def _redact(
    thresholds: Mapping[Stratum, int], marker: str, texts: pa.Array
) -> dict[str, object]:
    redacted = []
    counts = np.zeros(len(texts), np.int64)
    for row, spans in sorted(_find_spans(thresholds, texts).items()):
        text = texts[row].as_py()
        segments = []
        max_end = 0
        for span in spans:
            if span.start >= max_end:
                segments.append(text[max_end : span.start])
            max_end = max(max_end, span.end)
        redacted.append(marker.join([*segments, text[max_end:]]))
        counts[row] = len(segments)
    return {
        "text": pc.replace_with_mask(texts, counts > 0, pa.array(redacted, texts.type)),
        "n_redacted": counts,
    }
