"""Test secret pattern matching, statistical randomness checks and redaction. All keys and passwords here are fake."""

import random

import numpy as np
import pytest

from deskledger.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    infer_encodings,
    randomness_p_values,
)
from deskledger.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    benjamini_hochberg_threshold,
)
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    has_own_columns,
    collect_dicts,
    generate_text,
    with_conflicting_columns,
)

NON_SECRETS = [
    "internationalizations",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "MAXIMUM_CONNECTION_POOL_SIZE",
    "docs/tutorials/getting-started",
    "a-long-title-of-some-blog-post-2024",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "-" * 40,
    "1" + "0" * 21,
]


def generate_fake_keys(encoding, size, count):
    rng = random.Random(f"{encoding} {size}")
    return ["".join(rng.choices(ENCODINGS[encoding], k=size)) for _ in range(count)]


def extract_secret_spans(row):
    return [
        (span["kind"], row["text"][span["start"] : span["end"]])
        for span in row["secrets"]
    ]


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("size", [20, 40, 200])
def test_p_values_are_calibrated_for_random_keys(encoding, size):
    for test_name, p_values in run_randomness_tests(
        generate_fake_keys(encoding, size, 2000), ENCODINGS[encoding]
    ).items():
        assert (
            np.mean(p_values < 0.01) < 0.022 and 0.35 < np.mean(p_values < 0.5) < 0.67
        ), test_name


@pytest.mark.parametrize(
    ("test", "token"),
    [
        ("symbol_uniformity", "a1" * 6 + "1a" * 6 + "11aa" * 2),
        ("class_uniformity", "fadedcafebabedeafbeefaceddecade"),
        ("runs", "9170385264719305aebfdcdafbec"),
        ("serial_correlation", "0123456789abcdef0123456789abcdef"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(test, token):
    assert run_randomness_tests([token], ENCODINGS["hex"])[test][0] < 0.001


def test_infers_encoding_with_smallest_matching_alphabet():
    tokens = [generate_fake_keys(encoding, 600, 1)[0] for encoding in ENCODINGS] + [
        "mixed/and-dashed"
    ]
    encodings = infer_encodings(tokens)
    assert (
        encodings.tolist() == [*range(len(ENCODINGS)), -1]
        and randomness_p_values(tokens, encodings)[-1] == 0
    )


def test_benjamini_hochberg_threshold_matches_reference():
    rng = random.Random(0)
    for _ in range(50):
        scores = sorted(
            (int(rng.expovariate(1 / rng.choice([9, 60]))) for _ in range(80)),
            reverse=True,
        )
        significant_scores = [
            score
            for rank, score in enumerate(scores, 1)
            if 10 ** (-score / 20) <= 0.05 * rank / 80
        ]
        assert (
            benjamini_hochberg_threshold(
                {score: scores.count(score) for score in scores}, 0.05
            )
            == significant_scores[-1]
        )


def test_pattern_spans(spark):
    hex_key = "0123456789abcdef01234567"
    access_key = "AKIA" + "Q" * 16
    cases = {
        f"é😀 TOKEN = '{hex_key}' {access_key}": [
            ("assign", hex_key),
            ("hex", hex_key),
            ("access", access_key),
        ],
        '{"Api_Key": "abc.d-f"} passwd:short': [("assign", "abc.d-f")],
        "secret=token=abcdef paſſword=abcdef token\t=abcdef": [
            ("assign", "token=abcdef")
        ],
        f"{'0' * 23} {access_key[:-1]}": [],
        f"{generate_text(0, 100_000)} apikey=at-the-end": [("assign", "at-the-end")],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    rows = collect_dicts(
        find_secrets(
            with_conflicting_columns(
                make_documents(spark, [*cases, (0, [*cases][0]), (None, "")])
            )
        )
    )
    assert len(rows) == len(cases) + 2
    assert all(
        extract_secret_spans(row) == cases[row["text"]] and has_own_columns(row)
        for row in rows
    )


def test_detects_random_keys_and_ignores_non_secrets(spark):
    keys = [
        key
        for encoding in ("base32", "base62", "base64")
        for key in generate_fake_keys(encoding, 40, 60)
    ]
    texts = [f"see {token}, then go on" for token in keys + NON_SECRETS] + [
        f"https://example.org/some-path/{keys[60]}"
    ]
    results_by_id = collect_by_id(find_secrets(make_documents(spark, texts)))
    assert (
        sum(
            extract_secret_spans(results_by_id[i]) == [("random", key)]
            for i, key in enumerate(keys)
        )
        >= 178
    )
    assert [
        extract_secret_spans(results_by_id[len(keys) + i])
        for i in range(len(NON_SECRETS))
    ] == [[]] * len(NON_SECRETS)
    assert extract_secret_spans(results_by_id[len(texts) - 1]) == [("random", keys[60])]


def test_redaction_removes_all_detected_secrets(spark):
    [key] = generate_fake_keys("base62", 32, 1)
    texts = [f"é token=x{'ab12' * 8}y and {key}.", None, "nothing here"]
    redacted_df = redact_secrets(make_documents(spark, texts))
    assert to_multiset(redacted_df) == to_multiset(
        [(0, "é token=[SECRET] and [SECRET].", 2), (1, None, 0), (2, "nothing here", 0)]
    )
    assert find_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()


def test_empty_table(spark):
    assert find_secrets(make_documents(spark, [])).isEmpty()
