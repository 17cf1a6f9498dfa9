"""Test substring deduplication by window doubling against a brute-force count of every window."""

import random
from collections import Counter

import pytest

from deskledger.llm.substring_dedup import remove_repeated_passages
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    has_own_columns,
    collect_dicts,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def reference_substring_dedup(rows, window_size):
    tokenized_docs = [words_of(text) for _, text in rows]

    def find_repeat_starts(length):
        window_hashes = [
            [
                hash(tuple(words[start : start + length]))
                for start in range(len(words) - length + 1)
            ]
            for words in tokenized_docs
        ]
        counts = Counter(key for keys in window_hashes for key in keys)
        return [
            [start for start, key in enumerate(keys) if counts[key] > 1]
            for keys in window_hashes
        ]

    longest_repeats, length = [0] * len(rows), window_size
    while any(repeat_starts := find_repeat_starts(length)):
        longest_repeats, length = [
            length if starts else previous
            for starts, previous in zip(repeat_starts, longest_repeats)
        ], 2 * length
    for (doc_id, _), words, starts, length in zip(
        rows, tokenized_docs, find_repeat_starts(window_size), longest_repeats
    ):
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduped_text, length


def summary(records):
    return to_multiset(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            " ".join(words_of(row["text"])),
            row["longest_repeat"],
        )
        for row in records
    )


def test_injected_repeats_and_edge_cases_match_reference(spark):
    below_window, exact_window, long_passage, split_passage = (
        generate_text(seed, size) for seed, size in enumerate((34, 35, 75, 50))
    )
    texts = [
        f"u{n} {passage} v{n}"
        for n, passage in enumerate(
            [below_window, exact_window] * 2 + [long_passage] * 30
        )
    ]
    texts += [
        split_passage,
        " ".join(split_passage.split()[:34]),
        " ".join(split_passage.split()[16:]),
        exact_window.replace(" ", "\r\n"),
    ]
    texts += [
        exact_window.upper(),
        "w " * 35,
        "x " * 36,
        f"{generate_text(7, 40)} mid {generate_text(7, 40)}",
        f"{generate_text(8, 50_000)} {exact_window}",
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, f"nameless {long_passage}"),
        (0, "same id"),
        *[(99, generate_text(9, 40))] * 5,
    ]
    actual = collect_dicts(
        remove_repeated_passages(with_conflicting_columns(make_documents(spark, rows)))
    )
    assert summary(actual) == to_multiset(reference_substring_dedup(rows, 35)) and all(
        map(has_own_columns, actual)
    )
    deduped_texts = {row["doc_id"]: row["text"] for row in actual}
    assert (
        deduped_texts[1] == "u1 v1"
        and [deduped_texts[len(texts) + n] for n in range(len(EDGE_CASE_TEXTS))]
        == EDGE_CASE_TEXTS
    )


def test_random_overlapping_repeats_match_reference_with_small_blocks(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 40))))
        for doc_id in range(150)
    ]
    deduped_df = remove_repeated_passages(
        make_documents(spark, rows), window=7, block_bytes=200
    )
    assert summary(collect_dicts(deduped_df)) == to_multiset(
        reference_substring_dedup(rows, 7)
    )


@pytest.mark.parametrize("texts", [[], [None], ["nothing repeats"]])
def test_tables_without_repeats(spark, texts):
    actual = collect_dicts(remove_repeated_passages(make_documents(spark, texts)))
    assert [
        (row["text"], row["n_removed"], row["removed_spans"]) for row in actual
    ] == [(text, 0, []) for text in texts]
