"""Test BPE encoding and decoding against the Hugging Face `tokenizers` library."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from deskledger.llm import bpe
from deskledger.llm.bpe_vocabulary import DEFAULT_VOCABULARY_FILE, Vocabulary
from tests.helpers import to_multiset, make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    has_own_columns,
    collect_dicts,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" " * 4,
    *"'" * 3,
    *"stmdSa1٣²!.=\n\t\r\x0b\x1c\x85\xa0\u2003\u200b\ufeffé\u0301中😀\x00",
    *("re", "ve", "ll", "the", "aaaa", "<|endoftext|>", "<|", "endoftext|>"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE))
    )


@pytest.mark.parametrize("block_bytes", [8 << 20, 50_000])
def test_encode_matches_reference_and_round_trips(
    spark, vocabulary, library, block_bytes
):
    rng = random.Random(block_bytes)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(4000)
    ]
    texts += [
        " a".join(map(chr, rng.sample(range(0xE000, 0x32500), 50))) for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 5001,
        "=" * 777,
        " " * 99,
        "ab" * 3000,
        generate_text(0, 50_000, "cc"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*texts, (0, texts[0]), (None, "no id")])
    )
    rows = collect_dicts(
        bpe.decode(bpe.encode(docs_df, vocabulary, block_bytes), vocabulary)
    )
    assert len(rows) == len(texts) + 2 and all(map(has_own_columns, rows))
    for row in rows:
        expected_ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["token_ids"], row["n_tokens"], row["decoded"]) == (
            expected_ids,
            len(expected_ids),
            row["text"] or "",
        )
    counts_df = bpe.count_tokens(docs_df, vocabulary).select("doc_id", "n_tokens")
    assert to_multiset(counts_df) == to_multiset(
        [(row["doc_id"], row["n_tokens"]) for row in rows]
    )


def test_decode_matches_reference_for_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(0)
    sequences = [rng.choices(range(90, 260), k=6) for _ in range(500)] + [
        [],
        [50256, 60000, 13],
    ]
    tokens_df = make_df(
        spark,
        "token_ids array<int>",
        [(ids,) for ids in [*sequences, None, [None, -3, 13]]],
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences] + [
        "",
        ".",
    ]
    assert [
        text for _, text in collect_tuples(bpe.decode(tokens_df, vocabulary))
    ] == expected


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_missing_text(spark, vocabulary, texts):
    rows = collect_dicts(
        bpe.decode(bpe.encode(make_documents(spark, texts), vocabulary), vocabulary)
    )
    assert [(row["token_ids"], row["decoded"]) for row in rows] == [([], "")] * len(
        texts
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
