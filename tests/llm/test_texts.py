"""Test the array-based text utilities against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deskledger.llm.arrays import sizes_to_offsets, row_sums
from deskledger.llm.texts import Words, hash_windows, slice_by_size
from tests.llm.corpus import words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\x00é \n\t\x1f", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 7))
def test_window_hashes_are_equal_iff_words_are_equal(texts, length):
    words = Words(pa.array([None, *texts], pa.string())[1:])
    ngrams = [
        tuple(doc_words[start : start + length])
        for doc_words in map(words_of, texts)
        for start in range(len(doc_words) - length + 1)
    ]
    hashes = hash_windows(words.hashes(), length)[words.windows(length)[0]].tolist()
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    texts = [
        "x" * 50,
        *("x" * pos + "y" + "x" * (49 - pos) for pos in range(50)),
        "x" * 50 + "\x00",
    ]
    assert len(set(Words(pa.array(texts)).hashes().tolist())) == len(texts)


def test_empty_rows_sum_to_zero():
    assert row_sums(
        np.array([1, 2, 3]), sizes_to_offsets(np.array([0, 2, 0, 1, 0]))
    ).tolist() == [0, 3, 0, 3, 0]


def test_slices_cover_all_rows_and_split_after_oversized_row():
    slices = list(slice_by_size(np.array([10, 10, 10**7, 10, 10]), 4096))
    assert slices == [slice(0, 3), slice(3, 5)]
