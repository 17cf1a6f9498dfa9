"""Byte-level BPE encoding, using a pair occurrence index, and decoding.

A standard encoder repeatedly scans each word for its lowest-ranked pair. This one processes all pieces (pre-tokens)
in a block of a partition at once. An inverted index maps the rank of each mergeable pair to the positions where it
occurs. Indexed ranks are applied in ascending order, each to all its positions in one vectorized step, and the pairs
that a merge creates are added to the index. A merge only creates pairs of higher rank, so every piece is merged in
the standard order and the token ids match those of the tokenizers library.
"""

from __future__ import annotations

import heapq
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from deskledger.llm.arrays import (
    run_start_mask,
    list_array,
    list_sizes,
    sizes_to_offsets,
    row_sums,
)
from deskledger.llm.bpe_vocabulary import PreTokenizer, Vocabulary
from deskledger.llm.documents import make_text_udf, with_struct_fields
from deskledger.llm.texts import (
    byte_sizes,
    slice_by_size,
    build_text_array,
    flatten_text_bytes,
)

_SENTINEL = -1


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = 4 << 20
) -> DataFrame:
    """Tokenize the full text and add `token_ids` and `n_tokens` columns. No special tokens are added.

    Special tokens already in the text are mapped to their ids. Null or empty text produces no ids. Rows are encoded
    independently, without a shuffle. Each pair index covers about `block_bytes` of text.
    """
    encode_udf = make_text_udf(
        partial(_encode_batch, vocabulary),
        "token_ids array<int>, n_tokens long",
        block_bytes,
    )
    return with_struct_fields(docs, encode_udf(make_valid_utf8("text")))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = 4 << 20
) -> DataFrame:
    """Add the same `n_tokens` column as `encode`, without the cost of building `token_ids`."""
    count_udf = make_text_udf(
        partial(_count_batch_tokens, vocabulary), "n_tokens long", block_bytes
    )
    return with_struct_fields(docs, count_udf(make_valid_utf8("text")))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid UTF-8 bytes, such as those
    at the end of a truncated sequence, are replaced with U+FFFD.
    """

    def decode_in_slices(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _decode_batch(vocabulary.tokens, ids[row_slice])
                for row_slice in slice_by_size(list_sizes(ids))
            ]
        )

    return df.withColumn("decoded", arrow_udf(decode_in_slices, "string")("token_ids"))


class PairIndex:
    """Stores each piece's symbols as a doubly linked list and maps each active merge rank to its pair's positions.

    Positions invalidated by an adjacent merge stay in the index and are filtered out when their rank is processed.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: np.ndarray):
        self._merges = merges
        self._rank_of = dict(
            zip((merges[:, 0] << 32 | merges[:, 1]).tolist(), range(len(merges)))
        )
        # Append a sentinel node that acts as the neighbour at both ends of every piece.
        self.symbols = np.append(symbols, np.int32(_SENTINEL))
        self._next = np.arange(1, len(symbols) + 2, dtype=np.int32)
        self._previous = self._next - 2
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = _SENTINEL
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._record(np.flatnonzero(self._next[:-1] != _SENTINEL).astype(np.int32))

    def merge_all(self) -> None:
        while self._active:
            rank = heapq.heappop(self._active)
            left_id, right_id, merged_id = self._merges[rank].tolist()
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[
                (self.symbols[positions] == left_id)
                & (self.symbols[self._next[positions]] == right_id)
            ]
            if left_id == right_id:
                positions = self._every_other(np.sort(positions))
            if len(positions):
                self._merge(positions, merged_id)

    def _every_other(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs, from left to right, in each run of a repeated symbol."""
        indices = np.arange(len(positions))
        overlaps_previous = np.roll(self._next[positions], 1) == positions
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]

    def _merge(self, positions: np.ndarray, merged_id: int) -> None:
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        self.symbols[positions], self.symbols[right_positions] = merged_id, _SENTINEL
        # Skip predecessors removed by an adjacent merge: that merge is the new predecessor and is in `positions`.
        predecessors = self._previous[positions]
        predecessors = predecessors[self.symbols[predecessors] != _SENTINEL]
        self._next[positions], self._previous[successors] = successors, positions
        self._record(np.concatenate([predecessors, positions[successors != _SENTINEL]]))

    def _record(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at `positions` by rank."""
        keys = (
            self.symbols[positions].astype(np.int64) << 32
            | self.symbols[self._next[positions]]
        )
        order = np.argsort(keys)
        keys, positions = keys[order], positions[order]
        starts = np.flatnonzero(run_start_mask(keys))
        for key, start, end in zip(
            keys[starts].tolist(),
            starts.tolist(),
            [*starts[1:].tolist(), len(positions)],
        ):
            rank = self._rank_of.get(key)
            if rank is not None:
                if rank not in self._positions:
                    heapq.heappush(self._active, rank)
                self._positions.setdefault(rank, []).append(positions[start:end])


def _encode_pieces(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Return the token ids of each distinct piece, each piece's dictionary index, and each text's piece offsets."""
    pre_tokenizer = PreTokenizer(vocabulary)
    pieces, counts = zip(
        *(
            pre_tokenizer.split(texts[row_slice])
            for row_slice in slice_by_size(byte_sizes(texts))
        )
    )
    dict_encoded = pc.dictionary_encode(pa.concat_arrays(pieces))
    data, offsets = flatten_text_bytes(dict_encoded.dictionary)
    index = PairIndex(vocabulary.byte_ids[data], offsets, vocabulary.merges)
    index.merge_all()
    symbols = index.symbols[:-1]
    for special_token, special_id in vocabulary.special_ids.items():
        if (
            piece_index := dict_encoded.dictionary.index(special_token.encode()).as_py()
        ) >= 0:
            symbols[offsets[piece_index] : offsets[piece_index + 1]] = _SENTINEL
            symbols[offsets[piece_index]] = special_id
    is_token = symbols != _SENTINEL
    ids = list_array(
        sizes_to_offsets(row_sums(is_token, offsets, np.int32)), symbols[is_token]
    )
    return (
        ids,
        dict_encoded.indices.to_numpy(),
        sizes_to_offsets(np.concatenate(counts)),
    )


def _count_batch_tokens(
    vocabulary: Vocabulary, texts: pa.Array
) -> dict[str, np.ndarray]:
    ids, piece_indices, offsets = _encode_pieces(vocabulary, texts)
    return {"n_tokens": row_sums(list_sizes(ids)[piece_indices], offsets)}


def _encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> dict[str, object]:
    ids, piece_indices, offsets = _encode_pieces(vocabulary, texts)
    ordered_ids = ids.take(piece_indices)
    token_offsets = ordered_ids.offsets.to_numpy()[offsets].astype(np.int64)
    return {
        "token_ids": list_array(token_offsets, ordered_ids.values),
        "n_tokens": np.diff(token_offsets),
    }


def _decode_batch(tokens: pa.Array, ids: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(_SENTINEL).to_numpy()
    data, offsets = flatten_text_bytes(
        tokens.take(pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens))))
    )
    raw_texts = build_text_array(
        data, offsets[sizes_to_offsets(list_sizes(ids))], pa.binary()
    )
    try:
        return raw_texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts.to_pylist()],
            pa.string(),
        )
