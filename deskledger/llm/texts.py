"""Vectorised byte, code point, word and window operations on text batches, avoiding per-element Python objects."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskledger.llm.arrays import (
    combine_hashes,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    row_sums,
    find_runs,
)

SLICE_BYTES = 1 << 19
_ROW_OVERHEAD = 512
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows of the given sizes into balanced slices of about `target_size` to bound memory use per slice."""
    offsets = sizes_to_offsets(sizes + _ROW_OVERHEAD)
    slice_ids = (
        offsets[:-1] * max(1, round(offsets[-1] / target_size)) // max(offsets[-1], 1)
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def byte_sizes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    _, offsets, data = (
        binary := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_text_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array of strings, or another `data_type` with 32-bit offsets. Inverse of `flatten_text_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type or pa.string(), len(offsets) - 1, buffers)


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into code points."""
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)


def map_characters(
    codes: np.ndarray, function: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply a Python function to code points, calling it once for each distinct character."""
    distinct_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.zeros(distinct_codes.max(initial=0) + 1, dtype)
    lookup[distinct_codes] = [function(chr(code)) for code in distinct_codes.tolist()]
    return lookup.take(codes)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte chunks."""
    chunks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return combine_hashes(
            mix64(chunks[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")),
            remaining,
        )

    sizes = ends - starts
    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    hashes[long_spans] += row_sums(
        hash_chunks(starts[span_idx] + chunk_offsets, sizes[span_idx] - chunk_offsets),
        sizes_to_offsets(n_extra_chunks),
    )
    return hashes


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` hashes by repeatedly combining pairs of shorter windows."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_length += step
    return hashes


class Words:
    """A batch of texts split into words on ASCII whitespace. Word indices are global across the batch."""

    def __init__(self, texts: pa.Array):
        newline_terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.byte_offsets = flatten_text_bytes(newline_terminated)
        self.starts, self.ends = find_runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of each window of `length` words that fits within one text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), parent_indices(counts)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall within any of the given word index ranges."""
        size = len(self.starts) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )
