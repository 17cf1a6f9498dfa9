"""Probability Jaccard similarity of weighted word shingles: exact values, upper bounds and signatures.

The measure is defined in Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability
Distributions" (2018). It equals the standard Jaccard index when no shingle repeats. Signatures follow Ertl,
"ProbMinHash" (2020): the probability that two signatures collide in a register is exactly this similarity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from deskledger.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    combine_hashes,
    is_duplicated,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    row_sums,
)
from deskledger.llm.texts import Words, hash_windows

_MAX_CELLS_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class Shingles:
    """The distinct shingle hashes of each text in a batch, in ascending order and weighted by occurrence count."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> Shingles:
        """Build word shingles. A text shorter than `shingle_words`, even if empty, yields one shingle of all its words."""
        words = Words(texts)
        padded_sizes = np.maximum(words.counts, shingle_words)
        word_offsets = sizes_to_offsets(padded_sizes)
        padded = np.full(word_offsets[-1], GOLDEN_RATIO_64)
        padded[concat_ranges(word_offsets[:-1], words.counts)] = words.hashes()
        shingle_counts = padded_sizes - shingle_words + 1
        hashes = hash_windows(padded, shingle_words)[
            concat_ranges(word_offsets[:-1], shingle_counts)
        ]
        offsets = sizes_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_run_start = run_start_mask(hashes)
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts],
            np.diff(run_starts, append=len(hashes)),
            run_starts.searchsorted(offsets),
        )

    @classmethod
    def joined(cls, batches: Sequence[Shingles]) -> Shingles:
        columns = zip(
            *(
                (batch.hashes, batch.weights, np.diff(batch.offsets))
                for batch in batches
            )
        )
        hashes, weights, sizes = map(np.concatenate, columns)
        return cls(hashes, weights, sizes_to_offsets(sizes))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def shares(self) -> np.ndarray:
        """Return shingle weights normalized to sum to 1 within each text."""
        return self.weights / np.repeat(
            row_sums(self.weights, self.offsets), np.diff(self.offsets)
        )

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return 128-bit fingerprints, identical for texts with the same weighted shingles."""
        weighted_hashes = combine_hashes(self.hashes, self.weights)
        return row_sums(weighted_hashes, self.offsets), row_sums(
            mix64(weighted_hashes), self.offsets
        )

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute ProbMinHash signatures: for each text and register, 32 hash bits of the earliest-arriving shingle.

        Each shingle is a Poisson process seeded only by its hash, with its weight as the rate. Each arrival is
        assigned to a random register. A shingle stops once its arrival time exceeds the maximum in its text's
        registers, so in a long text most stop after one or two arrivals. The rest draw more samples on each pass.
        """
        # Each register packs a float32 arrival time into the high 32 bits and a shingle hash into the low 32 bits.
        empty_register = np.uint64(np.float32(np.inf).view(np.uint32)) << 32
        registers = np.full((len(self), n_registers), empty_register)
        hashes = self.hashes
        rates = self.weights.astype(np.float32)
        text_indices = parent_indices(np.diff(self.offsets))
        previous_elapsed = np.zeros(len(hashes), np.float32)
        n_drawn = 0
        while len(hashes):
            draw_indices = np.arange(n_drawn, n_drawn + 1 + n_drawn // 2)
            random_bits = combine_hashes(hashes[:, None], draw_indices + 1)
            interarrival_times = -np.log(((random_bits >> 24) + 0.5) / 2**40).astype(
                np.float32
            )
            elapsed = previous_elapsed[:, None] + interarrival_times.cumsum(axis=1)
            arrivals = (elapsed / rates[:, None]).view(np.uint32).astype(
                np.uint64
            ) << 32 | hashes[:, None] >> 32
            register_indices = text_indices[:, None] * n_registers + (
                (random_bits & 0xFFFFFF) * n_registers >> 24
            ).astype(np.int64)
            np.minimum.at(
                registers.reshape(-1),
                register_indices.reshape(-1),
                arrivals.reshape(-1),
            )
            active = np.flatnonzero(
                arrivals[:, -1] < registers.max(axis=1)[text_indices]
            )
            hashes = hashes[active]
            rates = rates[active]
            text_indices = text_indices[active]
            previous_elapsed = elapsed[active, -1]
            n_drawn += len(draw_indices)
        return registers & 0xFFFFFFFF

    def similarity(self, left_row: int, right_row: int) -> float:
        """Return the exact similarity of two texts: the sum over shared i of 1 / sum over j of max(p_j / p_i, q_j / q_i).

        With the shared shingles sorted by p / q, the inner sum splits into a prefix sum of q and a suffix sum of p.
        """
        left, right = (
            slice(*self.offsets[row : row + 2]) for row in (left_row, right_row)
        )
        _, left_indices, right_indices = np.intersect1d(
            self.hashes[left],
            self.hashes[right],
            assume_unique=True,
            return_indices=True,
        )
        p = self.weights[left][left_indices]
        q = self.weights[right][right_indices]
        order = np.argsort(p / q)
        p, q = p[order], q[order]
        p_suffix_sums = self.weights[left].sum() - sizes_to_offsets(p)[:-1]
        q_prefix_sums = self.weights[right].sum() - q.sum() + sizes_to_offsets(q)[:-1]
        return float(np.sum(1 / (p_suffix_sums / p + q_prefix_sums / q)))

    def similarity_bounds(self, rows: np.ndarray) -> np.ndarray:
        """Return upper bounds on the similarity of the texts at `rows` to all texts, exact when no shingle repeats.

        If shared shingles make up fractions a and b of two texts' weights, the similarity is at most ab / (a + b - ab).
        Both fractions are computed as matrix products over bounded-size chunks of shingles.
        """
        text_indices = parent_indices(np.diff(self.offsets))
        normalized_weights = self.shares()
        shared = np.flatnonzero(is_duplicated(self.hashes))
        shared = shared[np.argsort(self.hashes[shared])]
        column_indices = np.cumsum(run_start_mask(self.hashes[shared])) - 1
        n_columns = column_indices.max(initial=-1) + 1
        chunk_size = _MAX_CELLS_PER_CHUNK // len(self)
        a, b = np.zeros((2, len(rows), len(self)), np.float32)
        for start in range(0, n_columns, chunk_size):
            chunk = slice(*column_indices.searchsorted([start, start + chunk_size]))
            weight_matrix = np.zeros(
                (len(self), min(chunk_size, n_columns - start)), np.float32
            )
            weight_matrix[
                text_indices[shared[chunk]], column_indices[chunk] - start
            ] = normalized_weights[shared[chunk]]
            indicator_matrix = np.sign(weight_matrix)
            a += weight_matrix[rows] @ indicator_matrix.T
            b += indicator_matrix[rows] @ weight_matrix.T
        return a * b / np.maximum(a + b - a * b, np.float32(1e-12))
