"""Statistical tests of whether strings are uniformly random in their inferred encoding."""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np

from deskledger.llm.arrays import sizes_to_offsets, parent_indices, row_sums

# Alphabets used for secret keys, smallest first. A token's encoding is the first that contains all its characters.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
NO_ENCODING = -1

# Letters that are more frequent in Latin-script words and identifiers than in random keys.
COMMON_LETTERS = "acdegilmnoprstu"


def infer_encodings(tokens: Sequence[str]) -> np.ndarray:
    """Return each token's index in `ENCODINGS`, or `NO_ENCODING` if none matches."""
    alphabets = list(enumerate(map(frozenset, ENCODINGS.values())))
    indices = (
        next(
            (i for i, alphabet in alphabets if alphabet.issuperset(token)), NO_ENCODING
        )
        for token in tokens
    )
    return np.fromiter(indices, np.int64, len(tokens))


def randomness_p_values(tokens: Sequence[str], encodings: np.ndarray) -> np.ndarray:
    """Return each token's p-value against random strings of the same length and encoding, or 0 if it has no encoding.

    The individual p-values are combined with Simes' method, which remains valid although the tests are correlated.
    """
    combined = np.zeros(len(tokens))
    for encoding, alphabet in enumerate(ENCODINGS.values()):
        indices = np.flatnonzero(encodings == encoding)
        if len(indices):
            sorted_p = np.sort(
                np.column_stack(
                    list(
                        run_randomness_tests(
                            [tokens[i] for i in indices], alphabet
                        ).values()
                    )
                )
            )
            combined[indices] = (
                sorted_p * sorted_p.shape[1] / np.arange(1, sorted_p.shape[1] + 1)
            ).min(axis=1)
    return combined


def run_randomness_tests(tokens: Sequence[str], alphabet: str) -> dict[str, np.ndarray]:
    """Return p-values by test name. Tokens must have at least three characters, all from `alphabet`."""
    symbol_lookup = np.zeros(128, np.int64)
    symbol_lookup[list(alphabet.encode())] = range(len(alphabet))
    symbols = symbol_lookup[np.frombuffer("".join(tokens).encode(), np.uint8)]
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return {
        "symbol_uniformity": _symbol_uniformity_test(symbols, sizes, len(alphabet)),
        "class_uniformity": _class_uniformity_test(
            symbols, sizes, _symbol_classes(alphabet, COMMON_LETTERS)
        ),
        "runs": _runs_test(symbols, sizes, _symbol_classes(alphabet)),
        "serial_correlation": _serial_correlation_test(symbols, sizes),
    }


def _symbol_classes(alphabet: str, separate_letters: str = "") -> np.ndarray:
    """Return each symbol's class id: lowercase, uppercase or other, or low or high for a digits-only alphabet.

    The letters in `separate_letters` form their own class within each case.
    """
    if alphabet.isdigit():
        return np.arange(len(alphabet)) * 2 // len(alphabet)
    codes = [
        symbol.islower()
        + 2 * symbol.isupper()
        + 4 * (symbol.lower() in separate_letters)
        for symbol in alphabet
    ]
    return np.unique(codes, return_inverse=True)[1]


def _row_value_counts(
    values: np.ndarray, sizes: np.ndarray, n_values: int
) -> np.ndarray:
    return np.bincount(
        parent_indices(sizes) * n_values + values, minlength=len(sizes) * n_values
    ).reshape(-1, n_values)


def _symbol_uniformity_test(
    symbols: np.ndarray, sizes: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Run Pearson's chi-squared test over the whole alphabet.

    Tokens are often shorter than the alphabet, which makes the asymptotic distribution a poor fit. The statistic is
    instead compared with a chi-squared distribution matched to its exact mean, variance and skewness.
    """
    statistic = (_row_value_counts(symbols, sizes, n_symbols) ** 2).sum(
        axis=1
    ) * n_symbols / sizes - sizes
    variance = 2 * (n_symbols - 1) * (sizes - 1) / sizes
    skewness = 2 * variance * (n_symbols + 2 * sizes - 6) / sizes / variance**1.5
    dof = 8 / skewness**2
    return _chi_squared_tail(
        dof + (statistic - n_symbols + 1) * np.sqrt(2 * dof / variance), dof
    )


def _class_uniformity_test(
    symbols: np.ndarray, sizes: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Run a chi-squared test over symbol classes, which distinguishes even short words from keys."""
    class_probs = np.bincount(classes) / len(classes)
    expected = sizes[:, None] * class_probs
    statistic = (
        (_row_value_counts(classes[symbols], sizes, len(class_probs)) - expected) ** 2
        / expected
    ).sum(axis=1)
    return _chi_squared_tail(statistic, len(class_probs) - 1)


def _runs_test(
    symbols: np.ndarray, sizes: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Run a two-sided test on the number of runs of same-class symbols."""
    class_probs = np.bincount(classes) / len(classes)
    offsets = sizes_to_offsets(sizes)
    is_transition = classes[symbols] != np.roll(classes[symbols], 1)
    is_transition[offsets[:-1]] = False
    p_same_pair = (class_probs**2).sum()
    p_same_triple = (class_probs**3).sum()
    variance = (sizes - 1) * p_same_pair * (1 - p_same_pair) + 2 * (sizes - 2) * (
        p_same_triple - p_same_pair**2
    )
    deviation = row_sums(is_transition, offsets, np.int64) - (sizes - 1) * (
        1 - p_same_pair
    )
    return 2 * _normal_tail(np.abs(deviation) / np.sqrt(variance))


def _serial_correlation_test(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Run a two-sided test on the circular lag-1 autocorrelation of the symbol values."""
    offsets = sizes_to_offsets(sizes)
    centred = symbols - np.repeat(row_sums(symbols, offsets) / sizes, sizes)
    shifted = np.roll(centred, -1)
    shifted[offsets[1:] - 1] = centred[offsets[:-1]]
    sum_sq = row_sums(centred**2, offsets)
    correlation = np.divide(
        row_sums(centred * shifted, offsets),
        sum_sq,
        np.ones(len(sizes)),
        where=sum_sq > 0,
    )
    return 2 * _normal_tail(np.abs(correlation * (sizes - 1) + 1) / np.sqrt(sizes - 2))


def _chi_squared_tail(statistic: np.ndarray, dof: np.ndarray | int) -> np.ndarray:
    """Return the chi-squared upper-tail probability, using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return _normal_tail((np.cbrt(statistic / dof) - 1 + variance) / np.sqrt(variance))


def _normal_tail(z: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, (z / math.sqrt(2)).tolist()), float, len(z)) / 2
