"""Check whether two strings are within a bounded edit distance, using native Spark expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bit_count,
    bitwise_not,
    call_function,
    expr,
    get,
    getbit,
    lit,
    log2,
    octet_length,
    pmod,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from deskledger.llm.documents import let

MAX_EDITS = 30

_SKETCH_WORDS = 4


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance between two strings, in code points, is at most `max_edits`.

    The common prefix and suffix don't affect the distance, so they are stripped first.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(
            f"The band must fit a 64-bit word, so max_edits is 0 to {MAX_EDITS}"
        )
    stripped = let(
        let(array(left, right), _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )
    characters = transform(stripped, lambda text: array_remove(split(text, ""), ""))
    distance = let(
        characters, lambda pair: _banded_distance(pair[0], pair[1], max_edits)
    )
    return when(F.abs(F.length(left) - F.length(right)) > max_edits, False).otherwise(
        distance <= max_edits
    )


def common_start(pair: Column) -> Column:
    """Find the common prefix length of two strings by binary search. Equal strings return at least their length."""

    def extend_prefix(length: Column, exponent: Column) -> Column:
        candidate = length + call_function("shiftleft", lit(1), exponent)
        return when(
            F.left(pair[0], candidate) == F.left(pair[1], candidate), candidate
        ).otherwise(length)

    return aggregate(
        sequence(log2(octet_length(pair[0]) + 1).cast("int"), lit(0)),
        lit(0),
        extend_prefix,
    )


def trigram_sketch(text: Column) -> Column:
    """Build a fixed-size sketch of 64-bit words in which each trigram of the text flips one bit."""

    def hash_trigrams(chars: Column) -> Column:
        return transform(
            chars, lambda char, i: F.hash(char, get(chars, i + 1), get(chars, i + 2))
        )

    def flip_bit(bits: Column, trigram_hash: Column) -> Column:
        return bits.bitwiseXOR(
            call_function("shiftleft", expr("1L"), trigram_hash.bitwiseAND(63))
        )

    def build_word(hashes: Column, word_index: int) -> Column:
        word_hashes = F.filter(
            hashes, lambda h: pmod(shiftright(h, 6), lit(_SKETCH_WORDS)) == word_index
        )
        return aggregate(word_hashes, expr("0L"), flip_bit)

    return let(
        let(split(text, ""), hash_trigrams),
        lambda hashes: array(*(build_word(hashes, i) for i in range(_SKETCH_WORDS))),
    )


def passes_sketch_filter(left: Column, right: Column, max_edits: int) -> Column:
    """Return false only if two sketches prove that their texts are more than `max_edits` apart.

    An edit replaces at most three trigrams, so it flips at most six bits. A null sketch always passes.
    """
    hamming_distance = sum(
        bit_count(left[i].bitwiseXOR(right[i])) for i in range(_SKETCH_WORDS)
    )
    return zeroifnull(hamming_distance) <= 6 * max_edits


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix from two strings and reverse them."""
    return let(
        common_start(pair),
        lambda length: transform(pair, lambda text: reverse(substr(text, length + 1))),
    )


def _banded_distance(row_chars: Column, column_chars: Column, max_edits: int) -> Column:
    """Return the edit distance of two arrays, capped at `max_edits + 1`. Sizes must differ by at most `max_edits`.

    Implements Myers' bit-vector algorithm with the diagonal band from Hyyrö, "A Bit-Vector Algorithm for Computing
    Levenshtein and Damerau Edit Distances" (2003). In column j, bit k represents row j - max_edits + k. `up` and
    `down` mark the rows with a vertical delta of +1 and -1 from the row above. The distance is tracked along the
    diagonal that ends in the last cell. It never decreases there, so steps become no-ops once it exceeds `max_edits`.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    above_first_row = (1 << max_edits) - 1
    last_diagonal = size(row_chars) - size(column_chars) + max_edits

    def make_state(
        column: Column, up: Column, down: Column, distance: Column
    ) -> Column:
        vectors = up.cast("long").alias("up"), down.cast("long").alias("down")
        return struct(column.alias("column"), *vectors, distance.alias("distance"))

    def process_column(state: Column, char: Column) -> Column:
        up, down = state["up"], state["down"]

        def find_unchanged_diagonals(match_mask: Column) -> Column:
            return _bitwise_or_all(
                (match_mask.bitwiseAND(up) + up).bitwiseXOR(up), match_mask, down
            ).bitwiseAND(band_mask)

        def advance_state(unchanged: Column) -> Column:
            horizontal_up = _bitwise_or_all(
                down, bitwise_not(_bitwise_or_all(unchanged, up))
            )
            shifted = shiftright(unchanged, 1)
            next_up = _bitwise_or_all(
                unchanged.bitwiseAND(up),
                bitwise_not(_bitwise_or_all(shifted, horizontal_up)),
            ).bitwiseAND(band_mask)
            distance = state["distance"] + 1 - getbit(unchanged, last_diagonal)
            return make_state(
                state["column"] + 1,
                next_up,
                shifted.bitwiseAND(horizontal_up),
                distance,
            )

        band_chars = (
            get(row_chars, state["column"] + (bit - max_edits))
            for bit in range(2 * max_edits + 1)
        )
        match_mask = _bitwise_or_all(
            *(
                when(row_char == char, 1 << bit).otherwise(0)
                for bit, row_char in enumerate(band_chars)
            )
        )
        return when(state["distance"] > max_edits, state).otherwise(
            let(let(match_mask, find_unchanged_diagonals), advance_state)
        )

    initial = make_state(
        lit(0),
        lit(band_mask ^ above_first_row),
        lit(above_first_row),
        F.abs(last_diagonal - max_edits),
    )
    return aggregate(column_chars, initial, process_column)["distance"]


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
