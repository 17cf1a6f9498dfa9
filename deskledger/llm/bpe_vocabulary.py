"""A byte-level BPE vocabulary loaded from a `tokenizer.json` file, and its pre-tokenizer."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import pre_tokenizers

from deskledger.llm.arrays import run_start_mask, sizes_to_offsets
from deskledger.llm.texts import (
    code_points,
    map_characters,
    build_text_array,
    flatten_text_bytes,
)

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"

# Contraction suffixes that byte-level tokenizers keep attached to the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. `tokens` maps each id to its bytes; `merges` maps each rank to (left, right, merged) ids."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> Vocabulary:
        """Load a tokenizer file, by default `$TOKENIZER_DIR/byte_bpe_50k.json`. Only the driver needs the file."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE))
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        ids = config["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        ).reshape(-1, 3)
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        tokens = {
            token_id: token.translate(byte_decoder).encode("latin-1", "replace")
            for token, token_id in ids.items()
        }
        tokens |= {token_id: token.encode() for token, token_id in special_ids.items()}
        creation_ranks = np.full(max(tokens) + 1, -1)
        np.maximum.at(creation_ranks, merges[:, 2], np.arange(len(merges)))
        if (creation_ranks[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
            raise ValueError(
                f"{file} uses a token in a merge before the merge that makes it"
            )
        token_bytes = pa.array(
            [tokens.get(token_id, b"") for token_id in range(len(creation_ranks))],
            pa.binary(),
        )
        return cls(
            token_bytes,
            np.array([ids[char] for char in byte_chars], np.int32),
            merges,
            special_ids,
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        model.get("ignore_merges"),
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported_options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    core_settings = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    return core_settings == ("BPE", "ByteLevel", True) and not any(unsupported_options)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in the file: itself if visible, otherwise the next unused code point from 256."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


class PreTokenizer:
    """Splits texts into pieces (pre-tokens). BPE merges never cross a piece boundary.

    A piece is a special token, a contraction, or a run of letters, digits, other symbols or whitespace. If text
    follows a whitespace run, the run's last character is split off and, if it is a plain space, prefixed to that text.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._special = "|".join(
            map(re.escape, sorted(vocabulary.special_ids, key=len, reverse=True))
        )
        self._library_splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._kinds: dict[str, int] = {}

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pieces as a binary array, along with the number of pieces in each text."""
        data = flatten_text_bytes(texts)[0]
        char_codes = code_points(data)
        offsets = sizes_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
        special_spans = self._find_specials(texts, offsets)
        is_boundary = np.zeros(len(char_codes) + 3, bool)
        is_boundary[
            [
                *offsets.tolist(),
                *(position for span in special_spans for position in span),
            ]
        ] = True
        is_start = _piece_start_mask(
            char_codes, map_characters(char_codes, self._kind, np.uint8), is_boundary
        )
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        starts = np.flatnonzero(is_start)
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)[starts]
        return build_text_array(
            data, np.append(byte_offsets, len(data)), pa.binary()
        ), np.diff(starts.searchsorted(offsets))

    def _find_specials(
        self, texts: pa.Array, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        rows = (
            pc.indices_nonzero(
                pc.match_substring_regex(texts, self._special)
            ).to_pylist()
            if self._special
            else []
        )
        matches = (
            (row, match)
            for row in rows
            for match in re.finditer(self._special, texts[row].as_py())
        )
        return [
            (offsets[row] + match.start(), offsets[row] + match.end())
            for row, match in matches
        ]

    def _kind(self, char: str) -> int:
        """Classify a character by probing the tokenizers library, whose Unicode tables may differ from Python's."""
        if char not in self._kinds:
            class_matches = [
                len(self._library_splitter.pre_tokenize_str(sample + char)) == 1
                for sample in "a1!"
            ]
            self._kinds[char] = [*class_matches, True].index(True)
        return self._kinds[char]


def _piece_start_mask(
    char_codes: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask marking the first character of each piece. Pieces never cross a position set in `is_boundary`."""
    is_start = is_boundary.copy()
    is_start[: len(char_codes)] |= run_start_mask(char_classes)

    is_space = char_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1 : len(char_codes)]
    is_start[: len(is_last_space)] |= is_last_space
    is_start[1 : len(char_codes)] &= ~(is_last_space & (char_codes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((char_codes == ord("'")) & is_start[: len(char_codes)])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[char_codes[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start[: len(char_codes)]
