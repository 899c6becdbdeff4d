"""Byte-level BPE pre-tokenisation, vectorised over all bytes instead of applying the regex match by match."""

from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from routecast.llm.words import (
    to_binary_array,
    flatten_bytes,
    iter_chunk_slices,
    concat_ranges,
)

# The pattern that ``split_words`` implements: contractions, letters, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_SIGN, _LETTER, _NUMBER, _WHITE = range(4)

# Unicode has no letters, numbers or whitespace beyond its first four planes.
_CODE_POINTS = 0x40000


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to the pattern's character class.

    The classes depend on the Unicode version; the ``tokenizers`` regex engine uses the same version as tiktoken.
    """
    characters = (
        "".join(map(chr, range(_CODE_POINTS))).encode(errors="replace").decode()
    )
    char_classes = np.full(_CODE_POINTS, _SIGN, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_WHITE, r"\s+"),
    ):
        for _, (start, end) in Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(characters):
            char_classes[start:end] = char_class
    return char_classes


def split_words(
    texts: pa.Array, char_classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all ``SPLIT_PATTERN`` matches, which cover every input byte, and each text's offsets into the matches."""
    data, offsets = flatten_bytes(texts)
    starts = [
        offsets[chunk.start]
        + _find_word_starts(*flatten_bytes(texts[chunk]), char_classes)
        for chunk in iter_chunk_slices(texts)
    ]
    word_offsets = np.concatenate([*starts, offsets[-1:]])
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _find_word_starts(
    data: np.ndarray, offsets: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    is_text_start = np.zeros(len(data) + 4, bool)
    is_text_start[offsets] = True
    padded = np.append(data, np.zeros(4, np.uint8))
    byte_classes, is_continuation = _classify_bytes(padded, is_text_start, char_classes)
    is_word_start = is_text_start | np.append(
        True, byte_classes[1:] != byte_classes[:-1]
    )

    # Split the last whitespace character before a word from its run. A plain space becomes that word's prefix.
    last_space = np.flatnonzero(
        (byte_classes[:-1] == _WHITE)
        & (byte_classes[1:] != _WHITE)
        & ~is_text_start[1:]
    )
    is_word_start[last_space + 1] = padded[last_space] != ord(" ")
    is_word_start[
        last_space
        - is_continuation[last_space]
        - (is_continuation[last_space] & is_continuation[last_space - 1])
    ] = True

    apostrophes = np.flatnonzero((padded == ord("'")) & is_word_start)
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for byte_index, byte in enumerate(contraction[1:], start=1):
            matches = matches[
                (padded[matches + byte_index] == byte)
                & ~is_text_start[matches + byte_index]
            ]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )
    return np.flatnonzero(is_word_start[: len(data)])


def _classify_bytes(
    data: np.ndarray, is_text_start: np.ndarray, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's character class and a mask of continuation bytes. Invalid UTF-8 is classed as ``_SIGN``."""
    byte_classes = np.append(char_classes[:0x80], np.full(0x80, _SIGN, np.uint8))[data]
    is_continuation = (data & 0xC0 == 0x80) & ~is_text_start

    lead_offsets = np.flatnonzero(data >= 0xC0)
    lengths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    code_points = data[lead_offsets] & (0x7F >> lengths)
    is_complete = np.ones(len(lead_offsets), bool)
    for byte_index in (1, 2, 3):
        code_points = np.where(
            byte_index < lengths,
            code_points << 6 | data[lead_offsets + byte_index] & 0x3F,
            code_points,
        )
        is_complete &= (byte_index >= lengths) | is_continuation[
            lead_offsets + byte_index
        ]
    lead_offsets = lead_offsets[is_complete]
    lengths = lengths[is_complete]
    code_points = code_points[is_complete]
    byte_classes[concat_ranges(lead_offsets, lengths)] = np.repeat(
        char_classes.take(code_points, mode="clip"), lengths
    )
    return byte_classes, is_continuation
