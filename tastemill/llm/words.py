"""Vectorized text normalisation and 64-bit hashing of words and shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.ragged import Ragged, ranges

LETTERS = r"\pL\pM"
LETTERS_AND_DIGITS = r"\pL\pM\pN"
# Scripts that are written without spaces. Each of their characters counts as a word.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
FIRST_THREE_BYTE_LEAD = 0xE0

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_OTHER_SEPARATOR = rf"[^\x00-\x7F{LETTERS_AND_DIGITS}]"
_BLANK_ASCII_SEPARATORS = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
)
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def normalize(texts: pa.Array, word_chars: str = LETTERS_AND_DIGITS) -> pa.Array:
    """Lowercase texts, replace each run outside the ``word_chars`` classes with a space, and trim."""
    # The pattern skips single spaces, which avoids nearly all replacements.
    spaced = pc.replace_substring_regex(
        _lowercase_and_segment(texts), f"[^{word_chars}]{{2,}}|[^{word_chars} ]", " "
    )
    return pc.ascii_trim(spaced, " ")


def normalized_word_hashes(texts: pa.Array) -> Ragged:
    """Normalise texts, mostly with a byte lookup table, and return their ``word_hashes``."""
    texts = pc.replace_substring_regex(
        _lowercase_and_segment(texts), _OTHER_SEPARATOR, " "
    )
    text_bytes = Ragged.of_bytes(texts)
    normalized = np.frombuffer(
        text_bytes.values.tobytes().translate(_BLANK_ASCII_SEPARATORS), np.uint8
    )
    return _hash_words(Ragged(normalized, text_bytes.offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def word_hashes(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace and hash each word."""
    return _hash_words(Ragged.of_bytes(texts))


def shingle_hashes(words: Ragged, shingle_size: int) -> Ragged:
    """Hash each shingle of ``shingle_size`` words. A shorter, non-empty row produces one hash."""
    n_words = len(words.values)
    remaining = np.repeat(words.offsets[1:], words.sizes) - np.arange(n_words)
    padded = np.concatenate([words.values, np.zeros(shingle_size, np.uint64)])
    hashes = words.values
    for step in range(1, shingle_size):
        hashes = np.where(
            remaining > step,
            hashes * GOLDEN_RATIO_64 + padded[step : step + n_words],
            hashes,
        )
    is_start = remaining >= np.repeat(
        np.minimum(words.sizes, shingle_size), words.sizes
    )
    return Ragged(mix64(hashes), words.offsets).keep(is_start)


def sequence_hashes(words: Ragged) -> np.ndarray:
    """Compute one order-sensitive hash per row of words."""
    positions = ranges(1, words.sizes).values.view(np.uint64)
    return Ragged(
        mix64(words.values + positions * GOLDEN_RATIO_64), words.offsets
    ).sums()


def _lowercase_and_segment(texts: pa.Array) -> pa.Array:
    texts = pc.utf8_lower(texts)
    if Ragged.of_bytes(texts).values.max(initial=0) < FIRST_THREE_BYTE_LEAD:
        return texts
    return pc.replace_substring_regex(texts, f"({UNSPACED})", r" \1 ")


def _hash_words(text_bytes: Ragged) -> Ragged:
    starts, ends = _word_bounds(text_bytes)
    padded = np.concatenate([text_bytes.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(text_bytes.values), "<u8", padded, strides=1)

    n_blocks = (ends - starts + 7) >> 3
    blocks = ranges(0, n_blocks)
    positions = np.repeat(starts, n_blocks) + 8 * blocks.values
    remaining = np.repeat(ends, n_blocks) - positions
    content = uint64_view[positions] & _LOW_BYTES.take(remaining, mode="clip")
    hashes = Ragged(
        mix64(content + remaining.view(np.uint64) * GOLDEN_RATIO_64), blocks.offsets
    ).sums()
    return Ragged(hashes, np.searchsorted(starts, text_bytes.offsets))


def _word_bounds(text_bytes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    data = text_bytes.values
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
    is_boundary[text_bytes.offsets] = True
    return (
        np.flatnonzero(in_word & is_boundary[:-1]),
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
    )
