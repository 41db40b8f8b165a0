"""Encode full texts as token ids, using any tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tastemill.llm.ragged import Ragged, bounded_slices
from tastemill.llm.words import word_hashes
from tastemill.plans.sizing import choose_shuffle_partitions

# Binary columns store token ids as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

# Use large tasks, because each one has to warm up its own word cache.
STORED_BYTES_PER_TASK = 128 * 2**20
TEXT_BYTES_PER_CALL = 6 * 2**20
MAX_KNOWN_WORDS = 2_000_000
WORDS_PER_CALL = 128
WORDS_PER_LOOKUP = 2**16
SEPARATOR = "~"
MARKS = ".,!?;:"
_PROBE_TEXT = " It's  one\ttest,\nof 12\rspaced\x0bwords\x0c(naïve) \u0301a 文字 . "


def read_tokenizer(path: str) -> str:
    """Read a tokenizer definition as a string that can be sent to tasks.

    If ``path`` does not exist, it is resolved against the ``TOKENIZER_DIR`` environment variable.
    """
    file = (
        Path(path)
        if Path(path).exists()
        else Path(os.environ.get("TOKENIZER_DIR", ""), path)
    )
    return file.read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Parallelism is off by default, because each task has only one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokenization_tasks(texts: DataFrame) -> int:
    """Return the number of tasks to use for tokenizing ``texts``."""
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    return max(
        n_cores, choose_shuffle_partitions(texts, bytes_per_task=STORED_BYTES_PER_TASK)
    )


class TextEncoder:
    """Batch encoder that matches the tokenizer's full-text output, without special tokens.

    Many tokenizers discard whitespace and encode each word independently. For those, each
    distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [id_ for token, id_ in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._id_type = np.min_scalar_type(len(self._ends_word) - 1)
        self._separator = self._encode_each([SEPARATOR]).values
        self.is_wordwise = self._encodes_words_apart()
        self._marks = [mark for mark in MARKS if self._parts_from_letters(mark)]
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return the token ids of each text, followed by ``end_id``."""
        ids = (
            self._encode_by_word(texts)
            if self.is_wordwise
            else self._encode_each(texts.tolist())
        )
        values = ids.values.astype(
            np.promote_types(self._id_type, np.min_scalar_type(end_id))
        )
        return Ragged.of_sizes(
            np.insert(values, ids.offsets[1:], end_id), ids.sizes + 1
        )

    def _encodes_words_apart(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        text_ids = self._encode_each([_PROBE_TEXT])
        word_ids = self._encode_each(_PROBE_TEXT.split())
        return (
            len(self._separator) == 1
            and np.array_equal(text_ids.values, word_ids.values)
            and all(token.content.split() == [token.content] for token in added_tokens)
        )

    def _parts_from_letters(self, mark: str) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        pieces = (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(f"a{mark}")]
            if pre_tokenizer
            else []
        )
        return pieces == ["a", mark] and not any(
            mark in token.content for token in added_tokens.values()
        )

    def _with_marks_apart(self, texts: pa.Array) -> pa.Array:
        """Insert a space between an ASCII letter and punctuation the tokenizer would split off."""
        text_bytes = Ragged.of_bytes(texts)
        is_punctuation = np.zeros(len(text_bytes.values), bool)
        for mark in self._marks:
            is_punctuation |= text_bytes.values == ord(mark)
        positions = np.flatnonzero(is_punctuation)
        prev_lower = text_bytes.values[positions - 1] | ord(" ")
        positions = positions[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
        offsets = text_bytes.offsets + np.searchsorted(positions, text_bytes.offsets)
        spaced = Ragged(np.insert(text_bytes.values, positions, ord(" ")), offsets)
        return spaced.to_binary("u1").view(pa.string())

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([""]), self._encode_each([""])
        self._sorted_hashes, self._row_of_hash = np.zeros(1, np.uint64), np.zeros(
            1, np.int32
        )

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        if (
            len(self._words) > MAX_KNOWN_WORDS
            or self._words.nbytes > 32 * MAX_KNOWN_WORDS
        ):
            self._forget()
        words = pc.ascii_split_whitespace(self._with_marks_apart(texts))
        dict_array = pc.dictionary_encode(words.flatten())
        cache_rows = self._rows_of(dict_array.dictionary)
        ids_by_code = self._word_ids.take(cache_rows)

        codes = Ragged.of_sizes(dict_array.indices.to_numpy(), words.value_lengths())
        results = []
        for batch in map(codes.rows, bounded_slices(codes.offsets, WORDS_PER_LOOKUP)):
            ids = ids_by_code.take(batch.values)
            results.append(Ragged(ids.values, ids.offsets[batch.offsets]))
        return Ragged.concatenate(results)

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache row of each distinct word, encoding and inserting any cache misses.

        Rows are looked up by hash, then compared by word to guard against collisions.
        """
        hashes = word_hashes(words).sums()
        order = np.argsort(hashes)
        hashes, words = hashes[order], words.take(order)
        positions = np.searchsorted(self._sorted_hashes, hashes)
        cache_rows = self._row_of_hash.take(positions, mode="clip")
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_rows), words))

        cache_rows[misses] = len(self._words) + np.arange(len(misses))
        self._sorted_hashes = np.insert(
            self._sorted_hashes, positions[misses], hashes[misses]
        )
        self._row_of_hash = np.insert(
            self._row_of_hash, positions[misses], cache_rows[misses]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._word_ids = Ragged.concatenate(
            [self._word_ids, self._learn(words.take(misses))]
        )
        cache_rows[order] = cache_rows.copy()
        return cache_rows

    def _learn(self, words: pa.Array) -> Ragged:
        """Encode uncached words in batches, since call overhead costs as much as encoding a word."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        results = [self._encode_each([])]
        for mask, encode in (
            (~is_alpha, self._encode_separated),
            (is_alpha, self._encode_plain),
        ):
            selected = words.filter(mask).to_numpy(zero_copy_only=False).tolist()
            starts = range(0, len(selected), WORDS_PER_CALL)
            results += [
                encode(selected[start : start + WORDS_PER_CALL]) for start in starts
            ]
        return Ragged.concatenate(results).take(
            np.argsort(np.argsort(is_alpha, kind="stable"))
        )

    def _encode_plain(self, words: list[str]) -> Ragged:
        """Encode alphabetic words, splitting on end-of-word tokens if the vocabulary has them."""
        if self._ends_word.any():
            ids = self._encode_each([" ".join(words)]).values
            ends = np.flatnonzero(self._ends_word[ids])
            if len(ends) == len(words):
                return Ragged(ids, np.append(0, ends + 1))
        return self._encode_separated(words)

    def _encode_separated(self, words: list[str]) -> Ragged:
        """Encode words in one separator-delimited call, or individually if any contains it."""
        ids = self._encode_each([f" {SEPARATOR} ".join([*words, ""])]).values
        is_separator = ids == self._separator
        ends = np.flatnonzero(is_separator)
        if len(ends) != len(words):
            return self._encode_each(words)
        return Ragged(ids[~is_separator], np.append(0, ends - np.arange(len(ends))))

    def _encode_each(self, texts: list[str]) -> Ragged:
        encode = self._tokenizer.encode_batch_fast
        rows = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        values = np.fromiter(chain.from_iterable(rows), self._id_type)
        return Ragged.of_sizes(values, [len(row) for row in rows])
