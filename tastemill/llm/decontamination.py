"""Detect benchmark contamination: find candidates by shingles or SimHash, then verify them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.sampling import hash_bucket
from tastemill.llm.documents import Chunk, document_texts, map_texts, sanitize_text
from tastemill.llm.ragged import Ragged, ranges
from tastemill.llm.simhash import HammingIndex, WindowFingerprints
from tastemill.llm.words import (
    GOLDEN_RATIO_64,
    mix64,
    normalize,
    shingle_hashes,
    word_hashes,
)
from tastemill.plans.scratch import materialize

# Bytes of benchmark text sent to tasks per pass. Larger benchmarks take multiple passes.
SHARD_BYTES = 4 * 2**20
# Window sizes are item lengths rounded down to this many significant bits.
SIZE_DIGITS = 3
WINDOWS_PER_BATCH = 2**14
# A lookup table on this many leading hash bits lets most shingles skip the index search.
PREFILTER_BITS = 22
EPSILON = 1e-6

MATCH_SCHEMA = (
    "doc_id long, item_id long, first_word long, n_words long, similarity double"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int | None = None,
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) contained in each document.

    Texts are normalised to lowercase letters and digits. An item matches a passage of the same
    length, or one truncated at a document boundary, if the weighted Jaccard similarity of their
    sets of ``shingle_words``-word shingles is at least ``threshold``. Shingles shared by many
    items, such as instructions, are downweighted. By default, every match is found. If ``radius``
    is set, only passages whose SimHash fingerprint is within that Hamming distance of the item's
    are considered, which finds all verbatim copies but may miss edited ones.

    Returns ``doc_id``, ``contaminated``, ``similarity`` (the maximum, or null) and ``matches``: the
    best passage per matched item, the earliest on ties. Items are deduplicated by text, keeping the
    lowest id. Items that are null or shorter than a shingle never match. Null or empty documents
    are never flagged, and an empty benchmark flags nothing. Documents are deduplicated by id, null
    ids are dropped, other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 2 or not 0 < threshold <= 1 or (radius or 0) < 0:
        raise ValueError(
            "shingle_words must be 2 or more, threshold in (0, 1] and radius from 0"
        )
    texts = document_texts(docs)
    shard_matches = [
        map_texts(texts, partial(_match_shard, shard, threshold, radius), MATCH_SCHEMA)
        for shard in _iter_shards(benchmark, shingle_words)
    ]
    matches = reduce(DataFrame.union, shard_matches)
    matches = matches.groupBy("doc_id").agg(
        F.max("similarity").alias("similarity"),
        F.sort_array(F.collect_list(F.struct(*matches.columns[1:]))).alias("matches"),
    )
    return texts.join(matches, "doc_id", "left").select(
        "doc_id",
        F.col("matches").isNotNull().alias("contaminated"),
        "similarity",
        F.coalesce("matches", F.array()).alias("matches"),
    )


def with_line_fragments(benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """Add the fragments of each item that may remain after line deduplication, under the same id.

    Fragments are the individual lines, plus the first and last lines joined together. Those with
    fewer than ``min_words`` words are dropped.
    """
    lines = F.split("text", "\n")
    first_and_last = F.when(
        F.size(lines) > 2, F.concat_ws(" ", F.get(lines, 0), F.element_at(lines, -1))
    )
    fragments = benchmark.select(
        "item_id", F.explode(F.array_append(lines, first_and_last)).alias("text")
    )
    has_min_words = F.regexp_count("text", F.lit(r"[\p{L}\p{M}\p{N}]+")) >= min_words
    return benchmark.select("item_id", "text").union(fragments.filter(has_min_words))


def window_size(n_words: int) -> int:
    """Return an item's window size: its length, rounded down by less than 20%.

    Items of similar length share a window size, and therefore a single scan. This does not reduce
    recall, because every window within an item is indexed.
    """
    dropped_bits = max(n_words.bit_length() - SIZE_DIGITS, 0)
    return n_words >> dropped_bits << dropped_bits


def window_fingerprints(
    words: np.ndarray, sizes: list[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (window size, start offset, fingerprints) for each batch of sliding windows.

    Windows are hashed by word bigrams, since frequent unigrams would make all fingerprints similar.
    """
    bigrams = mix64(words[:-1] * GOLDEN_RATIO_64 + words[1:])
    batch_size = max([WINDOWS_PER_BATCH, *sizes])
    for start in range(0, len(bigrams) if sizes else 0, batch_size):
        windows = WindowFingerprints(
            bigrams[start : start + batch_size + max(sizes)], max(sizes)
        )
        for size in sizes:
            yield size, start, windows.of_size(size - 1, batch_size)


@dataclass(frozen=True)
class _Shard:
    """A subset of benchmark items, with weights for the shingles they share with other items."""

    items: pa.Table
    weights: pa.Table
    shingle_words: int


def _iter_shards(benchmark: DataFrame, shingle_words: int) -> Iterator[_Shard]:
    """Hash-partition the benchmark into shards of at most ``SHARD_BYTES`` plus one item."""
    items = benchmark.groupBy(sanitize_text().alias("text"))
    items = materialize(items.agg(F.min("item_id").cast("long").alias("item_id")))
    text_bytes = F.octet_length("text")
    n_items, n_shards = items.count(), 1
    while True:
        sharded_items = items.withColumn("shard", hash_bucket(n_shards, "text"))
        shard_sizes = sharded_items.groupBy("shard").agg(
            (F.sum(text_bytes) - F.max(text_bytes)).alias("load")
        )
        max_shard_size = shard_sizes.agg(F.max("load")).first()[0] or 0
        if max_shard_size <= SHARD_BYTES:
            break
        n_shards = math.ceil(n_shards * max_shard_size / SHARD_BYTES)

    def extract_shingles(chunks: Iterator[Chunk]) -> Iterator[list]:
        for shard_ids, texts in chunks:
            shingle_sets = shingle_hashes(
                word_hashes(normalize(texts)), shingle_words
            ).distinct()
            yield [
                shard_ids.take(shingle_sets.owners),
                shingle_sets.values.view(np.int64),
            ]

    occurrences = map_texts(
        sharded_items.select("shard", "text"),
        extract_shingles,
        "shard int, shingle long",
    )
    idf = F.log1p(n_items / F.count("*")) / math.log1p(max(n_items, 1))
    weights = occurrences.groupBy("shingle").agg(
        idf.alias("weight"),
        F.count("*").alias("uses"),
        F.collect_set("shard").alias("shards"),
    )
    weights = materialize(weights.filter("uses > 1"))
    for shard in range(n_shards):
        yield _Shard(
            sharded_items.filter(F.col("shard") == shard).toArrow(),
            weights.filter(F.array_contains("shards", shard))
            .select("shingle", "weight")
            .toArrow(),
            shingle_words,
        )


def _match_shard(
    shard: _Shard, threshold: float, radius: int | None, chunks: Iterator[Chunk]
) -> Iterator[list]:
    index = (
        _ShingleIndex(shard, threshold)
        if radius is None
        else _WindowIndex(shard, radius)
    )
    for doc_ids, texts in chunks:
        words = word_hashes(normalize(texts))
        best_matches = {}
        for doc, item, start, end in index.candidates(words):
            similarity = index.similarity(item, words.row(doc)[start:end])
            if (
                similarity >= threshold
                and similarity > best_matches.get((doc, item), (0,))[-1]
            ):
                best_matches[doc, item] = start, end - start, similarity
        if best_matches:
            doc_indices, item_indices = map(list, zip(*best_matches))
            item_ids = shard.items["item_id"].take(item_indices).combine_chunks()
            yield [
                doc_ids.take(doc_indices),
                item_ids,
                *map(list, zip(*best_matches.values())),
            ]


class _ItemShingles:
    """The weighted shingles of a shard's items."""

    def __init__(self, shard: _Shard):
        self._width = shard.shingle_words
        self._words = word_hashes(normalize(shard.items["text"].combine_chunks()))
        self._lengths = self._words.sizes
        self._sets = shingle_hashes(self._words, self._width).distinct()
        shared_shingles = shard.weights["shingle"].to_numpy().view(np.uint64).tolist()
        self._weights = dict(zip(shared_shingles, shard.weights["weight"].to_pylist()))

    def similarity(self, item: int, passage: np.ndarray) -> float:
        """Compute the weighted Jaccard similarity. Shingles not in the item have weight 1."""
        shingles = shingle_hashes(Ragged.of_sizes(passage, [len(passage)]), self._width)
        passage_set = set(shingles.values.tolist())
        item_set = set(self._sets.row(item).tolist())
        return self._weight_of(item_set & passage_set) / (
            self._weight_of(item_set) + len(passage_set - item_set)
        )

    def _weight_of(self, shingles: set[int]) -> float:
        return math.fsum(self._weights.get(shingle, 1.0) for shingle in shingles)


class _ShingleIndex(_ItemShingles):
    """An inverted index that finds all passages covering ``threshold`` of an item's weight.

    Every match must meet this bound. Uses prefix filtering: each item is indexed by enough of its
    rarest shingles that the remaining ones cannot reach the threshold on their own.
    """

    def __init__(self, shard: _Shard, threshold: float):
        super().__init__(shard)
        weights = [
            self._weights.get(shingle, 1.0) for shingle in self._sets.values.tolist()
        ]
        self._shares = Ragged(np.array(weights), self._sets.offsets)
        self._needed = threshold - EPSILON
        is_key = Ragged(np.zeros(len(weights), bool), self._sets.offsets)
        for item in np.flatnonzero(self._lengths >= self._width):
            item_weights = self._shares.row(item)
            item_weights /= item_weights.sum()
            order = np.argsort(item_weights)
            is_key.row(item)[order] = np.cumsum(item_weights[order]) >= self._needed

        keys = self._sets.keep(is_key.values)
        order = np.argsort(keys.values)
        self._keys = keys.values[order]
        self._owners = keys.owners[order]
        self._sieve = np.zeros(2**PREFILTER_BITS, bool)
        self._sieve[self._keys >> (64 - PREFILTER_BITS)] = True

    def candidates(self, words: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate matches as (document, item, start word, end word), in sorted order."""
        shingles = shingle_hashes(words, self._width)
        prefiltered = shingles.keep(
            self._sieve[shingles.values >> (64 - PREFILTER_BITS)]
        )
        for doc in np.flatnonzero(
            (prefiltered.sizes > 0) & (words.sizes >= self._width)
        ).tolist():
            probe_keys = np.unique(prefiltered.row(doc))
            lower, upper = (
                np.searchsorted(self._keys, probe_keys, side)
                for side in ("left", "right")
            )
            for item in np.unique(
                self._owners[ranges(lower, upper - lower).values]
            ).tolist():
                for start, end in self._spans(item, shingles.row(doc)):
                    yield doc, item, start, end

    def _spans(self, item: int, shingles: np.ndarray) -> list[list[int]]:
        """Return spans whose matched shingle weight, counting duplicates, meets the threshold."""
        item_shingles = self._sets.row(item)
        n_shingles = self._lengths[item] - self._width + 1
        positions = np.searchsorted(item_shingles, shingles) % len(item_shingles)
        weights = np.where(
            item_shingles[positions] == shingles, self._shares.row(item)[positions], 0
        )
        prefix_sums = np.concatenate([[0], np.cumsum(weights)])
        starts = np.arange(1 - n_shingles, len(shingles))
        starts, ends = np.maximum(starts, 0), np.minimum(
            starts + n_shingles, len(shingles)
        )
        meets_threshold = prefix_sums[ends] - prefix_sums[starts] >= self._needed
        return np.column_stack(
            [starts[meets_threshold], ends[meets_threshold] + self._width - 1]
        ).tolist()


class _WindowIndex(_ItemShingles):
    """Window fingerprints of a shard's items, with one Hamming index per window size."""

    def __init__(self, shard: _Shard, radius: int):
        super().__init__(shard)
        sizes = np.array(
            [window_size(length) for length in self._lengths.tolist()], np.int64
        )
        self._by_size = {}
        for size in set(sizes[self._lengths >= self._width].tolist()):
            items = np.flatnonzero((sizes == size) & (self._lengths >= self._width))
            item_words = self._words.take(items)
            batches = [
                batch for _, _, batch in window_fingerprints(item_words.values, [size])
            ]
            window_offsets = ranges(0, item_words.sizes - size + 1)
            fingerprints = np.concatenate(batches)[
                item_words.offsets[window_offsets.owners] + window_offsets.values
            ]
            index = HammingIndex.build(fingerprints, radius)
            self._by_size[size] = (
                index,
                items[window_offsets.owners],
                window_offsets.values,
            )

    def candidates(self, words: Ragged) -> list[tuple[int, int, int, int]]:
        """Return sorted (document, item, start word, end word) spans aligned on SimHash matches."""
        spans = set()
        for size, batch_start, fingerprints in window_fingerprints(
            words.values, list(self._by_size)
        ):
            index, items, window_offsets = self._by_size[size]
            windows, entries = index.search(fingerprints)
            if not len(windows):
                continue
            docs = np.searchsorted(words.offsets, batch_start + windows, "right") - 1
            positions = batch_start + windows - words.offsets[docs]
            doc_lengths = words.sizes[docs]
            starts = positions - window_offsets[entries]
            ends = np.minimum(starts + self._lengths[items[entries]], doc_lengths)
            matches = np.column_stack(
                [docs, items[entries], np.maximum(starts, 0), ends]
            )
            spans.update(map(tuple, matches[positions + size <= doc_lengths].tolist()))
        return sorted(spans)
