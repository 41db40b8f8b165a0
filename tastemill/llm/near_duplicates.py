"""Near-duplicate document detection with SuperMinHash, LSH, exact verification and union-find."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.documents import (
    Chunk,
    document_texts,
    fetch_texts,
    map_texts,
    text_slices,
)
from tastemill.llm.linking import find_verified_roots, spanning_links, text_weight
from tastemill.llm.ragged import Ragged
from tastemill.llm.superminhash import band_height, band_keys, compute_signatures
from tastemill.llm.words import mix64, shingle_hashes, word_hashes
from tastemill.plans.components import linked_components
from tastemill.plans.joins import lookup
from tastemill.plans.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_summary,
)
from tastemill.plans.tasks import to_vectors

SET_DIGEST_COLUMNS = ["digest_a", "digest_b"]
SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>"
)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Group documents that are connected by a Jaccard similarity of at least ``threshold``.

    Each document is represented by its set of ``shingle_words``-word shingles, or by a single
    shingle if it has fewer words. Text is split on ASCII whitespace, and only A to Z are lowercased.
    Every link is verified on the full sets. LSH banding misses a pair at the threshold with
    probability at most ``miss_rate``, and more similar pairs far less often.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept``
    (whether ``doc_id`` equals ``component_id``). Null, empty or blank text has no shingles and forms
    a singleton group. Rows with a null id are dropped, rows are deduplicated by id, other columns
    are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    rule = _JaccardMatcher(shingle_words, threshold, band_height(threshold, miss_rate))
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _find_duplicate_groups(document_texts(docs), rule)
    )


def _find_duplicate_groups(texts: DataFrame, rule: _JaccardMatcher) -> DataFrame:
    sketches = map_texts(texts, rule.sketch, SKETCH_SCHEMA)
    # Deduplicate identical shingle sets so that only one representative of each is searched.
    by_digest = sketches.filter("n_shingles > 0").groupBy(*SET_DIGEST_COLUMNS)
    min_id = F.min("doc_id").alias("id")
    n_copies = F.count("*").alias("copies")
    distinct_sets = materialize_summary(
        by_digest.agg(min_id, n_copies, F.first("bands").alias("bands"))
    )

    candidates = _candidate_groups(distinct_sets).toDF("group", "doc_id")
    members = fetch_texts(
        candidates, texts, lambda df: df.withColumnRenamed("doc_id", "id")
    )
    links = spanning_links(
        members,
        text_weight("text"),
        rule.roots,
        partial(_regroup_by_rare_shingles, rule),
    )
    components = linked_components(links)
    set_components = materialize_summary(
        distinct_sets.drop("bands").join(components, "id", "left")
    )

    joined = lookup(
        sketches.drop("bands"),
        set_components,
        SET_DIGEST_COLUMNS,
        "left",
        demand="copies",
    )
    component = F.coalesce("component", "id", "doc_id").alias("component_id")
    grouped = joined.select("doc_id", "n_shingles", component)
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return (``group``, ``id``) rows such that documents with a common band share a group.

    Near duplicates collide in dozens of buckets. To shuffle their text once rather than per bucket,
    each whole bucket is assigned to the smallest id that shares any bucket with one of its members.
    """
    banded = sketches.select("id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.min("id").alias("first"), F.count("*").alias("size")
    )
    collisions = lookup(
        banded, materialize_summary(buckets.filter("size > 1")), "band", demand="size"
    )
    leaders = collisions.groupBy("id").agg(
        F.min("first").alias("leader"), F.collect_list("band").alias("bands")
    )
    collisions = materialize_summary(leaders).select(
        "id", "leader", F.explode("bands").alias("band")
    )
    band_groups = collisions.groupBy("band").agg(
        F.min("leader").alias("group"), F.count("*").alias("size")
    )
    assigned = lookup(
        collisions, materialize_summary(band_groups), "band", demand="size"
    )
    return assigned.select("group", "id").distinct()


def _regroup_by_rare_shingles(rule: _JaccardMatcher, members: DataFrame) -> DataFrame:
    """Regroup documents that share a bucket but are not duplicates, such as templated pages.

    Uses prefix filtering (Bayardo, Ma and Srikant, 2007): with shingles sorted by ascending
    frequency, similar sets must share one before either has less than the threshold fraction left.
    Template shingles sort last, so they generate no candidates.
    """
    texts = materialize(members.select("id", "text").distinct())
    sets = map_texts(
        texts, rule.list_shingles, "id long, n_shingles long, shingles array<long>"
    )
    postings = sets.select("id", "n_shingles", F.explode("shingles").alias("shingle"))
    counts = materialize_summary(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    shared = lookup(postings, counts, "shingle", demand="count").groupBy(
        "id", "n_shingles"
    )
    shared = shared.agg(rarest_first.alias("shared"))

    prefix_len = (
        F.size("shared") - F.floor(rule.threshold * F.col("n_shingles")) + 1
    ).cast("int")
    prefixes = shared.filter(prefix_len > 0).select(
        "id", F.slice("shared", 1, prefix_len).alias("bands")
    )
    return materialize(_candidate_groups(materialize(prefixes)).join(texts, "id"))


@dataclass(frozen=True)
class _JaccardMatcher:
    """Executor-side logic for sketching texts and verifying their Jaccard similarity."""

    shingle_words: int
    threshold: float
    band_height: int

    def sketch(self, chunks: Iterator[Chunk]) -> Iterator[list]:
        for ids, texts in chunks:
            sets, bands = self._sets_and_bands(texts)
            rehashed = Ragged(mix64(sets.values), sets.offsets)
            digest = [hashes.sums().view(np.int64) for hashes in (sets, rehashed)]
            yield [ids, sets.sizes, *digest, to_vectors(bands)]

    def list_shingles(self, chunks: Iterator[Chunk]) -> Iterator[list]:
        for ids, texts in chunks:
            sets = self._sets(texts)
            yield [
                ids,
                sets.sizes,
                Ragged(sets.values.view(np.int64), sets.offsets).to_lists(),
            ]

    def roots(self, members: pa.Table) -> np.ndarray:
        texts = members["text"].chunk(0)
        sets, bands = zip(
            *(self._sets_and_bands(texts[part]) for part in text_slices(texts))
        )
        sets, bands = Ragged.concatenate(sets), np.concatenate(bands)
        sizes = sets.sizes

        # A shingle unique to one member cannot contribute to any intersection.
        codes = pc.dictionary_encode(pa.array(sets.values)).indices.to_numpy()
        doc_freq = np.bincount(codes)
        shared = Ragged(codes, sets.offsets).keep(doc_freq[codes] > 1)
        n_shared = shared.sizes
        in_current_set = np.zeros(len(doc_freq), bool)
        ratio = Fraction(self.threshold).limit_denominator(10**6)

        def meets_threshold(
            overlap: np.ndarray, row: int, others: np.ndarray | slice
        ) -> np.ndarray:
            union = sizes[row] + sizes[others] - overlap
            return ratio.denominator * overlap >= ratio.numerator * union

        def find_candidates(row: int, others: slice) -> np.ndarray:
            can_match = meets_threshold(
                np.minimum(n_shared[row], n_shared[others]), row, others
            )
            return can_match & (bands[others] == bands[row]).any(axis=1)

        def verify(row: int, others: np.ndarray) -> np.ndarray:
            other_sets = shared.take(others)
            in_current_set[shared.row(row)] = True
            overlap = Ragged(
                in_current_set[other_sets.values], other_sets.offsets
            ).sums()
            in_current_set[shared.row(row)] = False
            return meets_threshold(overlap, row, others)

        return find_verified_roots(members["tile"].to_numpy(), find_candidates, verify)

    def _sets(self, texts: pa.Array) -> Ragged:
        return shingle_hashes(
            word_hashes(pc.ascii_lower(texts)), self.shingle_words
        ).distinct()

    def _sets_and_bands(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        sets = self._sets(texts)
        return sets, band_keys(compute_signatures(sets), self.band_height)
