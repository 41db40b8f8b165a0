"""Test word hashing, shingling, SimHash and SuperMinHash against reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import superminhash
from tastemill.llm.ragged import Ragged
from tastemill.llm.simhash import (
    HammingIndex,
    WindowFingerprints,
    fingerprints,
    pigeonhole_masks,
)
from tastemill.llm.words import (
    normalized_word_hashes,
    mix64,
    normalize,
    shingle_hashes,
    word_hashes,
)


def random_hashes(count, seed=0):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def bitwise_majority(hashes, tie=0):
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        (2 * n + (tie >> bit & 1) > len(hashes)) << bit
        for bit, n in enumerate(bit_counts)
    )


def flip_random_bits(hashes, n_flips):
    positions = (
        np.random.default_rng(1).random((len(hashes), 64)).argsort(axis=1)[:, :n_flips]
    )
    return hashes ^ (np.uint64(1) << positions.astype(np.uint64)).sum(axis=1)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0é \t\n\x0b\x1c\xa0", max_size=40), max_size=5),
    st.integers(1, 3),
)
def test_shingles_map_one_to_one_to_hashes(texts, width):
    hashes = shingle_hashes(word_hashes(pa.array(["skipped", *texts])[1:]), width)
    pairs = set()
    for row, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles = [tuple(words[start : start + width]) for start in starts]
        pairs.update(zip(shingles, hashes.row(row).tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def test_normalize_lowercases_and_strips_punctuation():
    texts = pa.array(["  “Élan”, -- VITAL\n42! ", "", "?!", "a中文b"])
    assert normalize(texts).to_pylist() == ["élan vital 42", "", "", "a 中 文 b"]


@settings(deadline=None, database=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=4))
def test_normalized_word_hashes_match_hashes_of_normalized_text(texts):
    actual = normalized_word_hashes(pa.array(texts))
    expected = word_hashes(normalize(pa.array(texts)))
    assert actual.to_lists() == expected.to_lists()


def test_fingerprints_match_bitwise_majority():
    sizes = [1, 2, 7, 255, 256, 700]
    features = Ragged.of_sizes(random_hashes(sum(sizes)), sizes)
    rows = [mix64(features.row(row)).tolist() for row in range(len(sizes))]
    assert fingerprints(features).tolist() == [
        bitwise_majority(row, tie=row[0]) for row in rows
    ]
    assert len(fingerprints(Ragged.of_sizes(random_hashes(0), []))) == 0


@pytest.mark.parametrize("size", [1, 20, 255, 600])
def test_window_fingerprints_handle_counter_overflow(size):
    features = random_hashes(1500)
    actual = WindowFingerprints(features, size).of_size(size).tolist()
    assert len(actual) == len(features) - size + 1
    for start in range(0, len(actual), 149):
        assert actual[start] == bitwise_majority(
            features[start : start + size].tolist()
        )


@pytest.mark.parametrize("radius", [0, 2, 7, 9, 10])
def test_hamming_index_matches_brute_force_radius_search(radius):
    entries = random_hashes(300)
    queries = np.concatenate(
        [flip_random_bits(entries, radius), flip_random_bits(entries, radius + 1)]
    )
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ entries) <= radius)
    assert set(zip(*HammingIndex.build(entries, radius).search(queries))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("interleaved", [False, True])
@pytest.mark.parametrize("radius, key_bits", [(0, 0), (3, 30), (5, 0), (5, 20)])
def test_fingerprints_within_radius_match_on_at_least_one_mask(
    radius, key_bits, interleaved
):
    masks = pigeonhole_masks(radius, key_bits, interleaved)
    differences = flip_random_bits(np.zeros(2000, np.uint64), radius)
    assert ((differences[:, None] & masks) == 0).any(axis=1).all()
    assert np.bitwise_count(masks).mean() >= key_bits


def test_early_termination_matches_full_shuffle_signatures():
    slots, sizes = 16, [0, 1, 2, 9, 30, 200]
    sets = Ragged.of_sizes(random_hashes(sum(sizes)), sizes)
    draws = [superminhash._draw(sets.values, rank, slots) for rank in range(slots)]
    expected = np.full((len(sizes), slots), superminhash.EMPTY, np.uint64)
    for element, row in enumerate(sets.owners):
        order = list(range(slots))
        for rank, (swap_indices, hash_values) in enumerate(draws):
            order[rank], order[swap_indices[element]] = (
                order[swap_indices[element]],
                order[rank],
            )
            expected[row, order[rank]] = min(
                expected[row, order[rank]], hash_values[element]
            )
    np.testing.assert_array_equal(
        superminhash.compute_signatures(sets, slots), expected
    )


def test_signatures_estimate_jaccard_with_less_variance_than_minhash():
    unions = random_hashes(400 * 40).reshape(400, 40)
    signatures_a, signatures_b = (
        superminhash.compute_signatures(Ragged.of_sizes(subsets.ravel(), [30] * 400))
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (signatures_a == signatures_b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / superminhash.SLOTS
