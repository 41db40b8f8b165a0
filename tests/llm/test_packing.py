"""Tests for least-squares sequence packing: solver optimality, plan correctness and round trip."""

from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm.packing import assemble_sequences, split_documents, place_pieces
from tastemill.llm.packing_plan import enumerate_exact_fits, plan_packing, solve_repeats
from tests.llm.texts import WORD_TOKENIZER
from tests.support import create_df, collect_tuples


def padding_fraction(histogram, depth=3):
    recipes = plan_packing(histogram, depth)
    window = len(histogram) - 1
    slot_counts = Counter()
    for recipe in recipes:
        assert recipe.repeat > 0 and 0 < recipe.used <= window
        for length, count in recipe.slots:
            slot_counts[length] += count * recipe.repeat
    assert slot_counts == +Counter(dict(enumerate(histogram.tolist())))
    capacity = window * sum(recipe.repeat for recipe in recipes)
    return 1 - histogram @ np.arange(window + 1) / max(capacity, 1)


def test_enumerates_each_exact_fit_once():
    sizes = [1, 2, 3, 5, 7, 12, 13]
    candidates = combinations_with_replacement([*reversed(sizes), 0], 4)
    expected = sorted(
        list(candidate) for candidate in candidates if sum(candidate) == 12
    )
    assert sorted(enumerate_exact_fits(np.array(sizes), 12, 4).tolist()) == expected


@pytest.mark.parametrize("seed", range(4))
def test_repeat_counts_satisfy_kkt_conditions(seed):
    demand = np.append(0, np.random.default_rng(seed).integers(0, 1000, 24)).astype(
        float
    )
    combinations = enumerate_exact_fits(np.arange(1, 25), 24, 3)
    packing_matrix = np.array(
        [np.bincount(row[row > 0], minlength=25) for row in combinations]
    )
    repeats = solve_repeats(combinations, demand)
    neg_gradient = packing_matrix @ (demand - repeats @ packing_matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-5
    )


def test_least_squares_pads_less_than_best_fit_alone():
    histogram = np.bincount([51, 27, 26, 23], [600, 600, 600, 1200], 101).astype(int)
    assert padding_fraction(histogram, depth=4) == 0
    assert padding_fraction(histogram, depth=1) > 0.15


@settings(deadline=None, database=None, max_examples=60)
@given(st.sampled_from([1, 7, 64, 301, 2048]), st.data())
def test_plan_assigns_each_piece_exactly_once(window, data):
    counts = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 10**11), max_size=12)
    )
    padding_fraction(np.array([counts.get(length, 0) for length in range(window + 1)]))


@pytest.mark.parametrize("typical", [3, 150, 600])
def test_padding_stays_low_across_length_distributions(typical):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(typical), 0.9, 200_000).astype(int)
    )
    assert padding_fraction(np.bincount(lengths % 2048 + 1, minlength=2049)) < 0.01


def test_empty_input_returns_no_sequences(no_documents):
    placed_df = place_pieces(split_documents(no_documents, WORD_TOKENIZER, 1))
    assert collect_tuples(assemble_sequences(placed_df, 0)) == []


@pytest.mark.parametrize("length", [0, 2049, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        place_pieces(
            create_df(spark, [(1, 0, length)], "doc_id long, start long, length long")
        )
