"""Task-local NumPy representation of sparse matrix product terms, and scoring formulas."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tastemill.functions.numeric import HALF_UP_FACTOR, RANKING_DECIMALS
from tastemill.plans.tasks import register_module_by_value

Columns = dict[str, np.ndarray]


class Weights:
    """Weights sorted by ``item_id``, with their targets indexed in ``target_id`` order."""

    def __init__(self, columns: Columns) -> None:
        self.columns = columns
        self.targets, self.weight_of_target, self.target_of_weight = np.unique(
            columns["target_id"], return_index=True, return_inverse=True
        )

    def spans(self, item_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and number of weights for each item."""
        starts = np.searchsorted(self.columns["item_id"], item_ids, "left")
        return (
            starts,
            np.searchsorted(self.columns["item_id"], item_ids, "right") - starts,
        )


class Terms:
    """The score terms for a batch of users.

    A term joins a rating to one of its item's weights and contributes to one (user, target) cell.
    Cells are indexed by user, then target. Each ``x_of_y`` array maps every ``y`` to the index of
    its ``x``, or of a representative ``x`` if there are several.
    """

    def __init__(
        self,
        ratings: Columns,
        weights: Weights,
        rating_of_term: np.ndarray,
        weight_of_term: np.ndarray,
    ) -> None:
        self.ratings = ratings
        self.weights = weights.columns
        self._targets = weights.targets
        self.rating_of_term = rating_of_term
        self.weight_of_term = weight_of_term
        _, rating_of_user, self.user_of_rating = np.unique(
            ratings["user_id"], return_index=True, return_inverse=True
        )
        self._row_of_rating = self.user_of_rating * len(self._targets)
        self._cells, self.cell_of_term, self.n_terms = np.unique(
            self._row_of_rating[rating_of_term]
            + weights.target_of_weight[weight_of_term],
            return_inverse=True,
            return_counts=True,
        )
        self.user_of_cell, target_of_cell = np.divmod(self._cells, len(self._targets))
        self.rating_of_cell = rating_of_user[self.user_of_cell]
        self.weight_of_cell = weights.weight_of_target[target_of_cell]

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted sum of ratings and the sum of weights for each cell."""
        weight = self.weights["weight"][self.weight_of_term]
        weighted_ratings = weight * self.ratings["rating"][self.rating_of_term]
        return np.bincount(self.cell_of_term, weighted_ratings), np.bincount(
            self.cell_of_term, weight
        )

    def is_rated(self) -> np.ndarray:
        """Return a mask of the cells whose user has already rated the target."""
        rated_ids = self.ratings["item_id"]
        target_idx = np.searchsorted(self._targets, rated_ids).clip(
            max=len(self._targets) - 1
        )
        return np.isin(
            self._cells,
            (self._row_of_rating + target_idx)[self._targets[target_idx] == rated_ids],
        )


class Scores(NamedTuple):
    """Each cell's score (NaN if undefined) and its number of contributing terms."""

    values: np.ndarray
    n_terms: np.ndarray

    def rounded(self) -> np.ndarray:
        """Return the values rounded to match ``functions.numeric.rounded``."""
        scale = 10.0**RANKING_DECIMALS
        return np.rint(self.values * (scale * HALF_UP_FACTOR)) / scale + 0.0


# A formula may use any column except ``target_id``: otherwise identical targets must score equally.
Formula = Callable[[Terms], Scores]


def weighted_mean_formula(
    min_terms: int = 1, bounds: tuple[float, float] = (-math.inf, math.inf)
) -> Formula:
    """Build a formula for the weighted mean of at least ``min_terms`` ratings, clamped to ``bounds``."""

    def formula(terms: Terms) -> Scores:
        weighted_sum, total_weight = terms.sums()
        has_score = (terms.n_terms >= min_terms) & (total_weight != 0)
        return Scores(
            np.clip(weighted_sum / np.where(has_score, total_weight, np.nan), *bounds),
            terms.n_terms,
        )

    return formula


def expand_spans(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span index and absolute position of every element in the given spans."""
    span_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        span_idx,
        np.arange(len(span_idx)) + (starts + lengths - np.cumsum(lengths))[span_idx],
    )


register_module_by_value(__name__)
