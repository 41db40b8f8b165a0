"""Per-partition scoring: join ratings to weights, aggregate per cell and keep the top scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tastemill.operators.terms import Columns, Formula, Terms, Weights, expand_spans
from tastemill.plans.tasks import register_module_by_value

TERMS_PER_CHUNK = 100_000
USERS_PER_CHUNK = 1_000
HUB_TARGETS = 10_000

SCORED_CELLS_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "n_terms": pa.int64(),
    }
)


def score_partition(
    ratings: pa.Table, weights: pa.Table, formula: Formula, exclude_rated: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's rounded scores; a ``wanted`` column sets each user's top-N limit."""
    if not (len(ratings) and len(weights)):
        return
    columns = _sorted_columns(ratings, "user_id", "item_id")
    weight_index = Weights(_sorted_columns(weights, "item_id", "target_id"))
    for terms in _iter_term_chunks(columns, weight_index, formula):
        if len(terms.n_terms):
            yield _score_chunk(terms, formula, exclude_rated)


class HubItems:
    """Candidate pruning for hubs: high-fan-out items whose per-user expansion would be quadratic.

    Targets with identical weight rows for every hub form an equivalence class (``kind_of_target``)
    and score the same for a user who reaches them only through hubs. One representative per class
    is scored, and only the first targets of the top classes are added to the user's non-hub
    candidates. No target that could be in the user's top N is pruned.
    """

    def __init__(self, weights: Weights, hub_ids: np.ndarray, formula: Formula) -> None:
        self.weights, self.formula = weights, formula
        targets = weights.target_of_weight
        n_targets = len(weights.targets)
        value_columns = [
            values for name, values in weights.columns.items() if name != "target_id"
        ]
        class_ids = np.zeros(n_targets, np.int64)
        for start, length in zip(*weights.spans(hub_ids)):
            rows = slice(start, start + length)
            signatures = np.column_stack(
                [class_ids[targets[rows]], *(values[rows] for values in value_columns)]
            )
            refined_ids = np.unique(signatures, axis=0, return_inverse=True)[1].ravel()
            class_ids[targets[rows]] = class_ids.max() + 1 + refined_ids
        _, representatives, self.kind_of_target, self.sizes = np.unique(
            class_ids, True, True, True
        )
        self.targets_by_kind = np.argsort(class_ids, kind="stable")
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.examples = np.flatnonzero(np.isin(targets, representatives))
        self.keys = weights.spans(weights.columns["item_id"])[0] * n_targets + targets

    def terms(self, ratings: Columns, needed: np.ndarray) -> Terms:
        """Build the pruned terms; ``needed`` is the hub candidate limit for each rating's user."""
        weights = self.weights
        n_targets = len(self.weights.targets)
        starts, lengths = weights.spans(ratings["item_id"])
        is_hub = lengths > HUB_TARGETS
        user_idx = np.unique(ratings["user_id"], return_inverse=True)[1]
        rating_of_term, weight_of_term = expand_spans(starts, lengths * ~is_hub)
        cells = (
            user_idx[rating_of_term] * n_targets
            + weights.target_of_weight[weight_of_term]
        )
        if is_hub.any():
            low, high = np.searchsorted(
                self.examples, [starts, starts + lengths * is_hub]
            )
            hub_rating_idx, representative_idx = expand_spans(low, high - low)
            class_terms = Terms(
                ratings, weights, hub_rating_idx, self.examples[representative_idx]
            )
            cells = np.union1d(
                cells, self._best_alone(class_terms, needed[class_terms.rating_of_cell])
            )

            low, high = np.searchsorted(
                cells, [user_idx * n_targets, (user_idx + is_hub) * n_targets]
            )
            rating_idx, cell_idx = expand_spans(low, high - low)
            keys = starts[rating_idx] * n_targets + cells[cell_idx] % n_targets
            weight_idx = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
            is_match = self.keys[weight_idx] == keys
            rating_of_term = np.append(rating_of_term, rating_idx[is_match])
            weight_of_term = np.append(weight_of_term, weight_idx[is_match])
        return Terms(ratings, weights, rating_of_term, weight_of_term)

    def _best_alone(self, class_terms: Terms, needed: np.ndarray) -> np.ndarray:
        """Return each user's top cells when scored on hub terms only."""
        scores = self.formula(class_terms).rounded()
        top_idx = _top_cell_indices(class_terms.user_of_cell, scores, needed)
        users = class_terms.user_of_cell[top_idx]
        scores = scores[top_idx]
        needed = needed[top_idx]
        class_ids = self.kind_of_target[
            self.weights.target_of_weight[class_terms.weight_of_cell[top_idx]]
        ]

        # Cap each class at the user's limit minus the targets in strictly higher-scoring classes.
        offsets = np.cumsum(self.sizes[class_ids]) - self.sizes[class_ids]
        is_new_user = np.diff(users, prepend=-1) != 0
        is_new_score = is_new_user | (np.diff(scores, prepend=np.nan) != 0)
        n_higher = np.maximum.accumulate(
            offsets * is_new_score
        ) - np.maximum.accumulate(offsets * is_new_user)
        span_idx, positions = expand_spans(
            self.starts[class_ids], (needed - n_higher).clip(0, self.sizes[class_ids])
        )
        cells = (
            users[span_idx] * len(self.weights.targets)
            + self.targets_by_kind[positions]
        )
        span_idx = span_idx[np.argsort(cells)]
        cells = np.sort(cells)
        return cells[
            _top_cell_indices(users[span_idx], scores[span_idx], needed[span_idx])
        ]


def _iter_term_chunks(
    ratings: Columns, weights: Weights, formula: Formula
) -> Iterator[Terms]:
    """Yield terms in chunks sized by term and user count, never splitting a user across chunks."""
    user_idx = np.unique(ratings["user_id"], return_inverse=True)[1]
    starts, lengths = weights.spans(ratings["item_id"])
    is_hub, hubs = lengths > HUB_TARGETS, None
    if "wanted" in ratings and is_hub.any():
        hubs = HubItems(weights, np.unique(ratings["item_id"][is_hub]), formula)
        # Over-fetch, since the top hub targets may include rated items and non-hub candidates.
        needed = (
            ratings["wanted"]
            + np.bincount(user_idx, 1 + lengths * ~is_hub).astype(np.int64)[user_idx]
        )
        lengths = np.where(
            is_hub, np.minimum(lengths, needed * len(hubs.sizes)), lengths
        )

    user_costs = np.bincount(user_idx, lengths).clip(
        min=TERMS_PER_CHUNK // USERS_PER_CHUNK
    )
    chunk_ids = (np.cumsum(user_costs) // TERMS_PER_CHUNK)[user_idx]
    for chunk in np.split(
        np.arange(len(user_idx)), np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        if hubs:
            yield hubs.terms(_take(ratings, chunk), needed[chunk])
        else:
            yield Terms(
                _take(ratings, chunk),
                weights,
                *expand_spans(starts[chunk], lengths[chunk]),
            )


def _score_chunk(terms: Terms, formula: Formula, exclude_rated: bool) -> pa.RecordBatch:
    scores = formula(terms)
    values = scores.rounded()
    if exclude_rated:
        values[terms.is_rated()] = np.nan
    if "wanted" in terms.ratings:
        limits = terms.ratings["wanted"][terms.rating_of_cell]
        selected_idx = _top_cell_indices(terms.user_of_cell, values, limits)
    else:
        selected_idx = np.flatnonzero(~np.isnan(values))
    user_ids = terms.ratings["user_id"][terms.rating_of_cell[selected_idx]]
    target_ids = terms.weights["target_id"][terms.weight_of_cell[selected_idx]]
    return pa.record_batch(
        [user_ids, target_ids, values[selected_idx], scores.n_terms[selected_idx]],
        SCORED_CELLS_SCHEMA,
    )


def _top_cell_indices(
    users: np.ndarray, scores: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Return the indices of each user's top ``wanted`` cells, by descending score.

    NaN scores are skipped, and ties are broken by input order.
    """
    order = np.lexsort((-scores, users))
    counts = np.bincount(users)
    ranks = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    return order[(ranks < wanted[order]) & ~np.isnan(scores[order])]


def _take(columns: Columns, indices: np.ndarray) -> Columns:
    return {name: values[indices] for name, values in columns.items()}


def _sorted_columns(table: pa.Table, *key: str) -> Columns:
    """Convert to NumPy arrays sorted by ``key``, column by column to avoid a third table copy."""
    order = np.lexsort([table[name].to_numpy() for name in reversed(key)])
    return {name: table[name].to_numpy()[order] for name in table.column_names}


register_module_by_value(__name__)
