"""Pure-Python reference implementations of neighborhood-based collaborative filtering.

Rating matrices are nested dictionaries of the form ``{user: {item: rating}}``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from hashlib import md5
from itertools import permutations
from statistics import fmean


def round_to_six_decimals(value: float) -> float:
    """Round to six decimal places, with ties rounded away from zero."""
    return math.copysign(math.floor(abs(value) * 1e6 + 0.5 + 1e-7), value) / 1e6


def draw(key: str) -> float:
    """Hash a key to a value in [0, 1) for deterministic sampling."""
    return int(md5(key.encode()).hexdigest()[:8], 16) / 2**32


def by_user(rows) -> dict:
    """Build a rating matrix from the valid (user, item, rating) rows, averaging duplicates."""
    ratings_by_pair = defaultdict(list)
    matrix = defaultdict(dict)
    for user, item, rating in rows:
        if None not in (user, item, rating) and math.isfinite(rating):
            ratings_by_pair[user, item].append(rating)
    for (user, item), ratings in ratings_by_pair.items():
        matrix[user][item] = fmean(ratings)
    return dict(matrix)


def transpose(matrix: dict) -> dict:
    """Transpose a user-item matrix into an item-user matrix."""
    return by_user(
        (item, user, row[item]) for user, row in matrix.items() for item in row
    )


def get_co_ratings(matrix: dict) -> dict:
    """Map each ordered column pair to the rating pairs from rows that contain both columns."""
    co_ratings = defaultdict(list)
    for row in matrix.values():
        for a, b in permutations(row, 2):
            co_ratings[a, b].append((row[a], row[b]))
    return co_ratings


def adjusted_cosine(matrix: dict) -> dict:
    """Compute the adjusted cosine similarity of each ordered item pair, where defined."""
    centered = {
        user: dict(zip(row, _mean_center(row.values()))) for user, row in matrix.items()
    }
    return _cosine_similarities(
        {pair: zip(*values) for pair, values in get_co_ratings(centered).items()}
    )


def pearson(matrix: dict) -> dict:
    """Compute the Pearson correlation of each ordered row pair, where defined."""
    co_ratings = get_co_ratings(transpose(matrix))
    return _cosine_similarities(
        {pair: map(_mean_center, zip(*values)) for pair, values in co_ratings.items()}
    )


def find_nearest_neighbors(similarities: dict, k: int, above: float = -2) -> dict:
    """Return each ID's top ``k`` neighbors above the similarity threshold, most similar first."""
    candidates = defaultdict(dict)
    for (a, b), similarity in similarities.items():
        if similarity > above:
            candidates[a][b] = similarity
    return {a: top_n_keys(scores, k) for a, scores in candidates.items()}


def top_n_keys(scores: dict, n: int) -> list:
    """Return the ``n`` highest-scoring keys, breaking ties by ascending key."""
    return sorted(scores, key=lambda key: (-scores[key], key))[: max(n, 0)]


def weighted_mean(terms: list, min_terms: int = 1) -> float | None:
    """Return the weighted mean of (weight, value) pairs.

    Return None if there are fewer than ``min_terms`` pairs or the total weight is near zero.
    """
    total_weight = math.fsum(weight for weight, _ in terms)
    if len(terms) < min_terms or abs(total_weight) < 1e-9:
        return None
    return math.fsum(weight * value for weight, value in terms) / total_weight


class ItemKnn:
    """Item-based k-NN recommender using up to 50 neighbors per item with similarity above 0.3."""

    def __init__(self, matrix: dict) -> None:
        self.matrix = matrix
        self.cosines = adjusted_cosine(matrix)
        self.neighbors = find_nearest_neighbors(self.cosines, 50, above=0.3)

    def evidence(self, user, item) -> dict:
        """Return (similarity, rating) for each neighbor the user rated, most similar first."""
        ratings = self.matrix.get(user, {})
        rated_neighbors = (
            other for other in self.neighbors.get(item, []) if other in ratings
        )
        return {
            other: (self.cosines[item, other], ratings[other])
            for other in rated_neighbors
        }

    def score(self, user, item) -> float | None:
        """Return the rounded predicted rating, or None if the user rated no neighboring items."""
        terms = list(self.evidence(user, item).values())
        return round_to_six_decimals(weighted_mean(terms)) if terms else None

    def recommend(self, user, n: int, catalog=None) -> list:
        """The user's best unrated items."""
        candidates = (self.neighbors.keys() & (catalog or self.neighbors)) - {
            *self.matrix.get(user, {})
        }
        scores = {item: self.score(user, item) for item in candidates}
        return top_n_keys(
            {item: score for item, score in scores.items() if score is not None}, n
        )


def city_block_score(user_ratings: dict, ratings_by_item: dict, item) -> float | None:
    """Return the mean of a user's ratings, weighted by city-block similarity to ``item``.

    The distance between two items is the number of users who rated exactly one of them.
    """
    distances = {
        other: len(ratings_by_item[other].keys() ^ ratings_by_item[item].keys())
        for other in user_ratings
    }
    return weighted_mean(
        [(1 / (1 + distances[other]), user_ratings[other]) for other in user_ratings], 2
    )


def recommend_by_city_block(matrix: dict, n: int, users=None) -> dict:
    """Each user's best unrated items among those of the users who share one with them."""
    ratings_by_item = transpose(matrix)
    recommendations = {}
    for user in matrix.keys() & (users or matrix):
        user_ratings = matrix[user]
        co_raters = {other for item in user_ratings for other in ratings_by_item[item]}
        candidates = {
            item for other in co_raters for item in matrix[other]
        } - user_ratings.keys()
        if candidates and len(user_ratings) > 1:
            recommendations[user] = top_n_keys(
                {
                    i: round_to_six_decimals(
                        city_block_score(user_ratings, ratings_by_item, i)
                    )
                    for i in candidates
                },
                n,
            )
    return recommendations


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the minimum node ID and size of its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: (min(members), len(members)) for node, members in components.items()}


def _mean_center(values) -> list[float]:
    mean = fmean(values)
    return [value - mean for value in values]


def _cosine_similarities(vector_pairs: dict) -> dict:
    cosines = {}
    for pair, (a, b) in vector_pairs.items():
        norms = math.hypot(*a), math.hypot(*b)
        if min(norms) >= 1e-9:
            cosines[pair] = round_to_six_decimals(
                math.fsum(x * y for x, y in zip(a, b)) / math.prod(norms)
            )
    return cosines
