"""Blend the item neighbourhood model and the factor model by linear stacking."""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numeric import rounded
from tastemill.operators.als import (
    REGULARIZED_SETTINGS,
    AlsSettings,
    FactorModel,
    train_als,
)
from tastemill.operators.als_lists import recommend_items
from tastemill.operators.catalog import filter_to_catalog
from tastemill.operators.evaluation import Holdout, split_at_random
from tastemill.operators.item_knn import (
    fit_item_knn,
    neighbor_weights,
    predict_item_knn,
    score_cells,
)
from tastemill.operators.ratings import CELL_KEY
from tastemill.operators.scoring import score_reachable_cells, top_n_recommendations
from tastemill.operators.terms import Formula, Scores, Terms, weighted_mean_formula
from tastemill.plans.concurrency import run_concurrently
from tastemill.plans.joins import lookup
from tastemill.plans.scratch import materialize

BLENDING_HOLDOUT = Holdout(train_share=0.9, user_share=1.0)
# Strength of the equal-weights prior, as an equivalent number of held-out ratings.
PRIOR_RATINGS = 30
# Scores that differ by less than this may tie once they are rounded.
TIE_TOLERANCE = 1e-5

SCORE_COLUMNS = ("factor_score", "neighbor_score")


@dataclass(frozen=True)
class Blend:
    """Linear blend coefficients. Defaults to the unweighted average of both models."""

    intercept: float = 0.0
    factor_weight: float = 0.5
    neighbor_weight: float = 0.5

    def score(self, neighbor_col: str = "neighbor_score") -> Column:
        """Return the rounded blend of the ``factor_score`` and ``neighbor_col`` columns."""
        weighted_sum = self.factor_weight * F.col(
            SCORE_COLUMNS[0]
        ) + self.neighbor_weight * F.col(neighbor_col)
        return rounded(self.intercept + weighted_sum)


@dataclass(frozen=True)
class HybridModel:
    """The item k-NN and factor models, with their training ratings and blend coefficients."""

    ratings: DataFrame
    neighbors: DataFrame
    factors: FactorModel
    blend: Blend = Blend()

    def score(self, cells: DataFrame) -> DataFrame:
        """Add both models' scores and the blended ``score`` to distinct cells with known factors.

        Falls back to the factor score when the user rated none of the item's neighbours.
        """
        neighbor_scores = score_cells(self.ratings, self.neighbors, cells)
        return (
            self.factors.score(cells)
            .withColumnRenamed("score", "factor_score")
            .join(neighbor_scores, CELL_KEY, "left")
            .withColumn("neighbor_score", F.coalesce("score", "factor_score"))
            .withColumn("score", self.blend.score())
        )

    def recommend(self, catalog: DataFrame | None = None, n: int = 10) -> DataFrame:
        """Return each user's top ``n`` unrated ``catalog`` items by blended score.

        Cells with a neighbour score are blended and pruned within each task, which emits only
        those that can affect the top ``n``. For all other cells the blend is linear in the factor
        score, so a vector search finds the best of those.
        """
        blended = materialize(self._contenders(catalog, n).select(*CELL_KEY, "score"))
        excluded_cells = blended.select(*CELL_KEY).union(self.ratings.select(*CELL_KEY))

        slope = self.blend.factor_weight + self.blend.neighbor_weight
        scaled_features = F.transform("features", lambda value: value * slope)
        user_factors = self.factors.users.withColumn("features", scaled_features)
        scaled_model = FactorModel(
            user_factors, filter_to_catalog(self.factors.items, catalog)
        )
        factor_only = recommend_items(scaled_model, n, exclude=excluded_cells).drop(
            "rank"
        )
        factor_only = factor_only.withColumn(
            "score", rounded(F.col("score") + self.blend.intercept)
        )
        return top_n_recommendations(blended.unionByName(factor_only), n)

    def _contenders(self, catalog: DataFrame | None, n: int) -> DataFrame:
        """Return blended scores for the candidate cells that have a neighbour score.

        Includes at least those that reach the top ``n`` by their blended or factor-only score.
        """
        user_factors = self.factors.users
        item_factors = self.factors.items
        (rank,) = item_factors.select(F.size("features")).first() or (0,)
        factor_cols = {
            f"factor_{index}": F.col("features")[index] for index in range(rank)
        }

        def join_factors(df: DataFrame, vectors: DataFrame, join_key: str) -> DataFrame:
            factor_table = vectors.withColumns(factor_cols).select(
                join_key, "n_ratings", *factor_cols
            )
            return materialize(
                lookup(df, factor_table, join_key, demand="n_ratings").drop("n_ratings")
            )

        def score_with_joins(ratings: DataFrame) -> DataFrame:
            neighbor_scores = predict_item_knn(ratings, self.neighbors, catalog)
            scores = self.factors.score(
                neighbor_scores.toDF(*CELL_KEY, "neighbor_score", "n_terms")
            )
            scores = scores.withColumnRenamed("score", "factor_score")
            return scores.select(
                *CELL_KEY, self.blend.score().alias("score"), "n_terms"
            )

        user_ratings = join_factors(
            self.ratings.select(*CELL_KEY, "rating"), user_factors, "user_id"
        )
        target_factors = item_factors.withColumnRenamed("item_id", "target_id")
        weights = join_factors(
            neighbor_weights(self.neighbors, catalog), target_factors, "target_id"
        )
        formula = _pruned_blend_formula(self.blend, list(factor_cols), n)
        return score_reachable_cells(
            user_ratings, weights, formula, score_with_joins, keeps_few=True
        )


def fit_hybrid(
    ratings: DataFrame,
    settings: AlsSettings = REGULARIZED_SETTINGS,
    holdout: Holdout = BLENDING_HOLDOUT,
) -> HybridModel:
    """Fit both models on all ratings, and their blend on ratings held out from a second fit."""

    def fit_base_models(train: DataFrame) -> HybridModel:
        fit_jobs = lambda: fit_item_knn(train), lambda: train_als(train, settings)
        return HybridModel(train, *run_concurrently(train.sparkSession, *fit_jobs))

    def learn_blend() -> Blend:
        split = split_at_random(ratings, holdout)
        return fit_blend(fit_base_models(split.train).score(split.test))

    model, blend = run_concurrently(
        ratings.sparkSession, lambda: fit_base_models(ratings), learn_blend
    )
    return replace(model, blend=blend)


def fit_blend(scored: DataFrame, prior_ratings: float = PRIOR_RATINGS) -> Blend:
    """Fit a ridge regression of ``rating`` on both models' scores, shrunk towards equal weights."""
    columns = (*SCORE_COLUMNS, "rating")
    n, means, covariances = scored.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(
            *(
                F.covar_pop(score_col, column)
                for score_col in SCORE_COLUMNS
                for column in columns
            )
        ),
    ).first()
    means, covariances = (
        np.nan_to_num(np.array(values, float)) for values in (means, covariances)
    )
    prior = np.array([[1, 0, Blend.factor_weight], [0, 1, Blend.neighbor_weight]])
    augmented_matrix = n * covariances.reshape(prior.shape) + prior_ratings * prior
    weights = np.linalg.solve(augmented_matrix[:, :-1], augmented_matrix[:, -1])
    intercept = n / (n + prior_ratings) * (means[-1] - weights @ means[:-1])
    return Blend(float(intercept), *weights.tolist())


def _pruned_blend_formula(blend: Blend, factor_cols: list[str], n: int) -> Formula:
    """Build a formula that computes blended scores and prunes cells outside the top ``n``.

    A cell is pruned when ``n`` unrated cells outscore both its blended and factor-only scores.
    """
    (intercept, factor_weight, neighbor_weight), mean_formula = (
        astuple(blend),
        weighted_mean_formula(),
    )

    def formula(terms: Terms) -> Scores:
        users, factor_score = terms.user_of_cell, 0.0
        for name in factor_cols:
            user_factor = terms.ratings[name].astype(np.float64)[terms.rating_of_cell]
            factor_score += user_factor * terms.weights[name][terms.weight_of_cell]
        blended, factor_only = (
            intercept
            + (factor_weight * factor_score + neighbor_weight * neighbor_score)
            for neighbor_score in (mean_formula(terms).rounded(), factor_score)
        )
        blended[terms.is_rated()] = np.nan

        counts = np.bincount(users)
        has_n_cells = counts >= n
        thresholds = np.full(len(counts), -np.inf)
        nth_positions = (np.cumsum(counts) - counts + n - 1)[has_n_cells]
        thresholds[has_n_cells] = blended[np.lexsort((-blended, users))[nth_positions]]
        blended[
            np.maximum(blended, factor_only) < thresholds[users] - TIE_TOLERANCE
        ] = np.nan
        return Scores(blended, terms.n_terms)

    return formula
