"""Reproducible hold-out RMSE evaluation, using the same train/test split for every recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemill.operators.als import AlsSettings, train_als
from tastemill.operators.evaluation import (
    Holdout,
    evaluate,
    evaluate_factors,
    score_item_knn,
    split_at_random,
)
from tastemill.operators.item_based import score_city_block, score_item_pearson
from tastemill.operators.ratings import filter_valid_ratings
from tastemill.operators.user_based import score_user_based

PREDICTORS = {
    "item_based": score_city_block,
    "item_pearson": score_item_pearson,
    "item_knn": score_item_knn,
    "user_based": score_user_based,
}
RECOMMENDERS = (*PREDICTORS, "als")

EVALUATION_ALS_SETTINGS = AlsSettings(penalty=0.001)


def evaluate_recommender(
    preferences: DataFrame, recommender: str, holdout: Holdout = Holdout()
) -> DataFrame:
    """Fit one of ``RECOMMENDERS`` on the training set only and evaluate it on the test set.

    Returns one row with ``n_test``, ``n_scored`` and ``rmse``, plus ``train_rmse`` for ``als``.
    """
    if recommender not in RECOMMENDERS:
        raise ValueError(
            f"recommender must be one of {RECOMMENDERS}, not {recommender!r}"
        )
    split = split_at_random(filter_valid_ratings(preferences), holdout)
    if recommender == "als":
        return evaluate_factors(split, train_als(split.train, EVALUATION_ALS_SETTINGS))
    return evaluate(split, PREDICTORS[recommender])
