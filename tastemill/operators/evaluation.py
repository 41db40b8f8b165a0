"""Holdout evaluation of recommenders."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.sampling import draw
from tastemill.operators.als import FactorModel
from tastemill.operators.item_knn import fit_item_knn, score_cells
from tastemill.operators.ratings import CELL_KEY
from tastemill.operators.user_based import score_by_neighborhood_size
from tastemill.plans.scratch import materialize

MICROSECONDS_PER_HOUR = 3_600_000_000

# Takes training ratings and user-item cells; returns a ``score`` for each cell it can predict.
Predictor = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Holdout:
    """Holdout settings: sample ``user_share`` of users, train on ``train_share`` of their ratings."""

    train_share: float = 0.7
    user_share: float = 0.3
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.train_share <= 1 and 0 <= self.user_share <= 1):
            raise ValueError("train_share and user_share must lie between 0 and 1")


ALL_USERS = Holdout(user_share=1.0)


class Split(NamedTuple):
    """Materialized training and test ratings."""

    train: DataFrame
    test: DataFrame


def assign_holdout_split(ratings: DataFrame, holdout: Holdout = Holdout()) -> DataFrame:
    """Sample users and add an ``is_train`` flag that is deterministic per user and item ID."""
    if holdout.user_share < 1:
        ratings = ratings.filter(
            draw(holdout.seed, "u", "user_id") < holdout.user_share
        )
    return ratings.withColumn(
        "is_train", draw(holdout.seed, "r", *CELL_KEY) < holdout.train_share
    )


def split_at_random(ratings: DataFrame, holdout: Holdout = Holdout()) -> Split:
    """Materialize the training and test sets from ``assign_holdout_split``."""
    return _materialize_split(assign_holdout_split(ratings, holdout))


def split_by_time(rating_log: DataFrame, test_hours: int = 720) -> Split:
    """Hold out the last ``test_hours`` of a log of valid ratings, averaging duplicates.

    Rows with a null timestamp are dropped, as are test-period ratings of cells in the training set.
    """
    rated_at_micros = F.unix_micros("rated_at")
    timestamped = rating_log.filter(F.isnotnull("rated_at"))
    latest_micros = timestamped.agg(F.max(rated_at_micros)).first()[0] or 0
    is_before_cutoff = (
        rated_at_micros < latest_micros - test_hours * MICROSECONDS_PER_HOUR
    )
    train_rating = F.avg(F.when(is_before_cutoff, F.col("rating")))
    return _materialize_split(
        timestamped.groupBy(*CELL_KEY).agg(
            F.coalesce(train_rating, F.avg("rating")).alias("rating"),
            train_rating.isNotNull().alias("is_train"),
        )
    )


def root_mean_square_error() -> Column:
    """Return an aggregate for the RMSE of ``score`` against ``rating``, ignoring null scores."""
    error = F.col("score") - F.col("rating")
    return F.sqrt(F.avg(error * error))


def rmse(scores: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row with ``n_test``, ``n_scored`` and the ``rmse`` of the scored test ratings."""
    return test.join(scores.select(*CELL_KEY, "score"), CELL_KEY, "left").agg(
        F.count("*").alias("n_test"),
        F.count("score").alias("n_scored"),
        root_mean_square_error().alias("rmse"),
    )


def evaluate(split: Split, predictor: Predictor) -> DataFrame:
    """Compute the ``rmse`` of a predictor, passing it the test cells without their ratings."""
    return rmse(predictor(split.train, split.test.select(*CELL_KEY)), split.test)


def score_item_knn(train: DataFrame, cells: DataFrame) -> DataFrame:
    """Fit item k-NN with the default settings and score ``cells``. Implements ``Predictor``."""
    return score_cells(train, fit_item_knn(train), cells)


def evaluate_factors(split: Split, model: FactorModel) -> DataFrame:
    """Return the ``rmse`` metrics of a factor model, plus ``train_rmse`` to measure overfitting."""
    flagged_ratings = split.train.withColumn("is_train", F.lit(True)).unionByName(
        split.test.withColumn("is_train", F.lit(False))
    )
    squared_error = F.pow(F.col("score") - F.col("rating"), 2)
    errors = model.score(flagged_ratings).select(
        F.when(F.col("is_train"), squared_error).alias("train_error"),
        F.when(~F.col("is_train"), squared_error).alias("test_error"),
    )
    return errors.unionByName(
        split.test.select("rating"), allowMissingColumns=True
    ).agg(
        F.count("rating").alias("n_test"),
        F.count("test_error").alias("n_scored"),
        F.sqrt(F.avg("test_error")).alias("rmse"),
        F.sqrt(F.avg("train_error")).alias("train_rmse"),
    )


def evaluate_mean_baselines(flagged_ratings: DataFrame) -> DataFrame:
    """Evaluate the global, user and item mean baselines on ratings flagged with ``is_train``.

    A group's squared error is derived from the count, mean and variance of its test ratings, so
    each ``model`` needs one aggregation over the ratings and no join.
    """
    test_rating = F.when(~F.col("is_train"), F.col("rating"))
    bias = F.avg(F.when(F.col("is_train"), F.col("rating"))) - F.avg(test_rating)
    n_scored = F.sum(F.when(F.isnotnull("mean_square"), F.col("n")))

    def evaluate_baseline(model_name: str, *group_cols: str) -> DataFrame:
        group_stats = flagged_ratings.groupBy(*group_cols).agg(
            F.count(test_rating).alias("n"),
            (F.var_pop(test_rating) + bias * bias).alias("mean_square"),
        )
        return group_stats.agg(
            F.lit(model_name).alias("model"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_test"),
            F.coalesce(n_scored, F.lit(0)).alias("n_scored"),
            F.sqrt(
                F.try_divide(F.sum(F.col("n") * F.col("mean_square")), n_scored)
            ).alias("rmse"),
        )

    metrics = [
        evaluate_baseline("global_mean"),
        evaluate_baseline("user_mean", "user_id"),
        evaluate_baseline("item_mean", "item_id"),
    ]
    return reduce(DataFrame.unionByName, metrics)


def evaluate_neighborhood_sizes(split: Split, sizes: Sequence[int]) -> DataFrame:
    """Compute the user-based recommender's ``rmse`` and coverage for each ``k`` in ``sizes``."""
    scores = score_by_neighborhood_size(
        split.train, split.test.select(*CELL_KEY), sizes
    )
    metrics = (
        scores.join(split.test, CELL_KEY)
        .groupBy("k")
        .agg(F.count("*").alias("n_scored"), root_mean_square_error().alias("rmse"))
    )
    totals = split.test.agg(F.count("*").alias("n_test"))
    totals = totals.withColumn("k", F.explode(F.lit(sorted(set(sizes)))))
    return totals.join(metrics, "k", "left").fillna({"n_scored": 0})


def top_n_hits(
    recommendations: DataFrame, test: DataFrame, min_rating: float = 4.0
) -> DataFrame:
    """Compute ``n_liked``, ``n_hits`` and ``recall`` per user with a test rating >= ``min_rating``."""
    liked = test.filter(F.col("rating") >= min_rating)
    return (
        liked.join(recommendations, CELL_KEY, "left")
        .groupBy("user_id")
        .agg(F.count("*").alias("n_liked"), F.count("rank").alias("n_hits"))
        .withColumn("recall", F.col("n_hits") / F.col("n_liked"))
    )


def _materialize_split(flagged_ratings: DataFrame) -> Split:
    materialized = materialize(flagged_ratings.select(*CELL_KEY, "rating", "is_train"))
    is_train = F.col("is_train")
    return Split(
        materialized.filter(is_train).drop("is_train"),
        materialized.filter(~is_train).drop("is_train"),
    )
