"""Queries that evaluate recommenders on held-out ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs.evaluation import evaluate_recommender
from tastemill.operators import evaluation
from tastemill.operators.item_knn import fit_item_knn, recommend_item_knn
from tastemill.queries import inputs

NEIGHBORHOOD_SIZES = (3, 5, 10, 20, 50)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 30% of users and split their preferences 70/30 into training and test sets."""
    return evaluation.assign_holdout_split(inputs.preferences(spark, data_dir))


def evaluate_mean_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of the global, user and item mean baselines."""
    return evaluation.evaluate_mean_baselines(holdout_split(spark, data_dir))


def evaluate_item_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of the item-based recommender with city-block similarity."""
    return evaluate_recommender(inputs.preferences(spark, data_dir), "item_based")


def evaluate_item_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of the item-based recommender with Pearson similarity."""
    return evaluate_recommender(inputs.preferences(spark, data_dir), "item_pearson")


def evaluate_item_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of the item k-NN recommender with adjusted cosine similarity."""
    return evaluate_recommender(inputs.preferences(spark, data_dir), "item_knn")


def evaluate_user_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of the user-based recommender with three neighbors."""
    return evaluate_recommender(inputs.preferences(spark, data_dir), "user_based")


def evaluate_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout and training RMSE of a weakly regularized ALS model."""
    return evaluate_recommender(inputs.preferences(spark, data_dir), "als")


def neighborhood_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user-based recommender's RMSE and coverage for five neighborhood sizes."""
    split = evaluation.split_at_random(inputs.preferences(spark, data_dir))
    return evaluation.evaluate_neighborhood_sizes(split, NEIGHBORHOOD_SIZES)


def evaluate_top_n_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's highly rated held-out items that appear in their top ten."""
    train, test = evaluation.split_at_random(inputs.preferences(spark, data_dir))
    return evaluation.top_n_hits(recommend_item_knn(train, fit_item_knn(train)), test)


def evaluate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item k-NN RMSE on the last 30 days of the log after training on earlier ratings."""
    split = evaluation.split_by_time(inputs.rating_log(spark, data_dir))
    return evaluation.evaluate(split, evaluation.score_item_knn)
