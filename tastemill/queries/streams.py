"""Queries that run each streaming job over all available input in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.plans.scratch import scratch_path
from tastemill.queries import inputs
from tastemill.queries.factors import movie_factors
from tastemill.sources.tables import (
    RATING_LOG_SCHEMA,
    REQUESTS_SCHEMA,
    rename_item_to_movie,
)
from tastemill.streaming.factors import FactorUpdates
from tastemill.streaming.ingest import RatingIngest
from tastemill.streaming.pair_rules import PairRules
from tastemill.streaming.preferences import PreferenceUpdates
from tastemill.streaming.ratings import (
    ItemSimilarity,
    LatestRatings,
    UserMeans,
    WeeklyChart,
)
from tastemill.streaming.requests import RequestScorer
from tastemill.streaming.sources import stream_lines, stream_table


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating lines, quarantine malformed ones, and return every line with its status."""
    job = RatingIngest(spark, scratch_path(spark, "ingest"))
    lines_df = job.catch_up(stream_lines(spark, inputs.path(data_dir, "rating_lines")))
    return rename_item_to_movie(
        lines_df, "line_no", "status", "user_id", "movie_id", "rating"
    )


def stream_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running rating count and mean for each user."""
    return UserMeans(spark, scratch_path(spark, "user-means")).catch_up(
        _stream_rating_log(spark, data_dir)
    )


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user and movie."""
    job = LatestRatings(spark, scratch_path(spark, "latest-ratings"))
    return rename_item_to_movie(job.catch_up(_stream_rating_log(spark, data_dir)))


def stream_weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies per week by distinct rater count."""
    chart_df = WeeklyChart(spark, scratch_path(spark, "weekly-chart")).catch_up(
        _stream_rating_log(spark, data_dir)
    )
    return rename_item_to_movie(
        chart_df, "week_start", "rank", "movie_id", "n_raters", "mean_rating"
    )


def stream_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running co-rating counts and city-block similarities for movie pairs."""
    return ItemSimilarity(spark, scratch_path(spark, "similarity")).catch_up(
        _stream_rating_log(spark, data_dir)
    )


def stream_als_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the ALS user and movie factors as ratings arrive, and return them."""
    job = FactorUpdates(spark, scratch_path(spark, "factors"))
    job.catch_up(_stream_rating_log(spark, data_dir))
    return movie_factors(job.model())


def stream_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current association rules between product pairs."""
    job = PairRules(spark, scratch_path(spark, "pair-rules"))
    return job.catch_up(stream_lines(spark, inputs.path(data_dir, "basket_lines")))


def stream_preference_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream changes into the preference store and return its ratings with source line numbers."""
    job = PreferenceUpdates(spark, scratch_path(spark, "preferences"))
    job.seed(inputs.preference_store(spark, data_dir))
    return job.catch_up(stream_lines(spark, inputs.path(data_dir, "preference_lines")))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the user's rating, falling back to a prediction, then to null."""
    job = RequestScorer(spark, scratch_path(spark, "answers"))
    job.seed(inputs.rating_log(spark, data_dir))
    return job.catch_up(
        stream_table(spark, inputs.path(data_dir, "rec_requests"), REQUESTS_SCHEMA)
    )


def _stream_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, inputs.path(data_dir, "ratings"), RATING_LOG_SCHEMA)
