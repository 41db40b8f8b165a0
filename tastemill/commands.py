"""CLI subcommands. Each takes paths and simple options, runs a job and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs import (
    baskets,
    factor_models,
    item_cf,
    named_als,
    preference_lists,
    stores,
)
from tastemill.jobs.evaluation import evaluate_recommender
from tastemill.operators.als import (
    CLOSE_FIT_SETTINGS,
    IMPLICIT_SETTINGS,
    AlsSettings,
    train_als,
)
from tastemill.operators.als_lists import recommend_items
from tastemill.operators.evaluation import ALL_USERS, Holdout, split_at_random
from tastemill.operators.neighbors import ITEM_NEIGHBORS, MIN_ITEM_SIMILARITY
from tastemill.operators.ratings import prepare_ratings, filter_valid_ratings
from tastemill.operators.rules import RuleThresholds
from tastemill.operators.serving import serve_from_factors, serve_item_based
from tastemill.operators.user_neighbors import USER_NEIGHBORS
from tastemill.queries.catalog import find_query
from tastemill.sources import synthetic
from tastemill.sources.readers import read_preferences
from tastemill.sources.tables import (
    PREFERENCES_SCHEMA,
    RATING_LOG_SCHEMA,
    REQUESTS_SCHEMA,
    read_table,
)
from tastemill.sources.writers import write_baskets
from tastemill.streaming.base import StreamJob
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

COMMANDS: list[Callable[..., DataFrame]] = []

RATING_STREAMS = {
    "means": UserMeans,
    "latest": LatestRatings,
    "chart": WeeklyChart,
    "similarity": ItemSimilarity,
    "factors": FactorUpdates,
}


def command(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Register a function as a CLI subcommand."""
    COMMANDS.append(function)
    return function


@command
def association_rules(
    spark: SparkSession,
    basket_files: str,
    output: str,
    min_support: int = RuleThresholds.min_support,
    min_confidence: float = RuleThresholds.min_confidence,
    min_item_count: int = RuleThresholds.min_item_count,
    max_size: int = RuleThresholds.max_size,
    in_parts: bool = False,
) -> DataFrame:
    """Mine association rules and write them as a single file or as part files."""
    thresholds = RuleThresholds(min_support, min_confidence, min_item_count, max_size)
    return baskets.publish_rules(spark, basket_files, output, thresholds, not in_parts)


@command
def prune_baskets(
    spark: SparkSession,
    basket_files: str,
    output: str,
    min_item_count: int = RuleThresholds.min_item_count,
) -> DataFrame:
    """Remove infrequent items from baskets and write the result."""
    return baskets.publish_pruned_baskets(spark, basket_files, output, min_item_count)


@command
def generate_baskets(
    spark: SparkSession,
    output: str,
    n: int = 10_000,
    files: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Write synthetic baskets as sample input for the mining jobs."""
    generated = synthetic.generate_baskets(spark, n, files, seed)
    write_baskets(generated, output)
    return generated


@command
def pooled_matrix(
    spark: SparkSession,
    rating_files: str,
    movie_file: str,
    output: str,
    neighbors: int = ITEM_NEIGHBORS,
    min_similarity: float = MIN_ITEM_SIMILARITY,
    n: int = 10,
    user: int | None = None,
) -> DataFrame:
    """Write movie similarities and the rating matrix with pooled scores; return top-N movies."""
    paths = (rating_files, movie_file, output)
    run = item_cf.publish_pooled_matrix(spark, *paths, neighbors, min_similarity)
    return run.recommendations(n, user)


@command
def personal_matrix(
    spark: SparkSession,
    rating_files: str,
    movie_file: str,
    output: str,
    neighbors: int = ITEM_NEIGHBORS,
    min_similarity: float = MIN_ITEM_SIMILARITY,
) -> DataFrame:
    """Write the rating matrix, predicting missing entries from each user's own ratings."""
    paths = (rating_files, movie_file, output)
    return item_cf.publish_personal_matrix(
        spark, *paths, neighbors, min_similarity
    ).matrix


@command
def sql_scores(
    spark: SparkSession,
    rating_files: str,
    movie_file: str,
    neighbors: int = item_cf.SQL_NEIGHBORS,
    min_similarity: float = item_cf.SQL_MIN_SIMILARITY,
    strict: bool = False,
    user: int | None = None,
) -> DataFrame:
    """Preview the input files as SQL views and score movies with item-based k-NN."""
    paths = (rating_files, movie_file)
    run = item_cf.fit_with_sql_views(spark, *paths, neighbors, min_similarity, strict)
    for preview in run.previews.values():
        preview.show(truncate=False)
    return run.scores(user)


@command
def item_based(
    spark: SparkSession,
    preference_file: str,
    n: int = 10,
    users: list[int] | None = None,
    similarity: Literal["city_block", "pearson"] = "city_block",
) -> DataFrame:
    """Recommend items by their similarity to all of a user's rated items."""
    return preference_lists.item_based_lists(
        spark, preference_file, n, users, similarity
    )


@command
def item_based_requests(
    spark: SparkSession,
    rating_log: str,
    requests: str | None = None,
    user: int | None = None,
    n: int = 10,
) -> DataFrame:
    """Recommend items for a request table or one user using on-demand city-block similarity."""
    if (requests is None) == (user is None):
        raise ValueError("give either --requests or --user")
    ratings = prepare_ratings(read_table(spark, rating_log, RATING_LOG_SCHEMA))
    if requests is None:
        request_data = {"request_id": [0], "user_id": [user], "how_many": [n]}
        return serve_item_based(spark.createDataFrame(pa.table(request_data)), ratings)
    return serve_item_based(read_table(spark, requests, REQUESTS_SCHEMA), ratings)


@command
def user_based(
    spark: SparkSession,
    preference_file: str,
    n: int = 10,
    users: list[int] | None = None,
    neighbors: int = USER_NEIGHBORS,
) -> DataFrame:
    """Recommend items based on ratings from the most similar users."""
    return preference_lists.user_based_lists(
        spark, preference_file, n, users, neighbors
    )


@command
def factor_lists(
    spark: SparkSession,
    preference_file: str,
    n: int = 10,
    users: list[int] | None = None,
    rank: int = AlsSettings.rank,
    iterations: int = AlsSettings.iterations,
    penalty: float = AlsSettings.penalty,
    seed: int = AlsSettings.seed,
    model: str | None = None,
) -> DataFrame:
    """Factorise a preference file and recommend unrated items; with --model, also save it."""
    settings = AlsSettings(rank, iterations, penalty, seed)
    return preference_lists.recommend_with_factor_model(
        spark, preference_file, n, users, settings, model
    )


@command
def implicit_lists(
    spark: SparkSession,
    rating_log: str,
    n: int = 10,
    train_share: float = Holdout.train_share,
    rank: int = IMPLICIT_SETTINGS.rank,
    iterations: int = IMPLICIT_SETTINGS.iterations,
    penalty: float = IMPLICIT_SETTINGS.penalty,
    confidence: float = IMPLICIT_SETTINGS.confidence,
    seed: int = IMPLICIT_SETTINGS.seed,
) -> DataFrame:
    """Recommend items from implicit feedback, ignoring rating values, and flag hold-out hits."""
    interactions = filter_valid_ratings(
        read_table(spark, rating_log, RATING_LOG_SCHEMA)
    )
    settings = AlsSettings(rank, iterations, penalty, seed, confidence)
    return factor_models.recommend_from_implicit_feedback(
        interactions, settings, train_share, n
    )


@command
def named_factors(
    spark: SparkSession,
    named_rating_file: str,
    result: Literal["movies", "fans", "user-vectors", "movie-vectors"] = "movies",
    n: int = 3,
    names: list[str] | None = None,
    movies: list[int] | None = None,
    rank: int = CLOSE_FIT_SETTINGS.rank,
    iterations: int = CLOSE_FIT_SETTINGS.iterations,
    penalty: float = CLOSE_FIT_SETTINGS.penalty,
    seed: int = CLOSE_FIT_SETTINGS.seed,
    strict: bool = False,
    model: str | None = None,
) -> DataFrame:
    """Train ALS on ratings keyed by user name; return top movies, top users or factor vectors."""
    settings = AlsSettings(rank, iterations, penalty, seed)
    trained_model = named_als.train_named_model(
        spark, named_rating_file, settings, strict
    )
    if model:
        trained_model.save(model)
    if result == "movies":
        return trained_model.movies_for_users(n, names)
    if result == "fans":
        return trained_model.users_for_movies(n, movies)
    return (
        trained_model.user_vectors()
        if result == "user-vectors"
        else trained_model.movie_vectors()
    )


@command
def save_factors(
    spark: SparkSession,
    rating_log: str,
    model: str,
    rank: int = CLOSE_FIT_SETTINGS.rank,
    iterations: int = CLOSE_FIT_SETTINGS.iterations,
    penalty: float = CLOSE_FIT_SETTINGS.penalty,
    seed: int = CLOSE_FIT_SETTINGS.seed,
) -> DataFrame:
    """Train ALS on a rating log and save all factor vectors for serving."""
    ratings = prepare_ratings(read_table(spark, rating_log, RATING_LOG_SCHEMA))
    trained_model = train_als(ratings, AlsSettings(rank, iterations, penalty, seed))
    factor_models.save_model(trained_model, model)
    return trained_model.factors()


@command
def ask_model(
    spark: SparkSession,
    model: str,
    n: int = 3,
    users: list[int] | None = None,
    names: list[str] | None = None,
    movies: list[int] | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Query a saved factor model by user IDs, user names, movie IDs or a request table."""
    if [users, names, movies, requests].count(None) != 3:
        raise ValueError("give one of --users, --names, --movies and --requests")
    saved_model = named_als.NamedModel.load(spark, model)
    if names:
        return saved_model.movies_for_users(n, names)
    if movies:
        return saved_model.users_for_movies(n, movies)
    if users:
        return recommend_items(
            saved_model.factors,
            n,
            preference_lists.create_id_table(spark, "user_id", users),
        )
    return serve_from_factors(
        read_table(spark, requests, REQUESTS_SCHEMA), saved_model.factors
    )


@command
def train_factors(
    spark: SparkSession,
    preferences: str,
    folder: str,
    rank: int = AlsSettings.rank,
    iterations: int = AlsSettings.iterations,
    penalty: float = AlsSettings.penalty,
    seed: int = AlsSettings.seed,
) -> DataFrame:
    """Run or resume ALS training, save the model to FOLDER/model and report convergence."""
    ratings = filter_valid_ratings(read_table(spark, preferences, PREFERENCES_SCHEMA))
    settings = AlsSettings(rank, iterations, penalty, seed)
    training = factor_models.ResumableTraining(ratings, folder, settings)
    factor_models.save_model(training.run(), f"{folder}/model")
    return training.convergence()


@command
def search_penalty(
    spark: SparkSession,
    preferences: str,
    model: str,
    penalties: list[float] | None = None,
) -> DataFrame:
    """Tune the ALS regularisation penalty by hold-out RMSE and save the best model."""
    split = split_at_random(
        filter_valid_ratings(read_table(spark, preferences, PREFERENCES_SCHEMA)),
        ALL_USERS,
    )
    return factor_models.tune_penalty(
        split, model, penalties or factor_models.PENALTIES
    )


@command
def fold_in(
    spark: SparkSession,
    model: str,
    preference_file: str,
    penalty: float = AlsSettings.penalty,
) -> DataFrame:
    """Add new users from a preference file to a saved factor model without retraining."""
    return factor_models.add_new_users(
        model, read_preferences(spark, preference_file), penalty
    )


@command
def evaluate(
    spark: SparkSession,
    recommender: Literal["item_based", "item_pearson", "item_knn", "user_based", "als"],
    preferences: str,
    train_share: float = Holdout.train_share,
    user_share: float = Holdout.user_share,
    seed: int = Holdout.seed,
    from_lines: bool = False,
) -> DataFrame:
    """Measure a recommender's hold-out RMSE on a preference table or text file."""
    if from_lines:
        ratings = read_preferences(spark, preferences)
    else:
        ratings = read_table(spark, preferences, PREFERENCES_SCHEMA)
    return evaluate_recommender(
        ratings, recommender, Holdout(train_share, user_share, seed)
    )


@command
def load_strict(spark: SparkSession, rating_files: str, output: str) -> DataFrame:
    """Load rating files in strict, all-or-nothing mode."""
    return stores.load_files_strict(spark, rating_files, output).files


@command
def merge_ratings(
    spark: SparkSession, store: str, rating_files: str, seed_from: str | None = None
) -> DataFrame:
    """Upsert rating files into the current ratings table, optionally seeded from a rating log."""
    current_ratings = stores.CurrentRatings(spark, store)
    if seed_from:
        current_ratings.seed(read_table(spark, seed_from, RATING_LOG_SCHEMA))
    return current_ratings.merge_files(rating_files)


@command
def apply_preferences(
    spark: SparkSession,
    kind: Literal["preferences", "dictionary", "similarity"],
    store: str,
    preference_file: str,
    seed_from: str | None = None,
) -> DataFrame:
    """Apply a preference file to a store, optionally seeded from a preference table."""
    store_classes = {
        "preferences": stores.PreferenceStore,
        "dictionary": stores.UserDictionary,
        "similarity": stores.SimilarityStore,
    }
    target = store_classes[kind](spark, store)
    if seed_from:
        target.seed(read_table(spark, seed_from, PREFERENCES_SCHEMA))
    return target.apply_file(preference_file)


@command
def stream_ratings(
    spark: SparkSession,
    table: Literal["means", "latest", "chart", "similarity", "factors"],
    arrivals: str,
    folder: str,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update a table from a stream of Parquet rating files."""
    job = RATING_STREAMS[table](spark, folder)
    return _run_streaming_job(
        job, stream_table(spark, arrivals, RATING_LOG_SCHEMA), interval
    )


@command
def stream_ingest(
    spark: SparkSession, arrivals: str, folder: str, interval: str | None = None
) -> DataFrame:
    """Ingest a stream of rating files into a table, quarantining invalid records."""
    return _run_streaming_job(
        RatingIngest(spark, folder), stream_lines(spark, arrivals), interval
    )


@command
def stream_rules(
    spark: SparkSession, arrivals: str, folder: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update pairwise association rules from a stream of basket files."""
    return _run_streaming_job(
        PairRules(spark, folder), stream_lines(spark, arrivals), interval
    )


@command
def stream_preferences(
    spark: SparkSession,
    preferences: str,
    arrivals: str,
    folder: str,
    interval: str | None = None,
) -> DataFrame:
    """Apply a stream of sequence-numbered updates to a copy of a preference table."""
    job = PreferenceUpdates(spark, folder)
    job.seed(read_table(spark, preferences, PREFERENCES_SCHEMA))
    return _run_streaming_job(job, stream_lines(spark, arrivals), interval)


@command
def stream_requests(
    spark: SparkSession,
    rating_log: str,
    arrivals: str,
    folder: str,
    interval: str | None = None,
) -> DataFrame:
    """Score a stream of rating requests with an item-based model fitted on a rating log."""
    job = RequestScorer(spark, folder)
    job.seed(read_table(spark, rating_log, RATING_LOG_SCHEMA))
    return _run_streaming_job(
        job, stream_table(spark, arrivals, REQUESTS_SCHEMA), interval
    )


@command
def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a data directory."""
    return find_query(name)(spark, data_dir)


def _run_streaming_job(
    job: StreamJob, stream: DataFrame, interval: str | None
) -> DataFrame:
    job.start(stream, interval).awaitTermination()
    return job.result()
