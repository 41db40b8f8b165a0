"""Item-based collaborative filtering jobs that read rating files and a movie catalogue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.catalog import filter_to_catalog
from tastemill.operators.item_knn import fit_item_knn, predict_item_knn
from tastemill.operators.matrix import complete_rating_matrix
from tastemill.operators.neighbors import (
    ITEM_NEIGHBORS,
    MIN_ITEM_SIMILARITY,
    top_k_neighbors_above_threshold,
)
from tastemill.operators.pooled import (
    pooled_item_scores,
    predict_pooled,
    recommend_pooled,
)
from tastemill.operators.preview import sql_preview
from tastemill.operators.ratings import CELL_KEY, prepare_ratings
from tastemill.operators.similarity import adjusted_cosine_similarity, sort_similarity
from tastemill.plans.scratch import materialize
from tastemill.sources.formats import parse_catalog, parse_ratings
from tastemill.sources.lines import is_well_formed, read_lines, report_malformed
from tastemill.sources.readers import read_catalog, read_ratings
from tastemill.sources.writers import new_run_id, write_rating_matrix, write_similarity

# SQL job settings: cosine similarity is scaled by 2, and the threshold applies to the scaled value.
SQL_SIMILARITY_SCALE = 2.0
SQL_NEIGHBORS = 5
SQL_MIN_SIMILARITY = 0.1


@dataclass(frozen=True)
class PooledMatrixRun:
    """A run's output directories and the DataFrames needed to generate recommendations."""

    similarity_folder: str
    matrix_folder: str
    ratings: DataFrame
    item_scores: DataFrame

    def recommendations(self, n: int = 10, user_id: int | None = None) -> DataFrame:
        """Return the top ``n`` unrated catalogue movies for one user or for every user."""
        return recommend_pooled(
            _filter_by_user(self.ratings, user_id), self.item_scores, n=n
        )


@dataclass(frozen=True)
class PersonalMatrixRun:
    """A completed rating matrix and its output directory."""

    matrix_folder: str
    matrix: DataFrame


@dataclass(frozen=True)
class SqlRun:
    """Previews of the registered views, the malformed lines, and the fitted model."""

    previews: dict[str, DataFrame]
    malformed: DataFrame
    ratings: DataFrame
    catalog: DataFrame
    neighbors: DataFrame

    def scores(self, user_id: int | None = None) -> DataFrame:
        """Score catalogue movies, including already rated ones, for one user or for every user."""
        ratings = _filter_by_user(self.ratings, user_id)
        scores = predict_item_knn(
            ratings, self.neighbors, self.catalog, exclude_rated=False
        )
        return scores.select(*CELL_KEY, "score")


def publish_pooled_matrix(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output: str,
    k: int = ITEM_NEIGHBORS,
    min_similarity: float = MIN_ITEM_SIMILARITY,
) -> PooledMatrixRun:
    """Write the movie similarities and the rating matrix completed with pooled scores.

    Each is written to a new timestamped directory, under ``output/movie_similarity`` and
    ``output/user_movie`` respectively. Headers and malformed lines are dropped.
    """
    run_id = new_run_id()
    ratings, catalog = read_ratings_and_catalog(spark, ratings_path, movies_path)
    similarity = materialize(adjusted_cosine_similarity(ratings).drop("n_common"))
    neighbors = top_k_neighbors_above_threshold(similarity, k, min_similarity)
    item_scores = materialize(
        filter_to_catalog(pooled_item_scores(ratings, neighbors), catalog)
    )
    matrix = complete_rating_matrix(
        ratings, predict_pooled(ratings, item_scores), catalog
    )
    return PooledMatrixRun(
        write_similarity(
            sort_similarity(similarity), f"{output}/movie_similarity", run_id
        ),
        write_rating_matrix(matrix, f"{output}/user_movie", run_id),
        ratings,
        item_scores,
    )


def publish_personal_matrix(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output: str,
    k: int = ITEM_NEIGHBORS,
    min_similarity: float = MIN_ITEM_SIMILARITY,
) -> PersonalMatrixRun:
    """Write the matrix, completed from each user's own ratings, to a new directory in ``output``."""
    ratings, catalog = read_ratings_and_catalog(spark, ratings_path, movies_path)
    scores = predict_item_knn(
        ratings, fit_item_knn(ratings, k, min_similarity), catalog
    )
    matrix = complete_rating_matrix(ratings, scores, catalog)
    return PersonalMatrixRun(write_rating_matrix(matrix, output), matrix)


def fit_with_sql_views(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    k: int = SQL_NEIGHBORS,
    min_similarity: float = SQL_MIN_SIMILARITY,
    strict: bool = False,
) -> SqlRun:
    """Register the files as the views ``movie_ratings`` and ``movie_titles``, and fit a model.

    Malformed lines are reported. If ``strict``, they fail the job before any view is registered.
    """
    rating_lines = parse_ratings(read_lines(spark, ratings_path))
    movie_lines = parse_catalog(read_lines(spark, movies_path))
    malformed = report_malformed(rating_lines, strict).union(
        report_malformed(movie_lines, strict)
    )

    ratings = prepare_ratings(rating_lines.filter(is_well_formed()))
    catalog = movie_lines.filter(is_well_formed()).select("item_id", "title")
    views = {"movie_ratings": ratings, "movie_titles": catalog}
    previews = {
        view_name: sql_preview(df, view_name) for view_name, df in views.items()
    }

    similarity = adjusted_cosine_similarity(ratings, SQL_SIMILARITY_SCALE)
    neighbors = materialize(
        top_k_neighbors_above_threshold(similarity, k, min_similarity)
    )
    return SqlRun(previews, malformed, ratings, catalog, neighbors)


def read_ratings_and_catalog(
    spark: SparkSession, ratings_path: str, movies_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read ratings and the catalogue, dropping malformed lines and averaging duplicate ratings."""
    ratings = prepare_ratings(read_ratings(spark, ratings_path, numbered=False))
    return ratings, read_catalog(spark, movies_path)


def _filter_by_user(ratings: DataFrame, user_id: int | None) -> DataFrame:
    return ratings if user_id is None else ratings.filter(F.col("user_id") == user_id)
