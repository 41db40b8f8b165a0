"""Generate recommendations from a preference file, for all users or a subset."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs.factor_models import save_model
from tastemill.operators.als import AlsSettings, train_als
from tastemill.operators.als_lists import recommend_items
from tastemill.operators.item_based import recommend_item_based
from tastemill.operators.user_based import recommend_user_based
from tastemill.operators.user_neighbors import USER_NEIGHBORS
from tastemill.plans.scratch import materialize
from tastemill.sources.readers import read_preferences


def item_based_lists(
    spark: SparkSession,
    path: str,
    n: int = 10,
    user_ids: Sequence[int] | None = None,
    similarity: str = "city_block",
) -> DataFrame:
    """Recommend ``n`` items per user by ``city_block`` or ``pearson`` item similarity."""
    ratings = materialize(read_preferences(spark, path))
    return recommend_item_based(
        ratings, create_id_table(spark, "user_id", user_ids), n, similarity
    )


def user_based_lists(
    spark: SparkSession,
    path: str,
    n: int = 10,
    user_ids: Sequence[int] | None = None,
    k: int = USER_NEIGHBORS,
) -> DataFrame:
    """Recommend ``n`` items per user from the ``k`` most similar users."""
    ratings = materialize(read_preferences(spark, path))
    return recommend_user_based(
        ratings, create_id_table(spark, "user_id", user_ids), k, n
    )


def recommend_with_factor_model(
    spark: SparkSession,
    path: str,
    n: int = 10,
    user_ids: Sequence[int] | None = None,
    settings: AlsSettings = AlsSettings(),
    model_path: str | None = None,
) -> DataFrame:
    """Factorise the file and recommend ``n`` unrated items per user, with both vectors.

    With ``model_path``, the model is also saved there, to be asked again later.
    """
    ratings = materialize(read_preferences(spark, path))
    model = train_als(ratings, settings)
    if model_path:
        save_model(model, model_path)
    users = create_id_table(spark, "user_id", user_ids)
    return model.with_vectors(recommend_items(model, n, users, exclude=ratings))


def create_id_table(
    spark: SparkSession, column: str, ids: Sequence[int] | None
) -> DataFrame | None:
    """Return a single-column DataFrame of ``ids``, or None (no filter) if ``ids`` is None."""
    if ids is None:
        return None
    return spark.createDataFrame(pa.table({column: pa.array(ids, pa.int64())}))
