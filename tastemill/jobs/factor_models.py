"""Factor model persistence, tuning, resumable training and user fold-in."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.als import (
    IMPLICIT_SETTINGS,
    AlsSettings,
    FactorModel,
    fold_in_users,
    build_layout,
    train_als,
)
from tastemill.operators.als_lists import recommend_items
from tastemill.operators.evaluation import (
    ALL_USERS,
    Split,
    evaluate_factors,
    split_at_random,
)
from tastemill.operators.least_squares import init_item_factors
from tastemill.operators.ratings import CELL_KEY
from tastemill.plans.concurrency import run_concurrently
from tastemill.plans.scratch import materialize
from tastemill.sources.keyed_table import KeyedTable

PENALTIES = (0.001, 0.01, 0.1)

VECTOR_SCHEMA = "features array<float>, n_ratings long"
TRIALS_SCHEMA = "trial int, penalty double, n_scored long, train_rmse double, rmse double, is_best boolean"


def save_model(
    model: FactorModel, path: str, user_mapping: DataFrame | None = None
) -> None:
    """Save all factor vectors under their original IDs. Readers see the old model until commit.

    User names from ``user_mapping``, if given, are stored with the user vectors in the same commit.
    """
    factors = model.factors()
    if user_mapping is not None:
        user_names = user_mapping.selectExpr(
            "'user' AS side", "user_index AS id", "user_name"
        )
        factors = factors.join(user_names, ["side", "id"], "left")
    _model_table(factors.sparkSession, path, user_mapping is not None).replace(factors)


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the latest model saved at ``path``, including any users added since."""
    return FactorModel.from_factors(load_factors(spark, path))


def load_factors(spark: SparkSession, path: str, named: bool = False) -> DataFrame:
    """Load a saved model's factor table, with a nullable ``user_name`` column if ``named``."""
    table = _model_table(spark, path, named)
    if not table.exists():
        raise FileNotFoundError(f"no factor model has been saved at {path}")
    return table.read()


def recommend_from_implicit_feedback(
    interactions: DataFrame,
    settings: AlsSettings = IMPLICIT_SETTINGS,
    train_share: float = 0.7,
    n: int = 10,
) -> DataFrame:
    """Fit implicit ALS on a training split and recommend ``n`` unseen items per training user.

    Duplicate interactions and rating values are ignored. Each row includes the user and item
    vectors and an ``is_hit`` flag indicating whether the pair is in the hold-out set.
    """
    if settings.confidence is None:
        raise ValueError("implicit feedback needs a confidence")
    implicit_ratings = (
        interactions.select(*CELL_KEY)
        .dropna()
        .distinct()
        .withColumn("rating", F.lit(1.0))
    )
    train, test = split_at_random(
        implicit_ratings, replace(ALL_USERS, train_share=train_share)
    )
    model = train_als(train, settings)
    # Ranking partitions the recommendations by user, so joining on user alone avoids a reshuffle.
    recommendations = _with_hits(recommend_items(model, n, exclude=train), test)
    recommendations = recommendations.join(
        model.users.selectExpr("user_id", "features AS user_features"), "user_id"
    )
    return model.with_vectors(recommendations, ["item"])


def add_new_users(
    path: str, ratings: DataFrame, penalty: float = AlsSettings.penalty
) -> DataFrame:
    """Fold new users into a saved model and return their factors. Existing factors do not change."""
    spark = ratings.sparkSession
    new_user_factors = materialize(
        fold_in_users(load_model(spark, path), ratings, penalty)
    )
    factor_rows = new_user_factors.withColumnRenamed("user_id", "id").withColumn(
        "side", F.lit("user")
    )
    _model_table(spark, path).commit(factor_rows)
    return new_user_factors


def tune_penalty(
    split: Split,
    path: str,
    penalties: Sequence[float] = PENALTIES,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Return trial metrics per penalty and save the model with the lowest test RMSE to ``path``."""
    layout = build_layout(split.train, settings)

    def run_trial(penalty: float) -> tuple[FactorModel, Row]:
        model = train_als(split.train, replace(settings, penalty=penalty), layout)
        return model, evaluate_factors(split, model).first()

    spark = split.train.sparkSession
    models, trial_metrics = zip(
        *run_concurrently(
            spark, *(partial(run_trial, penalty) for penalty in penalties)
        )
    )
    best_index = min(
        range(len(models)), key=lambda index: trial_metrics[index].rmse or 0.0
    )
    save_model(models[best_index], path)
    trials = [
        (
            index + 1,
            float(penalty),
            metrics.n_scored,
            metrics.train_rmse,
            metrics.rmse,
            index == best_index,
        )
        for index, (penalty, metrics) in enumerate(zip(penalties, trial_metrics))
    ]
    return spark.createDataFrame(trials, TRIALS_SCHEMA)


class ResumableTraining:
    """ALS training that checkpoints after every half-step and resumes from the last checkpoint.

    Use one checkpoint directory per ratings table. Each combination of rank, penalty and seed gets
    its own subdirectory, while increasing the iteration count continues the existing run.
    """

    def __init__(
        self,
        ratings: DataFrame,
        checkpoint_dir: str,
        settings: AlsSettings = AlsSettings(),
    ) -> None:
        self.ratings = ratings
        self.settings = settings
        run_dir = f"{checkpoint_dir}/rank{settings.rank}-penalty{settings.penalty}-seed{settings.seed}"
        self.users, self.items = (
            KeyedTable(
                ratings.sparkSession,
                f"{run_dir}/{side}s",
                f"{side}_id long, {VECTOR_SCHEMA}, squared_error double, penalties double",
                [f"{side}_id"],
            )
            for side in ("user", "item")
        )

    def run(self) -> FactorModel:
        """Run the remaining iterations and return the model."""
        user_step, item_step = self.settings.half_steps(self.ratings)
        final_iteration = self.settings.iterations
        for iteration in range(max(self.items.version(), 0) + 1, final_iteration + 1):
            item_factors = self.items.read() if iteration > 1 else self._start()
            self.users.replace(user_step.fit(item_factors), iteration)
            self.items.replace(item_step.fit(self.users.read()), iteration)
        return FactorModel(
            self.users.read(final_iteration), self.items.read(final_iteration)
        )

    def convergence(self) -> DataFrame:
        """Return ``n_ratings``, ``train_rmse`` and ``objective`` per completed ``iteration``."""
        completed_iterations = min(
            max(self.items.version(), 1), self.settings.iterations
        )
        checkpoints = (
            self.items.read(iteration).withColumn("iteration", F.lit(iteration))
            for iteration in range(1, completed_iterations + 1)
        )
        return (
            reduce(DataFrame.unionByName, checkpoints)
            .groupBy("iteration")
            .agg(
                F.sum("n_ratings").alias("n_ratings"),
                F.sqrt(F.sum("squared_error") / F.sum("n_ratings")).alias("train_rmse"),
                (F.sum("squared_error") + F.sum("penalties")).alias("objective"),
            )
        )

    def _start(self) -> DataFrame:
        return materialize(
            init_item_factors(self.ratings, self.settings.rank, self.settings.seed)
        )


def _with_hits(recommendations: DataFrame, test: DataFrame) -> DataFrame:
    """Add ``is_hit`` to each recommendation, using the user ID as the only join key."""
    entries = F.collect_list(F.struct("rank", "item_id", "score")).alias("entries")
    join_condition = F.expr(
        "user_id = holder AND array_contains(entries.item_id, held)"
    )
    return (
        recommendations.groupBy("user_id")
        .agg(entries)
        .join(test.select(*CELL_KEY).toDF("holder", "held"), join_condition, "left")
        .groupBy("user_id")
        .agg(F.first("entries").alias("entries"), F.collect_list("held").alias("hits"))
        .select("user_id", F.inline("entries"), "hits")
        .withColumn("is_hit", F.array_contains("hits", F.col("item_id")))
        .drop("hits")
    )


def _model_table(spark: SparkSession, path: str, named: bool = False) -> KeyedTable:
    name_field = ", user_name string" if named else ""
    return KeyedTable(
        spark,
        path,
        f"side string, id long, {VECTOR_SCHEMA}{name_field}",
        ["side", "id"],
    )
