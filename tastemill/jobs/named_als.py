"""Train an ALS model on a ratings file keyed by user name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.jobs.factor_models import load_factors, save_model
from tastemill.jobs.preference_lists import create_id_table
from tastemill.operators.als import (
    CLOSE_FIT_SETTINGS,
    AlsSettings,
    FactorModel,
    train_als,
)
from tastemill.operators.als_lists import recommend_items, recommend_users
from tastemill.operators.dictionary import decode_users, encode_users, user_dictionary
from tastemill.plans.scratch import materialize
from tastemill.sources.formats import parse_named_ratings
from tastemill.sources.lines import is_well_formed, read_lines, report_malformed


@dataclass(frozen=True)
class EncodedRatings:
    """Ratings encoded with ``user_index``, the user name dictionary, and the malformed lines."""

    ratings: DataFrame
    dictionary: DataFrame
    malformed: DataFrame


@dataclass(frozen=True)
class NamedModel:
    """A factor model whose user ids are indexes into a user name dictionary."""

    factors: FactorModel
    dictionary: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NamedModel:
        """Load the latest model and dictionary saved at ``path``."""
        factors = load_factors(spark, path, named=True)
        dictionary = factors.filter("user_name IS NOT NULL").selectExpr(
            "user_name", "id AS user_index"
        )
        return cls(FactorModel.from_factors(factors.drop("user_name")), dictionary)

    def save(self, path: str) -> None:
        """Save the factor vectors together with the user names."""
        save_model(self.factors, path, self.dictionary)

    def movies_for_users(
        self, n: int = 3, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the top ``n`` movies per given user (default: all), including rated movies."""
        users = None
        if names is not None:
            entries = self.dictionary.filter(F.col("user_name").isin(list(names)))
            users = entries.select(F.col("user_index").alias("user_id"))
        return self._describe(recommend_items(self.factors, n, users))

    def users_for_movies(
        self, n: int = 3, item_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the top ``n`` users per given movie (default: all), including its raters."""
        items = create_id_table(self.factors.items.sparkSession, "item_id", item_ids)
        return self._describe(recommend_users(self.factors, n, items))

    def user_vectors(self) -> DataFrame:
        """Return the ``features`` vector for each ``user_name``."""
        decoded_users = decode_users(self.factors.users, self.dictionary)
        return decoded_users.select("user_name", "features")

    def movie_vectors(self) -> DataFrame:
        """Return the ``features`` vector for each ``item_id``."""
        return self.factors.items.select("item_id", "features")

    def _describe(self, recommendations: DataFrame) -> DataFrame:
        return decode_users(self.factors.with_vectors(recommendations), self.dictionary)


def encode_named_file(
    spark: SparkSession, path: str, strict: bool = False
) -> EncodedRatings:
    """Read ``name,movie,rating`` lines and index the user names from 0 in ascending order.

    Malformed lines are reported, and raise an error if ``strict`` is set.
    """
    parsed = parse_named_ratings(read_lines(spark, path))
    parsed = materialize(
        parsed.withColumn("line", F.when(~is_well_formed(), F.col("line")))
    )
    malformed = report_malformed(parsed, strict)
    ratings = parsed.filter(is_well_formed()).select(
        "line_no", "user_name", "item_id", "rating"
    )
    dictionary = user_dictionary(ratings)
    return EncodedRatings(encode_users(ratings, dictionary), dictionary, malformed)


def train_named_model(
    spark: SparkSession,
    path: str,
    settings: AlsSettings = CLOSE_FIT_SETTINGS,
    strict: bool = False,
) -> NamedModel:
    """Train an ALS model on the file. Ratings are not deduplicated."""
    encoded = encode_named_file(spark, path, strict)
    ratings = encoded.ratings.select(
        F.col("user_index").alias("user_id"), "item_id", "rating"
    )
    return NamedModel(train_als(materialize(ratings), settings), encoded.dictionary)
