"""Load and merge input files into persistent tables.

Each store is seeded once and then commits only changed rows. Merges are therefore idempotent:
reapplying a file, or retrying after an interruption, produces the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.folders import replacing, validate_output_path
from tastemill.operators.dictionary import new_dictionary_entries, user_dictionary
from tastemill.operators.ratings import (
    CELL_KEY,
    center_ratings,
    latest_ratings,
    filter_valid_ratings,
)
from tastemill.operators.similarity import (
    MIN_NORM,
    PAIR_KEY,
    Axis,
    cosine,
    join_colocated_pair_terms,
    sum_per_pair,
)
from tastemill.plans.joins import filter_by_keys, lookup
from tastemill.plans.scratch import materialize
from tastemill.plans.sizing import fits_broadcast
from tastemill.sources.formats import parse_ratings
from tastemill.sources.keyed_table import DELETED_COLUMN, KeyedTable
from tastemill.sources.lines import (
    is_line_table,
    is_well_formed,
    get_malformed_lines,
    read_lines,
)
from tastemill.sources.readers import read_preference_changes, read_ratings

SEED_VERSION = 0

RATING_SCHEMA = "user_id long, item_id long, rating double"
SIMILARITY_SCHEMA = (
    "id_a long, id_b long, n_common long, similarity double,"
    " dot double, norm_sq_a double, norm_sq_b double, n_off_mean_a long, n_off_mean_b long"
)


@dataclass(frozen=True)
class StrictLoadResult:
    """Per-file validation results, ratings from the accepted files, and all malformed lines."""

    files: DataFrame
    ratings: DataFrame
    bad_lines: DataFrame


def load_files_strict(spark: SparkSession, path: str, output: str) -> StrictLoadResult:
    """Load rating files, rejecting any file that has a malformed line (including a header).

    Overwrites the Parquet tables ``output/ratings`` and ``output/bad_lines``. Malformed lines from
    text files also get ``line_in_file``, their 1-based line number within the file.
    """
    for name in ("ratings", "bad_lines"):
        validate_output_path(spark, path, f"{output}/{name}")
    parsed = parse_ratings(read_lines(spark, path))
    is_malformed = ~is_well_formed()
    file_stats = parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_malformed).alias("n_bad"),
        F.min(F.when(is_malformed, F.col("line_no"))).alias("first_bad_line_no"),
        (F.min("line_no") - 1).alias("lines_before"),
    )
    file_stats = materialize(file_stats.withColumn("accepted", F.col("n_bad") == 0))
    accepted = lookup(
        parsed,
        file_stats.filter("accepted"),
        "file_name",
        "left_semi",
        demand="n_lines",
    )
    bad_lines = get_malformed_lines(parsed)
    if not is_line_table(path):
        line_in_file = (F.col("line_no") - F.col("lines_before")).alias("line_in_file")
        with_file_stats = lookup(bad_lines, file_stats, "file_name", demand="n_bad")
        bad_lines = with_file_stats.select(*bad_lines.columns, line_in_file)

    def overwrite_table(df: DataFrame, name: str) -> DataFrame:
        with replacing(spark, f"{output}/{name}") as folder:
            df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(f"{output}/{name}")

    return StrictLoadResult(
        file_stats.drop("lines_before"),
        overwrite_table(accepted.drop("line", "status"), "ratings"),
        overwrite_table(bad_lines, "bad_lines"),
    )


class UserDictionary:
    """An append-only mapping from user ids to stable, dense indexes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, "user_id long, user_index long", ["user_id"]
        )

    def seed(self, ratings: DataFrame) -> None:
        """Index the users in ``ratings`` from 0, unless the dictionary already exists."""
        if not self.table.exists():
            self.table.commit(user_dictionary(ratings, "user_id"))

    def apply_file(self, path: str) -> DataFrame:
        """Append new users from a preference file and return all entries, flagged by ``is_new``."""
        existing = self.table.read()
        users = read_preference_changes(self.table.spark, path)
        self.table.commit(new_dictionary_entries(existing, users, "user_id"))
        return self.table.read().withColumn(
            "is_new", F.col("user_index") >= existing.count()
        )


class PreferenceStore:
    """A table with one rating per user and item, updated from preference files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, RATING_SCHEMA, CELL_KEY)

    def seed(self, preferences: DataFrame) -> None:
        """Initialise the store from ``preferences``, unless it already exists."""
        self.table.commit(preferences, SEED_VERSION)

    def pending_changes(self, path: str) -> DataFrame:
        """Diff a file against the store. ``status`` is "inserted", "updated" or "deleted"."""
        stored = self.table.read().withColumnRenamed("rating", "stored")
        status = (
            F.when(F.isnull("rating"), "deleted")
            .when(F.isnull("stored"), "inserted")
            .otherwise("updated")
        )
        return materialize(
            read_preference_changes(self.table.spark, path)
            .join(stored, CELL_KEY, "left")
            .filter(~F.col("rating").eqNullSafe(F.col("stored")))
            .select(
                *CELL_KEY,
                "rating",
                status.alias("status"),
                F.isnull("rating").alias(DELETED_COLUMN),
            )
        )

    def apply_file(self, path: str) -> DataFrame:
        """Merge a file and return all rows, each marked "inserted", "updated" or "unchanged"."""
        changes = self.pending_changes(path)
        self.table.commit(changes)
        with_status = self.table.read().join(
            changes.select(*CELL_KEY, "status"), CELL_KEY, "left"
        )
        return with_status.fillna({"status": "unchanged"})


class CurrentRatings:
    """The latest rating per user and item, merged from the log and from rating files.

    Timestamp ties are broken by source (file over log), then by the higher rating.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, f"{RATING_SCHEMA}, rated_at timestamp, source string", CELL_KEY
        )

    def seed(self, rating_log: DataFrame) -> None:
        """Initialise the table from the log's latest valid ratings, unless it already exists."""
        latest = latest_ratings(filter_valid_ratings(rating_log)).withColumn(
            "source", F.lit("log")
        )
        self.table.commit(latest, SEED_VERSION)

    def merge_files(self, path: str) -> DataFrame:
        """Upsert ratings that are new or supersede the stored ones, and return the table."""
        ratings = read_ratings(self.table.spark, path, numbered=False)
        incoming = latest_ratings(ratings).withColumn("source", F.lit("file"))
        stored = self.table.read().select(
            *CELL_KEY, self._precedence().alias("to_beat")
        )
        should_upsert = F.isnull("to_beat") | (self._precedence() > F.col("to_beat"))
        self.table.commit(incoming.join(stored, CELL_KEY, "left").filter(should_upsert))
        return self.table.read()

    @staticmethod
    def _precedence() -> Column:
        return F.struct(
            "rated_at", (F.col("source") == "file").alias("is_file"), "rating"
        )


class SimilarityStore:
    """A preference store with adjusted-cosine item similarities and their running sums."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.preferences = PreferenceStore(spark, f"{folder}/preferences")
        self.table = KeyedTable(
            spark, f"{folder}/similarity", SIMILARITY_SCHEMA, PAIR_KEY
        )

    def seed(self, preferences: DataFrame) -> None:
        """Store the finite ``preferences`` and their similarities, unless they already exist."""
        self.preferences.seed(filter_valid_ratings(preferences))
        self._catch_up()

    def apply_file(self, path: str) -> DataFrame:
        """Merge a preference file and return similarities equivalent to a full recomputation."""
        self.preferences.table.commit(self.preferences.pending_changes(path))
        self._catch_up()
        return self.table.read().select(*PAIR_KEY, "n_common", "similarity")

    def _catch_up(self) -> None:
        """Commit similarities for each pending preference version, resuming if interrupted.

        A changed rating shifts the user's mean, and therefore all of that user's terms. Their old
        terms are subtracted from the sums and their new ones added; other users are not recomputed.
        """
        ratings = self.preferences.table
        for version in range(self.table.version() + 1, ratings.version() + 1):
            if version == SEED_VERSION:
                sums = _pair_sums(_with_sign(ratings.read(version), 1))
            else:
                changed_keys = ratings.keys_of(version)
                old_ratings, new_ratings = (
                    _with_sign(
                        materialize(
                            filter_by_keys(ratings.read(as_of), changed_keys, "user_id")
                        ),
                        sign,
                    )
                    for as_of, sign in ((version - 1, -1), (version, 1))
                )
                sums = self._with_stored(
                    materialize(_pair_sums(old_ratings.union(new_ratings)))
                )
            # Subtracting terms leaves floating-point error, so use the counts to detect zero norms.
            similarity = F.when(F.least("n_off_mean_a", "n_off_mean_b") > 0, cosine())
            derived_columns = {
                "similarity": similarity,
                DELETED_COLUMN: F.col("n_common") == 0,
            }
            self.table.commit(sums.withColumns(derived_columns), version)

    def _with_stored(self, deltas: DataFrame) -> DataFrame:
        """Add each pair's stored sums to its ``deltas``, shuffling the table at most once."""
        stored = self.table.read()
        pairs = deltas.select(*PAIR_KEY)
        sum_columns = deltas.drop(*PAIR_KEY).columns
        if fits_broadcast(pairs):
            stored = lookup(
                filter_by_keys(stored, pairs, "id_a"), pairs, PAIR_KEY, "left_semi"
            )
        stored = stored.select(
            *PAIR_KEY, *(F.col(name).alias(f"stored_{name}") for name in sum_columns)
        )
        sums = (
            F.expr(f"{name} + coalesce(stored_{name}, 0) AS {name}")
            for name in sum_columns
        )
        return deltas.join(stored, PAIR_KEY, "left").select(*PAIR_KEY, *sums)


def _with_sign(ratings: DataFrame, sign: int) -> DataFrame:
    """Mean-centre the ratings and add ``sign`` and a ``history`` key of (user_id, sign)."""
    signed_ratings = center_ratings(ratings).withColumn(
        "sign", F.lit(sign).cast("byte")
    )
    history = F.struct("user_id", "sign").alias("history")
    return signed_ratings.select(history, "item_id", "n_ratings", "centered", "sign")


def _pair_sums(signed_ratings: DataFrame) -> DataFrame:
    """Self-join the ratings on ``history`` and sum the signed similarity terms per item pair."""
    a, b = F.col("value_a"), F.col("value_b")
    terms = {
        "n_common": F.lit(1),
        "dot": a * b,
        "norm_sq_a": a * a,
        "norm_sq_b": b * b,
        "n_off_mean_a": (F.abs(a) >= MIN_NORM).cast("int"),
        "n_off_mean_b": (F.abs(b) >= MIN_NORM).cast("int"),
    }
    axis = Axis("item_id", "history")
    pairs = join_colocated_pair_terms(
        signed_ratings, signed_ratings, axis, "n_ratings", value="centered", sign="sign"
    )
    sums = (F.sum(F.col("sign_a") * term).alias(name) for name, term in terms.items())
    return sum_per_pair(pairs, *sums)
