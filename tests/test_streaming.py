"""Test streaming jobs with out-of-order micro-batches, mid-batch failures and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tastemill.operators.als import AlsSettings
from tastemill.queries import inputs, streams_sql
from tastemill.sources.keyed_table import KeyedTable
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
from tests.comparison import assert_same_table, run_sql
from tests.support import collect_tuples, collect_vectors, write_lines

SCHEMAS = {"ratings": RATING_LOG_SCHEMA, "rec_requests": REQUESTS_SCHEMA}
INITIAL_STATE_LOADERS = {
    PreferenceUpdates: inputs.preference_store,
    RequestScorer: inputs.rating_log,
}


@pytest.fixture
def run_with_a_stop(spark, awkward_data, tmp_path, monkeypatch):
    def run(make_job, table):
        rows = pq.read_table(inputs.path(awkward_data, table))
        source_dir = tmp_path / "arrivals.parquet"
        source_dir.mkdir()
        shuffled_indices = np.random.default_rng(0).permutation(len(rows))
        for file_index, row_indices in enumerate(np.array_split(shuffled_indices, 3)):
            pq.write_table(rows.take(row_indices), source_dir / f"{file_index}.parquet")

        def run_job():
            job = make_job(spark, f"{tmp_path}/job")
            if make_job in INITIAL_STATE_LOADERS:
                job.seed(INITIAL_STATE_LOADERS[make_job](spark, awkward_data))
            if table in SCHEMAS:
                job.catch_up(
                    stream_table(
                        spark, str(source_dir), SCHEMAS[table], files_per_batch=1
                    )
                )
            else:
                job.catch_up(stream_lines(spark, str(source_dir), files_per_batch=1))
            return job

        original_commit = KeyedTable.commit
        interrupted_paths = []

        def commit_then_fail(self, changes, version=None):
            if original_commit(self, changes, version) and version == 2:
                interrupted_paths.append(self.path)
                raise RuntimeError("stopped on purpose")

        # Inject one failure after each table commit in the second micro-batch.
        monkeypatch.setattr(KeyedTable, "commit", commit_then_fail)
        while True:
            try:
                job = run_job()
            except StreamingQueryException as error:
                assert "stopped on purpose" in str(error)
            else:
                assert interrupted_paths
                return job

    return run


@pytest.mark.parametrize(
    ("make_job", "table", "statement"),
    [
        pytest.param(*case, id=case[0].__name__)
        for case in [
            (UserMeans, "ratings", streams_sql.RUNNING_USER_MEANS),
            (LatestRatings, "ratings", streams_sql.LATEST_RATINGS),
            (WeeklyChart, "ratings", streams_sql.WEEKLY_CHART),
            (ItemSimilarity, "ratings", streams_sql.CO_RATED_CITY_BLOCK),
            (PairRules, "basket_lines", streams_sql.PAIR_RULES),
            (PreferenceUpdates, "preference_lines", streams_sql.STREAMED_PREFERENCES),
            (RequestScorer, "rec_requests", streams_sql.REQUEST_ANSWERS),
        ]
    ],
)
def test_restarted_job_matches_batch_result(
    run_with_a_stop, awkward_data, make_job, table, statement
):
    expected = run_sql(statement, awkward_data)
    result = rename_item_to_movie(run_with_a_stop(make_job, table).result())
    if "item_id" in expected.column_names:
        result = result.withColumnRenamed("movie_id", "item_id")
    assert_same_table(result.select(*expected.column_names).toArrow(), expected)


def test_streamed_item_factors_match_als_half_step_on_all_ratings(
    spark, run_with_a_stop, awkward_data
):
    settings = AlsSettings(rank=3, iterations=1, penalty=0.1)
    model = run_with_a_stop(
        lambda *args: FactorUpdates(*args, settings), "ratings"
    ).model()
    ratings = inputs.movie_ratings(spark, awkward_data)
    expected = collect_vectors(
        settings.half_step(ratings, "item_id").fit(model.users), "item_id"
    )
    actual = collect_vectors(model.items, "item_id")
    assert model.score(ratings).count() == ratings.count()
    for item, factors in expected.items():
        assert actual[item] == pytest.approx(factors, abs=1e-4)


def test_ingest_writes_each_line_exactly_once_on_batch_replay(spark, tmp_path):
    def run_job():
        job = RatingIngest(spark, f"{tmp_path}/job")
        job.catch_up(stream_lines(spark, f"{tmp_path}/in"))
        return job

    write_lines(tmp_path / "in/a.csv", ["1,10,4", "1,10,4", "user,movie,rating"])
    run_job()
    for commit_file in (tmp_path / "job/checkpoint/commits").iterdir():
        commit_file.unlink()
    write_lines(tmp_path / "in/b.csv", ["2,10,NaN", "2,20,3"])
    run_job()
    job = run_job()
    assert collect_tuples(job.ratings(), "user_id", "rating") == [
        (1, 4.0),
        (1, 4.0),
        (2, 3.0),
    ]
    assert collect_tuples(job.quarantine(), "line", "status") == [
        ("2,10,NaN", "bad_rating"),
        ("user,movie,rating", "bad_user"),
    ]


def test_rules_are_added_and_retracted_as_counts_change(spark, tmp_path):
    job = PairRules(spark, f"{tmp_path}/job")
    rules_per_batch = []
    for file_index, lines in enumerate([["A,B", "A,B", "A"], ["B"], ["A"] * 18]):
        write_lines(tmp_path / f"in/{file_index}", lines)
        result = job.catch_up(stream_lines(spark, f"{tmp_path}/in"))
        rules_per_batch.append(collect_tuples(result, "antecedent", "consequent"))
    assert rules_per_batch == [[], [("A", "B"), ("B", "A")], [("B", "A")]]


def test_preference_updates_require_line_numbers(spark, tmp_path):
    write_lines(tmp_path / "in/a", ["1,1,3"])
    with pytest.raises(StreamingQueryException, match="need a line_no"):
        PreferenceUpdates(spark, f"{tmp_path}/job").catch_up(
            stream_lines(spark, f"{tmp_path}/in")
        )
