"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from tastemill.operators import (
    approximate,
    baskets,
    edges,
    itemsets,
    lanes,
    least_squares,
    ratings,
    scoring,
    vector_search,
)
from tastemill.plans import components, grid, joins
from tastemill.session import local_session, setting
from tests.awkward_rows import copy_with_edge_case_rows

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.log.level": "ERROR",
    # Whole-stage code generation costs more time than it saves on tables this small.
    "spark.sql.codegen.wholeStage": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))
    }
    session = local_session(settings={**TEST_SETTINGS, **checkpoint_settings})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory):
    return copy_with_edge_case_rows(small_data, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Disable auto-broadcast joins and lower size thresholds to force the large-data code paths."""
    for module, name, value in [
        (joins, "ROWS_PER_SALT", 10),
        (joins, "TILE_SIDE", 8),
        (joins, "MAX_SPLIT_KEYS", 5),
        (joins, "MAX_FILTER_KEYS", 3),
        (grid, "COLUMNS_PER_STRIP", 16),
        (components, "MAX_REMAINDER", 2),
        (scoring, "RATINGS_PER_LANE", 35),
        (scoring, "ROWS_PER_TASK", 500),
        (lanes, "TERMS_PER_CHUNK", 100),
        (lanes, "HUB_TARGETS", 3),
        (ratings, "PROLIFIC_RATINGS", 30),
        (edges, "BLOCKBUSTER_RATINGS", 12),
        (least_squares, "MAX_RATINGS_PER_TASK", 40),
        (baskets, "FIRST_ITEMS_PER_TASK", 2),
        (itemsets, "FEW_CANDIDATES", 0),
        (approximate, "ITEMS_PER_PIECE", 8),
        (vector_search, "BROADCAST_TARGETS", 16),
        (vector_search, "VECTORS_PER_TILE", 40),
    ]:
        monkeypatch.setattr(module, name, value)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "16"),
    ):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def either_route(request):
    """Run a test once with the default thresholds and once on the large-data code paths."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
