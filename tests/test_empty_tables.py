"""Queries whose plans depend on counts or min/max values must handle empty input tables."""

import pyarrow.parquet as pq
import pytest

from tastemill.queries import (
    baskets,
    evaluation,
    factors,
    inputs,
    recommendations,
    similarity,
)
from tests.awkward_rows import EDGE_CASE_LINES, EDGE_CASE_ROWS
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def empty_data(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in [*EDGE_CASE_ROWS, *EDGE_CASE_LINES]:
        schema = pq.read_schema(inputs.path(small_data, table_name))
        pq.write_table(schema.empty_table(), inputs.path(data_dir, table_name))
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        baskets.product_families,
        factors.als_named_users_job,
        recommendations.hybrid_recommendations,
        recommendations.serve_requests,
        recommendations.user_based_job,
        similarity.export_item_similarity,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert collect_tuples(query(spark, empty_data)) == []


def test_error_metrics_are_null_for_empty_input(spark, empty_data):
    assert collect_tuples(evaluation.evaluate_als(spark, empty_data)) == [
        (0, 0, None, None)
    ]
