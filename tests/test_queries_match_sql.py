"""Compare every query that can be expressed in SQL against its reference SQL statement."""

import pytest
from pyspark.sql import DataFrameWriter

from tastemill.queries import (
    baskets,
    baskets_sql,
    evaluation,
    evaluation_sql,
    loading,
    loading_sql,
    ratings,
    ratings_sql,
    recommendations,
    recommendations_sql,
    similarity,
    similarity_sql,
    streams,
    streams_sql,
)
from tastemill.session import setting
from tests.comparison import assert_same_table, run_sql
from tests.support import get_physical_plan

STATEMENTS = {
    loading.read_ratings: loading_sql.VALID_RATINGS,
    loading.load_ratings_strict: loading_sql.FILE_VALIDATION_RESULTS,
    loading.read_catalog: loading_sql.CATALOG_TITLES,
    loading.read_preferences: loading_sql.CURRENT_PREFERENCES,
    loading.encode_named_ratings: loading_sql.ENCODED_RATINGS,
    loading.extend_user_dictionary: loading_sql.EXTENDED_DICTIONARY,
    loading.apply_preference_updates: loading_sql.UPDATED_PREFERENCES,
    loading.merge_rating_files: loading_sql.MERGED_RATINGS,
    ratings.dedupe_ratings: ratings_sql.AVERAGED_RATINGS,
    ratings.user_mean_ratings: ratings_sql.USER_MEANS,
    ratings.movie_rater_counts: ratings_sql.MOVIE_RATER_COUNTS,
    ratings.center_ratings: ratings_sql.CENTERED_RATINGS,
    ratings.item_rating_vectors: ratings_sql.ITEM_VECTORS,
    ratings.sql_preview: ratings_sql.FIRST_RATINGS,
    ratings.user_movie_grid: ratings_sql.USER_MOVIE_GRID,
    similarity.movie_pair_statistics: similarity_sql.PAIR_STATISTICS,
    similarity.adjusted_cosine_similarity: similarity_sql.ADJUSTED_COSINE,
    similarity.dense_cosine_similarity: similarity_sql.DENSE_COSINE,
    similarity.city_block_similarity: similarity_sql.CITY_BLOCK,
    similarity.item_pearson_similarity: similarity_sql.ITEM_PEARSON,
    similarity.user_pearson_similarity: similarity_sql.USER_PEARSON,
    similarity.symmetrize_similarity: similarity_sql.SIMILARITY_GRAPH,
    similarity.top_k_neighbors: similarity_sql.MOVIE_NEIGHBORS,
    similarity.nearest_users: similarity_sql.NEAREST_USERS,
    similarity.similar_movies_with_titles: similarity_sql.SIMILAR_TITLES,
    similarity.export_item_similarity: similarity_sql.ORDERED_SIMILARITY,
    similarity.refresh_item_similarity: similarity_sql.REFRESHED_SIMILARITY,
    similarity.user_taste_groups: similarity_sql.TASTE_GROUPS,
    similarity.approx_overlapping_users: similarity_sql.OVERLAPPING_USERS,
    recommendations.recommend_item_knn: recommendations_sql.NEIGHBORHOOD_LISTS,
    recommendations.recommendation_coverage: recommendations_sql.CATALOG_COVERAGE,
    recommendations.predict_item_knn: recommendations_sql.NEIGHBORHOOD_PREDICTIONS,
    recommendations.pooled_movie_scores: recommendations_sql.POOLED_SCORES,
    recommendations.predictions_for_users: recommendations_sql.REQUESTED_USER_PREDICTIONS,
    recommendations.candidate_neighbors: recommendations_sql.REQUESTED_NEIGHBORS,
    recommendations.running_weighted_score: recommendations_sql.RUNNING_SCORES,
    recommendations.serve_requests: recommendations_sql.SERVED_LISTS,
    recommendations.recommend_item_pearson: recommendations_sql.ITEM_PEARSON_LISTS,
    recommendations.item_cf_matrix_job: recommendations_sql.POOLED_LISTS,
    recommendations.item_cf_sql_job: recommendations_sql.FIVE_NEIGHBOR_SCORES,
    recommendations.complete_rating_matrix: recommendations_sql.COMPLETED_MATRIX,
    recommendations.item_based_job: recommendations_sql.CITY_BLOCK_LISTS,
    recommendations.item_based_requests_job: recommendations_sql.REQUESTED_CITY_BLOCK_LISTS,
    recommendations.user_based_job: recommendations_sql.USER_BASED_LISTS,
    baskets.read_baskets: baskets_sql.BASKET_SETS,
    baskets.export_pruned_baskets: baskets_sql.PRUNED_BASKETS,
    baskets.product_frequencies: baskets_sql.PRODUCT_FREQUENCIES,
    baskets.itemsets_of_size: baskets_sql.BASKET_TRIPLES,
    baskets.frequent_itemsets: baskets_sql.FREQUENT_ITEMSETS,
    baskets.closed_itemsets: baskets_sql.CLOSED_ITEMSETS,
    baskets.long_frequent_itemsets: baskets_sql.LONG_ITEMSETS,
    baskets.association_rules_job: baskets_sql.ASSOCIATION_RULES,
    baskets.rule_lift: baskets_sql.RULE_LIFT,
    baskets.category_rules: baskets_sql.CATEGORY_RULES,
    baskets.liked_movie_rules: baskets_sql.LIKED_MOVIE_RULES,
    baskets.rule_holdout_confidence: baskets_sql.HOLDOUT_CONFIDENCE,
    baskets.rule_threshold_sweep: baskets_sql.THRESHOLD_SWEEP,
    baskets.bought_together: baskets_sql.BOUGHT_TOGETHER,
    baskets.basket_completion: baskets_sql.BASKET_SUGGESTIONS,
    baskets.product_families: baskets_sql.PRODUCT_FAMILIES,
    evaluation.holdout_split: evaluation_sql.HOLDOUT_SPLIT,
    evaluation.evaluate_mean_baselines: evaluation_sql.BASELINE_ERRORS,
    evaluation.evaluate_item_based: evaluation_sql.CITY_BLOCK_ERROR,
    evaluation.evaluate_item_pearson: evaluation_sql.ITEM_PEARSON_ERROR,
    evaluation.evaluate_item_knn: evaluation_sql.ITEM_KNN_ERROR,
    evaluation.evaluate_user_based: evaluation_sql.USER_BASED_ERROR,
    evaluation.neighborhood_size_sweep: evaluation_sql.ERROR_BY_NEIGHBORHOOD_SIZE,
    evaluation.evaluate_top_n_hits: evaluation_sql.TOP_TEN_HITS,
    evaluation.evaluate_by_time: evaluation_sql.BACKTEST_ERROR,
    streams.stream_ingest_ratings: streams_sql.INGESTED_LINES,
    streams.stream_user_means: streams_sql.RUNNING_USER_MEANS,
    streams.stream_latest_ratings: streams_sql.LATEST_RATINGS,
    streams.stream_weekly_chart: streams_sql.WEEKLY_CHART,
    streams.stream_item_similarity: streams_sql.CO_RATED_CITY_BLOCK,
    streams.stream_pair_rules: streams_sql.PAIR_RULES,
    streams.stream_preference_updates: streams_sql.STREAMED_PREFERENCES,
    streams.stream_score_requests: streams_sql.REQUEST_ANSWERS,
}

# Together, these queries cover every code path that depends on input size.
SIZE_DEPENDENT_QUERIES = [
    ratings.center_ratings,
    similarity.city_block_similarity,
    similarity.user_taste_groups,
    similarity.approx_overlapping_users,
    recommendations.recommend_item_knn,
    recommendations.predict_item_knn,
    recommendations.recommend_item_pearson,
    recommendations.item_based_job,
    recommendations.user_based_job,
    recommendations.serve_requests,
    baskets.basket_completion,
    evaluation.evaluate_item_based,
    evaluation.evaluate_item_pearson,
]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [name for name in UNSCALABLE_OPERATORS if name in plan]


@pytest.fixture(autouse=True)
def check_every_stored_plan(monkeypatch):
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, path):
        assert_scalable(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)


def assert_query_matches_sql(query, spark, data_dir):
    result = query(spark, data_dir)
    assert_scalable(result)
    expected = run_sql(STATEMENTS[query], data_dir)
    assert expected.num_rows
    assert_same_table(result.toArrow(), expected)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, awkward_data, query):
    assert_query_matches_sql(query, spark, awkward_data)


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_input_code_paths_match_reference_sql(
    spark, awkward_data, as_if_huge, query
):
    assert_query_matches_sql(query, spark, awkward_data)


@pytest.mark.parametrize(
    "query", [streams.stream_weekly_chart, loading.merge_rating_files]
)
def test_result_is_independent_of_time_zone_and_ansi_mode(spark, awkward_data, query):
    with (
        setting(spark, "spark.sql.session.timeZone", "Pacific/Auckland"),
        setting(spark, "spark.sql.ansi.enabled", "false"),
    ):
        assert_query_matches_sql(query, spark, awkward_data)
