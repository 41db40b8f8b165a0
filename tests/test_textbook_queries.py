"""Test the built-in queries against pure-Python reference implementations that use no SQL."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, product
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tastemill.operators.evaluation import rmse
from tastemill.queries import (
    baskets,
    evaluation,
    inputs,
    recommendations,
    similarity,
    streams,
)
from tests import textbook
from tests.support import create_df, collect_rankings, collect_tuples

PRODUCTS = [f"{'ABCD'[i % 4]}_{i}" for i in range(30)] + ["plain", "_odd"]


def read(data_dir, table_name, *columns):
    table = pq.read_table(inputs.path(data_dir, table_name), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result_df, expected):
    actual = collect_tuples(result_df)
    assert actual and len(actual) == len(expected)
    for row, expected_row in zip(actual, sorted(expected)):
        assert row == expected_row or row == pytest.approx(expected_row)


def find_frequent_itemsets(sales, min_support=2):
    item_counts = Counter(item for basket in sales for item in basket)
    pruned_baskets = [
        sorted(item for item in basket if item_counts[item] >= 3) for basket in sales
    ]
    supports, level = {}, [[()] for _ in pruned_baskets]
    for _ in range(5):
        level = [
            [
                (*prefix, item)
                for prefix in prefixes
                for item in items
                if not prefix or item > prefix[-1]
            ]
            for prefixes, items in zip(level, pruned_baskets)
        ]
        itemset_counts = Counter(itemset for itemsets in level for itemset in itemsets)
        supports |= {
            itemset: n for itemset, n in itemset_counts.items() if n >= min_support
        }
        level = [
            [itemset for itemset in itemsets if itemset in supports]
            for itemsets in level
        ]
    return supports


def derive_rules(supports, min_confidence_pct=10):
    return [
        (
            antecedent,
            tuple(item for item in itemset if item not in antecedent),
            n,
            n / supports[antecedent],
        )
        for itemset, n in supports.items()
        for size in range(1, len(itemset))
        for antecedent in combinations(itemset, size)
        if 100 * n >= min_confidence_pct * supports[antecedent]
    ]


def written(rule):
    return *(",".join(map(str, itemset)) for itemset in rule[:2]), *rule[2:]


@pytest.fixture(scope="module")
def sales():
    rng = random.Random(0)
    weights = [1 / (1 + i % 28) for i in range(len(PRODUCTS))]
    return [set(rng.choices(PRODUCTS, weights, k=rng.randrange(7))) for _ in range(120)]


@pytest.fixture(scope="module")
def shop(sales, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    table = pa.table({"line_no": range(len(sales)), "line": list(map(",".join, sales))})
    pq.write_table(table, inputs.path(data_dir, "basket_lines"))
    return str(data_dir)


@pytest.fixture(scope="module")
def model(small_data):
    ratings = read(small_data, "ratings", "user_id", "movie_id", "rating")
    return textbook.ItemKnn(textbook.by_user(ratings))


@pytest.fixture(scope="module")
def requests(small_data):
    return set(
        read(
            small_data, "rec_requests", "request_id", "user_id", "movie_id", "how_many"
        )
    )


@pytest.fixture(scope="module")
def preferences():
    rng = random.Random(0)
    pairs = [pair for pair in product(range(120), range(40)) if rng.random() < 0.3]
    return [
        (user, item, 1 + (user * item + rng.randrange(4)) % 9 / 2)
        for user, item in pairs
    ]


@pytest.fixture(scope="module")
def store(preferences, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("store")
    table = pa.table(
        list(map(list, zip(*preferences))), names=["user_id", "item_id", "rating"]
    )
    pq.write_table(table, inputs.path(data_dir, "preferences"))
    return str(data_dir)


@pytest.fixture(scope="module")
def split(preferences):
    sampled = [row for row in preferences if textbook.draw(f"42:u:{row[0]}") < 0.3]
    train = [row for row in sampled if textbook.draw(f"42:r:{row[0]}:{row[1]}") < 0.7]
    return textbook.by_user(train), sorted(set(sampled) - set(train))


def test_closed_itemsets(spark, shop, sales):
    supports = find_frequent_itemsets(sales)
    expected = []
    for itemset, n in supports.items():
        superset_supports = [
            m for other, m in supports.items() if set(itemset) < set(other)
        ]
        if n not in superset_supports:
            expected.append((",".join(itemset), len(itemset), n, not superset_supports))
    assert_rows(baskets.closed_itemsets(spark, shop), expected)


def test_rule_lift(spark, shop, sales):
    supports = find_frequent_itemsets(sales)
    n_baskets = sum(map(bool, sales))
    expected = [
        (*written(rule), supports[rule[1]], rule[3] * n_baskets / supports[rule[1]])
        for rule in derive_rules(supports)
    ]
    assert_rows(baskets.rule_lift(spark, shop), expected)


def test_category_rules(spark, shop, sales):
    categories = [{item[0] for item in basket if item[1] == "_"} for basket in sales]
    expected = list(map(written, derive_rules(find_frequent_itemsets(categories))))
    assert_rows(baskets.category_rules(spark, shop), expected)


def test_liked_movie_rules(spark, small_data, model):
    liked = [{item for item in row if row[item] >= 4} for row in model.matrix.values()]
    rules = derive_rules(
        find_frequent_itemsets(liked, max(3, sum(map(bool, liked)) / 200))
    )
    assert_rows(baskets.liked_movie_rules(spark, small_data), list(map(written, rules)))


def test_rule_holdout_confidence(spark, shop, sales):
    train, test, expected = [], [], []
    for line_no, basket in enumerate(sales):
        (train if textbook.draw(f"42:b:{line_no}") < 0.7 else test).append(basket)
    for rule in derive_rules(find_frequent_itemsets(train)):
        outcomes = [basket >= set(rule[1]) for basket in test if basket >= set(rule[0])]
        expected.append(
            (*written(rule), len(outcomes), fmean(outcomes) if outcomes else None)
        )
    assert_rows(baskets.rule_holdout_confidence(spark, shop), expected)


def test_rule_threshold_sweep(spark, shop, sales):
    expected = []
    for min_support, min_confidence_pct in product((2, 3, 5, 10), (10, 30, 50, 80)):
        rules = derive_rules(
            find_frequent_itemsets(sales, min_support), min_confidence_pct
        )
        items = {
            item
            for antecedent, consequent, _, _ in rules
            for item in antecedent + consequent
        }
        expected.append((min_support, min_confidence_pct, len(rules), len(items)))
    assert_rows(baskets.rule_threshold_sweep(spark, shop), expected)


def test_bought_together(spark, shop, sales):
    pairs = {
        (a[0], b[0]): metrics
        for a, b, *metrics in derive_rules(find_frequent_itemsets(sales), 0)
        if len(a + b) == 2
    }
    neighbors = textbook.find_nearest_neighbors(
        {pair: support for pair, (support, _) in pairs.items()}, 10
    )
    expected = [
        (item, rank, neighbor, *pairs[item, neighbor])
        for item in neighbors
        for rank, neighbor in enumerate(neighbors[item], 1)
    ]
    assert_rows(baskets.bought_together(spark, shop), expected)


def test_basket_completion(spark, shop, sales):
    rules = sorted(
        derive_rules(find_frequent_itemsets(sales)), key=lambda rule: rule[3]
    )
    expected = []
    for line_no, basket in enumerate(sales):
        candidates = {
            consequent[0]: confidence
            for antecedent, consequent, _, confidence in rules
            if len(consequent) == 1
            and consequent[0] not in basket
            and basket >= set(antecedent)
        }
        ranked_items = enumerate(textbook.top_n_keys(candidates, 3), 1)
        expected += [
            (line_no, rank, item, candidates[item]) for rank, item in ranked_items
        ]
    assert_rows(baskets.basket_completion(spark, shop), expected)


def test_product_families(spark, shop, sales):
    supports = find_frequent_itemsets(sales)
    edges = {a + b for a, b, _, _ in derive_rules(supports) if len(a + b) == 2}
    items = [itemset[0] for itemset in supports if len(itemset) == 1]
    components = textbook.find_connected_components(
        items, [edge for edge in edges if edge[::-1] in edges]
    )
    assert_rows(
        baskets.product_families(spark, shop), [(i, *components[i]) for i in items]
    )


def test_serve_requests(spark, small_data, model, requests):
    popular = dict(read(small_data, "hot_movies", "movie_id", "score"))
    popular = textbook.top_n_keys(
        {item: score for item, score in popular.items() if score}, len(popular)
    )
    expected = []
    for request_id, user, _, limit in requests:
        n = 10 if limit is None else limit
        recommended = model.recommend(user, n)
        excluded = {*recommended, *model.matrix.get(user, {})}
        entries = [(item, model.score(user, item), "model") for item in recommended]
        entries += [(item, None, "chart") for item in popular if item not in excluded]
        expected += [
            (request_id, rank, *entry) for rank, entry in enumerate(entries[:n], 1)
        ]
    assert_rows(recommendations.serve_requests(spark, small_data), expected)


def test_item_based_requests(spark, small_data, model, requests):
    rankings = textbook.recommend_by_city_block(
        model.matrix, 1_000, {request[1] for request in requests}
    )
    top_n = {
        id_: rankings.get(user, [])[: 10 if n is None else n]
        for id_, user, _, n in requests
    }
    result_df = recommendations.item_based_requests_job(spark, small_data)
    assert collect_rankings(result_df, "request_id", "movie_id") == {
        id_: items for id_, items in top_n.items() if items
    }


def test_stream_score_requests(spark, small_data, model, requests):
    def get_score_and_source(user, item):
        if item in model.matrix.get(user, {}):
            return model.matrix[user][item], "rated"
        return model.score(user, item), (
            "model" if model.evidence(user, item) else "none"
        )

    expected = [
        (request_id, *get_score_and_source(user, item))
        for request_id, user, item, _ in requests
    ]
    assert_rows(streams.stream_score_requests(spark, small_data), expected)


def test_running_weighted_score(spark, small_data, model, requests):
    expected = []
    for user, item in {request[1:3] for request in requests}:
        terms = []
        for neighbor, term in reversed(model.evidence(user, item).items()):
            terms.append(term)
            expected.append(
                (user, item, len(terms), neighbor, *term, textbook.weighted_mean(terms))
            )
    assert_rows(recommendations.running_weighted_score(spark, small_data), expected)


def test_recommendation_coverage(spark, small_data, model):
    catalog = {item for (item,) in read(small_data, "movies", "movie_id")}
    rec_counts = Counter(
        item for user in model.matrix for item in model.recommend(user, 10, catalog)
    )
    rating_counts = Counter(item for row in model.matrix.values() for item in row)
    expected = [(item, rec_counts[item], rating_counts[item]) for item in catalog]
    assert_rows(recommendations.recommendation_coverage(spark, small_data), expected)


def test_similar_movies_with_titles(spark, small_data, model):
    movies = read(small_data, "movies", "movie_id", "title")
    titles = dict(movies) | dict(
        sorted(row for row in movies if row[1] is not None)[::-1]
    )
    co_ratings = textbook.get_co_ratings(model.matrix)
    cosines = {
        pair: cosine
        for pair, cosine in model.cosines.items()
        if len(co_ratings[pair]) >= 5 and titles.keys() >= set(pair)
    }
    expected = [
        (
            item,
            rank,
            neighbor,
            titles[neighbor],
            len(co_ratings[item, neighbor]),
            cosines[item, neighbor],
        )
        for item, neighbors in textbook.find_nearest_neighbors(
            cosines, 10, above=0.3
        ).items()
        for rank, neighbor in enumerate(neighbors, 1)
    ]
    assert_rows(similarity.similar_movies_with_titles(spark, small_data), expected)


def test_item_pearson_similarity(spark, small_data, model):
    correlations = textbook.pearson(textbook.transpose(model.matrix))
    actual = similarity.item_pearson_similarity(spark, small_data).collect()
    co_ratings = textbook.get_co_ratings(model.matrix)
    assert {row[:2]: row[2] for row in actual} == {
        k: len(co_ratings[k]) for k in co_ratings if k[0] < k[1]
    }
    assert {row[:2]: row[3] for row in actual if row[3] is not None} == pytest.approx(
        {pair: value for pair, value in correlations.items() if pair[0] < pair[1]},
        abs=1e-6,
    )


def test_user_taste_groups(spark, small_data):
    matrix = textbook.by_user(
        read(small_data, "preferences", "user_id", "item_id", "rating")
    )
    neighbors = textbook.find_nearest_neighbors(textbook.pearson(matrix), 3, above=0)
    components = textbook.find_connected_components(
        matrix, [(user, other) for user in neighbors for other in neighbors[user]]
    )
    expected = [(user, *component) for user, component in components.items()]
    assert_rows(similarity.user_taste_groups(spark, small_data), expected)


def compute_error_metrics(test, predict):
    predictions = [(predict(user, item), rating) for user, item, rating in test]
    squared_errors = [
        (score - rating) ** 2 for score, rating in predictions if score is not None
    ]
    return len(test), len(squared_errors), math.sqrt(fmean(squared_errors))


def make_pearson_predictor(matrix, k):
    """Build a rating predictor using each row's ``k`` nearest neighbors by Pearson correlation."""
    correlations = textbook.pearson(matrix)
    neighbors = textbook.find_nearest_neighbors(correlations, k)
    ratings = [rating for row in matrix.values() for rating in row.values()]

    def predict(row_id, col_id):
        rated_neighbors = (
            other for other in neighbors.get(row_id, []) if col_id in matrix[other]
        )
        terms = [
            (correlations[row_id, other], matrix[other][col_id])
            for other in rated_neighbors
        ]
        mean = textbook.weighted_mean(terms, 2)
        return None if mean is None else min(max(mean, min(ratings)), max(ratings))

    return predict


def test_rmse_excludes_ratings_without_predictions(spark):
    test_df = create_df(spark, [(1, 1, 4.0), (1, 2, 1.0), (2, 1, 5.0)])
    scores_df = create_df(spark, [(1, 1, 3.0), (1, 2, 8.0), (9, 9, 0.0)]).toDF(
        *test_df.columns[:2], "score"
    )
    assert collect_tuples(rmse(scores_df, test_df)) == [(3, 2, 5.0)]


def test_evaluate_mean_baselines(spark, store, split):
    train, test = split
    global_mean = fmean(rating for row in train.values() for rating in row.values())
    user_means, item_means = (
        {key: fmean(row.values()) for key, row in matrix.items()}
        for matrix in (train, textbook.transpose(train))
    )
    expected = [
        ("global_mean", *compute_error_metrics(test, lambda user, item: global_mean)),
        (
            "user_mean",
            *compute_error_metrics(test, lambda user, item: user_means.get(user)),
        ),
        (
            "item_mean",
            *compute_error_metrics(test, lambda user, item: item_means.get(item)),
        ),
    ]
    assert_rows(evaluation.evaluate_mean_baselines(spark, store), expected)


def test_evaluate_item_recommenders(spark, store, split):
    train, test = split
    ratings_by_item = textbook.transpose(train)
    predict_pearson = make_pearson_predictor(ratings_by_item, len(ratings_by_item))
    for query, predict in [
        (evaluation.evaluate_item_knn, textbook.ItemKnn(train).score),
        (
            evaluation.evaluate_item_pearson,
            lambda user, item: predict_pearson(item, user),
        ),
        (
            evaluation.evaluate_item_based,
            lambda user, item: textbook.city_block_score(
                train[user], ratings_by_item, item
            ),
        ),
    ]:
        assert_rows(query(spark, store), [compute_error_metrics(test, predict)])


def test_evaluate_user_neighborhoods(spark, store, split):
    train, test = split
    expected = [
        (k, *compute_error_metrics(test, make_pearson_predictor(train, k)))
        for k in (3, 5, 10, 20, 50)
    ]
    assert_rows(evaluation.neighborhood_size_sweep(spark, store), expected)
    assert_rows(evaluation.evaluate_user_based(spark, store), [expected[0][1:]])


def test_evaluate_als_excludes_cold_start_users_and_items(spark, store, split):
    train, test = split
    ratings_by_item = textbook.transpose(train)
    metrics = evaluation.evaluate_als(spark, store).first()
    assert metrics.n_test == len(test)
    assert metrics.n_scored == sum(
        user in train and item in ratings_by_item for user, item, _ in test
    )


def test_evaluate_top_n_hits(spark, store, split):
    model, expected = textbook.ItemKnn(split[0]), []
    for user, liked in textbook.by_user(row for row in split[1] if row[2] >= 4).items():
        hits = len(liked.keys() & model.recommend(user, 10))
        expected.append((user, len(liked), hits, hits / len(liked)))
    assert_rows(evaluation.evaluate_top_n_hits(spark, store), expected)


def test_evaluate_by_time(spark, small_data):
    ratings = read(small_data, "ratings", "user_id", "movie_id", "rating", "rated_at")
    ratings = [row for row in ratings if None not in row and math.isfinite(row[2])]
    cutoff = max(row[3] for row in ratings) - timedelta(hours=720)
    train = textbook.by_user(row[:3] for row in ratings if row[3] < cutoff)
    holdout = textbook.by_user(
        row[:3] for row in ratings if row[1] not in train.get(row[0], {})
    )
    test = [
        (user, *item_rating)
        for user, row in holdout.items()
        for item_rating in row.items()
    ]
    expected = compute_error_metrics(test, textbook.ItemKnn(train).score)
    assert_rows(evaluation.evaluate_by_time(spark, small_data), [expected])
