import math
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth

from tastemill.operators import itemsets, rules
from tastemill.operators.baskets import basket_itemsets, itemsets_of_size
from tastemill.operators.rules import RuleThresholds, association_rules
from tastemill.plans.joins import allow_copartitioned_joins
from tastemill.queries import baskets as queries, inputs
from tests.support import (
    create_df,
    collect_dict,
    get_physical_plan,
    random_baskets,
    collect_tuples,
)

SAMPLE_BASKETS = ["ABC", "ABC", "ABD", "ACD", "B", "AE"]


def create_baskets_df(spark, baskets):
    rows = [(basket_id, sorted(basket)) for basket_id, basket in enumerate(baskets)]
    return create_df(spark, rows, "basket_id long, items array<string>")


def collect_supports(df):
    rows = df.select("itemset", "support").collect()
    result = {tuple(itemset): support for itemset, support in rows}
    assert len(result) == len(rows)
    return result


def count_frequent_itemsets(baskets, max_size, min_support=1):
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, (max_size or len(basket)) + 1)
        for subset in combinations(basket, size)
    )
    return {subset: n for subset, n in counts.items() if n >= min_support}


@pytest.mark.parametrize("size", [1, 3, 7])
def test_itemsets_of_size_enumerates_each_combination_once(spark, as_if_huge, size):
    actual = collect_tuples(
        itemsets_of_size(create_baskets_df(spark, ["ABCDEF", ""]), size), "itemset"
    )
    assert actual == [(list(subset),) for subset in combinations("ABCDEF", size)]


def test_basket_itemsets_enumerates_all_sizes_up_to_limit(spark):
    actual = collect_tuples(
        basket_itemsets(create_baskets_df(spark, ["ABCDEF", "A"])), "itemset"
    )
    assert Counter(tuple(itemset) for (itemset,) in actual) == count_frequent_itemsets(
        ["ABCDEF", "A"], 5
    )


@pytest.mark.parametrize("max_size", [1, 3, None])
def test_mining_matches_brute_force(spark, either_route, max_size):
    baskets = random_baskets(200)
    frequent_df = itemsets.frequent_itemsets(
        create_baskets_df(spark, baskets), 4, 1, max_size
    )
    assert collect_supports(frequent_df) == count_frequent_itemsets(
        baskets, max_size, 4
    )


def test_mining_matches_fp_growth(spark):
    baskets_df = create_baskets_df(spark, random_baskets(300, seed=1))
    model = FPGrowth(minSupport=4.5 / 300).fit(baskets_df)
    expected = {tuple(sorted(items)): n for items, n in model.freqItemsets.collect()}
    assert (
        collect_supports(itemsets.frequent_itemsets(baskets_df, 5, max_size=None))
        == expected
    )


def test_large_basket_counts_toward_support_without_full_enumeration(spark):
    products = [f"p{index:03d}" for index in range(300)]
    triples = [products[start : start + 3] for start in range(0, 300, 3)]
    frequent_df = itemsets.frequent_itemsets(
        create_baskets_df(spark, [products, *triples]), 2, 1
    )
    assert collect_supports(frequent_df) == dict.fromkeys(
        count_frequent_itemsets(triples, 3), 2
    )


def test_rules_allow_multi_item_antecedents_and_consequents(spark):
    rules_df = association_rules(create_baskets_df(spark, SAMPLE_BASKETS))
    rows = collect_tuples(rules_df, "antecedent", "consequent", "confidence")
    confidence = {("".join(left), "".join(right)): value for left, right, value in rows}
    assert len(confidence) == 12
    assert [confidence[rule] for rule in [("A", "BC"), ("BC", "A"), ("B", "A")]] == [
        0.4,
        1,
        0.75,
    ]


def test_rules_respect_min_item_count_and_inclusive_min_confidence(spark):
    baskets_df = create_baskets_df(spark, SAMPLE_BASKETS)
    assert association_rules(baskets_df, RuleThresholds(min_item_count=1)).count() == 14
    assert (
        association_rules(baskets_df, RuleThresholds(min_confidence=0.75)).count() == 3
    )


def test_sampled_supports_are_within_error_bounds(spark):
    baskets, threshold = random_baskets(30_000), 2_000
    exact = count_frequent_itemsets(baskets, 5)
    estimates = collect_supports(
        itemsets.sampled_itemsets(create_baskets_df(spark, baskets), threshold)
    )
    assert {itemset for itemset, n in exact.items() if n >= threshold} <= set(estimates)
    assert any(estimate != exact[itemset] for itemset, estimate in estimates.items())
    for itemset, estimate in estimates.items():
        assert exact[itemset] >= threshold / 2
        assert abs(estimate - exact[itemset]) <= max(threshold / 2, exact[itemset] / 10)


def test_approx_frequent_itemsets_query_is_within_error_bounds(spark, medium_data):
    baskets = [items for _, items in collect_tuples(inputs.baskets(spark, medium_data))]
    threshold = max(4, len(baskets) / 500)
    frequent_df = itemsets.frequent_itemsets(
        create_baskets_df(spark, baskets), math.ceil(threshold / 2), 1
    )
    exact = {
        ",".join(itemset): n for itemset, n in collect_supports(frequent_df).items()
    }
    estimates = collect_dict(
        queries.approx_frequent_itemsets(spark, medium_data), "support", "itemset"
    )
    assert (
        {itemset for itemset, n in exact.items() if n >= threshold}
        <= set(estimates)
        <= set(exact)
    )
    errors = {
        itemset: abs(estimate - exact[itemset])
        for itemset, estimate in estimates.items()
    }
    assert any(errors.values())
    assert all(
        error <= max(threshold / 2, exact[key] / 10) for key, error in errors.items()
    )


def test_matches_itemsets_to_baskets_without_shuffling_subsets(spark, as_if_huge):
    baskets = random_baskets(120)
    subsets = [
        (basket_id, subset)
        for basket_id, basket in enumerate(baskets)
        for size in (1, 2, 3)
        for subset in combinations(basket, size)
    ]
    counts = Counter(subset for _, subset in subsets)
    rows = [(list(subset), count) for subset, count in counts.items() if count >= 8]
    frequent_df = create_df(spark, rows, "itemset array<string>, support long")
    with allow_copartitioned_joins(spark):
        matched_df = itemsets.match_itemsets_to_baskets(
            create_baskets_df(spark, baskets), frequent_df, 3
        )
        assert not re.search(
            r"Exchange hashpartitioning\(.*itemset", get_physical_plan(matched_df)
        )
        assert collect_tuples(matched_df, "basket_id", "itemset") == sorted(
            (basket_id, list(subset))
            for basket_id, subset in subsets
            if counts[subset] >= 8
        )


def test_holdout_confidence_gets_all_supports_in_single_join(spark):
    holdout_df = rules.holdout_confidence(
        create_baskets_df(spark, ["AB"] * 30), RuleThresholds(max_size=2)
    )
    assert len(re.findall(r"Join \[", get_physical_plan(holdout_df))) == 1
    metrics_df = holdout_df.selectExpr(
        "support + test_antecedent_support", "test_confidence"
    )
    assert collect_tuples(metrics_df) == [(30, 1.0)] * 2


def test_rule_and_converse_share_support_lookups(spark, monkeypatch):
    lookup_row_counts = []
    original_lookup = rules.lookup

    def lookup_spy(df, *args, **kwargs):
        lookup_row_counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(rules, "lookup", lookup_spy)
    rules_df = rules.rules_with_lift(
        create_baskets_df(spark, ["AB"] * 3 + ["A"] * 3 + ["C"] * 6)
    )
    assert collect_tuples(
        rules_df, "antecedent", "confidence", "consequent_support", "lift"
    ) == [
        (["A"], 0.5, 3, 2.0),
        (["B"], 1.0, 6, 2.0),
    ]
    assert lookup_row_counts == [1, 1]
