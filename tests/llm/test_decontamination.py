"""Test benchmark decontamination on injected passages and against a brute-force window scan."""

import math
from collections import Counter

import pytest

from tastemill.llm.decontamination import (
    WINDOWS_PER_BATCH,
    find_contamination,
    window_size,
)
from tests.llm.texts import create_documents_df, prose
from tests.support import create_df, collect_dict, collect_tuples

BENCHMARK_SCHEMA = "item_id long, text string"
INSTRUCTION = prose("instruction", 12)
ITEMS = {
    length: prose(("item", length), length)
    for length in (5, 9, 15, 31, 59, 100, 140, 300)
}
ITEMS |= {1000 + n: f"{INSTRUCTION} {prose(('question', n), 50)}" for n in range(4)}


def surround_with_filler(passage, seed):
    return f"{prose(('before', seed), 40)} {passage} {prose(('after', seed), 25)}"


def build_shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def best_window_score(text, item):
    doc_freq = Counter(
        shingle
        for item_text in ITEMS.values()
        for shingle in build_shingles(item_text.split())
    )
    item_shingles = build_shingles(item.split())
    words = text.split()
    size = len(item.split())

    def sum_idf(shingles):
        return sum(
            math.log(1 + len(ITEMS) / doc_freq[shingle], 1 + len(ITEMS))
            for shingle in shingles
        )

    windows = (
        build_shingles(words[i : i + size]) for i in range(len(words) - size + 1)
    )
    return max(
        sum_idf(item_shingles & window)
        / (sum_idf(item_shingles) + len(window - item_shingles))
        for window in windows
    )


@pytest.mark.parametrize("options", [{}, {"radius": 9}])
def test_detects_injected_items_without_false_positives(spark, options):
    texts = {
        item_id: surround_with_filler(item, item_id) for item_id, item in ITEMS.items()
    }
    item_words = ITEMS[59].split()
    texts |= {
        -1: ITEMS[31],
        -2: surround_with_filler(ITEMS[31].upper().replace(" ", ",\n"), 0),
        -3: f"{prose('long', WINDOWS_PER_BATCH * 3)} {ITEMS[15]} {ITEMS[9]} {ITEMS[15]}",
        -4: surround_with_filler(" ".join(reversed(item_words)), 1),
        -5: " ".join(item_words[:30]),
        -6: " ".join(item_words[30:]),
        -7: surround_with_filler(INSTRUCTION, 2),
        -8: surround_with_filler("too short", 3),
        -9: None,
        -10: "",
    }
    edge_case_items = [(2000, ITEMS[31]), (2001, None), (2002, ""), (None, "too short")]
    benchmark = create_df(spark, [*ITEMS.items(), *edge_case_items], BENCHMARK_SCHEMA)
    result = find_contamination(
        create_documents_df(spark, texts.items()), benchmark, **options
    )

    expected = {doc_id: [] for doc_id in texts}
    expected |= {
        item_id: [(item_id, 40, len(item.split()), 1.0)]
        for item_id, item in ITEMS.items()
    }
    expected[-1], expected[-2] = [(31, 0, 31, 1.0)], [(31, 40, 31, 1.0)]
    expected[-3] = [
        (9, WINDOWS_PER_BATCH * 3 + 15, 9, 1.0),
        (15, WINDOWS_PER_BATCH * 3, 15, 1.0),
    ]
    assert collect_dict(result, "matches", "doc_id") == expected
    assert collect_dict(result, "contaminated", "doc_id") == {
        k: bool(v) for k, v in expected.items()
    }


@pytest.mark.parametrize("options", [{}, {"threshold": 0.5}])
def test_detects_short_items_with_edited_prefix_or_suffix(spark, options):
    # The benchmark items and their corrupted copies are synthetic test data.
    items, texts = {}, {}
    for n, (length, n_removed) in enumerate(
        [(16, 1), (24, 2), (40, 4), (56, 5), (40, 9)] * 12
    ):
        items[n] = prose(("short", n), length)
        words, filler = items[n].split(), prose(("filler", n), n_removed)
        head = " ".join(words[:-n_removed])
        tail = " ".join(words[n_removed:])
        texts[n] = [
            surround_with_filler(f"{head} {filler}", n),
            surround_with_filler(f"{filler} {tail}", n),
            head,
        ][n % 3]

    def compute_max_jaccard(n):
        item_shingles = build_shingles(items[n].split())
        words = texts[n].split()
        size = len(items[n].split())
        windows = (
            build_shingles(words[max(i, 0) : i + size])
            for i in range(-size, len(words))
        )
        return max(
            len(item_shingles & window) / len(item_shingles | window)
            for window in windows
        )

    best_scores = {n: compute_max_jaccard(n) for n in items}
    expected = {
        n: score
        for n, score in best_scores.items()
        if score >= options.get("threshold", 0.8)
    }
    assert len(expected) == (60 if options else 48)
    benchmark = create_df(spark, items.items(), BENCHMARK_SCHEMA)
    result = find_contamination(
        create_documents_df(spark, texts.items()), benchmark, **options
    )
    assert collect_dict(
        result.filter("contaminated"), "similarity", "doc_id"
    ) == pytest.approx(expected)


def test_handles_empty_inputs(spark, no_documents):
    result = find_contamination(
        create_documents_df(spark, [(1, "some text")]),
        create_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert collect_tuples(result) == [(1, False, None, [])]
    assert (
        collect_tuples(
            find_contamination(
                no_documents, create_df(spark, ITEMS.items(), BENCHMARK_SCHEMA)
            )
        )
        == []
    )


def test_window_size_is_close_to_item_length():
    assert all(
        0.8 * length < window_size(length) <= length for length in range(1, 5000)
    )
