"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import re
import string

import pytest
from tastemill.llm.documents import deduplicate_documents
from tastemill.llm.near_duplicates import near_duplicate_groups
from tests.llm.texts import (
    find_connected_components,
    create_documents_df,
    replace_random_words,
    prose,
)
from tests.support import collect_tuples

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus():
    base = prose("base", 150)
    chain = [prose("chain", 120)]
    for step in range(8):
        chain.append(replace_random_words(chain[-1], step, 2))
    boundary_words = prose("edge", 22).split()
    texts = [
        *(prose(seed, 10 + 7 * seed) for seed in range(15)),
        *(replace_random_words(base, seed, 1 + seed % 6) for seed in range(50)),
        *[base] * 25,
        *chain,
        *(" ".join(boundary_words[:n]) for n in (22, 19, 15)),
        prose("long", 30_000),
        replace_random_words(prose("long", 30_000), 0, 300),
        *[None, None, "", " \n\t"],
        *["One", "one\r\n", "one two", "two one", "É", "é", "a\xa0b", "a b"],
    ]
    return {(i * 37) % 211 - 100: text for i, text in enumerate(texts)}


def deduplicate_brute_force(texts, width, threshold_pct):
    def build_shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    def are_near_duplicates(id_a, id_b):
        overlap = len(shingles[id_a] & shingles[id_b])
        return overlap and 100 * overlap >= threshold_pct * (
            len(shingles[id_a]) + len(shingles[id_b]) - overlap
        )

    shingles = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    labels = find_connected_components(sorted(shingles), are_near_duplicates)
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def test_groups_match_brute_force(spark):
    groups = near_duplicate_groups(create_documents_df(spark, make_corpus().items()))
    assert collect_tuples(groups) == deduplicate_brute_force(make_corpus(), 5, 80)


def test_empty_input_returns_no_rows(no_documents):
    assert collect_tuples(near_duplicate_groups(no_documents)) == []


def test_deduplication_keeps_max_text_per_doc_id(spark):
    df = create_documents_df(spark, [(1, "a"), (1, "b"), (1, None), (2, None)])
    assert collect_tuples(deduplicate_documents(df), "doc_id", "text") == [
        (1, "b"),
        (2, None),
    ]


def test_rejects_zero_threshold(no_documents):
    with pytest.raises(ValueError):
        near_duplicate_groups(no_documents, threshold=0)
