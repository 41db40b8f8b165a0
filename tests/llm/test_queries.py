"""Tests for the built-in queries against dataset labels and reference implementations."""

import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from tastemill.llm import queries
from tests.llm.test_near_duplicates import deduplicate_brute_force
from tests.llm.texts import encode_text
from tests.support import collect_dict, collect_rankings, collect_tuples


def read_column_by_key(data_dir, table_name, key_col, value_col):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(key_col)
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def normalize_text(text):
    return " ".join(["", *re.findall(r"[^\W_]+", (text or "").lower()), ""])


@pytest.fixture(scope="module")
def token_ids(small_data):
    texts = read_column_by_key(small_data, "documents", "doc_id", "text")
    return {doc_id: encode_text(text) for doc_id, text in texts.items()}


def test_predicts_quality_for_held_out_documents(spark, medium_data):
    labels = read_column_by_key(medium_data, "labels", "doc_id", "quality")
    rows = queries.quality_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label, min_recall in ((0, 0.7), (1, 0.95)):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_predicts_language_for_held_out_documents(spark, medium_data):
    langs = read_column_by_key(medium_data, "documents", "doc_id", "lang")
    rows = queries.document_languages(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == langs[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_nearest_embeddings_has_high_recall(spark, small_data):
    vectors = read_column_by_key(small_data, "embeddings", "vec_id", "embedding")
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbors = collect_rankings(
        queries.nearest_embeddings(spark, small_data), "query_id", "vec_id"
    )
    exact = {
        q: ids[np.argsort(-matrix @ vectors[q])[1:6]] for q in vectors if q % 50 == 0
    }
    assert neighbors.keys() == exact.keys()
    assert (
        np.mean([np.isin(exact[query_id], neighbors[query_id]) for query_id in exact])
        >= 0.9
    )


def test_token_file_digests_match_tokenizer_output(spark, small_data, token_ids):
    offsets = accumulate((len(ids) + 1 for ids in token_ids.values()), initial=0)
    assert collect_tuples(queries.token_file_digests(spark, small_data)) == [
        (doc_id, offset, len(ids) + 1, checksum([*ids, 2]))
        for (doc_id, ids), offset in zip(token_ids.items(), offsets)
    ]


def test_packed_pieces_cover_every_document(spark, small_data, token_ids):
    assert collect_dict(
        queries.packed_pieces(spark, small_data), "ids_crc32", "doc_id", "start"
    ) == {
        (doc_id, start): checksum([*ids, 1][start : start + 2048])
        for doc_id, ids in token_ids.items()
        for start in range(0, len(ids) + 1, 2048)
    }


def test_near_duplicate_documents_match_brute_force(spark, small_data):
    expected = deduplicate_brute_force(
        read_column_by_key(small_data, "documents", "doc_id", "text"), 3, 85
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert (
        collect_tuples(queries.near_duplicate_documents(spark, small_data)) == expected
    )


def test_contamination_flags_exact_matches_and_requires_ngram_overlap(
    spark, medium_data
):
    def extract_ngrams(text):
        words = text.split()
        return set(zip(*(words[start:] for start in range(8))))

    items = [
        normalize_text(text)
        for text in read_column_by_key(
            medium_data, "benchmark", "item_id", "text"
        ).values()
    ]
    texts = read_column_by_key(medium_data, "documents", "doc_id", "text")
    texts = {doc_id: normalize_text(text) for doc_id, text in texts.items()}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    overlapping_ids = {
        doc_id
        for doc_id, text in texts.items()
        if extract_ngrams(text) & benchmark_ngrams
    }

    contaminated_df = queries.benchmark_contamination(spark, medium_data).filter(
        "contaminated"
    )
    assert (
        set()
        < exact_match_ids
        <= {row.doc_id for row in contaminated_df.collect()}
        <= overlapping_ids
    )
