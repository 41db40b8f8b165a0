from datetime import datetime, timezone

import pytest

from tastemill.jobs import stores
from tastemill.operators.dictionary import decode_users, user_dictionary
from tastemill.operators.ratings import center_ratings
from tastemill.operators.similarity import adjusted_cosine_similarity
from tests.support import RATINGS_SCHEMA, create_df, collect_tuples, write_lines


def test_strict_load_rejects_entire_file_with_malformed_line(spark, tmp_path):
    write_lines(tmp_path / "in/a.csv", ["1,10,4", "2,10,3"])
    write_lines(tmp_path / "in/b.csv", ["3,10,4", "3,x,4"])
    write_lines(tmp_path / "out/ratings/part-00000", ["left by a stopped run"])
    result = stores.load_files_strict(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert [row[1:] for row in collect_tuples(result.files)] == [
        (2, 0, None, True),
        (2, 1, 4, False),
    ]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out/ratings"), "user_id") == [
        (1,),
        (2,),
    ]
    ((file_name, *error_details),) = collect_tuples(result.bad_lines)
    assert file_name.endswith("b.csv") and error_details == [4, "3,x,4", "bad_movie", 2]


def test_user_dictionary_is_append_only(spark, tmp_path):
    path = write_lines(tmp_path / "changes", ["7,1,3", "1,1,", "20,1,3", "bad,1,3"])
    for is_new in (True, False):
        dictionary = stores.UserDictionary(spark, f"{tmp_path}/dictionary")
        dictionary.seed(create_df(spark, [(20, 1, 1.0), (5, 1, 1.0), (5, 2, 1.0)]))
        entries = collect_tuples(dictionary.apply_file(path))
        assert entries == [
            (1, 2, is_new),
            (5, 0, False),
            (7, 3, is_new),
            (20, 1, False),
        ]


def test_decode_users_falls_back_to_id_when_name_is_missing(spark):
    dictionary = user_dictionary(
        create_df(spark, [("b",), ("a",), ("b",)], "user_name string")
    )
    decoded = decode_users(spark.range(3).toDF("user_id"), dictionary)
    assert collect_tuples(decoded) == [(0, "a"), (1, "b"), (2, "2")]


def test_applying_preference_file_is_idempotent(spark, tmp_path):
    path = write_lines(
        tmp_path / "changes", ["1,1,5", "1,2,", "1,3,3", "2,1,4", "9,9,"]
    )

    def apply_changes():
        store = stores.PreferenceStore(spark, f"{tmp_path}/store")
        store.seed(create_df(spark, [(1, 1, 1.0), (1, 2, 2.0), (1, 3, 3.0)]))
        return collect_tuples(store.apply_file(path))

    first_result = apply_changes()
    assert first_result == [
        (1, 1, 5, "updated"),
        (1, 3, 3, "unchanged"),
        (2, 1, 4, "inserted"),
    ]
    assert apply_changes() == [(*row[:3], "unchanged") for row in first_result]


@pytest.mark.parametrize("order", ["aba", "ba"])
def test_merge_keeps_latest_rating_regardless_of_file_order(spark, tmp_path, order):
    rated_at = datetime.fromtimestamp(100, timezone.utc)
    log_rows = [(1, item, 5.0, rated_at) for item in (1, 2, 3)]
    write_lines(tmp_path / "a", ["1,1,1,99", "1,2,1,100", "1,3,1,300", "1,4,1"])
    write_lines(tmp_path / "b", ["1,3,2,200", "1,4,2,never"])
    store = stores.CurrentRatings(spark, f"{tmp_path}/store")
    store.seed(create_df(spark, log_rows, f"{RATINGS_SCHEMA}, rated_at timestamp"))
    for name in order:
        merged = store.merge_files(f"{tmp_path}/{name}")
    expected = [(1, 5, "log"), (2, 1, "file"), (3, 1, "file"), (4, 2, "file")]
    assert collect_tuples(merged, "item_id", "rating", "source") == expected


def test_resumed_refresh_matches_full_recompute(spark, tmp_path, monkeypatch):
    unchanged_rows = [(2, 1, 5.0), (2, 2, 4.0), (2, 9, 1.0), (3, 7, 1.0), (3, 8, 2.0)]
    before = [(1, 1, 1.0), (1, 2, 2.0), (1, 3, 5.0), *unchanged_rows]
    after = [(1, 1, 1.0), (1, 2, 2.0), (1, 4, 1.0), *unchanged_rows]
    path = write_lines(tmp_path / "changes", ["1,3,", "1,4,1"])

    def fail_commit(changes, version):
        raise InterruptedError

    interrupted_store = stores.SimilarityStore(spark, f"{tmp_path}/store")
    interrupted_store.seed(create_df(spark, before))
    monkeypatch.setattr(interrupted_store.table, "commit", fail_commit)
    with pytest.raises(InterruptedError):
        interrupted_store.apply_file(path)

    recomputed_users = set()

    def spy_center_ratings(ratings):
        recomputed_users.update(collect_tuples(ratings, "user_id"))
        return center_ratings(ratings)

    monkeypatch.setattr(stores, "center_ratings", spy_center_ratings)
    expected = collect_tuples(adjusted_cosine_similarity(create_df(spark, after)))
    for _ in range(2):
        resumed_store = stores.SimilarityStore(spark, f"{tmp_path}/store")
        assert collect_tuples(resumed_store.apply_file(path)) == expected
    assert recomputed_users == {(1,)}
    assert collect_tuples(resumed_store.table.keys_of(1)) == [
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 3),
        (2, 4),
    ]
