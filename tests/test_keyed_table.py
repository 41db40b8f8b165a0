import pytest

from tastemill.sources import keyed_table
from tastemill.sources.keyed_table import KeyedTable
from tests.support import create_df, collect_tuples

SCHEMA = "key long, value long"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda additive=False: KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], additive
    )


def create_changes_df(spark, *rows):
    change_rows = [(key, value, value is None) for key, value in rows]
    return create_df(spark, change_rows, f"{SCHEMA}, is_deleted boolean")


def test_commit_applies_upserts_and_deletes(spark, open_table):
    table = open_table()
    assert not table.exists() and collect_tuples(table.read()) == []
    table.commit(create_changes_df(spark, (1, 10), (2, 20), (9, None)))
    table.commit(create_changes_df(spark, (1, None), (2, 21), (3, 30)))
    table.commit(create_changes_df(spark, (1, 12), (3, None)))
    assert collect_tuples(open_table().read()) == [(1, 12), (2, 21)]
    assert collect_tuples(table.read(as_of=1)) == [(2, 21), (3, 30)]


def test_commit_is_idempotent_per_version(spark, open_table):
    table = open_table(additive=True)
    assert table.commit(create_changes_df(spark, (1, 10)), version=1)
    assert not table.commit(create_changes_df(spark, (1, 10)), version=1)
    assert table.commit(create_changes_df(spark, (1, 5), (2, 1)), version=2)
    assert collect_tuples(table.read()) == [(1, 15), (2, 1)]


def test_write_without_success_marker_is_ignored(spark, open_table, tmp_path):
    open_table().commit(create_changes_df(spark, (1, 10)))
    open_table().commit(create_changes_df(spark, (1, 11)))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_tuples(open_table().read()) == [(1, 10)]
    assert open_table().commit(create_changes_df(spark, (2, 20)), version=1)
    assert collect_tuples(open_table().read()) == [(1, 10), (2, 20)]


@pytest.mark.parametrize(("additive", "total"), [(False, 4), (True, 10)])
def test_snapshots_preserve_rows_and_supersede_old_directories(
    spark, open_table, monkeypatch, additive, total
):
    monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 2)
    table = open_table(additive)
    for version in range(5):
        table.commit(create_changes_df(spark, (version, 1), (99, version)))
    assert collect_tuples(table.read()) == [
        *((version, 1) for version in range(5)),
        (99, total),
    ]
    superseded_dirs = table.superseded_folders()
    active_files = table.read().inputFiles()
    assert len(superseded_dirs) == 3
    assert not any(
        directory in file for directory in superseded_dirs for file in active_files
    )
