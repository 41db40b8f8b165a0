"""Tests for URL list validity intervals and point-in-time evaluation of captures."""

import random
from datetime import date, datetime, timedelta, timezone

from tastemill.llm.url_lists import evaluate_captures, validity_intervals
from tastemill.session import setting
from tests.support import create_df, collect_dict, get_physical_plan, collect_tuples

# All URLs and list entries in this module are synthetic test data.
ENTRIES_SCHEMA = (
    "list_name string, effect string, pattern string, action string, dated date"
)
CAPTURES_SCHEMA = "id long, url string, fetched_at timestamp"


def make_date(day):
    return date(2025, 1, day)


def make_timestamp(day, seconds=0):
    return datetime(2025, 1, day, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("remove", 1),
        ("add", 2),
        ("add", 2),
        ("add", 3),
        ("remove", 5),
        ("remove", 6),
    ]
    history += [("remove", 8), ("add", 8)]
    rows = [
        ("spam", "block", "*.Bad.example.", action, make_date(day))
        for action, day in history
    ]
    rows += [(None, "allow", "https://ok.example/a/", "add", make_date(4))]
    rows += [
        tuple(None if null_index == i else v for i, v in enumerate(rows[1]))
        for null_index in range(1, 5)
    ]
    assert collect_tuples(
        validity_intervals(create_df(spark, rows, ENTRIES_SCHEMA))
    ) == [
        ("bad.example", "", "spam", "block", make_date(2), make_date(5)),
        ("bad.example", "", "spam", "block", make_date(8), None),
        ("ok.example", "/a", None, "allow", make_date(4), None),
    ]


def test_applies_rules_in_effect_at_fetch_time(spark):
    entries = [
        ("spam", "block", "bad.example", "add", make_date(2)),
        ("spam", "block", "bad.example", "remove", make_date(5)),
        ("appeals", "allow", "bad.example/docs", "add", make_date(3)),
        ("appeals", "allow", "bad.example", "add", make_date(4)),
    ]
    cases = [
        ("http://bad.example", make_timestamp(2, -1), False, None),
        ("http://bad.example", make_timestamp(2), True, "bad.example"),
        (
            "HTTPS://me:pw@WWW.Bad.Example.:8080/x?y#z",
            make_timestamp(2),
            True,
            "bad.example",
        ),
        ("bad.example//docs/page", make_timestamp(2), True, "bad.example"),
        ("bad.example//docs/page", make_timestamp(3), False, "bad.example/docs"),
        ("http://bad.example/docs2", make_timestamp(3), True, "bad.example"),
        ("http://bad.example/?/docs", make_timestamp(5, -1), True, "bad.example"),
        ("http://bad.example/", make_timestamp(5), False, "bad.example"),
        (
            f"http://{'a.' * 20_000}bad.example{'/b' * 20_000}",
            make_timestamp(3),
            True,
            "bad.example",
        ),
        ("http://notbad.example/bad.example", make_timestamp(3), False, None),
        ("http://bad.example@good.example/", make_timestamp(3), False, None),
        ("http://bad.example", None, False, None),
        *(
            (url, make_timestamp(3), False, None)
            for url in (None, "", "not a url", "http://")
        ),
    ]
    rows = [
        (i, url, fetched_at, "own", "own", "own")
        for i, (url, fetched_at, _, _) in enumerate(cases)
    ]
    captures_df = create_df(
        spark,
        rows + rows[:2],
        f"{CAPTURES_SCHEMA}, day string, site string, blocked string",
    )
    with setting(spark, "spark.sql.session.timeZone", "Asia/Tokyo"):
        evaluated_df = evaluate_captures(
            captures_df, create_df(spark, entries, ENTRIES_SCHEMA)
        )
        actual = collect_tuples(evaluated_df, "id", "blocked", "rule", "day")
    expected = [
        (i, blocked, rule, "own") for i, (_, _, blocked, rule) in enumerate(cases)
    ]
    assert actual == sorted(expected + expected[:2], key=lambda row: row[0])
    assert evaluated_df.filter("host IS NULL").count() == 4
    assert "Python" not in get_physical_plan(evaluated_df)


def test_empty_tables(spark):
    captures_df = create_df(
        spark, [(1, "http://a.example", make_timestamp(1))], CAPTURES_SCHEMA
    )
    entries_df = create_df(
        spark, [("l", "block", "a.example", "add", make_date(1))], ENTRIES_SCHEMA
    )
    assert collect_dict(
        evaluate_captures(captures_df, entries_df.limit(0)), "blocked", "id"
    ) == {1: False}
    assert collect_tuples(evaluate_captures(captures_df.limit(0), entries_df)) == []
