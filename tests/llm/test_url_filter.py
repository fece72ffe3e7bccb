"""All URLs and list entries in these tests are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from caseload.llm.url_filter import classify_captures, build_validity_intervals
from caseload.llm.urls import extract_host, extract_path_segments
from caseload.runtime import create_local_df
from tests.llm.corpora import sort_rows, collect_sorted_rows, with_conflicting_columns

CHANGE_TYPES = {
    "list_name": "string",
    "pattern": "string",
    "action": "string",
    "effective_at": "timestamp",
    "expires_at": "timestamp",
}


def epoch_day_to_timestamp(epoch_day: int | None) -> datetime | None:
    return (
        None
        if epoch_day is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(epoch_day)
    )


def make_changes_df(spark, rows):
    return create_local_df(
        spark,
        [
            (*row[:3], epoch_day_to_timestamp(row[3]), epoch_day_to_timestamp(row[4]))
            for row in rows
        ],
        CHANGE_TYPES,
    )


def make_captures_df(spark, rows):
    schema = {"url": "string", "day": "int", "fetched_at": "timestamp"}
    return create_local_df(
        spark, [(url, day, epoch_day_to_timestamp(day)) for url, day in rows], schema
    )


def test_url_parsing_matches_browser_behavior(spark):
    expected = {
        "HTTPS://user:pw@WWW.A.test.:8080/x//%79/./z/../?q=/n#f": (
            "www.a.test",
            ["x", "y"],
        ),
        " http://[::1]:80/a+b/100% ": ("[::1]", ["a+b", "100%"]),
        "http://a.test\\@b.test/": ("a.test", ["@b.test"]),
        "http://a.test?next=http://b.test/": ("a.test", []),
        "a.test/docs": ("a.test", ["docs"]),
        "//a.test:81": ("a.test", []),
        "mailto:x@a.test": (None, []),
        "http:///path": (None, []),
        "not an address": (None, []),
        "": (None, []),
    }
    urls_df = create_local_df(spark, [(url,) for url in expected], {"url": "string"})
    actual = urls_df.select(
        "url", extract_host(F.col("url")), extract_path_segments(F.col("url"))
    ).collect()
    assert {url: (host, path) for url, host, path in actual} == expected


def test_builds_validity_intervals_from_changes(spark):
    changes = [
        ("l", "a.test", "block", 1, None),
        ("l", "A.test/", "block", 1, None),
        ("l", "a.test", "remove", 5, None),
        ("l", "a.test", "remove", 8, None),
        ("l", "a.test", "block", 8, 9),
        ("l", "a.test", "block", 8, 11),
        ("l", "a.test", "allow", 20, None),
        (None, "a.test", "block", 3, None),
        ("l", "expired.test", "block", 4, 4),
        ("l", "undated.test", "block", None, None),
        ("l", "b.test", "ponder", 1, None),
        ("l", None, None, 1, None),
    ]
    day_exprs = [
        f"unix_seconds({column}) DIV 86400" for column in ("valid_from", "valid_to")
    ]
    intervals_df = build_validity_intervals(make_changes_df(spark, changes)).selectExpr(
        "list_name", "action", *day_exprs
    )
    assert collect_sorted_rows(intervals_df) == [
        ("", "block", 3, None),
        ("l", "allow", 20, None),
        ("l", "block", 1, 5),
        ("l", "block", 8, 11),
    ]


def test_classifies_captures_by_entries_valid_at_fetch_time(spark):
    changes = [
        ("bad", "a.test", "block", 10, None),
        ("bad", "a.test", "remove", 20, None),
        ("good", "a.test/docs", "allow", 15, 18),
        ("good", "a.test", "allow", 19, 22),
    ]
    expected = [
        ("http://a.test/", 9, "unlisted"),
        ("http://a.test/", 10, "blocked"),
        ("http://a.test/", 10, "blocked"),
        ("http://a.test/", 19, "blocked"),
        ("http://a.test/", 20, "allowed"),
        ("http://a.test/", 22, "unlisted"),
        ("http://www.A.test/docs/1?x", 15, "allowed"),
        ("http://www.a.test/docs/1?x", 18, "blocked"),
        ("http://a.test/docs2", 15, "blocked"),
        ("http://a.test/" + "long/" * 50_000, 15, "blocked"),
        ("http://nota.test/", 15, "unlisted"),
        ("http://a.test/", None, "undated"),
        (None, 15, "unreadable"),
        ("", None, "unreadable"),
    ]
    captures_df = with_conflicting_columns(
        make_captures_df(spark, [row[:2] for row in expected]), "pattern capture _entry"
    )
    classified_df = classify_captures(captures_df, make_changes_df(spark, changes))
    actual = collect_sorted_rows(
        classified_df, "url", "day", "verdict", "kept", "capture"
    )
    assert actual == sort_rows(
        (*row, row[2] != "blocked", "capture") for row in expected
    )


def test_skewed_host_with_long_history_matches_changelog_replay(spark):
    rng = random.Random(1)
    days = sorted(rng.sample(range(300), 80))
    changes = [
        ("l", "hot.test", rng.choice(["block", "remove"]), day, day + 5) for day in days
    ]
    captures = [(f"http://hot.test/{i}", rng.randrange(300)) for i in range(500)]

    def is_kept(day: int) -> bool:
        prior_changes = [change for change in changes if change[3] <= day]
        return not (
            prior_changes
            and prior_changes[-1][2] == "block"
            and day < prior_changes[-1][4]
        )

    classified_df = classify_captures(
        make_captures_df(spark, captures), make_changes_df(spark, changes)
    )
    assert collect_sorted_rows(classified_df, "url", "kept") == sort_rows(
        (url, is_kept(day)) for url, day in captures
    )


def test_handles_empty_changes_or_captures(spark):
    unlisted_df = classify_captures(
        make_captures_df(spark, [("http://a.test", 1)]), make_changes_df(spark, [])
    )
    assert collect_sorted_rows(unlisted_df, "verdict") == [("unlisted",)]
    changes_df = make_changes_df(spark, [("l", "a.test", "block", 1, None)]).drop(
        "expires_at"
    )
    assert classify_captures(make_captures_df(spark, []), changes_df).collect() == []
