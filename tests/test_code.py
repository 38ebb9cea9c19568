import pytest
from pyspark.sql import Row

from tidewater.plans import code
from tidewater.sources.landing import SCHEMAS
from builders import ts


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["repo_events"])


def payload(ref=None, head=None, commits=None, pr=None):
    return Row(ref=ref, head=head, commits=commits, pull_request=pr)


def _commits(spark):
    return spark.createDataFrame(
        [("o/r", "c1", (5, 1), ["{}", "{}"]), ("o/r", "c1", (5, 1), ["{}", "{}"]), ("o/r", "pr1", None, [])],
        SCHEMAS["commit_details"],
    )


def test_expansion_and_latest_wins(spark):
    fetched = ts("2026-01-02T00:00:00Z")
    events = _events(
        spark,
        [
            ("1", "PullRequestEvent", "2026-01-01T10:00:00Z", Row(name="o/r"), payload(pr=Row(head=Row(ref="fix/x", sha="pr1"))), fetched),
            ("2", "PushEvent", "2026-01-01T10:00:00Z", Row(name="o/r"), payload(ref="refs/heads/feat/a", commits=[Row(sha="c1", message="m"), Row(sha="c2", message="m")]), fetched),
            ("3", "CreateEvent", "2026-01-01T10:00:00Z", Row(name="o/r"), payload(ref="main"), fetched),
            ("4", "PushEvent", "2026-01-01T10:00:00Z", Row(name="o/r"), payload(ref="refs/heads/main", head="h4", commits=[]), fetched),
            ("4", "PushEvent", "2026-01-01T12:00:00Z", Row(name="o/r"), payload(ref="refs/heads/main", head="h4", commits=[]), fetched),
            ("5", "DeleteEvent", "2026-01-01T10:00:00Z", Row(name="o/r"), payload(ref="x"), fetched),
            ("6", "PushEvent", None, Row(name="o/r"), payload(ref="x"), fetched),
            ("7", "PushEvent", "2026-01-01T10:00:00Z", Row(name="o/r"), payload(ref="y", commits=[]), fetched),
        ],
    )
    rows = code.code_activity(events, _commits(spark)).collect()
    got = sorted((r.id, r.commit_sha, r.branch_type, r.code_additions, r.number_of_changed_files) for r in rows)
    assert got == [
        ("1", "pr1", "fix", 0, 0),
        ("2", "c1", "feature", 5, 2),
        ("2", "c2", "feature", 0, 0),
        ("3", None, "other", 0, 0),
        ("4", "h4", "other", 0, 0),
    ]
    latest = [r for r in rows if r.id == "4"][0]
    assert latest.created_at.hour == 12
    assert len({r.primary_key for r in rows}) == 5


def test_malformed_time_fails(spark):
    events = _events(spark, [("1", "CreateEvent", "yesterday", Row(name="o/r"), payload(), ts("2026-01-02T00:00:00Z"))])
    with pytest.raises(Exception):
        code.code_activity(events, _commits(spark)).collect()


def test_repository_stats_asof(spark):
    events = _events(
        spark,
        [
            ("1", "WatchEvent", "2026-01-01T10:00:00Z", Row(name="o/r"), payload(), ts("2026-01-02T00:00:00Z")),
            ("2", "WatchEvent", "2026-01-03T10:00:00Z", Row(name="o/r"), payload(), ts("2026-01-04T00:00:00Z")),
            ("3", "WatchEvent", "2026-01-03T10:00:00Z", Row(name="o/none"), payload(), ts("2026-01-04T00:00:00Z")),
        ],
    )
    snaps = spark.createDataFrame(
        [
            (1, ts("2025-12-31T23:00:00Z"), "o/r", 1, 0, 0, 1, "2020-01-01T00:00:00Z", "2025-12-31T00:00:00Z"),
            (2, ts("2026-01-02T00:00:00Z"), "o/r", 2, 0, 0, 2, "2020-01-01T00:00:00Z", "2026-01-02T00:00:00Z"),
            (3, ts("2026-01-02T00:00:00Z"), "o/r", 3, 0, 0, 3, "2020-01-01T00:00:00Z", "2026-01-02T00:00:00Z"),
            (4, ts("2026-01-04T00:00:00Z"), "o/r", 9, 0, 0, 9, "2020-01-01T00:00:00Z", "2026-01-04T00:00:00Z"),
        ],
        SCHEMAS["repo_snapshots"],
    )
    got = sorted((r.date.isoformat(), r.stargazers_count) for r in code.repository_stats(events, snaps).collect())
    assert got == [("2026-01-01", 1), ("2026-01-03", 3)]
    missing = [(r.repository) for r in code.repositories_without_snapshot(events, snaps).collect()]
    assert missing == ["o/none"]


def test_many_to_one_lookup_fails_on_repeated_key(spark):
    from tidewater.operators.joins import lookup_many_to_one

    facts = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    good = spark.createDataFrame([("a", "x"), ("b", "y")], "k string, d string")
    assert sorted(tuple(r) for r in lookup_many_to_one(facts, good, ["k"]).collect()) == [("a", 1, "x"), ("b", 2, "y")]
    bad = spark.createDataFrame([("a", "x"), ("a", "z")], "k string, d string")
    with pytest.raises(Exception):
        lookup_many_to_one(facts, bad, ["k"]).select("v").collect()
