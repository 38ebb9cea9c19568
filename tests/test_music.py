import datetime as dt
from itertools import combinations

from builders import table, track, ts
from pyspark.sql import functions as F

from tidewater.operators.scd import overlap_counts, scd2_apply, scd2_changes
from tidewater.plans import music


def _polls(spark):
    return table(
        spark,
        "listen_polls",
        [
            (1, "acc", ts("2024-05-20T13:00:00Z"), "2024_05_20/2024_05_20_1300.json", [("2024-05-20T12:00:00Z", track("test_song_id"))]),
            # The same play again in an overlapping poll, plus the same instant written with milliseconds.
            (2, "acc", ts("2024-05-20T16:00:00Z"), "2024_05_20/2024_05_20_1600.json", [
                ("2024-05-20T12:00:00Z", track("test_song_id")),
                ("2024-05-20T12:00:00.000Z", track("test_song_id")),
                ("2024-05-20T15:00:00Z", track("bad", popularity=101)),
            ]),
        ],
    )


def test_play_history_flattens_and_dedupes(spark):
    rows = {r.play_history_id: r for r in music.play_history(_polls(spark)).collect()}
    assert len(rows) == 2
    first = rows["66e54dad71cafbf495827f0e83106529"]
    assert first.duration_seconds == 203.5
    assert first.no_of_available_markets == 2
    assert first.played_date == dt.date(2024, 5, 20)
    assert first.artist_names == ["The Lanterns"]


def test_play_quarantine_and_quality(spark):
    bad = music.play_quarantine(_polls(spark)).collect()
    assert [(r.song_id, r.reason) for r in bad] == [("bad", "popularity_range")]
    report = {r.rule: (r.rows, r.failures, r.status) for r in music.plays_quality(_polls(spark)).collect()}
    assert report["popularity_range"] == (3, 1, "failed")
    assert report["no_nulls"] == (3, 0, "passed")


def test_artists_to_refresh_counts_distinct_plays(spark):
    rows = music.artists_to_refresh(_polls(spark)).collect()
    assert [(r.artist_id, r.plays) for r in rows] == [("a1", 3)]


def _fetches(spark, rows):
    return table(spark, "artist_fetches", rows)


FETCHES = [
    (1, ts("2026-02-01T10:00:00Z"), "same", "Same", ["rock"]),
    (2, ts("2026-02-01T10:00:00Z"), "changed", "Old", ["pop", "rock"]),
    (3, ts("2026-03-01T09:00:00Z"), "same", "Same", ["rock"]),
    (4, ts("2026-03-01T09:00:00Z"), "changed", "Old", ["rock", "pop"]),
    (5, ts("2026-03-01T09:00:00Z"), "new", None, None),
    (6, ts("2026-03-01T11:00:00Z"), "changed", "New", ["rock", "pop"]),
    (7, ts("2026-03-02T09:00:00Z"), "", "Empty", []),
    (8, ts("2026-03-05T09:00:00Z"), "changed", "Old", ["pop", "rock"]),
]


def test_change_set_for_one_day(spark):
    changes = music.artist_dimension_changes(_fetches(spark, FETCHES), "2026-03-01").collect()
    got = sorted((r.artist_id, r.change, r.name, r.start_date_scd, r.end_date_scd) for r in changes)
    assert got == [
        ("changed", "close", "Old", dt.date(1990, 1, 1), dt.date(2026, 3, 1)),
        ("changed", "open", "New", dt.date(2026, 3, 1), dt.date(9999, 12, 31)),
        ("new", "new", "Unknown", dt.date(1990, 1, 1), dt.date(9999, 12, 31)),
    ]


def test_history_equals_day_by_day_replay(spark):
    fetches = _fetches(spark, FETCHES)
    closed_form = sorted(tuple(r) for r in music.artist_genre_history(fetches).collect())
    days = sorted({r[1].date() for r in FETCHES})
    history = spark.createDataFrame([], "artist_id string, name string, genres array<string>, start_date_scd date, end_date_scd date")
    for day in days:
        incoming = music.artist_fetch_days(fetches).where(F.col("day") == F.lit(day)).select("artist_id", "name", "genres")
        changes = scd2_changes(incoming, history, "artist_id", ["name", "genres"], day.isoformat())
        history = scd2_apply(history, changes.drop("change"), "artist_id")
        history = spark.createDataFrame(history.collect(), history.schema)
    replayed = sorted(tuple(r) for r in history.collect())
    assert closed_form == replayed
    integrity = {r.artist_id: r.ok for r in music.artist_history_integrity(fetches).collect()}
    assert all(integrity.values()) and "" not in integrity


def test_overlap_sweep_matches_brute_force(spark):
    d = dt.date
    versions = [
        ("a", d(1990, 1, 1), d(2026, 3, 1)),
        ("a", d(2026, 3, 1), d(9999, 12, 31)),
        ("b", d(1990, 1, 1), d(2026, 3, 5)),
        ("b", d(2026, 3, 1), d(9999, 12, 31)),
        ("b", d(2026, 3, 2), d(2026, 3, 3)),
        ("b", d(2026, 3, 4), d(2026, 3, 4)),
    ]
    df = spark.createDataFrame(versions, "artist_id string, start_date_scd date, end_date_scd date")
    got = {r.artist_id: r.overlaps for r in overlap_counts(df, "artist_id").collect()}
    expected = {}
    for key in ("a", "b"):
        mine = [v for v in versions if v[0] == key]
        expected[key] = sum(1 for x, y in combinations(mine, 2) if max(x[1], y[1]) < min(x[2], y[2]))
    assert got == expected == {"a": 0, "b": 3}
