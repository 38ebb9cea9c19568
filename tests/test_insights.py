import datetime as dt
from itertools import groupby

import numpy as np
from builders import table, track, ts

from tidewater.plans import insights, music
from tidewater.sinks.tables import read_table


def test_stays_over_days_equal_runs_in_time_order(spark):
    random = np.random.default_rng(5)
    places = [(59.0, 10.0), (59.5, 10.5), (40.0, -70.0)]
    rows = []
    for device in ("a", "b", None):
        at = dt.datetime(2024, 3, 1, 20, tzinfo=dt.timezone.utc)
        for _ in range(60):
            at += dt.timedelta(minutes=int(random.choice([5, 60, 500, 3000])))
            rows.append((device, at, at.date(), *places[int(random.choice([0, 0, 0, 1, 2]))]))
    rows.append(("a", None, None, 1.0, 1.0))
    fixes = spark.createDataFrame(rows, "device_id string, timestamp timestamp, date date, latitude double, longitude double")
    expected = []
    for device in ("a", "b", None):
        own = sorted((r for r in rows if r[0] == device and r[1]), key=lambda r: r[1])
        for _, run in groupby(own, key=lambda r: r[3:]):
            run = list(run)
            expected.append((device, run[0][1].timestamp(), run[-1][1].timestamp(), len(run)))
    found = insights.place_stays(fixes).collect()
    assert sorted(((r.device_id, r.arrived_at.timestamp(), r.left_at.timestamp(), r.fixes) for r in found), key=str) == sorted(expected, key=str)


def test_workouts_meet_the_hours_they_touch(spark):
    workouts = spark.createDataFrame([
        ("u", "w1", "Run", "2024-01-01 23:30:00", "2024-01-02 00:30:00"), ("u", "w2", "Row", "2024-01-05 10:00:00", None),
        ("u", "w3", "Row", "2024-01-02 00:10:00", "2024-01-01 00:00:00"), ("v", "w1", "Run", "2024-01-01 23:30:00", "2024-01-02 00:30:00"),
    ], "user_id string, workout_activity_id string, type string, start_pst string, end_pst string")
    workouts = workouts.selectExpr("user_id", "workout_activity_id", "type", "cast(start_pst as timestamp_ntz) start_pst", "cast(end_pst as timestamp_ntz) end_pst")
    readings = spark.createDataFrame([
        ("u", "2024-01-01 22:30:00", 1.0, 1.0, 1.0), ("u", "2024-01-01 23:00:00", 80.0, 90.0, 10.0), ("u", "2024-01-02 00:00:00", 100.0, None, None),
        ("u", "2024-01-02 01:00:00", 1.0, 1.0, 1.0), ("U", "2024-01-01 23:00:00", 1.0, 1.0, 1.0),
    ], "user_id string, t string, heart_rate_avg_bpm double, heart_rate_max_bpm double, step_count_steps double")
    readings = readings.selectExpr("*", "cast(t as timestamp_ntz) date_time_pst")
    found = {(r.user_id, r.workout_activity_id): tuple(r)[4:] for r in insights.workout_health(workouts, readings).collect()}
    assert found == {
        ("u", "w1"): (2, 90.0, 90.0, 10.0), ("u", "w2"): (0, None, None, None), ("u", "w3"): (1, 100.0, None, None), ("v", "w1"): (0, None, None, None),
    }


def test_later_genres_do_not_change_earlier_days(spark):
    plays = [("2024-03-01T10:00:00Z", track("s1", artists=[("a1", "A"), ("a2", "B")])), ("2024-03-05T10:00:00Z", track("s1", artists=[("a1", "A")])),
             ("2024-03-05T11:00:00Z", track("s2", artists=[("", "?")]))]
    polls = table(spark, "listen_polls", [(1, "acc", ts("2024-03-05T12:00:00Z"), "k", plays), (2, "acc", ts("2024-03-05T15:00:00Z"), "k", plays)])
    early = [(1, ts("2024-02-01T00:00:00Z"), "a1", "A", ["rock", None]), (2, ts("2024-02-01T00:00:00Z"), "a2", "B", ["rock", "pop"])]
    late = [(3, ts("2024-03-03T00:00:00Z"), "a1", "A", ["jazz"])]

    def genres(fetches):
        history = music.artist_genre_history(table(spark, "artist_fetches", fetches))
        rows = insights.genre_listening_daily(music.play_history(polls), polls, history).collect()
        return {(str(r.played_date), r.genre): (r.plays, r.listening_seconds) for r in rows}

    first = {("2024-03-01", "rock"): (1, 203.5), ("2024-03-01", "pop"): (1, 203.5)}
    assert genres(early) == first | {("2024-03-05", "rock"): (1, 203.5), ("2024-03-05", "Unknown"): (1, 203.5)}
    assert genres(early + late) == first | {("2024-03-05", "jazz"): (1, 203.5), ("2024-03-05", "Unknown"): (1, 203.5)}


def test_gaps_between_polls(spark):
    full = [("2024-01-31T23:30:00.500Z", track("s"))] + [(None, track("s"))] * 49
    polls = [
        (1, "a", ts("2024-01-31T12:00:00Z"), "k", []), (2, "a", ts("2024-02-01T00:00:00Z"), "k", full), (3, "a", ts("2024-02-01T00:00:00Z"), "k", full),
        (4, "a", ts("2024-02-01T06:00:00Z"), "k", []), (5, "a", ts("2024-02-01T13:00:00Z"), "k", []), (6, "b", ts("2024-02-01T13:00:00Z"), "k", full[1:] + full[1:2]),
    ]
    found = insights.listening_gaps(table(spark, "listen_polls", polls)).collect()
    assert sorted((r.account_id, r.gap_start.strftime("%d %H:%M"), r.gap_end.strftime("%d %H:%M"), r.missing_seconds) for r in found) == [
        ("a", "01 06:00", "01 07:00", 3600.0), ("a", "31 12:00", "31 23:30", 41400.5),
    ]


def test_merging_day_after_day_gives_the_full_history(spark, work_dir):
    fetches = table(spark, "artist_fetches", [
        (1, ts("2024-01-01T10:00:00Z"), "a", "A", ["x"]), (2, ts("2024-01-02T10:00:00Z"), "a", "A", ["x", "y"]), (3, ts("2024-01-02T11:00:00Z"), "b", None, None),
        (4, ts("2024-01-04T10:00:00Z"), "a", "A2", ["x", "y"]), (5, ts("2024-01-04T10:00:00Z"), "", "none", []), (6, ts("2024-01-04T12:00:00Z"), "b", "Unknown", []),
    ])
    for day in ("2024-01-01", "2024-01-02", "2024-01-02", "2024-01-03", "2024-01-04"):
        merged = sorted(map(str, music.merge_artist_day(fetches, f"{work_dir}/artists", day).collect()))
        until = fetches.where(f"fetched_at < timestamp'{day} 23:59:59'")
        assert merged == sorted(map(str, music.artist_genre_history(until).collect())), day
    assert len(read_table(spark, f"{work_dir}/artists").collect()) == 4
