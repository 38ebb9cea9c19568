import os

import pytest
from builders import screen_report, table, track, ts

from tidewater.plans import exports, gaming, music, screen
from tidewater.sinks import tables
from tidewater.sinks.tables import incoming_wins, read_table, replace_table, upsert
from tidewater.sources.landing import stream_landing
from tidewater.streaming import streams


def test_upsert_twice_equals_once_and_keeps_other_partitions(spark, work_dir):
    path = f"{work_dir}/t"
    first = spark.createDataFrame([(1, "a", "2026-01-01"), (2, "b", "2026-01-02")], "k int, v string, day string")
    upsert(first, path, ["k"], ["day"])
    untouched = sorted(os.listdir(f"{tables.table_folder(spark, path)}/day=2026-01-02"))
    batch = spark.createDataFrame([(1, "a2", "2026-01-01"), (3, "c", "2026-01-01")], "k int, v string, day string")
    once = upsert(batch, path, ["k"], ["day"], incoming_wins(["k"]))
    assert (once.inserted, once.replaced) == (1, 1)
    upsert(batch, path, ["k"], ["day"], incoming_wins(["k"]))
    rows = sorted(tuple(r) for r in read_table(spark, path, like=first).collect())
    assert rows == [(1, "a2", "2026-01-01"), (2, "b", "2026-01-02"), (3, "c", "2026-01-01")]
    assert sorted(os.listdir(f"{tables.table_folder(spark, path)}/day=2026-01-02")) == untouched


def test_phone_stream_equals_batch_in_any_arrival_order(spark, work_dir):
    landing = f"{work_dir}/landing"
    newer = [screen_report(2, "2024-06-21T15:41:00Z", device_id="P", updated_at="2024-06-21T15:38:00Z", usage_date="2024-06-21", usage_seconds=1930)]
    older = [screen_report(1, "2024-06-21T16:02:00Z", device_id="P", updated_at="2024-06-21T08:14:00Z", usage_date="2024-06-21", usage_seconds=455)]
    other = [screen_report(3, "2024-06-22T09:00:00Z", device_id="Q", updated_at="2024-06-22T09:00:00Z", usage_seconds="10")]
    # Each batch lands as its own file, so the stream sees three micro-batches.
    for rows in (newer, older, other):
        table(spark, "screen_reports", rows).coalesce(1).write.mode("append").parquet(f"{landing}/screen_reports.parquet")
    stream = stream_landing(spark, landing, "screen_reports", max_files_per_trigger=1)
    target = f"{work_dir}/phone"
    streams.phone_stream(stream, target, f"{work_dir}/ck")
    # Replaying from the same checkpoint changes nothing.
    streams.phone_stream(stream_landing(spark, landing, "screen_reports"), target, f"{work_dir}/ck")
    batch = screen.phone_screen_time(spark.read.parquet(f"{landing}/screen_reports.parquet"))
    got = read_table(spark, target, like=streams.phones_with_order(spark.read.parquet(f"{landing}/screen_reports.parquet")))
    got = got.select(*batch.columns)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in batch.collect())
    assert {r.id: r.total_usage_seconds for r in got.collect()}.get(
        [r.id for r in batch.collect() if r.device_id == "P"][0]
    ) == 1930


def _land(spark, landing, name, batches):
    for rows in batches:
        table(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")


def test_code_activity_stream_keeps_newer_copy_arriving_first(spark, work_dir):
    from pyspark.sql import Row

    from builders import ts
    from tidewater.plans import code

    landing = f"{work_dir}/landing"
    fetched = ts("2026-01-05T00:00:00Z")
    newer = [("9", "CreateEvent", "2026-01-01T12:00:00Z", Row(name="o/r"), Row(ref="main", head=None, commits=None, pull_request=None), fetched)]
    older = [("9", "CreateEvent", "2026-01-01T10:00:00Z", Row(name="o/r"), Row(ref="main", head=None, commits=None, pull_request=None), fetched)]
    _land(spark, landing, "repo_events", [newer, older])
    commits = spark.createDataFrame([], "repo string, sha string, stats struct<additions:bigint,deletions:bigint>, files array<string>")
    target = f"{work_dir}/code"
    streams.code_activity_stream(stream_landing(spark, landing, "repo_events", 1), commits, target, f"{work_dir}/ck")
    batch = code.code_activity(spark.read.parquet(f"{landing}/repo_events.parquet"), commits)
    got = read_table(spark, target, like=batch).select(*batch.columns)
    assert [r.created_at.hour for r in got.collect()] == [12]
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in batch.collect())


def test_location_stream_first_candidate_survives_late_upload(spark, work_dir):
    import json

    from builders import feature, ts

    landing = f"{work_dir}/landing"
    fix = lambda speed: {"locations": [feature(1.0, 2.0, timestamp="2026-01-01T10:00:00Z", device_id="d", speed=speed)]}
    # The upload received first lands in the second file.
    _land(
        spark,
        landing,
        "gps_uploads",
        [
            [(2, ts("2026-01-02T09:00:00Z"), "2026_01_02/b.json", json.dumps(fix(5.0)))],
            [(1, ts("2026-01-01T11:00:00Z"), "2026_01_01/a.json", json.dumps(fix(1.0)))],
        ],
    )
    target = f"{work_dir}/loc"
    streams.location_stream(stream_landing(spark, landing, "gps_uploads", 1), target, f"{work_dir}/ck")
    got = read_table(spark, target, like=streams.fixes_with_order(spark.read.parquet(f"{landing}/gps_uploads.parquet")))
    assert [(r.speed, r.upload_id) for r in got.collect()] == [(1.0, 1)]


def test_readers_find_a_whole_table_whenever_they_come(spark, work_dir, monkeypatch):
    path, columns = f"{work_dir}/t", "k int, v string"
    replace_table(spark.createDataFrame([(1, "old")], columns), path)
    rename = tables._rename
    seen = []

    def rows():
        return sorted(tuple(r) for r in read_table(spark, path).collect())

    def watched(spark, src, dst):
        seen.append(rows())
        rename(spark, src, dst)
        seen.append(rows())

    def stopped(spark, src, dst):
        raise OSError("stopped")

    new = spark.createDataFrame([(1, "new"), (2, "b")], columns)
    monkeypatch.setattr(tables, "_rename", stopped)
    with pytest.raises(OSError, match="stopped"):
        replace_table(new, path)
    assert rows() == [(1, "old")]
    earlier = read_table(spark, path)
    monkeypatch.setattr(tables, "_rename", watched)
    replace_table(new, path)
    assert seen == [[(1, "old")], [(1, "new"), (2, "b")]]
    assert [tuple(r) for r in earlier.collect()] == [(1, "old")]
    upsert(spark.createDataFrame([(3, "c")], columns), path, ["k"])
    assert rows() == [(1, "new"), (2, "b"), (3, "c")]


def test_health_stream_keeps_first_received_upload_landing_late(spark, work_dir):
    landing = f"{work_dir}/landing"
    csv = "Date,Step Count (steps)\n2024-08-02 06:00:00,"
    late = (1, ts("2024-08-03T05:00:00Z"), "u", "health", False, csv + "31")
    early = (2, ts("2024-08-03T09:00:00Z"), "u", "health", False, csv + "77")
    _land(spark, landing, "csv_uploads", [[early], [late]])
    streams.health_stream(stream_landing(spark, landing, "csv_uploads", 1), f"{work_dir}/health", f"{work_dir}/ck")
    batch = exports.health_metrics(spark.read.parquet(f"{landing}/csv_uploads.parquet"))
    got = read_table(spark, f"{work_dir}/health", like=batch)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in batch.collect()]


def test_play_stream_keeps_the_first_poll_of_a_changed_play(spark, work_dir):
    landing = f"{work_dir}/landing"
    polls = [
        [(n, "acc", ts(f"2024-08-02T{hour}:00:00Z"), "2024_08_02/x.json", [("2024-08-02T09:30:00Z", track("s", popularity=popularity))])]
        for n, hour, popularity in ((1, 12, 21), (2, 15, 64))
    ]
    _land(spark, landing, "listen_polls", polls)
    stream = stream_landing(spark, landing, "listen_polls", 1)
    streams.play_history_stream(stream, f"{work_dir}/plays", f"{work_dir}/ck")
    batch = music.play_history(spark.read.parquet(f"{landing}/listen_polls.parquet"))
    got, _ = streams.stored_plays(read_table(spark, f"{work_dir}/plays"))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in batch.collect()]
    assert got.first().popularity_points_by_spotify == 21


def test_game_history_fails_on_unknown_title_whatever_is_selected(spark):
    titles = [("T1", "Kite Race", 3, "2024-08-01T10:00:00Z", "2024-08-02T10:00:00Z", 90.0)]
    fetches = table(spark, "psn_fetches", [(1, ts("2024-08-02T12:00:00Z"), ("a", "player", None), titles)])
    with pytest.raises(Exception, match="no store details for title T1"):
        gaming.game_history(fetches, table(spark, "game_titles", [])).select("account_id").collect()


def _fetches():
    """Made-up fetches: the later one of the first day has no titles, the second day's lands last but is older."""
    title = ("T1", "Kite Race", 3, "2024-08-01T10:00:00Z", "2024-08-02T10:00:00Z", 90.0)
    profile = ("a", "player", None)
    return [
        [(1, ts("2024-08-02T10:00:00Z"), profile, [title]), (5, ts("2024-08-03T12:00:00Z"), profile, [title])],
        [(2, ts("2024-08-02T12:00:00Z"), profile, [])],
        [(3, ts("2024-08-03T09:00:00Z"), profile, [("T2", *title[1:])])],
    ]


def _reports():
    apps = [{"bundle_id": "org.x.App", "total_usage_seconds": 5}]
    common = {"device_id": "m", "device_type": "mac", "usage_date": "2024-08-02"}
    return [
        [screen_report(1, "2024-08-02T10:00:00Z", updated_at="2024-08-02T10:00:00Z", data=apps, **common)],
        [screen_report(2, "2024-08-02T12:00:00Z", updated_at="2024-08-02T12:00:00Z", data=[], **common)],
        [screen_report(3, "2024-08-02T13:00:00Z", updated_at="2024-08-02T11:00:00Z", data=apps, **common)],
        [(4, ts("2024-08-02T14:00:00Z"), '{"device_type": "mac", "updated_at": "2024-08-02T14:00:00Z", "data": [{"bundle_id": "b", "total_usage_seconds": 1}]}')],
    ]


def test_a_newest_fetch_or_report_without_rows_removes_the_older_rows(spark, work_dir):
    landing = f"{work_dir}/landing"
    titles = table(spark, "game_titles", [
        (n, ts("2024-01-01T00:00:00Z"), title, "US", (4.5,), (3, ("E",), False, ["Racing"], "2020-01-01T00:00:00Z", "Pub")) for n, title in ((1, "T1"), (2, "T2"))
    ])
    _land(spark, landing, "psn_fetches", _fetches())
    _land(spark, landing, "screen_reports", _reports())
    for _ in range(2):  # the second time nothing new has landed
        streams.game_history_stream(stream_landing(spark, landing, "psn_fetches", 1), titles, f"{work_dir}/games", f"{work_dir}/ck1")
        streams.desktop_stream(stream_landing(spark, landing, "screen_reports", 1), f"{work_dir}/apps", f"{work_dir}/ck2")
    for path, batch in (
        ("games", gaming.game_history(spark.read.parquet(f"{landing}/psn_fetches.parquet"), titles)),
        ("apps", screen.desktop_screen_time(spark.read.parquet(f"{landing}/screen_reports.parquet"))),
    ):
        rows = sorted(map(str, batch.collect()))
        assert len(rows) == 1 and sorted(map(str, read_table(spark, f"{work_dir}/{path}", like=batch).collect())) == rows


def test_a_play_whose_first_poll_breaks_the_contract_stays_out(spark, work_dir):
    landing = f"{work_dir}/landing"
    polls = [
        [(n, "acc", ts(f"2024-08-02T{hour}:00:00Z"), "2024_08_02/x.json", [("2024-08-02T09:30:00Z", track("s", duration_ms=duration))])]
        for n, hour, duration in ((1, 12, None), (2, 15, 1000))
    ]
    _land(spark, landing, "listen_polls", polls)
    streams.play_history_stream(stream_landing(spark, landing, "listen_polls", 1), f"{work_dir}/plays", f"{work_dir}/ck")
    plays, quarantine = streams.stored_plays(read_table(spark, f"{work_dir}/plays"))
    assert music.play_history(spark.read.parquet(f"{landing}/listen_polls.parquet")).count() == plays.count() == 0
    assert [r.reason for r in quarantine.collect()] == ["null_column"]


def test_plays_behind_the_watermark_are_brought_back(spark, work_dir):
    landing = f"{work_dir}/landing"
    polls = [
        [(n, "acc", ts(f"{day}T12:00:00Z"), "k", [(f"{day}T09:30:00Z", track("s"))])] for n, day in ((1, "2024-08-09"), (2, "2024-08-10"), (3, "2024-08-01"))
    ]
    for rows in polls:  # one run each, so that the watermark has moved on before the late file
        _land(spark, landing, "listen_polls", [rows])
        streams.play_dedupe_stream(stream_landing(spark, landing, "listen_polls"), f"{work_dir}/out", f"{work_dir}/ck")
    emitted = spark.read.parquet(f"{work_dir}/out")
    late = streams.late_plays(spark.read.parquet(f"{landing}/listen_polls.parquet"), emitted)
    assert emitted.count() == 2 and [r.played_at_text for r in late.collect()] == ["2024-08-01T09:30:00Z"]


def test_upsert_writes_merged_rows_once(spark, work_dir, monkeypatch):
    from pyspark.sql import DataFrameWriter

    written, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: written.append(path) or write(self, path, *a, **b))
    path, columns = f"{work_dir}/t", "k int, day string, v string"
    upsert(spark.createDataFrame([(1, "a", "old"), (2, "a", "old"), (3, "b", "old")], columns), path, ["k"], ["day"])
    assert len(written) == 1
    outcome = upsert(spark.createDataFrame([(2, "a", "new"), (4, "c", "new")], columns), path, ["k"], ["day"])
    assert (outcome.inserted, outcome.replaced, len(written)) == (1, 1, 3)  # the batch, then the touched partitions
    rows = {tuple(r) for r in read_table(spark, path).select("k", "day", "v").collect()}
    assert rows == {(1, "a", "old"), (2, "a", "new"), (3, "b", "old"), (4, "c", "new")}
