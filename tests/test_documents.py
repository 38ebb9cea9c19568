import datetime as dt
import json
import os

import pytest
from builders import  table, ts
from pyspark.sql import types as T
from tidewater.plans import code, music, uploads


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_event_day_and_lookback(spark):
    from pyspark.sql import Row

    from tidewater.sources.landing import SCHEMAS

    events = spark.createDataFrame(
        [
            ("1", "CreateEvent", "2026-01-01T00:00:00Z", Row(name="o/r"), None, ts("2026-01-02T00:00:00Z")),
            ("2", "CreateEvent", "2026-01-01T23:59:59Z", Row(name="o/r"), None, ts("2026-01-02T00:00:00Z")),
            ("3", "CreateEvent", "2026-01-02T00:00:00Z", Row(name="o/r"), None, ts("2026-01-02T00:00:00Z")),
            ("4", "CreateEvent", None, Row(name="o/r"), None, ts("2026-01-02T00:00:00Z")),
        ],
        SCHEMAS["repo_events"],
    )
    assert sorted(r.event_id for r in code.filter_event_day(events, "2026-01-01").collect()) == ["1", "2"]
    plays = spark.createDataFrame(
        [("a", f"id{i}", ts(f"2026-01-01T{h:02d}:00:00Z")) for i, h in enumerate(range(24))], "account_id string, play_history_id string, played_at timestamp"
    )
    window = music.filter_lookback(plays, "2026-01-01T23:30:00Z", hours=6, limit=3).collect()
    assert [r.played_at.hour for r in window] == [23, 22, 21]


def test_repeated_rows_is_exact(spark):
    from tidewater.operators.quality import repeated_rows

    rows = [(1, "a", [1, 2]), (1, "a", [1, 2]), (1, "a", [1, 2]), (2, None, None), (2, None, None), (3, "c", [])]
    df = spark.createDataFrame(rows, "k int, v string, xs array<int>")
    assert repeated_rows(df).first().repeated_rows == 3
    assert repeated_rows(df.limit(0)).first().repeated_rows == 0


def test_landing_lists_files_that_hold_other_content(spark, work_dir):
    none = table(spark, "gps_uploads", []), table(spark, "screen_reports", [])
    for run, body in enumerate(["Date,Step Count (steps)\n2024-08-02,1", "Date,Step Count (steps)\n2024-08-02,2"]):
        csv = table(spark, "csv_uploads", [(1, ts("2024-08-03T08:00:00Z"), "u", "health", False, body)])
        landed = uploads.land_uploads(csv, *none, f"{work_dir}/landing", f"{work_dir}/manifest{run}").count()
        assert landed == 1 - run
    assert [r.reason for r in spark.read.parquet(f"{work_dir}/manifest1").collect()] == ["other_content"]
