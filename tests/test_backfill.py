import datetime as dt
import glob
import json

from builders import screen_report, table, ts

from tidewater.functions.time import APPLE_EPOCH_OFFSET_SECONDS
from tidewater.plans.backfill import desktop_usage_backfill
from tidewater.plans.screen import desktop_screen_time, missing_usage_days
from tidewater.sinks.tables import read_table


def _used(number, collector, start, seconds, app="app.a", end=True):
    at = ts(start).timestamp() - APPLE_EPOCH_OFFSET_SECONDS
    return (number, collector, app, "/app/usage", at, at + seconds if end else None, None, None)


def test_missing_days_are_reported_once(spark, work_dir):
    # made-up usage: two laptops, an open interval, days before and after the window, and usage without a laptop
    used = [
        _used(1, "m1", "2024-05-10T12:00:00Z", 60.0), _used(2, "m1", "2024-05-10T13:00:00Z", 30.5), _used(3, "m1", "2024-05-10T13:00:00Z", 5.0, "b"),
        _used(4, "m1", "2024-05-09T12:00:00Z", 7.0), _used(5, "m2", "2024-05-09T12:00:00Z", 8.0), _used(6, "m2", "2024-05-08T12:00:00Z", 8.0, end=False),
        _used(7, "m1", "2024-04-10T12:00:00Z", 9.0), _used(8, "m1", "2024-05-11T12:00:00Z", 9.0), _used(9, None, "2024-05-10T12:00:00Z", 9.0),
        _used(10, "m2", "2024-04-11T23:59:59Z", 2.0), (11, "m1", "app.a", "/app/usage", None, None, None, None),
    ]
    intervals = table(spark, "app_intervals", used)
    # m1 has reported one of the days, with other totals
    landed = [screen_report(1, "2024-05-10T01:00:00Z", device_id="m1", device_type="Mac", usage_date="2024-05-09", updated_at="2024-05-10", data=[])]
    reports = table(spark, "screen_reports", landed)

    def run(as_of, intervals=intervals):
        return sorted(tuple(r) for r in desktop_usage_backfill(intervals, reports, work_dir, as_of, "UTC").collect())

    first = run("2024-05-11")
    assert first == [
        ("m1", "2024-05-10", "app.a", "Mac", 90.5), ("m1", "2024-05-10", "b", "Mac", 5.0),
        ("m2", "2024-04-11", "app.a", "Mac", 2.0), ("m2", "2024-05-09", "app.a", "Mac", 8.0),
    ]
    files = sorted(glob.glob(f"{work_dir}/landing/mac/*/*.json"))
    assert [f.split("/")[-2] for f in files] == ["2024_04_11", "2024_05_09", "2024_05_10"]
    bodies = [open(f, encoding="utf-8").read() for f in files]
    assert sorted((b["device_id"], b["usage_date"], len(b["data"])) for b in map(json.loads, bodies)) == [
        ("m1", "2024-05-10", 2), ("m2", "2024-04-11", 1), ("m2", "2024-05-09", 1)
    ]
    assert read_table(spark, f"{work_dir}/processed_days").count() == 2 * 30 - 1
    assert run("2024-05-11") == []
    # usage that turns up later for a handled day changes nothing; the next day is new
    assert run("2024-05-12", intervals.union(table(spark, "app_intervals", [_used(12, "m2", "2024-05-08T12:00:00Z", 9.0)]))) == [
        ("m1", "2024-05-11", "app.a", "Mac", 9.0)
    ]
    # the landed reports are read like uploaded ones
    uploaded = table(spark, "screen_reports", [(i, dt.datetime(2024, 5, 11), body) for i, body in enumerate(bodies)])
    assert desktop_screen_time(uploaded).count() == len(first)
    again = missing_usage_days(intervals.where("collector_id = 'm2'"), uploaded, "2024-05-11")
    assert again.count() == 28
