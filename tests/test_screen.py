import datetime as dt

from builders import screen_report, table

from tidewater.plans import screen


def test_newest_phone_report_wins(spark):
    reports = table(
        spark,
        "screen_reports",
        [
            screen_report(1, "2024-11-03T07:40:00Z", device_id="pocket", updated_at="Nov 3, 2024 at 7:35 AM", usage_date="2024-11-03", usage_seconds="840"),
            screen_report(2, "2024-11-03T12:20:00Z", device_id="pocket", device_type="iPhone", updated_at="Nov 3, 2024 at 12:15 PM", usage_date="2024-11-03", usage_seconds="2310"),
            # Decimal text rejects the report even though it is the newest.
            screen_report(3, "2024-11-03T13:30:00Z", device_id="pocket", updated_at="2024-11-03T13:25:00Z", usage_date="2024-11-03", usage_seconds="12.7"),
        ],
    )
    rows = screen.phone_screen_time(reports).collect()
    assert len(rows) == 1
    assert rows[0].total_usage_seconds == 2310
    assert rows[0].device_type == "iphone"
    reasons = {(r.report_id, r.reason) for r in screen.screen_quarantine(reports).collect()}
    assert reasons == {(3, "bad_usage_seconds")}


def test_phone_seconds_kinds_and_day_fallback(spark):
    reports = table(
        spark,
        "screen_reports",
        [
            screen_report(1, "2024-07-09T10:00:00Z", device_id="A", updated_at="2024-07-09T21:47:05Z", usage_date="", usage_seconds=417),
            screen_report(2, "2024-07-09T10:00:00Z", device_id="B", updated_at="2024-07-09T21:47:05-08:00", usage_seconds=12.9),
            screen_report(3, "2024-07-09T10:00:00Z", device_id="C", updated_at="2024-07-09T21:47:05Z", usage_seconds=None),
            (4, dt.datetime(2024, 7, 9, tzinfo=dt.timezone.utc), '{"device_id": "D", "updated_'),
        ],
    )
    rows = {r.device_id: r for r in screen.phone_screen_time(reports).collect()}
    assert rows["A"].usage_date == "2024-07-09" and rows["A"].total_usage_seconds == 417
    assert rows["B"].total_usage_seconds == 12
    assert rows["B"].updated_at == dt.datetime(2024, 7, 9, 21, 47, 5)
    assert set(rows) == {"A", "B"}
    reasons = {(r.report_id, r.reason) for r in screen.screen_quarantine(reports).collect()}
    assert reasons == {(3, "bad_usage_seconds"), (4, "invalid_json")}


def test_desktop_newest_whole_report(spark):
    reports = table(
        spark,
        "screen_reports",
        [
            screen_report(1, "2024-11-03T09:12:00Z", device_id="M", device_type="mac", updated_at="Nov 3, 2024 at 9:10 AM", usage_date="2024-11-03", data=[{"bundle_id": "org.sample.Sketchpad", "total_usage_seconds": 71}]),
            screen_report(
                2,
                "2024-11-03T12:16:00Z",
                device_id="M",
                device_type="Mac",
                updated_at="Nov 3, 2024 at 12:15 PM",
                usage_date="2024-11-03",
                data=[
                    {"bundle_id": "org.sample.Sketchpad", "total_usage_seconds": 33.9},
                    {"bundle_id": "", "total_usage_seconds": 5},
                    {"total_usage_seconds": 5},
                    {"bundle_id": "org.sample.Sketchpad", "total_usage_seconds": 58.2},
                ],
            ),
        ],
    )
    rows = screen.desktop_screen_time(reports).collect()
    assert [(r.app_name, r.total_usage_seconds, r.device_type) for r in rows] == [("Sketchpad", 58, "mac")]
    bad = sorted((r.report_id, r.position, r.reason) for r in screen.screen_quarantine(reports).collect())
    assert bad == [(2, 1, "no_bundle_id"), (2, 2, "no_bundle_id")]


def test_upload_routing_and_summary(spark):
    reports = table(
        spark,
        "screen_reports",
        [
            screen_report(1, "2024-05-11T05:00:00Z", device_id="M", device_type="Mac", data=[{"bundle_id": "a.b", "total_usage_seconds": 37}, {"bundle_id": "c.d", "total_usage_seconds": 51}, {"bundle_id": "e.f", "total_usage_seconds": None}]),
            screen_report(2, "2024-05-12T05:00:00Z", device_id="", usage_seconds="5"),
            screen_report(3, "2024-05-12T05:00:00Z", device_id="P", usage_date="2024-05-14", usage_seconds="63"),
        ],
    )
    routed = {r.report_id: r for r in screen.route_screen_uploads(reports).collect()}
    assert routed[1].folder == "mac/2024_05_11/" and routed[1].accepted
    assert routed[2].reason == "missing_device_id" and routed[2].folder is None
    assert routed[3].folder == "iphone/2024_05_14/"
    summary = {r.report_id: (r.total_seconds, r.app_count) for r in screen.screen_upload_summary(reports).collect()}
    assert summary == {1: (88.0, 3), 3: (63.0, 1)}


def test_app_usage_daily_matches_brute_force(spark):
    rows = [
        (1, "C", "com.a", "/app/usage", 0.0, 100.0, None, None),
        (2, "C", "com.a", "/app/usage", 50.0, 80.0, "D1", "iPad13,4"),
        (3, "C", "com.a", "/app/usage", 60.0, None, "D1", None),
        (4, "C", "com.b", "/app/usage", 200.0, 150.0, None, None),
        (5, "C", None, "/app/usage", 0.0, 10.0, None, None),
        (6, "C", "com.a", "/display/isBacklit", 0.0, 10.0, None, None),
        (7, "C", "com.a", "/app/usage", 86400.0 * 30 + 7 * 3600.0, 86400.0 * 30 + 9 * 3600.0, None, None),
    ]
    got = {
        (r.usage_date, r.bundle_id, r.device_model): r.total_usage_seconds
        for r in screen.app_usage_daily(table(spark, "app_intervals", rows)).collect()
    }
    # 2001-01-01 00:00 UTC is 2000-12-31 in Los Angeles; day 30 at 07:00 UTC is day 29 23:00 local.
    assert got == {
        ("2000-12-31", "com.a", "Mac"): 100.0,
        ("2000-12-31", "com.a", "iPad13,4"): 30.0,
        ("2001-01-30", "com.a", "Mac"): 7200.0,
    }


def test_missing_usage_days(spark):
    intervals = table(spark, "app_intervals", [(1, "M", "a", "/app/usage", 0.0, 1.0, None, None)])
    reports = table(
        spark,
        "screen_reports",
        [
            screen_report(1, "2025-03-30T10:00:00Z", device_id="M", device_type="mac", updated_at="2025-03-30T10:00:00Z", data=[]),
            # An unparsable time still counts once the report is accepted with its day.
            screen_report(2, "2025-03-29T10:00:00Z", device_id="M", device_type="Mac", updated_at="soon", usage_date="2025-03-29"),
        ],
    )
    days = [r.day for r in screen.missing_usage_days(intervals, reports, "2025-04-01").collect()]
    assert len(days) == 28
    assert dt.date(2025, 3, 30) not in days and dt.date(2025, 3, 29) not in days
    assert days == sorted(days)
