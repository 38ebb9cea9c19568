import datetime as dt

from builders import b64, multipart, table, ts

from tidewater.plans import exports

HEALTH_A = "Date/Time,Active Energy (kcal),Running Speed (mi/hr)\n2024-09-16 00:00:00,8.25,\n2024-09-16 01:00,11,3.2,n/a"
# Same reading as above in a later file, with columns reordered, plus a new hour.
HEALTH_B = "Date,Running Speed (mi/hr),Active Energy (kcal)\n2024-09-16 00:00:00,9.9,99\n2024-09-16 02:00:00,,12"
HEALTH_BAD = "Date,Active Energy (kcal)\n2024-09-16 05:00:00,not-a-number"


def _uploads(spark):
    return table(
        spark,
        "csv_uploads",
        [
            (1, ts("2024-09-17T08:00:00Z"), "u", "health", False, multipart(HEALTH_A, "\r\n")),
            (2, ts("2024-09-17T09:00:00Z"), "u", "health", True, b64(HEALTH_B)),
            (3, ts("2024-09-17T10:00:00Z"), "u", "health", False, multipart(HEALTH_BAD)),
            (4, ts("2024-09-17T11:00:00Z"), "u", "health", False, "<html>error</html>"),
            (5, ts("2024-09-17T11:00:00Z"), "u", "health", True, "%%%"),
            (6, ts("2024-09-18T11:00:00Z"), "u", None, False, ""),
            (7, ts("2024-09-18T12:00:00Z"), "u", "workout", False, multipart(
                "Type,Start,End,Duration,Distance (km),Avg Speed(km/hr),Swim Stoke Cadence (spm)\n"
                "Walk,2024-09-17 07:30,2024-09-17 08:00,0:30:00,2.5,5,\n"
                "Run,2024-09-17 07:30,2024-09-17 08:10,0:40:00,7,10,"
            )),
        ],
    )


def test_health_first_row_wins_and_columns_by_name(spark):
    rows = {r.date_time_pst: r for r in exports.health_metrics(_uploads(spark)).collect()}
    assert sorted(rows) == [dt.datetime(2024, 9, 16, h) for h in (0, 1, 2)]
    first = rows[dt.datetime(2024, 9, 16, 0)]
    assert first.active_energy_kcal == 8.25 and first.running_speed_mi_hr is None
    assert rows[dt.datetime(2024, 9, 16, 1)].running_speed_mi_hr == 3.2
    assert rows[dt.datetime(2024, 9, 16, 2)].active_energy_kcal == 12.0
    assert first.activity_date == "2024-09-16"


def test_daily_run_reads_next_days_folder(spark):
    rows = exports.health_metrics_for_day(_uploads(spark), "2024-09-16").collect()
    assert len(rows) == 3
    assert exports.health_metrics_for_day(_uploads(spark), "2024-09-15").count() == 0


def test_workouts_key_ignores_type(spark):
    rows = exports.workouts(_uploads(spark)).collect()
    assert [(r.type, r.duration, r.distance_km, r.avg_speed_km_hr, r.swim_stoke_cadence_spm) for r in rows] == [
        ("Walk", "0:30:00", 2.5, 5.0, None)
    ]


def test_routing_and_summary(spark):
    routed = {r.upload_id: (r.accepted, r.folder, r.reason) for r in exports.route_csv_uploads(_uploads(spark)).collect()}
    assert routed[1] == (True, "health/2024_09_17/", None)
    assert routed[5] == (False, None, "bad_base64")
    assert routed[6] == (False, None, "missing_data_type")
    shape = {r.upload_id: (r.rows, r.columns) for r in exports.csv_upload_summary(_uploads(spark)).collect()}
    assert shape[1] == (2, 3) and shape[2] == (2, 3) and shape[7] == (2, 7)
    assert shape[4] == (None, None) and shape[6] == (None, None)
