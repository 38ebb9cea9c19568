import datetime as dt
import json
import os
from collections import Counter

from builders import feature, multipart, screen_report, table, ts
from pyspark.sql import functions as F

from tidewater.plans import  refresh
from tidewater.plans.tables import by_name
from tidewater.sinks.tables import compact_table, read_table, replace_table, table_folder, unused_files


def _uploads(spark):
    """Made-up uploads: good ones, one under a capitalised type, unreadable ones and a repeated GPS batch."""
    health = multipart("Date/Time,Step Count (steps)\n2024-03-26 10:00:00,12\n2024-03-26 11:00:00,7")
    workout = multipart("Type,Start,End,Duration\nRunning,2024-03-26 18:00,2024-03-26 18:30,00:30:00")
    csv = [
        (1, ts("2024-03-27T08:00:00Z"), "u1", "health", False, health),
        (2, ts("2024-03-27T08:00:00.000123Z"), "u1", "health", False, health.replace(",12", ",99")),
        (3, ts("2024-03-27T09:00:00Z"), "u2", "Health", False, health),
        (4, ts("2024-03-27T09:00:00Z"), "u2", "workout", False, workout),
        (5, ts("2024-03-27T09:00:00Z"), "u2", "workout", False, "<html>error</html>"),
    ]
    fixes = json.dumps({"locations": [feature(10.0, 59.0, timestamp="2024-03-26T10:00:00Z", device_id="d"), None]})
    gps = [
        (1, ts("2024-03-27T00:00:00Z"), "2024_03_27/000000-a.json", fixes),
        (2, ts("2024-03-27T01:00:00Z"), "2024_03_27/010000-b.json", fixes),
        (3, ts("2024-03-27T02:00:00Z"), "2024_03_27/020000-c.json", "{"),
    ]
    reports = [
        screen_report(1, "2024-03-26T20:00:00Z", device_id="p", device_type="iPhone", updated_at="2024-03-26T20:00:00Z", usage_seconds=60),
        screen_report(2, "2024-03-26T21:00:00Z", device_id="m", device_type="mac", updated_at="2024-03-26T21:00:00Z", data=[{"bundle_id": "org.x.App", "total_usage_seconds": 5}]),
        screen_report(3, "2024-03-26T21:00:00Z", device_id="p", device_type="iPhone", updated_at="never", usage_seconds=60),
    ]
    return table(spark, "csv_uploads", csv), table(spark, "gps_uploads", gps), table(spark, "screen_reports", reports)


def _same(a, b):
    return Counter(map(str, a.select(*b.columns).collect())) == Counter(map(str, b.collect()))


def _write_day_tables(spark, root):
    """Made-up stored tables with two days; only some columns matter, the rest are null."""
    specs = by_name()
    day = {"date": dt.date.fromisoformat, "string": str}
    rows = {
        "play_history": [("2024-01-01", {"duration_seconds": 10.5}), ("2024-01-02", {"duration_seconds": 1.0})],
        "code_activity": [
            ("2024-01-01", {"target_repo": "o/r", "commit_sha": "s", "code_additions": 3, "code_deletions": 1}),
            ("2024-01-01", {"target_repo": "o/r", "commit_sha": "s", "code_additions": 3, "code_deletions": 1}),
            ("2024-01-03", {"target_repo": "o/r", "code_additions": 0, "code_deletions": 0}),
        ],
        "health_metrics": [("2024-01-01", {"step_count_steps": 5.0}), ("2024-01-01", {}), ("someday", {"step_count_steps": 9.0})],
        "workouts": [("2024-01-02", {})],
        "location_history": [("2024-01-01", {})],
        "phone_screen_time": [("2024-01-01", {"total_usage_seconds": 60})],
        "desktop_screen_time": [("2024-01-01", {"total_usage_seconds": 7}), ("2024-01-01", {"total_usage_seconds": 1})],
    }
    for name, values in rows.items():
        schema, (column,) = specs[name].contract.schema, specs[name].partition_cols
        kind = day[schema[column].dataType.typeName()]
        data = [tuple(kind(d) if f == column else v.get(f) for f in schema.names) for d, v in values]
        for field in schema.fields:
            field.nullable = True
        replace_table(spark.createDataFrame(data, schema), f"{root}/{name}", [column])


def test_compaction_merges_only_small_files_and_keeps_all_rows(spark, work_dir):
    path, schema = f"{work_dir}/t", "v long, day string"
    many = spark.createDataFrame([(i % 5 or None, "a") for i in range(40)] + [(1, None), (1, None)], schema)
    many.repartition(4).write.partitionBy("day").parquet(path)
    spark.createDataFrame([(1, "b")], schema).write.mode("append").partitionBy("day").parquet(path)
    before = Counter(map(tuple, read_table(spark, path, like=many).collect()))
    alone = os.listdir(f"{path}/day=b")
    report = compact_table(spark, path, ["day"], many.schema)
    assert report["files_before"] > report["files_after"] == 3 and report["rows_before"] == report["rows_after"] == 43
    assert Counter(map(tuple, read_table(spark, path, like=many).collect())) == before
    assert os.listdir(f"{path}/day=b") == alone
    flat = many.drop("day").repartition(6)
    flat.write.parquet(f"{work_dir}/flat")
    assert compact_table(spark, f"{work_dir}/flat", [], flat.schema)["files_after"] == 1


def test_upkeep_goes_on_after_missing_and_damaged_tables(spark, work_dir):
    _write_day_tables(spark, work_dir)
    replace_table(read_table(spark, f"{work_dir}/workouts", schema=by_name()["workouts"].contract.schema), f"{work_dir}/workouts", ["activity_date"])
    damaged = f"{table_folder(spark, f'{work_dir}/location_history')}/date=2024-01-01"
    for name in os.listdir(damaged):
        if name.endswith(".parquet"):
            with open(f"{damaged}/{name}", "wb") as file:
                file.write(b"damaged for the test")
    files = sorted(os.listdir(damaged))
    report = {r.table_name: (r.status, r.row_count) for r in refresh.table_maintenance(spark, work_dir, retention_hours=0).collect()}
    assert len(report) == 10
    assert report["health_metrics"] == ("success", 3) and report["workouts"] == ("success", 1)
    assert report["location_history"] == report["player_profile"] == ("error", None)
    assert sorted(os.listdir(damaged)) == files
    unused = read_table(spark, f"{work_dir}/unused_files").collect()
    assert unused and {r.table_name for r in unused} == {"workouts"} and all("/workouts.v1/" in r.path for r in unused)
    assert unused_files(spark, f"{work_dir}/workouts", 0) == []
