"""Desktop usage reports for days that no report covers yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import APPLE_EPOCH_OFFSET_SECONDS
from tidewater.plans.screen import APP_USAGE_DAILY_SQL, MISSING_USAGE_DAYS_SQL, app_usage_daily, missing_usage_days
from tidewater.plans.uploads import report_files
from tidewater.sinks.landing import write_landing
from tidewater.sinks.tables import path_exists, read_table, replace_table, stored_wins, upsert

LOOKBACK_DAYS = 30


def _began_about(intervals: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Intervals that may start on these local days in any time zone; the range reaches the Parquet scan."""
    first_second, last_second = (
        dt.datetime.combine(day, dt.time(), dt.timezone.utc).timestamp() - APPLE_EPOCH_OFFSET_SECONDS
        for day in (first - dt.timedelta(days=1), last + dt.timedelta(days=2))
    )
    return intervals.where((F.col("start_date") >= first_second) & (F.col("start_date") < last_second))


def usage_reports(usage: DataFrame, as_of: str) -> DataFrame:
    """One report per laptop and day in the form of an uploaded one: ``report_id, received_at, body``.

    Ids are negative and follow from laptop and day, and the report is dated ``as_of``: a repeated run over the same
    usage writes the same files.
    """
    entry = F.struct("bundle_id", "device_model", "total_usage_seconds")
    reports = usage.groupBy("report_id", "device_id", "usage_date").agg(F.sort_array(F.collect_list(entry)).alias("data"))
    body = F.struct(
        "device_id", F.lit("mac").alias("device_type"), "usage_date", F.lit(f"{as_of}T00:00:00Z").alias("updated_at"), "data"
    )
    return reports.select("report_id", F.lit(f"{as_of}T00:00:00Z").cast("timestamp").alias("received_at"), F.to_json(body).alias("body"))


def desktop_usage_backfill(
    intervals: DataFrame, reports: DataFrame, root: str, as_of: str, zone: str = "America/Los_Angeles"
) -> DataFrame:
    """Land a report for every laptop and day of the last 30 that has none, and return the entries of these reports.

    Reports go to ``<root>/landing``. The days are then recorded in the table ``<root>/processed_days``, also those
    without usage, so each is handled once; a run that stops earlier is repeated in full. A report that an earlier run
    landed with other usage stays as it is and gives no rows. Usage without a collector cannot be reported.
    """
    spark = intervals.sparkSession
    processed = f"{root}/processed_days"
    days = missing_usage_days(intervals, reports, as_of, LOOKBACK_DAYS).where("collector_id != ''")
    if path_exists(spark, processed):
        days = days.join(read_table(spark, processed), ["collector_id", "day"], "left_anti")
    replace_table(days, f"{root}/days_to_report")
    days = read_table(spark, f"{root}/days_to_report", like=days)

    end = dt.date.fromisoformat(as_of)
    recent = _began_about(intervals, end - dt.timedelta(days=LOOKBACK_DAYS), end - dt.timedelta(days=1))
    wanted = days.select("collector_id", F.date_format("day", "yyyy-MM-dd").alias("usage_date"))
    usage = app_usage_daily(recent, zone).join(wanted, ["collector_id", "usage_date"]).select(
        (-F.abs(F.shiftright(F.xxhash64("collector_id", "usage_date"), 1)) - 1).alias("report_id"),
        F.col("collector_id").alias("device_id"), "usage_date", "bundle_id", "device_model", "total_usage_seconds",
    )
    replace_table(usage, f"{root}/usage_to_report")
    usage = read_table(spark, f"{root}/usage_to_report", like=usage)

    files = report_files(usage_reports(usage, as_of)).withColumn("source", F.lit("screen"))
    replace_table(write_landing(files, f"{root}/landing"), f"{root}/landed_reports")
    landed = read_table(spark, f"{root}/landed_reports").where("reason is null").select(F.col("upload_id").alias("report_id"))
    upsert(days, processed, ["collector_id", "day"], policy=stored_wins(["collector_id", "day"]), count=False)
    return usage.join(landed, "report_id", "left_semi").drop("report_id")


# Reference SQL (DuckDB dialect, tables as views) for a first run with the default day and zone.
DESKTOP_USAGE_BACKFILL_SQL = f"""
SELECT u.collector_id AS device_id, u.usage_date, u.bundle_id, u.device_model, u.total_usage_seconds
FROM ({APP_USAGE_DAILY_SQL}) u
JOIN ({MISSING_USAGE_DAYS_SQL}) m ON m.collector_id = u.collector_id AND strftime(m.day, '%Y-%m-%d') = u.usage_date
WHERE u.collector_id <> ''
"""
