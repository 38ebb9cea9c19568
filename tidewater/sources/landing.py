"""Landing tables: declared schemas and readers.

Each landing table is read with an explicit schema so that batch and stream
readers agree, and so that only the columns a job selects are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import utc_date, utc_day_start

_TRACK = (
    "struct<id:string,name:string,duration_ms:bigint,popularity:bigint,explicit:boolean,"
    "artists:array<struct<id:string,name:string>>,"
    "album:struct<name:string,release_date:string,available_markets:array<string>,album_type:string,total_tracks:bigint>>"
)
_RESULT = (
    "struct<formatted_address:string,place_id:string,location:struct<lat:double,lng:double>,"
    "address_components:array<struct<long_name:string,short_name:string,types:array<string>>>>"
)

SCHEMAS = {
    "listen_polls": f"poll_id bigint, account_id string, polled_at timestamp, object_key string, "
    f"items array<struct<played_at:string,track:{_TRACK}>>",
    "artist_fetches": "fetch_id bigint, fetched_at timestamp, artist_id string, name string, genres array<string>",
    "game_titles": "detail_id bigint, fetched_at timestamp, title_id string, country string, "
    "starRating struct<score:double>, defaultProduct struct<minimumAge:bigint,contentRating:struct<name:string>,"
    "isBestSelling:boolean,genres:array<string>,releaseDate:string,leadPublisherName:string>",
    "psn_fetches": "fetch_id bigint, fetched_at timestamp, profile struct<accountId:string,onlineId:string,"
    "trophySummary:struct<level:bigint,progress:bigint,earnedTrophies:struct<platinum:bigint,gold:bigint,"
    "silver:bigint,bronze:bigint>>>, titles array<struct<title_id:string,name:string,play_count:bigint,"
    "first_played_date_time:string,last_played_date_time:string,play_duration:double>>",
    "repo_events": "event_id string, type string, created_at string, repo struct<name:string>, "
    "payload struct<ref:string,head:string,commits:array<struct<sha:string,message:string>>,"
    "pull_request:struct<head:struct<ref:string,sha:string>>>, fetched_at timestamp",
    "commit_details": "repo string, sha string, stats struct<additions:bigint,deletions:bigint>, files array<string>",
    "repo_snapshots": "snapshot_id bigint, fetched_at timestamp, full_name string, stargazers_count bigint, "
    "forks_count bigint, open_issues_count bigint, watchers_count bigint, created_at string, updated_at string",
    "csv_uploads": "upload_id bigint, received_at timestamp, user_id string, data_type string, "
    "is_base64_encoded boolean, body string",
    "gps_uploads": "upload_id bigint, received_at timestamp, object_key string, body string",
    "geo_lookups": f"lookup_id bigint, kind string, requested_at timestamp, latitude double, longitude double, "
    f"address string, status string, results array<{_RESULT}>",
    "screen_reports": "report_id bigint, received_at timestamp, body string",
    "app_intervals": "interval_id bigint, collector_id string, value_string string, stream_name string, "
    "start_date double, end_date double, source_device_id string, source_model string",
}

# Arrival-time column and id of each landing table: the order in which rows land.
ARRIVAL = {
    "listen_polls": ("polled_at", "poll_id"),
    "artist_fetches": ("fetched_at", "fetch_id"),
    "game_titles": ("fetched_at", "detail_id"),
    "psn_fetches": ("fetched_at", "fetch_id"),
    "repo_events": ("fetched_at", "event_id"),
    "repo_snapshots": ("fetched_at", "snapshot_id"),
    "csv_uploads": ("received_at", "upload_id"),
    "gps_uploads": ("received_at", "upload_id"),
    "geo_lookups": ("requested_at", "lookup_id"),
    "screen_reports": ("received_at", "report_id"),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def stream_landing(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landing table as a file stream: each new file becomes part of a micro-batch.

    ``<base>/<name>.parquet`` may be a folder that new files land in, or a
    single file, in which case its folder is watched for that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def landed_on(df: DataFrame, ts_col: str, day: str) -> DataFrame:
    """Rows whose arrival instant falls on the UTC day ``day`` (``yyyy-MM-dd``).

    Written as a range on the raw column so the filter reaches the Parquet scan.
    """
    start = utc_day_start(day)
    return df.where((F.col(ts_col) >= start) & (F.col(ts_col) < start + F.expr("INTERVAL 1 DAY")))


def arrival_day(ts_col: str):
    return utc_date(ts_col)


def latest_day(df: DataFrame, ts_col: str) -> str:
    """The latest UTC arrival day of a table, as ``yyyy-MM-dd`` (one small aggregate)."""
    import datetime as dt

    value = df.agg(F.max(F.unix_micros(F.col(ts_col)))).first()[0]
    if value is None:
        raise ValueError(f"no rows with {ts_col}")
    return (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=value)).date().isoformat()


def middle_day(df: DataFrame, ts_col: str) -> str:
    """The UTC day half-way between the first and the last arrival of a table, as ``yyyy-MM-dd``."""
    seconds = (F.min(F.unix_seconds(ts_col)) + F.max(F.unix_seconds(ts_col))) / 2
    return df.agg(utc_date(F.timestamp_seconds(seconds)).cast("string")).first()[0] or "1970-01-01"
