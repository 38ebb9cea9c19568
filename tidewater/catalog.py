"""Named jobs over a landing folder.

Each function takes a session and the folder holding the landing tables
(``<folder>/<table>.parquet``), reads what it needs and returns the job's
result as a DataFrame. Parameters such as ``as_of`` or ``day`` are keyword
arguments with defaults inside the landing period. Jobs that write (refreshes,
streams, landing, compaction) take ``work_dir`` and otherwise use the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import utc_day_start
from tidewater.plans import (
    backfill, checked, code, exports, gaming, geo, incremental, insights, location, music, rebuild, refresh, screen, summary, uploads,
)
from tidewater.session import run_folder
from tidewater.sinks.tables import read_table, replace_table
from tidewater.sources.landing import latest_day, middle_day, read_landing, stream_landing
from tidewater.streaming import streams


def day_before_latest(df: DataFrame, ts_col: str) -> str:
    """Default daily-run day: the day before the latest arrival day (whose folder it reads)."""
    return (date.fromisoformat(latest_day(df, ts_col)) - timedelta(days=1)).isoformat()


# ---------------------------------------------------------------- screen time


def phone_screen_time(spark: SparkSession, landing_dir: str) -> DataFrame:
    return screen.phone_screen_time(read_landing(spark, landing_dir, "screen_reports"))


def desktop_screen_time(spark: SparkSession, landing_dir: str) -> DataFrame:
    return screen.desktop_screen_time(read_landing(spark, landing_dir, "screen_reports"))


def screen_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    return screen.screen_quarantine(read_landing(spark, landing_dir, "screen_reports"))


def screen_upload_routing(spark: SparkSession, landing_dir: str) -> DataFrame:
    return screen.route_screen_uploads(read_landing(spark, landing_dir, "screen_reports"))


def screen_upload_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return screen.screen_upload_summary(read_landing(spark, landing_dir, "screen_reports"))


def app_usage_daily(spark: SparkSession, landing_dir: str, zone: str = "America/Los_Angeles") -> DataFrame:
    return screen.app_usage_daily(read_landing(spark, landing_dir, "app_intervals"), zone)


def missing_usage_days(spark: SparkSession, landing_dir: str, as_of: str | None = None) -> DataFrame:
    """Backfill list as of ``as_of`` (default: the day after the latest report arrived)."""
    reports = read_landing(spark, landing_dir, "screen_reports")
    return screen.missing_usage_days(read_landing(spark, landing_dir, "app_intervals"), reports, as_of or _day_after_latest(reports))


def _day_after_latest(reports: DataFrame) -> str:
    return (date.fromisoformat(latest_day(reports, "received_at")) + timedelta(days=1)).isoformat()


def desktop_usage_backfill(spark: SparkSession, landing_dir: str, as_of: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Build and land the desktop reports missing as of ``as_of`` (default: the day after the latest report arrived)."""
    reports = read_landing(spark, landing_dir, "screen_reports")
    root = run_folder(spark, "desktop_usage_backfill", work_dir)
    return backfill.desktop_usage_backfill(
        read_landing(spark, landing_dir, "app_intervals"), reports, root, as_of or _day_after_latest(reports)
    )


# ---------------------------------------------------------------------- music


def play_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    return music.play_history(read_landing(spark, landing_dir, "listen_polls"))


def plays_quality(spark: SparkSession, landing_dir: str) -> DataFrame:
    return music.plays_quality(read_landing(spark, landing_dir, "listen_polls"))


def play_history_for_day(spark: SparkSession, landing_dir: str, day: str | None = None) -> DataFrame:
    polls = read_landing(spark, landing_dir, "listen_polls")
    return music.play_history_for_day(polls, day or latest_day(polls, "polled_at")).select(
        "account_id", "play_history_id", "played_at", "played_date"
    )


def artists_to_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    return music.artists_to_refresh(read_landing(spark, landing_dir, "listen_polls"))


def artist_genre_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    return music.artist_genre_history(read_landing(spark, landing_dir, "artist_fetches"))


def artist_current(spark: SparkSession, landing_dir: str) -> DataFrame:
    return music.artist_current(read_landing(spark, landing_dir, "artist_fetches"))


def artist_dimension_changes(spark: SparkSession, landing_dir: str, as_of: str | None = None) -> DataFrame:
    fetches = read_landing(spark, landing_dir, "artist_fetches")
    return music.artist_dimension_changes(fetches, as_of or latest_day(fetches, "fetched_at"))


def artist_history_integrity(spark: SparkSession, landing_dir: str) -> DataFrame:
    return music.artist_history_integrity(read_landing(spark, landing_dir, "artist_fetches"))


def referenced_artists(spark: SparkSession, landing_dir: str) -> DataFrame:
    return music.referenced_artists(
        read_landing(spark, landing_dir, "listen_polls"), read_landing(spark, landing_dir, "artist_fetches")
    )


# --------------------------------------------------------------------- gaming


def game_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    return gaming.game_history(
        read_landing(spark, landing_dir, "psn_fetches"), read_landing(spark, landing_dir, "game_titles")
    )


def player_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    return gaming.player_profile(read_landing(spark, landing_dir, "psn_fetches"))


def game_catalogue_current(spark: SparkSession, landing_dir: str) -> DataFrame:
    return gaming.game_catalogue_current(read_landing(spark, landing_dir, "game_titles"))


# --------------------------------------------------------------- code activity


def code_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    return code.code_activity(
        read_landing(spark, landing_dir, "repo_events"), read_landing(spark, landing_dir, "commit_details")
    )


def code_activity_quality(spark: SparkSession, landing_dir: str) -> DataFrame:
    return code.code_activity_quality(
        read_landing(spark, landing_dir, "repo_events"), read_landing(spark, landing_dir, "commit_details")
    )


def raw_event_quality(spark: SparkSession, landing_dir: str) -> DataFrame:
    return code.raw_event_quality(read_landing(spark, landing_dir, "repo_events"))


def repository_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    return code.repository_stats(
        read_landing(spark, landing_dir, "repo_events"), read_landing(spark, landing_dir, "repo_snapshots")
    )


def repository_stats_quality(spark: SparkSession, landing_dir: str) -> DataFrame:
    return code.repository_stats_quality(
        read_landing(spark, landing_dir, "repo_events"), read_landing(spark, landing_dir, "repo_snapshots")
    )


# ------------------------------------------------------------ health, workouts


def health_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    return exports.health_metrics(read_landing(spark, landing_dir, "csv_uploads"))


def health_metrics_for_day(spark: SparkSession, landing_dir: str, day: str | None = None) -> DataFrame:
    uploads = read_landing(spark, landing_dir, "csv_uploads")
    return exports.health_metrics_for_day(uploads, day or day_before_latest(uploads, "received_at"))


def workouts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return exports.workouts(read_landing(spark, landing_dir, "csv_uploads"))


def workouts_for_day(spark: SparkSession, landing_dir: str, day: str | None = None) -> DataFrame:
    uploads = read_landing(spark, landing_dir, "csv_uploads")
    return exports.workouts_for_day(uploads, day or day_before_latest(uploads, "received_at")).select(
        "user_id", "workout_activity_id", "start_pst", "activity_date"
    )


def csv_upload_routing(spark: SparkSession, landing_dir: str) -> DataFrame:
    return exports.route_csv_uploads(read_landing(spark, landing_dir, "csv_uploads"))


def csv_upload_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return exports.csv_upload_summary(read_landing(spark, landing_dir, "csv_uploads"))


# ---------------------------------------------------------- location, geocoding


def _gps(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landing(spark, landing_dir, "gps_uploads")


def _lookups(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landing(spark, landing_dir, "geo_lookups")


def _after_latest_gps_day(spark: SparkSession, landing_dir: str) -> str:
    """Default ``as_of``: 00:00 UTC after the latest GPS arrival day."""
    return (date.fromisoformat(latest_day(_gps(spark, landing_dir), "received_at")) + timedelta(days=1)).isoformat()


def location_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    return location.location_history(_gps(spark, landing_dir), _lookups(spark, landing_dir))


def location_quality(spark: SparkSession, landing_dir: str) -> DataFrame:
    return location.location_quality(_gps(spark, landing_dir), _lookups(spark, landing_dir))


def gps_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    return location.gps_quarantine(_gps(spark, landing_dir))


def gps_upload_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return location.gps_upload_summary(_gps(spark, landing_dir))


def geocache_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    return geo.geocache_build(_lookups(spark, landing_dir))


def expire_geocache(
    spark: SparkSession, landing_dir: str, as_of: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """Build the cache from lookups before ``as_of``, rewrite it without expired entries, count both."""
    at = utc_day_start(as_of or _after_latest_gps_day(spark, landing_dir))
    cache = geo.geocache_build(_lookups(spark, landing_dir), before=at)
    path = f"{run_folder(spark, 'geocache', work_dir)}/geocache"
    replace_table(cache, path)
    stored = read_table(spark, path, like=cache)
    kept, counts = geo.expire_geocache(stored, at)
    counts = spark.createDataFrame([tuple(counts.first())], counts.schema)
    replace_table(kept, path)
    return counts


def geocache_stats(spark: SparkSession, landing_dir: str, day: str | None = None) -> DataFrame:
    day = day or latest_day(_gps(spark, landing_dir), "received_at")
    at = utc_day_start(day)
    cache = geo.geocache_build(_lookups(spark, landing_dir), before=at)
    fixes = location.location_fixes(_gps(spark, landing_dir), ["timestamp", "latitude", "longitude"])
    fixes = fixes.where((F.col("timestamp") >= at) & (F.col("timestamp") < at + F.expr("INTERVAL 1 DAY")))
    return geo.geocache_stats(cache, fixes.select("latitude", "longitude").distinct(), at)


def geohash_cells(spark: SparkSession, landing_dir: str) -> DataFrame:
    return geo.geohash_cells(location.distinct_coordinates(_gps(spark, landing_dir)))


def geohash_neighbours(spark: SparkSession, landing_dir: str) -> DataFrame:
    coords = location.distinct_coordinates(_gps(spark, landing_dir))
    return geo.neighbourhoods(geo.cells_of(coords))


def proximity_lookup(spark: SparkSession, landing_dir: str, as_of: str | None = None) -> DataFrame:
    at = utc_day_start(as_of or _after_latest_gps_day(spark, landing_dir))
    cache = geo.geocache_build(_lookups(spark, landing_dir), before=at)
    return geo.proximity_lookup(location.distinct_coordinates(_gps(spark, landing_dir)), cache, at)


def geocode_points(spark: SparkSession, landing_dir: str, as_of: str | None = None) -> DataFrame:
    at = utc_day_start(as_of or _after_latest_gps_day(spark, landing_dir))
    coords = location.distinct_coordinates(_gps(spark, landing_dir))
    return geo.geocode_points(coords, _lookups(spark, landing_dir), at)


def forward_geocode(spark: SparkSession, landing_dir: str) -> DataFrame:
    return geo.forward_geocode(_lookups(spark, landing_dir))


def address_components(spark: SparkSession, landing_dir: str) -> DataFrame:
    return geo.address_components(_lookups(spark, landing_dir))


# ------------------------------------------------------- refresh and upkeep


def full_refresh(spark: SparkSession, landing_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rebuild the ten activity tables into a new folder under the working folder."""
    return refresh.full_refresh(spark, landing_dir, run_folder(spark, "full_refresh", work_dir))


def silver_schema_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    return refresh.silver_schema_check(spark, landing_dir)


def compact_tables(spark: SparkSession, landing_dir: str, work_dir: str | None = None) -> DataFrame:
    """Refresh the tables into a new folder, then compact them and report files and rows."""
    root = run_folder(spark, "compact_tables", work_dir)
    refresh.full_refresh(spark, landing_dir, root).collect()
    return refresh.compact_tables(spark, root)


def landing_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    return refresh.landing_profile(spark, landing_dir)


# ----------------------------------------------------------------- streams


def _stream_result(spark: SparkSession, path: str, like: DataFrame, columns: list[str]) -> DataFrame:
    return streams.table_or_empty(spark, path, like).select(*columns)


def stream_play_history(spark: SparkSession, landing_dir: str, work_dir: str | None = None) -> DataFrame:
    run = run_folder(spark, "stream_play_history", work_dir)
    streams.play_history_stream(stream_landing(spark, landing_dir, "listen_polls"), f"{run}/table", f"{run}/checkpoint")
    like = music.marked_plays(read_landing(spark, landing_dir, "listen_polls"))
    plays, _ = streams.stored_plays(streams.table_or_empty(spark, f"{run}/table", like))
    return plays.select("account_id", "play_history_id", "played_at", "played_date", "song_id")


def stream_play_dedupe(spark: SparkSession, landing_dir: str, work_dir: str | None = None) -> DataFrame:
    run = run_folder(spark, "stream_play_dedupe", work_dir)
    streams.play_dedupe_stream(stream_landing(spark, landing_dir, "listen_polls"), f"{run}/plays", f"{run}/checkpoint")
    emitted = spark.read.parquet(f"{run}/plays")
    return emitted.unionByName(streams.late_plays(read_landing(spark, landing_dir, "listen_polls"), emitted))


def stream_code_activity(spark: SparkSession, landing_dir: str, work_dir: str | None = None) -> DataFrame:
    run = run_folder(spark, "stream_code_activity", work_dir)
    commits = read_landing(spark, landing_dir, "commit_details")
    streams.code_activity_stream(
        stream_landing(spark, landing_dir, "repo_events"), commits, f"{run}/table", f"{run}/checkpoint"
    )
    like = code.code_activity(read_landing(spark, landing_dir, "repo_events"), commits)
    return _stream_result(spark, f"{run}/table", like, ["primary_key", "date", "created_at", "commit_sha"])


def stream_location_history(spark: SparkSession, landing_dir: str, work_dir: str | None = None) -> DataFrame:
    run = run_folder(spark, "stream_location_history", work_dir)
    streams.location_stream(stream_landing(spark, landing_dir, "gps_uploads"), f"{run}/table", f"{run}/checkpoint")
    like = streams.fixes_with_order(read_landing(spark, landing_dir, "gps_uploads"))
    return _stream_result(spark, f"{run}/table", like, ["device_id", "timestamp", "date", "latitude", "longitude"])


def stream_health_metrics(spark: SparkSession, landing_dir: str, work_dir: str | None = None) -> DataFrame:
    run = run_folder(spark, "stream_health_metrics", work_dir)
    streams.health_stream(stream_landing(spark, landing_dir, "csv_uploads"), f"{run}/table", f"{run}/checkpoint")
    like = exports.health_metrics(read_landing(spark, landing_dir, "csv_uploads"))
    return _stream_result(
        spark, f"{run}/table", like, ["user_id", "health_activity_id", "date_time_pst", "heart_rate_avg_bpm"]
    )


def stream_workouts(spark: SparkSession, landing_dir: str, work_dir: str | None = None) -> DataFrame:
    run = run_folder(spark, "stream_workouts", work_dir)
    streams.workout_stream(stream_landing(spark, landing_dir, "csv_uploads"), f"{run}/table", f"{run}/checkpoint")
    like = exports.workouts(read_landing(spark, landing_dir, "csv_uploads"))
    return _stream_result(spark, f"{run}/table", like, ["user_id", "workout_activity_id", "type", "start_pst"])


def stream_game_history(spark: SparkSession, landing_dir: str, work_dir: str | None = None) -> DataFrame:
    run = run_folder(spark, "stream_game_history", work_dir)
    titles = read_landing(spark, landing_dir, "game_titles")
    streams.game_history_stream(
        stream_landing(spark, landing_dir, "psn_fetches"), titles, f"{run}/table", f"{run}/checkpoint"
    )
    like = gaming.game_history(read_landing(spark, landing_dir, "psn_fetches"), titles)
    return _stream_result(spark, f"{run}/table", like, ["processed_date", "account_id", "title_id", "play_count"])


def stream_phone_screen_time(spark: SparkSession, landing_dir: str, work_dir: str | None = None) -> DataFrame:
    run = run_folder(spark, "stream_phone_screen_time", work_dir)
    streams.phone_stream(stream_landing(spark, landing_dir, "screen_reports"), f"{run}/table", f"{run}/checkpoint")
    like = streams.phones_with_order(read_landing(spark, landing_dir, "screen_reports"))
    return _stream_result(spark, f"{run}/table", like, ["id", "total_usage_seconds", "updated_at"])


def stream_desktop_screen_time(spark: SparkSession, landing_dir: str, work_dir: str | None = None) -> DataFrame:
    run = run_folder(spark, "stream_desktop_screen_time", work_dir)
    streams.desktop_stream(stream_landing(spark, landing_dir, "screen_reports"), f"{run}/table", f"{run}/checkpoint")
    like = screen.desktop_screen_time(read_landing(spark, landing_dir, "screen_reports"))
    return _stream_result(spark, f"{run}/table", like, screen.DESKTOP_COLUMNS)


def land_uploads(spark: SparkSession, landing_dir: str, work_dir: str | None = None) -> DataFrame:
    run = run_folder(spark, "land_uploads", work_dir)
    return uploads.land_uploads(
        read_landing(spark, landing_dir, "csv_uploads"),
        read_landing(spark, landing_dir, "gps_uploads"),
        read_landing(spark, landing_dir, "screen_reports"),
        f"{run}/landing",
        f"{run}/manifest",
    )


def incremental_refresh(
    spark: SparkSession, landing_dir: str, work_dir: str | None = None, first_run_until: str | None = None
) -> DataFrame:
    """Two scheduled runs over fresh state: rows landed before ``first_run_until``, then the rest.

    The default is the middle of the days on which screen reports landed. Returns the second run's rows inserted and
    replaced per table.
    """
    run = run_folder(spark, "incremental_refresh", work_dir)
    first_run_until = first_run_until or middle_day(read_landing(spark, landing_dir, "screen_reports"), "received_at")
    incremental.incremental_refresh(spark, landing_dir, f"{run}/tables", f"{run}/state", until=utc_day_start(first_run_until))
    return incremental.incremental_refresh(spark, landing_dir, f"{run}/tables", f"{run}/state")


def export_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Health and workout uploads skipped as unreadable, with the reason."""
    return exports.export_quarantine(read_landing(spark, landing_dir, "csv_uploads"))


def geocache_refresh(
    spark: SparkSession, landing_dir: str, as_of: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """The location job's second output: the cache as of ``as_of`` plus entries from the responses that
    served its cache misses, written as a table keyed by geohash and returned."""
    at = utc_day_start(as_of or _after_latest_gps_day(spark, landing_dir))
    lookups = _lookups(spark, landing_dir)
    cache = geo.geocache_build(lookups, before=at)
    points = geo.geocode_points(location.distinct_coordinates(_gps(spark, landing_dir)), lookups, at)
    refreshed = geo.refresh_geocache(cache, geo.fresh_entries(points, lookups, at))
    path = f"{run_folder(spark, 'geocache', work_dir)}/geocache"
    replace_table(refreshed, path)
    return read_table(spark, path, like=refreshed)


def rebuild_from_files(spark: SparkSession, landing_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land all accepted uploads as files, then build the upload-fed tables from the files alone."""
    root = run_folder(spark, "rebuild_from_files", work_dir)
    rebuild.land_and_register(*(read_landing(spark, landing_dir, name) for name in ("csv_uploads", "gps_uploads", "screen_reports")), root)
    return rebuild.rebuild_from_files(spark, root)


def contract_checked_load(spark: SparkSession, landing_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write six activity tables without the rows that break their contract, and list those rows."""
    return checked.contract_checked_load(checked.finished_rows(spark, landing_dir), run_folder(spark, "contract_checked_load", work_dir))


def daily_activity_summary(
    spark: SparkSession,
    landing_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Refresh the activity tables into a new folder, then add them up by day."""
    root = run_folder(spark, "daily_activity_summary", work_dir)
    refresh.full_refresh(spark, landing_dir, root, only=summary.SUMMARIZED)
    return summary.daily_activity_summary(spark, root, first_day, last_day)


def table_maintenance(
    spark: SparkSession, landing_dir: str, retention_hours: int = 168, work_dir: str | None = None
) -> DataFrame:
    """Refresh the ten tables into a new folder, then run their weekly upkeep."""
    root = run_folder(spark, "table_maintenance", work_dir)
    refresh.full_refresh(spark, landing_dir, root)
    return refresh.table_maintenance(spark, root, retention_hours)


# ---------------------------------------------------------- derived tables


def place_stays(spark: SparkSession, landing_dir: str) -> DataFrame:
    return insights.place_stays(location.location_fixes(_gps(spark, landing_dir)))


def workout_health(spark: SparkSession, landing_dir: str) -> DataFrame:
    exported = read_landing(spark, landing_dir, "csv_uploads")
    return insights.workout_health(exports.workouts(exported), exports.health_metrics(exported))


def genre_listening_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    polls, fetches = read_landing(spark, landing_dir, "listen_polls"), read_landing(spark, landing_dir, "artist_fetches")
    return insights.genre_listening_daily(music.play_history(polls), polls, music.artist_genre_history(fetches))


def game_playtime_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    return insights.game_playtime_daily(read_landing(spark, landing_dir, "psn_fetches"))


def details_to_fetch(spark: SparkSession, landing_dir: str) -> DataFrame:
    return insights.details_to_fetch(read_landing(spark, landing_dir, "repo_events"), read_landing(spark, landing_dir, "psn_fetches"))


def listening_charts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return insights.listening_charts(music.play_history(read_landing(spark, landing_dir, "listen_polls")))


def listening_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    return insights.listening_gaps(read_landing(spark, landing_dir, "listen_polls"))


def artist_history_merge(
    spark: SparkSession, landing_dir: str, as_of: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """Store the history of the days before ``as_of``, merge that day's changes into it and return the table."""
    fetches = read_landing(spark, landing_dir, "artist_fetches")
    day = as_of or latest_day(fetches, "fetched_at")
    path = f"{run_folder(spark, 'artist_history_merge', work_dir)}/artist_genre_history"
    replace_table(music.artist_genre_history(fetches.where(F.col("fetched_at") < utc_day_start(day))), path)
    return music.merge_artist_day(fetches, path, day)
