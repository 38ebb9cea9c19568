"""Queries compared with reference SQL run by DuckDB over the same Parquet tables (sf0.01)."""

import math

import duckdb
import pytest

from tidewater import catalog
from tidewater.plans.backfill import DESKTOP_USAGE_BACKFILL_SQL
from tidewater.plans.code import (
    CODE_ACTIVITY_QUALITY_SQL,
    CODE_ACTIVITY_SQL,
    RAW_EVENT_QUALITY_SQL,
    REPOSITORY_STATS_QUALITY_SQL,
    REPOSITORY_STATS_SQL,
)
from tidewater.plans.exports import (
    CSV_UPLOAD_ROUTING_SQL,
    CSV_UPLOAD_SUMMARY_SQL,
    EXPORT_QUARANTINE_SQL,
    HEALTH_METRICS_FOR_DAY_SQL,
    HEALTH_METRICS_SQL,
    WORKOUTS_FOR_DAY_SQL,
    WORKOUTS_SQL,
)
from tidewater.plans.gaming import GAME_CATALOGUE_CURRENT_SQL, GAME_HISTORY_SQL, PLAYER_PROFILE_SQL
from tidewater.plans.geo import ADDRESS_COMPONENTS_SQL, FORWARD_GEOCODE_SQL, GEOCACHE_BUILD_SQL
from tidewater.plans.insights import (
    DETAILS_TO_FETCH_SQL,
    GAME_PLAYTIME_DAILY_SQL,
    GENRE_LISTENING_DAILY_SQL,
    LISTENING_CHARTS_SQL,
    LISTENING_GAPS_SQL,
    PLACE_STAYS_SQL,
    WORKOUT_HEALTH_SQL,
)
from tidewater.plans.location import (
    EXPIRE_GEOCACHE_SQL,
    GEOCACHE_STATS_SQL,
    GEOCODE_POINTS_SQL,
    GEOHASH_CELLS_SQL,
    GEOHASH_NEIGHBOURS_SQL,
    GPS_QUARANTINE_SQL,
    GPS_UPLOAD_SUMMARY_SQL,
    LOCATION_HISTORY_SQL,
    LOCATION_QUALITY_SQL,
    PROXIMITY_LOOKUP_SQL,
)
from tidewater.plans.music import (
    ARTIST_CURRENT_SQL,
    ARTIST_DIMENSION_CHANGES_SQL,
    ARTIST_HISTORY_INTEGRITY_SQL,
    ARTIST_GENRE_HISTORY_SQL,
    ARTISTS_TO_REFRESH_SQL,
    PLAY_HISTORY_FOR_DAY_SQL,
    PLAY_HISTORY_SQL,
    PLAYS_QUALITY_SQL,
    REFERENCED_ARTISTS_SQL,
)
from tidewater.plans.refresh import LANDING_PROFILE_SQL
from tidewater.plans.screen import (
    APP_USAGE_DAILY_SQL,
    DESKTOP_SCREEN_TIME_SQL,
    MISSING_USAGE_DAYS_SQL,
    PHONE_SCREEN_TIME_SQL,
    SCREEN_QUARANTINE_SQL,
    SCREEN_UPLOAD_SUMMARY_SQL,
    SCREEN_UPLOAD_ROUTING_SQL,
)
from tidewater.sources.landing import SCHEMAS

CASES = [
    (catalog.app_usage_daily, APP_USAGE_DAILY_SQL),
    (catalog.player_profile, PLAYER_PROFILE_SQL),
    (catalog.game_catalogue_current, GAME_CATALOGUE_CURRENT_SQL),
    (catalog.forward_geocode, FORWARD_GEOCODE_SQL),
    (catalog.raw_event_quality, RAW_EVENT_QUALITY_SQL),
    (catalog.repository_stats, REPOSITORY_STATS_SQL),
    (catalog.game_history, GAME_HISTORY_SQL),
    (catalog.address_components, ADDRESS_COMPONENTS_SQL),
    (catalog.screen_upload_routing, SCREEN_UPLOAD_ROUTING_SQL),
    (catalog.gps_upload_summary, GPS_UPLOAD_SUMMARY_SQL),
    (catalog.phone_screen_time, PHONE_SCREEN_TIME_SQL),
    (catalog.play_history, PLAY_HISTORY_SQL),
    (catalog.desktop_screen_time, DESKTOP_SCREEN_TIME_SQL),
    (catalog.location_history, LOCATION_HISTORY_SQL),
    (catalog.code_activity, CODE_ACTIVITY_SQL),
    (catalog.health_metrics, HEALTH_METRICS_SQL),
    (catalog.workouts, WORKOUTS_SQL),
    (catalog.artist_genre_history, ARTIST_GENRE_HISTORY_SQL),
    (catalog.artists_to_refresh, ARTISTS_TO_REFRESH_SQL),
    (catalog.referenced_artists, REFERENCED_ARTISTS_SQL),
    (catalog.csv_upload_routing, CSV_UPLOAD_ROUTING_SQL),
    (catalog.landing_profile, LANDING_PROFILE_SQL),
    (catalog.plays_quality, PLAYS_QUALITY_SQL),
    (catalog.code_activity_quality, CODE_ACTIVITY_QUALITY_SQL),
    (catalog.repository_stats_quality, REPOSITORY_STATS_QUALITY_SQL),
    (catalog.location_quality, LOCATION_QUALITY_SQL),
    (catalog.artist_current, ARTIST_CURRENT_SQL),
    (catalog.artist_history_integrity, ARTIST_HISTORY_INTEGRITY_SQL),
    (catalog.geocache_build, GEOCACHE_BUILD_SQL),
    (catalog.geohash_cells, GEOHASH_CELLS_SQL),
    (catalog.health_metrics_for_day, HEALTH_METRICS_FOR_DAY_SQL),
    (catalog.workouts_for_day, WORKOUTS_FOR_DAY_SQL),
    (catalog.csv_upload_summary, CSV_UPLOAD_SUMMARY_SQL),
    (catalog.screen_upload_summary, SCREEN_UPLOAD_SUMMARY_SQL),
    (catalog.play_history_for_day, PLAY_HISTORY_FOR_DAY_SQL),
    (catalog.gps_quarantine, GPS_QUARANTINE_SQL),
    (catalog.screen_quarantine, SCREEN_QUARANTINE_SQL),
    (catalog.geohash_neighbours, GEOHASH_NEIGHBOURS_SQL),
    (catalog.artist_dimension_changes, ARTIST_DIMENSION_CHANGES_SQL),
    (catalog.missing_usage_days, MISSING_USAGE_DAYS_SQL),
    (catalog.proximity_lookup, PROXIMITY_LOOKUP_SQL),
    (catalog.geocode_points, GEOCODE_POINTS_SQL),
    (catalog.expire_geocache, EXPIRE_GEOCACHE_SQL),
    (catalog.geocache_stats, GEOCACHE_STATS_SQL),
    (catalog.export_quarantine, EXPORT_QUARANTINE_SQL),
    (catalog.place_stays, PLACE_STAYS_SQL),
    (catalog.workout_health, WORKOUT_HEALTH_SQL),
    (catalog.genre_listening_daily, GENRE_LISTENING_DAILY_SQL),
    (catalog.game_playtime_daily, GAME_PLAYTIME_DAILY_SQL),
    (catalog.details_to_fetch, DETAILS_TO_FETCH_SQL),
    (catalog.listening_charts, LISTENING_CHARTS_SQL),
    (catalog.listening_gaps, LISTENING_GAPS_SQL),
    (catalog.desktop_usage_backfill, DESKTOP_USAGE_BACKFILL_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    expected = con.execute(sql).fetchall()
    df = job(spark, folder)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
