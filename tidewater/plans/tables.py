"""The ten activity tables: how each is built, keyed, partitioned and checked.

Keys are chosen so that the key determines the partition, which is what lets
an upsert rewrite only the partitions a batch touches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.quality import Contract
from tidewater.plans import code, exports, gaming, location, music, screen
from tidewater.sources.landing import read_landing


def _schema(ddl: str, nullable: set[str] | None = None) -> T.StructType:
    """DDL columns; every column is required unless named in ``nullable`` (``None`` = all nullable)."""
    parsed = T._parse_datatype_string(ddl)
    return T.StructType(
        [T.StructField(f.name, f.dataType, nullable is None or f.name in nullable) for f in parsed.fields]
    )


_HEALTH_DDL = "user_id string, health_activity_id string, date_time_pst timestamp_ntz, activity_date string, " + ", ".join(
    f"{m} double" for m in exports.HEALTH_MEASURES
)
_WORKOUT_DDL = (
    "user_id string, workout_activity_id string, type string, start_pst timestamp_ntz, end_pst timestamp_ntz, "
    "duration string, activity_date string, " + ", ".join(f"{m} double" for m in exports.WORKOUT_MEASURES)
)
_LOCATION_DDL = (
    "device_id string, timestamp timestamp, date date, latitude double, longitude double, speed double, "
    "motion string, battery_state string, battery_level double, altitude double, horizontal_accuracy double, "
    "vertical_accuracy double, speed_accuracy double, course double, course_accuracy double, wifi string, "
    "formatted_address string, place_id string, country string, state string, county string, city string, "
    "postal_code string"
)
_PHONE_DDL = (
    "id string, device_id string, usage_date string, total_usage_seconds bigint, updated_at timestamp, "
    "device_name string, device_type string"
)


@dataclass(frozen=True)
class TableSpec:
    name: str
    build: Callable[[SparkSession, str], DataFrame]
    keys: tuple[str, ...]
    partition_cols: tuple[str, ...]
    contract: Contract
    sources: tuple[str, ...]


def _r(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_landing(spark, base, name)


def tables() -> list[TableSpec]:
    """The table specs (built on call: parsing their DDL needs an active session)."""
    return [
        TableSpec(
            "play_history",
            lambda s, b: music.play_history(_r(s, b, "listen_polls")),
            ("account_id", "play_history_id"),
            ("played_date",),
            music.PLAYS_CONTRACT,
            ("listen_polls",),
        ),
        TableSpec(
            "artist_genre_history",
            lambda s, b: music.artist_genre_history(_r(s, b, "artist_fetches")),
            ("artist_id", "start_date_scd"),
            (),
            Contract(_schema("artist_id string, name string, genres array<string>, start_date_scd date, end_date_scd date"), False),
            ("artist_fetches",),
        ),
        TableSpec(
            "game_history",
            lambda s, b: gaming.game_history(_r(s, b, "psn_fetches"), _r(s, b, "game_titles")),
            ("processed_date", "account_id", "title_id"),
            ("processed_date",),
            Contract(
                _schema(
                    "play_history_id string, account_id string, title_id string, title_name string, country string, "
                    "minimum_playable_age bigint, content_rating string, is_best_selling boolean, genres array<string>, "
                    "game_release_date date, publisher string, psn_store_score double, play_count bigint, "
                    "first_played_date_time timestamp, last_played_date_time timestamp, "
                    "play_duration_in_seconds double, processed_date date"
                ),
                False,
            ),
            ("psn_fetches", "game_titles"),
        ),
        TableSpec(
            "player_profile",
            lambda s, b: gaming.player_profile(_r(s, b, "psn_fetches")),
            ("profile_id",),
            ("processed_date",),
            Contract(
                _schema(
                    "profile_id string, online_id string, account_id string, trophy_level bigint, trophy_progress bigint, "
                    "platinum_trophies bigint, gold_trophies bigint, silver_trophies bigint, bronze_trophies bigint, "
                    "processed_date date"
                ),
                False,
            ),
            ("psn_fetches",),
        ),
        TableSpec(
            "code_activity",
            lambda s, b: code.code_activity(_r(s, b, "repo_events"), _r(s, b, "commit_details")),
            ("primary_key",),
            ("date",),
            Contract(
                _schema(
                    "date date, created_at timestamp, id string, event_type string, target_repo string, "
                    "target_branch string, branch_type string, commit_sha string, code_additions bigint, "
                    "code_deletions bigint, number_of_changed_files bigint, primary_key string",
                    {"target_branch", "commit_sha"},
                ),
                True,
            ),
            ("repo_events", "commit_details"),
        ),
        TableSpec(
            "health_metrics",
            lambda s, b: exports.health_metrics(_r(s, b, "csv_uploads")),
            ("user_id", "health_activity_id"),
            ("activity_date",),
            Contract(_schema(_HEALTH_DDL, set(exports.HEALTH_MEASURES)), False),
            ("csv_uploads",),
        ),
        TableSpec(
            "workouts",
            lambda s, b: exports.workouts(_r(s, b, "csv_uploads")),
            ("user_id", "workout_activity_id"),
            ("activity_date",),
            Contract(_schema(_WORKOUT_DDL, set(exports.WORKOUT_MEASURES) | {"duration"}), False),
            ("csv_uploads",),
        ),
        TableSpec(
            "location_history",
            lambda s, b: location.location_history(_r(s, b, "gps_uploads"), _r(s, b, "geo_lookups")),
            ("device_id", "timestamp"),
            ("date",),
            Contract(
                _schema(_LOCATION_DDL, set(location.LOCATION_COLUMNS) - {"latitude", "longitude", "device_id", "timestamp"}),
                False,
            ),
            ("gps_uploads", "geo_lookups"),
        ),
        TableSpec(
            "phone_screen_time",
            lambda s, b: screen.phone_screen_time(_r(s, b, "screen_reports")),
            ("id",),
            ("usage_date",),
            Contract(_schema(_PHONE_DDL, {"device_name"}), True),
            ("screen_reports",),
        ),
        TableSpec(
            "desktop_screen_time",
            lambda s, b: screen.desktop_screen_time(_r(s, b, "screen_reports")),
            ("id",),
            ("usage_date",),
            Contract(_schema(_PHONE_DDL + ", bundle_id string, app_name string", {"device_name", "app_name"}), True),
            ("screen_reports",),
        ),
    ]


def by_name() -> dict[str, TableSpec]:
    return {t.name: t for t in tables()}


#: Owner and record id of the tables that reports name single rows of.
_IDENTITY = {
    "play_history": ("account_id", "play_history_id"),
    "code_activity": (None, "primary_key"),
    "health_metrics": ("user_id", "health_activity_id"),
    "workouts": ("user_id", "workout_activity_id"),
    "location_history": ("device_id", "timestamp"),
    "phone_screen_time": ("device_id", "id"),
    "desktop_screen_time": ("device_id", "id"),
}


def record_identity(table: str) -> list[Column]:
    """``owner_id`` and ``record_id`` of a table's rows as text; a time counts in microseconds since 1970."""
    owner, record = _IDENTITY[table]
    record_id = F.unix_micros(record) if record == "timestamp" else F.col(record)
    return [(F.col(owner) if owner else F.lit(None)).cast("string").alias("owner_id"), record_id.cast("string").alias("record_id")]
