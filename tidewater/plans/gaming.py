"""Gaming: daily per-title play snapshots and daily trophy profiles.

Fetches restate running totals; a player may be fetched more than once a
day, and then the day's latest fetch is the snapshot. Store details change
over time, so each title row takes the details that were current when the
fetch happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.keys import surrogate_key
from tidewater.functions.time import iso_instant, utc_date
from tidewater.operators.dedupe import last_per_key
from tidewater.operators.joins import asof_condition, require_match, validity_intervals

DETAIL_COLUMNS = [
    "country",
    "minimum_playable_age",
    "content_rating",
    "is_best_selling",
    "genres",
    "game_release_date",
    "publisher",
    "psn_store_score",
]

HISTORY_COLUMNS = [
    "play_history_id",
    "account_id",
    "title_id",
    "title_name",
    *DETAIL_COLUMNS,
    "play_count",
    "first_played_date_time",
    "last_played_date_time",
    "play_duration_in_seconds",
    "processed_date",
]


def store_details(titles: DataFrame) -> DataFrame:
    """Store detail rows with the nested product fields lifted; null where a struct is null."""
    p = F.col("defaultProduct")
    return titles.select(
        "title_id",
        "fetched_at",
        "detail_id",
        "country",
        p["minimumAge"].alias("minimum_playable_age"),
        p["contentRating"]["name"].alias("content_rating"),
        p["isBestSelling"].alias("is_best_selling"),
        p["genres"].alias("genres"),
        F.substring(p["releaseDate"], 1, 10).try_cast("date").alias("game_release_date"),
        p["leadPublisherName"].alias("publisher"),
        F.col("starRating")["score"].alias("psn_store_score"),
    )


def daily_fetches(fetches: DataFrame) -> DataFrame:
    """Per account and UTC day, the latest fetch (by time, then id); null profiles are skipped."""
    f = fetches.where(F.col("profile").isNotNull()).select(
        F.col("profile.accountId").alias("account_id"),
        utc_date("fetched_at").alias("processed_date"),
        "fetched_at",
        "fetch_id",
        "profile",
        "titles",
    )
    return last_per_key(f, ["account_id", "processed_date"], ["fetched_at", "fetch_id"])


def title_stats(fetches: DataFrame) -> DataFrame:
    """One row per title of each account's daily snapshot."""
    daily = daily_fetches(fetches)
    stats = daily.select("account_id", "processed_date", "fetched_at", "fetch_id", F.explode("titles").alias("t"))
    return stats.select(
        "account_id",
        "processed_date",
        "fetched_at",
        "fetch_id",
        F.col("t.title_id").alias("title_id"),
        F.col("t.name").alias("title_name"),
        F.col("t.play_count").alias("play_count"),
        iso_instant(F.col("t.first_played_date_time")).alias("first_played_date_time"),
        iso_instant(F.col("t.last_played_date_time")).alias("last_played_date_time"),
        F.col("t.play_duration").alias("play_duration_in_seconds"),
    )


def game_history(fetches: DataFrame, titles: DataFrame) -> DataFrame:
    """Daily per-title snapshot joined to the store details valid at fetch time.

    A title without details at that time fails the job.
    """
    stats = title_stats(fetches)
    versions = validity_intervals(store_details(titles), ["title_id"], "fetched_at", ["detail_id"])
    versions = versions.select(
        F.col("title_id").alias("_d_title"), "valid_from", "valid_to", *DETAIL_COLUMNS, F.lit(True).alias("_matched")
    )
    cond = (stats["title_id"] == versions["_d_title"]) & asof_condition(
        stats["fetched_at"], versions["valid_from"], versions["valid_to"]
    )
    # The check is a filter, which runs whatever columns the caller selects.
    found = require_match(
        F.col("_matched").isNotNull(),
        F.lit(True),
        F.concat(F.lit("no store details for title "), F.coalesce(F.col("title_id"), F.lit("None"))),
    )
    joined = stats.join(versions, cond, "left").where(found)
    return joined.select(
        surrogate_key(F.date_format("processed_date", "yyyy-MM-dd"), "title_id").alias("play_history_id"),
        "account_id",
        "title_id",
        "title_name",
        *DETAIL_COLUMNS,
        "play_count",
        "first_played_date_time",
        "last_played_date_time",
        "play_duration_in_seconds",
        "processed_date",
    )


def player_profile(fetches: DataFrame) -> DataFrame:
    """Daily trophy snapshot per account from the day's latest fetch."""
    daily = daily_fetches(fetches.where(F.col("profile.accountId").isNotNull()))
    p = F.col("profile")
    trophies = p["trophySummary"]
    return daily.select(
        surrogate_key(F.date_format("processed_date", "yyyy-MM-dd"), "account_id").alias("profile_id"),
        p["onlineId"].alias("online_id"),
        "account_id",
        trophies["level"].alias("trophy_level"),
        trophies["progress"].alias("trophy_progress"),
        trophies["earnedTrophies"]["platinum"].alias("platinum_trophies"),
        trophies["earnedTrophies"]["gold"].alias("gold_trophies"),
        trophies["earnedTrophies"]["silver"].alias("silver_trophies"),
        trophies["earnedTrophies"]["bronze"].alias("bronze_trophies"),
        "processed_date",
    )


def game_catalogue_current(titles: DataFrame) -> DataFrame:
    """Current store details per title (its last detail fetch) and how many fetches it had."""
    d = store_details(titles)
    rest = [c for c in d.columns if c != "title_id"]
    agg = d.groupBy("title_id").agg(
        F.max_by(F.struct(*rest), F.struct("fetched_at", "detail_id")).alias("_last"),
        F.count(F.lit(1)).alias("detail_versions"),
    )
    return agg.select("title_id", *[F.col(f"_last.{c}").alias(c) for c in DETAIL_COLUMNS], "detail_versions")


# Reference SQL (DuckDB dialect, tables as views) for player_profile.
PLAYER_PROFILE_SQL = """
WITH f AS (
  SELECT profile, profile.accountId AS account_id, (fetched_at AT TIME ZONE 'UTC')::DATE AS processed_date,
         row_number() OVER (PARTITION BY profile.accountId, (fetched_at AT TIME ZONE 'UTC')::DATE
                            ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM psn_fetches WHERE profile IS NOT NULL AND profile.accountId IS NOT NULL)
SELECT md5(strftime(processed_date, '%Y-%m-%d') || '_' || account_id) AS profile_id,
       profile.onlineId AS online_id, account_id,
       profile.trophySummary.level AS trophy_level, profile.trophySummary.progress AS trophy_progress,
       profile.trophySummary.earnedTrophies.platinum AS platinum_trophies,
       profile.trophySummary.earnedTrophies.gold AS gold_trophies,
       profile.trophySummary.earnedTrophies.silver AS silver_trophies,
       profile.trophySummary.earnedTrophies.bronze AS bronze_trophies,
       processed_date
FROM f WHERE rn = 1
"""

# Reference SQL (DuckDB dialect, tables as views) for game_catalogue_current.
GAME_CATALOGUE_CURRENT_SQL = """
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY fetched_at DESC, detail_id DESC) AS rn,
         count(*) OVER (PARTITION BY title_id) AS detail_versions
  FROM game_titles)
SELECT title_id, country, defaultProduct.minimumAge AS minimum_playable_age,
       defaultProduct.contentRating.name AS content_rating, defaultProduct.isBestSelling AS is_best_selling,
       defaultProduct.genres AS genres, TRY_CAST(left(defaultProduct.releaseDate, 10) AS DATE) AS game_release_date,
       defaultProduct.leadPublisherName AS publisher, starRating.score AS psn_store_score, detail_versions
FROM d WHERE rn = 1
"""

# Reference SQL (DuckDB dialect, tables as views) for game_history.
GAME_HISTORY_SQL = """
WITH f AS (
  SELECT profile.accountId AS account_id, (fetched_at AT TIME ZONE 'UTC')::DATE AS processed_date,
         fetched_at AS fetch_time, titles,
         row_number() OVER (PARTITION BY profile.accountId, (fetched_at AT TIME ZONE 'UTC')::DATE
                            ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM psn_fetches WHERE profile IS NOT NULL),
s AS (SELECT account_id, processed_date, fetch_time, UNNEST(titles) AS t FROM f WHERE rn = 1),
m AS (
  SELECT s.*, g.country, g.defaultProduct AS p, g.starRating AS r,
         row_number() OVER (PARTITION BY s.account_id, s.processed_date, s.t.title_id
                            ORDER BY g.fetched_at DESC, g.detail_id DESC) AS rn
  FROM s JOIN game_titles g ON g.title_id = s.t.title_id AND g.fetched_at <= s.fetch_time)
SELECT md5(strftime(processed_date, '%Y-%m-%d') || '_' || t.title_id) AS play_history_id, account_id,
       t.title_id AS title_id, t.name AS title_name, country, p.minimumAge AS minimum_playable_age,
       p.contentRating.name AS content_rating, p.isBestSelling AS is_best_selling, p.genres AS genres,
       TRY_CAST(left(p.releaseDate, 10) AS DATE) AS game_release_date, p.leadPublisherName AS publisher,
       r.score AS psn_store_score, t.play_count AS play_count,
       t.first_played_date_time::TIMESTAMPTZ AT TIME ZONE 'UTC' AS first_played_date_time,
       t.last_played_date_time::TIMESTAMPTZ AT TIME ZONE 'UTC' AS last_played_date_time,
       t.play_duration AS play_duration_in_seconds, processed_date
FROM m WHERE rn = 1
"""
