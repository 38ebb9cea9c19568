"""Music: play history, artist dimension and the artists a day must refresh.

Polls of a recently-played endpoint overlap (6-hour lookback every 3 hours)
and some land twice, so the same play appears many times. A play is the
triple (account, ``played_at`` text exactly as landed, track id); its key
hashes the raw text, so ``...00Z`` and ``...00.000Z`` are different plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.keys import surrogate_key
from tidewater.functions.time import iso_instant, utc_date, utc_day_start
from tidewater.operators.dedupe import first_per_key, last_per_key
from tidewater.operators.quality import Contract, any_null, first_failure, outside, rule_report, rule_report_sql, split_by_rules
from tidewater.operators.scd import history_from_snapshots, open_versions, overlap_counts, scd2_apply, scd2_changes
from tidewater.sinks.tables import path_exists, read_table, upsert

PLAY_KEY = ["account_id", "played_at_text", "song_id"]
# The first poll that lists a play decides its row.
PLAY_ORDER = ["polled_at", "poll_id", "item_pos"]

PLAY_COLUMNS = [
    "account_id",
    "play_history_id",
    "played_at",
    "played_date",
    "duration_seconds",
    "duration_ms",
    "artist_names",
    "song_id",
    "song_name",
    "album_name",
    "popularity_points_by_spotify",
    "is_explicit",
    "song_release_date",
    "no_of_available_markets",
    "album_type",
    "total_tracks",
]

PLAYS_CONTRACT = Contract(
    T.StructType(
        [
            T.StructField("account_id", T.StringType(), False),
            T.StructField("play_history_id", T.StringType(), False),
            T.StructField("played_at", T.TimestampType(), False),
            T.StructField("played_date", T.DateType(), False),
            T.StructField("duration_seconds", T.DoubleType(), False),
            T.StructField("duration_ms", T.LongType(), False),
            T.StructField("artist_names", T.ArrayType(T.StringType()), False),
            T.StructField("song_id", T.StringType(), False),
            T.StructField("song_name", T.StringType(), False),
            T.StructField("album_name", T.StringType(), False),
            T.StructField("popularity_points_by_spotify", T.LongType(), False),
            T.StructField("is_explicit", T.BooleanType(), False),
            T.StructField("song_release_date", T.StringType(), False),
            T.StructField("no_of_available_markets", T.LongType(), False),
            T.StructField("album_type", T.StringType(), False),
            T.StructField("total_tracks", T.LongType(), False),
        ]
    ),
    strict=True,
)


def flatten_polls(polls: DataFrame) -> DataFrame:
    """One row per poll item, with the nested track fields lifted to columns."""
    items = polls.select(
        "account_id", "polled_at", "poll_id", F.posexplode("items").alias("item_pos", "item")
    )
    t = F.col("item.track")
    markets = t["album"]["available_markets"]
    return items.select(
        "account_id",
        "polled_at",
        "poll_id",
        "item_pos",
        F.col("item.played_at").alias("played_at_text"),
        t["id"].alias("song_id"),
        t["name"].alias("song_name"),
        t["duration_ms"].alias("duration_ms"),
        t["popularity"].alias("popularity_points_by_spotify"),
        t["explicit"].alias("is_explicit"),
        t["artists"].alias("artists"),
        t["album"]["name"].alias("album_name"),
        t["album"]["release_date"].alias("song_release_date"),
        F.when(markets.isNotNull(), F.size(markets)).cast("long").alias("no_of_available_markets"),
        t["album"]["album_type"].alias("album_type"),
        t["album"]["total_tracks"].alias("total_tracks"),
    )


def distinct_plays(polls: DataFrame) -> DataFrame:
    """Every distinct play with the table's columns, before validation.

    Also carries ``played_at_text``, ``artist_ids`` and ``PLAY_ORDER`` for callers that need them.
    """
    flat = first_per_key(flatten_polls(polls), PLAY_KEY, PLAY_ORDER)
    played_at = iso_instant("played_at_text")
    return flat.select(
        "account_id",
        surrogate_key("played_at_text", "song_id").alias("play_history_id"),
        played_at.alias("played_at"),
        utc_date(played_at).alias("played_date"),
        (F.col("duration_ms") / 1000.0).alias("duration_seconds"),
        "duration_ms",
        F.transform("artists", lambda a: a["name"]).alias("artist_names"),
        "song_id",
        "song_name",
        "album_name",
        "popularity_points_by_spotify",
        "is_explicit",
        "song_release_date",
        "no_of_available_markets",
        "album_type",
        "total_tracks",
        "played_at_text",
        F.transform("artists", lambda a: a["id"]).alias("artist_ids"),
        *PLAY_ORDER,
    )


def play_rules():
    return [
        ("no_nulls", any_null(*PLAY_COLUMNS[1:])),
        ("popularity_range", outside("popularity_points_by_spotify", 0, 100)),
        ("total_tracks_min", outside("total_tracks", 1, None)),
    ]


def _quarantine_rules():
    return [("null_column", any_null(*PLAY_COLUMNS))] + play_rules()[1:]


def marked_plays(polls: DataFrame) -> DataFrame:
    """Every distinct play, the poll it was taken from, and as ``reason`` the first rule it breaks, if any."""
    return distinct_plays(polls).withColumn("reason", first_failure(_quarantine_rules())).select(*PLAY_COLUMNS, *PLAY_ORDER, "reason")


def play_history(polls: DataFrame) -> DataFrame:
    """The validated play table; rows breaking the plays contract are left out."""
    kept, _ = split_by_rules(distinct_plays(polls), _quarantine_rules())
    return kept.select(*PLAY_COLUMNS)


def play_quarantine(polls: DataFrame) -> DataFrame:
    """Distinct plays that break the contract, with the first failing rule as ``reason``."""
    _, bad = split_by_rules(distinct_plays(polls), _quarantine_rules())
    return bad.select(*PLAY_COLUMNS, "reason")


def plays_quality(polls: DataFrame) -> DataFrame:
    """Contract report over all distinct plays before quarantine."""
    return rule_report(distinct_plays(polls), play_rules())


def polls_landed_for(polls: DataFrame, day: str) -> DataFrame:
    """Polls in the landing folder of ``day``: object keys starting ``yyyy_MM_dd/``."""
    return polls.where(F.col("object_key").startswith(day.replace("-", "_") + "/"))


def play_history_for_day(polls: DataFrame, day: str) -> DataFrame:
    """The scheduled run for one day's folder; early polls may carry earlier plays."""
    return play_history(polls_landed_for(polls, day))


def _play_artists(polls: DataFrame) -> DataFrame:
    ids = F.array_distinct(F.filter(F.transform("artists", lambda a: a["id"]), lambda i: i.isNotNull() & (i != "")))
    mentions = flatten_polls(polls).select(*PLAY_KEY, *PLAY_ORDER, ids.alias("artist_ids"))
    plays = first_per_key(mentions, PLAY_KEY, PLAY_ORDER)
    return plays.select(utc_date(iso_instant("played_at_text")).alias("played_date"), F.explode("artist_ids").alias("artist_id"))


def artists_to_refresh(polls: DataFrame) -> DataFrame:
    """Per play day, the distinct artists mentioned and how many distinct plays list them."""
    return (
        _play_artists(polls)
        .groupBy("played_date", "artist_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


# ------------------------------------------------------------------ artists


def artist_fetch_days(fetches: DataFrame) -> DataFrame:
    """Per artist and UTC day, the day's last fetch (by time, then id) with defaults applied."""
    f = fetches.where(F.col("artist_id").isNotNull() & (F.col("artist_id") != "")).select(
        "artist_id",
        utc_date("fetched_at").alias("day"),
        "fetched_at",
        "fetch_id",
        F.coalesce("name", F.lit("Unknown")).alias("name"),
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
    )
    return last_per_key(f, ["artist_id", "day"], ["fetched_at", "fetch_id"])


def artist_genre_history(fetches: DataFrame) -> DataFrame:
    """Every version of every artist's name and genres, replaying fetch days in order."""
    return history_from_snapshots(artist_fetch_days(fetches), "artist_id", "day", ["name", "genres"])


def artist_current(fetches: DataFrame) -> DataFrame:
    return open_versions(artist_genre_history(fetches)).select("artist_id", "name", "genres", "start_date_scd")


def artist_dimension_changes(fetches: DataFrame, as_of: str) -> DataFrame:
    """The change set of day ``as_of`` against the history built from earlier days."""
    start = utc_day_start(as_of)
    earlier = fetches.where(F.col("fetched_at") < start)
    existing = artist_genre_history(earlier)
    incoming = artist_fetch_days(
        fetches.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < start + F.expr("INTERVAL 1 DAY")))
    )
    return scd2_changes(incoming, existing, "artist_id", ["name", "genres"], as_of)


def merge_artist_day(fetches: DataFrame, path: str, day: str) -> DataFrame:
    """Merge the changes of one UTC day into the stored artist history at ``path`` and return the whole table.

    Merging a day again, or a day without fetches, changes nothing. A table that is missing starts empty.
    """
    spark, start, keys = fetches.sparkSession, utc_day_start(day), ["artist_id", "start_date_scd"]
    incoming = artist_fetch_days(
        fetches.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < start + F.expr("INTERVAL 1 DAY")))
    )
    empty = artist_genre_history(fetches.limit(0))
    stored = read_table(spark, path, like=empty) if path_exists(spark, path) else empty
    changes = scd2_changes(incoming, stored, "artist_id", ["name", "genres"], day).select(*empty.columns)
    upsert(changes, path, keys, policy=lambda history, new: scd2_apply(history, new, "artist_id"), count=False)
    return read_table(spark, path, like=empty)


def artist_history_integrity(fetches: DataFrame) -> DataFrame:
    return overlap_counts(artist_genre_history(fetches), "artist_id")


def referenced_artists(polls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Latest details of the artists plays mention; artists never fetched are skipped."""
    mentions = _play_artists(polls).groupBy("artist_id").agg(F.count(F.lit(1)).alias("play_mentions"))
    latest = last_per_key(
        fetches.where(F.col("artist_id").isNotNull() & (F.col("artist_id") != "")).select(
            "artist_id", "fetched_at", "fetch_id", "name", "genres"
        ),
        ["artist_id"],
        ["fetched_at", "fetch_id"],
    )
    return latest.join(mentions, "artist_id", "inner").select(
        "artist_id",
        F.coalesce("name", F.lit("Unknown")).alias("name"),
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        F.col("play_mentions").cast("long"),
    )


def filter_lookback(plays: DataFrame, as_of: str, hours: int = 6, limit: int = 50) -> DataFrame:
    """A poll's window: per account, the newest ``limit`` plays after ``as_of`` minus ``hours``.

    The cap is the endpoint's own page size, so the limit here is the feature.
    """
    from pyspark.sql import Window

    start = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(hours)} HOURS")
    recent = plays.where(F.col("played_at") > start)
    rank = F.row_number().over(Window.partitionBy("account_id").orderBy(F.col("played_at").desc(), F.col("play_history_id")))
    return recent.withColumn("_rank", rank).where(F.col("_rank") <= limit).drop("_rank")


# Distinct plays before validation (DuckDB dialect), the base of the play references below.
DISTINCT_PLAYS_SQL = """
WITH i AS (
  SELECT account_id, polled_at, poll_id, UNNEST(items) AS it, generate_subscripts(items, 1) AS pos FROM listen_polls),
d AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, it.played_at, it.track.id ORDER BY polled_at, poll_id, pos) AS rn
  FROM i),
p AS (
  SELECT account_id,
         md5(coalesce(it.played_at, 'None') || '_' || coalesce(it.track.id, 'None')) AS play_history_id,
         it.played_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS played_at,
         (it.played_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS played_date,
         it.track.duration_ms / 1000.0 AS duration_seconds,
         it.track.duration_ms AS duration_ms,
         list_transform(it.track.artists, lambda a: a.name) AS artist_names,
         it.track.id AS song_id, it.track.name AS song_name, it.track.album.name AS album_name,
         it.track.popularity AS popularity_points_by_spotify, it.track.explicit AS is_explicit,
         it.track.album.release_date AS song_release_date,
         len(it.track.album.available_markets) AS no_of_available_markets,
         it.track.album.album_type AS album_type, it.track.album.total_tracks AS total_tracks
  FROM d WHERE rn = 1)
SELECT * FROM p
"""

# Reference SQL (DuckDB dialect, tables as views) for play_history.
PLAY_HISTORY_SQL = "SELECT * FROM (" + DISTINCT_PLAYS_SQL + ") AS plays\n" + """WHERE account_id IS NOT NULL AND play_history_id IS NOT NULL AND played_at IS NOT NULL AND played_date IS NOT NULL
  AND duration_seconds IS NOT NULL AND duration_ms IS NOT NULL AND artist_names IS NOT NULL AND song_id IS NOT NULL
  AND song_name IS NOT NULL AND album_name IS NOT NULL AND popularity_points_by_spotify IS NOT NULL
  AND is_explicit IS NOT NULL AND song_release_date IS NOT NULL AND no_of_available_markets IS NOT NULL
  AND album_type IS NOT NULL AND total_tracks IS NOT NULL
  AND popularity_points_by_spotify BETWEEN 0 AND 100 AND total_tracks >= 1
"""

# Reference SQL (DuckDB dialect, tables as views) for plays_quality.
PLAYS_QUALITY_SQL = rule_report_sql(
    DISTINCT_PLAYS_SQL,
    [
        ("no_nulls", " OR ".join(f"{c} IS NULL" for c in PLAY_COLUMNS[1:])),
        ("popularity_range", "popularity_points_by_spotify NOT BETWEEN 0 AND 100"),
        ("total_tracks_min", "total_tracks < 1"),
    ],
)


# Reference SQL (DuckDB dialect, tables as views) for artist_genre_history.
ARTIST_GENRE_HISTORY_SQL = """
WITH f AS (
  SELECT artist_id, (fetched_at AT TIME ZONE 'UTC')::DATE AS day,
         coalesce(name, 'Unknown') AS name, coalesce(genres, []::VARCHAR[]) AS genres,
         row_number() OVER (PARTITION BY artist_id, (fetched_at AT TIME ZONE 'UTC')::DATE ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM artist_fetches WHERE artist_id IS NOT NULL AND artist_id <> ''),
d AS (
  SELECT artist_id, day, name, genres,
         lag(name) OVER (PARTITION BY artist_id ORDER BY day) AS prev_name,
         lag(genres) OVER (PARTITION BY artist_id ORDER BY day) AS prev_genres,
         row_number() OVER (PARTITION BY artist_id ORDER BY day) AS k
  FROM f WHERE rn = 1),
v AS (
  SELECT *, CASE WHEN k = 1 THEN DATE '1990-01-01' ELSE day END AS start_date_scd FROM d
  WHERE k = 1 OR prev_name IS DISTINCT FROM name OR prev_genres IS DISTINCT FROM genres)
SELECT artist_id, name, genres, start_date_scd,
       coalesce(lead(day) OVER (PARTITION BY artist_id ORDER BY day), DATE '9999-12-31') AS end_date_scd
FROM v
"""

_DISTINCT_PLAY_ARTISTS_SQL = """
WITH i AS (SELECT account_id, polled_at, poll_id, UNNEST(items) AS it, generate_subscripts(items, 1) AS pos FROM listen_polls),
d AS (SELECT *, row_number() OVER (PARTITION BY account_id, it.played_at, it.track.id ORDER BY polled_at, poll_id, pos) AS rn FROM i),
p AS (
  SELECT (TRY_CAST(it.played_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC')::DATE AS played_date,
         list_distinct(list_filter(list_transform(it.track.artists, lambda a: a.id), lambda x: x IS NOT NULL AND x <> '')) AS ids
  FROM d WHERE rn = 1),
m AS (SELECT played_date, UNNEST(ids) AS artist_id FROM p)
"""

# Reference SQL (DuckDB dialect, tables as views) for artists_to_refresh.
ARTISTS_TO_REFRESH_SQL = _DISTINCT_PLAY_ARTISTS_SQL + "SELECT played_date, artist_id, count(*) AS plays FROM m GROUP BY ALL"

# Reference SQL (DuckDB dialect, tables as views) for referenced_artists.
REFERENCED_ARTISTS_SQL = _DISTINCT_PLAY_ARTISTS_SQL + """,
c AS (SELECT artist_id, count(*) AS play_mentions FROM m GROUP BY ALL),
l AS (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM artist_fetches WHERE artist_id IS NOT NULL AND artist_id <> '')
SELECT l.artist_id, coalesce(name, 'Unknown') AS name, coalesce(genres, []::VARCHAR[]) AS genres, c.play_mentions
FROM l JOIN c ON c.artist_id = l.artist_id WHERE rn = 1
"""

# Reference SQL (DuckDB dialect, tables as views) for artist_current.
ARTIST_CURRENT_SQL = (
    "SELECT artist_id, name, genres, start_date_scd FROM ("
    + ARTIST_GENRE_HISTORY_SQL
    + ") AS h WHERE end_date_scd = DATE '9999-12-31'"
)

# Reference SQL (DuckDB dialect, tables as views) for artist_history_integrity: pairs counted by brute force.
ARTIST_HISTORY_INTEGRITY_SQL = (
    "WITH h AS (SELECT * FROM ("
    + ARTIST_GENRE_HISTORY_SQL
    + """) AS x),
v AS (SELECT artist_id, count(*) AS versions, count(*) FILTER (WHERE end_date_scd = DATE '9999-12-31') AS open_versions
      FROM h GROUP BY artist_id),
o AS (SELECT a.artist_id, count(*) AS pairs FROM h a JOIN h b
        ON a.artist_id = b.artist_id AND a.start_date_scd < b.start_date_scd
       AND greatest(a.start_date_scd, b.start_date_scd) < least(a.end_date_scd, b.end_date_scd)
      GROUP BY a.artist_id)
SELECT v.artist_id, versions, open_versions, coalesce(pairs, 0) AS "overlaps",
       open_versions = 1 AND coalesce(pairs, 0) = 0 AS ok
FROM v LEFT JOIN o ON o.artist_id = v.artist_id
"""
)

# Reference SQL (DuckDB dialect, tables as views) for play_history_for_day with its default day (latest poll day).
PLAY_HISTORY_FOR_DAY_SQL = (
    "SELECT account_id, play_history_id, played_at, played_date FROM ("
    + PLAY_HISTORY_SQL.replace(
        "FROM listen_polls",
        "FROM listen_polls WHERE starts_with(object_key, strftime((SELECT max(polled_at AT TIME ZONE 'UTC') "
        "FROM listen_polls), '%Y_%m_%d') || '/')",
        1,
    )
    + ") AS plays"
)

_DAY = "(SELECT max(fetched_at AT TIME ZONE 'UTC')::DATE FROM artist_fetches)"

# Reference SQL (DuckDB dialect, tables as views) for artist_dimension_changes with its default day (latest fetch day).
ARTIST_DIMENSION_CHANGES_SQL = (
    "WITH h AS (SELECT * FROM ("
    + ARTIST_GENRE_HISTORY_SQL.replace(
        "FROM artist_fetches WHERE",
        f"FROM artist_fetches WHERE (fetched_at AT TIME ZONE 'UTC')::DATE < {_DAY} AND",
        1,
    )
    + f""") AS x WHERE end_date_scd = DATE '9999-12-31'),
i AS (
  SELECT artist_id, coalesce(name, 'Unknown') AS name, coalesce(genres, []::VARCHAR[]) AS genres,
         row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM artist_fetches
  WHERE artist_id IS NOT NULL AND artist_id <> '' AND (fetched_at AT TIME ZONE 'UTC')::DATE = {_DAY}),
j AS (SELECT i.artist_id, i.name, i.genres, h.name AS old_name, h.genres AS old_genres, h.start_date_scd AS old_start
      FROM i LEFT JOIN h ON h.artist_id = i.artist_id WHERE i.rn = 1)
SELECT artist_id, name, genres, DATE '1990-01-01' AS start_date_scd, DATE '9999-12-31' AS end_date_scd, 'new' AS change
FROM j WHERE old_start IS NULL
UNION ALL
SELECT artist_id, old_name, old_genres, old_start, {_DAY}, 'close' FROM j
WHERE old_start IS NOT NULL AND (old_name IS DISTINCT FROM name OR old_genres IS DISTINCT FROM genres)
UNION ALL
SELECT artist_id, name, genres, {_DAY}, DATE '9999-12-31', 'open' FROM j
WHERE old_start IS NOT NULL AND (old_name IS DISTINCT FROM name OR old_genres IS DISTINCT FROM genres)
"""
)
