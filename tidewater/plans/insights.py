"""Tables derived from the activity tables: stays, workout readings, genres, playtime, charts and gaps in coverage.

Windows run over what is left after a first aggregation, so one device or
account with a large share of the rows does not become one long task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.geohash import geohash, geohash_sql
from tidewater.functions.keys import surrogate_key
from tidewater.functions.time import iso_instant, utc_date
from tidewater.operators.dedupe import first_per_key
from tidewater.plans.exports import HEALTH_METRICS_SQL, WORKOUTS_SQL
from tidewater.plans.gaming import daily_fetches
from tidewater.plans.geo import CACHE_PRECISION
from tidewater.plans.location import LOCATION_HISTORY_SQL
from tidewater.plans.music import ARTIST_GENRE_HISTORY_SQL, PLAY_HISTORY_SQL

#: What a poll of the recently played tracks covers: hours back in time, and items at most.
POLL_HOURS, POLL_LIMIT = 6, 50


def place_stays(fixes: DataFrame) -> DataFrame:
    """Each stay of a device in one geohash cell: ``device_id, arrived_at, left_at, geohash, fixes``.

    A stay is a longest run of fixes, in time order, in the same cell; neither a gap in time nor midnight ends it. Fixes
    without a time are left out, and those without a device count as one device. Runs are found inside each device's day.
    Only a day's first and last run can go on in another day, so only these two meet across days.
    """
    placed = fixes.where("timestamp is not null").select(
        "device_id", "date", "timestamp", geohash("latitude", "longitude", CACHE_PRECISION).alias("geohash")
    )
    in_day = Window.partitionBy("device_id", "date").orderBy("timestamp")
    moved = placed.withColumn("_new", ~F.col("geohash").eqNullSafe(F.lag("geohash").over(in_day)))
    runs = moved.withColumn("_run", F.sum(F.col("_new").cast("int")).over(in_day)).groupBy("device_id", "date", "_run").agg(
        F.min("timestamp").alias("arrived_at"), F.max("timestamp").alias("left_at"),
        F.first("geohash").alias("geohash"), F.count(F.lit(1)).alias("fixes"),
    )
    runs = runs.withColumn("_last", F.max("_run").over(Window.partitionBy("device_id", "date")))
    columns = ["device_id", "arrived_at", "left_at", "geohash", "fixes"]
    inside = runs.where("_run > 1 and _run < _last").select(*columns)
    over_days = Window.partitionBy("device_id").orderBy("arrived_at")
    begins = (F.col("_run") > 1) | ~F.col("geohash").eqNullSafe(F.lag("geohash").over(over_days))
    outer = runs.where("_run = 1 or _run = _last").withColumn("_begins", begins.cast("int"))
    joined = outer.withColumn("_stay", F.sum("_begins").over(over_days)).groupBy("device_id", "_stay").agg(
        F.min("arrived_at").alias("arrived_at"), F.max("left_at").alias("left_at"),
        F.first("geohash").alias("geohash"), F.sum("fixes").alias("fixes"),
    )
    return inside.unionByName(joined.select(*columns))


def workout_health(workouts: DataFrame, readings: DataFrame) -> DataFrame:
    """Heart rate and steps of the hourly readings whose hour touches each workout, also without any.

    A reading covers the hour from its time on. Workouts and readings meet by user and hour; a workout without an end, or
    with one before its start, touches the hours of its start.
    """
    start = F.col("start_pst")
    end = F.greatest(F.coalesce("end_pst", start), start)
    first_hour = F.date_trunc("hour", start - F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz")
    hours = F.sequence(first_hour, F.date_trunc("hour", end).cast("timestamp_ntz"), F.expr("INTERVAL 1 HOUR"))
    keys = ["user_id", "workout_activity_id"]
    touched = workouts.select(*keys, start, end.alias("_end"), F.explode(hours).alias("_hour"))
    read = readings.select(
        "user_id", "date_time_pst", F.date_trunc("hour", "date_time_pst").cast("timestamp_ntz").alias("_hour"),
        "heart_rate_avg_bpm", "heart_rate_max_bpm", "step_count_steps",
    )
    met = touched.join(read, ["user_id", "_hour"]).where(
        (F.col("date_time_pst") > start - F.expr("INTERVAL 1 HOUR")) & (F.col("date_time_pst") <= F.col("_end"))
    )
    totals = met.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("heart_rate_avg_bpm").alias("avg_heart_rate_bpm"),
        F.max("heart_rate_max_bpm").alias("max_heart_rate_bpm"),
        F.sum("step_count_steps").alias("steps"),
    )
    return workouts.select(*keys, "type", "start_pst").join(totals, keys, "left").select(
        *keys, "type", "start_pst", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        "avg_heart_rate_bpm", "max_heart_rate_bpm", "steps",
    )


def genre_listening_daily(plays: DataFrame, polls: DataFrame, history: DataFrame) -> DataFrame:
    """Plays and seconds per account, day and genre, with the genres that the play's artists had on that day.

    A play counts once under each of its genres, and under ``Unknown`` without any. Its artists are those that any poll
    lists for it. Artists meet their history once per day, not once per play.
    """
    key = ["account_id", "play_history_id"]
    items = polls.select("account_id", F.explode("items").alias("i"))
    credited = items.select(
        "account_id", surrogate_key("i.played_at", "i.track.id").alias("play_history_id"), F.explode("i.track.artists.id").alias("artist_id")
    ).where("artist_id != ''").distinct()
    credited = credited.join(plays.select(*key, "played_date"), key)
    days = credited.select("artist_id", "played_date").distinct().join(history, "artist_id")
    known = days.where("start_date_scd <= played_date and played_date < end_date_scd").select(
        "artist_id", "played_date", F.explode("genres").alias("genre")
    ).where("genre is not null")
    genres = credited.join(known, ["artist_id", "played_date"]).select(*key, "genre").distinct()
    return plays.select(*key, "played_date", "duration_seconds").join(genres, key, "left").groupBy(
        "account_id", "played_date", F.coalesce("genre", F.lit("Unknown")).alias("genre")
    ).agg(F.count(F.lit(1)).alias("plays"), F.sum("duration_seconds").alias("listening_seconds"))


def game_playtime_daily(fetches: DataFrame) -> DataFrame:
    """Seconds and sessions added since the account's previous snapshot with the title.

    Snapshots hold running totals. The first one of a title, and one next to a null total, has no difference.
    """
    titles = daily_fetches(fetches).where("account_id is not null").select(
        "account_id", "processed_date", F.posexplode("titles").alias("_place", "t")
    )
    titles = titles.select("account_id", "processed_date", "_place", "t.title_id", "t.play_duration", "t.play_count")
    rows = first_per_key(titles.where("title_id is not null"), ["account_id", "title_id", "processed_date"], ["_place"])
    before = Window.partitionBy("account_id", "title_id").orderBy("processed_date")
    return rows.select(
        "account_id", "title_id", "processed_date", F.lag("processed_date").over(before).alias("previous_date"),
        (F.col("play_duration") - F.lag("play_duration").over(before)).alias("seconds_played"),
        (F.col("play_count") - F.lag("play_count").over(before)).alias("plays_added"),
    )


def details_to_fetch(events: DataFrame, fetches: DataFrame) -> DataFrame:
    """Repositories and game titles mentioned on each UTC day: ``day, kind, name, mentions``.

    A repository's mentions are its distinct events of the day, a title's the fetches that list it.
    """
    created = utc_date(iso_instant("created_at"))
    repositories = events.select(created.alias("day"), F.col("repo.name").alias("name"), "event_id").where(
        "day is not null and name != ''"
    )
    titles = fetches.select(
        utc_date("fetched_at").alias("day"), F.explode(F.array_distinct("titles.title_id")).alias("name")
    ).where("name != ''")
    return (
        repositories.distinct().groupBy("day", F.lit("repository").alias("kind"), "name").agg(F.count(F.lit(1)).alias("mentions"))
        .unionByName(titles.groupBy("day", F.lit("title").alias("kind"), "name").agg(F.count(F.lit(1)).alias("mentions")))
    )


def listening_charts(plays: DataFrame) -> DataFrame:
    """Songs of each account and month by number of plays, with the rank of the month before.

    Plays at the same instant count once. Songs with equal plays share a rank, and the next rank is skipped accordingly.
    """
    month = F.trunc("played_date", "month").alias("month")
    counted = plays.groupBy("account_id", month, "song_id").agg(
        F.max("song_name").alias("song_name"), F.count_distinct("played_at").alias("plays")
    )
    rank = F.rank().over(Window.partitionBy("account_id", "month").orderBy(F.desc("plays"))).cast("long")
    ranked = counted.withColumn("rank", rank)
    before = Window.partitionBy("account_id", "song_id").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return ranked.withColumn("previous_rank", F.when(follows, F.lag("rank").over(before)))


def listening_gaps(polls: DataFrame) -> DataFrame:
    """Stretches of time that no poll of an account covers, between its first and last covered moment.

    A poll covers the hours before it, but a full one reaches back only to its earliest play. How far earlier polls cover
    is found inside each month first; months then hand on only their latest moment.
    """
    window_start = F.col("polled_at") - F.expr(f"INTERVAL {POLL_HOURS} HOURS")
    earliest = F.array_min(F.transform("items.played_at", lambda text: iso_instant(text)))
    start = F.when(F.size("items") >= POLL_LIMIT, F.greatest(window_start, F.least(earliest, "polled_at"))).otherwise(window_start)
    covered = polls.select("account_id", start.alias("_start"), F.col("polled_at").alias("_end")).distinct()
    covered = covered.withColumn("_month", F.date_trunc("month", "_start"))
    months = covered.groupBy("account_id", "_month").agg(F.max("_end").alias("_until"))
    earlier = Window.partitionBy("account_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("account_id", "_month", F.max("_until").over(earlier).alias("_before"))
    within = Window.partitionBy("account_id", "_month").orderBy("_start", "_end").rowsBetween(Window.unboundedPreceding, -1)
    seen = covered.withColumn("_so_far", F.max("_end").over(within)).join(months, ["account_id", "_month"])
    gap_start = F.greatest("_so_far", "_before")
    return seen.where(F.col("_start") > gap_start).select(
        "account_id", gap_start.alias("gap_start"), F.col("_start").alias("gap_end"),
        ((F.unix_micros("_start") - F.unix_micros(gap_start)) / 1e6).alias("missing_seconds"),
    )


# Reference SQL (DuckDB dialect, landing tables as views), each over whole keys and without the steps above.
PLACE_STAYS_SQL = f"""
WITH f AS (SELECT device_id, timestamp, {geohash_sql('latitude', 'longitude', CACHE_PRECISION)} AS cell
           FROM ({LOCATION_HISTORY_SQL}) AS l WHERE timestamp IS NOT NULL),
m AS (SELECT *, cell IS DISTINCT FROM lag(cell) OVER (PARTITION BY device_id ORDER BY timestamp) AS new FROM f),
r AS (SELECT *, sum(new::INT) OVER (PARTITION BY device_id ORDER BY timestamp) AS run FROM m)
SELECT device_id, min(timestamp) AS arrived_at, max(timestamp) AS left_at, any_value(cell) AS geohash, count(*) AS fixes
FROM r GROUP BY device_id, run
"""

WORKOUT_HEALTH_SQL = f"""
SELECT w.user_id, w.workout_activity_id, w.type, w.start_pst, count(h.date_time_pst) AS readings,
       avg(h.heart_rate_avg_bpm) AS avg_heart_rate_bpm, max(h.heart_rate_max_bpm) AS max_heart_rate_bpm, sum(h.step_count_steps) AS steps
FROM ({WORKOUTS_SQL}) AS w LEFT JOIN ({HEALTH_METRICS_SQL}) AS h
  ON h.user_id = w.user_id AND h.date_time_pst > w.start_pst - INTERVAL 1 HOUR
 AND h.date_time_pst <= greatest(coalesce(w.end_pst, w.start_pst), w.start_pst)
GROUP BY ALL
"""

GENRE_LISTENING_DAILY_SQL = f"""
WITH p AS ({PLAY_HISTORY_SQL}),
i AS (SELECT account_id, unnest(items) AS i FROM listen_polls),
a AS (SELECT account_id, md5(coalesce(i.played_at, 'None') || '_' || coalesce(i.track.id, 'None')) AS play_history_id,
             unnest(i.track.artists).id AS artist_id FROM i),
h AS ({ARTIST_GENRE_HISTORY_SQL}),
g AS (SELECT DISTINCT account_id, play_history_id, unnest(h.genres) AS genre
      FROM p JOIN a USING (account_id, play_history_id) JOIN h USING (artist_id)
      WHERE h.start_date_scd <= p.played_date AND p.played_date < h.end_date_scd)
SELECT account_id, played_date, coalesce(genre, 'Unknown') AS genre, count(*) AS plays, sum(duration_seconds) AS listening_seconds
FROM p LEFT JOIN (SELECT * FROM g WHERE genre IS NOT NULL) AS g USING (account_id, play_history_id) GROUP BY ALL
"""

GAME_PLAYTIME_DAILY_SQL = """
WITH f AS (
  SELECT profile.accountId AS account_id, (fetched_at AT TIME ZONE 'UTC')::DATE AS processed_date, titles FROM psn_fetches
  WHERE profile.accountId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, processed_date ORDER BY fetched_at DESC, fetch_id DESC) = 1),
t AS (SELECT account_id, processed_date, unnest(titles) AS t, generate_subscripts(titles, 1) AS place FROM f),
r AS (SELECT account_id, t.title_id AS title_id, processed_date, t.play_duration AS seconds, t.play_count AS plays FROM t
      WHERE t.title_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY account_id, t.title_id, processed_date ORDER BY place) = 1)
SELECT account_id, title_id, processed_date, lag(processed_date) OVER w AS previous_date,
       seconds - lag(seconds) OVER w AS seconds_played, plays - lag(plays) OVER w AS plays_added
FROM r WINDOW w AS (PARTITION BY account_id, title_id ORDER BY processed_date)
"""

DETAILS_TO_FETCH_SQL = """
SELECT (TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC')::DATE AS day, 'repository' AS kind, repo.name AS name,
       count(DISTINCT event_id) AS mentions
FROM repo_events WHERE TRY_CAST(created_at AS TIMESTAMPTZ) IS NOT NULL AND repo.name <> '' GROUP BY ALL
UNION ALL
SELECT day, 'title', name, count(DISTINCT fetch_id)
FROM (SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS day, fetch_id, unnest(titles).title_id AS name FROM psn_fetches)
WHERE name <> '' GROUP BY day, name
"""

LISTENING_CHARTS_SQL = f"""
WITH c AS (SELECT account_id, date_trunc('month', played_date)::DATE AS month, song_id, max(song_name) AS song_name,
                  count(DISTINCT played_at) AS plays FROM ({PLAY_HISTORY_SQL}) AS p GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY account_id, month ORDER BY plays DESC) AS rank FROM c)
SELECT r.*, b.rank AS previous_rank
FROM r LEFT JOIN r AS b ON b.account_id = r.account_id AND b.song_id = r.song_id AND b.month = (r.month - INTERVAL 1 MONTH)::DATE
"""

LISTENING_GAPS_SQL = f"""
WITH s AS (
  SELECT account_id, polled_at, list_min(list_transform(items, lambda i: TRY_CAST(i.played_at AS TIMESTAMPTZ))) AS earliest,
         polled_at - INTERVAL {POLL_HOURS} HOUR AS back, len(items) AS n FROM listen_polls),
c AS (SELECT account_id, CASE WHEN n >= {POLL_LIMIT} AND earliest > back THEN least(earliest, polled_at) ELSE back END AS a, polled_at AS b FROM s),
e AS (SELECT *, max(b) OVER (PARTITION BY account_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM c)
SELECT account_id, covered AT TIME ZONE 'UTC' AS gap_start, a AT TIME ZONE 'UTC' AS gap_end, epoch_us(a) / 1e6 - epoch_us(covered) / 1e6 AS missing_seconds
FROM e WHERE a > covered
"""
