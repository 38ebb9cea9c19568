"""Health and workout exports: uploads routed, decoded and parsed into activity rows.

Phones push one CSV export per request, wrapped in a multipart envelope or
bare, sometimes base64-encoded. Files overlap (a day's file may repeat the
previous day's rows), so per user and reading time the first row wins, in
order of arrival (``received_at``, ``upload_id``, line).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import utc_date
from tidewater.operators.dedupe import first_per_key
from tidewater.sources.bodies import decode_body
from tidewater.sources.exports import HEALTH, HEALTH_MEASURES, WORKOUT, WORKOUT_MEASURES, export_shape, parse_exports
from tidewater.sources.landing import landed_on

HEALTH_COLUMNS = ["user_id", "health_activity_id", "date_time_pst", "activity_date", *HEALTH_MEASURES]
WORKOUT_COLUMNS = [
    "user_id",
    "workout_activity_id",
    "type",
    "start_pst",
    "end_pst",
    "duration",
    "activity_date",
    *WORKOUT_MEASURES,
]
ORDER = ["received_at", "upload_id", "line"]


def route_csv_uploads(uploads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Landing folder ``<data_type>/<yyyy_MM_dd of arrival>/`` of each upload, or a rejection reason.

    ``keep`` names columns of ``uploads`` to hand on.
    """
    text = decode_body(F.col("body"), F.col("is_base64_encoded"))
    bad_b64 = F.col("is_base64_encoded") & text.isNull()
    reason = F.when(bad_b64, F.lit("bad_base64")).when(F.col("data_type").isNull(), F.lit("missing_data_type"))
    routed = uploads.select("upload_id", "received_at", "data_type", reason.alias("reason"), *keep)
    ok = F.col("reason").isNull()
    return routed.select(
        "upload_id",
        ok.alias("accepted"),
        F.when(ok, F.col("data_type")).alias("data_type"),
        F.when(
            ok, F.concat(F.col("data_type"), F.lit("/"), F.date_format(utc_date("received_at"), "yyyy_MM_dd"), F.lit("/"))
        ).alias("folder"),
        "reason",
        *keep,
    )


def decoded_uploads(uploads: DataFrame, data_type: str) -> DataFrame:
    """Uploads of one exact data type with their decoded text; undecodable bodies are left out."""
    chosen = uploads.where(F.col("data_type") == data_type)
    return chosen.select(
        "upload_id", "received_at", "user_id", decode_body(F.col("body"), F.col("is_base64_encoded")).alias("text")
    ).where(F.col("text").isNotNull())


def health_rows(uploads: DataFrame) -> DataFrame:
    """Every parsed health reading, before deduplication."""
    docs = decoded_uploads(uploads, "health")
    rows = parse_exports(docs, "text", HEALTH, ["user_id", "received_at", "upload_id"])
    rows = rows.where(F.col("date_time_pst").isNotNull())
    return rows.withColumn(
        "health_activity_id", F.md5(F.date_format("date_time_pst", "yyyy-MM-dd HH:mm:ss"))
    ).withColumn("activity_date", F.date_format("date_time_pst", "yyyy-MM-dd"))


def health_metrics(uploads: DataFrame) -> DataFrame:
    """One row per user and reading time with the 24 measures; the first landed row wins."""
    rows = health_rows(uploads)
    return first_per_key(rows.select(*HEALTH_COLUMNS, *ORDER), ["user_id", "health_activity_id"], ORDER).select(
        *HEALTH_COLUMNS
    )


def health_metrics_for_day(uploads: DataFrame, day: str) -> DataFrame:
    """The daily run for ``day``: only uploads that landed on the next day are read."""
    from datetime import date, timedelta

    next_day = (date.fromisoformat(day) + timedelta(days=1)).isoformat()
    return health_metrics(landed_on(uploads, "received_at", next_day))


def workout_rows(uploads: DataFrame) -> DataFrame:
    docs = decoded_uploads(uploads, "workout")
    rows = parse_exports(docs, "text", WORKOUT, ["user_id", "received_at", "upload_id"])
    rows = rows.where(F.col("start_pst").isNotNull())
    return rows.withColumn(
        "workout_activity_id", F.md5(F.date_format("start_pst", "yyyy-MM-dd HH:mm:ss"))
    ).withColumn("activity_date", F.date_format("start_pst", "yyyy-MM-dd"))


def workouts(uploads: DataFrame) -> DataFrame:
    """One row per user and workout start; the first landed row wins, whatever the type."""
    rows = workout_rows(uploads)
    return first_per_key(rows.select(*WORKOUT_COLUMNS, *ORDER), ["user_id", "workout_activity_id"], ORDER).select(
        *WORKOUT_COLUMNS
    )


def workouts_for_day(uploads: DataFrame, day: str) -> DataFrame:
    from datetime import date, timedelta

    next_day = (date.fromisoformat(day) + timedelta(days=1)).isoformat()
    return workouts(landed_on(uploads, "received_at", next_day))


def csv_upload_summary(uploads: DataFrame) -> DataFrame:
    """Per upload: data rows and header columns of its CSV; null without a known header."""
    text = decode_body(F.col("body"), F.col("is_base64_encoded"))
    docs = uploads.select("upload_id", "data_type", text.alias("text"))
    health = export_shape(docs.where(F.col("data_type") == "health"), "text", HEALTH)
    workout = export_shape(docs.where(F.col("data_type") == "workout"), "text", WORKOUT)
    other = docs.where(~F.col("data_type").isin("health", "workout") | F.col("data_type").isNull()).select(
        "upload_id", F.lit(None).cast("long").alias("csv_rows"), F.lit(None).cast("long").alias("csv_columns")
    )
    shaped = health.select("upload_id", "csv_rows", "csv_columns").unionByName(
        workout.select("upload_id", "csv_rows", "csv_columns")
    ).unionByName(other)
    return shaped.select("upload_id", F.col("csv_rows").alias("rows"), F.col("csv_columns").alias("columns"))


def export_quarantine(uploads: DataFrame) -> DataFrame:
    """Health and workout uploads that give no rows, with the reason: undecodable, no header, bad number."""
    from tidewater.sources.exports import locate_csv

    typed = uploads.where(F.col("data_type").isin("health", "workout"))
    text = decode_body(F.col("body"), F.col("is_base64_encoded"))
    docs = typed.select("upload_id", "data_type", text.alias("text"))
    out = docs.where(F.col("text").isNull()).select("upload_id", F.lit("bad_base64").alias("reason"))
    reason = F.when(F.col("header_found"), "no_rows").otherwise("no_header").alias("reason")
    for kind, spec, rows_fn in (("health", HEALTH, health_rows), ("workout", WORKOUT, workout_rows)):
        located = locate_csv(docs.where((F.col("data_type") == kind) & F.col("text").isNotNull()), "text", spec)
        parsed = rows_fn(typed).select("upload_id")
        out = out.unionByName(located.select("upload_id", reason).join(parsed, "upload_id", "left_anti"))
    return out



def _export_sql(
    data_type: str,
    header_starts: tuple[str, ...],
    key_time: str,
    times: tuple[str, ...],
    texts: tuple[str, ...],
    measures: list[str],
    where: str = "true",
) -> str:
    """Reference SQL (DuckDB) for an export table: CSV found, bound by header name, first row per key.

    Leaves a relation ``k`` with the parsed columns, ``key_id``, ``activity_date`` and ``rn`` (1 = kept).
    """
    starts = " OR ".join(f"starts_with(l, '{s}')" for s in header_starts)
    cell = "nullif(vals[list_position(names, '{c}')], '')"
    wall = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?"
    time_sql = ",\n         ".join(
        f"CASE WHEN regexp_full_match(trim({cell.format(c=t)}), '{wall}') THEN TRY_CAST(trim({cell.format(c=t)}) AS TIMESTAMP) END AS {t}"
        for t in times
    )
    text_sql = "".join(f",\n         {cell.format(c=t)} AS {t}" for t in texts)
    measure_sql = ",\n         ".join(f"TRY_CAST({cell.format(c=m)} AS DOUBLE) AS {m}" for m in measures)
    bad = " OR ".join(f"({cell.format(c=m)} IS NOT NULL AND TRY_CAST({cell.format(c=m)} AS DOUBLE) IS NULL)" for m in measures)
    norm = "regexp_replace(regexp_replace(regexp_replace(replace(lower(trim(x)), 'º', ''), '[ ()\\[\\]/\\-]', '_', 'g'), '_+', '_', 'g'), '^_|_$', '', 'g')"
    return f"""
WITH u AS (
  SELECT upload_id, received_at, user_id,
         CASE WHEN is_base64_encoded THEN TRY(decode(from_base64(body))) ELSE body END AS text
  FROM csv_uploads WHERE data_type = '{data_type}' AND {where}),
s AS (SELECT *, regexp_split_to_array(text, '\\r?\\n') AS lines FROM u WHERE text IS NOT NULL),
h AS (SELECT *, coalesce(nullif(list_position(list_transform(lines, lambda l: {starts}), true), 0), 1) AS hp FROM s),
b AS (
  SELECT *, coalesce(list_max(list_filter(range(1, len(lines) + 1), lambda i: starts_with(lines[i], '--Boundary') AND i > hp)),
                     len(lines) + 1) AS ep
  FROM h),
n AS (
  SELECT *, list_transform(string_split(lines[hp], ','), lambda x: CASE {norm}
             WHEN 'date' THEN 'date_time_pst' WHEN 'date_time' THEN 'date_time_pst'
             WHEN 'start' THEN 'start_pst' WHEN 'end' THEN 'end_pst' ELSE {norm} END) AS names,
         lines[hp + 1:ep - 1] AS data
  FROM b),
r AS (SELECT upload_id, received_at, user_id, names, UNNEST(data) AS line, generate_subscripts(data, 1) - 1 AS line_no FROM n),
v AS (
  SELECT *, list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
    lambda x: CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS vals
  FROM r),
bad AS (SELECT DISTINCT upload_id FROM v WHERE {bad}),
t AS (
  SELECT upload_id, received_at, user_id, line_no,
         {time_sql}{text_sql},
         {measure_sql}
  FROM v WHERE trim(line) <> '' AND upload_id NOT IN (SELECT upload_id FROM bad)),
k AS (
  SELECT *, md5(strftime({key_time}, '%Y-%m-%d %H:%M:%S')) AS key_id, strftime({key_time}, '%Y-%m-%d') AS activity_date,
         row_number() OVER (PARTITION BY user_id, md5(strftime({key_time}, '%Y-%m-%d %H:%M:%S'))
                            ORDER BY received_at, upload_id, line_no) AS rn
  FROM t WHERE {key_time} IS NOT NULL)
"""


# Reference SQL (DuckDB dialect, tables as views) for health_metrics.
HEALTH_METRICS_SQL = _export_sql("health", HEALTH.header_starts, "date_time_pst", ("date_time_pst",), (), HEALTH_MEASURES) + (
    "SELECT user_id, key_id AS health_activity_id, date_time_pst, activity_date, "
    + ", ".join(HEALTH_MEASURES)
    + " FROM k WHERE rn = 1"
)

# Reference SQL (DuckDB dialect, tables as views) for workouts.
WORKOUTS_SQL = _export_sql(
    "workout", WORKOUT.header_starts, "start_pst", ("start_pst", "end_pst"), ("type", "duration"), WORKOUT_MEASURES
) + (
    "SELECT user_id, key_id AS workout_activity_id, type, start_pst, end_pst, duration, activity_date, "
    + ", ".join(WORKOUT_MEASURES)
    + " FROM k WHERE rn = 1"
)

# Reference SQL (DuckDB dialect, tables as views) for csv_upload_routing.
CSV_UPLOAD_ROUTING_SQL = """
WITH r AS (
  SELECT upload_id, received_at, data_type,
         CASE WHEN is_base64_encoded AND TRY(decode(from_base64(body))) IS NULL THEN 'bad_base64'
              WHEN data_type IS NULL THEN 'missing_data_type' END AS reason
  FROM csv_uploads)
SELECT upload_id, reason IS NULL AS accepted,
       CASE WHEN reason IS NULL THEN data_type END AS data_type,
       CASE WHEN reason IS NULL THEN data_type || '/' || strftime((received_at AT TIME ZONE 'UTC')::DATE, '%Y_%m_%d') || '/' END AS folder,
       reason
FROM r
"""

# Uploads that landed on the latest arrival day: the folder the default daily run (day before it) reads.
_LATEST_LANDING = "(received_at AT TIME ZONE 'UTC')::DATE = (SELECT max(received_at AT TIME ZONE 'UTC')::DATE FROM csv_uploads)"

# Reference SQL (DuckDB dialect, tables as views) for health_metrics_for_day with its default day.
HEALTH_METRICS_FOR_DAY_SQL = _export_sql(
    "health", HEALTH.header_starts, "date_time_pst", ("date_time_pst",), (), HEALTH_MEASURES, _LATEST_LANDING
) + (
    "SELECT user_id, key_id AS health_activity_id, date_time_pst, activity_date, "
    + ", ".join(HEALTH_MEASURES)
    + " FROM k WHERE rn = 1"
)

# Reference SQL (DuckDB dialect, tables as views) for workouts_for_day with its default day.
WORKOUTS_FOR_DAY_SQL = _export_sql(
    "workout", WORKOUT.header_starts, "start_pst", ("start_pst", "end_pst"), ("type", "duration"), WORKOUT_MEASURES, _LATEST_LANDING
) + "SELECT user_id, key_id AS workout_activity_id, start_pst, activity_date FROM k WHERE rn = 1"


def _shape_sql(data_type: str, header_starts: tuple[str, ...]) -> str:
    starts = " OR ".join(f"starts_with(l, '{s}')" for s in header_starts)
    return f"""
  SELECT upload_id, text, lines,
         list_position(list_transform(lines, lambda l: {starts}), true) AS found,
         coalesce(nullif(list_position(list_transform(lines, lambda l: {starts}), true), 0), 1) AS hp
  FROM (SELECT upload_id, text, regexp_split_to_array(text, '\\r?\\n') AS lines FROM d WHERE data_type = '{data_type}') AS x"""


# Reference SQL (DuckDB dialect, tables as views) for csv_upload_summary.
CSV_UPLOAD_SUMMARY_SQL = f"""
WITH d AS (
  SELECT upload_id, data_type,
         CASE WHEN is_base64_encoded THEN TRY(decode(from_base64(body))) ELSE body END AS text
  FROM csv_uploads),
h AS ({_shape_sql("health", HEALTH.header_starts)}
  UNION ALL {_shape_sql("workout", WORKOUT.header_starts)}),
b AS (
  SELECT *, coalesce(list_max(list_filter(range(1, len(lines) + 1), lambda i: starts_with(lines[i], '--Boundary') AND i > hp)),
                     len(lines) + 1) AS ep
  FROM h),
s AS (
  SELECT upload_id,
         CASE WHEN coalesce(found, 0) > 0 AND text IS NOT NULL
              THEN len(list_filter(lines[hp + 1:ep - 1], lambda l: trim(l) <> '')) END AS rows,
         CASE WHEN coalesce(found, 0) > 0 AND text IS NOT NULL THEN len(string_split(lines[hp], ',')) END AS columns
  FROM b)
SELECT d.upload_id, s.rows, s.columns FROM d LEFT JOIN s ON s.upload_id = d.upload_id
"""


def _export_quarantine_sql() -> str:
    def found(starts: tuple[str, ...]) -> str:
        cond = " OR ".join(f"starts_with(l, '{s}')" for s in starts)
        return f"coalesce(list_position(list_transform(regexp_split_to_array(text, '\\r?\\n'), lambda l: {cond}), true), 0)"

    health = _export_sql("health", HEALTH.header_starts, "date_time_pst", ("date_time_pst",), (), HEALTH_MEASURES)
    workout = _export_sql(
        "workout", WORKOUT.header_starts, "start_pst", ("start_pst", "end_pst"), ("type", "duration"), WORKOUT_MEASURES
    )
    return f"""
WITH d AS (
  SELECT upload_id, data_type, CASE WHEN is_base64_encoded THEN TRY(decode(from_base64(body))) ELSE body END AS text
  FROM csv_uploads WHERE data_type IN ('health', 'workout')),
f AS (
  SELECT upload_id, CASE data_type WHEN 'health' THEN {found(HEALTH.header_starts)} ELSE {found(WORKOUT.header_starts)} END AS found
  FROM d WHERE text IS NOT NULL),
parsed AS (
  SELECT upload_id FROM ({health} SELECT upload_id FROM k) AS h
  UNION SELECT upload_id FROM ({workout} SELECT upload_id FROM k) AS w)
SELECT upload_id, 'bad_base64' AS reason FROM d WHERE text IS NULL
UNION ALL SELECT upload_id, 'no_header' FROM f WHERE found = 0
UNION ALL SELECT upload_id, 'no_rows' FROM f WHERE found > 0 AND upload_id NOT IN (SELECT upload_id FROM parsed)
"""


# Reference SQL (DuckDB dialect, tables as views) for export_quarantine.
EXPORT_QUARANTINE_SQL = _export_quarantine_sql()
