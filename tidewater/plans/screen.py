"""Screen time: phone totals, desktop per-app usage, upload routing and backfill.

Reports arrive as JSON bodies. They are parsed once into ``VARIANT``; phone
reports carry one ``usage_seconds`` value, desktop reports a ``data`` list of
apps. Several reports per device and day arrive; the newest (by the report's
own ``updated_at``) wins, ties going to the first received.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.keys import surrogate_key
from tidewater.functions.text import last_dotted_part
from tidewater.functions.time import report_time, utc_date
from tidewater.operators.dedupe import last_per_key
from tidewater.sources.bodies import field, non_empty_text, value_kind, with_parsed_json

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _usage_seconds(v):
    """Whole seconds: integers as is, other numbers truncated, digit-only text as its integer."""
    kind = value_kind(v, "$.usage_seconds")
    text = field(v, "$.usage_seconds", "string")
    number = field(v, "$.usage_seconds", "double")
    return (
        F.when(kind.isin(*_INTEGER_KINDS), field(v, "$.usage_seconds", "bigint"))
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), number.try_cast("bigint"))
        .when((kind == "STRING") & text.rlike("^[0-9]+$"), text.try_cast("bigint"))
    )


def parse_reports(reports: DataFrame) -> DataFrame:
    """One row per landed report with its parsed fields and the first rejection reason.

    ``kind`` is ``phone`` (device type ``iphone`` in any case, or absent),
    ``desktop`` (``mac`` in any case) or null for anything else.
    """
    parsed = with_parsed_json(reports.select("report_id", "received_at", "body")).drop("body")
    v = F.col("_v")
    dtype = F.lower(field(v, "$.device_type"))
    updated_at = report_time(field(v, "$.updated_at"))
    parsed = parsed.select(
        "report_id",
        "received_at",
        v.isNotNull().alias("valid_json"),
        field(v, "$.device_id").alias("device_id"),
        field(v, "$.device_name").alias("device_name"),
        F.when(dtype == "mac", F.lit("desktop")).when(dtype.isNull() | (dtype == "iphone"), F.lit("phone")).alias("kind"),
        updated_at.alias("updated_at"),
        F.coalesce(non_empty_text(v, "$.usage_date"), F.date_format(utc_date(updated_at), "yyyy-MM-dd")).alias(
            "usage_date"
        ),
        _usage_seconds(v).alias("usage_seconds"),
        F.try_variant_get(v, "$.data", "array<variant>").alias("apps"),
    )
    reason = (
        F.when(~F.col("valid_json"), F.lit("invalid_json"))
        .when(F.col("updated_at").isNull() & F.col("kind").isNotNull(), F.lit("bad_updated_at"))
        .when((F.col("kind") == "phone") & F.col("usage_seconds").isNull(), F.lit("bad_usage_seconds"))
    )
    return parsed.withColumn("reason", reason)


#: The latest updated_at wins; among equal times the first received.
REPORT_ORDER = ["updated_at", "_neg_received", "_neg_report"]


def _with_order(df: DataFrame) -> DataFrame:
    return df.withColumn("_neg_received", -F.unix_micros("received_at")).withColumn("_neg_report", -F.col("report_id"))


PHONE_COLUMNS = ["id", "device_id", "usage_date", "total_usage_seconds", "updated_at", "device_name", "device_type"]
DESKTOP_COLUMNS = PHONE_COLUMNS + ["bundle_id", "app_name"]


def phone_screen_time(reports: DataFrame) -> DataFrame:
    """One total per phone and day; the newest report wins."""
    phones = parse_reports(reports).where((F.col("kind") == "phone") & F.col("reason").isNull())
    phones = _with_order(
        phones.select(
            surrogate_key("device_id", "usage_date").alias("id"),
            "device_id",
            "usage_date",
            F.col("usage_seconds").alias("total_usage_seconds"),
            "updated_at",
            "device_name",
            F.lit("iphone").alias("device_type"),
            "received_at",
            "report_id",
        )
    )
    return last_per_key(phones, ["id"], REPORT_ORDER).select(*PHONE_COLUMNS)


def chosen_desktop_reports(reports: DataFrame) -> DataFrame:
    """The newest whole report per desktop and day, chosen before its apps are expanded."""
    desks = parse_reports(reports).where((F.col("kind") == "desktop") & F.col("reason").isNull())
    desks = _with_order(
        desks.select("device_id", "usage_date", "updated_at", "device_name", "received_at", "report_id", "apps")
    )
    return last_per_key(desks, ["device_id", "usage_date"], REPORT_ORDER)


def desktop_screen_time(reports: DataFrame) -> DataFrame:
    """Per desktop, day and app: seconds from the newest whole report of that device and day."""
    chosen = chosen_desktop_reports(reports)
    apps = chosen.select(
        "device_id", "usage_date", "updated_at", "device_name", F.posexplode("apps").alias("position", "app")
    )
    bundle = field(F.col("app"), "$.bundle_id")
    apps = apps.select(
        "device_id",
        "usage_date",
        "updated_at",
        "device_name",
        "position",
        bundle.alias("bundle_id"),
        field(F.col("app"), "$.total_usage_seconds", "double").try_cast("bigint").alias("total_usage_seconds"),
    ).where(F.col("bundle_id").isNotNull() & (F.col("bundle_id") != ""))
    apps = apps.withColumn("id", surrogate_key("device_id", "usage_date", "bundle_id"))
    # A bundle id listed twice in one report: the later entry wins.
    apps = last_per_key(apps, ["id"], ["position"])
    return apps.select(
        "id",
        "device_id",
        "usage_date",
        "total_usage_seconds",
        "updated_at",
        "device_name",
        F.lit("mac").alias("device_type"),
        "bundle_id",
        last_dotted_part(F.col("bundle_id")).alias("app_name"),
    )


def screen_quarantine(reports: DataFrame) -> DataFrame:
    """Rejected reports (position null) and desktop apps without a bundle id (position = index in data)."""
    parsed = parse_reports(reports)
    bad_reports = parsed.where(F.col("reason").isNotNull()).select(
        "report_id", F.lit(None).cast("bigint").alias("position"), "reason"
    )
    desks = parsed.where((F.col("kind") == "desktop") & F.col("reason").isNull())
    apps = desks.select("report_id", F.posexplode("apps").alias("position", "app"))
    bundle = field(F.col("app"), "$.bundle_id")
    bad_apps = apps.where(bundle.isNull() | (bundle == "")).select(
        "report_id", F.col("position").cast("bigint").alias("position"), F.lit("no_bundle_id").alias("reason")
    )
    return bad_reports.unionByName(bad_apps)


def route_screen_uploads(reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Landing folder of each report: ``<device_type>/<yyyy_MM_dd>/``, or a rejection reason.

    ``keep`` names columns of ``reports`` to hand on, such as the body.
    """
    d = with_parsed_json(reports.select("report_id", "received_at", "body"))
    v = F.col("_v")
    device_id = non_empty_text(v, "$.device_id")
    accepted = v.isNotNull() & device_id.isNotNull()
    dtype = F.coalesce(F.lower(field(v, "$.device_type")), F.lit("iphone"))
    usage_date = F.coalesce(non_empty_text(v, "$.usage_date"), F.date_format(utc_date("received_at"), "yyyy-MM-dd"))
    return d.select(
        "report_id",
        accepted.alias("accepted"),
        F.when(accepted, dtype).alias("device_type"),
        F.when(accepted, usage_date).alias("usage_date"),
        F.when(accepted, F.concat(dtype, F.lit("/"), F.replace(usage_date, F.lit("-"), F.lit("_")), F.lit("/"))).alias(
            "folder"
        ),
        F.when(accepted, F.col("received_at")).alias("processed_at"),
        F.when(v.isNull(), F.lit("invalid_json")).when(~accepted, F.lit("missing_device_id")).alias("reason"),
        *keep,
    )


def screen_upload_summary(reports: DataFrame) -> DataFrame:
    """Per accepted report: total seconds and number of apps."""
    routed = route_screen_uploads(reports).where("accepted").select("report_id")
    d = with_parsed_json(reports.join(routed, "report_id", "left_semi").select("report_id", "body")).drop("body")
    v = F.col("_v")
    apps = F.try_variant_get(v, "$.data", "array<variant>")
    seconds = F.transform(apps, lambda a: field(a, "$.total_usage_seconds", "double"))
    total_apps = F.aggregate(seconds, F.lit(0.0), lambda acc, s: acc + F.coalesce(s, F.lit(0.0)))
    return d.select(
        "report_id",
        F.when(apps.isNotNull(), total_apps).otherwise(field(v, "$.usage_seconds", "double")).alias("total_seconds"),
        F.when(apps.isNotNull(), F.size(apps)).otherwise(F.lit(1)).cast("bigint").alias("app_count"),
    )


def app_usage_daily(intervals: DataFrame, zone: str = "America/Los_Angeles") -> DataFrame:
    """Seconds of app use per collector, app, device model and local start day.

    An interval is not split at midnight; null end times add nothing; groups
    whose total is not positive are dropped.
    """
    from tidewater.functions.time import apple_seconds_to_instant, local_day

    usage = intervals.where((F.col("stream_name") == "/app/usage") & F.col("value_string").isNotNull())
    model = F.when(F.col("source_device_id").isNotNull(), F.coalesce("source_model", F.lit("Mac"))).otherwise(
        F.lit("Mac")
    )
    usage = usage.select(
        "collector_id",
        F.date_format(local_day(apple_seconds_to_instant("start_date"), zone), "yyyy-MM-dd").alias("usage_date"),
        F.col("value_string").alias("bundle_id"),
        model.alias("device_model"),
        (F.col("end_date") - F.col("start_date")).alias("seconds"),
    )
    totals = usage.groupBy("collector_id", "usage_date", "bundle_id", "device_model").agg(
        F.sum("seconds").alias("total_usage_seconds")
    )
    return totals.where(F.col("total_usage_seconds") > 0)


def missing_usage_days(intervals: DataFrame, reports: DataFrame, as_of: str, lookback: int = 30) -> DataFrame:
    """Per collector, the days of the last ``lookback`` whose desktop usage has not landed, oldest first."""
    collectors = intervals.select("collector_id").distinct()
    days = collectors.select(
        "collector_id",
        F.explode(
            F.sequence(F.date_sub(F.lit(as_of).cast("date"), lookback), F.date_sub(F.lit(as_of).cast("date"), 1))
        ).alias("day"),
    )
    # Accepted desktop reports: valid JSON with a device id, whether or not their time parses.
    parsed = parse_reports(reports).where(
        F.col("valid_json") & (F.col("kind") == "desktop") & F.col("device_id").isNotNull() & (F.col("device_id") != "")
    )
    done = parsed.select(F.col("device_id").alias("collector_id"), F.col("usage_date").alias("_usage_date")).distinct()
    days = days.withColumn("_usage_date", F.date_format("day", "yyyy-MM-dd"))
    return (
        days.join(done, ["collector_id", "_usage_date"], "left_anti")
        .select("collector_id", "day")
        .orderBy("collector_id", "day")
    )


__all__ = [
    "parse_reports",
    "phone_screen_time",
    "desktop_screen_time",
    "screen_quarantine",
    "route_screen_uploads",
    "screen_upload_summary",
    "app_usage_daily",
    "missing_usage_days",
]


# Reference SQL (DuckDB dialect, tables as views) for app_usage_daily with the default zone.
APP_USAGE_DAILY_SQL = """
SELECT collector_id,
       strftime(to_timestamp(start_date + 978307200) AT TIME ZONE 'America/Los_Angeles', '%Y-%m-%d') AS usage_date,
       value_string AS bundle_id,
       CASE WHEN source_device_id IS NOT NULL THEN coalesce(source_model, 'Mac') ELSE 'Mac' END AS device_model,
       sum(end_date - start_date) AS total_usage_seconds
FROM app_intervals
WHERE stream_name = '/app/usage' AND value_string IS NOT NULL
GROUP BY ALL
HAVING sum(end_date - start_date) > 0
"""

# Reference SQL (DuckDB dialect, tables as views) for screen_upload_routing.
SCREEN_UPLOAD_ROUTING_SQL = """
WITH r AS (
  SELECT report_id, received_at, json_valid(body) AS ok_json,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.device_id') END AS device_id,
         CASE WHEN json_valid(body) THEN lower(json_extract_string(body, '$.device_type')) END AS dtype,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.usage_date') END AS udate
  FROM screen_reports),
a AS (
  SELECT *, ok_json AND coalesce(device_id, '') <> '' AS ok,
         coalesce(dtype, 'iphone') AS dt,
         coalesce(nullif(udate, ''), strftime((received_at AT TIME ZONE 'UTC')::DATE, '%Y-%m-%d')) AS ud
  FROM r)
SELECT report_id, ok AS accepted,
       CASE WHEN ok THEN dt END AS device_type,
       CASE WHEN ok THEN ud END AS usage_date,
       CASE WHEN ok THEN dt || '/' || replace(ud, '-', '_') || '/' END AS folder,
       CASE WHEN ok THEN received_at AT TIME ZONE 'UTC' END AS processed_at,
       CASE WHEN NOT ok_json THEN 'invalid_json' WHEN NOT ok THEN 'missing_device_id' END AS reason
FROM a
"""

# Reference SQL (DuckDB dialect, tables as views) for phone_screen_time.
PHONE_SCREEN_TIME_SQL = r"""
WITH p AS (
  SELECT report_id, received_at,
         json_extract_string(body, '$.device_id') AS device_id,
         json_extract_string(body, '$.device_name') AS device_name,
         lower(json_extract_string(body, '$.device_type')) AS dtype,
         trim(json_extract_string(body, '$.updated_at')) AS ut,
         json_extract_string(body, '$.usage_date') AS ud,
         json_type(body, '$.usage_seconds') AS st,
         json_extract_string(body, '$.usage_seconds') AS sv
  FROM screen_reports WHERE json_valid(body)),
iso AS (
  SELECT *, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(Z|z|[+-]\d{2}(?::?\d{2})?)?$' AS pat FROM p),
t AS (
  SELECT *,
    coalesce(
      CASE WHEN regexp_full_match(ut, pat) THEN TRY_CAST(
        regexp_extract(ut, pat, 1) || ' ' || coalesce(nullif(regexp_extract(ut, pat, 2), ''), '00:00:00') AS TIMESTAMP) END,
      try_strptime(replace(trim(regexp_replace(ut, '[\s\p{Z}]+', ' ', 'g')), ' at ', ' '), '%b %d, %Y %I:%M %p')
    ) AS updated_at,
    CASE WHEN st IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(sv AS BIGINT)
         WHEN st = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(sv AS DOUBLE)) AS BIGINT)
         WHEN st = 'VARCHAR' AND regexp_full_match(sv, '[0-9]+') THEN TRY_CAST(sv AS BIGINT) END AS secs
  FROM iso),
k AS (
  SELECT *, coalesce(nullif(ud, ''), strftime(updated_at, '%Y-%m-%d')) AS usage_date FROM t
  WHERE (dtype IS NULL OR dtype = 'iphone') AND updated_at IS NOT NULL AND secs IS NOT NULL),
r AS (
  SELECT *, md5(coalesce(device_id, 'None') || '_' || coalesce(usage_date, 'None')) AS id,
         row_number() OVER (PARTITION BY md5(coalesce(device_id, 'None') || '_' || coalesce(usage_date, 'None'))
                            ORDER BY updated_at DESC, received_at, report_id) AS rn
  FROM k)
SELECT id, device_id, usage_date, secs AS total_usage_seconds, updated_at, device_name, 'iphone' AS device_type
FROM r WHERE rn = 1
"""

# Reference SQL (DuckDB dialect, tables as views) for desktop_screen_time.
DESKTOP_SCREEN_TIME_SQL = r"""
WITH p AS (
  SELECT report_id, received_at, body,
         json_extract_string(body, '$.device_id') AS device_id,
         json_extract_string(body, '$.device_name') AS device_name,
         lower(json_extract_string(body, '$.device_type')) AS dtype,
         trim(json_extract_string(body, '$.updated_at')) AS ut,
         json_extract_string(body, '$.usage_date') AS ud,
         '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(Z|z|[+-]\d{2}(?::?\d{2})?)?$' AS pat
  FROM screen_reports WHERE json_valid(body)),
t AS (
  SELECT *,
    coalesce(
      CASE WHEN regexp_full_match(ut, pat) THEN TRY_CAST(
        regexp_extract(ut, pat, 1) || ' ' || coalesce(nullif(regexp_extract(ut, pat, 2), ''), '00:00:00') AS TIMESTAMP) END,
      try_strptime(replace(trim(regexp_replace(ut, '[\s\p{Z}]+', ' ', 'g')), ' at ', ' '), '%b %d, %Y %I:%M %p')
    ) AS updated_at
  FROM p WHERE dtype = 'mac'),
k AS (
  SELECT *, coalesce(nullif(ud, ''), strftime(updated_at, '%Y-%m-%d')) AS usage_date FROM t WHERE updated_at IS NOT NULL),
c AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, usage_date ORDER BY updated_at DESC, received_at, report_id) AS rn
  FROM k),
a AS (
  SELECT device_id, usage_date, updated_at, device_name,
         UNNEST(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END) AS app,
         generate_subscripts(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END, 1) AS pos
  FROM c WHERE rn = 1),
b AS (
  SELECT *, json_extract_string(app, '$.bundle_id') AS bundle_id,
         TRY_CAST(trunc(TRY_CAST(json_extract_string(app, '$.total_usage_seconds') AS DOUBLE)) AS BIGINT) AS secs
  FROM a),
i AS (
  SELECT *, md5(coalesce(device_id, 'None') || '_' || coalesce(usage_date, 'None') || '_' || bundle_id) AS id FROM b
  WHERE bundle_id IS NOT NULL AND bundle_id <> ''),
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos DESC) AS rn FROM i)
SELECT id, device_id, usage_date, secs AS total_usage_seconds, updated_at, device_name, 'mac' AS device_type,
       bundle_id, string_split(bundle_id, '.')[-1] AS app_name
FROM l WHERE rn = 1
"""

# Reference SQL (DuckDB dialect, tables as views) for screen_upload_summary.
SCREEN_UPLOAD_SUMMARY_SQL = """
WITH a AS (
  SELECT report_id, body FROM screen_reports
  WHERE json_valid(body) AND coalesce(json_extract_string(body, '$.device_id'), '') <> '')
SELECT report_id,
       CASE WHEN json_type(body, '$.data') = 'ARRAY'
            THEN coalesce(list_sum(list_transform(json_extract(body, '$.data[*]'),
                   lambda x: TRY_CAST(json_extract_string(x, '$.total_usage_seconds') AS DOUBLE))), 0.0)
            ELSE TRY_CAST(json_extract_string(body, '$.usage_seconds') AS DOUBLE) END AS total_seconds,
       CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data') ELSE 1 END AS app_count
FROM a
"""

# Reference SQL (DuckDB dialect, tables as views) for screen_quarantine.
SCREEN_QUARANTINE_SQL = r"""
WITH p AS (
  SELECT report_id, body, json_valid(body) AS ok_json,
         CASE WHEN json_valid(body) THEN lower(json_extract_string(body, '$.device_type')) END AS dtype,
         CASE WHEN json_valid(body) THEN trim(json_extract_string(body, '$.updated_at')) END AS ut,
         CASE WHEN json_valid(body) THEN json_type(body, '$.usage_seconds') END AS st,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.usage_seconds') END AS sv,
         '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(Z|z|[+-]\d{2}(?::?\d{2})?)?$' AS pat
  FROM screen_reports),
t AS (
  SELECT *,
    CASE WHEN dtype = 'mac' THEN 'desktop' WHEN dtype IS NULL OR dtype = 'iphone' THEN 'phone' END AS kind,
    coalesce(
      CASE WHEN regexp_full_match(ut, pat) THEN TRY_CAST(
        regexp_extract(ut, pat, 1) || ' ' || coalesce(nullif(regexp_extract(ut, pat, 2), ''), '00:00:00') AS TIMESTAMP) END,
      try_strptime(replace(trim(regexp_replace(ut, '[\s\p{Z}]+', ' ', 'g')), ' at ', ' '), '%b %d, %Y %I:%M %p')
    ) AS updated_at,
    CASE WHEN st IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(sv AS BIGINT)
         WHEN st = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(sv AS DOUBLE)) AS BIGINT)
         WHEN st = 'VARCHAR' AND regexp_full_match(sv, '[0-9]+') THEN TRY_CAST(sv AS BIGINT) END AS secs
  FROM p),
r AS (
  SELECT *, CASE WHEN NOT ok_json THEN 'invalid_json'
                 WHEN kind IS NOT NULL AND updated_at IS NULL THEN 'bad_updated_at'
                 WHEN kind = 'phone' AND secs IS NULL THEN 'bad_usage_seconds' END AS reason
  FROM t),
apps AS (
  SELECT report_id, UNNEST(json_extract(body, '$.data[*]')) AS app, generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1 AS pos
  FROM r WHERE reason IS NULL AND kind = 'desktop' AND json_type(body, '$.data') = 'ARRAY')
SELECT report_id, NULL::BIGINT AS position, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT report_id, pos AS position, 'no_bundle_id' AS reason FROM apps
WHERE coalesce(json_extract_string(app, '$.bundle_id'), '') = ''
"""

# Reference SQL (DuckDB dialect, tables as views) for missing_usage_days with its default day
# (the day after the latest report arrived).
MISSING_USAGE_DAYS_SQL = r"""
WITH a AS (SELECT max(received_at AT TIME ZONE 'UTC')::DATE + 1 AS as_of FROM screen_reports),
p AS (
  SELECT json_extract_string(body, '$.device_id') AS device_id,
         trim(json_extract_string(body, '$.updated_at')) AS ut, json_extract_string(body, '$.usage_date') AS ud,
         '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(Z|z|[+-]\d{2}(?::?\d{2})?)?$' AS pat
  FROM screen_reports
  WHERE json_valid(body) AND lower(json_extract_string(body, '$.device_type')) = 'mac'
    AND coalesce(json_extract_string(body, '$.device_id'), '') <> ''),
d AS (
  SELECT DISTINCT device_id, coalesce(nullif(ud, ''), strftime(coalesce(
      CASE WHEN regexp_full_match(ut, pat) THEN TRY_CAST(
        regexp_extract(ut, pat, 1) || ' ' || coalesce(nullif(regexp_extract(ut, pat, 2), ''), '00:00:00') AS TIMESTAMP) END,
      try_strptime(replace(trim(regexp_replace(ut, '[\s\p{Z}]+', ' ', 'g')), ' at ', ' '), '%b %d, %Y %I:%M %p')
    ), '%Y-%m-%d')) AS usage_date
  FROM p),
c AS (SELECT DISTINCT collector_id FROM app_intervals),
g AS (SELECT c.collector_id, CAST(UNNEST(generate_series(a.as_of - 30, a.as_of - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM c, a)
SELECT collector_id, day FROM g
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.device_id = g.collector_id AND d.usage_date = strftime(g.day, '%Y-%m-%d'))
"""
