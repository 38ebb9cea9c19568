"""GPS fixes: flatten GeoJSON uploads, clean, deduplicate and enrich with addresses.

Devices push batches of GeoJSON features. An upload that is not JSON or has no
``locations`` array is skipped; features without a usable position are
dropped with a reason. Absent optional properties take defaults while
explicit nulls stay null, which is why bodies are read as ``VARIANT``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import iso_instant, utc_date
from tidewater.operators.dedupe import first_per_key
from tidewater.operators.quality import outside, rule_report, rule_report_sql
from tidewater.functions.geohash import NEIGHBOUR_OFFSETS, cell_x_sql, cell_y_sql, geohash_cells_sql, geohash_sql
from tidewater.plans.geo import CACHE_PRECISION, exact_addresses
from tidewater.sources.bodies import field, with_parsed_json

FIX_COLUMNS = [
    "device_id",
    "timestamp",
    "date",
    "latitude",
    "longitude",
    "speed",
    "motion",
    "battery_state",
    "battery_level",
    "altitude",
    "horizontal_accuracy",
    "vertical_accuracy",
    "speed_accuracy",
    "course",
    "course_accuracy",
    "wifi",
]
ADDRESS_COLUMNS = ["formatted_address", "place_id", "country", "state", "county", "city", "postal_code"]
LOCATION_COLUMNS = FIX_COLUMNS + ADDRESS_COLUMNS

# Optional numeric properties that default to -1 when the key is absent.
MINUS_ONE_DEFAULTS = ["speed", "speed_accuracy", "course", "course_accuracy"]


def parse_uploads(uploads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per upload: ``accepted`` (valid JSON with a ``locations`` array), its features and a reason.

    ``keep`` names columns of ``uploads`` to hand on, such as the body.
    """
    d = with_parsed_json(uploads.select("upload_id", "received_at", "object_key", "body"))
    locs = F.try_variant_get(F.col("_v"), "$.locations", "array<variant>")
    return d.select(
        "upload_id",
        "received_at",
        "object_key",
        (F.col("_v").isNotNull() & locs.isNotNull()).alias("accepted"),
        locs.alias("features"),
        F.when(F.col("_v").isNull(), F.lit("invalid_json")).when(locs.isNull(), F.lit("no_locations")).alias("reason"),
        *keep,
    )


def _defaulted(props: Column, name: str, default, type_: str) -> Column:
    raw = F.variant_get(props, f"$.{name}", "variant")
    return F.when(raw.isNull(), F.lit(default).cast(type_)).otherwise(field(props, f"$.{name}", type_))


def _motion(props: Column) -> Column:
    as_list = field(props, "$.motion", "array<string>")
    return F.when(as_list.isNotNull(), F.array_join(as_list, ",")).otherwise(field(props, "$.motion", "string"))


def feature_candidates(uploads: DataFrame) -> DataFrame:
    """One row per feature of an accepted upload with its typed properties and rejection reason."""
    parsed = parse_uploads(uploads).where("accepted")
    feats = parsed.select("upload_id", "received_at", F.posexplode("features").alias("position", "f"))
    f = F.col("f")
    coords = field(f, "$.geometry.coordinates", "array<double>")
    props = F.variant_get(f, "$.properties", "variant")
    null_feature = f.isNull() | F.is_variant_null(f)
    lng, lat = F.get(coords, 0), F.get(coords, 1)
    reason = (
        F.when(null_feature, F.lit("null_feature"))
        .when(coords.isNull() | (F.size(coords) < 2), F.lit("short_coordinates"))
        .when(lat.isNull(), F.lit("null_latitude"))
        .when((lat < -90) | (lat > 90), F.lit("latitude_out_of_range"))
        .when(lng.isNull() | (lng < -180) | (lng > 180), F.lit("longitude_out_of_range"))
    )
    ts = iso_instant(field(props, "$.timestamp"))
    return feats.select(
        "upload_id",
        "received_at",
        F.col("position").cast("long").alias("position"),
        reason.alias("reason"),
        field(props, "$.device_id").alias("device_id"),
        ts.alias("timestamp"),
        utc_date(ts).alias("date"),
        lat.alias("latitude"),
        lng.alias("longitude"),
        _defaulted(props, "speed", -1, "double").alias("speed"),
        _motion(props).alias("motion"),
        field(props, "$.battery_state").alias("battery_state"),
        field(props, "$.battery_level", "double").alias("battery_level"),
        field(props, "$.altitude", "double").alias("altitude"),
        field(props, "$.horizontal_accuracy", "double").alias("horizontal_accuracy"),
        field(props, "$.vertical_accuracy", "double").alias("vertical_accuracy"),
        _defaulted(props, "speed_accuracy", -1, "double").alias("speed_accuracy"),
        _defaulted(props, "course", -1, "double").alias("course"),
        _defaulted(props, "course_accuracy", -1, "double").alias("course_accuracy"),
        _defaulted(props, "wifi", "", "string").alias("wifi"),
    )


def location_fixes(uploads: DataFrame, columns: Sequence[str] = FIX_COLUMNS) -> DataFrame:
    """Valid fixes, one per device and fix time: the first candidate by arrival wins.

    Only the ``columns`` asked for are parsed and shuffled.
    """
    valid = feature_candidates(uploads).where(F.col("reason").isNull())
    order = ["received_at", "upload_id", "position"]
    key = ["device_id", "timestamp"]
    rest = [column for column in columns if column not in key]
    return first_per_key(valid.select(*key, *rest, *order), key, order).select(*columns)


def location_history(uploads: DataFrame, lookups: DataFrame) -> DataFrame:
    """Fixes enriched with the address of the latest OK reverse lookup at exactly equal coordinates.

    Addresses are resolved per distinct coordinate first, so the final join
    sees one address row per coordinate however many fixes share it.
    """
    fixes = location_fixes(uploads)
    addresses = exact_addresses(lookups).select("latitude", "longitude", *ADDRESS_COLUMNS)
    return fixes.join(addresses, ["latitude", "longitude"], "left").select(*LOCATION_COLUMNS)


def gps_quarantine(uploads: DataFrame) -> DataFrame:
    """Rejected uploads (position null) and rejected features (position = index in ``locations``)."""
    parsed = parse_uploads(uploads)
    bad_uploads = parsed.where(~F.col("accepted")).select(
        "upload_id", F.lit(None).cast("long").alias("position"), "reason"
    )
    bad_features = feature_candidates(uploads).where(F.col("reason").isNotNull()).select(
        "upload_id", "position", "reason"
    )
    return bad_uploads.unionByName(bad_features)


def gps_upload_summary(uploads: DataFrame) -> DataFrame:
    parsed = parse_uploads(uploads)
    return parsed.select(
        "upload_id",
        utc_date("received_at").alias("landing_day"),
        "accepted",
        F.when(F.col("accepted"), F.size("features")).cast("long").alias("point_count"),
    )


def location_rules():
    return [
        ("latitude_not_null", F.col("latitude").isNull()),
        ("latitude_range", outside("latitude", -90, 90)),
        ("longitude_not_null", F.col("longitude").isNull()),
        ("longitude_range", outside("longitude", -180, 180)),
        ("device_id_not_null", F.col("device_id").isNull()),
        ("timestamp_not_null", F.col("timestamp").isNull()),
        ("speed_min", outside("speed", -1, None)),
        ("battery_range", outside("battery_level", 0, 1)),
    ]


def location_quality(uploads: DataFrame, lookups: DataFrame) -> DataFrame:
    return rule_report(location_history(uploads, lookups), location_rules())


def distinct_coordinates(uploads: DataFrame) -> DataFrame:
    """Distinct (latitude, longitude) of the location table with the number of fixes at each."""
    return location_fixes(uploads, ["latitude", "longitude"]).groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("points"))


# Reference SQL (DuckDB dialect, tables as views) for gps_upload_summary.
GPS_UPLOAD_SUMMARY_SQL = """
WITH u AS (
  SELECT upload_id, received_at,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.locations') END = 'ARRAY', false) AS ok,
         body
  FROM gps_uploads)
SELECT upload_id, (received_at AT TIME ZONE 'UTC')::DATE AS landing_day, ok AS accepted,
       CASE WHEN ok THEN json_array_length(body, '$.locations') END AS point_count
FROM u
"""

# Reference SQL (DuckDB dialect, tables as views) for location_history.
LOCATION_HISTORY_SQL = r"""
WITH u AS (
  SELECT upload_id, received_at, json_extract(body, '$.locations[*]') AS feats FROM gps_uploads
  WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.locations') = 'ARRAY' ELSE false END),
f AS (SELECT upload_id, received_at, UNNEST(feats) AS f, generate_subscripts(feats, 1) - 1 AS pos FROM u),
c AS (
  SELECT *, json_extract(f, '$.properties') AS props,
         CASE WHEN json_type(f, '$.geometry.coordinates') = 'ARRAY' THEN json_array_length(f, '$.geometry.coordinates') END AS n,
         TRY_CAST(json_extract_string(f, '$.geometry.coordinates[0]') AS DOUBLE) AS longitude,
         TRY_CAST(json_extract_string(f, '$.geometry.coordinates[1]') AS DOUBLE) AS latitude
  FROM f WHERE f IS NOT NULL AND json_type(f) <> 'NULL'),
v AS (
  SELECT upload_id, received_at, pos, latitude, longitude,
         json_extract_string(props, '$.device_id') AS device_id,
         TRY_CAST(json_extract_string(props, '$.timestamp') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS timestamp,
         CASE WHEN json_extract(props, '$.speed') IS NULL THEN -1 ELSE TRY_CAST(json_extract_string(props, '$.speed') AS DOUBLE) END AS speed,
         CASE WHEN json_type(props, '$.motion') = 'ARRAY'
              THEN array_to_string(from_json(json_extract(props, '$.motion'), '["VARCHAR"]'), ',')
              ELSE json_extract_string(props, '$.motion') END AS motion,
         json_extract_string(props, '$.battery_state') AS battery_state,
         TRY_CAST(json_extract_string(props, '$.battery_level') AS DOUBLE) AS battery_level,
         TRY_CAST(json_extract_string(props, '$.altitude') AS DOUBLE) AS altitude,
         TRY_CAST(json_extract_string(props, '$.horizontal_accuracy') AS DOUBLE) AS horizontal_accuracy,
         TRY_CAST(json_extract_string(props, '$.vertical_accuracy') AS DOUBLE) AS vertical_accuracy,
         CASE WHEN json_extract(props, '$.speed_accuracy') IS NULL THEN -1 ELSE TRY_CAST(json_extract_string(props, '$.speed_accuracy') AS DOUBLE) END AS speed_accuracy,
         CASE WHEN json_extract(props, '$.course') IS NULL THEN -1 ELSE TRY_CAST(json_extract_string(props, '$.course') AS DOUBLE) END AS course,
         CASE WHEN json_extract(props, '$.course_accuracy') IS NULL THEN -1 ELSE TRY_CAST(json_extract_string(props, '$.course_accuracy') AS DOUBLE) END AS course_accuracy,
         CASE WHEN json_extract(props, '$.wifi') IS NULL THEN '' ELSE json_extract_string(props, '$.wifi') END AS wifi
  FROM c
  WHERE n >= 2 AND latitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (SELECT *, row_number() OVER (PARTITION BY device_id, timestamp ORDER BY received_at, upload_id, pos) AS rn FROM v),
r AS (
  SELECT latitude AS lat, longitude AS lng, results[1] AS res,
         row_number() OVER (PARTITION BY latitude, longitude ORDER BY requested_at DESC, lookup_id DESC) AS rn
  FROM geo_lookups
  WHERE kind = 'reverse' AND status = 'OK' AND latitude IS NOT NULL AND longitude IS NOT NULL AND len(results) >= 1),
a AS (
  SELECT lat, lng, res.formatted_address AS formatted_address, res.place_id AS place_id,
    list_filter(res.address_components, lambda x: list_contains(x.types, 'country'))[-1].long_name AS country,
    list_filter(res.address_components, lambda x: list_contains(x.types, 'administrative_area_level_1'))[-1].long_name AS state,
    list_filter(res.address_components, lambda x: list_contains(x.types, 'administrative_area_level_2'))[-1].long_name AS county,
    list_filter(res.address_components, lambda x: list_contains(x.types, 'locality'))[-1].long_name AS city,
    list_filter(res.address_components, lambda x: list_contains(x.types, 'postal_code'))[-1].long_name AS postal_code
  FROM r WHERE rn = 1)
SELECT device_id, timestamp, timestamp::DATE AS date, latitude, longitude, speed, motion, battery_state, battery_level,
       altitude, horizontal_accuracy, vertical_accuracy, speed_accuracy, course, course_accuracy, wifi,
       formatted_address, place_id, country, state, county, city, postal_code
FROM d LEFT JOIN a ON a.lat = d.latitude AND a.lng = d.longitude
WHERE rn = 1
"""

# Reference SQL (DuckDB dialect, tables as views) for location_quality.
LOCATION_QUALITY_SQL = rule_report_sql(
    LOCATION_HISTORY_SQL,
    [
        ("latitude_not_null", "latitude IS NULL"),
        ("latitude_range", "latitude NOT BETWEEN -90 AND 90"),
        ("longitude_not_null", "longitude IS NULL"),
        ("longitude_range", "longitude NOT BETWEEN -180 AND 180"),
        ("device_id_not_null", "device_id IS NULL"),
        ("timestamp_not_null", "timestamp IS NULL"),
        ("speed_min", "speed < -1"),
        ("battery_range", "battery_level NOT BETWEEN 0 AND 1"),
    ],
)

# Reference SQL (DuckDB dialect, tables as views) for geohash_cells.
GEOHASH_CELLS_SQL = (
    "SELECT latitude, longitude, "
    + geohash_sql("latitude", "longitude", 6)
    + " AS geohash6, "
    + geohash_sql("latitude", "longitude", 7)
    + " AS geohash7, count(*) AS points FROM ("
    + LOCATION_HISTORY_SQL
    + ") AS fixes GROUP BY latitude, longitude"
)

# Reference SQL (DuckDB dialect, tables as views) for gps_quarantine.
GPS_QUARANTINE_SQL = r"""
WITH u AS (
  SELECT upload_id, body, json_valid(body) AS ok_json,
         CASE WHEN json_valid(body) THEN json_type(body, '$.locations') END AS lt
  FROM gps_uploads),
bad_uploads AS (
  SELECT upload_id, NULL::BIGINT AS position, CASE WHEN NOT ok_json THEN 'invalid_json' ELSE 'no_locations' END AS reason
  FROM u WHERE NOT ok_json OR lt IS DISTINCT FROM 'ARRAY'),
f AS (
  SELECT upload_id, UNNEST(json_extract(body, '$.locations[*]')) AS f,
         generate_subscripts(json_extract(body, '$.locations[*]'), 1) - 1 AS pos
  FROM u WHERE ok_json AND lt = 'ARRAY'),
c AS (
  SELECT upload_id, pos,
         f IS NULL OR json_type(f) = 'NULL' AS null_feature,
         CASE WHEN json_type(f, '$.geometry.coordinates') = 'ARRAY' THEN json_array_length(f, '$.geometry.coordinates') END AS n,
         TRY_CAST(json_extract_string(f, '$.geometry.coordinates[0]') AS DOUBLE) AS lng,
         TRY_CAST(json_extract_string(f, '$.geometry.coordinates[1]') AS DOUBLE) AS lat
  FROM f),
r AS (
  SELECT upload_id, pos AS position,
         CASE WHEN null_feature THEN 'null_feature'
              WHEN n IS NULL OR n < 2 THEN 'short_coordinates'
              WHEN lat IS NULL THEN 'null_latitude'
              WHEN lat < -90 OR lat > 90 THEN 'latitude_out_of_range'
              WHEN lng IS NULL OR lng < -180 OR lng > 180 THEN 'longitude_out_of_range' END AS reason
  FROM c)
SELECT * FROM bad_uploads
UNION ALL
SELECT upload_id, position, reason FROM r WHERE reason IS NOT NULL
"""

# Reference SQL (DuckDB dialect, tables as views) for geohash_neighbours.
GEOHASH_NEIGHBOURS_SQL = (
    "WITH c AS (SELECT DISTINCT "
    + geohash_sql("latitude", "longitude", 6)
    + " AS geohash, "
    + cell_x_sql("longitude", 6)
    + " AS x, "
    + cell_y_sql("latitude", 6)
    + " AS y FROM ("
    + LOCATION_HISTORY_SQL
    + ") AS fixes),\no AS (SELECT * FROM (VALUES "
    + ", ".join(f"({r}, {dx}, {dy})" for r, dx, dy in NEIGHBOUR_OFFSETS)
    + ") AS t(rank, dx, dy)),\nn AS (SELECT geohash, rank, ((x + dx) % 32768 + 32768) % 32768 AS nx, y + dy AS ny FROM c, o)\n"
    + "SELECT geohash, CAST(rank AS INTEGER) AS rank, "
    + geohash_cells_sql("nx", "ny", 6)
    + " AS neighbour FROM n WHERE ny >= 0 AND ny < 32768"
)


def _asof_sql_parts(as_of: str = "(SELECT ((max(received_at AT TIME ZONE 'UTC')::DATE + 1)::TIMESTAMP) FROM gps_uploads)") -> dict[str, str]:
    """Shared pieces of the as-of reference queries (DuckDB dialect); ``as_of`` is an SQL timestamp expression."""
    cache = f"""
  SELECT geohash, results[1].formatted_address AS formatted_address, results[1].place_id AS place_id,
         requested_at AT TIME ZONE 'UTC' AS cached_at, (requested_at + INTERVAL 30 DAYS) AT TIME ZONE 'UTC' AS expires_at
  FROM (SELECT *, row_number() OVER (PARTITION BY geohash ORDER BY requested_at DESC, lookup_id DESC) AS rn
        FROM (SELECT *, {geohash_sql("latitude", "longitude", CACHE_PRECISION)} AS geohash FROM geo_lookups
              WHERE kind = 'reverse' AND status = 'OK' AND latitude IS NOT NULL AND longitude IS NOT NULL
                AND len(results) >= 1 AND requested_at AT TIME ZONE 'UTC' < {as_of}) AS ok) AS l
  WHERE rn = 1"""
    offsets = ", ".join(f"({r}, {dx}, {dy})" for r, dx, dy in NEIGHBOUR_OFFSETS)
    x = cell_x_sql("longitude", CACHE_PRECISION)
    y = cell_y_sql("latitude", CACHE_PRECISION)
    near = f"""
  SELECT p.latitude, p.longitude, h.neighbour AS matched_geohash, h.formatted_address, h.place_id
  FROM pts p LEFT JOIN (
    SELECT latitude, longitude, neighbour, formatted_address, place_id,
           row_number() OVER (PARTITION BY latitude, longitude ORDER BY rank) AS rn
    FROM (SELECT latitude, longitude, rank, {geohash_cells_sql("nx", "ny", CACHE_PRECISION)} AS neighbour
          FROM (SELECT latitude, longitude, rank, ({x} + dx + 32768) % 32768 AS nx, {y} + dy AS ny
                FROM pts, (VALUES {offsets}) AS o(rank, dx, dy)) AS m
          WHERE ny >= 0 AND ny < 32768) AS n
    JOIN (SELECT geohash AS cell, formatted_address, place_id FROM cache WHERE expires_at > {as_of}) AS c
      ON c.cell = n.neighbour
  ) AS h ON h.latitude = p.latitude AND h.longitude = p.longitude AND h.rn = 1"""
    points = f"SELECT DISTINCT latitude, longitude FROM ({LOCATION_HISTORY_SQL}) AS fixes"
    return {"as_of": as_of, "cache": cache, "near": near, "points": points}


def _proximity_sql() -> str:
    q = _asof_sql_parts()
    return f"WITH cache AS ({q['cache']}),\npts AS ({q['points']})\n{q['near']}"


def _geocode_points_sql() -> str:
    q = _asof_sql_parts()
    return f"""WITH cache AS ({q['cache']}),
pts AS ({q['points']}),
near AS ({q['near']}),
fresh AS (
  SELECT latitude, longitude, results[1].formatted_address AS formatted_address, results[1].place_id AS place_id
  FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY requested_at DESC, lookup_id DESC) AS rn
        FROM geo_lookups
        WHERE kind = 'reverse' AND status = 'OK' AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND len(results) >= 1 AND requested_at AT TIME ZONE 'UTC' < {q['as_of']}) AS l
  WHERE rn = 1)
SELECT n.latitude, n.longitude,
       CASE WHEN n.matched_geohash IS NOT NULL THEN 'cache' WHEN f.latitude IS NOT NULL THEN 'fresh' ELSE 'none' END AS source,
       CASE WHEN n.matched_geohash IS NOT NULL THEN n.formatted_address ELSE f.formatted_address END AS formatted_address,
       CASE WHEN n.matched_geohash IS NOT NULL THEN n.place_id ELSE f.place_id END AS place_id
FROM near n LEFT JOIN fresh f ON f.latitude = n.latitude AND f.longitude = n.longitude"""


def _expire_geocache_sql() -> str:
    q = _asof_sql_parts()
    return f"""WITH cache AS ({q['cache']})
SELECT count(*) FILTER (WHERE expires_at <= {q['as_of']}) AS removed,
       count(*) FILTER (WHERE expires_at > {q['as_of']}) AS remaining
FROM cache"""


# Reference SQL (DuckDB dialect, tables as views) for proximity_lookup with its default as_of.
PROXIMITY_LOOKUP_SQL = _proximity_sql()

# Reference SQL (DuckDB dialect, tables as views) for geocode_points with its default as_of.
GEOCODE_POINTS_SQL = _geocode_points_sql()

# Reference SQL (DuckDB dialect, tables as views) for expire_geocache with its default as_of.
EXPIRE_GEOCACHE_SQL = _expire_geocache_sql()


def _geocache_stats_sql() -> str:
    day = "(SELECT max(received_at AT TIME ZONE 'UTC')::DATE FROM gps_uploads)"
    q = _asof_sql_parts(f"({day})::TIMESTAMP")
    points = q["points"].replace(") AS fixes", f") AS fixes WHERE date = {day}")
    return f"""WITH cache AS ({q['cache']}),
pts AS ({points}),
near AS ({q['near']})
SELECT (SELECT count(*) FROM cache) AS total,
       (SELECT count(*) FROM cache WHERE expires_at > ({day})::TIMESTAMP) AS valid,
       (SELECT count(*) FROM cache WHERE NOT expires_at > ({day})::TIMESTAMP) AS expired,
       (SELECT count(*) FROM near WHERE matched_geohash IS NOT NULL) AS hits,
       (SELECT count(*) FROM near WHERE matched_geohash IS NULL) AS misses"""


# Reference SQL (DuckDB dialect, tables as views) for geocache_stats with its default day.
GEOCACHE_STATS_SQL = _geocache_stats_sql()
