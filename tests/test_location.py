import json

from builders import feature, table, ts
from pyspark.sql import functions as F

from tidewater.plans import geo, location


def _uploads(spark):
    body1 = {
        "locations": [
            feature(-122.4194, 37.7749, timestamp="2026-01-01T10:00:00Z", device_id="d", motion=["walking", "driving"], speed=None),
            feature(1.0, 100.0, timestamp="2026-01-01T10:01:00Z", device_id="d"),
            feature(-200.0, 10.0, timestamp="2026-01-01T10:02:00Z", device_id="d"),
            None,
            {"type": "Feature", "geometry": {"coordinates": [1.0]}, "properties": {"device_id": "d"}},
            feature(5.0, None, timestamp="2026-01-01T10:03:00Z", device_id="d"),
            feature(10.0, 20.0, timestamp="2026-01-01T02:04:00-08:00", device_id="d", motion="cycling", wifi=None),
        ]
    }
    # A later upload repeating a fix with other values: the first candidate wins.
    body2 = {"locations": [feature(10.0, 20.0, timestamp="2026-01-01T10:04:00Z", device_id="d", motion=[])]}
    return table(
        spark,
        "gps_uploads",
        [
            (1, ts("2026-01-01T11:00:00Z"), "2026_01_01/110000-a.json", json.dumps(body1)),
            (2, ts("2026-01-01T12:00:00Z"), "2026_01_01/120000-b.json", json.dumps(body2)),
            (3, ts("2026-01-01T12:00:00Z"), "2026_01_01/120000-c.json", '{"locations": [trunc'),
            (4, ts("2026-01-01T12:00:00Z"), "2026_01_01/120000-d.json", '{"trip": {}}'),
        ],
    )


def _lookups(spark):
    result = [
        (
            "1 Main St",
            "p1",
            (37.7749, -122.4194),
            [("US", "US", ["country"]), ("CA", "CA", ["administrative_area_level_1"]), ("SF", "SF", ["locality"]), ("San Francisco", "S.F.", ["locality", "political"])],
        )
    ]
    return table(
        spark,
        "geo_lookups",
        [
            (1, "reverse", ts("2026-01-01T00:00:00Z"), 37.7749, -122.4194, None, "OK", result),
            (2, "reverse", ts("2026-01-01T00:00:00Z"), 10.0, 20.0, None, "ZERO_RESULTS", None),
            (3, "forward", ts("2026-01-01T00:00:00Z"), None, None, "1 main st", "OK", result),
        ],
    )


def test_fixes_cleaned_and_defaulted(spark):
    rows = {(r.latitude, r.longitude): r for r in location.location_history(_uploads(spark), _lookups(spark)).collect()}
    assert set(rows) == {(37.7749, -122.4194), (20.0, 10.0)}
    sf = rows[(37.7749, -122.4194)]
    assert sf.motion == "walking,driving" and sf.speed is None and sf.course == -1.0 and sf.wifi == ""
    assert sf.city == "San Francisco" and sf.country == "US" and sf.state == "CA"
    other = rows[(20.0, 10.0)]
    assert other.motion == "cycling" and other.wifi is None and other.speed == -1.0
    assert other.formatted_address is None


def test_quarantine_reasons(spark):
    got = sorted((r.upload_id, r.position if r.position is not None else -1, r.reason) for r in location.gps_quarantine(_uploads(spark)).collect())
    assert got == [
        (1, 1, "latitude_out_of_range"),
        (1, 2, "longitude_out_of_range"),
        (1, 3, "null_feature"),
        (1, 4, "short_coordinates"),
        (1, 5, "null_latitude"),
        (3, -1, "invalid_json"),
        (4, -1, "no_locations"),
    ]
    summary = {r.upload_id: (r.accepted, r.point_count) for r in location.gps_upload_summary(_uploads(spark)).collect()}
    assert summary == {1: (True, 7), 2: (True, 1), 3: (False, None), 4: (False, None)}


def test_cache_and_proximity(spark):
    lookups = _lookups(spark)
    cache = geo.geocache_build(lookups)
    rows = cache.collect()
    assert [(r.geohash, r.formatted_address) for r in rows] == [("9q8yyk", "1 Main St")]
    at = F.lit("2026-01-15T00:00:00Z").cast("timestamp")
    # A point one cell north of the cached entry is served by it (rank 2: its bottom neighbour).
    coords = spark.createDataFrame([(37.7749, -122.4194), (37.7809, -122.4194), (0.0, 0.0)], "latitude double, longitude double")
    near = {(r.latitude, r.longitude): r.matched_geohash for r in geo.proximity_lookup(coords, cache, at).collect()}
    assert near[(37.7749, -122.4194)] == "9q8yyk" and near[(37.7809, -122.4194)] == "9q8yyk"
    assert near[(0.0, 0.0)] is None
    later = F.lit("2026-03-01T00:00:00Z").cast("timestamp")
    kept, counts = geo.expire_geocache(cache, later)
    assert kept.count() == 0 and tuple(counts.first()) == (1, 0)
    fwd = geo.forward_geocode(lookups).collect()
    assert [(r.address, r.latitude) for r in fwd] == [("1 main st", 37.7749)]


def test_geocode_points_prefers_cache_then_exact_response(spark):
    lookups = table(
        spark,
        "geo_lookups",
        [
            (1, "reverse", ts("2026-01-01T00:00:00Z"), 37.7749, -122.4194, None, "OK",
             [("1 Main St", "p1", (37.7749, -122.4194), [("US", "US", ["country"])])]),
            (2, "reverse", ts("2026-01-01T00:00:00Z"), 0.0, 0.0, None, "OK",
             [("Null Island", "p0", (0.0, 0.0), [])]),
            # Requested after as_of: neither cached nor fresh for this batch.
            (3, "reverse", ts("2026-02-01T00:00:00Z"), 10.0, 10.0, None, "OK",
             [("Later", "p3", (10.0, 10.0), [])]),
        ],
    )
    at = F.lit("2026-01-15T00:00:00Z").cast("timestamp")
    coords = spark.createDataFrame(
        [(37.7750, -122.4195), (0.0, 0.0), (10.0, 10.0), (-45.0, 100.0)], "latitude double, longitude double"
    )
    got = {(r.latitude, r.longitude): (r.source, r.place_id) for r in geo.geocode_points(coords, lookups, at).collect()}
    # (0, 0) sits in a cached cell too, so the cache serves it before the exact response.
    assert got == {
        (37.775, -122.4195): ("cache", "p1"),
        (0.0, 0.0): ("cache", "p0"),
        (10.0, 10.0): ("none", None),
        (-45.0, 100.0): ("none", None),
    }
    cache = geo.geocache_build(lookups, before=at)
    stats = geo.geocache_stats(cache, coords, at).first()
    assert (stats.total, stats.valid, stats.expired, stats.hits, stats.misses) == (2, 2, 0, 2, 2)
    # A month later the January entries have expired: (0, 0) falls back to its exact response, (10, 10) is
    # served by the February entry, and the refreshed cache holds one entry per cell.
    later = F.lit("2026-03-01T00:00:00Z").cast("timestamp")
    points = geo.geocode_points(coords, lookups, later)
    got = {(r.latitude, r.longitude): (r.source, r.place_id) for r in points.collect()}
    assert got[(0.0, 0.0)] == ("fresh", "p0") and got[(10.0, 10.0)] == ("cache", "p3")
    assert got[(37.775, -122.4195)] == ("none", None)
    refreshed = geo.refresh_geocache(geo.geocache_build(lookups, before=at), geo.fresh_entries(points, lookups, later))
    assert sorted(r.place_id for r in refreshed.collect()) == ["p0", "p1"]


def test_export_quarantine_reasons(spark):
    from builders import b64
    from tidewater.plans import exports

    uploads = table(
        spark,
        "csv_uploads",
        [
            (1, ts("2026-01-02T00:00:00Z"), "u", "health", True, "%%%"),
            (2, ts("2026-01-02T00:00:00Z"), "u", "health", False, "<html>error</html>"),
            (3, ts("2026-01-02T00:00:00Z"), "u", "workout", False, "Type,Start\nRun,not-a-time"),
            (4, ts("2026-01-02T00:00:00Z"), "u", "health", True, b64("Date,Step Count (steps)\n2026-01-01 00:00,5")),
            (5, ts("2026-01-02T00:00:00Z"), "u", "health", False, "Step Count (steps),Date\n5,2026-01-01 00:00"),
        ],
    )
    got = sorted((r.upload_id, r.reason) for r in exports.export_quarantine(uploads).collect())
    assert got == [(1, "bad_base64"), (2, "no_header"), (3, "no_rows")]
