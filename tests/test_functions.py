import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions import geohash as gh
from tidewater.functions.keys import surrogate_key
from tidewater.functions.text import branch_name, categorize_by_keywords, csv_cells, last_dotted_part, normalize_header
from tidewater.functions.time import report_time, utc_date


def test_surrogate_key_matches_known_value(spark):
    row = spark.createDataFrame([("2024-05-20T12:00:00Z", "test_song_id")], "a string, b string").select(
        surrogate_key("a", "b").alias("k")
    ).first()
    assert row.k == "66e54dad71cafbf495827f0e83106529"


def test_surrogate_key_prints_missing_part_as_none(spark):
    row = spark.createDataFrame([("d", None)], "a string, b string").select(
        surrogate_key("a", "b").alias("k"), F.md5(F.lit("d_None")).alias("expected")
    ).first()
    assert row.k == row.expected


def test_geohash_known_cells(spark):
    df = spark.createDataFrame([(37.7749, -122.4194), (57.64911, 10.40744), (None, 1.0)], "lat double, lng double")
    rows = df.select(gh.geohash("lat", "lng", 6).alias("g6"), gh.geohash("lat", "lng", 7).alias("g7")).collect()
    assert rows[0].g6 == "9q8yyk"
    assert rows[1].g7 == "u4pruyd"
    assert rows[2].g6 is None


def test_geohash_caps_the_last_cell(spark):
    row = spark.createDataFrame([(90.0, 180.0)], "lat double, lng double").select(
        gh.geohash("lat", "lng", 6).alias("g")
    ).first()
    assert row.g == "zzzzzz"


def test_neighbours_order_wrap_and_poles(spark):
    # A cell at the top row: the three northern neighbours do not exist.
    df = spark.createDataFrame([(89.999, -179.999)], "lat double, lng double")
    x, y = gh.cell_x("lng", 6), gh.cell_y("lat", 6)
    cells = df.select(F.explode(gh.neighbour_cells(x, y, 6)).alias("n")).select("n.rank", "n.nx", "n.ny").collect()
    ranks = [r.rank for r in cells]
    assert ranks == [0, 2, 3, 4, 7, 8]
    left = [r for r in cells if r.rank == 4][0]
    assert left.nx == (1 << gh.lng_bits(6)) - 1


def test_report_time_formats(spark):
    df = spark.createDataFrame(
        [
            ("Feb 16, 2026 at 6:57 PM",),
            ("Feb 19, 2025 at 9:26 AM",),
            ("2025-02-18T15:01:16-08:00",),
            ("2025-02-18T15:01:16.5Z",),
            ("2026",),
            ("garbage",),
        ],
        "t string",
    )
    got = [r.ts for r in df.select(report_time("t").alias("ts")).collect()]
    utc = dt.timezone.utc
    assert got[0] == dt.datetime(2026, 2, 16, 18, 57)
    assert got[1] == dt.datetime(2025, 2, 19, 9, 26)
    assert got[2] == dt.datetime(2025, 2, 18, 15, 1, 16)
    assert got[3] == dt.datetime(2025, 2, 18, 15, 1, 16, 500000)
    assert got[4] is None and got[5] is None
    assert utc is not None


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.createDataFrame([("2025-02-18T23:30:00Z",)], "t string").select(
            utc_date(F.col("t").cast("timestamp")).alias("d")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.date(2025, 2, 18)


def test_branch_rules(spark):
    df = spark.createDataFrame(
        [
            ("refs/heads/feat/tide-table", None),
            ("refs/heads/fix/late-ferry", None),
            ("chore/sweep-deck", None),
            ("", "prefix/x"),
            (None, "main"),
            ("refs/heads/refs/heads/Feature/x", None),
            (None, None),
        ],
        "ref string, pr string",
    )
    out = df.select(branch_name(F.col("ref"), F.col("pr")).alias("b")).select(
        "b", categorize_by_keywords(F.col("b")).alias("t")
    ).collect()
    assert [(r.b, r.t) for r in out] == [
        ("feat/tide-table", "feature"),
        ("fix/late-ferry", "fix"),
        ("chore/sweep-deck", "chore"),
        ("prefix/x", "fix"),
        ("main", "other"),
        ("Feature/x", "feature"),
        (None, "other"),
    ]


def test_header_normalisation(spark):
    df = spark.createDataFrame(
        [("Running Speed (mi/hr)",), ("Heart Rate [Min] (bpm)",), ("Body Temperature (ºF)",), ("Avg Speed(km/hr)",)],
        "h string",
    )
    got = [r.n for r in df.select(normalize_header(F.col("h")).alias("n")).collect()]
    assert got == ["running_speed_mi_hr", "heart_rate_min_bpm", "body_temperature_f", "avg_speed_km_hr"]


def test_app_name_is_last_dotted_part(spark):
    row = spark.createDataFrame([("com.apple.Safari",)], "b string").select(last_dotted_part(F.col("b")).alias("a")).first()
    assert row.a == "Safari"


def test_quoted_csv_cells(spark):
    lines = ['a,b,', '"Run, slow",3', '"say ""hi""",,"x"', ',"",1', '"open,2']
    rows = spark.createDataFrame([(line,) for line in lines], "line string").select(csv_cells(F.col("line"))).collect()
    assert [row[0] for row in rows] == [["a", "b", ""], ["Run, slow", "3"], ['say "hi"', "", "x"], ["", "", "1"], ['"open', "2"]]
