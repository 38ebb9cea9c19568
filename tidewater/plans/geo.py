"""Geocoding: cache of landed reverse lookups by geohash cell, proximity and exact lookups.

The cache holds one entry per precision-6 cell, built from successful reverse
lookups and valid for 30 days. A point is served by the first valid entry in
its nine-cell neighbourhood (centre, top, bottom, right, left, then the
diagonals) — the first hit, not the nearest. Neighbourhoods are expanded once
per distinct cell and matched with an equi-join on the cell text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import geohash as gh
from tidewater.operators.dedupe import last_per_key

CACHE_PRECISION = 6
CACHE_TTL = "INTERVAL 30 DAYS"

# Address component types pivoted into columns: (component type, column name).
ADDRESS_TYPES = [
    ("country", "country"),
    ("administrative_area_level_1", "state"),
    ("administrative_area_level_2", "county"),
    ("locality", "city"),
    ("postal_code", "postal_code"),
]


def last_component(components: Column, type_: str) -> Column:
    """The last address component whose types contain ``type_`` (a repeated type overwrites)."""
    return F.try_element_at(F.filter(components, lambda c: F.array_contains(c["types"], type_)), F.lit(-1))


def pivot_address(result: Column, with_short: bool = True) -> list[Column]:
    comps = result["address_components"]
    cols = [result["formatted_address"].alias("formatted_address"), result["place_id"].alias("place_id")]
    for type_, name in ADDRESS_TYPES:
        comp = last_component(comps, type_)
        cols.append(comp["long_name"].alias(name))
        if with_short:
            cols.append(comp["short_name"].alias(f"{name}_short"))
    return cols


def reverse_ok(lookups: DataFrame, before: Column | None = None, with_coordinates: bool = True) -> DataFrame:
    """Successful reverse lookups with at least one result (and, by default, coordinates)."""
    ok = lookups.where((F.col("kind") == "reverse") & (F.col("status") == "OK") & (F.size("results") >= 1))
    if with_coordinates:
        ok = ok.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return ok.where(F.col("requested_at") < before) if before is not None else ok


def address_components(lookups: DataFrame) -> DataFrame:
    """Each successful reverse lookup's first result pivoted into address columns."""
    ok = reverse_ok(lookups, with_coordinates=False)
    return ok.select("lookup_id", *pivot_address(F.get(F.col("results"), 0)))


def exact_addresses(lookups: DataFrame, before: Column | None = None) -> DataFrame:
    """Per exact coordinate, the first result of its latest successful reverse lookup."""
    latest = last_per_key(
        reverse_ok(lookups, before).select("latitude", "longitude", "requested_at", "lookup_id", F.get("results", F.lit(0)).alias("result")),
        ["latitude", "longitude"],
        ["requested_at", "lookup_id"],
    )
    return latest.select("latitude", "longitude", "requested_at", "lookup_id", *pivot_address(F.col("result"), False))


def geocache_build(lookups: DataFrame, before: Column | None = None) -> DataFrame:
    """One cache entry per precision-6 cell: the cell's latest successful reverse lookup."""
    ok = reverse_ok(lookups, before).withColumn(
        "geohash", gh.geohash("latitude", "longitude", CACHE_PRECISION)
    )
    first = F.get("results", F.lit(0))
    ok = ok.withColumn("place", F.struct(first["formatted_address"].alias("formatted_address"), first["place_id"].alias("place_id")))
    latest = last_per_key(
        ok.select("geohash", "latitude", "longitude", "requested_at", "lookup_id", "place.*"),
        ["geohash"],
        ["requested_at", "lookup_id"],
    )
    return latest.select(
        "geohash",
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lng"),
        "formatted_address",
        "place_id",
        F.col("requested_at").alias("cached_at"),
        (F.col("requested_at") + F.expr(CACHE_TTL)).alias("expires_at"),
    )


def expire_geocache(cache: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """``(kept entries, counts)``: entries with ``expires_at <= as_of`` are removed and counted."""
    kept = cache.where(F.col("expires_at") > as_of)
    counts = cache.agg(
        F.count_if(F.col("expires_at") <= as_of).cast("long").alias("removed"),
        F.count_if(F.col("expires_at") > as_of).cast("long").alias("remaining"),
    )
    return kept, counts


def cells_of(coords: DataFrame, precision: int = CACHE_PRECISION) -> DataFrame:
    """Add the cell indices and geohash of each coordinate."""
    return (
        coords.withColumn("_x", gh.cell_x("longitude", precision))
        .withColumn("_y", gh.cell_y("latitude", precision))
        .withColumn("geohash6", gh.encode_cells(F.col("_x"), F.col("_y"), precision))
    )


def neighbourhoods(cells: DataFrame, precision: int = CACHE_PRECISION) -> DataFrame:
    """Per distinct cell: ``geohash, rank, neighbour`` for the ranks that exist."""
    distinct = cells.select(F.col("geohash6").alias("geohash"), "_x", "_y").dropDuplicates(["geohash"])
    exploded = distinct.select("geohash", F.explode(gh.neighbour_cells(F.col("_x"), F.col("_y"), precision)).alias("n"))
    return exploded.select(
        "geohash",
        F.col("n.rank").cast("int").alias("rank"),
        gh.encode_cells(F.col("n.nx"), F.col("n.ny"), precision).alias("neighbour"),
    )


def proximity_lookup(coords: DataFrame, cache: DataFrame, as_of: Column) -> DataFrame:
    """For each coordinate, the lowest-ranked neighbour cell holding a valid cache entry."""
    cells = cells_of(coords.select("latitude", "longitude").distinct())
    valid = cache.where(F.col("expires_at") > as_of).select(
        F.col("geohash").alias("neighbour"), "formatted_address", "place_id"
    )
    hits = neighbourhoods(cells).join(valid, "neighbour")
    first = hits.groupBy("geohash").agg(
        F.min_by(F.struct("neighbour", "formatted_address", "place_id"), F.col("rank")).alias("_hit")
    )
    return cells.join(first, cells["geohash6"] == first["geohash"], "left").select(
        "latitude",
        "longitude",
        F.col("_hit.neighbour").alias("matched_geohash"),
        F.col("_hit.formatted_address").alias("formatted_address"),
        F.col("_hit.place_id").alias("place_id"),
    )


def geocode_points(coords: DataFrame, lookups: DataFrame, as_of: Column) -> DataFrame:
    """Address per coordinate: cache neighbourhood first, then an exact landed response, else none.

    The cache is taken as it was before ``as_of``; points of one batch never serve each other.
    """
    cache = geocache_build(lookups, before=as_of)
    near = proximity_lookup(coords, cache, as_of)
    exact = exact_addresses(lookups, before=as_of).select(
        "latitude",
        "longitude",
        F.col("formatted_address").alias("_fresh_address"),
        F.col("place_id").alias("_fresh_place"),
        F.lit(True).alias("_fresh"),
    )
    joined = near.join(exact, ["latitude", "longitude"], "left")
    cached = F.col("matched_geohash").isNotNull()
    source = F.when(cached, F.lit("cache")).when(F.col("_fresh").isNotNull(), F.lit("fresh")).otherwise(F.lit("none"))
    return joined.select(
        "latitude",
        "longitude",
        source.alias("source"),
        F.when(cached, F.col("formatted_address")).otherwise(F.col("_fresh_address")).alias("formatted_address"),
        F.when(cached, F.col("place_id")).otherwise(F.col("_fresh_place")).alias("place_id"),
    )


def geocache_stats(cache: DataFrame, coords: DataFrame, as_of: Column) -> DataFrame:
    """Cache health at ``as_of`` and hits/misses for a batch of distinct coordinates."""
    entries = cache.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(F.col("expires_at") > as_of).cast("long").alias("valid"),
        F.count_if(~(F.col("expires_at") > as_of)).cast("long").alias("expired"),
    )
    near = proximity_lookup(coords, cache, as_of)
    batch = near.agg(
        F.count_if(F.col("matched_geohash").isNotNull()).cast("long").alias("hits"),
        F.count_if(F.col("matched_geohash").isNull()).cast("long").alias("misses"),
    )
    return entries.crossJoin(batch)


def geohash_cells(coords: DataFrame) -> DataFrame:
    """Precision-6 and -7 geohash of each coordinate (``coords`` carries ``points``)."""
    return coords.select(
        "latitude",
        "longitude",
        gh.geohash("latitude", "longitude", 6).alias("geohash6"),
        gh.geohash("latitude", "longitude", 7).alias("geohash7"),
        F.col("points").cast("long"),
    )


def forward_geocode(lookups: DataFrame) -> DataFrame:
    """Coordinates per requested address text from its latest forward lookup; null unless OK with a result."""
    fwd = lookups.where((F.col("kind") == "forward") & F.col("address").isNotNull())
    latest = last_per_key(
        fwd.select("address", "requested_at", "lookup_id", "status", "results"), ["address"], ["requested_at", "lookup_id"]
    )
    ok = (F.col("status") == "OK") & (F.size("results") >= 1)
    first = F.get(F.col("results"), 0)["location"]
    return latest.select(
        "address",
        F.when(ok, first["lat"]).alias("latitude"),
        F.when(ok, first["lng"]).alias("longitude"),
    )


# Reference SQL (DuckDB dialect, tables as views) for forward_geocode.
FORWARD_GEOCODE_SQL = """
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY address ORDER BY requested_at DESC, lookup_id DESC) AS rn
  FROM geo_lookups WHERE kind = 'forward' AND address IS NOT NULL)
SELECT address,
       CASE WHEN status = 'OK' AND len(results) >= 1 THEN results[1].location.lat END AS latitude,
       CASE WHEN status = 'OK' AND len(results) >= 1 THEN results[1].location.lng END AS longitude
FROM f WHERE rn = 1
"""


def fresh_entries(points: DataFrame, lookups: DataFrame, as_of: Column) -> DataFrame:
    """Cache entries from the exact responses that served a batch's cache misses, cached at ``as_of``."""
    served = points.where(F.col("source") == "fresh").select("latitude", "longitude")
    used = reverse_ok(lookups, before=as_of).join(served, ["latitude", "longitude"], "left_semi")
    return geocache_build(used).withColumns({"cached_at": as_of, "expires_at": as_of + F.expr(CACHE_TTL)})


def refresh_geocache(cache: DataFrame, entries: DataFrame) -> DataFrame:
    """Merge new entries into the cache: one entry per cell, the most recently cached wins."""
    both = cache.select(*entries.columns).unionByName(entries)
    return last_per_key(both, ["geohash"], ["cached_at", "place_id"])


# Reference SQL (DuckDB dialect, tables as views) for address_components.
ADDRESS_COMPONENTS_SQL = """
WITH ok AS (
  SELECT lookup_id, results[1] AS r FROM geo_lookups
  WHERE kind = 'reverse' AND status = 'OK' AND len(results) >= 1)
SELECT lookup_id, r.formatted_address, r.place_id,
  list_filter(r.address_components, lambda c: list_contains(c.types, 'country'))[-1].long_name AS country,
  list_filter(r.address_components, lambda c: list_contains(c.types, 'country'))[-1].short_name AS country_short,
  list_filter(r.address_components, lambda c: list_contains(c.types, 'administrative_area_level_1'))[-1].long_name AS state,
  list_filter(r.address_components, lambda c: list_contains(c.types, 'administrative_area_level_1'))[-1].short_name AS state_short,
  list_filter(r.address_components, lambda c: list_contains(c.types, 'administrative_area_level_2'))[-1].long_name AS county,
  list_filter(r.address_components, lambda c: list_contains(c.types, 'administrative_area_level_2'))[-1].short_name AS county_short,
  list_filter(r.address_components, lambda c: list_contains(c.types, 'locality'))[-1].long_name AS city,
  list_filter(r.address_components, lambda c: list_contains(c.types, 'locality'))[-1].short_name AS city_short,
  list_filter(r.address_components, lambda c: list_contains(c.types, 'postal_code'))[-1].long_name AS postal_code,
  list_filter(r.address_components, lambda c: list_contains(c.types, 'postal_code'))[-1].short_name AS postal_code_short
FROM ok
"""


# Reference SQL (DuckDB dialect, tables as views) for geocache_build.
GEOCACHE_BUILD_SQL = f"""
WITH ok AS (
  SELECT *, {gh.geohash_sql("latitude", "longitude", CACHE_PRECISION)} AS geohash FROM geo_lookups
  WHERE kind = 'reverse' AND status = 'OK' AND latitude IS NOT NULL AND longitude IS NOT NULL AND len(results) >= 1),
l AS (SELECT *, row_number() OVER (PARTITION BY geohash ORDER BY requested_at DESC, lookup_id DESC) AS rn FROM ok)
SELECT geohash, latitude AS lat, longitude AS lng, results[1].formatted_address AS formatted_address,
       results[1].place_id AS place_id, requested_at AT TIME ZONE 'UTC' AS cached_at,
       (requested_at + INTERVAL 30 DAYS) AT TIME ZONE 'UTC' AS expires_at
FROM l WHERE rn = 1
"""

