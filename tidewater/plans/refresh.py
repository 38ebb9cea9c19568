"""Whole-table refresh, incremental refresh, schema checks, compaction and landing profiles."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.quality import assert_contract, repeated_rows, schema_report
from tidewater.plans.tables import tables
from tidewater.sinks.tables import compact_table, read_table, replace_table, unused_files
from tidewater.sources.landing import SCHEMAS, read_landing

log = logging.getLogger(__name__)

REFRESH_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def run_concurrently(tasks, max_workers: int = 4) -> list:
    """Run independent table jobs as concurrent Spark jobs; results keep the order of ``tasks``."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        return list(pool.map(lambda task: task(), tasks))


def full_refresh(
    spark: SparkSession, landing_dir: str, table_root: str, max_workers: int = 10, only: Collection[str] | None = None
) -> DataFrame:
    """Rebuild every activity table, or those named in ``only``, from all landing data and replace it through staging.

    Each table is checked against its contract before writing. Tables are
    independent, so up to ``max_workers`` of them run as concurrent Spark
    jobs. A failing table is reported with a null row count and does not stop
    the others.
    """

    def refresh_one(spec):
        path = f"{table_root}/{spec.name}"
        try:
            df = assert_contract(spec.build(spark, landing_dir), spec.contract, spec.name)
            replace_table(df, path, spec.partition_cols)
            return spec.name, read_table(spark, path, like=df).count()
        except Exception:
            log.exception("refresh of %s failed; continuing with the other tables", spec.name)
            return spec.name, None

    results = run_concurrently([lambda spec=spec: refresh_one(spec) for spec in tables() if only is None or spec.name in only], max_workers)
    return spark.createDataFrame(results, REFRESH_SCHEMA)


def silver_schema_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per table and column: declared against actual type, nulls in required columns, extras."""
    reports = [schema_report(spec.build(spark, landing_dir), spec.contract, spec.name) for spec in tables()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def compact_tables(spark: SparkSession, table_root: str) -> DataFrame:
    """Compact every activity table under ``table_root``; files and rows before and after are reported.

    A failing table is reported with its error and null counts and does not stop the others.
    """
    counts = ["files_before", "files_after", "rows_before", "rows_after"]
    rows = []
    for spec in tables():
        try:
            stats = compact_table(spark, f"{table_root}/{spec.name}", spec.partition_cols, spec.contract.schema)
            rows.append((spec.name, *(stats[c] for c in counts), None))
        except Exception as error:
            log.exception("compaction of %s failed; continuing with the other tables", spec.name)
            rows.append((spec.name, *(None for _ in counts), f"{type(error).__name__}: {error}"))
    schema = f"table_name string, {', '.join(f'{c} bigint' for c in counts)}, error string"
    return spark.createDataFrame(rows, schema)


def table_maintenance(spark: SparkSession, table_root: str, retention_hours: int = 168) -> DataFrame:
    """Weekly upkeep of every activity table: ``table_name, status, row_count``.

    Merges small files, then lists the files past retention that no table uses any more in ``unused_files`` under
    ``table_root``, for the storage's own clean-up. A missing or damaged table gives ``error`` and a null count, keeps its
    files and does not stop the others.
    """
    oldest = int((time.time() - 3600 * retention_hours) * 1000)

    def maintain(spec):
        path = f"{table_root}/{spec.name}"
        try:
            rows = compact_table(spark, path, spec.partition_cols, spec.contract.schema)["rows_after"]
            return (spec.name, "success", rows), unused_files(spark, path, oldest)
        except Exception:
            log.exception("upkeep of %s failed; continuing with the other tables", spec.name)
            return (spec.name, "error", None), []

    results = run_concurrently([lambda spec=spec: maintain(spec) for spec in tables()])
    unused = [(report[0], *file) for report, files in results for file in files]
    replace_table(spark.createDataFrame(unused, "table_name string, path string, bytes bigint, modified_ms bigint"), f"{table_root}/unused_files")
    return spark.createDataFrame([report for report, _ in results], "table_name string, status string, row_count bigint")


# Arrival-time column of each landing table for profiling (commit lookups have none).
def profile_time():
    return {
        "listen_polls": F.col("polled_at"),
        "artist_fetches": F.col("fetched_at"),
        "game_titles": F.col("fetched_at"),
        "psn_fetches": F.col("fetched_at"),
        "repo_events": F.col("fetched_at"),
        "commit_details": F.lit(None).cast("timestamp"),
        "repo_snapshots": F.col("fetched_at"),
        "csv_uploads": F.col("received_at"),
        "gps_uploads": F.col("received_at"),
        "geo_lookups": F.col("requested_at"),
        "screen_reports": F.col("received_at"),
    }


def landing_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landing table: rows, top-level columns, arrival time range and exact repeats."""
    from tidewater.functions.time import apple_seconds_to_instant

    parts = []
    for name in SCHEMAS:
        df = read_landing(spark, landing_dir, name)
        ts = profile_time().get(name, apple_seconds_to_instant(F.col("start_date")))
        stats = df.agg(F.count(F.lit(1)).alias("row_count"), F.min(ts).alias("earliest"), F.max(ts).alias("latest"))
        repeats = repeated_rows(df)
        parts.append(
            stats.crossJoin(repeats).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("long"),
                F.lit(len(df.columns)).cast("long").alias("column_count"),
                "earliest",
                "latest",
                "repeated_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _landing_profile_sql() -> str:
    times = {
        "listen_polls": "polled_at AT TIME ZONE 'UTC'",
        "artist_fetches": "fetched_at AT TIME ZONE 'UTC'",
        "game_titles": "fetched_at AT TIME ZONE 'UTC'",
        "psn_fetches": "fetched_at AT TIME ZONE 'UTC'",
        "repo_events": "fetched_at AT TIME ZONE 'UTC'",
        "commit_details": "NULL::TIMESTAMP",
        "repo_snapshots": "fetched_at AT TIME ZONE 'UTC'",
        "csv_uploads": "received_at AT TIME ZONE 'UTC'",
        "gps_uploads": "received_at AT TIME ZONE 'UTC'",
        "geo_lookups": "requested_at AT TIME ZONE 'UTC'",
        "screen_reports": "received_at AT TIME ZONE 'UTC'",
        "app_intervals": "make_timestamp(CAST(trunc((start_date + 978307200) * 1000000) AS BIGINT))",
    }
    parts = []
    for name, ts in times.items():
        parts.append(
            f"SELECT '{name}' AS table_name, count(*) AS row_count, "
            f"(SELECT count(*) FROM (DESCRIBE {name})) AS column_count, min({ts}) AS earliest, max({ts}) AS latest, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB dialect, tables as views) for landing_profile.
LANDING_PROFILE_SQL = _landing_profile_sql()
