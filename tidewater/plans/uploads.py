"""Landing of pushed uploads: which files to write, and where."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.plans.exports import route_csv_uploads
from tidewater.plans.location import parse_uploads
from tidewater.plans.screen import route_screen_uploads
from tidewater.sinks.landing import screen_body_with_processed_at, write_landing
from tidewater.sources.bodies import decode_body


def report_files(reports: DataFrame) -> DataFrame:
    """The file of every accepted screen-time report: ``upload_id, user_id, received_at, folder, name, content``."""
    return route_screen_uploads(reports, ["body"]).where("accepted").select(
        F.col("report_id").alias("upload_id"),
        F.lit(None).cast("string").alias("user_id"),
        F.col("processed_at").alias("received_at"),
        "folder",
        F.concat(F.col("report_id").cast("string"), F.lit(".json")).alias("name"),
        screen_body_with_processed_at(F.col("body"), F.col("processed_at")).alias("content"),
    )


def landing_files(csv_uploads: DataFrame, gps_uploads: DataFrame, reports: DataFrame) -> DataFrame:
    """The file of every accepted upload: ``source, upload_id, user_id, received_at, folder, name, content``.

    Folder and content come from one projection over each upload table, so no body crosses the network before it is
    written.
    """
    text = decode_body(F.col("body"), F.col("is_base64_encoded"))
    csv = route_csv_uploads(csv_uploads.withColumn("content", text), ["user_id", "received_at", "content"])
    csv = csv.where("accepted").withColumn("name", F.concat(F.col("upload_id").cast("string"), F.lit(".csv")))
    gps = parse_uploads(gps_uploads, ["body"]).where("accepted").select(
        "upload_id",
        F.lit(None).cast("string").alias("user_id"),
        "received_at",
        F.concat(F.substring_index("object_key", "/", 1), F.lit("/")).alias("folder"),
        F.substring_index("object_key", "/", -1).alias("name"),
        F.col("body").alias("content"),
    )
    sources = {"csv": csv, "gps": gps, "screen": report_files(reports)}
    files = [df.select(F.lit(source).alias("source"), *gps.columns) for source, df in sources.items()]
    return files[0].unionByName(files[1]).unionByName(files[2])


def land_uploads(csv_uploads: DataFrame, gps_uploads: DataFrame, reports: DataFrame, root: str, manifest: str) -> DataFrame:
    """Write every accepted upload as one text file and return the files in place.

    The saved manifest also lists, with a reason, uploads whose file was already there with other content.
    """
    write_landing(landing_files(csv_uploads, gps_uploads, reports), root).write.mode("errorifexists").parquet(manifest)
    return csv_uploads.sparkSession.read.parquet(manifest).where("reason is null").select("source", "upload_id", "folder")
