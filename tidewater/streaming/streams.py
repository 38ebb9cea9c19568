"""Streams that keep activity tables current as landing files arrive.

Every stream reads a landing table as a file stream, runs the same pipeline
as the batch job on each micro-batch and merges the result into the table
with ``foreachBatch``. Progress lives in the checkpoint, so a restarted
stream resumes where it stopped; every merge policy is idempotent, so a
replayed batch changes nothing. Merge policies compare stored and incoming
rows by the same order the batch job uses, so late and repeated files do not
change the final table. Where a whole fetch or report replaces an older one, the
newest version of each is recorded beside the table, as it may have no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.keys import surrogate_key
from tidewater.operators.dedupe import first_per_key, last_per_key
from tidewater.plans import code, exports, gaming, location, music, screen
from tidewater.sinks.tables import (
    MergePolicy,
    earliest_wins,
    latest_wins,
    path_exists,
    read_table,
    replace_newer_groups,
    upsert,
)


def run_stream(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start ``stream`` with ``foreachBatch``; with ``available_now`` process what has landed and stop."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def merge_batches(
    stream: DataFrame,
    pipeline: Callable[[DataFrame], DataFrame],
    table: str,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    policy: MergePolicy,
    checkpoint: str,
) -> None:
    """Run ``pipeline`` on each micro-batch and upsert it into ``table`` with ``policy``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(pipeline(batch), table, keys, partition_cols, policy, count=False)

    run_stream(stream, on_batch, checkpoint)


def table_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    if path_exists(spark, path):
        return read_table(spark, path, like=like)
    return spark.createDataFrame([], like.schema)


# ----------------------------------------------------------------- pipelines


def play_history_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Every play from the first poll that holds it, upserted by play day.

    Plays that break the contract are quarantined in place: they stay in the table with a ``reason``, so that a later
    poll of the same play does not stand in for the first. ``stored_plays`` takes the two apart.
    """
    keys = ["account_id", "play_history_id"]
    merge_batches(
        stream, music.marked_plays, table, keys, ["played_date"], earliest_wins(keys, music.PLAY_ORDER), checkpoint
    )


def stored_plays(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid plays of a table that ``play_history_stream`` keeps, and its quarantine with reasons."""
    valid = F.col("reason").isNull()
    return table.where(valid).select(*music.PLAY_COLUMNS), table.where(~valid).select(*music.PLAY_COLUMNS, "reason")


def code_activity_stream(stream: DataFrame, commits: DataFrame, table: str, checkpoint: str) -> None:
    """Per primary key the row with the latest ``created_at`` survives, even if it arrived first."""
    merge_batches(
        stream,
        lambda b: code.code_activity(b, commits),
        table,
        ["primary_key"],
        ["date"],
        latest_wins(["primary_key"], ["created_at"]),
        checkpoint,
    )


LOCATION_ORDER = ["received_at", "upload_id", "position"]


def fixes_with_order(batch: DataFrame) -> DataFrame:
    valid = location.feature_candidates(batch).where(F.col("reason").isNull())
    cols = location.FIX_COLUMNS + LOCATION_ORDER
    return first_per_key(valid.select(*cols), ["device_id", "timestamp"], LOCATION_ORDER)


def location_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    """The first candidate per device and fix time by arrival survives late and repeated uploads."""
    merge_batches(
        stream,
        fixes_with_order,
        table,
        ["device_id", "timestamp"],
        ["date"],
        earliest_wins(["device_id", "timestamp"], LOCATION_ORDER),
        checkpoint,
    )


def _first_rows(rows: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    return first_per_key(rows.select(*columns, *exports.ORDER), keys, exports.ORDER)


def health_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    """The first row received per user and reading stays, even if its upload lands late."""
    keys = ["user_id", "health_activity_id"]
    merge_batches(
        stream,
        lambda b: _first_rows(exports.health_rows(b), exports.HEALTH_COLUMNS, keys),
        table,
        keys,
        ["activity_date"],
        earliest_wins(keys, exports.ORDER),
        checkpoint,
    )


def workout_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    keys = ["user_id", "workout_activity_id"]
    merge_batches(
        stream,
        lambda b: _first_rows(exports.workout_rows(b), exports.WORKOUT_COLUMNS, keys),
        table,
        keys,
        ["activity_date"],
        earliest_wins(keys, exports.ORDER),
        checkpoint,
    )


def replace_batches(
    stream: DataFrame,
    versions: Callable[[DataFrame], DataFrame],
    pipeline: Callable[[DataFrame], DataFrame],
    table: str,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    group: Sequence[str],
    order: Sequence[str],
    checkpoint: str,
) -> None:
    """Per micro-batch, let the newest version of each group replace the group's stored rows, even by none."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        replace_newer_groups(pipeline(batch), versions(batch), table, f"{table}_newest", keys, partition_cols, group, order)

    run_stream(stream, on_batch, checkpoint)


def game_history_stream(stream: DataFrame, titles: DataFrame, table: str, checkpoint: str) -> None:
    """A later fetch of the same account and day replaces all of that day's title rows."""
    replace_batches(
        stream,
        lambda b: gaming.daily_fetches(b).where("account_id is not null"),
        lambda b: gaming.game_history(b, titles),
        table,
        ["processed_date", "account_id", "title_id"],
        ["processed_date"],
        ["processed_date", "account_id"],
        ["fetched_at", "fetch_id"],
        checkpoint,
    )


PHONE_ORDER = ["updated_at", "_neg_received", "_neg_report"]


def phones_with_order(batch: DataFrame) -> DataFrame:
    parsed = screen.parse_reports(batch).where((F.col("kind") == "phone") & F.col("reason").isNull())
    rows = parsed.select(
        surrogate_key("device_id", "usage_date").alias("id"),
        "device_id",
        "usage_date",
        F.col("usage_seconds").alias("total_usage_seconds"),
        "updated_at",
        "device_name",
        F.lit("iphone").alias("device_type"),
        (-F.unix_micros("received_at")).alias("_neg_received"),
        (-F.col("report_id")).alias("_neg_report"),
    )
    return last_per_key(rows, ["id"], PHONE_ORDER)


def phone_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    """An older report arriving later never overwrites a newer stored one."""
    merge_batches(
        stream, phones_with_order, table, ["id"], ["usage_date"], latest_wins(["id"], PHONE_ORDER), checkpoint
    )


def desktop_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    """The newest whole report per desktop and day replaces the apps of older ones."""
    replace_batches(
        stream,
        screen.chosen_desktop_reports,
        screen.desktop_screen_time,
        table,
        ["id"],
        ["usage_date"],
        ["device_id", "usage_date"],
        screen.REPORT_ORDER,
        checkpoint,
    )


def play_dedupe_stream(stream: DataFrame, sink: str, checkpoint: str, delay: str = "1 day") -> None:
    """Emit each play once from overlapping polls, keeping dedup state for ``delay`` of event time.

    A play that lands later than that is no longer in the state and would be dropped. ``late_plays`` brings those back.
    """
    once = _timed_plays(stream).withWatermark("played_at", delay).dropDuplicatesWithinWatermark(DEDUPE_KEY)
    query = (
        once.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


DEDUPE_KEY = ["account_id", "played_at_text", "song_id"]


def _timed_plays(polls: DataFrame) -> DataFrame:
    played_at = F.col("played_at_text").try_cast("timestamp").alias("played_at")
    plays = music.flatten_polls(polls).select(*DEDUPE_KEY, "song_name", played_at)
    return plays.where(F.col("played_at").isNotNull())


def late_plays(polls: DataFrame, emitted: DataFrame) -> DataFrame:
    """Plays of the landed polls that the stream never emitted, each once: the batch run that completes its output."""
    missed = _timed_plays(polls).dropDuplicates(DEDUPE_KEY)
    return missed.join(emitted.select(*DEDUPE_KEY), DEDUPE_KEY, "left_anti").select(*emitted.columns)
