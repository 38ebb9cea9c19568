"""Type-2 change history.

Versions are ``[start_date_scd, end_date_scd)``; the open version ends on
9999-12-31 and the first version of a key starts on 1990-01-01.

``history_from_snapshots`` builds the whole history in one pass: per key and
day only the day's last value counts, and a version starts wherever that value
differs from the previous day's. This equals replaying the days one by one
with ``scd2_changes`` + ``scd2_apply``, without a driver loop over days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = "9999-12-31"
FIRST_START = "1990-01-01"


def history_from_snapshots(daily: DataFrame, key: str, day: str, tracked: Sequence[str]) -> DataFrame:
    """``daily`` has one row per key and day (the day's final value); returns all versions."""
    value = F.struct(*tracked)
    w = Window.partitionBy(key).orderBy(day)
    marked = daily.select(key, day, *tracked).withColumn("_prev", F.lag(value).over(w))
    starts = marked.where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(value))
    starts = starts.withColumn(
        "start_date_scd", F.when(F.col("_prev").isNull(), F.lit(FIRST_START).cast("date")).otherwise(F.col(day))
    )
    w2 = Window.partitionBy(key).orderBy(day)
    return starts.select(
        key,
        *tracked,
        "start_date_scd",
        F.coalesce(F.lead(day).over(w2), F.lit(OPEN_END).cast("date")).alias("end_date_scd"),
    )


def open_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("end_date_scd") == F.lit(OPEN_END).cast("date"))


def scd2_changes(incoming: DataFrame, existing: DataFrame, key: str, tracked: Sequence[str], as_of: str) -> DataFrame:
    """Change set for one day against the open versions of ``existing``.

    New key: one row from 1990-01-01 to 9999-12-31 (``new``). Changed key: the
    open version closed at ``as_of`` (``close``) and a new one opened at
    ``as_of`` (``open``). Unchanged keys and keys absent from ``incoming`` give
    nothing; closed versions are ignored. Values compare null-safely and in
    order.
    """
    day = F.lit(as_of).cast("date")
    current = open_versions(existing).select(
        key, F.struct(*tracked).alias("_old"), F.col("start_date_scd").alias("_old_start")
    )
    joined = incoming.select(key, F.struct(*tracked).alias("_new")).join(current, key, "left")
    open_end = F.lit(OPEN_END).cast("date")
    is_new = F.col("_old").isNull()
    changed = F.col("_old").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))

    def version(cond, value, start, end, change):
        return F.when(
            cond,
            F.struct(value.alias("_v"), start.alias("start_date_scd"), end.alias("end_date_scd"), F.lit(change).alias("change")),
        )

    rows = F.array(
        version(is_new, F.col("_new"), F.lit(FIRST_START).cast("date"), open_end, "new"),
        version(changed, F.col("_old"), F.col("_old_start"), day, "close"),
        version(changed, F.col("_new"), day, open_end, "open"),
    )
    exploded = joined.select(key, F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("_c"))
    return exploded.select(
        key, *[F.col(f"_c._v.{t}").alias(t) for t in tracked], "_c.start_date_scd", "_c.end_date_scd", "_c.change"
    )


def scd2_apply(existing: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert a change set on ``(key, start_date_scd)``: the full history after the day."""
    keys = [key, "start_date_scd"]
    cols = existing.columns
    incoming = changes.select(*cols)
    return existing.join(incoming.select(*keys), keys, "left_anti").unionByName(incoming).select(*cols)


def overlap_counts(history: DataFrame, key: str) -> DataFrame:
    """Per key: ``versions``, ``open_versions`` and ``overlaps`` (pairs of intersecting versions).

    Overlapping pairs are counted with a sweep over start and end events per
    key: each start adds the number of versions still open at that instant.
    No pairs are materialised.
    """
    base = history.select(key, "start_date_scd", "end_date_scd")
    counts = base.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("end_date_scd") == F.lit(OPEN_END).cast("date")).alias("open_versions"),
    )
    real = base.where(F.col("end_date_scd") > F.col("start_date_scd"))
    events = real.select(key, F.col("start_date_scd").alias("t"), F.lit(1).alias("ord"), F.lit(1).alias("delta")).unionByName(
        real.select(key, F.col("end_date_scd").alias("t"), F.lit(0).alias("ord"), F.lit(-1).alias("delta"))
    )
    w = Window.partitionBy(key).orderBy("t", "ord").rowsBetween(Window.unboundedPreceding, -1)
    active = events.withColumn("_active", F.coalesce(F.sum("delta").over(w), F.lit(0)))
    pairs = active.where(F.col("ord") == 1).groupBy(key).agg(F.sum("_active").alias("overlaps"))
    out = counts.join(pairs, key, "left").select(
        key,
        F.col("versions").cast("long"),
        F.col("open_versions").cast("long"),
        F.coalesce(F.col("overlaps"), F.lit(0)).cast("long").alias("overlaps"),
    )
    return out.withColumn("ok", (F.col("open_versions") == 1) & (F.col("overlaps") == 0))
