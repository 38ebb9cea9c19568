"""Activity tables stored as partitioned Parquet.

* ``replace_table`` writes a complete new version to a staging folder and
  renames it to ``<table>.v<number>``. The highest number is the table, so that
  one rename switches all readers: whenever they come, and wherever a run
  stops, they find a whole table. Earlier versions stay for readers that still
  use them; retention is left to the operator. ``read_table`` and
  ``table_folder`` find the version; a plain folder is a table's first one.
* ``upsert`` merges a batch into a table keyed so that the key determines the
  partition: only the partitions the batch touches are read, merged and
  overwritten (dynamic partition overwrite, which puts the new files in place
  once all are written); every other partition keeps its files.

Merge policies decide which row survives per key: the incoming one, the
stored one, the earlier or the later by an order, or a whole group at once.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.dedupe import first_per_key, last_per_key


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _beside(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Folders made for a table: what follows the table's name, and the whole path."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath.getParent()):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jpath.getParent())]
    own = f"{jpath.getName()}."
    return [(name.removeprefix(own), f"{path.rstrip('/')}.{name.removeprefix(own)}") for name in names if name.startswith(own)]


def _newest(spark: SparkSession, path: str) -> int:
    """Number of a table's newest version, 0 if it has none or is a plain folder."""
    return max((int(end[1:]) for end, _ in _beside(spark, path) if re.fullmatch(r"v\d+", end)), default=0)


def table_folder(spark: SparkSession, path: str) -> str:
    """Folder with the newest version of the table at ``path``."""
    newest = _newest(spark, path)
    return f"{path.rstrip('/')}.v{newest}" if newest else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``."""
    fs, jpath = _fs(spark, table_folder(spark, path))
    return bool(fs.exists(jpath))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def _publish(spark: SparkSession, staging: str, path: str) -> None:
    """Make a complete staged version the table."""
    _rename(spark, staging, f"{path.rstrip('/')}.v{_newest(spark, path) + 1}")


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def data_files(spark: SparkSession, path: str) -> int:
    """Number of Parquet data files under a table folder."""
    fs, jpath = _fs(spark, table_folder(spark, path))
    it = fs.listFiles(jpath, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.endswith(".parquet"):
            n += 1
    return n


def read_table(spark: SparkSession, path: str, like: DataFrame | None = None, schema=None) -> DataFrame:
    """Read a table's newest version; partition columns take the declared types, not inferred ones."""
    schema = schema if schema is not None else (like.schema if like is not None else None)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_folder(spark, path))
    return df.select(*[f.name for f in schema.fields]) if schema is not None else df


def _write(df: DataFrame, path: str, partition_cols: Sequence[str], mode: str, max_records: int | None = None) -> None:
    """Write Parquet; partitioned writes are rebalanced by partition value first.

    The ``rebalance`` hint lets adaptive execution gather each partition
    value's rows into few tasks (few files) while still splitting a value too
    large for one task, instead of every task writing a file per value.
    """
    if partition_cols:
        df = df.hint("rebalance", *partition_cols)
    writer = df.write.mode(mode)
    if max_records:
        writer = writer.option("maxRecordsPerFile", str(max_records))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def replace_table(
    df: DataFrame, path: str, partition_cols: Sequence[str] = (), max_records_per_file: int | None = None
) -> None:
    """Replace a whole table (schema included) by a new version, which readers see once it is complete."""
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    _write(df, staging, partition_cols, "errorifexists", max_records_per_file)
    _publish(df.sparkSession, staging, path)


@contextmanager
def write_once(rows: DataFrame, path: str) -> Iterator[DataFrame]:
    """Compute ``rows`` into a new folder below ``path`` and lend them out; the folder goes when the block ends."""
    folder = f"{path}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    try:
        yield read_table(rows.sparkSession, folder, like=rows)
    finally:
        _remove_own(rows.sparkSession, folder)


# ------------------------------------------------------------------ policies

MergePolicy = Callable[[DataFrame, DataFrame], DataFrame]


def incoming_wins(keys: Sequence[str]) -> MergePolicy:
    """Matched rows are replaced by the incoming ones; the rest are inserted."""

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return stored.join(incoming.select(*keys), list(keys), "left_anti").unionByName(incoming).select(*stored.columns)

    return merge


def stored_wins(keys: Sequence[str]) -> MergePolicy:
    """Only keys not yet stored are inserted."""

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return stored.unionByName(incoming.join(stored.select(*keys), list(keys), "left_anti"))

    return merge


def earliest_wins(keys: Sequence[str], order: Sequence[str]) -> MergePolicy:
    """Per key the row that sorts first by ``order`` survives, wherever it came from."""

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return first_per_key(stored.unionByName(incoming), keys, order)

    return merge


def latest_wins(keys: Sequence[str], order: Sequence[str]) -> MergePolicy:
    """Per key the row that sorts last by ``order`` survives; an older arrival never overwrites."""

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return last_per_key(stored.unionByName(incoming), keys, order)

    return merge


@dataclass
class MergeResult:
    inserted: int
    replaced: int


def _match(rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    """``left_semi`` or ``left_anti`` join of rows with groups on all group columns; nulls match nulls."""
    renamed = groups.toDF(*[f"_group_{c}" for c in groups.columns])
    same = F.lit(True)
    for c in groups.columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_group_{c}"))
    return rows.join(renamed, same, how)


def _emptied_folders(stored: DataFrame, merged: DataFrame, partition_cols: Sequence[str]) -> list[str]:
    """Folders of stored partitions that have no rows after a merge."""
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("_folder")
    emptied = _match(stored.select(*partition_cols, folder).distinct(), merged.select(*partition_cols).distinct(), "left_anti")
    return [unquote(row[0]) for row in emptied.select("_folder").distinct().collect()]


def newer_groups(versions: DataFrame, seen_path: str, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Versions of groups that are not older, by ``order``, than the newest version recorded at ``seen_path``.

    A version may have no rows, so the table alone cannot tell what is newest.
    """
    versions = versions.select(*group, F.struct(*order).alias("version"))
    if not path_exists(versions.sparkSession, seen_path):
        return versions
    seen = read_table(versions.sparkSession, seen_path, like=versions)
    best = versions.unionByName(seen).groupBy(*group).agg(F.max("version").alias("version"))
    return _match(versions, best, "left_semi")


def replace_newer_groups(
    rows: DataFrame, versions: DataFrame, path: str, seen_path: str, keys: Sequence[str], partition_cols: Sequence[str],
    group: Sequence[str], order: Sequence[str], count: bool = False,
) -> MergeResult:
    """Replace every group of ``versions`` that is newer than what the table holds by its ``rows``, also by none.

    ``versions`` has one row per group with its ``order``. The newest versions are recorded at ``seen_path`` after the
    merge, so a run that stops between is repeated in full.
    """
    with write_once(newer_groups(versions, seen_path, group, order), f"{seen_path}.newer") as newer:
        groups = newer.select(*group)
        outcome = upsert(_match(rows, groups, "left_semi"), path, keys, partition_cols, None, count, groups)
        upsert(newer, seen_path, group, policy=latest_wins(group, ["version"]), count=False)
    return outcome


def _check_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    if rows.groupBy(*keys).count().where("count > 1").limit(1).count():
        raise ValueError(f"upsert source repeats keys {list(keys)}")


def _first_version(
    source: DataFrame, path: str, keys: Sequence[str], partition_cols: Sequence[str], count: bool
) -> MergeResult:
    """Write ``source`` once, as the table's first version, and publish it if no key repeats."""
    spark, staging = source.sparkSession, f"{path}.staging-{uuid.uuid4().hex}"
    _write(source, staging, partition_cols, "errorifexists")
    rows = read_table(spark, staging, like=source)
    try:
        _check_unique(rows, keys)
    except ValueError:
        _remove_own(spark, staging)
        raise
    inserted = rows.count() if count else 0
    _publish(spark, staging, path)
    return MergeResult(inserted, 0)


def upsert(
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_cols: Sequence[str] = (),
    policy: MergePolicy | None = None,
    count: bool = True,
    groups: DataFrame | None = None,
) -> MergeResult:
    """Merge ``source`` into the table at ``path``; deletes nothing but rows of ``groups``.

    Repeated keys in ``source`` are an error. With ``partition_cols`` only the
    touched partitions are rewritten; a table without partitions gets a new
    version. ``groups`` has columns of the table, the partition
    columns among them: stored rows that match one of its rows are removed first,
    also where ``source`` brings nothing in their place.
    """
    spark = source.sparkSession
    policy = policy or incoming_wins(keys)
    run = uuid.uuid4().hex
    if not path_exists(spark, path):
        return _first_version(source, path, keys, partition_cols, count)
    staged_source = f"{path}.incoming-{run}"
    source.write.parquet(staged_source)
    batch = read_table(spark, staged_source, like=source)
    try:
        _check_unique(batch, keys)
        stored = read_table(spark, path, like=source)
        if partition_cols:
            reached = batch.select(*partition_cols)
            if groups is not None:
                reached = reached.union(groups.select(*partition_cols))
            touched = [tuple(r) for r in reached.distinct().collect()]
            if not touched:
                return MergeResult(0, 0)
            if len(partition_cols) == 1:
                values = [v[0] for v in touched]
                present = [v for v in values if v is not None]
                cond = F.col(partition_cols[0]).isin(present) if present else F.lit(False)
                if len(present) < len(values):
                    cond = cond | F.col(partition_cols[0]).isNull()
            else:
                cond = F.lit(False)
                for values in touched:
                    match = F.lit(True)
                    for c, v in zip(partition_cols, values):
                        match = match & (F.col(c).eqNullSafe(F.lit(v)))
                    cond = cond | match
            stored = stored.where(cond)
        replaced = stored.join(batch.select(*keys), list(keys), "left_semi").count() if count else 0
        inserted = (batch.count() - replaced) if count else 0
        kept = stored if groups is None else _match(stored, groups, "left_anti")
        merged = policy(kept, batch)
        if partition_cols:
            emptied = [] if groups is None else _emptied_folders(stored, merged, partition_cols)
            _write(merged, table_folder(spark, path), partition_cols, "overwrite")
            for folder in emptied:  # dynamic overwrite leaves a partition alone that gets no rows
                batch.limit(0).drop(*partition_cols).write.mode("overwrite").parquet(folder)
        else:
            replace_table(merged, path)
        return MergeResult(inserted, replaced)
    finally:
        _remove_own(spark, staged_source)


def _small_file_folders(spark: SparkSession, path: str, target_bytes: int) -> list[str]:
    """Folders of a table that hold two or more files of less than half the target size."""
    fs, jpath = _fs(spark, table_folder(spark, path))
    small: dict[str, int] = {}
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        if status.getPath().getName().endswith(".parquet") and 2 * status.getLen() < target_bytes:
            folder = status.getPath().getParent().toString()
            small[folder] = small.get(folder, 0) + 1
    return sorted(folder for folder, count in small.items() if count > 1)


def compact_table(spark: SparkSession, path: str, partition_cols: Sequence[str], schema, target_bytes: int = 128 << 20) -> dict:
    """Merge the small files of a table, contents unchanged, and report files and rows before and after.

    Only partitions that hold several small files are read and rewritten; all others keep their files. The merged rows
    are complete in a staged copy before any file is replaced, so a file that cannot be read stops the merge and nothing
    is lost.
    """
    before, rows_before = data_files(spark, path), read_table(spark, path, schema=schema).count()
    folders = _small_file_folders(spark, path, target_bytes)
    if folders and not partition_cols:
        fs, jpath = _fs(spark, table_folder(spark, path))
        size = fs.getContentSummary(jpath).getLength()
        replace_table(read_table(spark, path, schema=schema).repartition(-(-size // target_bytes)), path)
    elif folders:
        current = table_folder(spark, path)
        rows = spark.read.schema(schema).option("basePath", current).parquet(*folders)
        with write_once(rows.select(*schema.names), f"{path}.merged") as merged:
            merged.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                *partition_cols
            ).parquet(current)
    return {
        "files_before": before,
        "files_after": data_files(spark, path),
        "rows_before": rows_before,
        "rows_after": read_table(spark, path, schema=schema).count(),
    }


def unused_files(spark: SparkSession, path: str, older_than_ms: int) -> list[tuple[str, int, int]]:
    """Files left beside a table by replaced versions and stopped runs, last changed before a time: path, bytes, time.

    The table itself never reads them. They are listed, not deleted: only the run that made a file deletes it.
    """
    fs, plain = _fs(spark, path)
    current = table_folder(spark, path)
    beside = [folder for end, folder in _beside(spark, path) if re.match(r"v\d+$|(staging|incoming|merged)-", end)]
    found = []
    for folder in [*beside, *([path] if fs.exists(plain) else [])]:
        files = fs.listFiles(_fs(spark, folder)[1], True) if folder != current else None
        while files and files.hasNext():
            file = files.next()
            if file.getModificationTime() < older_than_ms:
                found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return found


def replace_groups(group: Sequence[str]) -> MergePolicy:
    """Every stored row of a group present in the batch is replaced by the batch's rows."""

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        groups = incoming.select(*group).distinct()
        return stored.join(groups, list(group), "left_anti").unionByName(incoming)

    return merge


def newer_wins(keys: Sequence[str], order: Sequence[str]) -> MergePolicy:
    """Per key the later row by ``order`` survives; on a tie the stored row stays."""

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        both = stored.withColumn("_stored", F.lit(1)).unionByName(incoming.withColumn("_stored", F.lit(0)))
        return last_per_key(both, keys, [*order, "_stored"]).drop("_stored")

    return merge
