"""One row per key, with an explicit order for "first" and "last".

``first_per_key`` / ``last_per_key`` are hash aggregations with ``min_by`` /
``max_by`` on a struct of the ordering columns. Spark combines them map-side,
so repeated rows of a hot key collapse before the shuffle and no key ever has
to be gathered into one task as a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(list(keys))
    picked = agg(F.struct(*rest), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*").select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` (ascending)."""
    return _pick(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that sorts last by ``order`` (ascending)."""
    return _pick(df, keys, order, F.max_by)


def dedupe(df: DataFrame, keys: Sequence[str], keep: str = "any", order: Sequence[str] = ()) -> DataFrame:
    """One row per key: ``any`` (rows assumed equal), ``first`` or ``last`` by ``order``."""
    if keep == "any":
        return df.dropDuplicates(list(keys))
    if not order:
        raise ValueError("first/last need an explicit order")
    return first_per_key(df, keys, order) if keep == "first" else last_per_key(df, keys, order)
