"""Lookups: required, defaulted, many-to-one, semi-joins and as-of joins.

As-of lookups turn the dimension into validity intervals
``[valid_from, valid_to)`` with ``lead`` over its own versions, then join on
the key plus a range condition: each fact matches at most one version, so
there is no fan-out and no per-fact aggregation afterwards. Spark decides at
run time (adaptive execution) whether the dimension side is small enough to
broadcast; otherwise it is a sort-merge join whose skewed keys AQE splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(dim: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add ``valid_from`` / ``valid_to``: each version is valid until the next one of its key.

    Versions with the same time are ordered by ``tiebreak``; all but the last
    of them get an empty interval, so the last one wins.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts), *[F.col(c) for c in tiebreak])
    return dim.withColumn("valid_from", F.col(ts)).withColumn("valid_to", F.lead(ts).over(w))


def asof_condition(fact_ts: Column, valid_from: Column, valid_to: Column, strictly_before: bool = False) -> Column:
    """The version current at ``fact_ts`` (or, with ``strictly_before``, just before it)."""
    if strictly_before:
        return (valid_from < fact_ts) & (valid_to.isNull() | (fact_ts <= valid_to))
    return (valid_from <= fact_ts) & (valid_to.isNull() | (fact_ts < valid_to))


def require_match(matched: Column, value: Column, message: Column) -> Column:
    """``value`` when a lookup matched; otherwise the job fails with ``message``."""
    return F.when(matched, value).otherwise(F.raise_error(message))


def lookup_with_defaults(
    facts: DataFrame, dim: DataFrame, keys: Sequence[str], defaults: dict[str, object]
) -> DataFrame:
    """Left lookup on text keys; ``defaults`` fill the looked-up columns when nothing matches.

    A null key never matches. Instead of letting all null-key facts hash into
    one partition, each is probed with a per-row value that cannot occur in
    the dimension (a NUL-prefixed row hash), so they spread like any other key
    and the facts are read in one pass.
    """
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in facts.columns]).cast("string"))
    probes = [f"_probe_{k}" for k in keys]
    left = facts.select(
        "*", *[F.when(F.col(k).isNull(), spread).otherwise(F.col(k)).alias(p) for k, p in zip(keys, probes)]
    )
    right = dim.select(*[F.col(k).alias(p) for k, p in zip(keys, probes)], *[c for c in dim.columns if c not in keys])
    joined = left.join(right, probes, "left").drop(*probes)
    for c, d in defaults.items():
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(d)))
    return joined


def lookup_many_to_one(facts: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left lookup that fails the job when the dimension repeats a key."""
    counted = dim.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    # The check is folded into a join key, which the join always reads.
    first = keys[0]
    checked = counted.withColumn(
        first, require_match(F.col("_n") == 1, F.col(first), F.lit("lookup dimension repeats a key"))
    ).drop("_n")
    return facts.join(checked, list(keys), "left")


def lookup_referenced(dim: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Rows of ``dim`` whose key some fact mentions (a semi-join; unknown keys are skipped)."""
    return dim.join(facts.select(key), key, "left_semi")
