"""Data-quality reports: every rule is counted, none stops at the first failure.

A rule is either a row-level violation expression or a uniqueness rule over a
set of columns. All row rules are evaluated in one aggregation pass; each
uniqueness rule is one partial (map-side combined) aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Unique:
    """Rows whose value of ``columns`` occurs more than once violate the rule."""

    columns: tuple[str, ...]


def any_null(*cols: str) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()


def outside(col: str, low=None, high=None) -> Column:
    """Range violation; nulls pass (they are the not-null rule's business)."""
    c = F.col(col)
    bad = F.lit(False)
    if low is not None:
        bad = bad | (c < F.lit(low))
    if high is not None:
        bad = bad | (c > F.lit(high))
    return c.isNotNull() & bad


def rule_report(df: DataFrame, rules: Sequence[tuple[str, Column | Unique]]) -> DataFrame:
    """One row per rule: ``rule, rows, failures, status``.

    ``status`` is ``empty_input`` when there are no rows, ``failed`` when any
    row violates the rule, else ``passed``.
    """
    row_rules = [(n, r) for n, r in rules if not isinstance(r, Unique)]
    totals = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.coalesce(r, F.lit(False))).alias(f"r{i}") for i, (_, r) in enumerate(row_rules)],
    )
    order = {n: i for i, (n, _) in enumerate(rules)}
    counted = [
        F.struct(F.lit(name).alias("rule"), "rows", F.col(f"r{i}").cast("long").alias("failures"))
        for i, (name, _) in enumerate(row_rules)
    ]
    parts = [totals.select(F.inline(F.array(*counted)))] if counted else []
    for name, r in rules:
        if isinstance(r, Unique):
            dup = (
                df.groupBy(*r.columns)
                .count()
                .where("count > 1")
                .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("failures"))
            )
            parts.append(totals.select(F.lit(name).alias("rule"), "rows").crossJoin(dup))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (
        F.when(F.col("rows") == 0, F.lit("empty_input"))
        .when(F.col("failures") > 0, F.lit("failed"))
        .otherwise(F.lit("passed"))
    )
    out = out.select("rule", F.col("rows").cast("long").alias("rows"), "failures", status.alias("status"))
    rank = F.create_map(*[x for n, i in order.items() for x in (F.lit(n), F.lit(i))])
    return out.orderBy(rank[F.col("rule")])


def failing_rows(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Side output: each violating row once per rule it breaks, with a ``rule`` column."""
    failed = F.filter(
        F.array(*[F.when(F.coalesce(r, F.lit(False)), F.lit(n)) for n, r in rules]), lambda x: x.isNotNull()
    )
    return df.withColumn("rule", F.explode(failed))


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule a row violates, or null."""
    out = None
    for name, r in rules:
        cond = F.coalesce(r, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def split_by_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """``(kept, quarantined)``: quarantined rows carry the first failing rule as ``reason``."""
    tagged = df.withColumn("reason", first_failure(rules))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


@dataclass(frozen=True)
class Contract:
    """Declared columns of a table; ``strict`` refuses extra columns."""

    schema: T.StructType
    strict: bool = True


def schema_report(df: DataFrame, contract: Contract, table: str) -> DataFrame:
    """Per column: presence, type and nullability against the contract.

    Columns: ``table_name, column, expected, actual, null_violations, status``.
    Null counts of every non-nullable column come from one aggregation.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    non_nullable = [f.name for f in contract.schema.fields if not f.nullable and f.name in actual]
    nulls = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in non_nullable] or [F.lit(0).alias("_none")]
    )
    rows = []
    for f in contract.schema.fields:
        expected = f.dataType.simpleString()
        got = actual.get(f.name)
        if got is None:
            status = "missing"
        elif got != expected:
            status = "wrong_type"
        else:
            status = "ok"
        rows.append((f.name, expected, got, status, f.name in non_nullable))
    extra = [c for c in actual if c not in {f.name for f in contract.schema.fields}]
    for c in extra:
        rows.append((c, None, actual[c], "unexpected" if contract.strict else "ok", False))
    checks = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column"),
            F.lit(expected).cast("string").alias("expected"),
            F.lit(got).cast("string").alias("actual"),
            (F.col(name) if check_nulls else F.lit(0)).cast("long").alias("null_violations"),
            F.lit(status).alias("_status"),
        )
        for name, expected, got, status, check_nulls in rows
    ]
    out = nulls.select(F.inline(F.array(*checks)))
    status = F.when((F.col("_status") == "ok") & (F.col("null_violations") > 0), F.lit("null_violation")).otherwise(
        F.col("_status")
    )
    return out.withColumn("status", status).drop("_status")


def assert_contract(df: DataFrame, contract: Contract, table: str) -> DataFrame:
    """Fail the job on a schema mismatch (checked on the plan, no data read)."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in contract.schema.fields:
        if f.name not in actual:
            problems.append(f"missing {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"{f.name} is {actual[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if contract.strict:
        declared = {f.name for f in contract.schema.fields}
        problems += [f"unexpected {c}" for c in actual if c not in declared]
    if problems:
        raise ValueError(f"{table} breaks its contract: " + "; ".join(problems))
    return df.select(*[f.name for f in contract.schema.fields], *[c for c in df.columns if c not in {f.name for f in contract.schema.fields}])


def batch_profile(df: DataFrame, ts: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row: rows, columns, earliest and latest ``ts`` and, with ``keys``, rows repeating a key."""
    stats = df.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.min(ts).alias("earliest"),
        F.max(ts).alias("latest"),
    ).withColumn("column_count", F.lit(len(df.columns)).cast("long"))
    if not keys:
        return stats.withColumn("duplicates", F.lit(0).cast("long"))
    dup = df.groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicates"))
    return stats.crossJoin(dup)


def batch_preview(df: DataFrame, rows: int = 5) -> DataFrame:
    """A few rows to show next to a profile (the limit is the point of a preview)."""
    return df.limit(rows)


def repeated_rows(df: DataFrame) -> DataFrame:
    """One row, ``repeated_rows``: rows minus distinct rows over all columns, counted exactly.

    Grouping whole rows would shuffle the entire table. Instead rows are first
    grouped by a 64-bit hash (eight bytes per row cross the network); only rows
    whose hash occurs more than once are then compared in full, so hash
    collisions cannot inflate the count.
    """
    hashed = df.withColumn("_h", F.xxhash64(*[F.col(c) for c in df.columns]))
    candidates = hashed.groupBy("_h").count().where("count > 1").select("_h")
    suspects = hashed.join(candidates, "_h", "left_semi")
    return suspects.groupBy(*df.columns).count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("repeated_rows")
    )


def rule_report_sql(base_sql: str, rules: Sequence[tuple[str, str | Unique]]) -> str:
    """The rule report as SQL over ``base_sql``: violations are SQL predicates (NULL counts as passing)."""
    row_rules = [(n, r) for n, r in rules if not isinstance(r, Unique)]
    counts = ", ".join(f"count(*) FILTER (WHERE coalesce({r}, false)) AS f{i}" for i, (_, r) in enumerate(row_rules))
    parts = []
    for name, r in rules:
        if isinstance(r, Unique):
            cols = ", ".join(r.columns)
            parts.append(
                f"SELECT '{name}' AS rule, (SELECT n FROM c) AS rows, "
                f"(SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM b GROUP BY {cols} HAVING count(*) > 1)) AS failures"
            )
        else:
            i = [n for n, _ in row_rules].index(name)
            parts.append(f"SELECT '{name}' AS rule, n AS rows, f{i} AS failures FROM c")
    union = "\nUNION ALL\n".join(parts)
    return (
        f"WITH b AS (SELECT * FROM ({base_sql}) AS base),\nc AS (SELECT count(*) AS n{', ' + counts if counts else ''} FROM b),\n"
        f"r AS (\n{union})\n"
        "SELECT rule, rows, failures, CASE WHEN rows = 0 THEN 'empty_input' WHEN failures > 0 THEN 'failed' ELSE 'passed' END AS status FROM r"
    )
