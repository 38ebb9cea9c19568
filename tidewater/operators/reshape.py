"""Column-shape operators: renaming, coordinate checks, unusable rows, schema conformance, unions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column renames applied after normalisation.
COLUMN_ALIASES = {"date": "date_time_pst", "date_time": "date_time_pst", "start": "start_pst", "end": "end_pst"}


def normalized_name(name: str, aliases: dict[str, str] = COLUMN_ALIASES) -> str:
    """The naming rule of exported columns (same as ``functions.text.normalize_header``)."""
    n = name.strip().lower().replace("º", "")
    n = re.sub(r"[ ()\[\]/\-]", "_", n)
    n = re.sub(r"_+", "_", n).strip("_")
    return aliases.get(n, n)


def normalize_columns(df: DataFrame, aliases: dict[str, str] = COLUMN_ALIASES) -> DataFrame:
    return df.toDF(*[normalized_name(c, aliases) for c in df.columns])


def filter_valid_coordinates(df: DataFrame, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Non-null latitude in [-90, 90] and longitude in [-180, 180], ends included."""
    return df.where(F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180))


def drop_unusable_rows(
    df: DataFrame, required: Sequence[str] = (), non_empty: Sequence[str] = (), exclude: dict[str, Sequence] | None = None
) -> DataFrame:
    """Drop rows with a null required column, an empty text id, or an excluded value (null-safe)."""
    out = df.dropna(subset=list(required)) if required else df
    for c in non_empty:
        out = out.where(F.col(c).isNotNull() & (F.col(c) != ""))
    for c, values in (exclude or {}).items():
        out = out.where(~F.coalesce(F.col(c).isin(list(values)), F.lit(False)))
    return out


def conform_schema(
    df: DataFrame, schema: T.StructType, defaults: dict[str, object] | None = None, renames: dict[str, str] | None = None
) -> DataFrame:
    """Rename, cast to the declared types (``try_cast``), fill defaults; absent columns become null or their default."""
    defaults = defaults or {}
    if renames:
        df = df.withColumnsRenamed(renames)
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            value = F.col(f.name).try_cast(f.dataType)
        else:
            value = F.lit(None).cast(f.dataType)
        if f.name in defaults:
            value = F.coalesce(value, F.lit(defaults[f.name]).cast(f.dataType))
        cols.append(value.alias(f.name))
    return df.select(*cols)


def distinct_keys(df: DataFrame, path: str, alias: str = "key") -> DataFrame:
    """Distinct non-empty values of a (possibly array-valued) nested field."""
    value = F.col(path)
    if isinstance(df.select(value).schema.fields[0].dataType, T.ArrayType):
        out = df.select(F.explode(value).alias(alias))
    else:
        out = df.select(value.alias(alias))
    return out.where(F.col(alias).isNotNull() & (F.col(alias).cast("string") != "")).distinct()


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union by column name; absent columns are null and numeric types widen."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
