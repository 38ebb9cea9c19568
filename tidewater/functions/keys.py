"""Surrogate keys: MD5 hex of text parts joined by a separator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_part(c: str | Column) -> Column:
    """A key part as text; a missing part prints as ``None``, as in the landed keys."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("None"))


def surrogate_key(*parts: str | Column, sep: str = "_") -> Column:
    """Lower-case MD5 hex of the parts joined with ``sep``."""
    return F.md5(F.concat_ws(sep, *[key_part(p) for p in parts]))
