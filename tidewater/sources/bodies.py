"""Uploaded bodies: tolerant JSON parsing and base64 decoding.

Bodies are parsed once into ``VARIANT`` with ``try_parse_json``; a null result
marks invalid JSON. Fields are then read with ``try_variant_get``, which keeps
the difference between an absent key (SQL null from ``variant_get``) and an
explicit JSON null (a variant null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json(body: str | Column) -> Column:
    c = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(c)


def field(v: Column, path: str, type_: str = "string") -> Column:
    """Typed value at a JSON path; null when absent, null or of another type."""
    return F.try_variant_get(v, path, type_)


def raw(v: Column, path: str) -> Column:
    """Variant at a JSON path; SQL null only when the key is absent."""
    return F.variant_get(v, path, "variant")


def present(v: Column, path: str) -> Column:
    """True when the key exists, even with an explicit null value."""
    return raw(v, path).isNotNull()


def value_kind(v: Column, path: str) -> Column:
    """JSON type name at a path: ``STRING``, ``BIGINT``, ``DECIMAL(..)``, ``DOUBLE``, ``VOID``…; null when absent."""
    return F.schema_of_variant(raw(v, path))


def non_empty_text(v: Column, path: str) -> Column:
    """Text at a path, null when absent, null or empty."""
    t = field(v, path, "string")
    return F.when(t != "", t)


def decode_body(body: Column, is_base64: Column) -> Column:
    """Body text: base64 bodies decoded as UTF-8, null when they do not decode."""
    decoded = F.try_to_binary(body, F.lit("base64"))
    text = F.try_validate_utf8(decoded.cast("string"))
    return F.when(is_base64, text).otherwise(body)


def base64_ok(body: Column, is_base64: Column) -> Column:
    return ~is_base64 | decode_body(body, is_base64).isNotNull()


def with_parsed_json(df, body_col: str = "body", alias: str = "_v"):
    """Add the parsed body as a column computed once per row.

    The parse sits in a one-row ``inline`` (a generator). Without that
    barrier the optimizer substitutes the parse into every field read and every
    pushed-down filter, and one body is parsed many times over.
    """
    return df.select(*df.columns, F.inline(F.array(F.struct(parse_json(body_col).alias(alias)))))
