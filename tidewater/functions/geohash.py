"""Geohash cells as native integer arithmetic.

For precision ``p`` a cell has ``ceil(5p/2)`` longitude bits and
``floor(5p/2)`` latitude bits. The cell column ``x`` is
``floor((lng + 180) / 360 * 2^bits)`` capped at the last cell, and ``y`` the
same from ``lat + 90`` over 180. The bits interleave starting with longitude
and are written five at a time in the geohash base-32 alphabet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash base-32 alphabet (digits and letters without a, i, l, o).
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"

# Neighbour order used by proximity lookups, as (rank, dx, dy): centre, top,
# bottom, right, left, top-right, top-left, bottom-right, bottom-left.
NEIGHBOUR_OFFSETS = [
    (0, 0, 0),
    (1, 0, 1),
    (2, 0, -1),
    (3, 1, 0),
    (4, -1, 0),
    (5, 1, 1),
    (6, -1, 1),
    (7, 1, -1),
    (8, -1, -1),
]


def lng_bits(precision: int) -> int:
    return (5 * precision + 1) // 2


def lat_bits(precision: int) -> int:
    return (5 * precision) // 2


def _cell(value: Column, low: float, span: float, bits: int) -> Column:
    cells = 1 << bits
    raw = F.floor((value - F.lit(low)) / F.lit(span) * F.lit(float(cells))).cast("long")
    return F.when(raw.isNotNull(), F.least(raw, F.lit(cells - 1)))


def cell_x(lng: str | Column, precision: int) -> Column:
    c = F.col(lng) if isinstance(lng, str) else lng
    return _cell(c, -180.0, 360.0, lng_bits(precision))


def cell_y(lat: str | Column, precision: int) -> Column:
    c = F.col(lat) if isinstance(lat, str) else lat
    return _cell(c, -90.0, 180.0, lat_bits(precision))


# Digits that ``conv(n, 10, 32)`` writes, in value order; translated to BASE32.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def encode_cells(x: Column, y: Column, precision: int) -> Column:
    """Geohash text of integer cell indices ``x`` (longitude) and ``y`` (latitude)."""
    nx, ny = lng_bits(precision), lat_bits(precision)
    total = 5 * precision
    terms = []
    # Interleave: even positions (from the most significant) take longitude bits.
    for pos in range(total):
        src, shift = (x, nx - 1 - pos // 2) if pos % 2 == 0 else (y, ny - 1 - pos // 2)
        terms.append(F.shiftleft(F.shiftright(src, shift).bitwiseAND(F.lit(1)), total - 1 - pos))
    code = reduce(lambda a, b: a.bitwiseOR(b), terms)
    digits = F.lpad(F.conv(code.cast("string"), 10, 32), precision, "0")
    return F.when(x.isNotNull() & y.isNotNull(), F.translate(digits, _CONV_DIGITS, BASE32))


def geohash(lat: str | Column, lng: str | Column, precision: int) -> Column:
    """Geohash of a point; null when either coordinate is null."""
    return encode_cells(cell_x(lng, precision), cell_y(lat, precision), precision)


def neighbour_cells(x: Column, y: Column, precision: int) -> Column:
    """Array of ``struct(rank, nx, ny)`` for the nine-cell neighbourhood.

    Longitude wraps around; cells beyond a pole are left out.
    """
    nx_cells = 1 << lng_bits(precision)
    ny_cells = 1 << lat_bits(precision)
    items = []
    for rank, dx, dy in NEIGHBOUR_OFFSETS:
        ny_ = y + F.lit(dy)
        nx_ = F.pmod(x + F.lit(dx), F.lit(nx_cells))
        items.append(
            F.when((ny_ >= 0) & (ny_ < ny_cells), F.struct(F.lit(rank).alias("rank"), nx_.alias("nx"), ny_.alias("ny")))
        )
    return F.filter(F.array(*items), lambda s: s.isNotNull())


def geohash_cells_sql(x: str, y: str, precision: int) -> str:
    """Geohash text of integer cells as a DuckDB expression, for reference queries."""
    nx, ny = lng_bits(precision), lat_bits(precision)
    total = 5 * precision
    terms = []
    for pos in range(total):
        src, shift = (x, nx - 1 - pos // 2) if pos % 2 == 0 else (y, ny - 1 - pos // 2)
        terms.append(f"(((({src}) >> {shift}) & 1) << {total - 1 - pos})")
    code = " | ".join(terms)
    chars = [f"substr('{BASE32}', CAST(((({code}) >> {5 * (precision - 1 - i)}) & 31) + 1 AS INTEGER), 1)" for i in range(precision)]
    return "(" + " || ".join(chars) + ")"


def cell_x_sql(lng: str, precision: int) -> str:
    nx = lng_bits(precision)
    return f"least(CAST(floor(({lng} + 180.0) / 360.0 * {float(1 << nx)}) AS BIGINT), {(1 << nx) - 1})"


def cell_y_sql(lat: str, precision: int) -> str:
    ny = lat_bits(precision)
    return f"least(CAST(floor(({lat} + 90.0) / 180.0 * {float(1 << ny)}) AS BIGINT), {(1 << ny) - 1})"


def geohash_sql(lat: str, lng: str, precision: int) -> str:
    """The same geohash as a DuckDB expression, for reference queries."""
    return geohash_cells_sql(cell_x_sql(lng, precision), cell_y_sql(lat, precision), precision)
