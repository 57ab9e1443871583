"""Standard 8-character geohash as column expressions over staged projections.

Each coordinate is bisected 20 times with values on a midpoint going to the
upper half; that equals the index of the grid cell whose lower edge is the
largest edge not above the value. The edges -180 + k * 360 / 2^20 (and
-90 + k * 180 / 2^20) are exact doubles, so the index is first estimated by
division and then corrected against the exact edges, which keeps points near
an edge in the same cell plain bisection gives. Interleaved (longitude in the
higher bit of each pair), the two 20-bit indexes are eight 5-bit digits of the
geohash alphabet; each digit is looked up by its bits from either index.

The computation is added as a few successive columns so that every step
refers to plain attributes; one nested expression would repeat its inputs
many times over and exceed the code-generation size limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# The same digits by three bits abc of one index and then two bits de of the other, which a digit holds as adbec.
_DIGITS = "".join(GEOHASH_ALPHABET[(i >> 4) << 4 | (i >> 1 & 1) << 3 | (i >> 3 & 1) << 2 | (i & 1) << 1 | i >> 2 & 1] for i in range(32))
BITS = 20
CELLS = 1 << BITS

# Service box of the business-area lookup, in degrees.
LONG_MIN, LONG_MAX = 73.0, 135.0
LAT_MIN, LAT_MAX = 3.0, 54.0


def _finite(c: Column) -> Column:
    return F.abs(c) < F.lit(float("inf"))


def _clamped(v: Column, low: float, span: float) -> Column:
    return F.least(F.greatest(v, F.lit(low)), F.lit(low + span))


def _estimate(v: Column, low: float, span: float) -> Column:
    return F.floor((v - F.lit(low)) / F.lit(span) * F.lit(CELLS)).cast("long")


def _corrected(v: Column, est: Column, low: float, span: float) -> Column:
    width = span / CELLS
    up = F.when(F.lit(low) + (est + 1).cast("double") * F.lit(width) <= v, 1).otherwise(0)
    down = F.when(F.lit(low) + est.cast("double") * F.lit(width) > v, 1).otherwise(0)
    k = est + up - down
    return F.least(F.greatest(k, F.lit(0).cast("long")), F.lit(CELLS - 1).cast("long"))


def _digits(x: Column, y: Column) -> Column:
    """The eight digits, each from three bits of one index and two of the other, by turns."""
    digits = []
    for low in range(BITS - 5, -1, -5):
        for first, second in ((F.shiftright(x, low + 2), F.shiftright(y, low + 3)), (F.shiftright(y, low), F.shiftright(x, low))):
            place = F.shiftleft(first.bitwiseAND(F.lit(7)), 2).bitwiseOR(second.bitwiseAND(F.lit(3)))
            digits.append(F.substring(F.lit(_DIGITS), (place + 1).cast("int"), 1))
    return F.concat(*digits)


def with_geohash(df: DataFrame, lat: str, long: str, out: str = "geohash", where: Column | None = None) -> DataFrame:
    """Add ``out``, the 8-character geohash of (lat, long).

    NULL when either coordinate is NULL, NaN or infinite, or when ``where`` is
    given and not true.
    """
    ok = _finite(F.col(lat)) & _finite(F.col(long))
    if where is not None:
        ok = ok & F.coalesce(where, F.lit(False))
    staged = (
        df.withColumn("_gh_ok", ok)
        .withColumn("_gh_lon", _clamped(F.col(long), -180.0, 360.0))
        .withColumn("_gh_lat", _clamped(F.col(lat), -90.0, 180.0))
        .withColumn("_gh_ex", F.when(F.col("_gh_ok"), _estimate(F.col("_gh_lon"), -180.0, 360.0)))
        .withColumn("_gh_ey", F.when(F.col("_gh_ok"), _estimate(F.col("_gh_lat"), -90.0, 180.0)))
        .withColumn("_gh_x", _corrected(F.col("_gh_lon"), F.col("_gh_ex"), -180.0, 360.0))
        .withColumn("_gh_y", _corrected(F.col("_gh_lat"), F.col("_gh_ey"), -90.0, 180.0))
        .withColumn(out, F.when(F.col("_gh_ok"), _digits(F.col("_gh_x"), F.col("_gh_y"))))
    )
    return staged.drop("_gh_ok", "_gh_lon", "_gh_lat", "_gh_ex", "_gh_ey", "_gh_x", "_gh_y")


def _centre(h: Column, first_bit: int, low: float, span: float) -> Column:
    """Middle of the grid cell whose index stands in every second bit of ``h``."""
    index = F.lit(0).cast("long")
    for i in range(BITS):
        index = index + F.shiftleft(F.shiftright(h, 2 * i + first_bit).bitwiseAND(F.lit(1)), i)
    return F.lit(low) + (index + F.lit(0.5)) * F.lit(span / CELLS)


def with_cell_centre(df: DataFrame, cell: str = "geohash", lat: str = "cell_lat", long: str = "cell_long") -> DataFrame:
    """Add the centre of an 8-character geohash in degrees, NULL where ``cell`` is no such geohash."""
    h = F.lit(0).cast("long")
    for i in range(8):
        digit = F.position(F.substring(F.col(cell), i + 1, 1), F.lit(GEOHASH_ALPHABET)) - 1
        h = h + F.shiftleft(digit.cast("long"), 35 - 5 * i)
    staged = df.withColumn("_gh_h", F.when(F.col(cell).rlike(rf"^[{GEOHASH_ALPHABET}]{{8}}\z"), h))
    return (
        staged.withColumn(long, _centre(F.col("_gh_h"), 1, -180.0, 360.0))
        .withColumn(lat, _centre(F.col("_gh_h"), 0, -90.0, 180.0))
        .drop("_gh_h")
    )


def in_service_box(long: Column, lat: Column) -> Column:
    return F.coalesce(
        long.between(LONG_MIN, LONG_MAX) & lat.between(LAT_MIN, LAT_MAX), F.lit(False)
    )
