"""Coordinate validation, bounding boxes, Web Mercator pixels and Z-ordering for WGS-84 degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.columns import ColumnOrName, as_column

MAX_LONGITUDE = 180.0
MAX_LATITUDE = 85.0
TILE_PIXELS = 256
BBOX_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")

_Z_ORDER_RESOLUTION = 2**30


def is_valid_position(
    longitude: ColumnOrName = "longitude", latitude: ColumnOrName = "latitude"
) -> Column:
    """Check that the coordinates are within web map bounds. May return null instead of false."""
    return as_column(longitude).between(-MAX_LONGITUDE, MAX_LONGITUDE) & as_column(
        latitude
    ).between(-MAX_LATITUDE, MAX_LATITUDE)


def bounding_box(vertices_col: str) -> list[Column]:
    """Return the four bounding box columns for the named ``array<struct<lon, lat>>`` column."""
    return [
        F.array_min(f"{vertices_col}.lon").alias("min_lon"),
        F.array_min(f"{vertices_col}.lat").alias("min_lat"),
        F.array_max(f"{vertices_col}.lon").alias("max_lon"),
        F.array_max(f"{vertices_col}.lat").alias("max_lat"),
    ]


def explode_segments(vertices_col: str) -> Column:
    """Generate one row per pair of consecutive vertices, in the columns ``head`` and ``tail``."""
    num_segments = F.size(vertices_col) - 1
    return F.inline(
        F.arrays_zip(
            F.slice(vertices_col, 1, num_segments),
            F.slice(vertices_col, 2, num_segments),
        )
    ).alias("head", "tail")


def mercator_pixels(
    longitude: ColumnOrName, latitude: ColumnOrName, zoom: Column | int
) -> tuple[Column, Column]:
    """Return global Web Mercator pixel coordinates, with the origin at the top left."""
    world_size = F.pow(F.lit(2.0), F.lit(zoom)) * TILE_PIXELS
    x = world_size * (as_column(longitude) + 180) / 360
    y = world_size * (1 - F.asinh(F.tan(F.radians(latitude))) / math.pi) / 2
    return x, y


def z_order(longitude: str, latitude: str) -> Column:
    """Return a Z-order (Morton) sort key that approximately preserves spatial locality.

    Interleaves the bits of two SQL expressions into two 64-bit words: the first has a resolution of
    a few centimetres, and the second distinguishes closer points. Null for invalid coordinates.
    """
    x, y = (
        f"({axis} + 180) * {_Z_ORDER_RESOLUTION / 360}D"
        for axis in (longitude, latitude)
    )
    coarse = _interleave_bits(x, y)
    fine = _interleave_bits(
        f"{x} % 1 * {_Z_ORDER_RESOLUTION}", f"{y} % 1 * {_Z_ORDER_RESOLUTION}"
    )
    in_bounds = (
        f"abs({longitude}) <= {MAX_LONGITUDE} AND abs({latitude}) <= {MAX_LATITUDE}"
    )
    return F.expr(
        f"IF({in_bounds}, named_struct('coarse', {coarse}, 'fine', {fine}), NULL)"
    )


def _interleave_bits(x: str, y: str) -> str:
    """Interleave bits in SQL. Parsing binary as base 4 frees alternate bits for the other axis."""
    spread_x, spread_y = (f"bigint(conv(bin(floor({axis})), 4, 10))" for axis in (x, y))
    return f"{spread_x} + 2 * {spread_y}"
