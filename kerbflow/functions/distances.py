"""Distances in metres, and bounding boxes in degrees that are guaranteed to cover a given radius.

The formulas are SQL expressions, so they run in generated code. Their arguments are column names or
other SQL expressions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.columns import add_codegen_barrier

Point = tuple[str, str]

# The WGS-84 ellipsoid, and the mean Earth radius used for planar street distances.
EQUATORIAL_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563
MEAN_RADIUS_M = 6371008.8

POLAR_RADIUS_M = EQUATORIAL_RADIUS_M * (1 - FLATTENING)
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
METRES_PER_DEGREE = math.radians(MEAN_RADIUS_M)

# Lower and upper bounds on the length of a degree of arc anywhere on the ellipsoid.
_MIN_METRES_PER_DEGREE = 110_500
_MAX_METRES_PER_DEGREE = 111_800

# Each iteration adds about 2.5 digits of precision.
_VINCENTY_ITERATIONS = 4

# One iteration of Vincenty's inverse method (1975): compute the arc on the auxiliary sphere for
# the longitude difference `_lam`, then use it to refine that difference.
_VINCENTY_ITERATION_EXPRS = (
    "cos(_lam) AS _cos_lam",
    "_cos_u2 * sin(_lam) AS _east",
    "_cos_u1 * _sin_u2 - _sin_u1 * _cos_u2 * _cos_lam AS _north",
    "sqrt(_east * _east + _north * _north) AS _sin_arc",
    "_sin_u1 * _sin_u2 + _cos_u1 * _cos_u2 * _cos_lam AS _cos_arc",
    "atan2(_sin_arc, _cos_arc) AS _arc",
    "coalesce(try_divide(_cos_u1 * _east, _sin_arc), 0) AS _sin_az",
    "1 - _sin_az * _sin_az AS _cos2_az",
    "coalesce(_cos_arc - try_divide(2 * _sin_u1 * _sin_u2, _cos2_az), 0) AS _cos_mid",
    f"{FLATTENING}D / 16 * _cos2_az * (4 + {FLATTENING}D * (4 - 3 * _cos2_az)) AS _c",
    f"""_gap + (1 - _c) * {FLATTENING}D * _sin_az * (
        _arc + _c * _sin_arc * (_cos_mid + _c * _cos_arc * (2 * _cos_mid * _cos_mid - 1))
    ) AS _next_lam""",
)

# Series expansion that converts the final arc to a distance on the ellipsoid.
_VINCENTY_DISTANCE_EXPRS = (
    f"_cos2_az * {ECCENTRICITY_SQUARED / (1 - ECCENTRICITY_SQUARED)}D AS _k",
    "1 + _k / 16384 * (4096 + _k * (-768 + _k * (320 - 175 * _k))) AS _a",
    "_k / 1024 * (256 + _k * (-128 + _k * (74 - 47 * _k))) AS _b",
    f"""{POLAR_RADIUS_M}D * _a * (_arc - _b * _sin_arc * (_cos_mid + _b / 4 * (
        _cos_arc * (2 * _cos_mid * _cos_mid - 1)
        - _b / 6 * _cos_mid * (4 * _sin_arc * _sin_arc - 3) * (4 * _cos_mid * _cos_mid - 3)
    ))) AS _metres""",
)


def with_geodesic_distance(df: DataFrame, start: Point, end: Point) -> DataFrame:
    """Add ``distance_m``, the WGS-84 geodesic distance between two (longitude, latitude) points.

    Accurate to a millimetre up to 10,000 km; accuracy degrades only for nearly antipodal points.
    The distance is null if any coordinate is null.
    """
    (lon1, lat1), (lon2, lat2) = start, end
    invariant_cols = [*df.columns, "_gap", "_sin_u1", "_cos_u1", "_sin_u2", "_cos_u2"]
    terms_df = add_codegen_barrier(df).selectExpr(
        "*",
        f"radians(least(abs({lon2} - {lon1}), 360 - abs({lon2} - {lon1}))) AS _gap",
        f"atan({1 - FLATTENING}D * tan(radians({lat1}))) AS _u1",
        f"atan({1 - FLATTENING}D * tan(radians({lat2}))) AS _u2",
        # Start from the southern point so that both directions give bit-identical results.
        "sin(IF(_u1 < _u2, _u1, _u2)) AS _sin_u1",
        "cos(IF(_u1 < _u2, _u1, _u2)) AS _cos_u1",
        "sin(IF(_u1 < _u2, _u2, _u1)) AS _sin_u2",
        "cos(IF(_u1 < _u2, _u2, _u1)) AS _cos_u2",
        f"_gap / sqrt(1 - {ECCENTRICITY_SQUARED}D * _cos_u1 * _cos_u2) AS _first_lam",
        "IF(_first_lam < 3, _first_lam, _gap) AS _next_lam",
    )
    for _ in range(_VINCENTY_ITERATIONS):
        terms_df = add_codegen_barrier(
            terms_df.selectExpr(*invariant_cols, "_next_lam AS _lam")
        )
        terms_df = terms_df.selectExpr(*invariant_cols, *_VINCENTY_ITERATION_EXPRS)
    return _select_distance(
        df, terms_df.selectExpr(*df.columns, *_VINCENTY_DISTANCE_EXPRS)
    )


def with_segment_distance(df: DataFrame) -> DataFrame:
    """Add ``distance_m`` from (``longitude``, ``latitude``) to the segment ``head`` to ``tail``.

    Uses a planar projection centred on the point. A zero-length segment is treated as a point.
    """
    terms_df = add_codegen_barrier(df).selectExpr(
        "*",
        "cos(radians(latitude)) AS _shrink",
        "(head.lon - longitude) * _shrink AS _x",
        "head.lat - latitude AS _y",
        "(tail.lon - head.lon) * _shrink AS _dx",
        "tail.lat - head.lat AS _dy",
        "try_divide(-(_x * _dx + _y * _dy), _dx * _dx + _dy * _dy) AS _foot",
        "least(greatest(coalesce(_foot, 0), 0), 1) AS _along",
        "_x + _along * _dx AS _east",
        "_y + _along * _dy AS _north",
        f"{METRES_PER_DEGREE}D * sqrt(_east * _east + _north * _north) AS _metres",
    )
    return _select_distance(df, terms_df)


def _select_distance(df: DataFrame, terms_df: DataFrame) -> DataFrame:
    return add_codegen_barrier(
        terms_df.selectExpr(*df.columns, "_metres AS distance_m")
    )


def distance_upper_bound(start: Point, end: Point) -> Column:
    """Return a cheap upper bound on geodesic distance, using the straight path in lon/lat space."""
    (lon1, lat1), (lon2, lat2) = start, end
    max_cos = (
        f"IF({lat1} * {lat2} < 0, 1, cos(radians(least(abs({lat1}), abs({lat2})))))"
    )
    return F.expr(
        f"{_MAX_METRES_PER_DEGREE} * hypot(({lon2} - {lon1}) * {max_cos}, {lat2} - {lat1})"
    )


def with_padded_bbox(
    df: DataFrame, south_west: Point, north_east: Point, padding_m: str | float
) -> DataFrame:
    """Add bounding box columns, padded to cover every point within ``padding_m`` of the input box.

    A box that would reach a pole or the antimeridian spans all longitudes instead.
    """
    (west, south), (east, north) = south_west, north_east
    terms_df = df.selectExpr(
        "*",
        f"double({padding_m}) / {_MIN_METRES_PER_DEGREE} + 1e-12 AS _rise",
        f"least(greatest(abs({south}), abs({north})) + _rise, 90) AS _poleward",
        "_rise / cos(radians(_poleward)) AS _run",
        f"greatest(abs({west}), abs({east})) + _run > 180 AS _wraps",
        f"IF(_wraps, -180, {west} - _run) AS min_lon",
        f"greatest({south} - _rise, -90) AS min_lat",
        f"IF(_wraps, 180, {east} + _run) AS max_lon",
        f"least({north} + _rise, 90) AS max_lat",
    )
    return add_codegen_barrier(terms_df.drop("_rise", "_poleward", "_run", "_wraps"))


def to_ecef(longitude: str, latitude: str) -> Column:
    """Convert a point to an array of Earth-centred, Earth-fixed (ECEF) coordinates in metres.

    The chord (straight-line) distance between two such points increases with geodesic distance, and
    their bounding boxes need no special handling at the antimeridian.
    """
    lon = f"radians({longitude})"
    lat = f"radians({latitude})"
    normal_radius = f"{EQUATORIAL_RADIUS_M}D / sqrt(1 - {ECCENTRICITY_SQUARED}D * pow(sin({lat}), 2))"
    return F.expr(f"""array(
            {normal_radius} * cos({lat}) * cos({lon}),
            {normal_radius} * cos({lat}) * sin({lon}),
            {normal_radius} * {1 - ECCENTRICITY_SQUARED}D * sin({lat})
        )""")


def longest_rival_chord(chord: Column) -> Column:
    """Return the maximum chord length whose geodesic could be as short as that of ``chord``.

    The ellipsoid's curvature varies by 1%, so chords and geodesics can rank two nearly equal
    distances differently.
    """
    return chord * (1 + 0.003 * F.pow(chord / MEAN_RADIUS_M, 2)) + 1e-6
