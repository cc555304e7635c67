"""Point-in-polygon join between points and place boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.geo import BBOX_COLUMNS, bounding_box, explode_segments
from kerbflow.operators.grid import join_points_to_boxes
from kerbflow.operators.skew import blocked_join


def join_points_to_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """Join each distinct row of ``points`` to the ``place_id`` of every ``boundary`` containing it.

    Containment uses the even-odd rule on unprojected degrees and includes the boundary. To avoid
    replicating rings per point, each ring is split into latitude bands. A point in its bounding box
    is joined only to the edges in its own band, and an aggregate counts how many an eastward ray
    crosses. The bands also distribute a large place across many tasks.
    """

    def band_index_sql(latitude: str) -> str:
        return f"coalesce(floor(try_divide({latitude} - south, band_height)), 0)"

    rings = (
        places.filter(F.size("boundary") > 1)
        .select("place_id", "boundary", *bounding_box("boundary"))
        .selectExpr(
            "*",
            "min_lat AS south",
            "(max_lat - min_lat) / ceil(2 * sqrt(size(boundary))) AS band_height",
        )
    )
    edges = rings.select(
        "place_id", "south", "band_height", explode_segments("boundary")
    ).selectExpr(
        "place_id",
        "head",
        "tail",
        f"explode(sequence({band_index_sql('head.lat')}, {band_index_sql('tail.lat')})) AS band",
    )
    candidates = join_points_to_boxes(
        points, rings.select("place_id", "south", "band_height", *BBOX_COLUMNS)
    ).selectExpr("place_id", *points.columns, f"{band_index_sql('latitude')} AS band")

    edge_tests = blocked_join(
        edges, candidates.distinct(), ["place_id", "band"]
    ).selectExpr(
        "place_id",
        *points.columns,
        """(tail.lon - head.lon) * (latitude - head.lat)
            - (tail.lat - head.lat) * (longitude - head.lon) AS leftness""",
        """leftness = 0
            AND longitude BETWEEN least(head.lon, tail.lon) AND greatest(head.lon, tail.lon)
            AND latitude BETWEEN least(head.lat, tail.lat) AND greatest(head.lat, tail.lat)
            AS touches""",
        """(head.lat > latitude) != (tail.lat > latitude)
            AND (leftness > 0) = (tail.lat > head.lat) AS crosses""",
    )
    return (
        edge_tests.filter("touches OR crosses")
        .groupBy("place_id", *points.columns)
        .agg(F.expr("bool_or(touches) OR count_if(crosses) % 2 = 1 AS inside"))
        .filter("inside")
        .drop("inside")
    )
