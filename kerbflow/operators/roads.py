"""Street geometries and drivable networks built from a downloaded road graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from kerbflow.functions.columns import with_totals
from kerbflow.functions.geo import z_order
from kerbflow.functions.numbers import is_finite
from kerbflow.operators.components import connected_components
from kerbflow.operators.paths import find_nearest_sources
from kerbflow.operators.places import join_points_to_places
from kerbflow.operators.proximity import find_monitored_nodes
from kerbflow.workspace import checkpoint

# The road classes that are open to cars.
DRIVABLE_CLASSES = (
    "motorway",
    "motorway_link",
    "trunk",
    "trunk_link",
    "primary",
    "primary_link",
    "secondary",
    "secondary_link",
    "tertiary",
    "tertiary_link",
    "unclassified",
    "residential",
    "living_street",
)


def filter_drivable(links: DataFrame) -> DataFrame:
    """Keep the road links that have a drivable class and aren't private."""
    return links.filter(
        F.col("highway").isin(*DRIVABLE_CLASSES)
        & ~F.col("access_tag").eqNullSafe("private")
    )


def _with_endpoints(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Deduplicate links and add ``u_point`` and ``v_point``, dropping links with an unknown endpoint."""
    points = nodes.selectExpr("node_id", "named_struct('lon', x, 'lat', y)")
    return (
        links.distinct()
        .join(points.toDF("u", "u_point"), "u")
        .join(points.toDF("v", "v_point"), "v")
    )


def build_road_lines(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return distinct links with known endpoints, filling missing geometry with a straight line."""
    return (
        _with_endpoints(links, nodes)
        .withColumn("geometry", F.coalesce("geometry", F.array("u_point", "v_point")))
        .select(*links.columns)
    )


def explode_line_vertices(lines: DataFrame) -> DataFrame:
    """Return one row per link and vertex, numbered from 0 along the line."""
    return lines.selectExpr(
        "link_id", "posexplode(geometry) AS (vertex_no, vertex)"
    ).selectExpr(
        "link_id", "vertex_no", "vertex.lon AS longitude", "vertex.lat AS latitude"
    )


def drop_descriptive_columns(lines: DataFrame) -> DataFrame:
    """Drop string, array and map columns other than ``geometry``; street matching never reads them."""
    descriptive_columns = [
        field.name
        for field in lines.schema
        if isinstance(field.dataType, (StringType, ArrayType, MapType))
        and field.name != "geometry"
    ]
    return lines.drop(*descriptive_columns)


def build_place_networks(
    links: DataFrame, nodes: DataFrame, places: DataFrame
) -> DataFrame:
    """Return the drivable lines with a vertex inside each place, without clipping them."""
    lines = checkpoint(
        build_road_lines(drop_descriptive_columns(filter_drivable(links)), nodes)
    )
    vertices = explode_line_vertices(lines).drop("vertex_no")
    place_links = (
        join_points_to_places(vertices, places).select("place_id", "link_id").distinct()
    )
    return place_links.join(lines, "link_id").select("place_id", *lines.columns)


def _get_junctions(links: DataFrame) -> DataFrame:
    return links.selectExpr("explode(array(u, v)) AS node").distinct()


def find_network_components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the connected component of each drivable junction; ``is_main`` flags the largest."""
    roads = checkpoint(
        _with_endpoints(filter_drivable(links).select("u", "v"), nodes).select("u", "v")
    )
    components = checkpoint(
        connected_components(_get_junctions(roads), roads.toDF("src", "dst"))
    )
    main_component = components.agg(
        F.expr("min_by(component, (-component_size, component)) AS main")
    )
    return with_totals(components, main_component).selectExpr(
        "node AS node_id", "component", "component_size", "component = main AS is_main"
    )


def compute_distance_to_monitored(
    links: DataFrame, nodes: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Compute the driving distance from each junction to the nearest one with a sensor nearby.

    Runs one multi-source shortest-path search from all monitored junctions over the reversed graph.
    Links with a negative or unknown length are not traversed.
    """
    roads = checkpoint(
        _with_endpoints(filter_drivable(links).select("u", "v", "length_m"), nodes)
    )
    monitored_nodes = checkpoint(find_monitored_nodes(nodes, sensors).toDF("node"))
    reversed_links = roads.filter(
        is_finite("length_m") & (F.col("length_m") >= 0)
    ).select(
        F.col("v").alias("src"),
        F.col("u").alias("dst"),
        F.col("length_m").alias("length"),
        z_order("v_point.lon", "v_point.lat").alias("locality"),
    )
    return (
        _get_junctions(roads)
        .join(monitored_nodes.withColumn("watched", F.lit(True)), "node", "left")
        .join(find_nearest_sources(reversed_links, monitored_nodes), "node", "left")
        .selectExpr(
            "node AS node_id",
            "watched IS NOT NULL AS watched",
            "distance AS distance_m",
        )
    )
