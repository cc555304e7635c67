"""Jobs that process streets and the road graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.geo import bounding_box
from kerbflow.operators import roads, streets
from kerbflow.operators.chains import merge_chains
from kerbflow.plans import inputs
from kerbflow.sources import geojson
from kerbflow.sources.outputs import save
from kerbflow.sources.tables import read_repartitioned, read_table
from kerbflow.workspace import checkpoint, get_output_folder


def _read_road_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "road_links"), read_table(
        spark, data_dir, "road_nodes"
    )


def street_network_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder_per_place: bool = False,
) -> DataFrame:
    """Export each place's drivable streets as GeoJSON and summarise the written features."""
    path = f"{get_output_folder(spark, 'street-export', output_dir)}/streets"
    places = read_table(spark, data_dir, "place_boundaries")
    networks = roads.build_place_networks(*_read_road_graph(spark, data_dir), places)
    geojson.write_features(networks, path, folder_per_place)
    return geojson.read_features(spark, path).selectExpr(
        "place_id",
        "link_id",
        "u",
        "v",
        "int(link_key) AS link_key",
        "oneway",
        "length_m",
        "size(geometry) AS vertex_count",
        "geometry[0].lon AS start_lon",
        "geometry[0].lat AS start_lat",
        "element_at(geometry, -1).lon AS end_lon",
        "element_at(geometry, -1).lat AS end_lat",
    )


def street_geojson_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid GeoJSON features into a ``streets`` table and invalid ones into ``rejected``."""
    folder = get_output_folder(spark, "street-import", output_dir)
    parsed = checkpoint(
        geojson.parse_features(
            read_repartitioned(spark, data_dir, "street_features")
        ).withColumn("feature", F.expr("IF(problem IS NULL, NULL, feature)"))
    )
    rejected = parsed.filter("problem IS NOT NULL").select(
        "street_id", "problem", "feature"
    )
    save(rejected, f"{folder}/rejected")
    accepted = parsed.filter("problem IS NULL").select(
        "street_id",
        "u",
        "v",
        "link_key",
        "oneway",
        "length_m",
        F.size("geometry").alias("vertex_count"),
        *bounding_box("geometry"),
        "geometry",
    )
    return save(accepted, f"{folder}/streets").drop("geometry")


def street_tile_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    streets_per_file: int = geojson.STREETS_PER_FILE,
) -> DataFrame:
    """Export streets as size-limited FeatureCollections per map tile and read them back."""
    path = f"{get_output_folder(spark, 'street-tiles', output_dir)}/tiles"
    parsed = geojson.parse_features(
        read_repartitioned(spark, data_dir, "street_features")
    )
    valid = parsed.filter("problem IS NULL").select(
        "street_id", "u", "v", "link_key", "oneway", "length_m", "geometry"
    )
    geojson.write_tiles(checkpoint(valid), path, per_file=streets_per_file)
    return geojson.read_tiles(spark, path)


def street_network_simplify(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge chains of drivable links into junction-to-junction streets and save the result."""
    table_path = f"{get_output_folder(spark, 'street-chains', output_dir)}/streets"
    links, nodes = _read_road_graph(spark, data_dir)
    drivable = roads.filter_drivable(links).select(
        "link_id", "u", "v", "length_m", "geometry"
    )
    return save(
        merge_chains(checkpoint(roads.build_road_lines(drivable, nodes))), table_path
    ).drop("geometry")


def road_edge_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vertex of each road link, for rendering the full road graph."""
    links, nodes = _read_road_graph(spark, data_dir)
    lines = roads.build_road_lines(links.select("link_id", "u", "v", "geometry"), nodes)
    return roads.explode_line_vertices(lines)


def street_bbox_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sensors inside each street's bounding box."""
    lines, sensors = inputs.load(spark, data_dir, inputs.streets, inputs.sensors)
    return streets.join_points_to_street_boxes(lines, sensors).select(
        "street_id", "sensor"
    )


def street_distance_matches(
    spark: SparkSession, data_dir: str, within_m: float = streets.STREET_BUFFER_M
) -> DataFrame:
    """Find the sensors within ``within_m`` metres of each street (100 by default)."""
    lines, sensors = inputs.load(spark, data_dir, inputs.streets, inputs.sensors)
    matches = streets.join_points_near_streets(lines, sensors, within_m)
    return matches.select("street_id", "sensor", "distance_m")


def nearest_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each sensor to its nearest street, and flag those too far away to get a street link."""
    lines = geojson.valid_streets(
        read_repartitioned(spark, data_dir, "street_features")
    )
    snapped = streets.snap_to_streets(lines, inputs.sensors(spark, data_dir))
    return snapped.withColumn(
        "off_network", F.col("distance_m") >= streets.STREET_BUFFER_M
    )


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the drivable road network and flag the largest."""
    return roads.find_network_components(*_read_road_graph(spark, data_dir))


def road_distance_to_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each junction's driving distance to the nearest sensor to find coverage gaps."""
    return roads.compute_distance_to_monitored(
        *_read_road_graph(spark, data_dir), inputs.sensors(spark, data_dir)
    )
