"""Jobs that build, repair and inspect the sensor graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.bands import RED_THRESHOLD
from kerbflow.functions.geo import z_order
from kerbflow.functions.vocabulary import iri_coordinates
from kerbflow.operators import graphs, proximity, sensor_graph
from kerbflow.operators.bridges import find_bridging_links
from kerbflow.operators.components import connected_components
from kerbflow.operators.history import compute_flow_correlations
from kerbflow.operators.paths import find_nearest_sources
from kerbflow.operators.sensor_graph import StreetRule
from kerbflow.operators.triples import get_graph_nodes
from kerbflow.plans import inputs
from kerbflow.sources.outputs import save
from kerbflow.sources.tables import read_table
from kerbflow.workspace import checkpoint, get_output_folder


def _build_expected_links(
    spark: SparkSession, data_dir: str, rule: StreetRule
) -> DataFrame:
    sensors, lines = inputs.load(spark, data_dir, inputs.sensors, inputs.street_lines)
    return sensor_graph.link_sensors(sensors, lines, rule)


def _load_stored_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    connections = checkpoint(inputs.connections(spark, data_dir))
    nodes = get_graph_nodes(read_table(spark, data_dir, "store_triples"), connections)
    return checkpoint(nodes), connections


def sensor_graph_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save links between nearest neighbours and sensors within 100 m of one street."""
    path = f"{get_output_folder(spark, 'sensor-graph', output_dir)}/links"
    return save(_build_expected_links(spark, data_dir, StreetRule.DISTANCE), path)


def sensor_graph_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link sensors in the same street bounding box, and each sensor to its nearest neighbour."""
    return _build_expected_links(spark, data_dir, StreetRule.BOUNDING_BOX)


def connection_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the stored connections with the graph of all sensors and return the diff."""
    path = f"{get_output_folder(spark, 'link-refresh', output_dir)}/links"
    connections = inputs.connections(spark, data_dir)
    stored_links = save(
        connections.select(*graphs.canonical_pair("src", "dst")).distinct(), path
    )
    expected_links = _build_expected_links(spark, data_dir, StreetRule.DISTANCE)
    changes = checkpoint(sensor_graph.link_changes(stored_links, expected_links))
    save(changes.filter("outcome != 'removed'").select(*graphs.PAIR_KEY), path)
    return changes


def nearest_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's nearest neighbour, with no distance limit."""
    return proximity.find_nearest_neighbours(inputs.sensors(spark, data_dir))


def close_sensor_pairs(
    spark: SparkSession,
    data_dir: str,
    within_m: float = proximity.PROXIMITY_THRESHOLD_M,
) -> DataFrame:
    """Find sensor pairs within ``within_m`` metres, flagging those with equal stored positions."""
    return proximity.find_close_pairs(inputs.sensors(spark, data_dir), within_m)


def fallback_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nearest-neighbour links missing from the graph store."""
    sensors = inputs.sensors(spark, data_dir)
    connections = inputs.connections(spark, data_dir)
    return sensor_graph.find_missing_nearest_links(sensors, connections)


def connection_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored connection's length in metres, to detect implausibly long links."""
    sensors = inputs.sensors(spark, data_dir)
    connections = inputs.connections(spark, data_dir)
    return proximity.with_link_lengths(connections, sensors)


def neighbour_flow_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flow correlation per link, to test the assumption that linked sensors covary."""
    neighbours = graphs.to_undirected(inputs.connections(spark, data_dir))
    return compute_flow_correlations(inputs.history(spark, data_dir), neighbours)


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the connected components of the stored sensor graph."""
    return connected_components(*_load_stored_graph(spark, data_dir)).withColumnRenamed(
        "node", "sensor"
    )


def bridge_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest additional links that would make the sensor graph connected."""
    return find_bridging_links(
        inputs.sensors(spark, data_dir), inputs.connections(spark, data_dir)
    )


def three_hop_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensors that can influence each forecast through the model's three graph layers."""
    sensors = inputs.load_sensors_with_history(spark, data_dir)
    return graphs.find_k_hop_neighbourhoods(
        sensors, inputs.connections(spark, data_dir)
    )


def hops_to_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's hop count to the nearest sensor with a prediction in the red band."""
    nodes, connections = _load_stored_graph(spark, data_dir)
    congested = inputs.load_usable_predictions(spark, data_dir).filter(
        F.col("predicted_flow") >= RED_THRESHOLD
    )
    congested_nodes = congested.selectExpr("sensor AS node").distinct()
    sources = checkpoint(nodes.join(congested_nodes, "node", "left_semi"))
    edges = graphs.add_reverse_links(connections).withColumns(
        {"length": F.lit(1), "locality": z_order(*iri_coordinates("src"))}
    )
    return nodes.join(find_nearest_sources(edges, sources), "node", "left").selectExpr(
        "node AS sensor", "int(distance) AS hops", "source AS nearest_red"
    )
