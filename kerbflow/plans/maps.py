"""Jobs that build map layers from exported predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import maps
from kerbflow.plans import inputs
from kerbflow.session import run_concurrently
from kerbflow.sources.outputs import save
from kerbflow.sources.prediction_csv import parse_lines
from kerbflow.sources.tables import read_table
from kerbflow.workspace import checkpoint, get_output_folder

# Saved searches for the map's search box: by latitude, by longitude and by sensor name.
SAVED_SEARCHES = ("-41.00", ", -0.00", "SENSOR_0.00")


def write_map_layers(lines: DataFrame, folder: str) -> DataFrame:
    """Parse lines, write ``markers``, ``heat_points`` and ``invalid_lines``; return the markers."""
    parsed = checkpoint(parse_lines(lines))
    predictions = parsed.filter("is_valid")
    invalid_lines = parsed.filter("NOT is_valid")
    markers, *_ = run_concurrently(
        lines.sparkSession,
        lambda: save(maps.markers(predictions), f"{folder}/markers"),
        lambda: save(maps.heat_points(predictions), f"{folder}/heat_points"),
        lambda: save(
            invalid_lines.select("line_id", "line_text"), f"{folder}/invalid_lines"
        ),
    )
    return markers


def prediction_map_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the map's coloured markers and heatmap points, and return the markers."""
    lines = read_table(spark, data_dir, "prediction_lines")
    return write_map_layers(lines, f"{get_output_folder(spark, 'map', output_dir)}/map")


def map_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the map's centre, bounds and heatmap value range."""
    return maps.compute_extent(inputs.predictions(spark, data_dir))


def heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted points for client-side heatmap rendering."""
    return maps.heat_points(inputs.predictions(spark, data_dir))


def heat_grid(
    spark: SparkSession, data_dir: str, zoom: int = maps.START_ZOOM
) -> DataFrame:
    """Sum predicted flow per grid cell, for networks with too many points to render client-side."""
    return maps.aggregate_heat_cells(inputs.predictions(spark, data_dir), zoom)


def heat_surface(
    spark: SparkSession, data_dir: str, zoom: int = maps.START_ZOOM
) -> DataFrame:
    """Build a raster by smoothing each prediction over the heatmap radius."""
    return maps.build_heat_raster(inputs.predictions(spark, data_dir), zoom)


def marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby markers at every zoom level."""
    return maps.cluster_markers(inputs.predictions(spark, data_dir))


def search_sensors(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Find markers by a substring of their coordinate label or sensor name."""
    return maps.search_markers(inputs.predictions(spark, data_dir), texts)


def street_predicted_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour each street by the mean predicted flow of the sensors along it."""
    return maps.compute_street_colours(
        inputs.predictions(spark, data_dir), inputs.streets(spark, data_dir)
    )
