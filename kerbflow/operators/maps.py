"""Build map layers as renderer-independent tables.

``predictions`` has ``sensor``, ``longitude``, ``latitude``, ``predicted_flow`` and
``search_label``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.bands import traffic_band
from kerbflow.functions.columns import with_totals
from kerbflow.functions.geo import mercator_pixels
from kerbflow.functions.numbers import finite_or_null, is_finite
from kerbflow.functions.text import ascii_lower
from kerbflow.operators.streets import join_points_near_streets
from kerbflow.workspace import checkpoint

# The initial zoom level and the heatmap radius in pixels.
START_ZOOM = 12
HEAT_RADIUS_PIXELS = 20

SURFACE_CELL_PIXELS = 10
CLUSTER_PIXELS = 80
MAX_ZOOM = 18


def filter_finite_predictions(predictions: DataFrame) -> DataFrame:
    """Keep the rows with a finite ``predicted_flow``, which is safe to sum and compare."""
    return predictions.filter(is_finite("predicted_flow"))


def compute_extent(predictions: DataFrame) -> DataFrame:
    """Return a single row with the map's centre, bounds and heatmap value range."""
    flow = finite_or_null("predicted_flow")
    return predictions.agg(
        F.count("*").alias("point_count"),
        F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
        F.min(flow).alias("min_flow"),
        F.max(flow).alias("max_flow"),
    )


def markers(predictions: DataFrame) -> DataFrame:
    """Build one coloured marker per prediction, with a plain-text popup and the map's centre."""
    popup = F.format_string(
        "Sensor %s at (%s): predicted net flow %s",
        "sensor",
        "search_label",
        F.expr("coalesce(string(predicted_flow), 'unknown')"),
    )
    layer = predictions.select(
        "line_id",
        "sensor",
        "latitude",
        "longitude",
        "predicted_flow",
        traffic_band("predicted_flow").alias("color"),
        "search_label",
        popup.alias("popup"),
    )
    return with_totals(
        layer, compute_extent(predictions).select("center_latitude", "center_longitude")
    )


def heat_points(predictions: DataFrame) -> DataFrame:
    """Return heatmap points as (latitude, longitude, weight), the order web map libraries expect."""
    return filter_finite_predictions(predictions).select(
        "latitude", "longitude", "predicted_flow"
    )


def aggregate_heat_cells(
    predictions: DataFrame,
    zoom: int = START_ZOOM,
    cell_pixels: int = HEAT_RADIUS_PIXELS,
) -> DataFrame:
    """Compute the count and signed sum of the predictions in each square map cell."""
    x, y = mercator_pixels("longitude", "latitude", zoom)
    return (
        heat_points(predictions)
        .groupBy(
            F.floor(x / cell_pixels).alias("cell_x"),
            F.floor(y / cell_pixels).alias("cell_y"),
        )
        .agg(
            F.count("*").alias("point_count"),
            F.sum("predicted_flow").alias("intensity"),
        )
    )


def build_heat_raster(
    predictions: DataFrame,
    zoom: int = START_ZOOM,
    radius: int = HEAT_RADIUS_PIXELS,
    cell_pixels: int = SURFACE_CELL_PIXELS,
) -> DataFrame:
    """Rasterise each prediction onto the cells within ``radius`` pixels, with linear decay.

    Each point is exploded into a few cells, so there is no join and only partial sums are shuffled.
    """
    x, y = mercator_pixels("longitude", "latitude", zoom)
    radius_cells = math.ceil(radius / cell_pixels)
    cells = heat_points(predictions).select(
        "predicted_flow", x.alias("x"), y.alias("y")
    )
    for axis in "xy":
        cell_sql = f"floor({axis} / {cell_pixels})"
        cells = cells.selectExpr(
            "*",
            f"explode(sequence({cell_sql} - {radius_cells}, {cell_sql} + {radius_cells})) AS cell_{axis}",
        ).selectExpr("*", f"(cell_{axis} + 0.5D) * {cell_pixels} - {axis} AS d{axis}")
    return (
        cells.withColumn("distance", F.expr("sqrt(dx * dx + dy * dy)"))
        .filter(F.col("distance") < radius)
        .withColumn("weight", 1 - F.col("distance") / radius)
        .groupBy("cell_x", "cell_y")
        .agg(
            F.count("*").alias("point_count"),
            F.sum("weight").alias("total_weight"),
            F.expr("sum(weight * predicted_flow) AS intensity"),
        )
    )


def cluster_markers(
    predictions: DataFrame, max_zoom: int = MAX_ZOOM, cell_pixels: int = CLUSTER_PIXELS
) -> DataFrame:
    """Cluster markers by screen cell at every zoom level, with their centroid and maximum flow.

    Cells nest from one level to the next, so pixel coordinates are computed once and only the finest
    cells are replicated for the coarser levels.
    """
    x, y = mercator_pixels("longitude", "latitude", max_zoom)
    finest_cells = predictions.groupBy(
        F.floor(x / cell_pixels).alias("x"), F.floor(y / cell_pixels).alias("y")
    ).agg(
        F.count("*").alias("markers"),
        F.sum("latitude").alias("latitudes"),
        F.sum("longitude").alias("longitudes"),
        F.max(finite_or_null("predicted_flow")).alias("max_flow"),
    )
    return (
        finest_cells.selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
        .groupBy(
            "zoom",
            *[
                F.expr(f"shiftright({axis}, {max_zoom} - zoom) AS cell_{axis}")
                for axis in "xy"
            ],
        )
        .agg(
            F.sum("markers").alias("marker_count"),
            F.expr("sum(latitudes) / sum(markers) AS latitude"),
            F.expr("sum(longitudes) / sum(markers) AS longitude"),
            F.max("max_flow").alias("max_flow"),
        )
    )


def search_markers(predictions: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Return one row per term and marker whose label or sensor contains it, ignoring ASCII case."""
    unique_terms = F.lit(list(dict.fromkeys(search_terms))).cast("array<string>")
    lowercase_term = ascii_lower("search_text")
    return (
        predictions.withColumn("label", ascii_lower("search_label"))
        .withColumn("name", ascii_lower("sensor"))
        .withColumn("search_text", F.explode(unique_terms))
        .filter(
            F.contains("label", lowercase_term) | F.contains("name", lowercase_term)
        )
        .select("search_text", "line_id", "sensor", "search_label", "predicted_flow")
    )


def compute_street_colours(predictions: DataFrame, streets: DataFrame) -> DataFrame:
    """Colour each street by the mean of the predictions near it.

    Predictions are pre-aggregated by position, so each position is joined to streets only once.
    """
    position_totals = checkpoint(
        filter_finite_predictions(predictions)
        .groupBy("longitude", "latitude")
        .agg(
            F.count("*").alias("predictions"),
            F.sum("predicted_flow").alias("flow_sum"),
            F.max("predicted_flow").alias("max_flow"),
        )
    )
    return (
        join_points_near_streets(streets, position_totals)
        .groupBy("street_id")
        .agg(
            F.sum("predictions").alias("prediction_count"),
            F.expr("sum(flow_sum) / sum(predictions) AS mean_flow"),
            F.max("max_flow").alias("max_flow"),
        )
        .withColumn("color", traffic_band("mean_flow"))
    )
