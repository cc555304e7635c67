"""RDF vocabulary for the graph store, and IRI builders for sensors, entries and connections."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.columns import ColumnOrName
from kerbflow.functions.numbers import plain_decimal
from kerbflow.functions.times import format_iso_timestamp

# Namespaces, classes, properties and literal types. These must match existing stores.
EX = "http://www.example.com/traffic#"
XSD = "http://www.w3.org/2001/XMLSchema#"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"

SENSOR = f"{EX}Sensor"
LONGITUDE = f"{EX}longitude"
LATITUDE = f"{EX}latitude"

TRAFFIC_ENTRY = f"{EX}TrafficEntry"
BELONGS_TO = f"{EX}belongsTo"
TRAFFIC_FLOW = f"{EX}trafficFlow"
WINDOW_START = f"{EX}windowStart"
WINDOW_END = f"{EX}windowEnd"

CONNECTION = f"{EX}Connection"
SOURCE = f"{EX}source"
TARGET = f"{EX}target"

XSD_FLOAT = f"{XSD}float"
XSD_DATE_TIME = f"{XSD}dateTime"
XSD_STRING = f"{XSD}string"
RDF_LANGUAGE_STRING = "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString"

SENSOR_PREFIX = f"{EX}sensor_"
ENTRY_INFIX = "/entry_"
EDGE_PREFIX = f"{EX}edge_"
MISSING_COORDINATE = "None"


def format_coordinate(coordinate: str) -> Column:
    """Format a coordinate for use in IRIs and time-series tags."""
    return F.coalesce(plain_decimal(coordinate), F.lit(MISSING_COORDINATE))


def sensor_iri(longitude: str, latitude: str) -> Column:
    """Build a sensor's IRI from its exact coordinates, since the feed has no sensor id."""
    return F.concat(
        F.lit(SENSOR_PREFIX),
        format_coordinate(longitude),
        F.lit("_"),
        format_coordinate(latitude),
    )


def entry_iri(sensor: ColumnOrName, window_start: ColumnOrName) -> Column:
    """Build the IRI of a sensor's flow entry for a one-minute window."""
    return F.concat(sensor, F.lit(ENTRY_INFIX), format_iso_timestamp(window_start))


def edge_iri(source: ColumnOrName, target: ColumnOrName) -> Column:
    """Build the IRI of the directed edge between two sensor IRIs."""
    source_coords, target_coords = (
        F.substring_index(iri, SENSOR_PREFIX, -1) for iri in (source, target)
    )
    return F.concat(F.lit(EDGE_PREFIX), source_coords, F.lit("_to_"), target_coords)


def iri_coordinates(sensor_col: str) -> tuple[str, str]:
    """Build SQL to parse longitude and latitude from a sensor IRI column; null if unparseable."""
    longitude = f"substring_index(substring_index({sensor_col}, '_', -2), '_', 1)"
    latitude = f"substring_index({sensor_col}, '_', -1)"
    return f"try_cast({longitude} AS double)", f"try_cast({latitude} AS double)"
