"""Builders for small test inputs. All names, locations and messages are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

EX = "http://www.example.com/traffic#"
XSD = "http://www.w3.org/2001/XMLSchema#"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"

DAY = "2025-05-13"

_TEXT = pa.string()
_NUMBER = pa.float64()
_ID = pa.int64()
_TIME = pa.timestamp("us")
_LINE = pa.list_(pa.struct({"lon": _NUMBER, "lat": _NUMBER}))

COLUMNS = {
    "feed_records": {
        **dict.fromkeys(["x", "y", "val"], _NUMBER),
        **dict.fromkeys(["units", "reading", "dt", "color"], _TEXT),
    },
    "sensor_messages": {"message_id": _ID, "received_at": _TIME, "payload": _TEXT},
    "flow_log": {
        "sensor": _TEXT,
        "window_start": _TIME,
        "window_end": _TIME,
        "batch_id": _ID,
        **dict.fromkeys(["longitude", "latitude"], _NUMBER),
        **dict.fromkeys(
            ["total_plates_in", "total_plates_out", "traffic_flow"], _NUMBER
        ),
    },
    "store_triples": dict.fromkeys(
        ["subject", "predicate", "object_text", "datatype"], _TEXT
    ),
    "street_features": {"street_id": _ID, "feature": _TEXT},
    "road_nodes": {"node_id": _ID, "x": _NUMBER, "y": _NUMBER, "highway": _TEXT},
    "road_links": {
        **dict.fromkeys(["link_id", "u", "v"], _ID),
        "link_key": pa.int32(),
        **dict.fromkeys(["highway", "access_tag", "street_name", "maxspeed"], _TEXT),
        "oneway": pa.bool_(),
        "length_m": _NUMBER,
        "geometry": _LINE,
    },
    "place_boundaries": {"place_id": _ID, "place_name": _TEXT, "boundary": _LINE},
    "prediction_lines": {"line_id": _ID, "line_text": _TEXT},
    "model_weights": {
        "tensor_name": _TEXT,
        "shape": pa.list_(pa.int32()),
        "weights": pa.list_(_NUMBER),
    },
}


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the schema of the named input table."""
    columns = COLUMNS[name]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(columns))


def write_tables(output_dir: Path, base: str | None = None, **rows: list[tuple]) -> str:
    """Write every input table as Parquet, appending the given rows to any read from ``base``."""
    for name in COLUMNS:
        parts = [table(name, rows.get(name, []))]
        if base:
            parts.insert(
                0, pq.read_table(f"{base}/{name}.parquet").cast(parts[0].schema)
            )
        pq.write_table(pa.concat_tables(parts), output_dir / f"{name}.parquet")
    return str(output_dir)


def at(time_of_day: str) -> datetime:
    """Return the datetime for a time of day on the test date."""
    return datetime.fromisoformat(f"{DAY} {time_of_day}")


def decimal(value: float | None) -> str:
    return (
        "None" if value is None else np.format_float_positional(value + 0.0, trim="0")
    )


def sensor(lon: float | None, lat: float | None) -> str:
    return f"{EX}sensor_{decimal(lon)}_{decimal(lat)}"


def payload(location: tuple, reading: str, value: object, time_str: str) -> str:
    """Build a sensor's JSON message. 'In' and 'Out' are short for the plate categories."""
    category = f"Plates {reading}" if reading in ("In", "Out") else reading
    timestamp = f"{DAY} {time_str}" if len(time_str) < 16 else time_str
    return json.dumps(
        {
            "x": location[0],
            "y": location[1],
            "val": value,
            "reading": category,
            "dt": timestamp,
        }
    )


def flow_log_row(
    location: tuple, start: datetime, flow: float | None, batch_id: int = 1
) -> tuple:
    """Build a ``flow_log`` row for a one-minute window."""
    end = start + timedelta(minutes=1)
    return sensor(*location), start, end, batch_id, *location, flow, 0.0, flow


def line(*vertices: tuple) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in vertices]


def feature(vertices: object, kind: str = "LineString", **properties: object) -> str:
    geometry = {"type": kind, "coordinates": vertices}
    return json.dumps(
        {"type": "Feature", "properties": properties, "geometry": geometry}
    )


def sensor_triples(location: tuple) -> list[tuple]:
    subject = sensor(*location)
    return [
        (subject, RDF_TYPE, f"{EX}Sensor", None),
        (subject, f"{EX}longitude", decimal(location[0]), f"{XSD}float"),
        (subject, f"{EX}latitude", decimal(location[1]), f"{XSD}float"),
    ]


def entry_triples(location: tuple, start: datetime, *flows: str) -> list[tuple]:
    subject = f"{sensor(*location)}/entry_{start.isoformat()}"
    return [
        (subject, RDF_TYPE, f"{EX}TrafficEntry", None),
        (subject, f"{EX}belongsTo", sensor(*location), None),
        (subject, f"{EX}windowStart", start.isoformat(), f"{XSD}dateTime"),
        (
            subject,
            f"{EX}windowEnd",
            (start + timedelta(minutes=1)).isoformat(),
            f"{XSD}dateTime",
        ),
        *[(subject, f"{EX}trafficFlow", flow, f"{XSD}float") for flow in flows],
    ]


def connection_triples(source: tuple, target: tuple) -> list[tuple]:
    subject = (
        f"{EX}edge_{'_'.join(map(decimal, source))}_to_{'_'.join(map(decimal, target))}"
    )
    return [
        (subject, RDF_TYPE, f"{EX}Connection", None),
        (subject, f"{EX}source", sensor(*source), None),
        (subject, f"{EX}target", sensor(*target), None),
    ]
