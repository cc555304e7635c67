"""Test column expressions against pure-Python results and published reference values."""

import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbflow.functions.bands import traffic_band
from kerbflow.functions.distances import (
    distance_upper_bound,
    with_geodesic_distance,
    with_padded_bbox,
    with_segment_distance,
)
from kerbflow.functions.numbers import plain_decimal, read_number
from kerbflow.functions.times import read_time
from kerbflow.functions.vocabulary import (
    edge_iri,
    entry_iri,
    iri_coordinates,
    sensor_iri,
)
from tests import brute_force
from tests.builders import EX, decimal
from tests.comparison import collect_rows

ENDPOINT_COLUMNS = ("lon1", "lat1"), ("lon2", "lat2")
ENDPOINT_SCHEMA = "lon1 double, lat1 double, lon2 double, lat2 double"

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
positions = st.tuples(st.floats(-180, 180), st.floats(-85, 85))


def apply(spark, column_fn, values: list, data_type: str) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(column_fn("value")))]


@few_examples
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False),
        min_size=50,
    )
)
def test_plain_decimal_returns_shortest_string_without_exponent(spark, samples):
    values = [
        *samples,
        0.0,
        -0.0,
        12.0,
        -0.000742,
        1e7,
        2e23,
        *(2.0**n for n in range(-80, 80)),
    ]
    values += [
        float(f"{mantissa}e-{n}")
        for mantissa in (1, 2, 9, 10.5, -1234567)
        for n in range(300)
    ]
    assert apply(spark, plain_decimal, values, "double") == [
        decimal(value) for value in values
    ]


def test_plain_decimal_is_null_unless_finite(spark):
    assert (
        apply(spark, plain_decimal, [None, math.nan, -math.inf], "double") == [None] * 3
    )


def test_read_number_accepts_only_decimal_and_scientific_notation(spark):
    valid = {"-3.0": -3.0, "1.2000E+01": 12.0, "7": 7.0, "5e-1": 0.5}
    invalid = dict.fromkeys(
        ["", " 1", "1 ", "1\n", "+1", ".5", "5.", "1d", "0x1p3", "NaN", None]
    )
    cases = valid | invalid
    assert apply(spark, read_number, list(cases), "string") == list(cases.values())


def test_read_time_accepts_only_complete_valid_timestamps(spark):
    valid = {
        "2024-01-01 10:00:00": datetime(2024, 1, 1, 10),
        "2024-01-01T10:00:00.25Z": datetime(2024, 1, 1, 10, 0, 0, 250_000),
        "2024-01-01T10:00:00+01:00": datetime(2024, 1, 1, 9),
        "2024-02-29T23:45:00.000001-00:30": datetime(2024, 3, 1, 0, 15, 0, 1),
    }
    invalid = [
        "2024-01-01",
        "2024-01-01 10:00",
        "2023-02-29 10:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00:00.1234567",
        "2024-01-01 10:00:00+0100",
        "0000-00-00 00:00:00",
        "1704067200",
        None,
    ]
    cases = valid | dict.fromkeys(invalid)
    assert apply(spark, read_time, list(cases), "string") == list(cases.values())


def test_traffic_band_uses_signed_flow(spark):
    flows = [-89.0, 4.999, 5.0, 14.999, 15.0, math.nan, None]
    colours = ["green", "green", "orange", "orange", "red", "red", None]
    assert apply(spark, traffic_band, flows, "double") == colours


def test_iris_encode_coordinates(spark):
    sensors = spark.range(1).withColumns(
        {
            "west": sensor_iri("-0.0005D", "51D"),
            "lost": sensor_iri("double('NaN')", "2.5D"),
        }
    )
    start = F.expr("TIMESTAMP_NTZ '2025-05-13 07:01:00'")
    iri_columns = ["west", entry_iri("lost", start), edge_iri("west", "lost")]
    assert collect_rows(
        sensors.select(*iri_columns, *map(F.expr, iri_coordinates("lost")))
    ) == [
        (
            f"{EX}sensor_-0.0005_51.0",
            f"{EX}sensor_None_2.5/entry_2025-05-13T07:01:00",
            f"{EX}edge_-0.0005_51.0_to_None_2.5",
            None,
            2.5,
        )
    ]


def test_geodesic_matches_known_distances(spark):
    cases = {
        (0.0, 0.0, 1.0, 0.0): 111_319.491,
        (0.0, 0.0, 0.0, 1.0): 110_574.389,
        (179.5, 0.0, -179.5, 0.0): 111_319.491,
        (10.0, 0.0, 10.0, 90.0): 10_001_965.729,
        (144.424867889, -37.951033417, 143.926495528, -37.652821139): 54_972.271,
        (3.0, 4.0, 3.0, 4.0): 0.0,
    }
    distance_df = with_geodesic_distance(
        spark.createDataFrame(list(cases), ENDPOINT_SCHEMA), *ENDPOINT_COLUMNS
    )
    assert [row.distance_m for row in distance_df.collect()] == pytest.approx(
        list(cases.values()), abs=1e-3, rel=0
    )


@few_examples
@given(st.lists(st.tuples(positions, positions), min_size=40))
def test_geodesic_distance_is_within_bounds(spark, pairs):
    df = spark.createDataFrame(
        [(*start, *end) for start, end in pairs], ENDPOINT_SCHEMA
    )
    distance_df = with_geodesic_distance(df, *ENDPOINT_COLUMNS).withColumn(
        "bound", distance_upper_bound(*ENDPOINT_COLUMNS)
    )
    bbox_df = with_padded_bbox(
        distance_df, ENDPOINT_COLUMNS[0], ENDPOINT_COLUMNS[0], "distance_m"
    )
    for row, pair in zip(bbox_df.collect(), pairs):
        assert row.distance_m <= row.bound + 1e-6
        assert (
            row.min_lon <= row.lon2 <= row.max_lon
            and row.min_lat <= row.lat2 <= row.max_lat
        )
        if row.distance_m < 1e7:
            assert row.distance_m == pytest.approx(
                brute_force.geodesic_distance(*pair), abs=1e-3, rel=0
            )


def test_segment_distance_projects_onto_segment_and_clamps_to_endpoints(spark):
    vertex_type = "struct<lon: double, lat: double>"
    df = spark.createDataFrame(
        [
            (0.0, 60.0, (-1.0, 61.0), (1.0, 61.0)),
            (0.0, 60.0, (2.0, 60.0), (5.0, 60.0)),
            (0.0, 60.0, (0.0, 59.0), (0.0, 59.0)),
        ],
        f"longitude double, latitude double, head {vertex_type}, tail {vertex_type}",
    )
    distances = [row.distance_m for row in with_segment_distance(df).collect()]
    assert distances == pytest.approx([111_195.08] * 3)
