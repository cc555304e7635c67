"""Synthetic edge-case rows for the tests. Many are deliberately malformed."""

import math
from datetime import datetime, timedelta

from tests.builders import (
    EX,
    RDF_TYPE,
    XSD,
    at,
    connection_triples,
    entry_triples,
    feature,
    line,
    flow_log_row,
    payload,
    sensor,
    sensor_triples,
)

NAN, INF = math.nan, math.inf

# MIDDLE is exactly equidistant from WEST and EAST. TWIN is about a centimetre from REMOTE.
WEST = (0.5 - 2**-11, -41.5)
MIDDLE = (0.5, -41.5)
EAST = (0.5 + 2**-11, -41.5)
REMOTE, TWIN = (3.25, -38.0), (3.2500001, -38.0)
MERIDIAN = (0.0, -41.25)
TINY = (-1.5e-9, -41.2)
NORTHERN = (12.0, 60.0)
OFF_MAP = (200.0, -89.0)
HALF_KNOWN = (None, -41.5)

# This local time falls in a daylight saving gap in the test session's time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)
EVENING = datetime(2025, 5, 12, 16, 40)
MIDNIGHT = datetime(2025, 5, 13)


def _minutes(count: int) -> timedelta:
    return timedelta(minutes=count)


FEED_RECORDS = [
    (*position, value, "vehicles", category, event_time, None)
    for position, value, category, event_time in [
        (MIDDLE, 3.0, "Plates In", "2025-05-13 00:00:00"),
        (MIDDLE, 3.0, "Plates In", "2025-05-13 00:00:00"),
        (MIDDLE, 1.5, "Plates Out", "2025-05-13T23:00:59.999999+23:00"),
        (MIDDLE, None, "Plates Out", "2025-05-12T23:31:00-00:30"),
        (MIDDLE, NAN, "Plates In", "2025-05-13 00:02:00"),
        (MIDDLE, NAN, "Plates In", "2025-05-13 00:02:00"),
        (MIDDLE, INF, "Plates In", "2025-05-13 00:03:00"),
        (MIDDLE, 2.0, "Plates In", "2025-03-09 02:30:10"),
        (MIDDLE, 2.0, "Plates In", "1969-12-31 23:59:59.5"),
        (MIDDLE, 2.0, "Plates In", "2025-02-30 10:00:00"),
        (MIDDLE, 2.0, "Plates In", "2025-05-13 24:00:00"),
        (MIDDLE, 2.0, "Plates In", "2025-05-13"),
        (MIDDLE, 2.0, "Plates In", "2025-05-13 00:00:00\n"),
        (MERIDIAN, 4.0, "Plates In", "2025-05-13 00:05:00"),
        ((-0.0, -41.25), 5.0, "Plates In", "2025-05-13 00:05:10"),
        (TINY, 1e17, "Plates Out", "2025-05-13 00:05:00"),
        (OFF_MAP, 1.0, "Plates In", "2025-05-13 00:05:00"),
        (HALF_KNOWN, 1.0, "Plates In", "2025-05-13 00:05:00"),
        ((NAN, -41.5), 1.0, "Plates In", "2025-05-13 00:05:00"),
        ((-INF, -41.5), 1.0, "Plates In", "2025-05-13 00:05:00"),
        (MIDDLE, NAN, "Only NaN", "2025-05-13 00:05:00"),
    ]
] + [(None,) * 7]

_VALID_PAYLOAD = payload(MIDDLE, "In", 7, "06:50:10")
PAYLOADS = [
    _VALID_PAYLOAD,
    _VALID_PAYLOAD,
    f" \n{_VALID_PAYLOAD}\t ",
    f"{_VALID_PAYLOAD} and more",
    f"{_VALID_PAYLOAD}{_VALID_PAYLOAD}",
    f"{_VALID_PAYLOAD},{_VALID_PAYLOAD}",
    f"{_VALID_PAYLOAD}]",
    f"[{_VALID_PAYLOAD}]",
    _VALID_PAYLOAD[:-1],
    _VALID_PAYLOAD[:-8],
    _VALID_PAYLOAD.replace('"', "'"),
    _VALID_PAYLOAD.replace("Plates", "\\u0050lates"),
    _VALID_PAYLOAD.replace('"x"', '"X"'),
    _VALID_PAYLOAD.replace("}", ', "extra": {"val": 99}, "color": true, "units": 12}'),
    None,
    "",
    "null",
    "{}",
    payload(WEST, "In", "3", "06:50:10"),
    payload(WEST, "Out", -2, "06:51:10"),
    payload(WEST, "Out", "+INF", "06:52:10"),
    payload(WEST, "Out", [1], "06:53:10"),
    payload(EAST, "In", 0.00001, "06:50:10"),
    payload(EAST, "In", "NaN", "06:51:10"),
    payload(EAST, "Out", "NaN", "06:51:20"),
    payload(EAST, "Out", "-Infinity", "06:52:20"),
    payload(MIDDLE, "plates\N{NO-BREAK SPACE}IN ", 1, "06:50:10"),
    payload(MIDDLE, "Plates\tIn", 1, "06:50:10"),
    payload(MIDDLE, "", 1, "06:50:10"),
    payload(MIDDLE, "Noise", 60, "23:00:00"),
    payload(MIDDLE, "In", 2, "2025-03-09 02:30:10"),
    payload(MIDDLE, "In", 2, "1969-12-31 23:58:30"),
    payload(MERIDIAN, "In", 4, "06:50:10"),
    payload((-0.0, -41.25), "In", 1, "06:50:20"),
    payload(TINY, "In", 15, "06:50:10"),
    payload(REMOTE, "In", 1e17, "06:50:10"),
    payload(TWIN, "In", 5, "06:50:10"),
    payload(OFF_MAP, "In", 1, "06:50:10"),
    payload(HALF_KNOWN, "In", 1, "06:50:10"),
    payload(("NaN", -41.5), "In", 1, "06:50:10"),
    payload(("0.5", -41.5), "In", 1, "06:50:10"),
]
SENSOR_MESSAGES = [
    *[
        (-index, at("06:50:30"), raw_payload)
        for index, raw_payload in enumerate(PAYLOADS, start=1)
    ],
    (-100, at("08:20:00"), payload(MIDDLE, "Noise", 60, "08:20:00")),
    (-101, at("08:45:00"), payload(MIDDLE, "In", 1, "06:50:40")),
]

FLOW_LOG = [
    *[
        flow_log_row(MIDDLE, MIDNIGHT + _minutes(step), step * step % 7)
        for step in range(-2, 5)
    ],
    *[
        flow_log_row(EAST, MIDNIGHT + _minutes(step), step % 3 - 1.5)
        for step in range(-4, 3)
    ],
    *[
        flow_log_row(WEST, MIDNIGHT + _minutes(step), 0.1)
        for step in (-31, -1, 0, 1, 32)
    ],
    *[
        flow_log_row(NORTHERN, DST_GAP_TIME + timedelta(days=day), day % 4)
        for day in range(6)
    ],
    flow_log_row(MIDDLE, EVENING, 4.0),
    flow_log_row(MIDDLE, EVENING, 6.0, batch_id=2),
    flow_log_row(MIDDLE, EVENING, 6.0, batch_id=2),
    flow_log_row(MIDDLE, EVENING + _minutes(1), 4.0),
    flow_log_row(MIDDLE, EVENING + _minutes(1), None, batch_id=2),
    flow_log_row(MIDDLE, EVENING + _minutes(2), NAN),
    flow_log_row(REMOTE, EVENING, 20.0),
    flow_log_row(TWIN, EVENING, None),
    flow_log_row(TINY, EVENING, 1e-5),
    flow_log_row(TINY, EVENING + _minutes(1), 3.0),
    flow_log_row(MERIDIAN, EVENING, -INF),
    flow_log_row(OFF_MAP, EVENING, 2.0),
    flow_log_row(HALF_KNOWN, EVENING, 2.0),
]

STORE_TRIPLES = [
    *sensor_triples(MIDDLE),
    *sensor_triples(MIDDLE),
    (sensor(*MIDDLE), f"{EX}longitude", "5.0E-1", f"{XSD}float"),
    *sensor_triples(EAST),
    (sensor(*EAST), f"{EX}latitude", "-41.75", None),
    *sensor_triples(REMOTE)[:2],
    *sensor_triples(TINY),
    *entry_triples(
        MIDDLE, EVENING, "4.0", "6.0", "6.000E+00", "None", " 7", "1.", "NaN"
    ),
    *entry_triples(MIDDLE, DST_GAP_TIME, "1.0"),
    *entry_triples(MIDDLE, at("06:50:00"), "7.0"),
    *entry_triples(EAST, EVENING, "-2.5"),
    *entry_triples(TINY, EVENING, "0.00001"),
    *entry_triples(REMOTE, EVENING, "19.0"),
    *entry_triples(WEST, EVENING),
    *connection_triples(MIDDLE, EAST),
    *connection_triples(EAST, MIDDLE),
    *connection_triples(WEST, MIDDLE),
    *connection_triples(WEST, WEST),
    *connection_triples(EAST, TWIN),
    *connection_triples(TWIN, NORTHERN),
    *connection_triples(OFF_MAP, HALF_KNOWN),
    *connection_triples(REMOTE, TINY)[1:],
    *connection_triples(TINY, REMOTE)[:2],
    (sensor(*TINY), RDF_TYPE, f"{EX}Connection", None),
    (
        sensor(*WEST),
        f"{EX}note",
        'a "b"^^<c> .\r\n\\n \\\\" \té\N{LINE SEPARATOR}\\',
        f"{XSD}string",
    ),
    (sensor(*WEST), f"{EX}note", "", f"{XSD}string"),
    (sensor(*WEST), f"{EX}note", 'a note\nthat lost "its" type\\n', None),
]

_STRAIGHT_LINE = [[0.499, -41.5], [0.501, -41.5]]
STREET_FEATURES = list(
    enumerate(
        [
            feature(_STRAIGHT_LINE, u=1, v=2, key=0, oneway=False, length=167),
            feature(
                _STRAIGHT_LINE[::-1], u="2", v=1.5, key=None, oneway="yes", length="far"
            ),
            feature([MIDDLE, MIDDLE]),
            feature([[0, -42], [1, -41]]),
            feature([[3.2, -38.1], [3.3, -38.1], [3.3, -37.9], [3.2, -38.1]]),
            feature(_STRAIGHT_LINE).replace("{}", '"none"'),
            feature(_STRAIGHT_LINE)[:-2],
            feature(_STRAIGHT_LINE) + "}",
            f"[{feature(_STRAIGHT_LINE)}]",
            feature(_STRAIGHT_LINE, kind="MultiPoint"),
            feature([_STRAIGHT_LINE], kind="MultiLineString"),
            feature([MIDDLE]),
            feature([MIDDLE, None]),
            feature([MIDDLE, [0.5]]),
            feature([MIDDLE, [0.5, None]]),
            feature([MIDDLE, EAST, ["east", -41.5]]),
            feature([MIDDLE, OFF_MAP]),
            feature(None),
            None,
        ],
        start=-100,
    )
)

ROAD_NODES = [
    (-1, *WEST, None),
    (-2, 0.51, -41.5, None),
    (-3, 0.52, -41.5, None),
    (-4, 0.53, -41.5, None),
    (-5, 0.75, -41.375, None),
    (-6, *REMOTE, None),
]
ROAD_LINKS = [
    (link_id, u, v, 0, highway, access, None, None, True, length, geometry)
    for link_id, u, v, highway, access, length, geometry in [
        (-1, -2, -1, "primary", None, 0.0, None),
        (-1, -2, -1, "primary", None, 0.0, None),
        (
            -2,
            -3,
            -2,
            "trunk_link",
            "yes",
            800.5,
            line((0.52, -41.5), (0.52, -41.5), (0.51, -41.5)),
        ),
        (-3, -3, -2, "residential", None, 900.0, None),
        (-4, -4, -3, "residential", None, -5.0, None),
        (-5, -4, -3, "residential", None, None, None),
        (-6, -4, -3, "residential", None, NAN, None),
        (-7, -5, -5, "tertiary", None, 10.0, None),
        (-8, -5, -4, "residential_link", None, 10.0, None),
        (-9, -6, -5, "primary", "private", 10.0, None),
        (-10, -6, -99, "primary", None, 10.0, line(REMOTE, TWIN)),
    ]
]

PLACE_BOUNDARIES = [
    (-1, "Corner", line(MIDDLE, (1.0, -41.5), (1.0, -41.25), MIDDLE)),
    (
        -2,
        "Corner",
        line((0, -42), (1, -42), (1, -41.4), (0.5, -41.75), (0, -41.4), (0, -42)),
    ),
    (-3, "Bow tie", line((3, -39), (4, -37), (4, -39), (3, -37), (3, -39))),
    (-4, "Flat", line(WEST, MIDDLE, WEST)),
    (-5, None, None),
]

PREDICTION_LINES = list(
    enumerate(
        [
            f"<{sensor(*MIDDLE)}>,0.5,-41.5,4.999",
            f"<{sensor(*MIDDLE)}>,5.0E-1,-41.50,5",
            f"<{sensor(*WEST)}>,0.4995117,-41.5,15",
            f"<{sensor(*WEST)}>,0.4995117,-41.5,NaN",
            f"<{sensor(*NORTHERN)}>,12,60,1.5e1",
            f"<{sensor(*EAST)}>,0.5004883,-41.5,",
            f"<{sensor(*EAST)}>,0.5004883,-41.5,1e999",
            '<"quoted" #name\\>,-180,85,-3',
            "<sensorX0.001>,180,-85,30",
            f"<{sensor(*EAST)}>,0.5,-41.5, 1",
            f"<{sensor(*EAST)}>,0.5,-41.5,1,",
            f"<{sensor(*EAST)}>,0.5,-41.5,nan",
            f"<{sensor(*EAST)}>,.5,-41.5,1",
            f"<{sensor(*EAST)}>,0.5,-85.01,1",
            f"<{sensor(*EAST)}>,NaN,-41.5,1",
            f"{sensor(*EAST)},0.5,-41.5,1",
            ",,,",
        ],
        start=-100,
    )
)

TABLES = {
    "feed_records": FEED_RECORDS,
    "sensor_messages": SENSOR_MESSAGES,
    "flow_log": FLOW_LOG,
    "store_triples": STORE_TRIPLES,
    "street_features": STREET_FEATURES,
    "road_nodes": ROAD_NODES,
    "road_links": ROAD_LINKS,
    "place_boundaries": PLACE_BOUNDARIES,
    "prediction_lines": PREDICTION_LINES,
}
