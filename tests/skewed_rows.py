"""Synthetic rows that skew the tables towards one sensor, window, triple and street."""

import random
from datetime import datetime, timedelta

from kerbflow.plans.inputs_sql import SENSORS
from tests.builders import (
    connection_triples,
    entry_triples,
    feature,
    flow_log_row,
    sensor_triples,
)
from tests.comparison import connect

HUB = (0.00125, -41.0)
LAST_MINUTE = datetime(2025, 5, 13, 0, 20)


def tables(base_dir: str) -> dict[str, list[tuple]]:
    """Build rows to append to ``base_dir``: a hub with days of history, linked to every sensor."""
    rng = random.Random(0)
    minutes = [LAST_MINUTE - timedelta(minutes=offset) for offset in range(6_000)]
    history = [
        flow_log_row(HUB, minute, float(rng.randrange(-20, 40))) for minute in minutes
    ]
    revisions = [
        flow_log_row(HUB, LAST_MINUTE, batch / 100, batch) for batch in range(2, 3_000)
    ]

    positions = (
        connect(base_dir)
        .sql(f"WITH {SENSORS} SELECT longitude, latitude FROM sensors")
        .fetchall()
    )
    hub_connections = [
        triple for position in positions for triple in connection_triples(position, HUB)
    ]
    entries = [
        triple
        for minute in minutes[:500]
        for triple in entry_triples(HUB, minute, "1.0")
    ]

    street = feature([[-0.01, -41.0005], HUB, [0.01, -40.9995]])
    return {
        "flow_log": history + revisions,
        "store_triples": hub_connections + entries + sensor_triples(HUB) * 1_000,
        "street_features": [(-i, street) for i in range(1, 100)],
    }
