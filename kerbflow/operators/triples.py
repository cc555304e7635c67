"""Conversions between typed tables and the graph store's RDF triples."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions import vocabulary as terms
from kerbflow.functions.columns import ColumnOrName, as_column
from kerbflow.functions.geo import is_valid_position
from kerbflow.functions.numbers import plain_decimal, read_number
from kerbflow.functions.times import format_iso_timestamp, read_time
from kerbflow.operators.graphs import PAIR_KEY, join_endpoints
from kerbflow.operators.history import EmptyHistoryError
from kerbflow.operators.instances import (
    InstanceShape,
    find_skewed_subjects,
    read_instances,
)
from kerbflow.operators.ordering import rank_rows
from kerbflow.operators.skew import skew_join
from kerbflow.session import get_shuffle_partitions

TRIPLE_COLUMNS = ("subject", "predicate", "object_text", "datatype")
HISTORY_ORDER = ("sensor", "window_start", "traffic_flow", "longitude", "latitude")
STRETCH_ROWS = 500
ENTRY_TRIPLES = 5
# Target number of triples per task. Comparing triples takes about 600 bytes of memory per triple.
TASK_TRIPLES = 1_000_000


class StoreContents(NamedTuple):
    """Results of :func:`stored_history`, :func:`stored_connections` and :func:`stored_positions`."""

    history: DataFrame
    connections: DataFrame
    positions: DataFrame


def _rows_to_triples(
    rows: DataFrame,
    subject: ColumnOrName,
    rdf_class: str,
    properties: dict[str, tuple[ColumnOrName, str | None]],
) -> DataFrame:
    """Unpivot each row into a type triple and one triple per non-null property.

    ``properties`` maps each predicate to ``(text, datatype)``.
    """
    statements = {terms.RDF_TYPE: (F.lit(rdf_class), None), **properties}
    object_cols = [
        as_column(text).alias(f"object_{index}")
        for index, (text, _) in enumerate(statements.values())
    ]
    stack_args = ", ".join(
        f"'{predicate}', object_{index}, string({repr(datatype) if datatype else 'NULL'})"
        for index, (predicate, (_, datatype)) in enumerate(statements.items())
    )
    return (
        rows.select(as_column(subject).alias("subject"), *object_cols)
        .selectExpr(
            "subject",
            f"stack({len(statements)}, {stack_args}) AS (predicate, object_text, datatype)",
        )
        .filter("object_text IS NOT NULL")
    )


def entries_to_triples(flow: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Convert each flow row with a valid position to five triples.

    The flow triple is omitted if its value isn't finite. If ``num_partitions`` is set, entries are
    repartitioned by subject before they are expanded into triples.
    """
    subject = terms.entry_iri("sensor", "window_start")
    entries = flow.filter(is_valid_position()).withColumn("subject", subject)
    return _rows_to_triples(
        (
            _repartition_triples(entries, num_partitions, ["subject"])
            if num_partitions
            else entries
        ),
        "subject",
        terms.TRAFFIC_ENTRY,
        {
            terms.BELONGS_TO: ("sensor", None),
            terms.TRAFFIC_FLOW: (plain_decimal("traffic_flow"), terms.XSD_FLOAT),
            terms.WINDOW_START: (
                format_iso_timestamp("window_start"),
                terms.XSD_DATE_TIME,
            ),
            terms.WINDOW_END: (format_iso_timestamp("window_end"), terms.XSD_DATE_TIME),
        },
    )


def sensors_to_triples(sensors: DataFrame) -> DataFrame:
    """Convert each sensor to three triples: type, longitude and latitude."""
    return _rows_to_triples(
        sensors,
        "sensor",
        terms.SENSOR,
        {
            terms.LONGITUDE: (plain_decimal("longitude"), terms.XSD_FLOAT),
            terms.LATITUDE: (plain_decimal("latitude"), terms.XSD_FLOAT),
        },
    )


def links_to_triples(links: DataFrame, sensors: DataFrame | None = None) -> DataFrame:
    """Convert each (src, dst) link to three triples: type, source and target.

    The subject IRI uses the positions in ``sensors`` if given, or else those in the endpoint IRIs.
    """
    endpoint_cols = PAIR_KEY
    if sensors is not None:
        position_iri = terms.sensor_iri("longitude", "latitude").alias("place")
        links = join_endpoints(links, sensors.select("sensor", position_iri))
        endpoint_cols = ["src_place", "dst_place"]
    return _rows_to_triples(
        links,
        terms.edge_iri(*endpoint_cols),
        terms.CONNECTION,
        {terms.SOURCE: ("src", None), terms.TARGET: ("dst", None)},
    )


def estimate_partition_count(triples: DataFrame, extra_rows: int = 0) -> int:
    """Estimate the partitions needed for ``triples`` plus ``extra_rows``. Triggers a count."""
    cores = triples.sparkSession.sparkContext.defaultParallelism
    return cores * max(
        math.ceil((triples.count() + extra_rows) / TASK_TRIPLES / cores), 1
    )


def _repartition_triples(
    rows: DataFrame, num_partitions: int, partition_cols: Sequence[str] = TRIPLE_COLUMNS
) -> DataFrame:
    """Repartition to co-locate identical triples before aggregation.

    Duplicates are rare, and even a small file holds many triples. Map-side aggregation would keep
    them all in memory, or spill them, while barely reducing the shuffle size.
    """
    return rows.repartition(num_partitions, *partition_cols)


def deduplicate_triples(triples: DataFrame) -> DataFrame:
    """Remove duplicate triples."""
    return _repartition_triples(triples, estimate_partition_count(triples)).distinct()


def merge_triples(
    stored: DataFrame,
    new: DataFrame,
    num_partitions: int | None = None,
    partition_cols: Sequence[str] = TRIPLE_COLUMNS,
) -> DataFrame:
    """Return the distinct union of two triple tables, with ``origin`` 'stored', 'new' or 'both'.

    Both inputs are repartitioned by ``partition_cols`` into ``num_partitions``; an input that is
    already partitioned that way isn't shuffled again. Without ``num_partitions``, adaptive query
    execution chooses the partition count.
    """
    origin_sql = "IF(bool_and(is_new), 'new', IF(bool_or(is_new), 'both', 'stored'))"
    stored = stored.selectExpr(*TRIPLE_COLUMNS, "false AS is_new")
    new = new.selectExpr(*TRIPLE_COLUMNS, "true AS is_new")
    if num_partitions:
        combined = _repartition_triples(stored, num_partitions, partition_cols).union(
            _repartition_triples(new, num_partitions, partition_cols)
        )
    else:
        combined = stored.union(new).repartition(*partition_cols)
    return combined.groupBy(*TRIPLE_COLUMNS).agg(F.expr(origin_sql).alias("origin"))


def merge_entries(stored: DataFrame, flow: DataFrame, max_rows: int) -> DataFrame:
    """Merge the entries of ``flow`` with the stored triples using :func:`merge_triples`.

    ``max_rows`` is an upper bound on the rows in ``flow``, used only to choose the partition count.
    Both sides are partitioned by subject, so an entry is shuffled as one row instead of five.
    Skewed subjects are partitioned by the whole triple instead, to avoid overloading a task.
    """
    num_partitions = estimate_partition_count(stored, ENTRY_TRIPLES * max_rows)
    sides = stored, entries_to_triples(flow, num_partitions)
    skewed_subjects = find_skewed_subjects(stored, one_in=math.ceil(TASK_TRIPLES / 100))
    if skewed_subjects is None:
        return merge_triples(*sides, num_partitions, ["subject"])
    unskewed = (side.join(skewed_subjects, "subject", "left_anti") for side in sides)
    skewed = (side.join(skewed_subjects, "subject", "left_semi") for side in sides)
    return merge_triples(*unskewed, num_partitions, ["subject"]).union(
        merge_triples(*skewed, num_partitions)
    )


def _sensor_shape() -> InstanceShape:
    coordinate = read_number("object_text")
    properties = {
        "longitude": (terms.LONGITUDE, coordinate),
        "latitude": (terms.LATITUDE, coordinate),
    }
    return InstanceShape(terms.SENSOR, properties)


def _entry_shape() -> InstanceShape:
    properties = {
        "sensor": (terms.BELONGS_TO, F.col("object_text")),
        "window_start": (terms.WINDOW_START, read_time("object_text")),
        "traffic_flow": (terms.TRAFFIC_FLOW, read_number("object_text")),
    }
    return InstanceShape(terms.TRAFFIC_ENTRY, properties)


def _connection_shape() -> InstanceShape:
    endpoint = F.col("object_text")
    return InstanceShape(
        terms.CONNECTION,
        {"src": (terms.SOURCE, endpoint), "dst": (terms.TARGET, endpoint)},
    )


def get_registered_sensors(triples: DataFrame) -> DataFrame:
    """Return each distinct ``sensor`` that has a sensor type triple.

    A reference from an entry or link doesn't count as registration.
    """
    return (
        triples.filter(_sensor_shape().is_typed())
        .selectExpr("subject AS sensor")
        .distinct()
    )


def find_unregistered_sensors(sensors: DataFrame, triples: DataFrame) -> DataFrame:
    """Return the rows of ``sensors`` that aren't registered in the store."""
    return sensors.join(get_registered_sensors(triples), "sensor", "left_anti")


def stored_connections(triples: DataFrame) -> DataFrame:
    """Return the store's distinct, directed (src, dst) connections, including self-loops."""
    (connections,) = read_instances(triples, _connection_shape())
    return connections.select(*PAIR_KEY).distinct()


def drop_connection_triples(triples: DataFrame) -> DataFrame:
    """Drop connection type triples and all source and target triples."""
    is_endpoint = F.col("predicate").isin(terms.SOURCE, terms.TARGET)
    return triples.filter(~(is_endpoint | _connection_shape().is_typed()))


def get_graph_nodes(triples: DataFrame, connections: DataFrame) -> DataFrame:
    """Return each ``node`` of the stored graph: registered sensors and connection endpoints."""
    endpoints = connections.selectExpr("explode(array(src, dst)) AS node")
    return endpoints.union(get_registered_sensors(triples)).distinct()


def stored_flows(triples: DataFrame) -> DataFrame:
    """Return the distinct, parseable (sensor, window_start, traffic_flow) of the store's entries.

    Older runs appended a flow for every revision, so one window may have several.
    """
    (entries,) = read_instances(triples, _entry_shape())
    return entries.drop("subject").distinct()


def stored_positions(triples: DataFrame) -> DataFrame:
    """Return the distinct, parseable (sensor, longitude, latitude) of the registered sensors."""
    (sensors,) = read_instances(triples, _sensor_shape())
    return sensors.withColumnRenamed("subject", "sensor")


def deduplicate_positions(positions: DataFrame) -> DataFrame:
    """Keep the smallest (longitude, latitude) for each sensor."""
    min_position = F.min(F.struct("longitude", "latitude")).alias("position")
    return positions.groupBy("sensor").agg(min_position).select("sensor", "position.*")


def resolve_exact_positions(triples: DataFrame) -> DataFrame:
    """Return one position per registered sensor, parsed from its IRI.

    Stored coordinates are rounded, so they are only a fallback for IRIs without a valid position.
    """
    longitude, latitude = terms.iri_coordinates("sensor")
    iri_positions = get_registered_sensors(triples).selectExpr(
        "sensor", f"{longitude} AS longitude", f"{latitude} AS latitude"
    )
    iri_positions = iri_positions.filter(is_valid_position())
    fallback_positions = (
        stored_positions(triples)
        .filter(is_valid_position())
        .join(iri_positions, "sensor", "left_anti")
    )
    return iri_positions.union(deduplicate_positions(fallback_positions))


def stored_history(triples: DataFrame) -> DataFrame:
    """Return the :func:`stored_flows` of the registered sensors, with their stored coordinates."""
    return _history(*read_instances(triples, _entry_shape(), _sensor_shape()))


def read_store(triples: DataFrame) -> StoreContents:
    """Read history, connections and positions in a single pass, so they share one snapshot."""
    shapes = _entry_shape(), _sensor_shape(), _connection_shape()
    entries, sensors, connections = read_instances(triples, *shapes, stored=True)
    return StoreContents(
        _history(entries, sensors),
        connections.select(*PAIR_KEY).distinct(),
        sensors.withColumnRenamed("subject", "sensor"),
    )


def _history(entries: DataFrame, sensors: DataFrame) -> DataFrame:
    flows = entries.drop("subject").distinct()
    return skew_join(
        flows, sensors.withColumnRenamed("subject", "sensor"), "sensor"
    ).select("sensor", "longitude", "latitude", "traffic_flow", "window_start")


def with_step_numbers(history: DataFrame) -> DataFrame:
    """Add a 1-based ``step`` per sensor to a :func:`stored_history`. Raises if it is empty.

    The row count is unbounded per sensor and even per window, so steps are derived from a global
    ranking, which distributes a long history across many tasks.
    """
    ranked = rank_rows(history, *HISTORY_ORDER)
    if ranked.size == 0:
        raise EmptyHistoryError()
    first_ranks = ranked.rows.groupBy("sensor").agg(F.min("rank").alias("first_rank"))
    return skew_join(ranked.rows, first_ranks, "sensor").selectExpr(
        "sensor", "int(rank - first_rank + 1) AS step", *history.drop("sensor").columns
    )


def with_chunk_ids(history: DataFrame, rows: int = STRETCH_ROWS) -> DataFrame:
    """Add a chunk id, ``stretch``, to a :func:`stored_history` for building sequences.

    Each chunk holds up to ``rows`` consecutive rows.
    """
    ranked = rank_rows(history, *HISTORY_ORDER)
    return ranked.rows.selectExpr(*history.columns, f"rank div {rows} AS stretch")


def parse_typed_literals(triples: DataFrame) -> DataFrame:
    """Deduplicate triples, adding ``kind``, the parsed number or time, and a ``copies`` count."""
    datatype = F.col("datatype")
    parsed_cols = {
        "number_value": F.when(datatype == terms.XSD_FLOAT, read_number("object_text")),
        "time_value": F.when(datatype == terms.XSD_DATE_TIME, read_time("object_text")),
    }
    kind = (
        F.when(datatype.isNull(), "iri")
        .when(F.isnotnull("number_value"), "number")
        .when(F.isnotnull("time_value"), "time")
        .when(datatype.isin(terms.XSD_FLOAT, terms.XSD_DATE_TIME), "unreadable")
        .otherwise("text")
    )
    return (
        _repartition_triples(triples, estimate_partition_count(triples))
        .groupBy(*TRIPLE_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumns(parsed_cols)
        .select(*TRIPLE_COLUMNS, kind.alias("kind"), *parsed_cols, "copies")
    )
