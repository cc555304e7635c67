"""Graph store integrity checks and reconciliation against the flow log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions import vocabulary as terms
from kerbflow.functions.columns import add_codegen_barrier, with_totals
from kerbflow.operators.flow import FLOW_KEY
from kerbflow.operators.skew import skew_join
from kerbflow.operators.triples import get_registered_sensors, stored_flows

REQUIRED_PROPERTIES = {
    terms.SENSOR: [terms.LONGITUDE, terms.LATITUDE],
    terms.TRAFFIC_ENTRY: [
        terms.BELONGS_TO,
        terms.TRAFFIC_FLOW,
        terms.WINDOW_START,
        terms.WINDOW_END,
    ],
    terms.CONNECTION: [terms.SOURCE, terms.TARGET],
}
SENSOR_REFERENCE_PROPERTIES = [terms.BELONGS_TO, terms.SOURCE, terms.TARGET]


def find_integrity_violations(triples: DataFrame) -> DataFrame:
    """Find required properties of typed subjects that are 'missing', 'conflicting' or 'dangling'.

    A missing property silently drops history rows, a conflicting one multiplies them, and a
    dangling one references something that isn't a registered sensor. Each subject is aggregated to
    one row of per-property statistics, from which all its violations are derived.
    """
    checks = [
        (rdf_class, predicate, predicate.removeprefix(terms.EX))
        for rdf_class, predicates in REQUIRED_PROPERTIES.items()
        for predicate in predicates
    ]

    def select_distinct_triples(predicates: list[str]) -> DataFrame:
        filtered = triples.filter(F.col("predicate").isin(predicates))
        return filtered.select("subject", "predicate", "object_text").distinct()

    sensors = get_registered_sensors(triples).selectExpr(
        "sensor AS object_text", "true AS is_sensor"
    )
    sensor_refs = skew_join(
        select_distinct_triples(SENSOR_REFERENCE_PROPERTIES),
        sensors,
        "object_text",
        "left",
    ).selectExpr("subject", "predicate", "object_text", "is_sensor IS NULL AS dangles")
    literal_predicates = [
        predicate
        for _, predicate, _ in checks
        if predicate not in SENSOR_REFERENCE_PROPERTIES
    ]
    other_triples = select_distinct_triples(
        [terms.RDF_TYPE, *literal_predicates]
    ).withColumn("dangles", F.lit(False))

    property_stats_sql = ", ".join(f"""named_struct(
            'property', '{name}',
            'needed', bool_or(predicate = '{terms.RDF_TYPE}' AND object_text = '{rdf_class}'),
            'value_count', count_if(predicate = '{predicate}'),
            'dangles', bool_or(predicate = '{predicate}' AND dangles)
        )""" for rdf_class, predicate, name in checks)
    violations_sql = """stack(3,
        'missing', value_count = 0, 'conflicting', value_count > 1, 'dangling', dangles
    ) AS (problem, applies)"""
    return (
        sensor_refs.unionByName(other_triples)
        .groupBy("subject")
        .agg(F.expr(f"array({property_stats_sql}) AS properties"))
        .selectExpr("subject", "inline(properties)")
        .filter("needed")
        .selectExpr("*", violations_sql)
        .filter("applies")
        .select("subject", "property", "problem", "value_count")
    )


def reconcile(history: DataFrame, triples: DataFrame) -> DataFrame:
    """Classify each window in the time range covered by both the flow history and the graph store.

    'superseded' means that the store contains the correct flow along with older revisions of it.
    """
    # The codegen barriers keep the time range filter above each side's shuffle, so the shuffle is
    # reused for both the range aggregation and the join.
    logged = add_codegen_barrier(
        history.select(*FLOW_KEY, F.col("traffic_flow").alias("log_flow"))
    )
    stored = add_codegen_barrier(stored_flows(triples))
    status_sql = """CASE
        WHEN count(traffic_flow) = 0 THEN 'log_only'
        WHEN count(log_flow) = 0 THEN 'store_only'
        WHEN NOT bool_or(traffic_flow = log_flow) THEN 'mismatch'
        WHEN count(traffic_flow) = 1 THEN 'match'
        ELSE 'superseded'
    END AS status"""
    return (
        _filter_to_time_range(logged, stored)
        .join(_filter_to_time_range(stored, logged), list(FLOW_KEY), "full")
        .groupBy(*FLOW_KEY)
        .agg(
            F.max("log_flow").alias("log_flow"),
            F.count("traffic_flow").alias("store_values"),
            F.expr(status_sql),
        )
    )


def _filter_to_time_range(windows: DataFrame, reference: DataFrame) -> DataFrame:
    """Filter ``windows`` to the inclusive ``window_start`` range of ``reference``."""
    time_range = reference.selectExpr(
        "min(window_start) AS opens", "max(window_start) AS closes"
    )
    return (
        with_totals(windows, time_range)
        .filter("window_start BETWEEN opens AND closes")
        .select(*windows.columns)
    )
