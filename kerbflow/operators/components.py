"""Connected components by randomised graph contraction.

Label propagation needs a number of shuffles proportional to the graph's diameter, which is large
for road networks. Instead, each iteration merges every node into a neighbour with a lower random
priority, shrinking the graph by a constant fraction regardless of topology (Boegeholz, Brand and
Todor, 2020). Each task also contracts its local components, so few iterations are needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators import graph_tasks
from kerbflow.operators.graphs import PAIR_KEY, to_undirected, join_endpoints
from kerbflow.operators.skew import skew_join
from kerbflow.session import register_pickle_by_value
from kerbflow.workspace import release_staged, stage

MAX_LINKS_PER_TASK = 1_000_000

register_pickle_by_value(graph_tasks)


def connected_components(
    nodes: DataFrame, links: DataFrame, links_at_once: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Return each distinct ``node`` with its ``component`` and ``component_size``.

    A component is identified by its smallest node. Links are treated as undirected, and an isolated
    node forms its own component.
    """
    labelled_nodes = nodes.join(
        component_labels(links, links_at_once), "node", "left"
    ).select("node", F.coalesce("label", "node").alias("label"))
    components = labelled_nodes.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(labelled_nodes, components, "label", "left").drop("label")


def component_labels(
    links: DataFrame, links_at_once: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Return a (node, label) row per linked node. The label is an arbitrary node in its component.

    No task holds more than ``links_at_once`` links, and links are never grouped by node, so
    high-degree nodes don't cause skew.
    """
    remaining = links.select(*PAIR_KEY).filter("src != dst")
    label_mappings = []
    while not label_mappings or not remaining.isEmpty():
        labels = stage(_merge_nodes(remaining, len(label_mappings), links_at_once))
        label_mappings.append(labels)
        contracted_links = join_endpoints(remaining, labels).select(
            "src_label", "dst_label"
        )
        previous = remaining
        remaining = stage(to_undirected(contracted_links.toDF(*PAIR_KEY)))
        release_staged(previous)
    release_staged(remaining)

    final_labels = label_mappings.pop()
    for labels in reversed(label_mappings):
        final_labels = labels.join(
            final_labels.toDF("label", "later"), "label", "left"
        ).select("node", F.coalesce("later", "label").alias("label"))
    return final_labels


def _merge_nodes(links: DataFrame, seed: int, links_at_once: int) -> DataFrame:
    """Label each node with the lowest-priority node in any of its task-local components."""
    node_type = links.schema["src"].dataType.simpleString()
    prioritised = links.select(
        *PAIR_KEY,
        *[F.xxhash64(col, F.lit(seed)).alias(f"{col}_priority") for col in PAIR_KEY],
    )
    return (
        prioritised.mapInArrow(
            lambda batches: graph_tasks.label_local_components(batches, links_at_once),
            f"node {node_type}, label {node_type}, priority bigint",
        )
        .groupBy("node")
        .agg(F.min_by("label", "priority").alias("label"))
    )
