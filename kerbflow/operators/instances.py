"""Read RDF class instances and their properties from triples.

All classes share one scan and one shuffle by subject. Each subject's distinct values are collected
and exploded into one row per combination, which is a single row unless the store is corrupt.

A subject with hundreds of values must not be collected or exploded in one task. These skewed
subjects are detected up front by sampling and handled with a blocked join, with the same result.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.columns import add_codegen_barrier
from kerbflow.functions.vocabulary import RDF_TYPE
from kerbflow.operators.skew import blocked_join, with_join_hint
from kerbflow.workspace import checkpoint

# A subject is skewed if a 1-in-SAMPLE_ONE_IN sample has at least this many of its distinct triples.
CROWDED_SAMPLES = 8
SAMPLE_ONE_IN = 16


class InstanceShape(NamedTuple):
    """An RDF class, with each output column's predicate and expression to parse ``object_text``."""

    rdf_class: str
    properties: dict[str, tuple[str, Column]]

    def is_typed(self) -> Column:
        """Return whether a triple declares its subject to be an instance of this class."""
        return (F.col("predicate") == RDF_TYPE) & (
            F.col("object_text") == self.rdf_class
        )

    def values(self) -> list[Column]:
        """Return one column per property: the triple's value if its predicate matches, else null."""
        return [
            F.when(F.col("predicate") == predicate, value).alias(name)
            for name, (predicate, value) in self.properties.items()
        ]


def read_instances(
    triples: DataFrame, *shapes: InstanceShape, stored: bool = False
) -> list[DataFrame]:
    """Return one DataFrame per shape, with ``subject`` and the shape's property columns.

    An unparseable or missing value produces no row. The results share a shuffle within one query,
    and also across queries if ``stored`` is set. Column names must be unique across shapes.
    """
    property_cols = [name for shape in shapes for name in shape.properties]
    type_flags = [f"is_{index}" for index in range(len(shapes))]
    predicates = [
        predicate for shape in shapes for predicate, _ in shape.properties.values()
    ]
    relevant_triples = triples.filter(
        reduce(
            or_,
            [shape.is_typed() for shape in shapes],
            F.col("predicate").isin(predicates),
        )
    )
    parsed = relevant_triples.select(
        "subject",
        *(shape.is_typed().alias(flag) for shape, flag in zip(shapes, type_flags)),
        *(value for shape in shapes for value in shape.values()),
    )

    skewed_rows = None
    if (skewed_subjects := find_skewed_subjects(relevant_triples)) is not None:
        skewed_rows = checkpoint(
            parsed.join(skewed_subjects, "subject", "left_semi").distinct()
        )
        parsed = parsed.join(skewed_subjects, "subject", "left_anti")
    # Subjects share a long prefix, so sorting is much cheaper with their hash as the leading key.
    grouped = parsed.groupBy(F.xxhash64("subject").alias("hash"), "subject").agg(
        *(F.bool_or(flag).alias(flag) for flag in type_flags),
        *(F.collect_set(name).alias(name) for name in property_cols),
    )
    grouped = checkpoint(grouped) if stored else add_codegen_barrier(grouped)

    def extract_instances(shape: InstanceShape, flag: str) -> DataFrame:
        rows = grouped.filter(flag).select("subject", *shape.properties)
        for name in shape.properties:
            rows = rows.withColumn(name, F.explode(name))
        return (
            rows
            if skewed_rows is None
            else rows.unionByName(_read_instances_in_blocks(skewed_rows, shape, flag))
        )

    return list(map(extract_instances, shapes, type_flags))


def find_skewed_subjects(
    triples: DataFrame, one_in: int = SAMPLE_ONE_IN
) -> DataFrame | None:
    """Return the frequent subjects in a 1-in-``one_in`` sample of triples, or None if there are none.

    Sampling by content hash prevents harmless duplicate triples from inflating the counts.
    """
    triple_hash = F.xxhash64("subject", "predicate", "object_text").alias("lot")
    sample = (
        triples.select("subject", triple_hash)
        .filter(F.col("lot") % one_in == 0)
        .distinct()
    )
    skewed_subjects = (
        sample.groupBy("subject").count().filter(F.col("count") >= CROWDED_SAMPLES)
    )
    skewed_subjects = checkpoint(skewed_subjects.select("subject"))
    return (
        with_join_hint(skewed_subjects, count)
        if (count := skewed_subjects.count())
        else None
    )


def _read_instances_in_blocks(
    parsed: DataFrame, shape: InstanceShape, flag: str
) -> DataFrame:
    rows = parsed.filter(flag).select("subject")
    for name in shape.properties:
        rows = checkpoint(
            blocked_join(parsed.select("subject", name).dropna(), rows, ["subject"])
        )
    return rows
