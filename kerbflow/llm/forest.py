"""Random forests trained with MLlib and compiled to SQL expressions for inference."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.workspace import release_staged, stage

TREES = 31
MAX_DEPTH = 7
MIN_ROWS_PER_CLASS = 100
MAX_ROWS_PER_CLASS = 25_000


class Forest(NamedTuple):
    """A forest with one SQL expression per tree, each predicting 0 or 1 from feature columns."""

    trees: Sequence[str]

    def probability(self) -> Column:
        """Return the fraction of trees that predict 1."""
        votes = F.array(*map(F.expr, self.trees))
        return F.size(F.array_remove(votes, 0)) / len(self.trees)


def fit_forest(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
    seed: int = 0,
) -> Forest:
    """Train a forest to predict the boolean ``label_col``, ignoring rows with a null label.

    Rows are deduplicated and each class is deterministically sampled down to at most
    ``max_rows_per_class``, so the forest doesn't depend on duplicates or partitioning. The minority
    class is oversampled to match the other, so that every tree sees it. If only one class is
    present, the forest always predicts it; with no rows, it predicts 1.
    """
    numeric_rows = df.select(
        *(F.col(name).cast("double") for name in (label_col, *feature_cols))
    ).dropna()
    deduped_rows = stage(
        numeric_rows.distinct().withColumn("draw", F.xxhash64(F.lit(seed), "*"))
    )
    class_counts = deduped_rows.groupBy(label_col).agg(
        F.least(F.count("*"), F.lit(max_rows_per_class))
    )
    class_counts = dict(class_counts.collect())
    if len(class_counts) < 2:
        release_staged(deduped_rows)
        return Forest(["0" if 0 in class_counts else "1"])

    target_count = max(MIN_ROWS_PER_CLASS, *class_counts.values())
    negatives, positives = (
        deduped_rows.filter(F.col(label_col) == label)
        .orderBy("draw")
        .limit(max_rows_per_class)
        .withColumn(
            "copy",
            F.expr(f"explode(sequence(1, {target_count // class_counts[label]}))"),
        )
        for label in (0, 1)
    )
    sample = negatives.union(positives).repartition(1).sortWithinPartitions("draw")
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(sample)
    assembled = stage(assembled.select(label_col, "features"))
    classifier = RandomForestClassifier(
        labelCol=label_col, numTrees=TREES, maxDepth=MAX_DEPTH, seed=seed
    )
    tree_dumps = [
        tree.toDebugString.splitlines()[1:] for tree in classifier.fit(assembled).trees
    ]
    release_staged(deduped_rows, assembled)
    return Forest([_tree_to_sql(iter(lines), feature_cols) for lines in tree_dumps])


def _tree_to_sql(lines: Iterator[str], feature_cols: Sequence[str]) -> str:
    """Convert the next subtree of MLlib's debug string, a leaf or an If/Else split, to SQL."""
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: ([01])\.0", line):
        return leaf[1]
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_cols)
    _ = next(lines)
    right_sql = _tree_to_sql(lines, feature_cols)
    return f"IF(double(`{feature_cols[int(feature_index)]}`) <= {threshold}D, {left_sql}, {right_sql})"
