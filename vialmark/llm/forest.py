"""Train a random forest with Spark ML and score it with plain SQL CASE expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import aggregate, array, col, expr, lit

from vialmark.scratch import create_scratch_folder, scratch_scope


@dataclass(frozen=True)
class Forest:
    """A forest as one SQL expression per tree, each returning the positive-class probability."""

    trees: Sequence[str]

    def probability(self) -> Column:
        tree_probs = array(*map(expr, self.trees))
        return aggregate(tree_probs, lit(0.0), lambda acc, x: acc + x) / len(self.trees)


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    n_trees: int = 24,
    max_depth: int = 7,
) -> Forest:
    """Train a binary classifier on non-null numeric features and a boolean label.

    If the training set is empty, the returned forest always predicts 0.5.
    """
    if train_df.isEmpty():
        return Forest(["0.5D"])
    spark = train_df.sparkSession
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    labelled = train_df.select(
        *features, col(label).cast("double").alias("label", metadata=label_metadata)
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        labelled
    )
    model = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=0).fit(
        vectors
    )
    # Saving the model is the only public way to access its nodes. The collect is bounded by
    # n_trees * 2 ** (max_depth + 1) rows.
    with scratch_scope():
        path = f"{create_scratch_folder(spark, 'forest')}/model"
        model.save(path)
        rows = spark.read.parquet(f"{path}/data").collect()
    trees = [
        {row.nodeData.id: row.nodeData for row in rows if row.treeID == i}
        for i in range(n_trees)
    ]
    return Forest([_tree_to_sql(nodes, 0, features) for nodes in trees])


def _tree_to_sql(
    nodes: Mapping[int, Row], node_id: int, features: Sequence[str]
) -> str:
    node = nodes[node_id]
    if node.leftChild < 0:
        n_neg, n_pos = node.impurityStats
        return f"{n_pos / (n_neg + n_pos) if n_neg + n_pos else 0.5}D"
    condition = f"{features[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]}D"
    left, right = (
        _tree_to_sql(nodes, child, features)
        for child in (node.leftChild, node.rightChild)
    )
    return f"CASE WHEN {condition} THEN {left} ELSE {right} END"
