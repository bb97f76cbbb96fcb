"""Convert fitted trees to an MLlib model for JVM-side prediction and persistence."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from valuewatch.models.tree_growth import Tree
from valuewatch.sources import storage

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def to_ensemble(
    spark: SparkSession, trees: Sequence[Tree], thresholds: Sequence[np.ndarray]
) -> GBTRegressionModel:
    """Build a `GBTRegressionModel` that predicts from the `inputs` vector column.

    MLlib only accepts trees in its persistence format, so they are written to a temporary folder and loaded back.
    """

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": version,
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            "paramMap": {"featuresCol": "inputs", "impurity": "variance"},
            "defaultParamMap": {},
        }
        return json.dumps(metadata | extra_fields)

    def write_parquet(name: str, rows: list[tuple], schema: str) -> None:
        table = pa.table(
            list(map(list, zip(*rows))),
            schema=to_arrow_schema(StructType.fromDDL(schema)),
        )
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{folder}/{name}")

    folder = storage.create_temp_folder(spark)
    version = spark.version
    model_metadata = build_metadata(
        "GBTRegressionModel", numFeatures=len(thresholds), numTrees=len(trees)
    )
    storage.write_text(spark, f"{folder}/metadata/part-00000", model_metadata)
    tree_metadata = [
        (tree.number, build_metadata("DecisionTreeRegressionModel"), tree.weight)
        for tree in trees
    ]
    write_parquet("treesMetadata", tree_metadata, _TREE_METADATA_SCHEMA)
    write_parquet(
        "data",
        [
            (tree.number, node)
            for tree in trees
            for node in _flatten_nodes(tree, thresholds)
        ],
        _NODE_SCHEMA,
    )
    return GBTRegressionModel.load(folder)


def _flatten_nodes(
    tree: Tree,
    thresholds: Sequence[np.ndarray],
    depth: int = 0,
    position: int = 0,
    node_id: int = 0,
) -> list[tuple[Any, ...]]:
    """Flatten a subtree into node records with pre-order ids. Impurities are NaN: unknown and not needed to predict."""
    height = len(tree.levels) - depth
    if height and position not in tree.levels[depth]:
        return _flatten_nodes(tree, thresholds, depth + 1, 2 * position, node_id)
    leaves = slice(position << height, position + 1 << height)
    count = float(tree.counts[leaves].sum())
    total = float(tree.sums[leaves].sum())
    node_fields = (
        node_id,
        total / max(count, 1),
        np.nan,
        [count, total, np.nan],
        int(count),
    )
    if not height:
        return [(*node_fields, -1.0, -1, -1, (-1, [], -1))]
    feature, split_bin, gain = tree.levels[depth][position]
    left = _flatten_nodes(tree, thresholds, depth + 1, 2 * position, node_id + 1)
    right = _flatten_nodes(
        tree, thresholds, depth + 1, 2 * position + 1, node_id + 1 + len(left)
    )
    split = (feature, [float(thresholds[feature][split_bin])], -1)
    return [
        (*node_fields, gain / count, node_id + 1, node_id + 1 + len(left), split),
        *left,
        *right,
    ]
