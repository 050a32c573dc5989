"""Extract the splits of an MLlib random forest into a node table, and reproduce its seeded feature sampling."""

import json
import re
import threading
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import pandas as pd
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from repeatlens.models.ensemble import LEAF, TreeEnsemble

# Matches a split or a leaf in MLlib's debug string, which lists nodes in preorder.
_DEBUG_NODE_PATTERN = re.compile(
    r"If \(feature (?P<input>\d+) <= (?P<threshold>\S+)\)|Predict:"
)
_FEATURE_SUBSETS_LOCK = threading.Lock()


def extract_splits(
    forest: RandomForestRegressionModel, inputs: tuple[str, ...], tree_numbers: range
) -> TreeEnsemble:
    """Convert the forest to an ensemble numbered by ``tree_numbers``, with placeholder leaf values and covers.

    Parsing the debug string takes one JVM call, whereas traversing the trees would take thousands.
    """
    matches = _DEBUG_NODE_PATTERN.finditer(forest.toDebugString)
    nodes = [
        {"tree_no": tree_no, **node}
        for tree_no in tree_numbers
        for node in _parse_subtree(matches, inputs)
    ]
    if len(nodes) != forest.totalNumNodes:
        raise RuntimeError(
            "this version of MLlib describes its trees in an unknown way"
        )
    return TreeEnsemble.from_nodes(
        inputs, pd.DataFrame(nodes).assign(missing_left=True, leaf_value=0.0, cover=1.0)
    )


def sample_feature_subsets(
    spark: SparkSession, n_inputs: int, n_drawn: int, seed: int
) -> Iterator[list[int]]:
    """Yield the feature indices MLlib samples for each successive node. Fits with the same seed share a cache."""
    for index in count():
        with _FEATURE_SUBSETS_LOCK:
            cached_subsets, sampler = _cached_feature_subsets(
                spark, n_inputs, n_drawn, seed
            )
            while len(cached_subsets) <= index:
                cached_subsets.append(next(sampler))
        yield cached_subsets[index]


@lru_cache
def visiting_order(spark: SparkSession, trees: tuple[int, ...]) -> tuple[int, ...]:
    """Return the trees in Scala map iteration order, which MLlib uses to queue their nodes for feature sampling."""
    scala_map = spark._jvm.scala.collection.mutable.HashMap()
    for tree in trees:
        scala_map.update(tree, tree)
    return tuple(json.loads(scala_map.toMap(None).keys().mkString("[", ",", "]")))


@lru_cache
def _cached_feature_subsets(
    spark: SparkSession, n_inputs: int, n_drawn: int, seed: int
) -> tuple[list, Iterator[list[int]]]:
    jvm = spark._jvm
    rng = jvm.java.util.Random(seed)
    feature_indices = jvm.PythonUtils.toSeq(list(range(n_inputs)))
    reservoir_sample = (
        jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
    )
    int_class_tag = jvm.scala.reflect.ClassTag.Int()
    array_to_string = jvm.java.util.Arrays.toString
    samples = (
        reservoir_sample(
            feature_indices.iterator(), n_drawn, rng.nextLong(), int_class_tag
        )
        for _ in count()
    )
    return [], (json.loads(array_to_string(sample._1())) for sample in samples)


def _parse_subtree(
    matches: Iterator[re.Match], inputs: tuple[str, ...], node_no: int = 0
) -> Iterator[dict]:
    match = next(matches)
    if match["input"] is None:
        yield {
            "node_no": node_no,
            "feature": LEAF,
            "threshold": 0.0,
            "left_no": -1,
            "right_no": -1,
        }
        return
    left, right = 2 * node_no + 1, 2 * node_no + 2
    feature = inputs[int(match["input"])]
    threshold = float(match["threshold"])
    yield {
        "node_no": node_no,
        "feature": feature,
        "threshold": threshold,
        "left_no": left,
        "right_no": right,
    }
    yield from _parse_subtree(matches, inputs, left)
    yield from _parse_subtree(matches, inputs, right)
