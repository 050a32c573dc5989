"""Model persistence. Each model is stored as a Parquet node table and a feature list, so any engine can read it."""

from collections.abc import Mapping
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from repeatlens.models.ensemble import LEAF, MAX_NODES, TreeEnsemble
from repeatlens.models.inputs import MODEL_INPUTS
from repeatlens.schemas import TREE_NODES
from repeatlens.sources import files
from repeatlens.sources.stages import IncompleteOutputError, read_stage, write_stage
from repeatlens.sources.tables import read_table

# Written last as the model's commit marker. Stored in the node table's folder so both are overwritten together.
_INPUTS_FILE = "_inputs.json"


def save_model(spark: SparkSession, model: TreeEnsemble, folder: str) -> None:
    """Save ``model`` and its input feature list, overwriting any existing model."""
    write_stage(_build_node_table(spark, model), folder)
    files.write_json(spark, files.join_path(folder, _INPUTS_FILE), model.inputs)


def load_model(spark: SparkSession, folder: str) -> TreeEnsemble:
    """Load a model written by :func:`save_model`."""
    inputs_path = files.join_path(folder, _INPUTS_FILE)
    if not files.exists(spark, inputs_path):
        raise IncompleteOutputError(f"{folder} holds no completely saved model")
    return TreeEnsemble.from_nodes(
        files.read_json(spark, inputs_path),
        _collect_nodes(read_stage(spark, folder, TREE_NODES)),
    )


def model_nodes(spark: SparkSession, models: Mapping[str, TreeEnsemble]) -> DataFrame:
    """Combine named models into a ``model_nodes`` input table that :func:`stored_model` can load from."""
    tables = (
        _build_node_table(spark, model).withColumn("model_name", lit(name))
        for name, model in models.items()
    )
    return reduce(DataFrame.unionByName, tables)


def stored_model(spark: SparkSession, data_dir: str, name: str) -> TreeEnsemble:
    """Load the model called ``name`` from the ``model_nodes`` input table.

    The table stores no feature lists, so the inputs are the defaults for ``name`` followed by any other split features.
    """
    nodes = _collect_nodes(
        read_table(spark, data_dir, "model_nodes").where(col("model_name") == name)
    )
    if nodes.empty:
        raise ValueError(f"model_nodes holds no model called {name!r}")
    default_inputs = MODEL_INPUTS.get(name, ())
    return TreeEnsemble.from_nodes(
        (*default_inputs, *sorted(set(nodes["feature"]) - {LEAF, *default_inputs})),
        nodes,
    )


def _build_node_table(spark: SparkSession, model: TreeEnsemble) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pandas(model.nodes[TREE_NODES.names], preserve_index=False),
        TREE_NODES,
    )


def _collect_nodes(nodes: DataFrame) -> pd.DataFrame:
    """Collect at most ``MAX_NODES + 1`` nodes. One extra row is enough to reject an oversized model."""
    return nodes.select(*TREE_NODES.names).limit(MAX_NODES + 1).toArrow().to_pandas()
