"""Manage the tables, models and reports in a run's output folder."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from repeatlens.concurrency import map_concurrently
from repeatlens.models.ensemble import TreeEnsemble
from repeatlens.operators.bounded import collect_bounded
from repeatlens.schemas import STAGE_TABLES
from repeatlens.sources import files, model_store, scratch
from repeatlens.sources.stages import read_stage, write_stage

MAX_REPORT_ROWS = 1_000
_log = logging.getLogger(__name__)


class Workspace:
    """Stores tables in ``<folder>/<name>``, models in ``models/<name>`` and reports in ``reports/<name>.json``.

    ``folder`` defaults to a new path in the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder) if folder else scratch.new_persistent_path(spark, "output")
        )

    def path(self, *parts: str) -> str:
        """Return a path inside the workspace."""
        return files.join_path(self.folder, *parts)

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a table, overwriting any existing one, and return a DataFrame that reads it back."""
        schema = STAGE_TABLES.get(name, df.schema)
        write_stage(df.select(*schema.names), self.path(name), file_format)
        _log.info("wrote %s", self.path(name))
        return read_stage(self.spark, self.path(name), schema, file_format)

    def read(self, name: str, file_format: str = "parquet") -> DataFrame:
        """Read one of the stage tables with its declared schema."""
        return read_stage(self.spark, self.path(name), STAGE_TABLES[name], file_format)

    def save_model(self, name: str, model: TreeEnsemble) -> None:
        """Save a model, overwriting any existing model with the same name."""
        model_store.save_model(self.spark, model, self.path("models", name))

    def load_model(self, name: str) -> TreeEnsemble:
        """Load a model saved in this workspace."""
        return model_store.load_model(self.spark, self.path("models", name))

    def report(self, name: str, **metrics: Any) -> None:
        """Log metrics and save them as JSON. A metric may be a small DataFrame, serialized as a list of rows."""
        document = dict(
            zip(metrics, map_concurrently(self.spark, _to_json_value, metrics.values()))
        )
        _log.info("%s: %s", name, json.dumps(document, default=str))
        files.write_json(self.spark, self.path("reports", f"{name}.json"), document)

    def read_report(self, name: str) -> dict[str, Any]:
        """Read the metrics saved by :meth:`report`."""
        return files.read_json(self.spark, self.path("reports", f"{name}.json"))


def _to_json_value(figure: Any) -> Any:
    if isinstance(figure, DataFrame):
        return [
            row.asDict()
            for row in collect_bounded(figure, MAX_REPORT_ROWS, "rows in a report")
        ]
    return figure
