"""Pipeline orchestration: run all stages in order, run a single stage, or resume an earlier run."""

import hashlib
import inspect
import json
import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from repeatlens.functions.numbers import sum_money
from repeatlens.models.boosting import BoostingSettings
from repeatlens.models.inputs import REPEAT_MODEL
from repeatlens.operators.messaging import TextWriter
from repeatlens.operators.orders import MASTER_INPUTS
from repeatlens.operators.targeting import TOP_N
from repeatlens.plans import stages
from repeatlens.schemas import CUSTOMER_KEY
from repeatlens.sources import files
from repeatlens.sources.csv_records import read_csv_records
from repeatlens.sources.scratch import scratch_scope
from repeatlens.sources.tables import read_tables, table_path
from repeatlens.sources.workspace import Workspace

STAGES = (
    "typed_tables",
    "master_orders",
    "customer_features",
    "models",
    "churn_reasons",
    "scored_customers",
    "retention_campaign",
)
_SPEND_COLUMNS = {
    "master_orders": "payment_value",
    "customer_features": "clv_target",
    "churn_reasons": None,
    "scored_customers": "clv_target",
    "retention_campaign": "clv_target",
}
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetentionRun:
    """A pipeline run that builds the retention campaign in ``workspace`` from the raw exports in ``data_dir``.

    If ``training`` is set, the run trains both models. Otherwise it skips the ``models`` stage and uses the classifier
    stored in ``data_dir``. If ``from_csv`` is set, ``data_dir`` holds CSV files, which an initial stage ingests into
    typed tables. Completed stages are recorded in ``progress.json``.
    """

    data_dir: str
    workspace: Workspace
    training: BoostingSettings | None = None
    top_n: int = TOP_N
    writer: TextWriter | None = None
    from_csv: bool = False

    def __post_init__(self) -> None:
        if self.from_csv and not self.training:
            raise ValueError(
                "CSV exports hold no stored model, so a run from them needs training settings"
            )

    @property
    def stages(self) -> list[str]:
        """The stages of this run, in execution order."""
        enabled = {"typed_tables": self.from_csv, "models": self.training}
        return [stage for stage in STAGES if enabled.get(stage, True)]

    def run(self) -> None:
        """Run every stage, overwriting the outputs of earlier runs."""
        self._execute(self.stages)

    def resume(self) -> None:
        """Resume from the first stage not completed with the current inputs and settings, skipping earlier stages."""
        completed = self.finished()
        start_index = next(
            (i for i, stage in enumerate(self.stages) if stage not in completed),
            len(self.stages),
        )
        self._execute(self.stages[start_index:])

    def run_stage(self, stage: str) -> None:
        """Run one stage from existing upstream outputs and invalidate the downstream stages."""
        if stage not in self.stages:
            raise ValueError(
                f"{stage!r} is not one of this run's stages: {', '.join(self.stages)}"
            )
        self._execute([stage])

    def finished(self) -> dict[str, int]:
        """Map each stage with complete, up-to-date output to the number of the run that wrote it."""
        progress = self._read_progress()
        saved_deps = progress.get("conditions", {})
        current_deps = self._conditions()
        completed = progress.get("finished", {})
        unchanged_stages = takewhile(
            lambda stage: saved_deps.get(stage) == current_deps.get(stage), self.stages
        )
        return {
            stage: completed[stage]
            for stage in unchanged_stages
            if stage in completed and self._has_output(stage)
        }

    def summary(self) -> DataFrame:
        """Read each table of a completed run and return its run number, row count, customer count and total spend."""
        completed = self.finished()

        def summarize_stage(stage: str, spend_column: str | None) -> DataFrame:
            return self.workspace.read(
                stage, "csv" if stage == "retention_campaign" else "parquet"
            ).agg(
                lit(stage).alias("stage"),
                lit(completed.get(stage)).cast("int").alias("finished_in_run"),
                count("*").alias("n_rows"),
                count_distinct(CUSTOMER_KEY).alias("n_customers"),
                (
                    sum_money(col(spend_column))
                    if spend_column
                    else lit(None).cast("double")
                ).alias("total_spend"),
            )

        return reduce(
            DataFrame.unionByName,
            (summarize_stage(*item) for item in _SPEND_COLUMNS.items()),
        )

    def _execute(self, stages_to_run: list[str]) -> None:
        if not stages_to_run:
            return
        actions = self._actions()
        completed = self.finished()
        completed_upstream = {
            stage: completed[stage]
            for stage in self.stages[: self.stages.index(stages_to_run[0])]
            if stage in completed
        }
        progress = {
            "run": self._read_progress().get("run", 0) + 1,
            "conditions": self._conditions(),
            "finished": completed_upstream,
        }
        self._write_progress(progress)
        for stage in stages_to_run:
            _log.info("run %d: %s", progress["run"], stage)
            with scratch_scope(self.workspace.spark):
                actions[stage]()
            progress["finished"][stage] = progress["run"]
            self._write_progress(progress)

    def _actions(self) -> dict[str, Callable[[], Any]]:
        """Return a callable per stage. Input tables are read first to validate their schemas before any write."""
        workspace = self.workspace
        spark = self.workspace.spark
        read_tables(spark, self.data_dir, self._inputs())
        typed_dir = workspace.folder if self.from_csv else self.data_dir
        return {
            "typed_tables": lambda: stages.load_exports(
                workspace, read_csv_records(spark, self.data_dir)
            ),
            "master_orders": lambda: stages.write_master(
                workspace, read_tables(spark, typed_dir, MASTER_INPUTS)
            ),
            "customer_features": lambda: stages.write_features(
                workspace, workspace.read("master_orders")
            ),
            "models": lambda: stages.write_models(workspace, self.training),
            "churn_reasons": self._explain,
            "scored_customers": lambda: stages.write_scored(
                workspace, workspace.load_model(REPEAT_MODEL)
            ),
            "retention_campaign": lambda: stages.write_campaign(
                workspace, workspace.read("scored_customers"), self.top_n, self.writer
            ),
        }

    def _explain(self) -> None:
        if not self.training:
            stages.copy_stored_models(self.workspace, self.data_dir)
        stages.write_reasons(self.workspace, self.workspace.load_model(REPEAT_MODEL))

    def _inputs(self) -> tuple[str, ...]:
        if self.from_csv:
            return ()
        return MASTER_INPUTS if self.training else (*MASTER_INPUTS, "model_nodes")

    def _conditions(self) -> dict[str, Any]:
        """Fingerprint each stage's external inputs and settings. A change invalidates that stage and all later ones."""
        spark = self.workspace.spark
        fingerprints = {
            name: files.fingerprint_path(spark, table_path(self.data_dir, name))
            for name in self._inputs()
        }
        return {
            "typed_tables": (
                files.fingerprint_path(spark, self.data_dir) if self.from_csv else None
            ),
            "master_orders": [fingerprints.get(name) for name in MASTER_INPUTS],
            "models": repr(self.training),
            "churn_reasons": fingerprints.get("model_nodes"),
            "retention_campaign": [self.top_n, _fingerprint_writer(self.writer)],
        }

    def _has_output(self, stage: str) -> bool:
        path_parts = {
            "models": ("models", REPEAT_MODEL),
            "typed_tables": ("file_accounts",),
        }.get(stage, (stage,))
        return files.is_complete(self.workspace.spark, self.workspace.path(*path_parts))

    def _read_progress(self) -> dict[str, Any]:
        path = self.workspace.path("progress.json")
        if not files.exists(self.workspace.spark, path):
            return {}
        try:
            return files.read_json(self.workspace.spark, path)
        except json.JSONDecodeError:
            _log.warning("%s was cut short, so no stage counts as finished", path)
            return {}

    def _write_progress(self, progress: dict[str, Any]) -> None:
        files.write_json(
            self.workspace.spark, self.workspace.path("progress.json"), progress
        )


def _fingerprint_writer(writer: TextWriter | None) -> str:
    """Hash the writer's repr, plus its bytecode and constants if it is a function. Stable across processes."""
    code = (
        (writer.__code__.co_code, writer.__code__.co_consts)
        if inspect.isfunction(writer)
        else None
    )
    return hashlib.sha256(
        re.sub(r" at 0x\w+", "", repr((writer, code))).encode()
    ).hexdigest()
