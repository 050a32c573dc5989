"""Scratch space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from repeatlens.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Codec for ID-heavy tables, which compress poorly with the default, Snappy.
ID_CODEC = "zstd"
_SCOPE_PROPERTY = "repeatlens.scratch.scope"
_SETUP_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it as Spark's checkpoint directory if none is set.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="repeatlens-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_persistent_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory that is not deleted when the application exits."""
    return files.join_path(
        get_shared_dir(spark), f"repeatlens-{purpose}-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, deleted when the enclosing :func:`scratch_scope` or the application exits."""
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    if not scope_dir:
        scope_dir = new_persistent_path(spark, "step")
        file_system, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
    return files.join_path(scope_dir, uuid.uuid4().hex)


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Materialize ``df`` for reuse and truncate its lineage.

    Rows are written as Parquet to the shared directory, so they survive executor loss and readers benefit from column
    pruning. The table is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is
    no scope. It is read back with ``spark``, which defaults to the session of ``df``. The ``partition_by`` columns
    come last in the result and support partition pruning.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, "errorifexists", list(partition_by) or None, codec)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this context on exit. Write or collect any results before leaving it.

    The scope is stored in a Spark local property, so it covers concurrent jobs launched in the context and no others.
    """
    sc = spark.sparkContext
    scope_dir = new_persistent_path(spark, "scope")
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        file_system, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def rolling_checkpoint(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that checkpoints successive versions of a DataFrame, preserving partitioning and row order.

    Each checkpoint is deleted once the next one is written. The last is deleted when the context exits.
    """
    get_shared_dir(spark)
    checkpoint_paths: list[str] = []

    def prune_checkpoints(keep: int) -> None:
        while len(checkpoint_paths) > keep:
            file_system, hadoop_path = files.resolve_hadoop_path(
                spark, checkpoint_paths.pop(0)
            )
            file_system.delete(hadoop_path, True)

    def checkpoint(df: DataFrame) -> DataFrame:
        checkpointed_df = df.checkpoint()
        checkpoint_paths.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        prune_checkpoints(keep=1)
        return checkpointed_df

    try:
        yield checkpoint
    finally:
        prune_checkpoints(keep=0)
