"""Lightweight metadata operations on any file system that Spark supports (HDFS, object stores, local disk)."""

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join_path(folder: str, *parts: str) -> str:
    """Join ``parts`` onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed Spark write."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of the direct children of ``folder``. A missing path yields nothing; a file yields its name."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        yield from (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or folder at ``path`` is replaced or changes size."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    summary = file_system.getContentSummary(hadoop_path)
    metadata = (
        status.getPath().toString(),
        status.getModificationTime(),
        summary.getFileCount(),
        summary.getLength(),
    )
    return " ".join(map(str, metadata))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
