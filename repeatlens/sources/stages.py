"""Write stage outputs as Parquet, CSV or plain text, and read them back with an explicit schema."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from repeatlens.sources import files

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_WRITE_OPTIONS = {"parquet": {}, "text": {}, "csv": {**_CSV_DIALECT, "emptyValue": ""}}
_READ_OPTIONS = {
    "parquet": {},
    "text": {},
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
}
# Override the session config: readers rely on the success marker and on overwrites replacing the entire table.
_COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "partitionOverwriteMode": "static",
}
# Match part files, the success marker, a model's feature list, their checksums, and Spark's staging directories.
_OUTPUT_FILE_PATTERN = r"(part-\d{5,}(-[-0-9a-f]+)?(\.\w+)*|_SUCCESS|_inputs\.json)"
_OUTPUT_ENTRY_PATTERN = re.compile(
    rf"{_OUTPUT_FILE_PATTERN}|\.{_OUTPUT_FILE_PATTERN}\.crc|_temporary|\.spark-staging-[-0-9a-f]+"
)


class IncompleteOutputError(RuntimeError):
    """Raised when an output is missing or only partially written."""


def write_stage(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
    codec: str | None = None,
) -> None:
    """Write ``df`` to ``path``, overwriting any previous output. CSV includes a header and turns empty strings to null.

    To prevent data loss from a mistyped path, raises ``FileExistsError`` if it contains anything but Spark output.
    """
    for name in files.list_names(df.sparkSession, path):
        if not (
            _OUTPUT_ENTRY_PATTERN.fullmatch(name)
            or (partition_by and name.startswith(f"{partition_by}="))
        ):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of an earlier output"
            )
    options = (
        _WRITE_OPTIONS[file_format]
        | _COMMIT_OPTIONS
        | ({"compression": codec} if codec else {})
    )
    df.write.save(path, file_format, "overwrite", partition_by, **options)


def read_stage(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the output of :func:`write_stage`, raising an error if it is missing or incomplete."""
    if not files.is_complete(spark, path):
        raise IncompleteOutputError(
            f"{path} is absent or only partly written; run the stage that writes it"
        )
    return spark.read.options(**_READ_OPTIONS[file_format]).load(
        path, file_format, schema
    )
