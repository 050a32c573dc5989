"""Validation and type casting of delivered CSV records. Rejected records are quarantined with a reason, never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DoubleType, StructField, StructType

from repeatlens.functions.sql import aliased_columns
from repeatlens.operators.duplicates import distinct_rows
from repeatlens.schemas import LONG, RAW_TABLES, STRING, build_schema
from repeatlens.sources.csv_records import CSV_FILENAME_PATTERN, split_fields

# Non-empty fields from columns outside the table schema are preserved in one JSON object, sorted by name.
TYPED_TABLES = {
    name: build_schema(*schema, extra_columns=STRING)
    for name, schema in RAW_TABLES.items()
}
QUARANTINE = build_schema(file_id=LONG, table_name=STRING, reason=STRING, record=STRING)
# Partitioning by these columns means each validated record is read only once across the typed and quarantine tables.
VALIDATED_PARTITION_COLUMNS = ("table_name", "accepted")

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_EXPECTED_COLUMNS_SQL = ", ".join(
    f"'{name}', array{tuple(schema.names)}" for name, schema in RAW_TABLES.items()
)
_FIELD_BY_NAME_EXPR = "fields[int(array_position(header, name)) - 1]"
# Fast path: most headers match exactly, so check that first to avoid matching column names for every record.
_FILE_ERROR_EXPR = f"""CASE
    WHEN header = expected THEN NULL
    WHEN table_name IS NULL AND NOT string(file_id) RLIKE r'{CSV_FILENAME_PATTERN}' THEN 'not a CSV file'
    WHEN expected IS NULL THEN 'unknown table'
    WHEN header IS NULL THEN 'no header'
    WHEN size(array_except(expected, header)) > 0
        THEN 'header lacks ' || array_join(array_except(expected, header), ', ')
END"""
_RECORD_ERROR_EXPR = """CASE
    WHEN record IS NOT NULL AND size(fields) != size(header) THEN size(fields) || ' fields instead of ' || size(header)
END"""
_EXPECTED_FIELDS_EXPR = (
    f"if(header = expected, fields, transform(expected, name -> {_FIELD_BY_NAME_EXPR}))"
)
_EXTRA_FIELDS_EXPR = f"""CASE WHEN size(header) > size(expected) THEN nullif(to_json(map_from_entries(filter(
    transform(sort_array(array_except(header, expected)), name -> struct(name, {_FIELD_BY_NAME_EXPR} AS text)),
    extra -> extra.text != ''
))), '{{}}') END"""


def deduplicate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate files that were delivered more than once. Also supports streaming DataFrames."""
    return distinct_rows(deliveries_df, row_id="file_id")


def validate_records(records_df: DataFrame) -> DataFrame:
    """Validate rows from ``csv_records``. The functions below consume the result, so materializing it is recommended.

    A file is rejected if its header is missing or lacks a required column. A record is rejected if its file is
    rejected or its field count differs from the header's. ``reason`` holds the rejection reason. For accepted records,
    ``values`` holds the fields in the table's column order.
    """
    parsed_df = records_df.withColumns(
        {
            "expected": expr(f"map({_EXPECTED_COLUMNS_SQL})[table_name]"),
            "fields": split_fields(col("record")),
        }
    )
    validated_df = parsed_df.withColumn(
        "reason", expr(f"coalesce({_FILE_ERROR_EXPR}, {_RECORD_ERROR_EXPR})")
    )
    return validated_df.withColumn(
        "accepted", expr("record IS NOT NULL AND reason IS NULL")
    ).selectExpr(
        "file_id",
        "table_name",
        "accepted",
        "reason",
        "if(accepted, NULL, record) AS record",
        f"if(accepted, {_EXPECTED_FIELDS_EXPR}, NULL) AS values",
        f"if(accepted, {_EXTRA_FIELDS_EXPR}, NULL) AS extra_columns",
    )


def build_typed_table(
    validated_df: DataFrame, table_name: str, with_file_id: bool = False
) -> DataFrame:
    """Cast a table's accepted records to its schema. Numeric fields that are not plain numbers become null."""
    cast_exprs = (
        f"{_strict_cast_expr(position, field)} AS {field.name}"
        for position, field in enumerate(RAW_TABLES[table_name])
    )
    accepted_df = validated_df.filter(
        col("accepted") & (col("table_name") == table_name)
    )
    return accepted_df.selectExpr(
        *(["file_id"] if with_file_id else []), *cast_exprs, "extra_columns"
    )


def build_quarantine(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records with their raw text, plus one row with a null ``record`` per rejected file."""
    return validated_df.filter("NOT accepted AND reason IS NOT NULL").select(
        *QUARANTINE.names
    )


def file_accounts(validated_df: DataFrame) -> DataFrame:
    """Return each file's status and its counts of accepted records, rejected records, empty fields and invalid numbers."""
    invalid_number_cases = " ".join(
        f"WHEN '{name}' THEN {_invalid_number_count_expr(schema)}"
        for name, schema in RAW_TABLES.items()
    )
    aggregations = aliased_columns(
        status="if(bool_or(reason IS NOT NULL AND record IS NULL), 'rejected', 'loaded')",
        n_accepted="count_if(accepted)",
        n_rejected="count(record)",
        n_empty="sum(if(accepted, size(values) - size(array_remove(values, '')), 0))",
        n_bad_numbers=f"sum(if(accepted, CASE table_name {invalid_number_cases} END, 0))",
    )
    return validated_df.groupBy("file_id", "table_name").agg(*aggregations)


def _invalid_number_count_expr(schema: StructType) -> str:
    invalid_flag_exprs = [
        f"int(get(values, {position}) != '' AND {_strict_cast_expr(position, field)} IS NULL)"
        for position, field in enumerate(schema)
        if field.dataType != STRING
    ]
    return " + ".join(invalid_flag_exprs) or "0"


def _strict_cast_expr(position: int, field: StructField) -> str:
    """Build a strict SQL cast. Spark's casts alone would accept whitespace padding, exponents and literals such as NaN."""
    raw_expr = f"get(values, {position})"
    if field.dataType == STRING:
        return f"nullif({raw_expr}, '')"
    cast_expr = f"try_cast({raw_expr} AS {field.dataType.simpleString()})"
    if isinstance(field.dataType, DoubleType):
        cast_expr = f"if(abs({cast_expr}) < double('Infinity'), {cast_expr}, NULL)"
    return f"if({raw_expr} RLIKE r'{_INTEGER_PATTERN if field.dataType == LONG else _DECIMAL_PATTERN}', {cast_expr}, NULL)"
