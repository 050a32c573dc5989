"""Split delivered CSV files into records, pairing each record with its file's header.

Spark's CSV reader assumes the same column order in all files, silently pads short records and cannot split files with
multiline fields. Deliveries hit all three limitations, so they are parsed here with built-in string functions.

Both readers return ``file_id``, ``table_name``, ``header`` (the column names; null for an empty file) and ``record``.
Every file produces exactly one row with a null ``record``, so files without records still appear in the output.

Both readers use the same grammar. A quote opens a quoted field only at the start of a field; elsewhere it is literal.
Lines spanned by a quoted field form one record if the closing quote is followed by a comma or line end and their total
size is at most ``MAX_RECORD_BYTES``. Otherwise the quoting is malformed and each line becomes a separate record.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    left,
    length,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from repeatlens.functions.sql import aliased_columns
from repeatlens.schemas import RAW_TABLES, STRING
from repeatlens.sources.scratch import materialize

MAX_WHOLE_FILE_BYTES = 16 * 2**20
MAX_RECORD_BYTES = 16 * 2**20
CSV_FILENAME_PATTERN = r"(?i)\.csv(\.gz|\.bz2)?\z"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_LENIENT_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}(?:"[^,\n]*+|\z)|[^,\n]*+)'
_MULTILINE_RECORD_PATTERN = (
    rf"(?!\n|\z){_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+"
)
_VALID_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"\r?\z|"{_QUOTED_CONTENT_PATTERN}"(?=,)|"(?:[^"\n]++|"")*+"[^,\n]*+|(?!")[^,\n]*+)'
_VALID_RECORD_PATTERN = rf"\A(?:{_VALID_FIELD_PATTERN},)*+{_VALID_FIELD_PATTERN}\z"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_INVALID_CLOSING_QUOTE_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"(?!,|\r?\z)'
_FIELD_PATTERN = r'((?:"[^"]*+")++(?=,)|[^,]*+),'
_BYTE_ORDER_MARK = "\\A\ufeff"
_RUNNING_LINES_WINDOW = (
    "OVER (PARTITION BY file_id, block ORDER BY position ROWS UNBOUNDED PRECEDING)"
)
_PRECEDING_LINES_WINDOW = "OVER (PARTITION BY file_id, block ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_PRECEDING_BLOCKS_WINDOW = "OVER (PARTITION BY file_id ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
# The table is inferred from the parent folder's name, or from the entity in the file name: ``shop_orders_2024.csv``.
_ENTITY_PATTERN = "|".join(name.removeprefix("raw_") for name in RAW_TABLES)
_FOLDER_ENTITY_PATTERN = rf"/raw_({_ENTITY_PATTERN})/[^/]*\z"
_FILE_ENTITY_PATTERN = rf"[/._-]({_ENTITY_PATTERN})[._-][^/]*\z"


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Doubled quotes are unescaped, and backslashes are literal."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unescaped).otherwise(field)

    unquoted_fields = transform(
        regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1), unquote
    )
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ",", -1))


def parse_csv_records(deliveries: DataFrame) -> DataFrame:
    """Parse CSV records from a DataFrame with one row per file and the full file text in ``content``."""

    def split_if_invalid(candidate: Column) -> Column:
        is_valid = (octet_length(candidate) <= MAX_RECORD_BYTES) & candidate.rlike(
            _VALID_RECORD_PATTERN
        )
        return when(~candidate.contains("\n") | is_valid, array(candidate)).otherwise(
            split(candidate, "\n")
        )

    text = regexp_replace("content", _BYTE_ORDER_MARK, "")
    records = flatten(
        transform(
            regexp_extract_all(text, lit(_MULTILINE_RECORD_PATTERN), 0),
            split_if_invalid,
        )
    )
    files = deliveries.withColumn(
        "records", array_remove(transform(records, _strip_trailing_cr), "")
    )
    files = files.withColumn("header", split_fields(get("records", 0)))
    exploded = files.select(
        "file_id",
        "table_name",
        "header",
        posexplode_outer("records").alias("position", "text"),
    )
    return exploded.selectExpr(
        "file_id", "table_name", "header", "if(position > 0, text, NULL) AS record"
    )


def read_csv_records(
    spark: SparkSession, folder: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read CSV records recursively from ``folder``. Each file's path is its ID and determines its table name.

    Files up to ``whole_file_bytes`` are parsed whole, without a shuffle. Larger or compressed files are read line by
    line, with as much parallelism as their format allows, so no task holds an entire file in memory. Non-CSV files are
    not read and produce a single row with a null table name. Names starting with ``_`` or ``.`` are ignored.
    """
    binary_files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    file_name = col("_metadata.file_name")
    file_id = _path_to_file_id(col("_metadata.file_path"))
    is_small = (col("_metadata.file_size") <= whole_file_bytes) & file_name.ilike(
        "%.csv"
    )
    is_large = file_name.rlike(CSV_FILENAME_PATTERN) & ~is_small

    skipped_files = _list_input_files(binary_files).join(
        binary_files.filter(is_small | is_large).select(file_id), "file_id", "left_anti"
    )
    small_files = binary_files.filter(is_small).select(
        file_id, col("content").cast(STRING)
    )
    records = parse_csv_records(
        _with_table_name(
            small_files.unionByName(skipped_files.withColumn("content", lit("")))
        )
    )
    large_files = binary_files.filter(is_large).select(file_id)
    if large_files.isEmpty():
        return records
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).filter(
        is_large
    )
    return records.unionByName(
        _with_table_name(_assemble_records_from_lines(large_files, lines))
    )


def _list_input_files(found: DataFrame) -> DataFrame:
    """Return Spark's file listing as a DataFrame, including empty files that scans skip. The list stays in the JVM."""
    spark = found.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(found._jdf.inputFiles()).toSeq()
    listing = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).select(_path_to_file_id(col("value")))


def _assemble_records_from_lines(files: DataFrame, raw_lines: DataFrame) -> DataFrame:
    records = materialize(
        _merge_multiline_records(
            _with_quote_state(materialize(_read_numbered_lines(raw_lines)))
        )
    )

    header_positions = records.groupBy("file_id").agg(
        F.min("position").alias("position")
    )
    headers = records.join(header_positions, ["file_id", "position"]).select(
        "file_id",
        col("position").alias("header_position"),
        split_fields(col("record")).alias("header"),
    )
    # Include the block in the join key so that a very large file does not skew the header join.
    block_headers = (
        records.select("file_id", "block").distinct().join(headers, "file_id")
    )
    data_rows = records.join(block_headers, ["file_id", "block"]).filter(
        "position > header_position"
    )
    file_rows = files.join(headers, "file_id", "left")
    return data_rows.unionByName(file_rows, allowMissingColumns=True).select(
        "file_id", "header", "record"
    )


def _with_table_name(df: DataFrame) -> DataFrame:
    matches = (
        regexp_extract("file_id", pattern, 1)
        for pattern in (_FOLDER_ENTITY_PATTERN, _FILE_ENTITY_PATTERN)
    )
    entity = coalesce(*(nullif(match, lit("")) for match in matches))
    return df.withColumn(
        "table_name",
        when(col("file_id").rlike(CSV_FILENAME_PATTERN), concat(lit("raw_"), entity)),
    )


def _path_to_file_id(path: Column) -> Column:
    return regexp_replace(path, r"\A(\w+):///", "$1:/").alias("file_id")


def _strip_trailing_cr(record: Column) -> Column:
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def _read_numbered_lines(raw_lines: DataFrame) -> DataFrame:
    """Number the lines, assign them to bounded-size blocks and track quote state transitions within each block.

    Each line preserves, toggles or sets the state (inside or outside a quoted field). The state after a line is the
    parity of the cumulative ``toggles`` plus the ``anchor`` from the last line that set it. If no line has set it yet,
    the anchor is the block's initial state.
    """
    numbered_lines = raw_lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS number",
        "value",
    )
    lines = numbered_lines.select(
        _path_to_file_id(col("file_path")),
        *aliased_columns(
            block="struct(start, shiftright(number, 18) AS part)",
            position="struct(start, number)",
            line="value",
        ),
        col("value").rlike(_UNCLOSED_QUOTE_PATTERN).alias("opens"),
        concat(lit('"'), "value").rlike(_UNCLOSED_QUOTE_PATTERN).alias("stays_open"),
    )
    lines = lines.withColumn(
        "toggles", expr(f"sum(int(opens AND NOT stays_open)) {_RUNNING_LINES_WINDOW}")
    )
    anchor_expr = "last(if(opens = stays_open, int(opens) + toggles, NULL), true)"
    return lines.select(
        "*",
        *aliased_columns(
            anchor=f"{anchor_expr} {_RUNNING_LINES_WINDOW}",
            earlier_anchor=f"{anchor_expr} {_PRECEDING_LINES_WINDOW}",
        ),
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add ``starts_inside`` and ``ends_inside`` quote flags. State propagates across blocks as it does across lines."""
    blocks = lines.groupBy("file_id", "block").agg(
        *aliased_columns(toggles="max(toggles)", anchor="max_by(anchor, position)")
    )
    blocks = blocks.withColumn(
        "earlier", expr(f"coalesce(sum(toggles) {_PRECEDING_BLOCKS_WINDOW}, 0)")
    )
    block_anchor_expr = f"coalesce(last(anchor + earlier, true) {_PRECEDING_BLOCKS_WINDOW}, 0) + earlier AS block_anchor"
    lines = lines.join(
        blocks.selectExpr("file_id", "block", block_anchor_expr), ["file_id", "block"]
    )
    starts_in_quotes = expr(
        "(coalesce(earlier_anchor, block_anchor) + toggles - int(opens AND NOT stays_open)) % 2 = 1"
    )
    return lines.select(
        "file_id",
        "block",
        "position",
        "line",
        starts_in_quotes.alias("starts_inside"),
        when(starts_in_quotes, col("stays_open"))
        .otherwise(col("opens"))
        .alias("ends_inside"),
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records, validating each group on aggregates first so only valid ones reach ``collect_list``."""
    fragments = lines.filter("starts_inside OR ends_inside")
    fragments = materialize(
        fragments.withColumn(
            "run",
            expr(f"max(if(starts_inside, NULL, position)) {_RUNNING_LINES_WINDOW}"),
        )
    )
    block_runs = fragments.groupBy("file_id", "block").agg(F.max("run").alias("run"))
    block_runs = block_runs.selectExpr(
        "file_id", "block", f"max(run) {_PRECEDING_BLOCKS_WINDOW} AS carried"
    )
    fragments = fragments.join(block_runs, ["file_id", "block"]).withColumn(
        "run", coalesce("run", "carried")
    )

    run_stats = fragments.groupBy("file_id", "run", "block").agg(
        F.max(
            col("starts_inside") & col("line").rlike(_INVALID_CLOSING_QUOTE_PATTERN)
        ).alias("bad"),
        *aliased_columns(
            closed="max(NOT ends_inside)", size="sum(octet_length(line) + 1)"
        ),
    )
    run_window = "OVER (PARTITION BY file_id, run)"
    is_valid_expr = f"max(closed) {run_window} AND NOT max(bad) {run_window} AND sum(size) {run_window} - 1 <= {MAX_RECORD_BYTES} AS sound"
    validated = fragments.join(
        materialize(run_stats.selectExpr("file_id", "run", "block", is_valid_expr)),
        ["file_id", "run", "block"],
    )
    merged_text = array_join(
        sort_array(collect_list(struct("position", "line")))["line"], "\n"
    ).alias("line")
    start_columns = aliased_columns(block="min(block)", position="min(position)")
    merged = (
        validated.filter("sound")
        .groupBy("file_id", "run")
        .agg(*start_columns, merged_text)
        .drop("run")
    )

    single_lines = lines.filter("NOT (starts_inside OR ends_inside)")
    invalid_fragments = validated.filter("NOT sound")
    records = merged.union(single_lines.select(*merged.columns)).union(
        invalid_fragments.select(*merged.columns)
    )
    return (
        records.withColumn("record", _strip_trailing_cr(col("line")))
        .filter("record != ''")
        .drop("line")
    )
