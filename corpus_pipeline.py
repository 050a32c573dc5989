"""Turn raw documents into packed training sequences: quality filter, exact and near dedup, PII redaction, packing.

Each stage takes the session, the previous stage's output and the input table directory. All but the last preserve
their input columns. This file is part of ``repeatlens.llm``; the operators there document how they handle nulls,
duplicates and ties. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from repeatlens.llm import queries
from repeatlens.llm.exact_dedup import drop_exact_duplicates
from repeatlens.llm.quality import drop_low_quality
from repeatlens.llm.sanitising import sanitise
from repeatlens.llm.simhash import drop_near_duplicates
from repeatlens.llm.support.documents import unique_column_name
from repeatlens.sources import files
from repeatlens.sources.scratch import scratch_scope, new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on labelled documents and drop every row it rejects. Without labels, keep all rows."""
    return drop_low_quality(docs, queries.fit_on_training_labels(docs, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask identifiers and the words that disclose them. Keep all rows and update ``n_chars`` for redacted texts."""
    temp_spans_col = unique_column_name(docs, "own_spans")
    sanitised = sanitise(docs.withColumnRenamed("spans", temp_spans_col))
    if "n_chars" in docs.columns:
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        sanitised = sanitised.withColumn(
            "n_chars", when(size("spans") > 0, new_length).otherwise(col("n_chars"))
        )
    return sanitised.drop("spans").toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a very long one, a position in a training sequence."""
    return queries.pack_texts(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", remove_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes Parquet to a new directory, ``<output_dir>/<stage>`` (in scratch space by default), which the
    next stage reads. A stage's intermediate tables are cleaned up as soon as its output is written.
    """
    base_dir = output_dir or new_scratch_path(spark)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(files.join_path(base_dir, name))
        docs = spark.read.parquet(files.join_path(base_dir, name))
    return docs
