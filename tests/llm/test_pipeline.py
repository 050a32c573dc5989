"""End-to-end tests for the five-stage corpus pipeline. The low-quality texts and email address are synthetic."""

from pathlib import Path

from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_quality import (
    LABEL_SCHEMA,
    generate_low_quality_text,
    make_labelled_documents,
)


def run_pipeline_stages(
    spark, data_dir: Path, rows: list[tuple], labels: list[tuple]
) -> list[list]:
    """Run the pipeline and return the output rows of each stage."""
    documents_df = with_conflicting_columns(
        table(spark, rows).withColumn("n_chars", length("text").cast("long"))
    )
    documents_df.write.parquet(str(data_dir / "documents.parquet"))
    table(spark, labels, LABEL_SCHEMA).write.parquet(str(data_dir / "labels.parquet"))
    packed_df = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    stage_dfs = [
        spark.read.parquet(str(data_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == documents_df.dtypes for stage_df in stage_dfs)
    return [stage_df.collect() for stage_df in (*stage_dfs, packed_df)]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    labelled = make_labelled_documents(range(100, 300))
    article = generate_text(77, 5_000)
    injected_rows = [
        (400, generate_low_quality_text(400)),
        (401, article),
        (402, article),
        (403, f"{article} more"),
    ]
    injected_rows += [(404, f"{generate_text(78)} a@example.org")]
    rows = [*make_edge_case_documents(), *(row[:2] for row in labelled), *injected_rows]
    quality_filtered, exact_deduped, near_deduped, sanitised, packed = (
        run_pipeline_stages(spark, tmp_path, rows, [row[::2] for row in labelled])
    )

    def get_doc_ids(stage_rows: list) -> set:
        return {row[0] for row in stage_rows}

    assert get_doc_ids(rows) - get_doc_ids(quality_filtered) == {
        400,
        *(doc_id for doc_id, _, label in labelled if not label),
    }
    assert sorted(row.text or "" for row in exact_deduped) == sorted(
        {row.text or "" for row in quality_filtered}
    )
    assert get_doc_ids(quality_filtered) - get_doc_ids(exact_deduped) == {-3, 1, 401}
    assert get_doc_ids(exact_deduped) - get_doc_ids(near_deduped) == {3, 403}
    (redacted_row,) = set(sanitised) - set(near_deduped)
    assert (redacted_row.doc_id, redacted_row.text, redacted_row.n_chars) == (
        404,
        f"{generate_text(78)} [EMAIL]",
        len(redacted_row.text),
    )
    assert (
        len(sanitised)
        == len(near_deduped)
        == sum(chunk.token_start == 0 for chunk in packed)
    )
    assert get_doc_ids(packed) == get_doc_ids(sanitised)


def test_empty_corpus_produces_empty_output_at_every_stage(spark, tmp_path):
    assert run_pipeline_stages(spark, tmp_path, [], []) == [[]] * 5
