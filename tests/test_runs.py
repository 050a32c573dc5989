"""Tests for starting, interrupting and resuming the staged pipeline through the Python API and the CLI."""

from dataclasses import replace

import pytest

from repeatlens import cli
from repeatlens.models.boosting import BoostingSettings
from repeatlens.plans import answers, stages, streams
from repeatlens.plans.retention.queries import answers_from_saved_run
from repeatlens.plans.runs import RetentionRun
from repeatlens.schemas import SchemaError
from repeatlens.sources.stages import IncompleteOutputError
from repeatlens.sources.workspace import Workspace
from tests import shops
from tests.comparing import assert_same_rows, get_reference_result
from tests.test_csv import write_csv_files, make_messy_files


def get_file_mtimes(*folders):
    return {
        path: path.stat().st_mtime_ns
        for folder in folders
        for path in folder.rglob("*")
    }


def test_resume_skips_completed_stages_and_reruns_incomplete_stage(
    spark, small_shop, tmp_path, monkeypatch
):
    def interrupt_write(workspace, model):
        (tmp_path / "churn_reasons").mkdir()
        (tmp_path / "churn_reasons" / "part-00000.parquet").write_bytes(b"PAR1")
        raise KeyboardInterrupt

    run = RetentionRun(small_shop, Workspace(spark, tmp_path))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(stages, "write_reasons", interrupt_write)
        run.run()
    with pytest.raises(IncompleteOutputError):
        run.workspace.read("churn_reasons")

    completed_mtimes = get_file_mtimes(
        tmp_path / "master_orders", tmp_path / "customer_features"
    )
    run.resume()
    assert (
        get_file_mtimes(tmp_path / "master_orders", tmp_path / "customer_features")
        == completed_mtimes
    )
    assert_same_rows(
        run.summary(),
        [
            ("master_orders", 1, 8, 5, 1031.5),
            ("customer_features", 1, 5, 5, 1020.5),
            ("churn_reasons", 2, 5, 5, None),
            ("scored_customers", 2, 5, 5, 1020.5),
            ("retention_campaign", 2, 2, 2, 770.0),
        ],
    )
    all_mtimes = get_file_mtimes(tmp_path)
    run.resume()
    assert get_file_mtimes(tmp_path) == all_mtimes

    upstream_stages = {
        stage: run_id
        for stage, run_id in run.finished().items()
        if stage != "retention_campaign"
    }
    assert replace(run, top_n=1).finished() == upstream_stages
    custom_writer_run = replace(run, writer=lambda prompt: "A made-up draft.")
    custom_writer_run.resume()
    assert custom_writer_run.finished() == upstream_stages | {"retention_campaign": 3}
    assert (
        run.workspace.read("retention_campaign", "csv").first().retention_email
        == "A made-up draft."
    )

    run.run_stage("customer_features")
    assert run.finished() == {"master_orders": 1, "customer_features": 4}


def test_saved_run_answers_match_raw_table_results(spark, messy_shop, tmp_path):
    with pytest.raises(IncompleteOutputError):
        answers.compute_question_metrics(Workspace(spark, tmp_path), "ranking_metrics")
    sweep_key = "value_percent || '/' || proba_percent"
    projections = [
        *(
            ("ranking_metrics", f"'all', '{name}', {name}")
            for name in ("roc_auc", "average_precision")
        ),
        *(
            ("regression_metrics", f"'all', '{name}', {name}")
            for name in ("mae", "rmse", "r2")
        ),
        *(
            ("risk_cutoff_sweep", f"{sweep_key}, '{name}', {name}::DOUBLE")
            for name in ("n_at_risk", "total_spend")
        ),
        ("explain_requested_customers", "customer_unique_id, feature, shap_value"),
    ]
    expected = [
        (question, *row)
        for question, columns in projections
        for row in get_reference_result(messy_shop, question)
        .project(columns)
        .fetchall()
    ]
    assert_same_rows(answers_from_saved_run(spark, messy_shop, str(tmp_path)), expected)


def test_csv_run_loads_input_files_once(spark, tmp_path):
    settings = BoostingSettings(trees=2)
    run = RetentionRun(
        write_csv_files(tmp_path / "in", make_messy_files()),
        Workspace(spark),
        settings,
        from_csv=True,
    )
    run.run_stage("typed_tables")
    run.resume()
    assert run.finished() == {"typed_tables": 1, **dict.fromkeys(run.stages[1:], 2)}
    rows = answers.get_customer_results(run.workspace).collect()
    assert rows and all(row.churn_reason and row.predicted_clv >= 0 for row in rows)
    assert sum(row.retention_email is not None for row in rows) == min(
        20, sum(row.at_risk for row in rows)
    )


def test_changed_inputs_or_corrupt_progress_file_invalidate_progress(spark, tmp_path):
    data_dir = shops.write_tables(tmp_path / "in", shops.small_shop())
    run = RetentionRun(data_dir, Workspace(spark, tmp_path / "out"))
    run.run_stage("master_orders")
    assert run.finished() == {"master_orders": 1}
    shops.write_table(tmp_path / "in" / "raw_reviews.parquet", "raw_reviews", [])
    assert run.finished() == {}

    run.run_stage("master_orders")
    assert run.workspace.read("master_orders").count() == 7
    (tmp_path / "out" / ".progress.json.crc").unlink()
    (tmp_path / "out" / "progress.json").write_text('{"run": 2, "cond')
    assert run.finished() == {}


def test_run_stage_rejects_missing_dependency_and_unknown_stage(
    spark, small_shop, tmp_path
):
    run = RetentionRun(small_shop, Workspace(spark, tmp_path))
    with pytest.raises(IncompleteOutputError, match="master_orders"):
        run.run_stage("customer_features")
    with pytest.raises(ValueError, match="not one of this run's stages"):
        run.run_stage("models")


def test_invalid_input_schema_fails_before_writing_output(spark, tmp_path):
    data_dir = shops.write_tables(tmp_path / "in", shops.small_shop())
    shops.write_table(tmp_path / "in" / "raw_reviews.parquet", "raw_products", [])
    with pytest.raises(SchemaError, match="raw_reviews lacks"):
        RetentionRun(data_dir, Workspace(spark, tmp_path / "out")).run()
    assert not (tmp_path / "out").exists()


def test_cli_runs_stage_and_query(spark, small_shop, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    path_args = ["--input", small_shop, "--output", str(tmp_path)]
    cli.main(["run", *path_args, "--stored-model", "--stage", "master_orders"])
    assert Workspace(spark, tmp_path).read("master_orders").count() == 8
    cli.main(["query", "order_status_counts", *path_args, "--format", "csv"])
    assert "canceled" in capsys.readouterr().out
    assert (
        spark.read.csv(f"{tmp_path}/results/order_status_counts", header=True).count()
        == 2
    )
    cli.main(["list"])
    assert "class_balance: How rare repeat buyers are." in capsys.readouterr().out


def test_cli_streams_available_files(spark, small_shop, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    shops.write_table(
        tmp_path / "new" / "raw_orders" / "1.parquet",
        "raw_orders",
        shops.small_shop()["raw_orders"],
    )
    command = [
        "stream",
        "master_orders",
        "--arrivals",
        str(tmp_path / "new"),
        "--output",
        str(tmp_path / "out"),
    ]
    with pytest.raises(SystemExit):
        cli.main(command)
    cli.main([*command, "--input", small_shop])
    assert (
        streams.master_orders(spark, small_shop, str(tmp_path / "out")).read().count()
        == 8
    )
