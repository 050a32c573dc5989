"""Fitted models learn, and are judged only on rows they have not seen. Short models keep the tests quick."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import avg, col, explode, lit, log1p, when

from repeatlens.functions.numbers import logistic
from repeatlens.models import boosting, validation
from repeatlens.models.binning import equal_frequency_edges, with_bins
from repeatlens.models.boosting import BoostingSettings, TrainingDataError
from repeatlens.models.inputs import REPEAT_INPUTS, VALUE_INPUTS
from repeatlens.models.scoring import model_output, with_probability
from repeatlens.operators.metrics import ranking_metrics
from repeatlens.operators.orders import MASTER_INPUTS
from repeatlens.plans import stages
from repeatlens.plans.explanations.queries import explain_trained_model
from repeatlens.plans.loading import load_temporal_split
from repeatlens.plans.retention.queries import retention_full_run
from repeatlens.plans.training import queries
from repeatlens.sources.model_store import stored_model
from repeatlens.sources.workspace import Workspace
from tests import shops
from tests.comparing import (
    assert_same_rows,
    database,
    get_reference_result,
    get_sample_data_dir,
)
from tests.trees import ReferenceModel

FAST_SETTINGS = BoostingSettings(trees=12, trees_per_step=6, learning_rate=0.3)
CLASSIC_BOOSTING_SETTINGS = BoostingSettings(
    trees=3, trees_per_step=1, depth=3, input_share=1, l2_penalty=0, min_leaf_share=0
)
INPUTS = ["a", "b", "c"]
JOBS = (
    queries.train_repeat_model,
    queries.train_clv_model,
    queries.model_store_roundtrip,
    queries.cross_validate_repeat_model,
    queries.early_stop_repeat_model,
    queries.leakage_ablation,
    queries.forward_repeat_backtest,
    explain_trained_model,
    retention_full_run,
)


@pytest.fixture(scope="module")
def outcome(spark, tmp_path_factory):
    """Gives a job's result as a pandas frame, and its workspace. The jobs run side by side."""
    folder = tmp_path_factory.mktemp("training")

    def run(job):
        workspace = Workspace(spark, folder / job.__name__)
        return (
            job(spark, get_sample_data_dir("sf0.01"), workspace.folder, FAST_SETTINGS)
            .toArrow()
            .to_pandas(),
            workspace,
        )

    with ThreadPoolExecutor(4) as pool:
        results = {job: pool.submit(run, job) for job in JOBS}
    return lambda job: results[job].result()


@pytest.fixture(scope="module")
def planted(spark):
    """The label follows ``a``, a gap in ``b`` is a signal of its own, and ``c`` is never known."""
    rows = spark.range(0, 4_000, 1, 4).selectExpr(
        "id",
        "double(pmod(hash(id), 40)) AS a",
        "nullif(double(pmod(hash(-id), 6)), 3) AS b",
        "double(NULL) AS c",
    )
    noise = "pmod(hash(id, 1), 100)"
    label = f"int({noise} < a / 2 + if(b IS NULL, 50, 0)) AS label"
    return rows.selectExpr("*", label, f"a * a + {noise} - 20 AS spend")


def roc_auc(labels, scores):
    return (scores.rank()[labels == 1].mean() - (labels.sum() + 1) / 2) / (
        labels == 0
    ).sum()


def log_r2(rows, predicted):
    actual, guess = (
        np.log1p(rows[name][rows.clv_target >= 0]) for name in ("clv_target", predicted)
    )
    return 1 - ((guess - actual) ** 2).mean() / actual.var(ddof=0)


def held_out(rows):
    return rows[rows.split == "test"]


def assert_one_row_per_customer(rows, *columns):
    expected = get_reference_result(
        get_sample_data_dir("sf0.01"), "customer_features"
    ).select("customer_unique_id", *columns)
    assert_same_rows(
        rows[expected.columns].itertuples(index=False), expected.fetchall()
    )


def fit_reference_boosting(rows, start, mean_of):
    """Classic Newton boosting without cells: one MLlib decision tree after another, on all rows."""
    binned = with_bins(
        rows, equal_frequency_edges(rows, INPUTS, CLASSIC_BOOSTING_SETTINGS.bins)
    )
    rows = (
        VectorAssembler(inputCols=INPUTS, outputCol="features")
        .transform(binned)
        .withColumn("output", lit(start))
    )
    for _ in range(CLASSIC_BOOSTING_SETTINGS.trees):
        mean, slope = mean_of(col("output"))
        steps = rows.withColumns(
            {"step": (col("label") - mean) / slope, "pull": col("weight") * slope}
        )
        learner = DecisionTreeRegressor(
            labelCol="step",
            weightCol="pull",
            maxDepth=CLASSIC_BOOSTING_SETTINGS.depth,
            maxBins=64,
        )
        moved = col("output") + CLASSIC_BOOSTING_SETTINGS.learning_rate * col(
            "prediction"
        )
        rows = (
            learner.fit(steps)
            .transform(rows)
            .withColumn("output", moved)
            .drop("prediction")
        )
    return rows.select("id", "output")


def test_one_tree_per_step_is_classic_boosting_of_the_weighted_log_loss(planted):
    model = boosting.fit_classifier(planted, INPUTS, "label", CLASSIC_BOOSTING_SETTINGS)
    weight = when(col("label") == 1, boosting.class_weight(planted, "label")).otherwise(
        1.0
    )
    weighted = planted.withColumn("weight", weight)
    expected = fit_reference_boosting(
        weighted, 0.0, lambda z: (logistic(z), logistic(z) * logistic(-z))
    )
    assert_same_rows(planted.select("id", model_output(planted, model)), expected)


def test_one_tree_per_step_is_classic_boosting_of_the_squared_error(planted):
    model = boosting.fit_log_regressor(
        planted, INPUTS, "spend", CLASSIC_BOOSTING_SETTINGS
    )
    usable = planted.where("spend >= 0").withColumns(
        {"label": log1p("spend"), "weight": lit(1.0)}
    )
    expected = fit_reference_boosting(
        usable, usable.agg(avg("label")).first()[0], lambda z: (z, lit(1.0))
    )
    assert_same_rows(usable.select("id", model_output(usable, model)), expected)


def test_many_trees_per_step_rank_unseen_rows_as_well_as_mllibs_boosting(planted):
    train = planted.where("id % 2 = 0")
    unseen = planted.where("id % 2 = 1")
    model = boosting.fit_classifier(train, INPUTS, "label", FAST_SETTINGS)
    vectors = VectorAssembler(inputCols=INPUTS, outputCol="features")
    rival = GBTClassifier(
        maxIter=FAST_SETTINGS.trees, maxDepth=FAST_SETTINGS.depth
    ).fit(vectors.transform(train.fillna(-1)))
    rival_scores = rival.transform(vectors.transform(unseen.fillna(-1)))
    rival_scores = rival_scores.withColumn("p", vector_to_array("probability")[1])
    ours = ranking_metrics(with_probability(unseen, model), "label").first().roc_auc
    assert ours > max(
        0.75, ranking_metrics(rival_scores, "label", "p").first().roc_auc - 0.01
    )


def test_covers_are_the_training_weight_and_the_layout_does_not_matter(planted):
    model = boosting.fit_classifier(planted, INPUTS, "label", FAST_SETTINGS)
    slow = ReferenceModel(model)
    weight = boosting.class_weight(planted, "label")
    reached = Counter()
    for row in planted.groupBy(*INPUTS, "label").count().collect():
        for leaf in slow.leaves(row):
            reached[leaf.Index] += row["count"] * (weight if row.label else 1)
    nodes = model.nodes
    assert nodes.cover[nodes.feature == "leaf"].to_dict() == pytest.approx(
        dict(reached)
    )
    assert np.allclose(
        nodes.cover[nodes.node_no == 0], 2 * planted.where("label = 0").count()
    )
    again = boosting.fit_classifier(
        planted.repartition(7), INPUTS, "label", FAST_SETTINGS
    )
    assert_same_rows(again.nodes.itertuples(), nodes.itertuples())


def test_unusable_training_data_and_settings_are_refused(planted):
    with pytest.raises(TrainingDataError, match="training rows need both classes"):
        boosting.fit_classifier(
            planted.where("label = 0"), ["a"], "label", FAST_SETTINGS
        )
    with pytest.raises(TrainingDataError, match="validation rows need both classes"):
        validation.fit_with_early_stopping(
            planted, planted.where("label = 1"), ["a"], "label"
        )
    with pytest.raises(TrainingDataError, match="no rows"):
        boosting.fit_log_regressor(
            planted.where("spend < 0"), ["a"], "spend", FAST_SETTINGS
        )
    with pytest.raises(ValueError, match="depth"):
        BoostingSettings(depth=9)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1], (1, 1)),
        ([1, 2, 2, 2, 9], (2, 4)),
        ([1, 0, 2, 0, 3, 0], (5, 6)),
        ([3, 2, 1], (1, 3)),
    ],
)
def test_stopping_after_two_steps_without_a_gain(values, expected):
    assert validation.stopping_point(values, patience=2) == expected


def test_the_stopped_model_has_the_best_validation_precision(planted):
    train = planted.where("id % 2 = 0")
    check = planted.where("id % 2 = 1")
    settings = replace(FAST_SETTINGS, trees=40, depth=1)
    stopped = validation.fit_with_early_stopping(
        train, check, ["a", "b"], "label", patience=2, settings=settings
    )
    assert len(stopped.precisions) == stopped.model.n_trees + 2 < 40
    reached = (
        ranking_metrics(with_probability(check, stopped.model), "label")
        .first()
        .average_precision
    )
    assert reached == pytest.approx(max(stopped.precisions))


def test_a_model_stopped_after_twenty_idle_trees_is_a_prefix_of_the_full_fit(planted):
    settings = BoostingSettings(trees=60)
    # With one row per class, the average precision can improve at most once.
    twins = planted.limit(1).drop("label").withColumn("label", explode(lit([0, 1])))
    stopped = validation.fit_with_early_stopping(
        planted, twins, INPUTS, "label", settings=settings
    )
    assert len(stopped.precisions) == stopped.model.n_trees + 20 < settings.trees
    first_step = next(
        boosting.fit_classifier_stages(planted, INPUTS, "label", settings)
    )
    longer = validation.fit_with_early_stopping(
        planted, planted, INPUTS, "label", settings=replace(settings, trees=30)
    )
    assert longer.model.n_trees > 10
    for model in (stopped.model, longer.model):
        assert_same_rows(
            model.nodes.itertuples(),
            first_step.first_trees(model.n_trees).nodes.itertuples(),
        )


def test_a_model_of_many_cells_is_the_same_at_any_parallelism(
    spark, configure, monkeypatch
):
    inputs = [f"double(pmod(hash(id, '{name}'), 60)) AS {name}" for name in INPUTS]
    models = []
    for cores in (2, 8):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        for setting in ("shuffle.partitions", "leafNodeDefaultParallelism"):
            configure(f"spark.sql.{setting}", str(cores))
        rows = spark.range(40_000).selectExpr(
            *inputs, "int(a + b / 2 + pmod(hash(id), 40) > 80) AS label"
        )
        models.append(boosting.fit_classifier(rows, INPUTS, "label", FAST_SETTINGS))
    assert rows.distinct().count() > 32_000
    assert_same_rows(*(model.nodes.itertuples() for model in models))


@pytest.mark.parametrize(
    ("fit", "target"),
    [(boosting.fit_classifier, "label"), (boosting.fit_log_regressor, "spend")],
)
def test_a_large_table_gets_mllibs_trees_without_a_count_per_tree(
    spark, monkeypatch, fit, target
):
    inputs = [
        f"nullif(double(pmod(xxhash64(id, '{name}'), 50)), 7) AS {name}"
        for name in INPUTS
    ]
    spend = "coalesce(a, 60) + coalesce(b * c, 0) / 50 + pmod(hash(id), 200) AS spend"
    rows = spark.range(90_000).selectExpr(*inputs, spend, "int(spend > 150) AS label")
    with monkeypatch.context() as patch:
        patch.setattr(boosting, "RandomForestRegressor", None)
        shared = fit(rows, INPUTS, target, FAST_SETTINGS)
    monkeypatch.setattr(boosting, "FEWEST_CELLS_TO_SHARE", math.inf)
    assert_same_rows(
        shared.nodes.itertuples(),
        fit(rows, INPUTS, target, FAST_SETTINGS).nodes.itertuples(),
    )


def test_a_step_too_large_to_honour_is_refused():
    with pytest.raises(ValueError, match="trees_per_step can be at most 16"):
        BoostingSettings(depth=6)


def test_the_default_settings_meet_the_quality_bounds(spark, tmp_path):
    workspace = stages.create_workspace_with_features(
        spark, get_sample_data_dir("sf0.1"), str(tmp_path)
    )
    with ThreadPoolExecutor(2) as pool:
        repeat, value = pool.map(
            lambda fit: fit(workspace),
            (stages.write_repeat_model, stages.write_value_model),
        )
    assert boosting.DEFAULT_SETTINGS.learning_rate == 0.05
    for model in (repeat.model, value.model):
        assert model.n_trees == 300
        assert model.nodes.node_no.max() < 2**5 - 1
    test = held_out(repeat.predictions.toPandas())
    assert roc_auc(test.repeat_purchase, test.repeat_purchase_proba) >= 0.75
    assert log_r2(held_out(value.predictions.toPandas()), "predicted_clv") >= 0.2


def test_the_classifier(outcome):
    rows, workspace = outcome(queries.train_repeat_model)
    assert_one_row_per_customer(rows, "repeat_purchase")
    assert rows.predicted_label.eq(rows.repeat_purchase_proba > 0.5).all()
    test = held_out(rows)
    [reported] = workspace.read_report("repeat_model")["test_ranking"]
    assert reported["roc_auc"] == pytest.approx(
        roc_auc(test.repeat_purchase, test.repeat_purchase_proba)
    )
    assert reported["roc_auc"] > 0.7
    model = workspace.load_model("repeat")
    assert (model.inputs, model.n_trees) == (REPEAT_INPUTS, FAST_SETTINGS.trees)


def test_the_regressor(outcome):
    rows, workspace = outcome(queries.train_clv_model)
    assert_one_row_per_customer(rows, "clv_target")
    test = held_out(rows)
    report = workspace.read_report("clv_model")
    assert len(test) == math.ceil(len(rows) / 5)
    assert log_r2(test, "predicted_clv") > 0.2
    assert report["test_errors"][0]["mae"] == pytest.approx(
        (test.predicted_clv - test.clv_target).abs().mean()
    )
    assert len(report["test_examples"]) == 10
    assert workspace.load_model("clv").inputs == VALUE_INPUTS


def test_loaded_models_predict_what_the_fitted_ones_did(outcome):
    rows, _ = outcome(queries.model_store_roundtrip)
    assert (
        rows.proba_before.equals(rows.proba_after) and rows.proba_after.nunique() > 10
    )
    assert rows.clv_before.equals(rows.clv_after) and rows.clv_after.nunique() > 10


def test_cross_validation(outcome):
    rows, workspace = outcome(queries.cross_validate_repeat_model)
    assert_one_row_per_customer(rows, "repeat_purchase")
    by_fold = [
        roc_auc(fold.repeat_purchase, fold.repeat_purchase_proba)
        for _, fold in rows.groupby("fold")
    ]
    assert [
        fold["roc_auc"] for fold in workspace.read_report("cross_validation")["folds"]
    ] == pytest.approx(by_fold)
    assert len(by_fold) == 5
    assert 0.7 < roc_auc(rows.repeat_purchase, rows.repeat_purchase_proba) < 0.95


def test_early_stopping_saves_the_best_size(outcome):
    curve, workspace = outcome(queries.early_stop_repeat_model)
    assert list(curve.n_trees) == list(range(1, FAST_SETTINGS.trees + 1))
    [best] = curve.n_trees[curve.is_best]
    assert (
        best
        == curve.validation_ap.argmax() + 1
        == workspace.load_model("repeat").n_trees
    )


def test_leaking_inputs_flatter_both_models(outcome):
    rows, workspace = outcome(queries.leakage_ablation)
    assert_one_row_per_customer(rows, "repeat_purchase", "clv_target")
    assert (
        log_r2(held_out(rows), "clv_leaky") > 0.7 > log_r2(held_out(rows), "clv_clean")
    )
    test = held_out(rows)
    assert roc_auc(test.repeat_purchase, test.proba_leaky) > roc_auc(
        test.repeat_purchase, test.proba_clean
    )
    assert list(workspace.read_report("leakage_ablation")) == [
        "proba_clean",
        "proba_leaky",
        "clv_clean",
        "clv_leaky",
    ]


def test_the_backtest_keeps_the_future_out_of_the_features(outcome, tmp_path):
    rows, workspace = outcome(queries.forward_repeat_backtest)
    master = get_reference_result(get_sample_data_dir("sf0.01"), "master_orders")
    [(cutoff,)] = master.aggregate(
        "max(order_purchase_timestamp) - INTERVAL 179 DAYS"
    ).fetchall()
    dated_by = {
        "raw_orders": "order_purchase_timestamp",
        "raw_reviews": "review_answer_timestamp",
    }
    for name in MASTER_INPUTS:
        table = database(get_sample_data_dir("sf0.01")).view(name)
        if text := dated_by.get(name):
            table = table.filter(
                f"strftime(try_cast({text} AS TIMESTAMP), '%x %X') = {text} AND {text} < '{cutoff}'"
            )
        table.write_parquet(str(tmp_path / f"{name}.parquet"))
    returned = set(
        master.filter(f"order_purchase_timestamp >= '{cutoff}'")
        .select("customer_unique_id")
        .fetchall()
    )
    earlier = get_reference_result(str(tmp_path), "customer_features").select(
        "customer_unique_id, frequency, monetary"
    )
    expected = [(*row, int(row[:1] in returned)) for row in earlier.fetchall()]
    assert_same_rows(rows.iloc[:, :4].itertuples(index=False), expected)
    [reported] = workspace.read_report("forward_backtest")["test_ranking"]
    assert reported["roc_auc"] == pytest.approx(
        roc_auc(held_out(rows).bought_again, held_out(rows).return_proba)
    )


def test_the_past_knows_only_the_reviews_answered_before_the_cutoff(spark, tmp_path):
    early = "2024-01-01 12:00:00"
    cutoff = "2024-01-11 12:00:00"
    latest = "2024-01-20 12:00:00"
    bought = {"a": early, "b": early, "c": early, "d": early, "e": cutoff, "f": latest}
    answers = [
        ("a", 2, "2024-01-11 11:59:59"),
        ("a", 5, cutoff),
        ("b", None, early),
        ("c", 5, "2024-01-02"),
    ]
    answers += [("d", 5, None), ("d", 5, latest)]
    tables = {
        "raw_customers": [(name, name) for name in bought],
        "raw_orders": [
            (name, name, "delivered", moment) for name, moment in bought.items()
        ],
        "raw_reviews": [
            ("r", order, score, None, None, early, moment)
            for order, score, moment in answers
        ],
    }
    past, future = load_temporal_split(
        spark, shops.write_tables(tmp_path, tables), days=10
    )
    assert_same_rows(
        past.select("order_id", "review_score"),
        [("a", 2.0), ("b", 2.0), ("c", None), ("d", None)],
    )
    assert_same_rows(future.select("customer_unique_id"), [("e",), ("f",)])


def test_contributions_add_up_to_the_trained_score(outcome):
    rows, _ = outcome(explain_trained_model)
    customers = rows.groupby("customer_unique_id")
    [base] = rows.base_value.unique()
    assert customers.size().eq(5).all()
    assert np.allclose(
        1 / (1 + np.exp(-base - customers.shap_value.sum())),
        customers.repeat_purchase_proba.first(),
    )


def test_the_full_run(outcome):
    rows, workspace = outcome(retention_full_run)
    assert_one_row_per_customer(rows, "repeat_purchase", "clv_target")
    spend = rows.clv_target
    proba = rows.repeat_purchase_proba
    assert rows.at_risk.equals(
        (spend >= spend.quantile(0.75)) & (proba <= proba.quantile(0.3))
    )
    top = (
        rows[rows.at_risk]
        .sort_values(["clv_target", "customer_unique_id"], ascending=[False, True])
        .head(20)
    )
    assert set(rows.index[rows.retention_email.notna()]) == set(top.index)
    assert rows.drop(columns="retention_email").notna().all(axis=None)
    assert workspace.read_report("clv_model")["inputs"] == list(VALUE_INPUTS)


def test_the_models_of_a_run_can_serve_as_the_stored_ones(spark, outcome):
    rows, workspace = outcome(retention_full_run)
    scored = with_probability(
        workspace.read("customer_features"),
        stored_model(spark, workspace.folder, "repeat"),
    )
    columns = ["customer_unique_id", "repeat_purchase_proba"]
    assert_same_rows(scored.select(*columns), rows[columns].itertuples(index=False))
