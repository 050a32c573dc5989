"""Test tree model scoring, explanation, persistence and refitting against row-by-row reference implementations."""

import math
import random
from collections import defaultdict
from statistics import fmean

import pytest

from repeatlens.models.binning import MISSING_BIN, equal_frequency_edges, with_bins
from repeatlens.models.ensemble import TreeEnsemble
from repeatlens.models.refitting import refit_leaves
from repeatlens.models.scoring import model_output, staged_outputs, with_predicted_value
from repeatlens.operators.bounded import create_local_dataframe
from repeatlens.operators.explanations import shapley_values
from repeatlens.plans.training.queries import refit_clv_leaves
from repeatlens.schemas import DOUBLE, STRING, SchemaError, build_schema
from repeatlens.sources.model_store import load_model, save_model, stored_model
from repeatlens.sources.stages import IncompleteOutputError
from repeatlens.sources.workspace import Workspace
from tests.comparing import assert_same_rows
from tests.trees import ReferenceModel, make_model, make_random_nodes

THRESHOLDS = {"a": [-1, 0, 0.5, 2], "b": [0, 1], "c": [-math.inf, -1, 1, 2]}
INPUTS = ("a", "b", "c", "unused")
SINGLE_LEAF_NODE = (0, "leaf", 0.0, -1, -1, False, 0.25, 1.0)


def make_random_model(trees=8, depth=4):
    return make_model(
        INPUTS,
        [
            *make_random_nodes(THRESHOLDS, trees, depth, seed=depth),
            (trees, *SINGLE_LEAF_NODE),
        ],
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    values = [None, math.nan, -5.0, -1.0, -0.0, 0.25, 0.5, 1.0, 1.5, 2.0, math.inf]
    return [
        {"customer_unique_id": str(customer_id), "spend": rng.uniform(-20, 200)}
        | {name: rng.choice(values) for name in reversed(INPUTS)}
        for customer_id in range(150)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    schema = build_schema(
        **{name: STRING if name == "customer_unique_id" else DOUBLE for name in rows[0]}
    )
    return create_local_dataframe(spark, [row.values() for row in rows], schema)


@pytest.mark.parametrize("depth", [1, 4, 6])
def test_outputs_match_reference_tree_traversal(table, rows, depth):
    model = make_random_model(depth=depth)
    reference = ReferenceModel(model)
    actual = table.select(
        model_output(table, model), staged_outputs(table, model, [1, 5, 99])
    ).collect()
    for row, (output, staged) in zip(rows, actual, strict=True):
        values = [leaf.leaf_value for leaf in reference.leaves(row)]
        assert (output, staged) == (
            sum(values),
            [values[0], sum(values[:5]), sum(values)],
        )


@pytest.mark.parametrize("depth", [1, 4, 6])
def test_shapley_values_match_brute_force_reference(table, rows, depth):
    model = make_random_model(depth=depth)
    reference = ReferenceModel(model)
    base = reference.worth({}, frozenset())
    expected = [
        (row["customer_unique_id"], *item, base)
        for row in rows
        for item in reference.shapley_values(row).items()
    ]
    actual = shapley_values(table, model).drop("value").collect()
    assert_same_rows(actual, expected)
    assert {row.shap_value for row in actual if row.feature == "unused"} == {0.0}


def test_start_value_offsets_joined_model_without_mutating_submodels(rows):
    model = make_random_model()
    submodel = model.with_leaves(model.leaves.values, model.leaves.shares.prod(axis=2))
    joined = TreeEnsemble.joined([submodel], start_value=4.0)
    outputs = [
        ReferenceModel(ensemble).output(rows[0])
        for ensemble in (model, submodel, joined)
    ]
    assert outputs == [outputs[0], outputs[0], outputs[0] + 4.0]


def test_negative_predictions_are_clipped_to_zero(table):
    negative_model = make_model(INPUTS, [(0, 0, "leaf", 0.0, -1, -1, False, -0.5, 1.0)])
    assert_same_rows(
        with_predicted_value(table, negative_model).select("predicted_clv").distinct(),
        [(0.0,)],
    )


def test_missing_input_column_raises_schema_error(table):
    with pytest.raises(SchemaError, match="lacks .* b"):
        model_output(table.drop("b"), make_random_model())


@pytest.mark.parametrize(
    ("nodes", "complaint"),
    [
        ([], "between 1 and"),
        ([(0, 0, "other", 0.0, 1, 2, True, 0.0, 1.0)], "not among its inputs: other"),
        ([(0, 0, "a", 0.0, 1, 2, True, 0.0, 1.0)], "missing child"),
        (
            make_random_nodes(THRESHOLDS, trees=1, depth=7, seed=0),
            "at most 6 splits deep",
        ),
    ],
)
def test_rejects_invalid_models(table, nodes, complaint):
    with pytest.raises(ValueError, match=complaint):
        model_output(table, make_model(INPUTS, nodes))


def test_save_model_overwrites_existing_model_and_round_trips(spark, tmp_path):
    with pytest.raises(IncompleteOutputError):
        load_model(spark, str(tmp_path))
    save_model(spark, make_model(["z"], [(0, *SINGLE_LEAF_NODE)]), str(tmp_path))
    model = make_random_model()
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert loaded.inputs == INPUTS
    assert loaded.nodes.to_dict("records") == model.nodes.to_dict("records")


def test_stored_model_rejects_unknown_name(spark, small_shop):
    with pytest.raises(ValueError, match="no model called 'clv'"):
        stored_model(spark, small_shop, "clv")


def test_refitted_leaves_match_sequential_boosting(spark, table, rows, as_on_a_cluster):
    model = make_random_model(trees=80)
    reference = ReferenceModel(model)
    valid_rows = [row for row in rows if row["spend"] >= 0]
    intercept = fmean(math.log1p(row["spend"]) for row in valid_rows)
    residuals = [math.log1p(row["spend"]) - intercept for row in valid_rows]
    expected = {
        (node.tree_no, node.node_no): (0, 0.0)
        for node in model.nodes.itertuples()
        if node.feature == "leaf"
    }
    for leaf_assignments in zip(*map(reference.leaves, valid_rows)):
        indices_by_leaf = defaultdict(list)
        for row_index, leaf in enumerate(leaf_assignments):
            indices_by_leaf[leaf.tree_no, leaf.node_no].append(row_index)
        for leaf, row_indices in indices_by_leaf.items():
            expected[leaf] = len(row_indices), 0.05 * fmean(
                residuals[row_index] for row_index in row_indices
            )
            for row_index in row_indices:
                residuals[row_index] -= expected[leaf][1]

    refit = refit_leaves(table, model, "spend")
    assert_same_rows(
        refit.leaf_report(spark),
        [(*leaf, *stats, intercept) for leaf, stats in expected.items()],
    )
    outputs = [
        row[0]
        for row in table.filter("spend >= 0")
        .select(model_output(table, refit.model()))
        .collect()
    ]
    assert outputs == pytest.approx(
        [
            math.log1p(row["spend"]) - residual
            for row, residual in zip(valid_rows, residuals)
        ]
    )


def test_refitting_without_customers_saves_zero_leaf_values(
    spark, empty_shop, tmp_path
):
    report_df = refit_clv_leaves(spark, empty_shop, str(tmp_path))
    assert_same_rows(report_df.drop("tree_no", "node_no").distinct(), [(0, 0.0, None)])
    assert not Workspace(spark, tmp_path).load_model("clv").nodes["leaf_value"].any()


def test_boundary_value_is_assigned_to_lower_bin(spark):
    values = [None, math.nan, -math.inf, -0.0, 0.0, 1e-300, 1.0, 1.5, math.inf]
    df = create_local_dataframe(
        spark, zip(values, values), build_schema(x=DOUBLE, uncut=DOUBLE)
    )
    binned = with_bins(df, {"x": [0.0, 1.0], "uncut": []}).collect()
    assert [row.x for row in binned] == [MISSING_BIN, MISSING_BIN, 0, 0, 0, 1, 1, 2, 2]
    assert [row.uncut for row in binned] == [MISSING_BIN] * 2 + [0] * 7


def test_frequent_values_get_dedicated_bins(spark):
    values = (
        [1.0] * 700 + [1 + step / 20 for step in range(1, 20)] + [2.0] * 280 + [9.0]
    )
    df = create_local_dataframe(spark, zip(values), build_schema(x=DOUBLE))
    assert equal_frequency_edges(df, ["x"], bins=4) == {"x": [1.0, 1.95, 2.0]}
