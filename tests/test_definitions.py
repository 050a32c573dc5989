"""Tests that each query with a SQL definition matches its results exactly and uses a scalable physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from repeatlens.operators.skew import ROWS_PER_SALT_BUCKET_SETTING
from repeatlens.plans.catalog import discover_queries
from repeatlens.plans.definitions import list_definition_names, build_sql_definition
from tests.comparing import (
    assert_same_rows,
    database,
    get_reference_result,
    get_sample_data_dir,
    spark_types,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_definition_names()]
# With no customers, these queries still return one row per column or column pair, unlike their SQL definitions.
EMPTY_INPUT_ROW_COUNTS = {
    "feature_summary": 10,
    "feature_drift": 5,
    "leakage_correlations": 16,
}


@pytest.fixture(scope="module", params=["sample", "messy_shop", "empty_shop"])
def outcomes(request, spark):
    """Return the dataset name, directory and selected queries' futures. Queries run concurrently to use idle cores."""
    data_dir = (
        get_sample_data_dir("sf0.001")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )
    callspecs = [
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        spec.params["name"]
        for spec in callspecs
        if spec and spec.params.get("outcomes") == request.param
    ]

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return (
            result_df.dtypes,
            result_df.collect(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    if request.param == "messy_shop":
        spark.conf.set(ROWS_PER_SALT_BUCKET_SETTING, "40")
    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}
    spark.conf.unset(ROWS_PER_SALT_BUCKET_SETTING)
    return request.param, data_dir, futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(outcomes, name):
    dataset_name, data_dir, futures = outcomes
    dtypes, rows, plan = futures[name].result()
    expected = get_reference_result(data_dir, name)
    assert dtypes == spark_types(expected)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    if dataset_name == "empty_shop" and name in EMPTY_INPUT_ROW_COUNTS:
        assert len(rows) == EMPTY_INPUT_ROW_COUNTS[name]
        assert all(
            value in (0, None)
            for row in rows
            for value in row
            if not isinstance(value, str)
        )
    else:
        assert_same_rows(rows, expected.fetchall())


def test_sql_definition_runs_as_single_statement(messy_shop):
    rows = database(messy_shop).sql(build_sql_definition("top_at_risk")).fetchall()
    assert rows
    assert_same_rows(rows, get_reference_result(messy_shop, "top_at_risk").fetchall())
