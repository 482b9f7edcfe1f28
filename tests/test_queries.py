"""Test every named query against its SQL or brute-force reference on sample, edge-case and empty datasets."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from bellsift.plans.catalog import get_named_queries
from tests.support.brute_force import PAGE_QUERIES
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    create_sql_connection,
    fetch_sql_rows,
)

QUERIES = get_named_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
# These queries have no exact expected result; test_sketches and test_models check their guarantees.
APPROXIMATE_QUERIES = [
    "approx_lot_quantiles",
    "approx_buying_breadth",
    "approx_heavy_symbols",
    "approx_ratio_percentile",
    "next_day_rise_model",
    "flow_profile_clusters",
    "unusual_activity_score",
]
EXACT_QUERIES = [name for name in QUERIES if name not in APPROXIMATE_QUERIES]
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def datasets(spark, cluster_spark, sample_dir, odd_dir, empty_dir):
    return {
        "sample": (spark, sample_dir),
        "odd": (cluster_spark, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, datasets):
    """Run the selected queries concurrently, since a single query on such small tables leaves most cores idle."""

    def run_query(name, dataset):
        result_df = QUERIES[name](*datasets[dataset])
        return (
            collect_rows(result_df),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["name"], case["dataset"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


def expected_rows(name, data_dir):
    if name in SQL_STATEMENTS:
        return fetch_sql_rows(create_sql_connection(data_dir), SQL_STATEMENTS[name])
    return PAGE_QUERIES[name](data_dir)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
def test_exact_query_matches_reference(results, datasets, name, dataset):
    _, data_dir = datasets[dataset]
    expected = expected_rows(name, data_dir)
    rows, plan = results[name, dataset].result()
    assert expected or dataset == "empty", "the tables give this query nothing to do"
    assert_same_rows(rows, expected)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
@pytest.mark.parametrize("dataset", ["empty"])
def test_approximate_query_returns_no_rows_for_empty_input(results, name, dataset):
    rows, _ = results[name, dataset].result()
    assert rows == []
