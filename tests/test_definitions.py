"""Check query plans and compare results with SQL definitions on sample, messy and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyvane.registry import get_all_queries, sql_files
from tests.compare import assert_tables_equal, run_sql_definition, get_physical_plan
from tests.tables import write_dataset

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_files()]
SLOW_PLAN_NODE_PATTERN = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")
EMPTY_INPUT_ROW_COUNTS = {"roic_fixed_effects": 1, "column_profile": 52}
EMPTY_INPUT_ERRORS = {
    "catalog_load": "no download",
    "sample_missing_tickers": "cannot draw",
    "statement_backfill_round": "cannot draw",
}


@pytest.fixture(scope="module")
def folders(samples, messy, tmp_path_factory):
    empty_dir = write_dataset(tmp_path_factory.mktemp("empty"))
    return {"sample": str(samples / "sf0.001"), "messy": messy, "empty": empty_dir}


@pytest.fixture(scope="module")
def outcome(spark, folders, plan_log, request):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(dataset, name):
        result_df = QUERIES[name](spark, folders[dataset])
        return get_physical_plan(result_df), result_df.toArrow()

    cases = dict.fromkeys(
        (test.callspec.params["dataset"], test.callspec.params["name"])
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    )
    with ThreadPoolExecutor(6) as pool:
        futures = {case: pool.submit(run_query, *case) for case in cases}
        yield lambda dataset, name: futures[dataset, name].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("dataset", ["sample", "messy"])
def test_query_matches_sql_definition(outcome, folders, dataset, name):
    _, result = outcome(dataset, name)
    assert_tables_equal(result, run_sql_definition(name, folders[dataset]))
    assert result.num_rows > 0 or dataset == "sample"


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["sample"])
def test_plan_has_no_cross_join_or_row_wise_python_udf(outcome, dataset, name):
    plan, _ = outcome(dataset, name)
    assert not SLOW_PLAN_NODE_PATTERN.search(plan)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["empty"])
def test_query_handles_empty_tables(outcome, folders, dataset, name):
    if name in EMPTY_INPUT_ERRORS:
        with pytest.raises((ValueError, RuntimeError), match=EMPTY_INPUT_ERRORS[name]):
            outcome(dataset, name)
    elif name in QUERIES_WITH_SQL:
        assert_tables_equal(
            outcome(dataset, name)[1], run_sql_definition(name, folders[dataset])
        )
    else:
        assert outcome(dataset, name)[1].num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_intermediate_write_plans_have_no_slow_nodes(spark, messy, outcome, plan_log):
    QUERIES["stream_price_load"](spark, messy)
    assert any("from_json" in plan for plan in plan_log)
    assert not list(filter(SLOW_PLAN_NODE_PATTERN.search, plan_log))
