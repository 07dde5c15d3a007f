"""Test catalog queries against their reference SQL on sample, edge-case and empty tables."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.comparing import assert_same_rows, run_sql
from tollflow.queries import estimates
from tollflow.queries.catalog import QUERIES

QUERIES_WITHOUT_SQL = {
    name for name, query in QUERIES.items() if query.__module__ == estimates.__name__
}
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


def get_reference_sql(name: str) -> str:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    write_empty_tables(empty_dir)
    return {
        "sample": data_root / "sf0.01",
        "awkward": edge_case_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected cases concurrently, since query planning dominates at this data size."""

    def run_query(name, tables):
        result_df = QUERIES[name](spark, str(folders[tables]))
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(runs, folders, name, tables):
    result, plan = runs.pop((name, tables)).result()
    assert (result.num_rows == 0) == (tables == "empty")
    assert not UNSCALABLE_PLAN_PATTERN.search(plan)
    if name not in QUERIES_WITHOUT_SQL:
        assert_same_rows(result, run_sql(get_reference_sql(name), folders[tables]))
