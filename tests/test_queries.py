"""Validate every built-in query against its reference SQL or a brute-force check.

The sample data runs with broadcast joins. The edge-case ("odd") tables run without them, so every
operator takes its large-data code path. The empty tables contain only job arguments.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.open_results import CHECKS, GroundTruth
from trisketch.queries.catalog import all_queries, get_reference_sql

QUERIES = all_queries()


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    write_empty_tables(empty_dir)
    return {"sample": sample_dir, "odd": str(edge_case_dir), "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def results(request, spark, shuffling, folders):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(name, dataset):
        return QUERIES[name](
            shuffling if dataset == "odd" else spark, folders[dataset]
        ).toArrow()

    selected = [
        item for item in request.session.items if item.originalname == "test_result"
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_result(results, folders, name, data):
    result = results[name, data].result()
    if reference_sql := get_reference_sql(QUERIES[name]):
        assert_matches_sql(result, reference_sql, folders[data])
    else:
        CHECKS[name](result, GroundTruth(folders[data]))


def test_every_query_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
