"""Run every job on three datasets and compare the result with its SQL definition, if it has one."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.catalog import discover_jobs
from footfall.definitions import definition_files, load_sql_definition
from tests.comparing import assert_same_rows, rows, run_sql
from tests.made_up import generate_edge_case_tables, write_tables

JOBS = discover_jobs()
JOBS_WITH_DEFINITION = [name for name in JOBS if name in definition_files()]
JOBS_WITHOUT_DEFINITION = [name for name in JOBS if name not in JOBS_WITH_DEFINITION]


@pytest.fixture(scope="module")
def data_dirs(sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir("sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield futures of each selected job's dtypes and rows. Jobs mostly wait on small inputs, so run concurrently."""

    def run_job(name, tables):
        df = JOBS[name](spark, data_dirs[tables])
        return df.dtypes, rows(df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_DEFINITION)
def test_job_matches_sql_definition(results, data_dirs, name, tables):
    expected_columns, expected_rows = run_sql(
        data_dirs[tables], load_sql_definition(name)
    )
    actual_columns, actual_rows = results[name, tables].result()
    assert actual_columns == expected_columns
    assert_same_rows(actual_rows, expected_rows)
    assert actual_rows or tables == "empty"


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_DEFINITION)
def test_job_without_definition_returns_rows_iff_input_is_nonempty(
    results, name, tables
):
    _, actual_rows = results[name, tables].result()
    assert bool(actual_rows) == (tables != "empty")
