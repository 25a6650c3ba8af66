"""Test that each job matches its SQL definition on sample, edge-case and empty datasets."""

import importlib
import importlib.util
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from stockcast.catalog import discover_jobs
from tests.awkward_books import make_edge_case_tables
from tests.support import assert_same_rows, get_physical_plan, run_sql, write_warehouse

JOBS = discover_jobs()


def get_sql_definition(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def folders(samples, tmp_path_factory):
    return {
        "sample": str(samples / "sf0.01"),
        "small files": str(samples / "sf0.001"),
        "awkward": write_warehouse(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": write_warehouse(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Yield a future per selected test case. Jobs run concurrently, since one small job leaves most cores idle."""

    def run_job(books: str, name: str):
        session = spark.newSession()
        if books == "awkward":
            # Disable automatic broadcast joins to exercise the code path used when both sides are large.
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        if books == "small files":
            session.conf.set("spark.sql.files.maxRecordsPerFile", "25")
        df = JOBS[name](session, folders[books])
        return df, df.toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["books"], case["name"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_sql_definition(name)])
@pytest.mark.parametrize("books", ["sample", "awkward", "empty"])
def test_job_matches_sql_definition(runs, folders, books, name):
    df, result = runs[books, name].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )
    assert_same_rows(result, run_sql(get_sql_definition(name), folders[books]))


@pytest.mark.parametrize(
    "name", [name for name in JOBS if not get_sql_definition(name)]
)
@pytest.mark.parametrize("books", ["awkward", "empty"])
def test_job_without_sql_definition_returns_rows_unless_input_is_empty(
    runs, books, name
):
    _, result = runs[books, name].result()
    assert (result.num_rows == 0) == (books == "empty")
    assert not any(column.null_count for column in result.columns)
