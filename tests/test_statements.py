"""Tests that jobs with an equivalent SQL statement match its result and that the other jobs accept empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from readingpacks.cli import discover_jobs
from readingpacks.statements import has_statement, load_statement
from tests.support import assert_same_table, lowered_thresholds, run_sql

FILE_BASED_JOBS = (
    "import_deliveries",
    "load_large_export",
    "load_large_annotations",
    "salvage_export",
)
JOBS = {
    name: job for name, job in discover_jobs().items() if name not in FILE_BASED_JOBS
}
EMPTY_INPUT_ROW_COUNTS = {
    "prepare_database": 10,
    "area_packs": 99,
    "packs_from_raw_sources": 99,
    "top_up_ledger": 99 * 100,
}


@pytest.fixture(scope="class")
def folder(request):
    """Yield the dataset directory, treating the `awkward` tables as too large to broadcast."""
    with (
        lowered_thresholds(request.getfixturevalue("spark"))
        if request.param == "awkward"
        else nullcontext()
    ):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="class")
def results(request, spark, folder):
    """Yield a future for each selected job. Jobs run concurrently because one small job cannot saturate the cores."""
    job_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    )
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(lambda job=JOBS[name]: job(spark, folder).toArrow())
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"], indirect=True)
class TestStatedJobs:
    @pytest.mark.parametrize("name", [name for name in JOBS if has_statement(name)])
    def test_result_matches_sql_statement(self, folder, results, name):
        assert_same_table(results[name].result(), run_sql(folder, load_statement(name)))


@pytest.mark.parametrize("folder", ["empty"], indirect=True)
class TestOtherJobs:
    @pytest.mark.parametrize("name", [name for name in JOBS if not has_statement(name)])
    def test_accepts_empty_tables(self, results, name):
        assert len(results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
