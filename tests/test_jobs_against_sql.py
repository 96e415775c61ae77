"""Compare each job that has reference SQL against DuckDB on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starwright.crosscheck import get_job_sql
from tests.support import assert_matches_sql, data_folder, discover_jobs

JOBS = [job for job in discover_jobs() if get_job_sql(job)]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward, empty):
    """Run the selected comparisons concurrently, since running small jobs serially leaves most cores idle."""
    data_dirs = {"sample": data_folder("sf0.001"), "awkward": awkward, "empty": empty}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    # The first foreachBatch call in a process initializes its callbacks, which is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(
                assert_matches_sql, spark, case["job"], data_dirs[case["tables"]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
