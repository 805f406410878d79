"""Check every job that has an exact expected result against its cross-check SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.crosscheck import crosscheck_sql
from skyledger.jobs import all_jobs
from tests.comparison import assert_matches_crosscheck

JOBS_WITH_CROSSCHECK_SQL = [
    pytest.param(job, id=name)
    for name, job in all_jobs().items()
    if crosscheck_sql(job)
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a single job on such small data leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["archive"]): pool.submit(
            assert_matches_crosscheck,
            spark,
            case["job"],
            request.getfixturevalue(case["archive"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ["awkward_dir", "recorded_dir"])
@pytest.mark.parametrize("job", JOBS_WITH_CROSSCHECK_SQL)
def test_job_matches_crosscheck_sql(comparisons, job, archive):
    assert comparisons[job, archive].result() > 0
