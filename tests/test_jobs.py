"""Check every job against its SQL or brute-force reference on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import brute_force
from tests.made_up import EdgeCaseTracker, write_tracker
from threadmill.catalog import all_jobs
from threadmill.definitions import has_sql

# The take_over migration jobs read different input layouts and are tested separately.
JOBS = {
    name: job for name, job in all_jobs().items() if not name.startswith("take_over")
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, spark, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    rows_by_table = (
        EdgeCaseTracker(seed=1).tables() if request.param == "awkward" else {}
    )
    return write_tracker(tmp_path_factory.mktemp(request.param), **rows_by_table)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    selected_jobs = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    )

    def run_job(name):
        return JOBS[name](spark, tables).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ["predict_issue_area", "predict_quick_close"])
def test_models_meet_higher_score_threshold_with_more_training_data(
    spark, large_data_dir, name
):
    rows = JOBS[name](spark, large_data_dir).toArrow().to_pylist()
    getattr(brute_force, name)(rows, large_data_dir)
