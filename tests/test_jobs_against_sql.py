"""Test that jobs match their reference SQL, where available, and that all jobs handle empty tables."""

from __future__ import annotations

import pytest

from dutylens.plans import exports, inspections, prices, trials
from tests.support import DataFolder, discover_jobs, assert_same_rows

JOBS = discover_jobs()
JOBS_WITH_SQL = [job for job, sql in JOBS.items() if sql]
JOBS_WITHOUT_SQL = [job for job, sql in JOBS.items() if not sql]

EMPTY_INPUT_ROW_COUNTS = {
    exports.full_run_summary: 1,
    inspections.learned_risk_weights: 4,
    inspections.precision_bootstrap_interval: 1,
    prices.price_model_backtest: 5,
    trials.evaluate_detector: 1,
    trials.injection_setting_sweep: 6,
}


@pytest.fixture
def folder(request: pytest.FixtureRequest) -> DataFolder:
    """Return the requested data folder after starting the jobs that this module's selected tests run on it."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    jobs = [case["job"] for case in cases if case["folder"] == request.param]
    return request.getfixturevalue(request.param).start(jobs)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"], indirect=True)
def test_job_matches_reference_sql(folder, job):
    assert_same_rows(folder.table(job), folder.sql(JOBS[job]))


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("folder", ["empty"], indirect=True)
def test_job_handles_empty_tables(folder, job):
    assert folder.table(job).num_rows == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
