"""Test that every job with a reference SQL query returns the same rows as that query."""

import pytest

from pixverdict.cli import find_jobs
from tests.compare import assert_same_rows, run_sql, read_job_sql

JOBS = {name: job for name, job in find_jobs().items() if read_job_sql(job)}
ORDERED = [
    "build_train_requests",
    "epoch_auc",
    "model_backlog_hourly",
    "status_history",
    "task_progress_at_lookup",
    "task_transitions",
    "task_turnaround",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, any_dir, name):
    assert_same_rows(
        JOBS[name](spark, any_dir), run_sql(read_job_sql(JOBS[name]), any_dir)
    )


@pytest.mark.parametrize("name", ORDERED)
def test_job_matches_reference_sql_with_small_block_size(spark, data_dir, tuned, name):
    tuned({"spark.pixverdict.blockRows": 20})
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(read_job_sql(JOBS[name]), data_dir)
    )
