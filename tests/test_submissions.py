"""Submission-log jobs and streams against their SQL statements."""

from __future__ import annotations

import pytest
from encore.plans import submissions as P
from encore.plans.oracles import sql_text
from tests.conftest import assert_same_rows, duck_for

BATCH = ["dedupe_submissions", "late_submissions", "refresh_counts_from_submissions"]
STREAMS = ["user_stats_stream", "submission_play_counts_stream", "artist_daily_plays_stream"]


@pytest.fixture(scope="session")
def con(any_dir):
    return duck_for(any_dir)


@pytest.mark.parametrize("job", BATCH)
def test_batch_job_matches_sql(spark, any_dir, con, job):
    assert_same_rows(getattr(P, job)(spark, any_dir), con, sql_text(job))
