"""Split, ranking and evaluation jobs against their SQL statements."""

from __future__ import annotations

import pytest

from encore.plans import evaluation as P
from tests.conftest import duck_for

JOBS = [
    "split_plays",
    "split_sizes",
    "split_preview",
    "user_histories",
    "split_cold_start",
    "unseen_candidates",
    "candidate_counts",
    "score_pairs",
    "top_x_per_user",
    "user_overlap",
    "evaluate_factors",
    "evaluate_factors_cold_zero",
    "popularity_baseline",
    "evaluation_by_activity_band",
    "recommend_top_n",
    "recommend_new_artists",
    "attach_artist_names",
    "recommendation_report",
]


@pytest.fixture(scope="session")
def con(any_dir):
    return duck_for(any_dir)


def test_both_splits_read_one_ranking(spark, any_dir):
    plan = P.evaluate_factors(spark, any_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "CoGroups" not in plan  # ranked once, before the splits are scored
