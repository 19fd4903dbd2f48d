"""Plan shapes: filters reach the scan, no Python UDF runs, and no window over
the click log is partitioned by the user key alone (a hot user would land in
one task)."""

from __future__ import annotations

import re

import pytest

from clickrank.plans import encoding, profiles

EVENT_JOBS = [
    profiles.user_activity_overview,
    profiles.session_profile_p,
    profiles.session_profile_r,
    profiles.clean_sessions_p,
    profiles.event_gaps,
    profiles.action_documents,
    profiles.first_last_action,
    profiles.recency_gap,
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", EVENT_JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_and_no_user_only_window(spark, sf_dir, job):
    plan = physical(job(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for spec, order in re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan):
        keys = [k.strip() for k in spec.split(",") if k.strip()]
        # a window over the per-(user, hour) summary holds one row per active
        # hour of a user, never the user's events, so it may key on the user
        over_chunks = "_chunk" in order
        assert over_chunks or not (len(keys) == 1 and keys[0].startswith("user_id")), spec


def test_flagship_pushes_filter_into_scan(spark, sf_dir):
    text = profiles.user_activity_overview(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id)]" in text


def test_split_ranks_per_class_and_bucket(spark, sf_dir):
    plan = physical(encoding.stratified_holdout_split(spark, sf_dir))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert any("_b" in w for w in windows)
