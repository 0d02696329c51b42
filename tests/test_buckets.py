"""Tables stored in buckets by customer are read without a shuffle."""

from __future__ import annotations

from shoplens.plans import inputs, jobs


def test_profile_of_bucketed_tables_needs_no_shuffle(spark, sf001):
    profile = jobs.bucketed_profile(spark, sf001, buckets=4)
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Bucketed: true" in plan
    assert sorted(map(str, profile.collect())) == sorted(map(str, inputs.profile(spark, sf001).collect()))
