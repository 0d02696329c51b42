"""Incremental profile refresh ends equal to the full profile build."""

from __future__ import annotations

import pytest

from shoplens.plans import incremental, inputs, jobs


def _same(a, b):
    assert sorted(a.columns) == sorted(b.columns)
    b = b.select(*a.columns)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_runs_in_steps_equal_full_build(spark, sf001):
    got = jobs.incremental_profile_refresh(spark, sf001, runs=4)
    _same(got, inputs.profile(spark, sf001))


def test_profile_without_purchases_has_every_customer(spark, sf001, tmp_path):
    customers = inputs.clean_customers(spark, sf001)
    nothing = inputs.raw_purchases(spark, sf001).limit(0)
    incremental.refresh_profile(spark, customers, nothing, str(tmp_path))
    assert incremental.read_profile(spark, str(tmp_path)).count() == customers.count()
