"""The jobs on the small tables with nulls, repeated rows and repeated keys match their SQL."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_root
from tests.test_jobs_against_sql import CASES


@pytest.fixture(scope="module")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.exists(os.path.join(path, "purchases.parquet")):
        pytest.skip("no odd tables")
    return path


ODD_CASES = [
    "load_customers", "customer_quarantine", "load_purchases", "purchase_quarantine",
    "customer_profile_build", "customer_metrics", "executive_summary", "cohort_metrics",
    "registration_cohorts", "ingest_quality_report", "batch_quality_metrics", "customer_history",
    "merge_customer_updates", "revenue_by_membership_at_purchase", "category_cross_purchase",
    "purchase_gaps", "segment_trend", "revenue_concentration", "orphan_purchases",
    "location_segment_mix", "membership_value", "favorite_category",
    "category_affinity_lift", "customer_value_trend", "erase_deleted_customers", "quarantine_replay",
    "repurchase_survival", "revenue_restatement", "suspect_amounts",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_odd_tables(spark, odd, name):
    job, statement, ordered = CASES[name]
    assert_same(job(spark, odd), odd, statement, ordered=ordered)
