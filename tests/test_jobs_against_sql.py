"""Every job with a SQL statement of its result must match DuckDB on the test tables."""

from __future__ import annotations

import pytest

from shoplens.plans import jobs, sql
from tests.compare import assert_same

# (job, statement, rows must come back in the statement's order)
CASES = {
    "load_customers": (jobs.load_customers, sql.LOAD_CUSTOMERS_SQL, False),
    "customer_quarantine": (jobs.customer_quarantine, sql.CUSTOMER_QUARANTINE_SQL, False),
    "load_purchases": (jobs.load_purchases, sql.LOAD_PURCHASES_SQL, False),
    "purchase_quarantine": (jobs.purchase_quarantine, sql.PURCHASE_QUARANTINE_SQL, False),
    "table_counts": (jobs.table_counts, sql.TABLE_COUNTS_SQL, False),
    "customer_metrics": (jobs.customer_metrics, sql.CUSTOMER_METRICS_SQL, False),
    "customer_profile_build": (jobs.customer_profile_build, sql.CUSTOMER_PROFILE_BUILD_SQL, False),
    "rfm_segments": (jobs.rfm_segments, sql.RFM_SEGMENTS_SQL, False),
    "calendar_features": (jobs.calendar_features, sql.CALENDAR_FEATURES_SQL, False),
    "amount_stats": (jobs.amount_stats, sql.AMOUNT_STATS_SQL, False),
    "weekday_patterns": (jobs.weekday_patterns, sql.WEEKDAY_PATTERNS_SQL, True),
    "category_revenue": (jobs.category_revenue, sql.CATEGORY_REVENUE_SQL, True),
    "payment_mix": (jobs.payment_mix, sql.PAYMENT_MIX_SQL, True),
    "hourly_patterns": (jobs.hourly_patterns, sql.HOURLY_PATTERNS_SQL, True),
    "weekend_vs_weekday": (jobs.weekend_vs_weekday, sql.WEEKEND_VS_WEEKDAY_SQL, False),
    "monthly_revenue": (jobs.monthly_revenue, sql.MONTHLY_REVENUE_SQL, True),
    "holiday_season_uplift": (jobs.holiday_season_uplift, sql.HOLIDAY_SEASON_UPLIFT_SQL, False),
    "segment_distribution": (jobs.segment_distribution, sql.SEGMENT_DISTRIBUTION_SQL, True),
    "churn_distribution": (jobs.churn_distribution, sql.CHURN_DISTRIBUTION_SQL, False),
    "high_value_at_risk": (jobs.high_value_at_risk, sql.HIGH_VALUE_AT_RISK_SQL, False),
    "high_value_at_risk_count": (jobs.high_value_at_risk_count, sql.HIGH_VALUE_AT_RISK_COUNT_SQL, False),
    "executive_summary": (jobs.executive_summary, sql.EXECUTIVE_SUMMARY_SQL, False),
    "rfm_code_distribution": (jobs.rfm_code_distribution, sql.RFM_CODE_DISTRIBUTION_SQL, True),
    "segment_churn_matrix": (jobs.segment_churn_matrix, sql.SEGMENT_CHURN_MATRIX_SQL, False),
    "membership_value": (jobs.membership_value, sql.MEMBERSHIP_VALUE_SQL, False),
    "location_segment_mix": (jobs.location_segment_mix, sql.LOCATION_SEGMENT_MIX_SQL, False),
    "top_customers": (jobs.top_customers, sql.TOP_CUSTOMERS_SQL, True),
    "segment_category_revenue": (jobs.segment_category_revenue, sql.SEGMENT_CATEGORY_REVENUE_SQL, False),
    "payment_mix_by_segment": (jobs.payment_mix_by_segment, sql.PAYMENT_MIX_BY_SEGMENT_SQL, False),
    "category_revenue_by_location": (jobs.category_revenue_by_location, sql.CATEGORY_REVENUE_BY_LOCATION_SQL, False),
    "top_categories_per_location": (jobs.top_categories_per_location, sql.TOP_CATEGORIES_PER_LOCATION_SQL, False),
    "cohort_metrics": (jobs.cohort_metrics, sql.COHORT_METRICS_SQL, True),
    "earliest_cohorts": (jobs.earliest_cohorts, sql.EARLIEST_COHORTS_SQL, True),
    "cohort_retention_matrix": (jobs.cohort_retention_matrix, sql.COHORT_RETENTION_MATRIX_SQL, False),
    "registration_cohorts": (jobs.registration_cohorts, sql.REGISTRATION_COHORTS_SQL, False),
    "first_purchase_lag": (jobs.first_purchase_lag, sql.FIRST_PURCHASE_LAG_SQL, False),
    "favorite_category": (jobs.favorite_category, sql.FAVORITE_CATEGORY_SQL, False),
    "purchase_gaps": (jobs.purchase_gaps, sql.PURCHASE_GAPS_SQL, False),
    "repeat_purchase_rate": (jobs.repeat_purchase_rate, sql.REPEAT_PURCHASE_RATE_SQL, True),
    "category_cross_purchase": (jobs.category_cross_purchase, sql.CATEGORY_CROSS_PURCHASE_SQL, False),
    "reactivation_events": (jobs.reactivation_events, sql.REACTIVATION_EVENTS_SQL, False),
    "orphan_purchases": (jobs.orphan_purchases, sql.ORPHAN_PURCHASES_SQL, False),
    "purchases_before_registration": (jobs.purchases_before_registration, sql.PURCHASES_BEFORE_REGISTRATION_SQL, False),
    "ingest_quality_report": (jobs.ingest_quality_report, sql.INGEST_QUALITY_REPORT_SQL, False),
    "batch_quality_metrics": (jobs.batch_quality_metrics, sql.BATCH_QUALITY_METRICS_SQL, False),
    "merge_customer_updates": (jobs.merge_customer_updates, sql.MERGE_CUSTOMER_UPDATES_SQL, False),
    "customer_history": (jobs.customer_history, sql.CUSTOMER_HISTORY_SQL, False),
    "membership_changes": (jobs.membership_changes, sql.MEMBERSHIP_CHANGES_SQL, False),
    "revenue_by_membership_at_purchase": (jobs.revenue_by_membership_at_purchase, sql.REVENUE_BY_MEMBERSHIP_AT_PURCHASE_SQL, False),
    "segment_trend": (jobs.segment_trend, sql.SEGMENT_TREND_SQL, False),
    "segment_transitions": (jobs.segment_transitions, sql.SEGMENT_TRANSITIONS_SQL, False),
    "revenue_concentration": (jobs.revenue_concentration, sql.REVENUE_CONCENTRATION_SQL, False),
    "customer_value_trend": (jobs.customer_value_trend, sql.CUSTOMER_VALUE_TREND_SQL, False),
    "repurchase_survival": (jobs.repurchase_survival, sql.REPURCHASE_SURVIVAL_SQL, False),
    "category_affinity_lift": (jobs.category_affinity_lift, sql.CATEGORY_AFFINITY_LIFT_SQL, False),
    "suspect_amounts": (jobs.suspect_amounts, sql.SUSPECT_AMOUNTS_SQL, False),
    "revenue_restatement": (jobs.revenue_restatement, sql.REVENUE_RESTATEMENT_SQL, False),
    "quarantine_replay": (jobs.quarantine_replay, sql.QUARANTINE_REPLAY_SQL, False),
    "erase_deleted_customers": (jobs.erase_deleted_customers, sql.ERASE_DELETED_CUSTOMERS_SQL, False),
    "customer_feature_vectors": (jobs.customer_feature_vectors, sql.CUSTOMER_FEATURE_VECTORS_SQL, False),
    "assign_clusters": (jobs.assign_clusters, sql.ASSIGN_CLUSTERS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf01, name):
    job, statement, ordered = CASES[name]
    assert_same(job(spark, sf01), sf01, statement, ordered=ordered)
