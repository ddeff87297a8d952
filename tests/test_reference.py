"""Every query with reference SQL returns the same rows as the SQL in DuckDB."""

import pytest

from opsmetrics.plans import kpi_history, marketplace, parcels, retention, roster, scan_quality, shops, workforce
from opsmetrics.plans.sql import REFERENCE_SQL
from tests.compare import assert_same

JOBS = {
    "driver_attribute_change_audit": roster.driver_attribute_change_audit,
    "drivers_ever_changed_agency": roster.drivers_ever_changed_agency,
    "driver_change_counts": roster.driver_change_counts,
    "agency_transfer_history_from_days": roster.agency_transfer_history_from_days,
    "driver_day_duplicate_flags": roster.driver_day_duplicate_flags,
    "driver_day_duplicate_groups": roster.driver_day_duplicate_groups,
    "user_snapshot_for_day": marketplace.user_snapshot_for_day,
    "eligible_users": marketplace.eligible_users,
    "first_order_times": marketplace.first_order_times,
    "unified_sales_facts": marketplace.unified_sales_facts,
    "daily_active_users": marketplace.daily_active_users,
    "daily_new_users": marketplace.daily_new_users,
    "daily_buyers_sellers": marketplace.daily_buyers_sellers,
    "daily_marketplace_kpis": marketplace.daily_marketplace_kpis,
    "eligibility_changes": marketplace.eligibility_changes,
    "kpi_restatement_diff": marketplace.kpi_restatement_diff,
    "quarantine_bad_scans": scan_quality.quarantine_bad_scans,
    "repeated_scan_counts": scan_quality.repeated_scan_counts,
    "agency_transfer_anomalies": scan_quality.agency_transfer_anomalies,
    "scan_arrival_lag": scan_quality.scan_arrival_lag,
    "driver_identity_clusters": roster.driver_identity_clusters,
    "driver_day_duplicate_flags_by_batch": roster.driver_day_duplicate_flags_by_batch,
    "driver_roster_history": roster.driver_roster_history,
    "parcel_custody_history": parcels.parcel_custody_history,
    "first_attempt_delivery_rates": parcels.first_attempt_delivery_rates,
    "rolling_active_users": retention.rolling_active_users,
    "buyer_cohort_retention": retention.buyer_cohort_retention,
    "daily_kpi_history_by_run": kpi_history.daily_kpi_history_by_run,
    "station_backlog_by_day": parcels.station_backlog_by_day,
    "delivery_lead_times": parcels.delivery_lead_times,
    "driver_work_shifts": workforce.driver_work_shifts,
    "agency_transfer_effect": workforce.agency_transfer_effect,
    "new_user_conversion": retention.new_user_conversion,
    "similar_shops": shops.similar_shops,
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), REFERENCE_SQL[name], sf001)


@pytest.mark.parametrize("name", [
    "driver_attribute_change_audit", "daily_marketplace_kpis", "first_order_times", "driver_day_duplicate_flags_by_batch", "driver_roster_history",
    "parcel_custody_history", "first_attempt_delivery_rates", "rolling_active_users", "buyer_cohort_retention", "daily_kpi_history_by_run",
    "station_backlog_by_day", "delivery_lead_times", "driver_work_shifts", "agency_transfer_effect", "new_user_conversion", "similar_shops",
])
def test_matches_reference_sql_on_odd_rows(spark, name):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(JOBS[name](spark, odd), REFERENCE_SQL[name], odd)
