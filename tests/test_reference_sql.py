"""Every report against its reference SQL, on the medium tables and the odd ones.

The odd tables hold nulls, repeated rows and repeated keys; the medium
tables hold the usual mix at a size where skew and repeats show up.
"""

from __future__ import annotations

import pytest

from stride.plans import activities, benefits, changes, commute, engagement, ingest
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (benefits.activity_counts, benefits.ACTIVITY_COUNTS_SQL),
    (benefits.wellness_days, benefits.WELLNESS_DAYS_SQL),
    (benefits.employee_activity_stats, benefits.EMPLOYEE_ACTIVITY_STATS_SQL),
    (benefits.commute_bonus, benefits.COMMUTE_BONUS_SQL),
    (benefits.employer_cost, benefits.EMPLOYER_COST_SQL),
    (benefits.benefits_report, benefits.BENEFITS_REPORT_SQL),
    (benefits.yearly_wellness_days, benefits.YEARLY_WELLNESS_DAYS_SQL),
    (benefits.audited_benefits_report, benefits.AUDITED_BENEFITS_REPORT_SQL),
    (benefits.benefits_by_business_unit, benefits.BENEFITS_BY_BUSINESS_UNIT_SQL),
    (benefits.benefits_by_commute_mode, benefits.BENEFITS_BY_COMMUTE_MODE_SQL),
    (benefits.wellness_progress, benefits.WELLNESS_PROGRESS_SQL),
    (commute.active_commuters, commute.ACTIVE_COMMUTERS_SQL),
    (commute.route_distances, commute.ROUTE_DISTANCES_SQL),
    (commute.commuter_routes, commute.COMMUTER_ROUTES_SQL),
    (commute.commute_anomalies, commute.COMMUTE_ANOMALIES_SQL),
    (commute.commute_audit, commute.COMMUTE_AUDIT_SQL),
    (commute.unresolved_commutes, commute.UNRESOLVED_COMMUTES_SQL),
    (commute.audit_summary, commute.AUDIT_SUMMARY_SQL),
    (commute.missing_route_lookups, commute.MISSING_ROUTE_LOOKUPS_SQL),
    (commute.commute_audit_by_business_unit, commute.COMMUTE_AUDIT_BY_BUSINESS_UNIT_SQL),
    (commute.commute_label_mismatches, commute.COMMUTE_LABEL_MISMATCHES_SQL),
    (activities.monthly_activity_counts, activities.MONTHLY_ACTIVITY_COUNTS_SQL),
    (activities.weekly_active_employees, activities.WEEKLY_ACTIVE_EMPLOYEES_SQL),
    (activities.sport_mix_by_business_unit, activities.SPORT_MIX_BY_BUSINESS_UNIT_SQL),
    (activities.activity_end_times, activities.ACTIVITY_END_TIMES_SQL),
    (activities.activity_display_metrics, activities.ACTIVITY_DISPLAY_METRICS_SQL),
    (activities.orphan_activities, activities.ORPHAN_ACTIVITIES_SQL),
    (activities.overlapping_activities, activities.OVERLAPPING_ACTIVITIES_SQL),
    (engagement.active_week_streaks, engagement.ACTIVE_WEEK_STREAKS_SQL),
    (engagement.activity_outings, engagement.ACTIVITY_OUTINGS_SQL),
    (activities.inactive_employees, activities.INACTIVE_EMPLOYEES_SQL),
    (activities.declared_athletes, activities.DECLARED_ATHLETES_SQL),
    (activities.athletes_without_activities, activities.ATHLETES_WITHOUT_ACTIVITIES_SQL),
    (activities.repeated_activity_rows, activities.REPEATED_ACTIVITY_ROWS_SQL),
    (activities.deduplicated_activity_counts, activities.DEDUPLICATED_ACTIVITY_COUNTS_SQL),
    (activities.duplicate_hr_ids, activities.DUPLICATE_HR_IDS_SQL),
    (activities.hr_dates_as_text, activities.HR_DATES_AS_TEXT_SQL),
    (activities.activities_monthly_layout, activities.ACTIVITIES_MONTHLY_LAYOUT_SQL),
    (changes.decoded_change_events, changes.DECODED_CHANGE_EVENTS_SQL),
    (changes.created_activity_events, changes.CREATED_ACTIVITY_EVENTS_SQL),
    (changes.change_dead_letters, changes.CHANGE_DEAD_LETTERS_SQL),
    (changes.change_event_status_counts, changes.CHANGE_EVENT_STATUS_COUNTS_SQL),
    (changes.named_change_events, changes.NAMED_CHANGE_EVENTS_SQL),
    (changes.late_change_events, changes.LATE_CHANGE_EVENTS_SQL),
    (changes.deduplicated_change_events, changes.DEDUPLICATED_CHANGE_EVENTS_SQL),
    (changes.activity_table_reconciliation, changes.ACTIVITY_TABLE_RECONCILIATION_SQL),
    (changes.employee_directory, changes.EMPLOYEE_DIRECTORY_SQL),
    (changes.activity_notification_texts, changes.ACTIVITY_NOTIFICATION_TEXTS_SQL),
    (changes.pending_deliveries, changes.PENDING_DELIVERIES_SQL),
    (changes.delivery_outcome_summary, changes.DELIVERY_OUTCOME_SUMMARY_SQL),
    (ingest.activity_contract_violations, ingest.ACTIVITY_CONTRACT_VIOLATIONS_SQL),
    (ingest.activity_contract_summary, ingest.ACTIVITY_CONTRACT_SUMMARY_SQL),
    (ingest.assign_activity_ids, ingest.ASSIGN_ACTIVITY_IDS_SQL),
    (ingest.incremental_activity_counts, ingest.INCREMENTAL_ACTIVITY_COUNTS_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    path = str(data_dir() / folder)
    assert_same_rows(job(spark, path), duck(path), sql)
