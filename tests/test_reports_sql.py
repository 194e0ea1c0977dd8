"""Audits, quality profiles, lab-side, person-level, breakdown and version queries match their reference SQL."""

import pytest

from caseflow.plans import queries as Q
from caseflow.plans import query_sql as S
from tests.conftest import assert_same_rows

CASES = [
    ("vendor_staging", S.VENDOR_STAGING_SQL),
    ("stage_vendor_round_trip", S.STAGE_VENDOR_ROUND_TRIP_SQL),
    ("export_vendor_csv", S.EXPORT_VENDOR_CSV_SQL),
    ("daily_case_report", S.DAILY_CASE_REPORT_SQL),
    ("publish_reports", S.PUBLISH_REPORTS_SQL),
    ("daily_report_restart", S.DAILY_REPORT_RESTART_SQL),
    ("lab_volume_by_test_type", S.LAB_VOLUME_BY_TEST_TYPE_SQL),
    ("persons_by_city", S.PERSONS_BY_CITY_SQL),
    ("audit_domains", S.AUDIT_DOMAINS_SQL),
    ("audit_duplicates", S.AUDIT_DUPLICATES_SQL),
    ("audit_lab_recode", S.AUDIT_LAB_RECODE_SQL),
    ("audit_missing_dates", S.AUDIT_MISSING_DATES_SQL),
    ("audit_people_by_status", S.AUDIT_PEOPLE_BY_STATUS_SQL),
    ("audit_status_funnel", S.AUDIT_STATUS_FUNNEL_SQL),
    ("audit_status_rules", S.AUDIT_STATUS_RULES_SQL),
    ("cases_by_age_band", S.CASES_BY_AGE_BAND_SQL),
    ("cases_by_date_by_jurisdiction", S.CASES_BY_DATE_BY_JURISDICTION_SQL),
    ("cases_by_date_by_source", S.CASES_BY_DATE_BY_SOURCE_SQL),
    ("cases_by_demographics", S.CASES_BY_DEMOGRAPHICS_SQL),
    ("cases_by_zip", S.CASES_BY_ZIP_SQL),
    ("column_completeness", S.COLUMN_COMPLETENESS_SQL),
    ("daily_counts_dense", S.DAILY_COUNTS_DENSE_SQL),
    ("date_parse_failures", S.DATE_PARSE_FAILURES_SQL),
    ("duplicate_incidents", S.DUPLICATE_INCIDENTS_SQL),
    ("exact_duplicate_rows", S.EXACT_DUPLICATE_ROWS_SQL),
    ("facility_daily_volume", S.FACILITY_DAILY_VOLUME_SQL),
    ("incidents_without_labs", S.INCIDENTS_WITHOUT_LABS_SQL),
    ("labs_per_incident", S.LABS_PER_INCIDENT_SQL),
    ("late_lab_reports", S.LATE_LAB_REPORTS_SQL),
    ("negative_turnaround_records", S.NEGATIVE_TURNAROUND_RECORDS_SQL),
    ("normalize_result_text", S.NORMALIZE_RESULT_TEXT_SQL),
    ("orphan_lab_reports", S.ORPHAN_LAB_REPORTS_SQL),
    ("parse_lab_dates", S.PARSE_LAB_DATES_SQL),
    ("parse_registry_dates", S.PARSE_REGISTRY_DATES_SQL),
    ("parse_vendor_times", S.PARSE_VENDOR_TIMES_SQL),
    ("person_timeline", S.PERSON_TIMELINE_SQL),
    ("persons_multiple_incidents", S.PERSONS_MULTIPLE_INCIDENTS_SQL),
    ("quarantine_bad_rows", S.QUARANTINE_BAD_ROWS_SQL),
    ("registry_as_of", S.REGISTRY_AS_OF_SQL),
    ("registry_change_summary", S.REGISTRY_CHANGE_SUMMARY_SQL),
    ("registry_upsert", S.REGISTRY_UPSERT_SQL),
    ("repeat_vendor_testers", S.REPEAT_VENDOR_TESTERS_SQL),
    ("reporting_delay_triangle", S.REPORTING_DELAY_TRIANGLE_SQL),
    ("rolling_7day_positivity", S.ROLLING_7DAY_POSITIVITY_SQL),
    ("serology_summary", S.SEROLOGY_SUMMARY_SQL),
    ("status_change_history", S.STATUS_CHANGE_HISTORY_SQL),
    ("status_conversions", S.STATUS_CONVERSIONS_SQL),
    ("turnaround_by_performing_lab", S.TURNAROUND_BY_PERFORMING_LAB_SQL),
    ("turnaround_by_week", S.TURNAROUND_BY_WEEK_SQL),
    ("unclassified_result_texts", S.UNCLASSIFIED_RESULT_TEXTS_SQL),
    ("vendor_registry_overlap", S.VENDOR_REGISTRY_OVERLAP_SQL),
    ("weekly_case_counts", S.WEEKLY_CASE_COUNTS_SQL),
    ("report_vintages", S.REPORT_VINTAGES_SQL),
    ("report_revisions", S.REPORT_REVISIONS_SQL),
    ("record_disposition", S.RECORD_DISPOSITION_SQL),
    ("infection_episodes", S.INFECTION_EPISODES_SQL),
    ("facility_clusters", S.FACILITY_CLUSTERS_SQL),
    ("tests_by_infection", S.TESTS_BY_INFECTION_SQL),
    ("suggest_address_corrections", S.SUGGEST_ADDRESS_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf_dir, duck, name, sql):
    df = getattr(Q, name)(spark, sf_dir)
    assert_same_rows(df, duck, sql)
