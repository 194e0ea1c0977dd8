"""Each pipeline query returns the rows its reference SQL states, on the sf0.01 tables."""

import pytest

from caseflow.plans import queries as Q
from caseflow.plans import query_sql as S
from tests.conftest import assert_same_rows

CASES = [
    ("clean_registry", S.CLEAN_REGISTRY_SQL),
    ("clean_labs", S.CLEAN_LABS_SQL),
    ("classify_lab_results", S.CLASSIFY_LAB_RESULTS_SQL),
    ("exclude_serology", S.EXCLUDE_SEROLOGY_SQL),
    ("flag_residency", S.FLAG_RESIDENCY_SQL),
    ("recode_vendor_results", S.RECODE_VENDOR_RESULTS_SQL),
    ("clean_vendor", S.CLEAN_VENDOR_SQL),
    ("address_review", S.ADDRESS_REVIEW_SQL),
    ("vendor_only", S.VENDOR_ONLY_SQL),
    ("link_labs", S.LINK_LABS_SQL),
    ("derive_case_status", S.DERIVE_CASE_STATUS_SQL),
    ("combine_sources", S.COMBINE_SOURCES_SQL),
    ("person_status", S.PERSON_STATUS_SQL),
    ("one_record_per_person", S.ONE_RECORD_PER_PERSON_SQL),
    ("reportable_persons", S.REPORTABLE_PERSONS_SQL),
    ("daily_counts", S.DAILY_COUNTS_SQL),
    ("cases_by_date", S.CASES_BY_DATE_SQL),
    ("complete_days", S.COMPLETE_DAYS_SQL),
    ("turnaround_stats", S.TURNAROUND_STATS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf_dir, duck, name, sql):
    df = getattr(Q, name)(spark, sf_dir)
    assert_same_rows(df, duck, sql)
