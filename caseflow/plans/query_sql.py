"""Reference SQL (DuckDB) stating what each query returns, where SQL can state it.

The statements run over the feed tables registered as views under their
names. Tests compare each query's rows with its statement.
"""

from caseflow.operators.sql_steps import (
    PIPELINE_CTES,
    SEROLOGY_PREDICATE,
    WS_CLASS,
    first10_sql,
    mdy_sql,
    year_first_sql,
    lab_status_sql,
    pct_sql,
    strip_upper_sql,
    with_pipeline,
    with_reports,
)
from caseflow.operators.versions import INCIDENT_COLUMNS
from caseflow.operators.vintages import MONTH_ENDS

CLEAN_REGISTRY_SQL = with_pipeline("SELECT * FROM clean_registry")

CLEAN_LABS_SQL = with_pipeline("SELECT * FROM clean_labs")

CLASSIFY_LAB_RESULTS_SQL = f"""
WITH t AS (
  SELECT IncidentID AS incident_id, {strip_upper_sql('ResultedOrganism')} AS org,
         {strip_upper_sql('Results')} AS res
  FROM lab_reports)
SELECT incident_id, org AS resulted_org, res AS results, {lab_status_sql('org', 'res')} AS lab_status
FROM t"""

EXCLUDE_SEROLOGY_SQL = f"SELECT * FROM lab_reports WHERE NOT {SEROLOGY_PREDICATE}"

FLAG_RESIDENCY_SQL = with_pipeline("""
SELECT vendor_id, city, zip, CAST(county_city AS INTEGER) AS county_city,
       CAST(county_zip AS INTEGER) AS county_zip,
       CAST(CASE WHEN county_city = 1 AND county_zip = 1 THEN 0 ELSE 1 END AS INTEGER) AS check_me
FROM vendor_flagged""")

RECODE_VENDOR_RESULTS_SQL = """
SELECT participant_id AS vendor_id, cov2_result,
       CASE WHEN cov2_result = 'POSITIVE' THEN 'Positive'
            WHEN cov2_result = 'NEGATIVE' THEN 'Negative' ELSE 'Invalid' END AS case_status
FROM vendor_tests"""

CLEAN_VENDOR_SQL = with_pipeline("SELECT * FROM clean_vendor")

ADDRESS_REVIEW_SQL = with_pipeline("""
SELECT vendor_id, last_name, first_name, dob, age, address, apt_no, city, state, zip,
       lab_result_date, lab_collection_date, case_status
FROM vendor_flagged WHERE NOT (county_city = 1 AND county_zip = 1)""")

VENDOR_ONLY_SQL = with_pipeline("SELECT * FROM vendor_only")
LINK_LABS_SQL = with_pipeline("SELECT * FROM linked")
DERIVE_CASE_STATUS_SQL = with_pipeline("SELECT * FROM linked_status")
COMBINE_SOURCES_SQL = with_pipeline("SELECT * FROM combined")
PERSON_STATUS_SQL = with_pipeline("SELECT * FROM person_status")
ONE_RECORD_PER_PERSON_SQL = with_pipeline("SELECT * FROM persons")
REPORTABLE_PERSONS_SQL = with_pipeline("SELECT * FROM reportable")

DAILY_COUNTS_SQL = with_reports(
    "SELECT lab_collection_date, negative_per_day, positive_per_day, unknown_per_day, "
    "all_test_per_day, pct_pos_per_day FROM cases_by_date")
CASES_BY_DATE_SQL = with_reports("SELECT * FROM cases_by_date")
COMPLETE_DAYS_SQL = with_reports(
    "SELECT * FROM cases_by_date WHERE lab_collection_date < (SELECT max(lab_collection_date) FROM cases_by_date)")

TURNAROUND_STATS_SQL = with_pipeline("""
, tt AS (SELECT CAST(lab_result_date - lab_collection_date AS INTEGER) AS d FROM reportable
        WHERE lab_result_date IS NOT NULL AND lab_result_date - lab_collection_date >= 0)
SELECT CAST(min(d) AS INTEGER) AS min_tt_result, CAST(avg(d) AS DOUBLE) AS mean_tt_result,
       CAST(median(d) AS DOUBLE) AS median_tt_result, CAST(max(d) AS INTEGER) AS max_tt_result,
       CAST(count(d) AS BIGINT) AS count
FROM tt""")

# ---- audits ------------------------------------------------------------------

AUDIT_DOMAINS_SQL = with_pipeline("""
SELECT 'disease' AS column_name, disease AS value FROM clean_registry
UNION SELECT 'lhj', lhj FROM clean_registry
UNION SELECT 'vendor_case_status', case_status FROM vendor_only""")

AUDIT_LAB_RECODE_SQL = with_pipeline(
    "SELECT lab_status, resulted_org, results, CAST(count(*) AS BIGINT) AS n FROM clean_labs GROUP BY ALL")

AUDIT_STATUS_RULES_SQL = with_pipeline(
    "SELECT r_status, lab_status, case_status, CAST(count(*) AS BIGINT) AS n FROM linked_status GROUP BY ALL")

AUDIT_PEOPLE_BY_STATUS_SQL = with_pipeline("""
SELECT 'linked' AS stage, case_status, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT first_name, last_name, dob, case_status FROM linked_status) GROUP BY case_status
UNION ALL
SELECT 'combined', case_status, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT first_name, last_name, dob, case_status FROM combined) GROUP BY case_status""")

AUDIT_STATUS_FUNNEL_SQL = with_pipeline("""
SELECT 'person_status' AS stage, final_stat, CAST(count(*) AS BIGINT) AS n FROM person_status GROUP BY final_stat
UNION ALL SELECT 'one_record', final_stat, CAST(count(*) AS BIGINT) FROM persons GROUP BY final_stat
UNION ALL SELECT 'reportable', final_stat, CAST(count(*) AS BIGINT) FROM reportable GROUP BY final_stat""")

AUDIT_MISSING_DATES_SQL = with_pipeline("""
SELECT final_stat, CAST(count(*) AS BIGINT) AS n FROM persons WHERE lab_collection_date IS NULL
GROUP BY final_stat""")

AUDIT_DUPLICATES_SQL = with_pipeline("""
SELECT 'person' AS check_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS n
FROM (SELECT count(*) AS c FROM reportable GROUP BY first_name, last_name, dob HAVING count(*) > 1)
UNION ALL
SELECT 'person_status', CAST(coalesce(sum(c), 0) AS BIGINT)
FROM (SELECT count(*) AS c FROM reportable GROUP BY first_name, last_name, dob, final_stat HAVING count(*) > 1)""")

# ---- raw-feed quality -----------------------------------------------------------

PARSE_REGISTRY_DATES_SQL = f"""
WITH v AS (SELECT DOB AS raw FROM incidents UNION ALL SELECT DtLabCollect FROM incidents
           UNION ALL SELECT DtLabResult FROM incidents)
SELECT raw, {mdy_sql('raw', '/')} AS parsed, CAST(count(*) AS BIGINT) AS n FROM v GROUP BY raw"""

PARSE_LAB_DATES_SQL = f"""
WITH v AS (SELECT SpecimenReceivedDate AS raw FROM lab_reports UNION ALL SELECT ResultDate FROM lab_reports)
SELECT raw, {mdy_sql('raw', '-')} AS parsed, CAST(count(*) AS BIGINT) AS n FROM v GROUP BY raw"""

PARSE_VENDOR_TIMES_SQL = f"""
WITH v AS (
  SELECT 'customer_birth_date' AS column_name, customer_birth_date AS raw FROM vendor_tests
  UNION ALL SELECT 'sample_collection_time', sample_collection_time FROM vendor_tests
  UNION ALL SELECT 'result_updated_time', result_updated_time FROM vendor_tests),
g AS (SELECT column_name, raw, CAST(count(*) AS BIGINT) AS n FROM v GROUP BY ALL)
SELECT column_name, raw,
       CASE WHEN column_name = 'customer_birth_date' THEN {year_first_sql('raw')}
            ELSE {first10_sql('raw')} END AS parsed, n
FROM g"""


def _failures_sql(table: str, col: str, parsed: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
            f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS n_null, "
            f"CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND ({parsed}) IS NULL) AS BIGINT) AS n_failed "
            f"FROM {table}")


DATE_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    [_failures_sql("incidents", c, mdy_sql(c, "/")) for c in ("DOB", "DtLabCollect", "DtLabResult")]
    + [_failures_sql("lab_reports", c, mdy_sql(c, "-")) for c in ("SpecimenReceivedDate", "ResultDate")]
    + [_failures_sql("vendor_tests", "customer_birth_date", year_first_sql("customer_birth_date"))]
    + [_failures_sql("vendor_tests", c, first10_sql(c)) for c in ("sample_collection_time", "result_updated_time")]
)

_INCIDENT_COLS = list(INCIDENT_COLUMNS)
_LAB_COLS = ["IncidentID", "DtCreate", "Disease", "ResultedTest", "ResultedOrganism", "Results",
             "SpecimenReceivedDate", "ResultDate", "PerformingFacilityID", "ProviderName", "FacilityName",
             "LocalOrganismDescription", "AbnormalFlag"]
_VENDOR_COLS = ["participant_id", "customer_first_name", "customer_last_name", "customer_birth_date", "age",
                "customer_address_line", "customer_address_line2", "customer_address_city",
                "customer_address_state", "zipcode", "cov2_result", "sample_collection_time",
                "result_updated_time"]
_NON_TEXT = {"IncidentID", "PersonId", "extracted_at"}
_FEED_COLUMNS = {
    "incidents": _INCIDENT_COLS,
    "lab_reports": _LAB_COLS,
    "vendor_tests": _VENDOR_COLS,
    "registry_deltas": _INCIDENT_COLS + ["extracted_at"],
}


def _completeness_sql(table: str, col: str) -> str:
    blank = "0" if col in _NON_TEXT else f"count(*) FILTER (WHERE regexp_matches({col}, '^{WS_CLASS}*$'))"
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
            f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS n_null, CAST({blank} AS BIGINT) AS n_blank, "
            f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM {table}")


COLUMN_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    _completeness_sql(t, c) for t, cols in _FEED_COLUMNS.items() for c in cols
)

EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS n_rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS n_distinct, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS n_repeats"
    for t in _FEED_COLUMNS
)

DUPLICATE_INCIDENTS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM incidents GROUP BY ALL)
SELECT IncidentID AS incident_id, CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct_rows
FROM d GROUP BY IncidentID HAVING sum(c) > 1"""

QUARANTINE_BAD_ROWS_SQL = f"""
WITH k AS (SELECT * FROM incidents WHERE DisShort IN ('E-NCOV2019NP', 'NCOV2019')),
r AS (
  SELECT IncidentID, CASE
    WHEN FirstName IS NULL THEN 'first_name'
    WHEN DOB IS NOT NULL AND ({mdy_sql('DOB', '/')}) IS NULL THEN 'dob'
    WHEN DtLabCollect IS NOT NULL AND ({mdy_sql('DtLabCollect', '/')}) IS NULL THEN 'lab_collection'
    WHEN DtLabResult IS NOT NULL AND ({mdy_sql('DtLabResult', '/')}) IS NULL THEN 'lab_result'
  END AS reason, DOB, DtLabCollect, DtLabResult FROM k)
SELECT IncidentID, reason,
       CASE reason WHEN 'dob' THEN DOB WHEN 'lab_collection' THEN DtLabCollect
                   WHEN 'lab_result' THEN DtLabResult END AS raw_value
FROM r WHERE reason IS NOT NULL"""

NORMALIZE_RESULT_TEXT_SQL = f"""
SELECT ResultedOrganism AS raw, {strip_upper_sql('ResultedOrganism')} AS normalized, CAST(count(*) AS BIGINT) AS n
FROM lab_reports GROUP BY ResultedOrganism"""

SEROLOGY_SUMMARY_SQL = """
WITH s AS (
  SELECT CASE WHEN coalesce(Disease = 'Coronavirus Disease 2019 - Serology Result', false) THEN 'disease'
              WHEN coalesce(contains(ResultedTest, 'IGG') OR contains(ResultedTest, 'IgG')
                            OR contains(ResultedTest, 'IgM'), false) THEN 'test' END AS reason,
         ResultedTest AS resulted_test
  FROM lab_reports)
SELECT reason, resulted_test, CAST(count(*) AS BIGINT) AS n FROM s WHERE reason IS NOT NULL GROUP BY ALL"""

UNCLASSIFIED_RESULT_TEXTS_SQL = with_pipeline("""
, u AS (SELECT resulted_org, results, CAST(count(*) AS BIGINT) AS n FROM clean_labs
       WHERE lab_status = 'Unknown' GROUP BY ALL),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, resulted_org ASC NULLS FIRST,
                                      results ASC NULLS FIRST) AS INTEGER) AS rank, resulted_org, results, n FROM u)
SELECT * FROM r WHERE rank <= 100""")

# ---- lab-side reports -----------------------------------------------------------

LABS_PER_INCIDENT_SQL = with_pipeline("""
, ids AS (SELECT DISTINCT incident_id FROM clean_registry)
SELECT i.incident_id,
  CAST(count(l.incident_id) AS BIGINT) AS n_labs,
  CAST(count(*) FILTER (WHERE l.lab_status = 'Positive') AS BIGINT) AS n_positive,
  CAST(count(*) FILTER (WHERE l.lab_status = 'Negative') AS BIGINT) AS n_negative,
  CAST(count(*) FILTER (WHERE l.lab_status = 'Invalid or Pending') AS BIGINT) AS n_invalid_pending,
  CAST(count(*) FILTER (WHERE l.lab_status = 'Unknown') AS BIGINT) AS n_unknown
FROM ids i LEFT JOIN clean_labs l ON i.incident_id = l.incident_id GROUP BY i.incident_id""")

ORPHAN_LAB_REPORTS_SQL = with_pipeline("""
SELECT incident_id, CAST(count(*) AS BIGINT) AS n_reports,
       CAST(count(*) FILTER (WHERE lab_status = 'Positive') AS BIGINT) AS n_positive,
       max(elr_result_date) AS last_result_date
FROM clean_labs l
WHERE NOT EXISTS (SELECT 1 FROM incidents i WHERE i.IncidentID = l.incident_id)
GROUP BY incident_id""")

INCIDENTS_WITHOUT_LABS_SQL = with_pipeline("""
SELECT incident_id, CAST(count(*) AS BIGINT) AS n_registry_rows FROM clean_registry r
WHERE NOT EXISTS (SELECT 1 FROM clean_labs l WHERE l.incident_id = r.incident_id)
GROUP BY incident_id""")

FACILITY_DAILY_VOLUME_SQL = with_pipeline("""
SELECT performing_lab, elr_result_date, CAST(count(*) AS BIGINT) AS n_reports,
       CAST(count(*) FILTER (WHERE lab_status = 'Positive') AS BIGINT) AS n_positive,
       CAST(count(*) FILTER (WHERE lab_status = 'Negative') AS BIGINT) AS n_negative
FROM clean_labs GROUP BY ALL""")

LATE_LAB_REPORTS_SQL = with_pipeline(f"""
, t AS (SELECT CAST(({mdy_sql('elr_dt_create', '/')}) - elr_result_date AS INTEGER) AS lag_days
       FROM clean_labs WHERE elr_result_date IS NOT NULL AND ({mdy_sql('elr_dt_create', '/')}) IS NOT NULL)
SELECT lag_days, CAST(count(*) AS BIGINT) AS n FROM t GROUP BY lag_days""")

REPORTING_DELAY_TRIANGLE_SQL = with_pipeline(f"""
, t AS (SELECT lab_collection_date, incident_id,
               CAST(({mdy_sql('dt_create', '/')}) - lab_collection_date AS INTEGER) AS delay_days
        FROM clean_registry
        WHERE lab_collection_date IS NOT NULL AND ({mdy_sql('dt_create', '/')}) IS NOT NULL),
cells AS (SELECT lab_collection_date, delay_days, CAST(count(DISTINCT incident_id) AS BIGINT) AS n
          FROM t GROUP BY ALL)
SELECT c.lab_collection_date, c.delay_days, c.n,
       CAST((SELECT count(DISTINCT t.incident_id) FROM t
             WHERE t.lab_collection_date = c.lab_collection_date AND t.delay_days <= c.delay_days) AS BIGINT) AS cum_n
FROM cells c""")

# ---- person-level reviews -------------------------------------------------------

PERSONS_MULTIPLE_INCIDENTS_SQL = with_pipeline("""
SELECT first_name, last_name, dob, CAST(count(DISTINCT incident_id) AS BIGINT) AS n_incidents,
       min(lab_collection_date) AS first_collection, max(lab_collection_date) AS last_collection
FROM clean_registry GROUP BY first_name, last_name, dob HAVING count(DISTINCT incident_id) >= 2""")

REPEAT_VENDOR_TESTERS_SQL = with_pipeline("""
SELECT first_name, last_name, dob, CAST(count(DISTINCT vendor_id) AS BIGINT) AS n_tests,
       CAST(count(DISTINCT vendor_id) FILTER (WHERE case_status = 'Positive') AS BIGINT) AS n_positive,
       min(lab_collection_date) AS first_collection, max(lab_collection_date) AS last_collection
FROM clean_vendor GROUP BY first_name, last_name, dob HAVING count(DISTINCT vendor_id) >= 2""")

STATUS_CONVERSIONS_SQL = with_pipeline("""
, fp AS (SELECT first_name, last_name, dob, min(lab_collection_date) AS first_positive_date
         FROM combined WHERE case_status = 'Positive' AND lab_collection_date IS NOT NULL GROUP BY ALL),
fn AS (SELECT p.first_name, p.last_name, p.dob, min(c.lab_collection_date) AS first_negative_date,
              any_value(p.first_positive_date) AS first_positive_date
       FROM fp p JOIN combined c
         ON c.first_name IS NOT DISTINCT FROM p.first_name AND c.last_name IS NOT DISTINCT FROM p.last_name
        AND c.dob IS NOT DISTINCT FROM p.dob
       WHERE c.case_status = 'Negative' AND c.lab_collection_date < p.first_positive_date
       GROUP BY p.first_name, p.last_name, p.dob)
SELECT first_name, last_name, dob, first_negative_date, first_positive_date,
       CAST(first_positive_date - first_negative_date AS INTEGER) AS days_between FROM fn""")

VENDOR_REGISTRY_OVERLAP_SQL = with_pipeline("""
, m AS (SELECT v.case_status, EXISTS (SELECT 1 FROM clean_registry r
          WHERE r.first_name IS NOT DISTINCT FROM v.first_name AND r.last_name IS NOT DISTINCT FROM v.last_name
            AND r.dob IS NOT DISTINCT FROM v.dob) AS hit FROM clean_vendor v)
SELECT case_status, CAST(count(*) AS BIGINT) AS n_tests, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS n_matched,
       CAST(count(*) FILTER (WHERE NOT hit) AS BIGINT) AS n_unmatched
FROM m GROUP BY case_status""")

PERSON_TIMELINE_SQL = with_pipeline("""
SELECT first_name, last_name, dob, CAST(count(*) AS BIGINT) AS n_records,
       list({'lab_collection_date': lab_collection_date, 'case_status': case_status, 'source': source,
             'record_id': record_id}
            ORDER BY lab_collection_date ASC NULLS LAST, source ASC NULLS LAST, record_id ASC NULLS LAST,
                     case_status ASC NULLS LAST) AS events
FROM combined GROUP BY first_name, last_name, dob""")

NEGATIVE_TURNAROUND_RECORDS_SQL = with_pipeline("""
SELECT first_name, last_name, dob, source, record_id, lab_collection_date, lab_result_date,
       CAST(lab_result_date - lab_collection_date AS INTEGER) AS tt_days
FROM reportable WHERE lab_result_date IS NOT NULL AND lab_result_date < lab_collection_date""")

# ---- report breakdowns ----------------------------------------------------------


def _split_report_sql(group: str) -> str:
    return with_pipeline(f"""
, d AS (SELECT {group}, lab_collection_date,
          CAST(count(*) FILTER (WHERE final_stat = 'Negative') AS BIGINT) AS negative_per_day,
          CAST(count(*) FILTER (WHERE final_stat = 'Positive') AS BIGINT) AS positive_per_day,
          CAST(count(*) FILTER (WHERE final_stat = 'Unknown') AS BIGINT) AS unknown_per_day,
          CAST(count(*) AS BIGINT) AS all_test_per_day
        FROM reportable_wide GROUP BY ALL),
c AS (SELECT *, {pct_sql('positive_per_day', 'all_test_per_day')} AS pct_pos_per_day,
        CAST(sum(negative_per_day) OVER w AS BIGINT) AS negative_cum_sum,
        CAST(sum(positive_per_day) OVER w AS BIGINT) AS positive_cum_sum,
        CAST(sum(unknown_per_day) OVER w AS BIGINT) AS unknown_cum_sum,
        CAST(sum(all_test_per_day) OVER w AS BIGINT) AS all_test_cum_sum
      FROM d WINDOW w AS (PARTITION BY {group} ORDER BY lab_collection_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT {group}, lab_collection_date, negative_per_day, positive_per_day, unknown_per_day, all_test_per_day,
       pct_pos_per_day, negative_cum_sum, positive_cum_sum, unknown_cum_sum, all_test_cum_sum,
       {pct_sql('positive_cum_sum', 'all_test_cum_sum')} AS pct_pos_cum_sum
FROM c""")


CASES_BY_DATE_BY_JURISDICTION_SQL = _split_report_sql("lhj")
CASES_BY_DATE_BY_SOURCE_SQL = _split_report_sql("source")


def _status_table_sql(group_expr: str, group_name: str, source: str = "reportable_wide",
                      where: str = "TRUE", pct: bool = True) -> str:
    pct_col = f", {pct_sql('positive', 'total')} AS pct_pos" if pct else ""
    return with_pipeline(f"""
, g AS (SELECT {group_expr} AS {group_name},
          CAST(count(*) FILTER (WHERE final_stat = 'Negative') AS BIGINT) AS negative,
          CAST(count(*) FILTER (WHERE final_stat = 'Positive') AS BIGINT) AS positive,
          CAST(count(*) FILTER (WHERE final_stat = 'Unknown') AS BIGINT) AS unknown,
          CAST(count(*) AS BIGINT) AS total
        FROM {source} WHERE {where} GROUP BY 1)
SELECT {group_name}, negative, positive, unknown, total{pct_col} FROM g""")


CASES_BY_ZIP_SQL = _status_table_sql("substr(zip, 1, 5)", "zip5")
WEEKLY_CASE_COUNTS_SQL = _status_table_sql(
    "CAST(date_trunc('week', lab_collection_date) AS DATE)", "week_start")
_AGE_SQL = ("(year(lab_collection_date) - year(dob) - CASE WHEN month(lab_collection_date) < month(dob) "
            "OR (month(lab_collection_date) = month(dob) AND day(lab_collection_date) < day(dob)) THEN 1 ELSE 0 END)")
CASES_BY_AGE_BAND_SQL = _status_table_sql(
    f"CASE WHEN dob = DATE '1900-01-01' OR {_AGE_SQL} < 0 THEN 'unknown' WHEN {_AGE_SQL} <= 17 THEN '0-17' "
    f"WHEN {_AGE_SQL} <= 49 THEN '18-49' WHEN {_AGE_SQL} <= 64 THEN '50-64' ELSE '65+' END",
    "age_band", pct=False)

CASES_BY_DEMOGRAPHICS_SQL = with_pipeline("""
SELECT sex, race, ethnicity,
       CAST(count(*) FILTER (WHERE final_stat = 'Negative') AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE final_stat = 'Positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE final_stat = 'Unknown') AS BIGINT) AS unknown,
       CAST(count(*) AS BIGINT) AS total
FROM reportable_wide WHERE source = 'registry' GROUP BY sex, race, ethnicity""")

DAILY_COUNTS_DENSE_SQL = with_reports("""
, cal AS (SELECT CAST(d AS DATE) AS lab_collection_date
          FROM (SELECT min(lab_collection_date) AS lo, max(lab_collection_date) AS hi FROM cases_by_date),
               generate_series(lo, hi, INTERVAL 1 DAY) AS s(d)
          WHERE lo IS NOT NULL),
j AS (SELECT cal.lab_collection_date, coalesce(c.negative_per_day, 0) AS negative_per_day,
             coalesce(c.positive_per_day, 0) AS positive_per_day, coalesce(c.unknown_per_day, 0) AS unknown_per_day,
             coalesce(c.all_test_per_day, 0) AS all_test_per_day, c.pct_pos_per_day
      FROM cal LEFT JOIN cases_by_date c USING (lab_collection_date)),
k AS (SELECT *, CAST(sum(negative_per_day) OVER w AS BIGINT) AS negative_cum_sum,
             CAST(sum(positive_per_day) OVER w AS BIGINT) AS positive_cum_sum,
             CAST(sum(unknown_per_day) OVER w AS BIGINT) AS unknown_cum_sum,
             CAST(sum(all_test_per_day) OVER w AS BIGINT) AS all_test_cum_sum
      FROM j WINDOW w AS (ORDER BY lab_collection_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT lab_collection_date, CAST(negative_per_day AS BIGINT) AS negative_per_day,
       CAST(positive_per_day AS BIGINT) AS positive_per_day, CAST(unknown_per_day AS BIGINT) AS unknown_per_day,
       CAST(all_test_per_day AS BIGINT) AS all_test_per_day, pct_pos_per_day, negative_cum_sum, positive_cum_sum,
       unknown_cum_sum, all_test_cum_sum, """ + pct_sql("positive_cum_sum", "all_test_cum_sum") + """ AS pct_pos_cum_sum
FROM k""")

ROLLING_7DAY_POSITIVITY_SQL = with_reports("""
, cal AS (SELECT CAST(d AS DATE) AS lab_collection_date
          FROM (SELECT min(lab_collection_date) AS lo, max(lab_collection_date) AS hi FROM cases_by_date),
               generate_series(lo, hi, INTERVAL 1 DAY) AS s(d)
          WHERE lo IS NOT NULL),
j AS (SELECT cal.lab_collection_date, coalesce(c.positive_per_day, 0) AS p, coalesce(c.all_test_per_day, 0) AS a
      FROM cal LEFT JOIN cases_by_date c USING (lab_collection_date)),
r AS (SELECT lab_collection_date, CAST(sum(p) OVER w AS BIGINT) AS positive_7d, CAST(sum(a) OVER w AS BIGINT) AS all_test_7d
      FROM j WINDOW w AS (ORDER BY lab_collection_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT lab_collection_date, positive_7d, all_test_7d, """ + pct_sql("positive_7d", "all_test_7d") + """ AS pct_pos_7d
FROM r""")


def _turnaround_sql(group_expr: str, group_name: str) -> str:
    return with_pipeline(f"""
, tt AS (SELECT {group_expr} AS {group_name}, CAST(lab_result_date - lab_collection_date AS INTEGER) AS d
         FROM reportable_wide
         WHERE lab_result_date IS NOT NULL AND lab_result_date - lab_collection_date >= 0)
SELECT {group_name}, CAST(min(d) AS INTEGER) AS min_tt_result, CAST(avg(d) AS DOUBLE) AS mean_tt_result,
       CAST(median(d) AS DOUBLE) AS median_tt_result, CAST(max(d) AS INTEGER) AS max_tt_result,
       CAST(count(d) AS BIGINT) AS count
FROM tt GROUP BY 1""")


TURNAROUND_BY_PERFORMING_LAB_SQL = _turnaround_sql("performing_lab", "performing_lab")
TURNAROUND_BY_WEEK_SQL = _turnaround_sql("CAST(date_trunc('week', lab_collection_date) AS DATE)", "week_start")

# ---- registry versions ----------------------------------------------------------

_INC = ", ".join(_INCIDENT_COLS)


def _upsert_sql(delta_filter: str) -> str:
    return f"""
WITH base AS (SELECT DISTINCT {_INC} FROM incidents),
d AS (SELECT DISTINCT {_INC}, extracted_at FROM registry_deltas WHERE {delta_filter}),
latest AS (SELECT IncidentID, max(extracted_at) AS m FROM d GROUP BY IncidentID)
SELECT d.* FROM d JOIN latest l ON d.IncidentID = l.IncidentID AND d.extracted_at = l.m
UNION ALL
SELECT base.*, CAST(NULL AS TIMESTAMP) AS extracted_at FROM base
WHERE base.IncidentID NOT IN (SELECT IncidentID FROM d)"""


REGISTRY_UPSERT_SQL = _upsert_sql("TRUE")
REGISTRY_AS_OF_SQL = _upsert_sql("extracted_at <= TIMESTAMP '2020-10-01 00:00:00'")

STATUS_CHANGE_HISTORY_SQL = """
WITH b AS (SELECT DISTINCT IncidentID, RStatus FROM incidents),
bad AS (SELECT IncidentID FROM b GROUP BY IncidentID HAVING count(*) > 1),
v AS (SELECT IncidentID, CAST(NULL AS TIMESTAMP) AS extracted_at, RStatus FROM b
      WHERE IncidentID NOT IN (SELECT IncidentID FROM bad)
      UNION ALL
      SELECT DISTINCT IncidentID, extracted_at, RStatus FROM registry_deltas
      WHERE IncidentID NOT IN (SELECT IncidentID FROM bad)),
o AS (SELECT *, lag(RStatus) OVER w AS previous_status, row_number() OVER w AS pos FROM v
      WINDOW w AS (PARTITION BY IncidentID ORDER BY extracted_at ASC NULLS FIRST))
SELECT IncidentID, extracted_at, previous_status, RStatus AS r_status FROM o
WHERE pos > 1 AND RStatus IS DISTINCT FROM previous_status"""

REGISTRY_CHANGE_SUMMARY_SQL = f"""
WITH base AS (SELECT DISTINCT {_INC} FROM incidents),
d AS (SELECT DISTINCT {_INC} FROM registry_deltas),
diff AS (SELECT DISTINCT IncidentID FROM (SELECT * FROM d EXCEPT SELECT * FROM base)),
ids AS (SELECT IncidentID FROM base UNION SELECT IncidentID FROM d),
cls AS (SELECT CASE
    WHEN IncidentID NOT IN (SELECT IncidentID FROM base) THEN 'new'
    WHEN IncidentID NOT IN (SELECT IncidentID FROM d) THEN 'untouched'
    WHEN IncidentID IN (SELECT IncidentID FROM diff) THEN 'changed'
    ELSE 'unchanged' END AS change FROM ids)
SELECT change, CAST(count(*) AS BIGINT) AS n FROM cls GROUP BY change"""

# ---- person matching ------------------------------------------------------------


def _trim_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


FUZZY_PERSON_MATCH_SQL = with_pipeline(f"""
, rk AS (SELECT DISTINCT first_name, last_name, dob FROM clean_registry
         WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND dob IS NOT NULL),
vk AS (SELECT DISTINCT first_name, last_name, dob FROM clean_vendor
       WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND dob IS NOT NULL),
p AS (SELECT r.first_name AS reg_first_name, r.last_name AS reg_last_name,
             v.first_name AS vendor_first_name, v.last_name AS vendor_last_name, r.dob,
             CAST(levenshtein({_trim_sql('r.first_name')}, {_trim_sql('v.first_name')}) AS INTEGER) AS first_distance,
             CAST(levenshtein({_trim_sql('r.last_name')}, {_trim_sql('v.last_name')}) AS INTEGER) AS last_distance
      FROM rk r JOIN vk v ON r.dob = v.dob)
SELECT * FROM p
WHERE first_distance <= 1 AND last_distance <= 1
  AND NOT (reg_first_name = vendor_first_name AND reg_last_name = vendor_last_name)""")

# ---- further reports ------------------------------------------------------------

LAB_VOLUME_BY_TEST_TYPE_SQL = f"""
WITH t AS (
  SELECT {mdy_sql('ResultDate', '-')} AS elr_result_date,
         CASE WHEN ResultedTest IS NULL THEN 'unknown'
              WHEN regexp_matches(upper(ResultedTest), '\\b(IG[GMA]|ABS?|ANTIBOD(Y|IES))\\b') THEN 'antibody'
              WHEN regexp_matches(upper(ResultedTest), '\\b(AG|ANTIGENS?)\\b') THEN 'antigen'
              WHEN regexp_matches(upper(ResultedTest), '\\b(RT|Q)?PCR\\b') THEN 'PCR'
              WHEN regexp_matches(upper(ResultedTest), '\\bNAAT?\\b') THEN 'NAA'
              ELSE 'other' END AS test_family,
         {lab_status_sql(strip_upper_sql('ResultedOrganism'), strip_upper_sql('Results'))} AS lab_status
  FROM lab_reports),
g AS (SELECT elr_result_date, test_family, CAST(count(*) AS BIGINT) AS n_reports,
             CAST(count(*) FILTER (WHERE lab_status = 'Positive') AS BIGINT) AS n_positive,
             CAST(count(*) FILTER (WHERE lab_status = 'Negative') AS BIGINT) AS n_negative
      FROM t GROUP BY ALL)
SELECT *, {pct_sql('n_positive', '(n_positive + n_negative)')} AS pct_pos FROM g"""

PERSONS_BY_CITY_SQL = with_pipeline(f"""
, g AS (SELECT {strip_upper_sql('city')} AS city,
          CAST(count(*) FILTER (WHERE final_stat = 'Negative') AS BIGINT) AS negative,
          CAST(count(*) FILTER (WHERE final_stat = 'Positive') AS BIGINT) AS positive,
          CAST(count(*) FILTER (WHERE final_stat = 'Unknown') AS BIGINT) AS unknown,
          CAST(count(*) AS BIGINT) AS total
        FROM reportable_wide GROUP BY 1)
SELECT city, negative, positive, unknown, total, {pct_sql('positive', 'total')} AS pct_pos,
       CAST(CASE WHEN city IN (SELECT city FROM county_cities) THEN 1 ELSE 0 END AS INTEGER) AS in_county
FROM g""")

# ---- jobs and staging -----------------------------------------------------------
# These queries write and read files; their rows are the batch answers below.

VENDOR_STAGING_SQL = CLEAN_VENDOR_SQL
STAGE_VENDOR_ROUND_TRIP_SQL = CLEAN_VENDOR_SQL
DAILY_CASE_REPORT_SQL = CASES_BY_DATE_SQL

EXPORT_VENDOR_CSV_SQL = with_pipeline("""
SELECT vendor_id, last_name, first_name, strftime(dob, '%Y-%m-%d') AS dob, age, address, apt_no, city, state,
       zip, strftime(lab_result_date, '%Y-%m-%d') AS lab_result_date,
       strftime(lab_collection_date, '%Y-%m-%d') AS lab_collection_date, case_status
FROM clean_vendor""")

_PUBLISHED_SQL = with_reports("""
SELECT 'cases_by_date' AS report, 'current' AS copy, 'cases_by_date.csv' AS name,
       CAST((SELECT count(*) FROM cases_by_date) AS BIGINT) AS n_rows
UNION ALL SELECT 'cases_by_date', 'archive', 'archive/cases_by_date_20210302_0600.csv',
       CAST((SELECT count(*) FROM cases_by_date) AS BIGINT)
UNION ALL SELECT 'lab_tt_result_stats', 'current', 'lab_tt_result_stats.csv', CAST(1 AS BIGINT)
UNION ALL SELECT 'lab_tt_result_stats', 'archive', 'archive/lab_tt_result_stats_20210302_0600.csv', CAST(1 AS BIGINT)""")
PUBLISH_REPORTS_SQL = _PUBLISHED_SQL
DAILY_REPORT_RESTART_SQL = _PUBLISHED_SQL


# ---- the report over time and its leads ------------------------------------------

_STATUS_COUNTS = ", ".join(
    f"CAST(count(*) FILTER (WHERE final_stat = '{status}') AS BIGINT) AS {status.lower()}_per_day"
    for status in ("Negative", "Positive", "Unknown"))


def _vintage_sql(day) -> str:
    def recorded(table: str, when: str) -> str:
        return f"{table} AS (SELECT * FROM main.{table} WHERE coalesce({when} <= DATE '{day}', true))"
    return f"""(WITH {recorded('incidents', mdy_sql('DtCreate', '/'))},
{recorded('lab_reports', mdy_sql('DtCreate', '/'))},
{recorded('vendor_tests', first10_sql('result_updated_time'))}, {PIPELINE_CTES}
SELECT DATE '{day}' AS as_of, lab_collection_date, {_STATUS_COUNTS}, CAST(count(*) AS BIGINT) AS all_test_per_day
FROM reportable GROUP BY lab_collection_date)"""


REPORT_VINTAGES_SQL = "\nUNION ALL\n".join(map(_vintage_sql, MONTH_ENDS))


def _revised_sql(registry: str) -> str:
    return f"""(WITH incidents AS ({registry}), {PIPELINE_CTES}
SELECT lab_collection_date, {_STATUS_COUNTS} FROM reportable GROUP BY lab_collection_date)"""


REPORT_REVISIONS_SQL = f"""
SELECT lab_collection_date,
       coalesce(b.negative_per_day, 0) AS negative_before, coalesce(b.positive_per_day, 0) AS positive_before,
       coalesce(b.unknown_per_day, 0) AS unknown_before, coalesce(a.negative_per_day, 0) AS negative_after,
       coalesce(a.positive_per_day, 0) AS positive_after, coalesce(a.unknown_per_day, 0) AS unknown_after
FROM {_revised_sql(REGISTRY_AS_OF_SQL.replace('FROM incidents', 'FROM main.incidents'))} b
FULL JOIN {_revised_sql(REGISTRY_UPSERT_SQL.replace('FROM incidents', 'FROM main.incidents'))} a
USING (lab_collection_date)"""

RECORD_DISPOSITION_SQL = with_pipeline("""
, settled AS (SELECT c.source, c.record_id FROM combined c JOIN person_status p
              ON c.first_name = p.first_name AND c.last_name IS NOT DISTINCT FROM p.last_name AND c.dob = p.dob
              WHERE c.case_status = p.final_stat),
r AS (SELECT DISTINCT 'registry' AS source, IncidentID AS id, CAST(IncidentID AS VARCHAR) AS record_id FROM incidents),
v AS (SELECT DISTINCT 'vendor' AS source, participant_id AS record_id FROM vendor_tests),
first_steps AS (
  SELECT source, record_id, CASE WHEN id NOT IN (SELECT incident_id FROM clean_registry) THEN 'other_disease'
                                 WHEN id NOT IN (SELECT incident_id FROM linked) THEN 'status_excluded' END AS lost FROM r
  UNION ALL
  SELECT source, record_id, CASE WHEN record_id NOT IN (SELECT vendor_id FROM clean_vendor) THEN 'not_resident'
                                 WHEN record_id NOT IN (SELECT vendor_id FROM vendor_only) THEN 'in_registry' END FROM v)
SELECT source, record_id, CASE
  WHEN lost IS NOT NULL THEN lost
  WHEN (source, record_id) NOT IN (SELECT (source, record_id) FROM combined) THEN 'no_first_name'
  WHEN (source, record_id) NOT IN (SELECT (source, record_id) FROM settled) THEN 'other_status'
  WHEN (source, record_id) NOT IN (SELECT (source, record_id) FROM persons) THEN 'not_chosen'
  WHEN (source, record_id) NOT IN (SELECT (source, record_id) FROM reportable) THEN 'no_collection_date'
  ELSE 'counted' END AS outcome
FROM first_steps""")

INFECTION_EPISODES_SQL = with_pipeline("""
, d AS (SELECT DISTINCT first_name, last_name, dob, lab_collection_date AS day FROM combined
        WHERE case_status = 'Positive' AND lab_collection_date IS NOT NULL),
s AS (SELECT *, coalesce(day - lag(day) OVER w >= 90, true) AS starts FROM d
      WINDOW w AS (PARTITION BY first_name, last_name, dob ORDER BY day)),
e AS (SELECT *, CAST(count(*) FILTER (WHERE starts) OVER w AS INTEGER) AS episode FROM s
      WINDOW w AS (PARTITION BY first_name, last_name, dob ORDER BY day))
SELECT first_name, last_name, dob, episode, min(day) AS first_date, max(day) AS last_date,
       CAST(count(*) AS BIGINT) AS n_dates
FROM e GROUP BY first_name, last_name, dob, episode""")

FACILITY_CLUSTERS_SQL = with_pipeline(f"""
, p AS (SELECT {strip_upper_sql('ordering_facility')} AS ordering_facility, first_name, last_name,
               coalesce(dob, DATE '1900-01-01') AS dob, min(lab_collection_date) AS day
        FROM linked_status
        WHERE case_status = 'Positive' AND first_name IS NOT NULL AND lab_collection_date IS NOT NULL
          AND {strip_upper_sql('ordering_facility')} <> ''
        GROUP BY ALL),
ends AS (SELECT a.ordering_facility, a.day, count(*) AS people
         FROM (SELECT DISTINCT ordering_facility, day FROM p) a
         JOIN p ON p.ordering_facility = a.ordering_facility AND p.day BETWEEN a.day - 13 AND a.day GROUP BY ALL),
best AS (SELECT * FROM ends
         QUALIFY row_number() OVER (PARTITION BY ordering_facility ORDER BY people DESC, day) = 1)
SELECT ordering_facility, CAST(people AS BIGINT) AS peak_people, day AS peak_end,
       (SELECT CAST(count(*) AS BIGINT) FROM p WHERE p.ordering_facility = best.ordering_facility) AS total_people
FROM best WHERE people >= 3""")

SUGGEST_ADDRESS_CORRECTIONS_SQL = with_pipeline(f"""
, t AS (SELECT vendor_id, min((city, zip)) AS a FROM vendor_flagged
        WHERE NOT (county_city = 1 AND county_zip = 1) GROUP BY vendor_id),
u AS (SELECT vendor_id, a[1] AS city, a[2] AS zip, split_part(regexp_replace(a[2], '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g'), '-', 1) AS base
      FROM t),
s AS (SELECT vendor_id, city,
        (SELECT c.city FROM county_cities c WHERE levenshtein(u.city, c.city) <= 2
         ORDER BY levenshtein(u.city, c.city), c.city LIMIT 1) AS suggested_city, zip,
        CASE WHEN zip IN (SELECT zip FROM county_zips) THEN zip
             WHEN base <> '' AND repeat('0', greatest(5 - length(base), 0)) || base IN (SELECT zip FROM county_zips)
             THEN repeat('0', greatest(5 - length(base), 0)) || base END AS suggested_zip
      FROM u)
SELECT *, suggested_city IS NOT NULL AND suggested_zip IS NOT NULL AS resolved FROM s""")

CORRECTED_CASES_BY_DATE_SQL = f"""
SELECT * FROM (WITH incidents AS ({REGISTRY_UPSERT_SQL.replace('FROM incidents', 'FROM main.incidents')}) SELECT * FROM ({CASES_BY_DATE_SQL}))"""

TESTS_BY_INFECTION_SQL = with_pipeline(f"""
, episodes AS ({INFECTION_EPISODES_SQL}),
tests AS (
  SELECT DISTINCT first_name, last_name, coalesce(dob, DATE '1900-01-01') AS dob, test_date, result FROM (
    SELECT r.first_name, r.last_name, r.dob, l.elr_lab_collect AS test_date, l.lab_status AS result
    FROM clean_labs l JOIN clean_registry r ON l.incident_id = r.incident_id
    UNION ALL SELECT first_name, last_name, dob, lab_collection_date, case_status FROM clean_vendor)
  WHERE test_date IS NOT NULL AND first_name IS NOT NULL),
pairs AS (
  SELECT t.*, e.episode, date_diff('day', e.first_date, t.test_date) AS days_from_start,
         row_number() OVER (PARTITION BY t.first_name, t.last_name, t.dob, t.test_date, t.result ORDER BY
           greatest(date_diff('day', t.test_date, e.first_date), date_diff('day', e.last_date, t.test_date), 0), e.episode) AS k
  FROM tests t JOIN episodes e ON t.first_name = e.first_name AND t.last_name IS NOT DISTINCT FROM e.last_name AND t.dob = e.dob)
SELECT first_name, last_name, dob, test_date, result, episode, days_from_start FROM pairs WHERE k = 1""")
