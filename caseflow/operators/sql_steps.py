"""Reference SQL (DuckDB dialect) for the cleaning, linking and resolution steps.

Each constant is a list of common table expressions named for what it
computes, over tables registered under their feed names (``incidents``,
``lab_reports``, ``vendor_tests``, ``county_cities``, ``county_zips``). The
query modules append a final SELECT to state what a report returns; the
tests run those statements in DuckDB and compare them with the Spark
operators. The SQL is written independently of the DataFrame code (window
ranking instead of a minimum struct, one outer join instead of an inner plus
anti join) so that the two formulations check each other.
"""

# Unicode white space as Java's (?U)\s matches it.
WS_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_upper_sql(col: str) -> str:
    return f"regexp_replace(upper({col}), '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def mdy_sql(col: str, sep: str) -> str:
    """Leading month-sep-day-sep-four-digit-year date, else null."""
    pat = rf"^\d{{1,2}}{sep}\d{{1,2}}{sep}\d{{4}}"
    fmt = f"%m{sep}%d{sep}%Y"
    return (
        f"CASE WHEN regexp_extract({col}, '{pat}') <> '' "
        f"AND regexp_extract({col}, '{pat}') NOT LIKE '%{sep}0000' "
        f"THEN CAST(try_strptime(regexp_extract({col}, '{pat}'), '{fmt}') AS DATE) END"
    )


def year_first_sql(col: str) -> str:
    dash = r"^\d{4}-\d{1,2}-\d{1,2}"
    slash = r"^\d{4}/\d{1,2}/\d{1,2}"
    return (
        f"coalesce("
        f"CASE WHEN regexp_extract({col}, '{dash}') <> '' AND {col} NOT LIKE '0000%' "
        f"THEN CAST(try_strptime(regexp_extract({col}, '{dash}'), '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_extract({col}, '{slash}') <> '' AND {col} NOT LIKE '0000%' "
        f"THEN CAST(try_strptime(regexp_extract({col}, '{slash}'), '%Y/%m/%d') AS DATE) END)"
    )


def first10_sql(col: str) -> str:
    f10 = f"substr({col}, 1, 10)"
    return (
        f"CASE WHEN regexp_matches({f10}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}$') AND {f10} NOT LIKE '0000%' "
        f"THEN CAST(try_strptime({f10}, '%Y-%m-%d') AS DATE) END"
    )


CLEAN_REGISTRY_CTE = f"""
clean_registry AS (
  SELECT IncidentID AS incident_id, PersonId AS person_id, Disease AS disease,
         DtEpisode AS dt_episode, DtCreate AS dt_create, DtReceived AS dt_received,
         upper(LastName) AS last_name, upper(FirstName) AS first_name,
         {mdy_sql('DOB', '/')} AS dob,
         Age AS age, Sex AS sex, Ethnicity AS ethnicity, Race AS race, Address AS address,
         AptNo AS apt_no, City AS city, State AS state, Zip AS zip, CntyOfResid AS cnty_of_resid,
         LHJ AS lhj, Investigator AS investigator, RStatus AS r_status, DtOnset AS dt_onset,
         {mdy_sql('DtLabCollect', '/')} AS lab_collection_date,
         DtLabResult AS dt_lab_result,
         {mdy_sql('DtLabResult', '/')} AS lab_result_date,
         Laboratory AS laboratory
  FROM incidents
  WHERE DisShort IN ('E-NCOV2019NP', 'NCOV2019')
)"""

SEROLOGY_PREDICATE = """(
  coalesce(Disease = 'Coronavirus Disease 2019 - Serology Result', false)
  OR coalesce(contains(ResultedTest, 'IGG') OR contains(ResultedTest, 'IgG')
              OR contains(ResultedTest, 'IgM'), false))"""


def lab_status_sql(org: str, res: str) -> str:
    return f"""CASE
    WHEN contains({org}, 'POS') THEN 'Positive'
    WHEN {org} = 'DETECTED' THEN 'Positive'
    WHEN contains({org}, 'NEG') OR contains({org}, 'NOT DET') OR contains({org}, 'UNDETECTED')
         OR contains({org}, 'NONE DET') THEN 'Negative'
    WHEN {org} IS NULL AND {res} IN ('POS-SEE REPORT', 'POSITIVE', 'DETECTED') THEN 'Positive'
    WHEN {org} IS NULL AND {res} IN ('NOT DETECTED', 'NEG-SEE REPORT', 'NEGATIVE') THEN 'Negative'
    WHEN {org} IS NULL AND contains({res}, 'NOT DETECTED') THEN 'Negative'
    WHEN contains({org}, 'INCONCLUSIVE') OR contains({org}, 'INVALID')
         OR contains({org}, 'INDETERMINATE') OR contains({org}, 'PENDING') THEN 'Invalid or Pending'
    ELSE 'Unknown' END"""


CLEAN_LABS_CTE = f"""
lab_text AS (
  SELECT *, {strip_upper_sql('ResultedOrganism')} AS org, {strip_upper_sql('Results')} AS res
  FROM lab_reports
  WHERE NOT {SEROLOGY_PREDICATE}
),
clean_labs AS (
  SELECT IncidentID AS incident_id, DtCreate AS elr_dt_create,
         {mdy_sql('SpecimenReceivedDate', '-')} AS elr_lab_collect,
         {mdy_sql('ResultDate', '-')} AS elr_result_date,
         res AS results, org AS resulted_org,
         {lab_status_sql('org', 'res')} AS lab_status,
         PerformingFacilityID AS performing_lab, 'PCR' AS serology,
         ProviderName AS referring_physician, FacilityName AS ordering_facility
  FROM lab_text
)"""

VENDOR_FLAGS_CTE = f"""
vendor_flags AS (
  SELECT *, {strip_upper_sql('customer_address_city')} AS city_norm
  FROM vendor_tests
),
vendor_flagged AS (
  SELECT participant_id AS vendor_id, upper(customer_last_name) AS last_name,
         upper(customer_first_name) AS first_name,
         {year_first_sql('customer_birth_date')} AS dob,
         age, customer_address_line AS address, customer_address_line2 AS apt_no,
         city_norm AS city, customer_address_state AS state, zipcode AS zip,
         {first10_sql('result_updated_time')} AS lab_result_date,
         {first10_sql('sample_collection_time')} AS lab_collection_date,
         CASE WHEN cov2_result = 'POSITIVE' THEN 'Positive'
              WHEN cov2_result = 'NEGATIVE' THEN 'Negative' ELSE 'Invalid' END AS case_status,
         CASE WHEN coalesce(city_norm IN (SELECT city FROM county_cities), false) THEN 1 ELSE 0 END AS county_city,
         CASE WHEN coalesce(zipcode IN (SELECT zip FROM county_zips), false) THEN 1 ELSE 0 END AS county_zip
  FROM vendor_flags
),
clean_vendor AS (
  SELECT vendor_id, last_name, first_name, dob, age, address, apt_no, city, state, zip,
         lab_result_date, lab_collection_date, case_status
  FROM vendor_flagged WHERE county_city = 1 AND county_zip = 1
)"""

VENDOR_ONLY_CTE = """
vendor_only AS (
  SELECT v.* FROM clean_vendor v
  WHERE NOT EXISTS (
    SELECT 1 FROM clean_registry r
    WHERE r.first_name IS NOT DISTINCT FROM v.first_name
      AND r.last_name IS NOT DISTINCT FROM v.last_name
      AND r.dob IS NOT DISTINCT FROM v.dob)
)"""

LINKED_CTE = """
linked_raw AS (
  SELECT r.*, l.elr_dt_create, l.elr_lab_collect, l.elr_result_date, l.results, l.resulted_org,
         l.lab_status, l.performing_lab, l.serology, l.referring_physician, l.ordering_facility
  FROM clean_registry r LEFT JOIN clean_labs l ON r.incident_id = l.incident_id
  WHERE r.r_status IS NOT NULL AND r.r_status <> 'Out of State'
),
linked AS (
  SELECT * REPLACE (coalesce(lab_collection_date, elr_lab_collect) AS lab_collection_date,
                    coalesce(lab_result_date, elr_result_date) AS lab_result_date)
  FROM linked_raw
),
linked_status AS (
  SELECT *, CASE
    WHEN r_status = 'Confirmed' THEN 'Positive'
    WHEN r_status = 'Not A Case' THEN 'Negative'
    WHEN (lab_status IS NULL OR lab_status IN ('Invalid or Pending', 'Unknown'))
         AND r_status NOT IN ('Confirmed', 'Not a Case')
         AND disease = 'Coronavirus Disease 2019 - Non-positive ELR' THEN 'Negative'
    WHEN (lab_status IS NULL OR lab_status IN ('Invalid or Pending', 'Unknown'))
         AND r_status NOT IN ('Confirmed', 'Not a Case')
         AND disease IS NOT NULL AND disease <> 'Coronavirus Disease 2019 - Non-positive ELR' THEN 'Unknown'
    ELSE lab_status END AS case_status
  FROM linked
)"""

COMBINED_CTE = """
combined_all AS (
  SELECT 'registry' AS source, CAST(incident_id AS VARCHAR) AS record_id, first_name, last_name, dob,
         case_status, lab_collection_date, lab_result_date,
         lhj, zip, sex, race, ethnicity, performing_lab, city
  FROM linked_status
  UNION ALL
  SELECT 'vendor', vendor_id, first_name, last_name, dob, case_status, lab_collection_date,
         lab_result_date, NULL, zip, NULL, NULL, NULL, NULL, city
  FROM vendor_only
),
combined_wide AS (
  SELECT * REPLACE (coalesce(dob, DATE '1900-01-01') AS dob)
  FROM combined_all WHERE first_name IS NOT NULL
),
combined AS (
  SELECT source, record_id, first_name, last_name, dob, case_status, lab_collection_date, lab_result_date
  FROM combined_wide
)"""

PERSONS_CTE = """
person_status AS (
  SELECT first_name, last_name, dob,
         CAST(count(*) FILTER (WHERE case_status = 'Negative') AS BIGINT) AS negative,
         CAST(count(*) FILTER (WHERE case_status = 'Positive') AS BIGINT) AS positive,
         CAST(count(*) FILTER (WHERE case_status = 'Unknown') AS BIGINT) AS unknown,
         CASE WHEN count(*) FILTER (WHERE case_status = 'Positive') >= 1 THEN 'Positive'
              WHEN count(*) FILTER (WHERE case_status = 'Negative') >= 1 THEN 'Negative'
              ELSE 'Unknown' END AS final_stat
  FROM combined GROUP BY ALL
),
ranked AS (
  SELECT c.*, row_number() OVER (
      PARTITION BY c.first_name, c.last_name, c.dob
      ORDER BY c.lab_collection_date ASC NULLS LAST,
               CASE WHEN c.source = 'registry' THEN 0 ELSE 1 END,
               c.record_id ASC, c.lab_result_date ASC NULLS LAST,
               c.performing_lab ASC NULLS LAST, c.lhj ASC NULLS LAST, c.zip ASC NULLS LAST,
               c.sex ASC NULLS LAST, c.race ASC NULLS LAST, c.ethnicity ASC NULLS LAST,
               c.city ASC NULLS LAST) AS rn
  FROM combined_wide c JOIN person_status p
    ON c.first_name IS NOT DISTINCT FROM p.first_name
   AND c.last_name IS NOT DISTINCT FROM p.last_name
   AND c.dob IS NOT DISTINCT FROM p.dob
  WHERE c.case_status = p.final_stat
),
persons_wide AS (
  SELECT first_name, last_name, dob, case_status AS final_stat, source, record_id,
         lab_collection_date, lab_result_date, lhj, zip, sex, race, ethnicity, performing_lab, city
  FROM ranked WHERE rn = 1
),
persons AS (
  SELECT first_name, last_name, dob, final_stat, source, record_id, lab_collection_date, lab_result_date
  FROM persons_wide
),
reportable_wide AS (SELECT * FROM persons_wide WHERE lab_collection_date IS NOT NULL),
reportable AS (SELECT * FROM persons WHERE lab_collection_date IS NOT NULL)"""

PIPELINE_CTES = ",".join([
    CLEAN_REGISTRY_CTE, CLEAN_LABS_CTE, VENDOR_FLAGS_CTE, VENDOR_ONLY_CTE,
    LINKED_CTE, COMBINED_CTE, PERSONS_CTE,
])


def with_pipeline(select: str) -> str:
    """A complete statement: the pipeline steps followed by ``select``."""
    return f"WITH {PIPELINE_CTES}\n{select}"


def pct_sql(num: str, den: str) -> str:
    """Ratio rounded to two decimals, halves to even, on the exact ratio."""
    return f"CASE WHEN {den} = 0 THEN NULL ELSE round_even(100 * {num} / {den}, 0) / 100 END"


DAILY_SELECT = f"""
daily AS (
  SELECT lab_collection_date,
         CAST(count(*) FILTER (WHERE final_stat = 'Negative') AS BIGINT) AS negative_per_day,
         CAST(count(*) FILTER (WHERE final_stat = 'Positive') AS BIGINT) AS positive_per_day,
         CAST(count(*) FILTER (WHERE final_stat = 'Unknown') AS BIGINT) AS unknown_per_day,
         CAST(count(*) AS BIGINT) AS all_test_per_day
  FROM reportable GROUP BY lab_collection_date
),
daily_pct AS (
  SELECT *, {pct_sql('positive_per_day', 'all_test_per_day')} AS pct_pos_per_day FROM daily
),
cum AS (
  SELECT *,
    CAST(sum(negative_per_day) OVER w AS BIGINT) AS negative_cum_sum,
    CAST(sum(positive_per_day) OVER w AS BIGINT) AS positive_cum_sum,
    CAST(sum(unknown_per_day) OVER w AS BIGINT) AS unknown_cum_sum,
    CAST(sum(all_test_per_day) OVER w AS BIGINT) AS all_test_cum_sum
  FROM daily_pct
  WINDOW w AS (ORDER BY lab_collection_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
cases_by_date AS (
  SELECT lab_collection_date, negative_per_day, positive_per_day, unknown_per_day, all_test_per_day,
         pct_pos_per_day, negative_cum_sum, positive_cum_sum, unknown_cum_sum, all_test_cum_sum,
         {pct_sql('positive_cum_sum', 'all_test_cum_sum')} AS pct_pos_cum_sum
  FROM cum
)"""

REPORT_CTES = PIPELINE_CTES + "," + DAILY_SELECT


def with_reports(select: str) -> str:
    """A complete statement: pipeline and daily report steps followed by ``select``."""
    return f"WITH {REPORT_CTES}\n{select}"
