"""Properties of the pipeline on random small feeds (names, dates and statuses are made up).

Small value pools force repeated people, tied dates, null keys and
conflicting statuses; each example checks person resolution against a
brute-force evaluation of the rules and the report invariants.
"""

from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseflow.plans.pipeline import CaseReport
from caseflow.sources.tables import Feeds

NAMES = ["ann", "Ann", "bo", None]
LAST = ["lee", "kim", None]
DOBS = ["1/2/1980", "5/6/1990", None, "2/30/1990"]
DATES = ["4/1/2020", "4/2/2020", "4/3/2020", None, "4/2/2020 08:15"]
LAB_DATES = ["04-01-2020", "04-02-2020", None, "bad"]
RSTATUS = ["Confirmed", "Not A Case", "Not a Case", "Suspect", "Probable", "Out of State", None]
DISEASE = ["Coronavirus Disease 2019 - Non-positive ELR", "Coronavirus Disease 2019 (COVID-19)", None]
ORG = ["Positive", "Not Detected", "Pending", "SARS-CoV-2 detected", None, " neg "]
VEN_RESULT = ["POSITIVE", "NEGATIVE", "positive", None]
VEN_DOB = ["1980-01-02", "1990-05-06", None]
VEN_TIME = ["2020-04-01 09:00:00", "2020-04-03 09:00:00", None]

REG_COLS = ["IncidentID", "PersonId", "DisShort", "Disease", "DtEpisode", "DtCreate", "DtReceived", "LastName",
            "FirstName", "DOB", "Age", "Sex", "Ethnicity", "Race", "Address", "AptNo", "City", "State", "Zip",
            "CntyOfResid", "LHJ", "Investigator", "RStatus", "DtOnset", "DtLabCollect", "DtLabResult", "Laboratory"]
LAB_COLS = ["IncidentID", "DtCreate", "Disease", "ResultedTest", "ResultedOrganism", "Results",
            "SpecimenReceivedDate", "ResultDate", "PerformingFacilityID", "ProviderName", "FacilityName",
            "LocalOrganismDescription", "AbnormalFlag"]
VEN_COLS = ["participant_id", "customer_first_name", "customer_last_name", "customer_birth_date", "age",
            "customer_address_line", "customer_address_line2", "customer_address_city", "customer_address_state",
            "zipcode", "cov2_result", "sample_collection_time", "result_updated_time"]

registry_row = st.tuples(st.integers(1, 6), st.sampled_from(NAMES), st.sampled_from(LAST), st.sampled_from(DOBS),
                         st.sampled_from(RSTATUS), st.sampled_from(DISEASE), st.sampled_from(DATES),
                         st.sampled_from(DATES))
lab_row = st.tuples(st.integers(1, 7), st.sampled_from(ORG), st.sampled_from(LAB_DATES), st.sampled_from(LAB_DATES))
vendor_row = st.tuples(st.integers(1, 20), st.sampled_from(NAMES), st.sampled_from(LAST), st.sampled_from(VEN_DOB),
                       st.sampled_from(VEN_RESULT), st.sampled_from(VEN_TIME), st.booleans())


def _feeds(spark, regs, labs, vens):
    reg_rows = []
    for i, fn, ln, dob, rs, dis, dc, dr in regs:
        row = dict.fromkeys(REG_COLS)
        row.update(IncidentID=i, PersonId=i, DisShort="NCOV2019", Disease=dis, FirstName=fn, LastName=ln,
                   DOB=dob, RStatus=rs, DtLabCollect=dc, DtLabResult=dr, LHJ="Marlow")
        reg_rows.append(tuple(row[c] for c in REG_COLS))
    lab_rows = [(i, "4/5/2020 10:00", "x", "PCR", org, None, sd, rd, "PF-1", None, None, None, None)
                for i, org, sd, rd in labs]
    ven_rows = [(f"v{k}", fn, ln, dob, None, None, None, "CITY ONE" if res_in else "ELSEWHERE", "CA", "00001",
                 res, t, t) for k, fn, ln, dob, res, t, res_in in vens]
    schema = lambda cols, ints: ", ".join(f"`{c}` {'bigint' if c in ints else 'string'}" for c in cols)
    return Feeds(
        registry=spark.createDataFrame(reg_rows, schema(REG_COLS, ("IncidentID", "PersonId"))),
        labs=spark.createDataFrame(lab_rows, schema(LAB_COLS, ("IncidentID",))),
        vendor=spark.createDataFrame(ven_rows, schema(VEN_COLS, ())),
        cities=spark.createDataFrame([("CITY ONE",)], "city string"),
        zips=spark.createDataFrame([("00001",)], "zip string"),
    )


def _brute_force_choice(combined_rows):
    rank = {"Positive": 0, "Negative": 1, "Unknown": 2}
    people = {}
    for r in combined_rows:
        people.setdefault((r["first_name"], r["last_name"], r["dob"]), []).append(r)
    chosen = {}
    for key, rows in people.items():
        ranked = [r for r in rows if r["case_status"] in rank]
        if not ranked:
            continue
        best = min(ranked, key=lambda r: (
            rank[r["case_status"]],
            r["lab_collection_date"] is None, r["lab_collection_date"] or date.min,
            0 if r["source"] == "registry" else 1, r["record_id"],
            r["lab_result_date"] is None, r["lab_result_date"] or date.min))
        chosen[key] = (best["case_status"], best["source"], best["record_id"], best["lab_collection_date"],
                       best["lab_result_date"])
    return chosen


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(registry_row, min_size=1, max_size=12), st.lists(lab_row, max_size=12),
       st.lists(vendor_row, max_size=10))
def test_resolution_and_report_invariants(spark, regs, labs, vens):
    report = CaseReport(_feeds(spark, regs, labs, vens))
    combined = report.combined.collect()
    persons = report.persons.collect()

    keys = [(r["first_name"], r["last_name"], r["dob"]) for r in persons]
    assert len(keys) == len(set(keys))

    expected = _brute_force_choice(combined)
    got = {(r["first_name"], r["last_name"], r["dob"]):
           (r["final_stat"], r["source"], r["record_id"], r["lab_collection_date"], r["lab_result_date"])
           for r in persons}
    assert got == expected

    reportable = report.reportable.count()
    cases = report.cases_by_date.orderBy(F.desc("lab_collection_date")).collect()
    if cases:
        assert cases[0]["all_test_cum_sum"] == reportable
    else:
        assert reportable == 0

    vendor_n = report.feeds.vendor.count()
    assert report.vendor.count() + report.address_review.count() == vendor_n

    tt = report.turnaround.first()
    if tt["count"] == 0:
        assert tt["min_tt_result"] is None and tt["median_tt_result"] is None
