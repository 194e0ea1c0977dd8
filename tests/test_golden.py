"""A small hand-built case with its expected reports, worked out from the rules by hand.

Names, dates and ids are made up for the test.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from caseflow.operators import audits, cleaning, linking, reports, resolution
from caseflow.plans.pipeline import CaseReport
from caseflow.sources.tables import Feeds

NP = "Coronavirus Disease 2019 - Non-positive ELR"
SER = "Coronavirus Disease 2019 - Serology Result"
COV = "Coronavirus Disease 2019 (COVID-19)"

REGISTRY_COLS = ["IncidentID", "PersonId", "DisShort", "Disease", "DtEpisode", "DtCreate", "DtReceived",
                 "LastName", "FirstName", "DOB", "Age", "Sex", "Ethnicity", "Race", "Address", "AptNo", "City",
                 "State", "Zip", "CntyOfResid", "LHJ", "Investigator", "RStatus", "DtOnset", "DtLabCollect",
                 "DtLabResult", "Laboratory"]
REGISTRY = [
    # IncidentID, DisShort, Disease, FirstName, LastName, DOB, RStatus, DtLabCollect, DtLabResult
    (1, "NCOV2019", COV, "ann", "lee", "1/2/1980", "Confirmed", "4/1/2020", "4/3/2020"),
    (2, "E-NCOV2019NP", NP, "Ann", "Lee", "01/02/1980", "Suspect", "3/30/2020", "3/31/2020"),
    (3, "E-NCOV2019NP", NP, "Bo", "Kim", "5/6/1990", "Suspect", None, None),
    (4, "NCOV2019", COV, "Cy", "Diaz", None, "Suspect", "4/2/2020 08:15", "4/1/2020"),
    (5, "NCOV2019", COV, "Di", "Fox", "7/8/1975", "Out of State", "4/1/2020", "4/2/2020"),
    (6, "NCOV2019", COV, "Ed", "Gray", "9/9/1960", None, "4/1/2020", "4/2/2020"),
    (7, "NCOV2019", COV, "Flo", "Hill", "3/3/1955", "Not A Case", "4/2/2020", "4/6/2020"),
    (8, "NCOV2019", COV, "Gus", "Ito", "4/4/1944", "Not a Case", "4/2/2020", None),
    (9, "FLU", COV, "Hal", "Jones", "5/5/1985", "Confirmed", "4/1/2020", "4/2/2020"),
    (10, "NCOV2019", COV, None, "Kay", "1/1/1970", "Confirmed", "4/1/2020", "4/2/2020"),
    (11, "NCOV2019", COV, "Ivy", None, "2/2/2000", "Probable", "4/4/2020", "4/4/2020"),
    (12, "NCOV2019", COV, "Jo", "Moss", "6/6/1966", "Confirmed", "2/30/2020", None),
    (13, "NCOV2019", COV, "Kit", "Nash", "8/8/1988", "Suspect", "4/4/2020", "4/9/2020"),
]
LAB_COLS = ["IncidentID", "DtCreate", "Disease", "Resulted Test", "Resulted Organism", "Results",
            "Specimen Received Date", "Result Date", "Performing Facility ID", "Provider Name", "Facility Name",
            "Local Organism Description", "Abnormal Flag"]
LABS = [
    (1, COV, "PCR", "Not Detected", None, "04-01-2020", "04-03-2020"),
    (3, NP, "PCR", "neg", None, None, None),
    (3, NP, "PCR", None, "RNA not detected", "04-02-2020", "04-05-2020"),
    (3, NP, "PCR", "Pending", None, "04-01-2020", "04-02-2020"),
    (4, COV, "PCR", "SARS-CoV-2 detected", "positive", "04-02-2020", "04-03-2020"),
    (7, COV, "PCR", "Positive", None, "04-02-2020", "04-06-2020"),
    (11, None, None, None, "detected", "04-04-2020", "04-05-2020"),
    (13, SER, "PCR", "Positive", None, "04-04-2020", "04-05-2020"),
    (13, COV, "SARS-CoV-2 IgG", "Positive", None, "04-04-2020", "04-05-2020"),
    (99, COV, "PCR", "Positive", None, "04-01-2020", "04-02-2020"),
]
VENDOR_COLS = ["participant_id", "customer_first_name", "customer_last_name", "customer_birth_date", "age",
               "customer_address_line", "customer_address_line2", "customer_address_city",
               "customer_address_state", "zipcode", "cov2_result", "sample_collection_time",
               "result_updated_time"]
VENDOR = [
    ("v1", "bo", "kim", "1990-05-06", "City One", "00001", "POSITIVE", "2020-04-03 09:00:00", "2020-04-04 09:00:00"),
    ("v2", "Di", "Fox", "1975-07-08", "City One", "00001", "POSITIVE", "2020-04-03 09:00:00", "2020-04-04 09:00:00"),
    ("v3", "Cy", "Diaz", None, "City Two", "00002", "POSITIVE", "2020-04-03 09:00:00", "2020-04-04 09:00:00"),
    ("v4", "Lu", "Ortiz", "1992-02-03", "city two", "00002", "NEGATIVE", "2020-04-01 09:00:00", "2020-04-02 09:00:00"),
    ("v5", "Lu", "Ortiz", "1992-02-03", "City Two", "00002", "POSITIVE", "2020-04-04 23:30:00", "2020-04-07 01:00:00"),
    ("v6", "Mo", "Park", "1971-01-01", "City Three", "00003", "positive", "2020-04-02 09:00:00", "2020-04-03 09:00:00"),
    ("v7", "Ny", "Quinn", "1981-01-01", "City One", "99999", "POSITIVE", "2020-04-02 09:00:00", "2020-04-03 09:00:00"),
    ("v8", "Oz", "Ruiz", "1991-01-01", None, "00001", "NEGATIVE", "2020-04-02 09:00:00", "2020-04-03 09:00:00"),
]
CITIES = ["CITY ONE", "CITY TWO", "CITY THREE"]
ZIPS = ["00001", "00002", "00003", "00004", "00005"]


@pytest.fixture(scope="module")
def golden(spark):
    reg_rows = []
    for i, ds, dis, fn, ln, dob, rs, dc, dr in REGISTRY:
        row = dict.fromkeys(REGISTRY_COLS)
        row.update(IncidentID=i, PersonId=1000 + i, DisShort=ds, Disease=dis, FirstName=fn, LastName=ln, DOB=dob,
                   RStatus=rs, DtLabCollect=dc, DtLabResult=dr, LHJ="Marlow", DtCreate="4/10/2020 09:00")
        reg_rows.append(tuple(row[c] for c in REGISTRY_COLS))
    reg_schema = ", ".join(f"`{c}` {'bigint' if c in ('IncidentID', 'PersonId') else 'string'}" for c in REGISTRY_COLS)
    lab_rows = []
    for i, dis, test, org, res, spec, rd in LABS:
        lab_rows.append((i, "4/10/2020 09:00", dis, test, org, res, spec, rd, "PF-1", None, None, None, None))
    lab_schema = ", ".join(f"`{c}` {'bigint' if c == 'IncidentID' else 'string'}" for c in LAB_COLS)
    ven_rows = []
    for vid, fn, ln, dob, city, z, res, sc, ru in VENDOR:
        ven_rows.append((vid, fn, ln, dob, None, None, None, city, "CA", z, res, sc, ru))
    ven_schema = ", ".join(f"`{c}` string" for c in VENDOR_COLS)
    feeds = Feeds(
        registry=spark.createDataFrame(reg_rows, reg_schema),
        labs=spark.createDataFrame(lab_rows, lab_schema),
        vendor=spark.createDataFrame(ven_rows, ven_schema),
        cities=spark.createDataFrame([(c,) for c in CITIES], "city string"),
        zips=spark.createDataFrame([(z,) for z in ZIPS], "zip string"),
    )
    return CaseReport(feeds)


def test_stage_counts(golden):
    assert golden.registry.count() == 12
    assert golden.labs.count() == 8
    assert golden.vendor.count() == 6
    assert golden.address_review.count() == 2
    assert golden.vendor_only.count() == 3
    assert golden.linked.count() == 12
    assert golden.combined.count() == 14
    assert golden.person_status.count() == 10
    assert golden.persons.count() == 8
    assert golden.reportable.count() == 7


def test_vendor_only_and_review(golden):
    assert sorted(r.vendor_id for r in golden.vendor_only.collect()) == ["v4", "v5", "v6"]
    assert sorted(r.vendor_id for r in golden.address_review.collect()) == ["v7", "v8"]


def test_cases_by_date(golden):
    rows = [tuple(r) for r in golden.cases_by_date.orderBy("lab_collection_date").collect()]
    assert rows == [
        (date(2020, 4, 1), 1, 1, 0, 2, 0.5, 1, 1, 0, 2, 0.5),
        (date(2020, 4, 2), 1, 0, 1, 2, 0.0, 2, 1, 1, 4, 0.25),
        (date(2020, 4, 4), 0, 2, 1, 3, 0.67, 2, 3, 2, 7, 0.43),
    ]


def test_complete_days_drops_latest(golden):
    rows = reports.complete_days(golden.cases_by_date).collect()
    assert sorted(r.lab_collection_date for r in rows) == [date(2020, 4, 1), date(2020, 4, 2)]


def test_turnaround(golden):
    row = golden.turnaround.first()
    assert tuple(row) == (0, 2.5, 2.5, 5, 6)


def test_audit_duplicates_zero(golden):
    assert {r.check_name: r.n for r in audits.audit_duplicates(golden.reportable).collect()} == {
        "person": 0, "person_status": 0}


def test_positive_after_negative_counts_once(golden):
    lu = golden.persons.where(F.col("first_name") == "LU").collect()
    assert len(lu) == 1
    assert lu[0].final_stat == "Positive" and lu[0].lab_collection_date == date(2020, 4, 4)


def test_no_vendor_feed_uses_registry_only(golden):
    registry_only = CaseReport(golden.feeds, use_vendor=False)
    last = registry_only.cases_by_date.orderBy(F.desc("lab_collection_date")).first()
    assert last.all_test_cum_sum == registry_only.reportable.count()


def test_lab_rows_with_null_id_join_nothing(spark, golden):
    labs = golden.labs.unionByName(golden.labs.limit(1).withColumn("incident_id", F.lit(None).cast("bigint")))
    linked = linking.link_labs(golden.registry, labs)
    assert linked.count() == golden.linked.count()


def test_repartitioning_does_not_change_report(golden):
    shuffled = Feeds(golden.feeds.registry.repartition(5), golden.feeds.labs.repartition(3),
                     golden.feeds.vendor.repartition(4), golden.feeds.cities, golden.feeds.zips)
    a = sorted(tuple(r) for r in golden.cases_by_date.collect())
    b = sorted(tuple(r) for r in CaseReport(shuffled).cases_by_date.collect())
    assert a == b


def test_fused_resolution_equals_join_back(golden):
    status = resolution.person_status(golden.combined)
    key = ["first_name", "last_name", "dob"]
    cond = None
    c = golden.combined.alias("c")
    s = status.alias("s")
    for k in key:
        term = F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = term if cond is None else cond & term
    joined = c.join(s, cond).where(F.col("c.case_status") == F.col("s.final_stat"))
    people = joined.select(*[F.col(f"c.{k}") for k in key]).distinct().count()
    assert people == golden.persons.count()
