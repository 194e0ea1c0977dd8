"""Linking labs to incidents when one incident has very many reports."""

from datetime import date

from pyspark.sql import functions as F

from caseflow.operators import linking
from caseflow.operators.matching import fuzzy_person_match
from caseflow.plans.pipeline import CaseReport
from caseflow.sources.tables import Feeds


def final_plan(df):
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_a_hot_incident_keeps_all_links_and_the_registry_is_read_once(spark, small_dir):
    report = CaseReport(Feeds.from_folder(spark, small_dir))
    linked_id = report.registry.join(report.labs, "incident_id").where("r_status <> 'Out of State'").first()["incident_id"]
    one = report.labs.where(F.col("incident_id") == linked_id).limit(1)
    hot = one.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50_000)))).drop("copy")
    incidents = report.registry.where(F.col("incident_id") == linked_id).count()
    before = linking.link_labs(report.registry, report.labs).count()
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    try:
        for name in settings:  # as with tables too large to broadcast
            spark.conf.set(name, "-1")
        assert linking.link_labs(report.registry, report.labs.unionByName(hot)).count() == before + 50_000 * incidents
        linked = linking.link_labs(report.registry, report.labs)
        linked.collect()
        assert sum("FileScan" in line and "incidents.parquet" in line for line in final_plan(linked).splitlines()) == 1
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_name_variants_are_never_broadcast(spark, tmp_path):
    for name in ("ANN", "ANNE"):  # files, since their size is what estimates start from
        rows = spark.createDataFrame([(name, "LEE", date(2000, 1, 1))], "first_name string, last_name string, dob date")
        rows.write.parquet(str(tmp_path / name))
    found = fuzzy_person_match(*(spark.read.parquet(str(tmp_path / name)) for name in ("ANN", "ANNE")))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r.vendor_first_name for r in found.collect()] == ["ANNE"]
