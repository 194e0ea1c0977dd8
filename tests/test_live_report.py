"""The report kept current batch by batch equals the one computed at once."""

import re
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from caseflow.operators import cleaning, versions
from caseflow.plans.pipeline import CaseReport
from caseflow.sources.tables import Feeds
from caseflow.streaming import tables
from caseflow.streaming.report import LiveReport


def same(a, b):
    return a.columns == b.columns and a.exceptAll(b).count() == b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def feeds(spark, small_dir):
    return Feeds.from_folder(spark, small_dir, with_deltas=True)


def started(spark, feeds, folder, labs=None):
    live = LiveReport(spark, folder, feeds.registry.schema, buckets=8)
    live.start(feeds.registry, cleaning.clean_labs(feeds.labs) if labs is None else labs, cleaning.clean_vendor(feeds.vendor, feeds.cities, feeds.zips))
    return live


def test_batches_in_any_order_equal_the_merged_registry(spark, feeds, tmp_path):
    live = started(spark, feeds, str(tmp_path))
    assert same(live.report(), CaseReport(feeds).cases_by_date)
    later, earlier = (feeds.deltas.where(F.pmod(F.xxhash64("IncidentID", "extracted_at"), F.lit(2)) == k) for k in (0, 1))
    for batch in (later, earlier, later):
        live.apply(incidents=batch)
    merged = replace(feeds, registry=versions.registry_upsert(feeds.registry, feeds.deltas))
    assert same(live.report(), CaseReport(merged).cases_by_date)


def test_a_correction_touches_few_buckets_and_can_be_stopped(spark, feeds, tmp_path):
    """A made-up correction turns one confirmed person into another who is no case."""
    live = started(spark, feeds, str(tmp_path))
    one = feeds.registry.where("DisShort = 'NCOV2019' AND RStatus = 'Confirmed' AND FirstName IS NOT NULL").orderBy("IncidentID").limit(1)
    changed = one.withColumns({"FirstName": F.lit("Made-up"), "RStatus": F.lit("Not A Case"), "extracted_at": F.lit(datetime(2021, 5, 1)).cast("timestamp_ntz")})
    before, held = live.report().collect(), tables.newest_buckets(spark, live.table("entries"))

    stopped = changed.withColumn("Zip", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        live.apply(incidents=stopped)
    assert live.report().collect() == before

    live.apply(labs_clean=cleaning.clean_labs(feeds.labs.limit(5)))  # rows that are known already change nothing
    assert sorted(live.report().collect()) == sorted(before)
    live.apply(incidents=changed)
    now = tables.newest_buckets(spark, live.table("entries"))
    assert 1 <= sum(held[b] != now[b] for b in held) <= 7
    row = changed.first()
    registry = feeds.registry.where(F.col("IncidentID") != row.IncidentID).unionByName(changed.drop("extracted_at"))
    assert same(live.report(), CaseReport(replace(feeds, registry=registry)).cases_by_date)


def test_a_batch_shuffles_the_registry_once_and_keeps_only_what_counts(spark, feeds, tmp_path, monkeypatch):
    live, plans, write = started(spark, feeds, str(tmp_path)), {}, tables.write_placed

    def noted(df, table, version):
        plan = df._jdf.queryExecution().executedPlan().toString()
        plans[table] = len(re.findall(r"Exchange (hash|Rebalance)", plan)), df.columns
        return write(df, table, version)

    monkeypatch.setattr(tables, "write_placed", noted)
    live.apply(incidents=feeds.deltas.limit(20))
    shuffles, columns = plans[live.table("registry")]
    assert shuffles == 1 and "Address" not in columns


def test_a_batch_shuffles_entries_once_and_keeps_one_lab_fact_a_status(spark, feeds, tmp_path, monkeypatch):
    live, plans, write = started(spark, feeds, str(tmp_path)), {}, tables.write_placed

    def noted(df, table, version):
        plans[table] = len(re.findall(r"Exchange (hash|Rebalance)", df._jdf.queryExecution().executedPlan().toString()))
        return write(df, table, version)

    monkeypatch.setattr(tables, "write_placed", noted)
    live.apply(incidents=feeds.deltas.limit(20))
    assert plans[live.table("entries")] == 1
    links = spark.read.parquet(*tables.newest_buckets(spark, live.table("links")).values())
    assert links.count() == links.select("incident_id", "lab_status").distinct().count()
