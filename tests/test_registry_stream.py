"""The registry table that re-extracts are merged into. All incidents are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from caseflow.operators.versions import INCIDENT_COLUMNS, VERSION_COLUMNS
from caseflow.sources import staging
from caseflow.streaming import labs, registry, tables


def incidents_of(spark, ids, status="Suspected"):
    rows = spark.createDataFrame([(i,) for i in ids], "IncidentID long")
    return rows.select("IncidentID", *(F.lit(status if c == "RStatus" else None).cast("string").alias(c) for c in INCIDENT_COLUMNS[1:]))


def extract(spark, ids, status, day):
    return incidents_of(spark, ids, status).withColumn("extracted_at", F.lit(datetime(2021, 1, day)).cast("timestamp_ntz"))


def statuses(spark, table, base):
    return {r.IncidentID: r.RStatus for r in registry.current_registry(spark, table, base).collect()}


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    base, table = incidents_of(spark, [*range(40), None]), str(tmp_path / "registry")
    registry.merge_batch(extract(spark, [1, 100], "Confirmed", 2), 0, table, base, buckets=8)
    before = tables.newest_buckets(spark, table)
    registry.merge_batch(extract(spark, [5], "Confirmed", 3), 1, table, base, buckets=8)
    after = tables.newest_buckets(spark, table)
    assert len(before) == len(after) == 8 and sum(before[b] != after[b] for b in before) == 1
    registry.merge_batch(extract(spark, [5], "Not a Case", 1), 2, table, base, buckets=8)  # older than what is held
    wanted = {i: "Confirmed" if i in (1, 5, 100) else "Suspected" for i in [*range(40), 100, None]}
    assert statuses(spark, table, base) == wanted


def test_a_batch_stopped_while_writing_is_invisible_and_redone(spark, tmp_path):
    base, table = incidents_of(spark, range(10)), str(tmp_path / "registry")
    registry.merge_batch(extract(spark, [1], "Confirmed", 2), 0, table, base, buckets=4)
    held = statuses(spark, table, base)
    batch = extract(spark, [2], "Confirmed", 3)
    stopped = batch.withColumn("RStatus", F.when(F.col("IncidentID") == 2, F.raise_error(F.lit("stopped"))).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        registry.merge_batch(stopped, 1, table, base, buckets=4)
    assert statuses(spark, table, base) == held
    for _ in range(2):
        registry.merge_batch(batch, 1, table, base, buckets=4)
        assert statuses(spark, table, base) == held | {2: "Confirmed"}


def test_a_run_removes_the_buckets_it_replaced(spark, tmp_path):
    base, table, source = incidents_of(spark, range(10)), str(tmp_path / "registry"), str(tmp_path / "incoming")
    for day in range(1, 6):
        extract(spark, [3], f"Status {day}", day).coalesce(1).write.mode("append").parquet(source)
    schema = extract(spark, [], "", 1).select(*VERSION_COLUMNS).schema
    registry.start_registry_upsert(spark, base, source, schema, table, str(tmp_path / "progress"), 1, buckets=1).awaitTermination()
    assert len(list((tmp_path / "registry").glob("v=*/bucket=0"))) == 3
    assert statuses(spark, table, base) == {i: "Status 5" if i == 3 else "Suspected" for i in range(10)}


def test_rows_in_buckets_are_merged_without_another_shuffle(spark):
    rows = extract(spark, range(50), "Suspected", 2).unionByName(extract(spark, range(20), "Confirmed", 3))
    placed = tables.in_buckets(rows, "IncidentID", 4).repartition("bucket")
    merged = registry.merge_newest(placed, ["bucket"])
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.IncidentID, r.RStatus) for r in merged.collect()) == [(i, "Confirmed" if i < 20 else "Suspected") for i in range(50)]


def test_each_part_of_the_counts_state_has_its_own_task(spark, small_dir, tmp_path, monkeypatch):
    plans, write = [], staging.write_version

    def noted(df, table, version):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, table, version)

    monkeypatch.setattr(staging, "write_version", noted)
    reports = spark.read.parquet(f"{small_dir}/lab_reports.parquet")
    reports.write.parquet(str(tmp_path / "in"))
    labs.start_lab_status_counts(spark, str(tmp_path / "in"), reports.schema, str(tmp_path / "out"), str(tmp_path / "progress")).awaitTermination()
    assert plans and not any("Coalesce" in plan for plan in plans)
