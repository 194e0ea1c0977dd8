"""Text extracts read by column name, written tables, exact ratios and published files, on small made-up rows."""

import os
import random
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from caseflow.functions import ratio_half_even
from caseflow.operators import matching, modeling, quality, versions
from caseflow.sources import files, publish, staging
from caseflow.sources.delimited import scan_delimited, scan_inferred, scan_tsv
from caseflow.sources.vendor_files import scan_vendor


@pytest.fixture
def extracts(tmp_path):
    (tmp_path / "a.tsv").write_text("id\tname\tstatus\n1\t Ann \tConfirmed\n2\tNA\t\n")
    (tmp_path / "b.tsv").write_text('status\tnote\tname\tid\nSuspect\tx\t"Bo \n"\t3\n')
    return tmp_path


def test_files_are_read_by_their_own_header(spark, extracts):
    df = scan_tsv(spark, str(extracts), required=("id", "name"), columns=["id", "name", "status"], multi_line=True)
    assert df.columns == ["id", "name", "status"]
    assert sorted(map(tuple, df.collect())) == [("1", "Ann", "Confirmed"), ("2", None, None), ("3", "Bo \n", "Suspect")]


def test_a_file_without_a_required_column_fails_by_name(spark, extracts):
    with pytest.raises(ValueError, match="'note'"):
        scan_tsv(spark, str(extracts), required=("id", "note"))


def test_vendor_reader_follows_the_file_ending(spark, tmp_path):
    (tmp_path / "v.csv").write_text("a,b\n1, x \n")
    (tmp_path / "v.psv").write_text("a|b\n1| x \n")
    assert scan_vendor(spark, str(tmp_path / "v.csv")).first() == ("1", "x")
    assert scan_vendor(spark, str(tmp_path / "v.psv")).first() == scan_delimited(spark, str(tmp_path / "v.psv")).first() == ("1", " x ")
    (tmp_path / "new results.csv").write_text("b,a\ny,2\n")
    assert sorted(scan_vendor(spark, str(tmp_path), columns=["a", "b"]).collect()) == [("1", " x "), ("1", "x"), ("2", "y")]
    with pytest.raises(ValueError, match="'c'"):
        scan_vendor(spark, str(tmp_path), required=["c"])
    (tmp_path / "v.xml").write_text("<a/>")
    with pytest.raises(ValueError, match="v.xml"):
        scan_vendor(spark, str(tmp_path))


def test_ratios_round_the_exact_value(spark):
    rng = random.Random(3)
    pairs = [(3000, 200003), (1001, 200199), (1, 8), (3, 8)]
    pairs += [(rng.randint(0, n), n) for n in (rng.randint(1, 10**9) for _ in range(500))]
    df = spark.createDataFrame(pairs, "p bigint, n bigint").select("p", "n", ratio_half_even(F.col("p"), F.col("n")).alias("r"))
    assert all(r.r == float(round(Fraction(r.p, r.n), 2)) for r in df.collect())


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    found = matching.connected_components(spark, spark.range(62).toDF("node"), edges)
    assert {tuple(r) for r in found.collect()} == {*((n, 0) for n in range(61)), (61, 61)}


def test_merging_the_registry_twice_changes_nothing(spark, sf_dir):
    base, deltas = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("incidents", "registry_deltas"))
    once = versions.registry_upsert(base, deltas)
    again = versions.registry_upsert(base, deltas.unionByName(deltas))
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_quarantined_and_accepted_rows_are_the_input(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/incidents.parquet")
    bad, accepted = quality.quarantine_split(table)
    kept = table.where(F.col("DisShort").isin("NCOV2019", "E-NCOV2019NP")).count()
    assert bad.count() > 0 and bad.count() + accepted.count() == kept


def test_published_files_and_a_rerun_after_a_stop(spark, tmp_path, monkeypatch):
    report = spark.createDataFrame([(date(2020, 5, 2), 3, None), (date(2020, 5, 1), 1, "a,b")], "lab_collection_date date, n int, note string")
    stamp = publish.run_stamp(datetime(2020, 6, 1, 7, 5))
    with monkeypatch.context() as stopped:  # the run ends between the rename and the clean-up
        stopped.setattr(files, "remove_own", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            publish.publish_report(spark, report, str(tmp_path), "cases", stamp)
    publish.publish_report(spark, report, str(tmp_path), "cases", stamp)
    found = sorted(os.path.relpath(os.path.join(d, f), tmp_path) for d, _, names in os.walk(tmp_path) for f in names if not f.endswith(".crc"))
    assert found == ["archive/cases_20200601_0705.csv", "cases.csv"]
    assert (tmp_path / "cases.csv").read_text() == 'lab_collection_date,n,note\n2020-05-01,1,"a,b"\n2020-05-02,3,\n'
    assert (tmp_path / "archive/cases_20200601_0705.csv").read_text() == (tmp_path / "cases.csv").read_text()


def test_a_jump_from_no_positives_is_flagged(spark):
    rows = [(f"2020-05-{d:02d}", "Positive" if d == 20 else "Negative", "Marlow", "P1") for d in range(1, 21) for _ in range(20)]
    wide = spark.createDataFrame(rows, "d string, final_stat string, lhj string, performing_lab string").withColumn("lab_collection_date", F.to_date("d"))
    found = modeling.positivity_anomalies(wide).where("dimension = 'overall'").collect()
    assert [str(r.lab_collection_date) for r in found] == ["2020-05-20"]


def test_the_forecast_starts_after_the_last_reported_day(spark):
    rows = [(date(2020, 5, d), 100 if d < 10 else 1, 100 if d < 10 else 1) for d in range(1, 31)]
    cases = spark.createDataFrame(rows, "lab_collection_date date, positive_per_day bigint, all_test_per_day bigint")
    assert modeling.forecast_daily_cases(cases, date(2020, 12, 31)).agg(F.min("forecast_date")).first()[0] == date(2020, 5, 31)


def test_guessed_types_follow_column_names(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("id\tzip\tname\tday\tshare\n" + "".join(f"{i}\t0{i}10\tA{i}\t2020-05-0{i}\t{i}.5\n" for i in range(1, 9)))
    (tmp_path / "b.tsv").write_text("name\tid\tnote\tshare\nBo\t9\tNA\t2\n")
    df = scan_inferred(spark, str(tmp_path), sampling_ratio=1.0)
    assert dict(df.dtypes) == {"id": "bigint", "zip": "string", "name": "string", "day": "date", "share": "double", "note": "string"}
    rows = {r.id: r for r in df.collect()}
    assert len(rows) == 9 and rows[9].name == "Bo" and rows[9].share == 2.0 and rows[9].zip is None
    assert (rows[3].zip, rows[3].name, rows[3].day) == ("0310", "A3", date(2020, 5, 3))


def test_a_stop_during_staging_leaves_the_old_table_readable(spark, tmp_path):
    path = str(tmp_path / "staged")
    staging.stage_write(spark.range(3), path)
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        staging.stage_write(broken, path)
    assert staging.stage_read(spark, path).count() == 3
    staging.stage_write(spark.range(7), path)
    assert staging.stage_read(spark, path).count() == 7
